"""Tests for reading export files. All file contents, including malformed records, are synthetic."""

import random

import pytest

from tallybook.errors import LoadValidationError
from tallybook.functions.months import Month
from tallybook.schemas import ESTIMATES
from tallybook.sources.export_folder import (
    LARGE_FILE_BYTES,
    ExportFolder,
    malformed_rows,
    well_formed,
)
from tests.awkward_data import format_csv_record
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    table,
    collect_sorted_values,
    write_files,
)

WHOLE_AND_SPLIT_READS = pytest.mark.parametrize(
    "long_file_bytes", [LARGE_FILE_BYTES, 0], ids=["whole", "split"]
)


@pytest.fixture
def tiny_blocks(spark):
    """Shrink input splits so that many records, and even single fields, span multiple splits."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def collect_in_file_order(records, *columns):
    return [list(row[1:]) for row in collect_sorted_rows(records, "row_pos", *columns)]


@WHOLE_AND_SPLIT_READS
@pytest.mark.parametrize(
    ("path", "escape", "line_end"),
    [("clients/clients.csv", "\\", "\n"), ("clients/2025/Clients.csv", '"', "\r\n")],
)
def test_csv_round_trip_preserves_arbitrary_text(
    spark, tmp_path, tiny_blocks, long_file_bytes, path, escape, line_end
):
    rng = random.Random(0)
    characters = [
        "a",
        " ",
        '"',
        "\\",
        ",",
        "\n",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\0",
        "#",
        "\U0001f600",
    ]
    rows = [
        [
            "".join(rng.choices(characters, k=rng.randrange(7))) or None
            for _ in range(rng.choice([3] * 8 + [2, 4]))
        ]
        for _ in range(400)
    ]
    rows[100] = ["a", "many,\nlines\n\n" * 150, "b"]
    csv_records = [format_csv_record(row, ",", escape) for row in rows]
    rows[200], csv_records[200] = ['12" tile', "b", "c"], '12" tile,b,c'
    root = write_files(
        tmp_path, {path: line_end.join(["\ufeffName,City,Address", *csv_records, ""])}
    )

    records = ExportFolder(
        spark, root, long_file_bytes=long_file_bytes
    ).read_client_snapshot(path)
    assert collect_in_file_order(well_formed(records), "Name", "City", "Address") == [
        row for row in rows if len(row) == 3
    ]
    expected_malformed = [
        [text] for row, text in zip(rows, csv_records) if len(row) != 3
    ]
    assert (
        collect_in_file_order(malformed_rows(records), "record_text")
        == expected_malformed
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    files = {
        "estimates/2023-1.csv": "Estimate #,Total,Sales tax,Status\n01,5,1,open\n",
        "estimates/2024-1.csv": "Tax,total,Total,Total,Estimate #\n2,x,6,y,02\nN/A,x, NA,y,\n",
        "estimates/2024-2.csv": "Estimate #\n",
        "estimates/2024-3.csv": "",
        "estimates/2024-1.csv.bak": "Estimate #\nignored\n",
        "estimates/2025/2025-7.csv": "Estimate #\nignored\n",
    }
    records = ExportFolder(spark, write_files(tmp_path, files)).read_export_folder(
        ESTIMATES
    )
    assert collect_sorted_rows(
        records, "file_path", "Estimate #", "Total", "Tax", "Sales tax", "Subtotal"
    ) == [
        ("estimates/2023-1.csv", "01", "5", None, "1", None),
        ("estimates/2024-1.csv", None, " NA", None, None, None),
        ("estimates/2024-1.csv", "02", "6", "2", None, None),
    ]
    assert "hashpartitioning" not in get_physical_plan(records)


def test_monthly_invoices_are_tab_delimited(spark, tmp_path):
    root = write_files(
        tmp_path, {"invoices/2026/2026-1.csv": "Client Name\tTotal\nLee, Sam\t1,200\n"}
    )
    records = ExportFolder(spark, root).read_month_invoices(Month(2026, 1))
    assert collect_sorted_rows(records, "Client Name", "Total") == [
        ("Lee, Sam", "1,200")
    ]


def test_applies_header_aliases(spark, tmp_path):
    root = write_files(tmp_path, {"clients/clients.csv": "Customer\nAnn\n"})
    records = ExportFolder(
        spark, root, header_aliases={"Customer": "Name"}
    ).read_client_snapshot()
    assert collect_sorted_values(records, "Name") == ["Ann"]


@WHOLE_AND_SPLIT_READS
def test_preserves_row_order_across_part_files(spark, tmp_path, long_file_bytes):
    parts = {
        "part-9": "Name\na\n",
        "part-10": "Name\nb\nc\nd\n",
        "part-11": "Name\ne\nf\n",
        "_SUCCESS": "",
    }
    root = write_files(
        tmp_path, {f"clients/clients.csv/{name}": text for name, text in parts.items()}
    )
    records = ExportFolder(
        spark, root, long_file_bytes=long_file_bytes
    ).read_client_snapshot()
    assert collect_in_file_order(records, "Name") == [[letter] for letter in "abcdef"]


@WHOLE_AND_SPLIT_READS
def test_each_part_file_is_parsed_with_its_own_header(spark, tmp_path, long_file_bytes):
    parts = {
        "clients/clients.csv/1": "Name,City\nAl,Rome\n",
        "clients/clients.csv/2": "City,Name\nOslo,Bo\n",
    }
    records = ExportFolder(
        spark, write_files(tmp_path, parts), long_file_bytes=long_file_bytes
    ).read_client_snapshot()
    assert collect_in_file_order(records, "Name", "City") == [
        ["Al", "Rome"],
        ["Bo", "Oslo"],
    ]


@pytest.mark.parametrize("name", ["_2023-1.csv", ".2023-1.csv"])
def test_rejects_file_names_spark_treats_as_hidden(spark, tmp_path, name):
    folder = ExportFolder(
        spark, write_files(tmp_path, {f"estimates/{name}": "Total\n1\n"})
    )
    with pytest.raises(LoadValidationError, match=f"Rename estimates/{name}"):
        folder.read_export_folder(ESTIMATES)
