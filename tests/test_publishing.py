"""Tests for the published CSV outputs, as read by a downstream consumer."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tallybook.plans import publishing
from tallybook.schemas import CLIENT_COLUMNS, MAIN_TABLES
from tallybook.sources.tables import DataFolder
from tests.support import read_report, write_files


@pytest.fixture
def store(spark, awkward_dir):
    return DataFolder(spark, awkward_dir).working_copy(*MAIN_TABLES)


def collect_as_text(df):
    def format_value(value):
        if isinstance(value, datetime):
            return value.isoformat(" ", "microseconds")
        return "" if value is None else str(value)

    return [
        df.columns,
        *([format_value(value) for value in row] for row in df.collect()),
    ]


def test_contact_lists_are_sorted_across_part_files_and_round_trip(
    store, tmp_path, as_if_large
):
    contact_lists = publishing.run_contact_exports(store, str(tmp_path))
    assert len(list((tmp_path / "email_issues").glob("*.csv"))) > 1
    for list_name, df in contact_lists.items():
        assert read_report(tmp_path / list_name) == collect_as_text(df)
        names = [row.full_name for row in df.collect()]
        assert names == sorted(names, key=lambda name: (name is None, name))
        is_mailing_list = list_name in ("customers", "leads", "all_clients")
        assert tuple(df.columns) == (
            ("full_name", "email_address") if is_mailing_list else CLIENT_COLUMNS
        )


def test_contact_list_can_be_written_as_single_file(store, tmp_path, as_if_large):
    df = publishing.publish_contact_list(
        store, "email_issues", str(tmp_path), single_file=True
    )
    assert len(list((tmp_path / "email_issues").glob("*.csv"))) == 1
    assert read_report(tmp_path / "email_issues") == collect_as_text(df)


def test_export_fails_instead_of_overwriting_unrelated_files(store, tmp_path):
    write_files(tmp_path, {"leads/notes.txt": "mine"})
    with pytest.raises(FileExistsError, match="notes.txt"):
        publishing.run_contact_exports(store, str(tmp_path))
    assert (tmp_path / "leads/notes.txt").read_text() == "mine"


def test_reports_cover_all_years_in_order(store, tmp_path):
    publishing.run_reports(store, str(tmp_path), date(2025, 6, 30), years=[2025])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "clients_per_month",
        "estimates_per_month",
        "invoices_per_month",
        "sum_invoices_per_month",
        "top5_high_invoices_per_month",
        "top5_low_invoices_per_month",
        "year_grid",
    ]
    _, *months, null_month = (
        row[0] for row in read_report(tmp_path / "sum_invoices_per_month")
    )
    assert (months[0], months, null_month) == ("2019-03", sorted(months), "")
    assert [
        row[0] for row in read_report(tmp_path / "top5_low_invoices_per_month")
    ] == ["position", *"12345"]


def test_sql_report_overwrites_previous_output_and_preserves_query_order(
    store, tmp_path, as_if_large
):
    publishing.sql_report(store, "SELECT * FROM estimates", str(tmp_path))
    query = """WITH ids AS (SELECT DISTINCT client_id FROM clients)
        SELECT * FROM ids WHERE client_id > :least ORDER BY 1 DESC; """
    publishing.sql_report(store, query, str(tmp_path), args={"least": 0})
    assert read_report(tmp_path) == [["client_id"], ["10"], ["9"]]


def test_overwrite_archives_previous_report_and_leaves_no_staging_dir(store, tmp_path):
    for version in (1, 2):
        publishing.sql_report(store, f"SELECT {version} AS n", f"{tmp_path}/report/")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_replaced", "report"]
    assert read_report(tmp_path / "report") == [["n"], ["2"]]
    assert [
        read_report(archive_dir) for archive_dir in (tmp_path / "_replaced").iterdir()
    ] == [[["n"], ["1"]]]


def test_empty_report_includes_header(store, tmp_path):
    publishing.sql_report(store, "SELECT city FROM clients WHERE false", str(tmp_path))
    assert read_report(tmp_path) == [["city"]]


def test_report_supports_arrays_nulls_and_duplicate_column_names(store, tmp_path):
    publishing.sql_report(
        store, "SELECT array(1, 2) AS a, NULL AS a, 3 AS b", str(tmp_path)
    )
    assert read_report(tmp_path) == [["a", "a", "b"], ["[1, 2]", "", "3"]]


@pytest.mark.parametrize(
    "query",
    [
        "SELEC 1",
        "SELECT nothing FROM clients",
        "SELECT total / 0 FROM invoices",
        "DROP VIEW clients",
    ],
)
def test_invalid_query_leaves_previous_report_intact(store, tmp_path, query):
    write_files(tmp_path, {"part-00000-earlier.csv": "n\n1\n"})
    with pytest.raises(PySparkException):
        publishing.sql_report(store, query, str(tmp_path))
    assert read_report(tmp_path) == [["n"], ["1"]]
