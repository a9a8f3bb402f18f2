"""End-to-end CLI tests, from export files to reports. All input files are synthetic."""

import pytest

from tallybook.cli import COMMANDS, main
from tests.support import read_report, collect_sorted_rows, table, write_files

FILES = {
    "clients/clients.csv": "Customer,Email Address\nAnn,ann@x.example\n",
    "estimates/2025-4.csv": "Client Name,Total,Date Issued\nAnn,1,1.4.2025\n",
    "estimates/2025-4 (1).csv": "Client Name,Total,Date Issued\nAnn,1,1.4.2025\nAnn\n",
    "invoices/2025-6.csv": "Client Name,Total,Date Issued\nAnn,2,1.6.2025\n",
    "clients/2025/Clients.csv": "Name,Email Address,**(Do not edit) Client ID\nBo,bo@x.example,1\n",
    "estimates/2025/2025-7.csv": "Client Name,Date Created\nBo,7/2/2025\n",
    "invoices/2025/2025-7.csv": "Client Name\tTotal\tDate Issued\nAnn\t3\t7/3/2025\n",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that inserts a temporary path after --exports, --store and --output."""
    write_files(tmp_path / "exports", FILES)

    def run_command(command: str, *extra_args: str) -> int:
        path_args = {
            f"--{name}": [f"--{name}", str(tmp_path / name)]
            for name in ("exports", "store", "output")
        }
        return main(
            [
                *(
                    arg
                    for token in command.split()
                    for arg in path_args.get(token, [token])
                ),
                *extra_args,
            ]
        )

    return run_command


def test_pipeline_from_initial_load_to_reports(run, tmp_path):
    output_dir = tmp_path / "output"
    assert (
        run(
            "first-load --exports --store --date 2025_07_11 --rename Customer Name --date-formats d.M.yyyy"
        )
        == 0
    )
    assert run("backfill --store --date 2025-07-11") == 0
    assert (
        run("monthly-load --exports --store --month 2025-7 --date 2025-08-26 --strict")
        == 0
    )
    assert run("contacts --store --output") == 0
    assert run("reports --store --output --date 2025-07-31 --years 2025") == 0
    assert read_report(output_dir / "leads")[1:] == [["Bo", "bo@x.example"]]
    assert read_report(output_dir / "clients_per_month")[1:] == [
        ["2025-04", "1"],
        ["2025-07", "1"],
    ]
    assert read_report(output_dir / "sum_invoices_per_month")[1:] == [
        ["2025-06", "2.00"],
        ["2025-07", "3.00"],
    ]


def test_catch_up_merge_deduplicate_and_query(run, store, tmp_path):
    def run_query(args):
        assert run(f"query {args} --output", "--data", str(tmp_path / "store")) == 0
        return sorted(read_report(tmp_path / "output")[1:])

    invoice_header = (
        "Invoice #,Client Name,Total,Date Issued,Payment Received Less Refunds\n"
    )
    files = {
        "invoices/2025-6.csv": invoice_header
        + "1,ANN,9,6/1/2025,\n" * 2
        + "2,Ann,5,6/2/2025,\n",
        "clients/2026/Clients.csv": "Name,City\nBo,Elmton\nCy,\n",
        "estimates/2026/2026-1.csv": "Client Name\nCy\nCyy\n",
        "invoices/2026/2026-1.csv": "Client Name\n",
    }
    write_files(tmp_path / "exports", files)
    assert run("first-load --exports --store --rename Customer Name") == 0
    assert run("catch-up --exports --store") == 0
    assert store.batches("load_counts") == {"2025-07", "2026-01"}

    write_files(
        tmp_path / "exports",
        {"invoices/2025-6.csv": invoice_header + "2,Ann,5,6/2/2025,4\n"},
    )
    assert run("merge-invoices --exports --store --months 2025-5") == 1
    assert run("merge-invoices --exports --store --months 2025-6") == 0
    assert run("merge-clients --exports --store") == 0
    assert run("merge-names --store --output") == 0
    assert run("remove-doubles --store") == 0
    assert collect_sorted_rows(store.read("clients"), "full_name", "city") == [
        ("ANN", None),
        ("Bo", "Elmton"),
        ("Cy", None),
    ]

    assert run("stage-exports --exports --store") == 0
    assert [row[:3] for row in run_query("receivables_aging --as-of 2025-07-01")] == [
        ["ANN", "2", "10.00"]
    ]
    assert [row[2] for row in run_query("orphan_estimates --month 2026-1")] == ["Cyy"]
    assert run_query("invoices_per_month") == [["2025-06", "2"], ["2025-07", "1"]]
    with pytest.raises(SystemExit, match="takes no --as-of"):
        run_query("client_overview --as-of 2025-07-01")


def test_stream_ingests_new_files_and_sql_returns_only_current_rows(
    spark, run, tmp_path
):
    for batch in (
        {"estimate_export": "AB", "invoice_export": "C"},
        {"invoice_export": "A"},
    ):
        for table_name, names in batch.items():
            df = table(spark, table_name, [{"full_name": name} for name in names])
            df.write.mode("append").parquet(f"{tmp_path}/inbox/{table_name}")
        assert run("stream client_status --store", "--inbox", f"{tmp_path}/inbox") == 0
    assert (
        run(
            "sql --store --output",
            "SELECT full_name, status FROM client_status ORDER BY 1",
        )
        == 0
    )
    assert read_report(tmp_path / "output")[1:] == [
        ["A", "customer"],
        ["B", "lead"],
        ["C", "customer"],
    ]


def test_check_exports_reports_data_quality_issues(run, tmp_path):
    write_files(
        tmp_path / "exports",
        {"estimates/april again.csv": FILES["estimates/2025-4.csv"] + "Bo,2,\n"},
    )
    assert run("check-exports --exports --output --date-formats d.M.yyyy") == 0
    months, malformed, duplicates, headers = (
        read_report(tmp_path / "output" / name)[1:]
        for name in ("months", "malformed_records", "repeated_records", "headers")
    )
    assert [row[-1] for row in months] == [
        "repeated",
        "missing",
        "missing",
        "ok",
        "ok",
        "ok",
    ]
    assert [row[1:] for row in malformed] == [
        ["estimates/2025-4 (1).csv", "3", "1", "Ann"]
    ]
    assert duplicates == [
        ["estimates", "estimates/april again.csv", "estimates/2025-4.csv", "1", "2"]
    ]
    assert [row[3] for row in headers if row[3]] == ["Customer"]


def test_runs_named_query(run, tmp_path, sample_dir):
    assert run("query invoice_value_year_grid --output", "--data", sample_dir) == 0
    assert read_report(tmp_path / "output")[0][:2] == ["year", "value_jan"]


@pytest.mark.parametrize(
    "command", ["first-load --exports --store --strict", "contacts --store --output"]
)
def test_invalid_input_logs_error_and_writes_nothing(run, tmp_path, caplog, command):
    assert run(command) == 1
    assert caplog.records[-1].levelname == "ERROR"
    assert [path.name for path in tmp_path.iterdir()] == ["exports"]


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert f"usage: tallybook {command}" in capsys.readouterr().out


def test_stage_reload_diff_and_undo(run, store):
    assert run("stage-files --exports --store --strict") == 1
    assert run("stage-files --exports --store") == 0
    assert (
        run(
            "reload-files invoices/2025-6.csv --exports --store --date 2025-07-11 --date-formats d.M.yyyy"
        )
        == 0
    )
    assert (
        run(
            "client-changes clients/clients.csv clients/2025/Clients.csv --exports --store"
        )
        == 0
    )
    assert collect_sorted_rows(store.read("client_changes"), "change", "full_name") == [
        ("added", "Bo")
    ]
    assert run("undo 2025-07-11 --store") == 0
    assert (store.read("invoices").count(), store.read("undone_invoices").count()) == (
        0,
        1,
    )
