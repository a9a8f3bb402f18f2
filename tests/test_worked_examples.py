"""Tests for audit and analytics queries on small synthetic datasets, with hand-computed expected results."""

from datetime import date, datetime

import pytest

from tallybook.queries import audits, contacts, sales
from tests.awkward_data import write_data_folder
from tests.support import collect_sorted_rows

JAN, FEB, MAR = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on input tables, each given as a string of space-separated column names followed by its rows."""

    def run_query(query, **tables):
        records_by_table = {
            name: [dict(zip(columns.split(), row)) for row in rows]
            for name, (columns, *rows) in tables.items()
        }
        return collect_sorted_rows(
            query(spark, write_data_folder(tmp_path, records_by_table))
        )

    return run_query


def test_overlap_audit_only_considers_initial_load_files(run):
    paths = [
        "2024-3.csv",
        "2024-3 (1).csv",
        "2024-3.csv.bak",
        "2025/2025-7.csv",
        "skipped.csv",
    ]
    files = [
        (file_id, f"estimates/{path}", "Client Name,Total")
        for file_id, path in enumerate(paths)
    ]
    records = [(i, i, "Ann,1") for i in range(5)] + [(5, 1, "Bo,2"), (6, 4, "Cy,TBD")]
    actual = run(
        audits.overlapping_export_files,
        export_files=["file_id file_path header_line", *files],
        export_records=["record_pos file_id record_text", *records],
    )
    assert actual == [
        ("estimates", "estimates/2024-3 (1).csv", "estimates/2024-3.csv", 1, 2)
    ]


def test_stale_join_dates_only_include_clients_eligible_for_backfill(run):
    load_time = datetime(2025, 7, 11)
    clients = [
        ("fill", None, load_time),
        ("move", FEB, load_time),
        ("clear", JAN, load_time),
        ("right", JAN, load_time),
    ]
    actual = run(
        audits.stale_join_dates,
        stored_clients=[
            "full_name join_date ingested_time",
            *clients,
            ("unreached", None, None),
        ],
        stored_estimates=[
            "full_name date_issued",
            *[(name, JAN) for name in ("fill", "move", "right", "unreached")],
        ],
    )
    assert actual == [(load_time.date(), 4, 1, 1, 1)]


def test_retention_counts_each_returning_customer_once(run):
    invoices = [
        ("Ann", date(2023, 5, 1), 1),
        ("Bo", date(2023, 6, 1), 2),
        ("Ann", JAN, 4),
        ("Ann", FEB, 8),
    ]
    actual = run(
        sales.customer_retention,
        stored_invoices=["full_name date_issued total", *invoices, ("Cy", JAN, None)],
    )
    assert actual == [(2023, 0, 2, 3, 1.0), (2023, 2, 1, 12, 0.5), (2025, 0, 1, 0, 1.0)]


def test_lateness_is_measured_in_months_across_year_boundaries(run):
    issue_dates = ["1/31/2025", "2025-01-02", "2/1/2025", "11/30/2024", "TBD"]
    rows = [(2025, 1, issue_date, "10") for issue_date in issue_dates]
    actual = run(
        audits.late_document_profile,
        invoice_export=["file_year file_month date_issued total", *rows],
    )
    assert actual == [
        ("invoices", -1, 1, 10, 0.25),
        ("invoices", 0, 2, 20, 0.75),
        ("invoices", 2, 1, 10, 1.0),
    ]


def test_stored_invoice_is_compared_with_latest_parseable_export(run):
    exported_rows = [
        ("1", 2025, 1, "6"),
        ("1", 2025, 2, "7"),
        ("1", 2025, 3, "TBD"),
        ("2", 2025, 1, "$5"),
    ]
    actual = run(
        audits.reexported_invoice_changes,
        stored_invoices=["invoice_number total", ("1", 5), ("2", 5), ("3", 5)],
        invoice_export=["invoice_number file_year file_month total", *exported_rows],
    )
    assert actual == [("1", "total", "5.00", "7.00")]


def test_email_is_flagged_as_broken_by_cleaning_only_if_its_source_was_valid(run):
    actual = run(
        contacts.emails_broken_by_cleaning,
        stored_clients=[
            "full_name email_address",
            ("Ann", "a b@x.example"),
            ("Bo", "a b@x.example"),
        ],
        client_export=[
            "full_name email_address",
            ("Ann", "a_b@x.example"),
            ("Bo", "a b@x.example"),
        ],
    )
    assert actual == [("Ann", "a b@x.example", "a_b@x.example")]


def test_invoice_matches_latest_estimate_as_of_issue_date(run):
    estimates = [
        ("old", "Ann", date(2024, 1, 1)),
        ("right", "Ann", JAN),
        ("later", "Ann", MAR),
        ("other", "Cy", FEB),
    ]
    actual = run(
        sales.invoice_to_estimate_match,
        stored_estimates=["estimate_number full_name date_issued", *estimates],
        stored_invoices=[
            "invoice_number full_name date_issued",
            ("1", "Ann", FEB),
            ("2", "Bo", FEB),
        ],
    )
    assert [(row[0], row[4], row[7]) for row in actual] == [
        ("1", "right", 31),
        ("2", None, None),
    ]


def test_reconciliation_is_bidirectional_and_limited_to_audited_months(run):
    stored_rows = [
        ("same", 1, FEB),
        *[("twice", 1, JAN)] * 2,
        ("other", 2, JAN),
        ("lost", 1, JAN),
        ("x", 1, FEB),
    ]
    exported_rows = [
        (number, "1", 2025, 1) for number in ("same", "twice", "other", "new")
    ] + [("y", "1", 2025, 7)]
    actual = run(
        audits.reconcile_loaded_months,
        stored_invoices=["invoice_number total date_created", *stored_rows],
        invoice_export=["invoice_number total file_year file_month", *exported_rows],
    )
    assert [(row[1], row[-1]) for row in actual] == [
        ("lost", "not_exported"),
        ("new", "not_stored"),
        ("other", "total_differs"),
        ("same", "matched"),
        ("twice", "count_differs"),
    ]
