"""Unit tests for the business rules, with hand-computed expected results. All names and addresses are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallybook.operators import (
    conform,
    contacts,
    merges,
    monthly,
    rankings,
    reconcile,
    versions,
)
from tallybook.schemas import ESTIMATES
from tallybook.sources.local_rows import create_local_df
from tests.support import collect_sorted_rows, table, collect_sorted_values


def make_table_with_names(spark, table_name, full_names):
    return table(
        spark, table_name, [{"full_name": full_name} for full_name in full_names]
    )


class TestConforming:
    def test_maps_either_tax_header_and_fills_missing_columns_with_null(self, spark):
        raw_df = create_local_df(
            spark,
            [("1", None), (None, "2"), ("3", "bad")],
            "`Tax` string, `Sales tax` string",
        )
        typed_df = conform.conform_documents(
            conform.map_estimate_columns(raw_df), ESTIMATES
        )
        assert collect_sorted_rows(typed_df, "tax", "total", "unreadable") == [
            (tax, None, False) for tax in (1, 2, 3)
        ]

    def test_splits_documents_into_valid_and_rejected_rows(self, spark):
        valid_df, rejected_df = conform.split_blank_names(
            make_table_with_names(spark, "invoice_export", ["Ann", " ; ", None])
        )
        assert collect_sorted_values(valid_df, "full_name") == ["Ann"]
        assert collect_sorted_rows(rejected_df, "full_name", "reason") == [
            (None, "null"),
            (" ; ", "blank"),
        ]

    def test_cleaning_functions_differ_in_column_scope_and_trimming(self, spark):
        snapshot = table(
            spark, "client_export", [{"city": "Elm;", "phone_other": "1;"}]
        )
        assert collect_sorted_rows(
            conform.clean_all_strings(snapshot), "city", "phone_other"
        ) == [("Elm ", "1 ")]
        assert collect_sorted_rows(
            conform.clean_columns(snapshot), "city", "phone_other"
        ) == [("Elm", "1;")]

    def test_filters_batch_by_load_date(self, spark):
        batch_df = conform.add_load_timestamps(
            make_table_with_names(spark, "stored_clients", ["Ann"]), date(2025, 7, 11)
        )
        assert [
            conform.filter_batch(batch_df, date(2025, 7, day)).count()
            for day in (10, 11, 12)
        ] == [0, 1, 0]


class TestContacts:
    @pytest.fixture
    def tables(self, spark):
        emails = {
            "Ann": "home@x",
            "Bo": "home@x",
            "Cy": "home@x",
            "Di": "di@x",
            "Ed": None,
            None: "di@x",
        }
        clients = table(
            spark,
            "stored_clients",
            [{"full_name": n, "email_address": e} for n, e in emails.items()] * 2,
        )
        estimates = make_table_with_names(
            spark, "stored_estimates", ["Ann", "Bo", "Ed", None]
        )
        return (
            clients,
            estimates,
            make_table_with_names(spark, "stored_invoices", ["Ann", "Cy", None]),
        )

    def test_each_list_deduplicates_by_email_keeping_first_sorted_name(self, tables):
        clients, _, invoices = tables
        assert collect_sorted_rows(contacts.customer_contacts(clients, invoices)) == [
            ("Ann", "home@x")
        ]
        assert collect_sorted_rows(contacts.lead_contacts(*tables)) == [
            ("Bo", "home@x")
        ]
        assert collect_sorted_rows(contacts.all_contacts(clients)) == [
            ("Ann", "home@x"),
            ("Di", "di@x"),
        ]

    def test_distinct_contacts_keep_every_name(self, tables):
        assert collect_sorted_values(
            contacts.distinct_contacts(tables[0]), "full_name"
        ) == [None, "Ann", "Bo", "Cy", "Di"]

    def test_data_quality_lists_keep_duplicates(self, tables):
        assert collect_sorted_values(
            contacts.missing_email_clients(tables[0]), "full_name"
        ) == ["Ed", "Ed"]


class TestReconciling:
    @pytest.fixture
    def snapshot(self, spark):
        rows = [("Ann", "1"), ("Bo", "9"), ("Bo", "10"), ("Cy", "3"), ("O'Neil", "4")]
        return table(
            spark,
            "client_export",
            [{"full_name": name, "client_id": client_id} for name, client_id in rows],
        )

    @pytest.fixture
    def tables(self, spark, snapshot):
        estimates = make_table_with_names(
            spark, "estimate_export", ["Ann", "Bo", "Bo", "ANN", "Zed", "O'Neil"]
        )
        return (
            estimates,
            make_table_with_names(spark, "stored_clients", ["Ann", "O Neil"]),
            snapshot,
        )

    def test_finds_first_latest_and_duplicate_client_versions(self, snapshot):
        assert ("Bo", 10) in collect_sorted_rows(
            versions.get_latest_client_versions(snapshot), "full_name", "client_id"
        )
        assert ("Bo", "9") in collect_sorted_rows(
            versions.get_first_client_versions(snapshot), "full_name", "client_id"
        )
        assert collect_sorted_values(
            versions.find_duplicate_name_clients(snapshot), "row_pos"
        ) == [2, 3]

    def test_new_names_are_either_insertable_or_orphans(self, tables):
        assert collect_sorted_values(reconcile.new_names(*tables[:2]), "full_name") == [
            "ANN",
            "Bo",
            "Zed",
        ]
        assert collect_sorted_values(
            reconcile.insertable_names(*tables), "full_name"
        ) == ["Bo"]
        assert collect_sorted_values(reconcile.orphan_names(*tables), "full_name") == [
            "ANN",
            "Zed",
        ]
        assert collect_sorted_values(
            reconcile.orphan_estimates(tables[0], reconcile.orphan_names(*tables)),
            "row_pos",
        ) == [4, 5]

    def test_case_mismatches(self, tables):
        mismatches_df = reconcile.case_mismatches(
            reconcile.new_names(*tables[:2]), reconcile.known_names(*tables[1:])
        )
        assert collect_sorted_rows(mismatches_df) == [
            ("ANN", False, 1, "Ann"),
            ("Bo", True, 1, None),
        ]

    def test_backfill_overwrites_with_null_and_skips_other_load_dates(self, spark):
        load_times = {
            "Ann": datetime(2025, 7, 11, 9),
            "Bo": datetime(2025, 7, 11),
            "Cy": datetime(2025, 7, 12),
            "Di": None,
        }
        old_join_date = date(2020, 1, 1)
        clients = [
            {"full_name": name, "ingested_time": time, "join_date": old_join_date}
            for name, time in load_times.items()
        ]
        issue_years = [("Ann", 2024), ("Ann", 2023), ("Cy", 2019), ("Di", 2019)]
        estimates = [
            {"full_name": name, "date_issued": date(year, 1, 2)}
            for name, year in issue_years
        ]
        updated_df = merges.backfill_join_date(
            table(spark, "stored_clients", clients),
            table(spark, "stored_estimates", estimates),
            date(2025, 7, 11),
        )
        assert dict(collect_sorted_rows(updated_df, "full_name", "join_date")) == {
            "Ann": date(2023, 1, 2),
            "Bo": None,
            "Cy": old_join_date,
            "Di": old_join_date,
        }


class TestReports:
    @pytest.fixture
    def invoices(self, spark):
        monthly_totals = {
            1: {"A": 100, "B": 100, "C": 0, "D": -20},
            3: {"A": 500, "B": 30, "C": 10},
        }
        rows = [
            {
                "full_name": name,
                "total": Decimal(total),
                "date_issued": date(2025, month, 9),
            }
            for month, totals_by_name in monthly_totals.items()
            for name, total in totals_by_name.items()
        ]
        return table(spark, "stored_invoices", rows)

    @pytest.fixture
    def client_months(self, spark, invoices):
        return rankings.client_month_value(
            invoices, make_table_with_names(spark, "stored_clients", "ABCD")
        )

    def test_overall_rankings_fill_remaining_positions_from_later_months(
        self, client_months
    ):
        top_df = rankings.top_clients(client_months)
        bottom_df = rankings.bottom_clients(client_months)
        assert (
            "".join(
                name for _, name in collect_sorted_rows(top_df, "position", "full_name")
            )
            == "ABCDA"
        )
        assert (
            "".join(
                name
                for _, name in collect_sorted_rows(bottom_df, "position", "full_name")
            )
            == "ABCBA"
        )
        assert collect_sorted_rows(rankings.ranked_value_per_month(top_df)) == [
            ("2025-01", 180),
            ("2025-03", 500),
        ]

    def test_monthly_ranking_is_partitioned_by_month(self, client_months):
        ranked_df = rankings.rank_clients_per_month(client_months, size=2)
        assert "".join(row[2] for row in collect_sorted_rows(ranked_df)) == "ABAB"

    def test_invoice_is_counted_once_per_matching_client_row(self, spark, invoices):
        clients = make_table_with_names(spark, "stored_clients", "BBD")
        assert collect_sorted_values(
            rankings.join_client_counts(invoices, clients), "client_rows"
        ) == [1, 2, 2]
        assert collect_sorted_values(
            rankings.client_month_value(invoices, clients), "total_value"
        ) == [-20, 60, 200]

    def test_grid_zero_fills_missing_months_and_masks_future_months(self, invoices):
        grid_df = monthly.year_month_grid(
            monthly.invoice_value_per_month(invoices), "total_invoices", [2024, 2025]
        )
        assert [row[2] for row in collect_sorted_rows(grid_df)] == [
            180,
            0,
            540,
            *[0] * 9,
        ]
        masked_df = monthly.mask_open_year(grid_df, date(2025, 6, 30))
        assert [row[2] for row in collect_sorted_rows(masked_df)] == [
            180,
            0,
            540,
            0,
            0,
            0,
            *[None] * 6,
        ]
        assert [
            row[2]
            for row in collect_sorted_rows(
                monthly.mask_open_year(grid_df, date(2024, 6, 30))
            )
        ] == [None] * 12
