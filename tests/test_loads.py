"""Tests for load outputs, reruns, crash recovery and strict mode. All input files are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tallybook.errors import LoadValidationError
from tallybook.functions.months import Month
from tallybook.operators.reconcile import find_foreign_key_violations
from tallybook.plans import audits, first_load, maintenance, month_end, monthly_load
from tallybook.plans.change_feed import derive_change_feed
from tallybook.plans.delivery import Delivery
from tallybook.plans.document_load import load_documents_month
from tallybook.plans.options import LoadOptions
from tallybook.schemas import CLEANED_CLIENT_FIELDS, ESTIMATES, INVOICES, LOAD_COUNTERS
from tallybook.sources.export_folder import ExportFolder
from tallybook.sources.store import Store
from tests.support import (
    CrashBeforeCommitStore,
    SimulatedCrash,
    snapshot_store,
    read_report,
    collect_sorted_rows,
    table,
    collect_sorted_values,
    write_files,
)

JULY = Month(2025, 7)
OPTIONS = LoadOptions.on("2025_08_26")
STRICT_OPTIONS = replace(OPTIONS, strict=True)

CLIENT_CSV_HEADER = "Name,Email Address,Zip / Postal Code,**(Do not edit) Client ID\n"
HISTORY_FILES = {
    "clients/clients.csv": CLIENT_CSV_HEADER
    + "Ann,ann@x.example,01234,1\nAnn;,later@x.example,,2\nBroken,record\n",
    "estimates/2023-1.csv": "Client Name,Total\nAnn,1\nStub,2\n;,TBD\n",
    "estimates/2023-2.csv": "Client Name,Total\nSkipped,3\nAnn,TBD\n",
    "invoices/2023-1.csv": "Client Name,Total\nStub,4\nOther,5\n",
    "invoices/2023-2.csv": "Client Name,Total\nSkipped,6\nAnn,7,8\n",
}
MONTHLY_FILES = {
    "clients/2025/Clients.csv": CLIENT_CSV_HEADER
    + "Bo,old@x.example,,9\nBo,b_o@x.example,,10\nCy,,,3\nAnn,,,4\nBroken\n",
    "estimates/2025/2025-7.csv": (
        "Estimate #,Client Name,Total,Date Created,Date Issued\n"
        "1,Bo,1,7/10/2025,6/1/2025\n2,Bo,TBD,7/9/2025,\n3,BO,3,,\n4,Zed,4,,\n5,,5,,\n6,Ann,6,,\n"
    ),
    "invoices/2025/2025-7.csv": "Invoice #\tClient Name\tTotal\n1\tAnn\t1,000\n2\tCy\t2\n",
}


@pytest.fixture
def folder(spark, tmp_path):
    """Return a factory that creates an export folder or updates its files."""
    return lambda files: ExportFolder(spark, write_files(tmp_path / "exports", files))


def assert_every_document_has_its_client(store):
    for name in ("estimates", "invoices"):
        assert find_foreign_key_violations(
            store.read(name), store.read("clients")
        ).isEmpty()


def is_untouched(store):
    return not Path(store.root.removeprefix("file:")).exists()


class TestFirstLoad:
    def test_writes_expected_tables_after_crash_and_restart(self, store, folder):
        exports = folder(HISTORY_FILES)
        with pytest.raises(SimulatedCrash):
            first_load.run_first_load(
                CrashBeforeCommitStore(store, "invoices"), exports, OPTIONS
            )
        assert_every_document_has_its_client(store)

        first_load.run_first_load(store, exports, OPTIONS)
        assert collect_sorted_rows(
            store.read("clients"), "full_name", "zip_postal_code", "source"
        ) == [
            ("Ann", "01234", None),
            ("Other", None, "upstream"),
            ("Stub", None, "upstream"),
        ]
        assert collect_sorted_values(store.read("dup_name_clients"), "client_id") == [
            1,
            2,
        ]
        assert [
            collect_sorted_values(store.read(name), "total")
            for name in ("estimates", "invoices")
        ] == [[1, 2], [4, 5]]
        assert collect_sorted_values(
            store.read("malformed_records"), "record_text"
        ) == ["Ann,7,8", "Broken,record"]
        assert collect_sorted_rows(
            store.read("rejected_estimates"), "outcome", "raw.full_name"
        ) == [
            ("no_name", ";"),
            ("unreadable", "Ann"),
        ]
        skipped_df = store.read("history_files").filter("skipped")
        assert collect_sorted_values(skipped_df, "file_path") == [
            "estimates/2023-2.csv",
            "invoices/2023-2.csv",
        ]

    def test_rerun_overwrites_accepted_files_and_preserves_rows_of_skipped_files(
        self, store, folder
    ):
        def load(**rows_by_file):
            files = {
                f"estimates/{name}.csv": f"Client Name,Total\n{rows}"
                for name, rows in rows_by_file.items()
            }
            first_load.load_documents_full(store, folder(files), ESTIMATES, OPTIONS)
            return collect_sorted_values(store.read("estimates"), "total")

        assert load(
            changed="A,1\n", spoilt="A,2\n", mended="A,TBD\n", emptied="A,9\n"
        ) == [1, 2, 9]
        assert load(changed="A,3\n", spoilt="A,TBD\n", mended="A,4\n", emptied="") == [
            2,
            3,
            4,
        ]
        assert collect_sorted_values(store.read("clients"), "full_name") == ["A"]

    @pytest.mark.parametrize("bad_file", ["clients/clients.csv", "invoices/2023-2.csv"])
    def test_strict_mode_writes_nothing_on_invalid_input(self, store, folder, bad_file):
        valid_files = {
            "clients/clients.csv": "Name\nAnn\n",
            "estimates/2023-1.csv": "Client Name\nAnn\n",
        }
        with pytest.raises(LoadValidationError, match=bad_file):
            first_load.run_first_load(
                store,
                folder(valid_files | {bad_file: HISTORY_FILES[bad_file]}),
                STRICT_OPTIONS,
            )
        assert is_untouched(store)

    def test_missing_snapshot_only_logs_warning(self, store, folder, caplog):
        first_load.load_clients_full(store, folder({}), OPTIONS)
        assert "clients/clients.csv" in caplog.text and is_untouched(store)


class TestMonthlyLoad:
    @pytest.fixture(scope="class")
    @staticmethod
    def loaded(spark, tmp_path_factory):
        """Return a store populated by one uninterrupted load."""
        root = tmp_path_factory.mktemp("loaded")
        store = Store(spark, str(root / "store"))
        monthly_load.run_month(
            store, ExportFolder(spark, write_files(root, MONTHLY_FILES)), JULY, OPTIONS
        )
        return store

    def test_new_clients_use_latest_version_and_earliest_join_date(self, loaded):
        assert collect_sorted_rows(
            loaded.read("clients"),
            "full_name",
            "email_address",
            "client_id",
            "join_date",
        ) == [
            ("Ann", None, 4, None),
            ("Bo", "b o@x.example", 10, date(2025, 7, 9)),
        ]

    def test_every_row_is_counted_and_loaded_or_quarantined(self, loaded):
        assert collect_sorted_values(loaded.read("estimates"), "estimate_number") == [
            "1",
            "5",
            "6",
        ]
        rejected = collect_sorted_rows(
            loaded.read("rejected_estimates"), "raw.total", "outcome"
        )
        assert rejected == [
            ("3", "unknown_client"),
            ("4", "unknown_client"),
            ("TBD", "unreadable"),
        ]
        assert collect_sorted_rows(
            loaded.read("load_counts"), "target", *LOAD_COUNTERS, "value_added"
        ) == [
            ("clients", 5, 2, 0, 1, 0),
            ("estimates", 6, 3, 3, 0, 12),
            ("invoices", 2, 1, 1, 0, 1000),
        ]

    def test_orphans_and_case_mismatches_are_reported(self, loaded):
        assert collect_sorted_values(
            loaded.read("orphan_estimates"), "estimate_number"
        ) == ["3", "4"]
        mismatches_df = loaded.read("case_mismatches").filter("NOT exact_match")
        assert collect_sorted_rows(mismatches_df, "full_name", "other_spelling") == [
            ("BO", "Bo")
        ]

    def test_missing_columns_are_recorded(self, loaded):
        missing_df = loaded.read("missing_columns").filter(
            "file_path = 'estimates/2025/2025-7.csv'"
        )
        assert collect_sorted_values(missing_df, "column_name") == ["subtotal", "tax"]

    @pytest.mark.parametrize(
        ("options", "path", "text", "reason"),
        [
            (
                OPTIONS,
                "invoices/2025/2025-7.csv",
                "Invoice #,Client Name\n1,Ann\n",
                "no known header",
            ),
            (
                STRICT_OPTIONS,
                "clients/2025/Clients.csv",
                "Name,Id\nAnn,1\n",
                "no header for .*client_id",
            ),
        ],
    )
    def test_invalid_header_is_rejected_before_any_write(
        self, store, folder, options, path, text, reason
    ):
        with pytest.raises(LoadValidationError, match=f"{path} has {reason}"):
            monthly_load.run_month(
                store, folder(MONTHLY_FILES | {path: text}), JULY, options
            )
        assert is_untouched(store)

    def test_catch_up_continues_past_incomplete_month_and_loads_late_file(
        self, store, folder, loaded
    ):
        late_path = "estimates/2025/2025-7.csv"
        august_files = {
            "estimates/2025/2025-8.csv": "Total\n8\n",
            "invoices/2025/2025-8.csv": "Total\n9\n",
        }
        files = {
            path: text for path, text in MONTHLY_FILES.items() if path != late_path
        } | august_files
        assert set(
            collect_sorted_values(
                monthly_load.run_new_months(store, folder(files), OPTIONS), "batch_id"
            )
        ) == {"2025-08"}
        monthly_load.run_new_months(
            store, folder({late_path: MONTHLY_FILES[late_path]}), OPTIONS
        )
        for name in ("clients", "estimates", "invoices", "load_counts"):
            assert collect_sorted_rows(
                store.read(name, ["2025-07"])
            ) == collect_sorted_rows(loaded.read(name))

    def test_completed_month_is_skipped_without_reading_files(self, loaded, folder):
        folders_before = loaded.folders_in_use("load_counts")
        assert monthly_load.run_month(loaded, folder({}), JULY, OPTIONS).count() == 3
        assert loaded.folders_in_use("load_counts") == folders_before

    @pytest.mark.parametrize(
        "fatal_table", ["clients", "rejected_estimates", "load_counts"]
    )
    def test_restart_after_crash_matches_uninterrupted_run(
        self, store, folder, loaded, fatal_table
    ):
        with pytest.raises(SimulatedCrash):
            monthly_load.run_month(
                CrashBeforeCommitStore(store, fatal_table),
                folder(MONTHLY_FILES),
                JULY,
                OPTIONS,
            )
        assert_every_document_has_its_client(store)
        monthly_load.run_month(store, folder(MONTHLY_FILES), JULY, OPTIONS)
        assert snapshot_store(store) == snapshot_store(loaded)

    def test_strict_mode_accepts_only_valid_files_and_reload_overwrites_rows(
        self, store, folder
    ):
        with pytest.raises(LoadValidationError, match="malformed"):
            monthly_load.run_month(store, folder(MONTHLY_FILES), JULY, STRICT_OPTIONS)
        corrected_files = {
            "clients/2025/Clients.csv": CLIENT_CSV_HEADER + "Ann,a_b@x.example,,1\n"
        }
        corrected_files["estimates/2025/2025-7.csv"] = (
            "Client Name,Date Created\nAnn,\n"
        )
        with pytest.raises(LoadValidationError, match="invoices.*unknown_client"):
            monthly_load.run_month(store, folder(corrected_files), JULY, STRICT_OPTIONS)
        assert is_untouched(store)

        raw_email_options = replace(
            STRICT_OPTIONS,
            cleaned_fields=tuple(set(CLEANED_CLIENT_FIELDS) - {"email_address"}),
        )
        for total in (1, 2):
            exports = folder(
                {"invoices/2025/2025-7.csv": f"Client Name\tTotal\nAnn\t{total}\n"}
            )
            monthly_load.run_month(store, exports, JULY, raw_email_options, reload=True)
            assert collect_sorted_values(store.read("invoices"), "total") == [total]
        assert collect_sorted_values(store.read("clients"), "email_address") == [
            "a_b@x.example"
        ]

    def test_document_load_is_idempotent(self, spark, store):
        export_df = table(
            spark, "invoice_export", [{"total": "1"}, {"total": "1"}, {"total": "TBD"}]
        )
        for _ in range(2):
            load_documents_month(store, INVOICES, export_df, ["2025-07"], OPTIONS)
        assert (
            store.read("invoices").count(),
            store.read("rejected_invoices").count(),
        ) == (2, 1)


class TestMergesBesideLoads:
    FILES = {
        "invoices/2023-1.csv": "Invoice #,Client Name,Total\n1,Ann,100\n2,Ann,200\n",
        "invoices/2023-2.csv": "Invoice #,Client Name,Total\n3,Ann,300\n",
    }

    @staticmethod
    def export(spark, month, *totals):
        rows = [
            {
                "file_year": 2023,
                "file_month": month,
                "invoice_number": n,
                "total": total,
            }
            for n, total in totals
        ]
        return table(spark, "invoice_export", rows)

    def test_loads_do_not_restore_invoices_replaced_by_merge(
        self, spark, store, folder
    ):
        first_load.load_documents_full(store, folder(self.FILES), INVOICES, OPTIONS)
        merged_df = maintenance.merge_reexported(
            store, self.export(spark, 1, ("1", "110"), ("7", "710")), OPTIONS
        )
        assert collect_sorted_values(merged_df, "change") == [
            "inserted",
            "kept",
            "kept",
            "replaced",
        ]
        assert collect_sorted_values(store.last_written("invoices"), "total") == [
            110,
            200,
            710,
        ]

        first_load.load_documents_full(store, folder({}), INVOICES, OPTIONS)
        january_df = self.export(spark, 1, ("7", "700"), ("8", "800"))
        for _ in ("load", "reload"):
            load_documents_month(
                store, INVOICES, january_df, ["2023-01"], STRICT_OPTIONS
            )
        assert collect_sorted_values(store.read("invoices"), "total") == [
            110,
            200,
            300,
            710,
            800,
        ]
        assert collect_sorted_rows(
            store.read("rejected_invoices"), "total", "outcome"
        ) == [(700, "merged")]

    def test_merge_quarantines_rows_per_file_regardless_of_run_date(self, spark, store):
        for month, day in ((1, 3), (2, 3), (2, 4)):
            options = LoadOptions(date(2025, 11, day))
            maintenance.merge_reexported(
                store, self.export(spark, month, ("1", "TBD")), options
            )
        assert collect_sorted_values(store.read("rejected_invoices"), "file_month") == [
            1,
            2,
        ]

    def test_corrections_rewrite_only_affected_files(self, store, folder):
        first_load.load_documents_full(store, folder(self.FILES), INVOICES, OPTIONS)
        assert (
            maintenance.remove_duplicate_loads(store, INVOICES).isEmpty()
            and len(store.folders_in_use("invoices")) == 1
        )

        files_with_duplicates = {
            "invoices/2023-2.csv": self.FILES["invoices/2023-2.csv"]
            + "3,Ann,300\n3,Ann,301\n"
        }
        first_load.reload_history_files(
            store, folder(files_with_duplicates), files_with_duplicates, OPTIONS
        )
        assert collect_sorted_values(store.last_written("invoices"), "total") == [
            300,
            300,
            301,
        ]
        assert collect_sorted_rows(
            maintenance.remove_duplicate_loads(store, INVOICES)
        ) == [(None, 1, 300)]
        assert collect_sorted_values(store.last_written("invoices"), "total") == [
            300,
            301,
        ]
        assert collect_sorted_values(store.read("invoices"), "total") == [
            100,
            200,
            300,
            301,
        ]


def test_change_feed_diffs_snapshots_by_client_id(store, folder):
    files = {
        "clients/clients.csv": CLIENT_CSV_HEADER
        + "Ann,,,1\nBo,,,2\nCy,,,3\nDi,,,4\nLater,,,1\nNobody,,,x\n",
        "clients/2025/Clients.csv": CLIENT_CSV_HEADER
        + "Ann;,,,01\nBob,,,2\nCy,,5,3\nEd,,,5\nBroken\n",
    }
    changes_df = derive_change_feed(store, folder(files), *files)
    assert collect_sorted_rows(
        changes_df, "client_id", "change", "old_name", "full_name"
    ) == [
        (2, "renamed", "Bo", "Bob"),
        (3, "changed", "Cy", "Cy"),
        (4, "removed", "Di", None),
        (5, "added", None, "Ed"),
    ]
    assert collect_sorted_values(store.read("client_changes_set_aside"), "reason") == [
        "malformed",
        "no_readable_id",
    ]


class TestCatchingUp:
    @pytest.fixture
    def exports(self, spark):
        """Return exports in which Bo is invoiced in July and August but has an estimate only in the latter."""

        def build_rows(*documents):
            return [
                {"file_year": 2025, "file_month": month, "full_name": name}
                for month, name in documents
            ]

        snapshot_df = table(
            spark, "client_export", [{"full_name": "Ann"}, {"full_name": "Bo"}]
        )
        return snapshot_df, {
            ESTIMATES: table(
                spark,
                "estimate_export",
                build_rows((6, "Bo"), (7, "Ann"), (8, "Bo"), (9, "Bo")),
            ),
            INVOICES: table(
                spark,
                "invoice_export",
                build_rows((7, "Bo"), (8, "Bo"), (9, "Ann"), (9, "Zed")),
            ),
        }

    def test_restart_does_not_match_invoices_to_clients_from_later_months(
        self, store, exports
    ):
        with pytest.raises(SimulatedCrash):
            monthly_load.catch_up(
                CrashBeforeCommitStore(store, "invoices"),
                *exports,
                Month(2025, 6),
                OPTIONS,
            )
        monthly_load.catch_up(store, *exports, Month(2025, 6), OPTIONS)
        assert collect_sorted_rows(store.read("clients"), "full_name", "batch_id") == [
            ("Ann", "2025-07"),
            ("Bo", "2025-08"),
        ]
        assert collect_sorted_values(store.read("rejected_invoices"), "row_pos") == [
            1,
            4,
        ]

        with pytest.raises(SimulatedCrash):
            maintenance.release_quarantined(
                CrashBeforeCommitStore(store, "rejected_invoices"), INVOICES, OPTIONS
            )
        assert [
            maintenance.release_quarantined(store, INVOICES, OPTIONS).count()
            for _ in range(2)
        ] == [1, 0]
        assert collect_sorted_values(store.read("invoices"), "row_pos") == [1, 2, 3]
        assert collect_sorted_values(store.read("rejected_invoices"), "row_pos") == [4]

    def test_only_incomplete_months_are_loaded(self, store, exports):
        monthly_load.MonthlyLoad(
            store, Delivery.from_tables(*exports, [JULY]), LoadOptions(date(2025, 8, 1))
        ).run()
        counts_df = monthly_load.catch_up(store, *exports, Month(2025, 6), OPTIONS)
        assert counts_df.count() == 9
        assert [
            day.day
            for _, day in collect_sorted_rows(
                store.read("estimates"), "batch_id", "ingested_date"
            )
        ] == [1, 26, 26]

    def test_audit_overwrites_only_audited_month(self, store, exports):
        for month in (JULY, Month(2025, 8), JULY):
            audits.audit_month(store, Delivery.from_tables(*exports, [month]))
        assert collect_sorted_rows(
            store.read("load_audit").groupBy("batch_id").count()
        ) == [("2025-07", 10), ("2025-08", 10)]


def test_month_end_close_publishes_updated_store_and_is_rerunnable(
    store, folder, tmp_path
):
    output_dir = tmp_path / "output"
    next_day_options = LoadOptions.on("2025_08_27")
    with pytest.raises(SimulatedCrash):
        month_end.close_month(
            CrashBeforeCommitStore(store, "load_counts"),
            folder(MONTHLY_FILES),
            JULY,
            OPTIONS,
            str(output_dir),
        )
    first, second = (
        collect_sorted_rows(
            month_end.close_month(
                store, folder({}), JULY, next_day_options, str(output_dir)
            )
        )
        for _ in range(2)
    )
    assert first == second
    assert {
        ("backfill", "clients", "rows_selected", 2),
        ("contacts", "email_issues", "rows_written", 1),
    } < set(first)
    assert read_report(output_dir / "reports/clients_per_month") == [
        ["month", "clients_joined"],
        ["2025-06", "1"],
    ]
    for pattern in ("[!_]*", "_replaced/*"):
        assert [
            len(list((output_dir / kind).glob(pattern)))
            for kind in ("contacts", "reports")
        ] == [6, 7]
