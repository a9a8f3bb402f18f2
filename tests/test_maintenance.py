"""Tests that store maintenance operations are idempotent and recover from crashes without data loss."""

from collections import Counter
from datetime import date

import pytest

from tallybook.functions.months import Month
from tallybook.operators.monthly import invoice_totals
from tallybook.plans import maintenance
from tallybook.plans.options import LoadOptions
from tallybook.plans.undo import undo_load
from tallybook.schemas import INVOICES, MAIN_TABLES
from tallybook.sources.tables import DataFolder
from tests.support import (
    CrashBeforeCommitStore,
    SimulatedCrash,
    snapshot_store,
    collect_sorted_rows,
    connect_duckdb,
    table,
    collect_sorted_values,
)

OPTIONS = LoadOptions(date(2025, 11, 3))


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture
def store(data):
    return data.working_copy(*MAIN_TABLES)


def test_backfill_returns_row_count_and_is_idempotent(store, awkward_dir):
    count_query = "SELECT count(*) FROM stored_clients WHERE CAST(ingested_time AS DATE) = DATE '2025-07-11'"
    assert [
        (maintenance.backfill_join_dates(store, date(2025, 7, 11)),)
    ] == connect_duckdb(awkward_dir).sql(count_query).fetchall()
    after_first_run = collect_sorted_rows(store.read("clients"))
    maintenance.backfill_join_dates(store, date(2025, 7, 11))
    assert collect_sorted_rows(store.read("clients")) == after_first_run


def test_snapshot_upsert_is_idempotent(store, data):
    maintenance.upsert_snapshot(store, data.snapshot, OPTIONS)
    after_first_run = collect_sorted_rows(store.read("clients"))
    rerun_df = maintenance.upsert_snapshot(
        store, data.snapshot, LoadOptions(date(2026, 1, 1))
    )
    assert set(collect_sorted_values(rerun_df, "change")) == {"unchanged"}
    assert collect_sorted_rows(store.read("clients")) == after_first_run


def test_export_merge_is_idempotent_for_invoices_and_quarantine(store, data):
    maintenance.merge_reexported(store, data.export(INVOICES), OPTIONS)
    after_first_run = snapshot_store(store)
    assert {row.outcome for row in after_first_run["rejected_invoices"]} == {
        "no_number",
        "unreadable",
    }
    maintenance.merge_reexported(store, data.export(INVOICES), OPTIONS)
    assert snapshot_store(store) == after_first_run


def test_consolidation_recovers_from_crash_without_losing_or_duplicating_documents(
    store,
):
    def count_rows_ignoring_names(table_name):
        return Counter(store.read(table_name).drop("full_name").collect())

    counts_before = {
        name: count_rows_ignoring_names(name) for name in ("estimates", "invoices")
    }
    with pytest.raises(SimulatedCrash):
        maintenance.consolidate_names(CrashBeforeCommitStore(store, "invoices"))
    old_names = set(
        collect_sorted_values(maintenance.consolidate_names(store), "old_name")
    )

    assert old_names and not any(
        old_names & set(collect_sorted_values(store.read(name), "full_name"))
        for name in MAIN_TABLES
    )
    assert {
        name: count_rows_ignoring_names(name) for name in counts_before
    } == counts_before
    folders_before = [store.folders_in_use(name) for name in MAIN_TABLES]
    assert maintenance.consolidate_names(store).isEmpty()
    assert [store.folders_in_use(name) for name in MAIN_TABLES] == folders_before


def test_totals_refresh_applies_each_file_once_without_invoices_table(data):
    store = data.working_copy()
    store.rewrite(maintenance.MONTHLY_TOTALS, invoice_totals(data.invoices))

    def refresh(month):
        return collect_sorted_rows(
            maintenance.refresh_monthly_totals(
                store, data.export(INVOICES), Month(2025, month)
            )
        )

    july_totals = refresh(7)
    assert refresh(7) == july_totals
    august_totals = refresh(8)
    assert refresh(7) == august_totals
    assert (
        sum(row[1] for row in august_totals)
        == sum(row[3] for row in july_totals)
        > data.invoices.count()
    )


def test_undo_recovers_from_crash_and_keeps_clients_referenced_by_other_loads(
    spark, data
):
    store = data.working_copy()
    undo_date = date(2025, 7, 22)
    other_date = date(2025, 7, 1)
    tables = {
        "clients": [
            ("needed", undo_date),
            ("twice", undo_date),
            ("twice", other_date),
            ("only here", undo_date),
        ],
        "estimates": [
            ("needed", None),
            ("only here", undo_date),
            ("only here", undo_date),
        ],
        "invoices": [("twice", other_date), ("needed", undo_date)],
    }
    for name, rows in tables.items():
        records = [
            {"full_name": full_name, "ingested_date": day} for full_name, day in rows
        ]
        store.append(name, table(spark, f"stored_{name}", records), ["load"])
    with pytest.raises(SimulatedCrash):
        undo_load(CrashBeforeCommitStore(store, "estimates"), undo_date)
    assert store.read("clients").count() == 4

    actions = collect_sorted_rows(
        undo_load(store, undo_date), "target", "action", "full_name"
    )
    assert [row for row in actions if row[1] == "kept"] == [
        ("clients", "kept", "needed")
    ] and len(actions) == 6
    remaining_names = {
        name: collect_sorted_values(store.read(name), "full_name") for name in tables
    }
    assert remaining_names == {
        "clients": ["needed", "twice"],
        "estimates": ["needed"],
        "invoices": ["twice"],
    }
    folders_before = [store.folders_in_use(name) for name in store.tables()]
    assert (
        collect_sorted_rows(
            undo_load(store, undo_date), "target", "action", "full_name"
        )
        == actions
    )
    assert [store.folders_in_use(name) for name in store.tables()] == folders_before
