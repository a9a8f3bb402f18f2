"""Maintenance jobs that correct stored data. Each table rewrite is atomic, and the jobs are idempotent."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.months import Month, file_batch_id, in_file
from tallybook.functions.values import sum_or_zero
from tallybook.operators import merges, monthly
from tallybook.operators.combine import union_all
from tallybook.operators.conform import (
    cast_columns,
    conform_documents,
    filter_batch,
    keep_raw_values,
    add_load_timestamps,
)
from tallybook.operators.reconcile import UNKNOWN_CLIENT, UNREADABLE, distinct_names
from tallybook.operators.versions import get_current_clients
from tallybook.plans.options import LoadOptions
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized
from tallybook.schemas import (
    DOCUMENT_KINDS,
    INVOICES,
    LINEAGE_COLUMNS,
    MERGED,
    DocumentKind,
)
from tallybook.sources.store import Store, count_rows_per_batch

log = logging.getLogger(__name__)

MONTHLY_TOTALS = "monthly_totals"


def backfill_join_dates(store: Store, load_date: date) -> int:
    """Backfill join dates from estimates for clients loaded on `load_date`. Returns the number of clients selected."""
    batch_counts = count_rows_per_batch(filter_batch(store.read("clients"), load_date))
    backfill = partial(
        merges.backfill_join_date,
        estimates=store.read("estimates"),
        load_date=load_date,
    )
    store.update("clients", backfill, batch_counts)
    client_count = sum(batch_counts.values())
    log.info("Set the join date of %d clients loaded on %s", client_count, load_date)
    return client_count


def upsert_snapshot(
    store: Store, snapshot_df: DataFrame, options: LoadOptions
) -> DataFrame:
    """Upsert the latest version of each snapshot client into the store. Returns the table with each row's `change`."""
    current_df = materialized(
        get_current_clients(snapshot_df, options.cleaned_fields), "clients"
    )
    store.rewrite(
        "clients",
        merges.upsert_clients(store.read("clients"), current_df, options.load_date),
    )
    return store.last_written("clients")


def merge_reexported(
    store: Store,
    export_df: DataFrame,
    options: LoadOptions,
    kind: DocumentKind = INVOICES,
) -> DataFrame:
    """Upsert exported documents into the store by document number. Returns the table with each row's `change`.

    Rows with a missing number or an unparseable value are quarantined, replacing any that a previous merge rejected
    from the same file. Client references are not validated. Only batches containing one of the numbers are rewritten,
    and subsequent loads skip these numbers.
    """
    outcome = F.when(F.isnull(kind.number), "no_number").when(
        F.col(UNREADABLE), UNREADABLE
    )
    validated_df = conform_documents(
        keep_raw_values(export_df, kind), kind, options.date_formats
    )
    validated_df = validated_df.withColumns(
        {"outcome": outcome, "raw": F.when(outcome.isNotNull(), F.col("raw"))}
    )
    staged_df = materialized(
        validated_df.withColumn(
            "batch_id", F.concat_ws("-", F.lit(MERGED), file_batch_id())
        ),
        "export",
    )
    source_batches = count_rows_per_batch(staged_df)
    latest_df = merges.get_latest_per_number(
        staged_df.filter(F.isnull("outcome")).drop("raw", "outcome", UNREADABLE), kind
    )
    latest_df = materialized(
        add_load_timestamps(latest_df, options.load_date), "winners"
    )

    stored_df = store.read(kind.name)
    affected_batches = {
        *source_batches,
        *count_rows_per_batch(
            lookup_join(
                stored_df, latest_df.select(kind.number), kind.number, "left_semi"
            )
        ),
    }
    write_tasks = [
        partial(
            store.update,
            kind.name,
            partial(merges.upsert_documents, winners=latest_df, kind=kind),
            affected_batches,
        ),
        partial(
            store.replace_batches,
            kind.quarantine,
            staged_df.filter(F.isnotnull("outcome")).drop(UNREADABLE),
            source_batches,
        ),
    ]
    run_concurrently(store.spark, write_tasks)
    if None in affected_batches:
        return store.last_written(kind.name)
    unaffected_df = stored_df.filter(
        F.isnull("batch_id") | ~F.col("batch_id").isin(*affected_batches)
    )
    unaffected_df = unaffected_df.withColumn("change", F.lit("kept"))
    return (
        union_all([unaffected_df, store.last_written(kind.name)])
        if affected_batches
        else unaffected_df
    )


def consolidate_names(store: Store) -> DataFrame:
    """Merge clients whose names differ only in case or whitespace. Returns reassigned document counts per old name.

    Documents are reassigned before the old clients are deleted, so no document is ever orphaned and a rerun after
    an interruption finds the same variants.
    """
    clients_df = store.read("clients")
    variants_df = materialized(merges.find_name_variants(clients_df), "variants")
    original_tables = {kind.name: store.read(kind.name) for kind in DOCUMENT_KINDS}
    if not variants_df.isEmpty():
        write_tasks = [
            partial(store.rewrite, table, merges.rename_documents(df, variants_df))
            for table, df in original_tables.items()
        ]
        run_concurrently(store.spark, write_tasks)
        store.rewrite(
            "clients", lookup_join(clients_df, variants_df, "full_name", "left_anti")
        )

    document_dfs = [
        df.select("full_name", F.lit(1).alias(f"{table}_moved"))
        for table, df in original_tables.items()
    ]
    count_exprs = [
        F.count(f"{table}_moved").alias(f"{table}_moved") for table in original_tables
    ]
    moved_counts_df = variants_df.join(
        union_all(document_dfs).groupBy("full_name").agg(*count_exprs),
        "full_name",
        "left",
    )
    return moved_counts_df.fillna(0).withColumnRenamed("full_name", "old_name")


def remove_duplicate_loads(store: Store, kind: DocumentKind) -> DataFrame:
    """Deduplicate documents loaded more than once. Returns the row count and value removed per issue month.

    Only batches containing a duplicated document are rewritten.
    """
    stored_df = store.read(kind.name)
    duplicate_numbers_df = materialized(
        merges.find_duplicate_numbers(stored_df, kind), "doubled"
    )
    candidates_df = materialized(
        lookup_join(stored_df, duplicate_numbers_df, kind.number, "left_semi"),
        "suspects",
    )
    deduplicated_df = materialized(
        merges.deduplicate_documents(candidates_df, kind), "survivors"
    )

    def remove_duplicates(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, duplicate_numbers_df, kind.number, "left_anti"
        ).unionByName(deduplicated_df.drop("copies"))

    store.update(kind.name, remove_duplicates, count_rows_per_batch(candidates_df))
    extra_copies = F.col("copies") - 1
    return monthly.aggregate_by_month(
        deduplicated_df.filter(F.col("copies") > 1),
        "date_issued",
        F.sum(extra_copies).alias("rows_removed"),
        sum_or_zero(F.col("total") * extra_copies).alias("value_removed"),
    )


def release_quarantined(
    store: Store, kind: DocumentKind, options: LoadOptions
) -> DataFrame:
    """Load and return the quarantined documents whose missing client now exists.

    Rows are appended before they are removed from quarantine. Rows already in their batch are not appended again.
    """
    quarantine_df = store.read(kind.quarantine)
    unmatched_df = quarantine_df.filter(F.col("outcome") == UNKNOWN_CLIENT).select(
        *kind.fields, *LINEAGE_COLUMNS
    )
    matched_df = materialized(
        lookup_join(
            unmatched_df,
            distinct_names(store.read("clients")),
            "full_name",
            "left_semi",
        ),
        "released",
    )
    if batches := count_rows_per_batch(matched_df):
        join_keys = ["batch_id", "file_year", "file_month", "row_pos"]
        to_append_df = matched_df.join(
            store.read(kind.name, batches), join_keys, "left_anti"
        )
        store.append(
            kind.name, add_load_timestamps(to_append_df, options.load_date), batches
        )
        store.update(
            kind.quarantine,
            lambda rejected_df: rejected_df.join(matched_df, join_keys, "left_anti"),
            batches,
        )
    return matched_df


def save_monthly_totals(store: Store) -> None:
    """Save totals per issue month for all stored invoices, and mark the batches loaded so far as applied."""
    invoices_df = store.read("invoices")
    totals_df = monthly.add_to_totals(
        monthly.invoice_totals(invoices_df), invoices_df.limit(0)
    )
    store.rewrite(MONTHLY_TOTALS, totals_df, store.batches("invoices"))


def refresh_monthly_totals(
    store: Store, export_df: DataFrame, month: Month
) -> DataFrame:
    """Incrementally add one exported file to the saved totals and return them, without reading stored invoices.

    The totals and the file's batch ID are written in one commit, so no file is ever counted twice.
    """
    if str(month) not in store.batches(MONTHLY_TOTALS):
        typed_df = cast_columns(
            export_df.filter(in_file(month)), ["total", "date_issued"]
        )
        totals_df = store.read(MONTHLY_TOTALS).select(
            "month", "invoices_count", "total_invoices"
        )
        store.rewrite(
            MONTHLY_TOTALS,
            monthly.add_to_totals(totals_df, typed_df.filter(~F.col(UNREADABLE))),
            [str(month)],
        )
    return store.read(MONTHLY_TOTALS)
