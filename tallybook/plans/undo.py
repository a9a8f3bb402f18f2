"""Roll back all rows loaded on a given date, moving them to the `undone_<table>` archive tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.combine import union_with_label, union_all
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized
from tallybook.schemas import DOCUMENT_KINDS, MAIN_TABLES
from tallybook.sources.store import Store, count_rows_per_batch


def undo_load(store: Store, load_date: date) -> DataFrame:
    """Archive and delete the rows loaded on `load_date`. Returns them with their `target` table and the `action` taken.

    A client is 'kept' if deleting it would orphan a document from another load. Rows are archived before they are
    'removed', and documents are deleted before clients, so the rollback is resumable and idempotent.
    """
    in_load = F.coalesce(F.to_date("ingested_time"), "ingested_date").eqNullSafe(
        F.lit(load_date)
    )
    is_client = F.col("target") == "clients"
    batch = f"undo-{load_date}"
    by_name = union_with_label(
        {table: store.read(table) for table in MAIN_TABLES}, "target"
    ).groupBy("full_name")
    is_referenced = F.bool_or(~is_client & ~in_load) & F.bool_and(
        F.when(is_client, in_load)
    )
    referenced_names_df = materialized(
        by_name.agg(is_referenced.alias("is_needed")).filter("is_needed"), "needed"
    )

    def mark_documents(documents_df: DataFrame) -> DataFrame:
        return documents_df.withColumn("goes", in_load)

    def mark_clients(clients_df: DataFrame) -> DataFrame:
        marked_df = lookup_join(
            clients_df, referenced_names_df, "full_name"
        ).withColumn("goes", in_load & F.isnull("is_needed"))
        return marked_df.drop("is_needed")

    run_concurrently(
        store.spark,
        [
            partial(_archive_rows, store, kind.name, mark_documents, batch)
            for kind in DOCUMENT_KINDS
        ],
    )
    _archive_rows(store, "clients", mark_clients, batch)

    removed_df = union_with_label(
        {table: store.read(f"undone_{table}", [batch]) for table in MAIN_TABLES},
        "target",
    )
    retained_df = union_with_label(
        {"clients": store.read("clients").filter(in_load)}, "target"
    )
    return union_all(
        [
            removed_df.withColumn("action", F.lit("removed")),
            retained_df.withColumn("action", F.lit("kept")),
        ]
    )


def _archive_rows(
    store: Store, table: str, mark: Callable[[DataFrame], DataFrame], batch: str
) -> None:
    """Archive and delete the rows for which `mark` sets the `goes` flag. Only affected batches are rewritten."""
    to_delete_df = materialized(
        mark(store.read(table)).filter("goes").drop("goes"), "undone"
    )
    archive_table = f"undone_{table}"
    if affected_batches := count_rows_per_batch(to_delete_df):
        archive_df = to_delete_df.withColumnRenamed("batch_id", "loaded_in")
        if batch in store.batches(archive_table):
            archive_df = archive_df.exceptAll(
                store.read(archive_table, [batch]).select(*archive_df.columns)
            )
        store.append(archive_table, archive_df, [batch])
        store.update(
            table, lambda df: mark(df).filter("NOT goes").drop("goes"), affected_batches
        )
