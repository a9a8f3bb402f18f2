"""Validate exported documents and append them to the store. This module does not add clients."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.errors import LoadValidationError
from tallybook.functions.months import file_batch_id
from tallybook.operators.combine import union_all
from tallybook.operators.conform import (
    clean_columns,
    conform_documents,
    keep_raw_values,
    add_load_timestamps,
)
from tallybook.operators.reconcile import (
    LOADED,
    UNKNOWN_CLIENT,
    UNREADABLE,
    validate_documents,
    find_unmatched_names,
)
from tallybook.plans.options import LoadOptions
from tallybook.scale.lookup import lookup_join
from tallybook.schemas import MERGED, DocumentKind
from tallybook.sources.local_rows import create_local_df
from tallybook.sources.store import Store


def load_documents_month(
    store: Store,
    kind: DocumentKind,
    export_df: DataFrame,
    batches: Collection[str],
    options: LoadOptions,
    unmatched_df: DataFrame | None = None,
) -> None:
    """Write valid rows to `batches` and quarantine invalid rows with their raw values.

    Both writes overwrite any output of a previous attempt for these batches. If the names without a matching client
    are already known, pass them as `unmatched_df` to avoid reading the client table.

    Documents whose number was already written by a merge are also quarantined, as 'merged', to prevent duplicates.
    """
    validated_df = validate_export(store, kind, export_df, options, unmatched_df)
    if options.strict:
        raise_on_rejected_rows(validated_df, kind)
    if (merged_numbers_df := read_merged_numbers(store, kind)) is not None:
        validated_df = lookup_join(
            validated_df,
            merged_numbers_df.withColumn(MERGED, F.lit(MERGED)),
            kind.number,
        )
        outcome = F.when(
            F.col("outcome") == LOADED, F.coalesce(MERGED, "outcome")
        ).otherwise(F.col("outcome"))
        validated_df = validated_df.withColumn("outcome", outcome).drop(MERGED)
    target_table = F.when(F.col("outcome") == LOADED, kind.name).otherwise(
        kind.quarantine
    )
    routed_df = add_load_timestamps(
        validated_df.drop(UNREADABLE, UNKNOWN_CLIENT), options.load_date
    ).withColumn("table", target_table)
    store.replace_batches_of([kind.name, kind.quarantine], routed_df, batches)


def read_merged_numbers(store: Store, kind: DocumentKind) -> DataFrame | None:
    """Return the document numbers written by merges, which supersede loaded rows, or None if no merge has run."""
    merge_batches = [
        batch for batch in store.batches(kind.name) if batch.startswith(MERGED)
    ]
    return (
        store.read(kind.name, merge_batches).select(kind.number)
        if merge_batches
        else None
    )


def load_files_all_or_nothing(
    store: Store, kind: DocumentKind, export_df: DataFrame, options: LoadOptions
) -> DataFrame:
    """Load each monthly file only if all its rows are valid, and return a validation report with one row per file."""
    batched_df = export_df.withColumn("batch_id", file_batch_id())
    file_stats_df = (
        validate_export(store, kind, batched_df, options)
        .groupBy("batch_id", "file_year", "file_month")
        .agg(
            F.count("*").alias("rows_read"),
            F.count_if(UNREADABLE).alias("unreadable_rows"),
            F.count_if(UNKNOWN_CLIENT).alias("unknown_client_rows"),
            F.bool_and(F.col("outcome") == LOADED).alias("accepted"),
        )
    )
    file_stats = file_stats_df.collect()
    accepted_batches = [row.batch_id for row in file_stats if row.accepted]
    documents_df = conform_documents(
        batched_df.filter(F.col("batch_id").isin(accepted_batches)),
        kind,
        options.date_formats,
    )
    store.replace_batches(
        kind.name,
        add_load_timestamps(documents_df.drop(UNREADABLE), options.load_date),
        accepted_batches,
    )

    written_counts_df = (
        store.read(kind.name, accepted_batches)
        .groupBy("batch_id")
        .agg(F.count("*").alias("rows_written"))
    )
    report_df = create_local_df(store.spark, file_stats, file_stats_df.schema).join(
        written_counts_df, "batch_id", "left"
    )
    return report_df.fillna({"rows_written": 0}).drop("batch_id")


def read_document_outcomes(
    store: Store, kind: DocumentKind, batches: Collection[str]
) -> DataFrame:
    """Return the loaded and quarantined rows of the given batches, each with its `outcome`."""
    loaded_df = store.read(kind.name, batches).withColumn("outcome", F.lit(LOADED))
    return union_all([loaded_df, store.read(kind.quarantine, batches)])


def validate_export(
    store: Store,
    kind: DocumentKind,
    export_df: DataFrame,
    options: LoadOptions,
    unmatched_df: DataFrame | None = None,
) -> DataFrame:
    """Cast and validate exported rows, adding an `outcome` column. Rejected rows keep their original text in `raw`."""
    if unmatched_df is None:
        unmatched_df = find_unmatched_names(
            clean_columns(export_df, ["full_name"]), store.read("clients")
        )
    validated_df = validate_documents(
        conform_documents(keep_raw_values(export_df, kind), kind, options.date_formats),
        unmatched_df,
    )
    return validated_df.withColumn(
        "raw", F.when(F.col("outcome") != LOADED, F.col("raw"))
    )


def raise_on_rejected_rows(validated_df: DataFrame, kind: DocumentKind) -> None:
    """Raise `LoadValidationError` with the row count per rejection reason if any row failed validation."""
    if reject_counts := dict(
        validated_df.filter(F.col("outcome") != LOADED)
        .groupBy("outcome")
        .count()
        .collect()
    ):
        raise LoadValidationError(f"Some {kind.name} cannot be loaded: {reject_counts}")
