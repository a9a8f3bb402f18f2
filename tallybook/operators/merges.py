"""Upsert, deduplication and backfill transforms that compute the new state of a stored table or some of its batches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import plain_form
from tallybook.operators.combine import union_all
from tallybook.operators.conform import filter_batch, loaded_on, add_load_timestamps
from tallybook.operators.reconcile import (
    attach_join_date,
    distinct_names,
    first_estimate_date,
)
from tallybook.scale.key_filter import prefilter_by_key
from tallybook.scale.lookup import lookup_join
from tallybook.schemas import CLIENT_DETAIL_FIELDS, CLIENT_FIELDS, DocumentKind


def backfill_join_date(
    clients: DataFrame, estimates: DataFrame, load_date: date
) -> DataFrame:
    """Set `join_date` for clients loaded on `load_date` to their earliest estimate issue date, or null if none."""
    batch_estimates = prefilter_by_key(
        estimates, filter_batch(clients, load_date), "full_name"
    )
    joined = attach_join_date(
        clients, first_estimate_date(batch_estimates, "date_issued"), "_first_estimate"
    )
    join_date = F.when(loaded_on(load_date), F.col("_first_estimate")).otherwise(
        F.col("join_date")
    )
    return joined.withColumn("join_date", join_date).drop("_first_estimate")


def upsert_clients(
    clients: DataFrame, updates: DataFrame, load_date: date
) -> DataFrame:
    """Upsert `updates` into the stored clients by name. `change` is updated, unchanged or inserted.

    Existing clients keep their join date and load timestamps.
    """
    update_fields = (*CLIENT_DETAIL_FIELDS, "client_id")
    details = F.struct(*update_fields)
    incoming = F.col("_incoming")
    joined = lookup_join(
        clients, updates.select("full_name", details.alias("_incoming")), "full_name"
    )
    flagged = joined.withColumn(
        "change", F.when(incoming != details, "updated").otherwise("unchanged")
    )
    is_matched = incoming.isNotNull()
    merged_columns = {
        field: F.when(is_matched, incoming[field]).otherwise(F.col(field))
        for field in update_fields
    }

    new_clients = updates.select(*CLIENT_FIELDS).join(
        distinct_names(clients), "full_name", "left_anti"
    )
    insert_metadata = {
        "batch_id": F.lit(f"merge-{load_date}"),
        "change": F.lit("inserted"),
    }
    inserted = add_load_timestamps(new_clients, load_date).withColumns(insert_metadata)
    return union_all([flagged.withColumns(merged_columns).drop("_incoming"), inserted])


def get_latest_per_number(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the last row of the latest file for each document number."""
    value_columns = [column for column in documents.columns if column != kind.number]
    latest_row = F.max_by(
        F.struct(*value_columns), F.struct("file_year", "file_month", "row_pos")
    )
    return (
        documents.groupBy(kind.number)
        .agg(latest_row.alias("newest"))
        .select(kind.number, "newest.*")
    )


def upsert_documents(
    stored: DataFrame, winners: DataFrame, kind: DocumentKind
) -> DataFrame:
    """Upsert `winners` by number, replacing all matching stored rows. `change` is kept, replaced or inserted."""
    incoming_keys = winners.select(kind.number)
    unchanged = lookup_join(stored, incoming_keys, kind.number, "left_anti").withColumn(
        "change", F.lit("kept")
    )
    matched_keys = lookup_join(
        stored.select(kind.number), incoming_keys, kind.number, "left_semi"
    ).distinct()
    incoming = winners.join(
        matched_keys.withColumn("change", F.lit("replaced")), kind.number, "left"
    )
    incoming = incoming.fillna({"change": "inserted"})
    return union_all([unchanged, incoming]).select(*unchanged.columns)


def find_duplicate_numbers(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return document numbers with likely duplicate rows, comparing hashes to avoid shuffling full rows."""
    hash_counts = (
        documents.filter(F.isnotnull(kind.number))
        .groupBy(kind.number, F.xxhash64(*kind.fields))
        .count()
    )
    return hash_counts.filter(F.col("count") > 1).select(kind.number).distinct()


def deduplicate_documents(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Deduplicate on all document fields, keeping the earliest loaded row and the original row count as `copies`.

    Rows with a null number are all kept, since two different jobs can have identical values.
    """
    metadata_columns = [
        column for column in documents.columns if column not in kind.fields
    ]
    loaded_at = F.coalesce(
        "ingested_time", F.col("ingested_date").cast("timestamp_ntz")
    )
    grouped = documents.filter(F.isnotnull(kind.number)).groupBy(*kind.fields)
    deduped = grouped.agg(
        F.min(F.struct(loaded_at, *metadata_columns)).alias("first"),
        F.count("*").alias("copies"),
    )
    unnumbered = documents.filter(F.isnull(kind.number)).withColumn("copies", F.lit(1))
    return deduped.select("*", "first.*").select(*unnumbered.columns).union(unnumbered)


def find_name_variants(clients: DataFrame) -> DataFrame:
    """Map stored names that differ only in case or spacing to a canonical name, as `(full_name, surviving_name)`.

    The canonical name is the spelling with the highest client id. Ties go to the first in code point order.
    """
    names = clients.groupBy("full_name").agg(F.max("client_id").alias("client_id"))
    names = names.withColumn("form", plain_form("full_name")).filter(
        F.col("form") != ""
    )
    sort_key = F.struct(F.isnull("client_id"), F.bitwise_not("client_id"), "full_name")
    canonical_names = names.groupBy("form").agg(
        F.min_by("full_name", sort_key).alias("surviving_name"),
        F.count("*").alias("spellings"),
    )
    variants = lookup_join(
        names, canonical_names.filter(F.col("spellings") > 1), "form", "inner"
    )
    return variants.filter(F.col("full_name") != F.col("surviving_name")).select(
        "full_name", "surviving_name"
    )


def rename_documents(documents: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace client name variants in documents with their canonical name."""
    joined = lookup_join(documents, variants, "full_name")
    return joined.withColumn(
        "full_name", F.coalesce("surviving_name", "full_name")
    ).drop("surviving_name")
