"""Data quality checks for stored tables: duplicate or missing document numbers, amount mismatches and stale values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.months import (
    Month,
    is_after_month_file,
    file_batch_id,
    format_month,
)
from tallybook.functions.values import read_amount, parse_whole_number, sum_or_zero
from tallybook.operators.combine import union_with_label
from tallybook.operators.conform import conform_documents
from tallybook.operators.merges import get_latest_per_number
from tallybook.operators.reconcile import (
    UNREADABLE,
    attach_join_date,
    first_estimate_date,
)
from tallybook.scale.key_filter import prefilter_by_key
from tallybook.scale.lookup import lookup_join
from tallybook.scale.ordering import ordered_scan
from tallybook.schemas import MONEY_SUM, DocumentKind


def repeated_numbers(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return document numbers stored more than once. `versions` is 1 for exact duplicates, or more if rows differ."""
    # Most numbers are unique. Counting by key first keeps those rows out of the full-row shuffles.
    numbered = documents.filter(F.isnotnull(kind.number))
    duplicate_keys = numbered.groupBy(kind.number).count().filter(F.col("count") > 1)
    versions = (
        prefilter_by_key(numbered, duplicate_keys, kind.number)
        .groupBy(*kind.fields)
        .count()
    )
    per_name = versions.groupBy(kind.number, "full_name").agg(
        F.sum("count").alias("rows"), F.count("*").alias("versions")
    )
    per_number = per_name.groupBy(F.col(kind.number).alias("document_number")).agg(
        F.sum("rows").alias("row_count"),
        F.sum("versions").alias("versions"),
        F.count("full_name").alias("name_count"),
    )
    return per_number.filter(F.col("row_count") > 1)


def amount_mismatches(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return documents whose total differs from subtotal plus tax. A null tax is treated as 0."""
    difference = (
        F.col("total") - F.col("subtotal") - F.coalesce("tax", F.lit(0))
    ).cast(MONEY_SUM)
    number = F.col(kind.number).alias("document_number")
    mismatched = documents.filter(difference != 0)
    return mismatched.select(
        number, "full_name", "subtotal", "tax", "total", difference.alias("difference")
    )


def find_number_gaps(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Return the missing ranges in the sequence of purely numeric document numbers."""
    numbers = (
        documents.select(parse_whole_number(F.col(kind.number)).alias("number"))
        .dropna()
        .distinct()
    )
    number = F.col("number")
    previous = F.col("previous.number")
    after_gap = ordered_scan(numbers, ["number"], previous=["number"]).filter(
        number - previous > 1
    )
    return after_gap.select(
        (previous + 1).alias("first_missing"),
        (number - 1).alias("last_missing"),
        (number - previous - 1).alias("missing_count"),
    )


def find_changes_since_load(
    stored: DataFrame, export: DataFrame, kind: DocumentKind
) -> DataFrame:
    """Diff each stored document against the latest parseable export of its number, and return changed fields as text."""
    fields = [field for field in kind.fields if field != kind.number]
    parsed = conform_documents(export.filter(F.isnotnull(kind.number)), kind).filter(
        ~F.col(UNREADABLE)
    )
    latest = get_latest_per_number(parsed, kind).select(
        kind.number, F.struct(*fields).alias("exported")
    )
    joined = lookup_join(
        stored.select(kind.number, F.struct(*fields).alias("stored")),
        latest,
        kind.number,
        "inner",
    )

    def to_string_array(source: str) -> Column:
        return F.array(
            *[F.col(source)[field].cast("string") for field in fields]
        ).alias(f"{source}_value")

    by_field = F.arrays_zip(
        F.lit(fields).alias("column_name"),
        to_string_array("stored"),
        to_string_array("exported"),
    )
    changed = joined.filter(F.col("stored") != F.col("exported")).select(
        kind.number, F.inline(by_field)
    )
    return changed.filter(~F.equal_null("stored_value", "exported_value")).distinct()


def reconcile_with_export(
    stored: DataFrame, export: DataFrame, kind: DocumentKind, cutoff_month: Month
) -> DataFrame:
    """Compare row counts and totals per document number between the store and export files up to `cutoff_month`.

    A number is included if it is in one of those files, or has a stored row created in a month that they cover.
    """
    in_scope = export.filter(~is_after_month_file(cutoff_month))
    months = [
        month for (month,) in in_scope.select(file_batch_id()).distinct().collect()
    ]
    sources = {
        "exported": in_scope.select(
            kind.number,
            read_amount("total").alias("total"),
            F.lit(True).alias("is_checked"),
        ),
        "stored": stored.select(
            kind.number,
            "total",
            format_month("date_created").isin(months).alias("is_checked"),
        ),
    }
    grouped = (
        union_with_label(sources, "side")
        .filter(F.isnotnull(kind.number))
        .groupBy(F.col(kind.number).alias("document_number"))
    )
    per_number = grouped.agg(
        *[
            F.count_if(F.col("side") == label).alias(f"{label}_rows")
            for label in sources
        ],
        *[
            sum_or_zero(F.when(F.col("side") == label, F.col("total"))).alias(
                f"{label}_total"
            )
            for label in sources
        ],
        F.bool_or("is_checked").alias("is_checked"),
    )
    status = (
        F.when(F.col("stored_rows") == 0, "not_stored")
        .when(F.col("exported_rows") == 0, "not_exported")
        .when(F.col("stored_rows") != F.col("exported_rows"), "count_differs")
        .when(F.col("stored_total") != F.col("exported_total"), "total_differs")
        .otherwise("matched")
    )
    return (
        per_number.filter("is_checked").drop("is_checked").withColumn("status", status)
    )


def summarize_join_date_drift(clients: DataFrame, estimates: DataFrame) -> DataFrame:
    """Count the join dates that a backfill would fill, change or clear, per client load date.

    The backfill filters on `ingested_time`, so clients without one are excluded.
    """
    with_load_date = clients.select(
        "full_name", "join_date", F.to_date("ingested_time").alias("load_date")
    )
    with_load_date = with_load_date.filter(F.isnotnull("load_date"))
    joined = attach_join_date(
        with_load_date, first_estimate_date(estimates, "date_issued"), "first_estimate"
    )
    stored_date = F.col("join_date")
    expected_date = F.col("first_estimate")
    return joined.groupBy("load_date").agg(
        F.count("*").alias("clients"),
        F.count_if(stored_date.isNull() & expected_date.isNotNull()).alias("to_fill"),
        F.count_if(stored_date != expected_date).alias("to_move"),
        F.count_if(stored_date.isNotNull() & expected_date.isNull()).alias("to_clear"),
    )


def summarize_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row count, distinct name count and total per table and `ingested_date`. The total is null for clients."""
    grouped = union_with_label(tables, "target").groupBy(
        "target", "ingested_date", "full_name"
    )
    per_name = grouped.agg(F.count("*").alias("rows"), F.sum("total").alias("total"))
    return per_name.groupBy("target", "ingested_date").agg(
        F.sum("rows").alias("row_count"),
        F.count("full_name").alias("name_count"),
        F.sum("total").cast(MONEY_SUM).alias("total_sum"),
    )
