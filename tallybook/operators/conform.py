"""Conform raw exports to the column names and types of the stored tables."""

import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallybook.functions.text import clean, has_content, scrub, strip
from tallybook.functions.values import (
    DATE_FORMATS,
    is_unparseable,
    read_amount,
    read_client_id,
    read_date,
)
from tallybook.schemas import (
    CLEANED_CLIENT_FIELDS,
    CLIENT_HEADERS,
    DATE_FIELDS,
    ESTIMATES,
    INVOICES,
    LINEAGE_COLUMNS,
    MALFORMED_COLUMN,
    DocumentKind,
    export_schema,
)


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any schema columns missing from the DataFrame as typed nulls."""
    existing = set(df.columns)
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing
    }
    return df.withColumns(missing) if missing else df


def map_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename export headers to table columns. Columns absent from every file are filled with nulls."""
    return add_missing_columns(
        df.withColumnsRenamed(dict(headers)), export_schema(*headers.values())
    )


def map_client_columns(df: DataFrame) -> DataFrame:
    """Rename snapshot headers to the column names of `clients`."""
    return map_columns(df, CLIENT_HEADERS)


def map_estimate_columns(df: DataFrame) -> DataFrame:
    """Rename estimate headers, keeping both `tax` and `sales_tax` for `cast_columns` to coalesce."""
    return map_columns(df, ESTIMATES.headers)


def map_invoice_columns(df: DataFrame) -> DataFrame:
    """Rename invoice headers to the column names of `invoices`."""
    return map_columns(df, INVOICES.headers)


def clean_all_strings(
    df: DataFrame, exclude: Collection[str] = (*LINEAGE_COLUMNS, MALFORMED_COLUMN)
) -> DataFrame:
    """Scrub every string column not in `exclude`, without stripping it. Used by the initial load."""
    string_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in exclude
    ]
    return df.withColumns({column: scrub(column) for column in string_cols})


def clean_columns(
    df: DataFrame, columns: Collection[str] = CLEANED_CLIENT_FIELDS
) -> DataFrame:
    """Scrub and strip the given columns. Used by the monthly load."""
    return df.withColumns({column: clean(column) for column in columns})


def filter_named_rows(export: DataFrame) -> DataFrame:
    """Keep exported rows with a non-blank client name, and clean the name to match its stored form."""
    return clean_columns(export.filter(has_content("full_name")), ["full_name"])


def blank_name_reason(name: Column | str = "full_name") -> Column:
    """Return 'null' for a missing name, 'blank' for one that is empty after cleaning, and null for a valid one."""
    return F.when(F.isnull(name), "null").when(~has_content(name), "blank")


def split_blank_names(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents into rows with a valid name and rejected rows with a `reason` column."""
    reason = blank_name_reason()
    return documents.filter(reason.isNull()), documents.withColumn(
        "reason", reason
    ).filter(reason.isNotNull())


def cast_columns(
    documents: DataFrame,
    fields: Collection[str],
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Cast the amount and date columns in `fields`, and flag rows as `unreadable` if any value fails to parse.

    A null `tax` falls back to `sales_tax` when that column exists.
    """
    if "tax" in fields and "sales_tax" in documents.columns:
        documents = documents.withColumn("tax", F.coalesce("tax", "sales_tax")).drop(
            "sales_tax"
        )
    app_id = documents.sparkSession.sparkContext.applicationId
    return documents.withColumns(
        _typed_columns(app_id, tuple(fields), tuple(date_formats))
    )


@cache
def _typed_columns(
    _application: str, fields: tuple[str, ...], date_formats: tuple[str, ...]
) -> dict[str, Column]:
    """Build the cast expressions, cached per application to avoid a thousand JVM calls on every micro-batch."""
    casts = {field: read_amount(field) for field in INVOICES.amounts if field in fields}
    casts |= {
        field: read_date(field, date_formats)
        for field in DATE_FIELDS
        if field in fields
    }
    parse_failures = [is_unparseable(field, parsed) for field, parsed in casts.items()]
    return casts | {"unreadable": reduce(operator.or_, parse_failures, F.lit(False))}


def keep_raw_values(export: DataFrame, kind: DocumentKind) -> DataFrame:
    """Copy the exported strings into a `raw` struct for use in quarantined records."""
    return export.withColumn("raw", F.struct(*kind.export_fields))


def conform_documents(
    export: DataFrame, kind: DocumentKind, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Clean the name, cast amounts and dates, and add the `unreadable` flag. Other columns pass through."""
    return cast_columns(clean_columns(export, ["full_name"]), kind.fields, date_formats)


def conform_first_snapshot(snapshot: DataFrame) -> DataFrame:
    """Conform a snapshot for the initial load: scrub all strings, strip the name and cast the client ID."""
    scrubbed = clean_all_strings(snapshot)
    return scrubbed.withColumns(
        {"full_name": strip("full_name"), "client_id": read_client_id("client_id")}
    )


def add_load_timestamps(df: DataFrame, load_date: date) -> DataFrame:
    """Set both ingestion columns from the load date rather than the current time, so reruns are deterministic."""
    date_literal = F.lit(load_date.isoformat())
    return df.withColumns(
        {
            "ingested_time": date_literal.cast("timestamp_ntz"),
            "ingested_date": date_literal.cast("date"),
        }
    )


def loaded_on(load_date: date) -> Column:
    """Return a predicate matching rows whose `ingested_time` falls on `load_date`."""
    return F.to_date("ingested_time") == F.lit(load_date)


def filter_batch(df: DataFrame, load_date: date) -> DataFrame:
    """Return the rows ingested on `load_date`."""
    return df.filter(loaded_on(load_date))
