"""Reconcile documents with clients. The name is the only join key, and it must match exactly.

`estimates`, `export` and `snapshot` are raw exported text, whose names are cleaned here; `clients` come from the store
and are used as is. Only names are shuffled, each once per task, so a client with a third of all documents causes no
skew. Full rows are then joined only to the unmatched names, a small set compared with the client table.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import clean
from tallybook.functions.values import DATE_FORMATS, read_date
from tallybook.operators.combine import union_with_label, union_all
from tallybook.operators.conform import filter_named_rows
from tallybook.operators.versions import get_current_clients
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized
from tallybook.schemas import (
    CLEANED_CLIENT_FIELDS,
    CLIENT_FIELDS,
    ESTIMATES,
    INVOICES,
    STUB_SOURCE,
    DocumentKind,
)

LOADED = "loaded"
UNREADABLE = "unreadable"
UNKNOWN_CLIENT = "unknown_client"


def distinct_names(df: DataFrame) -> DataFrame:
    """Return the distinct non-null names of stored or already cleaned rows."""
    return df.select("full_name").filter(F.isnotnull("full_name")).distinct()


def _flag_name_presence(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each non-null name with a presence flag per source, so one shuffle supports any set operation."""
    labeled_names = union_with_label(
        {label: df.select("full_name") for label, df in sources.items()}, "side"
    )
    flags = [F.bool_or(F.col("side") == label).alias(label) for label in sources]
    return (
        labeled_names.groupBy("full_name").agg(*flags).filter(F.isnotnull("full_name"))
    )


def classify_names(
    estimates: DataFrame, clients: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Flag the sources that contain each non-empty name, and add a `status` for how a monthly load handles it."""
    stored = clients.filter(F.col("full_name") != "")
    names = _flag_name_presence(
        {
            "in_batch": filter_named_rows(estimates),
            "in_store": stored,
            "in_snapshot": filter_named_rows(snapshot),
        }
    )
    status = (
        F.when(F.col("in_store"), "stored")
        .when(F.col("in_batch") & F.col("in_snapshot"), "insertable")
        .when(F.col("in_batch"), "orphan")
        .otherwise("unused")
    )
    return names.withColumn("status", status)


def known_names(clients: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the distinct names found in the store or the snapshot."""
    return distinct_names(
        clients.select("full_name").union(
            filter_named_rows(snapshot).select("full_name")
        )
    )


def find_unmatched_names(documents: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the non-null names in cleaned documents that match no stored client."""
    return (
        _flag_name_presence({"in_documents": documents, "in_store": clients})
        .filter("NOT in_store")
        .select("full_name")
    )


def new_names(estimates: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the non-empty estimate names that are not stored yet."""
    return find_unmatched_names(filter_named_rows(estimates), clients)


def insertable_names(
    estimates: DataFrame, clients: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return the new names that match a client in the snapshot."""
    return (
        classify_names(estimates, clients, snapshot)
        .filter("status = 'insertable'")
        .select("full_name")
    )


def orphan_names(
    estimates: DataFrame, clients: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return the estimate names missing from both the store and the snapshot."""
    return (
        classify_names(estimates, clients, snapshot)
        .filter("status = 'orphan'")
        .select("full_name")
    )


def orphan_estimates(estimates: DataFrame, orphans: DataFrame) -> DataFrame:
    """Clean the estimate names and return the estimates whose name is in `orphans`."""
    return lookup_join(
        filter_named_rows(estimates),
        orphans.select("full_name"),
        "full_name",
        "left_semi",
    )


def case_mismatches(incoming: DataFrame, known: DataFrame) -> DataFrame:
    """Return the `incoming` names that match one of the distinct `known` names case-insensitively.

    Other columns of `incoming` pass through. Spellings are aggregated first to avoid a many-to-many join.
    """
    name, first = F.col("full_name"), F.col("first")
    keyed = incoming.withColumn("folded", F.lower(name))
    join_keys = keyed.select("folded").distinct()
    spellings = materialized(
        lookup_join(
            known.withColumn("folded", F.lower(name)), join_keys, "folded", "left_semi"
        ),
        "names",
    )

    first_spellings = spellings.groupBy("folded").agg(F.min(name).alias("first"))
    summary = lookup_join(spellings, first_spellings, "folded", "inner").groupBy(
        "folded", first
    )
    summary = summary.agg(
        F.count("*").alias("known_spellings"),
        F.min(F.when(name != first, name)).alias("second"),
    )
    flagged = keyed.join(
        spellings.select(name, F.lit(True).alias("is_known")), "full_name", "left"
    )
    return lookup_join(flagged, summary, "folded", "inner").select(
        *incoming.columns,
        F.isnotnull("is_known").alias("exact_match"),
        "known_spellings",
        F.when(name == first, F.col("second")).otherwise(first).alias("other_spelling"),
    )


def newcomers(
    documents: Mapping[DocumentKind, DataFrame],
    clients: DataFrame,
    snapshot: DataFrame,
    batches: Sequence[str],
) -> DataFrame:
    """Return the document names not stored before `batches`, with the outcome of loading those batches in order.

    first_batch: the first batch in which the name has an estimate.
    client_since: the first batch in which it has a client. Null if it is not in the snapshot or has no estimate.
    is_added: whether an earlier attempt at these batches already inserted the client.
    """
    sorted_batches = F.lit(sorted(batches)).cast("array<string>")
    # Integer positions allow hash aggregation, unlike string ids. Clients from any other batch get position 0.
    batch_position = F.coalesce(
        F.array_position(sorted_batches, F.col("batch_id")), F.lit(0)
    ).cast("int")
    cleaned_name = clean("full_name").alias("full_name")
    sources = [
        documents[ESTIMATES].select(cleaned_name, batch_position.alias("estimated")),
        documents[INVOICES].select(cleaned_name, batch_position.alias("invoiced")),
        clients.select("full_name", batch_position.alias("stored")),
        filter_named_rows(snapshot).select("full_name", F.lit(0).alias("listed")),
    ]
    position_columns = ("estimated", "invoiced", "stored", "listed")
    names = (
        union_all(sources)
        .groupBy("full_name")
        .agg(*[F.min(column).alias(column) for column in position_columns])
    )

    def get_batch_id(position: Column) -> Column:
        return F.get(sorted_batches, position - 1)

    is_new = F.isnotnull(F.coalesce("estimated", "invoiced")) & ~F.col(
        "stored"
    ).eqNullSafe(0)
    return names.filter(F.isnotnull("full_name") & is_new).select(
        "full_name",
        get_batch_id(F.col("estimated")).alias("first_batch"),
        get_batch_id(
            F.coalesce("stored", F.when(F.isnotnull("listed"), F.col("estimated")))
        ).alias("client_since"),
        F.isnotnull("stored").alias("is_added"),
    )


def first_estimate_date(
    estimates: DataFrame, date_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest `date_column` per name and `by` group as `join_date`. The dates must already be parsed."""
    return estimates.groupBy("full_name", *by).agg(
        F.min(date_column).alias("join_date")
    )


def attach_join_date(
    clients: DataFrame, first_dates: DataFrame, output_column: str = "join_date"
) -> DataFrame:
    """Add each client's first estimate date as `output_column`, or null if there is none."""
    return lookup_join(
        clients, first_dates.withColumnRenamed("join_date", output_column), "full_name"
    )


def select_new_clients(
    candidates: DataFrame,
    estimates: DataFrame,
    snapshot: DataFrame,
    fields_to_clean: Collection[str] = CLEANED_CLIENT_FIELDS,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Return the latest snapshot version for each name from `newcomers` whose client is still to be inserted.

    Each client takes the `batch_id` of its first estimates, and their earliest parseable creation date as `join_date`.
    """
    pending = candidates.filter("client_since IS NOT NULL AND NOT is_added")
    pending = pending.select("full_name", F.col("client_since").alias("batch_id"))
    first_estimates = lookup_join(
        filter_named_rows(estimates), pending, ["full_name", "batch_id"], "left_semi"
    )
    parsed_estimates = first_estimates.withColumn(
        "date_created", read_date("date_created", date_formats)
    )
    clients = get_current_clients(
        lookup_join(filter_named_rows(snapshot), pending, "full_name", "left_semi"),
        fields_to_clean,
    )
    joined = clients.join(
        first_estimate_date(parsed_estimates, "date_created", by=["batch_id"]),
        "full_name",
    )
    return joined.select(*CLIENT_FIELDS, "join_date", "batch_id")


def build_stub_clients(documents: DataFrame, clients: DataFrame) -> DataFrame:
    """Build a name-only stub client for each unmatched name in the cleaned documents."""
    return find_unmatched_names(documents, clients).withColumn(
        "source", F.lit(STUB_SOURCE)
    )


def validate_documents(documents: DataFrame, unmatched_names: DataFrame) -> DataFrame:
    """Add an `unknown_client` flag and an `outcome` (unreadable, unknown_client or loaded) to conformed documents.

    `unmatched_names` holds the document names with no client. If it has a `client_since` column, a name counts as
    known from that batch onward. A null name references no client, so it passes the client check.
    """
    is_unknown = F.isnotnull("_unstored")
    if "client_since" in unmatched_names.columns:
        is_unknown &= F.isnull("client_since") | (
            F.col("batch_id") < F.col("client_since")
        )
    outcome = (
        F.when(F.col(UNREADABLE), UNREADABLE)
        .when(is_unknown, UNKNOWN_CLIENT)
        .otherwise(LOADED)
    )
    joined = lookup_join(
        documents, unmatched_names.withColumn("_unstored", F.lit(True)), "full_name"
    )
    return joined.withColumns({UNKNOWN_CLIENT: is_unknown, "outcome": outcome}).drop(
        "_unstored", "client_since"
    )


def find_foreign_key_violations(documents: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the names in stored documents that match no client, with their document count and total value."""
    named = documents.filter(F.isnotnull("full_name"))
    per_name = named.groupBy("full_name").agg(
        F.count("*").alias("documents"), F.sum("total").alias("total_sum")
    )
    return per_name.join(distinct_names(clients), "full_name", "left_anti")
