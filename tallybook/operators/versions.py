"""Deduplicate and compare client versions, which are snapshot rows that share a name.

A re-entered client gets a new, higher id. Versions are selected with an aggregation rather than a window, so partial
aggregation reduces even a heavily skewed name to one row per task before the shuffle.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.functions.text import clean, empty_to_null, has_content, strip
from tallybook.functions.values import read_client_id
from tallybook.operators.combine import union_with_label
from tallybook.operators.conform import clean_columns
from tallybook.scale.key_filter import prefilter_by_key, split_skewed_names
from tallybook.scale.lookup import lookup_join
from tallybook.scale.ordering import ordered_scan
from tallybook.schemas import (
    CLEANED_CLIENT_FIELDS,
    CLIENT_DETAIL_FIELDS,
    CLIENT_FIELDS,
    CLIENT_TEXT_FIELDS,
    POSTAL_FIELDS,
)


def _prepare_versions(snapshot: DataFrame) -> DataFrame:
    """Clean the name and parse the client id, the two columns that identify a version."""
    return snapshot.withColumns(
        {"full_name": clean("full_name"), "client_id": read_client_id("client_id")}
    )


def _prepare_named_versions(snapshot: DataFrame) -> DataFrame:
    return _prepare_versions(snapshot.filter(has_content("full_name")))


def _recency_key() -> Column:
    """Return a sort key that is larger for newer versions: the higher id (nulls lowest), then the earlier row."""
    return F.struct("client_id", F.bitwise_not("row_pos"))


def get_latest_client_versions(snapshot: DataFrame) -> DataFrame:
    """Return the latest row and the number of `versions` for each cleaned name. Null names form one group."""
    latest = F.max_by(
        F.struct(*CLIENT_DETAIL_FIELDS, "client_id", "row_pos"), _recency_key()
    )
    grouped = (
        _prepare_versions(snapshot)
        .groupBy("full_name")
        .agg(latest.alias("newest"), F.count("*").alias("versions"))
    )
    return grouped.select("full_name", "newest.*", "versions")


def get_current_clients(
    snapshot: DataFrame, fields_to_clean: Collection[str] = CLEANED_CLIENT_FIELDS
) -> DataFrame:
    """Return the latest version of each non-empty name, with `fields_to_clean` cleaned as in a monthly load."""
    latest = get_latest_client_versions(snapshot.filter(has_content("full_name"))).drop(
        "versions"
    )
    return clean_columns(
        latest, [field for field in fields_to_clean if field != "full_name"]
    )


def get_first_client_versions(clients: DataFrame) -> DataFrame:
    """Return the first row by `row_pos` for each name. Null names form one group."""
    value_columns = [column for column in clients.columns if column != "full_name"]
    first_rows = clients.groupBy("full_name").agg(
        F.min_by(F.struct(*value_columns), "row_pos").alias("first")
    )
    return first_rows.select("full_name", "first.*")


def _find_duplicate_names(clients: DataFrame) -> DataFrame:
    return (
        clients.groupBy("full_name")
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )


def find_duplicate_name_clients(clients: DataFrame) -> DataFrame:
    """Return all rows with a duplicated name, including the first occurrence. Null names form one group."""
    return lookup_join(
        clients,
        _find_duplicate_names(clients),
        "full_name",
        "left_semi",
        null_safe=True,
    )


def build_version_history(snapshot: DataFrame) -> DataFrame:
    """Number the versions of each duplicated name, oldest first, and list the fields that each version changed."""
    versions = _prepare_named_versions(snapshot)
    duplicates = lookup_join(
        versions, _find_duplicate_names(versions), "full_name", "inner"
    )
    oldest_first = [F.asc_nulls_first("client_id"), F.desc("row_pos")]
    history = ordered_scan(
        duplicates, oldest_first, group=["full_name"], previous=CLIENT_DETAIL_FIELDS
    )

    changed_fields = [
        F.when(~F.equal_null(field, f"previous.{field}"), field)
        for field in CLIENT_DETAIL_FIELDS
    ]
    version = F.col("position")
    return history.select(
        "row_pos",
        "full_name",
        version.alias("version"),
        "client_id",
        (version == F.col("versions")).alias("is_current"),
        F.when(version > 1, F.concat_ws(",", *changed_fields)).alias("changed_fields"),
    )


def build_golden_records(snapshot: DataFrame) -> DataFrame:
    """Build one record per name from the latest non-empty value of each field.

    Postal fields all come from the same version, so that a new street is never combined with an old town.
    """
    versions = _prepare_named_versions(snapshot).withColumns(
        {field: empty_to_null(strip(field)) for field in CLIENT_DETAIL_FIELDS}
    )
    recency = _recency_key()

    def get_latest(value: Column | str, non_null: str) -> Column:
        return F.max_by(value, F.when(F.isnotnull(non_null), recency))

    merged = versions.groupBy("full_name").agg(
        *[
            get_latest(field, non_null=field).alias(field)
            for field in CLIENT_DETAIL_FIELDS
            if field not in POSTAL_FIELDS
        ],
        get_latest(F.struct(*POSTAL_FIELDS), non_null="address").alias("postal"),
        F.max("client_id").alias("client_id"),
    )
    return merged.select("*", "postal.*").select(*CLIENT_FIELDS)


def find_snapshot_drift(clients: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the fields in which a stored client differs from its latest snapshot version, after cleaning both."""

    def build_details_array(alias: str) -> Column:
        return F.array(
            *[F.coalesce(clean(field), F.lit("")) for field in CLIENT_DETAIL_FIELDS]
        ).alias(alias)

    def get_latest_details(versions: DataFrame) -> DataFrame:
        return get_latest_client_versions(versions).select(
            "full_name", build_details_array("newest")
        )

    def diff_fields(joined: DataFrame) -> DataFrame:
        field_names = F.lit(list(CLIENT_DETAIL_FIELDS)).alias("column_name")
        exploded = joined.select(
            "full_name", F.inline(F.arrays_zip(field_names, "stored", "newest"))
        )
        return exploded.filter(F.col("stored") != F.col("newest"))

    named = snapshot.filter(has_content("full_name"))
    skewed, non_skewed = split_skewed_names(
        clients.select("full_name", build_details_array("stored"))
    )

    # The latest versions are already partitioned by name. A regular join reuses that, but cannot split a skewed key.
    drift = diff_fields(non_skewed.join(get_latest_details(named), "full_name"))
    # Repartition first: deduplicating in the join stage would add memory pressure on top of its two sorts.
    drift = drift.repartition(*drift.columns).distinct()

    skewed_versions = prefilter_by_key(
        named.withColumn("full_name", clean("full_name")), skewed, "full_name"
    )
    skewed_drift = diff_fields(
        lookup_join(skewed, get_latest_details(skewed_versions), "full_name", "inner")
    ).distinct()
    return drift.unionByName(skewed_drift).select(
        "full_name",
        "column_name",
        empty_to_null("stored").alias("stored_value"),
        empty_to_null("newest").alias("snapshot_value"),
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return each client id that was added, removed, renamed or changed, with its old name and new field values.

    All rows must have a parseable id. If an id is duplicated within a snapshot, its first row is used.
    """
    versions = _prepare_versions(
        union_with_label({"old": old_snapshot, "new": new_snapshot}, "side")
    )

    def get_first_row(label: str) -> Column:
        return F.min_by(
            F.struct(*CLIENT_TEXT_FIELDS),
            F.when(F.col("side") == label, F.col("row_pos")),
        ).alias(label)

    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(~F.equal_null("old.full_name", "new.full_name"), "renamed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    diff = (
        versions.groupBy("client_id")
        .agg(get_first_row("old"), get_first_row("new"))
        .withColumn("change", change)
    )
    old_name = F.col("old.full_name").alias("old_name")
    return diff.filter(F.isnotnull("change")).select(
        "client_id", "change", old_name, "new.*"
    )
