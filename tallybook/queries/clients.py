"""Client versioning and name matching across the exports, snapshot and store."""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.months import Month, in_file
from tallybook.matching import identity, linkage, near_duplicates, spelling
from tallybook.operators import reconcile, versions
from tallybook.operators.combine import union_all
from tallybook.queries.defaults import NEW_MONTH
from tallybook.schemas import ESTIMATES
from tallybook.sources.tables import DataFolder


def latest_client_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshot by client name, keeping the latest version."""
    return versions.get_latest_client_versions(DataFolder(spark, data_dir).snapshot)


def client_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered version history for duplicate names in the snapshot, listing the fields each version changed."""
    return versions.build_version_history(DataFolder(spark, data_dir).snapshot)


def merged_client_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record per client, taking each field from the latest version in which it is populated."""
    return versions.build_golden_records(DataFolder(spark, data_dir).snapshot)


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored client fields that differ from the latest snapshot version. Insert-only loads miss these updates."""
    data = DataFolder(spark, data_dir)
    return versions.find_snapshot_drift(data.clients, data.snapshot)


def classify_estimate_names(
    spark: SparkSession, data_dir: str, month: Month = NEW_MONTH
) -> DataFrame:
    """Classify each name in a month's estimates, the store or the snapshot as stored, insertable, orphan or unused."""
    return reconcile.classify_names(*_load_month_inputs(spark, data_dir, month))


def orphan_estimates(
    spark: SparkSession, data_dir: str, month: Month = NEW_MONTH
) -> DataFrame:
    """Find a month's estimates whose client is in neither the store nor the snapshot."""
    estimates, clients, snapshot = _load_month_inputs(spark, data_dir, month)
    orphans = reconcile.orphan_estimates(
        estimates, reconcile.orphan_names(estimates, clients, snapshot)
    )
    return orphans.select("row_pos", "estimate_number", "full_name")


def name_case_mismatches(
    spark: SparkSession, data_dir: str, month: Month = NEW_MONTH
) -> DataFrame:
    """Find new names in a month's estimates that match a known name case-insensitively."""
    estimates, clients, snapshot = _load_month_inputs(spark, data_dir, month)
    return reconcile.case_mismatches(
        reconcile.new_names(estimates, clients),
        reconcile.known_names(clients, snapshot),
    )


def orphan_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best fuzzy match among known clients for each unknown name on an exported document."""
    data = DataFolder(spark, data_dir)
    documents = union_all(
        export.select("full_name") for export in data.exports.values()
    )
    return spelling.orphan_suggestions(documents, data.clients, data.snapshot)


def near_duplicate_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate stored names that likely refer to the same client."""
    return near_duplicates.near_duplicate_names(DataFolder(spark, data_dir).clients)


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group snapshot names into households or duplicate identities: connected components of shared emails and phones."""
    return identity.identity_groups(DataFolder(spark, data_dir).snapshot)


def learned_client_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates among stored and exported client rows, scored by a model trained on those rows."""
    data = DataFolder(spark, data_dir)
    return linkage.find_likely_duplicates(data.snapshot, data.clients)


def _load_month_inputs(
    spark: SparkSession, data_dir: str, month: Month
) -> tuple[DataFrame, DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.export(ESTIMATES).filter(in_file(month)), data.clients, data.snapshot
