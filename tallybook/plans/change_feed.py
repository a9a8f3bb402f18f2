"""Derive a change feed from two full client snapshots, since the invoicing app cannot export one."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.values import read_client_id
from tallybook.operators.conform import map_client_columns
from tallybook.operators.versions import diff_snapshots
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.scratch import materialized
from tallybook.schemas import MALFORMED_COLUMN
from tallybook.sources.export_folder import ExportFolder
from tallybook.sources.store import Store

CHANGES = "client_changes"
SET_ASIDE = "client_changes_set_aside"


def derive_change_feed(
    store: Store, folder: ExportFolder, old_path: str, new_path: str
) -> DataFrame:
    """Diff two snapshot files by client id, write the result to `client_changes`, and return it.

    Malformed records and those without a parseable id are quarantined in `client_changes_set_aside`. Each run
    overwrites both tables.
    """
    reject_reason = F.when(F.isnotnull(MALFORMED_COLUMN), "malformed").when(
        read_client_id("client_id").isNull(), "no_readable_id"
    )

    def read_snapshot(path: str) -> DataFrame:
        records = map_client_columns(folder.read_client_snapshot(path))
        return materialized(records.withColumn("reason", reject_reason), "parsed")

    old_df, new_df = run_concurrently(
        store.spark,
        [partial(read_snapshot, old_path), partial(read_snapshot, new_path)],
    )
    tables = {
        CHANGES: diff_snapshots(
            old_df.filter(F.isnull("reason")), new_df.filter(F.isnull("reason"))
        ),
        SET_ASIDE: old_df.union(new_df).filter(F.isnotnull("reason")),
    }
    run_concurrently(
        store.spark, [partial(store.rewrite, *table) for table in tables.items()]
    )
    return store.read(CHANGES)
