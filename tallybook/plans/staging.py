"""Stage an export folder as string-typed tables for audits and merges that span multiple months."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from tallybook.functions.months import Month
from tallybook.operators.conform import map_client_columns, map_columns
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.lookup import lookup_join
from tallybook.schemas import DocumentKind, export_schema
from tallybook.sources.export_folder import ExportFolder, well_formed
from tallybook.sources.local_rows import create_local_df
from tallybook.sources.store import Store
from tallybook.sources.tables import EXPORT_TABLES


def stage_exports(store: Store, folder: ExportFolder) -> None:
    """Overwrite the staging tables with the folder's current contents, so that every named query can run on the store.

    Nothing is loaded into the main tables. Malformed records appear only in `export_records`.
    """
    files_df, records_df = folder.to_archive()
    tables = {
        "export_files": files_df,
        "export_records": records_df,
        "client_export": read_latest_snapshot(folder),
    }
    tables |= {
        table: read_monthly_files(folder, kind) for kind, table in EXPORT_TABLES.items()
    }
    run_concurrently(
        store.spark, [partial(store.rewrite, table, df) for table, df in tables.items()]
    )


def read_latest_snapshot(folder: ExportFolder) -> DataFrame:
    """Read the well-formed rows of the latest year's client snapshot."""
    return well_formed(
        map_client_columns(folder.read_client_snapshot(folder.newest_snapshot_path()))
    )


def read_monthly_files(
    folder: ExportFolder, kind: DocumentKind, months: Collection[Month] | None = None
) -> DataFrame:
    """Read the well-formed rows for `months` (all by default), adding `file_year` and `file_month` columns."""
    files = {
        path: month
        for path, month in folder.month_files(kind).items()
        if months is None or month in months
    }
    if missing_months := sorted(set(months or ()).difference(files.values())):
        raise FileNotFoundError(
            f"The export folder has no {kind.name} for {', '.join(map(str, missing_months))}"
        )
    valid_df = well_formed(
        map_columns(folder.read_files(list(files), kind.headers), kind.headers)
    )
    file_metadata = [(path, *month) for path, month in files.items()]
    schema = export_schema("file_path", "file_year", "file_month")
    return lookup_join(
        valid_df, create_local_df(folder.spark, file_metadata, schema), "file_path"
    )
