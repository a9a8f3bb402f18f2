"""Initial load: build the store from the client snapshot and the monthly history files.

In addition to `clients`, `dup_name_clients`, `estimates` and `invoices`, it writes these audit tables:

    malformed_records                       records with too many or too few fields, with their raw text
    rejected_estimates, rejected_invoices   rows with a missing name or an unparseable value, with their raw values
    history_files                           record counts per file, and whether the file was skipped
    missing_columns                         expected columns missing from a file's header

Each history file is one batch, with an ID such as history-estimates/2021-3.csv.
"""

import logging
from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.errors import LoadValidationError
from tallybook.operators.combine import union_with_label, union_all
from tallybook.operators.conform import (
    blank_name_reason,
    clean_all_strings,
    conform_documents,
    conform_first_snapshot,
    keep_raw_values,
    map_client_columns,
    map_columns,
    add_load_timestamps,
)
from tallybook.operators.reconcile import LOADED, UNREADABLE, build_stub_clients
from tallybook.operators.versions import (
    find_duplicate_name_clients,
    get_first_client_versions,
)
from tallybook.plans.document_load import read_merged_numbers
from tallybook.plans.header_check import (
    MISSING_COLUMNS,
    check_header,
    missing_column_warnings,
    refuse_files,
)
from tallybook.plans.options import LoadOptions
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized
from tallybook.schemas import DOCUMENT_KINDS, MALFORMED_COLUMN, DocumentKind
from tallybook.sources.export_folder import (
    INITIAL_SNAPSHOT_PATH,
    ExportFile,
    ExportFolder,
    malformed_rows,
    well_formed,
)
from tallybook.sources.local_rows import create_local_df
from tallybook.sources.store import Store

log = logging.getLogger(__name__)

SNAPSHOT_BATCH = "first-snapshot"
HISTORY_PREFIX = "history-"
MALFORMED_RECORD, NO_NAME = "malformed", "no_name"


def run_first_load(store: Store, folder: ExportFolder, options: LoadOptions) -> None:
    """Load clients, then estimates and invoices. Rerunning an interrupted load completes it without duplicates.

    All files are read and validated before the first write, so a strict validation failure leaves the store unchanged.
    """
    history_readers = [
        partial(HistoryFiles, folder, kind, options) for kind in DOCUMENT_KINDS
    ]
    snapshot, *histories = run_concurrently(
        store.spark, [partial(_read_snapshot, folder, options), *history_readers]
    )
    _write_all(store, snapshot, histories, options)


def load_clients_full(store: Store, folder: ExportFolder, options: LoadOptions) -> None:
    """Load the first record per name into `clients`, and all records with a duplicate name into `dup_name_clients`.

    Existing clients are left unchanged. A missing snapshot only logs a warning.
    """
    _write_all(store, _read_snapshot(folder, options), [], options)


def load_documents_full(
    store: Store, folder: ExportFolder, kind: DocumentKind, options: LoadOptions
) -> None:
    """Load all history files of one document kind, after adding a stub client for each unmatched name.

    Rows without a name are dropped. A file with a malformed record or an unparseable value is skipped entirely, so
    it can be corrected and loaded by a rerun. A rerun overwrites the rows of each accepted file.
    """
    _write_all(store, None, [HistoryFiles(folder, kind, options)], options)


def reload_history_files(
    store: Store, folder: ExportFolder, paths: Collection[str], options: LoadOptions
) -> None:
    """Reload the given history files after a correction. No other file is read or rewritten."""
    paths_by_kind = {
        kind: [path for path in folder.history_paths(kind) if path in paths]
        for kind in DOCUMENT_KINDS
    }
    if unknown_paths := sorted(set(paths).difference(*paths_by_kind.values())):
        raise FileNotFoundError(
            f"{unknown_paths[0]} is not a history file of the export folder {folder.root}"
        )
    _write_all(
        store,
        None,
        [
            HistoryFiles(folder, kind, options, kind_paths)
            for kind, kind_paths in paths_by_kind.items()
            if kind_paths
        ],
        options,
    )


def list_loadable_files(folder: ExportFolder, options: LoadOptions) -> list[str]:
    """Return the paths of the history files that an initial load would accept, without writing to the store."""
    histories = run_concurrently(
        folder.spark,
        [partial(HistoryFiles, folder, kind, options) for kind in DOCUMENT_KINDS],
    )
    return [path for history in histories for path in history.accepted_paths]


def add_stub_clients(
    store: Store, documents_df: DataFrame, options: LoadOptions
) -> None:
    """Add a stub client for each name in the cleaned documents that has no matching client."""
    _add_clients(store, None, [documents_df], options)


class HistoryFiles:
    """History files of one document kind, parsed once, with an `outcome` per record and a validation result per file."""

    def __init__(
        self,
        folder: ExportFolder,
        kind: DocumentKind,
        options: LoadOptions,
        paths: list[str] | None = None,
    ):
        self._kind = kind
        self._options = options
        self._paths = paths or folder.history_paths(kind)
        export_files = folder.describe(self._paths)
        self._missing = _check_missing_columns(folder, export_files, options)
        self._records = materialized(
            self._checked(folder.parse(export_files, kind.headers)), "history"
        )

        outcome_by_metric = {
            "malformed_records": MALFORMED_RECORD,
            "unreadable_rows": UNREADABLE,
            "dropped_rows": NO_NAME,
        }
        file_stats_df = self._records.groupBy("file_path").agg(
            F.count("*").alias("records"),
            *[
                F.count_if(F.col("outcome") == outcome).alias(metric)
                for metric, outcome in outcome_by_metric.items()
            ],
            F.bool_or(F.col("outcome").isin(MALFORMED_RECORD, UNREADABLE)).alias(
                "skipped"
            ),
        )
        file_stats = file_stats_df.collect()
        self._report = create_local_df(
            folder.spark, file_stats, file_stats_df.schema
        ).coalesce(1)
        self._skipped = sorted(row.file_path for row in file_stats if row.skipped)
        if self._skipped and options.strict:
            raise LoadValidationError(
                f"Malformed records or unreadable values in {', '.join(self._skipped)}"
            )
        if self._skipped:
            log.warning(
                "Skipping files with malformed records or unreadable values: %s",
                ", ".join(self._skipped),
            )
        log.info(
            "Dropping %d %s without a name",
            sum(row.dropped_rows for row in file_stats),
            kind.name,
        )

    @property
    def accepted_paths(self) -> list[str]:
        """Paths of the files that passed validation."""
        return [path for path in self._paths if path not in self._skipped]

    @property
    def accepted(self) -> DataFrame:
        """Valid documents from the accepted files."""
        is_accepted = (F.col("outcome") == LOADED) & ~F.col("file_path").isin(
            self._skipped
        )
        return self._records.filter(is_accepted).drop(
            "outcome", "raw", MALFORMED_COLUMN
        )

    def store_documents(self, store: Store) -> None:
        """Overwrite the batches of the accepted files, excluding document numbers already written by a merge."""
        documents_df = add_load_timestamps(self.accepted, self._options.load_date)
        if (merged_numbers_df := read_merged_numbers(store, self._kind)) is not None:
            documents_df = lookup_join(
                documents_df, merged_numbers_df, self._kind.number, "left_anti"
            )
        _replace_files(store, self.accepted_paths, self._kind.name, documents_df)

    def store_findings(self, store: Store) -> None:
        """Write the per-file validation results and the malformed and rejected records."""
        audit_tables = {
            "history_files": self._report,
            MISSING_COLUMNS: self._missing,
            "malformed_records": malformed_rows(self._records),
            self._kind.quarantine: self._records.filter(
                F.col("outcome").isin(NO_NAME, UNREADABLE)
            ).drop(MALFORMED_COLUMN),
        }
        run_concurrently(
            store.spark,
            [
                partial(_replace_files, store, self._paths, *table)
                for table in audit_tables.items()
            ],
        )

    def _checked(self, records_df: DataFrame) -> DataFrame:
        cleaned_df = clean_all_strings(
            keep_raw_values(map_columns(records_df, self._kind.headers), self._kind)
        )
        outcome = (
            F.when(F.isnotnull(MALFORMED_COLUMN), MALFORMED_RECORD)
            .when(blank_name_reason().isNotNull(), NO_NAME)
            .when(F.col(UNREADABLE), UNREADABLE)
            .otherwise(LOADED)
        )
        validated_df = conform_documents(
            cleaned_df, self._kind, self._options.date_formats
        ).withColumn("outcome", outcome)
        return validated_df.withColumn(
            "raw", F.when(F.col("outcome") != LOADED, F.col("raw"))
        ).drop(UNREADABLE)


class _Snapshot(NamedTuple):
    records: DataFrame
    missing_columns: DataFrame


def _read_snapshot(folder: ExportFolder, options: LoadOptions) -> _Snapshot | None:
    if not folder.has_file(INITIAL_SNAPSHOT_PATH):
        log.warning(
            "No clients are loaded: %s is not in the export folder",
            INITIAL_SNAPSHOT_PATH,
        )
        return None
    missing_columns_df = _check_missing_columns(
        folder, folder.describe([INITIAL_SNAPSHOT_PATH]), options
    )
    records_df = materialized(
        conform_first_snapshot(map_client_columns(folder.read_client_snapshot())),
        "snapshot",
    )
    if options.strict and (malformed_count := malformed_rows(records_df).count()):
        raise LoadValidationError(
            f"{INITIAL_SNAPSHOT_PATH} has {malformed_count} malformed records"
        )
    return _Snapshot(records_df, missing_columns_df)


def _check_missing_columns(
    folder: ExportFolder, files: Sequence[ExportFile], options: LoadOptions
) -> DataFrame:
    """Return missing-column warnings for the files. A strict initial load only requires `full_name`."""
    header_results = [check_header(file) for file in files]
    refuse_files(
        result
        for result in header_results
        if options.strict and "full_name" in result.missing
    )
    return missing_column_warnings(folder.spark, header_results)


def _replace_files(
    store: Store, paths: Collection[str], table: str, rows: DataFrame
) -> None:
    batched_df = rows.withColumn(
        "batch_id", F.concat(F.lit(HISTORY_PREFIX), "file_path")
    )
    store.replace_batches(table, batched_df, [HISTORY_PREFIX + path for path in paths])


def _write_all(
    store: Store,
    snapshot: _Snapshot | None,
    histories: Sequence[HistoryFiles],
    options: LoadOptions,
) -> None:
    """Write clients before their documents. Audit tables depend on neither, so they are written concurrently."""
    clients_df = snapshot.records if snapshot else None

    def write_main_tables() -> None:
        _add_clients(
            store, clients_df, [history.accepted for history in histories], options
        )
        run_concurrently(
            store.spark,
            [partial(history.store_documents, store) for history in histories],
        )

    write_tasks = [
        write_main_tables,
        *(partial(history.store_findings, store) for history in histories),
    ]
    if snapshot:
        audit_tables = {
            "dup_name_clients": add_load_timestamps(
                find_duplicate_name_clients(well_formed(clients_df)), options.load_date
            ),
            "malformed_records": malformed_rows(clients_df),
            MISSING_COLUMNS: snapshot.missing_columns,
        }
        write_tasks += [
            partial(store.replace_batches, table, df, [SNAPSHOT_BATCH])
            for table, df in audit_tables.items()
        ]
    run_concurrently(store.spark, write_tasks)


def _add_clients(
    store: Store,
    snapshot_df: DataFrame | None,
    document_dfs: Sequence[DataFrame],
    options: LoadOptions,
) -> None:
    """Append new snapshot clients, plus a stub for each remaining unmatched document name, in a single write."""
    known_names_df = store.read("clients").select("full_name")
    clients_by_batch = {}
    if snapshot_df is not None:
        stored_names_df = known_names_df.toDF("stored_name").distinct()
        join_condition = F.equal_null("full_name", "stored_name")
        first_versions_df = get_first_client_versions(
            well_formed(snapshot_df).drop("file_path")
        ).drop("row_pos")
        clients_by_batch[SNAPSHOT_BATCH] = first_versions_df.join(
            stored_names_df, join_condition, "left_anti"
        )
        known_names_df = known_names_df.union(
            well_formed(snapshot_df).select("full_name")
        )
    if document_dfs:
        clients_by_batch[f"stubs-{options.load_date}"] = build_stub_clients(
            union_all(document_dfs), known_names_df
        )
    if clients_by_batch:
        store.append(
            "clients",
            add_load_timestamps(
                union_with_label(clients_by_batch, "batch_id"), options.load_date
            ),
            clients_by_batch,
        )
