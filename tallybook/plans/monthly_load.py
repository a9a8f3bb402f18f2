"""Incremental monthly load: add new clients, then the month's estimates and invoices.

Each month is one batch, with an ID such as 2025-07. In addition to the three main tables, each batch is written to:

    rejected_estimates, rejected_invoices   rows with an unparseable value or an unknown client, with their raw values
    malformed_records                       records with too many or too few fields
    missing_columns                         expected columns missing from a file's header
    orphan_estimates, case_mismatches       names that need manual review
    load_counts                             rows read, added and rejected; written last to mark the month complete
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.errors import LoadValidationError
from tallybook.functions.months import Month, is_after_month_file
from tallybook.operators import reconcile
from tallybook.operators.combine import union_all
from tallybook.operators.conform import add_load_timestamps
from tallybook.plans.delivery import Delivery
from tallybook.plans.document_load import (
    validate_export,
    load_documents_month,
    raise_on_rejected_rows,
)
from tallybook.plans.header_check import (
    MISSING_COLUMNS,
    missing_column_warnings,
    refuse_files,
)
from tallybook.plans.options import LoadOptions
from tallybook.scale.concurrency import run_once, run_concurrently
from tallybook.scale.scratch import materialized
from tallybook.schemas import (
    DOCUMENT_KINDS,
    ESTIMATES,
    LOAD_COUNTERS,
    MAIN_TABLES,
    DocumentKind,
)
from tallybook.sources.export_folder import ExportFolder
from tallybook.sources.store import Store

log = logging.getLogger(__name__)

LOAD_COUNTS = "load_counts"


def run_month(
    store: Store,
    folder: ExportFolder,
    month: Month,
    options: LoadOptions,
    reload: bool = False,
) -> DataFrame:
    """Load one month from the export folder and return its load counts.

    A completed month is skipped unless `reload` is set, which overwrites its documents from the corrected files.
    """
    if reload or str(month) not in store.batches(LOAD_COUNTS):
        MonthlyLoad(store, Delivery.from_folder(folder, month), options).run(reload)
    return store.read(LOAD_COUNTS, [str(month)])


def run_new_months(
    store: Store, folder: ExportFolder, options: LoadOptions
) -> DataFrame:
    """Load the export folder's pending months in chronological order, and return load counts for its completed months.

    If only one of a month's two files exists, it is loaded and the month stays pending until the other arrives.
    """
    months = folder.new_months()
    completed_batches = store.batches(LOAD_COUNTS)
    for month in months:
        if str(month) not in completed_batches:
            MonthlyLoad(
                store, Delivery.from_folder(folder, month, allow_awaited=True), options
            ).run()
    return store.read(LOAD_COUNTS, [str(month) for month in months])


def catch_up(
    store: Store,
    snapshot_df: DataFrame,
    exports: Mapping[DocumentKind, DataFrame],
    after: Month,
    options: LoadOptions,
) -> DataFrame:
    """Load pending months later than `after` from export tables, and return load counts for all later exported months.

    The months are processed in a single load, with the same result as loading them one by one in chronological order.
    """
    file_months_df = union_all(
        df.filter(is_after_month_file(after)).select("file_year", "file_month")
        for df in exports.values()
    )
    months = sorted(Month(*row) for row in file_months_df.distinct().collect())
    completed_batches = store.batches(LOAD_COUNTS)
    pending_months = [month for month in months if str(month) not in completed_batches]
    MonthlyLoad(
        store, Delivery.from_tables(snapshot_df, exports, pending_months), options
    ).run()
    return store.read(LOAD_COUNTS, [str(month) for month in months])


class MonthlyLoad:
    """Loads a delivery in idempotent steps, each of which can be rerun without duplicating rows."""

    def __init__(self, store: Store, delivery: Delivery, options: LoadOptions):
        self.store = store
        self.delivery = delivery
        self.options = options
        self._newcomers = run_once(self._find_newcomers)

    def run(self, reload: bool = False) -> None:
        """Run the steps not yet recorded as complete in the store, or all steps if `reload` is set."""

        def needs_load(*tables: str) -> bool:
            return reload or not all(
                self.store.batches(table).issuperset(self.delivery.batches)
                for table in tables
            )

        if not needs_load(LOAD_COUNTS):
            log.info("Nothing is left to load")
            return
        if self.options.strict:
            self.refuse_bad_input()

        def write_main_tables() -> None:
            self.add_clients()
            # New clients are added based on estimates, so revalidate invoices that arrived before the estimates.
            pending_kinds = [
                kind
                for kind in DOCUMENT_KINDS
                if needs_load(ESTIMATES.name, kind.name, kind.quarantine)
            ]
            available_kinds = [
                kind for kind in pending_kinds if kind not in self.delivery.awaited
            ]
            run_concurrently(
                self.store.spark,
                [partial(self.add_documents, kind) for kind in available_kinds],
            )

        run_concurrently(
            self.store.spark, [write_main_tables, self.report_names, self.report_files]
        )
        months = ", ".join(self.delivery.batches)
        if self.delivery.awaited:
            log.warning(
                "%s is not finished: its file of %s has not arrived",
                months,
                self.delivery.awaited[0].name,
            )
        else:
            self.record_counts()
            log.info("Loaded %s", months)

    def refuse_bad_input(self) -> None:
        """Raise if a file is missing key columns or any row is invalid. Clients this load will add count as known."""
        refuse_files(result for result in self.delivery.headers if not result.has_keys)
        malformed_df = self.delivery.malformed
        if malformed_df is not None and not malformed_df.isEmpty():
            raise LoadValidationError(
                f"The files have {malformed_df.count()} malformed records"
            )
        for kind, export_df in self.delivery.documents.items():
            raise_on_rejected_rows(
                validate_export(
                    self.store, kind, export_df, self.options, self._unstored
                ),
                kind,
            )

    def add_clients(self) -> None:
        """Append snapshot clients that have an estimate and are not yet stored. Existing clients are never updated."""
        options = self.options
        estimates_df = self.delivery.documents[ESTIMATES]
        new_clients_df = reconcile.select_new_clients(
            self._newcomers(),
            estimates_df,
            self.delivery.snapshot,
            options.cleaned_fields,
            options.date_formats,
        )
        self.store.append(
            "clients",
            add_load_timestamps(new_clients_df, options.load_date),
            self.delivery.batches,
        )

    def add_documents(self, kind: DocumentKind) -> None:
        """Append the valid documents of one kind and quarantine the rest."""
        if not self.store.batches("clients").issuperset(self.delivery.batches):
            raise RuntimeError("Documents cannot be added before their clients")
        export_df = self.delivery.documents[kind]
        load_documents_month(
            self.store,
            kind,
            export_df,
            self.delivery.batches,
            self.options,
            self._unstored,
        )

    def report_names(self) -> None:
        """Save orphan estimates and new names that differ from a known name only by case."""
        new_names_df = self._newcomers().filter(
            F.isnotnull("first_batch") & (F.col("full_name") != "")
        )

        def report_orphans() -> None:
            unknown_names_df = new_names_df.filter(F.isnull("client_since"))
            orphans_df = reconcile.orphan_estimates(
                self.delivery.documents[ESTIMATES], unknown_names_df
            )
            self._save(
                "orphan_estimates",
                orphans_df.select(
                    "batch_id", "row_pos", "estimate_number", "full_name"
                ),
            )

        def report_case_mismatches() -> None:
            known_names_df = reconcile.known_names(
                self.store.read("clients"), self.delivery.snapshot
            )
            first_seen_df = new_names_df.select(
                F.col("first_batch").alias("batch_id"), "full_name"
            )
            self._save(
                "case_mismatches",
                reconcile.case_mismatches(first_seen_df, known_names_df),
            )

        run_concurrently(self.store.spark, [report_orphans, report_case_mismatches])

    def report_files(self) -> None:
        """Save missing-column warnings and malformed records for the input files."""
        if self.delivery.malformed is not None:
            self._save(
                MISSING_COLUMNS,
                missing_column_warnings(self.store.spark, self.delivery.headers),
            )
            self._save("malformed_records", self.delivery.malformed)

    def record_counts(self) -> None:
        """Save load counts, computed from stored data so they are the same whether or not the load was interrupted."""
        batches = self.delivery.batches

        def select_counters(table: str, *exprs: str) -> DataFrame:
            return self.store.read(table, batches).selectExpr("batch_id", *exprs)

        snapshot_count_df = self.delivery.snapshot.agg(F.count("*").alias("rows_read"))
        batch_targets_df = (
            snapshot_count_df.withColumn("batch_id", F.explode(F.lit(list(batches))))
            .withColumn("target", F.explode(F.lit(list(MAIN_TABLES))))
            .withColumn(
                "rows_read", F.when(F.col("target") == "clients", F.col("rows_read"))
            )
        )
        read_expr = "1 AS rows_read"
        added_expr = "1 AS rows_added"
        counter_dfs = [
            batch_targets_df,
            select_counters("clients", "'clients' AS target", added_expr),
            select_counters(
                "malformed_records",
                "split_part(file_path, '/', 1) AS target",
                read_expr,
                "1 AS rows_malformed",
            ),
        ]
        for kind in DOCUMENT_KINDS:
            counter_dfs.append(
                select_counters(
                    kind.name,
                    f"'{kind.name}' AS target",
                    read_expr,
                    added_expr,
                    "total AS value_added",
                )
            )
            counter_dfs.append(
                select_counters(
                    kind.quarantine,
                    f"'{kind.name}' AS target",
                    read_expr,
                    "1 AS rows_rejected",
                )
            )
        sum_exprs = [
            F.sum(counter).alias(counter) for counter in (*LOAD_COUNTERS, "value_added")
        ]
        self._save(
            LOAD_COUNTS,
            union_all(counter_dfs)
            .groupBy("batch_id", "target")
            .agg(*sum_exprs)
            .fillna(0),
        )

    def _find_newcomers(self) -> DataFrame:
        """Find new names with a single comparison against the full client table. All steps reuse the small result."""
        delivery = self.delivery
        new_names_df = reconcile.newcomers(
            delivery.documents,
            self.store.read("clients"),
            delivery.snapshot,
            delivery.batches,
        )
        return materialized(new_names_df, "newcomers")

    @property
    def _unstored(self) -> DataFrame:
        return self._newcomers().select("full_name", "client_since")

    def _save(self, table: str, df: DataFrame) -> None:
        self.store.replace_batches(table, df, self.delivery.batches)
