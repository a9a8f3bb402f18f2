"""Structured Streaming jobs that apply the same rules as the batch jobs. Results are independent of arrival order.

No job sets a watermark: an export can resend or correct a document years later, and late data must never be
dropped. State therefore grows with the number of keys, and is stored on disk in RocksDB.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybook.functions.values import read_date
from tallybook.operators.combine import union_with_label
from tallybook.operators.conform import cast_columns, clean_columns, filter_named_rows
from tallybook.operators.monthly import invoice_totals
from tallybook.operators.reconcile import UNREADABLE
from tallybook.operators.versions import get_current_clients
from tallybook.plans.document_load import load_documents_month
from tallybook.plans.options import LoadOptions
from tallybook.schemas import DOCUMENT_KINDS, DocumentKind
from tallybook.sources.keyed_table import KeyedTable
from tallybook.sources.store import Store
from tallybook.sources.tables import TABLE_SCHEMAS
from tallybook.streaming.inbox import read_inbox

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps each streaming target table to its source export tables.
STREAMED_TABLES = {
    "estimates": ("estimate_export",),
    "invoices": ("invoice_export",),
    "invoice_value": ("invoice_export",),
    "distinct_invoices": ("invoice_export",),
    "client_versions": ("client_export",),
    "client_status": ("estimate_export", "invoice_export"),
}

_start_lock = Lock()


@dataclass(frozen=True)
class StreamingJobRunner:
    """Starts streaming jobs that write to a single store.

    Each job checkpoints inside the store, and writes are idempotent: a retry overwrites the previous attempt at the
    same micro-batch. A restarted job therefore resumes from its checkpoint without losing or duplicating rows.

    every: trigger interval, such as "1 minute". If unset, a job processes all available data and then stops.
    state_partitions: number of state partitions, fixed on a job's first run. Defaults to the session's shuffle
        partition count.
    """

    store: Store
    every: str | None = None
    state_partitions: int | None = None

    @property
    def client_versions(self) -> KeyedTable:
        """The target table of `track_client_versions`."""
        return KeyedTable(self.store, "client_versions")

    @property
    def client_status(self) -> KeyedTable:
        """The target table of `track_client_status`."""
        return KeyedTable(self.store, "client_status")

    def follow_inbox(
        self, table_name: str, inbox: str, options: LoadOptions
    ) -> StreamingQuery:
        """Start the job for a table in `STREAMED_TABLES`. `inbox` holds one Parquet directory per export table."""
        jobs = {
            **{
                kind.name: partial(self.load, kind=kind, options=options)
                for kind in DOCUMENT_KINDS
            },
            "invoice_value": self.track_invoice_value,
            "distinct_invoices": self.pass_distinct_invoices,
            "client_versions": self.track_client_versions,
            "client_status": self.track_client_status,
        }
        spark = self.store.spark
        exports = STREAMED_TABLES[table_name]
        return jobs[table_name](
            *[
                read_inbox(spark, f"{inbox}/{export}", TABLE_SCHEMAS[export])
                for export in exports
            ]
        )

    def load(
        self, export_df: DataFrame, kind: DocumentKind, options: LoadOptions
    ) -> StreamingQuery:
        """Validate each micro-batch against the current clients and append documents to their table or quarantine."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_documents_month(
                self.store, kind, batch_df, [f"stream-{batch_id}"], options
            )

        return self._start(kind.name, export_df, "append", write_batch)

    def track_invoice_value(self, invoices: DataFrame) -> StreamingQuery:
        """Maintain the invoice count and total value per issue month in `invoice_value`."""

        def write_batch(totals_df: DataFrame, _batch_id: int) -> None:
            self.store.rewrite("invoice_value", totals_df)

        return self._start(
            "invoice_value",
            invoice_totals(_filter_parseable_invoices(invoices)),
            "complete",
            write_batch,
        )

    def track_client_versions(self, snapshot: DataFrame) -> StreamingQuery:
        """Upsert the latest version per client name into `client_versions`, ignoring late-arriving older versions."""
        table = self.client_versions
        return self._start(
            table.name,
            get_current_clients(snapshot),
            "update",
            table.upsert,
            ROCKSDB_STATE_SETTINGS,
        )

    def pass_distinct_invoices(self, invoices: DataFrame) -> StreamingQuery:
        """Deduplicate invoices by number, name, date and total, appending first occurrences to `distinct_invoices`."""
        # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. The timestamp is that of the
        # micro-batch and is stored in the checkpoint, so a retried batch flags the same invoices as new.
        typed_df = clean_columns(
            _filter_parseable_invoices(invoices), ["full_name"]
        ).withColumn("batch_time", F.current_timestamp())
        grouped = typed_df.groupBy(
            "invoice_number", "full_name", "date_issued", "total"
        )
        is_new = F.min("batch_time") == F.max("batch_time")
        new_invoices = (
            grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.store.replace_batches(
                "distinct_invoices", batch_df, [f"stream-{batch_id}"]
            )

        return self._start(
            "distinct_invoices",
            new_invoices,
            "update",
            write_batch,
            ROCKSDB_STATE_SETTINGS,
        )

    def track_client_status(
        self, estimates: DataFrame, invoices: DataFrame
    ) -> StreamingQuery:
        """Maintain `client_status`. The streams are unioned rather than joined, so state is one row per client name."""
        streams = {"estimate": estimates, "invoice": invoices}
        documents = union_with_label(
            {
                label: df.select("full_name", "date_issued")
                for label, df in streams.items()
            },
            "side",
        )
        documents = filter_named_rows(documents).withColumn(
            "date_issued", read_date("date_issued")
        )
        has_label = {label: F.col("side") == label for label in streams}
        status_df = documents.groupBy("full_name").agg(
            F.when(F.count_if(has_label["invoice"]) > 0, "customer")
            .otherwise("lead")
            .alias("status"),
            *[
                F.count_if(has_label[label]).alias(f"{label}s_count")
                for label in streams
            ],
            *[
                F.min(F.when(has_label[label], F.col("date_issued"))).alias(
                    f"first_{label}"
                )
                for label in streams
            ],
        )
        return self._start(
            self.client_status.name,
            status_df,
            "update",
            self.client_status.upsert,
            ROCKSDB_STATE_SETTINGS,
        )

    def _start(
        self,
        job_name: str,
        stream_df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoints/{job_name}"
        )
        writer = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A streaming query copies the session config at startup, so the overrides are only needed during `start()`.
        with _start_lock, _session_settings(
            stream_df.sparkSession, {**(settings or {}), **shuffle_conf}
        ):
            return writer.start()


def _filter_parseable_invoices(invoices: DataFrame) -> DataFrame:
    return cast_columns(invoices, ["total", "date_issued"]).filter(~F.col(UNREADABLE))


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
