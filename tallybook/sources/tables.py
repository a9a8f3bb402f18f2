"""Read the input tables of the named queries from a data directory.

The directory either contains each of `TABLE_SCHEMAS` as `<name>.parquet`, or is a store built by the load jobs.
A store contains the export tables once `tallybook.plans.staging.stage_exports` has run.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallybook.scale.scratch import scratch_folder
from tallybook.schemas import (
    CLIENT_COLUMNS,
    CLIENT_FIELDS,
    ESTIMATES,
    INVOICES,
    INGESTION_COLUMNS,
    DocumentKind,
    export_schema,
    stored_schema,
)
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.store import Store

TABLE_SCHEMAS = {
    "export_files": export_schema("file_id", "file_path", "header_line"),
    "export_records": export_schema("record_pos", "file_id", "record_text"),
    "client_export": export_schema("row_pos", *CLIENT_FIELDS),
    "estimate_export": export_schema(
        "row_pos", "file_year", "file_month", *ESTIMATES.export_fields
    ),
    "invoice_export": export_schema(
        "row_pos", "file_year", "file_month", *INVOICES.export_fields
    ),
    "stored_clients": stored_schema(*CLIENT_COLUMNS),
    "stored_estimates": stored_schema(*ESTIMATES.fields, *INGESTION_COLUMNS),
    "stored_invoices": stored_schema(*INVOICES.fields, *INGESTION_COLUMNS),
}

EXPORT_TABLES = {ESTIMATES: "estimate_export", INVOICES: "invoice_export"}


@dataclass(frozen=True)
class DataFolder:
    """Read-only access to the input tables. Explicit schemas avoid running a Spark job for schema inference."""

    spark: SparkSession
    folder: str

    def read_table(self, table: str) -> DataFrame:
        """Read a table defined in `TABLE_SCHEMAS`."""
        schema = TABLE_SCHEMAS[table]
        if self._store:
            return self._store.read(table.removeprefix("stored_")).select(*schema.names)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    @property
    def clients(self) -> DataFrame:
        """The stored clients."""
        return self.read_table("stored_clients")

    @property
    def estimates(self) -> DataFrame:
        """The stored estimates."""
        return self.read_table("stored_estimates")

    @property
    def invoices(self) -> DataFrame:
        """The stored invoices."""
        return self.read_table("stored_invoices")

    @property
    def documents(self) -> dict[DocumentKind, DataFrame]:
        """The stored documents, keyed by document kind."""
        return {ESTIMATES: self.estimates, INVOICES: self.invoices}

    @property
    def snapshot(self) -> DataFrame:
        """The full client export, with raw string values."""
        return self.read_table("client_export")

    @property
    def archive(self) -> tuple[DataFrame, DataFrame]:
        """The raw export directory, as its file listing and unparsed records."""
        return self.read_table("export_files"), self.read_table("export_records")

    def export(self, kind: DocumentKind) -> DataFrame:
        """Read the monthly exports for one document kind, with raw string values."""
        return self.read_table(EXPORT_TABLES[kind])

    @property
    def exports(self) -> dict[DocumentKind, DataFrame]:
        """The exported documents, keyed by document kind."""
        return {kind: self.export(kind) for kind in EXPORT_TABLES}

    def working_copy(self, *tables: str) -> Store:
        """Shallow-clone only the given stored tables into a new store in the shared scratch directory."""
        table_sources = {
            table: self._store or f"{self.folder}/stored_{table}.parquet"
            for table in tables
        }
        return Store.copy_of(
            self.spark, scratch_folder(self.spark, "store"), table_sources
        )

    @cached_property
    def _store(self) -> Store | None:
        is_store = FileSystem(self.spark, self.folder).exists(f"{self.folder}/clients")
        return Store(self.spark, self.folder) if is_store else None
