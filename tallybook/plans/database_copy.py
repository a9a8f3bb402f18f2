"""Import and export the three main tables between the store and a relational database."""

from collections.abc import Collection, Mapping

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from tallybook.schemas import LINEAGE_COLUMNS, MAIN_TABLES, STORE_SCHEMAS
from tallybook.sources.database import Database
from tallybook.sources.store import Store

IMPORT_BATCH = "database-import"

# Partition columns for parallel JDBC reads. The second is a fallback for rows where the first is null.
JDBC_PARTITION_COLUMNS = {
    "clients": ("join_date", "client_id"),
    "estimates": ("date_created", "date_issued"),
    "invoices": ("date_created", "date_issued"),
}


def import_tables(
    store: Store, database: Database, column_mapping: Mapping[str, str] | None = None
) -> None:
    """Import the main tables from a database. A rerun overwrites the previous import.

    `column_mapping` maps database column names to store column names. Columns not in the store schema are dropped.
    """
    column_mapping = dict(column_mapping or {})
    for table in MAIN_TABLES:
        schema = database.read_table(store.spark, table).schema
        range_cols = [
            field.name
            for field in schema
            if isinstance(field.dataType, (DateType, IntegralType))
        ]
        partition_cols = [
            name
            for column in JDBC_PARTITION_COLUMNS[table]
            for name in range_cols
            if column_mapping.get(name, name) == column
        ]
        df = database.read_table(
            store.spark, table, spread_by=partition_cols
        ).withColumnsRenamed(column_mapping)
        common_fields = [
            field
            for field in STORE_SCHEMAS[table]
            if field.name in df.columns and field.name not in LINEAGE_COLUMNS
        ]
        store.replace_batches(
            table,
            df.select([F.col(f.name).cast(f.dataType) for f in common_fields]),
            [IMPORT_BATCH],
        )


def export_tables(
    store: Store, database: Database, batches: Collection[str] | None = None
) -> None:
    """Append the main tables, or selected batches, to a database. Clients are written first to satisfy foreign keys.

    Not idempotent: the database does not track batches, so exporting the same rows again duplicates them.
    """
    for table in MAIN_TABLES:
        database.append_table(table, store.read(table, batches).drop(*LINEAGE_COLUMNS))
