"""The store: a directory of Parquet tables with atomic commits.

Parquet cannot be updated in place, and a job can fail mid-write. Each write therefore goes to a new numbered
directory, `<store>/<table>/<number>-<id>/`, and becomes visible only once its `_commit.json` is written there.
Earlier directories are immutable, so a DataFrame keeps a snapshot of the table as of the time it was read.

Concurrent writers to the same table are not supported.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybook.schemas import STORE_SCHEMAS
from tallybook.sources.filesystem import FileSystem
from tallybook.sources.local_rows import create_empty_df

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"
ORIGINS_FILE = "_origins.json"

APPEND = "append"
REPLACE_BATCHES = "replace_batches"
REWRITE = "rewrite"


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write: its data path, write mode, batch IDs and schema."""

    path: str
    mode: str
    batches: frozenset[str]
    schema: StructType

    @classmethod
    def from_record(cls, path: str, record: Mapping) -> "Commit":
        """Deserialize a commit from the format produced by `record`."""
        return cls(
            path,
            record["mode"],
            frozenset(record["batches"]),
            StructType.fromJson(record["schema"]),
        )

    @property
    def record(self) -> dict:
        """The commit as a JSON-serializable dict. Omits the path so the store can be relocated."""
        return {
            "mode": self.mode,
            "batches": sorted(self.batches),
            "schema": self.schema.jsonValue(),
        }


class Store:
    """Reads and writes the tables under a root directory. `batch_id` identifies the load that wrote each row."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._origins = self._read_json(f"{self.root}/{ORIGINS_FILE}") or {}
        self._seen: dict[str, Commit] = {}

    @classmethod
    def copy_of(
        cls, spark: SparkSession, root: str, table_sources: Mapping[str, "str | Store"]
    ) -> "Store":
        """Create a store by shallow-cloning existing tables, each from a Parquet path or another store.

        The clone is copy-on-write: no data is copied until a job rewrites its table, and sources are never modified.
        """
        origins = {}
        for table, source in table_sources.items():
            if isinstance(source, Store):
                commits = source._commits(table)
            else:
                commits = [
                    Commit(
                        FileSystem(spark, source).qualified(source),
                        REWRITE,
                        frozenset(),
                        StructType(),
                    )
                ]
            origins[table] = {commit.path: commit.record for commit in commits}
        FileSystem(spark, root).create_text(
            f"{root}/{ORIGINS_FILE}", json.dumps(origins)
        )
        return cls(spark, root)

    def read(self, table: str, batches: Collection[str] | None = None) -> DataFrame:
        """Read a table's current rows. If `batches` is given, filter to those and prune unrelated directories."""
        commits = self._since_last_rewrite(table)
        if table not in STORE_SCHEMAS and not commits:
            raise FileNotFoundError(f"The store at {self.root} has no table {table}")
        schema = STORE_SCHEMAS.get(table) or commits[-1].schema

        scans = [
            self._scan(paths, schema, superseded)
            for superseded, paths in _folders_to_read(commits, batches).items()
        ]
        df = (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, schema)
        )
        return df if batches is None else df.filter(F.col("batch_id").isin(*batches))

    def append(self, table: str, df: DataFrame, batches: Collection[str]) -> None:
        """Append the rows of `batches`, matching columns by name. Missing columns are read as null.

        The `batch_id` column is optional when writing a single batch.
        """
        self._write(table, _with_batch_id(df, batches), APPEND, batches)

    def replace_batches(
        self, table: str, df: DataFrame, batches: Collection[str]
    ) -> None:
        """Write like `append`, but overwrite any existing rows of these batches."""
        self._write(table, _with_batch_id(df, batches), REPLACE_BATCHES, batches)

    def replace_batches_of(
        self, tables: Sequence[str], df: DataFrame, batches: Collection[str]
    ) -> None:
        """Replace batches in several tables in a single pass, routing each row by its `table` column.

        Tables are committed one at a time, in the order given.
        """
        df = _with_batch_id(df, batches)
        schema = df.drop("table").schema
        for table in tables:
            _check_types(table, schema)
        staging_dir = f"{self.root}/_staging/{uuid4().hex}"
        df.write.partitionBy("table").parquet(staging_dir)
        for table in tables:
            path = self._next_folder(table)
            partition_path = f"{staging_dir}/table={table}"
            if self._files.exists(partition_path):
                self._files.rename(partition_path, path)
            self._commit(
                table, Commit(path, REPLACE_BATCHES, frozenset(batches), schema)
            )

    def rewrite(self, table: str, df: DataFrame, batches: Collection[str] = ()) -> None:
        """Overwrite the table and mark `batches` complete in the same commit. `df` may be derived from the table."""
        self._write(table, df, REWRITE, batches)

    def update(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        batches: Collection[str | None],
    ) -> None:
        """Apply `transform` to the given batches and write them back, without rewriting other batches.

        None denotes legacy rows that predate the store and have no batch ID. `transform` then gets the whole table.
        """
        if None in batches:
            self.rewrite(table, transform(self.read(table)))
        elif batches:
            self.replace_batches(table, transform(self.read(table, batches)), batches)

    def last_written(self, table: str) -> DataFrame:
        """Read the rows of a table's latest commit, including any extra columns the job wrote."""
        commit = self._commits(table)[-1]
        return self._scan([commit.path], commit.schema)

    def batches(self, table: str) -> set[str]:
        """Return the IDs of all batches committed to the table, including empty ones."""
        return {
            batch_id for commit in self._commits(table) for batch_id in commit.batches
        }

    def tables(self) -> list[str]:
        """Return the names of all readable tables."""
        table_dirs = {
            entry.name
            for entry in self._files.entries(self.root)
            if entry.is_folder and entry.name[0] != "_"
        }
        return sorted(
            {table for table in table_dirs if self._commits(table)} | set(STORE_SCHEMAS)
        )

    def folders_in_use(self, table: str) -> list[str]:
        """Return the directories a read may scan. Parquet files in the table's other directories are obsolete."""
        return [commit.path for commit in self._since_last_rewrite(table)]

    def _scan(
        self,
        paths: list[str],
        schema: StructType,
        superseded: frozenset[str] = frozenset(),
    ) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df.filter(F.isnull("batch_id") | ~F.col("batch_id").isin(*superseded))
            if superseded
            else df
        )

    def _write(
        self, table: str, df: DataFrame, mode: str, batches: Collection[str]
    ) -> None:
        _check_types(table, df.schema)
        path = self._next_folder(table)
        df.write.parquet(path)
        self._commit(table, Commit(path, mode, frozenset(batches), df.schema))

    def _next_folder(self, table: str) -> str:
        table_dir = f"{self.root}/{table}"
        versions = [
            int(entry.name.partition("-")[0])
            for entry in self._files.entries(table_dir)
            if entry.is_folder
        ]
        return f"{table_dir}/{max(versions, default=0) + 1:010d}-{uuid4().hex[:8]}"

    def _commit(self, table: str, commit: Commit) -> None:
        self._files.create_text(
            f"{commit.path}/{COMMIT_FILE}", json.dumps(commit.record)
        )
        self._seen[commit.path] = commit
        log.debug("Changed %s by %s of %s", table, commit.mode, sorted(commit.batches))

    def _since_last_rewrite(self, table: str) -> list[Commit]:
        commits = self._commits(table)
        rewrite_indices = [
            index for index, commit in enumerate(commits) if commit.mode == REWRITE
        ]
        return commits[max(rewrite_indices, default=0) :]

    def _commits(self, table: str) -> list[Commit]:
        """Return the table's commits, oldest first, starting with any inherited from its clone source."""
        commits = [
            Commit.from_record(path, record)
            for path, record in self._origins.get(table, {}).items()
        ]
        for path in [
            entry.path
            for entry in self._files.entries(f"{self.root}/{table}")
            if entry.is_folder
        ]:
            if path not in self._seen and (
                record := self._read_json(f"{path}/{COMMIT_FILE}")
            ):
                self._seen[path] = Commit.from_record(path, record)
            if path in self._seen:
                commits.append(self._seen[path])
        return commits

    def _read_json(self, path: str) -> dict | None:
        return (
            json.loads(self._files.first_line(path))
            if self._files.exists(path)
            else None
        )


def count_rows_per_batch(df: DataFrame) -> dict[str | None, int]:
    """Return the row count for each `batch_id` in the DataFrame."""
    return dict(df.groupBy("batch_id").count().collect())


def _folders_to_read(
    commits: Sequence[Commit], batches: Collection[str] | None
) -> dict[frozenset[str], list[str]]:
    """Return the directories that may hold current rows of `batches`, grouped by the batch IDs superseded in them."""
    paths_by_superseded = defaultdict(list)
    superseded: frozenset[str] = frozenset()
    for commit in reversed(commits):
        active_batches = commit.batches - superseded
        if commit.mode == REWRITE:
            # A full rewrite can contain rows from any batch, provided it has a `batch_id` column.
            if batches is None or "batch_id" in commit.schema.names:
                paths_by_superseded[superseded].append(commit.path)
        elif active_batches and (
            batches is None or active_batches.intersection(batches)
        ):
            paths_by_superseded[commit.batches & superseded].append(commit.path)
        if commit.mode == REPLACE_BATCHES:
            superseded |= commit.batches
    return paths_by_superseded


def _with_batch_id(df: DataFrame, batches: Collection[str]) -> DataFrame:
    if "batch_id" in df.columns:
        return df
    if len(batches) != 1:
        raise ValueError(
            f"Rows without a batch_id must belong to one batch, not to {sorted(batches)}"
        )
    return df.withColumn("batch_id", F.lit(next(iter(batches))))


def _check_types(table: str, schema: StructType) -> None:
    expected_types = {
        field.name: field.dataType for field in STORE_SCHEMAS.get(table, ())
    }
    if mismatched_columns := [
        field.name
        for field in schema
        if expected_types.get(field.name, field.dataType) != field.dataType
    ]:
        raise TypeError(
            f"Columns {mismatched_columns} do not have the types of table {table}"
        )
