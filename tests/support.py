"""Helpers that build small tables and compare results."""

import csv
import io
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallybook.sources.local_rows import create_local_df
from tallybook.sources.store import Store
from tallybook.sources.tables import TABLE_SCHEMAS

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the named table's schema. Omitted columns are null, and `row_pos` starts at 1."""
    schema = TABLE_SCHEMAS[name]
    numbered_rows = (
        {"row_pos": position, **row} for position, row in enumerate(rows, start=1)
    )
    return create_local_df(
        spark,
        ([row.get(column) for column in schema.names] for row in numbered_rows),
        schema,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows, including duplicates, match the SQL result. Doubles use a relative tolerance."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [
        _SQL_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, types))

    actual_rows = collect_sorted_rows(result_df)
    expected_rows = sort_rows(expected.fetchall())
    if "double" not in types:
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (
            not extra and not missing
        ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"
        return
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _values_match(value, other) -> bool:
    both_doubles = isinstance(value, float) and isinstance(other, float)
    return math.isclose(value, other, rel_tol=1e-12) if both_doubles else value == other


def get_physical_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the shuffle bytes written by `action`, using an event log saved to `log_dir`, which must be empty."""
    jvm = spark.sparkContext._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    task_metrics = (
        json.loads(line).get("Task Metrics")
        for line in (log_dir / "events").read_bytes().splitlines()
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
        if metrics
    )


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files under `root` without newline translation and return the root path."""
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_report(report_dir: Path) -> list[list[str]]:
    """Parse a report with Python's `csv` module and return the header, then the rows of all part files in order."""
    texts = [
        part.read_bytes().decode() for part in sorted(report_dir.glob("part-*.csv"))
    ]
    parts = [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]
    assert len({tuple(part[0]) for part in parts}) == 1
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def snapshot_store(store: Store) -> dict[str, Counter]:
    """Collect the rows of every table so that two store states can be compared."""
    return {name: Counter(store.read(name).collect()) for name in store.tables()}


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


class CrashBeforeCommitStore(Store):
    """A store that raises `SimulatedCrash` just before committing a write to the given table."""

    def __init__(self, store: Store, failing_table: str):
        super().__init__(store.spark, store.root)
        self._fatal_table = failing_table

    def _commit(self, table, commit):
        if table == self._fatal_table:
            raise SimulatedCrash(table)
        super()._commit(table, commit)
