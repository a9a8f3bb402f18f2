"""JDBC tests against an in-process database. All passwords are fake."""

from collections import Counter
from contextlib import nullcontext

import pytest
from pyspark.errors import AnalysisException

from tallybook.plans import database_copy
from tallybook.schemas import LINEAGE_COLUMNS, MAIN_TABLES
from tallybook.sources.database import MAX_APPEND_ATTEMPTS, Database
from tallybook.sources.tables import DataFolder
from tests.support import get_physical_plan, collect_sorted_rows, collect_sorted_values


def test_export_import_round_trip_preserves_all_tables(spark, awkward_dir, store):
    source_store = DataFolder(spark, awkward_dir).working_copy(*MAIN_TABLES)
    database = Database.in_process(spark)
    database_copy.export_tables(source_store, database)
    for _ in range(2):
        database_copy.import_tables(store, database)
    for name in MAIN_TABLES:
        actual, expected = (
            Counter(table_store.read(name).drop(*LINEAGE_COLUMNS).collect())
            for table_store in (store, source_store)
        )
        assert actual == expected


@pytest.mark.parametrize("lost_tasks", [1, MAX_APPEND_ATTEMPTS])
def test_task_retry_after_commit_does_not_duplicate_rows(spark, lost_tasks):
    task_retries = iter(range(lost_tasks))

    class DuplicateWriteDatabase(Database):
        def _write(self, table, df):
            super()._write(table, df)
            if not df.isEmpty() and next(task_retries, None) is not None:
                super()._write(table, df.limit(1))

    database = DuplicateWriteDatabase.in_process(spark)
    should_fail = lost_tasks == MAX_APPEND_ATTEMPTS
    with (
        pytest.raises(RuntimeError, match="Nothing was appended")
        if should_fail
        else nullcontext()
    ):
        database.append_table("numbers", spark.range(3))
    assert collect_sorted_values(database.read_table(spark, "numbers"), "id") == (
        [] if should_fail else [0, 1, 2]
    )
    catalog = collect_sorted_rows(
        database.read_table(spark, "SYS.SYSTABLES"), "TABLETYPE", "TABLENAME"
    )
    assert [name for table_type, name in catalog if table_type == "T"] == ["NUMBERS"]


def test_append_matches_columns_by_name_ignoring_order_and_case(spark):
    database = Database.in_process(spark)
    database.append_table("pairs", spark.sql("SELECT 1 AS a, 2 AS b, 3 AS c"))
    database.append_table("pairs", spark.sql("SELECT 6 AS C, 4 AS a"))
    assert collect_sorted_rows(database.read_table(spark, "pairs")) == [
        (1, 2, 3),
        (4, None, 6),
    ]
    with pytest.raises(AnalysisException, match="`d` is not defined"):
        database.append_table("pairs", spark.sql("SELECT 7 AS d"))


def test_read_is_partitioned_and_does_not_expose_password(spark, awkward_dir):
    database = Database(
        Database.in_process(spark).url,
        {"user": "app", "password": "made-up"},
        max_connections=3,
    )
    database.append_table("invoices", DataFolder(spark, awkward_dir).invoices)
    totals_df = database.read_table(
        spark, "invoices", ["total"], spread_by="date_created"
    )
    plan = get_physical_plan(totals_df)
    assert "numPartitions=3" in plan and "full_name" not in plan
    assert "made-up" not in plan + repr(database)


def test_null_partition_key_falls_back_to_next_column(spark):
    database = Database(Database.in_process(spark).url, max_connections=3)
    database.append_table(
        "visits",
        spark.sql("SELECT id, IF(id % 10 = 0, id, NULL) AS rare FROM range(300)"),
    )
    visits = database.read_table(spark, "visits", spread_by=["rare", "id"])
    assert sorted(collect_sorted_values(visits, "id")) == list(range(300))
    assert "*IsNull(rare)" in get_physical_plan(visits)
    rows_per_partition = Counter(
        collect_sorted_values(visits.selectExpr("spark_partition_id() AS task"), "task")
    )
    assert len(rows_per_partition) == 3 and max(rows_per_partition.values()) <= 200


def test_from_session_reads_jdbc_config(spark):
    assert Database.from_session(spark) is None
    session = spark.newSession()
    for name, value in {
        "url": "jdbc:x",
        "password": "made-up",
        "connections": "2",
    }.items():
        session.conf.set(f"spark.tallybook.jdbc.{name}", value)
    assert Database.from_session(session) == Database(
        "jdbc:x", {"password": "made-up"}, 2
    )
