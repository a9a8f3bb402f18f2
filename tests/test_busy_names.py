"""Tests for skew handling: correct results for skewed and unskewed names, and low shuffle volume. Data is synthetic."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallybook.operators import funnel
from tallybook.queries import clients, clients_sql, sales, sales_sql
from tallybook.scale.key_filter import SKEWED_NAME_MIN_ROWS, split_skewed_names
from tallybook.sources.tables import DataFolder
from tests.awkward_data import write_data_folder
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    measure_shuffle_bytes,
    table,
)

SKEWED_NAMES = ["Big", "", None]
UNSKEWED_NAMES = ["big", "Big ", " ", *(f"Client {number}" for number in range(200))]
START_DATE = date(2024, 1, 1)


def make_skewed_names(rng):
    return SKEWED_NAMES * 2 * SKEWED_NAME_MIN_ROWS + [
        name for name in UNSKEWED_NAMES for _ in range(rng.randint(1, 20))
    ]


def make_edge_case_documents(rng, number_column):
    """Generate documents with low-cardinality columns so nulls and ties are common. Every tenth row is duplicated."""
    dates = [
        None,
        *(
            START_DATE + timedelta(offset)
            for offset in (0, 1, 31, 62, 63, 64, 200, 230, 900)
        ),
    ]
    rows = [
        {
            number_column: rng.choice([None, "", "9", "10", "10a"]),
            "full_name": name,
            "total": rng.choice(
                [None, Decimal(rng.randint(-3, 3)), Decimal(rng.randint(-9999, 9999))]
            ),
            "date_issued": rng.choice(dates),
            "date_created": rng.choice(dates),
        }
        for name in make_skewed_names(rng)
    ]
    return rows + rows[::10]


def make_edge_case_clients(rng, names):
    """Generate clients with values that match only after normalization, and duplicate, null or unparseable IDs."""
    values = [None, "", " ; ", "Elm", "elm", " Elm_", "Oak\tRow", "Oak Row"]
    return [
        {
            "full_name": name,
            "client_id": rng.choice([None, "x", "9", " 10"]),
            "city": rng.choice(values),
            "private_notes": rng.choice([*values, str(rng.randrange(50))]),
        }
        for name in names
    ]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rng = random.Random(0)
    unmatched_invoices = [
        {"full_name": name, "date_issued": START_DATE - timedelta(1)}
        for name in ("Big", "big", "Nobody")
    ]
    later_invoices = [
        {"full_name": name, "date_issued": START_DATE + timedelta(899)}
        for name in ("Big", "big")
    ]
    tables = {
        "stored_estimates": make_edge_case_documents(rng, "estimate_number"),
        "stored_invoices": make_edge_case_documents(rng, "invoice_number")
        + unmatched_invoices
        + later_invoices,
        "stored_clients": [
            row | {"client_id": None}
            for row in make_edge_case_clients(rng, make_skewed_names(rng))
        ],
        "client_export": [
            *make_edge_case_clients(
                rng, [*SKEWED_NAMES, "Nobody", *UNSKEWED_NAMES[:150]] * 3
            ),
            {"full_name": "'Big'\xa0", "client_id": "11", "city": "Elm;"},
        ],
    }
    return write_data_folder(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    """Write unskewed data: a few documents per client, mostly on distinct dates. Some clients have changed city."""
    rng = random.Random(0)
    names = [rng.randbytes(8).hex() for _ in range(2000)]

    def make_documents(number_column, count):
        dates = [START_DATE + timedelta(rng.randrange(1000)) for _ in range(count)]
        return [
            {
                number_column: str(n),
                "full_name": rng.choice(names),
                "total": n,
                "date_issued": day,
                "date_created": day,
            }
            for n, day in enumerate(dates)
        ]

    client_rows = [
        {"full_name": name, "private_notes": rng.randbytes(40).hex()} for name in names
    ]
    tables = {
        "stored_clients": client_rows,
        "client_export": [row | {"city": "Elm"} for row in client_rows[:100]]
        + client_rows[100:],
        "stored_estimates": make_documents("estimate_number", 12_000),
        "stored_invoices": make_documents("invoice_number", 4000),
    }
    return write_data_folder(tmp_path_factory.mktemp("plain"), tables)


@pytest.fixture
def cost(spark, tmp_path_factory, as_if_large):
    """Return a function that measures the shuffle bytes written while building and collecting a DataFrame."""

    def measure_shuffle_cost(build_df, *args):
        return measure_shuffle_bytes(
            spark, tmp_path_factory.mktemp("events"), lambda: build_df(*args).collect()
        )

    return measure_shuffle_cost


@pytest.fixture
def times_shuffled(spark, plain_dir, cost):
    """Return a function that measures a query's shuffle bytes relative to repartitioning the tables once by name."""

    def measure_shuffle_ratio(query, *tables):
        baseline_bytes = sum(
            cost(DataFolder(spark, plain_dir).read_table(name).repartition, "full_name")
            for name in tables
        )
        return cost(query, spark, plain_dir) / baseline_bytes

    return measure_shuffle_ratio


def test_detects_skewed_name_with_identical_rows(spark):
    name = F.expr("CASE id % 3 WHEN 0 THEN 'Big' WHEN 1 THEN string(id % 50) END")
    skewed_df, unskewed_df = split_skewed_names(
        spark.range(6 * SKEWED_NAME_MIN_ROWS).select(name.alias("full_name"))
    )
    assert collect_sorted_rows(skewed_df.groupBy("full_name").count()) == [
        (None, 2 * SKEWED_NAME_MIN_ROWS),
        ("Big", 2 * SKEWED_NAME_MIN_ROWS),
    ]
    assert unskewed_df.count() == 2 * SKEWED_NAME_MIN_ROWS


class TestInvoicesBesideEstimates:
    def test_matches_sql_with_nulls_ties_and_duplicates(
        self, spark, odd_dir, as_if_large
    ):
        result_df = sales.invoice_to_estimate_match(spark, odd_dir)
        assert_matches_sql(result_df, sales_sql.INVOICE_TO_ESTIMATE_MATCH, odd_dir)

    def test_unskewed_documents_are_shuffled_once(self, times_shuffled):
        assert (
            0
            < times_shuffled(
                sales.invoice_to_estimate_match, "stored_estimates", "stored_invoices"
            )
            < 1.2
        )

    def test_skewed_name_is_spread_across_partitions(self, spark, odd_dir, as_if_large):
        result_df = sales.invoice_to_estimate_match(spark, odd_dir).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_partition = Counter(
            row.task for row in result_df.collect() if row.full_name == "Big"
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


class TestRevisionRuns:
    def test_matches_sql_with_nulls_ties_and_duplicates(
        self, spark, odd_dir, as_if_large
    ):
        assert_matches_sql(
            sales.estimate_revision_runs(spark, odd_dir),
            sales_sql.ESTIMATE_REVISION_RUNS,
            odd_dir,
        )

    @pytest.mark.parametrize("max_pause_days", [0, -1])
    def test_same_day_estimates_always_share_a_run(self, spark, max_pause_days):
        offsets_and_totals = [(0, Decimal(5)), (0, Decimal(7)), (0, None), (1, None)]
        rows = [
            {
                "full_name": "Ann",
                "date_created": START_DATE + timedelta(n),
                "total": total,
            }
            for n, total in offsets_and_totals
        ]
        runs_df = funnel.revision_runs(
            table(spark, "stored_estimates", rows), max_pause_days
        )
        actual = collect_sorted_rows(
            runs_df, "run_number", "estimates_count", "first_total", "last_total"
        )
        assert actual == [(1, 3, 7, 7), (2, 1, None, None)]

    def test_unskewed_estimates_are_shuffled_once(self, times_shuffled):
        assert 0 < times_shuffled(sales.estimate_revision_runs, "stored_estimates") < 1

    def test_skewed_name_is_aggregated_before_shuffle(self, spark, cost):
        date_created = F.date_add(
            F.lit(START_DATE), (F.col("id") % 10).cast("int")
        ).alias("date_created")
        estimates = spark.range(100_000, numPartitions=4).select(
            F.lit("Big").alias("full_name"), date_created, F.col("id").alias("total")
        )
        assert (
            cost(funnel.revision_runs, estimates)
            < cost(estimates.repartition, "full_name") / 10
        )


class TestDrift:
    def test_matches_sql_with_nulls_ties_and_duplicates(self, spark, odd_dir):
        assert_matches_sql(
            clients.snapshot_drift(spark, odd_dir), clients_sql.SNAPSHOT_DRIFT, odd_dir
        )

    def test_matches_sql_without_broadcast_joins(self, spark, odd_dir, as_if_large):
        assert_matches_sql(
            clients.snapshot_drift(spark, odd_dir), clients_sql.SNAPSHOT_DRIFT, odd_dir
        )

    def test_unskewed_clients_and_versions_are_shuffled_once(self, times_shuffled):
        assert (
            0
            < times_shuffled(clients.snapshot_drift, "stored_clients", "client_export")
            < 1.3
        )
