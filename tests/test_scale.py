"""Tests that the skew-handling utilities match standard Spark results while spreading work across partitions."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallybook.operators.versions import find_snapshot_drift
from tallybook.queries import audits, clients, reports, sales
from tallybook.scale.buckets import join_by_bucket
from tallybook.scale.components import connected_components
from tallybook.scale.concurrency import run_once, run_concurrently
from tallybook.scale.key_filter import split_by_frequency, split_by_key
from tallybook.scale.lookup import lookup_join
from tallybook.scale.ordering import ordered_scan
from tallybook.scale.scratch import shared_folder
from tallybook.scale.sizing import repartition_for_growth
from tallybook.schemas import CLIENT_FIELDS
from tallybook.sources.local_rows import create_local_df
from tests.support import get_physical_plan, collect_sorted_rows, collect_sorted_values


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, of which a third have key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(30_000, numPartitions=16).withColumn("key", key)


@pytest.fixture
def skew_counts_early(spark, as_if_large):
    """Lower the AQE skew join thresholds so that partitions of only a few kilobytes can be split."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    ("how", "null_safe"),
    [("left", False), ("inner", True), ("left_semi", True), ("left_anti", False)],
)
def test_lookup_join_matches_standard_join(
    spark, skewed, skew_counts_early, how, null_safe
):
    lookup_df = create_local_df(
        spark,
        [(key, "x") for key in (None, 0, *range(0, 600, 2))],
        "other bigint, value string",
    )
    join_condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if null_safe
        else F.col("key") == F.col("other")
    )
    actual_df = lookup_join(
        skewed, lookup_df.withColumnRenamed("other", "key"), "key", how, null_safe
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.join(lookup_df, join_condition, how).drop("other")
    )


def test_lookup_join_on_aggregate_mitigates_skew_unlike_standard_join(
    spark, skewed, skew_counts_early
):
    lookup_df = spark.range(1000).selectExpr("id % 500 AS key").groupBy("key").count()
    both_sides_predicate = "id + coalesce(count, 1) > 0"
    assert (
        largest_partition_share(
            skewed.join(lookup_df, "key", "left").filter(both_sides_predicate)
        )
        > 0.33
    )
    assert (
        largest_partition_share(
            lookup_join(skewed, lookup_df, "key").filter(both_sides_predicate)
        )
        < 0.2
    )


def test_snapshot_drift_uses_skew_join_for_hot_stored_name(skewed, skew_counts_early):
    blank_columns = dict.fromkeys(CLIENT_FIELDS, F.lit(""))
    overrides = {
        "full_name": F.col("key").cast("string"),
        "city": F.col("id").cast("string"),
        "row_pos": F.col("id"),
    }
    clients_df = skewed.withColumns(blank_columns | overrides)
    drift_df = find_snapshot_drift(clients_df, clients_df)
    assert len(drift_df.collect()) == 20_000 - 500
    assert "skew=true" in get_physical_plan(drift_df)


def test_lookup_join_broadcasts_small_table(spark, skewed):
    plan = get_physical_plan(lookup_join(skewed, spark.range(5).toDF("key"), "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("group", [[], ["key"]])
def test_ordered_scan_matches_window_functions(skewed, as_if_large, group):
    df = skewed.dropna()
    window = Window.partitionBy(*group).orderBy(F.desc("id"))
    expected_df = df.select(
        "id",
        *[expr.over(window) for expr in (F.row_number(), F.sum("id"), F.lag("id"))],
    )
    actual_df = ordered_scan(
        df, [F.desc("id")], group, running_sums={"total": "id"}, previous=["id"]
    )
    assert collect_sorted_rows(
        actual_df, "id", "position", "total", "previous.id"
    ) == collect_sorted_rows(expected_df)
    assert largest_partition_share(actual_df.filter("position > 0")) < 0.45


def test_repartition_for_growth_preserves_parallelism_after_distinct(spark):
    df = spark.range(1000, numPartitions=1).selectExpr("id % 900 AS key")
    assert largest_partition_share(repartition_for_growth(df, growth=1).distinct()) == 1
    assert (
        largest_partition_share(repartition_for_growth(df, growth=10**6).distinct())
        < 0.2
    )


@pytest.mark.parametrize(
    ("words", "most"), [(1000, 1010), (1, 3000)], ids=["roomy", "full"]
)
def test_key_filter_preserves_all_rows_without_false_negatives(spark, words, most):
    df = spark.range(3000).toDF("key")
    candidates, unmatched = (
        collect_sorted_values(split_df, "key")
        for split_df in split_by_key(df, df.filter("key < 1000"), words=words)
    )
    assert (
        candidates[:1000] == list(range(1000))
        and len(candidates) <= most
        and sorted(candidates + unmatched) == list(range(3000))
    )


def test_split_by_frequency_isolates_all_hot_key_rows(spark):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key"
    )
    frequent, rare = (
        collect_sorted_values(split_df, "id")
        for split_df in split_by_frequency(df, "key", identity="id")
    )
    assert rare == list(range(1, 9000, 3)) and sorted(frequent + rare) == list(
        range(9000)
    )


def test_tiled_bucket_join_returns_each_pair_once(spark):
    left_df = spark.range(40).selectExpr("id % 3 AS bucket", "id AS a")
    right_df = spark.range(25).selectExpr("id % 3 AS bucket", "id AS b")
    bucket_sizes_df = create_local_df(
        spark, [(0, 14, 9), (1, 13, 8)], "bucket bigint, left_rows int, right_rows int"
    )
    expected_df = left_df.join(right_df, "bucket").filter("bucket < 2")
    assert collect_sorted_rows(
        join_by_bucket(left_df, right_df, bucket_sizes_df, tile_side=4)
    ) == collect_sorted_rows(expected_df)


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = [f"chain {number}" for number in random.Random(0).sample(range(200), 200)]
    groups = [
        chain,
        [f"star {number}" for number in range(100)],
        *([f"a{n}", f"b{n}"] for n in range(20)),
        ["loop"],
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((group[-1], node) for group in groups[1:] for node in group),
    ]
    labels_df = connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in components) == sorted(map(sorted, groups))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(3).count())]
        )
    assert counts == [3]


def test_run_once_executes_once_across_concurrent_calls(spark):
    counts = []
    shared_action = run_once(lambda: counts.append(spark.range(3).count()))
    run_concurrently(spark, [shared_action] * 4)
    assert counts == [3]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)


@pytest.mark.parametrize(
    ("query", "shuffles", "expected"),
    [
        (
            clients.classify_estimate_names,
            1,
            "EqualTo(file_year,2025), EqualTo(file_month,7)",
        ),
        (clients.latest_client_versions, 1, "partial_max_by"),
        (sales.client_overview, 1, "ReadSchema: struct<full_name:string>"),
        (sales.open_hot_leads, 1, "GreaterThanOrEqual(date_issued,2025-04-01)"),
        (sales.estimate_revision_runs, 2, "partial_count"),
        (audits.document_amount_mismatches, 0, "IsNotNull(total)"),
        (reports.top_clients_per_month, 3, "row_number(), 5, Partial"),
    ],
)
def test_plans_have_expected_pushdowns_and_shuffle_counts(
    spark, sample_dir, query, shuffles, expected
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert expected in plan
    assert plan.count("hashpartitioning") == shuffles
