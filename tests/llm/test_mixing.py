import math
from collections import Counter, defaultdict
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from tallybook.llm import queries
from tallybook.llm.mixing import plan_mix
from tallybook.llm.splitting_tree import allocate_to_shards, sample_hypergeometric
from tallybook.sources.local_rows import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_table_rows,
    split_words,
)


def compute_capped_targets(sizes):
    """Allocate targets by cyclic weights 1, 2, 3, redistributing the excess until no source exceeds 3x its size."""
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        size_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_usage_matches_targets(usage, rows, tolerance):
    sizes, sampled_sizes = defaultdict(int), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_capped_targets(sizes)
    assert Counter((r.doc_id, r.size, r.source) for r in usage) == Counter(
        (i, len(split_words(t)), s) for i, t, s in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.shards) <= 3 * row.size
        assert not row.size or abs(len(row.shards) - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, **tolerance)


def test_source_mix_approximates_targets_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_usage_matches_targets(
        queries.source_mix(spark, sample_dir).collect(), rows, {"rel": 0.01}
    )


def test_shards_match_plan_regardless_of_input_partitioning(spark, as_if_large):
    sources = ["hot"] * 12 + ["Z"] * 4 + ["é"] * 2 + ["😀", None]
    rows = [(i, generate_prose(i, 5 + i % 37), sources[i % 20]) for i in range(1200)]
    docs = documents(spark, rows, clashing=True)
    mix, repartitioned_mix = (
        plan_mix(df, (1, 2, 3), block_docs=8, shard_blocks=30)
        for df in (docs, docs.repartition(7))
    )
    usage = mix.usage().collect()
    assert_usage_matches_targets(usage, rows, {"abs": 21})
    assert sorted(usage) == sorted(repartitioned_mix.usage().collect())

    assert mix.documents().columns == docs.columns and mix.n_shards > 4
    assignments = [
        tuple(row)
        for row in mix.documents()
        .select(F.spark_partition_id(), "doc_id", "source")
        .collect()
    ]
    assert Counter(assignments) == Counter(
        (shard, row.doc_id, row.source) for row in usage for shard in row.shards
    )
    assert (
        sum(
            previous[2] != current[2]
            for previous, current in zip(assignments, assignments[1:])
        )
        > len(assignments) / 2
    )


def test_handles_edge_case_rows(spark):
    mix = plan_mix(documents(spark, make_edge_case_rows(), clashing=True), (1, 2, 3))
    usage = mix.usage().collect()
    assert_usage_matches_targets(usage, make_edge_case_rows(), {"rel": 0.01})
    assert collect_multiset(mix.documents().select("doc_id")) == Counter(
        (row.doc_id,) for row in usage for _ in row.shards
    )


def test_handles_empty_input(spark):
    mix = plan_mix(documents(spark, []), (1, 2, 3))
    assert mix.usage().collect() == mix.documents().collect() == []


def test_applies_per_source_weights_and_budget(spark):
    docs = documents(
        spark,
        [(i, generate_prose(i, 10), ["a", "b", "c", None][i % 4]) for i in range(200)],
    )
    mixed_docs = plan_mix(docs, {"a": 3, None: 1}, budget=0.5).documents()
    assert collect_multiset(mixed_docs.select("source")) == {("a",): 75, (None,): 25}


def test_samples_follow_hypergeometric_distribution(spark):
    observed_counts = collect_multiset(
        spark.range(20_000).select(
            sample_hypergeometric(F.lit(50), F.lit(12), F.lit(42), F.col("id"))
        )
    )
    for k in range(14):
        probability = math.comb(12, k) * math.comb(38, 42 - k) / math.comb(50, 42)
        assert abs(observed_counts[(k,)] - 20_000 * probability) <= 4 * math.sqrt(
            20_000 * probability
        )


def test_allocation_assigns_each_position_once_with_random_shuffle_variance(spark):
    quotas = {1: 10_000, 2: 20_000, 3: 7, 4: 0}
    assignments = allocate_to_shards(
        create_local_df(spark, quotas.items(), "source_id long, quota long"),
        300,
        seed=1,
    ).collect()
    assert sorted(row[:2] for row in assignments) == [
        (s, i + 1) for s, quota in quotas.items() for i in range(quota)
    ]
    shard_sizes = Counter(row.shard for row in assignments)
    assert set(shard_sizes) == set(range(300)) and set(shard_sizes.values()) == {
        100,
        101,
    }
    first_source_counts = Counter(
        row.shard for row in assignments if row.source_id == 1
    )
    assert pvariance(first_source_counts.values()) == pytest.approx(22.2, rel=0.25)


def test_grouped_source_allocation_matches_single_tree_distribution(spark):
    quotas = {1: 1000, 2: 1000, 3: 3000, 4: 0, 5: 993, 7: 7}
    quotas_df = create_local_df(spark, quotas.items(), "source_id long, quota long")
    assignments = sorted(
        allocate_to_shards(quotas_df, 300, seed=1, family_size=2).collect()
    )
    assert [row[:2] for row in assignments] == [
        (s, i + 1) for s, quota in quotas.items() for i in range(quota)
    ]
    assert Counter(row.shard for row in assignments) == dict.fromkeys(range(300), 20)
    for source in (1, 2, 3):
        shards = [row.shard for row in assignments if row.source_id == source]
        fraction = quotas[source] / 6000
        assert shards == sorted(shards)
        assert pvariance(map(shards.count, range(300))) == pytest.approx(
            20 * fraction * (1 - fraction), rel=0.25
        )


def test_handles_source_count_above_single_tree_capacity(spark):
    rows = [(i, "one two", f"site {i % 1500}") for i in range(3000)]
    assert_usage_matches_targets(
        plan_mix(documents(spark, rows), (1, 2, 3)).usage().collect(),
        rows,
        {"abs": 0.5},
    )
