import numpy as np
import pytest

from tallybook.llm import nearest_neighbours, queries
from tallybook.llm.nearest_neighbours import (
    queries_per_task,
    build_index,
    exact_search,
    recall,
    search,
)
from tallybook.llm.small_world import HnswConfig, build_layers, search_layers
from tallybook.sources.local_rows import create_local_df
from tests.llm.corpus import read_table_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>, shard string, dims string"


def make_vectors_df(spark, rows):
    return create_local_df(
        spark, [(*row, "clashing", "names") for row in rows], VECTOR_SCHEMA
    )


def brute_force_neighbours(ids, vectors, k):
    scores = vectors.astype(float) @ vectors.astype(float).T
    return {
        (ids[query], ids[neighbour]): scores[query, neighbour]
        for query in np.flatnonzero(ids % 20 == 0)
        for neighbour in [i for i in np.lexsort((ids, -scores[query])) if i != query][
            :k
        ]
    }


@pytest.mark.parametrize("kind", ["directions", "lengths", "clusters", "heap"])
def test_hnsw_recall_is_at_least_90_percent(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 48))
    if kind == "lengths":
        vectors *= rng.lognormal(size=(6000, 1))
    if kind == "clusters":
        vectors += 5 * rng.normal(size=(30, 48))[rng.integers(30, size=6000)]
    if kind == "heap":
        vectors[::3] = vectors[1] + 0.01 * vectors[::3]
    query_vectors = vectors[::20]
    layers = build_layers(vectors, HnswConfig())
    assert [len(layer) for layer in layers] == [6000, 250, 10]
    exact = np.argsort(-query_vectors @ vectors.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(*pair)
                for pair in zip(
                    exact, search_layers(vectors, layers, query_vectors, beam=100)
                )
            ]
        )
        >= 0.9
    )


def test_nearest_embeddings_approximates_brute_force_on_sample_data(spark, data_root):
    rows = read_table_rows(f"{data_root}/sf0.1", "embeddings")
    exact = brute_force_neighbours(
        *(np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")),
        k=20,
    )
    actual = sorted(queries.nearest_embeddings(spark, f"{data_root}/sf0.1").collect())
    hits = [row for row in actual if (row.query_id, row.vec_id) in exact]
    assert len(actual) == len(exact) and len(hits) >= 0.95 * len(exact)
    assert all(
        row.score == pytest.approx(exact[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_merges_results_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "MAX_BLOCK_ROWS", 40)
    ids = np.arange(1500)
    vectors = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    vectors_df = make_vectors_df(spark, zip(ids.tolist(), vectors.tolist()))
    index = build_index(vectors_df, shard_rows=500, shape=HnswConfig(8, 32))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact = exact_search(index, queries_df, 10)
    assert index.select("shard").distinct().count() == 3
    assert {(row.query_id, row.vec_id) for row in exact.collect()} == set(
        brute_force_neighbours(ids, vectors, 10)
    )
    assert recall(search(index, queries_df, 10, beam=30), exact) >= 0.9


def test_query_block_size_grows_when_cores_are_saturated():
    assert (
        queries_per_task(n_queries=0, n_shards=1, cores=8)
        == queries_per_task(10_000, 6, 4000)
        == 2048
    )
    assert queries_per_task(n_queries=100_000, n_shards=64, cores=200) == 8000
    assert queries_per_task(n_queries=10**8, n_shards=60_000, cores=4000) == 32_768


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = (
        [(0, [1.0, 0.0])] * 2
        + [(i, [2.0, 5.0]) for i in range(99, 5, -1)]
        + [(5, [2.0, -1.0]), (5, [1.0, 1.0])]
    )
    rows += [
        (None, [9.0, 9.0]),
        *zip(range(100, 700, 100), invalid_vectors),
        (700, [1e30] * 3),
        (701, [-1.0, 0.0, 0.0]),
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 100 = 0"), 3
    ).collect()
    assert sorted(actual) == [
        (0, 1, 5, 2.0),
        (0, 2, 6, 2.0),
        (0, 3, 7, 2.0),
        (700, 1, 701, -float(np.float32(1e30))),
    ]


def test_handles_empty_input(spark):
    assert (
        search(
            build_index(make_vectors_df(spark, [])), make_vectors_df(spark, []), 3
        ).collect()
        == []
    )
