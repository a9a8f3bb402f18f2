"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned into fixed-size shards, so clusters of similar vectors do not cause skew. Each task
searches one shard for one block of queries (a tile), and the per-shard top-k results are merged.

Vectors and queries need `vec_id` and `embedding`; other columns are ignored. A row is dropped if its id is null or its
vector is null, empty, all zeros, or contains a null or non-finite value. A query only matches vectors of the same
dimension, and never its own id. Matches are deduplicated by id, keeping the best score. Empty input gives empty output.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.small_world import HnswConfig, build_layers, search_layers
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized

SHARD_ROWS = 32_768
# The index is shuffled once per query block, so blocks are as large as possible while leaving a few tiles per core.
MIN_BLOCK_ROWS = 2048
MAX_BLOCK_ROWS = 32_768
TILES_PER_CORE = 4
INDEX_COLUMNS = "shard long, dims int, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>"
MATCH = np.dtype([("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)])

# Takes a shard's rows, its vectors and the query vectors; returns each query's candidate nodes for exact scoring.
SearchFunction = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    vectors: DataFrame, shard_rows: int = SHARD_ROWS, shape: HnswConfig = HnswConfig()
) -> DataFrame:
    """Build an index of all valid vectors as a plain table that can be written to Parquet and searched later.

    The table has one row per node: `shard`, `dims`, `node`, the sorted `vec_ids` that share its `embedding`, and
    `neighbours`, the node's fixed-width adjacency lists for all its layers, flattened into one array.
    """

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        points, row_to_point = np.unique(
            _embedding_matrix(rows), axis=0, return_inverse=True
        )
        point_to_node = np.random.default_rng(0).permutation(len(points))
        points = points[np.argsort(point_to_node)]
        row_to_node = point_to_node[row_to_point.ravel()]
        layers = build_layers(points, shape)
        source_nodes = np.concatenate(
            [np.arange(len(layer)).repeat(layer.shape[1]) for layer in layers]
        )
        nodes = np.arange(len(points), dtype=np.int32)
        return pa.table(
            {
                "shard": pa.repeat(rows["shard"][0], len(nodes)),
                "dims": pa.repeat(rows["dims"][0], len(nodes)),
                "node": nodes,
                "vec_ids": _to_list_array(row_to_node, rows["vec_id"].to_numpy()),
                "embedding": _to_list_array(
                    nodes.repeat(points.shape[1]), points.ravel()
                ),
                "neighbours": _to_list_array(
                    source_nodes, np.concatenate(layers).ravel()
                ),
            }
        )

    valid_vectors = _filter_valid_vectors(vectors)
    counts = _partition_counts(valid_vectors, shard_rows)
    sharded = _assign_partitions(valid_vectors.distinct(), counts, "shard").repartition(
        _shuffle_partition_count(counts), "dims", "shard"
    )
    return materialized(
        sharded.groupBy("dims", "shard").applyInArrow(build_shard, INDEX_COLUMNS),
        "index",
    )


def search(index: DataFrame, queries: DataFrame, k: int, beam: int = 200) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision inner product, and ties go to the smaller id. A wider `beam` improves recall
    but takes longer.
    """

    def search_graph(
        shard: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return search_layers(
            vectors,
            _unpack_layers(shard["neighbours"]),
            query_vectors,
            max(beam, k + 1),
        )

    return _search_top_k(index, queries, k, search_graph)


def exact_search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Run a brute-force version of `search`, as ground truth for measuring `recall` on a sample of queries."""

    def full_scan(
        _: pa.Table, vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return np.broadcast_to(
            np.arange(len(vectors)), (len(query_vectors), len(vectors))
        )

    return _search_top_k(index, queries, k, full_scan)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if `exact` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def queries_per_task(n_queries: int, n_shards: int, cores: int) -> int:
    """Return how many queries a task runs against one copy of a shard. This does not affect search results."""
    return min(
        max(n_queries * n_shards // (TILES_PER_CORE * cores), MIN_BLOCK_ROWS),
        MAX_BLOCK_ROWS,
    )


def _search_top_k(
    index: DataFrame, queries: DataFrame, k: int, search_fn: SearchFunction
) -> DataFrame:
    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return _match_table(np.empty(0, MATCH))
        shard = shard.sort_by("node")
        vectors = _embedding_matrix(shard)
        query_vectors = _embedding_matrix(block)
        ids = pc.list_slice(shard["vec_ids"], 0, k + 1).to_pylist()
        matches = []
        for query_id, query, nodes in zip(
            block["vec_id"].to_pylist(),
            query_vectors,
            search_fn(shard, vectors, query_vectors),
        ):
            nodes = nodes[nodes >= 0]
            top_k = _top_k_ids(
                query_id, nodes, (vectors[nodes] * query).cumsum(axis=1)[:, -1], ids, k
            )
            matches.append(np.array([(query_id, *match) for match in top_k], MATCH))
        return _match_table(np.concatenate(matches))

    valid_queries = materialized(_filter_valid_vectors(queries).distinct(), "queries")
    shard_counts = materialized(
        index.groupBy("dims").agg((F.max("shard") + 1).alias("n_parts")), "shards"
    )
    cores = index.sparkSession.sparkContext.defaultParallelism
    block_counts = _partition_counts(
        valid_queries,
        queries_per_task(valid_queries.count(), _total(shard_counts), cores),
    )
    tile_keys = ["dims", "shard", "block"]
    n_partitions = _shuffle_partition_count(shard_counts, block_counts)
    index_tiles = _replicate_to_partitions(index, block_counts, "block").repartition(
        n_partitions, *tile_keys
    )
    query_tiles = _replicate_to_partitions(
        _assign_partitions(valid_queries, block_counts, "block"), shard_counts, "shard"
    ).repartition(n_partitions, *tile_keys)
    matches = index_tiles.groupBy(*tile_keys).cogroup(query_tiles.groupBy(*tile_keys))
    matches = matches.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )

    merged = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _match_table(matches: np.ndarray) -> pa.Table:
    return pa.table({name: matches[name] for name in MATCH.names})


def _top_k_ids(
    query_id: int, nodes: np.ndarray, scores: np.ndarray, ids: list[list[int]], k: int
) -> list[tuple]:
    score_by_id, last_score = {}, None
    for i in np.argsort(-scores):
        if len(score_by_id) >= k and scores[i] != last_score:
            break
        last_score = float(scores[i])
        score_by_id.update(
            {
                vec_id: last_score
                for vec_id in ids[nodes[i]]
                if vec_id != query_id and vec_id not in score_by_id
            }
        )
    return sorted(score_by_id.items(), key=lambda match: (-match[1], match[0]))[:k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid = typed.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid.withColumn("dims", F.size("embedding"))


def _partition_counts(df: DataFrame, rows_per_partition: int) -> DataFrame:
    return materialized(
        df.groupBy("dims").agg(
            F.ceil(F.count("*") / rows_per_partition).alias("n_parts")
        ),
        "parts",
    )


def _assign_partitions(df: DataFrame, part_counts: DataFrame, name: str) -> DataFrame:
    partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), "n_parts")
    return lookup_join(df, part_counts, "dims", "inner").select(
        *df.columns, partition_id.alias(name)
    )


def _replicate_to_partitions(
    df: DataFrame, part_counts: DataFrame, name: str
) -> DataFrame:
    partition_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))
    return lookup_join(df, part_counts, "dims", "inner").select(
        *df.columns, partition_ids.alias(name)
    )


def _shuffle_partition_count(*part_counts: DataFrame) -> int:
    """Use a few partitions per group so groups rarely share a task. Spark would size them by bytes, not CPU cost."""
    return min(4 * math.prod(map(_total, part_counts)) + 1, 200_000)


def _total(part_counts: DataFrame) -> int:
    return part_counts.agg(F.sum("n_parts")).first()[0] or 1


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(rows.num_rows, -1)


def _to_list_array(group_ids: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Collect `values` into one list per 0-based group id, preserving their order."""
    offsets = np.concatenate(([0], np.bincount(group_ids).cumsum())).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values[np.argsort(group_ids, kind="stable")]
    )


def _unpack_layers(neighbours: pa.ChunkedArray) -> list[np.ndarray]:
    """Split the adjacency lists by layer. The last node is only in the bottom layer, so its list gives the width."""
    flat = pc.list_flatten(neighbours).to_numpy()
    lengths = pc.list_value_length(neighbours).to_numpy()
    starts = lengths.cumsum() - lengths
    width = lengths[-1]
    return [
        flat[starts[lengths > offset, None] + offset + np.arange(width)]
        for offset in range(0, lengths[0], width)
    ]
