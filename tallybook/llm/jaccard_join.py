"""Near-duplicate document clustering using an exact Jaccard similarity join on parity sketches.

1. Collapse documents with identical shingle sets into a single node.
2. Pigeonhole join: group nodes that share a sketch segment within a size band into a neighbourhood.
3. Each task filters a neighbourhood's pairs by Hamming distance, verifies the remaining pairs against the shingle
   sets, and returns only a spanning forest. Large neighbourhoods are split into chunks.
4. Compare chunks with each other, skipping pairs already connected in step 3.

There are no false negatives, and candidate pairs are never materialized as rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallybook.llm.expressions import to_keyed_rows, row_key
from tallybook.llm.parity_sketch import SimilarityConfig, fingerprint, short_fingerprint
from tallybook.llm.pigeonhole import neighbourhoods
from tallybook.llm.tasks import map_texts
from tallybook.scale.components import connected_components
from tallybook.scale.key_filter import split_by_key
from tallybook.scale.scratch import materialized
from tallybook.scale.sizing import shuffle_partitions


@dataclass(frozen=True)
class ChunkSize:
    """Approximate limits on the documents and shingles per chunk. A task holds at most two chunks."""

    documents: int = 1000
    shingles: int = 1_000_000


class _Candidates(NamedTuple):
    """Join inputs: keyed `texts`, the row-to-node mapping `rows`, distinct `nodes`, and the `members` of each pivot."""

    texts: DataFrame
    rows: DataFrame
    nodes: DataFrame
    members: DataFrame


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the lowest id in its connected component) for each row.

    Null, empty and blank texts have no shingles and match nothing. Texts are never truncated, and the similarity
    threshold is inclusive. Each row is compared on its own text, even if its id is duplicated or null;
    `component_id` is null only if every id in the group is null. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    return _assign_groups(docs, similarity, chunk).select(
        "doc_id", "n_shingles", "component_id"
    )


def keep_one_per_group(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Keep the lowest-id row of each group, with all columns. Rows with the same id and text are deduplicated."""
    key_counts = (
        _assign_groups(docs, similarity, chunk).groupBy("key", "first_key").count()
    )
    is_duplicate = F.col("key") != F.col("first_key")
    duplicate_keys = materialized(
        key_counts.filter(is_duplicate | (F.col("count") > 1)), "contested"
    )
    affected, unaffected = split_by_key(to_keyed_rows(docs), duplicate_keys)
    deduplicated = affected.dropDuplicates(["key"]).join(
        duplicate_keys.filter(is_duplicate), "key", "left_anti"
    )
    return unaffected.union(deduplicated).select("row.*")


def link_counts(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `n_links` (the exact number of other rows it matches) for each row.

    Edge cases are handled as in `near_duplicate_groups`, so duplicate rows match each other. Identical shingle sets
    are counted without comparison. Every other match must be verified, so unlike grouping this is quadratic in the
    size of a near-duplicate cluster. The work is distributed over tiles, which return one sum per member, not pairs.
    """
    texts, rows, _, members = _build_candidates(docs, similarity, chunk)
    copy_counts = materialized(
        rows.dropna(subset="node").groupBy("node").agg(F.count("*").alias("copies")),
        "copies",
    )

    def count_matches(tile: pa.Table) -> pa.Table:
        sides = tile["side"].to_pylist()
        weights = tile["copies"].to_pylist()
        lower_pivots = [set(pivots) for pivots in tile["lower_pivots"].to_pylist()]
        match_counts = np.zeros(len(tile), np.int64)

        def should_compare(i: int, j: int) -> bool:
            return sides[i] + sides[j] == 0 and lower_pivots[i].isdisjoint(
                lower_pivots[j]
            )

        shingle_sets = [similarity.shingles(text.as_py()) for text in tile["text"]]
        for i, j in similarity.linked_pairs(shingle_sets, should_compare):
            match_counts[i] += weights[j]
            match_counts[j] += weights[i]
        return pa.table({"node": tile["node"], "partners": match_counts})

    tile_assignments = materialized(
        _all_chunk_pairs(members.join(copy_counts, "node")), "tiles"
    )
    partial_counts = _group_by_tile(texts, tile_assignments).applyInArrow(
        count_matches, "node binary, partners long"
    )
    exact_match_counts = copy_counts.select(
        "node", (F.col("copies") - 1).alias("partners")
    )
    totals = materialized(
        partial_counts.union(exact_match_counts)
        .groupBy("node")
        .agg(F.sum("partners").alias("n_links")),
        "totals",
    )
    return (
        rows.join(totals, "node", "left")
        .select("doc_id", "n_shingles", "n_links")
        .fillna(0, "n_links")
    )


def _build_candidates(
    docs: DataFrame, similarity: SimilarityConfig, chunk: ChunkSize
) -> _Candidates:
    def compute_signature(text: str) -> tuple[int, bytes | None, int]:
        shingles = similarity.shingles(text)
        return len(shingles), fingerprint(shingles), short_fingerprint(shingles)

    texts = docs.select("doc_id", row_key().alias("key"), "text")
    signature = map_texts(
        F.col("text"), compute_signature, "n_shingles long, node binary, owner long"
    ).alias("set")
    rows = materialized(
        texts.select("doc_id", "key", signature).select("doc_id", "key", "set.*"),
        "sets",
    )
    first_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnumbered"), "doc_id", "key")
    ).alias("first")
    nodes = materialized(
        rows.dropna(subset="node")
        .groupBy("owner", "node", "n_shingles")
        .agg(first_row),
        "nodes",
    )

    n_shingles = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    members = materialized(
        _with_neighbourhood_sizes(
            neighbourhoods(texts, similarity, n_shingles), nodes, chunk
        ),
        "neighbourhoods",
    )
    return _Candidates(texts, rows, nodes, members)


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, chunk: ChunkSize
) -> DataFrame:
    """Return each row's `key`, `doc_id` and `n_shingles`, plus the id and key of the first row in its group."""
    texts, rows, nodes, members = _build_candidates(docs, similarity, chunk)
    labels = connected_components(
        _links(texts, _intra_chunk_tiles(members), similarity)
    )
    cross_tiles = materialized(_cross_chunk_tiles(members, labels), "crossings")
    if not cross_tiles.isEmpty():
        labels = connected_components(
            _links(texts, cross_tiles, similarity).union(labels)
        )

    labelled_nodes = _with_component(nodes, labels)
    representatives = materialized(
        labelled_nodes.groupBy("component").agg(F.min("first").alias("first")), "firsts"
    )
    resolved = rows.join(
        labelled_nodes.select("node", "component").join(representatives, "component"),
        "node",
        "left",
    )
    group_cols = {
        "component_id": F.coalesce("first.doc_id", "doc_id"),
        "first_key": F.coalesce("first.key", "key"),
    }
    return resolved.withColumns(group_cols).select(
        "key", "doc_id", "n_shingles", *group_cols
    )


def _with_neighbourhood_sizes(
    pivots: DataFrame, nodes: DataFrame, chunk: ChunkSize
) -> DataFrame:
    """Return `(pivot, node, key, n_members, chunk_rows)` for neighbourhoods with at least two members."""
    members = materialized(
        pivots.join(nodes, "owner").select("pivot", "node", "n_shingles", "first.key"),
        "members",
    )
    chunk_rows = F.least(
        F.lit(chunk.documents), F.ceil(chunk.shingles / F.avg("n_shingles")) + 1
    )
    sizes = members.groupBy("pivot").agg(
        F.count("*").alias("n_members"), chunk_rows.alias("chunk_rows")
    )
    return members.select("pivot", "node", "key").join(
        materialized(sizes.filter("n_members > 1"), "sizes"), "pivot"
    )


def _intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk. A few members are replicated to all chunks so dense clusters connect in one pass."""
    n_chunks = _chunk_count("n_members")
    is_replicated = F.pmod(F.xxhash64("node"), "n_members") < F.floor(
        F.sqrt("chunk_rows")
    )
    chunk_ids = F.when(is_replicated, F.sequence(F.lit(0), n_chunks - 1)).otherwise(
        F.array(_chunk_index(n_chunks))
    )
    assignments = members.withColumn("chunk", F.explode(chunk_ids))
    return assignments.select(
        "key",
        F.col("node").alias("component"),
        F.xxhash64("pivot", "chunk").alias("tile"),
    )


def _cross_chunk_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each large neighbourhood, except pairs within its largest component."""
    oversized = _with_component(members.filter("n_members > chunk_rows"), labels)
    main_components = (
        oversized.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(F.max(F.struct("count", "component")))
    )
    main_components = materialized(main_components.toDF("pivot", "main"), "largest")
    candidates = oversized.join(main_components, "pivot").withColumn(
        "n_rest", F.col("n_members") - F.col("main.count")
    )

    in_main = F.col("component") == F.col("main.component")
    n_rest_chunks = _chunk_count("n_rest")
    n_main_chunks = _chunk_count("main.count")
    chunk_id = F.when(in_main, n_rest_chunks + _chunk_index(n_main_chunks)).otherwise(
        _chunk_index(n_rest_chunks)
    )
    n_partners = F.when(in_main, n_rest_chunks).otherwise(n_rest_chunks + n_main_chunks)
    assignments = candidates.filter("n_rest > 0").withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile_id = F.xxhash64(
        "pivot", F.least(chunk_id, "partner"), F.greatest(chunk_id, "partner")
    )
    return assignments.select("key", "component", tile_id.alias("tile"))


def _all_chunk_pairs(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of chunks in a neighbourhood (`side` -1 and 1) and for each single chunk (`side` 0).

    Two nodes may share several pivots. `lower_pivots` lets a task count a pair only under its lowest shared pivot.
    """
    pivots = F.collect_list("pivot").over(Window.partitionBy("node"))
    n_chunks = _chunk_count("n_members")
    chunk_id = _chunk_index(n_chunks)
    assignments = members.withColumn("pivots", pivots).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_chunks - 1))
    )
    return assignments.select(
        *["key", "node", "copies"],
        F.filter("pivots", lambda pivot: pivot < F.col("pivot")).alias("lower_pivots"),
        F.signum(chunk_id - F.col("partner")).cast("int").alias("side"),
        F.xxhash64(
            "pivot", F.least(chunk_id, "partner"), F.greatest(chunk_id, "partner")
        ).alias("tile"),
    )


def _links(
    texts: DataFrame, tile_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges `(a, b)` between components that are connected within a tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        components = tile["component"].combine_chunks().dictionary_encode()
        old_labels = components.indices.to_numpy()
        new_labels = similarity.merge_linked(
            [similarity.shingles(text.as_py()) for text in tile["text"]], old_labels
        )
        is_merged = (new_labels != old_labels) & (np.diff(old_labels, prepend=-1) > 0)
        return pa.table(
            {
                "a": components.dictionary.take(new_labels[is_merged]),
                "b": components.dictionary.take(old_labels[is_merged]),
            }
        )

    return _group_by_tile(texts, tile_assignments).applyInArrow(
        find_edges, "a binary, b binary"
    )


def _group_by_tile(texts: DataFrame, tile_assignments: DataFrame) -> GroupedData:
    """Join tile members to their texts and group them by tile."""
    matched_texts, _ = split_by_key(texts.select("key", "text"), tile_assignments)
    tiles = (
        matched_texts.dropDuplicates(["key"]).join(tile_assignments, "key").drop("key")
    )
    return tiles.repartition(shuffle_partitions(texts.sparkSession), "tile").groupBy(
        "tile"
    )


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _chunk_count(row_count_col: str) -> Column:
    return F.ceil(F.col(row_count_col) / F.col("chunk_rows"))


def _chunk_index(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "pivot"), n_chunks)
