"""Pigeonhole join: find documents that share a sketch segment.

There is one segment for every two shingles, and 90% of them occur only once. One row per segment would cost more than
the rest of the join combined, so each task packs all segments for the same bucket into a single row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.parity_sketch import SimilarityConfig, short_fingerprint
from tallybook.llm.tasks import map_texts

# Approximate number of segments per bucket, and per batch that a task packs.
SEGMENTS_PER_BUCKET = 500_000
# A segment seen at least HOT_IN_PROBE times in a PROBE_FRACTION sample of the documents is a hot key, and is salted
# across all buckets. The sample only affects where and in which order segments are processed. At most
# MAX_HOT_SEGMENTS are sent to the tasks.
PROBE_FRACTION = 0.01
HOT_IN_PROBE = 20
MAX_HOT_SEGMENTS = 500_000

# Field indices of a packed entry. The layout field stores `below` in its lowest byte and `spare` in the higher ones.
FIELDS = SEGMENT, OWNER, LAYOUT = range(3)


def neighbourhoods(
    texts: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return `(owner, pivot)` rows such that any two matching sets share a pivot.

    An owner is a set's short fingerprint, and a segment's pivot is its lowest owner. Near-duplicates share hundreds of
    segments but only a few pivots. Each owner skips its `spare` most frequent segments (prefix filtering). All owners
    use the same ordering, so matching sets still share a pivot.
    """
    n_segments = (
        2 * n_shingles * (100 - similarity.percent) // similarity.percent
        + n_shingles // 20
    )
    n_buckets = max(
        n_segments // SEGMENTS_PER_BUCKET,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    hot_keys = _hot_segments(texts, similarity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_buckets(entries, hot_keys, n_buckets)
            for entries in _entry_batches(batches, similarity)
        )

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            b"".join(packed.as_buffer() for packed in bucket["entries"]), np.int64
        )
        return _count_shared_segments(entries.reshape(-1, len(FIELDS)), hot_keys)

    buckets = (
        texts.select("text")
        .mapInArrow(pack_partition, "bucket long, entries binary")
        .groupBy("bucket")
    )
    shared = buckets.applyInArrow(
        aggregate_bucket, "owner long, layout long, frequency long, pivot long, n long"
    )
    running_count = F.sum("n").over(
        Window.partitionBy("owner", "layout").orderBy(F.desc("frequency"), "pivot")
    )
    filtered = (
        shared.repartition("owner")
        .withColumn("passed", running_count)
        .filter(F.col("passed") > F.shiftright("layout", 8))
    )
    return filtered.select("owner", "pivot").distinct()


def _segment_entries(shingles: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    sketches = similarity.band_segments(shingles)
    entries = np.empty(
        (sum(len(sketch["segments"]) for sketch in sketches), len(FIELDS)), np.int64
    )
    start = 0
    entries[:, OWNER] = short_fingerprint(shingles)
    for sketch in sketches:
        band = entries[start : (start := start + len(sketch["segments"]))]
        band[:, SEGMENT], band[:, LAYOUT] = (
            sketch["segments"],
            sketch["spare"] << 8 | sketch["below"],
        )
    return entries


def _hot_segments(
    texts: DataFrame, similarity: SimilarityConfig
) -> dict[str, np.ndarray]:
    """Detect hot segments by sampling. Return the columns `segment` (sorted), estimated `frequency` and `pivot`."""

    def sketch_text(text: str) -> tuple[int, np.ndarray]:
        shingles = similarity.shingles(text)
        return (
            short_fingerprint(shingles),
            _segment_entries(shingles, similarity)[:, SEGMENT],
        )

    sample = texts.sample(PROBE_FRACTION, seed=0)
    sample = sample.select(
        map_texts(F.col("text"), sketch_text, "owner long, segments array<long>").alias(
            "sketch"
        )
    )
    segments = sample.select(
        "sketch.owner", F.explode("sketch.segments").alias("segment")
    ).groupBy("segment")
    counts = segments.agg(F.count("*").alias("n"), F.min("owner").alias("pivot"))
    hot_keys = (
        counts.filter(F.col("n") >= HOT_IN_PROBE)
        .sort(F.desc("n"))
        .limit(MAX_HOT_SEGMENTS)
        .toArrow()
        .sort_by("segment")
    )
    frequency = (hot_keys["n"].to_numpy() / PROBE_FRACTION).astype(np.int64)
    return {
        "segment": hot_keys["segment"].to_numpy(),
        "frequency": frequency,
        "pivot": hot_keys["pivot"].to_numpy(),
    }


def _entry_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield the texts' segment entries in arrays of bounded size, deduplicating shingle sets within each array."""
    entries_by_owner, n_entries = {}, 0
    for batch in batches:
        for text in batch["text"]:
            shingles = similarity.shingles(text.as_py() or "")
            if (owner := short_fingerprint(shingles)) not in entries_by_owner:
                entries_by_owner[owner] = _segment_entries(shingles, similarity)
                n_entries += len(entries_by_owner[owner])
            if n_entries >= SEGMENTS_PER_BUCKET:
                yield np.concatenate(list(entries_by_owner.values()))
                entries_by_owner, n_entries = {}, 0
    if n_entries:
        yield np.concatenate(list(entries_by_owner.values()))


def _pack_buckets(
    entries: np.ndarray, hot_keys: dict[str, np.ndarray], n_buckets: int
) -> pa.RecordBatch:
    bucket_keys = entries[:, SEGMENT].copy()
    is_hot, _ = _search_sorted(bucket_keys, hot_keys["segment"])
    bucket_keys[is_hot] ^= entries[is_hot, OWNER]
    buckets = (bucket_keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = _run_starts(buckets[order])
    payloads = [
        chunk.tobytes() for chunk in np.split(entries.take(order, axis=0), starts[1:])
    ]
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), "entries": payloads}
    )


def _count_shared_segments(
    entries: np.ndarray, hot_keys: dict[str, np.ndarray]
) -> pa.Table:
    """Count the shared segments in a bucket, grouped by owner, layout, frequency and pivot."""
    order = np.argsort(entries[:, SEGMENT])
    segments = entries[order, SEGMENT]
    is_repeat = np.concatenate(([False], segments[1:] == segments[:-1], [False]))
    entries = entries.take(
        order[
            is_repeat[1:]
            | is_repeat[:-1]
            | _search_sorted(segments, hot_keys["segment"])[0]
        ],
        axis=0,
    )
    entries = entries.take(np.lexsort(entries.T[::-1]), axis=0)
    segments, owners, layouts = entries.take(_run_starts(*entries.T), axis=0).T

    # If all of a segment's owners belong to higher bands, they are joined there, so the segment gets no pivot.
    starts = _run_starts(segments)
    no_pivot = np.iinfo(np.int64).max
    counts = np.diff(starts, append=len(segments))
    pivots = np.minimum.reduceat(
        np.where(layouts & 0xFF == 0, owners, no_pivot), starts
    ).repeat(counts)
    frequencies, (is_hot, hot_indices) = counts.repeat(counts), _search_sorted(
        segments, hot_keys["segment"]
    )
    frequencies[is_hot], pivots[is_hot] = (
        hot_keys["frequency"][hot_indices],
        hot_keys["pivot"][hot_indices],
    )

    columns = {
        "owner": owners,
        "layout": layouts,
        "frequency": frequencies,
        "pivot": pivots,
    }
    shared = pa.table(columns).filter((frequencies > 1) & (pivots != no_pivot))
    shared_counts = shared.group_by(list(columns), use_threads=False).aggregate(
        [([], "count_all")]
    )
    return shared_counts.rename_columns({"count_all": "n"})


def _search_sorted(
    values: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `values` present in `sorted_keys`, and the indices where they were found."""
    indices = np.searchsorted(sorted_keys, values)
    found = np.append(sorted_keys, 0)[indices] == values
    found &= indices < len(sorted_keys)
    return found, indices[found]


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)
