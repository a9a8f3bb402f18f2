"""Fuzzy name matching: find the nearest known name within a Levenshtein distance of two, without approximation.

Each known name is split into six segments. Two edits affect at most two of them, so any match contains the other
four, shifted by at most two positions. Those four form a blocking key (bucket); only names sharing one are compared.

When many known and unknown names share a bucket, such as numbered units of one building, pairwise comparison is
quadratic. These skewed buckets are matched on wildcard patterns instead, whose cost per name depends only on length.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.operators.combine import union_with_label, union_all
from tallybook.operators.conform import filter_named_rows
from tallybook.scale.buckets import join_by_bucket
from tallybook.scale.concurrency import run_concurrently
from tallybook.scale.key_filter import prefilter_by_key
from tallybook.scale.lookup import lookup_join
from tallybook.scale.scratch import materialized
from tallybook.scale.sizing import repartition_for_growth

MAX_EDITS = 2
SEGMENTS = 6

# Row fan-out per name: keys for a known name, keys for an unknown name, and wildcard patterns for a 30-character name.
_KEYS_PER_TARGET = math.comb(SEGMENTS, MAX_EDITS)
_KEYS_PER_PROBE = _KEYS_PER_TARGET * 3**MAX_EDITS
_TYPICAL_PATTERNS = 2000


def orphan_suggestions(
    documents: DataFrame, clients: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Suggest the nearest known name for each exported document name missing from both `clients` and the snapshot."""
    sources = {
        "document": filter_named_rows(documents),
        "stored": clients.filter(F.col("full_name") != ""),
        "snapshot": filter_named_rows(snapshot),
    }
    all_names = union_with_label(
        {side: df.select("full_name") for side, df in sources.items()}, "side"
    )
    return find_nearest_known(
        all_names.groupBy("full_name").agg(
            F.bool_or(F.col("side") != "document").alias("is_known")
        )
    )


def find_nearest_known(names: DataFrame, pattern_cost: float = 1.0) -> DataFrame:
    """Given distinct names flagged with `is_known`, return each unknown name with its `suggestion` and `distance`.

    Matching is case-insensitive, with ties broken by code point order. Both columns are null beyond two edits.
    `pattern_cost` is the cost of one wildcard pattern in comparisons. It affects the join strategy, not the result.
    """
    names = materialized(names.withColumn("text", F.lower("full_name")), "names")
    unknown = names.filter(~F.col("is_known"))
    targets = names.filter("is_known").select(
        F.col("text").alias("target"), F.col("full_name").alias("suggestion")
    )
    target_keys = _segment_buckets(
        repartition_for_growth(targets, _KEYS_PER_TARGET), "target", max_shift=0
    )
    probe_keys = _segment_buckets(
        repartition_for_growth(unknown.select("text"), _KEYS_PER_PROBE).distinct(),
        "text",
        max_shift=1,
    )
    write_tasks = [
        partial(materialized, keys, "keys") for keys in (target_keys, probe_keys)
    ]
    target_keys, probe_keys = run_concurrently(names.sparkSession, write_tasks)

    buckets = materialized(
        _shared_buckets(probe_keys, target_keys, pattern_cost), "buckets"
    )
    candidates = join_by_bucket(
        probe_keys, target_keys, buckets.filter(~F.col("is_crowded"))
    ).drop("bucket")
    skewed = buckets.filter("is_crowded").select("bucket")
    if not skewed.isEmpty():
        skewed_names = [
            lookup_join(keys, skewed, "bucket", "left_semi").drop("bucket")
            for keys in (probe_keys, target_keys)
        ]
        candidates = candidates.unionByName(_wildcard_candidates(*skewed_names))

    scored = candidates.withColumn(
        "distance", F.levenshtein("text", "target", MAX_EDITS)
    )
    sort_key = F.when(F.col("distance") >= 0, F.struct("distance", "suggestion"))
    nearest = scored.groupBy("text").agg(F.min(sort_key).alias("nearest"))
    return unknown.join(nearest, "text", "left").select(
        "full_name", "nearest.suggestion", "nearest.distance"
    )


def fuzzy_match_within_groups(
    texts: DataFrame, max_pairwise_size: int = _KEYS_PER_PROBE
) -> DataFrame:
    """Given distinct `(group, text)` rows, pair each text with every other (`target`) in its group within two edits.

    Groups of up to `max_pairwise_size` texts are self-joined; larger ones use segment blocking. The result is the same.
    """
    group_sizes = texts.groupBy("group").count().filter("count > 1")
    with_size = materialized(
        lookup_join(texts.select("group", "text"), group_sizes, "group", "inner"),
        "grouped-texts",
    )
    small_groups = with_size.filter(F.col("count") <= max_pairwise_size).drop("count")
    large_groups = repartition_for_growth(
        with_size.filter(F.col("count") > max_pairwise_size).drop("count"),
        _KEYS_PER_PROBE,
    )

    def build_blocking_keys(max_shift: int) -> DataFrame:
        return _segment_buckets(large_groups, "text", max_shift).withColumn(
            "bucket", F.xxhash64("group", "bucket")
        )

    probes, targets = build_blocking_keys(max_shift=1), build_blocking_keys(
        max_shift=0
    ).select("bucket", F.col("text").alias("target"))
    # Each text also probes its own buckets, so a bucket with a single probe contains only a self-match.
    shared = _shared_buckets(probes, targets, pattern_cost=1.0).filter(
        F.col("left_rows") > 1
    )
    buckets = materialized(shared.drop("is_crowded"), "buckets")
    probes, targets = (
        prefilter_by_key(side, buckets, "bucket") for side in (probes, targets)
    )
    large_group_pairs = join_by_bucket(probes, targets, buckets).select(
        "group", "text", "target"
    )
    small_group_pairs = small_groups.join(
        small_groups.withColumnRenamed("text", "target").hint("merge"), "group"
    )
    return (
        large_group_pairs.unionByName(small_group_pairs)
        .filter(F.levenshtein("text", "target", MAX_EDITS) > 0)
        .distinct()
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _slice_text(text_col: str, start: Column | int, end: Column) -> Column:
    """Return the substring `[start:end]` of `text_col`, using zero-based indices."""
    return F.substring(text_col, F.lit(start) + 1, end - start)


def _segment_buckets(names: DataFrame, text_col: str, max_shift: int) -> DataFrame:
    """Generate a blocking key for each pair of omitted segments and each possible change in their lengths."""
    combinations = (
        names.withColumn("first", _explode_range(0, SEGMENTS - 2))
        .withColumn("second", _explode_range(F.col("first") + 1, SEGMENTS - 1))
        .withColumn("first_growth", _explode_range(-max_shift, max_shift))
        .withColumn("second_growth", _explode_range(-max_shift, max_shift))
    )
    first = F.col("first")
    second = F.col("second")
    shift = F.col("first_growth")
    length_delta = shift + F.col("second_growth")
    known_length = F.length(text_col) - length_delta

    def segment_start(segment: Column) -> Column:
        return (segment * known_length / SEGMENTS).cast("int")

    prefix = _slice_text(text_col, 0, segment_start(first))
    middle = _slice_text(
        text_col, segment_start(first + 1) + shift, segment_start(second) + shift
    )
    suffix = _slice_text(
        text_col, segment_start(second + 1) + length_delta, F.length(text_col)
    )
    bucket = F.xxhash64(known_length, first, second, prefix, middle, suffix)
    return combinations.select(bucket.alias("bucket"), *names.columns)


def _shared_buckets(
    probe_keys: DataFrame, target_keys: DataFrame, pattern_cost: float
) -> DataFrame:
    """Return buckets present on both sides, flagged `is_crowded` if comparing all pairs costs more than wildcards."""
    all_keys = union_all(
        [
            probe_keys.select("bucket", F.length("text").alias("length")),
            target_keys.select("bucket"),
        ]
    )
    left_rows = F.count("length")
    right_rows = F.count_if(F.isnull("length"))
    patterns_per_name = 2 * F.pow(F.max("length") + 1, 2)
    is_skewed = (
        left_rows.cast("double") * right_rows
        > (left_rows + right_rows) * patterns_per_name * pattern_cost
    )
    bucket_sizes = all_keys.groupBy("bucket").agg(
        left_rows.alias("left_rows"),
        right_rows.alias("right_rows"),
        is_skewed.alias("is_crowded"),
    )
    return bucket_sizes.filter((F.col("left_rows") > 0) & (F.col("right_rows") > 0))


def _wildcard_candidates(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each probe pattern to its first target, giving a small candidate set that includes the best match."""
    first_target = F.min(F.struct("suggestion", "target")).alias("first")
    pattern_lookup = (
        _wildcard_patterns(targets, "target").groupBy("pattern").agg(first_target)
    )
    return lookup_join(
        _wildcard_patterns(probes, "text"),
        materialized(pattern_lookup, "patterns"),
        "pattern",
        "inner",
    ).select("text", "first.*")


def _wildcard_patterns(names: DataFrame, text_col: str) -> DataFrame:
    """Generate patterns with 0-2 wildcards per distinct name. Names within k edits share a pattern with k wildcards.

    Wildcard positions range from 0 to twice the name length: even positions fall between characters, and odd ones
    replace a character. The position after the last is a sentinel for no wildcard.
    """
    unique_names = repartition_for_growth(names, _TYPICAL_PATTERNS).distinct()
    sentinel = 2 * F.length(text_col) + 1
    first, second = F.col("first"), F.col("second")
    positions = unique_names.withColumn(
        "first", _explode_range(0, sentinel)
    ).withColumn("second", _explode_range(first, sentinel))
    positions = positions.filter(
        (first < second) | (first % 2 == 0) | (first == sentinel)
    )

    prefix = _slice_text(text_col, 0, F.shiftright(first, 1))
    middle = _slice_text(text_col, F.shiftright(first + 1, 1), F.shiftright(second, 1))
    suffix = _slice_text(text_col, F.shiftright(second + 1, 1), F.length(text_col))
    pattern = F.xxhash64(first == sentinel, second == sentinel, prefix, middle, suffix)
    return positions.select(pattern.alias("pattern"), *names.columns)
