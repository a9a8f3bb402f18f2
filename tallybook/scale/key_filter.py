"""Bloom filters that prune non-matching rows and isolate hot keys before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.scale.scratch import materialized

# Maximum filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20

# Approximate row count at which a key is hot. Sampling one row in `_ROWS_PER_SAMPLE` is enough to detect this.
HOT_KEY_MIN_ROWS = 256
_ROWS_PER_SAMPLE = 32

# A name is skewed at about half the rows that a window buffers in memory. Such names are rare, so the filter is small.
SKEWED_NAME_MIN_ROWS = 2048
SKEWED_NAME_FILTER_WORDS = 1 << 16


def split_by_key(
    df: DataFrame, keys_df: DataFrame, on: str = "key", words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    Uses a broadcast Bloom filter with three bits per key in one word, so `df` is not shuffled. The false positive
    rate is 6% at ten keys per word, and reaches 100% once the filter is saturated.
    """
    return _split_by_bitmap(df, _build_bitmap(keys_df, on, words), on, words)


def _word_and_mask(on: str, words: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(on)
    word_index = F.pmod(key_hash, F.lit(words))
    bit_positions = [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )
    return word_index, mask


def _build_bitmap(keys_df: DataFrame, on: str, words: int) -> DataFrame:
    word_index, mask = _word_and_mask(on, words)
    return keys_df.groupBy(word_index.alias("_filter_word")).agg(
        F.bit_or(mask).alias("_filter_bits")
    )


def _split_by_bitmap(
    df: DataFrame, bitmap: DataFrame, on: str, words: int
) -> tuple[DataFrame, DataFrame]:
    word_index, mask = _word_and_mask(on, words)
    may_match = (word_index == F.col("_filter_word")) & (
        F.bitwise_not("_filter_bits").bitwiseAND(mask) == 0
    )
    return df.join(F.broadcast(bitmap), may_match, "left_semi"), df.join(
        F.broadcast(bitmap), may_match, "left_anti"
    )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Return rows whose key is in `keys_df`, plus false positives. Use it to save work before aggregating by key."""
    return split_by_key(df, keys_df, on)[0]


def split_by_frequency(
    df: DataFrame,
    on: str,
    identity: Column | str,
    min_rows: int = HOT_KEY_MIN_ROWS,
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be hot and rows whose key has few enough rows for one task.

    All rows with the same key go to exactly one output. `identity` distinguishes rows within a key for sampling.
    Counts are estimated, so a key near the threshold can go to either output, and callers must process both with
    the same semantics.
    """
    sample_df = df.filter(F.pmod(F.xxhash64(identity), F.lit(_ROWS_PER_SAMPLE)) == 0)
    hot_keys = (
        sample_df.groupBy(on)
        .count()
        .filter(F.col("count") * _ROWS_PER_SAMPLE >= min_rows)
    )
    return _split_by_bitmap(
        df, materialized(_build_bitmap(hot_keys, on, words), "frequent"), on, words
    )


def split_skewed_names(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose name may have thousands of rows and all other rows. Triggers a job to count names.

    Stored rows may be exact duplicates, so they are distinguished by their position in the table.
    """
    return split_by_frequency(
        df,
        "full_name",
        F.monotonically_increasing_id(),
        SKEWED_NAME_MIN_ROWS,
        SKEWED_NAME_FILTER_WORDS,
    )
