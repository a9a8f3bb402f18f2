"""A lookup join for data with skewed join keys, such as the documents of one very large client."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key. The result is the same as a regular join.

    `how` is left, inner, left_semi or left_anti. With `null_safe`, null keys match each other. No job is triggered.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if both sides come directly from a shuffle, which a table already aggregated by the join key
    would skip. Adding the key's hash as an extra join key forces a shuffle, as neither side is partitioned by it yet.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    df, lookup_df = (
        side.withColumn("_key_hash", F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    key_aliases = {key: f"_table_{key}" for key in ("_key_hash", *join_keys)}
    equal = F.equal_null if null_safe else operator.eq
    condition = reduce(
        operator.and_,
        [equal(F.col(key), F.col(alias)) for key, alias in key_aliases.items()],
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        "_key_hash", *key_aliases.values()
    )
