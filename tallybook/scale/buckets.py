"""Skew-resistant join of candidates that share a bucket, limiting the number of pairs per join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.scale.lookup import lookup_join

TILE_SIDE = 500


def join_by_bucket(
    left: DataFrame, right: DataFrame, buckets: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Join `left` and `right` on `bucket`, for the buckets listed as `(bucket, left_rows, right_rows)`.

    Both sides are salted to split a large bucket's Cartesian product into tiles of about `tile_side` rows per side,
    which are distributed across tasks. Every pair belongs to exactly one tile.
    """
    bucket_sizes = buckets.select("bucket", "left_rows", "right_rows")

    def add_salt(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        tile_counts = {
            side: F.ceil(F.col(f"{side}_rows") / tile_side)
            for side in (this_side, other_side)
        }
        return lookup_join(df, bucket_sizes, "bucket", "inner").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), tile_counts[this_side]).alias(
                f"{this_side}_tile"
            ),
            F.explode(F.sequence(F.lit(0), tile_counts[other_side] - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    # Force a sort-merge join: broadcasting one side would generate all pairs in the other side's few tasks.
    join_keys = ["bucket", "left_tile", "right_tile"]
    return (
        add_salt(left, "left", "right")
        .join(add_salt(right, "right", "left").hint("merge"), join_keys)
        .drop(*join_keys[1:])
    )
