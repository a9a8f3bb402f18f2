"""Row numbers, running sums and lag values for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.scale.scratch import materialized


def ordered_scan(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    running_sums: Mapping[str, str] | None = None,
    previous: Sequence[str] = (),
) -> DataFrame:
    """Compute row numbers, running sums and lag values per group, or over the whole table.

    Rows are sorted by `order`, which must have no ties. Group keys must not be null.

    Adds a 1-based `position`; one column per entry of `running_sums`, which maps an output name to the non-null column
    to sum; and a `previous` struct with the requested columns of the preceding row, null for the first row.

    A regular window would sort an entire group in one task. Instead, rows are range partitioned into equal sizes,
    regardless of group boundaries. Each partition is scanned independently, then offset by its group's totals from
    the preceding partitions.
    """
    sums = {
        "position": F.lit(1),
        **{name: F.col(column) for name, column in (running_sums or {}).items()},
    }

    # Range bounds differ between evaluations, so materialize to give both consumers below the same partitioning.
    sorted_df = df.repartitionByRange(*group, *order).sortWithinPartitions(
        *group, *order
    )
    sorted_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_step": F.monotonically_increasing_id()}
    )
    sorted_df = materialized(sorted_df, "ordered")

    # Only a partition's first group can start in an earlier partition, so there is at most one row per partition.
    offsets = F.broadcast(_compute_partition_offsets(sorted_df, group, sums, previous))

    window = Window.partitionBy("_range", *group).orderBy("_step")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new_cols = {
        name: F.sum(expr).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
        for name, expr in sums.items()
    }
    if previous:
        new_cols["previous"] = F.coalesce(
            F.lag(F.struct(*previous)).over(window), "_last_before"
        )
    # Each range was written as one file. Hash partitioning would give some tasks several ranges and others none.
    partitioned_df = sorted_df.repartitionById(
        max(len(sorted_df.inputFiles()), 1), "_range"
    )
    return (
        partitioned_df.join(offsets, ["_range", *group], "left")
        .withColumns(new_cols)
        .select(*df.columns, *new_cols)
    )


def _compute_partition_offsets(
    sorted_df: DataFrame,
    group: Sequence[str],
    sums: Mapping[str, Column],
    previous: Sequence[str],
) -> DataFrame:
    """For each partition that continues a group, return that group's sums and last row from preceding partitions."""
    window = Window.partitionBy(*group).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        F.sum(F.sum(expr)).over(preceding_window).alias(f"_before_{name}")
        for name, expr in sums.items()
    ]
    if previous:
        offset_cols.append(
            F.lag(F.max_by(F.struct(*previous), "_step"))
            .over(window)
            .alias("_last_before")
        )
    return (
        sorted_df.groupBy("_range", *group)
        .agg(*offset_cols)
        .filter(F.isnotnull("_before_position"))
    )
