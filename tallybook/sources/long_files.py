"""Split CSV files of any size into records in parallel, even when quoted fields contain line breaks.

Spark's CSV reader processes a multiline file in a single task, because a task starting mid-file cannot know whether
it is inside quotes. This module scans each block speculatively for both initial states, outside and inside quotes.
A prefix scan over the results, one row per block, then resolves each block's actual initial state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallybook.functions.csv_text import Dialect
from tallybook.scale.scratch import materialized

BLOCK_KEY_COLUMNS = ("uri", "block_start")


def split_into_records(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect, line_ending: str
) -> DataFrame:
    """Return each file's records as `(uri, row_pos, record_text)`, skipping the header and empty lines."""
    fragments_df = materialized(
        _merge_lines_within_blocks(_read_lines_with_quote_state(spark, paths, dialect)),
        "pieces",
    )
    is_complete = F.col("has_start") & F.col("has_end")

    # Reassemble records that span blocks. Each block has at most two incomplete fragments.
    record_start_pos = F.max(F.when(F.col("has_start"), F.col("row_pos"))).over(
        Window.partitionBy("uri").orderBy("row_pos")
    )
    incomplete_df = fragments_df.filter(~is_complete).withColumn(
        "first_pos", record_start_pos
    )
    reassembled_df = incomplete_df.groupBy("uri", "first_pos").agg(_concat_lines())

    records_df = (
        fragments_df.filter(is_complete)
        .select("uri", "row_pos", "text")
        .union(reassembled_df)
        .filter(F.col("row_pos") > 0)
    )
    text = (
        F.regexp_replace("text", r"\r\z", "")
        if line_ending == "\r\n"
        else F.col("text")
    )
    return records_df.select("uri", "row_pos", text.alias("record_text")).filter(
        F.col("record_text") != ""
    )


def _read_lines_with_quote_state(
    spark: SparkSession, paths: Sequence[str], dialect: Dialect
) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both possible initial quote states."""
    line = F.col("value")
    has_quote = line.contains('"')
    lines_df = spark.read.text(list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("step"),
        line.alias("text"),
        (has_quote & dialect.ends_inside_quotes(line)).alias("from_outside"),
        (~has_quote | dialect.ends_inside_quotes(F.concat(F.lit('"'), line))).alias(
            "from_inside"
        ),
    )
    # Block sizes depend on the executor count, so materialize one scan to give all later steps the same boundaries.
    return materialized(lines_df, "lines")


def _merge_lines_within_blocks(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into one fragment per record and block."""
    block_window = Window.partitionBy(*BLOCK_KEY_COLUMNS).orderBy("step")
    file_window = Window.partitionBy("uri").orderBy("block_start")
    lines_df = _accumulate_quote_state(lines_df, block_window)

    blocks_df = lines_df.groupBy(*BLOCK_KEY_COLUMNS).agg(
        *[
            F.max_by(column, "step").alias(column)
            for column in ("from_outside", "from_inside")
        ]
    )
    initial_states_df = _accumulate_quote_state(blocks_df, file_window).select(
        *BLOCK_KEY_COLUMNS,
        F.lag("from_outside", 1, False).over(file_window).alias("inside")
    )

    ends_in_quotes = F.when(F.col("inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    starts_record = ~F.coalesce(F.lag(ends_in_quotes).over(block_window), "inside")
    row_pos = F.col("block_start") + F.row_number().over(block_window) - 1
    flagged_df = lines_df.join(initial_states_df, list(BLOCK_KEY_COLUMNS)).withColumns(
        {"has_start": starts_record, "has_end": ~ends_in_quotes, "row_pos": row_pos}
    )
    numbered_df = flagged_df.withColumn(
        "piece", F.count_if("has_start").over(block_window)
    )
    return numbered_df.groupBy(*BLOCK_KEY_COLUMNS, "piece").agg(
        F.min("row_pos").alias("row_pos"),
        F.bool_or("has_start").alias("has_start"),
        F.bool_or("has_end").alias("has_end"),
        _concat_lines(),
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert `from_outside` and `from_inside` from per-row transitions to cumulative states over the window.

    Each transition preserves the quote state, toggles it, or resets it to a constant. The cumulative state is the
    last reset value (or the initial state if there is none), inverted once for each toggle since.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_count = F.col("flips")
    transitions_df = transitions_df.withColumn(
        "flips", F.count_if(from_outside & ~from_inside).over(window)
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside.cast("int") + toggle_count),
        ignorenulls=True,
    )
    transitions_df = transitions_df.withColumn("fixed", last_reset.over(window))
    initial_states = {"from_outside": 0, "from_inside": 1}
    states = {
        column: (F.coalesce("fixed", F.lit(state)) + toggle_count) % 2 == 1
        for column, state in initial_states.items()
    }
    return transitions_df.withColumns(states).drop("flips", "fixed")


def _concat_lines() -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct("row_pos", "text")))
    return F.array_join(sorted_lines["text"], "\n").alias("text")
