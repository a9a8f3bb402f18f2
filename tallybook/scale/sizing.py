"""Size estimates and partition counts. They affect how a step is executed, never its result."""

from pyspark.sql import DataFrame, SparkSession

# Compressed input size per task. Less than the minimum is not worth a task; the maximum is about 128 MB as text.
MIN_BYTES_PER_TASK = 256 * 1024
MAX_BYTES_PER_TASK = 32 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the sizes of the input files. No job is triggered."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count(rows: DataFrame, growth: int = 1) -> int:
    """Return the number of tasks to use: one per core, adjusted if tasks would be too large or too small.

    `growth` is the factor by which the tasks are expected to expand the data.
    """
    size_bytes = estimate_size_bytes(rows) * growth
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        size_bytes // MAX_BYTES_PER_TASK,
        min(cores, size_bytes // MIN_BYTES_PER_TASK + 1),
    )


def repartition_for_growth(rows: DataFrame, growth: int) -> DataFrame:
    """Repartition before each row expands into about `growth` rows, as Spark only considers the current size.

    Call `distinct` after this, not before. Otherwise Spark keeps only the `distinct` shuffle and coalesces it.
    """
    return rows.repartition(
        min(task_count(rows, growth), shuffle_partitions(rows.sparkSession)),
        *rows.columns
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
