"""Build a Spark session tuned for these jobs. The jobs give the same results in any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Lets AQE size the partitions of cached DataFrames, and therefore the files written from them.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A single load compiles more than the default of 100 classes, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit `master` under spark-submit; configure memory and shuffle sizes on the cluster."""
    builder = SparkSession.builder.appName("tallybook").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
