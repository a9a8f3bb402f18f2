"""Read exported Parquet files from inbox directories as streams, and replay static tables through an inbox."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallybook.scale.scratch import scratch_folder
from tallybook.sources.filesystem import FileSystem

NUM_DELIVERIES = 3


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files under `path`, including its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


class TableReplay:
    """Replays a static table as a file stream.

    The table is hash-partitioned into deliveries, so rows arrive out of order. Each delivery is staged until
    `deliver` moves it into the inbox.
    """

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        root = scratch_folder(spark, "replay")
        self._files = FileSystem(spark, root)
        self._inbox = f"{root}/inbox"

        delivery_id = F.pmod(F.xxhash64("row_pos"), F.lit(NUM_DELIVERIES))
        table.withColumn("delivery", delivery_id).write.partitionBy("delivery").parquet(
            f"{root}/waiting"
        )
        self._waiting = [
            entry.path
            for entry in self._files.entries(f"{root}/waiting")
            if entry.is_folder
        ]
        if not self._waiting:
            table.write.parquet(f"{root}/empty")
            self._waiting = [f"{root}/empty"]

        self._files.make_folder(self._inbox)
        files_per_delivery = max(
            len(self._files.entries(path)) for path in self._waiting
        )
        self.stream = read_inbox(spark, self._inbox, table.schema, files_per_delivery)

    def deliver(self, num_deliveries: int) -> None:
        """Move up to `num_deliveries` staged deliveries into the inbox."""
        for _ in range(min(num_deliveries, len(self._waiting))):
            self._files.rename(
                self._waiting.pop(), f"{self._inbox}/{len(self._waiting)}"
            )


def replay(
    tables: Sequence[DataFrame], start_query: Callable[..., StreamingQuery]
) -> None:
    """Replay static tables through a streaming job, for example to backfill its target table before it goes live.

    `start_query` takes one streaming DataFrame per table. The query stops after the first delivery and restarts for
    the rest, simulating a job that a scheduler triggers on file arrival.
    """
    replays = [TableReplay(table) for table in tables]
    for num_deliveries in (1, NUM_DELIVERIES - 1):
        for source in replays:
            source.deliver(num_deliveries)
        start_query(*[source.stream for source in replays]).awaitTermination()
