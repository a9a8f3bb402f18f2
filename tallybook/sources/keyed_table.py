"""A merge-on-read table with one current row per key, for streams that update a small fraction of the keys."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.sources.store import Store


@dataclass(frozen=True)
class KeyedTable:
    """A table whose upserts write only changed rows, so their cost scales with batch size rather than table size.

    Reads return the latest row per key. After `compact_after` upserts the table is compacted to those rows,
    which bounds the number of stored versions per key.
    """

    store: Store
    name: str
    key: str = "full_name"
    compact_after: int = 16

    def upsert(self, updates_df: DataFrame, epoch_id: int) -> None:
        """Upsert a micro-batch from `foreachBatch`. A retried epoch overwrites its previous attempt."""
        self.store.replace_batches(self.name, updates_df, [f"epoch-{epoch_id:012d}"])
        if len(self.store.folders_in_use(self.name)) > self.compact_after:
            self.store.rewrite(self.name, self._latest())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("batch_id")

    def _latest(self) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(self.key).orderBy(F.desc("batch_id"))
        )
        return (
            self.store.read(self.name)
            .withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )
