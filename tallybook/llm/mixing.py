"""Weighted mixing of data sources into shuffled shards.

1. Compute each source's target word count from its weight, capped at a maximum number of epochs.
2. Hash each source's documents into blocks and draw the blocks, in a new order each epoch, until the target is
   reached. The number of draws is the source's quota.
3. Use a splitting tree to assign each shard a disjoint range of each source's draws.
4. Shuffle each shard independently. There is no global sort, and steps 1 to 3 operate only on metadata, not text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.expressions import WORD_PATTERN, row_hash, text_or_empty, split_words
from tallybook.llm.splitting_tree import allocate_to_shards
from tallybook.scale.lookup import lookup_join
from tallybook.scale.ordering import ordered_scan
from tallybook.scale.scratch import materialized

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling and sharding plan for `docs`; see `plan_mix`."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    blocks: DataFrame
    n_shards: int
    seed: int

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled), `source` and `shards` per input row."""
        with_draws = self._with_draws(self.sizes)
        shards = (
            F.when(F.col("size") > 0, F.col("draws.shard"))
            .otherwise(F.array())
            .alias("shards")
        )
        sampled_words = (F.col("size") * F.size("draws")).alias("taken")
        return with_draws.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", shards
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with one row per draw of each document. Partition i holds shard i, shuffled."""
        non_blank_docs = self.docs.filter(F.col("text").rlike(WORD_PATTERN))
        rows = non_blank_docs.select(
            row_hash().alias("key"), F.struct("*").alias("row"), "source"
        )
        sampled = (
            self._with_draws(rows)
            .select("key", "row", F.inline("draws"))
            .drop("left_out")
        )
        sort_key = F.xxhash64(F.lit(self.seed), "key", "epoch")
        return (
            sampled.repartitionById(self.n_shards, "shard")
            .sortWithinPartitions(sort_key)
            .select("row.*")
        )

    def _with_draws(self, df: DataFrame) -> DataFrame:
        joined = lookup_join(
            _assign_blocks(df, self.sources, self.seed),
            self.blocks,
            ["source_id", "block"],
        )
        doc_draws = F.filter(
            "draws", lambda draw: ~F.array_contains(draw.left_out, F.col("key"))
        )
        return joined.withColumn("draws", F.coalesce(doc_draws, F.array()))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_docs: int = 64,
    shard_blocks: int = 128,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with `budget` times the word count of `docs`, which must have `doc_id`, `text` and `source` columns.

    `weights` maps sources to weights; unlisted sources get 0. If it is a sequence, weights are assigned cyclically to
    the sources in code point order, nulls last. No document is sampled more than `max_epochs` times, and a source's
    shortfall is redistributed among the others in proportion to their weights. Documents are never truncated.

    The plan is deterministic for the same rows and `seed`. Null is treated as a separate source. Null, empty and blank
    texts have size 0 and are never sampled; very long texts are counted in full. Rows with the same id, text and
    source are counted individually but sampled together. Null ids and other columns have no effect. Empty input
    produces an empty mix.
    """
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    sizes = materialized(
        docs.select("doc_id", "source", row_hash().alias("key"), word_count), "sizes"
    )
    sources = _source_targets(sizes, weights, budget, max_epochs)
    sources = materialized(
        sources.withColumn("n_blocks", F.ceil(F.col("n_docs") / block_docs)), "sources"
    )

    block_members = _assign_blocks(sizes.filter("size > 0"), sources, seed)
    draws = materialized(_sample_blocks(block_members, seed), "draws")
    n_shards = max(-(-draws.count() // shard_blocks), 1)
    shards = allocate_to_shards(
        draws.groupBy("source_id").agg(F.count("*").alias("quota")), n_shards, seed
    )

    join_keys = ["source_id", "position"]
    assigned_draws = draws.join(shards, join_keys).join(
        _overflow_documents(block_members, draws), join_keys, "left"
    )
    draw = F.struct(
        "epoch", "shard", F.coalesce("left_out", F.array()).alias("left_out")
    )
    blocks = assigned_draws.groupBy("source_id", "block").agg(
        F.sort_array(F.collect_list(draw)).alias("draws")
    )
    return MixPlan(docs, sizes, sources, materialized(blocks, "blocks"), n_shards, seed)


def _source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count using non-iterative water-filling.

    Sources reach their caps in order of size per unit weight. Assuming the first k are capped gives a candidate water
    level, in words per unit weight, for the rest. No candidate exceeds the true level and the correct k attains it,
    so the true level is the maximum.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    sources = ordered_scan(sources, [F.asc_nulls_last("source")]).withColumnRenamed(
        "position", "source_id"
    )
    weight, cap = F.col("weight"), F.col("cap")
    sources = sources.withColumns(
        {"weight": _source_weight(weights), "cap": F.col("source_size") * max_epochs}
    )
    sources = materialized(sources, "weights")

    running_totals = ordered_scan(
        sources.filter(weight > 0),
        [cap / weight, "source_id"],
        running_sums={"caps": "cap", "weights": "weight"},
    )
    word_budget, total_weight = sources.agg(
        F.sum("source_size") * budget, F.sum("weight")
    ).first()
    remaining_words = F.lit(word_budget) - F.col("caps") + cap
    remaining_weight = F.lit(total_weight) - F.col("weights") + weight
    water_level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.select(
        "source",
        "source_id",
        "source_size",
        "n_docs",
        F.least(cap, weight * water_level).alias("target"),
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative ones")
    if not isinstance(weights, Mapping):
        return F.get(
            F.lit(values), ((F.col("source_id") - 1) % len(values)).cast("int")
        )
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(source), value)
        for source, value in zip(weights, values)
    ]
    return F.coalesce(*weight_exprs, F.lit(0.0))


def _assign_blocks(df: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    joined = lookup_join(df, sources, "source", "inner", null_safe=True)
    return joined.withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "key"), "n_blocks")
    )


def _sample_blocks(block_members: DataFrame, seed: int) -> DataFrame:
    """Sample each source's blocks. `position` is the draw order and `room` is the word budget left before the draw."""
    blocks = block_members.groupBy("source_id", "source_size", "target", "block").agg(
        F.sum("size").alias("words")
    )
    epochs = F.sequence(
        F.lit(1), F.ceil(F.col("target") / F.col("source_size")).cast("int")
    )
    candidates = blocks.filter("target > 0").withColumn("epoch", F.explode(epochs))
    sort_keys = [
        "epoch",
        F.xxhash64(F.lit(seed), "source_id", "epoch", "block"),
        "block",
    ]
    running_totals = ordered_scan(
        candidates, sort_keys, ["source_id"], running_sums={"reached": "words"}
    )
    remaining_budget = (
        F.round("target").cast("long") - F.col("reached") + F.col("words")
    ).alias("room")
    return running_totals.select(
        "source_id", "position", "block", "epoch", "words", remaining_budget
    ).filter("room > 0")


def _overflow_documents(block_members: DataFrame, draws: DataFrame) -> DataFrame:
    """Find the documents to exclude from each source's last draw.

    Documents are selected greedily, largest first, so that smaller ones fill the remaining budget.
    """
    draw_cols = ["source_id", "position", "words", "room"]
    last_draw_members = lookup_join(
        block_members, draws.filter("room < words"), ["source_id", "block"], "inner"
    )
    documents = last_draw_members.groupBy(*draw_cols, "key").agg(
        F.sum("size").alias("size")
    )
    largest_first = F.sort_array(F.collect_list(F.struct("size", "key")), asc=False)

    def make_state(
        remaining_budget: Column, unprocessed_words: Column, excluded_keys: Column
    ) -> Column:
        return F.struct(
            remaining_budget.alias("room"),
            unprocessed_words.alias("unseen"),
            excluded_keys.alias("left_out"),
        )

    def update_state(acc: Column, doc: Column) -> Column:
        unprocessed_words = acc.unseen - doc.size
        # Include a document that exceeds the budget if taking all the smaller ones instead would miss the target by more.
        should_include = (doc.size <= acc.room) | (
            doc.size - acc.room < acc.room - unprocessed_words
        )
        skipped_state = make_state(
            acc.room, unprocessed_words, F.concat(acc.left_out, F.array(doc.key))
        )
        return F.when(
            should_include,
            make_state(acc.room - doc.size, unprocessed_words, acc.left_out),
        ).otherwise(skipped_state)

    initial_state = make_state(
        F.col("room"), F.col("words"), F.array().cast("array<bigint>")
    )
    docs_by_draw = documents.groupBy(*draw_cols).agg(largest_first.alias("documents"))
    return docs_by_draw.select(
        "source_id",
        "position",
        F.aggregate("documents", initial_state, update_state).left_out.alias(
            "left_out"
        ),
    )
