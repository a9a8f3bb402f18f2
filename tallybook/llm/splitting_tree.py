"""Allocate exact source quotas to shards using a binary tree of multivariate hypergeometric samples.

If all blocks of a data mix were shuffled and split in two, the per-source block counts in the first part would follow
a multivariate hypergeometric distribution. Sampling these counts recursively gives every shard the same source
distribution as a global shuffle. Only counts are processed, and they sum to the quotas exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.expressions import let
from tallybook.scale.sizing import shuffle_partitions

# Maximum number of sources per tree, and therefore per row.
SHARD_GROUP_SIZE = 1024
# Number of tree levels between repartitions.
LEVELS_PER_STAGE = 6
# Sampling only considers outcomes within REACH * (standard deviation + 1) of the mean.
REACH = 9


def allocate_to_shards(
    quotas: DataFrame, n_shards: int, seed: int, family_size: int = SHARD_GROUP_SIZE
) -> DataFrame:
    """Expand `(source_id, quota)` into `(source_id, position, shard)`, with positions from 1 to the source's quota.

    Source IDs must be non-negative. Shards are numbered from 0 and differ in size by at most one.

    A node holds at most `family_size` sources. If there are more, each group of sources (`family`) is first shuffled
    by allocating its blocks to single-block shards, then treated as one source. The distribution is unchanged.
    """
    if family_size < 2:
        raise ValueError("A family must have room for two sources")
    share = F.struct(
        "source_id",
        F.lit(1).cast("long").alias("first"),
        F.col("quota").cast("long").alias("n"),
    )
    grouped = quotas.filter("quota > 0").groupBy(
        F.expr(f"source_id div {family_size}").alias("family")
    )
    groups = grouped.agg(
        F.sum("quota").alias("quota"),
        F.sort_array(F.collect_list(share)).alias("shares"),
    )
    n_groups, max_quota = groups.agg(F.count("*"), F.max("quota")).first()
    if n_groups <= 1:
        allocated = _split_to_leaves(
            groups.withColumn("n_shards", F.lit(n_shards)), 1, n_shards, seed
        )
        return allocated.select("source_id", "position", F.col("shard").cast("int"))

    shuffled = _split_to_leaves(
        groups.withColumn("n_shards", F.col("quota")), n_groups, max_quota, seed
    )
    group_quotas = groups.select(F.col("family").alias("source_id"), "quota")
    group_shards = allocate_to_shards(
        group_quotas, n_shards, seed + 1, family_size
    ).toDF("family", "place", "shard")
    blocks = shuffled.select(
        "family", (F.col("shard") + 1).alias("place"), "source_id", "position"
    )
    return blocks.join(group_shards, ["family", "place"]).select(
        "source_id", "position", "shard"
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws without replacement. Deterministic for a given `seed`.

    Uses single-pass weighted reservoir sampling over the outcomes, deriving each probability from the previous one.
    """
    p = successes / population
    mean = draws * p
    margin = REACH * (F.sqrt(draws * p * (1 - p)) + 1)
    lower = F.greatest(F.floor(mean - margin), draws + successes - population, F.lit(0))
    upper = F.least(F.ceil(mean + margin), draws, successes)

    def make_state(weight: Column, total: Column, sample: Column) -> Column:
        return F.struct(
            weight.alias("weight"),
            total.alias("total"),
            sample.cast("long").alias("pick"),
        )

    def update_reservoir(acc: Column, k: Column) -> Column:
        total = acc.total + acc.weight
        uniform = F.shiftrightunsigned(F.xxhash64(seed, k), 11) / float(1 << 53)
        ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        return make_state(
            acc.weight * ratio,
            total,
            F.when(uniform * total < acc.weight, k).otherwise(acc.pick),
        )

    return F.aggregate(
        F.sequence(lower, upper),
        make_state(F.lit(1.0), F.lit(0.0), lower),
        update_reservoir,
    ).pick


def _split_to_leaves(
    roots: DataFrame, n_roots: int, max_shards: int, seed: int
) -> DataFrame:
    """Split each `(family, n_shards, shares)` into single shards, returning `(family, source_id, position, shard)`."""
    nodes = roots.select(
        "family",
        F.lit(0).cast("long").alias("shard"),
        F.col("n_shards").cast("long"),
        "shares",
    )
    children = F.inline(_split_node(seed))
    max_partitions = shuffle_partitions(roots.sparkSession)
    for level in range(1, (max_shards - 1).bit_length() + 1):
        nodes = nodes.select("family", children)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(n_roots * 2**level, max_partitions), "family", "shard"
            )
    positions = F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias(
        "position"
    )
    return nodes.select("family", "shard", F.inline("shares")).select(
        "family", "source_id", positions, "shard"
    )


def _split_node(seed: int) -> Column:
    """Split a node into left and right children. A single-shard node yields only itself, as the right child."""
    left_shards = F.shiftright("n_shards", 1)

    def slice_share(parent: Column, offset: Column, n: Column) -> Column:
        return F.struct(
            parent.source_id.alias("source_id"),
            (parent["first"] + offset).alias("first"),
            n.alias("n"),
        )

    def make_node(offset: Column, n_shards: Column, shares: Column) -> Column:
        nonempty = F.filter(shares, lambda share: share.n > 0)
        return F.struct(
            (F.col("shard") + offset).alias("shard"),
            n_shards.alias("n_shards"),
            nonempty.alias("shares"),
        )

    def build_children(counts: Column) -> Column:
        left = F.zip_with(
            "shares", counts, lambda parent, n: slice_share(parent, F.lit(0), n)
        )
        right = F.zip_with(
            "shares", counts, lambda parent, n: slice_share(parent, n, parent.n - n)
        )
        children = F.array(
            make_node(F.lit(0), left_shards, left),
            make_node(left_shards, F.col("n_shards") - left_shards, right),
        )
        return F.filter(children, lambda child: child.n_shards > 0)

    return let(_sample_left_counts(left_shards, seed), build_children)


def _sample_left_counts(left_shards: Column, seed: int) -> Column:
    """Sample the left child's multivariate hypergeometric counts, drawing each source against the remaining ones."""
    total_blocks = F.aggregate(
        "shares", F.lit(0).cast("long"), lambda total, share: total + share.n
    )

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return F.struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_source(acc: Column, share: Column) -> Column:
        sample_seed = F.xxhash64(F.lit(seed), "shard", "n_shards", share.source_id)
        return let(
            sample_hypergeometric(acc.population, share.n, acc.wanted, sample_seed),
            lambda n: make_state(
                acc.population - share.n,
                acc.wanted - n,
                F.concat(acc.counts, F.array(n)),
            ),
        )

    left_blocks = F.call_function("div", total_blocks * left_shards, F.col("n_shards"))
    return F.aggregate(
        "shares",
        make_state(total_blocks, left_blocks, F.array().cast("array<bigint>")),
        sample_source,
    ).counts
