"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.scale.scratch import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for the undirected edges `(a, b)`. Each component is labelled by one of its nodes.

    Each iteration merges every node into its minimum neighbour, until no edges remain. With a random node ordering,
    this shrinks any graph, including long chains and large stars, by a constant factor on average. The number of
    iterations is therefore logarithmic and their cost decreases. Both sides of every join are shuffled, so adaptive
    query execution (AQE) can split the skewed partitions of high-degree nodes.
    """
    mappings = []
    edges = materialized(edges.select("a", "b"), "edges")
    while not edges.isEmpty():
        mappings.append(
            materialized(
                _find_min_neighbours(edges, order=len(mappings) // 2), "merges"
            )
        )
        edges = materialized(_contract_edges(edges, mappings[-1]), "edges")

    labels = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("into", "component"), "into", "left")
        labels = resolved.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return materialized(labels, "labels") if mappings else labels


def _find_min_neighbours(edges: DataFrame, order: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, as `(node, into)`.

    Order 0 compares nodes by value; any other order compares them by a hash seeded with `order`. Two iterations with
    the same order fully contract any star graph.
    """

    def priority(column: str) -> Column:
        return F.xxhash64(F.lit(order), column) if order else F.col(column)

    min_endpoint = F.when(priority("a") <= priority("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", priority("offer")).alias("into")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    without_self_loops = relabelled.filter(F.col("new_a") != F.col("new_b"))
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return without_self_loops.select(*endpoints).distinct()
