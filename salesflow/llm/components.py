"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.joins import lookup_join
from salesflow.session import checkpointed


def _stars(edges: DataFrame) -> DataFrame:
    """Edges (`high`, `low`) with the smallest `low` of their `high`.

    That neighbour is found with partial aggregation, and the edges of a node
    with very many of them are joined to it in several tasks.
    """
    return lookup_join(edges, edges.groupBy("high").agg(F.min("low").alias("least")), ["high"], salt_by=["low"])


def components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `edges` (`a`, `b`, both long); a component is named by its smallest node.

    Nodes are hooked to ever smaller neighbours, in turn over larger and over
    smaller ones, until each component is a star; a few rounds do even for long
    chains.  Edges with a null end and repeated edges are ignored.
    """
    found = edges.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    found, before = checkpointed(found.distinct()), None
    while True:
        both = found.unionByName(found.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = _stars(both).where("low > high").select(
            F.col("low").alias("high"), F.least("least", "high").alias("low")
        )
        large = large.unionByName(found.where("high = low")).distinct()
        stars = _stars(large)
        small = stars.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            stars.select("high", F.col("least").alias("low"))
        )
        found = checkpointed(small.distinct())
        state = found.where("high <> low").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("mark")
        ).first()
        if state == before:
            break
        before = state
    return found.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("component"))
