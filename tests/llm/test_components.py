"""Connected components, hubs included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salesflow.llm.components import components


def test_components_equal_a_plain_search(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + k, 101 + k) for k in range(40)]
    names = {node: node for edge in edges for node in edge}
    for _ in names:
        for a, b in edges:
            names[a] = names[b] = min(names[a], names[b])
    frame = spark.createDataFrame(edges + edges[:5] + [(None, 1), (2, None)], "a long, b long")
    assert dict(map(tuple, components(frame).collect())) == names
    assert components(frame.limit(0)).count() == 0


def test_a_hub_with_many_neighbours(spark):
    # The hub is the largest node, so it is joined to its smallest neighbour; a second star hangs on it.
    star = spark.range(30_000).select(F.lit(10**9).alias("a"), F.col("id").alias("b"))
    more = spark.range(30_000, 60_000).select(F.lit(29_999).alias("a"), F.col("id").alias("b"))
    found = components(star.unionByName(more))
    assert found.count() == 60_001
    assert found.where("component <> 0").count() == 0
