"""Connected components of a graph given by its edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014).  Every step moves each node closer to the
smallest node it can reach, so the rounds grow with the logarithm of the longest path
and not with its length, and the number of edges never grows.  The smallest neighbour
of each node is a grouped minimum, written before it is joined back, so that adaptive
execution can split a node that holds a large share of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reclaim.sources.stages import Stages


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """(node, component) for every node of an edge between two different nodes.

    ``edges`` has two columns of one orderable type; directions, repeated edges,
    loops and nulls do not matter.  ``component`` is the smallest node reachable.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
    links = stages.keep(links.distinct(), "links")
    before = _signature(links)
    while before[0]:
        large = _large_star(links, stages)
        small = _small_star(large, stages)
        after = _signature(small)
        for done in (links, large):
            stages.drop(done)
        links = small
        if after == before:
            break
        before = after
    return links.select("node", F.col("near").alias("component")).unionByName(
        links.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct())


def _signature(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "near").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def _smallest(links: DataFrame, stages: Stages) -> DataFrame:
    """The smallest of the smaller neighbours of each node that has any."""
    return stages.keep(links.groupBy("node").agg(F.min("near").alias("least")), "least")


def _large_star(links: DataFrame, stages: Stages) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    least = _smallest(links, stages)
    joined = links.join(least.withColumnRenamed("node", "near"), "near", "left")
    out = stages.keep(joined.select("node", F.coalesce("least", "near").alias("near")), "large")
    stages.drop(least)
    return out


def _small_star(links: DataFrame, stages: Stages) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = _smallest(links, stages)
    joined = links.join(least, "node").where(F.col("near") != F.col("least"))
    moved = joined.select(F.col("near").alias("node"), F.col("least").alias("near"))
    out = stages.keep(moved.unionByName(least.withColumnRenamed("least", "near")).distinct(), "small")
    stages.drop(least)
    return out
