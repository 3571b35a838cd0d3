"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secondlife.llm.tables import written


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of each node (only larger ones, or only smaller ones and itself) to the smallest of them all."""
    ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        ways = ways.filter("b < a")
    smallest = ways.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = ways.join(smallest, "a")
    if larger_only:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b").distinct()
    own = smallest.select("a", F.col("low").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own).filter("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Alternates two steps that link neighbours to the smallest node near them, until nothing
    changes; the number of rounds grows with the logarithm of the longest path.  Links with a
    null end are ignored.
    """
    links = written(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = written(_to_smallest(_to_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
