"""Connected components of a table of links, of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficrank.session import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them.

    With ``larger_only``, only neighbours above the node move; otherwise, only
    those below it and the node itself.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    joined = links.join(lowest, "a")
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    below = joined.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return below.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node.

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and links
    of a node to itself don't matter, and rows with a null are ignored.  Nodes
    without a link to another node don't appear.  Each round links nodes to
    smaller ones, until every component is a star around its smallest node;
    rounds grow with the logarithm of the component size.  No node's links are
    held in one place.
    """
    current = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, seen = materialize(current), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        current = materialize(_to_smallest(_to_smallest(current, True), False))
