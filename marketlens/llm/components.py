"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import materialize


def _nearest_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) in both directions with ``low``, the smallest node linked to ``a`` or ``a`` itself."""
    both = links.union(links.select("b", "a")).distinct()
    lows = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("low"))
    return both.join(lows, F.col("a") == F.col("node")).select("a", "b", "low")


def _settled(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. Links turn into
    stars around the smallest nodes in a number of rounds that grows with the
    logarithm of the component, and their number never grows. Each round is
    checkpointed. Links of a node to itself are ignored.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct())
    state = _settled(links)
    while True:
        large = (_nearest_smallest(links).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b").distinct())
        # Now every link points from the larger node to a smaller one.
        lows = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(lows, F.col("a") == F.col("node"))
        links = materialize(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(lows.select("node", "low")).filter("a > b").distinct())
        before, state = state, _settled(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
