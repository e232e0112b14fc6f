"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.common import pin


def _state(links: DataFrame) -> tuple[int, int]:
    """A digest of the link set that does not depend on order."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return int(row[0]), int(row[1] or 0)


def _star(links: DataFrame) -> DataFrame:
    """Links from each node to the smallest of itself and its neighbours ``b``."""
    centre = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(centre, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in a link ``(a, b)``; the component is its smallest node.

    Every round shuffles links twice and writes them to the shared folder. The number of links
    never grows, and the number of rounds grows with the logarithm of the largest component.
    """
    links = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        starred = _star(large)
        small = starred.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = pin(small.unionByName(starred.select("a", F.col("low").alias("b"))).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
