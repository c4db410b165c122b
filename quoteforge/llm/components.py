"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.tables import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: ``node``, ``component``.

    ``links`` has two long columns, ``a`` and ``b``.  Nodes that are the smallest of
    their component, or have no link, are not returned.

    In each pass every node hooks its larger neighbours, then its smaller ones,
    to the smallest node it knows.  Long chains shrink by half or more in each
    pass, until every component is a star around its smallest node.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest_neighbour(both), "a").filter("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _smallest_neighbour(large)
        small = large.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
