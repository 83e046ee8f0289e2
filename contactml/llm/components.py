"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactml.session import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _hang_larger(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours below the smallest one or the node itself."""
    both = _both_ways(links)
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours below the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    joined = links.join(least, "a")
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Rows ``member, smallest`` for each node with a smaller reachable one.

    ``links`` has two long columns ``a`` and ``b``. Each round hangs larger
    neighbours below the smallest one, then smaller ones; the number of rounds
    grows with the logarithm of the longest chain, and the links never increase.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while True:
        parents = current.groupBy("a").agg(F.count("*").alias("n"))
        loose = parents.where("n > 1").select("a").union(current.join(current.select(F.col("b").alias("a")), "a", "left_semi").select("a"))
        if loose.isEmpty():
            return current.select(F.col("a").alias("member"), F.col("b").alias("smallest"))
        current = stored(_hang_smaller(_hang_larger(current)), "components")
