"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstack.llm.texts import settled


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (``a``, ``b``) but the roots: root is the smallest node
    that it can reach.

    Links are rewired in turns until every group is a star around its smallest node: first every node
    links its larger neighbours to its smallest neighbour, then its smaller ones (Kiveris et al.,
    "Connected Components in MapReduce and Beyond").  Minima are aggregated before the shuffle, so
    that a node with a very large neighbourhood does not gather it in one task."""
    down = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = settled(down(links)), None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
        if state == before or not state["n"]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "of")
        small = large.join(least, F.col("a") == F.col("of")).select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        links = settled(down(small.select("link.*")))
