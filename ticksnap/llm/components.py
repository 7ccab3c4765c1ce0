"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ticksnap.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(node, component)``.

    ``links`` has two columns of one orderable type, in either direction; nodes without a link to
    another node are left out. Every round first ties each node's larger neighbours to its smallest
    one, then each node itself and its smaller neighbours, until nothing changes: stars remain, after
    a number of rounds that grows with the logarithm of the longest path. Minima are combined before
    the shuffle, and a node's many links are joined by their other ends, so no node's neighbourhood
    meets in one task. Links are checkpointed each round.
    """
    work_root(links.sparkSession)
    a, b = links.columns

    def oriented(pairs: DataFrame) -> DataFrame:
        """Distinct links from the larger to the smaller node."""
        ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
        return pairs.where("a <> b").select(*ends).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = oriented(links.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    before = state(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = oriented(larger)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = oriented(smaller.union(least)).checkpoint()
        after = state(current)
        if after == before:
            break
        before = after
    stars = current.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return stars.union(stars.select("component", "component").distinct())
