"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; ``root`` is the
    smallest node reachable, the node itself included.

    Each round hangs every node's neighbours onto the smallest of them, first
    the larger neighbours and then the smaller ones, until no link changes;
    that takes a few rounds, growing with the logarithm of the longest chain.
    Rounds are written to the shared checkpoint folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b"))
        links = stored(small.unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.groupBy("a").agg(F.min("b").alias("root"))
    return roots.select(F.col("a").alias("node"), "root").unionByName(
        roots.select(F.col("root").alias("node"), "root").distinct())
