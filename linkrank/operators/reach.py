"""Who can reach whom: groups of mutually reachable nodes and the bow tie
around the largest of them.

Everything is built on one step, :func:`spread`: labels run along the links
until no node sees a greater one.  A round costs one join of the nodes that
changed and lasts as many rounds as the longest of the shortest chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import LinkTable, distinct_links, number_nodes, stored_observed
from linkrank.operators.ranking import step_partitions
from linkrank.session import stored

DOWN, UP = 1, -1  # along the links and against them


def both_ways(links: DataFrame) -> DataFrame:
    """``way, a, b``: every link as it leads and backwards."""
    return links.select(F.explode(F.array(
        F.struct(F.lit(DOWN).alias("way"), "a", "b"),
        F.struct(F.lit(UP).alias("way"), F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*")


def spread(links: LinkTable, seeds: DataFrame) -> DataFrame:
    """``way, id, label``: the greatest label of the seeds from which links of
    that way lead to a node, its own included.  Other nodes have no row."""
    state = stored(seeds.select("way", "id", "label", F.lit(True).alias("fresh")), "spread")
    with step_partitions(state.sparkSession, links.partitions):
        while True:
            fresh = state.where("fresh").select("way", F.col("id").alias("a"), "label")
            sent = links.join(fresh).select("way", F.col("b").alias("id"), "label", F.lit(None).cast("long").alias("old"))
            known = state.select("way", "id", "label", F.col("label").alias("old"))
            merged = sent.unionByName(known).groupBy("way", "id").agg(F.max("label").alias("label"), F.max("old").alias("old"))
            changed = F.col("old").isNull() | (F.col("label") > F.col("old"))
            state, seen = stored_observed(merged.select("way", "id", "label", changed.alias("fresh")), "spread",
                                          F.count_if("fresh").alias("fresh"))
            if not seen["fresh"]:
                return state.select("way", "id", "label")


def _around(links: LinkTable, nodes: DataFrame, start: int) -> DataFrame:
    """``id, below, above``: whether ``start`` reaches each node, and whether
    the node reaches ``start``."""
    seeds = nodes.sparkSession.createDataFrame([(DOWN, start, 1), (UP, start, 1)], "way int, id long, label long")
    sides = spread(links, seeds).groupBy("id").agg(F.max(F.col("way") == DOWN).alias("below"), F.max(F.col("way") == UP).alias("above"))
    return stored(nodes.select("id").join(sides, "id", "left").na.fill(False), "around")


def _largest_group(members: DataFrame, links: DataFrame, best: tuple[int, int]) -> tuple[int, int]:
    """Size (negative) and smallest node of the largest group of mutually
    reachable nodes, if it beats ``best``.  ``members`` has ``id, part``; a
    group lies within one part.

    Every node takes the greatest label that leads to it.  The nodes of one
    label that lead back to the label's own node are a group; what is left of
    a label is searched again, unless it is too small to beat the best group.
    """
    while True:
        sizes = members.groupBy("part").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first"))
        size, first = -best[0], best[1]
        rivals = sizes.where((F.col("size") > size) | ((F.col("size") == size) & (F.col("first") < first)))
        members = stored(members.join(rivals.select("part"), "part", "left_semi"), "members")
        if members.isEmpty():
            return best
        inside = links.join(members.select(F.col("id").alias("a"), F.col("part").alias("p")), "a") \
            .join(members.select(F.col("id").alias("b"), F.col("part").alias("q")), "b").where("p = q").select("a", "b")
        links = stored(inside, "inner-links")
        # This hash maps whole numbers one to one, so labels stay distinct;
        # mixing their order keeps chains from being taken apart node by node.
        own = members.select(F.lit(DOWN).alias("way"), "id", F.xxhash64("id").alias("label"))
        table = LinkTable(links.select(F.lit(DOWN).alias("way"), "a", "b"), ["way", "a"])
        colours = stored(spread(table, own).select("id", F.col("label").alias("part")), "colours")
        table.release()
        same = links.join(colours.withColumnsRenamed({"id": "a", "part": "p"}), "a") \
            .join(colours.withColumnsRenamed({"id": "b", "part": "q"}), "b").where("p = q")
        table = LinkTable(same.select(F.lit(UP).alias("way"), F.col("b").alias("a"), F.col("a").alias("b")), ["way", "a"])
        roots = colours.where(F.xxhash64("id") == F.col("part")).select(F.lit(UP).alias("way"), "id", F.col("part").alias("label"))
        groups = spread(table, roots)
        table.release()
        found = groups.groupBy("label").agg((-F.count(F.lit(1))).alias("size"), F.min("id").alias("first"))
        best = min(best, tuple(found.select("size", "first").orderBy("size", "first").first()))
        members = colours.join(groups.select("id"), "id", "left_anti")


def bow_tie(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, part`` for every node of the edges with two non-null ends.

    ``core`` is the largest group of nodes that all reach each other; among
    equally large ones, that with the smallest id.  ``upstream`` nodes reach
    it, ``downstream`` nodes are reached from it, ``other`` nodes neither.
    """
    nodes, links = number_nodes(distinct_links(edges, src, dst))
    table = LinkTable(both_ways(links.where("a <> b")), ["way", "a"])
    try:
        # The node with the most links in both directions is likely in the core.
        degrees = both_ways(links).groupBy("a").agg(F.count_if(F.col("way") == DOWN).alias("out"), F.count_if(F.col("way") == UP).alias("in"))
        likely = degrees.orderBy(F.least("out", "in").desc(), "a").first()
        if likely is None:
            return nodes.select("node", F.lit("core").alias("part"))
        around = _around(table, nodes, likely["a"])
        in_core = F.col("below") & F.col("above")
        size, first = around.where(in_core).agg(-F.count(F.lit(1)), F.min("id")).first()
        others = around.where(~in_core).select("id", F.when(F.col("below"), 1).when(F.col("above"), 2).otherwise(3).cast("long").alias("part"))
        best = _largest_group(others, links, (size, first))
        if best != (size, first):
            around = _around(table, nodes, best[1])
    finally:
        table.release()
    part = F.when(in_core, "core").when(F.col("above"), "upstream").when(F.col("below"), "downstream").otherwise("other")
    return nodes.join(around, "id").select("node", part.alias("part"))
