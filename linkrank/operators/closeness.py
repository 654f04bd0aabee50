"""Harmonic closeness: how few links away a node is from those that lead to it.

Most nodes of a network are reached from a large part of it.  For these, the
distances from a sample of all nodes tell the sum well: a bit per sampled node
runs along every link once.  Nodes that the sample says too little about, such
as those that few others lead to, are measured by themselves, with all nodes
that lead to them: the nodes that reach a node within so many links are kept
there as a sketch of a fixed size, never as a list.

A run takes as many steps as the longest of the shortest chains.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import LinkTable, distinct_links, number_nodes, stored_observed
from linkrank.operators.ranking import step_partitions
from linkrank.session import stored

# 2 ** 11 registers of one byte: sizes have a standard error of 2.3%.
SKETCH_BITS = 11
# Sampled nodes of one pass, 64 to a word.  Further passes follow, up to so many
# in all, if they can settle nodes that are not yet sure.
WORDS = 16
PASSES = 4
# A sampled sum counts if five standard errors, and what the sample may have
# missed, are less than this share of it.
ALLOWED = 0.12
DEVIATIONS = 5.0


def _distances(table: LinkTable, nodes: DataFrame, sample: list[int]) -> DataFrame:
    """``id, far, squares`` for the nodes that sampled ones lead to over two
    links and more: the sums of 1 / distance and of its square over these."""
    words, spark = range((len(sample) + 63) // 64), nodes.sparkSession
    # The bit of a sampled node, as a signed number.
    rows = [(node, at // 64, (1 << at % 64) - (1 << 64 if at % 64 == 63 else 0)) for at, node in enumerate(sample)]
    start = spark.createDataFrame(rows, "id long, word int, bit long")
    bits = [F.when(F.col("word") == w, F.col("bit")).otherwise(F.lit(0).cast("long")) for w in words]
    state = stored(start.select("id", *[b.alias(f"seen{w}") for w, b in zip(words, bits)], *[b.alias(f"new{w}") for w, b in zip(words, bits)],
                                F.lit(0.0).alias("far"), F.lit(0.0).alias("squares")), "distances")
    distance, growing = 0, True
    while growing:
        distance += 1
        any_new = reduce(Column.__or__, [F.col(f"new{w}") != 0 for w in words])
        sending = state.where(any_new).select(F.col("id").alias("a"), *[f"new{w}" for w in words])
        come = table.join(sending).groupBy(F.col("b").alias("id")).agg(*[F.bit_or(f"new{w}").alias(f"come{w}") for w in words])
        both = state.drop(*[f"new{w}" for w in words]).join(come, "id", "full").na.fill(0)
        fresh = both.select("id", "far", "squares", *[F.col(f"seen{w}").bitwiseOR(F.col(f"come{w}")).alias(f"seen{w}") for w in words],
                            *[F.col(f"come{w}").bitwiseAND(F.bitwise_not(f"seen{w}")).alias(f"new{w}") for w in words])
        count = reduce(add, [F.bit_count(f"new{w}") for w in words])
        share = 1 / distance if distance > 1 else 0.0
        state, seen = stored_observed(
            fresh.withColumn("count", count).withColumns({"far": F.col("far") + F.col("count") * share, "squares": F.col("squares") + F.col("count") * share ** 2}),
            "distances", F.count_if(F.col("count") > 0).alias("grew"))
        state, growing = state.drop("count"), bool(seen["grew"])
    return state.select("id", "far", "squares")


def _sampled(table: LinkTable, nodes: DataFrame, degrees: DataFrame) -> DataFrame:
    """``id, closeness, sure`` for every node, from samples of all nodes."""
    total, size = nodes.count(), 64 * WORDS
    drawn = [row["id"] for row in nodes.select("id").orderBy(F.xxhash64("id"), "id").limit(PASSES * size).collect()]
    if not drawn:
        return nodes.select("id", F.lit(0.0).alias("closeness"), F.lit(True).alias("sure"))
    sums, taken = None, 0
    while True:
        found = _distances(table, nodes, drawn[taken:taken + size])
        taken = min(taken + size, len(drawn))
        sums = found if sums is None else sums.unionByName(found).groupBy("id").agg(F.sum("far").alias("far"), F.sum("squares").alias("squares"))
        known = nodes.select("id").join(degrees, "id", "left").join(sums, "id", "left").na.fill(0)
        mean = F.col("far") / taken
        # Distances of two links and more add at most 1/2 each (Bernstein's inequality).
        error = DEVIATIONS * F.sqrt(F.greatest(F.lit(0.0), F.col("squares") / taken - mean * mean) / taken) + DEVIATIONS ** 2 / (12 * taken)
        closeness = F.col("before") + mean * total
        off = F.when((F.col("before") == 0) | F.lit(taken == total), 0.0).otherwise(error * total / closeness)
        result, seen = stored_observed(known.select("id", closeness.alias("closeness"), off.alias("off")), "sampled",
                                       F.count_if((F.col("off") > ALLOWED) & (F.col("off") <= ALLOWED * (PASSES * size / taken) ** 0.5)).alias("near"))
        if taken == len(drawn) or not seen["near"]:
            return result.select("id", "closeness", (F.col("off") <= ALLOWED).alias("sure"))


def _leading_to(links: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` of the wanted nodes and of all that lead to them."""
    table = LinkTable(links.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a"])
    state = stored(wanted.select("id", F.lit(True).alias("fresh")), "leading")
    growing = True
    try:
        with step_partitions(links.sparkSession, table.partitions):
            while growing:
                sent = table.join(state.where("fresh").select(F.col("id").alias("a"))).select(F.col("b").alias("id"), F.lit(True).alias("fresh"))
                merged = sent.unionByName(state.select("id", F.lit(False).alias("fresh"))).groupBy("id").agg(F.min("fresh").alias("fresh"))
                state, seen = stored_observed(merged, "leading", F.count_if("fresh").alias("fresh"))
                growing = bool(seen["fresh"])
    finally:
        table.release()
    return state.select("id")


def _sketched(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, closeness`` for all ``nodes``, by sketches of who reaches them."""
    table = LinkTable(links, ["a"])
    alone = nodes.groupBy("id").agg(F.hll_sketch_agg("id", F.lit(SKETCH_BITS)).alias("reached_by"))
    state = stored(alone.select("id", "reached_by", F.lit(1).cast("long").alias("size"), F.lit(0.0).alias("closeness"),
                                F.lit(True).alias("grew")), "closeness")
    distance, growing = 0, True
    try:
        with step_partitions(nodes.sparkSession, table.partitions):
            while growing:
                distance += 1
                sending = state.where("grew").select(F.col("id").alias("a"), "reached_by")
                sent = table.join(sending).select(F.col("b").alias("id"), "reached_by", F.lit(None).cast("long").alias("size"),
                                                  F.lit(None).cast("double").alias("closeness"))
                merged = sent.unionByName(state.drop("grew")).groupBy("id").agg(
                    F.hll_union_agg("reached_by").alias("reached_by"), F.max("size").alias("before"), F.max("closeness").alias("closeness"))
                sized = merged.withColumn("size", F.hll_sketch_estimate("reached_by"))
                added = F.col("size") - F.col("before")
                state, seen = stored_observed(
                    sized.select("id", "reached_by", "size", (F.col("closeness") + added / distance).alias("closeness"), (added != 0).alias("grew")),
                    "closeness", F.count_if("grew").alias("grew"))
                growing = bool(seen["grew"])
    finally:
        table.release()
    return state.select("id", "closeness")


def closeness(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, closeness`` for every node of the edges with two non-null ends:
    the sum of 1 / distance over all nodes that lead to it, by any chain.

    The sum has a standard error of at most 2.4%, and next to none where few
    nodes lead to one; graphs of up to 1,024 nodes are measured exactly.  A
    node that no other node leads to has exactly 0.  Repeated edges and
    self-loops change nothing; reruns agree.
    """
    nodes, links = number_nodes(distinct_links(edges, src, dst))
    links = links.where("a <> b").select("a", "b")
    table = LinkTable(links, ["a"])
    try:
        with step_partitions(nodes.sparkSession, table.partitions):
            result = _sampled(table, nodes, links.groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("before")))
    finally:
        table.release()
    unsure = result.where("not sure").select("id")
    if not unsure.isEmpty():
        # All that leads to one of these nodes is among them, and so are the links.
        among = stored(_leading_to(links, unsure), "among")
        exact = _sketched(among, links.join(among.select(F.col("id").alias("b")), "b", "left_semi").select("a", "b"))
        result = result.join(exact.select("id", F.col("closeness").alias("own")), "id", "left").select(
            "id", F.when(F.col("sure"), F.col("closeness")).otherwise(F.col("own")).alias("closeness"))
    return nodes.join(result, "id").select("node", "closeness")
