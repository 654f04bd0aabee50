"""Hubs and authorities: two scores that update each other.

A good referrer refers to good authorities, and a good authority is referred
to by good referrers.  The links are kept in two tables, one partitioned by
each end, so that neither half of a step moves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import LinkTable, distinct_links, number_nodes, stored_observed
from linkrank.operators.ranking import MAX_ITER, TOLERANCE, step_partitions


def hubs_and_authorities(edges: DataFrame, *, tol: float = TOLERANCE, max_iter: int = MAX_ITER,
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, authority, referrer`` for every node of the edges with two
    non-null ends; repeated edges and self-loops count.

    Both scores start equal and sum to one after every step.  A step first
    sends referrer scores to the targets, then the new authorities back to
    the sources.  The run ends after the first step that changes no score by
    ``tol`` or more, or after ``max_iter`` steps.
    """
    nodes, links = number_nodes(distinct_links(edges, src, dst))
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("authority"), F.lit(0.0).alias("referrer"))
    by_source, by_target = LinkTable(links, ["a"]), LinkTable(links, ["b"])
    state = nodes.select("id", F.lit(1.0 / n).alias("authority"), F.lit(1.0 / n).alias("referrer"))
    received = F.sum(F.col("score") * F.col("rows")).alias("score")
    total = F.sum("score").alias("total")
    try:
        with step_partitions(nodes.sparkSession, by_source.partitions):
            for _ in range(max_iter):
                sending = state.where("referrer > 0").select(F.col("id").alias("a"), F.col("referrer").alias("score"))
                authority, to_targets = stored_observed(by_source.join(sending).groupBy("b").agg(received), "authority", total)
                referrer, to_sources = stored_observed(by_target.join(authority).groupBy("a").agg(received), "referrer", total)
                scores = (state.withColumnsRenamed({"authority": "old_authority", "referrer": "old_referrer"})
                          .join(authority.select(F.col("b").alias("id"), (F.col("score") / to_targets["total"]).alias("authority")), "id", "left")
                          .join(referrer.select(F.col("a").alias("id"), (F.col("score") / to_sources["total"]).alias("referrer")), "id", "left")
                          .na.fill(0.0, ["authority", "referrer"]))
                change = F.greatest(*[F.abs(F.col(c) - F.col(f"old_{c}")) for c in ("authority", "referrer")])
                state, seen = stored_observed(scores, "scores", F.max(change).alias("change"))
                state = state.select("id", "authority", "referrer")
                if seen["change"] < tol:
                    break
    finally:
        by_source.release()
        by_target.release()
    return nodes.join(state, "id").select("node", "authority", "referrer")
