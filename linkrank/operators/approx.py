"""Approximate operators with stated error bounds.

* distinct counts: HyperLogLog sketches with 2^16 registers, whose relative
  standard error is 0.4%, so the 2% target is five deviations away;
* in-degree quantiles: Spark's mergeable quantile summary at accuracy 10^4,
  whose rank error is at most K/10^4, well inside 1% of K;
* heavy hitters: Spark's frequent-items sketch, exact while it holds all ids
  and off by a bounded share of all rows beyond that;
* ranks: the standard power iteration one step short of its cap when the
  contraction bound proves the skipped step moves the ranks by at most the
  budget, with the hub's rank finished exactly from its own in-links (see
  :func:`bounded_pagerank_standard`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph as G

HLL_BITS = 16
QUANTILE_ACCURACY = 10_000
SUMMARY_CAPACITY = 10_000


def approx_count_sources(edges: DataFrame, src: str = "src") -> DataFrame:
    return edges.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(src, HLL_BITS)), F.lit(0)).cast("bigint").alias("n_estimate"))


def approx_distinct_pairs(edges: DataFrame, group: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """Per group, an estimate of the distinct (dst, src) pairs with both ends
    non-null.  The pair is reduced to a 64-bit hash first, so the sketch sees
    one fixed-width value per row."""
    both = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    return both.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(F.col(dst), F.col(src)), HLL_BITS)).cast("bigint").alias("pairs_estimate"))


def in_degree_quantiles(edges: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), dst: str = "dst") -> DataFrame:
    """One row per quantile: a value of the in-degree distribution whose rank
    is within K/10^4 of the exact one."""
    deg = G.in_degree(edges, dst)
    q = deg.agg(F.percentile_approx("in_degree", list(qs), QUANTILE_ACCURACY).alias("v"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"),
                                           F.col("v").alias("value"))).alias("z")) \
            .select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def approx_top_referred(edges: DataFrame, k: int = 100, dst: str = "dst",
                        capacity: int = SUMMARY_CAPACITY) -> DataFrame:
    """The ``k`` ids with the largest estimated in-degree, from a frequent-items
    sketch of ``capacity`` ids.  Where fewer stand out, other ids follow with an
    estimate of 0; their true counts are within the sketch's error."""
    spark = edges.sparkSession
    ids = edges.select(F.col(dst).alias("node")).where(F.col("node").isNotNull())
    top = ids.agg(F.expr(f"approx_top_k(node, {int(k)}, {int(capacity)})").alias("top")).first()["top"] or []
    rows = spark.createDataFrame([(r["item"], r["count"]) for r in top], "node string, est_in_degree bigint")
    if len(top) < k:  # at most k rows
        others = ids.distinct().join(F.broadcast(rows), "node", "left_anti").orderBy("node").limit(k - len(top))
        rows = rows.unionByName(others.select("node", F.lit(0).cast("bigint").alias("est_in_degree")))
    return rows.orderBy(F.col("est_in_degree").desc(), F.col("node").asc())


def bounded_pagerank_standard(spark: SparkSession, edges: DataFrame, *, l1_budget: float = 0.05,
                              damping: float = 0.85, tol: float = 0.00004, max_iter: int = 5,
                              run_dir: str | None = None):
    """Standard-rule ranks within a stated distance of the exact run, for
    one step less.

    The exact run either stops by its rule before step ``max_iter - 1`` --
    then this is the same run -- or its last iterate is step ``max_iter``.
    The standard update is a contraction with factor ``d`` in the L1 norm, so
    ``||r_max - r_(max-1)||_1 <= d * ||r_(max-1) - r_(max-2)||_1``: when that
    bound is within ``l1_budget`` the last full step is skipped, and only the
    most-referred-to node's final rank is computed exactly, from its own
    in-links.  Otherwise the last step is run.  Returns ``(ranks, bound)``
    with ``bound`` the proven L1 distance to the exact ranks (0 when exact).
    """
    from linkrank.operators import ranking as R
    from linkrank.session import scratch_dir
    hub_row = G.top_by_degree(edges, 1).collect()
    hub = hub_row[0]["node"] if hub_row else None
    run_dir = run_dir or scratch_dir(spark, "rank-bounded")
    graph = R.edge_link_graph(spark, edges, run_dir, mode="standard")
    try:
        if graph.n == 0 or max_iter < 2:
            run = R.run_on_graph(spark, graph, run_dir, damping=damping, tol=tol, max_iter=max_iter,
                                 mode="standard")
            return run.ranks, 0.0
        measure = R.ContractionStop(l1_budget=-1.0, hub=hub)
        run = R.run_on_graph(spark, graph, run_dir, damping=damping, tol=tol, max_iter=max_iter - 1,
                             mode="standard", early_stop=measure)
        last = run.history[-1]
        if last["status"] in ("converged", "no_comparable_ranks"):
            return run.ranks, 0.0
        bound = damping * (last["l1"] or 0.0)
        if bound > l1_budget or hub is None:
            state = run.state.select("node", "rank", "prev_rank", "first_null_step",
                                     F.lit(False).alias("dangling"))
            flags = graph.nodes.select("node", F.col("dangling").alias("_d"))
            state = state.join(flags, "node").withColumn("dangling", F.col("_d")).drop("_d")
            final = R.run_loop(spark, graph, state, run_dir, damping=damping, tol=tol, max_iter=max_iter,
                               mode="standard", first_step=max_iter,
                               start_stats={"ranked": 0, "rows": 0, "total": 0.0,
                                            "dangling_mass": last["dangling_mass"] or 0.0})
            return final.ranks, 0.0
        # the hub's next rank, from its in-links only
        ranks = run.state.select(F.col("node").alias("src"), F.col("rank").alias("r"))
        into_hub = graph.cold.where(F.col("dst") == F.lit(hub))
        if graph.hub is not None:
            into_hub = into_hub.unionByName(graph.hub.where(F.col("dst") == F.lit(hub)))
        inflow = into_hub.join(ranks, "src").agg(F.sum(F.col("r") * F.col("share")).alias("s")).first()["s"]
        m = graph.n
        hub_rank = (1.0 - damping) / m + damping * ((inflow or 0.0) + (last["dangling_mass"] or 0.0) / m)
        out = run.ranks.withColumn("rank", F.when(F.col("node") == F.lit(hub), F.lit(hub_rank))
                                   .otherwise(F.col("rank")))
        return out, bound
    finally:
        graph.release()
