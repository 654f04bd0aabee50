"""Many independent compat ranking runs at once, one per group.

``grouped_pagerank`` ranks each group of an edge list (for example each
month of referrals) as its own graph, with its own ``N``, its own state rows
and its own stopping decision, but all groups advance together in one loop
of DataFrame steps.  Twenty-four monthly runs therefore cost five steps, not
one hundred and twenty, and every step is a single distributed join and
aggregation keyed by ``(group, node)``.

The layout follows the single-run loop: links partitioned by
``(group, src)`` and persisted, hub sources (more links than an average
partition) split off against a broadcast of their out-degrees and ranks, and snapshots
bucketed by ``(group, node)``.  Only per-group statistics (one row per
group) come back to the driver.  Groups that have stopped keep their last
ranks unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import ranking as R
from linkrank.operators.graph import BROADCAST_ROW_LIMIT
from linkrank.operators.ranking import DAMPING, MAX_ITER, TOLERANCE, SnapshotWriter, _status, persist_partitioned
from linkrank.session import scratch_dir


@dataclass
class GroupedRun:
    ranks: DataFrame
    history: list
    run_dir: str


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str], prefix: str):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = term if cond is None else cond & term
    return cond


def _with_shares(targets: DataFrame, nodes: DataFrame, gk: list[str], threshold: int) -> DataFrame:
    """``group..., src, dst, share``.  The out-degrees of hubs (at most one per
    partition) and of each group's NULL source are broadcast, so that their
    pairs stay where they are; only the others meet by source."""
    degrees = nodes.select(*[F.col(c).alias(f"o_{c}") for c in gk], F.col("node").alias("o_src"), "outdeg", "k")
    heavy = F.broadcast(degrees.where((F.col("k") >= threshold) | F.col("o_src").isNull()))
    same = _null_safe(targets, degrees, gk + ["src"], "o_")
    met = targets.join(heavy, same).unionByName(targets.join(heavy, same, "left_anti").join(degrees, same))
    return met.select(*gk, "src", "dst", (F.col("mult") / F.col("outdeg")).alias("share"))


def grouped_pagerank(spark: SparkSession, edges: DataFrame, group: list[str], *, src: str = "src",
                     dst: str = "dst", damping: float = DAMPING, tol: float = TOLERANCE,
                     max_iter: int = MAX_ITER, run_dir: str | None = None) -> GroupedRun:
    """Compat ranks per group: ``group..., node, rank``, one row per state
    row of every group (a group's NULL sources form its NULL-node row)."""
    run_dir = run_dir or scratch_dir(spark, "rank-grouped")
    gk = list(group)
    e = edges.select(*gk, F.col(src).alias("src"), F.col(dst).alias("dst"))

    # distinct (group, src, dst) pairs; NULL targets stay so every source
    # keeps its state row
    pairs = (e.groupBy(*gk, "src", "dst").agg(F.count(F.lit(1)).cast("double").alias("mult"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    has_dst = F.col("dst").isNotNull()
    per_src = pairs.groupBy(*gk, "src").agg(F.sum(F.when(has_dst, F.col("mult"))).alias("outdeg"),
                                            F.count_if(has_dst).alias("k"))
    obs = Observation("grouped-nodes")
    per_src.observe(obs, F.sum("k").alias("total"), F.max("k").alias("max_k")) \
        .withColumnRenamed("src", "node").write.mode("overwrite").parquet(f"{run_dir}/nodes")
    stats = obs.get
    parts = R.link_partitions(spark, stats["total"] or 0)
    nodes = spark.read.parquet(f"{run_dir}/nodes")
    threshold = R.hub_threshold(stats["total"], parts)
    links = _with_shares(pairs.where(has_dst), nodes, gk, threshold)
    links.write.mode("overwrite").parquet(f"{run_dir}/links")
    pairs.unpersist()
    links = spark.read.parquet(f"{run_dir}/links")

    params_rows = (nodes.groupBy(*gk)
                   .agg(F.count("node").alias("n"), (F.count(F.lit(1)) > F.count("node")).alias("has_null"))
                   .collect())
    params_rows = [r.asDict() for r in params_rows if r["n"] > 0]
    if not params_rows:
        empty = nodes.select(*gk, "node", F.lit(None).cast("double").alias("rank")).limit(0)
        return GroupedRun(ranks=empty, history=[], run_dir=run_dir)
    schema = nodes.select(*gk).schema

    def _key(r) -> tuple:
        return tuple(r[c] for c in gk)

    def params_frame(active: dict) -> DataFrame:
        rows = [tuple(r[c] for c in gk) + (float(r["n"]), bool(r["has_null"]), bool(active[_key(r)]))
                for r in params_rows]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        df = spark.createDataFrame(rows, f"{ddl}, n double, has_null boolean, active boolean")
        # one row per group; broadcast only when the group count is small
        return F.broadcast(df) if len(rows) <= BROADCAST_ROW_LIMIT else df

    # hub sources, as in the single-run loop: at most one per partition
    non_null = links.where(F.col("src").isNotNull())
    hub = hub_keys = None
    persisted = []
    if (stats["max_k"] or 0) >= threshold:
        hub_keys = nodes.where(F.col("k") >= threshold).select(*gk, F.col("node").alias("src")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        cold = non_null.join(F.broadcast(hub_keys), gk + ["src"], "left_anti")
        hub = non_null.join(F.broadcast(hub_keys), gk + ["src"], "left_semi").repartition(parts) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        persisted += [hub_keys, hub]
    else:
        cold = non_null
    cold = persist_partitioned(spark, cold.repartition(parts, *gk, "src").sortWithinPartitions(*gk, "src"))
    persisted.append(cold)
    null_links = links.where(F.col("src").isNull()).select(*gk, "dst", "share")

    active = {_key(r): True for r in params_rows}
    params = params_frame(active)
    prev = nodes.where(F.col("node").isNotNull()).join(params, gk).select(
        *gk, "node", (F.lit(1.0) / F.col("n")).alias("rank"), F.lit(None).cast("double").alias("prev_rank"))
    history = []
    # snapshots bucketed by (group, node), matching the links' partitioning
    snapshots = SnapshotWriter(spark, run_dir, parts, keys=tuple(gk) + ("node",))
    step = 0
    pinned = R.step_partitions(spark, parts)
    pinned.__enter__()
    try:
        for step in range(1, max_iter + 1):
            params = params_frame(active)
            live = prev.join(params.where(F.col("active")).select(*gk), gk, "left_semi")
            sending = live.where(F.col("rank").isNotNull()).select(*gk, F.col("node").alias("src"),
                                                                   F.col("rank").alias("r"))
            flows = cold.join(sending, gk + ["src"]).select(*gk, "dst", (F.col("r") * F.col("share")).alias("c"))
            if hub is not None:
                hub_ranks = sending.join(F.broadcast(hub_keys), gk + ["src"], "left_semi")
                flows = flows.unionByName(hub.join(F.broadcast(hub_ranks), gk + ["src"])
                                          .select(*gk, "dst", (F.col("r") * F.col("share")).alias("c")))
            if step == 1:
                # the NULL-source row sends its start rank 1/N once; after a
                # step it has received nothing and is NULL
                nulls = null_links.join(params.where(F.col("has_null")), gk) \
                    .select(*gk, "dst", ((F.lit(1.0) / F.col("n")) * F.col("share")).alias("c"))
                flows = flows.unionByName(nulls)
            inflow = flows.groupBy(*gk, F.col("dst").alias("node")).agg(F.sum("c").alias("inflow"))
            joined = prev.join(inflow, gk + ["node"], "left").join(params, gk)
            new_rank = F.lit(1.0 - damping) / F.col("n") + F.lit(damping) * F.col("inflow")
            nxt = joined.select(
                *gk, "node",
                F.when(F.col("active"), new_rank).otherwise(F.col("rank")).alias("rank"),
                F.when(F.col("active"), F.col("rank")).otherwise(F.col("prev_rank")).alias("prev_rank"),
                F.col("active").alias("_moved"))
            _, prev = snapshots.write(nxt, step, [F.count(F.lit(1)).alias("rows")])
            both = F.col("rank").isNotNull() & F.col("prev_rank").isNotNull()
            # one row per group comes back
            stats_rows = prev.where(F.col("_moved")).groupBy(*gk).agg(
                F.max(F.when(both, F.abs(F.col("rank") - F.col("prev_rank")))).alias("max_delta")).collect()
            deltas = {_key(r): r["max_delta"] for r in stats_rows}
            for key in [k for k, a in active.items() if a]:
                d = deltas.get(key)
                status = _status(d, tol, step, max_iter)
                history.append({"group": key, "iteration": step, "max_delta": d, "status": status})
                if status != "continue":
                    active[key] = False
            if not any(active.values()):
                break
        prev = spark.read.parquet(snapshots.path(step))
    finally:
        pinned.__exit__(None, None, None)
        snapshots.close()
        for df in persisted:
            df.unpersist()
    # a group without a single non-null source has no run, as in a single run
    ranked_groups = params_frame(active).select(*gk)
    null_rows = nodes.where(F.col("node").isNull()).join(ranked_groups, gk, "left_semi") \
        .select(*gk, "node", F.lit(None).cast("double").alias("rank"))
    ranks = prev.select(*gk, "node", "rank").unionByName(null_rows)
    return GroupedRun(ranks=ranks, history=history, run_dir=run_dir)
