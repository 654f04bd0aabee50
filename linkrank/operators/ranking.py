"""Damped link-analysis ranking.

Two update rules are offered.

``compat`` (the default) is the referral-ranking rule:

* the state holds one row per distinct source (NULL sources form one extra
  row, not counted in ``N``); ``N`` is the number of distinct non-null
  sources and every row starts at ``1/N``;
* a step sends ``rank(u) / outdeg(u)`` along each edge row ``u -> v`` with a
  non-null target, and every state row gets
  ``(1-d)/N + d * SUM(received)``, the SQL sum, so a row that receives
  nothing non-null becomes NULL (and a NULL spreads one hop per step);
* targets that are never a source get no row and the rank sent to them is
  lost, so ranks do not sum to one.

``standard`` is the textbook random walk: every node of ``src ∪ dst`` is
ranked, the rank of nodes without out-edges is spread evenly, and ranks are
probabilities.

Both run as a driver loop of DataFrame steps.  The loop-invariant part of the
graph, ``links(src, dst, share)`` with ``share = multiplicity / outdeg(src)``,
is built once, hash-partitioned by ``src`` and persisted, so a step shuffles
only the narrow ``(node, rank)`` table, never the edges.  Sources whose link
count would overload one partition are kept apart and joined against a
broadcast of their ranks; their number is bounded by the partition count.
Each step's state is written as a Parquet snapshot to a folder under the
cluster's checkpoint directory and read back, which cuts the lineage and lets
the run survive lost executors.  Only one row of statistics per step returns
to the driver.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrank.functions.ordering import near_rank_key
from linkrank.session import complete_folders, scratch_dir

DAMPING = 0.85
TOLERANCE = 0.00004
MAX_ITER = 5

# A source is a hub when it has at least this many link rows and more than
# an average partition holds; see build_link_graph.
MIN_HUB_LINKS = 10_000

STATE_SCHEMA = T.StructType([
    T.StructField("node", T.StringType()),
    T.StructField("rank", T.DoubleType()),
    T.StructField("prev_rank", T.DoubleType()),
    T.StructField("first_null_step", T.IntegerType()),
])


# ---------------------------------------------------------------------------
# single-step operators on a state with nested neighbour lists


def initial_ranks(edges: DataFrame, src: str = "src") -> DataFrame:
    """Every distinct non-null source with the uniform rank ``1/N``."""
    nodes = edges.select(F.col(src).alias("node")).where(F.col("node").isNotNull()).distinct()
    # N comes back to the driver as one number and returns as a literal
    n = edges.agg(F.count_distinct(F.col(src)).alias("n")).collect()[0]["n"]
    return nodes.select("node", F.lit(1.0 / n if n else None).cast("double").alias("rank"))


def prepare_graph(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """The starting state ``node, rank, neighbors``: one row per distinct
    source (NULL sources form one row), every target of its edge rows in its
    list (repeats and NULL targets kept) and the uniform rank ``1/N``."""
    from linkrank.operators.graph import adjacency
    n = edges.agg(F.count_distinct(F.col(src)).alias("n")).collect()[0]["n"]
    return adjacency(edges, src, dst).select(
        "node", F.lit(1.0 / n if n else None).cast("double").alias("rank"), "neighbors")


def rank_contributions(state: DataFrame) -> DataFrame:
    """One row per non-null element of each state row's ``neighbors``:
    the receiving ``node`` and ``rank / outdeg`` of the sender (NULL when the
    sender's rank is NULL).  ``outdeg`` counts non-null elements."""
    outdeg = F.size(F.array_compact("neighbors"))
    # The share is worked out once per sender: next to the explode, every
    # target's row would carry the whole list.
    shares = state.select("neighbors", F.try_divide(F.col("rank"), outdeg).alias("contribution"))
    return shares.select(F.explode("neighbors").alias("node"), "contribution").where(F.col("node").isNotNull())


def inbound_mass(contributions: DataFrame) -> DataFrame:
    """Sum of contributions per receiving node; NULL when all are NULL."""
    return contributions.groupBy("node").agg(F.sum("contribution").alias("inflow"))


def damped_update(state: DataFrame, inbound: DataFrame, n: int,
                  damping: float = DAMPING) -> DataFrame:
    """Left-join each state row to its inflow and apply the damped rule.
    The old rank is kept as ``prev_rank``; no coalesce, so a row with no
    inflow gets a NULL rank.  The NULL-node row never matches."""
    base = (1.0 - damping) / n
    joined = state.alias("s").join(inbound.alias("i"), F.col("s.node") == F.col("i.node"), "left")
    return joined.select(
        F.col("s.node").alias("node"),
        (F.lit(base) + F.lit(damping) * F.col("i.inflow")).alias("rank"),
        F.col("s.neighbors").alias("neighbors"),
        F.col("s.rank").alias("prev_rank"))


def pagerank_step(state: DataFrame, n: int | None = None, damping: float = DAMPING) -> DataFrame:
    """One synchronous update of a state ``(node, rank, neighbors)``.

    ``n`` defaults to the number of rows with a non-null node.  The result
    has ``node, rank, neighbors, prev_rank``.
    """
    if n is None:
        n = state.where(F.col("node").isNotNull()).count()
    if n == 0:
        return state.select("node", F.col("rank"), "neighbors", F.col("rank").alias("prev_rank")).limit(0)
    inbound = inbound_mass(rank_contributions(state))
    return damped_update(state, inbound, n, damping)


def rank_deltas(step: DataFrame) -> DataFrame:
    """``|rank - prev_rank|`` for rows where both are non-null."""
    return (step.where(F.col("rank").isNotNull() & F.col("prev_rank").isNotNull())
            .select("node", F.abs(F.col("rank") - F.col("prev_rank")).alias("delta")))


def max_delta(step: DataFrame) -> DataFrame:
    """One row: the largest rank change (NULL when no row has both ranks)."""
    return step.agg(F.max(F.when(F.col("rank").isNotNull() & F.col("prev_rank").isNotNull(),
                                 F.abs(F.col("rank") - F.col("prev_rank")))).alias("max_delta"))


def top_ranked(df: DataFrame, n: int = 750, id_col: str = "node") -> DataFrame:
    """The ``n`` rows with the highest rank (NULL ranks last), ties by id
    ascending with a NULL id last; ranks within 1e-9 relative are ties."""
    return df.orderBy(near_rank_key("rank").desc_nulls_last(),
                      F.col(id_col).asc_nulls_last()).limit(n)


# ---------------------------------------------------------------------------
# the loop-invariant link table


@dataclass
class LinkGraph:
    """The graph as the rank loop uses it.

    ``cold``: links of ordinary sources, hash-partitioned by ``src``;
    ``hub``: links of hub sources, spread evenly;
    ``hub_nodes``: the hub sources (at most one per partition of ``cold``);
    ``null_links``: links whose source is NULL (``dst, share``);
    ``nodes``: one row per non-null state node, with ``dangling`` true for
    nodes without out-links (used by the standard rule).
    """

    cold: DataFrame
    hub: DataFrame | None
    hub_nodes: DataFrame | None
    null_links: DataFrame
    nodes: DataFrame
    n: int
    has_null_row: bool
    null_rank: float | None
    partitions: int
    persisted: list = field(default_factory=list)

    def release(self) -> None:
        for df in self.persisted:
            df.unpersist()


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Links per partition of the link table (about 32 bytes each).
LINKS_PER_PARTITION = 1_000_000


def link_partitions(spark: SparkSession, total_links: int) -> int:
    """Partitions of the link table and buckets of the snapshots: about a
    million links each, at most as many as Spark allows buckets.  A small
    graph is spread over the cluster's cores, but over no more partitions than
    ``spark.sql.shuffle.partitions``.  The rank loop plans its steps with
    this many shuffle partitions (see :func:`step_partitions`), so the
    per-step inflow sum comes out split exactly like the links and the
    bucketed state."""
    spread = min(_partitions(spark), spark.sparkContext.defaultParallelism)
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(1, spread, math.ceil(total_links / LINKS_PER_PARTITION)))


class step_partitions:
    """Plan the enclosed steps with ``n`` shuffle partitions, restoring the
    session's setting afterwards."""

    def __init__(self, spark: SparkSession, n: int):
        self.spark, self.n, self.before = spark, n, None

    def __enter__(self):
        self.before = self.spark.conf.get("spark.sql.shuffle.partitions")
        self.spark.conf.set("spark.sql.shuffle.partitions", str(self.n))
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.shuffle.partitions", self.before)
        return False


def persist_partitioned(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Persist ``df`` so that later plans see its hash partitioning.

    A plan cached under adaptive execution reports no output partitioning,
    so every join against it would shuffle it again.  The cached plan is
    fixed when ``persist`` is called, so building it with adaptive execution
    off (only for this call) lets each rank step read the links in place and
    shuffle only the narrow rank side.
    """
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def source_stats(pairs: DataFrame) -> DataFrame:
    """Per source of ``(src, dst, mult)`` pairs (``dst`` may be NULL): the
    out-degree (edge rows with a non-null target), ``k``, its number of
    distinct non-null targets (its rows in the link table), and
    ``null_targets``, its edge rows with a NULL target."""
    has_dst = F.col("dst").isNotNull()
    return pairs.groupBy(F.col("src").alias("node")).agg(
        F.sum(F.when(has_dst, F.col("mult"))).alias("outdeg"),
        F.count_if(has_dst).alias("k"),
        F.coalesce(F.sum(F.when(~has_dst, F.col("mult"))), F.lit(0.0)).alias("null_targets"))


def build_link_graph(spark: SparkSession, pairs: DataFrame, nodes: DataFrame, work_dir: str,
                     partitions: int | None = None) -> LinkGraph:
    """Materialise and partition the link table for a run.

    ``pairs``: ``(src, dst, mult)``, one row per distinct edge (``dst`` may be
    NULL, ``src`` may be NULL); ``nodes``: ``(node, dangling, outdeg, k)`` for
    every state node, a NULL node standing for the NULL-source row.  Nodes and
    links are written once to ``work_dir`` and read back, so the loop never
    recomputes them from the raw edges; the statistics the run needs are
    observed while writing, with no extra pass.  ``null_rank`` is left unset.
    """
    obs = Observation("nodes")
    nodes.observe(obs, F.count("node").alias("n"), F.count(F.lit(1)).alias("rows"),
                  F.sum("k").alias("total"), F.max("k").alias("max_k")) \
        .write.mode("overwrite").parquet(f"{work_dir}/nodes")
    stats = obs.get
    n, has_null = stats["n"] or 0, (stats["rows"] or 0) > (stats["n"] or 0)
    partitions = partitions or link_partitions(spark, stats["total"] or 0)
    all_nodes = spark.read.parquet(f"{work_dir}/nodes")

    threshold = hub_threshold(stats["total"], partitions)
    heavy = has_null or (stats["max_k"] or 0) >= threshold
    _with_shares(pairs, all_nodes, threshold if heavy else None).write.mode("overwrite").parquet(f"{work_dir}/links")
    return _partitioned_graph(spark, spark.read.parquet(f"{work_dir}/links"), all_nodes, n=n, has_null_row=has_null,
                              total=stats["total"], max_k=stats["max_k"], partitions=partitions)


def hub_threshold(total: int | None, partitions: int) -> int:
    """Links that make a source a hub: more than an average partition's share,
    which would make its partition the straggler of every step.  There are at
    most ``partitions`` hubs, so their ranks are safe to broadcast."""
    return max(MIN_HUB_LINKS, math.ceil((total or 0) / max(partitions, 1)))


def _with_shares(pairs: DataFrame, nodes: DataFrame, threshold: int | None) -> DataFrame:
    """``src, dst, share, mult`` of the pairs with a target.  With a
    ``threshold``, the out-degrees of hubs and of the NULL source are broadcast
    and their pairs stay where they are; only the others meet by source."""
    targets = pairs.where(F.col("dst").isNotNull())
    degrees = nodes.select(F.col("node").alias("o_src"), "outdeg", "k")
    same = F.col("src") == F.col("o_src")
    if threshold is None:
        joined = targets.join(degrees, same)
    else:
        heavy = F.broadcast(degrees.where((F.col("k") >= threshold) | F.col("o_src").isNull()))
        either = F.col("src").eqNullSafe(F.col("o_src"))
        joined = targets.join(heavy, either).unionByName(targets.join(heavy, either, "left_anti").join(degrees, same))
    return joined.select("src", "dst", (F.col("mult") / F.col("outdeg")).alias("share"), "mult")


def _partitioned_graph(spark: SparkSession, links: DataFrame, all_nodes: DataFrame, *, n: int, has_null_row: bool,
                       total: int | None, max_k: int | None, partitions: int) -> LinkGraph:
    """The stored links, hubs split off, persisted the way the steps read them."""
    threshold = hub_threshold(total, partitions)
    non_null = links.where(F.col("src").isNotNull()).select("src", "dst", "share")
    hub = hub_nodes = None
    persisted = []
    cold = non_null
    if (max_k or 0) >= threshold:
        hub_nodes = all_nodes.where(F.col("k") >= threshold).select(F.col("node").alias("src")) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        cold = non_null.join(F.broadcast(hub_nodes), "src", "left_anti")
        hub = non_null.join(F.broadcast(hub_nodes), "src", "left_semi") \
            .repartition(partitions) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        persisted += [hub_nodes, hub]
    cold = persist_partitioned(spark, cold.repartition(partitions, "src").sortWithinPartitions("src"))
    persisted.append(cold)
    return LinkGraph(cold=cold, hub=hub, hub_nodes=hub_nodes,
                     null_links=links.where(F.col("src").isNull()).select("dst", "share"),
                     nodes=all_nodes.where(F.col("node").isNotNull()),
                     n=n, has_null_row=has_null_row, null_rank=None, partitions=partitions,
                     persisted=persisted)


# ---------------------------------------------------------------------------
# the rank loop


@dataclass
class RankRun:
    """Result of a ranking run.

    ``ranks``: ``node, rank``, one row per state row (the NULL-node row
    included in compat mode); ``state``: the last snapshot with
    ``prev_rank`` and ``first_null_step``; ``history``: one dict per step with
    ``iteration, max_delta, status, ranked, null_ranks, total``; ``start``:
    the same statistics before the first step.
    """

    spark: SparkSession
    ranks: DataFrame
    state: DataFrame
    history: list
    start: dict
    last_step: int
    n: int
    run_dir: str

    def history_frame(self) -> DataFrame:
        schema = "iteration int, max_delta double, status string, ranked bigint, null_ranks bigint, total double"
        rows = [(h["iteration"], h["max_delta"], h["status"], h["ranked"], h["null_ranks"], h["total"])
                for h in self.history]
        return self.spark.createDataFrame(rows, schema)

    def mass_frame(self) -> DataFrame:
        schema = "iteration int, ranked bigint, null_ranks bigint, total double"
        rows = [(h["iteration"], h["ranked"], h["null_ranks"], h["total"]) for h in [self.start, *self.history]]
        return self.spark.createDataFrame(rows, schema)


@dataclass
class ContractionStop:
    """Stop a standard-rule run once the exact run's result is provably close.

    The standard update is a contraction with factor ``d`` in the L1 norm, so
    the exact later iterates lie within ``d/(1-d) * ||r_k - r_{k-1}||_1`` of
    the current one.  The rule holds when that bound is at most
    ``l1_budget`` and at most ``hub_budget`` times the rank of ``hub`` (after
    taking the bound off it).
    """

    l1_budget: float = 0.05
    hub: str | None = None
    hub_budget: float = 0.05

    def holds(self, stats: dict, damping: float) -> bool:
        l1 = stats.get("l1")
        if l1 is None or damping >= 1.0:
            return False
        bound = damping / (1.0 - damping) * l1
        if bound > self.l1_budget:
            return False
        if self.hub is None:
            return True
        hub_rank = stats.get("hub_rank")
        return hub_rank is not None and hub_rank - bound > 0 and bound <= self.hub_budget * (hub_rank - bound)


def _status(delta: float | None, tol: float, step: int, cap: int) -> str:
    if delta is not None and delta < tol:
        return "converged"
    if delta is None:
        return "no_comparable_ranks"
    if step >= cap:
        return "max_iter"
    return "continue"


def _step_frame(graph: LinkGraph, prev: DataFrame, null_rank: float | None, step: int,
                damping: float, mode: str, dangling_mass: float) -> DataFrame:
    """The DataFrame of one step, from the previous snapshot ``prev``
    (``node, rank, ...`` for non-null nodes)."""
    sending = prev.where(F.col("rank").isNotNull()).select(F.col("node").alias("src"), F.col("rank").alias("r"))
    flows = [graph.cold.join(sending, "src").select("dst", (F.col("r") * F.col("share")).alias("c"))]
    if graph.hub is not None:
        # at most one hub per partition, so this broadcast has a fixed bound
        hub_ranks = sending.join(F.broadcast(graph.hub_nodes), "src", "left_semi")
        flows.append(graph.hub.join(F.broadcast(hub_ranks), "src")
                     .select("dst", (F.col("r") * F.col("share")).alias("c")))
    if null_rank is not None:
        flows.append(graph.null_links.select("dst", (F.lit(null_rank) * F.col("share")).alias("c")))
    contrib = flows[0]
    for extra in flows[1:]:
        contrib = contrib.unionByName(extra)
    inflow = contrib.groupBy(F.col("dst").alias("i_node")).agg(F.sum("c").alias("inflow"))

    n = graph.n
    base = (1.0 - damping) / n
    joined = prev.join(inflow, prev["node"] == inflow["i_node"], "left")
    if mode == "standard":
        new_rank = F.lit(base) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling_mass / n))
    else:
        new_rank = F.lit(base) + F.lit(damping) * F.col("inflow")
    return joined.select(
        "node",
        new_rank.alias("rank"),
        F.col("rank").alias("prev_rank"),
        F.when(F.col("first_null_step").isNotNull(), F.col("first_null_step"))
         .when(new_rank.isNull(), F.lit(step)).cast("int").alias("first_null_step"),
        *(["dangling"] if mode == "standard" else []))


def _stat_exprs(mode: str, early_stop: ContractionStop | None = None) -> list:
    both = F.col("rank").isNotNull() & F.col("prev_rank").isNotNull()
    aggs = [
        F.max(F.when(both, F.abs(F.col("rank") - F.col("prev_rank")))).alias("max_delta"),
        F.count("rank").alias("ranked"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("rank").alias("total"),
    ]
    if mode == "standard":
        aggs.append(F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dangling_mass"))
    if early_stop is not None:
        aggs.append(F.sum(F.when(both, F.abs(F.col("rank") - F.col("prev_rank")))).alias("l1"))
        aggs.append(F.max(F.when(F.col("node") == F.lit(early_stop.hub), F.col("rank"))).alias("hub_rank"))
    return aggs


def _write_observed(frame: DataFrame, path: str, name: str, exprs: list) -> dict:
    """Write a snapshot and return statistics gathered during the write."""
    obs = Observation(name)
    frame.observe(obs, *exprs).write.mode("overwrite").parquet(path)
    return obs.get


class SnapshotWriter:
    """Writes step snapshots bucketed by ``node``.

    The bucket count equals the link table's partition count, so the next
    step reads the state already hash-partitioned by node: joining it to the
    links (by source) and to the inflow (by target) shuffles nothing but the
    pre-aggregated inflow.  Each snapshot is an external table over its own
    folder; the table entries are dropped when the run ends and the folders
    stay as the run's snapshots.
    """

    def __init__(self, spark: SparkSession, run_dir: str, buckets: int, keys: tuple = ("node",)):
        self.spark = spark
        self.run_dir = run_dir
        self.buckets = buckets
        self.keys = list(keys)
        self.token = uuid.uuid4().hex[:10]
        self.tables: list[str] = []

    def path(self, step: int) -> str:
        return f"{self.run_dir}/step_{step:04d}-{self.token}"

    def write(self, frame: DataFrame, step: int, exprs: list) -> tuple[dict, DataFrame]:
        path = self.path(step)
        obs = Observation(f"step-{step}-{self.token}")
        observed = frame.observe(obs, *exprs)
        name = f"linkrank_{self.token}_step_{step:04d}"
        self.tables.append(name)  # before the write, so that a failed one is dropped too
        observed.write.mode("overwrite").bucketBy(self.buckets, *self.keys) \
            .option("path", path).saveAsTable(name)
        return obs.get, self.spark.table(name)

    def close(self) -> None:
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.tables = []


def write_metric(spark: SparkSession, path: str, metric: str, iteration: int, value) -> None:
    """A one-row output as headerless text, in a folder of its own (empty for
    NULL): ``metric=n/iteration=0`` holds N and ``metric=max_delta/iteration=k``
    the largest change of step k."""
    text = F.coalesce(F.lit(value).cast("string"), F.lit(""))
    spark.range(1, numPartitions=1).select(text.alias("value")) \
        .write.mode("overwrite").text(f"{path}/metric={metric}/iteration={iteration}")


def run_loop(spark: SparkSession, graph: LinkGraph, start: DataFrame, run_dir: str, **kw) -> RankRun:
    """Iterate from ``start`` (see :func:`_run_loop`), planning every step
    with the link table's partition count."""
    with step_partitions(spark, graph.partitions):
        return _run_loop(spark, graph, start, run_dir, **kw)


def _run_loop(spark: SparkSession, graph: LinkGraph, start: DataFrame, run_dir: str, *,
             damping: float = DAMPING, tol: float = TOLERANCE, max_iter: int = MAX_ITER,
             mode: str = "compat", first_step: int = 1, start_null_rank: float | None = None,
             start_stats: dict | None = None, early_stop: ContractionStop | None = None) -> RankRun:
    """Iterate from ``start`` (a snapshot-shaped frame of non-null nodes)
    until the stopping rule holds or step ``max_iter`` has run.

    ``first_step`` numbers the first step run (a resumed run continues the
    numbering).  The stopping rule is a strict ``max_delta < tol``; a NULL
    delta also stops the run.  Snapshots go to ``run_dir/step_NNNN-<token>``; N and the
    one-row largest change of every step go to ``run_dir/metrics``.  ``start_stats`` gives the
    start state's ``ranked, rows, total`` (and ``dangling_mass``) when they
    are known without a pass over it.
    """
    prev = start
    s0 = start_stats
    if s0 is None:
        start_path = f"{run_dir}/step_{first_step - 1:04d}-start"
        s0 = _write_observed(start, start_path, f"start-{first_step}", _stat_exprs(mode))
        prev = spark.read.parquet(start_path)
    null_rows = 1 if graph.has_null_row else 0
    start_info = {"iteration": first_step - 1, "max_delta": None, "status": "start",
                  "ranked": s0["ranked"] + (1 if start_null_rank is not None else 0),
                  "null_ranks": s0["rows"] - s0["ranked"] + (null_rows if start_null_rank is None else 0),
                  "total": (s0["total"] or 0.0) + (start_null_rank or 0.0)}
    dangling_mass = s0.get("dangling_mass") or 0.0
    null_rank = start_null_rank
    history = []
    step = first_step - 1
    exprs = _stat_exprs(mode, early_stop)
    snapshots = SnapshotWriter(spark, run_dir, graph.partitions)
    metrics = f"{run_dir}/metrics"
    write_metric(spark, metrics, "n", 0, graph.n)
    try:
        for step in range(first_step, max_iter + 1):
            frame = _step_frame(graph, prev, null_rank, step, damping, mode, dangling_mass)
            st, prev = snapshots.write(frame, step, exprs)
            # after a step the NULL-node row has received nothing: its rank is NULL
            null_rank = None
            delta = st["max_delta"]
            write_metric(spark, metrics, "max_delta", step, delta)
            status = _status(delta, tol, step, max_iter)
            if status == "continue" and early_stop is not None and early_stop.holds(st, damping):
                status = "bounded"
            history.append({"iteration": step, "max_delta": delta, "status": status,
                            "ranked": st["ranked"], "null_ranks": st["rows"] - st["ranked"] + null_rows,
                            "total": st["total"] if st["total"] is not None else 0.0,
                            "l1": st.get("l1"), "dangling_mass": st.get("dangling_mass")})
            dangling_mass = st.get("dangling_mass") or 0.0
            if status != "continue":
                break
    finally:
        snapshots.close()
    if history:
        # the final state is read by path, independent of the table entries
        prev = spark.read.parquet(snapshots.path(step))
    state = prev.select(*STATE_SCHEMA.fieldNames())
    if graph.has_null_row:
        # the NULL-node row: NULL after any step, its start rank before one
        last_prev = start_null_rank if step == first_step else None
        null_row = spark.createDataFrame(
            [(None, start_null_rank if not history else None, last_prev,
              None if not history else (first_step if start_null_rank is not None else None))],
            STATE_SCHEMA)
        state = state.unionByName(null_row)
    ranks = state.select("node", "rank")
    return RankRun(spark=spark, ranks=ranks, state=state, history=history, start=start_info,
                   last_step=step, n=graph.n, run_dir=run_dir)


# ---------------------------------------------------------------------------
# runs from an edge list and from a saved state


def _edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))


def _empty_run(spark: SparkSession, run_dir: str) -> RankRun:
    empty = spark.createDataFrame([], STATE_SCHEMA)
    return RankRun(spark=spark, ranks=empty.select("node", "rank"), state=empty, history=[],
                   start={"iteration": 0, "max_delta": None, "status": "start", "ranked": 0,
                          "null_ranks": 0, "total": 0.0},
                   last_step=0, n=0, run_dir=run_dir)


def edge_link_graph(spark: SparkSession, edges: DataFrame, run_dir: str, *, src: str = "src",
                    dst: str = "dst", mode: str = "compat", multiplicity: str | None = None) -> LinkGraph:
    """The link graph of an edge list, built once for one or more runs.

    ``multiplicity`` names a column holding how many edge rows each input
    row stands for (a pre-counted pair table); by default every row is one.
    """
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     (F.col(multiplicity) if multiplicity else F.lit(1)).cast("double").alias("_m"))
    if mode == "standard":
        e = e.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    # one shuffle of the edges: distinct (src, dst) pairs with multiplicity;
    # NULL targets stay as pairs so that every source keeps a state row
    pairs = (e.groupBy("src", "dst").agg(F.sum("_m").alias("mult"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    per_src = source_stats(pairs)
    if mode == "compat":
        nodes = per_src.select("node", F.lit(False).alias("dangling"), "outdeg", "k", "null_targets")
    else:
        targets = pairs.select(F.col("dst").alias("node"), F.lit(None).cast("double").alias("outdeg"),
                               F.lit(None).cast("bigint").alias("k"))
        nodes = (per_src.select("node", "outdeg", "k").unionByName(targets)
                 .groupBy("node").agg(F.max("outdeg").alias("outdeg"), F.max("k").alias("k"))
                 .select("node", F.col("outdeg").isNull().alias("dangling"), "outdeg", "k",
                         F.lit(0.0).alias("null_targets")))
    try:
        graph = build_link_graph(spark, pairs, nodes, run_dir)
    finally:
        pairs.unpersist()
    graph.null_rank = 1.0 / graph.n if graph.has_null_row and graph.n else None
    return graph


def run_on_graph(spark: SparkSession, graph: LinkGraph, run_dir: str, *, damping: float = DAMPING,
                 tol: float = TOLERANCE, max_iter: int = MAX_ITER, mode: str = "compat",
                 scale_tol: bool = False, early_stop: ContractionStop | None = None) -> RankRun:
    """One run from the uniform start over a prepared link graph."""
    n = graph.n
    if n == 0:
        return _empty_run(spark, run_dir)
    start = graph.nodes.select(
        "node", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("prev_rank"),
        F.lit(None).cast("int").alias("first_null_step"),
        *(["dangling"] if mode == "standard" else []))
    # the uniform start needs no pass: n ranked rows summing to one
    start_stats = {"ranked": n, "rows": n, "total": 1.0} if mode == "compat" else None
    return run_loop(spark, graph, start, run_dir, damping=damping, tol=tol / n if scale_tol else tol,
                    max_iter=max_iter, mode=mode, start_null_rank=graph.null_rank, start_stats=start_stats,
                    early_stop=early_stop)


def _check(mode: str, damping: float, max_iter: int) -> None:
    if mode not in ("compat", "standard"):
        raise ValueError(f"unknown mode {mode!r}")
    if not 0.0 <= damping <= 1.0:
        raise ValueError("damping must lie in [0, 1]")
    if max_iter < 1:
        raise ValueError("max_iter must be at least 1")


def pagerank(spark: SparkSession, edges: DataFrame, *, src: str = "src", dst: str = "dst",
             damping: float = DAMPING, tol: float = TOLERANCE, max_iter: int = MAX_ITER,
             mode: str = "compat", scale_tol: bool = False, run_dir: str | None = None,
             early_stop: ContractionStop | None = None, multiplicity: str | None = None) -> RankRun:
    """Rank the nodes of an edge list; see the module docstring for the two
    rules.  ``scale_tol`` divides the tolerance by the node count;
    ``multiplicity`` names a column of row counts for a pre-counted pair
    table.  Returns a :class:`RankRun`; with no usable edge the run has no
    steps and no ranks.
    """
    _check(mode, damping, max_iter)
    run_dir = next_run(spark, run_dir) if run_dir else scratch_dir(spark, f"rank-{mode}")
    graph = edge_link_graph(spark, edges, run_dir, src=src, dst=dst, mode=mode, multiplicity=multiplicity)
    try:
        return run_on_graph(spark, graph, run_dir, damping=damping, tol=tol, max_iter=max_iter, mode=mode,
                            scale_tol=scale_tol, early_stop=early_stop)
    finally:
        graph.release()


def _graph_of_pairs(spark: SparkSession, pairs: DataFrame, partitions: int) -> LinkGraph:
    """The link graph of ``(src, dst, mult)`` pairs, held by the cluster only:
    the pairs move once, to where the steps read them.  To be called with
    ``partitions`` shuffle partitions, so that nodes lie with their links."""
    nodes = persist_partitioned(spark, source_stats(pairs))
    n, rows, total, most = nodes.agg(F.count("node"), F.count(F.lit(1)), F.sum("k"), F.max("k")).first()
    is_hub = F.col("k") >= hub_threshold(total, partitions)
    degrees = nodes.select(F.col("node").alias("src"), "outdeg", "k")
    targets = pairs.where(F.col("dst").isNotNull())
    ordinary, hub, hub_nodes, persisted = targets.where(F.col("src").isNotNull()), None, None, [nodes]
    link = ["src", "dst", (F.col("mult") / F.col("outdeg")).alias("share")]
    if (most or 0) >= hub_threshold(total, partitions):
        hubs = F.broadcast(degrees.where(is_hub & F.col("src").isNotNull()))
        hub_nodes = hubs.select("src")
        hub = targets.join(hubs, "src").select(*link).repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)
        ordinary = ordinary.join(hubs, "src", "left_anti")
        persisted.append(hub)
    cold = persist_partitioned(spark, ordinary.repartition(partitions, "src").join(degrees, "src").select(*link)
                               .sortWithinPartitions("src"))
    of_null = F.broadcast(nodes.where(F.col("node").isNull()).select("outdeg"))
    null_links = targets.where(F.col("src").isNull()).crossJoin(of_null).select(*link[1:])
    return LinkGraph(cold=cold, hub=hub, hub_nodes=hub_nodes, null_links=null_links, nodes=nodes.where(F.col("node").isNotNull()),
                     n=n, has_null_row=rows > n, null_rank=1.0 / n if n and rows > n else None, partitions=partitions,
                     persisted=[*persisted, cold])


def write_ranks(spark: SparkSession, pairs: DataFrame, path: str, *, damping: float = DAMPING,
                tol: float = TOLERANCE, max_iter: int = MAX_ITER) -> None:
    """Rank ``pairs`` by the compat rule and replace ``path`` with ``node, rank``.

    ``pairs`` has ``src, dst, rows``, one row per pair with its number of edge
    rows.  The ranks are those of :func:`pagerank`, for callers that rank often
    and keep only the result: steps stay in the cluster's memory or on its
    disks, and a run that stops is started anew.
    """
    _check("compat", damping, max_iter)
    pairs = pairs.select("src", "dst", F.col("rows").cast("double").alias("mult"))
    partitions = link_partitions(spark, pairs.count())
    with step_partitions(spark, partitions):
        graph = _graph_of_pairs(spark, pairs, partitions)
        try:
            state = graph.nodes.select("node", F.lit(1.0 / graph.n if graph.n else None).cast("double").alias("rank"),
                                       F.lit(None).cast("int").alias("first_null_step"))
            for step in range(1, max_iter + 1 if graph.n else 1):
                state = persist_partitioned(spark, _step_frame(
                    graph, state, graph.null_rank if step == 1 else None, step, damping, "compat", 0.0))
                graph.persisted.append(state)
                if _status(max_delta(state).first()["max_delta"], tol, step, max_iter) != "continue":
                    break
            ranks = state.select("node", "rank")
            if graph.n and graph.has_null_row:
                ranks = ranks.unionByName(spark.range(1).select(F.lit(None).cast("string").alias("node"), F.lit(None).cast("double").alias("rank")))
            ranks.write.mode("overwrite").parquet(path)
        finally:
            graph.release()


def pagerank_sweep(spark: SparkSession, edges: DataFrame, dampings, *, run_dir: str | None = None,
                   **kw) -> dict:
    """Runs with several damping factors over one shared link graph; each
    run stops on its own.  Returns ``{damping: RankRun}``."""
    mode = kw.get("mode", "compat")
    for d in dampings:
        _check(mode, d, kw.get("max_iter", MAX_ITER))
    run_dir = run_dir or scratch_dir(spark, "rank-sweep")
    graph = edge_link_graph(spark, edges, run_dir, mode=mode)
    try:
        return {d: run_on_graph(spark, graph, f"{run_dir}/damping={d}", damping=d, **kw) for d in dampings}
    finally:
        graph.release()


def state_link_graph(spark: SparkSession, state: DataFrame, run_dir: str) -> tuple[LinkGraph, DataFrame]:
    """Link graph and start frame for a saved compat state
    ``(node, rank, neighbors)``; ``N`` is its number of non-null nodes and
    the NULL-node row, if any, sends its own saved rank."""
    pairs = (state.select(F.col("node").alias("src"), F.explode_outer("neighbors").alias("dst"))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("mult"))
             .persist(StorageLevel.MEMORY_AND_DISK))
    nodes = source_stats(pairs).select("node", F.lit(False).alias("dangling"), "outdeg", "k", "null_targets")
    try:
        graph = build_link_graph(spark, pairs, nodes, run_dir)
    finally:
        pairs.unpersist()
    if graph.has_null_row:
        row = state.where(F.col("node").isNull()).select("rank").limit(1).collect()
        graph.null_rank = row[0]["rank"] if row else None
    start = state.where(F.col("node").isNotNull()).select(
        "node", "rank", F.lit(None).cast("double").alias("prev_rank"),
        F.lit(None).cast("int").alias("first_null_step"))
    return graph, start


def continue_ranking(spark: SparkSession, state: DataFrame, *, done_steps: int,
                     damping: float = DAMPING, tol: float = TOLERANCE, max_iter: int = MAX_ITER,
                     run_dir: str | None = None) -> RankRun:
    """Continue a compat run from a saved state after ``done_steps`` steps.

    ``state`` has ``node, rank, neighbors`` and, when ``done_steps`` > 0,
    ``prev_rank``: if that step's own change already meets the stopping rule
    (or is NULL), or the cap is reached, the run is finished and the state is
    returned as it is.
    """
    run_dir = run_dir or scratch_dir(spark, "rank-resume")
    if done_steps > 0:
        d = max_delta(state).collect()[0]["max_delta"]
        if d is None or d < tol or done_steps >= max_iter:
            kept = state.select("node", "rank", "prev_rank")
            return RankRun(spark=spark, ranks=kept.select("node", "rank"), state=kept, history=[],
                           start={"iteration": done_steps, "max_delta": d, "status": "start",
                                  "ranked": None, "null_ranks": None, "total": None},
                           last_step=done_steps, n=state.where(F.col("node").isNotNull()).count(),
                           run_dir=run_dir)
    graph, start = state_link_graph(spark, state, run_dir)
    try:
        return run_loop(spark, graph, start, run_dir, damping=damping, tol=tol, max_iter=max_iter,
                        first_step=done_steps + 1, start_null_rank=graph.null_rank)
    finally:
        graph.release()


def resume_run(spark: SparkSession, run_dir: str, *, damping: float = DAMPING, tol: float = TOLERANCE,
               max_iter: int = MAX_ITER) -> RankRun:
    """Finish a compat run that stopped part-way, from its own folder.

    The run's link table and nodes are read back as written (nothing is
    recomputed from the edges); the newest complete snapshot is the start
    (the uniform start when no step had finished), and further snapshots are
    added beside it, so the snapshot being read is never overwritten.  A run
    that had already met its stopping rule is returned as it stands.
    """
    run_dir = latest_run(spark, run_dir)
    links = spark.read.parquet(f"{run_dir}/links")
    nodes = spark.read.parquet(f"{run_dir}/nodes")
    counts = nodes.agg(F.count("node").alias("n"), F.count(F.lit(1)).alias("rows"),
                       F.sum("k").alias("total"), F.max("k").alias("max_k")).collect()[0]
    partitions = link_partitions(spark, counts["total"] or 0)
    n, has_null = counts["n"], counts["rows"] > counts["n"]
    newest = newest_snapshot(spark, run_dir)
    step = newest[0] if newest else 0
    if step == 0:
        start = nodes.where(F.col("node").isNotNull()).select(
            "node", F.lit(1.0 / n).alias("rank"), F.lit(None).cast("double").alias("prev_rank"),
            F.lit(None).cast("int").alias("first_null_step"))
        start_stats = {"ranked": n, "rows": n, "total": 1.0}
    else:
        start = spark.read.parquet(newest[1]).select(*STATE_SCHEMA.fieldNames())
        start_stats = {"ranked": 0, "rows": 0, "total": 0.0}
        d = max_delta(start).collect()[0]["max_delta"]
        if d is None or d < tol or step >= max_iter:
            state = start
            if has_null:
                state = state.unionByName(spark.createDataFrame([(None, None, None, None)], STATE_SCHEMA))
            return RankRun(spark=spark, ranks=state.select("node", "rank"), state=state, history=[],
                           start={"iteration": step, "max_delta": d, "status": "finished", "ranked": None,
                                  "null_ranks": None, "total": None},
                           last_step=step, n=n, run_dir=run_dir)
    graph = _partitioned_graph(spark, links, nodes, n=n, has_null_row=has_null, total=counts["total"],
                               max_k=counts["max_k"], partitions=partitions)
    try:
        return run_loop(spark, graph, start, run_dir, damping=damping, tol=tol, max_iter=max_iter,
                        first_step=step + 1, start_null_rank=1.0 / n if (has_null and step == 0) else None,
                        start_stats=start_stats)
    finally:
        graph.release()


def run_snapshot(spark: SparkSession, run_dir: str, step: int | None = None) -> DataFrame:
    """The state after ``step`` (the newest complete one by default) in the
    step layout ``node, rank, neighbors, prev_rank``.

    Snapshots store ranks only; the neighbour lists are rebuilt from the
    run's link table, one element per edge row: repeats come back from the
    stored multiplicities and NULL targets from each node's count of them.
    Element order is not defined.
    """
    run_dir = latest_run(spark, run_dir)
    if step is None:
        newest = newest_snapshot(spark, run_dir)
        if newest is None:
            raise FileNotFoundError(f"no complete snapshot under {run_dir}")
        step, path = newest
    else:
        path = next(p for k, p in _snapshots(spark, run_dir) if k == step)
    snap = spark.read.parquet(path).select("node", "rank", "prev_rank")
    links = spark.read.parquet(f"{run_dir}/links")
    nodes = spark.read.parquet(f"{run_dir}/nodes")
    lists = links.groupBy(F.col("src").alias("l_node")).agg(
        F.flatten(F.collect_list(F.array_repeat("dst", F.col("mult").cast("int")))).alias("targets"))
    nulls = nodes.select(F.col("node").alias("n_node"),
                         F.array_repeat(F.lit(None).cast("string"), F.col("null_targets").cast("int")).alias("nulls"))
    adj = nulls.join(lists, nulls["n_node"].eqNullSafe(lists["l_node"]), "left").select(
        F.col("n_node").alias("a_node"),
        F.concat(F.coalesce("targets", F.array().cast("array<string>")), F.col("nulls")).alias("neighbors"))
    # the NULL-node row of a run has its own saved form: NULL rank after a step
    if step > 0:
        null_row = nodes.where(F.col("node").isNull()).select(
            "node", F.lit(None).cast("double").alias("rank"), F.lit(None).cast("double").alias("prev_rank"))
        snap = snap.unionByName(null_row)
    return snap.join(adj, snap["node"].eqNullSafe(adj["a_node"]), "left") \
        .select("node", "rank", "neighbors", "prev_rank")


def run_history(spark: SparkSession, run_dir: str) -> DataFrame:
    """Every state of a compat run read back from its folder:
    ``iteration, node, rank`` for the uniform start (iteration 0) and each
    completed step; the NULL-node row has its start rank at 0 and NULL
    after."""
    run_dir = latest_run(spark, run_dir)
    nodes = spark.read.parquet(f"{run_dir}/nodes")
    n = nodes.agg(F.count("node").alias("n")).first()["n"]
    start = nodes.select(F.lit(0).alias("iteration"), "node",
                         F.lit(1.0 / n if n else None).cast("double").alias("rank"))
    frames = [start]
    nulls = nodes.where(F.col("node").isNull()).select("node")
    for step, path in _snapshots(spark, run_dir):
        frames.append(spark.read.parquet(path).select(F.lit(step).alias("iteration"), "node", "rank"))
        frames.append(nulls.select(F.lit(step).alias("iteration"), "node",
                                   F.lit(None).cast("double").alias("rank")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("iteration", F.col("iteration").cast("int"))


def _snapshots(spark: SparkSession, run_dir: str) -> list[tuple[int, str]]:
    return complete_folders(spark, latest_run(spark, run_dir), "step_")


def next_run(spark: SparkSession, run_dir: str) -> str:
    """A new folder for one run below ``run_dir``: runs that share a folder
    keep their links, snapshots and metrics apart."""
    runs = complete_folders(spark, run_dir, "run_", finished=False)
    return f"{run_dir}/run_{runs[-1][0] + 1 if runs else 1:04d}"


def latest_run(spark: SparkSession, run_dir: str) -> str:
    """The folder of the last run started below ``run_dir``, or ``run_dir``
    itself if that is a run's folder."""
    runs = complete_folders(spark, run_dir, "run_", finished=False)
    return runs[-1][1] if runs else run_dir


def newest_snapshot(spark: SparkSession, run_dir: str) -> tuple[int, str] | None:
    """The highest-numbered ``step_NNNN-...`` snapshot folder under
    ``run_dir`` that holds a finished write (its ``_SUCCESS`` marker), or
    None."""
    found = _snapshots(spark, run_dir)
    return found[-1] if found else None
