"""Physical plan checks: no Python in the hot path, top-k without a full
sort, pruned scans, and a rank step that does not re-shuffle the links."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import edges_frame
from linkrank.operators import graph as G
from linkrank.operators import ranking as R
from linkrank.plans import queries as Q
from test_ranking_fixtures import CORE


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_by_degree_is_take_ordered(spark, data_root):
    plan = _plan(Q.top_by_degree(spark, f"{data_root}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_report_has_no_python_and_prunes_registry(spark, data_root):
    from linkrank import tables
    from linkrank.operators import providers as P
    from linkrank.plans import reports as REP
    folder = f"{data_root}/sf0.001"
    ranks = tables.rank_state(spark, folder).select("node", "rank")
    report = REP.provider_report(ranks, P.clean_providers(tables.registry_lines(spark, folder)),
                                 tables.taxonomy(spark, folder), 750)
    plan = _plan(report)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = Q.in_degree(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in text and "qty" not in text


def test_bucketed_snapshot_leaves_one_shuffle_per_step(spark, tmp_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        e = edges_frame(spark, CORE)
        graph = R.edge_link_graph(spark, e, f"{tmp_dir}/run")
        start = graph.nodes.select("node", F.lit(0.2).alias("rank"), F.lit(None).cast("double").alias("prev_rank"),
                                   F.lit(None).cast("int").alias("first_null_step"))
        writer = R.SnapshotWriter(spark, f"{tmp_dir}/run", graph.partitions)
        with R.step_partitions(spark, graph.partitions):
            _, prev = writer.write(start, 0, R._stat_exprs("compat"))
            step = R._step_frame(graph, prev, None, 1, 0.85, "compat", 0.0)
            plan = step._jdf.queryExecution().executedPlan().toString()
        outside_cache = "\n".join(line for line in plan.splitlines() if "REPARTITION_BY_NUM" not in line)
        assert outside_cache.count("Exchange") == 1 and "Exchange hashpartitioning(dst" in outside_cache
        writer.close()
        graph.release()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_step_reuses_link_partitioning(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        e = edges_frame(spark, CORE)
        run_dir = f"{spark.sparkContext.getCheckpointDir()}/plan-test"
        pairs = e.groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("mult"))
        nodes = R.source_stats(pairs).select("node", F.lit(False).alias("dangling"), "outdeg", "k")
        graph = R.build_link_graph(spark, pairs, nodes, run_dir)
        start = graph.nodes.select("node", F.lit(0.2).alias("rank"), F.lit(None).cast("double").alias("prev_rank"),
                                   F.lit(None).cast("int").alias("first_null_step"))
        with R.step_partitions(spark, graph.partitions):
            step = R._step_frame(graph, start, None, 1, 0.85, "compat", 0.0)
            plan = step._jdf.queryExecution().executedPlan().toString()
        # exchanges: the ranks side, the inflow sum, the join back to the
        # nodes, and the one inside the cached links; none above the cache
        assert "InMemoryTableScan" in plan
        above_cache = plan.split("InMemoryRelation")[0]
        assert "Exchange hashpartitioning(src" not in above_cache.split("InMemoryTableScan")[-1]
        assert plan.count("Exchange hashpartitioning") <= 4
        assert "BatchEvalPython" not in plan
        graph.release()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_adjacency_keeps_null_targets(spark):
    e = edges_frame(spark, "B,A\n,A\nA,")
    rows = {r["node"]: sorted(r["neighbors"], key=lambda x: (x is None, x)) for r in G.adjacency(e).collect()}
    assert rows == {"A": ["B", None], None: ["A"]}


def test_step_plan_does_not_grow(spark, tmp_dir):
    e = edges_frame(spark, CORE)
    graph = R.edge_link_graph(spark, e, f"{tmp_dir}/run")
    writer = R.SnapshotWriter(spark, f"{tmp_dir}/run", graph.partitions)
    prev = graph.nodes.select("node", F.lit(0.2).alias("rank"), F.lit(None).cast("double").alias("prev_rank"),
                              F.lit(None).cast("int").alias("first_null_step"))
    sizes = []
    for step in range(1, 5):
        frame = R._step_frame(graph, prev, None, step, 0.85, "compat", 0.0)
        if step > 1:
            sizes.append(len(frame._jdf.queryExecution().optimizedPlan().toString().splitlines()))
        _, prev = writer.write(frame, step, R._stat_exprs("compat"))
    writer.close()
    graph.release()
    assert len(set(sizes)) == 1, sizes
