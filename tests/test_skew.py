"""A graph with one very large hub source: the hub split must not change
any rank."""

from __future__ import annotations

import pytest

from linkrank.operators import ranking as R


def _hub_graph(spark):
    # made-up graph: source "h" refers to 3000 targets, which refer back to
    # a small ring; one extra target only "h" reaches
    rows = [(f"t{i}", "h") for i in range(3000)]
    rows += [("h", f"t{i}") for i in range(0, 3000, 7)]
    rows += [(f"t{(i + 1) % 50}", f"t{i}") for i in range(50)]
    rows += [("h", "h"), ("x", "h"), (None, "h")]
    return spark.createDataFrame(rows, "dst string, src string")


@pytest.mark.parametrize("mode", ["compat", "standard"])
def test_hub_split_gives_same_ranks(spark, monkeypatch, mode):
    edges = _hub_graph(spark)
    plain = {r["node"]: r["rank"] for r in R.pagerank(spark, edges, mode=mode, tol=0).ranks.collect()}
    monkeypatch.setattr(R, "MIN_HUB_LINKS", 100)
    split = R.pagerank(spark, edges, mode=mode, tol=0)
    got = {r["node"]: r["rank"] for r in split.ranks.collect()}
    assert got.keys() == plain.keys()
    for node, value in plain.items():
        if value is None:
            assert got[node] is None
        else:
            assert abs(got[node] - value) <= 1e-12 * max(1.0, abs(value)), node


def test_grouped_hub_split_gives_same_ranks(spark, monkeypatch):
    from pyspark.sql import functions as F

    from linkrank.operators.grouped import grouped_pagerank
    edges = _hub_graph(spark)
    monthly = edges.withColumn("g", F.when(F.col("dst").endswith("3"), F.lit(2)).otherwise(F.lit(1)))
    plain = {(r["g"], r["node"]): r["rank"] for r in grouped_pagerank(spark, monthly, ["g"], tol=0).ranks.collect()}
    monkeypatch.setattr(R, "MIN_HUB_LINKS", 100)
    split = {(r["g"], r["node"]): r["rank"] for r in grouped_pagerank(spark, monthly, ["g"], tol=0).ranks.collect()}
    assert split.keys() == plain.keys()
    for key, value in plain.items():
        assert (split[key] is None) == (value is None), key
        if value is not None:
            assert abs(split[key] - value) <= 1e-12 * max(1.0, abs(value)), key


def test_monthly_hubs_never_meet_by_source(spark):
    from linkrank.operators import grouped
    pairs = spark.createDataFrame([(1, "h", f"t{i}", 1.0) for i in range(40)] + [(1, "a", "h", 2.0), (2, "h", "a", 1.0), (2, None, "a", 1.0)],
                                  "g int, src string, dst string, mult double")
    nodes = spark.createDataFrame([(1, "h", 40.0, 40), (1, "a", 2.0, 1), (2, "h", 1.0, 1), (2, None, 1.0, 1)],
                                  "g int, node string, outdeg double, k long")
    shared = grouped._with_shares(pairs, nodes, ["g"], 40)
    rows = {(r["g"], r["src"], r["dst"]): r["share"] for r in shared.collect()}
    assert len(rows) == 43 and rows[1, "h", "t7"] == 1 / 40 and rows[1, "a", "h"] == rows[2, "h", "a"] == rows[2, None, "a"] == 1
    plan = shared._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 2 and "LeftAnti" in plan


def test_resumed_run_splits_hubs(spark, monkeypatch, tmp_dir):
    monkeypatch.setattr(R, "MIN_HUB_LINKS", 100)
    edges = _hub_graph(spark)
    want = {r["node"]: r["rank"] for r in R.pagerank(spark, edges, tol=0).ranks.collect()}
    R.pagerank(spark, edges, tol=0, max_iter=2, run_dir=tmp_dir)
    graphs, run_loop = [], R.run_loop
    monkeypatch.setattr(R, "run_loop", lambda spark, graph, *a, **kw: graphs.append(graph) or run_loop(spark, graph, *a, **kw))
    resumed = R.resume_run(spark, tmp_dir, tol=0)
    assert graphs[0].hub is not None and [h["iteration"] for h in resumed.history] == [3, 4, 5]
    assert {r["node"]: r["rank"] for r in resumed.ranks.collect()} == pytest.approx(want, rel=1e-12)


def test_large_graphs_get_more_partitions_than_a_shuffle(spark):
    assert R.link_partitions(spark, 10) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert R.link_partitions(spark, 5_000 * R.LINKS_PER_PARTITION) == 5_000
