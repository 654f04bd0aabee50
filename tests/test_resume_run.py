"""A run interrupted after some steps and resumed from its folder ends
where an uninterrupted run ends."""

from __future__ import annotations

import os
import shutil

import pytest

from conftest import edges_frame
from linkrank.operators import ranking as R
from linkrank.session import local_path
from test_ranking_fixtures import CORE


def test_resume_from_folder(spark, tmp_dir):
    edges = edges_frame(spark, CORE + "\n,A")
    whole = {r["node"]: r["rank"] for r in R.pagerank(spark, edges, run_dir=f"{tmp_dir}/whole").ranks.collect()}
    run_dir = f"{tmp_dir}/cut"
    run_dir = R.pagerank(spark, edges, run_dir=run_dir).run_dir
    # simulate a crash after step 2: the later snapshots never completed
    base = local_path(run_dir)
    for name in os.listdir(base):
        if name.startswith(("step_0003", "step_0004", "step_0005")):
            shutil.rmtree(os.path.join(base, name))
    assert R.newest_snapshot(spark, run_dir)[0] == 2
    resumed = R.resume_run(spark, run_dir)
    assert resumed.last_step == 5 and [h["iteration"] for h in resumed.history] == [3, 4, 5]
    got = {r["node"]: r["rank"] for r in resumed.ranks.collect()}
    assert got.keys() == whole.keys()
    for node, value in whole.items():
        assert (got[node] is None) == (value is None)
        if value is not None:
            assert abs(got[node] - value) < 1e-12
    again = R.resume_run(spark, run_dir)
    assert again.last_step == 5 and again.history == []
    metrics = spark.read.text(f"{run_dir}/metrics").where("metric = 'max_delta'").count()
    assert metrics == 5


def test_snapshot_view_has_neighbour_lists(spark, tmp_dir):
    from test_ranking_fixtures import NULL_ENDS
    edges = edges_frame(spark, CORE.strip() + "\n" + NULL_ENDS.strip())
    run_dir = f"{tmp_dir}/run"
    run = R.pagerank(spark, edges, run_dir=run_dir, tol=0, max_iter=2)
    view = {r["node"]: r for r in R.run_snapshot(spark, run_dir).collect()}
    assert set(view) == {r["node"] for r in run.ranks.collect()}
    assert sorted(view["A"]["neighbors"], key=lambda x: (x is None, x)) == ["B", "B", "C", "C", None]
    assert sorted(view["B"]["neighbors"]) == ["A", "B", "C"]
    assert view[None]["neighbors"] == ["A"] and view[None]["rank"] is None
    ranks = {r["node"]: r["rank"] for r in run.ranks.collect()}
    assert all(view[k]["rank"] == v for k, v in ranks.items())
    first = {r["node"]: r["prev_rank"] for r in R.run_snapshot(spark, run_dir, step=2).collect()}
    assert first["A"] is not None


def test_interrupted_run_in_a_reused_folder(spark, tmp_dir, monkeypatch):
    """A second graph's run fails inside step 3; resuming finishes that run and
    nothing of the first one's."""
    first, second = edges_frame(spark, "A,B\nB,A"), edges_frame(spark, CORE)
    want = R.pagerank(spark, second, tol=0)
    R.pagerank(spark, first, run_dir=tmp_dir)
    tables = spark.sql("SHOW TABLES").count()
    step_frame = R._step_frame

    def failing(graph, prev, null_rank, step, *rest):
        if step == 3:
            raise RuntimeError("lost")
        return step_frame(graph, prev, null_rank, step, *rest)

    monkeypatch.setattr(R, "_step_frame", failing)
    with pytest.raises(RuntimeError):
        R.pagerank(spark, second, run_dir=tmp_dir, tol=0)
    monkeypatch.undo()
    assert spark.sql("SHOW TABLES").count() == tables
    resumed = R.resume_run(spark, tmp_dir, tol=0)
    assert [h["iteration"] for h in resumed.history] == [3, 4, 5]
    assert {r["node"]: r["rank"] for r in resumed.ranks.collect()} == pytest.approx({r["node"]: r["rank"] for r in want.ranks.collect()})
    assert spark.read.text(f"{resumed.run_dir}/metrics").where("metric = 'max_delta'").count() == 5
