"""Hand-sized graphs with ranks worked out by exact fractions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import edges_frame
from linkrank.operators import ranking as R

CORE = """
B,A
C,A
C,A
B,B
C,B
A,C
D,C
F,E
A,F
"""

COMPAT_STEPS = {
    1: {"A": 0.285, "B": 0.1716666667, "C": 0.2283333333, "E": None, "F": 0.2},
    5: {"A": 0.1117663735, "B": 0.1364027922, "C": 0.1781859170, "E": None, "F": None},
}
DELTAS = [0.085, 0.036125, 0.154646875, 0.0840081858, 0.0357034789]


def _ranks(run):
    return {r["node"]: r["rank"] for r in run.ranks.collect()}


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_core_graph_compat_five_steps(spark):
    run = R.pagerank(spark, edges_frame(spark, CORE))
    got = _ranks(run)
    assert set(got) == {"A", "B", "C", "E", "F"}, "D has no out-edge and never gets a row"
    for node, want in COMPAT_STEPS[5].items():
        assert _close(got[node], want), (node, got[node], want)
    assert [h["status"] for h in run.history] == ["continue"] * 4 + ["max_iter"]
    for h, want in zip(run.history, DELTAS):
        assert _close(h["max_delta"], want)
    assert run.n == 5


def test_core_graph_one_step(spark):
    run = R.pagerank(spark, edges_frame(spark, CORE), max_iter=1)
    got = _ranks(run)
    for node, want in COMPAT_STEPS[1].items():
        assert _close(got[node], want), node


def test_core_graph_converges_with_loose_tolerance(spark):
    run = R.pagerank(spark, edges_frame(spark, CORE), tol=0.05)
    assert run.last_step == 2
    assert run.history[-1]["status"] == "converged"


def test_core_graph_standard_mode(spark):
    run = R.pagerank(spark, edges_frame(spark, CORE), mode="standard")
    got = _ranks(run)
    want = {"A": 0.2321744255, "B": 0.2008650929, "C": 0.2682214588, "D": 0.1606477959,
            "E": 0.0491110973, "F": 0.0889801295}
    for node, value in want.items():
        assert _close(got[node], value), node
    assert abs(sum(got.values()) - 1.0) < 1e-12


def test_standard_mode_first_step(spark):
    run = R.pagerank(spark, edges_frame(spark, CORE), mode="standard", max_iter=1)
    got = _ranks(run)
    want = {"A": 0.2611111111, "B": 0.1666666667, "C": 0.2138888889, "D": 0.1194444444,
            "E": 0.0486111111, "F": 0.1902777778}
    for node, value in want.items():
        assert _close(got[node], value), node


NULL_ENDS = """
B,A
,A
A,B
A,
,C
"""


def test_null_endpoints(spark):
    run = R.pagerank(spark, edges_frame(spark, NULL_ENDS), tol=0, max_iter=2)
    got = _ranks(run)
    assert run.n == 3
    assert set(got) == {"A", "B", "C", None}
    assert _close(got["A"], 0.3333333333) and _close(got["B"], 0.5741666667)
    assert got["C"] is None and got[None] is None
    assert _close(run.history[0]["max_delta"], 0.2833333333)
    assert run.start["ranked"] == 4 and abs(run.start["total"] - 4 / 3) < 1e-12


def test_null_endpoints_first_step(spark):
    run = R.pagerank(spark, edges_frame(spark, NULL_ENDS), tol=0, max_iter=1)
    got = _ranks(run)
    assert _close(got["A"], 0.6166666667) and _close(got["B"], 0.3333333333)


def test_cycle_converges_at_once(spark):
    run = R.pagerank(spark, edges_frame(spark, "B,A\nC,B\nA,C"))
    assert run.last_step == 1 and run.history[0]["status"] == "converged"
    assert all(_close(v, 1 / 3) for v in _ranks(run).values())


def test_chain_converges_at_once(spark):
    run = R.pagerank(spark, edges_frame(spark, "B,A\nC,B"))
    got = _ranks(run)
    assert got["A"] is None and _close(got["B"], 0.5)
    assert run.history[0]["max_delta"] == 0.0 and run.history[0]["status"] == "converged"


def test_chain_without_tolerance_runs_out_of_comparable_ranks(spark):
    run = R.pagerank(spark, edges_frame(spark, "B,A\nC,B"), tol=0)
    assert run.last_step == 2
    assert run.history[-1]["max_delta"] is None
    assert run.history[-1]["status"] == "no_comparable_ranks"


def test_no_edges(spark):
    empty = spark.createDataFrame([], "dst string, src string")
    run = R.pagerank(spark, empty)
    assert run.ranks.count() == 0 and run.history == []


def test_first_null_step_tracks_spreading_nulls(spark):
    run = R.pagerank(spark, edges_frame(spark, CORE))
    rows = {r["node"]: r["first_null_step"] for r in run.state.collect()}
    assert rows["E"] == 1 and rows["F"] == 2 and rows["A"] is None


def test_reversed_reading_swaps_columns(spark):
    e = edges_frame(spark, CORE)
    forward = _ranks(R.pagerank(spark, e.select(F.col("src").alias("dst"), F.col("dst").alias("src"))))
    reversed_ = _ranks(R.pagerank(spark, e, src="dst", dst="src"))
    assert forward.keys() == reversed_.keys()
    assert all(_close(forward[k], reversed_[k]) for k in forward)


def test_argument_checks(spark):
    e = edges_frame(spark, CORE)
    with pytest.raises(ValueError):
        R.pagerank(spark, e, mode="other")
    with pytest.raises(ValueError):
        R.pagerank(spark, e, damping=1.5)
    with pytest.raises(ValueError):
        R.pagerank(spark, e, max_iter=0)
