"""Jobs over the saved rank snapshot that have no reference statement:
resuming a run, and the text forms of state and report."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linkrank import tables
from linkrank.operators import ranking as R
from linkrank.plans import queries as Q


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def _step(state, n, damping=0.85):
    inflow = defaultdict(list)
    for node, rank, nbrs in state:
        live = [x for x in nbrs if x is not None]
        for x in live:
            if rank is not None:
                inflow[x].append(rank / len(live))
    return [(node, (1 - damping) / n + damping * sum(inflow[node]) if node is not None and inflow.get(node) else None,
             nbrs, rank) for node, rank, nbrs in state]


def _delta(rows):
    both = [abs(r - p) for _, r, _, p in rows if r is not None and p is not None]
    return max(both) if both else None


def model_resume(snapshot, tol=0.00004, cap=5):
    """The exact resumed run, step by step in plain Python."""
    n = sum(1 for r in snapshot if r[0] is not None)
    rows = snapshot
    step = 1
    d = _delta(rows)
    while not (d is None or d < tol) and step < cap:
        rows = _step([(a, b, c) for a, b, c, _ in rows], n)
        step += 1
        d = _delta(rows)
    return {r[0]: r[1] for r in rows}, step


def test_resume_matches_exact_model(spark, folder):
    snap = [tuple(r) for r in tables.rank_state(spark, folder)
            .select("node", "rank", "neighbors", "prev_rank").collect()]
    want, last = model_resume(snap)
    got = Q.resume_ranking(spark, folder).collect()
    assert {r["last_step"] for r in got} == {last}
    ranks = {r["node"]: r["rank"] for r in got}
    assert ranks.keys() == want.keys()
    for node, value in want.items():
        assert (ranks[node] is None) == (value is None), node
        if value is not None:
            assert abs(ranks[node] - value) <= 1e-12 * max(1.0, value)


def test_resume_after_another_stop_gives_same_rows(spark, folder):
    state = tables.rank_state(spark, folder)
    straight = {r["node"]: r["rank"] for r in R.continue_ranking(spark, state, done_steps=1).ranks.collect()}
    partial = R.continue_ranking(spark, state, done_steps=1, max_iter=3)
    if partial.last_step < 3:
        pytest.skip("the run finished before step 3")
    mid = partial.state.alias("p").join(state.select("node", "neighbors").alias("s"),
                                         F.col("p.node").eqNullSafe(F.col("s.node")), "left") \
        .select("p.node", "p.rank", "s.neighbors", "p.prev_rank")
    again = {r["node"]: r["rank"] for r in R.continue_ranking(spark, mid, done_steps=3).ranks.collect()}
    assert again.keys() == straight.keys()
    for node, value in straight.items():
        assert (again[node] is None) == (value is None)
        if value is not None:
            assert abs(again[node] - value) <= 1e-12 * max(1.0, value)


def jvm_double(x: float) -> str:
    """The JVM's text of a double: shortest round-trip digits, plain from
    1e-3 to below 1e7, else d.dddE<exp>."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        if "e" in s:
            s = format(Decimal(s), "f")
        return s if "." in s else s + ".0"
    t = Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    return ("-" if x < 0 else "") + digits[0] + "." + (digits[1:] or "0") + "E" + str(exp)
