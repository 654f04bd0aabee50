"""Single-step operators on a nested state, checked against a small exact
model kept here."""

from __future__ import annotations

from collections import defaultdict

from linkrank.operators import ranking as R

# a state with a NULL element, a NULL rank, a repeated neighbour and a
# NULL-node row that still carries a rank
STATE = [
    ("A", 0.2, ["B", None, "C"]),
    ("B", 0.3, ["C", "C"]),
    ("C", None, ["A"]),
    ("D", 0.1, []),
    (None, 0.4, ["A", None]),
]


def model_step(state, damping=0.85):
    n = sum(1 for node, _, _ in state if node is not None)
    inflow = defaultdict(list)
    for node, rank, nbrs in state:
        live = [x for x in nbrs if x is not None]
        for x in live:
            inflow[x].append(None if rank is None else rank / len(live))
    out = {}
    for node, rank, nbrs in state:
        amounts = [a for a in inflow.get(node, []) if a is not None] if node is not None else []
        out[node] = None if not amounts else (1 - damping) / n + damping * sum(amounts)
    return out


def _frame(spark):
    return spark.createDataFrame(STATE, "node string, rank double, neighbors array<string>")


def test_contributions_follow_non_null_elements(spark):
    rows = [(r["node"], r["contribution"]) for r in R.rank_contributions(_frame(spark)).collect()]
    assert ("A", 0.4) in rows and ("B", 0.1) in rows
    assert rows.count(("C", 0.15)) == 2
    assert all(node is not None for node, _ in rows)
    assert ("A", None) in rows


def _read_above_explode(df) -> str:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan[:plan.index("Generate explode")]


def test_contributions_do_not_carry_the_whole_list(spark):
    """A sender with very many targets must not have its list copied to each
    of their rows: nothing above the explode may read ``neighbors``."""
    assert "neighbors" not in _read_above_explode(R.rank_contributions(_frame(spark)))


def test_inflow_does_not_carry_the_whole_list(spark):
    assert "neighbors" not in _read_above_explode(R.inbound_mass(R.rank_contributions(_frame(spark))))


def test_step_matches_model(spark):
    got = {r["node"]: (r["rank"], r["prev_rank"]) for r in R.pagerank_step(_frame(spark)).collect()}
    want = model_step(STATE)
    assert got.keys() == want.keys()
    for node, value in want.items():
        rank, prev = got[node]
        assert (rank is None) == (value is None), node
        if value is not None:
            assert abs(rank - value) < 1e-12
    assert got["A"][1] == 0.2 and got[None][1] == 0.4


def test_step_with_a_very_long_list(spark):
    """One sender of 20,000 targets: its list copied to each of their rows
    would be 400 million ids."""
    targets = [f"T{i}" for i in range(20_000)]
    state = spark.createDataFrame([("hub", 0.5, targets), ("T7", 0.25, ["hub"]), ("T8", 0.25, [])],
                                  "node string, rank double, neighbors array<string>")
    got = {r["node"]: r["rank"] for r in R.pagerank_step(state).select("node", "rank").collect()}
    assert abs(got["T7"] - (0.05 + 0.85 * 0.5 / 20_000)) < 1e-12 and got["T7"] == got["T8"]
    assert abs(got["hub"] - (0.05 + 0.85 * 0.25)) < 1e-12


def test_loop_from_state_matches_single_step(spark):
    run = R.continue_ranking(spark, _frame(spark), done_steps=0, max_iter=1, tol=0)
    got = {r["node"]: r["rank"] for r in run.ranks.collect()}
    want = model_step(STATE)
    for node, value in want.items():
        assert (got[node] is None) == (value is None), node
        if value is not None:
            assert abs(got[node] - value) < 1e-12


def test_deltas_and_max_delta(spark):
    step = spark.createDataFrame([("A", 0.3, 0.1), ("B", None, 0.2), ("C", 0.5, 0.45)],
                                 "node string, rank double, prev_rank double")
    deltas = {r["node"]: r["delta"] for r in R.rank_deltas(step).collect()}
    assert set(deltas) == {"A", "C"}
    assert abs(R.max_delta(step).first()["max_delta"] - 0.2) < 1e-12
    none = spark.createDataFrame([("A", None, 0.1)], "node string, rank double, prev_rank double")
    assert R.max_delta(none).first()["max_delta"] is None


def test_top_ranked_orders_nulls_last_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame([("b", 0.5), ("a", 0.5), (None, 0.5), ("c", None), ("d", 0.9)],
                               "node string, rank double")
    assert [r["node"] for r in R.top_ranked(df, 5).collect()] == ["d", "a", "b", None, "c"]


def test_near_equal_ranks_tie(spark):
    df = spark.createDataFrame([("b", 0.1 + 0.2), ("a", 0.3)], "node string, rank double")
    assert [r["node"] for r in R.top_ranked(df, 2).collect()] == ["a", "b"]
