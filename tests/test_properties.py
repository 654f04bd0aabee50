"""Properties of the rank loop on small random graphs, against the exact
model in ``model.py``."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from linkrank.operators import ranking as R

ids = st.sampled_from(["a", "b", "c", "d", "e", None])
graphs = st.lists(st.tuples(ids, ids), min_size=1, max_size=14)
SETTINGS = settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))


def _frame(spark, edges):
    return spark.createDataFrame(edges, "dst string, src string")


def _same(got, want):
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None) == (v is None), k
        if v is not None:
            assert abs(got[k] - v) <= 1e-12, k


@SETTINGS
@given(graphs)
def test_compat_matches_model_in_any_row_order(spark, edges):
    want, last = model.compat(edges)
    run = R.pagerank(spark, _frame(spark, edges))
    _same({r["node"]: r["rank"] for r in run.ranks.collect()}, want)
    assert run.last_step == last
    flipped = R.pagerank(spark, _frame(spark, list(reversed(edges))).repartition(3))
    _same({r["node"]: r["rank"] for r in flipped.ranks.collect()}, want)
    if all(s is not None for _, s in edges):
        assert sum(v for v in want.values() if v is not None) <= 1 + 1e-12


@SETTINGS
@given(graphs)
def test_standard_matches_model_and_sums_to_one(spark, edges):
    want, _ = model.standard(edges)
    got = {r["node"]: r["rank"] for r in R.pagerank(spark, _frame(spark, edges), mode="standard").ranks.collect()}
    _same(got, want)
    if got:
        assert abs(sum(got.values()) - 1.0) < 1e-12


@SETTINGS
@given(graphs)
def test_no_damping_gives_uniform_ranks(spark, edges):
    got = R.pagerank(spark, _frame(spark, edges), mode="standard", damping=0.0).ranks.collect()
    m = len(got)
    assert all(abs(r["rank"] - 1.0 / m) < 1e-15 for r in got)


def test_modes_agree_when_every_node_links_both_ways(spark):
    edges = [("b", "a"), ("c", "b"), ("a", "c"), ("a", "b"), ("c", "c")]
    compat = {r["node"]: r["rank"] for r in R.pagerank(spark, _frame(spark, edges)).ranks.collect()}
    standard = {r["node"]: r["rank"] for r in R.pagerank(spark, _frame(spark, edges), mode="standard").ranks.collect()}
    _same(compat, standard)


grouped_graphs = st.lists(st.tuples(st.sampled_from([1, 2]), ids, ids), min_size=1, max_size=16)


@SETTINGS
@given(grouped_graphs)
def test_grouped_runs_match_separate_runs(spark, rows):
    from linkrank.operators.grouped import grouped_pagerank
    df = spark.createDataFrame(rows, "g int, dst string, src string")
    got = {(r["g"], r["node"]): r["rank"] for r in grouped_pagerank(spark, df, ["g"]).ranks.collect()}
    want = {}
    for g in (1, 2):
        edges = [(d, s) for gg, d, s in rows if gg == g]
        ranks, _ = model.compat(edges)
        want.update({(g, k): v for k, v in ranks.items()})
    _same(got, want)


def test_group_without_sources_has_no_rows(spark):
    from linkrank.operators.grouped import grouped_pagerank
    rows = [(1, "b", "a"), (1, "a", "b"), (1, "a", None), (2, "a", None), (2, None, None)]
    df = spark.createDataFrame(rows, "g int, dst string, src string")
    got = {(r["g"], r["node"]) for r in grouped_pagerank(spark, df, ["g"]).ranks.collect()}
    assert got == {(1, "a"), (1, "b"), (1, None)}
