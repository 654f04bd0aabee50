"""Approximate jobs against exact answers computed here."""

from __future__ import annotations

import math

import pytest

from compare import duckdb_rows
from linkrank.plans import queries as Q
from linkrank.plans.reference_sql import PAGERANK_STANDARD_SQL


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _sql(folder, text):
    return duckdb_rows(folder, text)[1]


def test_count_sources_within_two_percent(spark, folder):
    n = _sql(folder, "SELECT count(DISTINCT src) FROM referrals")[0][0]
    est = Q.approx_count_sources(spark, folder).first()["n_estimate"]
    assert abs(est - n) <= 0.02 * n


def test_distinct_pairs_per_period_within_two_percent(spark, folder):
    exact = dict(_sql(folder, "SELECT period, count(DISTINCT (dst, src)) FROM referrals "
                              "WHERE dst IS NOT NULL AND src IS NOT NULL GROUP BY period"))
    got = {r["period"]: r["pairs_estimate"] for r in Q.approx_distinct_pairs_by_period(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for period, p in exact.items():
        assert abs(got[period] - p) <= 0.02 * p, period


def test_in_degree_quantiles_rank_error(spark, folder):
    degrees = sorted(r[0] for r in _sql(folder, "SELECT count(*) FROM referrals WHERE dst IS NOT NULL GROUP BY dst"))
    k = len(degrees)
    rows = Q.approx_in_degree_quantiles(spark, folder).collect()
    assert sorted(r["q"] for r in rows) == [0.5, 0.9, 0.99, 0.999]
    for r in rows:
        assert r["value"] in degrees
        # a tied value covers the rank range (below, not_above]; that range
        # must meet the window of ranks within 1% of q
        below = sum(1 for d in degrees if d < r["value"])
        not_above = sum(1 for d in degrees if d <= r["value"])
        assert not_above >= math.floor((r["q"] - 0.01) * k), r
        assert below <= math.ceil((r["q"] + 0.01) * k), r


def test_top_referred_error_bounds(spark, folder):
    counts = dict(_sql(folder, "SELECT dst, count(*) FROM referrals WHERE dst IS NOT NULL GROUP BY dst"))
    total = sum(counts.values())
    c100 = sorted(counts.values(), reverse=True)[99]
    rows = Q.approx_top_referred(spark, folder).collect()
    got = {r["node"]: r["est_in_degree"] for r in rows}
    assert len(rows) == 100 and len(got) == 100
    slack = 0.001 * total
    for node, est in got.items():
        assert counts[node] >= c100 - slack
        assert abs(est - counts[node]) <= slack
    for node, c in counts.items():
        if c > c100 + slack:
            assert node in got


def test_bounded_standard_ranks(spark, folder):
    exact = dict(_sql(folder, PAGERANK_STANDARD_SQL))
    got = {r["node"]: r["rank"] for r in Q.approx_pagerank_standard(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(v >= 0 for v in got.values())
    assert sum(abs(got[k] - exact[k]) for k in exact) <= 0.05
    hub = _sql(folder, "SELECT dst FROM referrals WHERE dst IS NOT NULL GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1")[0][0]
    assert abs(got[hub] - exact[hub]) <= 0.05 * exact[hub]
