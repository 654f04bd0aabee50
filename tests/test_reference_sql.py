"""Every job with a reference statement gives the statement's result on the
smallest sample folder."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from linkrank.plans import queries as Q
from linkrank.plans.reference_sql import REFERENCE_SQL

SLOW = {"pagerank_converged", "damping_sweep"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, data_root, name):
    folder = f"{data_root}/sf0.001"
    _, want = duckdb_rows(folder, REFERENCE_SQL[name])
    got = getattr(Q, name)(spark, folder).collect()
    problems = diff(got, want)
    assert not problems, problems
