"""The command-line runner lists every named job and stores a result."""

from __future__ import annotations

import os

from linkrank.plans import run


def test_runner_writes_a_result(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "out")
    run.main(["in_degree", "--data", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{data_root}/sf0.001/referrals.parquet").where("dst IS NOT NULL").select("dst").distinct().count()
