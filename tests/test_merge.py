"""Merge laws of the current-table jobs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from compare import diff
from linkrank import tables
from linkrank.operators import merge as M


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _rows(df, cols):
    return df.select(*cols).collect()


def test_providers_file_by_file_equals_all_at_once(spark, folder):
    valid = M.parse_registry(tables.registry_lines(spark, folder)).where(F.col("reason").isNull())
    files = sorted(r["source_file"] for r in valid.select("source_file").distinct().collect())
    current = None
    for name in sorted(files, key=lambda f: re.search(r"\d{8}", f).group()):
        batch = valid.where(F.col("source_file") == name)
        current = M.current_providers(batch) if current is None else M.merge_providers(current, batch)
    once = M.current_providers(valid)
    cols = M.CURRENT_PROVIDER_COLUMNS
    assert not diff(_rows(current, cols), _rows(once, cols))
    again = M.merge_providers(once, valid.where(F.col("source_file") == files[-1]))
    assert not diff(_rows(again, cols), _rows(once, cols))


def test_referrals_in_batches_equal_one_merge(spark, folder):
    ref = tables.referrals(spark, folder)
    cut = ref.agg(F.expr("percentile_approx(unix_timestamp(received_at), 0.5)").alias("m")).first()["m"]
    first = ref.where(F.unix_timestamp("received_at") <= cut)
    second = ref.where(F.unix_timestamp("received_at") > cut)
    stepwise = M.merge_referrals(M.current_referrals(first), second)
    once = M.current_referrals(ref)
    cols = ["dst", "src", "period", "qty", "received_at"]
    assert not diff(_rows(stepwise, cols), _rows(once, cols))
    replay = M.merge_referrals(once, second)
    assert not diff(_rows(replay, cols), _rows(once, cols))


def test_second_delivery_is_merged_into_the_stored_table(spark, tmp_dir):
    from linkrank.plans import queries as Q
    days = {"one": [("A", "B", 1, "2011-01-01", "2011-02-01 00:00:00")], "two": [("A", "C", 2, "2011-01-01", "2011-02-02 00:00:00")]}
    for name, rows in days.items():
        frame = spark.createDataFrame(rows, "dst string, src string, qty int, period string, received_at string")
        frame.selectExpr("dst", "src", "qty", "date(period) period", "timestamp(received_at) received_at") \
            .write.parquet(f"{tmp_dir}/{name}/referrals.parquet")
    for name, expected in (("one", 1), ("two", 2), ("two", 2)):
        assert Q.upsert_referrals(spark, f"{tmp_dir}/{name}", f"{tmp_dir}/table").count() == expected
