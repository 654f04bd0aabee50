"""Readers and writers of the delimited text formats, on raw lines."""

from __future__ import annotations

import os

from linkrank.functions.text import text_length


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("abc",), ("",), (None,), ("é😀",), (" a ",)], "s string")
    assert [r["n"] for r in df.select(text_length("s").alias("n")).collect()] == [3, None, None, 2, 3]
