"""The whole corpus pipeline on a small folder with odd rows."""

from __future__ import annotations

import hashlib

import numpy as np

import corpus_pipeline

ENGLISH = "the river runs past old stone houses where people sell bread and talk about rain until evening comes again slowly".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(ENGLISH, n))


def test_pipeline_over_odd_documents(spark, tmp_dir):
    # The address below is made up for this test.
    copied = prose(1, 400)
    rows = [(i, prose(i, 120), "en", f"s{i % 2}") for i in range(2, 40)]
    rows += [(50, copied, "en", "s0"), (51, copied, "en", "s1"), (52, copied.replace("river", "stream", 1), "en", None), (53, None, "en", "s0"), (54, "", None, None),
             (55, prose(55, 90) + " write to someone@mail.example.org", "en", "s1"), (56, prose(56, 40_000), "en", "s0"), (57, "съешь ещё этих мягких булок " * 20, None, None)]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "kept") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, size string")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, tmp_dir).collect()
    texts = {i: text for i, text, *_ in rows}
    ids = {r["doc_id"] for r in found}
    assert ids & {50, 51, 52} <= {50} and not ids & {53, 54, 57} and len(ids) > 30
    same = {r["doc_id"] for r in found if r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()}
    assert ids - same <= {55}

    docs.where("false").write.parquet(f"{tmp_dir}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_dir}/none").count() == 0
