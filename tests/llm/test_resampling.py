"""Importance resampling against a plain version over strings."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import numpy as np

from linkrank.llm import resampling


def features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(f.encode()) % 10000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_resample(docs, target, percent=25, seed=7):
    own = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for *_, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: floor(1000 * log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    rows = []
    for i, n_words, found in own:
        weight = floor(sum(map(gain, found)) / len(found)) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, None if i is None else weight + floor(-1000 * log(-log((h + 0.5) / 2 ** 32))), n_words])
    drawn = sorted((r for r in rows if r[4] >= 20), key=lambda r: (r[3] is None, -(r[3] or 0), r[0] or 0))
    rank = {id(r): at + 1 for at, r in enumerate(drawn[:len(drawn) * percent // 100])}
    return [(*r[:4], rank.get(id(r))) for r in rows]


def table(spark):
    rng = np.random.default_rng(11)
    vocabulary = ["Apple", "pear", "ÄPFEL", "naïve", "x1", "42", "日本語", "don't", "a_b", "tab\there", "…", "fig"]
    docs = [(i, " ".join(rng.choice(vocabulary[:4 + i % 9], rng.integers(0, 60)))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " .,; "), (503, "word " * 5000), (504, docs[7][1]), (None, docs[7][1] + " fig" * 30)]
    target = ["apple pear fig " * 8, None, "", "naïve 42 x1"]
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, bucket string, n_words int")
    return docs, target, frame, spark.createDataFrame([(t,) for t in target], "text string")


def test_draw_matches_the_plain_version(spark):
    docs, target, frame, goal = table(spark)
    found = resampling.resample(frame, goal).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_resample(docs, target)))
    assert sum(r["rank"] is not None for r in found) > 50


def test_draw_from_and_towards_empty_tables(spark):
    docs, _, frame, goal = table(spark)
    assert resampling.resample(frame.where("false"), goal).count() == 0
    found = resampling.resample(frame, goal.where("false")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_resample(docs, [])))


def test_draw_prefers_what_resembles_the_target(spark):
    rows = [(i, ("court appeal ruling judge " if i % 2 else "goal striker penalty referee ") * 10) for i in range(400)]
    drawn = resampling.resample(spark.createDataFrame(rows, "doc_id long, text string"),
                                spark.createDataFrame([("judge ruling appeal court " * 50,)], "text string")).where("rank is not null").collect()
    assert len(drawn) == 100 and sum(r["doc_id"] % 2 for r in drawn) > 70
