"""Toxic passages as maximum-scoring segments of word log-odds.

Every word has a score: how much likelier it is in toxic than in other
documents, in log-odds under a Dirichlet prior that draws rare words towards
the whole vocabulary, and less its uncertainty.  Inflected and compound words are
judged by their stems, too, and the most telling one counts.  Ordinary words cost a little,
so a passage stands out where telling words come close together.  One scan in
linear time finds every segment that can't be made better by lengthening or
shortening it.  By extreme-value statistics, chance segments of score S turn
up K * n * exp(-lambda * S) times in n ordinary words, which makes passages of
texts of any length comparable; their joint significance, put on the scale of
the labels, is the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.labelled import fold, training_texts
from linkrank.llm.tables import documents
from linkrank.llm.words import slices, word_hashes
from linkrank.tables import load

# Words are counted in so many hash bins, which bounds the model's size.
BIN_BITS = 18
# Lengths in bytes of the beginnings of words that are counted as stems.
STEMS = (5, 6, 7, 8)
MOST_LABELLED = 20_000
PRIOR_WORDS = 500.0
# Standard errors taken off a word's log-odds.
CAUTION = 2.0
ORDINARY = -0.25


@dataclass(frozen=True)
class ToxicityModel:
    scores: np.ndarray  # by word bin
    rate: float  # lambda
    chance: float  # K
    slope: float
    offset: float

    def probability(self, significance: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * significance + self.offset, -30, 30)))


def word_bins(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bins of every word and its stems, a row each, and the texts' starts."""
    words, at, *stems = word_hashes(texts, marks=False, stems=STEMS)
    return (np.stack([words, *stems]) >> np.uint64(64 - BIN_BITS)).astype(np.int64), at


def best_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """``first, last, score`` of all maximal scoring segments, in order.

    Scores are added up from the left.  Candidates wait in a list; a new one
    joins with the last candidate that starts lower whenever it ends higher
    than that one (Ruzzo and Tompa's scan)."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    waiting: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    for at in np.flatnonzero(scores > 0).tolist():
        first, last, before, after = at, at, float(total[at]), float(total[at + 1])
        while True:
            lower = len(waiting) - 1
            while lower >= 0 and waiting[lower][2] >= before:
                lower -= 1
            if lower < 0 or waiting[lower][3] >= after:
                break
            first, before = waiting[lower][0], waiting[lower][2]
            del waiting[lower:]
        waiting.append((first, last, before, after))
    return [(first, last, after - before) for first, last, before, after in waiting]


def _passages(scores: np.ndarray, rate: float, chance: float) -> list[tuple[int, int, float]]:
    """``first, last, nats`` of the segments expected less than once by chance
    in a text of this length; nats is minus the logarithm of that number."""
    usual = np.log(max(chance * len(scores), 1e-9))
    return [(first, last, rate * score - usual) for first, last, score in best_segments(scores) if rate * score > usual]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts of each label a bin's words occur."""
    counts = np.zeros((2, 1 << BIN_BITS), np.int64)
    for batch in batches:
        labels = iter(batch["y"])
        for texts in slices(batch["text"]):
            bins, at = word_bins(texts)
            for first, last in zip(at[:-1], at[1:]):
                counts[next(labels), np.unique(bins[:, first:last])] += 1
    found = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"bin": found, "clean": counts[0, found], "toxic": counts[1, found]})


def _log_odds(clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    both = clean + toxic
    prior = PRIOR_WORDS * (both + 0.1) / (both + 0.1).sum()
    odds, doubt = 0.0, 0.0
    for sign, counts in ((1, toxic), (-1, clean)):
        rest = counts.sum() + PRIOR_WORDS - counts - prior
        odds = odds + sign * np.log((counts + prior) / rest)
        doubt = doubt + 1 / (counts + prior)
    certain = odds - CAUTION * np.sqrt(doubt)
    return np.where(certain > 0, certain, ORDINARY).astype(np.float32)


def _rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The positive solution of sum(share * exp(rate * score)) = 1."""
    low, high = 1e-6, 1.0
    while (share * np.exp(high * scores)).sum() < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(middle * scores)).sum() < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic fit by Newton's steps."""
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        weights = weights + np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return max(float(weights[0]), 0.0), float(weights[1])


def fit_toxicity(texts: DataFrame) -> ToxicityModel:
    """Learn from ``doc_id, text, y``, a bounded table (see ``MOST_LABELLED``).

    Two thirds of the texts give the words' scores, the rest put passages on
    the scale of probabilities.  Without any text every document gets 0.5 or
    less."""
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3))
    counts = (texts.where(part > 0).select("text", "y").mapInPandas(_word_counts, "bin long, clean long, toxic long")
              .groupBy("bin").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())  # a row per bin at most
    clean, toxic = (np.bincount(counts["bin"], counts[c], 1 << BIN_BITS) for c in ("clean", "toxic"))
    scores = _log_odds(clean, toxic) if len(counts) else np.full(1 << BIN_BITS, ORDINARY, np.float32)
    rate = _rate(scores, (clean + 1e-3) / (clean + 1e-3).sum())

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, size = [], []
            for run in slices(batch["text"]):
                bins, at = word_bins(run)
                found = scores[bins].max(0)
                for first, last in zip(at[:-1], at[1:]):
                    best.append(max((s for *_, s in best_segments(found[first:last])), default=0.0))
                    size.append(int(last - first))
            yield pd.DataFrame({"y": batch["y"].to_numpy(), "best": best, "size": size})

    held = texts.where(part == 0).select("text", "y")
    seen = held.mapInPandas(strongest, "y long, best double, size long").toPandas()
    ordinary = seen[(seen["y"] == 0) & (seen["size"] > 0)]
    # The median of the highest chance score of n words is ln(K n / ln 2) / lambda.
    chance = float(np.exp(np.median(rate * ordinary["best"] - np.log(ordinary["size"])))) * np.log(2) if len(ordinary) else 1.0
    model = ToxicityModel(scores, rate, chance, 1.0, -1.0)
    rated = held.mapInPandas(lambda b: _rated(b, model, ["y"]), "y long, significance double, passages array<struct<first_word:long,last_word:long,nats:double>>")
    points = rated.select("y", "significance").toPandas()
    if points["y"].nunique() < 2:
        return model
    slope, offset = _logistic(np.log1p(points["significance"].to_numpy()), points["y"].to_numpy(float))
    return ToxicityModel(scores, rate, chance, slope, offset)


def _rated(batches: Iterator[pd.DataFrame], model: ToxicityModel, keep: list[str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for texts in slices(batch["text"]):
            bins, at = word_bins(texts)
            scores = model.scores[bins].max(0)
            found += [_passages(scores[first:last], model.rate, model.chance) for first, last in zip(at[:-1], at[1:])]
        yield batch[keep].assign(
            significance=[float(sum(nats for *_, nats in passages)) for passages in found],
            passages=[[{"first_word": a, "last_word": b, "nats": float(n)} for a, b, n in passages] for passages in found])


def find_toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, passages`` for every row of ``docs``.

    ``passages`` lists each significant passage by its first and last word,
    counted from 0, and its significance.  A text that is NULL or has no words
    has no passage and the score of a text without one.  Repeated rows are
    scored each, a NULL ``doc_id`` stays NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _rated((b.astype({"doc_id": "Int64"}) for b in batches), shared.value, ["doc_id"]):
            yield rows.assign(score=shared.value.probability(np.log1p(rows["significance"].to_numpy()))).drop(columns="significance")

    return docs.select("doc_id", "text").mapInPandas(
        rate, "doc_id long, passages array<struct<first_word:long,last_word:long,nats:double>>, score double")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = documents(spark, folder)
    model = fit_toxicity(training_texts(docs, load(spark, folder, "labels"), "toxic", fold(5) != 0, MOST_LABELLED))
    return find_toxic_passages(docs, model).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
