"""Drawing training documents that resemble a target collection.

Importance resampling over hashed word features: every run of one or two
words falls into one of a fixed number of buckets, and a bucket gains by how
much more often the target's texts fill it than the corpus does.  A
document's weight is the mean gain of its features.  Adding Gumbel noise to
the weights and taking the highest sums draws documents without replacement
in proportion to their importance.

Words come from bytes: one table of 256 entries puts A-Z into lower case and
blanks everything that separates words, ``bytes.split`` does the rest, and the
checksum of a pair continues that of its first word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import documents, stored
from linkrank.operators.ordering import global_positions
from linkrank.tables import load

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25
SEED = 7

# Letters, digits and all bytes of non-ASCII characters make up words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def buckets(found: list[bytes]) -> list[int]:
    """Bucket of every word, and of every pair of neighbours joined by a space."""
    singles = [crc32(word) for word in found]
    pairs = [crc32(word, crc32(b" ", before)) for before, word in zip(singles, found[1:])]
    return [code % BUCKETS for code in singles + pairs]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features per bucket of one partition."""
    total: Counter[int] = Counter()
    for batch in batches:
        for text in batch["text"]:
            total.update(buckets(words(text)))
    yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())})


def bucket_counts(texts: DataFrame) -> list[int]:
    """Features of all texts per bucket."""
    counts = texts.select("text").mapInPandas(_counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {row["bucket"]: row["n"] for row in counts.collect()}
    return [found.get(bucket, 0) for bucket in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths by which the logarithm of a feature's probability is higher
    in the target than in the corpus, rounded down; every bucket counts one
    feature more than it has, so that empty ones have a gain, too."""
    all_corpus, all_target = float(sum(corpus) + BUCKETS), float(sum(target) + BUCKETS)
    return [floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)]


def gumbel(seed: int, identity: Column) -> Column:
    """Thousandths of Gumbel noise that follow from ``seed`` and ``identity``."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), identity.cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0))).cast("bigint")


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs``, by the
    column ``text`` of both tables.

    A text that is NULL or without words has no features and the weight 0.
    Rows that repeat count each.  If a table is empty, all its buckets are.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain = gains.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = words(text)
                features = buckets(found)
                rows.append((len(found), len(features), sum([gain[b] for b in features]) // max(1, len(features))))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(weighed, f"doc_id {ids}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with at least ``LEAST_WORDS`` words, ``percent`` in a
    hundred are drawn, by the highest scores, ties by the smaller ``doc_id``;
    ``rank`` is their place in that order and NULL for all others.  A row
    without ``doc_id`` has no score and comes last.  An empty table gives an
    empty result.
    """
    scored = stored(importance(docs, target).withColumn("score", F.col("weight") + gumbel(seed, F.col("doc_id"))), "scores")
    long_enough = F.col("n_words") >= LEAST_WORDS
    wanted = scored.where(long_enough).count() * percent // 100
    placed = global_positions(scored.where(long_enough), [F.desc_nulls_last("score"), F.col("doc_id")], "rank")
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint"))
    return placed.withColumn("rank", rank).unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark's texts."""
    return resample(documents(spark, folder), load(spark, folder, "benchmark"))
