"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int) -> DataFrame:
    """``doc_id, text, y`` of at most ``most`` labelled documents, drawn by a
    hash of their ids from those in an ``allowed`` fold.  That bound is also
    what makes the labels small enough to broadcast, so texts aren't shuffled.
    Rows without an id or a 0/1 label are left out; of a repeated id's labels
    the largest counts."""
    usable = labels.where(allowed & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("y"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
