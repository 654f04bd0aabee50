"""Token counts of whole texts without encoding every word of them.

A text's count is the sum of its words' counts, words being what the
tokenizer splits a text into before merging.  Counts come from two tiers: a
table of frequent words, made once and broadcast, and a cache that each worker
fills with the other words it meets, encoded by the tokenizer itself.  Words
never leave the task that reads them.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.byte_bpe import SPLIT
from linkrank.llm.tables import documents

# The table of frequent words is made from so many documents, drawn from the
# whole corpus by a hash of their ids.  It saves work; no count depends on it.
SAMPLED_DOCUMENTS = 4096
FREQUENT_WORDS = 1 << 16
# Words that a worker remembers besides, and the longest that it does.
REMEMBERED_WORDS = 1 << 20
LONGEST_REMEMBERED = 64
LONG_TEXT = 1 << 20
MOST_TOKENS = 1024


class _Unsettled(Exception):
    """A word with a character that libraries may class differently."""


@lru_cache(maxsize=1)
def _unsettled() -> regex.Pattern:
    """Letters and digits newer than Python's own character table: whether the
    tokenizer knows them as such depends on its version."""
    known = regex.compile(r"[\p{L}\p{N}]")
    new = [c for c in map(chr, range(128, 0x110000)) if unicodedata.category(c) == "Cn" and known.match(c)]
    return regex.compile(f"[{''.join(new)}]")


class WordLengths(dict):
    """Number of tokens of every word asked for."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.tokenizer, self.frequent = tokenizer, frequent

    def __missing__(self, word: str) -> int:
        if not word.isascii() and _unsettled().search(word):
            raise _Unsettled
        length = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS + len(self.frequent):
                self.clear()
                self.update(self.frequent)
            self[word] = length
        return length


class TokenCounter:
    """Counts tokens as a byte-level BPE tokenizer of the ``tokenizers``
    library gives them, special strings in a text being one token each."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        described = json.loads(tokenizer)
        split = described["pre_tokenizer"] or {}
        added = described["added_tokens"]
        if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True), described["normalizer"]) != ("ByteLevel", False, True, None) \
                or any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip")):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = regex.compile("|".join(regex.escape(token["content"]) for token in added)) if added else None
        self.lengths = WordLengths(self.tokenizer, frequent)

    def parts(self, text: str) -> list[str]:
        """The text between special strings."""
        return self.special.split(text) if self.special else [text]

    def count(self, text: str) -> int:
        parts = self.parts(text)
        try:
            return len(parts) - 1 + sum(sum(map(self.lengths.__getitem__, _words(part))) for part in parts)
        except _Unsettled:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)


def _words(text: str) -> Iterable[str]:
    """Words of a text, one by one if a list of them would be large."""
    return SPLIT.findall(text) if len(text) < LONG_TEXT else (found[0] for found in SPLIT.finditer(text))


@lru_cache(maxsize=2)
def _counter(tokenizer: str, frequent: str) -> TokenCounter:
    """One counter per worker process, so that its cache lasts over tasks."""
    return TokenCounter(tokenizer, json.loads(frequent))


def frequent_words(docs: DataFrame, tokenizer: str) -> dict[str, int]:
    """The most frequent words of a sample of ``docs`` and their numbers of
    tokens; one task counts the sample."""
    drawn = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left_semi").limit(SAMPLED_DOCUMENTS)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer, "{}")
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].dropna():
                for part in counter.parts(text):
                    seen.update(_words(part))
        rows = []
        for word, _ in seen.most_common(FREQUENT_WORDS):
            try:
                rows.append((word, counter.lengths[word]))
            except _Unsettled:
                pass  # its texts are left to the tokenizer
        yield pd.DataFrame(rows, columns=["word", "length"])

    return {row["word"]: row["length"] for row in sample.select("text").mapInPandas(counted, "word string, length int").collect()}


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``: the length of
    the whole text in UTF-8 and in tokens.

    A NULL text counts as empty, with no bytes and no tokens.  Rows that
    repeat are counted each; a NULL ``doc_id`` stays NULL; an empty table
    gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, json.dumps(frequent_words(docs, tokenizer))))

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), n_tokens(text).alias("n_tokens"))


def count_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it is too long
    for a training window."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, folder), path).withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)
