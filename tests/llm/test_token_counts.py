"""Token counts against the tokenizer's own encoding."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm import token_counts


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD = ["", " ", "\n\n  x", "it's 'sun' we'll ''s  's", "<|endoftext|>", "a <|endoftext|>  <|endoftext|><|endof text|>", "x" * 3000, "naïve 日本語 🙂 Привет",
       "a\x1cb\x85c　d​e", "new letters ՘ and \U00012550\U00012551 here", "tab\tand\r\nline  ends  ", "1234567 12.5%", "\x00\x01", "'S 'T"]


def test_counts_match_the_tokenizer(spark, tokenizer_file):
    rng = np.random.default_rng(4)
    pieces = [w for text in ODD[1:] for w in text[:200].split(" ")] + ["the", "of", "counting", "unbelievably", " ", "\n"]
    texts = ODD + [" ".join(rng.choice(pieces, rng.integers(1, 200))) for _ in range(300)]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(0, None, 2), (None, "no id", 3), (3, ODD[3], 4)]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), tokenizer_file).collect()
    library = Tokenizer.from_file(tokenizer_file)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0


def test_small_caches_and_long_texts_change_nothing(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(token_counts, "LONG_TEXT", 10)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read(), {" the": 1})
    for text in ODD * 2:
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False).ids)
        assert len(counter.lengths) <= 4


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            token_counts.TokenCounter(file.read(), {})
