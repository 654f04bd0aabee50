"""Hashes of words and word shingles for whole batches of texts at once.

A word is a run of bytes other than the space and the controls tab to
carriage return, with A-Z read as a-z.  Equal words have equal 64-bit hashes
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Every worker keeps tables and buffers of many times this size.
SLICE_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
# Read as white space where only letters and digits make a word.
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LETTER = np.arange(256, dtype=np.uint64)
_LETTER[65:91] += np.uint64(32)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = scramble(_LETTER * _STEP + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(n, step, np.uint64)) for step in (_STEP, _INVERSE))


def slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """Whole texts as UTF-8 in runs of about SLICE_BYTES; None is empty."""
    run, size = [], 0
    for text in texts:
        run.append(text.encode("utf-8", "replace") if text else b"")
        size += len(run[-1])
        if size >= SLICE_BYTES:
            yield run
            run, size = [], 0
    if run:
        yield run


def word_hashes(texts: list[bytes], marks: bool = True, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hashes of all words, and where each text's words start (one entry more
    than texts).  Without ``marks``, ASCII punctuation separates words, too.
    For each length in ``stems`` an array follows with the hashes of the words'
    first bytes; a word that isn't longer keeps its own hash."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        none = np.zeros(0, np.uint64)
        return none, np.zeros(len(texts) + 1, np.int64), *[none] * len(stems)
    edge = np.flatnonzero(np.diff((_SPACE if marks else _MARK)[data], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    up, down = _powers(1 << max(19, int(len(data)).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_CODE[data] * up[:len(data)])])
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts])
    hashes = scramble((total[end] - total[start]) * down[start])
    short = [np.where(end - start > n, scramble((total[np.minimum(end, start + n)] - total[start]) * down[start] + np.uint64(n)), hashes)
             for n in stems]
    return hashes, np.searchsorted(start, offsets), *short


def shingle_sets(texts: list[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.
    A shorter text has one, of all its words; one without words has none."""
    words, at = word_hashes(texts)
    rolling = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolling = rolling * _STEP + words[k:k + len(rolling)]
    rolling = scramble(rolling)
    for first, last in zip(at[:-1], at[1:]):
        if last - first >= width:
            yield np.unique(rolling[first:last - width + 1])
        elif last > first:
            short = np.array([last - first], np.uint64)
            for word in words[first:last]:
                short = short * _STEP + word
            yield scramble(short)
        else:
            yield np.zeros(0, np.uint64)
