"""Byte-level BPE encoding and decoding over a shuffle of distinct words.

Texts are cut into pre-tokens (words, for short).  Documents are taken in
blocks; each block sends its distinct words out once, dealt by a hash and
packed, equal words of all blocks meet in one task, which merges them into ids
once and remembers them while it passes over the blocks, and the ids go back to
the blocks that asked.  There every document is put together from its words in
order.  Positions and repeats never leave their block, which is what keeps
the shuffle smaller than the text.

Blocks travel compressed.  A block is a batch of the scan, named by partition
and batch number; if a recomputed scan cuts its batches differently, a word
can be missing from the returned ids and is then merged on the spot, so the
result doesn't depend on the cut.
"""

from __future__ import annotations

import base64
import ctypes
import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.tables import documents

# How these vocabularies split a text before merging.  White space is the
# Unicode property: \s of this regex library also takes the ASCII separators.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
BLOCK_CHARS = 12 << 20
# Words are dealt to as many parts as the session shuffles to, within these
# bounds: every block sends a row to each part that it has words for.
PARTS = (64, 1_000)
# Words whose ids a merging task remembers before it starts afresh.
KNOWN_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: join the neighbours that form the lowest-ranked token,
    leftmost first, until no two neighbours form one."""
    if word in ranks:
        return [ranks[word]]
    if len(word) > 200:
        return _merge_long(word, ranks)
    parts = [word[i:i + 1] for i in range(len(word))]
    none = len(ranks) + 1
    pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
    while pairs and (best := min(pairs)) < none:
        i = pairs.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[part] for part in parts]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_word`` with a heap, for words of any length."""
    import heapq

    n = len(word)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # of the part that starts here
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    alive = bytearray(b"\x01") * n
    while heap:
        _, i, stop = heapq.heappop(heap)
        if not alive[i] or end[i] >= n or end[end[i]] != stop:
            continue
        alive[end[i]] = 0
        end[i] = stop
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(word[i:end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(word[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    return [ranks[word[i:end[i]]] for i in range(n) if alive[i]]


@lru_cache(maxsize=2)
def _loaded(packed: bytes) -> tuple[dict[bytes, int], list[bytes]]:
    """Ranks by token and tokens by id, once per worker process."""
    ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in zlib.decompress(packed).splitlines())}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return ranks, tokens


def _give_back() -> None:
    """Return freed memory to the system.  Workers outlive their tasks, and what
    they hold on to is missing to the other workers of their executor."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only glibc has it
        trim(0)


def _giving_back(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """``work`` on a partition, whose memory goes back when it is done."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from work(batches)
        _give_back()
    return run


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
    """Rows of one partition in blocks of about BLOCK_CHARS characters."""
    name = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = batch["text"].fillna("")
        cut = (texts.str.len().cumsum() // BLOCK_CHARS).to_numpy()
        for _, rows in batch.assign(text=texts).groupby(cut, sort=False):
            yield name, rows
            name += 1


def _pack(parts: list[bytes]) -> bytes:
    """Byte strings as one, compressed: their number, lengths and contents."""
    lengths = np.array([len(parts), *map(len, parts)], "<u4").tobytes()
    return zlib.compress(lengths + b"".join(parts), 6)


def _unpack(packed: bytes) -> list[bytes]:
    raw = zlib.decompress(packed)
    count = int.from_bytes(raw[:4], "little")
    ends = np.cumsum(np.frombuffer(raw, "<u4", count + 1)[1:].astype(np.int64)) + 4 * (count + 1)
    return [raw[a:b] for a, b in zip([4 * (count + 1), *ends.tolist()], ends.tolist())]


def _packed_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block, rows in _blocks(batches):
        raw = [text.encode() for text in rows["text"]]
        lengths = np.array([len(r) for r in raw], dtype="<i8").tobytes()
        yield pd.DataFrame({"block": [block], "texts": [zlib.compress(b"".join(raw), 6)], "lengths": [lengths],
                            "doc_ids": [rows["doc_id"].astype("Int64").to_numpy("int64", na_value=0).tobytes()],
                            "no_id": [rows["doc_id"].isna().to_numpy().tobytes()]})


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs``.

    ``ids`` holds the token ids of the whole text as little-endian unsigned
    32-bit integers, ``decoded`` the bytes that these ids stand for, looked up
    in the vocabulary's token table.  A NULL text counts as empty and has no
    ids; repeated rows are encoded each; a NULL ``doc_id`` stays NULL; an
    empty table gives an empty result.  The vocabulary is read on the driver
    and sent to the tasks: it has as many entries as the file.
    """
    with open(rank_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(zlib.compress(f.read()))
    source = docs.select("doc_id", "text")

    parts = min(max(PARTS[0], int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))), PARTS[1])

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, rows in _blocks(batches):
            words: set[str] = set()
            for text in rows["text"]:
                words.update(SPLIT.findall(text))
            dealt: list[list[bytes]] = [[] for _ in range(parts)]
            for word in sorted(words):
                raw = word.encode()
                dealt[zlib.crc32(raw) % parts].append(raw)
            sent = [part for part in range(parts) if dealt[part]]
            yield pd.DataFrame({"part": sent, "block": block, "words": [_pack(dealt[part]) for part in sent]})

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranks, _ = _loaded(vocabulary.value)
        ids: dict[bytes, bytes] = {}
        for rows in batches:
            out = []
            for packed in rows["words"]:
                words = _unpack(packed)
                if len(ids) > KNOWN_WORDS:
                    ids.clear()
                for word in words:
                    if word not in ids:
                        found = merge_word(word, ranks)
                        ids[word] = struct.pack(f"<{len(found)}I", *found)
                out.append(_pack([ids[word] for word in words]))
            yield pd.DataFrame({"block": rows["block"], "words": rows["words"], "ids": out})

    def assembled(block: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        ranks, tokens = _loaded(vocabulary.value)
        ids_of = {word.decode(): found for asked, ids in zip(words["words"], words["ids"]) for word, found in zip(_unpack(asked), _unpack(ids))}
        out = []
        for row in block.itertuples():
            raw, at = zlib.decompress(row.texts), 0
            doc_ids = np.frombuffer(row.doc_ids, "int64")
            for doc_id, none, length in zip(doc_ids, np.frombuffer(row.no_id, "bool"), np.frombuffer(row.lengths, "<i8")):
                found = SPLIT.findall(raw[at:at + length].decode())
                at += length
                try:
                    ids = b"".join([ids_of[word] for word in found])
                except KeyError:
                    ids = b"".join(ids_of[w] if w in ids_of else np.array(merge_word(w.encode(), ranks), "<u4").tobytes() for w in found)
                decoded = b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])
                out.append((None if none else int(doc_id), ids, decoded))
        doc_id, ids, decoded = zip(*out) if out else ([], [], [])
        return pd.DataFrame({"doc_id": pd.array(doc_id, "Int64"), "ids": ids, "decoded": decoded})

    def put_together(block: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        found = assembled(block, words)
        _give_back()
        return found

    asked = source.mapInPandas(_giving_back(distinct), "part int, block long, words binary")
    answered = asked.repartition("part").mapInPandas(_giving_back(merged), "block long, words binary, ids binary")
    packed = source.mapInPandas(_giving_back(_packed_texts), "block long, texts binary, lengths binary, doc_ids binary, no_id binary")
    return (packed.groupBy("block").cogroup(answered.groupBy("block"))
            .applyInPandas(put_together, "doc_id long, ids binary, decoded binary"))


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_corpus(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text
    they decode to, to check an encoded corpus against its source."""
    return token_digests(encode_documents(documents(spark, folder), rank_file or default_rank_file()))


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Token counts and digests of an encoded table, with ``more`` columns."""
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *more)
