"""Quality of documents by a convolutional network over their bytes.

Filters of six bytes slide over the whole text.  Each filter's highest
response in a chunk is kept; chunks overlap by half and cover the text to its
end.  The chunks' responses are averaged and combined into one probability.
The network is small enough to be trained and run in numpy: a filter's first
layer is a sum of one weight per byte, so pairs of bytes are looked up in
tables made from the trained weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.labelled import fold, training_texts
from linkrank.llm.tables import documents
from linkrank.llm.words import slices
from linkrank.tables import load

WIDTH, FILTERS, HALF = 6, 24, 256
MOST_LABELLED = 4_000
# Each step of the training reads so many chunks of each of so many texts.  A
# text is met about DRAWN_CHUNKS times, and so many are drawn from all over it.
TRAINED_CHUNKS, STEPS, BATCH = 3, 500, 48
DRAWN_CHUNKS = 18


@dataclass(frozen=True)
class ByteNetwork:
    filters: np.ndarray  # width x 256 x filters
    shift: np.ndarray
    combine: np.ndarray
    offset: float


def _padded(text: bytes) -> np.ndarray:
    """The text's bytes, filled up with zeros to a whole chunk and the filters'
    overhang; an empty text is a chunk of zeros."""
    size = max(2, -(-len(text) // HALF)) * HALF + WIDTH
    return np.frombuffer(text.ljust(size, b"\0"), np.uint8)


def _pair_tables(network: ByteNetwork) -> list[np.ndarray]:
    """Responses to two neighbouring bytes, for each pair of filter places."""
    f = network.filters
    return [(f[k][None, :, :] + f[k + 1][:, None, :]).reshape(-1, FILTERS).astype(np.float32) for k in range(0, WIDTH, 2)]


def probabilities(texts: list[bytes], network: ByteNetwork, tables: list[np.ndarray]) -> np.ndarray:
    out = []
    for text in texts:
        data = _padded(text)
        pairs = data[:-1].astype(np.uint16) | (data[1:].astype(np.uint16) << 8)
        blocks = (len(data) - WIDTH) // HALF
        highest = np.empty((blocks, FILTERS), np.float32)
        for low in range(0, blocks, 32):  # so that responses stay in the cache
            high = min(blocks, low + 32)
            at = slice(low * HALF, high * HALF)
            response = tables[0][pairs[at]]
            for k, table in enumerate(tables[1:], 1):
                response += table[pairs[at.start + 2 * k:at.stop + 2 * k]]
            highest[low:high] = response.reshape(high - low, HALF, FILTERS).max(1)
        chunks = np.maximum(np.maximum(highest[:-1], highest[1:]) + network.shift, 0)
        out.append(chunks.mean(0) @ network.combine + network.offset)
    return 1 / (1 + np.exp(-np.clip(np.array(out, np.float64), -30, 30)))


def drawn_chunks(text: bytes, seed: int) -> np.ndarray:
    """Chunks of a text, a row each: all of them, or an even draw if it has
    more than the training will read."""
    data = _padded(text)
    starts = np.arange((len(data) - WIDTH) // HALF - 1)
    if len(starts) > DRAWN_CHUNKS:
        starts = np.random.default_rng(seed).choice(starts, DRAWN_CHUNKS, replace=False)
    return np.stack([data[s * HALF:(s + 2) * HALF + WIDTH] for s in starts])


def train(texts: list[np.ndarray], y: np.ndarray, seed: int = 1) -> ByteNetwork:
    """Fit the network to the chunks of labelled texts by Adam; both labels
    weigh the same."""
    rng = np.random.default_rng(seed)
    weights = {"filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), "shift": np.zeros(FILTERS, np.float32),
               "combine": rng.normal(0, 0.3, FILTERS).astype(np.float32), "offset": np.zeros(1, np.float32)}
    if len(set(y.tolist())) == 2:
        moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
        by_label = [np.flatnonzero(y == label) for label in (0, 1)]
        for step in range(1, STEPS + 1):
            picked = np.concatenate([rng.choice(rows, BATCH // 2) for rows in by_label])
            chunks = np.concatenate([texts[i][rng.integers(0, len(texts[i]), TRAINED_CHUNKS)] for i in picked])
            for name, slope in _slopes(chunks, y[picked], weights).items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                rate = 0.02 * min(1, 2 - 2 * step / STEPS)
                weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return ByteNetwork(weights["filters"], weights["shift"], weights["combine"], float(weights["offset"][0]))


def _slopes(chunks: np.ndarray, y: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradient of the log loss.  Only the place of a filter's highest response
    in a chunk has one."""
    places = 2 * HALF
    response = w["filters"][0][chunks[:, :places]]
    for k in range(1, WIDTH):
        response += w["filters"][k][chunks[:, k:k + places]]
    best = response.argmax(1)
    pooled = np.maximum(np.take_along_axis(response, best[:, None, :], 1)[:, 0] + w["shift"], 0)
    features = pooled.reshape(len(y), -1, FILTERS).mean(1)
    error = (1 / (1 + np.exp(-(features @ w["combine"] + w["offset"]))) - y) / len(y)
    back = np.repeat(error[:, None] * w["combine"] / TRAINED_CHUNKS, TRAINED_CHUNKS, 0) * (pooled > 0)
    filters = np.zeros_like(w["filters"])
    column = np.broadcast_to(np.arange(FILTERS), best.shape)
    for k in range(WIDTH):
        np.add.at(filters[k], (np.take_along_axis(chunks, best + k, 1), column), back)
    return {"filters": filters + 1e-5 * w["filters"], "shift": back.sum(0), "combine": features.T @ error + 1e-3 * w["combine"] / len(y),
            "offset": error.sum(keepdims=True)}


def fit_quality(texts: DataFrame) -> ByteNetwork:
    """Train on ``doc_id, text, y``, a table of bounded length (see
    ``MOST_LABELLED``).  Tasks read the whole texts; the driver gets the chunks
    that they draw.  Without rows of both labels every score is near 0.5."""
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            raw = [text for run in slices(batch["text"]) for text in run]
            yield batch[["doc_id", "y"]].assign(chunks=[drawn_chunks(text, crc32(text)).tobytes() for text in raw])

    rows = texts.mapInPandas(chunks, "doc_id long, y long, chunks binary").toPandas().sort_values(["doc_id", "chunks"])
    return train([np.frombuffer(c, np.uint8).reshape(-1, 2 * HALF + WIDTH) for c in rows["chunks"]], rows["y"].to_numpy())


def rate_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability of good
    quality.  A text that is NULL or empty is scored as a chunk of zero bytes.
    Repeated rows are scored each, a NULL ``doc_id`` stays NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = _pair_tables(shared.value)
        for batch in batches:
            scores = [probabilities(texts, shared.value, tables) for texts in slices(batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.concatenate([np.zeros(0), *scores])})

    return docs.select("doc_id", "text").mapInPandas(rate, "doc_id long, score double")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels."""
    docs = documents(spark, folder)
    network = fit_quality(training_texts(docs, load(spark, folder, "labels"), "quality", fold(3) != 1, MOST_LABELLED))
    return rate_quality(docs, network).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
