"""Exact search for the highest inner products with two cover trees.

Both sides are arranged in trees of balls: a node's covering radius bounds how
far its vectors lie from its centre, and with it the inner product of any query
and any vector below a pair of nodes.  Pairs of nodes that can't beat the worst
of the best scores of their queries are skipped.

The first level of the data's tree spans the cluster: every vector belongs to
the cell of its nearest anchor.  Each query first searches the cell that
promises most.  Its worst kept score then rules out other cells before any
vector is sent to them, and carries on into the search of those that remain.
Within a cell, blocks of queries and data grow their own trees.  Where vectors
have no structure to cover, the trees end early and the rest is multiplied out
as one matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.projection_links import usable
from linkrank.llm.tables import stored
from linkrank.tables import load

DATA_BLOCK, QUERY_BLOCK = 8192, 1024
# Anchors are sent to every task, so their number has a bound; larger cells are
# searched in several blocks.
ANCHORS = 1024
LEAF = 64


@dataclass
class Ball:
    """A tree node: the vectors ``rows`` lie within ``radius`` of ``centre``."""
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: list[Ball] = field(default_factory=list)


def cover(vectors: np.ndarray, rows: np.ndarray) -> Ball:
    """The cover tree of some rows.  A node's parts have centres among its
    vectors, at least half its radius apart, that cover all its vectors."""
    centre = vectors[rows[0]]
    away = np.linalg.norm(vectors[rows] - centre, axis=1)
    ball = Ball(rows, centre, float(away.max()))
    if len(rows) <= LEAF or ball.radius == 0:
        return ball
    left, groups = rows, []
    while len(left):
        if len(groups) > len(rows) // LEAF:
            return ball  # too scattered to be worth covering
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= ball.radius / 2
        groups.append(left[near])
        left = left[~near]
    ball.parts = [cover(vectors, group) for group in groups]
    return ball


class Search:
    """The ``k`` best rows of ``data`` for every row of ``queries``, as far as
    they reach the query's ``worst`` score worth keeping."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, data: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int,
                 worst: np.ndarray):
        self.queries, self.own, self.data, self.rows, self.ids, self.k = queries, own, data, rows, ids, k
        self.exact = np.abs(queries).max() * np.abs(data).max() * queries.shape[1] < 2 ** 53
        self.worst = worst.copy()
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        self.visit(cover(queries, np.arange(len(queries))), cover(data, np.arange(len(data))))

    def bound(self, q: Ball, d: Ball) -> float:
        far = np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius + q.radius * d.radius
        most = float(q.centre @ d.centre) + far
        return most + 1e-9 * abs(most) + 1e-6

    def visit(self, q: Ball, d: Ball) -> None:
        if self.bound(q, d) < self.worst[q.rows].min():
            return
        if not q.parts and not d.parts:
            self.multiply(q.rows, d.rows)
        elif d.parts and (not q.parts or d.radius >= q.radius):
            for part in sorted(d.parts, key=lambda part: -self.bound(q, part)):
                self.visit(q, part)
        else:
            for part in q.parts:
                self.visit(part, d)

    def multiply(self, q: np.ndarray, d: np.ndarray) -> None:
        if self.exact:
            scores = (self.queries[q] @ self.data[d].T).astype(np.int64)
        else:  # as 64-bit integers, which wrap around beyond their range
            scores = self.queries[q].astype(np.int64) @ self.data[d].astype(np.int64).T
        for query, row in zip(q, scores):
            least = self.worst[query]
            if len(row) > 4 * self.k:
                least = max(least, np.partition(row, -self.k - 1)[-self.k - 1])  # one more, for the query's own row
            at = np.flatnonzero((row >= least) & (self.rows[d] != self.own[query]))
            score = np.concatenate([self.best[query][0], row[at]])
            which = np.concatenate([self.best[query][1], d[at]])
            order = np.lexsort((self.ids[which], -score))[:self.k]
            self.best[query] = score[order], which[order]
            if len(order) == self.k:
                self.worst[query] = score[order[-1]]


def _whole(vectors: pd.Series, scale: int) -> np.ndarray:
    numbers = np.floor(np.stack([np.asarray(v, np.float64) for v in vectors]) * scale)
    return np.clip(numbers, -2.0 ** 62, 2.0 ** 62)


def _search_blocks(rows: pd.DataFrame, k: int, scale: int) -> pd.DataFrame:
    asks = rows["asks"].to_numpy()
    queries, data = rows[asks], rows[~asks]
    if not len(queries) or not len(data):
        return pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_row", "query_id", "vec_id", "score")})
    ids, query_rows, query_ids = data["vec_id"].to_numpy(), queries["row"].to_numpy(), queries["vec_id"].to_numpy()
    found = Search(_whole(queries["embedding"], scale), query_rows, _whole(data["embedding"], scale), data["row"].to_numpy(), ids, k,
                   queries["worst"].to_numpy(np.float64, na_value=-np.inf)).best
    n = [len(score) for score, _ in found]
    return pd.DataFrame({"query_row": np.repeat(query_rows, n), "query_id": np.repeat(query_ids, n),
                         "vec_id": ids[np.concatenate([which for _, which in found])], "score": np.concatenate([score for score, _ in found])})


def _by_length(vectors: pd.Series, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each length of vectors with their positions and their whole numbers."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, _whole(vectors.iloc[at], scale)


def _nearest_anchor(anchors: dict[int, tuple[np.ndarray, np.ndarray]], scale: int):
    """The cell of a vector, and how far it lies from the cell's anchor.  All
    vectors of a length without anchors share cell -1."""
    @F.pandas_udf("cell int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        cell, away = np.full(len(vectors), -1, np.int32), np.zeros(len(vectors))
        for length, at, whole in _by_length(vectors, scale):
            if length in anchors:
                cells, centres = anchors[length]
                best = ((centres ** 2).sum(1) - 2 * whole @ centres.T).argmin(1)
                cell[at], away[at] = cells[best], np.linalg.norm(whole - centres[best], axis=1)
        return pd.DataFrame({"cell": cell, "away": away})
    return nearest


def _first_cell(anchors: dict[int, tuple[np.ndarray, np.ndarray]], sizes: dict[int, int], k: int, scale: int):
    """The cell with the most promising anchor among those that can fill a
    query's list."""
    @F.pandas_udf("int")
    def first(vectors: pd.Series) -> pd.Series:
        cell = np.full(len(vectors), -1, np.int32)
        for length, at, whole in _by_length(vectors, scale):
            if length in anchors:
                cells, centres = anchors[length]
                size = np.array([sizes.get(c, 0) for c in cells])
                able = size > min(k, size.max() - 1)
                cell[at] = cells[able][(whole @ centres[able].T).argmax(1)]
        return pd.Series(cell)
    return first


def _other_cells(anchors: dict[int, tuple[np.ndarray, np.ndarray]], radii: dict[int, float], scale: int):
    """The cells, but for the first, whose vectors may reach a query's worst
    kept score."""
    @F.pandas_udf("array<int>")
    def others(vectors: pd.Series, first: pd.Series, worst: pd.Series) -> pd.Series:
        out = [np.zeros(0, np.int32)] * len(vectors)
        least, first = worst.to_numpy(np.float64, na_value=-np.inf), first.to_numpy()
        for length, at, whole in _by_length(vectors, scale):
            if length in anchors:
                cells, centres = anchors[length]
                radius = np.array([radii.get(c, -np.inf) for c in cells])
                product, far = whole @ centres.T, np.linalg.norm(whole, axis=1)[:, None] * np.maximum(radius, 0)
                reach = (product + far + 1e-9 * (np.abs(product) + far) + 1e-6 >= least[at][:, None]) & (radius >= 0)
                for i, reached in zip(at, reach):
                    out[i] = cells[reached & (cells != first[i])]
        return pd.Series(out)
    return others


def _meetings(rows: DataFrame, cells: DataFrame, visits: DataFrame) -> DataFrame:
    """Queries and data side by side, per block of a cell and block of queries
    that visits it.  Data goes only where its cell is visited."""
    blocks = cells.select("length", "cell", "blocks")
    pairs = (visits.select("length", "cell", "query_block").distinct().join(blocks, ["length", "cell"])
             .select("length", "cell", "query_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    data = (rows.join(blocks, ["length", "cell"]).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
            .join(pairs, ["length", "cell", "block"])
            .select("length", "cell", "block", "query_block", "row", "vec_id", "embedding", F.lit(False).alias("asks"), F.lit(None).cast("long").alias("worst")))
    asked = (visits.join(blocks, ["length", "cell"]).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("length", "cell", "block", "query_block", "row", "vec_id", "embedding", F.lit(True).alias("asks"), "worst"))
    return data.unionByName(asked)


def highest_products(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every vector whose id is
    divisible by ``every``, the ``k`` other vectors with the highest inner
    product of components turned into floor(``scale`` * x), ties to smaller ids.

    Vectors that are NULL or hold NULL or non-finite components, and rows
    without an id, take no part; vectors of different length don't meet.  A
    repeated row is another vector: it is a candidate for its twin, and each
    has its own list.  With fewer than ``k`` others all are returned.
    """
    usual = stored(vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
                   .select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", F.size("embedding").alias("length")), "vectors")
    wanted = min(ANCHORS, 1 + usual.count() // DATA_BLOCK)
    drawn = [r["embedding"] for r in usual.orderBy(F.xxhash64("row"), "row").select("embedding").limit(wanted).collect()]
    anchors = {length: (at.astype(np.int32), whole) for length, at, whole in _by_length(pd.Series(drawn, dtype=object), scale)}

    near = _nearest_anchor(anchors, scale)("embedding")
    rows = stored(usual.withColumn("near", near).select("*", "near.cell", "near.away").drop("near"), "cells")
    cells = stored(rows.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("size"), F.max("away").alias("radius"))
                   .withColumn("blocks", (1 + F.floor(F.col("size") / DATA_BLOCK)).cast("int")), "cell-sizes")
    known = cells.where("cell >= 0").collect()  # at most one per anchor
    sizes, radii = {r["cell"]: r["size"] for r in known}, {r["cell"]: r["radius"] for r in known}

    # blocks of queries hold neighbouring cells, or part of a large one
    asking = rows.where(F.col("vec_id") % every == 0).select(
        "row", "vec_id", "embedding", "length", _first_cell(anchors, sizes, k, scale)("embedding").alias("first"))
    counts = asking.groupBy("length", "first").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("first")) - F.col("n")
    starts = counts.select("length", "first", F.floor(before / QUERY_BLOCK).alias("start"), (1 + F.floor(F.col("n") / QUERY_BLOCK)).alias("parts"))
    queries = stored(asking.join(starts, ["length", "first"]).withColumn(
        "query_block", (F.col("start") + F.pmod(F.xxhash64("row"), F.col("parts"))).cast("int")).drop("start", "parts"), "queries")

    def search(visits: DataFrame) -> DataFrame:
        return _meetings(rows, cells, visits).groupBy("length", "cell", "block", "query_block").applyInPandas(
            lambda rows: _search_blocks(rows, k, scale), "query_row long, query_id long, vec_id long, score long")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    first = stored(best(search(queries.withColumn("cell", F.col("first")).withColumn("worst", F.lit(None).cast("long")))), "first")
    worst = first.where(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").alias("worst"))
    rest = queries.join(worst, "row", "left").withColumn("cell", F.explode(_other_cells(anchors, radii, scale)("embedding", "first", "worst")))
    return best(first.drop("rank").unionByName(search(stored(rest, "visits")))).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of one embedding in a hundred, to judge what a
    faster search over the same vectors would miss."""
    return highest_products(load(spark, folder, "embeddings"))
