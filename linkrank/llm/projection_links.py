"""Near copies among vectors by counting collisions of projections.

All vectors of a label are projected onto the same random directions.  A
linked pair lies within a known distance, so on each direction it falls into
one window with a known probability, far more often than an unrelated pair.
Pairs that share too few windows for a link are dropped; the count asked for
is the largest that still keeps the wanted share of the weakest links.  The
others are compared by their cosine in double precision.

The vectors of a large label are dealt over the cells of anchors drawn from it.
Projected onto the line between two anchors, the ends of a link lie at most the
largest linked distance apart, so one of them is within half of it of the border
between their cells.  Vectors that close to a border also visit the cell beyond;
no others need to travel.

Within a cell vectors are sorted by their first projection, so that a run of
neighbours is only held against the stretch of vectors within reach.  Equal
vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.tables import stored
from linkrank.tables import load

DIRECTIONS = 32
# Vectors per anchor, and the most anchors: every task holds all of them.
CELL, ANCHORS = 1024, 2048
# Vectors of a larger cell are compared in pairs of parts of about this many.
PART = 2048
RUN = 256


def usable(vector: str) -> Column:
    """True for a vector without NULL or non-finite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def collisions_needed(window: float, recall: float, directions: int = DIRECTIONS) -> int:
    """Windows that a pair must share, out of ``directions``, for ``recall`` of
    the pairs at the largest linked distance to pass.  ``window`` is in units
    of that distance."""
    hit, passed = erf(window / sqrt(2)), 0.0
    for count in range(directions, -1, -1):
        passed += comb(directions, count) * hit ** count * (1 - hit) ** (directions - count)
        if passed >= recall:
            return count
    return 0


def _link_parts(left: np.ndarray, right: np.ndarray, least: float, recall: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of linked unit vectors, run by run of the left side."""
    reach, step = sqrt(2 - 2 * least), 0.05
    directions = np.random.default_rng(7).standard_normal((left.shape[1], DIRECTIONS))
    directions[:, 0] /= np.linalg.norm(directions[:, 0])  # so that no linked pair is farther apart than reach
    a, b = left @ directions, right @ directions
    by_first = np.argsort(b[:, 0])
    b, order = b[by_first], np.argsort(a[:, 0])
    cells = [np.clip(np.rint(x / step), -127, 127).astype(np.int8).T.copy() for x in (a, b)]
    width = int(np.ceil(1.5 * reach / step)) + 1
    needed = collisions_needed(1.5, recall, DIRECTIONS - 1)
    for run in np.array_split(order, max(1, len(order) // RUN)):
        low, high = np.searchsorted(b[:, 0], [a[run[0], 0] - reach - 1e-9, a[run[-1], 0] + reach + 1e-9])
        if low == high:
            continue
        shared = np.zeros((len(run), high - low), np.uint8)
        for one, other in zip(cells[0][1:], cells[1][1:]):
            apart = one[run][:, None] - other[None, low:high] + np.int8(width)
            shared += apart.view(np.uint8) <= 2 * width
        i, j = np.nonzero(shared >= needed)
        for at in range(0, len(i), 1 << 16):
            x, y = run[i[at:at + (1 << 16)]], by_first[low + j[at:at + (1 << 16)]]
            close = np.einsum("ij,ij->i", left[x], right[y]) >= least
            yield x[close], y[close]


def _unit(rows: pd.Series) -> np.ndarray:
    vectors = np.stack([np.asarray(v, np.float64) for v in rows])
    vectors /= np.abs(vectors).max(1, keepdims=True)  # squares of very large or small numbers stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _anchors(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Different directions drawn from each label's vectors, by ``family``."""
    share = min(1 / CELL, ANCHORS / max(1, nodes.count()))
    drawn = nodes.where(F.pmod(F.xxhash64(F.lit("anchor"), "node"), F.lit(1 << 40)) < share * (1 << 40)).select("family", "vector").toPandas()
    anchors = {}
    for family, vectors in drawn.groupby("family")["vector"]:
        points = _unit(vectors)
        anchors[family] = points[[i for i in range(len(points)) if (np.linalg.norm(points[:i] - points[i], axis=1) > 1e-6).all()]]
    return anchors


def _cells(anchors: dict[int, np.ndarray], reach: float):
    """A vector's ``home``, the cell of its nearest anchor, and the cells
    ``near`` it: those whose border is at most half of ``reach`` away."""
    @F.pandas_udf("home int, near array<int>")
    def cells(family: pd.Series, vectors: pd.Series) -> pd.DataFrame:
        home, near = np.zeros(len(family), np.int32), [np.zeros(0, np.int32)] * len(family)
        for name in family.unique():
            if name not in anchors:
                continue
            points, members = anchors[name], np.flatnonzero(family == name)
            apart = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
            np.fill_diagonal(apart, 1)
            for at in np.array_split(members, 1 + len(members) // 1024):
                product = _unit(vectors.iloc[at]) @ points.T if len(at) else np.zeros((0, len(points)))
                home[at] = product.argmax(1)
                close = (product.max(1, keepdims=True) - product) / apart[home[at]] <= reach / 2 + 1e-9
                for i, row in zip(at, close):
                    row[home[i]] = False
                    near[i] = np.flatnonzero(row).astype(np.int32)
        return pd.DataFrame({"home": home, "near": near})
    return cells


def _dealt(nodes: DataFrame, reach: float) -> DataFrame:
    """Every vector in all pairs of parts ``left, right`` that may hold links
    of it, per ``cell``.  A cell's own vectors come in its first parts, its
    visitors in the later ones; visitors don't meet each other."""
    at = _cells(_anchors(nodes), reach)("family", "vector")
    placed = stored(nodes.withColumn("at", at).select("*", "at.home", "at.near").drop("at"), "cells")
    rows = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "near"))).withColumn("own", F.col("cell") == F.col("home"))
    parts = rows.groupBy("family", "cell").agg(
        F.greatest(F.lit(1), F.ceil(F.count_if("own") / PART)).cast("int").alias("own_parts"),
        F.ceil(F.count_if(~F.col("own")) / PART).cast("int").alias("more_parts"))
    salt = F.xxhash64("node")
    return (rows.join(parts, ["family", "cell"])
            .withColumn("part", F.when(F.col("own"), F.pmod(salt, "own_parts")).otherwise(F.col("own_parts") + F.pmod(salt, "more_parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("own_parts") - 1 + F.when(F.col("own"), F.col("more_parts")).otherwise(0))))
            .select("family", "cell", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part", "node", "copies",
                    "vector", "home", F.when(F.col("own"), F.col("near")).alias("near")))


def _visits(rows: pd.DataFrame) -> np.ndarray:
    """Row number and cell, as one number, of all visits that rows make."""
    near = [[] if cells is None else cells for cells in rows["near"]]
    return np.repeat(np.arange(len(rows)), [len(cells) for cells in near]) * (1 << 32) + np.concatenate([np.zeros(0, np.int64), *near]).astype(np.int64)


def _compare(rows: pd.DataFrame, least: float, recall: float) -> pd.DataFrame:
    """Per node its links within these two parts, and a node it is linked to."""
    vectors = _unit(rows["vector"])
    part, copies, node = (rows[c].to_numpy() for c in ("part", "copies", "node"))
    same = rows["left"].iloc[0] == rows["right"].iloc[0]
    sides = [np.flatnonzero(part == rows[side].iloc[0]) for side in ("left", "right")]
    links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    if not all(map(len, sides)):
        return pd.DataFrame({"node": node[:0], "other": node[:0], "links": links[:0]})
    cell, home, visits = rows["cell"].iloc[0], rows["home"].to_numpy().astype(np.int64), _visits(rows)
    for x, y in _link_parts(vectors[sides[0]], vectors[sides[1]], least, recall):
        x, y = sides[0][x], sides[1][y]
        # a pair that also meets in the visitor's cell counts in the first of both
        new = (x != y) & ((home[y] >= cell) | ~np.isin(x * (1 << 32) + home[y], visits))
        x, y = x[new], y[new]
        np.add.at(links, x, copies[y])
        if not same:
            np.add.at(links, y, copies[x])
        for p, q in np.unique(np.stack([root[x], root[y]], 1), axis=0):
            p, q = sorted((root[p], root[q]))
            if p != q:
                root[root == q] = p
    found = links > 0
    return pd.DataFrame({"node": node[found], "other": node[root[found]], "links": links[found]})


def link_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.999) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Vectors of one label link when their cosine is at least ``least``.  Of the
    links at exactly that cosine the share ``recall`` is found, of closer ones
    more; no pair below it links.  ``component_id`` is the smallest id that
    links lead to, ``kept`` marks its row.  Vectors that are NULL, zero or hold
    NULL or non-finite components, and those without a label, link with
    nothing; so do vectors of different length.  Repeated rows are vectors of
    their own.  Rows without an id link but name no component.
    """
    zero = ~F.exists("embedding", lambda x: x != 0)
    part_of = usable("embedding") & F.col("label").isNotNull() & ~F.coalesce(zero, F.lit(True))
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "node", F.when(part_of, F.xxhash64("label", F.transform("embedding", lambda x: x + F.lit(0.0)))))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("vector")).withColumn("family", F.xxhash64("label", F.size("vector"))).drop("label"), "vectors")
    found = stored(_dealt(nodes, sqrt(2 - 2 * least)).groupBy("family", "cell", "left", "right").applyInPandas(
        lambda rows: _compare(rows, least, recall), "node long, other long, links long"), "found")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = nodes.select("node", "smallest", "copies").join(reached, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    known = named.join(names, "root").join(counts, "node", "left").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings within each label, to keep one of each."""
    return link_vectors(load(spark, folder, "embeddings"))
