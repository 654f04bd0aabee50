"""Sharding by a weighted hash tree.

Every row descends from the root through a region and a rack to a shard.  At
each level the children draw a number from the row's key and their own name,
scaled by the weight below them, and the smallest draw wins.  A child's draw
depends on nothing but the key, its name and its weight, so a change of
weight moves rows only into or out of the subtrees whose weights changed.  A
shard added in a region of its own therefore takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import documents, stored


@dataclass(frozen=True)
class Leaf:
    """One shard and the path to it."""
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Leaf]:
    """``shards`` equal shards, ``per_rack`` to a rack, ``racks`` to a region."""
    return [Leaf(s // (per_rack * racks), s // per_rack, s) for s in range(shards)]


def _lowest_draw(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the smallest exponential draw of rate ``weight``."""
    if len(weights) == 1:
        return F.lit(next(iter(weights)))
    draws = []
    for child, weight in sorted(weights.items()):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{level}/{child}"), key), 11)
        uniform = (bits + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*draws))["child"]


def _totals(leaves: list[Leaf], level: str) -> dict[int, float]:
    totals: dict[int, float] = {}
    for leaf in leaves:
        if leaf.weight > 0:
            node = getattr(leaf, level)
            totals[node] = totals.get(node, 0.0) + leaf.weight
    return totals


def _choose(df: DataFrame, key: Column, tree: list[Leaf], name: str) -> DataFrame:
    """``df`` with the shard of ``key`` in ``tree`` as the column ``name``."""
    live = [leaf for leaf in tree if leaf.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a positive weight")
    above, parent = f"{name}_region", f"{name}_rack"
    df = df.withColumn(above, _lowest_draw(key, "region", _totals(live, "region")))
    for column, level, over, on in ((parent, "rack", above, "region"), (name, "shard", parent, "rack")):
        choice = F.lit(None).cast("int")
        for node in sorted(_totals(live, on)):
            inside = _totals([leaf for leaf in live if getattr(leaf, on) == node], level)
            choice = F.when(F.col(over) == node, _lowest_draw(key, level, inside)).otherwise(choice)
        df = df.withColumn(column, choice.cast("int"))
    return df.drop(above, parent)


def assign_shards(df: DataFrame, key: str, tree: list[Leaf], grown: list[Leaf] | None = None) -> DataFrame:
    """``df`` with ``shard``, ``slot`` and ``grown_shard``.

    ``shard`` depends only on ``key`` and the tree: rows with equal keys share
    a shard, rows with a NULL key too.  ``slot`` numbers the rows of a shard
    from 0 without gaps.  ``grown_shard`` is the shard in the tree ``grown``
    (NULL without one).  Columns of ``df`` with these names are replaced.  An
    empty table gives an empty result.

    Slots come from one count per shard and input partition, so no task holds
    a whole shard.
    """
    df = df.drop("shard", "slot", "grown_shard")
    df = _choose(df, F.col(key), tree, "shard")
    df = _choose(df, F.col(key), grown, "grown_shard") if grown else df.withColumn("grown_shard", F.lit(None).cast("int"))
    df = stored(df.withColumn("_row", F.monotonically_increasing_id())
                  .withColumn("_part", F.spark_partition_id()), "shards")
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")) - 1
    return (df.withColumn("_within", within).join(offsets, ["shard", "_part"])
              .withColumn("slot", (F.col("_offset") + F.col("_within")).cast("bigint"))
              .drop("_row", "_part", "_within", "_offset"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard of every document among ``shards``, and with one shard more: the
    storage layout of a corpus, and what growing it by one shard would move."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    tree = even_tree(shards)
    own_region = max(leaf.region for leaf in tree) + 1
    placed = assign_shards(docs, "doc_id", tree, [*tree, Leaf(own_region, max(leaf.rack for leaf in tree) + 1, shards)])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
