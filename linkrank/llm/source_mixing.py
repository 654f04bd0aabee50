"""Mixing the documents of many sources to target weights.

Weighted fair queueing: each source serves its documents in a shuffled order,
again from the start when it runs out, and every served document gets a
virtual finish time, the source's words served so far divided by the source's
target.  Sorting all documents by that time interleaves the sources in
proportion to their targets at every point of the mix, and all sources reach
their target at time 1, where the mix has used up its budget and ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import WORD, documents

# Each source's shuffled order is cut into this many stretches, whose sums
# are added up first, so that no task serves a whole source.
STRETCHES = 4096
MAX_PASSES = 3
# A source may exceed its target by this share to serve its last document whole.
EXCESS = 0.01


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share
    the words of all sources by weight.  A target stops at ``MAX_PASSES`` times
    the source's words and the others share what is left over.  The table has
    one row per source, which one task orders.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    most = F.col("source_size") * float(MAX_PASSES)
    weighed = sizes.withColumn("_w", F.get(cycle, turn)).withColumn("_full_at", most / F.col("_w"))
    # Sources fill up in this order as the level (words per weight) rises.
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    still = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("_w").over(still)
    levels = weighed.withColumn("_level", level)
    final = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_level"))).over(everyone)["_level"]
    return levels.select("source", "source_size", F.least(most, F.coalesce(final, F.lit(0.0)) * F.col("_w")).alias("target"))


def mix(docs: DataFrame, size: Column, identity: list[Column], seed: int = 0) -> DataFrame:
    """``docs`` with the words the mix takes of each document.

    Adds ``size`` (NULL counts as 0), ``source_size``, ``target``, ``taken``
    and ``served`` (the source's words before the document in one pass);
    columns of these names are replaced.  ``taken`` counts repeats and adds up
    to the source's rounded target or up to ``EXCESS`` more: the document being
    served at time 1 is taken whole if that is enough for it, and gives only
    its first words if it is too large.  The shuffled order follows from
    ``identity`` and ``seed`` alone, so reruns agree.  NULL is a source like any
    other, an empty document takes nothing, an empty table stays empty.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "served").select(
        "*", F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), *identity).alias("_draw"))
    docs = docs.withColumn("_stretch", F.pmod("_draw", F.lit(STRETCHES)).cast("int"))
    stretches = docs.groupBy("source", "_stretch").agg(F.sum("size").alias("_words"))
    so_far = Window.partitionBy("source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(stretches.groupBy("source").agg(F.sum("_words").alias("source_size")))
    starts = (stretches.withColumn("_start", F.coalesce(F.sum("_words").over(so_far), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
              .select(F.col("source").alias("_of"), F.col("_stretch").alias("_in"), "_start", "source_size", "target"))
    order = Window.partitionBy("source", "_stretch").orderBy("_draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    served = docs.withColumn("_before", F.coalesce(F.sum("size").over(order), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_stretch") == F.col("_in")))
    served = served.withColumn("served", F.col("_start") + F.col("_before"))
    taken = sum((_taken(n) for n in range(1, MAX_PASSES)), _taken(0))
    return served.withColumn("taken", taken).drop("_draw", "_stretch", "_before", "_start", "_of", "_in")


def _pass_whole(earlier_passes: Column) -> Column:
    """Whether a pass over the source serves a document: the last one is served
    if that ends nearer to the target than leaving it out."""
    left = F.round("target").cast("bigint") - F.col("served") - F.col("source_size") * earlier_passes
    return (F.col("size") > 0) & (left > 0) & (2 * left >= F.col("size"))


def _taken(earlier_passes: Column | int) -> Column:
    """Words that one pass over the source takes of a document."""
    start = F.col("served") + F.col("source_size") * earlier_passes
    left = F.greatest(F.round("target").cast("bigint") - start, F.lit(0))
    whole = (left > 0) & (F.col("size") - left <= F.col("target") * EXCESS)
    return F.when(whole, F.col("size")).otherwise(F.least(left, F.col("size")))


def finish_time(earlier_passes: Column | int = 0) -> Column:
    """Virtual time at which a pass has served a document to its end."""
    words = F.col("served") + F.col("size") + F.col("source_size") * earlier_passes
    return words / F.when(F.col("target") > 0, F.col("target"))


def mixed_corpus(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs`` in the order in which they are served,
    each as often as passes over its source reach it.

    Texts stay whole, so a source ends off its target by half of its last
    document at most; documents without words are left out.  Columns may have
    any names, and keep their values.
    """
    packed = docs.select(F.struct(*docs.columns).alias("_row"), "source")
    text = F.col("_row.text")
    mixed = mix(packed, F.regexp_count(text, F.lit(WORD)), [F.col("_row.doc_id"), text], seed)
    passes = mixed.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)))).where(_pass_whole(F.col("_pass")))
    return passes.sort(finish_time(F.col("_pass")), F.col("_row.doc_id")).select("_row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a balanced training mix takes of every document, in the
    order in which the mix first serves them."""
    docs = documents(spark, folder).select(
        "doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("_n"), F.xxhash64("text").alias("_text"))
    mixed = mix(docs, F.col("_n"), [F.col("doc_id"), F.col("_text")])
    return (mixed.withColumn("finish_time", finish_time()).sort("finish_time", "doc_id")
            .select("doc_id", "size", "source_size", "target", "taken", "source", "finish_time"))
