"""Labels for nodes that have none, learned from the labels around them.

How often nodes of a label have partners of each label, and in which
direction, is counted over all labelled nodes; a node gets the label that
makes its own partners likeliest.  Labels that keep to themselves and labels
that mostly work with others are both learned this way.  Where a label has few
partners, the sizes of all labels and the share of partners with the same label
fill the gap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.links import distinct_links
from linkrank.session import stored

# What is known of all labels counts, for each label, as much as so many partners.
BELIEF = 500
# One of so many labelled nodes is kept out of learning to measure it.
FOLDS = 5
# Scores of a node and a label that one task works out.
SCORES_PER_TASK = 1_000_000
# Up to so many labels, what is known of their pairs is sent to every task.
FEW_LABELS = 1_000


def _partners(edges: DataFrame, known: DataFrame) -> DataFrame:
    """``node, way, near, partners, learned``: number of partners of the label
    ``near`` that a node refers to (``way`` 1) or hears from (-1), and how many
    of them are used for learning when the quality is measured."""
    links = distinct_links(edges).where("src <> dst")
    ends = links.select(F.explode(F.array(
        F.struct(F.lit(1).alias("way"), F.col("src").alias("node"), F.col("dst").alias("partner")),
        F.struct(F.lit(-1).alias("way"), F.col("dst").alias("node"), F.col("src").alias("partner")))).alias("l")).select("l.*")
    labels = known.select(F.col("node").alias("partner"), F.col("label").alias("near"), "held_out")
    return ends.join(labels, "partner").groupBy("node", "way", "near").agg(
        F.count(F.lit(1)).alias("partners"), F.count_if(~F.col("held_out")).alias("learned"))


def _suggest(asked: DataFrame, around: DataFrame, known: DataFrame) -> DataFrame:
    """``node, label, confidence`` for every node of ``asked``.  A node without
    labelled partners gets the commonest label; ties go to the smaller one."""
    sizes = stored(known.groupBy("label").agg(F.count(F.lit(1)).alias("size")), "labels")
    total, commonest, labels = sizes.agg(F.sum("size"), F.min(F.struct((-F.col("size")).alias("size"), "label")), F.count("label")).first()
    if not total:
        return asked.select("node", F.lit("").alias("label"), F.lit(0.0).alias("confidence")).limit(0)

    seen = around.join(known, "node").groupBy("way", "near", "label").agg(F.sum("partners").alias("n"))
    same = sizes.select(F.explode(F.array(F.lit(1), F.lit(-1))).alias("way"), F.col("label").alias("near"), "label", F.lit(0).cast("long").alias("n"))
    pairs = stored(seen.unionByName(same).groupBy("way", "near", "label").agg(F.sum("n").alias("n")), "label-pairs")
    # Share of all partners who have the same label for other reasons than chance.
    alike = F.sum(F.when(F.col("near") == F.col("label"), F.col("n")).otherwise(0))
    by_chance = sizes.agg(F.sum(F.pow(F.col("size") / total, F.lit(2)))).first()[0]
    alike = pairs.agg((alike + 1) / (F.sum("n") + 2)).first()[0]
    loyal = max(0.0, (alike - by_chance) / (1 - by_chance)) if by_chance < 1 else 0.0
    # What a pair of labels adds to the chance that labels never seen together have.
    apart = BELIEF * (1 - loyal) / 2 * F.col("size") / total
    expected = apart + F.when(F.col("near") == F.col("label"), BELIEF * loyal / 2).otherwise(0.0)
    lifts = pairs.join(sizes.select(F.col("label").alias("near"), "size"), "near").select(
        "way", "near", "label", F.ln((F.col("n") + expected) / apart).alias("lift"))
    bases = pairs.groupBy("label").agg(F.ln(F.sum("n") + BELIEF).alias("spread")).join(sizes, "label").select(
        "label", "spread", F.ln(F.col("size") / total).alias("base"))

    # Every node is scored for every label, so the nodes are dealt over tasks by
    # the number of scores and stay there.
    own = stored(around.join(asked.select("node"), "node", "left_semi"), "partners-of-asked")
    tasks = max(own.sparkSession.sparkContext.defaultParallelism, math.ceil(own.select("node").distinct().count() * labels / SCORES_PER_TASK))
    if labels <= FEW_LABELS:
        lifts, bases = F.broadcast(lifts), F.broadcast(bases)
    dealt = own.repartition(tasks, "node").withColumn("all_partners", F.sum("partners").over(Window.partitionBy("node")))
    lifted = dealt.join(lifts, ["way", "near"]).groupBy("node", "label").agg(
        F.sum(F.col("partners") * F.col("lift")).alias("lift"), F.max("all_partners").alias("all_partners"))
    scores = lifted.join(bases, "label").select(
        "node", "label", F.round(F.col("base") + F.col("lift") - F.col("all_partners") * F.col("spread"), 9).alias("score"))
    highest = F.max("score").over(Window.partitionBy("node"))
    best = scores.withColumn("chance", F.exp(F.col("score") - highest)).groupBy("node").agg(
        F.min(F.struct((-F.col("score")).alias("score"), "label"))["label"].alias("label"), (1 / F.sum("chance")).alias("confidence"))
    return asked.select("node").join(best, "node", "left").select(
        "node", F.coalesce("label", F.lit(commonest["label"])).alias("label"),
        F.coalesce("confidence", F.lit(-commonest["size"] / total)).alias("confidence"))


def infer_labels(edges: DataFrame, known: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Suggested labels ``node, label, confidence`` for the nodes of ``asked``,
    and one row that says how good such suggestions are.

    ``known`` has one row ``node, label`` per labelled node.  Repeated edges
    count once; self-loops and edges with a NULL end not at all.  Without
    labelled nodes there are no suggestions.  The quality row has the number
    of labelled nodes ``held_out`` of learning, the share of them that gets
    its own label back (``right``), and the share that would if all got the
    commonest label (``commonest``); both are NULL if none was held out.
    """
    known = stored(known.where("node is not null and label is not null").select(
        "node", "label", (F.crc32("node") % FOLDS == 0).alias("held_out")), "labelled")
    around = stored(_partners(edges, known), "partners")
    suggestions = _suggest(asked, around.drop("learned"), known.drop("held_out"))

    learned = around.where("learned > 0").select("node", "way", "near", F.col("learned").alias("partners"))
    learning = known.where("not held_out").select("node", "label")
    linked = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    tested = known.where("held_out").join(linked, "node", "left_semi").select("node", F.col("label").alias("own"))
    sizes = learning.groupBy("label").agg((-F.count(F.lit(1))).alias("size"))
    commonest = sizes.agg(F.min(F.struct("size", "label"))["label"]).first()[0]
    quality = _suggest(tested, learned, learning).join(tested, "node").agg(
        F.count(F.lit(1)).alias("held_out"), F.avg((F.col("label") == F.col("own")).cast("int")).alias("right"),
        F.avg((F.col("own") == F.lit(commonest)).cast("int")).alias("commonest"))
    return suggestions, quality
