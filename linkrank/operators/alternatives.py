"""Providers that could stand in for each other: same specialty, most shared
referrers.

A referrer brings together all providers of one specialty that it refers to,
and the pairs among them grow with the square of their number.  Lists up to
``LISTED`` providers are paired; beyond that a referrer is *hot* for the
specialty, and its providers are compared by the hot referrers they have, all
providers with the same ones at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.ordering import top_k_per_group
from linkrank.session import stored

LISTED = 128


def _pairs(lists: DataFrame) -> DataFrame:
    """``npi, other, shared``: all pairs within lists of bounded length, each
    once, the smaller id first."""
    own = lists.groupBy("code", "referrer").agg(F.collect_list("npi").alias("others"))
    pairs = own.select("others", F.explode("others").alias("npi")).select("npi", F.explode("others").alias("other"))
    return pairs.where("npi < other").groupBy("npi", "other").agg(F.count(F.lit(1)).alias("shared"))


def _by_hot_referrers(signed: DataFrame, k: int) -> DataFrame:
    """``npi, other, shared``: for every provider the ``k`` others that share
    the most hot referrers, from ``npi, code, hot``.

    Providers with the same hot referrers have the same best others, apart from
    themselves, so these are found once per distinct set.  Of each set only
    the first ``k + 1`` members can be among them.
    """
    members = top_k_per_group(signed, ["code", "hot"], [F.col("npi")], k + 1)
    sets = stored(members.groupBy("code", "hot").agg(F.collect_list("npi").alias("members"))
                  .withColumn("set", F.monotonically_increasing_id()), "referrer-sets")
    has = sets.select("set", "code", F.explode("hot").alias("referrer"))
    meeting = has.join(has.withColumnRenamed("set", "other_set"), ["code", "referrer"]).groupBy("set", "other_set").agg(
        F.count(F.lit(1)).alias("shared"))
    others = meeting.join(sets.select(F.col("set").alias("other_set"), F.explode("members").alias("other")), "other_set")
    best = top_k_per_group(others, ["set"], [F.desc("shared"), F.col("other")], k + 1)
    best = best.groupBy("set").agg(F.collect_list(F.struct("other", "shared")).alias("best"))
    own = signed.join(sets.select("code", "hot", "set"), ["code", "hot"]).join(best, "set")
    return own.select("npi", F.explode("best").alias("b")).select("npi", "b.other", "b.shared").where("npi <> other")


def alternative_providers(providers: DataFrame, edges: DataFrame, k: int = 10, listed: int = LISTED) -> DataFrame:
    """``npi, alternative, shared, position``: for every provider the ``k``
    others of the same code with the most common referrers, ties by id.

    ``providers`` has one row per ``npi`` with its ``code``; a provider's
    referrers are the distinct non-null sources of the edges towards it.

    The result is exact.  Another provider is either paired with this one by a
    list, and then counted in full, or shares hot referrers only; of the
    latter, each beyond the first ``k`` is beaten by those before it, whose
    full count can only be higher.
    """
    referrers = edges.where("src is not null").select(F.col("dst").alias("npi"), F.col("src").alias("referrer")).distinct()
    lists = stored(referrers.join(providers, "npi"), "referrers")
    lengths = lists.groupBy("code", "referrer").agg(F.count(F.lit(1)).alias("length"))
    # Numbers in place of ids keep the sets of hot referrers small.
    hot = stored(lengths.where(F.col("length") > listed).select("code", "referrer", F.monotonically_increasing_id().alias("number")), "hot-referrers")
    pairs = _pairs(lists.join(hot, ["code", "referrer"], "left_anti"))
    some_hot = not hot.isEmpty()
    if some_hot:
        signed = stored(lists.join(hot, ["code", "referrer"]).groupBy("code", "npi").agg(
            F.array_sort(F.collect_set("number")).alias("hot")), "hot-referrers-of")
        both = F.size(F.array_intersect("hot", "other_hot"))
        pairs = (pairs.join(signed.select("npi", "hot"), "npi", "left")
                 .join(signed.select(F.col("npi").alias("other"), F.col("hot").alias("other_hot")), "other", "left")
                 .select("npi", "other", (F.col("shared") + F.when(both > 0, both).otherwise(0)).alias("shared")))
    ways = F.array(F.struct("npi", "other"), F.struct(F.col("other").alias("npi"), F.col("npi").alias("other")))
    order = [F.desc("shared"), F.col("other")]
    best = top_k_per_group(pairs.select(F.explode(ways).alias("way"), "shared").select("way.*", "shared"), ["npi"], order, k)
    if some_hot:
        # A pair that others beat here is beaten by them below too, where its count can only be lower.
        both_kinds = best.drop("position").unionByName(_by_hot_referrers(signed, k)).groupBy("npi", "other").agg(F.max("shared").alias("shared"))
        best = top_k_per_group(both_kinds, ["npi"], order, k)
    return best.select("npi", F.col("other").alias("alternative"), "shared", "position")
