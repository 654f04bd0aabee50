"""Distributed positions and per-group top-k.

Positions over a whole relation come from a range-partitioned sort that is
checkpointed (so its partition order is fixed), one count per partition, and
an offset per partition: no task ever holds more than its own partition, and
only one number per partition reaches the driver.

Per-group top-k uses ``row_number`` under a ``<= k`` filter, which Spark
plans with a partial group limit before the shuffle, so even a group that
holds a third of all rows sends only ``k`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``position`` in the given total order."""
    spark = df.sparkSession
    ordered = df.sort(*order).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), _RECORD_BITS)
    counts = sorted((r["pid"], r["k"]) for r in
                    tagged.groupBy(part.alias("pid")).agg(F.count(F.lit(1)).alias("k")).collect())
    offsets, running = [], 0
    for pid, k in counts:
        offsets.append((pid, running))
        running += k
    off = spark.createDataFrame(offsets or [(0, 0)], "pid bigint, offset bigint")
    within = F.col("_mid").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1))
    # one row per partition: the broadcast is bounded by the partition count
    return (tagged.join(F.broadcast(off), part == off["pid"])
            .withColumn(name, (F.col("offset") + within + 1).cast("bigint"))
            .drop("_mid", "pid", "offset"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "position") -> DataFrame:
    """The first ``k`` rows of every group in the given order, with their
    1-based ``position`` in the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k) \
             .withColumn(name, F.col(name).cast("int"))
