"""Typed ingest and key-based merges of the registry and the referral feed.

Merges are expressed as "keep the greatest version per key": a ``max`` over a
struct whose leading fields are the version order.  ``max`` is an ordinary
aggregate, so Spark pre-aggregates it in every map task and a key with very
many versions never gathers its rows in one place.  Because ``max`` is
idempotent, associative and commutative, merging batch by batch gives the
same table as one merge of everything, and re-applying a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.providers import parsed_fields

# Registry positions (from 1) of the typed provider columns.
REGISTRY_COLUMNS = {
    "npi": 1,
    "entity_type": 2,
    "org_name": 5,
    "last_name": 6,
    "first_name": 7,
    "middle_name": 8,
    "city": 31,
    "state": 32,
    "taxonomy_code": 48,
    "enumerated": 37,
    "last_update": 38,
    "deactivated": 40,
}
DATE_COLUMNS = ("enumerated", "last_update", "deactivated")
MIN_FIELDS = 48
# fields parsed for ingest: the last one used is field 48
REGISTRY_WIDTH_FOR_INGEST = 48

CURRENT_PROVIDER_COLUMNS = ["npi", "org_name", "last_name", "first_name", "middle_name", "city",
                            "state", "taxonomy_code", "last_update", "active", "source_file"]


def _date(c):
    return F.when(c == "", F.lit(None).cast("date")).otherwise(F.try_to_date(c, "MM/dd/yyyy"))


def parse_registry(registry: DataFrame, line: str = "line") -> DataFrame:
    """Quote-aware parse of registry lines with a validity verdict.

    Adds ``reason``: NULL for a valid line, else ``blank``, ``short`` (fewer
    than 48 fields) or ``bad_id`` (field 1 is not ten digits, as on a header
    line).  Blank lines are kept here so that they can be quarantined.
    """
    blank = registry.where(F.length(F.col(line)) == 0).select(
        *[F.lit(None).cast("string" if k not in DATE_COLUMNS else "date").alias(k) for k in REGISTRY_COLUMNS],
        F.col(line).alias("line"), "source_file", F.lit("blank").alias("reason"))
    fields = parsed_fields(registry, line, REGISTRY_WIDTH_FOR_INGEST)
    typed = fields.select(
        *[(_date(F.col(f"f{k}")) if name in DATE_COLUMNS else F.col(f"f{k}")).alias(name)
          for name, k in REGISTRY_COLUMNS.items()],
        "line", "source_file",
        F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short"))
         .when(~F.coalesce(F.col("f1").rlike("^[0-9]{10}$"), F.lit(False)), F.lit("bad_id"))
         .alias("reason"))
    return typed.unionByName(blank)


def file_order(source_file) -> "F.Column":
    """The YYYYMMDD date in a registry file name, as a sortable string."""
    return F.regexp_extract(source_file, r"(\d{8})", 1)


PROVIDER_VERSION_COLUMNS = ["npi", "org_name", "last_name", "first_name", "middle_name", "city",
                            "state", "taxonomy_code", "last_update", "deactivated", "source_file", "line"]


def current_providers(valid: DataFrame) -> DataFrame:
    """One row per npi from typed registry rows: the row of the latest file,
    then the latest ``last_update`` (NULL lowest), then the greatest line.

    The result keeps ``deactivated`` and ``line`` besides the current-table
    columns, so it can itself be merged again (see :func:`merge_providers`).
    """
    version = F.struct(
        file_order(F.col("source_file")).alias("_file"),
        F.col("last_update").alias("_upd"),
        *[F.col(c) for c in ["line"] + [c for c in PROVIDER_VERSION_COLUMNS if c not in ("npi", "line")]])
    best = valid.groupBy("npi").agg(F.max(version).alias("v"))
    return best.select(
        "npi", *[F.col(f"v.{c}").alias(c) for c in PROVIDER_VERSION_COLUMNS if c not in ("npi", "line")],
        F.col("v.deactivated").isNull().alias("active"), F.col("v.line").alias("line"))


def merge_providers(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge typed registry rows into a current provider table: present ids
    are updated when the update is newer, new ids are inserted, and
    re-applying rows already merged changes nothing."""
    return current_providers(current.select(*PROVIDER_VERSION_COLUMNS)
                             .unionByName(updates.select(*PROVIDER_VERSION_COLUMNS)))


# The version of a feed row packed into one decimal: received_at in
# microseconds, then qty shifted to be positive, with 0 for a NULL qty.  The
# packing orders exactly as (received_at, qty NULL lowest), and a single
# decimal max runs as a hash aggregate.
_QTY_SPAN = 1 << 33
_QTY_SHIFT = (1 << 31) + 1


def _pack(received_at, qty):
    q = F.coalesce(qty.cast("decimal(38,0)") + F.lit(_QTY_SHIFT), F.lit(0).cast("decimal(38,0)"))
    return F.unix_micros(received_at).cast("decimal(38,0)") * F.lit(_QTY_SPAN) + q


def current_referrals(referrals: DataFrame, keys: tuple = ("dst", "src", "period")) -> DataFrame:
    """One row per exact (dst, src, period), or other ``keys``, with both ends
    non-null: the row with the latest ``received_at``, then the largest ``qty``
    (NULL lowest)."""
    valid = referrals.where(F.col("dst").isNotNull() & F.col("src").isNotNull())
    best = valid.groupBy(*keys).agg(
        F.max(_pack(F.col("received_at"), F.col("qty"))).alias("v"))
    micros = F.floor(F.col("v") / F.lit(_QTY_SPAN))
    q = F.col("v") - micros * F.lit(_QTY_SPAN)
    return best.select(
        *keys,
        F.when(q == 0, F.lit(None)).otherwise(q - F.lit(_QTY_SHIFT)).cast("int").alias("qty"),
        F.timestamp_micros(micros.cast("bigint")).alias("received_at"))


def merge_referrals(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of feed rows into a current pair-month table."""
    cols = ["dst", "src", "qty", "period", "received_at"]
    return current_referrals(current.select(*cols).unionByName(batch.select(*cols)))
