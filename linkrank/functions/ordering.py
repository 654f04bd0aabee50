"""Ordering keys for ranks.

Two runs of the same rank computation can differ in the last bits of a
double, because the order of floating-point additions inside a distributed
sum is not fixed.  Ranks that agree to a relative 1e-9 are treated as equal
when ordering, so that ties fall to the node id instead of to rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_DIGITS = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def near_rank_key(col: Column | str) -> Column:
    """A sortable key, equal for non-negative doubles that agree to about
    1e-9 relative: (decimal exponent, mantissa rounded to 9 places).

    Equal keys come only from equal rounded mantissas, so the key is exact
    for identical values and stable under last-bit noise.  NULL stays NULL.
    """
    c = _col(col)
    exponent = F.when(c == 0, F.lit(0)).otherwise(F.floor(F.log10(F.abs(c))))
    mantissa = F.when(c == 0, F.lit(0.0)).otherwise(c / F.pow(F.lit(10.0), exponent))
    rounded = F.round(mantissa, RELATIVE_DIGITS)
    # a mantissa that rounds up to 10 moves to the next exponent
    carry = F.abs(rounded) >= 10.0
    exponent = F.when(carry, exponent + 1).otherwise(exponent)
    rounded = F.when(carry, F.round(rounded / 10.0, RELATIVE_DIGITS)).otherwise(rounded)
    return F.when(c.isNull(), F.lit(None)).otherwise(
        F.struct(exponent.cast("bigint").alias("exp"), rounded.alias("mantissa")))


def rank_order(rank_col: Column | str = "rank", *ties: Column) -> list[Column]:
    """Sort expressions: rank descending with NULLs last, then the given tie
    columns (already carrying their own direction and NULL placement)."""
    return [near_rank_key(rank_col).desc_nulls_last(), *ties]
