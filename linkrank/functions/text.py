"""String expressions: field splitting, quote handling, lengths, number text.

Everything here compiles to JVM expressions, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null marker that never occurs in registry text.  With it, the CSV parser
# keeps a quoted empty field ("") as '' and reads only a bare empty field as
# NULL, which is how the registry distinguishes the two.
_NEVER_NULL_TOKEN = "\u0001"


def text_length(col: Column | str) -> Column:
    """Length in Unicode code points; NULL for a NULL or empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.char_length(c), F.lit(0)).cast("int")


def strip_quotes(col: Column) -> Column:
    """Remove every double-quote character."""
    return F.replace(col, F.lit('"'), F.lit(""))


def naive_fields(line: Column | str) -> Column:
    """Split on every comma, ignoring quotes (the simple registry split)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, ",", -1)


def naive_field(pieces: Column, k: int) -> Column:
    """Field ``k`` (from 1) of a comma split: NULL when absent or empty,
    otherwise the piece with all double quotes removed."""
    piece = F.get(pieces, k - 1)
    return F.when(piece == "", F.lit(None).cast("string")).otherwise(strip_quotes(piece))


def quoted_fields(line: Column | str, n_fields: int) -> Column:
    """Quote-aware parse of a comma-separated line into a struct of
    ``f1 .. f<n_fields>`` strings.

    Commas inside double quotes do not split; a quoted field loses its
    enclosing quotes (a quoted empty field is ''); a bare empty field is NULL;
    missing trailing fields are NULL and extra ones are dropped.
    """
    c = F.col(line) if isinstance(line, str) else line
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(1, n_fields + 1)])
    return F.from_csv(
        c,
        schema.simpleString(),
        {
            "sep": ",",
            "quote": '"',
            "escape": '"',
            "nullValue": _NEVER_NULL_TOKEN,
            "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        },
    )


def double_text(col: Column | str) -> Column:
    """A double as the JVM writes it: the shortest digits that read back to
    the same value, plain from 0.001 up to below 10^7 and otherwise in the
    ``1.25E-4`` form.  NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double").cast("string")


def trimmed_id(col: Column) -> Column:
    """An id without white space of any kind around it and without one
    trailing ``.0``, as spreadsheets add it to numbers."""
    bare = F.regexp_replace(col, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.regexp_replace(bare, r"\.0\z", "")


def provider_id_is_valid(col: Column) -> Column:
    """Whether an id has ten digits and passes its check: every second digit
    is doubled, from the first on, and the digits of all results and the 24
    that stand for the ids' common prefix add up to a multiple of ten."""
    digits = [F.ascii(F.substring(col, place, 1)) - F.lit(48) for place in range(1, 11)]
    total = sum((d * 2 - F.when(d > 4, 9).otherwise(0) if place % 2 == 0 else d for place, d in enumerate(digits)), F.lit(24))
    return col.rlike(r"\A[0-9]{10}\z") & (total % 10 == 0)
