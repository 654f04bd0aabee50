"""Column expressions shared by the operators; all are Spark built-ins."""

from linkrank.functions.text import (
    double_text,
    naive_fields,
    quoted_fields,
    strip_quotes,
    text_length,
)
from linkrank.functions.ordering import near_rank_key, rank_order

__all__ = [
    "double_text",
    "naive_fields",
    "quoted_fields",
    "strip_quotes",
    "text_length",
    "near_rank_key",
    "rank_order",
]
