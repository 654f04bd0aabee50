"""Provider registry operators: field extraction, names and dimension joins.

The registry arrives as raw comma-separated lines with every value in double
quotes.  Two extractions are offered:

* :func:`clean_providers` splits on every comma, ignoring quotes, and then
  deletes the quote characters -- the simple split, under which a comma
  inside a quoted name shifts every later field;
* :func:`clean_providers_quoted` parses quotes properly.

Both keep one row per non-empty line and never trim or change case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import naive_field, naive_fields, quoted_fields, strip_quotes

# Registry field positions (counted from 1) of the columns the reports use.
PROVIDER_FIELDS = {
    "npi": 1,
    "first_name": 7,
    "middle_name": 8,
    "last_name": 6,
    "org_name": 5,
    "city": 31,
    "state": 32,
    "taxonomy_code": 48,
}
PROVIDER_COLUMNS = list(PROVIDER_FIELDS)

# Width of a registry line when split with regard to quotes.
REGISTRY_WIDTH = 52


def _lines(registry: DataFrame, line: str) -> DataFrame:
    return registry.where(F.length(F.col(line)) > 0)


def clean_providers(registry: DataFrame, line: str = "line",
                    keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The eight used fields of each non-empty line, split on every comma.

    Field ``k`` is the k-th comma piece, NULL when the line is shorter or the
    piece is empty, otherwise the piece with all double quotes removed.
    """
    pieces = naive_fields(F.col(line))
    lines = _lines(registry, line).select(pieces.alias("_p"), *keep)
    return lines.select(*[naive_field(F.col("_p"), k).alias(name) for name, k in PROVIDER_FIELDS.items()],
                        *keep)


def parsed_fields(registry: DataFrame, line: str = "line", width: int = REGISTRY_WIDTH,
                  keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Quote-aware parse of each non-empty line into ``f1 .. f<width>``,
    with ``n_fields``, the number of fields the line really has."""
    lines = _lines(registry, line)
    # the field count is the number of separators outside quotes plus one:
    # quotes come in pairs, so remove quoted spans and count what is left
    outside = F.regexp_replace(F.col(line), r'"[^"]*"', "")
    n_fields = (F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1)
    return lines.select(quoted_fields(F.col(line), width).alias("_r"), n_fields.alias("n_fields"),
                        F.col(line).alias("line"), *keep) \
                .select(*[F.col(f"_r.f{i}").alias(f"f{i}") for i in range(1, width + 1)],
                        "n_fields", "line", *keep)


def _unquote_rest(c: Column) -> Column:
    return strip_quotes(c)


def clean_providers_quoted(registry: DataFrame, line: str = "line",
                           keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """The eight used fields with a quote-aware split: commas inside quotes
    do not split, a quoted empty field is '', a bare empty field is NULL, and
    any other double quote character is removed."""
    fields = parsed_fields(registry, line, max(PROVIDER_FIELDS.values()), keep)
    return fields.select(*[_unquote_rest(F.col(f"f{k}")).alias(name) for name, k in PROVIDER_FIELDS.items()],
                         *keep)


def provider_names(providers: DataFrame) -> DataFrame:
    """Upper-case display name ``FIRST MIDDLE LAST``: one space between the
    parts, nothing trimmed, NULL when any part is NULL (so an organisation's
    three empty parts give a name of two spaces)."""
    name = F.concat(F.upper("first_name"), F.lit(" "), F.upper("middle_name"), F.lit(" "),
                    F.upper("last_name"))
    return providers.select("npi", "taxonomy_code", name.alias("name"), "org_name", "city", "state")


def attach_providers(nodes: DataFrame, providers: DataFrame, node_col: str = "node",
                     npi_col: str = "npi") -> DataFrame:
    """Inner join of nodes to registry rows on the exact id; unknown ids drop
    out and ids on several registry rows give several rows."""
    return nodes.join(providers, nodes[node_col] == providers[npi_col], "inner")


def attach_taxonomy(df: DataFrame, taxonomy: DataFrame, code_col: str = "taxonomy_code") -> DataFrame:
    """Inner join to the specialty list on the exact code.

    The list is a reference file of under a thousand codes, which Spark
    broadcasts by itself; should it ever grow large, it is shuffled instead.
    """
    return df.join(taxonomy, df[code_col] == taxonomy["code"], "inner")


def attach_labels(nodes: DataFrame, labels: DataFrame, node_col: str = "node") -> DataFrame:
    """Inner join to an id-to-name list; a node listed twice gives two rows."""
    lab = labels.select(F.col("node").alias("_lnode"), "label")
    return nodes.join(lab, nodes[node_col] == lab["_lnode"], "inner").drop("_lnode")


def taxonomy_classes(taxonomy: DataFrame) -> DataFrame:
    """One classification per code: the smallest when a code is listed with
    several."""
    return taxonomy.groupBy("code").agg(F.min("classification").alias("classification"))
