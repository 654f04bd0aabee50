"""Graph operators over an edge list.

An edge list is any DataFrame with a source and a target column; the graph is
a directed multigraph, so repeated rows and self-loops are real edges.  Ids
are compared exactly as stored.  Column names default to ``src`` / ``dst``
and can be changed, so the same operators serve the reversed reading of an
edge file.

Every aggregate here is an ordinary ``groupBy``: Spark aggregates each map
task's rows before the shuffle, so a hub node that receives a tenth of all
edges costs one partial row per task, not a tenth of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The number of ids a top set is allowed to hold before it is joined as a
# broadcast; larger sets go through an ordinary shuffle join.
BROADCAST_ROW_LIMIT = 2_000_000


def adjacency(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per distinct source (NULL sources form one row) with the list
    of its targets, one element per edge row: repeats, self-loops and NULL
    targets kept.  Element order is not defined.

    The list of one source is built in one task, so a source with a huge
    fan-out makes one wide row; ranking never uses this form (it works on
    the link table of :mod:`linkrank.operators.ranking`).
    """
    return (edges.groupBy(F.col(src).alias("node"))
            # wrapping in a struct keeps NULL targets, which collect_list drops
            .agg(F.collect_list(F.struct(F.col(dst).alias("t"))).alias("_ts"))
            .select("node", F.col("_ts.t").alias("neighbors")))


def count_sources(edges: DataFrame, src: str = "src") -> DataFrame:
    """One row: the exact number of distinct non-null sources."""
    return edges.agg(F.count_distinct(F.col(src)).alias("n"))


def in_degree(edges: DataFrame, dst: str = "dst") -> DataFrame:
    """Edge rows per non-null target (not distinct sources, not a volume)."""
    return (edges.where(F.col(dst).isNotNull())
            .groupBy(F.col(dst).alias("node"))
            .agg(F.count(F.lit(1)).alias("in_degree")))


def out_degree(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Non-null targets per source; NULL sources form one row, and a source
    whose targets are all NULL has out-degree 0."""
    return (edges.groupBy(F.col(src).alias("node"))
            .agg(F.count(F.col(dst)).alias("out_degree")))


def top_by_degree(edges: DataFrame, n: int = 5000, dst: str = "dst") -> DataFrame:
    """The ``n`` targets with the most edge rows, ties by id ascending.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``:
    each task keeps its own best ``n`` and only those reach the final merge.
    """
    return (in_degree(edges, dst)
            .orderBy(F.col("in_degree").desc(), F.col("node").asc_nulls_last())
            .limit(n))


def _node_set(nodes: DataFrame, col: str, bounded: int | None) -> DataFrame:
    ids = nodes.select(F.col(col).alias("_id")).where(F.col("_id").isNotNull())
    if bounded is not None and bounded <= BROADCAST_ROW_LIMIT:
        return F.broadcast(ids)
    return ids


def edges_into(edges: DataFrame, nodes: DataFrame, node_col: str = "node",
               src: str = "src", dst: str = "dst", bounded: int | None = None) -> DataFrame:
    """Edge rows whose target is in a node set (a semi-join; the set's
    duplicates do not multiply rows).  ``bounded`` is a proven upper bound on
    the set's size, such as the ``n`` of a top-n set; only then is the set
    broadcast."""
    ids = _node_set(nodes, node_col, bounded)
    return (edges.join(ids, F.col(dst) == ids["_id"], "left_semi")
            .select(F.col(dst).alias("dst"), F.col(src).alias("src")))


def induced_subgraph(edges: DataFrame, nodes: DataFrame, node_col: str = "node",
                     src: str = "src", dst: str = "dst", bounded: int | None = None) -> DataFrame:
    """Edge rows with both ends in a node set; repeats and self-loops stay."""
    ids = _node_set(nodes, node_col, bounded)
    into = edges_into(edges, nodes, node_col, src, dst, bounded)
    return into.join(ids, into["src"] == ids["_id"], "left_semi")


def dangling_targets(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Targets that never occur as a source, with their in-degree.  They get
    no rank row, so rank sent to them is lost."""
    return endpoint_counts(edges, src, dst).where("as_src = 0").select("node", F.col("as_dst").alias("in_degree"))


def endpoint_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per non-null id occurring as target or source: how many edge
    rows have it as ``dst`` (``as_dst``) and as ``src`` (``as_src``).

    Both ends are unpivoted into one column and counted in a single
    aggregation, so each edge row is read once and shuffled once.
    """
    ends = edges.select(F.explode(F.array(
        F.struct(F.col(dst).alias("node"), F.lit(1).alias("d"), F.lit(0).alias("s")),
        F.struct(F.col(src).alias("node"), F.lit(0).alias("d"), F.lit(1).alias("s")),
    )).alias("e")).select("e.*").where(F.col("node").isNotNull())
    return ends.groupBy("node").agg(F.sum("d").cast("bigint").alias("as_dst"),
                                    F.sum("s").cast("bigint").alias("as_src"))
