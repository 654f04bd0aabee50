"""End-to-end pipelines: the provider report, the popular subgraph and the
flagship ranking job.

The report joins ranks to the registry and the taxonomy *before* its top-n
limit, so providers that cannot be named never take a place in the report;
the subgraph takes its top-n set *before* joining, so its edges ignore the
registry.  The top-n sort runs as ``TakeOrderedAndProject``: every task keeps
its own best ``n`` rows, so the final merge sees ``n`` rows per task instead
of the whole relation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ordering import near_rank_key
from linkrank.operators import graph as G
from linkrank.operators import providers as P
from linkrank.operators import ranking as R
from linkrank.sources import text as io

REPORT_COLUMNS = ["npi", "org_name", "name", "city", "state", "rank", "taxonomy_code"]


def report_order() -> list:
    """Rank descending (NULL last, 1e-9 relative ties), then npi, then the
    remaining report columns ascending."""
    return [near_rank_key("rank").desc_nulls_last(), F.col("npi").asc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in ("org_name", "name", "city", "state", "taxonomy_code")],
            F.col("rank").desc_nulls_last()]


def named_ranks(ranks: DataFrame, providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every (rank row, registry row, taxonomy row) match as report columns.

    ``providers`` has the eight cleaned registry fields.  Unknown ids and
    unknown codes drop out; repeated registry rows or codes repeat rows.
    """
    named = P.provider_names(providers)
    joined = P.attach_taxonomy(P.attach_providers(ranks.where(F.col("node").isNotNull()), named),
                               taxonomy.select("code"))
    return joined.select(*REPORT_COLUMNS)


def provider_report(ranks: DataFrame, providers: DataFrame, taxonomy: DataFrame,
                    top_n: int = 750) -> DataFrame:
    """The ``top_n`` best named ranks, in report order."""
    return named_ranks(ranks, providers, taxonomy).orderBy(*report_order()).limit(top_n)


def ordered_report(report: DataFrame) -> DataFrame:
    """A report with its 1-based ``position`` in report order (the report
    is at most ``top_n`` rows, so a single ordered window is bounded)."""
    from pyspark.sql import Window
    w = Window.orderBy(*report_order())
    return report.withColumn("position", F.row_number().over(w).cast("int"))


@dataclass
class Subgraph:
    top: DataFrame
    edges: DataFrame
    labels: DataFrame

    def release(self) -> None:
        self.top.unpersist()


def popular_subgraph(edges: DataFrame, providers: DataFrame, taxonomy: DataFrame,
                     n: int = 5000) -> Subgraph:
    """The edges among the ``n`` most-referred-to nodes, and the
    ``(npi, last_name)`` labels of those nodes found in the registry with a
    known code.  The top set is computed once and persisted, since both
    outputs use it; it has at most ``n`` rows, which bounds its broadcast."""
    top = G.top_by_degree(edges, n).persist(StorageLevel.MEMORY_AND_DISK)
    sub = G.induced_subgraph(edges, top, bounded=n)
    ids = top.select(F.col("node"))
    labelled = P.attach_taxonomy(P.attach_providers(F.broadcast(ids), providers), taxonomy.select("code"))
    labels = labelled.select("npi", "last_name")
    return Subgraph(top=top, edges=sub, labels=labels)


@dataclass
class RankingJob:
    run: R.RankRun
    report: DataFrame
    report_path: str


def rank_providers(spark: SparkSession, edges: DataFrame, registry: DataFrame, taxonomy: DataFrame,
                   output_path: str, *, damping: float = R.DAMPING, tol: float = R.TOLERANCE,
                   max_iter: int = R.MAX_ITER, top_n: int = 750, quoted: bool = False,
                   run_dir: str | None = None) -> RankingJob:
    """Rank, name and report providers.

    ``edges`` has ``dst, src``; ``registry`` raw lines (``line``,
    ``source_file``); ``taxonomy`` the code list.  Per-step snapshots, the
    one-row largest changes and the node count go to ``run_dir`` (a fresh
    folder under the checkpoint directory by default); the report is written
    to ``output_path`` as headerless tab-separated text, replacing it.
    """
    run = R.pagerank(spark, edges, damping=damping, tol=tol, max_iter=max_iter, run_dir=run_dir)
    clean = P.clean_providers_quoted(registry) if quoted else P.clean_providers(registry)
    report = provider_report(run.ranks, clean, taxonomy, top_n)
    report_dir = f"{output_path.rstrip('/')}"
    # computed once: the stored rows feed both the text output and the result
    ordered_report(report).write.parquet(f"{run.run_dir}/report")
    ordered = spark.read.parquet(f"{run.run_dir}/report")
    write_report(ordered, report_dir)
    return RankingJob(run=run, report=ordered.select(*REPORT_COLUMNS), report_path=report_dir)


def write_report(ordered: DataFrame, path: str) -> None:
    """Write a positioned report as headerless tab-separated lines in report
    order.  The report has at most ``top_n`` rows, so one sorted partition
    is bounded."""
    io.write_delimited(ordered.repartition(1).sortWithinPartitions("position").select(*REPORT_COLUMNS), path)


def run_from_files(spark: SparkSession, edges_path: str, registry_path: str, taxonomy_path: str,
                   output_path: str, *, damping: float = R.DAMPING, tol: float = R.TOLERANCE,
                   max_iter: int = R.MAX_ITER, top_n: int = 750, quoted: bool = False,
                   run_dir: str | None = None) -> RankingJob:
    """The flagship job from text inputs: a comma-separated edge file, raw
    registry lines and the tab-separated taxonomy."""
    return rank_providers(spark, io.read_edges(spark, edges_path), io.read_registry(spark, registry_path),
                          io.read_taxonomy(spark, taxonomy_path), output_path, damping=damping, tol=tol,
                          max_iter=max_iter, top_n=top_n, quoted=quoted, run_dir=run_dir)
