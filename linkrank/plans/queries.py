"""Named jobs over a data folder.

Each function takes a session and the folder holding the tables (see
:mod:`linkrank.tables`) and returns a DataFrame.  Jobs that also store
outputs (snapshots, reports, quarantines) write them under ``out_dir``,
by default a fresh folder under the cluster's checkpoint directory.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import tables
from linkrank.functions.ordering import near_rank_key
from linkrank.functions.text import text_length as _text_length
from linkrank.operators import graph as G
from linkrank.operators import merge as M
from linkrank.operators import ordering as O
from linkrank.operators import providers as P
from linkrank.operators import ranking as R
from linkrank.plans import reports as REP
from linkrank.session import complete_folders, scratch_dir

TOP_DEGREE = 5000
TOP_REPORT = 750


def output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_dir(spark, label)


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.referrals(spark, base_dir).select("dst", "src")


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.clean_providers(tables.registry_lines(spark, base_dir))


def _ranks(spark: SparkSession, base_dir: str, **kw) -> R.RankRun:
    return R.pagerank(spark, _edges(spark, base_dir), **kw)


# ---------------------------------------------------------------------------
# graph structure


def adjacency(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.adjacency(_edges(spark, base_dir))


def count_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.count_sources(_edges(spark, base_dir))


def in_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.in_degree(_edges(spark, base_dir))


def out_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.out_degree(_edges(spark, base_dir))


def top_by_degree(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.top_by_degree(_edges(spark, base_dir), TOP_DEGREE)


def dangling_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.dangling_targets(_edges(spark, base_dir))


def edges_into(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _edges(spark, base_dir)
    return G.edges_into(e, G.top_by_degree(e, TOP_DEGREE), bounded=TOP_DEGREE)


def _subgraph(spark: SparkSession, base_dir: str) -> REP.Subgraph:
    return REP.popular_subgraph(_edges(spark, base_dir), _clean(spark, base_dir),
                                tables.taxonomy(spark, base_dir), TOP_DEGREE)


def registered_subgraph(spark: SparkSession, base_dir: str) -> DataFrame:
    known = _clean(spark, base_dir).select(F.col("npi").alias("node")).where(F.col("node").isNotNull())
    # the registry grows with the data, so its size is left to the planner
    return G.induced_subgraph(_edges(spark, base_dir), known)


def unknown_endpoints(spark: SparkSession, base_dir: str) -> DataFrame:
    known = _clean(spark, base_dir).select(F.col("npi").alias("node")).where(F.col("node").isNotNull())
    return G.endpoint_counts(_edges(spark, base_dir)).join(known, "node", "left_anti")


def node_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _edges(spark, base_dir)
    ends = e.select(F.explode(F.array(
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("i"), F.lit(0).alias("o")),
        F.struct(F.col("src").alias("node"), F.lit(0).alias("i"),
                 F.col("dst").isNotNull().cast("int").alias("o")))).alias("x")).select("x.*")
    degrees = (ends.where(F.col("node").isNotNull()).groupBy("node")
               .agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree")))
    run = R.pagerank(spark, e)
    known = _clean(spark, base_dir).select(F.col("npi").alias("node")).where(F.col("node").isNotNull()) \
        .distinct().withColumn("registered", F.lit(True))
    return (degrees.join(run.ranks.where(F.col("node").isNotNull()), "node", "left")
            .join(known, "node", "left")
            .select("node", "in_degree", "out_degree", "rank",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered")))


def edge_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    ref = tables.referrals(spark, base_dir)
    due = F.date_add(F.add_months(F.col("period"), 1), 60)
    due_ts = F.make_timestamp(F.year(due), F.month(due), F.dayofmonth(due), F.lit(0), F.lit(0),
                              F.lit(0), F.lit("UTC"))

    def padded(c):
        return F.col(c).startswith(" ") | F.col(c).endswith(" ")

    # equal rows are counted first, then each (dst, src, period) group: a group
    # is restated when its earliest and latest delivery differ
    distinct = ref.groupBy("dst", "src", "period", "qty", "received_at").agg(F.count(F.lit(1)).alias("rows"))
    per_group = distinct.groupBy("dst", "src", "period").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("qty").isNull(), F.col("rows"))).alias("null_qty"),
        F.sum(F.when(F.col("received_at") >= due_ts, F.col("rows"))).alias("late_rows"),
        F.sum(F.col("rows") - 1).alias("repeated_rows"),
        (F.min("received_at") < F.max("received_at")).alias("restated"))

    def total(value, where=None):
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast("bigint")

    rows = F.col("rows")
    return per_group.agg(
        total(rows).alias("rows"),
        total(rows, F.col("dst").isNull()).alias("null_dst"),
        total(rows, F.col("src").isNull()).alias("null_src"),
        total(F.col("null_qty")).alias("null_qty"),
        total(rows, F.col("dst") == F.col("src")).alias("self_loops"),
        total(F.col("repeated_rows")).alias("repeated_rows"),
        F.count_if(F.col("restated") & F.col("dst").isNotNull() & F.col("src").isNotNull()).alias("restated_groups"),
        total(F.col("late_rows")).alias("late_rows"),
        total(rows, F.coalesce(padded("dst"), F.lit(False)) | F.coalesce(padded("src"), F.lit(False))).alias("padded_ids"))


# ---------------------------------------------------------------------------
# registry and taxonomy


def clean_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir)


def clean_providers_quoted(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.clean_providers_quoted(tables.registry_lines(spark, base_dir))


def provider_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.provider_names(_clean(spark, base_dir))


def registry_shift_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose simple comma split disagrees with a quote-aware parse.

    Both parses are column expressions over the same scan of each line, so
    no join is needed to put them side by side.
    """
    lines = tables.registry_lines(spark, base_dir).where(F.length("line") > 0)
    naive = P.clean_providers(lines.select("line", "source_file"), keep=("line", "source_file"))
    both = P.clean_providers_quoted(naive.select(
        "line", "source_file", *[F.col(c).alias(f"n_{c}") for c in P.PROVIDER_COLUMNS]),
        keep=("source_file", *[f"n_{c}" for c in P.PROVIDER_COLUMNS]))
    differing = sum(F.when(F.col(c).eqNullSafe(F.col(f"n_{c}")), 0).otherwise(1) for c in P.PROVIDER_COLUMNS)
    return both.select("npi", "taxonomy_code", F.col("n_taxonomy_code").alias("naive_taxonomy_code"),
                       "source_file", differing.cast("int").alias("fields_differing")) \
               .where(F.col("fields_differing") > 0)


def taxonomy_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    tax = tables.taxonomy(spark, base_dir)
    return (tax.groupBy("code")
            .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("specialty")).alias("specialties"))
            .where(F.col("rows") >= 2))


def attach_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    tax = tables.taxonomy(spark, base_dir)
    return P.attach_taxonomy(_clean(spark, base_dir), tax).select(
        "npi", "taxonomy_code", "type", "classification", "specialty")


def _valid_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.parse_registry(tables.registry_lines(spark, base_dir)).where(F.col("reason").isNull())


INGEST_REGISTRY_COLUMNS = ["npi", "entity_type", "org_name", "last_name", "first_name", "middle_name",
                           "city", "state", "taxonomy_code", "enumerated", "last_update", "deactivated",
                           "source_file"]


def ingest_registry(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quote-aware typed provider rows; headers, blank and short lines go to
    a quarantine with their file and a reason."""
    out = output_folder(spark, out_dir, "ingest-registry")
    # the registry is parsed once and kept for its two outputs
    parsed = M.parse_registry(tables.registry_lines(spark, base_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.where(F.col("reason").isNull()).select(*INGEST_REGISTRY_COLUMNS) \
            .write.mode("overwrite").parquet(f"{out}/providers")
        parsed.where(F.col("reason").isNotNull()).select("source_file", "line", "reason") \
            .write.mode("overwrite").parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    return spark.read.parquet(f"{out}/providers")


def _current_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.current_providers(_valid_registry(spark, base_dir))


def upsert_providers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The provider table below ``out_dir`` with this folder's registry files
    merged in, keyed by npi: known ids are updated, new ones added."""
    out = output_folder(spark, out_dir, "providers")
    merged = merge_into(spark, out, _current_providers(spark, base_dir), M.merge_providers)
    return merged.select(*M.CURRENT_PROVIDER_COLUMNS)


def merge_into(spark: SparkSession, folder: str, rows: DataFrame, merge) -> DataFrame:
    """Merge rows into the newest complete version of the table in ``folder``
    and write the result as the next version, never over the one being read."""
    versions = complete_folders(spark, folder, "version_")
    number = 1
    if versions:
        number = versions[-1][0] + 1
        rows = merge(spark.read.parquet(versions[-1][1]), rows)
    path = f"{folder}/version_{number:06d}"
    rows.write.mode("overwrite").parquet(path)  # what an interrupted merge may have left
    return spark.read.parquet(path)


def deactivated_with_referrals(spark: SparkSession, base_dir: str) -> DataFrame:
    gone = _current_providers(spark, base_dir).where(~F.col("active")).select(F.col("npi").alias("node"))
    ref = tables.referrals(spark, base_dir)
    ends = ref.select(F.explode(F.array(
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("d"), F.lit(0).alias("s"), F.col("period")),
        F.struct(F.col("src").alias("node"), F.lit(0).alias("d"), F.lit(1).alias("s"), F.col("period"))))
        .alias("x")).select("x.*").where(F.col("node").isNotNull())
    # counted per node before the join, so that a frequent node is one row there
    seen = ends.groupBy("node").agg(
        F.sum("d").cast("bigint").alias("as_dst"), F.sum("s").cast("bigint").alias("as_src"),
        F.max("period").alias("last_period"))
    return seen.join(gone, "node", "left_semi").select(F.col("node").alias("npi"), "as_dst", "as_src", "last_period")


def upsert_referrals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "referrals-current")
    merged = merge_into(spark, out, M.current_referrals(tables.referrals(spark, base_dir)), M.merge_referrals)
    return merged.select("dst", "src", "period", "qty", "received_at")


def ingest_referrals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid feed rows (both ends non-null) stored partitioned by period;
    the others go to a quarantine with a reason.  One pass over the feed
    writes both, as the ``status=valid`` and ``status=quarantine`` halves of
    one output; a rerun replaces both."""
    out = output_folder(spark, out_dir, "ingest-referrals")
    ref = tables.referrals(spark, base_dir).select("dst", "src", "qty", "period", "received_at")
    reason = (F.when(F.col("dst").isNull() & F.col("src").isNull(), "null_dst_and_src")
              .when(F.col("dst").isNull(), "null_dst").when(F.col("src").isNull(), "null_src"))
    ref.withColumn("reason", reason) \
       .withColumn("status", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")) \
       .hint("rebalance", "status", "period") \
       .write.mode("overwrite").partitionBy("status", "period").parquet(f"{out}/feed")
    schema = "dst string, src string, qty int, received_at timestamp, reason string, status string, period date"
    return spark.read.schema(schema).parquet(f"{out}/feed").where("status = 'valid'").select(
        "dst", "src", "qty", "period", "received_at")


def _flows(spark: SparkSession, base_dir: str, attr: DataFrame, name: str) -> DataFrame:
    """Pair rows summed by the attribute of each end (``attr``: node, value)."""
    pairs = M.current_referrals(tables.referrals(spark, base_dir))
    a_src = attr.select(F.col("node").alias("src"), F.col("value").alias(f"src_{name}"))
    a_dst = attr.select(F.col("node").alias("dst"), F.col("value").alias(f"dst_{name}"))
    return (pairs.join(a_src, "src", "left").join(a_dst, "dst", "left")
            .groupBy(f"src_{name}", f"dst_{name}")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("qty").cast("bigint").alias("volume")))


def referral_flows_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = _current_providers(spark, base_dir).select(F.col("npi").alias("node"), F.col("state").alias("value"))
    return _flows(spark, base_dir, cur, "state")


def referral_flows_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    classes = P.taxonomy_classes(tables.taxonomy(spark, base_dir))
    cur = _current_providers(spark, base_dir)
    attr = cur.join(classes, cur["taxonomy_code"] == classes["code"], "left") \
        .select(F.col("npi").alias("node"), F.col("classification").alias("value"))
    return _flows(spark, base_dir, attr, "class")


# ---------------------------------------------------------------------------
# saved rank state


def _state(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.rank_state(spark, base_dir)


def rank_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rank_contributions(_state(spark, base_dir))


def inbound_mass(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.inbound_mass(R.rank_contributions(_state(spark, base_dir)))


def rank_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.rank_deltas(_state(spark, base_dir))


def max_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.max_delta(_state(spark, base_dir))


def top_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_ranked(_state(spark, base_dir).select("node", "rank"), TOP_REPORT)


def attach_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    ranks = _state(spark, base_dir).select("node", "rank")
    return P.attach_providers(ranks, _clean(spark, base_dir)).select(
        "node", "rank", "first_name", "middle_name", "last_name", "org_name", "city", "state", "taxonomy_code")


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    ranks = _state(spark, base_dir).select("node", "rank")
    return P.attach_labels(ranks, tables.node_labels(spark, base_dir)).select("node", "rank", "label")


def text_length(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = tables.node_labels(spark, base_dir)
    return labels.select("node", "label", _text_length("label").alias("length"))


def provider_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = output_folder(spark, out_dir, "report")
    ranks = _state(spark, base_dir).select("node", "rank")
    report = REP.provider_report(ranks, _clean(spark, base_dir), tables.taxonomy(spark, base_dir), TOP_REPORT)
    REP.ordered_report(report).write.mode("overwrite").parquet(f"{out}/ordered")
    ordered = spark.read.parquet(f"{out}/ordered")
    REP.write_report(ordered, f"{out}/report")
    return ordered.select(*REP.REPORT_COLUMNS)


def resume_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish a run from the saved snapshot taken after step 1.  Further
    snapshots and one-row changes go to a new folder, never over the one
    being read."""
    out = output_folder(spark, out_dir, "resume")
    run = R.continue_ranking(spark, _state(spark, base_dir), done_steps=1, run_dir=out)
    return run.ranks.withColumn("last_step", F.lit(run.last_step).cast("int"))


# ---------------------------------------------------------------------------
# ranking runs over the referral graph


def initial_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.initial_ranks(_edges(spark, base_dir))


def pagerank_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ranks(spark, base_dir).ranks


def convergence_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ranks(spark, base_dir).history_frame().select("iteration", "max_delta", "status")


def rank_mass_by_step(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ranks(spark, base_dir).mass_frame()


def null_rank_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _ranks(spark, base_dir)
    return run.state.where(F.col("node").isNotNull() & F.col("rank").isNull()) \
        .select("node", F.col("first_null_step").cast("int"))


def pagerank_converged(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _ranks(spark, base_dir, max_iter=100)
    return run.ranks.withColumn("last_step", F.lit(run.last_step).cast("int"))


def pagerank_scaled_tol(spark: SparkSession, base_dir: str) -> DataFrame:
    run = _ranks(spark, base_dir, scale_tol=True)
    return run.ranks.withColumn("last_step", F.lit(run.last_step).cast("int"))


def pagerank_reversed(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.pagerank(spark, _edges(spark, base_dir), src="dst", dst="src").ranks


def pagerank_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    return _ranks(spark, base_dir, mode="standard").ranks


def damping_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = R.pagerank_sweep(spark, _edges(spark, base_dir), (0.5, 0.85, 0.95))
    out = None
    for d, run in runs.items():
        part = run.ranks.select(F.lit(d).alias("damping"), "node", "rank")
        out = part if out is None else out.unionByName(part)
    return out


def mode_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    compat = _ranks(spark, base_dir).ranks.where(F.col("node").isNotNull())
    standard = _ranks(spark, base_dir, mode="standard").ranks

    def positioned(ranks: DataFrame, name: str) -> DataFrame:
        ranked = ranks.where(F.col("rank").isNotNull())
        pos = O.global_positions(ranked, [near_rank_key("rank").desc(), F.col("node").asc()], f"{name}_pos")
        return ranks.select("node", F.col("rank").alias(f"{name}_rank")) \
            .join(pos.select("node", f"{name}_pos"), "node", "left")

    return positioned(compat, "compat").join(positioned(standard, "standard"), "node", "full") \
        .select("node", "compat_rank", "standard_rank", "compat_pos", "standard_pos")


def influential_subgraph_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    e = _edges(spark, base_dir)
    sub = G.induced_subgraph(e, G.top_by_degree(e, TOP_DEGREE), bounded=TOP_DEGREE)
    return R.pagerank(spark, sub).ranks


def pagerank_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    from linkrank.operators.grouped import grouped_pagerank
    ref = tables.referrals(spark, base_dir).select("period", "dst", "src")
    return grouped_pagerank(spark, ref, ["period"]).ranks


# ---------------------------------------------------------------------------
# reports


def _report_job(spark: SparkSession, base_dir: str, top_n: int, out_dir: str | None) -> REP.RankingJob:
    out = output_folder(spark, out_dir, "rank-providers")
    return REP.rank_providers(spark, _edges(spark, base_dir), tables.registry_lines(spark, base_dir),
                              tables.taxonomy(spark, base_dir), f"{out}/report", top_n=top_n,
                              run_dir=f"{out}/run")


def rank_providers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report_job(spark, base_dir, TOP_REPORT, out_dir).report


def rank_providers_top1000(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    return _report_job(spark, base_dir, 1000, out_dir).report


def report_dropouts(spark: SparkSession, base_dir: str) -> DataFrame:
    ranked = _ranks(spark, base_dir).ranks.where(F.col("node").isNotNull())
    clean = _clean(spark, base_dir)
    codes = tables.taxonomy(spark, base_dir).select("code").distinct()
    per_node = (clean.select(F.col("npi").alias("node"), "taxonomy_code")
                .join(codes, F.col("taxonomy_code") == F.col("code"), "left")
                .groupBy("node").agg(F.max(F.col("code").isNotNull()).alias("has_code")))
    return (ranked.join(per_node, "node", "left")
            .where(F.col("has_code").isNull() | ~F.col("has_code"))
            .select("node", "rank", F.when(F.col("has_code").isNull(), "not_in_registry")
                    .otherwise("unknown_code").alias("reason")))


def _active_ranked(spark: SparkSession, base_dir: str) -> DataFrame:
    ranks = _ranks(spark, base_dir).ranks.where(F.col("node").isNotNull() & F.col("rank").isNotNull())
    active = _current_providers(spark, base_dir).where(F.col("active"))
    return ranks.join(active, ranks["node"] == active["npi"])


def top_ranked_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = _active_ranked(spark, base_dir).where(F.col("state").isNotNull())
    top = O.top_k_per_group(joined, ["state"], [near_rank_key("rank").desc(), F.col("npi").asc()], 10)
    return top.select("state", "npi", "rank", "position")


def top_ranked_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    classes = P.taxonomy_classes(tables.taxonomy(spark, base_dir))
    joined = _active_ranked(spark, base_dir)
    joined = joined.join(classes, joined["taxonomy_code"] == classes["code"])
    top = O.top_k_per_group(joined, ["classification"], [near_rank_key("rank").desc(), F.col("npi").asc()], 10)
    return top.select("classification", "npi", "rank", "position")


# ---------------------------------------------------------------------------
# approximate answers


def approx_count_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    from linkrank.operators import approx as A
    return A.approx_count_sources(_edges(spark, base_dir))


def approx_distinct_pairs_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    from linkrank.operators import approx as A
    return A.approx_distinct_pairs(tables.referrals(spark, base_dir), "period")


def approx_in_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    from linkrank.operators import approx as A
    return A.in_degree_quantiles(_edges(spark, base_dir))


def approx_top_referred(spark: SparkSession, base_dir: str) -> DataFrame:
    from linkrank.operators import approx as A
    return A.approx_top_referred(_edges(spark, base_dir), 100)


def approx_pagerank_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    from linkrank.operators import approx as A
    ranks, _ = A.bounded_pagerank_standard(spark, _edges(spark, base_dir))
    return ranks


# ---------------------------------------------------------------------------
# further referral analyses


def referral_reciprocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider pairs that refer to each other: one row per unordered pair
    ``a < b`` with referral rows in both directions, and the row counts of
    each direction.  Self-loops are not pairs."""
    e = _edges(spark, base_dir).where(F.col("dst").isNotNull() & F.col("src").isNotNull()
                                      & (F.col("dst") != F.col("src")))
    pairs = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    forward = pairs.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("rows").alias("a_to_b"))
    backward = pairs.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("a"), F.col("src").alias("b"), F.col("rows").alias("b_to_a"))
    # both sides are keyed by the unique pair, so no key can be hot
    return forward.join(backward, ["a", "b"]).select("a", "b", "a_to_b", "b_to_a")


def rank_movers_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month-over-month rank change of every provider ranked in a month:
    its rank, its rank in the previous calendar month (NULL when it had no
    rank then) and the change."""
    from linkrank.operators.grouped import grouped_pagerank
    ref = tables.referrals(spark, base_dir).select("period", "dst", "src")
    ranks = grouped_pagerank(spark, ref, ["period"]).ranks.where(
        F.col("node").isNotNull() & F.col("rank").isNotNull())
    before = ranks.select(F.add_months("period", 1).alias("period"), "node", F.col("rank").alias("prev_rank"))
    return ranks.join(before, ["period", "node"], "left").select(
        "period", "node", "rank", "prev_rank", (F.col("rank") - F.col("prev_rank")).alias("change"))


def top_ranked_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest-ranked providers of every month's own ranking, with
    their position (ranks within 1e-9 relative tie, then id ascending)."""
    from linkrank.operators.grouped import grouped_pagerank
    ref = tables.referrals(spark, base_dir).select("period", "dst", "src")
    ranks = grouped_pagerank(spark, ref, ["period"]).ranks.where(
        F.col("node").isNotNull() & F.col("rank").isNotNull())
    top = O.top_k_per_group(ranks, ["period"], [near_rank_key("rank").desc(), F.col("node").asc()], 10)
    return top.select("period", "node", "rank", "position")


def rank_share_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of the final rank each specialty classification holds:
    ranked active providers of the current registry per classification
    (smallest classification of a repeated code; NULL for unknown or missing
    codes), their rank total and its share of all their ranks."""
    ranks = _ranks(spark, base_dir).ranks.where(F.col("node").isNotNull() & F.col("rank").isNotNull())
    active = _current_providers(spark, base_dir).where(F.col("active")).select("npi", "taxonomy_code")
    classes = P.taxonomy_classes(tables.taxonomy(spark, base_dir))
    joined = ranks.join(active, ranks["node"] == active["npi"]) \
        .join(classes, F.col("taxonomy_code") == classes["code"], "left")
    per_class = joined.groupBy("classification").agg(F.count(F.lit(1)).alias("providers"),
                                                     F.sum("rank").alias("rank_total"))
    total = per_class.agg(F.sum("rank_total").alias("t")).first()["t"]
    return per_class.select("classification", "providers", "rank_total",
                            (F.col("rank_total") / F.lit(total)).alias("rank_share"))


def rank_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every state of the default ranking run, read back from the run's own
    snapshots: ``iteration, node, rank`` from the uniform start (0) to the
    last step run."""
    run = _ranks(spark, base_dir)
    return R.run_history(spark, run.run_dir)
