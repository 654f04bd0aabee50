"""Command-line entry point for the flagship ranking job.

    spark-submit --py-files linkrank.zip -m linkrank \\
        --edges s3://.../refer.csv --registry s3://.../npidata.csv \\
        --taxonomy s3://.../taxonomy.txt --output s3://.../report \\
        [--damping 0.85] [--tolerance 0.00004] [--max-iter 5] [--top 750]

Inputs are text by default (comma-separated edges ``dst,src[,qty]``, raw
registry lines, tab-separated taxonomy); ``--format parquet`` reads Parquet
tables with the same columns instead (registry as ``line, source_file``).
Per-step snapshots and metrics go to ``--run-dir`` or, by default, to a new
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from linkrank.operators import ranking as R
from linkrank.plans import reports as REP
from linkrank.session import build_session


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="linkrank", description="Rank, name and report providers.")
    p.add_argument("--edges", required=True)
    p.add_argument("--registry", required=True)
    p.add_argument("--taxonomy", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--format", choices=["text", "parquet"], default="text")
    p.add_argument("--damping", type=float, default=R.DAMPING)
    p.add_argument("--tolerance", type=float, default=R.TOLERANCE)
    p.add_argument("--max-iter", type=int, default=R.MAX_ITER)
    p.add_argument("--top", type=int, default=750)
    p.add_argument("--quoted-registry", action="store_true",
                   help="parse registry quotes properly instead of splitting on every comma")
    p.add_argument("--run-dir", default=None)
    return p.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = build_session()
    kw = dict(damping=args.damping, tol=args.tolerance, max_iter=args.max_iter, top_n=args.top,
              quoted=args.quoted_registry, run_dir=args.run_dir)
    if args.format == "text":
        job = REP.run_from_files(spark, args.edges, args.registry, args.taxonomy, args.output, **kw)
    else:
        job = REP.rank_providers(spark, spark.read.parquet(args.edges).select("dst", "src"),
                                 spark.read.parquet(args.registry), spark.read.parquet(args.taxonomy),
                                 args.output, **kw)
    for h in job.run.history:
        print(f"step {h['iteration']}: max_delta={h['max_delta']} status={h['status']}")
    print(f"report written to {job.report_path}")


if __name__ == "__main__":
    main()
