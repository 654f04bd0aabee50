"""Run any named job over a data folder and store its result.

    spark-submit -m linkrank.plans.run <job> --data <folder> --output <path> [--format parquet|csv]

``<job>`` is the name of a function in :mod:`linkrank.plans.queries` or
:mod:`linkrank.plans.networks`; the data folder holds the Parquet tables the
jobs read (see :mod:`linkrank.tables`).  The result replaces ``<path>``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from linkrank.plans import networks, queries
from linkrank.session import build_session


def named_jobs() -> dict[str, Callable]:
    """The named jobs: public functions of both modules taking (spark, folder)."""
    jobs = {}
    for module in (queries, networks):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                jobs[name] = fn
    return jobs


def job_names() -> list[str]:
    return sorted(named_jobs())


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="linkrank.plans.run", description="Run a named job over a data folder.")
    p.add_argument("job", choices=job_names())
    p.add_argument("--data", required=True, help="folder holding the Parquet tables")
    p.add_argument("--output", required=True, help="where the result is written (replaced)")
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = p.parse_args(argv)
    spark = build_session(app_name=f"linkrank-{args.job}")
    result = named_jobs()[args.job](spark, args.data)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)
    print(f"{args.job}: result written to {args.output}")


if __name__ == "__main__":
    main()
