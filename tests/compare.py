"""Result comparison for tests: multisets of rows, doubles within a
relative tolerance, lists compared as sorted multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("referrals", "registry_lines", "taxonomy", "rank_state", "node_labels")
REL_TOL = 1e-9
ABS_TOL = 1e-15


def duckdb_rows(base_dir: str, sql: str) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        items = [_norm(x) for x in v]
        return tuple(sorted(items, key=lambda x: (x is None, str(x))))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= max(ABS_TOL, REL_TOL * max(abs(fa), abs(fb)))
    return a == b


def diff(spark_rows: list, ref_rows: list, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when equal)."""
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in ref_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} != {len(b)}")
    # pair rows by their non-float fields, then compare the floats
    from collections import defaultdict
    groups = defaultdict(list)
    for r in b:
        groups[_key(r)].append(r)
    for r in a:
        bucket = groups.get(_key(r))
        if not bucket:
            problems.append(f"only in result: {r}")
        else:
            for i, cand in enumerate(bucket):
                if len(cand) == len(r) and all(_close(x, y) for x, y in zip(r, cand)):
                    bucket.pop(i)
                    break
            else:
                problems.append(f"no close match: {r} vs {bucket[0]}")
                bucket.pop(0)
        if len(problems) >= limit:
            break
    leftovers = [r for v in groups.values() for r in v]
    if leftovers and len(problems) < limit:
        problems.append(f"only in reference: {leftovers[:3]}")
    return problems
