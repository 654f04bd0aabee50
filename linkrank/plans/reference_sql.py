"""Reference SQL for the named jobs, in the DuckDB dialect.

Each constant states, over the tables registered as views under their own
names (``referrals``, ``registry_lines``, ``taxonomy``, ``rank_state``,
``node_labels``), what the job of the same name returns.  The rank loops are
unrolled into one common table expression per step, and the stopping step is
chosen afterwards from the per-step largest changes.  The test suite runs
each statement next to its job and compares the results.
"""

from __future__ import annotations

DAMPING = 0.85
TOLERANCE = "0.00004"

def jvm_double_text(col: str) -> str:
    """The JVM's text of a double, from DuckDB's shortest round-trip digits:
    plain from 1e-3 up to below 1e7 (with ``.0`` when whole), otherwise one
    digit, a point, the remaining digits (at least one) and ``E`` with the
    exponent, as in ``1.25E-4``."""
    t = f"CAST({col} AS VARCHAR)"
    body = f"regexp_replace({t}, '^-', '')"
    mant = f"split_part({body}, 'e', 1)"
    digits = f"regexp_replace(regexp_replace({mant}, '\\.', ''), '^0+', '')"
    digits = f"coalesce(nullif(regexp_replace({digits}, '0+$', ''), ''), '0')"
    int_part = f"split_part({mant}, '.', 1)"
    lead = f"length(regexp_extract({mant}, '^0\\.(0*)', 1))"
    exp = (f"(CASE WHEN {body} LIKE '%e%' THEN CAST(split_part({body}, 'e', 2) AS INTEGER) ELSE 0 END"
           f" + CASE WHEN {int_part} = '0' THEN -({lead} + 1) ELSE length({int_part}) - 1 END)")
    sci = (f"(CASE WHEN {col} < 0 THEN '-' ELSE '' END) || substr({digits}, 1, 1) || '.' || "
           f"coalesce(nullif(substr({digits}, 2), ''), '0') || 'E' || CAST({exp} AS VARCHAR)")
    plain = f"(CASE WHEN {t} LIKE '%.%' THEN {t} ELSE {t} || '.0' END)"
    return (f"(CASE WHEN {col} IS NULL THEN NULL WHEN {col} = 0 THEN '0.0' "
            f"WHEN abs({col}) >= 0.001 AND abs({col}) < 10000000 THEN {plain} ELSE {sci} END)")


# ---------------------------------------------------------------------------
# registry field extraction

# simple split: every comma splits, quotes are then deleted
_NAIVE_PIECES = "string_split(line, ',')"
# quote-aware split: a field is a quoted run (with "" inside) or a run of
# non-commas, each followed by a comma
_QUOTED_PIECES = "regexp_extract_all(line || ',', '(\"(?:[^\"]|\"\")*\"|[^,]*),', 1)"

PROVIDER_FIELDS = [("npi", 1), ("first_name", 7), ("middle_name", 8), ("last_name", 6), ("org_name", 5),
                   ("city", 31), ("state", 32), ("taxonomy_code", 48)]


def _naive(k: int) -> str:
    return f"CASE WHEN p[{k}] = '' THEN NULL ELSE replace(p[{k}], '\"', '') END"


def _quoted(k: int) -> str:
    f = f"p[{k}]"
    return (f"CASE WHEN {f} = '' THEN NULL "
            f"WHEN length({f}) >= 2 AND {f} LIKE '\"%' AND {f} LIKE '%\"' "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"', '') "
            f"ELSE replace({f}, '\"', '') END")


def _providers(pieces: str, field) -> str:
    cols = ", ".join(f"{field(k)} AS {name}" for name, k in PROVIDER_FIELDS)
    return f"SELECT {cols}, source_file FROM (SELECT {pieces} AS p, source_file FROM registry_lines WHERE line <> '')"


CLEAN_PROVIDERS_SQL = _providers(_NAIVE_PIECES, _naive)
CLEAN_PROVIDERS_QUOTED_SQL = _providers(_QUOTED_PIECES, _quoted)

_DATE = "CASE WHEN {f} = '' THEN NULL ELSE CAST(try_strptime({f}, '%m/%d/%Y') AS DATE) END"
INGEST_REGISTRY_SQL = f"""
SELECT npi, entity_type, org_name, last_name, first_name, middle_name, city, state, taxonomy_code,
       enumerated, last_update, deactivated, source_file
FROM (
  SELECT {_quoted(1)} AS npi, {_quoted(2)} AS entity_type, {_quoted(5)} AS org_name, {_quoted(6)} AS last_name,
         {_quoted(7)} AS first_name, {_quoted(8)} AS middle_name, {_quoted(31)} AS city, {_quoted(32)} AS state,
         {_quoted(48)} AS taxonomy_code,
         {_DATE.format(f=_quoted(37))} AS enumerated, {_DATE.format(f=_quoted(38))} AS last_update,
         {_DATE.format(f=_quoted(40))} AS deactivated,
         source_file, line, len(p) AS n_fields
  FROM (SELECT {_QUOTED_PIECES} AS p, source_file, line FROM registry_lines WHERE line <> ''))
WHERE n_fields >= 48 AND regexp_full_match(coalesce(npi, ''), '[0-9]{{10}}')
"""

INGEST_WITH_LINE_SQL = INGEST_REGISTRY_SQL.replace(
    "enumerated, last_update, deactivated, source_file\nFROM (",
    "enumerated, last_update, deactivated, source_file, line\nFROM (", 1)

UPSERT_PROVIDERS_SQL = f"""
SELECT npi, org_name, last_name, first_name, middle_name, city, state, taxonomy_code, last_update,
       deactivated IS NULL AS active, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY npi ORDER BY regexp_extract(source_file, '(\\d{{8}})', 1) DESC,
                                   last_update DESC NULLS LAST, line DESC) AS rn
      FROM ({INGEST_WITH_LINE_SQL}))
WHERE rn = 1
"""

PROVIDER_NAMES_SQL = f"""
SELECT npi, taxonomy_code, upper(first_name) || ' ' || upper(middle_name) || ' ' || upper(last_name) AS name,
       org_name, city, state
FROM ({CLEAN_PROVIDERS_SQL})
"""

REGISTRY_SHIFT_AUDIT_SQL = f"""
WITH n AS (SELECT row_number() OVER () AS id, * FROM (SELECT {", ".join(f"{_naive(k)} AS {c}" for c, k in PROVIDER_FIELDS)},
                  {", ".join(f"{_quoted(k).replace('p[', 'q[')} AS q_{c}" for c, k in PROVIDER_FIELDS)}, source_file
           FROM (SELECT {_NAIVE_PIECES} AS p, {_QUOTED_PIECES} AS q, source_file FROM registry_lines WHERE line <> '')))
SELECT q_npi AS npi, q_taxonomy_code AS taxonomy_code, taxonomy_code AS naive_taxonomy_code, source_file,
       CAST({" + ".join(f"CASE WHEN {c} IS NOT DISTINCT FROM q_{c} THEN 0 ELSE 1 END" for c, _ in PROVIDER_FIELDS)} AS INTEGER)
         AS fields_differing
FROM n
WHERE {" OR ".join(f"{c} IS DISTINCT FROM q_{c}" for c, _ in PROVIDER_FIELDS)}
"""

TAXONOMY_DUPLICATES_SQL = """
SELECT code, count(*) AS rows,
       coalesce(list_sort(list(DISTINCT specialty) FILTER (WHERE specialty IS NOT NULL)), []) AS specialties
FROM taxonomy GROUP BY code HAVING count(*) >= 2
"""

ATTACH_TAXONOMY_SQL = f"""
SELECT p.npi, p.taxonomy_code, t.type, t.classification, t.specialty
FROM ({CLEAN_PROVIDERS_SQL}) p JOIN taxonomy t ON p.taxonomy_code = t.code
"""

ATTACH_PROVIDERS_SQL = f"""
SELECT s.node, s.rank, p.first_name, p.middle_name, p.last_name, p.org_name, p.city, p.state, p.taxonomy_code
FROM rank_state s JOIN ({CLEAN_PROVIDERS_SQL}) p ON s.node = p.npi
"""

ATTACH_LABELS_SQL = "SELECT s.node, s.rank, l.label FROM rank_state s JOIN node_labels l ON s.node = l.node"

TEXT_LENGTH_SQL = "SELECT node, label, CAST(nullif(length(label), 0) AS INTEGER) AS length FROM node_labels"

# ---------------------------------------------------------------------------
# graph structure

ADJACENCY_SQL = "SELECT src AS node, list_sort(list(dst), 'ASC', 'NULLS LAST') AS neighbors FROM referrals GROUP BY src"
COUNT_SOURCES_SQL = "SELECT count(DISTINCT src) AS n FROM referrals"
IN_DEGREE_SQL = "SELECT dst AS node, count(*) AS in_degree FROM referrals WHERE dst IS NOT NULL GROUP BY dst"
OUT_DEGREE_SQL = "SELECT src AS node, count(dst) AS out_degree FROM referrals GROUP BY src"
TOP_BY_DEGREE_SQL = f"SELECT * FROM ({IN_DEGREE_SQL}) ORDER BY in_degree DESC, node LIMIT 5000"
DANGLING_NODES_SQL = f"""
SELECT * FROM ({IN_DEGREE_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM referrals r WHERE r.src = d.node)
"""
_TOP = f"(SELECT node FROM ({TOP_BY_DEGREE_SQL}))"
EDGES_INTO_SQL = f"SELECT dst, src FROM referrals WHERE dst IN {_TOP}"
POPULAR_SUBGRAPH_SQL = f"SELECT dst, src FROM referrals WHERE dst IN {_TOP} AND src IN {_TOP}"
POPULAR_LABELS_SQL = f"""
SELECT p.npi, p.last_name FROM {_TOP} t JOIN ({CLEAN_PROVIDERS_SQL}) p ON t.node = p.npi
JOIN taxonomy x ON p.taxonomy_code = x.code
"""
_KNOWN = f"(SELECT DISTINCT npi FROM ({CLEAN_PROVIDERS_SQL}) WHERE npi IS NOT NULL)"
REGISTERED_SUBGRAPH_SQL = f"SELECT dst, src FROM referrals WHERE dst IN {_KNOWN} AND src IN {_KNOWN}"
_ENDS = """(SELECT dst AS node, 1 AS d, 0 AS s FROM referrals UNION ALL SELECT src, 0, 1 FROM referrals)"""
UNKNOWN_ENDPOINTS_SQL = f"""
SELECT node, sum(d) AS as_dst, sum(s) AS as_src FROM {_ENDS}
WHERE node IS NOT NULL AND node NOT IN {_KNOWN} GROUP BY node
"""
EDGE_QUALITY_PROFILE_SQL = """
WITH r AS (SELECT * FROM referrals)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE dst IS NULL) AS null_dst,
       count(*) FILTER (WHERE src IS NULL) AS null_src,
       count(*) FILTER (WHERE qty IS NULL) AS null_qty,
       count(*) FILTER (WHERE dst = src) AS self_loops,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM r)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT dst, src, period FROM r WHERE dst IS NOT NULL AND src IS NOT NULL
                              GROUP BY ALL HAVING count(DISTINCT received_at) >= 2)) AS restated_groups,
       count(*) FILTER (WHERE received_at >= CAST(period + INTERVAL 1 MONTH + INTERVAL 60 DAY AS TIMESTAMPTZ))
         AS late_rows,
       count(*) FILTER (WHERE dst LIKE ' %' OR dst LIKE '% ' OR src LIKE ' %' OR src LIKE '% ') AS padded_ids
FROM r
"""

INGEST_REFERRALS_SQL = "SELECT dst, src, qty, period, received_at FROM referrals WHERE dst IS NOT NULL AND src IS NOT NULL"
UPSERT_REFERRALS_SQL = """
SELECT dst, src, period, qty, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY dst, src, period ORDER BY received_at DESC, qty DESC NULLS LAST) AS rn
  FROM referrals WHERE dst IS NOT NULL AND src IS NOT NULL)
WHERE rn = 1
"""

DEACTIVATED_WITH_REFERRALS_SQL = f"""
WITH gone AS (SELECT npi FROM ({UPSERT_PROVIDERS_SQL}) WHERE NOT active),
ends AS (SELECT dst AS node, 1 AS d, 0 AS s, period FROM referrals UNION ALL SELECT src, 0, 1, period FROM referrals)
SELECT node AS npi, sum(d) AS as_dst, sum(s) AS as_src, max(period) AS last_period
FROM ends WHERE node IN (SELECT npi FROM gone) GROUP BY node
"""

_FLOWS = """
SELECT {a}.value AS src_{n}, {b}.value AS dst_{n}, count(*) AS pairs, sum(p.qty) AS volume
FROM ({pairs}) p LEFT JOIN ({attr}) {a} ON p.src = {a}.node LEFT JOIN ({attr}) {b} ON p.dst = {b}.node
GROUP BY ALL
"""
REFERRAL_FLOWS_BY_STATE_SQL = _FLOWS.format(a="s", b="t", n="state", pairs=UPSERT_REFERRALS_SQL,
                                            attr=f"SELECT npi AS node, state AS value FROM ({UPSERT_PROVIDERS_SQL})")
REFERRAL_FLOWS_BY_SPECIALTY_SQL = _FLOWS.format(
    a="s", b="t", n="class", pairs=UPSERT_REFERRALS_SQL,
    attr=f"""SELECT u.npi AS node, c.classification AS value FROM ({UPSERT_PROVIDERS_SQL}) u
             LEFT JOIN (SELECT code, min(classification) AS classification FROM taxonomy GROUP BY code) c
             ON u.taxonomy_code = c.code""")

# ---------------------------------------------------------------------------
# saved rank state

RANK_CONTRIBUTIONS_SQL = """
SELECT x AS node, rank / len(list_filter(neighbors, lambda v: v IS NOT NULL)) AS contribution
FROM (SELECT rank, neighbors, unnest(neighbors) AS x FROM rank_state) WHERE x IS NOT NULL
"""
INBOUND_MASS_SQL = f"SELECT node, sum(contribution) AS inflow FROM ({RANK_CONTRIBUTIONS_SQL}) GROUP BY node"
RANK_DELTAS_SQL = "SELECT node, abs(rank - prev_rank) AS delta FROM rank_state WHERE rank IS NOT NULL AND prev_rank IS NOT NULL"
MAX_DELTA_SQL = "SELECT max(abs(rank - prev_rank)) AS max_delta FROM rank_state WHERE rank IS NOT NULL AND prev_rank IS NOT NULL"


def near_key(col: str) -> str:
    """The ordering key that treats ranks within about 1e-9 relative as
    equal: decimal exponent, then the mantissa rounded to 9 places."""
    e = f"CASE WHEN {col} = 0 THEN 0 ELSE floor(log10(abs({col}))) END"
    m = f"round(CASE WHEN {col} = 0 THEN 0 ELSE {col} / pow(10, {e}) END, 9)"
    return f"{e} DESC NULLS LAST, {m} DESC NULLS LAST"


TOP_RANKED_SQL = f"SELECT node, rank FROM rank_state ORDER BY {near_key('rank')}, node NULLS LAST LIMIT 750"

PAGERANK_STEP_SQL = f"""
WITH n AS (SELECT count(node) AS n FROM rank_state),
inflow AS ({INBOUND_MASS_SQL})
SELECT s.node, (CAST(1 AS DOUBLE) - {DAMPING}) / n.n + {DAMPING} * i.inflow AS rank, s.neighbors, s.rank AS prev_rank
FROM rank_state s CROSS JOIN n LEFT JOIN inflow i ON s.node = i.node
"""

# ---------------------------------------------------------------------------
# rank loops


def compat_rank_ctes(edges: str, *, steps: int = 5, damping: float = DAMPING, tol: str = TOLERANCE,
                     group: tuple = ()) -> str:
    """``WITH`` clauses of an unrolled compat run over ``edges`` (a SELECT of
    ``group..., dst, src``).  Defines ``s1 .. s<steps>`` (``node, rank,
    prev``), ``stop`` (the last step per group, ``k``) and ``final``
    (``node, rank, prev, k``); ``tol`` may use ``nn.n``."""
    g = list(group)
    gs = "".join(f"{c}, " for c in g)

    def on(a: str, b: str) -> str:
        return "".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c} AND " for c in g)

    def sel(a: str) -> str:
        return "".join(f"{a}.{c}, " for c in g)

    by = f"GROUP BY {', '.join(g)}" if g else ""
    ctes = [f"e AS ({edges})",
            f"nn AS (SELECT {gs}count(DISTINCT src) AS n FROM e {by})",
            f"od AS (SELECT {gs}src, count(dst) AS od FROM e GROUP BY {gs}src)",
            f"s0 AS (SELECT {sel('od')}od.src AS node, CAST(1 AS DOUBLE) / nn.n AS rank, CAST(NULL AS DOUBLE) AS prev "
            f"FROM od JOIN nn ON {on('od', 'nn')}TRUE)"]
    for k in range(1, steps + 1):
        ctes.append(
            f"c{k} AS (SELECT {sel('e')}e.dst AS node, sum(s.rank / od.od) AS inflow FROM e "
            f"JOIN s{k-1} s ON {on('e', 's')}e.src IS NOT DISTINCT FROM s.node "
            f"JOIN od ON {on('e', 'od')}e.src IS NOT DISTINCT FROM od.src "
            f"WHERE e.dst IS NOT NULL GROUP BY {sel('e')}e.dst)")
        ctes.append(
            f"s{k} AS (SELECT {sel('s')}s.node, (CAST(1 AS DOUBLE) - {damping}) / nn.n + {damping} * c.inflow AS rank, "
            f"s.rank AS prev FROM s{k-1} s JOIN nn ON {on('s', 'nn')}TRUE "
            f"LEFT JOIN c{k} c ON {on('s', 'c')}s.node = c.node)")
        ctes.append(
            f"d{k} AS (SELECT {gs}max(abs(rank - prev)) FILTER (WHERE rank IS NOT NULL AND prev IS NOT NULL) AS d "
            f"FROM s{k} {by})")
    cases = " ".join(f"WHEN d{k}.d IS NULL OR d{k}.d < {tol} THEN {k}" for k in range(1, steps))
    joins = " ".join(f"JOIN d{k} ON {on('nn', f'd{k}')}TRUE" for k in range(1, steps + 1))
    ctes.append(f"stop AS (SELECT {sel('nn')}CASE {cases} ELSE {steps} END AS k FROM nn {joins})")
    unions = " UNION ALL ".join(f"SELECT *, {k} AS step FROM s{k}" for k in range(1, steps + 1))
    ctes.append(f"allsteps AS ({unions})")
    ctes.append(f"final AS (SELECT {sel('a')}a.node, a.rank, a.prev, stop.k FROM allsteps a "
                f"JOIN stop ON {on('a', 'stop')}a.step = stop.k)")
    return "WITH " + ",\n".join(ctes)


def standard_rank_ctes(edges: str, *, steps: int = 5, damping: float = DAMPING, tol: str = TOLERANCE) -> str:
    """``WITH`` clauses of an unrolled standard run; defines ``final``
    (``node, rank, prev, k``)."""
    ctes = [f"e AS (SELECT dst, src FROM ({edges}) WHERE dst IS NOT NULL AND src IS NOT NULL)",
            "v AS (SELECT src AS node FROM e UNION SELECT dst FROM e)",
            "mm AS (SELECT count(*) AS m FROM v)",
            "od AS (SELECT src, count(*) AS od FROM e GROUP BY src)",
            "s0 AS (SELECT v.node, CAST(1 AS DOUBLE) / mm.m AS rank, CAST(NULL AS DOUBLE) AS prev, "
            "od.od IS NULL AS dangling FROM v CROSS JOIN mm LEFT JOIN od ON v.node = od.src)"]
    for k in range(1, steps + 1):
        ctes.append(f"dm{k} AS (SELECT coalesce(sum(rank) FILTER (WHERE dangling), 0) AS dm FROM s{k-1})")
        ctes.append(f"c{k} AS (SELECT e.dst AS node, sum(s.rank / od.od) AS inflow FROM e "
                    f"JOIN s{k-1} s ON e.src = s.node JOIN od ON e.src = od.src GROUP BY e.dst)")
        ctes.append(f"s{k} AS (SELECT s.node, (CAST(1 AS DOUBLE) - {damping}) / mm.m + {damping} * "
                    f"(coalesce(c.inflow, 0) + dm{k}.dm / mm.m) AS rank, s.rank AS prev, s.dangling "
                    f"FROM s{k-1} s CROSS JOIN mm CROSS JOIN dm{k} LEFT JOIN c{k} c ON s.node = c.node)")
        ctes.append(f"d{k} AS (SELECT max(abs(rank - prev)) AS d FROM s{k})")
    cases = " ".join(f"WHEN d{k}.d IS NULL OR d{k}.d < {tol} THEN {k}" for k in range(1, steps))
    joins = " ".join(f"CROSS JOIN d{k}" for k in range(1, steps + 1))
    ctes.append(f"stop AS (SELECT CASE {cases} ELSE {steps} END AS k FROM mm {joins})")
    unions = " UNION ALL ".join(f"SELECT node, rank, prev, {k} AS step FROM s{k}" for k in range(1, steps + 1))
    ctes.append(f"allsteps AS ({unions})")
    ctes.append("final AS (SELECT a.node, a.rank, a.prev, stop.k FROM allsteps a JOIN stop ON a.step = stop.k)")
    return "WITH " + ",\n".join(ctes)


_REF = "SELECT dst, src FROM referrals"
_COMPAT = compat_rank_ctes(_REF)

INITIAL_RANKS_SQL = "SELECT DISTINCT src AS node, CAST(1 AS DOUBLE) / (SELECT count(DISTINCT src) FROM referrals) AS rank FROM referrals WHERE src IS NOT NULL"
PREPARE_GRAPH_SQL = """
SELECT src AS node, CAST(1 AS DOUBLE) / (SELECT count(DISTINCT src) FROM referrals) AS rank,
       list_sort(list(dst), 'ASC', 'NULLS LAST') AS neighbors
FROM referrals GROUP BY src
"""
PAGERANK_COMPAT_SQL = _COMPAT + "\nSELECT node, rank FROM final"
CONVERGENCE_HISTORY_SQL = _COMPAT + """,
hist AS (""" + " UNION ALL ".join(f"SELECT {k} AS iteration, d FROM d{k}" for k in range(1, 6)) + """)
SELECT CAST(iteration AS INTEGER) AS iteration, d AS max_delta,
       CASE WHEN d < 0.00004 THEN 'converged' WHEN d IS NULL THEN 'no_comparable_ranks'
            WHEN iteration = 5 THEN 'max_iter' ELSE 'continue' END AS status
FROM hist CROSS JOIN stop WHERE iteration <= stop.k
"""
RANK_MASS_BY_STEP_SQL = _COMPAT + """
SELECT CAST(step AS INTEGER) AS iteration, count(rank) AS ranked, count(*) - count(rank) AS null_ranks,
       coalesce(sum(rank), 0) AS total
FROM (SELECT node, rank, 0 AS step FROM s0 UNION ALL SELECT node, rank, step FROM allsteps)
WHERE step <= (SELECT k FROM stop) GROUP BY step
"""
NULL_RANK_NODES_SQL = _COMPAT + """
SELECT f.node, CAST(min(a.step) AS INTEGER) AS first_null_step
FROM final f JOIN allsteps a ON f.node = a.node
WHERE f.node IS NOT NULL AND f.rank IS NULL AND a.rank IS NULL AND a.step <= f.k GROUP BY f.node
"""
PAGERANK_SCALED_TOL_SQL = compat_rank_ctes(_REF, tol="0.00004 / nn.n") + \
    "\nSELECT node, rank, CAST(k AS INTEGER) AS last_step FROM final"
PAGERANK_CONVERGED_SQL = compat_rank_ctes(_REF, steps=100) + \
    "\nSELECT node, rank, CAST(k AS INTEGER) AS last_step FROM final"
PAGERANK_REVERSED_SQL = compat_rank_ctes("SELECT src AS dst, dst AS src FROM referrals") + "\nSELECT node, rank FROM final"
PAGERANK_STANDARD_SQL = standard_rank_ctes(_REF) + "\nSELECT node, rank FROM final"
DAMPING_SWEEP_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({compat_rank_ctes(_REF, damping=d)} SELECT CAST({d} AS DOUBLE) AS damping, node, rank FROM final)"
    for d in (0.5, 0.85, 0.95))
PAGERANK_BY_PERIOD_SQL = compat_rank_ctes("SELECT period, dst, src FROM referrals", group=("period",)) + \
    "\nSELECT period, node, rank FROM final"
INFLUENTIAL_SUBGRAPH_RANKS_SQL = compat_rank_ctes(POPULAR_SUBGRAPH_SQL) + "\nSELECT node, rank FROM final"

MODE_COMPARISON_SQL = f"""
WITH c AS (SELECT * FROM ({_COMPAT} SELECT node, rank FROM final) WHERE node IS NOT NULL),
s AS ({standard_rank_ctes(_REF)} SELECT node, rank FROM final),
cp AS (SELECT node, row_number() OVER (ORDER BY {near_key('rank')}, node) AS pos FROM c WHERE rank IS NOT NULL),
sp AS (SELECT node, row_number() OVER (ORDER BY {near_key('rank')}, node) AS pos FROM s WHERE rank IS NOT NULL),
ids AS (SELECT node FROM c UNION SELECT node FROM s)
SELECT ids.node, c.rank AS compat_rank, s.rank AS standard_rank, cp.pos AS compat_pos, sp.pos AS standard_pos
FROM ids LEFT JOIN c ON ids.node = c.node LEFT JOIN s ON ids.node = s.node
LEFT JOIN cp ON ids.node = cp.node LEFT JOIN sp ON ids.node = sp.node
"""

NODE_PROFILE_SQL = f"""
WITH r AS ({_COMPAT} SELECT node, rank FROM final WHERE node IS NOT NULL),
ends AS (SELECT dst AS node, 1 AS i, 0 AS o FROM referrals
         UNION ALL SELECT src, 0, CASE WHEN dst IS NULL THEN 0 ELSE 1 END FROM referrals),
deg AS (SELECT node, sum(i) AS in_degree, sum(o) AS out_degree FROM ends WHERE node IS NOT NULL GROUP BY node)
SELECT deg.node, deg.in_degree, deg.out_degree, r.rank, deg.node IN {_KNOWN} AS registered
FROM deg LEFT JOIN r ON deg.node = r.node
"""

_REPORT_ORDER = f"{near_key('rank')}, npi, org_name, name, city, state, taxonomy_code"


def report_sql(ranks: str, top_n: int) -> str:
    """The provider report over a ``node, rank`` relation."""
    return f"""
SELECT p.npi, p.org_name, p.name, p.city, p.state, r.rank, p.taxonomy_code
FROM ({ranks}) r JOIN ({PROVIDER_NAMES_SQL}) p ON r.node = p.npi JOIN taxonomy t ON p.taxonomy_code = t.code
ORDER BY {_REPORT_ORDER.replace('rank', 'r.rank')} LIMIT {top_n}
"""


_FINAL_RANKS = f"{_COMPAT} SELECT node, rank FROM final"
RANK_PROVIDERS_SQL = report_sql(_FINAL_RANKS, 750)

RANK_PROVIDERS_TOP1000_SQL = report_sql(_FINAL_RANKS, 1000)
PROVIDER_REPORT_SQL = report_sql("SELECT node, rank FROM rank_state", 750)

LABEL_REPORT_SQL = f"""
SELECT label, rank FROM (
  SELECT r.node, r.rank, l.label FROM ({_FINAL_RANKS}) r JOIN node_labels l ON r.node = l.node
  ORDER BY {near_key('r.rank')}, r.node, l.label NULLS FIRST LIMIT 750)
"""

REPORT_DROPOUTS_SQL = f"""
WITH r AS ({_COMPAT} SELECT node, rank FROM final WHERE node IS NOT NULL),
p AS ({CLEAN_PROVIDERS_SQL}),
codes AS (SELECT DISTINCT code FROM taxonomy)
SELECT r.node, r.rank,
       CASE WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.npi = r.node) THEN 'not_in_registry' ELSE 'unknown_code' END AS reason
FROM r
WHERE NOT EXISTS (SELECT 1 FROM p JOIN codes ON p.taxonomy_code = codes.code WHERE p.npi = r.node)
"""


def _top_active(by: str, extra_join: str = "", extra_col: str = "") -> str:
    return f"""
WITH r AS ({_COMPAT} SELECT node, rank FROM final WHERE node IS NOT NULL AND rank IS NOT NULL),
a AS (SELECT * FROM ({UPSERT_PROVIDERS_SQL}) WHERE active),
j AS (SELECT a.*, r.rank{extra_col} FROM r JOIN a ON r.node = a.npi {extra_join})
SELECT {by}, npi, rank, CAST(pos AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY {near_key('rank')}, npi) AS pos FROM j WHERE {by} IS NOT NULL)
WHERE pos <= 10
"""


TOP_RANKED_BY_STATE_SQL = _top_active("state")
TOP_RANKED_BY_SPECIALTY_SQL = _top_active(
    "classification",
    "JOIN (SELECT code, min(classification) AS classification FROM taxonomy GROUP BY code) c ON a.taxonomy_code = c.code",
    ", c.classification")

REFERRAL_RECIPROCITY_SQL = """
WITH p AS (SELECT src, dst, count(*) AS rows FROM referrals
           WHERE dst IS NOT NULL AND src IS NOT NULL AND dst <> src GROUP BY src, dst)
SELECT f.src AS a, f.dst AS b, f.rows AS a_to_b, r.rows AS b_to_a
FROM p f JOIN p r ON f.src = r.dst AND f.dst = r.src WHERE f.src < f.dst
"""

RANK_MOVERS_BY_PERIOD_SQL = compat_rank_ctes("SELECT period, dst, src FROM referrals", group=("period",)) + """,
m AS (SELECT period, node, rank FROM final WHERE node IS NOT NULL AND rank IS NOT NULL)
SELECT m.period, m.node, m.rank, p.rank AS prev_rank, m.rank - p.rank AS change
FROM m LEFT JOIN m p ON p.node = m.node AND p.period + INTERVAL 1 MONTH = m.period
"""

def resume_sql(steps: int = 5, damping: float = DAMPING, tol: str = TOLERANCE) -> str:
    """A run resumed from the saved snapshot (the state after step 1): steps
    2 .. ``steps`` unrolled, each from the previous state's own lists."""
    ctes = ["n AS (SELECT count(node) AS n FROM rank_state)",
            "s1 AS (SELECT node, rank, neighbors, prev_rank AS prev FROM rank_state)",
            "d1 AS (SELECT max(abs(rank - prev)) FILTER (WHERE rank IS NOT NULL AND prev IS NOT NULL) AS d FROM s1)"]
    for k in range(2, steps + 1):
        ctes.append(
            f"c{k} AS (SELECT x AS node, sum(rank / len(list_filter(neighbors, lambda v: v IS NOT NULL))) AS inflow "
            f"FROM (SELECT rank, neighbors, unnest(neighbors) AS x FROM s{k-1}) WHERE x IS NOT NULL GROUP BY x)")
        ctes.append(
            f"s{k} AS (SELECT s.node, (CAST(1 AS DOUBLE) - {damping}) / n.n + {damping} * c.inflow AS rank, "
            f"s.neighbors, s.rank AS prev FROM s{k-1} s CROSS JOIN n LEFT JOIN c{k} c ON s.node = c.node)")
        ctes.append(
            f"d{k} AS (SELECT max(abs(rank - prev)) FILTER (WHERE rank IS NOT NULL AND prev IS NOT NULL) AS d FROM s{k})")
    cases = " ".join(f"WHEN d{k}.d IS NULL OR d{k}.d < {tol} THEN {k}" for k in range(1, steps))
    joins = " ".join(f"CROSS JOIN d{k}" for k in range(1, steps + 1))
    ctes.append(f"stop AS (SELECT CASE {cases} ELSE {steps} END AS k FROM n {joins})")
    unions = " UNION ALL ".join(f"SELECT node, rank, {k} AS step FROM s{k}" for k in range(1, steps + 1))
    ctes.append(f"allsteps AS ({unions})")
    return ("WITH " + ",\n".join(ctes) +
            "\nSELECT a.node, a.rank, CAST(stop.k AS INTEGER) AS last_step FROM allsteps a JOIN stop ON a.step = stop.k")


RESUME_RANKING_SQL = resume_sql()


WRITE_STATE_TEXT_SQL = f"""
SELECT coalesce(node, '') || chr(9) || coalesce({jvm_double_text('rank')}, '') || chr(9) || '{{' ||
       array_to_string(list_transform(neighbors, lambda x: '(' || coalesce(x, '') || ')'), ',') || '}}' ||
       chr(9) || coalesce({jvm_double_text('prev_rank')}, '') AS line
FROM rank_state
"""

TOP_RANKED_BY_PERIOD_SQL = compat_rank_ctes("SELECT period, dst, src FROM referrals", group=("period",)) + f""",
m AS (SELECT period, node, rank FROM final WHERE node IS NOT NULL AND rank IS NOT NULL)
SELECT period, node, rank, CAST(pos AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY period ORDER BY {near_key('rank')}, node) AS pos FROM m)
WHERE pos <= 10
"""

RANK_SHARE_BY_SPECIALTY_SQL = f"""
WITH r AS ({_COMPAT} SELECT node, rank FROM final WHERE node IS NOT NULL AND rank IS NOT NULL),
a AS (SELECT npi, taxonomy_code FROM ({UPSERT_PROVIDERS_SQL}) WHERE active),
c AS (SELECT code, min(classification) AS classification FROM taxonomy GROUP BY code),
g AS (SELECT c.classification, count(*) AS providers, sum(r.rank) AS rank_total
      FROM r JOIN a ON r.node = a.npi LEFT JOIN c ON a.taxonomy_code = c.code GROUP BY c.classification)
SELECT classification, providers, rank_total, rank_total / (SELECT sum(rank_total) FROM g) AS rank_share FROM g
"""

RANK_HISTORY_SQL = _COMPAT + """
SELECT CAST(step AS INTEGER) AS iteration, node, rank
FROM (SELECT node, rank, 0 AS step FROM s0 UNION ALL SELECT node, rank, step FROM allsteps)
WHERE step <= (SELECT k FROM stop)
"""

REFERENCE_SQL: dict[str, str] = {
    "rank_history": RANK_HISTORY_SQL,
    "top_ranked_by_period": TOP_RANKED_BY_PERIOD_SQL,
    "rank_share_by_specialty": RANK_SHARE_BY_SPECIALTY_SQL,
    "resume_ranking": RESUME_RANKING_SQL,
    "referral_reciprocity": REFERRAL_RECIPROCITY_SQL,
    "rank_movers_by_period": RANK_MOVERS_BY_PERIOD_SQL,
    "clean_providers": CLEAN_PROVIDERS_SQL,
    "clean_providers_quoted": CLEAN_PROVIDERS_QUOTED_SQL,
    "ingest_registry": INGEST_REGISTRY_SQL,
    "upsert_providers": UPSERT_PROVIDERS_SQL,
    "provider_names": PROVIDER_NAMES_SQL,
    "registry_shift_audit": REGISTRY_SHIFT_AUDIT_SQL,
    "taxonomy_duplicates": TAXONOMY_DUPLICATES_SQL,
    "attach_taxonomy": ATTACH_TAXONOMY_SQL,
    "attach_providers": ATTACH_PROVIDERS_SQL,
    "attach_labels": ATTACH_LABELS_SQL,
    "text_length": TEXT_LENGTH_SQL,
    "adjacency": ADJACENCY_SQL,
    "count_sources": COUNT_SOURCES_SQL,
    "in_degree": IN_DEGREE_SQL,
    "out_degree": OUT_DEGREE_SQL,
    "top_by_degree": TOP_BY_DEGREE_SQL,
    "dangling_nodes": DANGLING_NODES_SQL,
    "edges_into": EDGES_INTO_SQL,
    "registered_subgraph": REGISTERED_SUBGRAPH_SQL,
    "unknown_endpoints": UNKNOWN_ENDPOINTS_SQL,
    "edge_quality_profile": EDGE_QUALITY_PROFILE_SQL,
    "ingest_referrals": INGEST_REFERRALS_SQL,
    "upsert_referrals": UPSERT_REFERRALS_SQL,
    "deactivated_with_referrals": DEACTIVATED_WITH_REFERRALS_SQL,
    "referral_flows_by_state": REFERRAL_FLOWS_BY_STATE_SQL,
    "referral_flows_by_specialty": REFERRAL_FLOWS_BY_SPECIALTY_SQL,
    "rank_contributions": RANK_CONTRIBUTIONS_SQL,
    "inbound_mass": INBOUND_MASS_SQL,
    "rank_deltas": RANK_DELTAS_SQL,
    "max_delta": MAX_DELTA_SQL,
    "top_ranked": TOP_RANKED_SQL,
    "initial_ranks": INITIAL_RANKS_SQL,
    "pagerank_compat": PAGERANK_COMPAT_SQL,
    "convergence_history": CONVERGENCE_HISTORY_SQL,
    "rank_mass_by_step": RANK_MASS_BY_STEP_SQL,
    "null_rank_nodes": NULL_RANK_NODES_SQL,
    "pagerank_scaled_tol": PAGERANK_SCALED_TOL_SQL,
    "pagerank_converged": PAGERANK_CONVERGED_SQL,
    "pagerank_reversed": PAGERANK_REVERSED_SQL,
    "pagerank_standard": PAGERANK_STANDARD_SQL,
    "damping_sweep": DAMPING_SWEEP_SQL,
    "pagerank_by_period": PAGERANK_BY_PERIOD_SQL,
    "influential_subgraph_ranks": INFLUENTIAL_SUBGRAPH_RANKS_SQL,
    "mode_comparison": MODE_COMPARISON_SQL,
    "node_profile": NODE_PROFILE_SQL,
    "rank_providers": RANK_PROVIDERS_SQL,
    "rank_providers_top1000": RANK_PROVIDERS_TOP1000_SQL,
    "provider_report": PROVIDER_REPORT_SQL,
    "report_dropouts": REPORT_DROPOUTS_SQL,
    "top_ranked_by_state": TOP_RANKED_BY_STATE_SQL,
    "top_ranked_by_specialty": TOP_RANKED_BY_SPECIALTY_SQL,
}
