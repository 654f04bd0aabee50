"""Reference SQL for the jobs of :mod:`linkrank.plans.networks`, in the DuckDB
dialect, over the tables registered as views under their own names.  The test
suite compares each job with its statement."""

from __future__ import annotations

from linkrank.plans.reference_sql import (
    DAMPING,
    INGEST_WITH_LINE_SQL,
    UPSERT_PROVIDERS_SQL,
    UPSERT_REFERRALS_SQL,
    compat_rank_ctes,
    near_key,
)

_BARE = r"regexp_replace(regexp_replace({c}, '^[\s\x0b\x{{85}}\p{{Z}}]+|[\s\x0b\x{{85}}\p{{Z}}]+$', '', 'g'), '\.0$', '')"
_CHECKED = ("(regexp_full_match({c}, '[0-9]{{10}}') AND (24 + list_sum(list_transform(range(1, 11), lambda i: "
            "CASE WHEN i % 2 = 0 THEN ascii({c}[i]) - 48 ELSE (2 * (ascii({c}[i]) - 48)) // 10 + (2 * (ascii({c}[i]) - 48)) % 10 END))) % 10 = 0)")
REPAIR_REFERRALS_SQL = f"""
SELECT d AS dst, s AS src, qty, period, received_at, d <> dst OR s <> src AS repaired
FROM (SELECT *, {_BARE.format(c='dst')} AS d, {_BARE.format(c='src')} AS s FROM referrals)
WHERE {_CHECKED.format(c='d')} AND {_CHECKED.format(c='s')}
"""

ALTERNATIVE_PROVIDERS_SQL = f"""
WITH p AS (SELECT npi, taxonomy_code AS code FROM ({UPSERT_PROVIDERS_SQL}) WHERE active AND taxonomy_code <> ''),
r AS (SELECT DISTINCT npi, code, src FROM p JOIN referrals ON dst = npi WHERE src IS NOT NULL),
shared AS (SELECT a.npi, b.npi AS alternative, count(*) AS shared
           FROM r a JOIN r b ON a.src = b.src AND a.code = b.code AND a.npi <> b.npi GROUP BY ALL)
SELECT npi, alternative, shared, CAST(row_number() OVER (PARTITION BY npi ORDER BY shared DESC, alternative) AS INTEGER) AS position
FROM shared QUALIFY position <= 10
"""

PARTNER_COHESION_SQL = """
WITH p AS (SELECT src AS a, dst AS b FROM referrals WHERE src <> dst UNION SELECT dst, src FROM referrals WHERE src <> dst),
k AS (SELECT a, count(*) AS partners FROM p GROUP BY a),
t AS (SELECT x.a, count(*) AS linked_pairs FROM p x JOIN p y ON x.a = y.a AND x.b < y.b
      JOIN p z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT k.a AS node, partners, coalesce(linked_pairs, 0) AS linked_pairs,
       CASE WHEN partners > 1 THEN coalesce(linked_pairs, 0) / (partners * (partners - 1) / 2) END AS cohesion
FROM k LEFT JOIN t ON k.a = t.a
"""

REFERRAL_BACKBONE_SQL = f"""
WITH w AS (SELECT src, dst, sum(qty) AS weight FROM ({UPSERT_REFERRALS_SQL}) WHERE src <> dst GROUP BY ALL HAVING sum(qty) > 0),
p AS (SELECT src, dst, weight, least(
        pow((sum(weight) OVER (PARTITION BY src) - weight) / sum(weight) OVER (PARTITION BY src), count(*) OVER (PARTITION BY src) - 1),
        pow((sum(weight) OVER (PARTITION BY dst) - weight) / sum(weight) OVER (PARTITION BY dst), count(*) OVER (PARTITION BY dst) - 1)) AS p_value
      FROM w)
SELECT src, dst, CAST(weight AS BIGINT) AS weight, p_value FROM p WHERE p_value < 0.05
"""

RANK_EXPLANATION_SQL = compat_rank_ctes("SELECT dst, src FROM referrals") + f""",
given AS (SELECT e.dst AS node, e.src AS referrer, {DAMPING} * count(*) * any_value(f.prev) / any_value(od.od) AS contribution
          FROM e JOIN final f ON e.src IS NOT DISTINCT FROM f.node JOIN od ON e.src IS NOT DISTINCT FROM od.src
          WHERE e.dst IS NOT NULL AND f.prev IS NOT NULL GROUP BY e.dst, e.src)
SELECT g.node, referrer, contribution, contribution / r.rank AS share,
       CAST(row_number() OVER (PARTITION BY g.node ORDER BY {near_key('contribution')}, referrer NULLS LAST) AS INTEGER) AS position
FROM given g JOIN final r ON g.node = r.node WHERE r.rank IS NOT NULL QUALIFY position <= 10
"""

_VALUES = "org_name, last_name, first_name, middle_name, city, state, taxonomy_code"
PROVIDER_HISTORY_SQL = f"""
WITH f AS (SELECT *, CAST(try_strptime(regexp_extract(source_file, '(\\d{{8}})', 1), '%Y%m%d') AS DATE) AS valid_from
           FROM ({INGEST_WITH_LINE_SQL})),
r AS (SELECT npi, valid_from, {_VALUES}, deactivated IS NULL AS active FROM f WHERE valid_from IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY npi, valid_from ORDER BY last_update DESC NULLS LAST, line DESC) = 1),
c AS (SELECT *, row({_VALUES}, active) AS now, lag(row({_VALUES}, active)) OVER (PARTITION BY npi ORDER BY valid_from) AS before FROM r),
v AS (SELECT * FROM c WHERE before IS NULL OR now IS DISTINCT FROM before)
SELECT npi, {_VALUES}, active, valid_from, lead(valid_from) OVER (PARTITION BY npi ORDER BY valid_from) AS valid_to FROM v
"""

REFERRAL_COMPLETENESS_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month
           FROM referrals WHERE dst IS NOT NULL AND src IS NOT NULL),
m AS (SELECT DISTINCT period, month FROM r),
s AS (SELECT m.period, m.month, r.qty FROM m JOIN r ON r.period = m.period AND r.month <= m.month
      QUALIFY row_number() OVER (PARTITION BY m.period, m.month, r.dst, r.src ORDER BY r.received_at DESC, r.qty DESC NULLS LAST) = 1),
t AS (SELECT period, month, count(*) AS pairs, CAST(sum(qty) AS BIGINT) AS volume FROM s GROUP BY ALL)
SELECT period, month, pairs, volume, volume / nullif(last_value(volume) OVER (
         PARTITION BY period ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS complete
FROM t
"""

NETWORK_SQL: dict[str, str] = {
}
