"""Registry extraction, display names and the report on hand-made rows."""

from __future__ import annotations

from conftest import edges_frame
from test_ranking_fixtures import CORE

from linkrank.operators import providers as P
from linkrank.operators import ranking as R
from linkrank.plans import reports as REP

# made-up registry rows for the test: id, org, last, first, middle, city,
# state, code; None marks a bare (unquoted) empty middle name
PEOPLE = [
    ("A", "", "lee", "ann", "marie", "Austin", "TX", "T1"),
    ("B", "Acme Labs", "", "", "", "Boise", "ID", "T2"),
    ("C", "", "de la cruz", "bob", "", "Reno", "NV", "T1"),
    ("D", "", "day", "dan", "", "Mesa", "AZ", "T1"),
    ("E", "", "poe", "eve", None, "Erie", "PA", "T2"),
    ("F", "", "kim", "fay", "", "Troy", "NY", "T9"),
    ("G", "Smith, Inc", "", "", "", "Waco", "TX", "T1"),
]
POSITIONS = {1: 0, 5: 1, 6: 2, 7: 3, 8: 4, 31: 5, 32: 6, 48: 7}


def registry_line(row) -> str:
    fields = []
    for k in range(1, 50):
        if k in POSITIONS:
            v = row[POSITIONS[k]]
            fields.append("" if v is None else f'"{v}"')
        else:
            fields.append('""')
    return ",".join(fields)


def _registry(spark):
    return spark.createDataFrame([(registry_line(r), "npi_full_20130113.csv") for r in PEOPLE],
                                 "line string, source_file string")


def _taxonomy(spark):
    return spark.createDataFrame([("T1", "x", "c1", None), ("T2", "x", "c2", None)],
                                 "code string, type string, classification string, specialty string")


def test_simple_split_shifts_after_a_comma(spark):
    rows = {r["npi"]: r for r in P.clean_providers(_registry(spark)).collect()}
    g = rows["G"]
    assert (g["org_name"], g["last_name"], g["city"], g["state"], g["taxonomy_code"]) == \
        ("Smith", " Inc", "", "Waco", "")
    assert rows["E"]["middle_name"] is None and rows["C"]["middle_name"] == ""


def test_quoted_split_keeps_commas_inside_quotes(spark):
    naive = {r["npi"]: r.asDict() for r in P.clean_providers(_registry(spark)).collect()}
    quoted = {r["npi"]: r.asDict() for r in P.clean_providers_quoted(_registry(spark)).collect()}
    assert quoted["G"]["org_name"] == "Smith, Inc" and quoted["G"]["taxonomy_code"] == "T1"
    for npi in "ABCDEF":
        assert naive[npi] == quoted[npi], npi


def test_display_names(spark):
    names = {r["npi"]: r["name"] for r in P.provider_names(P.clean_providers(_registry(spark))).collect()}
    assert names["A"] == "ANN MARIE LEE"
    assert names["B"] == "  "
    assert names["C"] == "BOB  DE LA CRUZ"
    assert names["E"] is None


def test_report_on_core_graph(spark):
    run = R.pagerank(spark, edges_frame(spark, CORE))
    report = REP.provider_report(run.ranks, P.clean_providers(_registry(spark)), _taxonomy(spark), 10)
    rows = [tuple(r) for r in REP.ordered_report(report).orderBy("position").select(*REP.REPORT_COLUMNS).collect()]
    assert [r[0] for r in rows] == ["C", "B", "A", "E"]
    assert rows[0][:5] == ("C", "", "BOB  DE LA CRUZ", "Reno", "NV")
    assert rows[1][2] == "  " and rows[3][2] is None and rows[3][5] is None
    assert abs(rows[0][5] - 0.1781859170) < 1e-9


def test_popular_subgraph_of_core_graph(spark):
    e = edges_frame(spark, CORE)
    sub = REP.popular_subgraph(e, P.clean_providers(_registry(spark)), _taxonomy(spark), 2)
    edges = sorted(tuple(r) for r in sub.edges.collect())
    labels = sorted(tuple(r) for r in sub.labels.collect())
    assert edges == [("A", "C"), ("C", "A"), ("C", "A")]
    assert labels == [("A", "lee"), ("C", "de la cruz")]
    sub3 = REP.popular_subgraph(e, P.clean_providers(_registry(spark)), _taxonomy(spark), 3)
    assert len(sub3.edges.collect()) == 6
    assert ("B", "") in [tuple(r) for r in sub3.labels.collect()]
