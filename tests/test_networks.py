"""Network jobs against their reference SQL and against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

from compare import diff
from linkrank.operators import ranking as R
from linkrank.operators import alternatives as A
from linkrank.operators import specialties as S
from linkrank.operators.alternatives import alternative_providers
from linkrank.operators.closeness import closeness
from linkrank.operators.cohesion import partner_cohesion
from linkrank.operators.hits import hubs_and_authorities
from linkrank.operators.reach import bow_tie
from linkrank.operators.specialties import infer_labels
from linkrank.session import checkpoint_root, local_path


def frame(spark, edges):
    return spark.createDataFrame([(b, a) for a, b in edges] + [("x", None), (None, "y")], "dst string, src string")


def plain_bow_tie(edges):
    nodes = sorted({n for e in edges for n in e})

    def reached(start, links):
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            for a, b in links:
                if a == at and b not in seen:
                    seen.add(b)
                    todo.append(b)
        return seen

    down = {n: reached(n, edges) for n in nodes}
    groups = {n: frozenset(m for m in down[n] if n in down[m]) for n in nodes}
    core = min(groups.values(), key=lambda g: (-len(g), min(g)))
    one = min(core)
    return {n: "core" if n in core else "upstream" if one in down[n] else "downstream" if n in down[one] else "other" for n in nodes}


def random_edges(seed):
    rng = random.Random(seed)
    names = [f"n{i:02d}" for i in range(rng.randint(4, 30))]
    return [(rng.choice(names), rng.choice(names)) for _ in range(int(len(names) * rng.uniform(0.5, 2)))]


GRAPHS = {
    "chain": [(f"{i:02d}", f"{i + 1:02d}") for i in range(25)],
    "backward chain": [(f"{i + 1:02d}", f"{i:02d}") for i in range(25)],
    "late core": [("a", "b"), ("a", "c"), ("b", "a"), *[(f"z{i}", f"z{(i + 1) % 5}") for i in range(5)], ("z0", "b"), ("q", "q")],
    "many pairs": [e for i in range(8) for e in ((f"a{i}", f"b{i}"), (f"b{i}", f"a{i}"), (f"b{i}", f"a{(i + 1) % 8}x"))],
    **{f"random {seed}": random_edges(seed) for seed in range(4)},
}


@pytest.mark.parametrize("name", GRAPHS)
def test_bow_tie_matches_brute_force(spark, name):
    edges = GRAPHS[name]
    found = {r["node"]: r["part"] for r in bow_tie(frame(spark, edges * 2)).collect()}
    assert found == plain_bow_tie(edges)


def test_bow_tie_turns_with_the_links(spark):
    edges = frame(spark, random_edges(9))
    turned = {"upstream": "downstream", "downstream": "upstream"}
    there = {r["node"]: r["part"] for r in bow_tie(edges).collect()}
    back = {r["node"]: r["part"] for r in bow_tie(edges, src="dst", dst="src").collect()}
    assert back == {n: turned.get(p, p) for n, p in there.items()}
    assert bow_tie(frame(spark, [])).count() == 0


def plain_scores(edges, steps=5, tol=0.00004):
    nodes = {n for e in edges for n in e}
    authority = referrer = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(steps):
        before = {**{(n, 0): s for n, s in authority.items()}, **{(n, 1): s for n, s in referrer.items()}}
        new = Counter()
        for a, b in edges:
            new[b] += referrer[a]
        back = Counter()
        for a, b in edges:
            back[a] += new[b]
        authority = {n: new[n] / sum(new.values()) for n in nodes}
        referrer = {n: back[n] / sum(back.values()) for n in nodes}
        after = {**{(n, 0): s for n, s in authority.items()}, **{(n, 1): s for n, s in referrer.items()}}
        if max(abs(after[k] - before[k]) for k in after) < tol:
            break
    return authority, referrer


@pytest.mark.parametrize("hot", [False, True])
def test_hubs_and_authorities_match_a_plain_run(spark, monkeypatch, hot):
    if hot:  # a few links already make a node hot
        monkeypatch.setattr(R, "hub_threshold", lambda total, partitions: 4)
    edges = random_edges(3) * 2 + random_edges(5)
    found = hubs_and_authorities(frame(spark, edges)).collect()
    authority, referrer = plain_scores(edges)
    assert {r["node"]: r["authority"] for r in found} == pytest.approx(authority)
    assert {r["node"]: r["referrer"] for r in found} == pytest.approx(referrer)
    assert sum(r["authority"] for r in found) == pytest.approx(1) and sum(r["referrer"] for r in found) == pytest.approx(1)
    assert hubs_and_authorities(frame(spark, [])).count() == 0


def plain_alternatives(code, referrers, k=10):
    rows = []
    for a in code:
        shared = [(-len(referrers[a] & referrers[b]), b) for b in code if a != b and code[a] == code[b] and referrers[a] & referrers[b]]
        rows += [(a, b, -s, at + 1) for at, (s, b) in enumerate(sorted(shared)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("listed", [2, 5, 1000])
def test_alternatives_match_brute_force(spark, listed):
    """Referrers of half the providers, with lists paired or not."""
    rng = random.Random(listed)
    code = {f"p{i:03d}": rng.choice("AAB") for i in range(90)}
    referrers = {p: {f"r{j}" for j in range(4) if rng.random() < 0.5} | {f"s{rng.randrange(60)}" for _ in range(rng.randrange(4))} for p in code}
    edges = [(p, r) for p, own in referrers.items() for r in own] * 2 + [("p001", None), ("unknown", "r1")]
    found = alternative_providers(spark.createDataFrame(list(code.items()), "npi string, code string"),
                                  spark.createDataFrame(edges, "dst string, src string"), k=4, listed=listed).collect()
    assert sorted(map(tuple, found)) == plain_alternatives(code, referrers, 4)


def test_listed_providers_are_paired_once(spark):
    lists = spark.createDataFrame([(p, "A", r) for r in ("r1", "r2") for p in "abc"], "npi string, code string, referrer string")
    assert sorted(map(tuple, A._pairs(lists).collect())) == [("a", "b", 2), ("a", "c", 2), ("b", "c", 2)]


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_cohesion_sends_lists_instead_of_pairs_of_partners(spark):
    rng = random.Random(5)
    edges = [(f"n{i}", f"n{j}") for i in range(12) for j in range(i)] + [(f"n{rng.randrange(40)}", f"n{rng.randrange(40)}") for _ in range(150)]
    partners = {n: {m for e in edges for m in e if n in e and m != n} for e in edges for n in e}
    found = partner_cohesion(frame(spark, edges * 2))
    assert {r["node"]: (r["partners"], r["linked_pairs"]) for r in found.collect()} == {
        n: (len(own), sum(len(own & partners[m]) for m in own) // 2) for n, own in partners.items() if own}
    assert "array_intersect" in plan(found)


def test_repair_of_single_ids(spark):
    from linkrank.functions.text import provider_id_is_valid, trimmed_id
    ids = ["  1234567893 ", "1234567893.0", "1234567893.0 ", "1234567893.0.0", "1234567890", "123456789", "١234567893", "1234567893\n", "", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select(trimmed_id("id").alias("id"))
    assert [r[0] for r in df.select(provider_id_is_valid(df["id"])).collect()] == [True, True, True, False, False, False, False, True, False, None]


def plain_closeness(edges):
    before = {n: set() for e in edges for n in e}
    for a, b in edges:
        before[b].add(a)
    found = {}
    for node in before:
        seen, at, distance, total = {node}, {node}, 0, 0.0
        while at:
            distance += 1
            at = {a for b in at for a in before[b]} - seen
            seen |= at
            total += len(at) / distance
        found[node] = total
    return found


@pytest.mark.parametrize("name", GRAPHS)
def test_closeness_of_small_graphs(spark, name):
    found = {r["node"]: r["closeness"] for r in closeness(frame(spark, GRAPHS[name] * 2)).collect()}
    assert found == pytest.approx(plain_closeness(GRAPHS[name]))


def test_closeness_of_large_sets_is_near_the_exact_one(spark):
    rng = random.Random(4)
    edges = [(f"n{rng.randrange(6000)}", f"n{int(6000 * rng.random() ** 2)}") for _ in range(15_000)]
    found = {r["node"]: r["closeness"] for r in closeness(frame(spark, edges)).collect()}
    exact = plain_closeness(edges)
    assert found.keys() == exact.keys()
    for node in sorted(exact)[::10]:
        assert found[node] == pytest.approx(exact[node], rel=0.12)
    assert all(found[n] == 0 for n, c in exact.items() if c == 0)
    assert closeness(frame(spark, [])).count() == 0


def test_closeness_in_a_dense_network_moves_little_for_each_node(spark):
    rng = random.Random(5)
    core, fringe = 4000, 300
    edges = [(f"n{i}", f"n{(i + 1) % core if k == 0 else rng.randrange(core)}") for i in range(core) for k in range(6)]
    edges += [(f"f{i}", f"f{i + 1}" if i % 20 < 19 else f"n{i}") for i in range(fringe)]
    folder = Path(local_path(checkpoint_root(spark)))
    before = {f for f in folder.rglob("*") if f.is_file()}
    found = {r["node"]: r["closeness"] for r in closeness(frame(spark, edges)).collect()}
    written = sum(f.stat().st_size for f in folder.rglob("*") if f.is_file() and f not in before)
    assert written < 2048 * len(found)  # less than one sketch for each node
    exact = plain_closeness(edges)
    assert found.keys() == exact.keys()
    for node in sorted(exact)[::20]:
        assert found[node] == pytest.approx(exact[node], rel=0.12)
    assert all(found[f"f{i}"] == pytest.approx(exact[f"f{i}"]) for i in range(fringe))


def labelled_graph(partner_of, labels=12, nodes=900):
    """Nodes whose label is their number modulo ``labels``, each with five
    links to nodes of the label that ``partner_of`` gives; a quarter is asked."""
    rng = random.Random(7)
    edges = [(i, rng.randrange(nodes // labels) * labels + partner_of(i % labels)) for i in range(nodes) for _ in range(5)]
    own = {f"n{i}": f"label {i % labels:02d}" for i in range(nodes)}
    return [(f"n{a}", f"n{b}") for a, b in edges], own, [f"n{i}" for i in range(nodes) if i % 4 == (i // labels) % 4]


@pytest.mark.parametrize("partner_of", [lambda label: label, lambda label: (label + 5) % 12], ids=["same label", "other label"])
def test_labels_are_learned_from_partners(spark, partner_of):
    edges, own, asked = labelled_graph(partner_of)
    known = spark.createDataFrame([(n, label) for n, label in own.items() if n not in set(asked)], "node string, label string")
    found, quality = infer_labels(frame(spark, edges * 2), known, spark.createDataFrame([(n,) for n in [*asked, "alone"]], "node string"))
    found = {r["node"]: r for r in found.collect()}
    assert found.keys() == {*asked, "alone"}
    assert sum(found[n]["label"] == own[n] for n in asked) >= 0.95 * len(asked)
    assert all(0 <= r["confidence"] <= 1 for r in found.values()) and found["alone"]["confidence"] < 0.2
    measured = quality.first()
    assert measured["held_out"] > 50 and measured["right"] >= 0.95 and measured["commonest"] < 0.2


def test_scores_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(S, "SCORES_PER_TASK", 12)
    edges, own, asked = labelled_graph(lambda label: label)
    known = spark.createDataFrame([(n, label) for n, label in own.items() if n not in set(asked)], "node string, label string")
    found, _ = infer_labels(frame(spark, edges), known, spark.createDataFrame([(n,) for n in asked], "node string"))
    assert "RepartitionByExpression [node" in plan(found) and f", {len(asked)}" in plan(found)


def test_labels_without_anything_to_learn_from(spark):
    none = spark.createDataFrame([], "node string, label string")
    asked = spark.createDataFrame([("a",), ("b",)], "node string")
    found, quality = infer_labels(frame(spark, [("a", "b")]), none, asked)
    assert found.count() == 0 and tuple(quality.first()) == (0, None, None)
    one = spark.createDataFrame([("c", "only")], "node string, label string")
    found, _ = infer_labels(frame(spark, [("a", "b"), ("a", "c")]), one, asked)
    assert {(r["node"], r["label"], r["confidence"]) for r in found.collect()} == {("a", "only", 1.0), ("b", "only", 1.0)}
