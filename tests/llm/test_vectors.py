"""Vector jobs against brute force, with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import cover_tree, projection_links


def table(spark, seed=3, n=400):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((40, 16))
    vectors = (centres[rng.integers(0, 40, n)] + 0.08 * rng.standard_normal((n, 16))).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (500, rows[0][1], 0), (501, None, 0), (502, [0.0] * 16, 0), (503, [float("nan")] * 16, 0),
             (504, [1.0, None], 0), (505, rows[0][1], None), (600, [1.0, 2.0], 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), rows


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def groups(links):
    """Smallest id that links lead to, for every id."""
    root = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, others in links.items():
            low = min([root[i], *(root[j] for j in others)])
            for j in [i, *others]:
                changed |= root[j] != low
                root[j] = low
    return root


@pytest.mark.parametrize("cells", [None, (20, 8)])
def test_links_match_brute_force(spark, monkeypatch, cells):
    if cells:
        monkeypatch.setattr(projection_links, "CELL", cells[0])
        monkeypatch.setattr(projection_links, "PART", cells[1])
    df, rows = table(spark)
    want, linked = {}, {}
    for at, (i, v, label) in enumerate(rows):
        links = [j for other, (j, w, l2) in enumerate(rows) if at != other and label is not None and label == l2
                 and usable(v) and usable(w) and len(v) == len(w) and any(v) and any(w)
                 and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
        want.setdefault(i, []).append(len(links))
        linked.setdefault(i, set()).update(links)
    found = projection_links.link_vectors(df).collect()
    assert len(found) == len(rows)
    total = sum(map(sum, want.values()))
    assert total > 1000 and 0.99 * total <= sum(r["n_links"] for r in found) <= total
    assert all(r["n_links"] <= max(want[r["vec_id"]]) for r in found)
    root = groups(linked)
    assert all(r["component_id"] == root[r["vec_id"]] and r["kept"] == (r["component_id"] == r["vec_id"]) for r in found)


def test_links_across_borders_are_found_once(spark, monkeypatch):
    monkeypatch.setattr(projection_links, "CELL", 50)
    rng = np.random.default_rng(9)
    ring = [(np.cos(a), np.sin(a), 0.01 * z) for a, z in zip(rng.uniform(0, 6.3, 1500), rng.standard_normal(1500))]
    unit = np.array(ring) / np.linalg.norm(ring, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.999).sum(1) - 1
    df = spark.createDataFrame([(i, list(map(float, v)), 1) for i, v in enumerate(ring)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in projection_links.link_vectors(df, least=0.999).collect()}
    got = np.array([found[i] for i in range(len(ring))])
    assert (got <= want).all() and got.sum() >= 0.99 * want.sum()
    nodes = df.selectExpr("vec_id as node", "1L as copies", "embedding as vector", "7L as family")
    assert projection_links._dealt(nodes, np.sqrt(0.002)).count() < 3 * len(ring)  # vectors sent


@pytest.mark.parametrize("blocks", [None, (50, 2)])
def test_highest_products_match_brute_force(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(cover_tree, "DATA_BLOCK", blocks[0])
        monkeypatch.setattr(cover_tree, "QUERY_BLOCK", blocks[1])
    df, rows = table(spark)
    whole = [(i, np.floor(np.array(v, float) * 1024).astype(int)) for i, v, _ in rows if usable(v)]
    want = []
    for at, (i, v) in enumerate(whole):
        if i % 100 == 0:
            scores = sorted((-int(v @ w), j) for other, (j, w) in enumerate(whole) if other != at and len(w) == len(v))[:10]
            want += [(i, rank + 1, j, -s) for rank, (s, j) in enumerate(scores)]
    assert sorted(map(tuple, cover_tree.highest_products(df).collect())) == sorted(want)


def test_vectors_go_only_to_queries_they_can_serve(spark, monkeypatch):
    monkeypatch.setattr(cover_tree, "DATA_BLOCK", 100)
    monkeypatch.setattr(cover_tree, "QUERY_BLOCK", 5)
    sent, meet = [], cover_tree._meetings

    def counted(*args):
        sent.append(meet(*args).where("not asks").count())
        return meet(*args)

    monkeypatch.setattr(cover_tree, "_meetings", counted)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    rows = [(i, (centres[i // 7 % 20] + 0.02 * rng.standard_normal(16)).tolist()) for i in range(4000)]
    found = cover_tree.highest_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=40)
    assert found.count() == 1000
    assert sum(sent) < 4 * len(rows)  # each of the 20 blocks of queries against all rows would be 20 times


def test_empty_table(spark):
    none = table(spark, n=1)[0].where("false")
    assert projection_links.link_vectors(none).count() == 0 and cover_tree.highest_products(none).count() == 0
