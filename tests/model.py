"""A small exact model of the two rank rules, in plain Python, for tests."""

from __future__ import annotations

from collections import Counter, defaultdict


def compat(edges, damping=0.85, tol=0.00004, max_iter=5):
    """``edges``: (dst, src) pairs.  Returns ({node: rank}, last_step)."""
    sources = {s for _, s in edges}
    n = len({s for s in sources if s is not None})
    if n == 0:
        return {}, 0
    outdeg = Counter(s for d, s in edges if d is not None)
    rank = {s: 1.0 / n for s in sources}
    step = 0
    for step in range(1, max_iter + 1):
        inflow = defaultdict(list)
        for d, s in edges:
            if d is not None and rank.get(s) is not None:
                inflow[d].append(rank[s] / outdeg[s])
        new = {v: ((1 - damping) / n + damping * sum(inflow[v])) if v is not None and inflow.get(v) else None
               for v in rank}
        deltas = [abs(new[v] - rank[v]) for v in rank if new[v] is not None and rank[v] is not None]
        delta = max(deltas) if deltas else None
        rank = new
        if delta is None or delta < tol:
            break
    return rank, step


def standard(edges, damping=0.85, tol=0.00004, max_iter=5):
    e = [(d, s) for d, s in edges if d is not None and s is not None]
    nodes = {x for pair in e for x in pair}
    m = len(nodes)
    if m == 0:
        return {}, 0
    outdeg = Counter(s for _, s in e)
    rank = {v: 1.0 / m for v in nodes}
    step = 0
    for step in range(1, max_iter + 1):
        dangling = sum(r for v, r in rank.items() if outdeg[v] == 0)
        inflow = defaultdict(float)
        for d, s in e:
            inflow[d] += rank[s] / outdeg[s]
        new = {v: (1 - damping) / m + damping * (inflow[v] + dangling / m) for v in nodes}
        delta = max(abs(new[v] - rank[v]) for v in nodes)
        rank = new
        if delta < tol:
            break
    return rank, step
