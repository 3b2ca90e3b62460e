"""Connected components agree with a union-find over the same edges."""

from __future__ import annotations
from melodex.operators import components


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_long_chain_converges(spark):
    # a made-up path graph n0 - n1 - ... - n63 plus a lone node
    names = [f"n{i:02d}" for i in range(64)]
    nodes = spark.createDataFrame([(n,) for n in names + ["zz"]], "node string")
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])), "src string, dst string")
    got = {r.node: (r.component, r.component_size) for r in components.connected_components(nodes, edges).collect()}
    assert got == _union_find(names + ["zz"], zip(names[1:], names[:-1]))
