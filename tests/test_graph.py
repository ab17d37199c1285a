"""Connected components through shared values, against a brute-force union-find."""

import random

from vigil.operators.graph import connected_components


def _brute(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_via = {}
    for n, v in links:
        by_via.setdefault(v, []).append(n)
    for members in by_via.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(group) for group in comp.values() for n in group}


def test_chains_and_islands(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(60)]
    # A long chain (like a burst of sliding windows), some random links and isolated nodes.
    links = [(nodes[i], f"v{i}") for i in range(30)] + [(nodes[i + 1], f"v{i}") for i in range(29)]
    links += [(rng.choice(nodes[30:50]), f"w{rng.randint(0, 8)}") for _ in range(25)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, via string"))
    assert {r["node"]: r["component"] for r in got.collect()} == _brute(nodes, links)
