"""Connected components and account rings against a plain union-find."""

from __future__ import annotations

import random

from wagerlake.operators.graph import connected_components
from wagerlake.plans import monitoring


def union_find(pairs):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components_of_random_graphs(spark):
    draw = random.Random(2)
    links = [(g, f"n{draw.randrange(250):03}", f"n{draw.randrange(250):03}") for g in "xy" for _ in range(110)]
    links += [("z", "hub", f"leaf{i}") for i in range(300)] + [("z", "solo", "solo"), ("z", None, "hub")]
    found = connected_components(spark.createDataFrame(links, "graph string, a string, b string"), ["graph"]).collect()
    expected = union_find(((g, a), (g, b)) for g, a, b in links if a is not None)
    assert len(found) == len(expected)
    assert {(r.graph, r.node): (r.graph, r.root) for r in found} == expected


def test_rings_hold_the_linked_accounts(spark, sf_dir):
    linked = monitoring.linked_accounts(spark, sf_dir).select("client_site_id", "player_id", "linked_players").collect()
    expected = union_find(((r.client_site_id, r.player_id), (r.client_site_id, other))
                          for r in linked for other in r.linked_players)
    rings = monitoring.account_rings(spark, sf_dir).collect()
    assert rings and {(r.client_site_id, r.player_id): (r.client_site_id, r.ring_id) for r in rings} == expected
    assert len(rings) == len(expected)
