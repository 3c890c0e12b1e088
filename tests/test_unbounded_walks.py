"""Walks and groupings of any depth come out whole."""

import random

from gavel.operators import graphs
from gavel.operators.hierarchy import walk_categories
from gavel.operators.sketches import sample_bids_by_item


def _roots(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_join_crossing_stars(spark):
    rng = random.Random(3)
    edges = [(3, 1), (3, 2), (4, 0), (4, 2), (5, 0)]
    for k in range(1, 150):  # many small graphs at once, on ids of their own
        edges += [(10 * k + rng.randrange(7), 10 * k + rng.randrange(7)) for _ in range(rng.randrange(3, 8))]
    nodes = sorted({n for e in edges for n in e})
    found = graphs.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    ).collect()
    assert len(found) == len(nodes)
    assert {r.node: r.component_id for r in found} == _roots(edges, nodes)


def test_long_chains_and_cycles_are_walked_to_their_end(spark):
    chain = [(n, f"c{n}", n - 1 if n > 1 else None) for n in range(1, 201)]
    cycle = [(n, f"c{n}", 1001 + (n - 1000) % 100) for n in range(1001, 1101)]
    more = [(2000, "tail", 1050), (3000, "lost", 9999), (3001, "under lost", 3000)]
    found = {r.category_id: r for r in walk_categories(
        spark.createDataFrame(chain + cycle + more, "category_id long, category_name string, parent_category_id long")
    ).collect()}
    assert all(found[n].visited == list(range(n, 0, -1)) and found[n].top_id == 1 for n in range(1, 201))
    assert all(found[n].in_cycle and found[n].top_id is None and len(set(found[n].visited)) == 100 for n in range(1001, 1101))
    assert found[2000].in_cycle and len(found[2000].visited) == 101
    assert found[3001].dangling and found[3001].top_id == 3000 and found[3001].names == ["under lost", "lost"]


def test_bid_samples_have_their_exact_size(spark):
    bids = spark.range(5000).selectExpr(
        "id bid_id", "case when id < 3210 then 1L when id < 3310 then 2L else id end item_id", "1L bidder_id", "1.0 bid_amount", "now() bid_time"
    )
    sizes = {r.item_id: r["count"] for r in sample_bids_by_item(bids).groupBy("item_id").count().collect()}
    assert sizes[1] == 33 and sizes[2] == 1 and all(sizes[n] == 1 for n in range(3310, 5000))
