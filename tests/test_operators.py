"""Operators checked against brute-force versions on small built inputs with a hot key."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.operators import graphs, sketches
from gavel.operators.quantiles import exact_quantiles
from gavel.operators.sequences import previous_in_order, rank_within_limit, running_max_before
from gavel.operators.sessions import sessionize
from gavel.plans.analytics import message_threads

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 3, 1, tzinfo=UTC)


def hot_rows(n=3000, seed=3):
    """Key 1 holds about a third of the rows; times spread over ten days, some repeated."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.34 else rnd.randint(2, 40)
        when = BASE + dt.timedelta(seconds=rnd.randint(0, 10 * 86400) // 7 * 7)
        rows.append((i, key, when, rnd.randint(1, 500)))
    return rows


def test_bucketed_previous_and_running_max_equal_plain_windows(spark):
    df = spark.createDataFrame(hot_rows(), "id long, k long, t timestamp, v long")
    order = ["t", "id"]
    plain = Window.partitionBy("k").orderBy(*order)
    want = df.select(
        "id", F.lag("t").over(plain).alias("prev"),
        F.max("v").over(plain.rowsBetween(Window.unboundedPreceding, -1)).alias("hi"),
    )
    got = previous_in_order(df, "k", order, "t", "t", bucket_seconds=3600, out="prev")
    got = running_max_before(got, "k", order, "v", "t", bucket_seconds=86400, out="hi").select("id", "prev", "hi")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_rank_within_limit_equals_row_number(spark):
    df = spark.createDataFrame(hot_rows(), "id long, k long, t timestamp, v long").withColumn(
        "lim", (F.col("k") * 7 % 50 + 30).cast("long"))
    got = rank_within_limit(df, "k", ["t", "id"], "lim", "t").select("id", "within_limit")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", (F.row_number().over(w) <= F.col("lim")).alias("within_limit"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _nearest_rank(values, q):
    s = sorted(values)
    return s[math.ceil(q * len(s)) - 1]


def test_exact_quantiles_equal_nearest_rank(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, "a", "b", "b", "b"]), float(round(rnd.lognormvariate(2, 1.5), 2))) for _ in range(4000)]
    rows += [("c", 7.0)] * 5 + [("d", -1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.p50, r.p90, r.p99) for r in
           exact_quantiles(df, ["g"], "x", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    groups = defaultdict(list)
    for g, x in rows:
        groups[g].append(x)
    want = {g: (len(v), _nearest_rank(v, 0.5), _nearest_rank(v, 0.9), _nearest_rank(v, 0.99)) for g, v in groups.items()}
    assert got == want


def _union_find(edges, nodes):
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
    return {n: find(n) for n in nodes}


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 300), rnd.randint(1, 300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(400, 460)]  # one long chain
    edges += [(500, 500)]  # a self link adds only the node
    nodes = {x for e in edges for x in e}
    e = spark.createDataFrame(edges, "src long, dst long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r.node: r.component_id for r in graphs.connected_components(n, e).collect()}
    assert got == _union_find(edges, nodes)


def test_pagerank_equals_power_iteration(spark):
    rnd = random.Random(2)
    nodes = list(range(1, 41))
    weights = Counter((rnd.randint(1, 30), rnd.randint(1, 40)) for _ in range(150))
    weights = {k: v for k, v in weights.items() if k[0] != k[1]}
    e = spark.createDataFrame([(a, b, float(w)) for (a, b), w in weights.items()], "src long, dst long, w double")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r.node: r.rank for r in graphs.pagerank(n, e).collect()}
    idx = {x: i for i, x in enumerate(nodes)}
    out = Counter()
    for (a, _), w in weights.items():
        out[a] += w
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        nxt = np.full(len(nodes), 0.15 / len(nodes))
        dangling = sum(r[idx[x]] for x in nodes if out[x] == 0)
        nxt += 0.85 * dangling / len(nodes)
        for (a, b), w in weights.items():
            nxt[idx[b]] += 0.85 * r[idx[a]] * w / out[a]
        done = np.abs(nxt - r).sum() < 1e-13
        r = nxt
        if done:
            break
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[x] - r[idx[x]]) for x in nodes) < 1e-9


def test_heavy_hitters_within_bounds(spark):
    rnd = random.Random(4)
    items = [min(int(rnd.paretovariate(1.1)), 5000) for _ in range(30000)] + [None] * 50
    df = spark.createDataFrame([(i, 1, it, BASE) for i, it in enumerate(items)],
                               "viewed_item_id long, user_id long, item_id long, save_date timestamp").repartition(6)
    exact = Counter(x for x in items if x is not None)
    n = sum(exact.values())
    # With the default number of counters: every item with 0.1% of views, nothing under 0.09%.
    got = {r.item_id: r.views_est for r in sketches.approx_top_viewed_items(df).collect()}
    for item, c in exact.items():
        if c >= 0.001 * n:
            assert item in got
        if c < 0.0009 * n:
            assert item not in got
    for item, est in got.items():
        assert exact[item] <= est <= exact[item] + 0.0001 * n
    # With few counters the summary prunes, and the estimate overcounts by at most 3.5 N / k.
    k = 200
    few = {r.item_id: r.views_est for r in sketches.approx_top_viewed_items(df, share=0.05, counters=k).collect()}
    for item, c in exact.items():
        if c >= 0.05 * n:
            assert item in few
    for item, est in few.items():
        assert exact[item] <= est <= exact[item] + 3.5 * n / k


def test_sample_keeps_every_item_and_is_repeatable(spark):
    rows = [(i, 1 if i % 3 else (i % 50) + 2, 7, D("1.00"), BASE) for i in range(20000)]
    bid = spark.createDataFrame(rows, "bid_id long, item_id long, bidder_id long, bid_amount decimal(12,2), bid_time timestamp")
    a = sketches.sample_bids_by_item(bid.unionByName(bid))
    per = {r.item_id: r["count"] for r in a.groupBy("item_id").count().collect()}
    assert set(per) == {r[1] for r in rows}
    hot = sum(1 for r in rows if r[1] == 1)
    mean = 0.01 * hot
    assert mean - 4 * math.sqrt(mean) <= per[1] <= mean + 4 * math.sqrt(mean)
    assert a.count() == a.select("bid_id").distinct().count()
    b = sketches.sample_bids_by_item(bid)
    assert sorted(r.bid_id for r in a.collect()) == sorted(r.bid_id for r in b.collect())


def test_distinct_estimates_within_error(spark):
    rnd = random.Random(8)
    rows = [(i, rnd.randint(1, 20), rnd.randint(1, 3000) if i % 5 else 1) for i in range(40000)]
    bid = spark.createDataFrame(rows, "bid_id long, item_id long, bidder_id long")
    got = {r.item_id: r.bidders_est for r in sketches.approx_distinct_bidders(bid).collect()}
    exact = defaultdict(set)
    for _, item, who in rows:
        exact[item].add(who)
    for item, who in exact.items():
        assert abs(got[item] - len(who)) <= 0.05 * len(who)


def _sessions(views, gap=1800):
    out = []
    by_user = defaultdict(list)
    for vid, user, item, when in views:
        by_user[user].append((when, vid, item))
    for user, vs in by_user.items():
        vs.sort()
        cur = None
        for when, vid, item in vs:
            if cur is None or (when - cur["end"]).total_seconds() >= gap:
                cur = {"user": user, "start": when, "end": when, "views": 0, "items": set()}
                out.append(cur)
            cur["end"] = when
            cur["views"] += 1
            if item is not None:
                cur["items"].add(item)
    return sorted((s["user"], s["start"], s["end"], s["views"], len(s["items"])) for s in out)


def test_sessions_equal_brute_force(spark):
    rnd = random.Random(9)
    views, when = [], BASE
    for i in range(3000):
        when += dt.timedelta(seconds=rnd.choice([5, 60, 600, 1799, 1800, 1801, 7200]))
        views.append((i, 1 if i % 2 else rnd.randint(2, 30), rnd.choice([None, 1, 2, 3, 4]), when))
    df = spark.createDataFrame(views, "viewed_item_id long, user_id long, item_id long, save_date timestamp")
    got = sorted(
        (r.user_id, r.session_start.replace(tzinfo=UTC), r.session_end.replace(tzinfo=UTC), r.views, r.items)
        for r in sessionize(df).collect()
    )
    assert got == _sessions(views)


def test_median_delay_of_busy_threads(spark):
    rnd = random.Random(5)
    rows = [(i, *rnd.choice([(1, 2), (2, 1), (1, 2), (3, 2), (2, 3), (4, 5)]), BASE + dt.timedelta(seconds=rnd.randrange(10**6))) for i in range(600)]
    message = spark.createDataFrame(rows, "message_id long, sender_id long, receiver_id long, sent_time timestamp")
    want = sorted(message_threads(message).collect())
    assert sorted(message_threads(message, one_task=150).collect()) == want and len(want) == 3
