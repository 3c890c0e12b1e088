"""Jobs without an exact answer, checked on the sf0.01 tables against their stated error bounds,
against exact computations, or on held-out accuracy."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from gavel.plans import jobs
from gavel.plans.analytics import co_viewed_items
from gavel.sources.tables import scan_table


@pytest.fixture(scope="module")
def bids(spark, sf001):
    return scan_table(spark, sf001, "bid").dropDuplicates(["bid_id"])


def test_sale_model_beats_the_base_rate_and_repeats(spark, sf001):
    scored = jobs.item_sale_model(spark, sf001)
    rows = scored.collect()
    assert all(0.0 <= r.p_sold <= 1.0 for r in rows)
    train = [r.label for r in rows if not r.is_holdout]
    base = sum(train) / len(train)
    hold = [r for r in rows if r.is_holdout]

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.p_sold, r.label) for r in hold) / len(hold)
    base_loss = sum(loss(base, r.label) for r in hold) / len(hold)
    assert model_loss <= base_loss + 0.01
    again = {r.item_id: r.p_sold for r in jobs.item_sale_model(spark, sf001).collect()}
    assert all(abs(again[r.item_id] - r.p_sold) < 1e-9 for r in rows)


def test_price_model_beats_the_mean(spark, sf001):
    rows = jobs.final_price_model(spark, sf001).collect()
    train = [r.y for r in rows if not r.is_holdout]
    mean = sum(train) / len(train)
    hold = [r for r in rows if r.is_holdout]
    rmse = math.sqrt(sum((r.y - r.y_hat) ** 2 for r in hold) / len(hold))
    base = math.sqrt(sum((r.y - mean) ** 2 for r in hold) / len(hold))
    assert rmse <= base


def test_bid_quantiles_within_rank_error(spark, sf001, bids):
    got = {r.category_id: r for r in jobs.approx_bid_quantiles(spark, sf001).collect()}
    item = scan_table(spark, sf001, "item").select("item_id", "category_id")
    amounts = defaultdict(list)
    for r in bids.where(F.col("bid_amount") > 0).join(item, "item_id").collect():
        amounts[r.category_id].append(float(r.bid_amount))
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[cat].bids == n
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
        assert got[cat].p50 <= got[cat].p90 <= got[cat].p99


def test_daily_viewers_within_two_percent(spark, sf001):
    got = {r.day: r.viewers_est for r in jobs.approx_daily_active_viewers(spark, sf001).collect()}
    views = scan_table(spark, sf001, "viewed_items")
    exact = {r.day: r.n for r in views.groupBy(F.to_date("save_date").alias("day")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.02 * exact[d] for d in exact)


def test_distinct_bidders_within_five_percent(spark, sf001):
    got = {r.item_id: r.bidders_est for r in jobs.approx_distinct_bidders(spark, sf001).collect()}
    exact = {r.item_id: r.n for r in scan_table(spark, sf001, "bid").groupBy("item_id").agg(
        F.count_distinct("bidder_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[i] - exact[i]) <= 0.05 * exact[i] and got[i] >= 1 for i in exact)


def test_sample_covers_every_item(spark, sf001, bids):
    sample = jobs.sample_bids_by_item(spark, sf001)
    assert sample.select("item_id").distinct().count() == bids.select("item_id").distinct().count()
    assert sample.join(bids, list(sample.columns), "left_anti").count() == 0


def test_every_user_gets_one_segment(spark, sf001):
    seg = jobs.user_segments(spark, sf001)
    users = scan_table(spark, sf001, "user_account").select("user_id").distinct().count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_co_views_same_for_light_and_blocked_users(spark, sf001):
    views = scan_table(spark, sf001, "viewed_items")
    plain = sorted(map(tuple, co_viewed_items(views, block_items=10 ** 9).collect()))
    blocked = sorted(map(tuple, co_viewed_items(views, block_items=3).collect()))
    assert plain == blocked and plain


def test_distinct_estimates_on_the_odd_tables(spark, data_dir):
    import os

    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    got = {r.item_id: r.bidders_est for r in jobs.approx_distinct_bidders(spark, path).collect()}
    exact = {r.item_id: r.n for r in scan_table(spark, path, "bid").groupBy("item_id").agg(
        F.count_distinct("bidder_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[i] - exact[i]) <= 0.05 * exact[i] and got[i] >= 1 for i in exact)
    days = {r.day: r.viewers_est for r in jobs.approx_daily_active_viewers(spark, path).collect()}
    views = scan_table(spark, path, "viewed_items")
    want = {r.day: r.n for r in views.groupBy(F.to_date("save_date").alias("day")).agg(
        F.count_distinct("user_id").alias("n")).collect()}
    assert set(days) == set(want)
    assert all(abs(days[d] - want[d]) <= 0.02 * want[d] for d in want)
