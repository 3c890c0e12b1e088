"""The coupon auction against the best of all assignments on small made-up orders, and its laws on whole tables."""

import os
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from gavel.operators import coupons
from gavel.operators.coupon_auction import coupon_assignment
from gavel.sources.tables import scan_table

from scenario import D, T, frame, ts


def best_total(savings, uses):
    """Largest sum over all ways to give each order at most one coupon within the coupons' uses."""
    names = sorted(uses)

    @lru_cache(None)
    def most(k, left):
        if k == len(savings):
            return D(0)
        found = most(k + 1, left)
        for i, name in enumerate(names):
            if left[i] and name in savings[k]:
                found = max(found, savings[k][name] + most(k + 1, left[:i] + (left[i] - 1,) + left[i + 1:]))
        return found

    return most(0, tuple(min(uses[n], len(savings)) for n in names))


@pytest.mark.parametrize("seed", [1, 2])
def test_savings_are_close_to_the_best(spark, seed):
    rng = random.Random(seed)
    orders = [(i, i, 1, ts(rng.randint(1, 20)), None, "pending") for i in range(14)]
    lines = [(i, item, T, 1, D(rng.randint(5, 200))) for i in range(13) for item in rng.sample(range(1, 5), 2)]
    codes = [
        (1, None, "A", "percentage", D(20), None, None, 0, 3), (2, 2, "B", "percentage", D(50), None, None, 1, 4), (3, None, "C", "fixed", D(25), ts(10), None, 0, 2),
        (4, None, "D", "percentage", D(30), None, D(150), 0, 2), (5, None, "E", "percentage", D(4), None, None, 0, 2147483646), (6, None, "F", "fixed", D(90), None, None, 5, 5),
    ]
    savings = []
    for order in orders:
        own = [(item, price) for cart, item, _, _, price in lines if cart == order[0]]
        goods, found = sum(p for _, p in own), {}
        for code, item, _, kind, value, until, least, used, limit in codes:
            base = sum(p for k, p in own if item in (None, k))
            if not (until and order[3] > until) and not (least and goods < least) and used < limit:
                saved = min(base, round(base * value / 100, 2) if kind == "percentage" else value)
                if saved > 0:
                    found[code] = saved
        savings.append(found)
    tables = [frame(spark, name, rows) for name, rows in (("customer_order", orders + orders[:3]), ("cart_item", lines), ("discount_code", codes))]
    rows = coupon_assignment(*tables).collect()
    left = {c[0]: c[8] - c[7] for c in codes}
    assert sorted(r.order_id for r in rows) == list(range(14))
    for r in rows:
        assert r.discount == (savings[r.order_id][r.coupon_id] if r.coupon_id else 0)
        if r.coupon_id:
            left[r.coupon_id] -= 1
    assert min(left.values()) >= 0
    assert sum(r.discount for r in rows) >= D("0.99") * best_total(savings, {c[0]: c[8] - c[7] for c in codes})


def test_discounts_are_what_orders_would_be_granted(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    orders, lines, codes, shipping = (scan_table(spark, root, n) for n in ("customer_order", "cart_item", "discount_code", "shipping"))
    given = coupon_assignment(orders, lines, codes).cache()
    assert given.count() == orders.select("order_id").distinct().count()
    with_coupon = orders.drop("coupon_id").join(given.select("order_id", "coupon_id"), "order_id").select(orders.columns)
    verdicts = coupons.validate_coupons(with_coupon, lines, codes)
    assert verdicts.where(~F.col("verdict").isin("accepted", "no_coupon")).count() == 0
    granted = coupons.order_payable(with_coupon, lines, codes, shipping, verdicts).select("order_id", F.col("discount").alias("granted"))
    assert given.join(granted, "order_id").where("granted <> discount").count() == 0
