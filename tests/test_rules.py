"""Edge cases of the price and coupon rules, and their laws checked against brute-force models."""

import datetime as dt
import random
from decimal import Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.operators import auctions, coupons
from gavel.plans import reports as R
from gavel.schema import TABLES

UTC = dt.timezone.utc


def t(day, hour=0, month=6):
    return dt.datetime(2025, month, day, hour, tzinfo=UTC)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def item_row(i, start, current, status="draft", reserve=None):
    return (i, 1, None, f"listing {i}", None, "new", D(start), reserve, D(current), t(1), t(20), status)


def test_initialize_prices_only_touches_zero(spark):
    item = frame(spark, "item", [item_row(1, "10.00", "0.00"), item_row(2, "10.00", "4.00")])
    out = {r.item_id: r.current_price for r in auctions.initialize_prices(item).collect()}
    assert out == {1: D("10.00"), 2: D("4.00")}


def test_low_bid_activates_draft_and_high_bid_keeps_sold(spark):
    item = frame(spark, "item", [item_row(1, "10.00", "0.00"), item_row(2, "10.00", "10.00", "sold")])
    bid = frame(spark, "bid", [(1, 1, 5, D("3.00"), t(2)), (2, 2, 5, D("50.00"), t(25)),
                               (3, 1, 6, D("-1.00"), t(3)), (4, 99, 6, D("80.00"), t(3))])
    out = {r.item_id: (r.current_price, r.status, r.bid_count) for r in auctions.apply_bids(item, bid).collect()}
    assert out == {1: (D("10.00"), "active", 1), 2: (D("50.00"), "sold", 1)}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(-5, 60)), min_size=1, max_size=25), st.randoms())
def test_apply_bids_ignores_order_and_repeats(spark, bids, rnd):
    item = frame(spark, "item", [item_row(i, "10.00", "0.00" if i % 2 else "12.00") for i in range(1, 5)])
    rows = [(n, i, 7, D(a), t(2)) for n, (i, a) in enumerate(bids)]
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    a = sorted(auctions.apply_bids(item, frame(spark, "bid", rows)).collect(), key=lambda r: r.item_id)
    b = sorted(auctions.apply_bids(item, frame(spark, "bid", shuffled)).collect(), key=lambda r: r.item_id)
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    for r in a:
        positive = [x for (i, x) in bids if i == r.item_id and x > 0]
        p0 = D("10.00") if r.item_id % 2 else D("12.00")
        assert r.current_price == max([p0] + [D(x) for x in positive])


def _coupon(cid, limit, count=0, expires=None, minimum=None):
    return (cid, None, f"CODE{cid}", "fixed", D("5.00"), expires, minimum, count, limit)


def _verdicts(spark, orders, lines, codes):
    o = frame(spark, "customer_order", orders)
    li = frame(spark, "cart_item", lines)
    d = frame(spark, "discount_code", codes)
    return {r.order_id: r.verdict for r in coupons.validate_coupons(o, li, d).collect()}


def test_every_verdict(spark):
    codes = [_coupon(1, 100, expires=t(10), minimum=D("100.00")), _coupon(2, 1, minimum=D("50.00"))]
    orders = [
        (1, 1, 9, t(10), 1, "pending"),   # exactly at expiry, exactly at the minimum: accepted
        (2, 2, 9, t(11), 1, "pending"),   # after expiry, also under the minimum: expired
        (3, 3, 9, t(5), 1, "pending"),    # empty cart: total NULL passes the minimum
        (4, 4, 9, t(5), None, "pending"),  # no coupon
        (5, 1, 9, t(5), 77, "pending"),   # unknown coupon
        (6, 5, 9, t(5), 1, "pending"),    # total does not fit the money type
        (7, 6, 9, t(1), 2, "pending"),    # under the minimum
        (8, 1, 9, t(2), 2, "pending"),    # the one use left
        (9, 1, 9, t(3), 2, "pending"),    # limit reached
    ]
    lines = [(1, 1, t(1), 1, D("100.00")), (2, 1, t(1), 1, D("10.00")), (4, 1, t(1), 1, D("1.00")),
             (5, 1, t(1), 2, D("9999999999.00")), (6, 1, t(1), 1, D("20.00"))]
    got = _verdicts(spark, orders, lines, codes)
    assert got == {1: "accepted", 2: "expired", 3: "accepted", 4: "no_coupon", 5: "unknown_coupon",
                   6: "total_overflow", 7: "below_minimum", 8: "accepted", 9: "limit_reached"}


def _sequential(attempts, coupon_rows):
    """Brute-force model of the rule: attempts judged one at a time in (time, id) order."""
    uses = {c[0]: c[7] for c in coupon_rows}
    limit = {c[0]: c[8] for c in coupon_rows}
    expiry = {c[0]: c[5] for c in coupon_rows}
    minimum = {c[0]: c[6] for c in coupon_rows}
    out = {}
    for oid, cid, when, total in sorted(attempts, key=lambda a: (a[2], a[0])):
        if cid not in uses:
            out[oid] = "unknown_coupon"
        elif expiry[cid] is not None and when > expiry[cid]:
            out[oid] = "expired"
        elif total is not None and minimum[cid] is not None and total < minimum[cid]:
            out[oid] = "below_minimum"
        elif uses[cid] + 1 <= limit[cid]:
            uses[cid] += 1
            out[oid] = "accepted"
        else:
            out[oid] = "limit_reached"
    return out


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000))
def test_limit_equals_sequential_model(spark, seed):
    rnd = random.Random(seed)
    codes = [_coupon(c, rnd.randint(1, 8), rnd.randint(0, 3),
                     t(rnd.randint(5, 25)) if rnd.random() < 0.5 else None,
                     D(rnd.choice([0, 20, 40])) if rnd.random() < 0.5 else None) for c in range(1, 4)]
    orders, lines, attempts = [], [], []
    for oid in range(1, 40):
        cid = rnd.choice([1, 1, 1, 2, 3, 9])
        when = dt.datetime(2025, 6, rnd.randint(1, 28), rnd.randint(0, 23), tzinfo=UTC)
        qty, price = rnd.randint(1, 3), D(rnd.randint(0, 30))
        orders.append((oid, oid, 1, when, cid, "pending"))
        lines.append((oid, 1, when, qty, price))
        attempts.append((oid, cid, when, qty * price))
    assert _verdicts(spark, orders, lines, codes) == _sequential(attempts, codes)


def test_revalidation_consumes_a_use_or_is_ambiguous(spark):
    codes = frame(spark, "discount_code", [_coupon(1, 10)])
    orders = frame(spark, "customer_order", [(1, 1, 9, t(1), 1, "shipped"), (2, 2, 9, t(1), 1, "shipped")])
    lines = frame(spark, "cart_item", [(1, 1, t(1), 1, D("10.00")), (2, 1, t(1), 1, D("10.00"))])
    ship = frame(spark, "shipping", [
        (1, 1, 5, "post", D("1.00"), t(2), None, None, "shipped"),
        (2, 2, 5, "post", D("1.00"), t(2), None, None, "shipped"),
        (3, 2, 5, "post", D("1.00"), t(2), None, None, "shipped"),
    ])
    updates = spark.createDataFrame([(10, 1, t(3)), (11, 2, t(3))], "update_id bigint, order_id bigint, update_time timestamp")
    out = {r.order_id: (r.verdict, r.order_total) for r in
           coupons.revalidate_order_updates(updates, orders, lines, ship, codes).collect()}
    assert out == {1: ("accepted", D("11.00")), 2: ("ambiguous_shipping", None)}


def test_cutoffs_and_rounding(spark):
    cutoff = dt.datetime(2025, 12, 1, tzinfo=UTC)
    orders = frame(spark, "customer_order", [(1, 1, 5, cutoff, None, "paid"), (2, 2, 5, cutoff + dt.timedelta(microseconds=1), None, "paid")])
    assert [tuple(r) for r in R.recent_buyers(orders).collect()] == [(5, 1)]
    bids = frame(spark, "bid", [(1, 1, 5, D("1.00"), dt.datetime(2025, 12, 24, tzinfo=UTC))])
    assert [tuple(r) for r in R.daily_bid_activity(bids).collect()] == [("2025-12-24", 1, 1)]
    o = frame(spark, "customer_order", [(1, 1, 5, cutoff, None, "paid"), (2, 2, 6, cutoff, None, "paid")])
    li = frame(spark, "cart_item", [(1, 1, cutoff, 1, D("49999.99")), (2, 1, cutoff, 1, D("250000.00"))])
    got = {r.buyer_id: r.total_rials_mn for r in R.buyer_loyalty(o, li).collect()}
    assert got == {5: D("0.0"), 6: D("0.3")}


def test_returned_shipment_is_in_flight(spark):
    o = frame(spark, "customer_order", [(1, 1, 5, t(1), None, "paid")])
    s = frame(spark, "shipping", [(1, 1, 5, None, None, None, None, None, "returned"),
                                  (2, 1, 5, None, None, None, None, None, "delivered")])
    assert [tuple(r) for r in R.shipment_progress(o, s).collect()] == [(1, 1, 1)]
