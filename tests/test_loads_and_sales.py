"""Nightly loads against full loads, and the laws of the sales mart, on the sf0.01 tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gavel.functions.columns import utc_date
from gavel.operators import coupons
from gavel.operators.auctions import apply_bids
from gavel.plans import incremental, jobs
from gavel.sources.tables import new_output_path, scan_table

from compare import spark_rows

FIRST = dt.date(2025, 12, 29)


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    store = new_output_path(spark, "nightly_test")
    incremental.start_store(spark, sf001, store, FIRST)
    days = incremental.arrival_days(spark, sf001, FIRST)
    for day in days:
        incremental.load_day(spark, sf001, store, day)
    return store, days


def files(store):
    return {os.path.join(at, f): os.path.getsize(os.path.join(at, f)) for at, _, names in os.walk(store) for f in names if f.startswith("part-")}


def test_after_the_last_day_the_store_equals_a_full_load(spark, sf001, loaded):
    store, _ = loaded
    full = {n: scan_table(spark, sf001, n).distinct() for n in (*incremental.ARRIVAL, "cart_item", "discount_code", "item")}
    full["item"] = apply_bids(full["item"], full["bid"]).select(*full["item"].columns)
    verdicts = coupons.validate_coupons(full["customer_order"], full["cart_item"], full["discount_code"])
    full["discount_code"] = coupons.coupons_after_usage(full["discount_code"], coupons.update_coupon_usage(full["discount_code"], verdicts))
    for name, want in full.items():
        got = incremental.stored_table(spark, store, name)
        assert got.count() == want.count(), name
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_log_counts_what_each_day_changed(spark, sf001, loaded):
    store, days = loaded
    log = {(r.batch_day, r.table_name): (r.added, r.changed) for r in incremental.load_log(spark, store, FIRST).collect()}
    items, bids = scan_table(spark, sf001, "item"), scan_table(spark, sf001, "bid").distinct()
    for day in days:
        states = [
            apply_bids(items, bids.where(utc_date("bid_time") < F.lit(day + dt.timedelta(days=n)))).select("item_id", "current_price", "status")
            for n in (0, 1)
        ]
        assert log.get((day, "item"), (0, 0)) == (0, states[1].exceptAll(states[0]).count())
        assert log.get((day, "bid"), (0, 0)) == (bids.where(utc_date("bid_time") == F.lit(day)).count(), 0)


def test_loading_a_day_again_changes_nothing(spark, sf001, loaded):
    store, days = loaded
    before, log = files(store), spark_rows(incremental.load_log(spark, store, FIRST))
    incremental.load_day(spark, sf001, store, days[0])
    after = files(store)
    assert before.items() <= after.items()
    assert spark_rows(incremental.load_log(spark, store, FIRST)) == log


def test_sales_mart_shares_every_discount_exactly(spark, sf001):
    mart = jobs.sales_mart(spark, sf001)
    payable = {r.order_id: r for r in jobs.order_payable(spark, sf001).collect()}
    codes = {r.coupon_id: r.item_id for r in scan_table(spark, sf001, "discount_code").collect()}
    coupon = {r.order_id: r.coupon_id for r in scan_table(spark, sf001, "customer_order").collect()}
    orders = {}
    for r in mart.collect():
        orders.setdefault(r.order_id, []).append(r)
    assert any(payable[o].discount > 0 for o in orders)
    for order, lines in orders.items():
        owed = payable[order]
        assert sum(r.discount for r in lines) == owed.discount
        assert sum(r.net for r in lines) == owed.subtotal - owed.discount
        only = codes.get(coupon[order])
        base = sum(r.gross for r in lines if only in (None, r.item_id))
        for r in lines:
            exact = owed.discount * r.gross / base if base and only in (None, r.item_id) else Decimal(0)
            assert abs(r.discount - exact) < Decimal("0.01")
