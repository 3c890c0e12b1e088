"""The small scenario: results worked out by hand for every report and rule, row order included."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from gavel.operators import auctions, changes, coupons
from gavel.operators.carts import active_carts
from gavel.operators.hierarchy import category_rollup
from gavel.plans import reports as R

import scenario
from scenario import M, T


@pytest.fixture(scope="module")
def db(spark):
    return scenario.build(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_bids_raise_prices_and_activate_drafts(db):
    out = {r.item_id: (r.current_price, r.status) for r in auctions.apply_bids(db["item"], db["bid"]).collect()}
    assert out[1] == (90 * M, "active")
    assert out[3] == (285 * M, "active")
    assert out[2] == (3 * M, "draft") and out[5] == (15 * M, "draft")


def test_coupon_rule_and_payable(db):
    v = coupons.validate_coupons(db["customer_order"], db["cart_item"], db["discount_code"]).collect()
    assert [(r.order_id, r.order_total, r.verdict) for r in v] == [(1, 11 * M, "accepted")]
    usage = coupons.update_coupon_usage(db["discount_code"], coupons.validate_coupons(
        db["customer_order"], db["cart_item"], db["discount_code"])).collect()
    assert usage[0].usage_count_after == 1
    verdicts = coupons.validate_coupons(db["customer_order"], db["cart_item"], db["discount_code"])
    pay = coupons.order_payable(db["customer_order"], db["cart_item"], db["discount_code"], db["shipping"], verdicts).collect()
    assert [(r.subtotal, r.discount, r.shipping, r.payable) for r in pay] == [
        (11 * M, D("1100000.00"), D("150000.00"), D("10050000.00"))
    ]


def test_reports(db):
    item = auctions.apply_bids(db["item"], db["bid"]).select(*auctions.ITEM_COLUMNS)
    assert rows(R.total_users(db["user_account"])) == [(8,)]
    assert sorted(rows(R.draft_items_by_seller(db["item"], db["bid"]))) == [(1, 1), (2, 1), (3, 2)]
    assert rows(R.items_per_category(db["category"], db["item"])) == [
        ("Bikes", 2), ("Laptops", 2), ("Phones", 2), ("Devices", 0), ("Garden", 0), ("Sports", 0)]
    assert [r[0] for r in rows(R.auctions_ending_soonest(db["item"], db["bid"]))] == [1, 3]
    assert [r[0] for r in rows(R.bid_history(db["bid"], 1))] == [2, 1]
    assert rows(R.top_items_by_bid(db["item"], db["bid"])) == [(3, "listing 3", 285 * M), (1, "listing 1", 90 * M)]
    assert rows(active_carts(db["cart"])) == [(2, 5, T.replace(tzinfo=None))]
    assert rows(R.cart_total(db["cart"], db["cart_item"], 1)) == [(1, 11 * M)]
    assert rows(R.shipment_progress(db["customer_order"], db["shipping"])) == [(1, 0, 1)]
    assert rows(R.recent_buyers(db["customer_order"], "2025-06-10", 30)) == [(4, 1)]
    assert rows(R.monthly_paid_revenue(db["payment_transaction"])) == [("2025-06", D("10050000.00"))]
    assert [r[0] for r in rows(R.top_wallets(db["wallet"]))] == [2, 1, 6, 3, 7]
    assert rows(R.coupon_status(db["discount_code"], 1))[0][:2] == ("TENOFF", 0)
    assert rows(R.coupons_by_usage(db["discount_code"])) == [("TENOFF", 0, 1000)]
    assert rows(R.orders_per_coupon(db["customer_order"], db["discount_code"])) == [("TENOFF", 1)]
    assert sorted(rows(R.inventory_locations(db["inventory"], db["address"]))) == [
        (1, "city 2", "street 2"), (2, "city 4", "street 4"), (3, "city 5", "street 5")]
    assert rows(R.low_stock(db["inventory_item"])) == [(2, 3, 7)]
    assert sorted(rows(R.message_pair_counts(db["message"]))) == [(1, 4, 1), (4, 1, 1)]
    assert sorted(rows(R.unread_messages(db["message"], db["user_account"]))) == [("user1", 1), ("user4", 1)]
    assert sorted((r[0], r[1]) for r in rows(R.latest_incoming_message(db["message"]))) == [(1, 4), (4, 1)]
    assert sorted(rows(R.most_viewed_items(db["viewed_items"]))) == [(i, 1) for i in range(1, 6)]
    prev = {r.item_id: r.prev_view for r in R.previous_view(db["viewed_items"]).collect()}
    assert prev[2] is not None and prev[5] is not None
    assert prev[1] is None and prev[3] is None and prev[4] is None
    gap = rows(R.bid_price_gap(db["item"], db["bid"]))
    assert [(r[0], r[2], r[5]) for r in gap] == [(1, 2, D("0.00")), (3, 1, D("0.00"))]
    assert rows(R.buyer_loyalty(db["customer_order"], db["cart_item"])) == [(4, 2, 3, D("11.0"))]
    assert rows(R.daily_bid_activity(db["bid"], "2025-06-10", 7)) == [("2025-06-09", 3, 3)]
    assert rows(R.bargains_by_user(db["cart_item"], item, db["cart"], db["user_account"])) == [("user4", 2), ("user5", 1)]
    act = {r.user_id: (r.wish_ct, r.msgs_sent, r.bids_made) for r in
           R.user_activity(db["user_account"], db["wishlist"], db["message"], db["bid"]).collect()}
    assert act[4] == (2, 1, 1) and act[5] == (1, 0, 1) and act[6] == (1, 0, 1)
    assert act[7] == (1, 0, 0) and act[1] == (0, 1, 0) and act[8] == (0, 0, 0)


def test_category_rollup(db):
    out = {r.category_id: r for r in category_rollup(db["category"], db["item"]).collect()}
    assert out[2].path == "Devices > Phones" and out[2].depth == 1
    assert out[1].subtree_items == 4 and out[1].direct_items == 0
    assert out[5].subtree_items == 2


def test_delete_users(db):
    req = db["user_account"].sparkSession.createDataFrame(
        [("user_account", 4), ("user_account", 7)], "table_name string, requested_key bigint")
    verdicts = {r.requested_key: r.blocked for r in changes.delete_restrict(db, req).collect()}
    assert verdicts == {4: True, 7: False}
    new_db, counts, _ = changes.delete_cascade(db, req)
    by_table = {r.table_name: r.rows_deleted for r in counts.collect()}
    assert by_table["user_account"] == 1 and by_table["address"] == 1
    assert by_table["wallet"] == 1 and by_table["wishlist"] == 1
    assert new_db["user_account"].where("user_id = 7").count() == 0


def test_delete_items(db):
    req = db["item"].sparkSession.createDataFrame([("item", 1), ("item", 2)], "table_name string, requested_key bigint")
    verdicts = {r.requested_key: r.blocked for r in changes.delete_restrict(db, req).collect()}
    assert verdicts == {1: False, 2: True}
    new_db, counts, _ = changes.delete_cascade(db, req)
    by_table = {r.table_name: (r.rows_deleted, r.rows_nulled) for r in counts.collect()}
    assert by_table["bid"] == (2, 0) and by_table["wishlist"] == (2, 0)
    assert by_table["inventory_item"] == (1, 0) and by_table["viewed_items"] == (0, 1)
    assert new_db["viewed_items"].where("viewed_item_id = 1").first().item_id is None


def test_rekey(db):
    spark = db["category"].sparkSession
    mapping = spark.createDataFrame([("category", 1, 1001), ("user_account", 1, 1001)],
                                    "table_name string, old_key bigint, new_key bigint")
    new_db, verdicts = changes.rekey_cascade(db, mapping)
    status = {r.table_name: r.status for r in verdicts.collect()}
    assert status == {"category": "applied", "user_account": "blocked"}
    parents = sorted(r.parent_category_id for r in new_db["category"].where(F.col("category_id").isin(2, 3)).collect())
    assert parents == [1001, 1001]
    assert new_db["user_account"].where("user_id = 1").count() == 1
