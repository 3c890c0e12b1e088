"""Bulk checkout: who is refused, in which order coupons go, and its laws on whole tables."""

from pyspark.sql import functions as F

from gavel.operators.carts import current_carts
from gavel.operators.checkout import checkout_carts
from gavel.operators.wallets import wallets
from gavel.sources.tables import load_snapshot, scan_table

import scenario
from scenario import D, T, frame, ts


def outcome(db, spark, requests):
    """Requests as (id, cart, minute, coupon, address) -> (new tables, verdict by request id)."""
    rows = [(i, cart, ts(11, 0, minute), coupon, address, "post", D("1.00")) for i, cart, minute, coupon, address in requests]
    new_db, summary = checkout_carts(db, frame(spark, "checkout_requests", rows + rows[:1]))
    return new_db, {r.request_id: r.verdict for r in summary.collect()}


def several_carts(spark):
    """Users 4 to 7 hold active carts 10 to 13 with one line each; coupon 1 has one use left; user 4 has no wallet."""
    db = scenario.build(spark)
    return db.replace(
        cart=frame(spark, "cart", [(6 + u, u, "active", T, T) for u in range(4, 8)] + [(20, 8, "active", T, T), (20, 8, "cancelled", T, ts(10, 1)), (21, 8, "active", T, T)]),
        cart_item=frame(spark, "cart_item", [(c, 1, T, 2, D("30.00")) for c in (10, 11, 12, 13, 20)]),
        discount_code=db["discount_code"].withColumn("usage_limit", F.lit(1)), wallet=db["wallet"].where("user_id <> 4"))


def test_refused_buyers_use_up_no_coupon(spark):
    db = several_carts(spark)
    new_db, verdicts = outcome(db, spark, [(1, 10, 1, 1, 1), (2, 11, 2, 1, 99), (3, 12, 3, 1, 1), (4, 13, 4, 1, 1)])
    assert verdicts == {1: "no_wallet", 2: "unknown_address", 3: "accepted", 4: "limit_reached"}
    assert new_db["discount_code"].first().usage_count == 1
    order = new_db["customer_order"].where("cart_id = 12").first()
    assert new_db["payment_transaction"].where(f"order_id = {order.order_id}").first().amount == D("55.00")  # 60 less 10% and 1 for shipping


def test_carts_are_bought_once_and_only_while_active(spark):
    db = several_carts(spark)
    new_db, verdicts = outcome(db, spark, [(1, 11, 5, None, 1), (2, 11, 4, None, 99), (3, 11, 6, 1, 1), (4, 20, 1, None, 1), (5, 77, 1, None, 1), (6, 21, 1, None, 1)])
    assert verdicts == {1: "no_coupon", 2: "unknown_address", 3: "already_requested", 4: "cart_not_active", 5: "unknown_cart", 6: "empty_cart"}
    state = {r.cart_id: r.status for r in current_carts(new_db["cart"]).collect()}
    assert state[11] == "ordered" and state[20] == "cancelled" and state[12] == "active"
    assert new_db["customer_order"].count() == db["customer_order"].count() + 1
    _, again = outcome(new_db, spark, [(9, 11, 50, None, 1)])
    assert again == {9: "cart_not_active"}


def test_checkout_laws(spark, sf001):
    db = load_snapshot(spark, sf001, ["cart", "cart_item", "customer_order", "discount_code", "shipping", "payment_transaction", "address", "wallet_transaction"])
    db = db.replace(wallet=wallets(db["wallet_transaction"]))
    requests = scan_table(spark, sf001, "checkout_requests")
    new_db, summary = checkout_carts(db, requests)
    summary = summary.cache()
    ok = summary.where("order_id IS NOT NULL")
    bought = ok.count()
    assert summary.count() == requests.select("request_id").distinct().count() and bought > 0
    assert ok.select("cart_id").distinct().count() == bought == summary.where(F.col("verdict").isin("accepted", "no_coupon")).count()
    for name in ("customer_order", "shipping", "payment_transaction", "wallet_transaction", "cart"):
        assert new_db[name].count() == db[name].count() + bought
    closed = current_carts(new_db["cart"]).join(ok.select("cart_id"), "cart_id", "left_semi")
    assert closed.where("status <> 'ordered'").count() == 0
    uses = [frames["discount_code"].agg(F.sum("usage_count")).first()[0] for frames in (db, new_db)]
    assert uses[1] == uses[0] + ok.where("verdict = 'accepted'").count()
    assert new_db["discount_code"].where("usage_count > greatest(usage_limit, 0)").exceptAll(db["discount_code"]).count() == 0
