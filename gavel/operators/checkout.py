"""Bulk checkout: the purchase flow for many carts at once.

A request names a cart, an optional coupon, and where and how to ship. It is refused if the cart is
unknown, empty or no longer active, if the address is unknown or if the cart's owner has no wallet to
pay from. The first of a cart's remaining requests is taken and later ones are refused, so a cart is bought
once. Only requests taken so far ask for their coupon; they are judged like new orders, in the order in
which they came. Refused requests change nothing and use up no coupon.

An accepted request closes its cart (a new 'ordered' row in the cart feed, later than the cart's last
one) and adds an order, a pending shipment, a paid payment of the payable amount and a completed ledger
entry. New keys continue above each table's largest key. Wallet balances are left as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import money
from gavel.operators import coupons
from gavel.operators.carts import cart_values, current_carts
from gavel.operators.ingest import append_rows, assign_keys
from gavel.schema import Snapshot
from gavel.sources.tables import ensure_checkpoint_dir

REFUSALS = {
    "unknown_cart": "the cart does not exist", "cart_not_active": "the cart is not active", "empty_cart": "the cart holds nothing",
    "unknown_address": "the shipping address does not exist", "no_wallet": "the buyer has no wallet to pay from",
    "already_requested": "an earlier request buys this cart",
}


def _judge(db: Snapshot, requests: DataFrame) -> DataFrame:
    """Every distinct request with its buyer, wallet_id, verdict and reason."""
    carts = current_carts(db["cart"]).select("cart_id", F.col("user_id").alias("buyer_id"), "status")
    goods = cart_values(db["cart_item"]).select("cart_id", F.col("value").alias("goods"))
    req = requests.dropDuplicates(["request_id"]).join(carts, "cart_id", "left").join(goods, "cart_id", "left")
    checks = [
        ("unknown_cart", F.col("status").isNull()), ("cart_not_active", F.col("status") != "active"), ("empty_cart", F.col("goods").isNull()),
    ]
    if "address" in db:
        known = db["address"].select(F.col("address_id").alias("shipping_address_id"), F.lit(True).alias("_address")).distinct()
        req = req.join(known, "shipping_address_id", "left")
        checks.append(("unknown_address", F.col("_address").isNull()))
    if "wallet" in db:
        own = db["wallet"].groupBy(F.col("user_id").alias("buyer_id")).agg(F.min("wallet_id").alias("wallet_id"))
        req = req.join(own, "buyer_id", "left")
        checks.append(("no_wallet", F.col("wallet_id").isNull()))
    else:
        req = req.withColumn("wallet_id", F.lit(None).cast("bigint"))
    refused = F.coalesce(*(F.when(fails, F.lit(name)) for name, fails in checks))
    req = req.withColumn("refused", refused).select(*requests.columns, "buyer_id", "wallet_id", "goods", "refused").checkpoint()

    first = req.where("refused IS NULL").groupBy("cart_id").agg(F.min(F.struct("requested_at", "request_id")).request_id.alias("_first"))
    req = req.join(first, "cart_id", "left").withColumn(
        "refused", F.when(F.col("request_id") != F.col("_first"), F.coalesce("refused", F.lit("already_requested"))).otherwise(F.col("refused"))
    ).drop("_first")
    attempts = req.where("refused IS NULL").select(
        F.col("request_id").alias("attempt_id"), F.lit(None).cast("bigint").alias("order_id"), "coupon_id",
        F.col("requested_at").alias("attempt_time"), money("goods").alias("order_total"), F.lit(False).alias("ambiguous"),
    )
    judged = coupons.judge_attempts(attempts, db["discount_code"]).select(F.col("attempt_id").alias("request_id"), "verdict", "reason")
    why = reduce(lambda c, r: c.when(F.col("refused") == r[0], F.lit(r[1])), REFUSALS.items(), F.when(F.lit(False), F.lit("")))
    return req.join(judged, "request_id", "left").withColumns({
        "verdict": F.coalesce("refused", "verdict"), "reason": F.coalesce(why, "reason"),
    }).drop("refused", "goods")


def checkout_carts(db: Snapshot, requests: DataFrame) -> tuple[Snapshot, DataFrame]:
    """The new snapshot, and per request: request_id, cart_id, order_id, verdict, reason, paid.

    requests: request_id, cart_id, requested_at, coupon_id, shipping_address_id, shipping_method, shipping_cost.
    db needs cart, cart_item, customer_order, discount_code, shipping and payment_transaction. Addresses and
    wallets are checked if it has them, and the ledger is written if it has wallet and wallet_transaction.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    judged = _judge(db, requests).checkpoint()
    ok = judged.where(F.col("verdict").isin("accepted", "no_coupon")).withColumnRenamed("requested_at", "order_date")
    orders = assign_keys(db["customer_order"], ok.withColumn("order_status", F.lit("pending")), "order_id", ["order_date", "request_id"])
    payable = coupons.order_payable(
        orders, db["cart_item"], db["discount_code"], orders.select("order_id", "shipping_cost"), orders.select("order_id", "verdict")
    )
    ships = assign_keys(
        db["shipping"], orders.select("order_id", "shipping_address_id", "shipping_method", "shipping_cost", F.lit("pending").alias("shipping_status")),
        "shipping_id", ["order_id"],
    )
    payments = assign_keys(db["payment_transaction"], payable.join(orders, "order_id").select(
        "order_id", F.col("payable").cast("decimal(12,2)").alias("amount"), F.col("order_date").alias("payment_date"),
        F.lit("paid").alias("payment_status"), "wallet_id", F.col("buyer_id").alias("user_id"),
    ), "payment_id", ["order_id"])
    closed = current_carts(db["cart"]).join(orders.select("cart_id", "order_date"), "cart_id").select(
        "cart_id", "user_id", F.lit("ordered").alias("status"), "created_at",
        F.greatest("order_date", F.col("updated_at") + F.expr("INTERVAL '0.000001' SECOND")).alias("updated_at"),
    )
    used = orders.where(F.col("verdict") == "accepted").groupBy("coupon_id").agg(F.count("*").alias("_used"))
    codes = db["discount_code"].join(used, "coupon_id", "left").withColumn(
        "usage_count", (F.col("usage_count") + F.coalesce("_used", F.lit(0))).cast("int")
    ).select(*db["discount_code"].columns)
    frames = dict(
        cart=append_rows(db["cart"], closed, "cart"),
        customer_order=append_rows(db["customer_order"], orders, "customer_order"),
        shipping=append_rows(db["shipping"], ships, "shipping"),
        payment_transaction=append_rows(db["payment_transaction"], payments, "payment_transaction"),
        discount_code=codes,
    )
    if "wallet" in db and "wallet_transaction" in db:
        ledger = payments.select(
            "wallet_id", "user_id", F.lit("payment").alias("tx_type"), "amount", "payment_id", F.col("payment_date").alias("tx_time"),
            F.lit("completed").alias("status"), F.format_string("payment for order %d", F.col("order_id")).alias("description"))
        frames["wallet_transaction"] = append_rows(
            db["wallet_transaction"], assign_keys(db["wallet_transaction"], ledger, "wallet_tx_id", ["payment_id"]), "wallet_transaction")
    summary = judged.join(orders.select("request_id", "order_id"), "request_id", "left").join(
        payments.select("order_id", F.col("amount").alias("paid")), "order_id", "left")
    return db.replace(**frames), summary.select("request_id", "cart_id", "order_id", "verdict", "reason", "paid")
