"""The coupon rule and the money computed around it.

An attempt to use a coupon is judged in this order, the first matching step deciding:
no coupon; an ambiguous shipping lookup (the order has several shipments); a total that does not
fit the money type; an unknown coupon; expiry (attempt_time after expiration_date); the order
minimum; and the usage limit. NULL on either side of a comparison passes, and equality passes.

The limit is sequential: within a coupon, eligible attempts are numbered by (attempt_time,
attempt_id) and attempt n is accepted when usage_count + n <= usage_limit. The numbering is done
per (coupon, day) with the counts of earlier days carried in, so a coupon used by a large share
of all orders is spread over many tasks.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import format_reason, money, round_half_up
from gavel.operators.carts import cart_lines, cart_values
from gavel.operators.sequences import rank_within_limit

# Largest value of the money type NUMERIC(12,2).
MONEY_MAX = Decimal("9999999999.99")



def distinct_orders(customer_order: DataFrame) -> DataFrame:
    return customer_order.select(
        "order_id", "cart_id", "buyer_id", "order_date", "coupon_id", "order_status"
    ).dropDuplicates(["order_id"])


def order_goods(customer_order: DataFrame, cart_item: DataFrame) -> DataFrame:
    """Per distinct order: goods value of its cart's distinct lines (NULL for an empty cart)."""
    goods = cart_values(cart_item).select("cart_id", F.col("value").alias("goods"))
    return distinct_orders(customer_order).join(goods, "cart_id", "left")


def shipping_lookup(shipping: DataFrame) -> DataFrame:
    """Per order with shipments: their number, the single cost (NULL when several) and the sum."""
    return shipping.groupBy("order_id").agg(
        F.count("*").alias("shipping_count"),
        F.when(F.count("*") == 1, F.coalesce(F.max("shipping_cost"), F.lit(0)))
        .cast("decimal(10,2)").alias("single_shipping"),
        money(F.sum(F.coalesce("shipping_cost", F.lit(0)))).alias("shipping_total"),
    )


def coupon_order_total(customer_order: DataFrame, cart_item: DataFrame, shipping: DataFrame) -> DataFrame:
    """Cart value plus the single shipment's cost, as the coupon rule sees an order."""
    o = order_goods(customer_order, cart_item).join(shipping_lookup(shipping), "order_id", "left")
    ship = F.when(F.col("shipping_count").isNull(), F.lit(0).cast("decimal(10,2)")).otherwise(F.col("single_shipping"))
    return o.select(
        "order_id", money("goods").alias("goods"),
        F.coalesce("shipping_count", F.lit(0)).cast("bigint").alias("shipping_count"),
        ship.cast("decimal(10,2)").alias("shipping"),
        money(F.col("goods") + ship).alias("order_total"),
    )


def judge_attempts(attempts: DataFrame, discount_code: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Verdict and reason for each attempt.

    attempts: attempt_id, order_id, coupon_id, attempt_time, order_total, ambiguous (bool).
    discount_code supplies expiry, minimum, usage_count and usage_limit per coupon.
    """
    coupons = discount_code.select(
        "coupon_id", "expiration_date", "min_order_amount", "usage_count", "usage_limit",
        F.lit(True).alias("_known"),
    ).dropDuplicates(["coupon_id"])
    a = attempts.join(coupons, "coupon_id", "left")
    total = F.col("order_total")
    pre = (
        F.when(F.col("coupon_id").isNull(), F.lit("no_coupon"))
        .when(F.coalesce("ambiguous", F.lit(False)), F.lit("ambiguous_shipping"))
        .when(total > F.lit(MONEY_MAX), F.lit("total_overflow"))
        .when(F.col("_known").isNull(), F.lit("unknown_coupon"))
        .when(F.col("attempt_time") > F.col("expiration_date"), F.lit("expired"))
        .when(total < F.col("min_order_amount"), F.lit("below_minimum"))
    )
    a = a.withColumn("_pre", pre)
    eligible = a.where(F.col("_pre").isNull()).withColumn(
        "_remaining", F.col("usage_limit").cast("bigint") - F.col("usage_count").cast("bigint")
    )
    ranked = rank_within_limit(
        eligible, key="coupon_id", order=["attempt_time", "attempt_id"], limit_col="_remaining",
        time_col="attempt_time", bucket_seconds=bucket_seconds,
    ).withColumn(
        "verdict", F.when(F.col("within_limit"), F.lit("accepted")).otherwise(F.lit("limit_reached"))
    ).drop("_remaining", "within_limit")
    judged_early = a.where(F.col("_pre").isNotNull()).withColumn("verdict", F.col("_pre")).withColumn(
        "_rank", F.lit(None).cast("bigint")
    )
    out = ranked.unionByName(judged_early)
    reason = (
        F.when(F.col("verdict") == "no_coupon", F.lit("order carries no coupon"))
        .when(F.col("verdict") == "ambiguous_shipping", F.lit("order has several shipments; the shipping cost is ambiguous"))
        .when(F.col("verdict") == "total_overflow", format_reason("order total %s does not fit the money type", F.col("order_total").cast("string")))
        .when(F.col("verdict") == "unknown_coupon", format_reason("coupon %d does not exist", F.col("coupon_id")))
        .when(F.col("verdict") == "expired", format_reason("coupon %d expired at %s", F.col("coupon_id"), F.col("expiration_date").cast("string")))
        .when(F.col("verdict") == "below_minimum", format_reason("order total %s is below the minimum %s", F.col("order_total").cast("string"), F.col("min_order_amount").cast("string")))
        .when(F.col("verdict") == "limit_reached", format_reason("coupon %d reached its usage limit of %d", F.col("coupon_id"), F.col("usage_limit")))
        .otherwise(format_reason("use %d of coupon %d accepted", F.col("_rank") + F.col("usage_count").cast("bigint"), F.col("coupon_id")))
    )
    return out.withColumn("reason", reason).drop("_pre", "_known", "_rank")


def validate_coupons(customer_order: DataFrame, cart_item: DataFrame, discount_code: DataFrame) -> DataFrame:
    """Replay every distinct order as a new order (no shipment exists yet) and judge its coupon."""
    o = order_goods(customer_order, cart_item)
    attempts = o.select(
        F.col("order_id").alias("attempt_id"), "order_id", "coupon_id",
        F.col("order_date").alias("attempt_time"), money("goods").alias("order_total"),
        F.lit(False).alias("ambiguous"),
    )
    return judge_attempts(attempts, discount_code).select("order_id", "coupon_id", "order_total", "verdict", "reason")


def update_coupon_usage(discount_code: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each coupon's counter advanced by its accepted attempts; a use is never given back."""
    accepted = verdicts.where(F.col("verdict") == "accepted").groupBy("coupon_id").agg(
        F.count("*").alias("accepted_orders")
    )
    return discount_code.join(accepted, "coupon_id", "left").select(
        "coupon_id", "code", "usage_count",
        F.coalesce("accepted_orders", F.lit(0)).cast("bigint").alias("accepted_orders"),
        (F.col("usage_count").cast("bigint") + F.coalesce("accepted_orders", F.lit(0))).alias("usage_count_after"),
        "usage_limit",
    )


def coupons_after_usage(discount_code: DataFrame, usage: DataFrame) -> DataFrame:
    """The coupon table with usage_count replaced by the advanced counter."""
    after = usage.select("coupon_id", F.col("usage_count_after").cast("int").alias("_after"))
    return discount_code.join(after, "coupon_id", "left").withColumn(
        "usage_count", F.coalesce("_after", F.col("usage_count"))
    ).drop("_after").select(*discount_code.columns)


def revalidate_order_updates(updates: DataFrame, customer_order: DataFrame, cart_item: DataFrame,
                             shipping: DataFrame, discount_code: DataFrame) -> DataFrame:
    """Judge every update of an order that carries a coupon again, consuming another use.

    updates: update_id, order_id, update_time. The order's cart value plus its single shipment's
    cost is the total; several shipments make the lookup ambiguous. discount_code should carry the
    usage counters as they stand after the orders were placed (see coupons_after_usage).
    """
    o = order_goods(customer_order, cart_item).join(shipping_lookup(shipping), "order_id", "left")
    u = updates.join(o.select("order_id", "coupon_id", "goods", "shipping_count", "single_shipping"), "order_id")
    u = u.where(F.col("coupon_id").isNotNull())
    ship = F.when(F.col("shipping_count").isNull(), F.lit(0)).otherwise(F.col("single_shipping"))
    attempts = u.select(
        F.col("update_id").alias("attempt_id"), "order_id", "coupon_id",
        F.col("update_time").alias("attempt_time"),
        money(F.col("goods") + ship).alias("order_total"),
        (F.coalesce("shipping_count", F.lit(0)) >= 2).alias("ambiguous"),
    )
    return judge_attempts(attempts, discount_code).select(
        F.col("attempt_id").alias("update_id"), "order_id", "coupon_id", "order_total", "verdict", "reason"
    )


def order_payable(customer_order: DataFrame, cart_item: DataFrame, discount_code: DataFrame,
                  shipping: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Goods minus the accepted coupon's discount plus all shipping, per order, no tax.

    A percentage discount is rounded to cents, halves away from zero; a coupon bound to an item
    applies only to that item's lines; the discount never exceeds its base.
    """
    orders = distinct_orders(customer_order).select("order_id", "cart_id", "coupon_id")
    coupons = discount_code.select(
        "coupon_id", F.col("item_id").alias("coupon_item"), "discount_type", "discount_value"
    ).dropDuplicates(["coupon_id"])
    accepted = verdicts.where(F.col("verdict") == "accepted").select("order_id", F.lit(True).alias("accepted"))
    # Lines are summed per cart and item before they meet orders; only a coupon bound to an item needs that item's sum.
    goods = cart_values(cart_item).select("cart_id", F.col("value").alias("subtotal"))
    per_item = cart_lines(cart_item).groupBy("cart_id", F.col("item_id").alias("coupon_item")).agg(money(F.sum("line_value")).alias("item_base"))
    per_order = (
        orders.join(coupons, "coupon_id", "left").join(accepted, "order_id", "left")
        .join(goods, "cart_id", "left").join(per_item, ["cart_id", "coupon_item"], "left")
        .withColumns({c: money(F.coalesce(c, F.lit(0))) for c in ("subtotal", "item_base")})
    )
    base = F.when(F.col("coupon_item").isNull(), F.col("subtotal")).otherwise(F.col("item_base"))
    raw = (
        F.when(F.col("discount_type") == "percentage",
               round_half_up(base.cast("decimal(24,2)") * F.col("discount_value") * F.lit(Decimal("0.01")), 2))
        .when(F.col("discount_type") == "fixed", F.col("discount_value"))
        .otherwise(F.lit(0))
    )
    discount = F.when(F.coalesce("accepted", F.lit(False)), F.least(raw, base)).otherwise(F.lit(0))
    ships = shipping.groupBy("order_id").agg(money(F.sum(F.coalesce("shipping_cost", F.lit(0)))).alias("shipping"))
    out = per_order.withColumn("discount", money(discount)).join(ships, "order_id", "left")
    return out.select(
        "order_id", "subtotal", "discount",
        money(F.coalesce("shipping", F.lit(0))).alias("shipping"),
        money(F.col("subtotal") - F.col("discount") + F.coalesce("shipping", F.lit(0))).alias("payable"),
    )


def payment_reconciliation(payable: DataFrame, payment_transaction: DataFrame) -> DataFrame:
    """What each order owes against what was paid and refunded."""
    pays = (
        payment_transaction.select("payment_id", "order_id", "amount", "payment_status")
        .dropDuplicates(["payment_id"])
        .groupBy("order_id").agg(
            money(F.sum(F.when(F.col("payment_status") == "paid", F.col("amount")).otherwise(0))).alias("paid"),
            money(F.sum(F.when(F.col("payment_status") == "refunded", F.col("amount")).otherwise(0))).alias("refunded"),
        )
    )
    j = payable.select("order_id", "payable").join(pays, "order_id", "left")
    balance = F.col("payable") - F.coalesce("paid", F.lit(0)) + F.coalesce("refunded", F.lit(0))
    return j.select(
        "order_id", "payable",
        money(F.coalesce("paid", F.lit(0))).alias("paid"),
        money(F.coalesce("refunded", F.lit(0))).alias("refunded"),
        money(balance).alias("balance"),
    ).withColumn(
        "state",
        F.when(F.col("balance") == 0, F.lit("settled"))
        .when(F.col("balance") > 0, F.lit("underpaid")).otherwise(F.lit("overpaid")),
    )


def coupon_effectiveness(discount_code: DataFrame, verdicts: DataFrame, payable: DataFrame) -> DataFrame:
    """Per coupon: attempts by verdict, and goods value and discount granted on accepted orders."""
    v = verdicts.where(F.col("coupon_id").isNotNull()).join(
        payable.select("order_id", "subtotal", "discount"), "order_id", "left"
    )
    acc = F.col("verdict") == "accepted"
    per = v.groupBy("coupon_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(acc).alias("accepted"),
        F.count_if(F.col("verdict") == "expired").alias("expired"),
        F.count_if(F.col("verdict") == "below_minimum").alias("below_minimum"),
        F.count_if(F.col("verdict") == "limit_reached").alias("limit_reached"),
        money(F.sum(F.when(acc, F.col("subtotal")).otherwise(0))).alias("accepted_subtotal"),
        money(F.sum(F.when(acc, F.col("discount")).otherwise(0))).alias("discount_granted"),
    )
    out = discount_code.select("coupon_id", "code").dropDuplicates(["coupon_id"]).join(per, "coupon_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "coupon_id", "code",
        *[F.coalesce(c, zero).alias(c) for c in ("attempts", "accepted", "expired", "below_minimum", "limit_reached")],
        money(F.coalesce("accepted_subtotal", F.lit(0))).alias("accepted_subtotal"),
        money(F.coalesce("discount_granted", F.lit(0))).alias("discount_granted"),
    )
