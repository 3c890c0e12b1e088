"""Hands out the coupons' remaining uses so that all orders together save the most.

Orders bid for coupons. Each bids for the coupon that saves it most after its price, as much more than the
price as it would rather have this one than its next choice, and a little on top. A coupon keeps the highest
bids that it has uses for. Once it is full, its price is the lowest bid it keeps, and the orders it drops bid
again. The little on top is a small part of the saving, which bounds what the outcome can lack of the best one.

Coupons are a short list and go to every task. Orders hold only offers that can matter: the best coupon
without a limit, and limited ones that save more.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import money
from gavel.operators.carts import cart_lines
from gavel.operators.coupons import MONEY_MAX, order_goods
from gavel.sources.tables import ensure_checkpoint_dir


def coupon_offers(customer_order: DataFrame, cart_item: DataFrame, discount_code: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """order_id, offers: what each useful coupon would take off the order; and the uses left of the limited coupons."""
    orders = order_goods(customer_order, cart_item).select("order_id", "cart_id", F.unix_micros("order_date").alias("at"), "goods")
    codes = discount_code.dropDuplicates(["coupon_id"]).select(
        "coupon_id", "item_id", (F.col("discount_type") == "percentage").alias("percent"), F.col("discount_value").alias("value"),
        F.unix_micros("expiration_date").alias("until"), F.col("min_order_amount").alias("least"),
        (F.col("usage_limit").cast("long") - F.col("usage_count")).alias("uses"),
    ).where(F.col("discount_type").isin("percentage", "fixed") & (F.col("uses") > 0))
    rows, n = codes.collect(), customer_order.count()
    limited = {r.coupon_id: r.uses for r in rows if r.uses < n}
    listed = F.from_json(F.lit(json.dumps([r.asDict() | {"limited": r.coupon_id in limited} for r in rows], default=str)), F.lit(
        "array<struct<coupon_id: long, item_id: long, percent: boolean, value: decimal(10,2), until: long, least: decimal(10,2), limited: boolean>>"))
    bound = codes.where("item_id IS NOT NULL").select("item_id").distinct()
    bases = cart_lines(cart_item).join(bound, "item_id", "left_semi").groupBy("cart_id", "item_id").agg(money(F.sum("line_value")).alias("base"))
    bases = bases.groupBy("cart_id").agg(F.map_from_entries(F.collect_list(F.struct("item_id", "base"))).alias("bases"))

    def offer(c):
        base = F.coalesce(F.when(c["item_id"].isNull(), money("goods")).otherwise(F.try_element_at("bases", c["item_id"])), F.lit(0))
        taken = F.when(c["percent"], F.round(base.cast("decimal(24,2)") * c["value"] * F.lit("0.01").cast("decimal(2,2)"), 2)).otherwise(c["value"])
        valid = ~F.coalesce(F.col("at") > c["until"], F.lit(False)) & ~F.coalesce(F.col("goods") < c["least"], F.lit(False))
        return F.struct(F.when(valid, money(F.least(taken, base))).alias("saves"), c["coupon_id"].alias("coupon_id"), c["limited"].alias("limited"))

    offers = F.filter(F.transform(listed, offer), lambda o: o["saves"] > 0)
    free = F.array_max(F.filter("offers", lambda o: ~o["limited"]))
    useful = F.filter("offers", lambda o: o["limited"] & (F.col("free").isNull() | (o["saves"] > F.col("free")["saves"])))
    # Exploding a list of one makes Spark work each of these out once, not again wherever it is named.
    once = lambda column, name: F.explode(F.array(column)).alias(name)
    joined = orders.where(F.col("goods") <= F.lit(MONEY_MAX)).join(bases, "cart_id", "left")
    return joined.select("order_id", once(offers, "offers")).select("*", once(free, "free")).select("order_id", F.array_compact(F.array_append(useful, F.col("free"))).alias("offers")), limited


def _keep_highest(bids: DataFrame, uses) -> DataFrame:
    """The highest bids per coupon, as many as it has uses. Bids are ranked within narrow ranges and the ranges by
    their counts, so a coupon that many orders want doesn't land in one task."""
    cell = ["coupon_id", "_range"]
    bids = bids.withColumn("_range", F.floor(F.log("bid") * 100_000))
    higher = Window.partitionBy("coupon_id").orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    before = bids.groupBy(*cell).agg(F.count("*").alias("_n")).select(*cell, F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*cell).orderBy(F.desc("bid"), "order_id"))
    most = F.coalesce(F.try_element_at(uses, F.col("coupon_id").cast("string")), F.lit(2**62))
    return bids.withColumn("_place", place).join(before, cell).where(F.col("_before") + F.col("_place") <= most).drop("_place", "_before", "_range")


def coupon_assignment(customer_order: DataFrame, cart_item: DataFrame, discount_code: DataFrame, extra: float = 0.008) -> DataFrame:
    """order_id, coupon_id, discount: one row per order, NULL and 0 where it gets none.

    A coupon goes to no more orders than it has uses left, and only to those that could use it. All discounts
    together come within the share ``extra`` of the largest possible sum.
    """
    ensure_checkpoint_dir(customer_order.sparkSession)
    offers, uses = coupon_offers(customer_order, cart_item, discount_code)
    offers = offers.where(F.size("offers") > 0).checkpoint()
    as_map = lambda numbers, kind: F.from_json(F.lit(json.dumps(numbers)), F.lit(f"map<string, {kind}>"))
    limits, prices = as_map(uses, "long"), {}
    held = offers.select("order_id", F.lit(None).cast("long").alias("coupon_id"), F.lit(None).cast("decimal(38,2)").alias("saves"), F.lit(None).cast("double").alias("bid")).limit(0)
    # Orders that save the same differ a little in what they add, which spreads their bids.
    more = extra * (F.lit(0.6) + F.pmod(F.xxhash64("order_id"), F.lit(1 << 20)) / (1 << 20) * 0.4)
    while True:
        price = as_map(prices, "double")
        net = F.transform("offers", lambda o: F.struct(
            (o["saves"].cast("double") - F.coalesce(F.try_element_at(price, o["coupon_id"].cast("string")), F.lit(0.0))).alias("net"), o["coupon_id"].alias("coupon_id"), o["saves"].alias("saves")))
        ranked = offers.join(held.select("order_id"), "order_id", "left_anti").select("order_id", F.sort_array(net, asc=False).alias("net"))
        best, following = F.col("net")[0], F.greatest(F.lit(0.0), F.coalesce(F.try_element_at("net", F.lit(2))["net"], F.lit(0.0)))
        bids = ranked.where(best["net"] > 0).select(
            "order_id", best["coupon_id"].alias("coupon_id"), best["saves"].alias("saves"),
            (best["saves"].cast("double") * (1 + more) - following).alias("bid")).checkpoint()
        if bids.isEmpty():
            break
        held = _keep_highest(held.unionByName(bids), limits).checkpoint()
        full = held.groupBy("coupon_id").agg(F.count("*").alias("n"), F.min("bid").alias("price")).collect()
        prices = {r.coupon_id: r.price for r in full if r.n >= uses.get(r.coupon_id, 2**62)}
    return customer_order.select("order_id").distinct().join(held, "order_id", "left").select(
        "order_id", "coupon_id", money(F.coalesce("saves", F.lit(0))).alias("discount"))
