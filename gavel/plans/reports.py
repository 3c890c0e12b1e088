"""Marketplace reports as DataFrame functions.

Each function takes table frames and returns a lazy frame; nothing is collected. Reports that
read listing prices or statuses take the items as the bid rules leave them (apply_bids), because
those rules maintain both columns; ``highest`` is highest_bids(bid) where a caller has it stored. Aggregates are computed before joins wherever a child table
would otherwise multiply rows or carry a hot key into a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import days_before, format_period, micros_between, money, round_half_up
from gavel.operators.auctions import apply_bids, bid_stats, highest_bids, latest_per_key
from gavel.operators.carts import cart_lines
from gavel.operators.sequences import previous_in_order


def total_users(user_account: DataFrame) -> DataFrame:
    return user_account.agg(F.count_distinct("user_id").alias("total_users"))


def draft_items_by_seller(item: DataFrame, bid: DataFrame, highest: DataFrame | None = None) -> DataFrame:
    return (
        apply_bids(item, bid, highest or highest_bids(bid)).where(F.col("status") == "draft")
        .groupBy("seller_id").agg(F.count("*").alias("draft_items"))
    )


def active_listings_by_seller(item: DataFrame, bid: DataFrame, highest: DataFrame | None = None) -> DataFrame:
    return (
        apply_bids(item, bid, highest or highest_bids(bid)).where(F.col("status") == "active")
        .groupBy("seller_id").agg(F.count("*").alias("active_items"))
    )


def items_per_category(category: DataFrame, item: DataFrame) -> DataFrame:
    counts = item.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(F.count("*").alias("n"))
    return (
        category.select("category_id", "category_name").dropDuplicates(["category_id"])
        .join(counts, "category_id", "left")
        .groupBy("category_name").agg(F.sum(F.coalesce("n", F.lit(0))).cast("bigint").alias("total_items"))
        .orderBy(F.desc("total_items"), F.asc("category_name"))
    )


def auctions_ending_soonest(item: DataFrame, bid: DataFrame, k: int = 10, highest: DataFrame | None = None) -> DataFrame:
    return (
        apply_bids(item, bid, highest or highest_bids(bid)).where(F.col("status") == "active")
        .orderBy("end_time", "item_id").limit(k)
        .select("item_id", "title", "current_price", "end_time")
    )


def bid_history(bid: DataFrame, item_id: int = 1) -> DataFrame:
    return (
        bid.where(F.col("item_id") == item_id)
        .select("bid_id", "bidder_id", "bid_amount", "bid_time").dropDuplicates(["bid_id"])
        .orderBy(F.desc("bid_time"), F.desc("bid_id"))
    )


def top_items_by_bid(item: DataFrame, bid: DataFrame, k: int = 5) -> DataFrame:
    top = bid.groupBy("item_id").agg(F.max("bid_amount").alias("highest_bid"))
    return (
        top.join(item.select("item_id", "title"), "item_id")
        .orderBy(F.desc("highest_bid"), F.asc("item_id")).limit(k)
        .select("item_id", "title", "highest_bid")
    )


def cart_total(cart: DataFrame, cart_item: DataFrame, cart_id: int = 1) -> DataFrame:
    lines = cart_lines(cart_item.where(F.col("cart_id") == cart_id))
    exists = cart.where(F.col("cart_id") == cart_id).select("cart_id").distinct()
    return (
        lines.join(exists, "cart_id", "left_semi")
        .groupBy("cart_id").agg(money(F.sum("line_value")).alias("cart_total"))
    )


def shipment_progress(customer_order: DataFrame, shipping: DataFrame) -> DataFrame:
    delivered = F.col("shipping_status") == "delivered"
    return (
        shipping.join(customer_order.select("order_id"), "order_id", "left_semi")
        .groupBy("order_id").agg(
            F.count_if(delivered).alias("delivered"),
            F.count_if(~delivered | F.col("shipping_status").isNull()).alias("in_flight"),
        )
    )


def recent_buyers(customer_order: DataFrame, as_of="2025-12-31", days: int = 30) -> DataFrame:
    cutoff = days_before(as_of, days)
    return (
        customer_order.where(F.col("order_date") > F.lit(cutoff))
        .groupBy("buyer_id").agg(F.count_distinct("order_id").alias("orders_last_30d"))
        .orderBy(F.desc("orders_last_30d"), F.asc("buyer_id"))
    )


def monthly_paid_revenue(payment_transaction: DataFrame) -> DataFrame:
    return (
        payment_transaction.where(F.col("payment_status") == "paid")
        .select("payment_id", "amount", "payment_date").dropDuplicates(["payment_id"])
        .groupBy(format_period("payment_date", "month").alias("ym"))
        .agg(money(F.sum("amount")).alias("revenue"))
        .orderBy("ym")
    )


def top_wallets(wallet: DataFrame, k: int = 5) -> DataFrame:
    return (
        wallet.select("user_id", "balance").distinct()
        .orderBy(F.desc("balance"), F.asc("user_id")).limit(k)
    )


def coupon_status(discount_code: DataFrame, coupon_id: int = 1) -> DataFrame:
    return discount_code.where(F.col("coupon_id") == coupon_id).select("code", "usage_count", "expiration_date")


def coupons_by_usage(discount_code: DataFrame) -> DataFrame:
    return discount_code.select("code", "usage_count", "usage_limit").orderBy(
        F.desc("usage_count"), F.asc("code")
    )


def orders_per_coupon(customer_order: DataFrame, discount_code: DataFrame) -> DataFrame:
    per_coupon = (
        customer_order.where(F.col("coupon_id").isNotNull())
        .groupBy("coupon_id").agg(F.count_distinct("order_id").alias("n"))
    )
    return (
        per_coupon.join(discount_code.select("coupon_id", "code"), "coupon_id")
        .groupBy("code").agg(F.sum("n").cast("bigint").alias("orders_used"))
    )


def stock_locations(address: DataFrame) -> DataFrame:
    """inventory_id, address_id of every stock location that an address lists."""
    return address.select(F.explode("inventory_ids").alias("inventory_id"), "address_id").distinct()


def inventory_locations(inventory: DataFrame, address: DataFrame) -> DataFrame:
    return inventory.join(address.select("address_id", "city", "street").distinct(), "address_id").select(
        "inventory_id", "city", "street"
    )


def low_stock(inventory_item: DataFrame, threshold: int = 10) -> DataFrame:
    return (
        inventory_item.where(F.col("quantity") < threshold)
        .select("inventory_id", "item_id", "quantity")
        .orderBy("quantity", "inventory_id", "item_id")
    )


def message_pair_counts(message: DataFrame) -> DataFrame:
    return message.groupBy("sender_id", "receiver_id").agg(F.count_distinct("message_id").alias("msg_count"))


def unread_messages(message: DataFrame, user_account: DataFrame) -> DataFrame:
    per_receiver = (
        message.where(F.col("message_status") == "sent")
        .groupBy("receiver_id").agg(F.count_distinct("message_id").alias("n"))
    )
    users = user_account.select("user_id", "username").dropDuplicates(["user_id"])
    return (
        per_receiver.join(users, per_receiver.receiver_id == users.user_id)
        .groupBy("username").agg(F.sum("n").cast("bigint").alias("unread"))
    )


def latest_incoming_message(message: DataFrame) -> DataFrame:
    return latest_per_key(
        message, "receiver_id", ["sent_time", "message_id"],
        ["sender_id", "message_content", "sent_time"],
    )


def most_viewed_items(viewed_items: DataFrame, k: int = 5) -> DataFrame:
    return (
        viewed_items.groupBy("item_id").agg(F.count_distinct("viewed_item_id").alias("views"))
        .orderBy(F.desc("views"), F.asc_nulls_last("item_id")).limit(k)
    )


def distinct_views(viewed_items: DataFrame) -> DataFrame:
    return viewed_items.select("viewed_item_id", "user_id", "item_id", "save_date").dropDuplicates(
        ["viewed_item_id"]
    )


def view_gaps(viewed_items: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Each view with the same user's preceding view time and the gap in microseconds."""
    with_prev = previous_in_order(
        distinct_views(viewed_items), key="user_id", order=["save_date", "viewed_item_id"],
        value="save_date", time_col="save_date", bucket_seconds=bucket_seconds, out="prev_view",
    )
    return with_prev.select(
        "viewed_item_id", "user_id", "item_id", "save_date", "prev_view",
        micros_between("save_date", "prev_view").alias("gap_us"),
    )


def previous_view(viewed_items: DataFrame) -> DataFrame:
    return (
        view_gaps(viewed_items)
        .select("viewed_item_id", "user_id", "item_id", "save_date", "prev_view")
        .orderBy("user_id", "save_date", "viewed_item_id")
    )


def bid_price_gap(item: DataFrame, bid: DataFrame) -> DataFrame:
    stats = bid_stats(bid)
    priced = apply_bids(item, bid, stats)
    return (
        priced.where(F.col("bids") > 0)
        .select(
            "item_id", "title", F.col("bids").cast("bigint").alias("bids"), "top_bid", "current_price",
            (F.col("top_bid") - F.col("current_price")).cast("decimal(13,2)").alias("delta"),
        )
        .orderBy(F.desc("delta"), F.asc("item_id"))
    )


def distinct_orders(customer_order: DataFrame, *columns: str) -> DataFrame:
    cols = list(dict.fromkeys(["order_id", *columns]))
    return customer_order.select(*cols).dropDuplicates(["order_id"])


def buyer_loyalty(customer_order: DataFrame, cart_item: DataFrame) -> DataFrame:
    orders = distinct_orders(customer_order, "cart_id", "buyer_id")
    lines = cart_lines(cart_item)
    per_buyer = orders.join(lines, "cart_id").groupBy("buyer_id").agg(
        F.count_distinct("item_id").alias("unique_items"),
        F.sum("desired_quantity").cast("bigint").alias("total_units"),
        F.sum("line_value").alias("_spend"),
    )
    return per_buyer.select(
        "buyer_id", "unique_items", "total_units",
        (round_half_up(F.col("_spend"), -5) / F.lit(1_000_000)).cast("decimal(38,1)").alias("total_rials_mn"),
    ).orderBy(F.desc("total_units"), F.asc("buyer_id"))


def daily_bid_activity(bid: DataFrame, as_of="2025-12-31", days: int = 7) -> DataFrame:
    cutoff = days_before(as_of, days)
    return (
        bid.where(F.col("bid_time") >= F.lit(cutoff))
        .select("bid_id", "bidder_id", "bid_time").dropDuplicates(["bid_id"])
        .groupBy(format_period("bid_time", "day").alias("day"))
        .agg(F.count("*").alias("bids"), F.count_distinct("bidder_id").alias("bidders"))
        .orderBy(F.desc("day"))
    )


def bargains_by_user(cart_item: DataFrame, item: DataFrame, cart: DataFrame, user_account: DataFrame) -> DataFrame:
    lines = cart_lines(cart_item).join(item.select("item_id", "reserve_price"), "item_id")
    per_cart = lines.groupBy("cart_id").agg(
        F.sum(F.when(F.col("price_at_addition") < F.col("reserve_price"), 1).otherwise(0)).alias("b")
    )
    owners = cart.select("cart_id", "user_id").dropDuplicates(["cart_id"])
    users = user_account.select("user_id", "username").dropDuplicates(["user_id"])
    return (
        per_cart.join(owners, "cart_id").join(users, "user_id")
        .groupBy("username").agg(F.sum("b").cast("bigint").alias("bargains"))
        .orderBy(F.desc("bargains"), F.asc("username"))
    )


def user_activity(user_account: DataFrame, wishlist: DataFrame, message: DataFrame, bid: DataFrame) -> DataFrame:
    """Saved items, sent messages and bids for every user, zeros included, most saves first."""
    wish = wishlist.groupBy("user_id").agg(F.count_distinct("item_id").alias("wish_ct"))
    sent = message.groupBy(F.col("sender_id").alias("user_id")).agg(F.count_distinct("message_id").alias("msgs_sent"))
    bids = bid.groupBy(F.col("bidder_id").alias("user_id")).agg(F.count_distinct("bid_id").alias("bids_made"))
    users = user_account.select("user_id", "username").dropDuplicates(["user_id"])
    out = users.join(wish, "user_id", "left").join(sent, "user_id", "left").join(bids, "user_id", "left")
    return out.select(
        "user_id", "username",
        F.coalesce("wish_ct", F.lit(0)).alias("wish_ct"),
        F.coalesce("msgs_sent", F.lit(0)).alias("msgs_sent"),
        F.coalesce("bids_made", F.lit(0)).alias("bids_made"),
    ).orderBy(F.desc("wish_ct"), F.asc("user_id"))


def wallet_net_flow(wallet_transaction: DataFrame) -> DataFrame:
    """Completed deposits plus refunds minus payments, per wallet."""
    done = wallet_transaction.where(F.col("status") == "completed").dropDuplicates(["wallet_tx_id"])
    signed = (
        F.when(F.col("tx_type").isin("deposit", "refund"), F.col("amount"))
        .when(F.col("tx_type") == "payment", -F.col("amount"))
        .otherwise(F.lit(0))
    )
    return done.groupBy("wallet_id").agg(
        F.count("*").alias("transactions"),
        money(F.sum(F.when(F.col("tx_type") == "deposit", F.col("amount")).otherwise(0))).alias("deposits"),
        money(F.sum(F.when(F.col("tx_type") == "refund", F.col("amount")).otherwise(0))).alias("refunds"),
        money(F.sum(F.when(F.col("tx_type") == "payment", F.col("amount")).otherwise(0))).alias("payments"),
        money(F.sum(signed)).alias("net_flow"),
    )

