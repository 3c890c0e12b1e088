"""Marketplace analytics beyond the basic reports: activity, funnels, cohorts, categories,
threads, co-views and exact distributions. All are DataFrame functions over table frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import clock, format_period, instant, money, seconds_between, utc_date
from gavel.operators.auctions import apply_bids, auction_outcomes, distinct_bids, initialize_prices, join_items
from gavel.operators.carts import cart_lines
from gavel.operators.hierarchy import with_root_category
from gavel.operators.quantiles import exact_quantiles
from gavel.operators.sequences import previous_in_order, running_max_before
from gavel.plans.reports import distinct_orders, distinct_views
from gavel.sources.tables import ensure_checkpoint_dir


def user_last_activity(user_account: DataFrame, viewed_items: DataFrame, bid: DataFrame, message: DataFrame,
                       customer_order: DataFrame, as_of="2026-01-01T00:00:00+00:00", dormant_days: int = 90) -> DataFrame:
    now = clock(as_of)
    users = user_account.select("user_id").distinct()
    last = [
        viewed_items.groupBy("user_id").agg(F.max("save_date").alias("last_view")),
        bid.groupBy(F.col("bidder_id").alias("user_id")).agg(F.max("bid_time").alias("last_bid")),
        message.groupBy(F.col("sender_id").alias("user_id")).agg(F.max("sent_time").alias("last_message")),
        customer_order.groupBy(F.col("buyer_id").alias("user_id")).agg(F.max("order_date").alias("last_order")),
    ]
    out = users
    for frame in last:
        out = out.join(frame, "user_id", "left")
    active = F.greatest("last_view", "last_bid", "last_message", "last_order")
    return out.select(
        "user_id", "last_view", "last_bid", "last_message", "last_order", active.alias("last_active"),
        (active.isNull() | (active < now - F.make_interval(days=F.lit(dormant_days)))).alias("dormant"),
    )


def seller_sales_summary(item: DataFrame, cart_item: DataFrame, customer_order: DataFrame) -> DataFrame:
    ordered_carts = customer_order.where(F.col("order_status") != "cancelled").select("cart_id").distinct()
    lines = cart_lines(cart_item).join(ordered_carts, "cart_id", "left_semi")
    per_item = lines.groupBy("item_id").agg(
        F.sum("desired_quantity").alias("_units"), F.sum("line_value").alias("_gmv")
    )
    items = item.select("item_id", "seller_id", "status").join(per_item, "item_id", "left")
    return items.groupBy("seller_id").agg(
        F.count("*").alias("listings"),
        F.count_if(F.col("status") == "sold").alias("sold"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        money(F.coalesce(F.sum("_gmv"), F.lit(0))).alias("gmv"),
    )


def category_gmv_monthly(customer_order: DataFrame, cart_item: DataFrame, item: DataFrame, category: DataFrame) -> DataFrame:
    orders = distinct_orders(customer_order, "cart_id", "order_date", "order_status").where(
        F.col("order_status") != "cancelled"
    )
    items = with_root_category(item.select("item_id", "category_id"), category).select("item_id", "root_category_id")
    lines = cart_lines(cart_item).join(items, "item_id")
    per_cart = lines.groupBy("cart_id", "root_category_id").agg(F.sum("line_value").alias("_v"))
    j = orders.join(per_cart, "cart_id")
    return j.groupBy("root_category_id", format_period("order_date", "month").alias("ym")).agg(
        F.count_distinct("order_id").alias("orders"), money(F.sum("_v")).alias("gmv")
    )


def conversion_funnel(item: DataFrame, viewed_items: DataFrame, bid: DataFrame, cart_item: DataFrame,
                      cart: DataFrame, customer_order: DataFrame) -> DataFrame:
    viewers = viewed_items.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count_distinct("user_id").alias("viewers"))
    bidders = bid.groupBy("item_id").agg(F.count_distinct("bidder_id").alias("bidders"))
    item_carts = cart_item.select("cart_id", "item_id").distinct()
    owners = cart.select("cart_id", "user_id").distinct()
    carters = item_carts.join(owners, "cart_id").groupBy("item_id").agg(F.count_distinct("user_id").alias("carters"))
    buyers_of_cart = customer_order.select("cart_id", "buyer_id").distinct()
    buyers = item_carts.join(buyers_of_cart, "cart_id").groupBy("item_id").agg(
        F.count_distinct("buyer_id").alias("buyers"))
    out = item.select("item_id").distinct()
    for f in (viewers, bidders, carters, buyers):
        out = out.join(f, "item_id", "left")
    zero = F.lit(0).cast("bigint")
    out = out.select("item_id", *[F.coalesce(c, zero).alias(c) for c in ("viewers", "bidders", "carters", "buyers")])
    return out.withColumn(
        "view_to_bid", F.when(F.col("viewers") > 0, F.col("bidders").cast("double") / F.col("viewers"))
    )


def _month_index(ts) -> F.Column:
    return (F.year(F.to_date(format_period(ts, "month"), "yyyy-MM")) * 12
            + F.month(F.to_date(format_period(ts, "month"), "yyyy-MM")) - 1)


def buyer_cohort_retention(customer_order: DataFrame) -> DataFrame:
    o = distinct_orders(customer_order, "buyer_id", "order_date")
    months = o.select("buyer_id", _month_index("order_date").alias("m")).distinct()
    first = months.groupBy("buyer_id").agg(F.min("m").alias("c"))
    j = months.join(first, "buyer_id").withColumn("month_offset", (F.col("m") - F.col("c")).cast("int"))
    cohort_label = F.date_format(F.make_date((F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")
    active = j.groupBy("c", "month_offset").agg(F.count("*").alias("active_buyers"))
    sizes = first.groupBy("c").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "c").select(
        cohort_label.alias("cohort"), "month_offset", "cohort_size", "active_buyers"
    )


def shipment_delivery_times(shipping: DataFrame) -> DataFrame:
    s = shipping.where(
        (F.col("shipping_status") == "delivered") & F.col("shipping_date").isNotNull() & F.col("delivery_date").isNotNull()
    ).select(
        F.lower(F.trim("shipping_method")).alias("method"),
        (seconds_between("delivery_date", "shipping_date") / F.lit(3600.0)).alias("hours"),
    )
    stats = s.groupBy("method").agg(
        F.count("*").alias("shipments"), F.avg("hours").alias("mean_hours"),
        F.count_if(F.col("hours") < 0).alias("negative"),
    )
    med = exact_quantiles(s, ["method"], "hours", {"median_hours": 0.5}).drop("n").withColumnRenamed("method", "_m")
    return stats.join(med, stats.method.eqNullSafe(med._m)).select(
        "method", "shipments", "mean_hours", F.col("median_hours").cast("double").alias("median_hours"), "negative"
    )


def final_price_percentiles(item: DataFrame, bid: DataFrame, category: DataFrame) -> DataFrame:
    sold = apply_bids(item, bid).where(F.col("status") == "sold").select("item_id", "category_id", "current_price")
    rooted = with_root_category(sold, category)
    q = exact_quantiles(rooted, ["root_category_id"], "current_price", {"p50": 0.5, "p90": 0.9, "max": 1.0})
    return q.select(
        "root_category_id", F.col("n").alias("items"),
        F.col("p50").cast("decimal(12,2)").alias("p50"), F.col("p90").cast("decimal(12,2)").alias("p90"),
        F.col("max").cast("decimal(12,2)").alias("max"),
    )


def top_bidders_per_category(bid: DataFrame, item: DataFrame, category: DataFrame, k: int = 3) -> DataFrame:
    """Bids are counted per listing and bidder before they meet the categories, so a bidder's listings are rows to count."""
    each = distinct_bids(bid, "item_id", "bidder_id").groupBy("item_id", "bidder_id").agg(F.count("*").alias("bids"))
    rooted = with_root_category(item.select("item_id", "category_id"), category).where(F.col("root_category_id").isNotNull())
    per = each.join(rooted, "item_id").groupBy("root_category_id", "bidder_id").agg(
        F.sum("bids").alias("bids"), F.count("*").alias("items")
    )
    w = Window.partitionBy("root_category_id").orderBy(F.desc("bids"), F.asc("bidder_id"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "root_category_id", F.col("rank").cast("int").alias("rank"), "bidder_id", "bids", "items"
    )


def message_threads(message: DataFrame, one_task: int = 1_000_000) -> DataFrame:
    """Per pair of users: messages each way, first and last time, replies and their median delay (lower median).

    Threads of more than ``one_task`` messages don't have their delays gathered in a single task."""
    ensure_checkpoint_dir(message.sparkSession)
    m = message.select("message_id", "sender_id", "receiver_id", "sent_time").dropDuplicates(["message_id"]).where(
        F.col("sender_id") != F.col("receiver_id")
    ).withColumns({
        "user_a": F.least("sender_id", "receiver_id"), "user_b": F.greatest("sender_id", "receiver_id"),
    }).withColumn("thread", F.struct("user_a", "user_b"))
    m = m.withColumn("_me", F.struct("sent_time", "sender_id")).checkpoint()
    with_prev = previous_in_order(m, "thread", ["sent_time", "message_id"], "_me", "sent_time", out="_prev")
    replies = with_prev.where(F.col("_prev").isNotNull() & (F.col("_prev.sender_id") != F.col("sender_id"))).select(
        "user_a", "user_b", seconds_between(F.col("sent_time"), F.col("_prev.sent_time")).alias("delay")
    )
    stats = m.groupBy("user_a", "user_b").agg(
        F.count_if(F.col("sender_id") == F.col("user_a")).alias("messages_ab"),
        F.count_if(F.col("sender_id") == F.col("user_b")).alias("messages_ba"),
        F.min("sent_time").alias("first_time"), F.max("sent_time").alias("last_time"),
    )
    pair = ["user_a", "user_b"]
    median = lambda df: df.groupBy(*pair).agg(
        F.count("*").alias("n"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_reply_s"))
    busy = stats.where(F.col("messages_ab") + F.col("messages_ba") > one_task).select(*pair)
    if busy.isEmpty():
        med = median(replies)
    else:
        med = median(replies.join(busy, pair, "left_anti")).unionByName(
            exact_quantiles(replies.join(busy, pair, "left_semi"), pair, "delay", {"median_reply_s": 0.5}))
    return stats.join(med, ["user_a", "user_b"], "left").select(
        "user_a", "user_b", "messages_ab", "messages_ba", "first_time", "last_time",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("replies"),
        F.col("median_reply_s").cast("double").alias("median_reply_s"),
    )


def co_viewed_items(viewed_items: DataFrame, min_users: int = 3, block_items: int = 1_000) -> DataFrame:
    """Pairs of items viewed by at least min_users common users, item_a < item_b.

    Only items with at least min_users viewers can qualify, so the rest are dropped first. Each
    user's items are dealt over blocks of about block_items, and each pair of blocks is a key of
    the join: a very active user's pairs spread over many tasks, while most users have one block.
    """
    seen = distinct_views(viewed_items).where(F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()
    popular = seen.groupBy("item_id").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_users).select("item_id")
    s = seen.join(popular, "item_id", "left_semi")
    blocks = s.groupBy("user_id").agg(F.ceil(F.count("*") / block_items).alias("_blocks"))
    s = s.join(blocks, "user_id").select(
        "user_id", "item_id", F.pmod(F.xxhash64("item_id"), F.col("_blocks")).alias("_own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other"),
    )
    left = s.select("user_id", F.col("item_id").alias("item_a"), F.col("_own").alias("_a"), F.col("_other").alias("_b"))
    right = s.select("user_id", F.col("item_id").alias("item_b"), F.col("_other").alias("_a"), F.col("_own").alias("_b"))
    pairs = left.join(right, ["user_id", "_a", "_b"]).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("users")).where(F.col("users") >= min_users)


def bidder_win_rates(item: DataFrame, bid: DataFrame, as_of="2026-01-01T00:00:00+00:00") -> DataFrame:
    """Per bidder with a valid bid on an auction closed by as_of: auctions entered, auctions won
    (the winner as auction_outcomes decides it), the win rate and the total of winning amounts."""
    outcomes = auction_outcomes(item, bid, as_of).select("item_id", "winner_id", "winning_amount")
    cutoff = instant(as_of)
    closed = item.where(F.col("end_time") <= F.lit(cutoff)).select("item_id", "start_time", "end_time")
    counted = distinct_bids(bid, "item_id", "bidder_id", "bid_amount", "bid_time").where(F.col("bid_amount") > 0)
    entered = (
        join_items(counted, closed)
        .where((F.col("bid_time") >= F.col("start_time")) & (F.col("bid_time") <= F.col("end_time")))
        .select("bidder_id", "item_id").distinct()
        .groupBy("bidder_id").agg(F.count("*").alias("auctions"))
    )
    won = outcomes.where(F.col("winner_id").isNotNull()).groupBy(F.col("winner_id").alias("bidder_id")).agg(
        F.count("*").alias("won"), money(F.sum("winning_amount")).alias("won_amount"))
    out = entered.join(won, "bidder_id", "left")
    return out.select(
        "bidder_id", "auctions", F.coalesce("won", F.lit(0)).cast("bigint").alias("won"),
        (F.coalesce("won", F.lit(0)).cast("double") / F.col("auctions")).alias("win_rate"),
        money(F.coalesce("won_amount", F.lit(0))).alias("won_amount"),
    )


def category_sell_through(item: DataFrame, bid: DataFrame, category: DataFrame) -> DataFrame:
    """Per top-level category (NULL for uncategorised, unknown or cyclic): closed listings
    (status 'sold' or 'ended' after bids), how many sold, the sold share, and the lower median of
    final price over start price among sold listings with a positive start price."""
    closed = apply_bids(item, bid).where(F.col("status").isin("sold", "ended")).select(
        "item_id", "category_id", "status", "start_price", "current_price")
    rooted = with_root_category(closed, category)
    counts = rooted.groupBy("root_category_id").agg(
        F.count("*").alias("closed"), F.count_if(F.col("status") == "sold").alias("sold"))
    ratios = rooted.where((F.col("status") == "sold") & (F.col("start_price") > 0)).select(
        "root_category_id", (F.col("current_price").cast("double") / F.col("start_price").cast("double")).alias("ratio"))
    med = exact_quantiles(ratios, ["root_category_id"], "ratio", {"median_price_ratio": 0.5}).drop("n")
    med = med.withColumnRenamed("root_category_id", "_r")
    return counts.join(med, counts.root_category_id.eqNullSafe(med._r), "left").select(
        "root_category_id", "closed", "sold", (F.col("sold").cast("double") / F.col("closed")).alias("sell_through"),
        F.col("median_price_ratio").cast("double").alias("median_price_ratio"),
    )


def cart_price_check(cart_item: DataFrame, item: DataFrame, bid: DataFrame) -> DataFrame:
    """Each cart line's frozen price against the listing's price when the line was added.

    The listing's price is its initial price or, if higher, the highest bid above 0 placed up to then,
    whether or not the auction was open. Lines of unknown items are left out. Bids and lines form one
    sequence per item, so the highest bid so far is a running maximum that a hot item spreads over days.
    """
    lines = cart_lines(cart_item).select("cart_id", "item_id", "added_at", "price_at_addition", "desired_quantity")
    events = bid.where(F.col("bid_amount") > 0).select(
        "item_id", F.col("bid_time").alias("at"), F.lit(0).alias("kind"), "bid_amount", F.lit(None).cast("bigint").alias("cart_id"),
        F.lit(None).cast("decimal(12,2)").alias("price_at_addition"),
    ).unionByName(lines.select(
        "item_id", F.col("added_at").alias("at"), F.lit(1).alias("kind"), F.lit(None).cast("decimal(12,2)").alias("bid_amount"),
        "cart_id", "price_at_addition",
    ))
    highest = running_max_before(events, "item_id", ["at", "kind"], "bid_amount", "at", out="highest").where("kind = 1")
    start = initialize_prices(item).select("item_id", F.col("current_price").alias("initial"))
    return highest.join(start, "item_id").select(
        "cart_id", "item_id", F.col("at").alias("added_at"), "price_at_addition",
        F.greatest("initial", "highest").cast("decimal(12,2)").alias("listing_price"),
    ).withColumn("difference", (F.col("price_at_addition") - F.col("listing_price")).cast("decimal(13,2)"))


def sales_mart(customer_order: DataFrame, cart_item: DataFrame, item: DataFrame, category: DataFrame,
               discount_code: DataFrame, payable: DataFrame) -> DataFrame:
    """One row per ordered line: buyer, seller, top category, and the line's share of the order's discount.

    payable: order_id and discount, as order_payable gives them. The discount is shared over the lines it
    applies to (all, or those of the coupon's item) in proportion to their value. A line gets what the
    rounded-down discount of all lines up to it exceeds that of those before it, so shares are whole cents that
    add up exactly. Lines of unknown items stay, without seller and category.
    """
    orders = distinct_orders(customer_order, "cart_id", "buyer_id", "order_date", "coupon_id", "order_status")
    codes = discount_code.select("coupon_id", F.col("item_id").alias("_only")).dropDuplicates(["coupon_id"])
    granted = payable.select("order_id", F.col("discount").alias("_granted"))
    lines = orders.join(codes, "coupon_id", "left").join(granted, "order_id", "left").join(cart_lines(cart_item), "cart_id")
    applies = F.col("_only").isNull() | (F.col("_only") == F.col("item_id"))
    order = Window.partitionBy("order_id")
    cents = F.when(applies, F.col("line_value") * 100).otherwise(0).cast("decimal(38,0)")
    upto = order.orderBy("item_id", "added_at", "desired_quantity", "price_at_addition").rowsBetween(Window.unboundedPreceding, 0)
    shared = lines.withColumn("_cents", cents).withColumns({"_upto": F.sum("_cents").over(upto), "_all": F.sum("_cents").over(order)})

    def given(part: str) -> str:
        return f"cast({part} as decimal(19,0)) * cast(_granted * 100 as decimal(18,0)) div cast(_all as decimal(19,0))"

    share = F.when((F.col("_granted") > 0) & (F.col("_cents") > 0), F.expr(f"({given('_upto')}) - ({given('(_upto - _cents)')})")).otherwise(0)
    items = with_root_category(item.select("item_id", "seller_id", "category_id"), category).select("item_id", "seller_id", "root_category_id")
    return shared.withColumn("discount", money(share.cast("decimal(20,0)") / 100)).join(items, "item_id", "left").select(
        "order_id", "item_id", "added_at", "order_date", "order_status", "buyer_id", "seller_id", "root_category_id",
        F.col("desired_quantity").cast("int").alias("quantity"), money("line_value").alias("gross"), "discount",
        money(F.col("line_value") - F.col("discount")).alias("net"),
    )


def category_demand_forecast(bid: DataFrame, item: DataFrame, category: DataFrame, first_day, days: int = 28, history: int = 56) -> DataFrame:
    """Daily bids per top-level category from first_day on: root_category_id, day, bids, forecast.

    The forecast is the median of the ``history`` days before first_day, days without bids included. Hot auctions
    draw bursts of bids that pull a mean up for weeks; a median leaves them out. Rows exist for categories with a bid
    before first_day; ``bids`` is what came, 0 if nothing did.
    """
    first_day = F.to_date(F.lit(first_day))
    placed = distinct_bids(bid, "item_id", "bid_amount", "bid_time").where("bid_amount > 0").groupBy("item_id", utc_date("bid_time").alias("day")).agg(F.count("*").alias("n"))
    rooted = with_root_category(item.select("item_id", "category_id").dropDuplicates(["item_id"]), category).select("item_id", "root_category_id")
    daily = placed.join(rooted, "item_id").groupBy("root_category_id", "day").agg(F.sum("n").alias("bids"))
    recent = F.collect_list(F.when(F.col("day") >= F.date_sub(first_day, history), F.col("bids")))
    usual = daily.where(F.col("day") < first_day).groupBy("root_category_id").agg(recent.alias("counts"))
    counts = F.sort_array(F.concat("counts", F.array_repeat(F.lit(0).cast("bigint"), F.lit(history) - F.size("counts"))))
    median = (counts[(history - 1) // 2] + counts[history // 2]) / 2.0
    ahead = usual.select(
        F.col("root_category_id").alias("root"), median.cast("double").alias("forecast"),
        F.explode(F.sequence(first_day, F.date_add(first_day, days - 1))).alias("day"))
    came = daily.withColumnRenamed("day", "_day")
    return ahead.join(came, F.col("root").eqNullSafe(F.col("root_category_id")) & (F.col("day") == F.col("_day")), "left").select(
        F.col("root").alias("root_category_id"), "day", F.coalesce("bids", F.lit(0)).cast("bigint").alias("bids"), "forecast")
