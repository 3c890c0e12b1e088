"""Auction price rules and bid analytics.

The listing price rules: a new listing priced 0 takes its start price, and every bid above 0
raises the price to the highest bid and turns a draft into an active listing. A maximum does not
depend on order or repetition, so one aggregate per item equals applying the bids one by one;
that aggregate is partial (map-side), so a hot item with a large share of all bids is combined
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import instant, micros_between
from gavel.operators.sequences import running_max_before

ITEM_COLUMNS = [
    "item_id", "seller_id", "category_id", "title", "description", "condition", "start_price",
    "reserve_price", "current_price", "start_time", "end_time", "status",
]


def initialize_prices(item: DataFrame) -> DataFrame:
    """A listing stored at price 0 takes its start price; any other price is kept."""
    return item.withColumn(
        "current_price",
        F.when(F.col("current_price") == 0, F.col("start_price")).otherwise(F.col("current_price")),
    )


def distinct_bids(bid: DataFrame, *columns: str) -> DataFrame:
    """Bids once each by bid_id (rows sharing a bid_id are copies), keeping the given columns."""
    cols = list(dict.fromkeys(["bid_id", *columns]))
    return bid.select(*cols).dropDuplicates(["bid_id"])


def join_items(bids: DataFrame, items: DataFrame, spread: int = 16) -> DataFrame:
    """Bids (with bid_id) with their item's columns. Each item's bids are spread over ``spread`` join keys, so
    that a listing with a large share of all bids isn't one task's work."""
    spread_bids = bids.withColumn("_part", F.pmod(F.xxhash64("bid_id"), F.lit(spread)).cast("int"))
    copies = items.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return spread_bids.join(copies, ["item_id", "_part"]).drop("_part")


def highest_bids(bid: DataFrame) -> DataFrame:
    """Statistics for apply_bids where only prices and statuses are asked for: the highest bid per item is
    the same with and without repeated rows, so bids needn't be told apart."""
    none = F.lit(None).cast("bigint")
    return bid.where(F.col("bid_amount") > 0).groupBy("item_id").agg(F.max("bid_amount").alias("top_counted_bid")).select(
        "item_id", "top_counted_bid", F.col("top_counted_bid").alias("top_bid"), none.alias("bid_count"), none.alias("bids")
    )


def bid_stats(bid: DataFrame) -> DataFrame:
    """Per item: all distinct bids and those that count for the price (amount > 0)."""
    counted = F.col("bid_amount") > 0
    return (
        distinct_bids(bid, "item_id", "bid_amount")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("bids"),
            F.max("bid_amount").alias("top_bid"),
            F.count_if(counted).alias("bid_count"),
            F.max(F.when(counted, F.col("bid_amount"))).alias("top_counted_bid"),
        )
    )


def apply_bids(item: DataFrame, bid: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Items after price initialization and all bids: every item column plus bid statistics.

    current_price = greatest(initial price, highest bid above 0) and a draft with such a bid
    becomes active. Items without counted bids keep their initial price and status. Bids on
    unknown items are ignored (the join starts from item).
    """
    stats = stats if stats is not None else bid_stats(bid)
    priced = initialize_prices(item)
    joined = priced.join(stats, "item_id", "left")
    has_bid = F.col("top_counted_bid").isNotNull()
    return joined.select(
        *[c for c in ITEM_COLUMNS if c not in ("current_price", "status")],
        F.when(has_bid, F.greatest("current_price", "top_counted_bid"))
        .otherwise(F.col("current_price")).alias("current_price"),
        F.when(has_bid & (F.col("status") == "draft"), F.lit("active"))
        .otherwise(F.col("status")).alias("status"),
        F.coalesce("bid_count", F.lit(0)).alias("bid_count"),
        F.coalesce("bids", F.lit(0)).alias("bids"),
        F.col("top_bid"),
    ).select(*ITEM_COLUMNS, "bid_count", "bids", "top_bid")


def self_bids(bid: DataFrame, item: DataFrame) -> DataFrame:
    """Bids a seller placed on their own listing, per seller."""
    own = distinct_bids(bid, "item_id", "bidder_id", "bid_amount").join(
        item.select("item_id", "seller_id"), "item_id"
    ).where(F.col("bidder_id") == F.col("seller_id"))
    return own.groupBy("seller_id").agg(
        F.count("*").alias("self_bids"),
        F.count_distinct("item_id").alias("items"),
        F.max("bid_amount").alias("max_self_bid"),
    )


def out_of_window_bids(bid: DataFrame, item: DataFrame) -> DataFrame:
    """Bids placed before the auction opened ('early') or after it closed ('late')."""
    b = distinct_bids(bid, "item_id", "bid_time").join(
        item.select("item_id", "start_time", "end_time"), "item_id"
    )
    early = F.col("bid_time") < F.col("start_time")
    late = F.col("bid_time") > F.col("end_time")
    return b.where(early | late).select(
        "bid_id", "item_id", "bid_time",
        F.when(early, F.lit("early")).otherwise(F.lit("late")).alias("side"),
        F.when(early, micros_between("start_time", "bid_time"))
        .otherwise(micros_between("bid_time", "end_time")).alias("outside_us"),
    )


def bid_increments(bid: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """For every bid above 0: the highest earlier bid on the item and how far this bid raised it.

    Earlier means ordered by (bid_time, bid_id) within the item. The running maximum is computed
    per (item, time bucket) and the maxima of earlier buckets are carried in from a small
    per-bucket table, so one very hot item is spread over many tasks.
    """
    b = distinct_bids(bid, "item_id", "bid_time", "bid_amount").where(F.col("bid_amount") > 0)
    with_prev = running_max_before(
        b, key="item_id", order=["bid_time", "bid_id"], value="bid_amount",
        time_col="bid_time", bucket_seconds=bucket_seconds, out="prev_high",
    )
    return with_prev.select(
        "bid_id", "item_id", "bid_time", "bid_amount", "prev_high",
        (F.col("bid_amount") - F.col("prev_high")).cast("decimal(13,2)").alias("increment"),
        (F.col("prev_high").isNull() | (F.col("bid_amount") > F.col("prev_high"))).alias("is_new_high"),
    )


def auction_outcomes(item: DataFrame, bid: DataFrame, as_of="2026-01-01T00:00:00+00:00") -> DataFrame:
    """Outcome of every auction closed by as_of: valid bid count, winner and reserve check.

    Valid bids lie inside [start_time, end_time] and are above 0. The winner has the highest
    amount, then the earlier bid_time, then the lower bid_id; a max over a struct with negated
    tie keys picks it in one partial aggregate per item.
    """
    cutoff = instant(as_of) if not isinstance(as_of, dt.datetime) else as_of
    closed = item.where(F.col("end_time") <= F.lit(cutoff)).select(
        "item_id", "seller_id", "start_time", "end_time", "reserve_price"
    )
    valid = (
        distinct_bids(bid, "item_id", "bidder_id", "bid_amount", "bid_time")
        .where(F.col("bid_amount") > 0)
    )
    valid = join_items(valid, closed.select("item_id", "start_time", "end_time")).where(
        (F.col("bid_time") >= F.col("start_time")) & (F.col("bid_time") <= F.col("end_time"))
    )
    best = valid.groupBy("item_id").agg(
        F.count("*").alias("bids"),
        F.max(
            F.struct(
                F.col("bid_amount"),
                (-F.unix_micros("bid_time")).alias("neg_time"),
                (-F.col("bid_id")).alias("neg_id"),
                F.col("bid_id"),
                F.col("bidder_id"),
            )
        ).alias("w"),
    )
    out = closed.join(best, "item_id", "left")
    return out.select(
        "item_id", "seller_id", "end_time",
        F.coalesce("bids", F.lit(0)).cast("bigint").alias("bids"),
        F.col("w.bid_id").alias("winning_bid_id"),
        F.col("w.bidder_id").alias("winner_id"),
        F.col("w.bid_amount").alias("winning_amount"),
        (F.col("w.bid_id").isNotNull()
         & (F.col("reserve_price").isNull() | (F.col("w.bid_amount") >= F.col("reserve_price"))))
        .alias("reserve_met"),
    )


def latest_per_key(df: DataFrame, key, order_cols: list[str], keep: list[str]) -> DataFrame:
    """The row with the largest order_cols per key, via one partial max over a struct."""
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c).alias(f"_{c}") for c in keep])
    return df.groupBy(*keys).agg(F.max(packed).alias("_m")).select(
        *keys, *[F.col(f"_m._{c}").alias(c) for c in keep]
    )

