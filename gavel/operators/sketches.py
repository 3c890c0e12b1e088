"""Approximate aggregates and sampling, each in one pass with mergeable partial state.

Distinct counts use HyperLogLog sketches, quantiles use percentile_approx and heavy hitters use
approx_top_k: Spark's own aggregates, which combine where the data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import utc_date
from gavel.operators.auctions import distinct_bids


def distinct_per_group(df: DataFrame, group: str, value: str, precision: int) -> DataFrame:
    """group, estimate: distinct values per group, from a sketch of up to 2**precision registers.

    A sketch holds a list of hashes while a group has few values, so small groups are small and counted
    all but exactly; the relative standard error of large ones is 1.04 / sqrt(2**precision).
    """
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)).cast("double").alias("estimate")
    )


def approx_distinct_bidders(bid: DataFrame, precision: int = 14) -> DataFrame:
    return distinct_per_group(bid, "item_id", "bidder_id", precision).withColumnRenamed("estimate", "bidders_est")


def approx_daily_active_viewers(viewed_items: DataFrame, precision: int = 17) -> DataFrame:
    days = viewed_items.select(utc_date("save_date").alias("day"), "user_id")
    return distinct_per_group(days, "day", "user_id", precision).withColumnRenamed("estimate", "viewers_est")


def approx_bid_quantiles(bid: DataFrame, item: DataFrame, accuracy: int = 10_000) -> DataFrame:
    b = distinct_bids(bid, "item_id", "bid_amount").where(F.col("bid_amount") > 0).join(
        item.select("item_id", "category_id"), "item_id"
    )
    q = F.percentile_approx(F.col("bid_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return b.groupBy("category_id").agg(F.count("*").alias("bids"), q.alias("_q")).select(
        "category_id", "bids", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_viewed_items(viewed_items: DataFrame, share: float = 0.001, counters: int = 98_304) -> DataFrame:
    """Items holding at least ``share`` of all views (distinct views with an item), in one pass.

    The summary keeps at most ``counters`` items. An estimate is never below the true count and at most
    3.5 / counters of all views above it, so no item with the full share is missed.
    """
    views = viewed_items.where(F.col("item_id").isNotNull()).select("viewed_item_id", "item_id").dropDuplicates(
        ["viewed_item_id"]
    )
    most = int(2 / share)
    top = views.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(item_id, {most}, {max(counters, most)})").alias("top"))
    return top.select("n", F.inline("top")).where(F.col("count") >= share * F.col("n")).select(
        F.col("item").alias("item_id"), F.col("count").cast("bigint").alias("views_est")
    )


def _uniform(col: str, seed: int):
    """A uniform number in [0, 1) derived from a column and a seed by hashing."""
    return (F.pmod(F.xxhash64(F.col(col), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53))


def sample_bids_by_item(bid: DataFrame, fraction: float = 0.01, seed: int = 17, buckets: int = 1024) -> DataFrame:
    """Of each item's n distinct bids, the ceil(fraction * n) with the smallest hash draws.

    The draws fall into buckets. Counts per item and bucket tell which buckets are taken whole and how many
    bids the last one gives, so only that one is ranked and a hot item's bids are never sorted together.
    """
    cols = ["bid_id", "item_id", "bidder_id", "bid_amount", "bid_time"]
    b = distinct_bids(bid, *cols[1:]).withColumn("_u", _uniform("bid_id", seed))
    b = b.withColumn("_bucket", F.floor(F.col("_u") * buckets).cast("int"))
    upto, all_ = Window.partitionBy("_item").orderBy("_bucket"), Window.partitionBy("_item")
    counts = b.groupBy(F.col("item_id").alias("_item"), "_bucket").agg(F.count("*").alias("_n"))
    counts = counts.select(
        "_item", "_bucket", (F.ceil(F.sum("_n").over(all_) * F.lit(fraction)) - F.sum("_n").over(upto) + F.col("_n")).alias("_wanted")
    ).where("_wanted > 0")
    rank = F.row_number().over(Window.partitionBy("item_id", "_bucket").orderBy("_u", "bid_id"))
    taken = b.join(counts, b["item_id"].eqNullSafe(counts["_item"]) & (b["_bucket"] == counts["_bucket"])).drop(counts["_bucket"])
    return taken.withColumn("_rank", rank).where("_rank <= _wanted").select(*cols)


LEVELS = 12
NOMINAL = 14  # 2**14 entries: a standard error of 0.8%


def audience_sketches(viewed_items: DataFrame, bid: DataFrame) -> DataFrame:
    """Sketches of the users who viewed and who bid, for every day and every aligned run of 2, 4, 8, ... days.

    level, block, viewers, bidders: block b of a level covers the 2**level days from day b * 2**level after
    1970-01-01 (UTC). Two sketches a day are made from the rows, and all others from those.
    """
    day = lambda time: F.unix_date(utc_date(time)).cast("bigint").alias("block")
    viewed = viewed_items.groupBy(day("save_date")).agg(F.theta_sketch_agg("user_id", NOMINAL).alias("viewers"))
    placed = bid.groupBy(day("bid_time")).agg(F.theta_sketch_agg("bidder_id", NOMINAL).alias("bidders"))
    days = viewed.join(placed, "block", "full").where("block IS NOT NULL")
    runs = days.select(F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"), "*")
    return runs.groupBy("level", F.expr("block div shiftleft(1L, level)").alias("block")).agg(
        *(F.theta_union_agg(c, NOMINAL).alias(c) for c in ("viewers", "bidders")))


def viewers_in_range(sketches: DataFrame, spans: tuple[int, ...] = (7, 28, 91, 364)) -> DataFrame:
    """For every day with a view and every span of days up to it: day, span_days, viewers_est, bidding_viewers_est.

    A range is put together from the longest aligned runs of days inside it, at most two of each length.
    """
    asked = sketches.where((F.col("level") == 0) & (F.theta_sketch_estimate("viewers") > 0)).select(
        F.col("block").alias("last"), F.explode(F.array(*map(F.lit, spans))).alias("span_days"))
    size = F.expr("shiftleft(1L, level)")
    runs = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")).withColumns({
        # The blocks of this level that lie inside the range are low to high - 1. Those that have no partner there are needed.
        "low": F.ceil((F.col("last") - F.col("span_days") + 1) / size), "high": F.floor((F.col("last") + 1) / size),
    }).where("low < high").select("last", "span_days", "level", F.explode(F.array_compact(F.array(
        F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1)))).alias("block"))
    whole = runs.join(sketches, ["level", "block"]).groupBy("last", "span_days").agg(
        *(F.theta_union_agg(c, NOMINAL).alias(c) for c in ("viewers", "bidders")))
    both = F.theta_sketch_estimate(F.theta_intersection("viewers", "bidders"))
    return whole.select(
        F.date_from_unix_date(F.col("last").cast("int")).alias("day"), "span_days",
        F.theta_sketch_estimate("viewers").cast("double").alias("viewers_est"), F.coalesce(both, F.lit(0)).cast("double").alias("bidding_viewers_est"))
