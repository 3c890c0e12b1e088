"""Structured Streaming jobs over the marketplace tables read as file streams.

Every job reads a folder of Parquet files as a stream (one file per micro-batch by default, in
file modification order), keeps its state in the checkpoint folder it is given, and writes the
rows each micro-batch changed to an epoch table (see epochs.py). ``start_*`` functions return the
started queries; ``*_result`` functions read the current result table back as a batch frame.

No job uses a watermark: the feeds deliver some rows hours late, and none may be dropped. Rows that
count once, and the totals so far, are kept in stored tables instead of Spark's state, which would
hold every row in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gavel.functions.columns import format_period, money, utc_date
from gavel.operators import coupons
from gavel.operators.auctions import initialize_prices
from gavel.operators.carts import cart_values
from gavel.operators.sessions import SESSION_GAP_SECONDS, sessionize
from gavel.schema import TABLES
from gavel.sources.tables import ensure_checkpoint_dir
from gavel.streaming.epochs import latest, read_epochs, state_before, write_epoch

AVAILABLE_NOW = {"availableNow": True}


def table_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A table's files read as a stream under the declared schema."""
    return (
        spark.readStream.schema(TABLES[table].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _start(df: DataFrame, mode: str, handler, checkpoint: str, trigger=None) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW)).start()
    )


def run_to_end(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _new_rows(batch: DataFrame, store: str, epoch_id: int, rows: DataFrame | None = None) -> DataFrame:
    """Stores the rows of a micro-batch whose id, their first column, came in no earlier batch, and returns them.

    rows: those of the batch that count, if not all do. Only stored ids between the batch's smallest and largest can be
    repeated; Parquet's statistics rule out the rest. Stored ids meet the new ones in the aggregate that drops repeats.
    """
    rows = batch if rows is None else rows
    spark, schema, key = rows.sparkSession, rows.schema, rows.columns[0]
    ends = batch.agg(F.min(key), F.max(key)).first()
    earlier = read_epochs(spark, store, schema, before=epoch_id).where(
        F.col(key).isNull() | F.col(key).between(*(F.lit(x).cast("long") for x in ends))).select(key, F.lit(True).alias("_seen"))
    both = rows.withColumn("_seen", F.lit(False)).unionByName(earlier, allowMissingColumns=True)
    once = both.groupBy(key).agg(*(F.first(c).alias(c) for c in rows.columns[1:]), F.max("_seen").alias("_seen"))
    write_epoch(once.where(~F.col("_seen")).select(*rows.columns), store, epoch_id)
    return read_epochs(spark, store, schema, through=epoch_id).where(F.col("epoch") == epoch_id).drop("epoch")


def _add_to_totals(rows: DataFrame, root: str, schema: T.StructType, epoch_id: int, *totals, whole_every: int = 20) -> None:
    """Adds rows to the table of totals per key, its first column, and writes those that the rows belong to."""
    key = schema.names[0]
    earlier = state_before(rows.sparkSession, root, schema, [key], epoch_id, whole_every)
    both = rows.withColumn("_new", F.lit(True)).unionByName(earlier.withColumn("_new", F.lit(False)))
    found = both.groupBy(key).agg(*totals, F.max("_new").alias("_new")).where("_new")
    write_epoch(found.select(*schema.names), root, epoch_id)


# ---- listing prices ------------------------------------------------------------------------

PRICE_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("current_price", T.DecimalType(12, 2)),
    T.StructField("status", T.StringType()),
])

TOP_SCHEMA = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("top", T.DecimalType(12, 2))])


def start_bid_prices(bids: DataFrame, item: DataFrame, out: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """Keeps the highest bid above 0 per item in ``out/tops``. Each micro-batch writes the items that it
    holds bids for, priced against the static item table, to ``out/item_updates``."""
    offers = bids.where(F.col("bid_amount") > 0).select("item_id", F.col("bid_amount").alias("top"))
    base = initialize_prices(item).select("item_id", "current_price", "status")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _add_to_totals(batch, f"{out}/tops", TOP_SCHEMA, epoch_id, F.max("top").alias("top"))
        tops = read_epochs(batch.sparkSession, f"{out}/tops", TOP_SCHEMA, through=epoch_id).where(F.col("epoch") == epoch_id)
        changed = base.join(tops, "item_id").select(
            "item_id", F.greatest("current_price", "top").alias("current_price"),
            F.when(F.col("status") == "draft", F.lit("active")).otherwise(F.col("status")).alias("status"),
        )
        write_epoch(changed, f"{out}/item_updates", epoch_id)

    return [_start(offers, "append", handle, f"{checkpoint}/prices", trigger)]


def bid_prices_result(spark: SparkSession, item: DataFrame, out: str) -> DataFrame:
    updates = latest(read_epochs(spark, f"{out}/item_updates", PRICE_SCHEMA), ["item_id"])
    base = initialize_prices(item).select("item_id", "current_price", "status")
    u = updates.select("item_id", F.col("current_price").alias("_p"), F.col("status").alias("_s"))
    return base.join(u, "item_id", "left").select(
        "item_id", F.coalesce("_p", "current_price").alias("current_price"), F.coalesce("_s", "status").alias("status"),
    )


# ---- unread messages and monthly revenue -------------------------------------------------

UNREAD_SCHEMA = T.StructType([T.StructField("receiver_id", T.LongType()), T.StructField("unread", T.LongType())])
REVENUE_SCHEMA = T.StructType([T.StructField("ym", T.StringType()), T.StructField("revenue", T.DecimalType(38, 2))])


def start_unread_counts(messages: DataFrame, out: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    sent = messages.where(F.col("message_status") == "sent").select("message_id", "receiver_id")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = _new_rows(batch, f"{out}/sent", epoch_id).select("receiver_id", F.lit(1).cast("long").alias("unread"))
        _add_to_totals(new, f"{out}/unread", UNREAD_SCHEMA, epoch_id, F.sum("unread").alias("unread"))

    return [_start(sent, "append", handle, f"{checkpoint}/unread", trigger)]


def unread_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_epochs(spark, f"{out}/unread", UNREAD_SCHEMA), ["receiver_id"])


def start_monthly_revenue(payments: DataFrame, out: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    paid = payments.where(F.col("payment_status") == "paid").select(
        "payment_id", format_period("payment_date", "month").alias("ym"), F.col("amount").alias("revenue"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        new = _new_rows(batch, f"{out}/paid", epoch_id).select("ym", "revenue")
        _add_to_totals(new, f"{out}/months", REVENUE_SCHEMA, epoch_id, money(F.sum("revenue")).alias("revenue"))

    return [_start(paid, "append", handle, f"{checkpoint}/months", trigger)]


def monthly_revenue_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_epochs(spark, f"{out}/months", REVENUE_SCHEMA), ["ym"])


# ---- windowed volumes ---------------------------------------------------------------------

HOUR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("bids", T.LongType()), T.StructField("bidders", T.LongType()),
    T.StructField("top_amount", T.DecimalType(12, 2)),
])
SLIDE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("item_id", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("viewers", T.LongType()),
])


def _keep_windows(events: DataFrame, time: str, count_windows, store: str, result: str):
    """Handler of micro-batches of ``events``, whose first column is their id, that keeps windows of up to an hour current.

    New distinct events go to ``store``. A batch can only change windows near its own times, so it reads the stored
    events around these alone (Parquet's statistics rule out the rest) and writes the changed windows anew.
    ``count_windows`` takes the events, with ``_new`` telling those of the batch, and returns the windows and ``_new``.
    """
    spark, schema, key = events.sparkSession, events.schema, events.columns[0]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.where(F.col(time).isNotNull()).dropDuplicates([key])
        first, last = batch.agg(F.unix_micros(F.min(time)), F.unix_micros(F.max(time))).first()
        around = [F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)]
        hour = F.expr("INTERVAL 1 HOUR")
        near = read_epochs(spark, store, schema, before=epoch_id).where(F.col(time).between(around[0] - hour, around[1] + hour))
        write_epoch(fresh.join(near.select(key), key, "left_anti"), store, epoch_id)
        new = read_epochs(spark, store, schema, through=epoch_id).where(F.col("epoch") == epoch_id)
        both = near.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
        write_epoch(count_windows(both).where("_new").drop("_new"), result, epoch_id)

    return handle


def start_hourly_bid_volume(bids: DataFrame, out: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """Tumbling UTC hours on bid_time: distinct bids, distinct bidders and the top amount."""
    events = bids.select("bid_id", "bidder_id", "bid_amount", "bid_time")

    def count_windows(rows: DataFrame) -> DataFrame:
        each = rows.groupBy(F.window("bid_time", "1 hour").alias("w"), "bidder_id").agg(
            F.count("*").alias("n"), F.max("bid_amount").alias("top"), F.max("_new").alias("_new"))
        return each.groupBy("w").agg(
            F.sum("n").alias("bids"), F.count("*").alias("bidders"), F.max("top").alias("top_amount"), F.max("_new").alias("_new"),
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "bids", "bidders", "top_amount", "_new")

    handle = _keep_windows(events, "bid_time", count_windows, f"{out}/bids", f"{out}/hours")
    return [_start(events, "append", handle, f"{checkpoint}/hours", trigger)]


def hourly_bid_volume_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_epochs(spark, f"{out}/hours", HOUR_SCHEMA), ["window_start"]).select(*HOUR_SCHEMA.names)


def start_sliding_item_views(views: DataFrame, out: str, checkpoint: str, trigger=None) -> list[StreamingQuery]:
    """One-hour windows sliding every 15 minutes: distinct views and viewers per item."""
    events = views.where(F.col("item_id").isNotNull()).select("viewed_item_id", "user_id", "item_id", "save_date")

    def count_windows(rows: DataFrame) -> DataFrame:
        each = rows.groupBy(F.window("save_date", "1 hour", "15 minutes").start.alias("window_start"), "item_id", "user_id").agg(
            F.count("*").alias("n"), F.max("_new").alias("_new"))
        return each.groupBy("window_start", "item_id").agg(
            F.sum("n").alias("views"), F.count("*").alias("viewers"), F.max("_new").alias("_new"))

    handle = _keep_windows(events, "save_date", count_windows, f"{out}/seen", f"{out}/views")
    return [_start(events, "append", handle, f"{checkpoint}/views", trigger)]


def sliding_item_views_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_epochs(spark, f"{out}/views", SLIDE_SCHEMA), ["window_start", "item_id"])


# ---- auction close -------------------------------------------------------------------------

OUTCOME_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("bids", T.LongType()),
    T.StructField("best", T.StructType([
        T.StructField("winning_amount", T.DecimalType(12, 2)), T.StructField("neg_time", T.LongType()),
        T.StructField("neg_id", T.LongType()), T.StructField("winning_bid_id", T.LongType()), T.StructField("winner_id", T.LongType()),
    ])),
])


def start_auction_close(bids: DataFrame, item: DataFrame, as_of: dt.datetime, out: str, checkpoint: str,
                        trigger=None) -> list[StreamingQuery]:
    """Counts the valid bids (inside the auction's time range, above 0) of auctions closed by as_of and keeps the best.

    Each micro-batch joins its bids to the static item table, keeps those not seen before in ``out/valid`` and
    upserts the outcomes that they change, by item_id, in ``out/outcomes``."""
    closed = item.where(F.col("end_time") <= F.lit(as_of)).select("item_id", "start_time", "end_time")
    offers = bids.where(F.col("bid_amount") > 0).select("bid_id", "item_id", "bidder_id", "bid_amount", "bid_time")
    best = F.struct(
        F.col("bid_amount").alias("winning_amount"), (-F.unix_micros("bid_time")).alias("neg_time"), (-F.col("bid_id")).alias("neg_id"),
        F.col("bid_id").alias("winning_bid_id"), F.col("bidder_id").alias("winner_id"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        valid = batch.join(closed, "item_id").where(F.col("bid_time").between(F.col("start_time"), F.col("end_time")))
        new = _new_rows(batch, f"{out}/valid", epoch_id, valid.select(*batch.columns))
        _add_to_totals(new.select("item_id", F.lit(1).cast("long").alias("bids"), best.alias("best")), f"{out}/outcomes", OUTCOME_SCHEMA,
                       epoch_id, F.sum("bids").alias("bids"), F.max("best").alias("best"))

    return [_start(offers, "append", handle, f"{checkpoint}/outcomes", trigger)]


def auction_close_result(spark: SparkSession, item: DataFrame, as_of: dt.datetime, out: str) -> DataFrame:
    closed = item.where(F.col("end_time") <= F.lit(as_of)).select("item_id", "reserve_price")
    o = latest(read_epochs(spark, f"{out}/outcomes", OUTCOME_SCHEMA), ["item_id"]).select(
        "item_id", "bids", "best.winning_bid_id", "best.winner_id", "best.winning_amount")
    j = closed.join(o, "item_id", "left")
    return j.select(
        "item_id", F.coalesce("bids", F.lit(0)).alias("bids"), "winning_bid_id", "winner_id", "winning_amount",
        (F.col("winning_bid_id").isNotNull()
         & (F.col("reserve_price").isNull() | (F.col("winning_amount") >= F.col("reserve_price")))).alias("reserve_met"),
    )


# ---- sessions ------------------------------------------------------------------------------

VIEW_SCHEMA = T.StructType([
    T.StructField("viewed_item_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()), T.StructField("save_date", T.TimestampType()),
    T.StructField("day", T.DateType()),
])
SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("views", T.LongType()),
    T.StructField("items", T.LongType()),
])
SESSION_KEYS = ["session_end", "user_id", "session_start"]


def start_view_sessions(views: DataFrame, out: str, checkpoint: str, trigger=None,
                        gap_seconds: int = SESSION_GAP_SECONDS, whole_every: int = 20) -> list[StreamingQuery]:
    """Sessions that late views can merge.

    Each micro-batch keeps its new distinct views in a store with their day (a repeat shares its
    original's day, so only the days from the batch's first to its last are compared; Parquet's
    statistics rule out the rest). For every user it touched, the
    stored sessions ending or starting within the gap of the batch's new views are the only ones
    that can change: their span together with the new views is re-sessionized from the store
    (read only for those days). The epoch gets these sessions alone; one that was merged away is
    written with 0 views. Sessions that ended before the batch's oldest view are not read, and
    every ``whole_every`` batches the table of sessions is written whole (see ``state_before``).
    """
    spark = views.sparkSession
    store = f"{out}/views"
    sessions = f"{out}/sessions"
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ensure_checkpoint_dir(spark)
        fresh = batch.select("viewed_item_id", "user_id", "item_id", "save_date").dropDuplicates(["viewed_item_id"])
        fresh = fresh.withColumn("day", utc_date("save_date"))
        days = fresh.agg(F.min("day"), F.max("day")).first()
        earlier = read_epochs(spark, store, VIEW_SCHEMA, before=epoch_id).where(F.col("day").between(*map(F.lit, days)))
        write_epoch(fresh.join(earlier.select("viewed_item_id"), "viewed_item_id", "left_anti"), store, epoch_id)
        new = read_epochs(spark, store, VIEW_SCHEMA, through=epoch_id).where(F.col("epoch") == epoch_id)
        spans = new.groupBy("user_id").agg(F.min("save_date").alias("_t0"), F.max("save_date").alias("_t1"))
        oldest = new.agg(F.unix_micros(F.min("save_date"))).first()[0]
        old = state_before(spark, sessions, SESSION_SCHEMA, SESSION_KEYS, epoch_id, whole_every).where(
            F.col("session_end") >= F.timestamp_micros(F.lit(oldest).cast("long")) - gap)
        near = (F.col("session_end") >= F.col("_t0") - gap) & (F.col("session_start") <= F.col("_t1") + gap)
        old = old.where("views > 0").join(spans, "user_id").where(near).select(*SESSION_SCHEMA.names).checkpoint()
        touched = old.groupBy("user_id").agg(F.min("session_start").alias("_s"), F.max("session_end").alias("_e"))
        bounds = spans.join(touched, "user_id", "left").select(
            "user_id", F.least("_t0", F.coalesce("_s", "_t0")).alias("_lo"),
            F.greatest("_t1", F.coalesce("_e", "_t1")).alias("_hi"),
        ).checkpoint()
        first_day, last_day = bounds.agg(F.min(utc_date("_lo")), F.max(utc_date("_hi"))).first()
        stored = read_epochs(spark, store, VIEW_SCHEMA, through=epoch_id)
        if first_day is not None:
            stored = stored.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        span_views = stored.join(bounds, "user_id").where(F.col("save_date").between(F.col("_lo"), F.col("_hi")))
        redone = sessionize(span_views.select("viewed_item_id", "user_id", "item_id", "save_date"), gap_seconds)
        before = old.withColumns({"views": F.lit(0).cast("long"), "items": F.lit(0).cast("long")})
        changed = before.unionByName(redone.select(*SESSION_SCHEMA.names)).groupBy(*SESSION_KEYS).agg(
            F.max("views").alias("views"), F.max("items").alias("items"))
        write_epoch(changed, sessions, epoch_id)

    return [_start(views, "append", handle, f"{checkpoint}/sessions", trigger)]


def view_sessions_result(spark: SparkSession, out: str) -> DataFrame:
    found = latest(read_epochs(spark, f"{out}/sessions", SESSION_SCHEMA), SESSION_KEYS)
    return found.where("views > 0").select(*SESSION_SCHEMA.names)


# ---- coupon redemptions --------------------------------------------------------------------

VERDICT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("coupon_id", T.LongType()),
    T.StructField("verdict", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("day", T.DateType()),
])
USES_SCHEMA = T.StructType([T.StructField("coupon_id", T.LongType()), T.StructField("usage_count", T.IntegerType())])


def start_coupon_redemptions(orders: DataFrame, cart_item: DataFrame, discount_code: DataFrame, out: str,
                             checkpoint: str, trigger=None, whole_every: int = 20) -> list[StreamingQuery]:
    """Verdicts for orders as they arrive. The uses per coupon are a table whose changed rows are
    written every micro-batch, and which is written whole every ``whole_every`` batches; a batch reads the uses and the judged order ids of earlier batches only, so a
    replayed batch reproduces its own output. Verdicts hold the UTC day of order_date: a
    repeated order has its original's day, so a batch compares its orders only with the verdicts
    of the days it holds. Within a batch, attempts are ordered by (order_date, order_id), as in
    the batch rule."""
    spark = orders.sparkSession

    def handle(batch: DataFrame, epoch_id: int) -> None:
        incoming = (
            batch.select("order_id", "cart_id", "order_date", "coupon_id").dropDuplicates(["order_id"])
            .withColumn("day", utc_date("order_date"))
        )
        days = incoming.agg(F.min("day"), F.max("day")).first()
        judged = read_epochs(spark, f"{out}/verdicts", VERDICT_SCHEMA, before=epoch_id).where(
            F.col("day").between(*map(F.lit, days))).select("order_id")
        fresh = incoming.join(judged, "order_id", "left_anti")
        uses = state_before(spark, f"{out}/uses", USES_SCHEMA, ["coupon_id"], epoch_id, whole_every)
        codes = discount_code.join(uses.withColumnRenamed("usage_count", "_used"), "coupon_id", "left").withColumn(
            "usage_count", F.coalesce("_used", F.col("usage_count"))
        ).drop("_used")
        # Only the carts of this batch's orders are valued.
        lines = cart_item.join(fresh.select("cart_id").distinct(), "cart_id", "left_semi")
        goods = cart_values(lines).select("cart_id", F.col("value").alias("goods"))
        attempts = fresh.join(goods, "cart_id", "left").select(
            F.col("order_id").alias("attempt_id"), "order_id", "coupon_id",
            F.col("order_date").alias("attempt_time"), money("goods").alias("order_total"),
            F.lit(False).alias("ambiguous"),
        )
        verdicts = coupons.judge_attempts(attempts, codes).join(fresh.select("order_id", "day"), "order_id").select(
            "order_id", "coupon_id", "verdict", "reason", "day")
        write_epoch(verdicts, f"{out}/verdicts", epoch_id)
        stored = read_epochs(spark, f"{out}/verdicts", VERDICT_SCHEMA, through=epoch_id).where(F.col("epoch") == epoch_id)
        accepted = stored.where(F.col("verdict") == "accepted").groupBy("coupon_id").agg(F.count("*").alias("_n"))
        new_uses = codes.join(accepted, "coupon_id").select(
            "coupon_id", (F.col("usage_count") + F.col("_n")).cast("int").alias("usage_count")
        )
        write_epoch(new_uses, f"{out}/uses", epoch_id)

    return [_start(orders, "append", handle, f"{checkpoint}/coupons", trigger)]


def coupon_redemptions_result(spark: SparkSession, out: str) -> DataFrame:
    return read_epochs(spark, f"{out}/verdicts", VERDICT_SCHEMA).drop("epoch", "day")
