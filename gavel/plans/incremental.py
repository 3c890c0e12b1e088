"""The nightly load: each day's new rows join the stored tables, and only what they change is updated.

A store is a folder with one Parquet dataset per table, partitioned by ``load_day``. Bids, cart states,
orders, payments, messages and views arrive on the UTC day of their time and are added to that day's
partition. Listings and coupons are stored once at the start; after that a load adds a row for each one
whose price, status or usage counter the day changed. These only ever grow, so the current state is
their maximum, and loading a day again, or again after a load that broke off, changes nothing more.
No stored file is ever rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions.columns import utc_date
from gavel.operators import coupons
from gavel.operators.auctions import ITEM_COLUMNS, apply_bids, highest_bids
from gavel.schema import CARRIED, TABLES, Snapshot
from gavel.sources.tables import scan_table

ARRIVAL = {
    "bid": "bid_time", "cart": "updated_at", "customer_order": "order_date", "payment_transaction": "payment_date",
    "message": "sent_time", "viewed_items": "save_date",
}
PRICES = "item_id bigint, current_price decimal(12,2), active boolean"
COUNTERS = "coupon_id bigint, usage_count int"
FIXED = ("item", "cart_item", "discount_code")


def _add(df: DataFrame, store: str, name: str, day: dt.date) -> None:
    """Adds files to a day's partition; empty frames add a file without rows, so the folder exists."""
    df.withColumn("load_day", F.lit(day)).write.mode("append").partitionBy("load_day").parquet(f"{store}/{name}")


def _stored(spark: SparkSession, store: str, name: str, schema) -> DataFrame:
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("load_day", T.DateType())])).parquet(f"{store}/{name}")


def stored_table(spark: SparkSession, store: str, name: str, before: dt.date | None = None) -> DataFrame:
    """A table as it stands, or as it stood before a day was loaded."""
    def rows(part: str, schema) -> DataFrame:
        df = _stored(spark, store, part, schema)
        return (df.where(F.col("load_day") < F.lit(before)) if before else df).drop("load_day")

    df = rows(name, TABLES[name].schema)
    if name == "item":
        new = rows("item_changes", PRICES).groupBy(F.col("item_id").alias("_id")).agg(
            F.max("current_price").alias("_price"), F.max("active").alias("_active"))
        df = df.join(new, F.col("item_id") == F.col("_id"), "left").withColumns({
            "current_price": F.coalesce("_price", "current_price"),
            "status": F.when(F.col("_active") & (F.col("status") == "draft"), "active").otherwise(F.col("status")),
        })
    if name == "discount_code":
        new = rows("discount_code_changes", COUNTERS).groupBy(F.col("coupon_id").alias("_id")).agg(F.max("usage_count").alias("_uses"))
        df = df.join(new, F.col("coupon_id") == F.col("_id"), "left").withColumn("usage_count", F.coalesce("_uses", "usage_count"))
    return df.select(*TABLES[name].names)


def start_store(spark: SparkSession, source: str, store: str, first_day: dt.date) -> None:
    """Stores everything that arrived before ``first_day`` (rows without a time too), with listings and
    coupons as those rows leave them. ``store`` must be a new folder."""
    day = first_day - dt.timedelta(days=1)
    for name, time in ARRIVAL.items():
        early = F.coalesce(utc_date(time) < F.lit(first_day), F.lit(True))
        _add(scan_table(spark, source, name).where(early).distinct(), store, name, day)
    items, lines, codes = (scan_table(spark, source, n) for n in FIXED)
    bids, orders = (stored_table(spark, store, n) for n in ("bid", "customer_order"))
    _add(apply_bids(items, bids, highest_bids(bids)).select(*ITEM_COLUMNS), store, "item", day)
    _add(lines.distinct(), store, "cart_item", day)
    usage = coupons.update_coupon_usage(codes, coupons.validate_coupons(orders, lines, codes))
    _add(coupons.coupons_after_usage(codes, usage), store, "discount_code", day)
    _add(spark.createDataFrame([], PRICES), store, "item_changes", day)
    _add(spark.createDataFrame([], COUNTERS), store, "discount_code_changes", day)


def load_day(spark: SparkSession, source: str, store: str, day: dt.date | None = None) -> None:
    """Loads the rows of ``source`` that arrived on ``day`` (today, UTC, by default). Days are loaded in order."""
    day = day or dt.datetime.now(dt.timezone.utc).date()
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)

    def of_day(name: str) -> DataFrame:
        return _stored(spark, store, name, TABLES[name].schema).where(F.col("load_day") == F.lit(day)).drop("load_day")

    for name, time in ARRIVAL.items():
        arrived = scan_table(spark, source, name).where((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(start + dt.timedelta(days=1))))
        _add(arrived.subtract(of_day(name)), store, name, day)

    top = highest_bids(of_day("bid")).select("item_id", F.col("top_bid"))
    items = stored_table(spark, store, "item").join(top, "item_id")
    raised, opened = F.col("top_bid") > F.col("current_price"), F.col("status") == "draft"
    _add(items.where(raised | opened).select(
        "item_id", F.greatest("current_price", "top_bid").alias("current_price"), F.lit(True).alias("active")
    ), store, "item_changes", day)

    orders = of_day("customer_order").where(F.col("coupon_id").isNotNull())
    lines = stored_table(spark, store, "cart_item").join(orders.select("cart_id").distinct(), "cart_id", "left_semi")
    before = stored_table(spark, store, "discount_code", before=day)
    usage = coupons.update_coupon_usage(before, coupons.validate_coupons(orders, lines, before))
    now = stored_table(spark, store, "discount_code").select("coupon_id", F.col("usage_count").alias("_now"))
    _add(usage.join(now, "coupon_id").where(F.col("usage_count_after") > F.col("_now")).select(
        "coupon_id", F.col("usage_count_after").cast("int").alias("usage_count")
    ), store, "discount_code_changes", day)


def load_log(spark: SparkSession, store: str, first_day: dt.date) -> DataFrame:
    """batch_day, table_name, added, changed: what each day from ``first_day`` on added to or changed in a table."""
    out = None
    for name in (*ARRIVAL, "item", "discount_code"):
        arriving = name in ARRIVAL
        key = T.StructType([TABLES[name].schema[TABLES[name].key[0]]])
        rows = _stored(spark, store, name if arriving else f"{name}_changes", key).where(F.col("load_day") >= F.lit(first_day))
        n, none = (F.count("*") if arriving else F.count_distinct(TABLES[name].key[0])), F.lit(0).cast("bigint")
        counts = rows.groupBy(F.col("load_day").alias("batch_day")).agg(n.alias("n")).select(
            "batch_day", F.lit(name).alias("table_name"), (F.col("n") if arriving else none).alias("added"),
            (none if arriving else F.col("n")).alias("changed"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def arrived(spark: SparkSession, source: str, first_day: dt.date) -> Snapshot:
    """All tables with the load_day on which each distinct row arrives; the day before first_day holds all that is there from the start."""
    start = F.lit(first_day - dt.timedelta(days=1))
    day = lambda name: F.greatest(utc_date(ARRIVAL[name]), start) if name in ARRIVAL else start
    return Snapshot({name: scan_table(spark, source, name).distinct().withColumn("load_day", day(name)) for name in CARRIED})


def arrival_days(spark: SparkSession, source: str, first_day: dt.date) -> list[dt.date]:
    """The days from ``first_day`` on, in order, on which any row arrived."""
    days = None
    for name, time in ARRIVAL.items():
        own = scan_table(spark, source, name).select(utc_date(time).alias("day")).where(F.col("day") >= F.lit(first_day)).distinct()
        days = own if days is None else days.union(own)
    return sorted(r.day for r in days.distinct().collect())
