"""Order-dependent values within a key that stay balanced when one key is very hot.

A plain window partitioned by the key sends every row of a key to one task. Here the rows of a
key are split into time buckets (the bucket order agrees with the row order, because the first
order column is the bucket's time). The window runs per (key, bucket); a small table with one row
per (key, bucket) carries the value across bucket borders and is joined back on the same columns
the window is partitioned by, so that join needs no further shuffle of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(time_col: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def running_max_before(
    df: DataFrame, key: str, order: list[str], value: str, time_col: str,
    bucket_seconds: int = 86_400, out: str = "prev_max",
) -> DataFrame:
    """Adds `out`: the largest `value` among the key's rows earlier in `order` (NULL if none)."""
    b = df.withColumn("_bucket", _bucket(time_col, bucket_seconds))
    inner = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_bucket", F.max(value).over(inner))
    per_bucket = b.groupBy(key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_bucket", F.max("_bucket_max").over(earlier).alias("_carry"))
    return (
        b.join(carry, [key, "_bucket"], "left")
        .withColumn(out, F.greatest("_in_bucket", "_carry"))
        .drop("_bucket", "_in_bucket", "_carry")
    )


def previous_in_order(
    df: DataFrame, key: str, order: list[str], value: str, time_col: str,
    bucket_seconds: int = 3_600, out: str = "prev",
) -> DataFrame:
    """Adds `out`: `value` of the key's preceding row in `order` (NULL for the first row).

    `value` must never be NULL (it is the order's time column in every use here).
    """
    b = df.withColumn("_bucket", _bucket(time_col, bucket_seconds))
    inner = Window.partitionBy(key, "_bucket").orderBy(*order)
    b = b.withColumn("_in_bucket", F.lag(value).over(inner))
    # Where the value is what rows are ordered by first, a bucket's last row holds its largest value.
    last = F.max(value) if value == order[0] else F.max(F.struct(*order, F.col(value).alias("_v")))["_v"]
    earlier = Window.partitionBy(key).orderBy("_bucket")
    carry = b.groupBy(key, "_bucket").agg(last.alias("_last")).select(key, "_bucket", F.lag("_last").over(earlier).alias("_carry"))
    return (
        b.join(carry, [key, "_bucket"], "left")
        .withColumn(out, F.coalesce("_in_bucket", "_carry"))
        .drop("_bucket", "_in_bucket", "_carry")
    )


def rank_within_limit(
    df: DataFrame, key: str, order: list[str], limit_col: str, time_col: str,
    bucket_seconds: int = 86_400, out: str = "within_limit",
) -> DataFrame:
    """Adds `out`: whether the row's 1-based rank within its key, by `order`, is <= `limit_col`.

    `limit_col` is constant per key. Ranks are computed per (key, time bucket); the number of
    rows in earlier buckets of the key comes from a small per-bucket count table, so one very
    popular key never lands whole in one task.
    """
    b = df.withColumn("_bucket", _bucket(time_col, bucket_seconds))
    counts = b.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = b.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    return (
        ranked.join(before, [key, "_bucket"], "left")
        .withColumn(out, (F.col("_before") + F.col("_rn")) <= F.col(limit_col))
        .withColumn("_rank", F.col("_before") + F.col("_rn"))
        .drop("_bucket", "_before", "_rn")
    )
