"""Browsing sessions: a user's views split wherever the gap to the previous view is 30 minutes or
more. Computed with the bucketed order helpers, so one very active user is spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.sequences import previous_in_order, running_max_before

SESSION_GAP_SECONDS = 30 * 60


def sessionize(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """views (viewed_item_id, user_id, item_id, save_date), distinct -> one row per session."""
    order = ["save_date", "viewed_item_id"]
    v = previous_in_order(views, "user_id", order, "save_date", "save_date", out="_prev")
    starts = F.col("_prev").isNull() | (
        (F.unix_micros("save_date") - F.unix_micros("_prev")) >= F.lit(gap_seconds * 1_000_000)
    )
    v = v.withColumn("_start_mark", F.when(starts, F.col("save_date")))
    v = running_max_before(v, "user_id", order, "_start_mark", "save_date", out="_earlier_start")
    v = v.withColumn("session_start", F.coalesce("_start_mark", "_earlier_start"))
    return v.groupBy("user_id", "session_start").agg(
        F.max("save_date").alias("session_end"),
        F.count("*").alias("views"),
        F.count_distinct("item_id").alias("items"),
    )
