"""Cart state from the cart change feed, and jobs that rewrite cart state.

The cart table is a feed: one row per state a cart took. A cart's state is its row with the
largest updated_at; rows equal in (cart_id, updated_at) are copies, so no tie changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.columns import MICROS_PER_DAY, clock, money
from gavel.operators.auctions import latest_per_key
from gavel.operators.ingest import update_where

CART_COLUMNS = ["cart_id", "user_id", "status", "created_at", "updated_at"]


def current_carts(cart: DataFrame) -> DataFrame:
    """One row per cart: its latest state (a partial max per cart_id, no window)."""
    return latest_per_key(cart, "cart_id", ["updated_at"], ["user_id", "status", "created_at", "updated_at"]).select(
        *CART_COLUMNS
    )


def merge_cart_changes(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of cart changes into a current-state table.

    The result is the latest row per cart over the old state and the batch; because a maximum
    is associative, commutative and idempotent, any order, split into batches or replay of the
    feed gives the same state.
    """
    rows = batch.select(*CART_COLUMNS)
    if state is not None:
        rows = state.select(*CART_COLUMNS).unionByName(rows)
    return current_carts(rows)


def cart_lines(cart_item: DataFrame) -> DataFrame:
    """Distinct cart lines (rows repeated in full count once) with their value."""
    return cart_item.select(
        "cart_id", "item_id", "added_at", "desired_quantity", "price_at_addition"
    ).distinct().withColumn(
        "line_value", (F.col("desired_quantity") * F.col("price_at_addition"))
    )


def cart_values(cart_item: DataFrame) -> DataFrame:
    """Per cart with lines: number of distinct lines, units and value at frozen prices."""
    return cart_lines(cart_item).groupBy("cart_id").agg(
        F.count("*").alias("lines"),
        F.sum("desired_quantity").alias("units"),
        money(F.sum("line_value")).alias("value"),
    )


def active_carts(cart: DataFrame) -> DataFrame:
    return current_carts(cart).where(F.col("status") == "active").select("cart_id", "user_id", "created_at")


def check_one_active_cart(cart: DataFrame) -> DataFrame:
    """Users holding two or more carts whose current state is active."""
    return (
        current_carts(cart).where(F.col("status") == "active")
        .groupBy("user_id").agg(F.count("*").alias("active_carts"))
        .where(F.col("active_carts") >= 2)
    )


def close_ordered_carts(cart: DataFrame, customer_order: DataFrame) -> DataFrame:
    """Mark every cart that has an order as ordered, rewriting only status and updated_at.

    updated_at becomes the latest order_date among the cart's orders; every right-hand side is
    evaluated on the old row. Orders on carts that do not exist are ignored (left join).
    """
    latest_order = customer_order.groupBy("cart_id").agg(F.max("order_date").alias("_last_order"))
    cur = current_carts(cart).join(latest_order, "cart_id", "left")
    matches = F.col("_last_order").isNotNull() & (F.col("status") != "ordered")
    cur = cur.withColumn("changed", F.coalesce(matches, F.lit(False)))
    updated = update_where(cur, F.col("changed"), {"status": F.lit("ordered"), "updated_at": F.col("_last_order")})
    return updated.select(*CART_COLUMNS, "changed")


def cart_abandonment(cart: DataFrame, cart_item: DataFrame, customer_order: DataFrame,
                     as_of="2026-01-01T00:00:00+00:00") -> DataFrame:
    """Carts never ordered whose state is active or cancelled, with their value and idle days."""
    now = clock(as_of)
    cur = current_carts(cart).where(F.col("status").isin("active", "cancelled"))
    never_ordered = cur.join(customer_order.select("cart_id"), "cart_id", "left_anti")
    vals = cart_values(cart_item)
    out = never_ordered.join(vals, "cart_id", "left")
    return out.select(
        "cart_id", "user_id", F.col("status").alias("state"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        money(F.coalesce("value", F.lit(0))).alias("value"),
        F.floor((F.unix_micros(now) - F.unix_micros("updated_at")) / F.lit(MICROS_PER_DAY)).cast("int").alias("idle_days"),
    )
