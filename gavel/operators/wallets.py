"""Wallets and their ledger: running balances, overdrafts, and how sellers share what buyers paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.columns import money
from gavel.operators.carts import cart_lines
from gavel.operators.coupons import distinct_orders


def completed_entries(wallet_transaction: DataFrame) -> DataFrame:
    """Distinct completed ledger entries with ``change``, what they add to their wallet."""
    sign = F.when(F.col("tx_type").isin("deposit", "refund"), 1).when(F.col("tx_type") == "payment", -1)
    return wallet_transaction.where((F.col("status") == "completed") & sign.isNotNull()).dropDuplicates(["wallet_tx_id"]).withColumn(
        "change", money(sign * F.col("amount")))


def wallets(wallet_transaction: DataFrame) -> DataFrame:
    """The wallets that a ledger speaks of, with the balance that its completed entries leave."""
    known = wallet_transaction.select("wallet_id", "user_id").distinct()
    balances = completed_entries(wallet_transaction).groupBy("wallet_id").agg(
        money(F.sum("change")).alias("balance"), F.max("tx_time").alias("last_updated"))
    return known.join(balances, "wallet_id", "left").withColumn("balance", money(F.coalesce("balance", F.lit(0))))


def wallet_overdrafts(wallet_transaction: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Wallets whose running balance is ever below 0, with the entry that first overdraws them.

    Entries apply in (tx_time, wallet_tx_id) order from a balance of 0. A window adds them up per wallet and
    bucket of days only. The buckets' sums, a few rows per wallet, then carry the balance from one bucket to
    the next, so the ledger of a busy wallet is spread over tasks.
    """
    key = ["wallet_id", "_bucket"]
    entries = completed_entries(wallet_transaction).select(
        "wallet_id", "wallet_tx_id", "tx_time", "change", F.floor(F.unix_seconds("tx_time") / (86_400 * bucket_days)).alias("_bucket"))
    inside = Window.partitionBy(*key).orderBy("tx_time", "wallet_tx_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("wallet_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = entries.groupBy(*key).agg(F.sum("change").alias("_sum")).select(*key, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    running = entries.withColumn("_inside", F.sum("change").over(inside)).join(carried, key).withColumn("balance", money(F.col("_inside") + F.col("_carried")))
    first = F.min(F.when(F.col("balance") < 0, F.struct("tx_time", "wallet_tx_id", "balance")))
    return running.groupBy("wallet_id").agg(
        first.alias("first"), F.min("balance").alias("lowest"), money(F.sum("change")).alias("closing")
    ).where("lowest < 0").select(
        "wallet_id", F.col("first.wallet_tx_id").alias("first_tx_id"), F.col("first.tx_time").alias("overdrawn_at"),
        F.col("first.balance").alias("balance_after"), "lowest", "closing",
    )


def seller_payouts(customer_order: DataFrame, cart_item: DataFrame, item: DataFrame, payment_transaction: DataFrame) -> DataFrame:
    """Splits what was received for each order among the sellers of its goods, in proportion to their gross.

    received is what was paid less what was refunded; orders where it is 0 are left out. Shares are whole cents
    and add up to it: sellers are lined up by id, and each gets the difference between the rounded parts of the
    total up to and before them. An order without goods has one row without a seller.
    """
    sign = F.when(F.col("payment_status") == "paid", 1).when(F.col("payment_status") == "refunded", -1)
    received = payment_transaction.dropDuplicates(["payment_id"]).where(sign.isNotNull()).groupBy("order_id").agg(
        money(F.sum(sign * F.col("amount"))).alias("received")).where("received <> 0")
    sellers = item.select("item_id", "seller_id").dropDuplicates(["item_id"])
    gross = cart_lines(cart_item).where("line_value > 0").groupBy("cart_id", "item_id").agg(F.sum("line_value").alias("gross")).join(
        sellers, "item_id", "left").groupBy("cart_id", "seller_id").agg(money(F.sum("gross")).alias("gross"))
    parts = distinct_orders(customer_order).select("order_id", "cart_id").join(received, "order_id").join(gross, "cart_id", "left")
    order = Window.partitionBy("order_id").orderBy("seller_id")
    cents = lambda c: (F.col(c) * 100).cast("decimal(19,0)")
    parts = parts.withColumns({
        "_paid": cents("received"), "_upto": F.sum(cents("gross")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_own": cents("gross"), "_whole": F.sum(cents("gross")).over(Window.partitionBy("order_id")),
    })
    share = F.expr("(_paid * _upto) div _whole - (_paid * (_upto - _own)) div _whole") / 100
    return parts.select(
        "order_id", "seller_id", "received", money(F.coalesce("gross", F.lit(0))).alias("gross"),
        F.coalesce(money(share), F.col("received")).alias("share"),
    )
