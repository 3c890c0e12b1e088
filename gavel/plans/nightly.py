"""The nightly refresh: one entry point that rebuilds every published table for a clock date.

Steps, each writing under one new output folder:
1. ingest the raw tables (explicit schemas, repeats dropped, rule breakers quarantined);
2. initialize listing prices and apply all bids to the clean items;
3. judge every order's coupon and advance the coupon counters;
4. audit the clean snapshot (keys, uniqueness, references, one active cart);
5. publish the reports over the refreshed tables.
Each step reads what the previous step wrote, so a failure can resume from the last written
step and no step recomputes another's lineage. Tables of a step that don't build on each other are
written side by side.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import auctions, carts, coupons, ingest, quality
from gavel.plans import analytics as A
from gavel.plans import reports as R
from gavel.sources.tables import load_snapshot, new_output_path, side_by_side, write_table


def nightly_refresh(spark: SparkSession, root: str, as_of, out: str | None = None) -> DataFrame:
    """Returns one row per written table: step, name, rows and path."""
    out = out or new_output_path(spark, "nightly_refresh")
    written = []

    def publish(tables: dict[str, DataFrame]) -> list[DataFrame]:
        """Write tables, named by step and name, that don't build on each other."""
        written.extend((*name.split("/"), f"{out}/{name}") for name in tables)
        return side_by_side(spark, [partial(write_table, df, f"{out}/{name}") for name, df in tables.items()])

    counts = ingest.ingest_tables(spark, root, f"{out}/ingest")
    db = load_snapshot(spark, f"{out}/ingest/clean")

    # Prices and statuses depend on each listing's highest bid alone; the reports below need it again.
    highest = write_table(auctions.highest_bids(db["bid"]), f"{out}/prices/_highest_bids")
    _, priced, verdicts = publish({
        "ingest/counts": counts,
        "prices/item": auctions.apply_bids(db["item"], db["bid"], highest).select(*auctions.ITEM_COLUMNS),
        "coupons/verdicts": coupons.validate_coupons(db["customer_order"], db["cart_item"], db["discount_code"]),
    })
    usage, payable = publish({
        "coupons/usage": coupons.update_coupon_usage(db["discount_code"], verdicts),
        "coupons/order_payable": coupons.order_payable(db["customer_order"], db["cart_item"], db["discount_code"], db["shipping"], verdicts),
    })
    [advanced] = publish({"coupons/discount_code": coupons.coupons_after_usage(db["discount_code"], usage)})
    db = db.replace(item=priced, discount_code=advanced)

    publish({
        "audits/primary_keys": quality.check_primary_keys(db),
        "audits/unique": quality.check_unique(db),
        "audits/foreign_keys": quality.check_foreign_keys(db),
        "audits/one_active_cart": carts.check_one_active_cart(db["cart"]),
        "reports/total_users": R.total_users(db["user_account"]),
        "reports/draft_items_by_seller": R.draft_items_by_seller(db["item"], db["bid"], highest=highest),
        "reports/active_listings_by_seller": R.active_listings_by_seller(db["item"], db["bid"], highest=highest),
        "reports/items_per_category": R.items_per_category(db["category"], db["item"]),
        "reports/auctions_ending_soonest": R.auctions_ending_soonest(db["item"], db["bid"], highest=highest),
        "reports/top_items_by_bid": R.top_items_by_bid(db["item"], db["bid"]),
        "reports/active_carts": carts.active_carts(db["cart"]),
        "reports/shipment_progress": R.shipment_progress(db["customer_order"], db["shipping"]),
        "reports/recent_buyers": R.recent_buyers(db["customer_order"], as_of),
        "reports/monthly_paid_revenue": R.monthly_paid_revenue(db["payment_transaction"]),
        "reports/coupons_by_usage": R.coupons_by_usage(db["discount_code"]),
        "reports/orders_per_coupon": R.orders_per_coupon(db["customer_order"], db["discount_code"]),
        "reports/message_pair_counts": R.message_pair_counts(db["message"]),
        "reports/unread_messages": R.unread_messages(db["message"], db["user_account"]),
        "reports/latest_incoming_message": R.latest_incoming_message(db["message"]),
        "reports/most_viewed_items": R.most_viewed_items(db["viewed_items"]),
        "reports/previous_view": R.previous_view(db["viewed_items"]),
        "reports/bid_price_gap": R.bid_price_gap(db["item"], db["bid"]),
        "reports/buyer_loyalty": R.buyer_loyalty(db["customer_order"], db["cart_item"]),
        "reports/daily_bid_activity": R.daily_bid_activity(db["bid"], as_of),
        "reports/bargains_by_user": R.bargains_by_user(db["cart_item"], db["item"], db["cart"], db["user_account"]),
        "reports/seller_sales_summary": A.seller_sales_summary(db["item"], db["cart_item"], db["customer_order"]),
        "reports/payment_reconciliation": coupons.payment_reconciliation(payable, db["payment_transaction"]),
    })

    listing = spark.createDataFrame(written, "step string, name string, path string")
    sizes = [
        spark.read.parquet(path).agg(F.lit(path).alias("path"), F.count("*").alias("rows"))
        for _, _, path in written
    ]
    return listing.join(reduce(DataFrame.unionByName, sizes), "path").select("step", "name", "rows", "path")
