"""Runnable jobs: each takes a SparkSession and the folder holding the marketplace tables.

A job reads the tables it needs under their declared schemas, runs the DataFrame functions of
the library and returns the result frame. Jobs whose purpose includes writing a table write it to
a new folder under the session's shared folder (spark.checkpoint.dir) and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.operators import auctions, carts, checkout, coupons, graphs, ingest, models, quality, sketches, violations, wallets
from gavel.operators.coupon_auction import coupon_assignment as _coupon_assignment
from gavel.operators.hierarchy import category_rollup as _category_rollup
from gavel.operators.search import listing_search as _listing_search
from gavel.operators.sessions import sessionize
from gavel.operators.spelling import similar_accounts as _similar_accounts
from gavel.plans import analytics as A
from gavel.plans import incremental
from gavel.plans import reports as R
from gavel.plans.nightly import nightly_refresh as _nightly_refresh
from gavel.schema import CARRIED, ENUMS, ROW_RULES, Snapshot
from gavel.sources.tables import load_snapshot, new_output_path, scan_table, table_path, write_table


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, root, n) for n in names]


# ---- listing price rules -------------------------------------------------------------------

def initialize_prices(spark: SparkSession, root: str) -> DataFrame:
    (item,) = _t(spark, root, "item")
    return auctions.initialize_prices(item).select("item_id", "start_price", "current_price", "status")


def apply_bids(spark: SparkSession, root: str) -> DataFrame:
    """Writes the updated item table and returns its key, price, status and bid count."""
    item, bid = _t(spark, root, "item", "bid")
    updated = auctions.apply_bids(item, bid)
    stored = write_table(
        updated.select(*auctions.ITEM_COLUMNS, "bid_count"), new_output_path(spark, "apply_bids") + "/item"
    )
    return stored.select("item_id", "current_price", "status", F.col("bid_count").cast("bigint"))


# ---- reports ---------------------------------------------------------------------------------

def total_users(spark, root):
    return R.total_users(*_t(spark, root, "user_account"))


def draft_items_by_seller(spark, root):
    return R.draft_items_by_seller(*_t(spark, root, "item", "bid"))


def active_listings_by_seller(spark, root):
    return R.active_listings_by_seller(*_t(spark, root, "item", "bid"))


def items_per_category(spark, root):
    return R.items_per_category(*_t(spark, root, "category", "item"))


def auctions_ending_soonest(spark, root):
    return R.auctions_ending_soonest(*_t(spark, root, "item", "bid"))


def bid_history(spark, root, item_id=1):
    return R.bid_history(*_t(spark, root, "bid"), item_id)


def top_items_by_bid(spark, root):
    return R.top_items_by_bid(*_t(spark, root, "item", "bid"))


def active_carts(spark, root):
    return carts.active_carts(*_t(spark, root, "cart"))


def cart_total(spark, root, cart_id=1):
    return R.cart_total(*_t(spark, root, "cart", "cart_item"), cart_id)


def shipment_progress(spark, root):
    return R.shipment_progress(*_t(spark, root, "customer_order", "shipping"))


def recent_buyers(spark, root, as_of=None, days=30):
    """Counts orders since ``days`` before as_of (today, UTC, by default)."""
    return R.recent_buyers(*_t(spark, root, "customer_order"), as_of or today(), days)


def monthly_paid_revenue(spark, root):
    return R.monthly_paid_revenue(*_t(spark, root, "payment_transaction"))


def coupon_status(spark, root, coupon_id=1):
    return R.coupon_status(*_t(spark, root, "discount_code"), coupon_id)


def coupons_by_usage(spark, root):
    return R.coupons_by_usage(*_t(spark, root, "discount_code"))


def orders_per_coupon(spark, root):
    return R.orders_per_coupon(*_t(spark, root, "customer_order", "discount_code"))


def message_pair_counts(spark, root):
    return R.message_pair_counts(*_t(spark, root, "message"))


def unread_messages(spark, root):
    return R.unread_messages(*_t(spark, root, "message", "user_account"))


def latest_incoming_message(spark, root):
    return R.latest_incoming_message(*_t(spark, root, "message"))


def most_viewed_items(spark, root):
    return R.most_viewed_items(*_t(spark, root, "viewed_items"))


def previous_view(spark, root):
    return R.previous_view(*_t(spark, root, "viewed_items"))


def view_gaps(spark, root):
    return R.view_gaps(*_t(spark, root, "viewed_items"))


def bid_price_gap(spark, root):
    return R.bid_price_gap(*_t(spark, root, "item", "bid"))


def buyer_loyalty(spark, root):
    return R.buyer_loyalty(*_t(spark, root, "customer_order", "cart_item"))


def daily_bid_activity(spark, root, as_of=None, days=7):
    """Covers the days since ``days`` before as_of (today, UTC, by default)."""
    return R.daily_bid_activity(*_t(spark, root, "bid"), as_of or today(), days)


def bargains_by_user(spark, root):
    return R.bargains_by_user(*_t(spark, root, "cart_item", "item", "cart", "user_account"))


def category_rollup(spark, root):
    return _category_rollup(*_t(spark, root, "category", "item"))


def self_bids(spark, root):
    return auctions.self_bids(*_t(spark, root, "bid", "item"))


def out_of_window_bids(spark, root):
    return auctions.out_of_window_bids(*_t(spark, root, "bid", "item"))


def bid_increments(spark, root):
    return auctions.bid_increments(*_t(spark, root, "bid"))


def auction_outcomes(spark, root):
    return auctions.auction_outcomes(*_t(spark, root, "item", "bid"))


def check_one_active_cart(spark, root):
    return carts.check_one_active_cart(*_t(spark, root, "cart"))


def merge_cart_changes(spark, root):
    """Upserts the cart feed into a fresh cart state table, replays the same batch, and returns
    the state; the replay leaves it unchanged."""
    (cart,) = _t(spark, root, "cart")
    base = new_output_path(spark, "merge_cart_changes")
    first = write_table(carts.merge_cart_changes(None, cart), f"{base}/v1")
    replayed = write_table(carts.merge_cart_changes(first, cart), f"{base}/v2")
    return replayed


def close_ordered_carts(spark, root):
    cart, customer_order = _t(spark, root, "cart", "customer_order")
    return write_table(
        carts.close_ordered_carts(cart, customer_order), new_output_path(spark, "close_ordered_carts") + "/cart"
    )


def cart_abandonment(spark, root):
    return carts.cart_abandonment(*_t(spark, root, "cart", "cart_item", "customer_order"))


# ---- coupons and money ----------------------------------------------------------------------

def coupon_order_total(spark, root):
    return coupons.coupon_order_total(*_t(spark, root, "customer_order", "cart_item", "shipping"))


def validate_coupons(spark, root):
    return coupons.validate_coupons(*_t(spark, root, "customer_order", "cart_item", "discount_code"))


def update_coupon_usage(spark, root):
    """Writes the coupon table with advanced counters; returns the per-coupon counts."""
    customer_order, cart_item, discount_code = _t(spark, root, "customer_order", "cart_item", "discount_code")
    usage = coupons.update_coupon_usage(
        discount_code, coupons.validate_coupons(customer_order, cart_item, discount_code)
    )
    stored = write_table(usage, new_output_path(spark, "update_coupon_usage") + "/usage")
    write_table(
        coupons.coupons_after_usage(discount_code, stored),
        new_output_path(spark, "update_coupon_usage") + "/discount_code",
    )
    return stored


def _payable(spark, root):
    customer_order, cart_item, discount_code, shipping = _t(
        spark, root, "customer_order", "cart_item", "discount_code", "shipping"
    )
    verdicts = coupons.validate_coupons(customer_order, cart_item, discount_code)
    return coupons.order_payable(customer_order, cart_item, discount_code, shipping, verdicts), verdicts


def order_payable(spark, root):
    return _payable(spark, root)[0]


def payment_reconciliation(spark, root):
    payable, _ = _payable(spark, root)
    return coupons.payment_reconciliation(payable, *_t(spark, root, "payment_transaction"))


def coupon_assignment(spark, root):
    return _coupon_assignment(*_t(spark, root, "customer_order", "cart_item", "discount_code"))


def coupon_effectiveness(spark, root):
    payable, verdicts = _payable(spark, root)
    return coupons.coupon_effectiveness(*_t(spark, root, "discount_code"), verdicts, payable)


# ---- audits ----------------------------------------------------------------------------------

def _db(spark, root, names=None):
    return load_snapshot(spark, root, names)


def check_not_null(spark, root):
    return quality.check_not_null(_db(spark, root))


def check_enums(spark, root):
    return quality.check_enums(_db(spark, root, [t for t, _ in ENUMS if t in CARRIED]))


def check_type_bounds(spark, root):
    return quality.check_type_bounds(_db(spark, root, ["user_account", "category", "item", "discount_code", "shipping"]))


def check_row_rules(spark, root):
    return quality.check_row_rules(_db(spark, root, sorted({t for t, _, _ in ROW_RULES if t in CARRIED})))


def check_primary_keys(spark, root):
    return quality.check_primary_keys(_db(spark, root))


def check_unique(spark, root):
    return quality.check_unique(_db(spark, root, ["user_account", "category", "discount_code"]))


def check_foreign_keys(spark, root):
    return quality.check_foreign_keys(_db(spark, root))


def duplicate_accounts(spark, root):
    return quality.duplicate_accounts(*_t(spark, root, "user_account"))


def check_number_bounds(spark, root):
    """Reads the numbers as they were delivered; under the declared types those out of range would be lost."""
    return quality.check_number_bounds(Snapshot({n: spark.read.parquet(table_path(root, n)) for n in CARRIED}))


def check_wallets_and_addresses(spark, root):
    return quality.check_wallets_and_addresses(
        _db(spark, root, ["address", "wallet_transaction", "shipping", "user_account", "payment_transaction"]))


def similar_accounts(spark, root):
    return _similar_accounts(*_t(spark, root, "user_account"))


def audit_changes(spark, root, first_day=None):
    """Violations that each daily load from first_day on (today, UTC, by default) opens and closes. The signed
    changes and the violations left open are written as stored tables."""
    first_day = dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day or today()
    out = new_output_path(spark, "audit_changes")
    signed = write_table(violations.signed_violations(incremental.arrived(spark, root, first_day)), f"{out}/signed")
    write_table(violations.current_violations(signed), f"{out}/current")
    return violations.violation_changes(signed, first_day)


# ---- wallets and checkout ---------------------------------------------------------------------

def wallet_net_flow(spark, root):
    return R.wallet_net_flow(*_t(spark, root, "wallet_transaction"))


def wallet_overdrafts(spark, root):
    return wallets.wallet_overdrafts(*_t(spark, root, "wallet_transaction"))


def top_wallets(spark, root):
    """By the balance that the ledger leaves."""
    return R.top_wallets(wallets.wallets(*_t(spark, root, "wallet_transaction")))


def seller_payouts(spark, root):
    """Writes the shares as a stored table and returns them."""
    shares = wallets.seller_payouts(*_t(spark, root, "customer_order", "cart_item", "item", "payment_transaction"))
    return write_table(shares, new_output_path(spark, "seller_payouts"))


def inventory_locations(spark, root):
    (address,) = _t(spark, root, "address")
    return R.inventory_locations(R.stock_locations(address), address)


def revalidate_order_updates(spark, root):
    """Judges the log of updates with the coupon counters as they stand once all orders are placed."""
    customer_order, cart_item, shipping, discount_code, order_updates = _t(
        spark, root, "customer_order", "cart_item", "shipping", "discount_code", "order_updates")
    placed = coupons.validate_coupons(customer_order, cart_item, discount_code)
    after_placing = coupons.coupons_after_usage(discount_code, coupons.update_coupon_usage(discount_code, placed))
    return coupons.revalidate_order_updates(
        order_updates.dropDuplicates(["update_id"]), customer_order, cart_item, shipping, after_placing)


def checkout_carts(spark, root):
    """Buys the requested carts, writes the tables that change as a new snapshot and returns every request's outcome."""
    names = ["cart", "cart_item", "customer_order", "discount_code", "shipping", "payment_transaction", "address", "wallet_transaction"]
    db = _db(spark, root, names)
    db = db.replace(wallet=wallets.wallets(db["wallet_transaction"]))
    new_db, summary = checkout.checkout_carts(db, *_t(spark, root, "checkout_requests"))
    out = new_output_path(spark, "checkout_carts")
    for name in ("cart", "customer_order", "shipping", "payment_transaction", "discount_code", "wallet_transaction"):
        write_table(new_db[name], f"{out}/{name}.parquet")
    return write_table(summary, f"{out}/outcomes")


# ---- ingest and snapshots -------------------------------------------------------------------

def ingest_raw_tables(spark, root):
    """Reads the twelve raw files under their schemas, writes a clean snapshot and a quarantine
    folder under a new output path, and returns per-table counts."""
    out_root = new_output_path(spark, "ingest_raw_tables")
    return write_table(ingest.ingest_tables(spark, root, out_root), f"{out_root}/_counts")


def write_snapshot(spark, root):
    db = _db(spark, root, ["item", "bid", "customer_order", "message"])
    stored = ingest.write_snapshot(db, new_output_path(spark, "write_snapshot"))
    return stored["item"].select(*auctions.ITEM_COLUMNS)


# ---- analytics, graphs, sketches and models -------------------------------------------------

def user_last_activity(spark, root):
    return A.user_last_activity(*_t(spark, root, "user_account", "viewed_items", "bid", "message", "customer_order"))


def seller_sales_summary(spark, root):
    return A.seller_sales_summary(*_t(spark, root, "item", "cart_item", "customer_order"))


def category_gmv_monthly(spark, root):
    return A.category_gmv_monthly(*_t(spark, root, "customer_order", "cart_item", "item", "category"))


def conversion_funnel(spark, root):
    return A.conversion_funnel(*_t(spark, root, "item", "viewed_items", "bid", "cart_item", "cart", "customer_order"))


def buyer_cohort_retention(spark, root):
    return A.buyer_cohort_retention(*_t(spark, root, "customer_order"))


def shipment_delivery_times(spark, root):
    return A.shipment_delivery_times(*_t(spark, root, "shipping"))


def final_price_percentiles(spark, root):
    return A.final_price_percentiles(*_t(spark, root, "item", "bid", "category"))


def category_demand_forecast(spark, root, first_day=None):
    """Covers four weeks from first_day (today, UTC, by default)."""
    return A.category_demand_forecast(*_t(spark, root, "bid", "item", "category"), first_day or today())


def top_bidders_per_category(spark, root):
    return A.top_bidders_per_category(*_t(spark, root, "bid", "item", "category"))


def message_threads(spark, root):
    return A.message_threads(*_t(spark, root, "message"))


def co_viewed_items(spark, root):
    return A.co_viewed_items(*_t(spark, root, "viewed_items"))


def message_components(spark, root):
    return graphs.message_components(*_t(spark, root, "message"))


def bidder_seller_components(spark, root):
    return graphs.bidder_seller_components(*_t(spark, root, "bid", "item"))


def user_influence_rank(spark, root):
    return graphs.user_influence_rank(*_t(spark, root, "message"))


def approx_distinct_bidders(spark, root):
    return sketches.approx_distinct_bidders(*_t(spark, root, "bid"))


def approx_bid_quantiles(spark, root):
    return sketches.approx_bid_quantiles(*_t(spark, root, "bid", "item"))


def approx_top_viewed_items(spark, root):
    return sketches.approx_top_viewed_items(*_t(spark, root, "viewed_items"))


def approx_daily_active_viewers(spark, root):
    return sketches.approx_daily_active_viewers(*_t(spark, root, "viewed_items"))


def viewers_in_range(spark, root):
    """Stores sketches that answer any other range of days too, and returns the usual ranges."""
    stored = write_table(sketches.audience_sketches(*_t(spark, root, "viewed_items", "bid")), new_output_path(spark, "audience_sketches"))
    return sketches.viewers_in_range(stored)


def sample_bids_by_item(spark, root):
    return sketches.sample_bids_by_item(*_t(spark, root, "bid"))


def holdout() -> F.Column:
    """One listing in five, by id, is held out from training and used to judge the models."""
    return (F.col("item_id") % 5) == 0


def item_sale_model(spark, root):
    return models.item_sale_model(*_t(spark, root, "item", "bid"), holdout())


def final_price_model(spark, root):
    return models.final_price_model(*_t(spark, root, "item", "bid"), holdout())


def item_recommendations(spark, root):
    viewed_items, bid, cart_item, cart, item = _t(spark, root, "viewed_items", "bid", "cart_item", "cart", "item")
    listings = auctions.apply_bids(item, bid, auctions.highest_bids(bid)).select(
        "item_id", "category_id", (F.col("status") == "active").alias("is_open"))
    feedback = models.interactions(viewed_items, bid, cart_item, cart)
    return models.item_recommendations(feedback, listings, A.co_viewed_items(viewed_items))


def listing_search(spark, root):
    """The ten listings that match each category's name and description best."""
    return _listing_search(*_t(spark, root, "item", "category"))


def user_segments(spark, root):
    return models.user_segments(models.user_activity_features(
        *_t(spark, root, "user_account", "customer_order", "cart_item", "bid", "viewed_items", "message")))


def view_sessions_batch(spark, root):
    """Browsing sessions over the whole view table in batch (30 minutes of inactivity split)."""
    return sessionize(R.distinct_views(*_t(spark, root, "viewed_items")))


def nightly_refresh(spark, root, as_of=None):
    """Ingest, prices, coupons, audits and reports for a clock date (today, UTC, by default)."""
    return _nightly_refresh(spark, root, as_of=as_of or today())


def bidder_win_rates(spark, root):
    return A.bidder_win_rates(*_t(spark, root, "item", "bid"))


def category_sell_through(spark, root):
    return A.category_sell_through(*_t(spark, root, "item", "bid", "category"))


def cart_price_check(spark, root):
    return A.cart_price_check(*_t(spark, root, "cart_item", "item", "bid"))


def sales_mart(spark, root):
    """Writes the mart as a stored table and returns it."""
    mart = A.sales_mart(*_t(spark, root, "customer_order", "cart_item", "item", "category", "discount_code"), order_payable(spark, root))
    return write_table(mart, new_output_path(spark, "sales_mart"))


def incremental_load(spark, root, first_day=None):
    """Starts a store with all that arrived before first_day (today, UTC, by default) and loads every day
    from then on. Returns what each day added and changed. ``incremental.load_day`` loads a single day."""
    first_day = dt.date.fromisoformat(first_day) if isinstance(first_day, str) else first_day or today()
    store = new_output_path(spark, "incremental_load")
    incremental.start_store(spark, root, store, first_day)
    for day in incremental.arrival_days(spark, root, first_day):
        incremental.load_day(spark, root, store, day)
    return incremental.load_log(spark, store, first_day)
