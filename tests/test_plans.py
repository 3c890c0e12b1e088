"""Physical plans of the batch jobs: no cartesian products or nested-loop joins, no Python UDFs
in the reports, and filters and column pruning reaching the Parquet scans."""

import contextlib
import io

import pytest

from gavel.operators import graphs
from gavel.plans import jobs

BATCH_REPORTS = [
    "total_users", "draft_items_by_seller", "active_listings_by_seller", "items_per_category",
    "auctions_ending_soonest", "bid_history", "top_items_by_bid", "active_carts", "cart_total",
    "shipment_progress", "recent_buyers", "monthly_paid_revenue", "coupon_status", "coupons_by_usage",
    "orders_per_coupon", "message_pair_counts", "unread_messages", "latest_incoming_message",
    "most_viewed_items", "previous_view", "view_gaps", "bid_price_gap", "buyer_loyalty",
    "daily_bid_activity", "bargains_by_user", "validate_coupons", "order_payable", "payment_reconciliation",
    "coupon_effectiveness", "check_foreign_keys", "check_primary_keys", "check_unique", "bid_increments",
    "auction_outcomes", "out_of_window_bids", "self_bids", "conversion_funnel", "seller_sales_summary",
    "buyer_cohort_retention", "user_last_activity", "approx_distinct_bidders", "sample_bids_by_item",
    "bidder_win_rates", "category_sell_through", "cart_price_check",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_cartesian_and_no_python(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_item_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(jobs.bid_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(item_id), EqualTo(item_id,1)]" in text
    assert "ReadSchema: struct<bid_id:bigint,item_id:bigint,bidder_id:bigint,bid_amount:decimal(12,2),bid_time:timestamp>" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(jobs.message_pair_counts(spark, sf001))
    assert "ReadSchema: struct<message_id:bigint,sender_id:bigint,receiver_id:bigint>" in text


def test_top_k_does_not_sort_everything(spark, sf001):
    text = plan_text(jobs.auctions_ending_soonest(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_hot_key_aggregates_combine_before_the_shuffle(spark, sf001):
    text = plan_text(jobs.top_items_by_bid(spark, sf001))
    assert "partial_max" in text


def test_listings_of_a_bidder_are_counted_without_a_distinct_count(spark, sf001):
    assert "distinct" not in plan_text(jobs.top_bidders_per_category(spark, sf001)).lower()


def test_price_model_scores_stored_examples(spark, sf001):
    text = plan_text(jobs.final_price_model(spark, sf001))
    assert "FileScan" not in text and "Exchange" not in text


def test_rank_rounds_broadcast_nothing(spark):
    nodes = spark.range(4).toDF("node")
    edges = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (2, 0, 1.0)], "src long, dst long, w double")
    text = plan_text(graphs.pagerank(nodes, edges, tol=3.0))
    assert "SortMergeJoin" in text and "Broadcast" not in text
