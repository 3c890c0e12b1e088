"""Streams fed file by file with late and repeated rows, stopped and restarted from their
checkpoint, end equal to the batch rules. The rows are made up for the tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from gavel.operators import auctions, coupons
from gavel.schema import TABLES
from gavel.streaming import jobs as S

UTC = dt.timezone.utc


def t(day, hour=0):
    return dt.datetime(2025, 6, day, hour, tzinfo=UTC)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def feed(spark, table, batches):
    """A folder receiving one Parquet file per batch, written in order."""
    root = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(root, "source")
    for rows in batches:
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(source)
        yield source, root


def test_bid_prices_with_late_repeated_bids_and_a_restart(spark):
    item = frame(spark, "item", [
        (i, 1, None, f"listing {i}", None, "new", D("10.00"), None, D("0.00") if i != 3 else D("12.00"),
         t(1), t(20), "draft" if i != 2 else "sold") for i in (1, 2, 3)
    ])
    batches = [
        [(1, 1, 5, D("11.00"), t(2)), (2, 2, 5, D("30.00"), t(3))],
        [(3, 1, 6, D("15.00"), t(1, 5)), (1, 1, 5, D("11.00"), t(2))],      # late bid; repeated bid
        [(4, 3, 6, D("-2.00"), t(4)), (5, 99, 6, D("80.00"), t(4))],        # ignored: not above 0, unknown item
    ]
    all_rows = [r for b in batches for r in b]
    runs = feed(spark, "bid", batches)
    source, root = next(runs)
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    S.run_to_end(S.start_bid_prices(S.table_stream(spark, source, "bid"), item, out, checkpoint))
    for source, _ in runs:
        pass
    S.run_to_end(S.start_bid_prices(S.table_stream(spark, source, "bid"), item, out, checkpoint))
    got = sorted(map(tuple, S.bid_prices_result(spark, item, out).collect()))
    want = sorted(map(tuple, auctions.apply_bids(item, frame(spark, "bid", all_rows)).select(
        "item_id", "current_price", "status").collect()))
    assert got == want == [(1, D("15.00"), "active"), (2, D("30.00"), "sold"), (3, D("12.00"), "draft")]


def test_coupon_limit_holds_across_micro_batches_and_restarts(spark):
    codes = frame(spark, "discount_code", [(1, None, "ONCE", "fixed", D("1.00"), None, D("5.00"), 0, 2)])
    lines = frame(spark, "cart_item", [(c, 1, t(1), 1, D("10.00") if c != 2 else D("1.00")) for c in range(1, 6)])
    batches = [
        [(1, 1, 9, t(1), 1, "pending"), (2, 2, 9, t(2), 1, "pending")],   # accepted; below the minimum
        [(3, 3, 9, t(3), 1, "pending"), (1, 1, 9, t(1), 1, "pending")],   # accepted (last use); a repeat
        [(4, 4, 9, t(4), 1, "pending"), (5, 5, 9, t(5), None, "pending")],  # limit reached; no coupon
    ]
    runs = feed(spark, "customer_order", batches)
    source, root = next(runs)
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    S.run_to_end(S.start_coupon_redemptions(S.table_stream(spark, source, "customer_order"), lines, codes, out, checkpoint, whole_every=2))
    for source, _ in runs:
        pass
    S.run_to_end(S.start_coupon_redemptions(S.table_stream(spark, source, "customer_order"), lines, codes, out, checkpoint, whole_every=2))
    got = {r.order_id: r.verdict for r in S.coupon_redemptions_result(spark, out).collect()}
    assert got == {1: "accepted", 2: "below_minimum", 3: "accepted", 4: "limit_reached", 5: "no_coupon"}
    all_orders = frame(spark, "customer_order", [r for b in batches for r in b])
    batch = {r.order_id: r.verdict for r in coupons.validate_coupons(all_orders, lines, codes).collect()}
    assert got == batch


def test_late_view_merges_sessions_and_others_stay(spark):
    from gavel.operators.sessions import sessionize

    m = dt.timedelta(minutes=1)
    base = t(3, 8)
    batches = [
        [(1, 7, 1, base), (2, 7, 2, base + 20 * m), (3, 7, 1, base + 70 * m), (4, 8, 3, base)],
        [(5, 8, 3, base + 200 * m), (2, 7, 2, base + 20 * m)],          # another user; a repeat
        [(6, 7, None, base + 45 * m)],                                  # late: bridges 20 min and 70 min
        [(7, 7, 4, base + 3 * 24 * 60 * m)],                            # a session days later
    ]
    runs = feed(spark, "viewed_items", batches)
    source, root = next(runs)
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    S.run_to_end(S.start_view_sessions(S.table_stream(spark, source, "viewed_items"), out, checkpoint, whole_every=2))
    for source, _ in runs:
        pass
    S.run_to_end(S.start_view_sessions(S.table_stream(spark, source, "viewed_items"), out, checkpoint, whole_every=2))
    got = sorted(map(tuple, S.view_sessions_result(spark, out).collect()))
    rows = {r[0]: r for b in batches for r in b}.values()
    want = sorted(map(tuple, sessionize(frame(spark, "viewed_items", list(rows))).select(
        "user_id", "session_start", "session_end", "views", "items").collect()))
    assert got == want
    assert [(r[0], r[3]) for r in got] == [(7, 4), (7, 1), (8, 1), (8, 1)]


def test_windows_count_late_and_repeated_rows_without_state_in_memory(spark):
    m = dt.timedelta(minutes=1)
    batches = [
        [(1, 7, 1, t(3, 8)), (2, 7, 1, t(3, 8) + 10 * m), (3, 8, 1, t(3, 9))],
        [(4, 9, 1, t(5)), (1, 7, 1, t(3, 8)), (5, 9, None, t(3, 8))],   # a repeat; a view without an item
        [(6, 9, 1, t(3, 8) + 50 * m)],                                    # two days late
    ]
    runs = feed(spark, "viewed_items", batches)
    source, root = next(runs)
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    S.run_to_end(S.start_sliding_item_views(S.table_stream(spark, source, "viewed_items"), out, checkpoint))
    for source, _ in runs:
        pass
    S.run_to_end(S.start_sliding_item_views(S.table_stream(spark, source, "viewed_items"), out, checkpoint))
    got = {(r.window_start.replace(tzinfo=None), r.views, r.viewers) for r in S.sliding_item_views_result(spark, out).collect()}
    start = t(3, 8).replace(tzinfo=None)
    assert {(start, 3, 2), (start - 45 * m, 2, 1), (start + 15 * m, 2, 2), (t(5).replace(tzinfo=None), 1, 1)} <= got and len(got) == 12
    assert not os.path.exists(os.path.join(checkpoint, "views", "state"))


def run_twice(spark, table, batches, start):
    """Runs a stream over the first batch, and again from its checkpoint over the rest; returns its output folder."""
    runs = feed(spark, table, batches)
    source, root = next(runs)
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    S.run_to_end(start(S.table_stream(spark, source, table), out, checkpoint))
    for source, _ in runs:
        pass
    S.run_to_end(start(S.table_stream(spark, source, table), out, checkpoint))
    assert not [d for d, _, _ in os.walk(checkpoint) if os.path.basename(d) == "state"]  # nothing is held in memory
    return out


def test_unread_counts_take_each_message_once_without_state_in_memory(spark):
    out = run_twice(spark, "message", [
        [(1, 7, 8, "made up", t(1), "sent"), (2, 7, 9, "made up", t(1), "read")],
        [(3, 7, 8, "made up", t(2), "sent"), (1, 7, 8, "made up", t(1), "sent")],   # a repeat of an earlier batch
        [(4, 7, 9, "made up", t(1), "sent"), (4, 7, 9, "made up", t(1), "sent")],   # late, and repeated at once
    ], S.start_unread_counts)
    assert sorted(map(tuple, S.unread_counts_result(spark, out).collect())) == [(8, 2), (9, 1)]


def test_monthly_revenue_takes_each_payment_once_without_state_in_memory(spark):
    june, july = t(1), t(1) + dt.timedelta(days=30)
    out = run_twice(spark, "payment_transaction", [
        [(1, 1, D("5.00"), june, "paid"), (2, 2, D("7.00"), june, "failed")],
        [(3, 3, D("2.50"), july, "paid"), (1, 1, D("5.00"), june, "paid")],
        [(4, 4, D("1.25"), june, "paid")],
    ], S.start_monthly_revenue)
    assert sorted(map(tuple, S.monthly_revenue_result(spark, out).collect())) == [("2025-06", D("6.25")), ("2025-07", D("2.50"))]


def test_bid_prices_keep_the_highest_bid_without_state_in_memory(spark):
    item = frame(spark, "item", [(1, 1, None, "listing", None, "new", D("10.00"), None, D("0.00"), t(1), t(20), "draft")])
    out = run_twice(spark, "bid", [[(1, 1, 5, D("30.00"), t(2))], [(2, 1, 6, D("20.00"), t(3))]],
                    lambda bids, o, c: S.start_bid_prices(bids, item, o, c))
    assert list(map(tuple, S.bid_prices_result(spark, item, out).collect())) == [(1, D("30.00"), "active")]


def test_auction_close_keeps_no_bids_in_stream_state(spark, tmp_path):
    at = [t(day) for day in (1, 2, 3)]
    item = spark.createDataFrame([(1, at[0], at[2], None)], "item_id long, start_time timestamp, end_time timestamp, reserve_price decimal(12,2)")
    source, out = f"{tmp_path}/bids", f"{tmp_path}/out"
    # Bid 2 comes again in the second batch, and bid 3 ties with it.
    for bids in ([(1, 5), (2, 7)], [(2, 7), (3, 7)]):
        rows = [(i, 1, 10 + i, D(amount), at[1]) for i, amount in bids]
        frame(spark, "bid", rows).coalesce(1).write.mode("append").parquet(source)
        queries = S.start_auction_close(S.table_stream(spark, source, "bid"), item, at[2], out, f"{out}/_checkpoint")
        S.run_to_end(queries)
        assert all(not p["stateOperators"] for q in queries for p in q.recentProgress)
    row = S.auction_close_result(spark, item, at[2], out).first()
    assert (row.bids, row.winning_bid_id, row.winner_id, row.reserve_met) == (3, 2, 12, True)
