"""Wallet ledgers, payouts, look-alike usernames, key shifts, range estimates and the violation log against plain
versions on small made-up rows and on whole tables."""

import datetime as dt
import os
import random
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gavel.operators import quality, violations
from gavel.operators.carts import check_one_active_cart
from gavel.operators.changes import rekey_cascade, rekey_permutation
from gavel.operators.sketches import audience_sketches, viewers_in_range
from gavel.operators.spelling import LONG, similar_accounts, spelling_keys
from gavel.operators.wallets import seller_payouts, wallet_overdrafts
from gavel.plans import incremental, jobs
from gavel.schema import Snapshot
from gavel.sources.tables import scan_table

import scenario
from scenario import D, T, frame, ts


def test_overdrafts_equal_a_plain_loop(spark):
    rng, rows = random.Random(1), []
    for i in range(900):
        wallet, kind = rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["deposit", "payment", "refund", "Payment"])
        rows.append((i, wallet, wallet, kind, D(rng.randint(0, 40)), None, ts(rng.randint(1, 28), rng.randint(0, 3)), rng.choice(["completed"] * 4 + ["failed"]), None))
    balance, want = defaultdict(Decimal), {}
    seen = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[6], r[0])):
        if r[7] == "completed" and r[3] != "Payment":
            balance[r[1]] += -r[4] if r[3] == "payment" else r[4]
            seen[r[1]].append((r[0], r[6].replace(tzinfo=None), balance[r[1]]))
    for wallet, entries in seen.items():
        below = [e for e in entries if e[2] < 0]
        if below:
            want[wallet] = (*below[0], min(e[2] for e in entries), entries[-1][2])
    found = wallet_overdrafts(frame(spark, "wallet_transaction", rows + rows[:200]))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want and want


def test_payouts_add_up(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        tables = [scan_table(spark, os.path.join(data_dir, folder), n) for n in ("customer_order", "cart_item", "item", "payment_transaction")]
        shares = seller_payouts(*tables).cache()
        exact = F.col("received") * F.col("gross") / F.sum("gross").over(Window.partitionBy("order_id"))
        assert shares.withColumn("off", F.abs(F.col("share") - exact)).where("gross > 0 AND off >= 0.01").count() == 0
        per_order = shares.groupBy("order_id").agg(F.sum("share").alias("shares"), F.max("received").alias("received"), F.count("*").alias("n"))
        assert per_order.where("shares <> received").count() == 0 and per_order.count() > 0
        assert shares.groupBy("order_id", "seller_id").count().where("count > 1").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_accounts_equal_brute_force(spark):
    rng = random.Random(2)
    names = ["", "a", "B", "ab", "Ab1", "ba", "ﬁn", "fin.", "Ünal", "unal", "日本", "日本語", "123", None]
    for length in (6, 15, LONG - 1, LONG, LONG + 1, LONG + 2, LONG + 3, 70):
        base = "".join(rng.choice("abcde") for _ in range(length))
        for _ in range(12):
            letters = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(letters))
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"])
            names.append("".join(letters))
    users = [(i, name, f"{i}@x.test", "h", "F", "L", None, T, None) for i, name in enumerate(names)]
    held = defaultdict(set)
    for i, name in enumerate(names):

        bare = "".join(c for c in unicodedata.normalize("NFKC", name or "").lower() if c.isalpha())
        if bare:
            held[bare].add(i)
    want = {(a, b, edits(a, b), tuple(sorted(held[a])), tuple(sorted(held[b]))) for a in held for b in held if a < b and edits(a, b) <= 2}
    want |= {(a, a, 0, tuple(sorted(u)), tuple(sorted(u))) for a, u in held.items() if len(u) > 1}
    found = [(r.name_a, r.name_b, r.distance, tuple(r.users_a), tuple(r.users_b)) for r in similar_accounts(frame(spark, "user_account", users + users[:9])).collect()]
    assert len(found) == len(want) and set(found) == want
    assert len(spelling_keys("x" * 5000 + "y")) < 100  # a long name stays cheap


def test_spelling_keys_are_never_broadcast(spark):
    # Names are made up for the test.
    users = [(i, f"{'abcdefghij'[i % 10]}user{'klmnopqrst'[i // 10]}", None, "h", "F", "L", None, T, None) for i in range(100)]
    found = similar_accounts(frame(spark, "user_account", users))
    assert found.count() == 100 * 99 // 2
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert re.search(r"SortMergeJoin.*\[key#", plan) and not re.search(r"BroadcastHashJoin \[key#", plan)


def test_keys_that_would_become_one_are_blocked(spark):
    db = scenario.build(spark)
    mapping = spark.createDataFrame([("category", 1, 9), ("category", 2, 9), ("category", 3, 10)], "table_name string, old_key bigint, new_key bigint")
    for rekey in (rekey_cascade, rekey_permutation):
        new_db, verdicts = rekey(db, mapping)
        assert {r.old_key: r.status for r in verdicts.collect()} == {1: "blocked", 2: "blocked", 3: "applied"}
        assert sorted(r.category_id for r in new_db["category"].collect()) == [1, 2, 4, 5, 6, 10]


def test_keys_swap_and_shift(spark):
    categories = frame(spark, "category", [(i, f"c{i}", None, i - 1 if i > 1 else None) for i in range(1, 61)])
    users = scenario.build(spark)["user_account"]
    carts = frame(spark, "cart", [(1, 3, "active", T, T)])
    db = Snapshot({"category": categories, "user_account": users, "cart": carts})
    shift = [("category", i, i + 1) for i in range(10, 40)]  # 40 is held by a key that stays
    swap = [("category", 1, 2), ("category", 2, 1), ("category", 50, 51), ("category", 51, 99), ("category", 60, 60)]
    people = [("user_account", i, i + 1) for i in range(1, 9)]  # user 3 has a cart
    mapping = spark.createDataFrame(shift + swap + people, "table_name string, old_key bigint, new_key bigint")
    new_db, verdicts = rekey_permutation(db, mapping)
    status = {(r.table_name, r.old_key): r.status for r in verdicts.collect()}
    assert {status[t, k] for t, k, _ in shift} == {"blocked"} and {status[t, k] for t, k, _ in swap} == {"applied"}
    assert [status["user_account", k] for k in range(1, 9)] == ["blocked"] * 3 + ["applied"] * 5
    moved = {r.category_name: (r.category_id, r.parent_category_id) for r in new_db["category"].collect()}
    assert moved["c1"] == (2, None) and moved["c2"] == (1, 2) and moved["c3"] == (3, 1) and moved["c51"] == (99, 51) and moved["c52"] == (52, 99)
    assert new_db["user_account"].select("user_id").distinct().count() == 8


def test_audits_of_addresses_and_number_bounds(spark):
    db = scenario.build(spark)
    lost = Snapshot({"address": db["address"].where("address_id <> 6"), "shipping": db["shipping"]})
    assert [tuple(r) for r in quality.check_foreign_keys(lost).collect()] == [("shipping", "fk:shipping_address_id", "1")]
    bids = spark.createDataFrame([(1, "1e12", "2147483648"), (2, "9999999999.994", "1"), (3, None, None)], "bid_id long, bid_amount string, item_id string")
    raw = bids.select("bid_id", F.col("bid_amount").cast("decimal(38,3)").alias("bid_amount"), F.col("item_id").cast("long").alias("item_id"))
    lines = raw.select(F.col("bid_id").alias("cart_id"), "item_id", F.col("item_id").alias("desired_quantity"))
    found = quality.check_number_bounds(Snapshot({"bid": raw, "cart_item": lines})).collect()
    assert {tuple(r) for r in found} == {("bid", "range:bid_amount", "1"), ("cart_item", "range:desired_quantity", "1|2147483648")}


def test_range_estimates_are_close(spark, sf001):
    views, bids = scan_table(spark, sf001, "viewed_items"), scan_table(spark, sf001, "bid")
    days = lambda df, time, user: {(r[0], r[1]) for r in df.select(F.to_date(time), user).distinct().collect()}
    seen, placed = days(views, "save_date", "user_id"), days(bids, "bid_time", "bidder_id")
    found = {(r.day, r.span_days): r for r in viewers_in_range(audience_sketches(views.union(views), bids), (7, 45, 364)).collect()}
    assert {day for day, _ in found} == {day for day, _ in seen} and len(found) == 3 * len({day for day, _ in seen})
    for (day, span), r in random.Random(3).sample(sorted(found.items()), 60):
        inside = lambda rows: {u for d, u in rows if 0 <= (day - d).days < span}
        viewers, bidders = inside(seen), inside(placed)
        assert abs(r.viewers_est - len(viewers)) <= 0.04 * len(viewers)
        assert abs(r.bidding_viewers_est - len(viewers & bidders)) <= 0.04 * len(viewers | bidders)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_violation_log_equals_full_audits(spark, data_dir, folder):
    root, first = os.path.join(data_dir, folder), dt.date(2025, 12, 15)
    log = jobs.audit_changes(spark, root, first).cache()
    assert log.groupBy("batch_day", "table_name", "rule", "row_key").count().where("count > 1").count() == 0
    db = incremental.arrived(spark, root, first)
    last = max(r.batch_day for r in log.select("batch_day").distinct().collect())

    def audit(day):
        """All audits over the rows that had arrived by a day."""
        so_far = Snapshot({n: df.where(F.col("load_day") <= F.lit(day)).drop("load_day") for n, df in db.frames.items()})
        carts = check_one_active_cart(so_far["cart"]).select(F.lit("cart"), F.lit("one_active_cart"), F.col("user_id").cast("string"))
        found = [check(so_far) for check in (quality.check_not_null, quality.check_enums, quality.check_row_rules, quality.check_foreign_keys)]
        return {tuple(r) for df in (*found, carts) for r in df.collect()}

    opened = audit(first - dt.timedelta(days=1))
    changes = sorted((tuple(r) for r in log.collect()), key=lambda r: r[0])
    for day in (dt.date(2025, 12, 20), last):
        state = set(opened)
        for batch, *violation, change in changes:
            if batch <= day:
                (state.add if change == "opened" else state.remove)(tuple(violation))
        assert state == audit(day)
    current = violations.current_violations(violations.signed_violations(db))
    assert {tuple(r)[:3] for r in current.collect()} == state
