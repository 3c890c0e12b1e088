"""Audits find every injected fault; ingest, key assignment, snapshots and cart upserts keep their
laws. The rows are made up for the tests."""

import contextlib
import datetime as dt
import io
import os
import random
import tempfile
from decimal import Decimal as D

from gavel.operators import carts, quality
from gavel.schema import TABLES, Snapshot

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 5, 1, tzinfo=UTC)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def user(i, username=None, email="x", rating=D("4.0")):
    return (i, username or f"user{i}", None if email is None else f"{email}{i}@example.test" if email == "x" else email,
            "hash", "First", "Last", None, T0, rating)


def test_each_audit_finds_its_fault(spark):
    users = frame(spark, "user_account", [
        user(1, email=None),                      # missing email
        user(2, username="u" * 51),               # username over 50 characters
        user(3, rating=None), user(4, rating=D("5.1")),  # NULL rating passes, 5.1 violates
        user(5, email="same@example.test"), user(6, email="same@example.test"),  # one email, two keys
        user(7), user(7),                          # an exact repeat does not clash
    ])
    item = frame(spark, "item", [
        (1, 1, None, "t", None, "new", D("1.00"), None, D("0.00"), T0, T0 + dt.timedelta(days=1), "Active"),
    ])
    cart = frame(spark, "cart", [(1, 9, "active", T0, T0), (2, 9, "active", T0, T0)])
    lines = frame(spark, "cart_item", [(1, 1, T0, 1, D("1.00")), (1, 1, T0, 1, D("1.00"))])
    bid = frame(spark, "bid", [(1, 42, 1, D("1.00"), T0)])
    db = Snapshot({"user_account": users, "item": item, "cart": cart, "cart_item": lines, "bid": bid})

    nn = {(r.table_name, r.rule, r.row_key) for r in quality.check_not_null(db).collect()}
    assert nn == {("user_account", "not_null:email", "1")}
    bounds = {(r.rule, r.row_key) for r in quality.check_type_bounds(db).collect()}
    assert bounds == {("length:username", "2")}
    enums = {(r.table_name, r.rule, r.row_key) for r in quality.check_enums(db).collect()}
    assert enums == {("item", "enum:status", "1")}
    rules = {(r.rule, r.row_key) for r in quality.check_row_rules(db).collect()}
    assert rules == {("rating_range", "4")}
    unique = {(r.rule, r.row_key) for r in quality.check_unique(db).collect()}
    assert unique == {("unique:email", "5"), ("unique:email", "6")}
    keys = {(r.table_name, r.row_key, r.rows, r.distinct_rows) for r in quality.check_primary_keys(db).collect()}
    assert ("user_account", "7", 2, 1) in keys and ("cart_item", "1|1", 2, 1) in keys
    fks = {(r.table_name, r.rule, r.row_key) for r in quality.check_foreign_keys(db).collect()}
    assert ("bid", "fk:item_id", "1") in fks
    assert {r.user_id: r.active_carts for r in carts.check_one_active_cart(cart).collect()} == {9: 2}


def test_null_state_never_clashes(spark):
    tax = frame(spark, "tax", [(1, "Testland", None, D("5.00"), True), (2, "Testland", None, D("6.00"), True)])
    assert quality.check_unique(Snapshot({"tax": tax})).count() == 0


def test_duplicate_accounts_fold_case_blanks_and_unicode(spark):
    users = frame(spark, "user_account", [
        user(1, email=" Ann@Example.test"), user(2, email="ann@example.test "),
        user(3, email="ｂｏｂ@example.test"), user(4, email="bob@example.test"),
        user(5, email="solo@example.test"), user(5, email="solo@example.test"), user(6, email=None),
    ])
    got = {r.email_key: (r.user_ids, r.accounts) for r in quality.duplicate_accounts(users).collect()}
    assert got == {"ann@example.test": ([1, 2], 2), "bob@example.test": ([3, 4], 2)}


def test_cart_upserts_ignore_order_splits_and_replays(spark):
    rows = [(c, c % 7, s, T0, T0 + dt.timedelta(hours=h)) for c in range(1, 30) for h, s in
            enumerate(["active", "ordered" if c % 2 else "cancelled"][: 1 + c % 2])]
    feed = frame(spark, "cart", rows)
    whole = carts.merge_cart_changes(None, feed)
    random.Random(3).shuffle(rows)
    state = None
    for part in (rows[:20], rows[20:], rows[:10]):
        state = carts.merge_cart_changes(state, frame(spark, "cart", part))
    assert sorted(map(tuple, state.collect())) == sorted(map(tuple, whole.collect()))


def test_duplicate_accounts_equal_brute_force_on_the_tables(spark, data_dir):
    import unicodedata
    from collections import defaultdict

    from gavel.sources.tables import scan_table

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_dir, folder)
        if not os.path.isdir(path):
            continue
        users = scan_table(spark, path, "user_account")
        groups = defaultdict(set)
        for r in users.select("user_id", "email").collect():
            if r.email is not None:
                groups[unicodedata.normalize("NFKC", r.email.strip()).lower()].add(r.user_id)
        want = {k: (sorted(v), len(v)) for k, v in groups.items() if len(v) >= 2}
        got = {r.email_key: (list(r.user_ids), r.accounts) for r in quality.duplicate_accounts(users).collect()}
        assert got == want and got
