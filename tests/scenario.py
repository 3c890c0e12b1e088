"""A small marketplace built row by row for the tests. All names, texts, emails and amounts are
made up for the tests. Times are UTC; the clock of the scenario is 2025-06-10 00:00."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from gavel.schema import TABLES, Snapshot

UTC = dt.timezone.utc
T = dt.datetime(2025, 6, 10, tzinfo=UTC)
M = D(1_000_000)


def ts(day, hour=0, minute=0, month=6, year=2025):
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def build(spark) -> Snapshot:
    cats = [(1, "Devices", None, None), (2, "Phones", None, 1), (3, "Laptops", None, 1),
            (4, "Garden", None, None), (5, "Sports", None, None), (6, "Bikes", None, 5)]
    users = [
        (i, f"user{i}", f"user{i}@example.test", "hash", f"First{i}", f"Last{i}", None, T, D("4.5"))
        for i in range(1, 9)
    ]
    address = [
        (aid, owner, f"street {aid}", f"city {aid}", None, "00000", "Testland", aid in (2, 4, 5), None)
        for aid, owner in zip(range(1, 11), [1, 1, 2, 2, 3, 4, 5, 6, 7, 8])
    ]
    wallet = [(u, u, D(b) * M, T) for u, b in zip(range(1, 9), [50, 60, 30, 20, 10, 40, 25, 15])]
    profiles = [(1, "Shop one", None, True, None), (2, "Shop two", None, True, None), (3, "Shop three", None, False, None)]
    inventory = [(1, 2), (2, 4), (3, 5)]
    coupon = [(1, None, "TENOFF", "percentage", D("10.00"), ts(31, 20, 29, month=12), None, 0, 1000)]
    specs = [(1, 2, 80, 100, ts(16, 6, 30)), (1, 2, 3, 5, ts(12, 6, 35)), (2, 3, 280, 300, ts(18, 7, 30)),
             (2, 3, 4, 6, ts(11, 8)), (3, 6, 15, 18, ts(20, 8, 30)), (3, 6, 5, 7, ts(13, 9))]
    items = [
        (i, s, c, f"listing {i}", None, "new", D(st) * M, D(rs) * M, D(st) * M, ts(9), end, "draft")
        for i, (s, c, st, rs, end) in enumerate(specs, start=1)
    ]
    stock = [(loc, item, q, None) for item, loc, q in zip(range(1, 7), [1, 1, 2, 2, 3, 3], [20, 50, 7, 40, 15, 25])]
    bids = [(1, 1, 4, D(85) * M, ts(9, 10, 30)), (2, 1, 5, D(90) * M, ts(9, 11, 30)), (3, 3, 6, D(285) * M, ts(9, 12))]
    wishlist = [(4, 3, T), (4, 5, T), (5, 1, T), (6, 1, T), (7, 3, T)]
    views = [(i, u, i, T) for i, u in zip(range(1, 6), [4, 4, 5, 6, 6])]
    carts = [(1, 4, "active", T, T), (1, 4, "ordered", T, ts(10, 1)), (2, 5, "active", T, T)]
    lines = [(1, 2, T, 1, D(3) * M), (1, 4, T, 2, D(4) * M), (2, 6, T, 1, D(5) * M)]
    orders = [(1, 1, 4, ts(10, 1), 1, "pending")]
    shipping = [(1, 1, 6, "post", D("150000.00"), None, None, None, "pending")]
    payments = [(1, 1, D(10_050_000), ts(10, 2), "paid")]
    ledger = [(1, 4, 4, "payment", D(10_050_000), 1, ts(10, 2), "completed", "order 1")]
    messages = [(1, 4, 1, "is it still for sale?", T, "sent"), (2, 1, 4, "yes it is", T, "sent")]
    data = dict(
        category=cats, user_account=users, address=address, wallet=wallet, seller_profile=profiles,
        inventory=inventory, discount_code=coupon, item=items, inventory_item=stock, bid=bids,
        wishlist=wishlist, viewed_items=views, cart=carts, cart_item=lines, customer_order=orders,
        shipping=shipping, payment_transaction=payments, wallet_transaction=ledger, message=messages,
        tax=[],
    )
    return Snapshot({name: frame(spark, name, rows) for name, rows in data.items()})
