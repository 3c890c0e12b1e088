"""The nightly refresh over a small folder of raw tables. The rows are made up for the tests."""

import os
import tempfile
from decimal import Decimal as D

import pytest

from gavel.operators import auctions, quality
from gavel.plans import reports as R
from gavel.plans.nightly import nightly_refresh
from gavel.schema import CARRIED, Snapshot

import scenario
from scenario import M, T, frame
from test_plans import plan_text


@pytest.fixture(scope="module")
def refreshed(spark):
    db = scenario.build(spark)
    root, out = tempfile.mkdtemp(prefix="gavel-raw-"), tempfile.mkdtemp(prefix="gavel-nightly-")
    odd_bids = frame(spark, "bid", [(4, 2, 6, D(0), T), (5, 99, 6, D(5) * M, T)])
    db = db.replace(bid=db["bid"].unionByName(db["bid"]).unionByName(odd_bids))
    for name in CARRIED:
        db[name].write.parquet(f"{root}/{name}.parquet")
    listing = nightly_refresh(spark, root, "2025-06-10", f"{out}/run").collect()
    return db, f"{out}/run", {(r.step, r.name): r for r in listing}


def test_refresh_lists_every_table_with_its_rows(spark, refreshed):
    _, out, listing = refreshed
    assert len(listing) == 33
    for (step, name), row in listing.items():
        assert row.path == f"{out}/{step}/{name}" and row.rows == spark.read.parquet(row.path).count()


def test_refresh_prices_and_reports_equal_the_single_jobs(spark, refreshed):
    db, _, listing = refreshed
    stored = lambda step, name: sorted(map(tuple, spark.read.parquet(listing[step, name].path).collect()))
    item = auctions.apply_bids(db["item"], db["bid"]).select("item_id", "current_price", "status")
    assert [(r[0], r[8], r[11]) for r in stored("prices", "item")] == sorted(map(tuple, item.collect()))
    for report in (R.draft_items_by_seller, R.active_listings_by_seller, R.auctions_ending_soonest):
        assert stored("reports", report.__name__) == sorted(map(tuple, report(db["item"], db["bid"]).collect()))
    assert stored("audits", "foreign_keys") == [("bid", "fk:item_id", "5")]


def test_ingest_stores_each_row_once(spark, refreshed):
    _, out, listing = refreshed
    assert sorted(os.listdir(f"{out}/ingest")) == ["clean", "counts", "quarantine"]
    counts = {r.table_name: tuple(r)[1:] for r in spark.read.parquet(listing["ingest", "counts"].path).collect()}
    assert counts["bid"] == (8, 5, 4, 1)


def test_key_audit_reads_whole_rows_of_repeated_keys_only(spark):
    rows = [(1, 1, 1, D(5), T), (2, 1, 1, D(5), T), (2, 1, 1, D(6), T), (2, 1, 1, D(6), T), (None, 1, 1, D(7), T), (None, 1, 1, D(7), T)]
    found = quality.check_primary_keys(Snapshot({"bid": frame(spark, "bid", rows)}))
    assert sorted(map(tuple, found.collect())) == [("bid", "", 2, 1), ("bid", "2", 3, 2)]
    assert "LeftSemi" in plan_text(found)


def test_previous_view_finds_a_buckets_last_view_without_sorting_for_it(spark, refreshed):
    assert "SortAggregate" not in plan_text(R.previous_view(refreshed[0]["viewed_items"]))
