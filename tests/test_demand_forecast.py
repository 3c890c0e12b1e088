"""The forecast of daily bids counts what came and errs less than the last four weeks' mean."""

import os

import pytest

from gavel.plans import jobs

from compare import duck, rows_of

DAILY = """
WITH RECURSIVE roots AS (
    SELECT category_id, category_id AS root FROM category
    WHERE parent_category_id IS NULL OR parent_category_id NOT IN (SELECT category_id FROM category)
    UNION ALL SELECT c.category_id, root FROM category c JOIN roots r ON c.parent_category_id = r.category_id
), daily AS (
    SELECT root, bid_time::DATE AS day, count(DISTINCT bid_id) AS bids FROM bid JOIN (SELECT DISTINCT item_id, category_id FROM item) USING (item_id)
    LEFT JOIN roots USING (category_id) WHERE bid_amount > 0 GROUP BY ALL
), usual AS (SELECT root, coalesce(sum(bids) FILTER (day >= DATE '2025-11-03'), 0) / 28 AS mean FROM daily WHERE day < DATE '2025-12-01' GROUP BY root)
SELECT u.root, d.day::DATE AS day, coalesce(bids, 0) AS bids, mean
FROM usual u CROSS JOIN generate_series(DATE '2025-12-01', DATE '2025-12-28', INTERVAL 1 DAY) d(day)
LEFT JOIN daily ON daily.root IS NOT DISTINCT FROM u.root AND daily.day = d.day::DATE
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    found = jobs.category_demand_forecast(spark, root, "2025-12-01").collect()
    want = duck(root).sql(DAILY).fetchall()
    assert rows_of(tuple(r)[:3] for r in found) == rows_of(r[:3] for r in want) and len(found) > 28
    assert all(r.forecast >= 0 for r in found)
    assert sum(abs(r.bids - r.forecast) for r in found) <= sum(abs(bids - mean) for *_, bids, mean in want)
