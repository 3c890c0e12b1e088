"""Every job that has reference SQL returns the same rows and columns as the SQL, on the sf0.01
tables and on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from gavel.plans import jobs
from gavel.plans.reference_sql import reference_sql

from compare import duck, duck_columns, duck_rows, spark_rows

# SQL files that state some columns of a job whose other columns are free text.
PARTIAL = {"validate_coupons_verdicts": "validate_coupons", "revalidate_order_updates_verdicts": "revalidate_order_updates"}

# Arguments with which a job answers the question that its SQL states.
CLOCK = {"as_of": "2025-12-31"}
ARGUMENTS = {"recent_buyers": CLOCK, "daily_bid_activity": CLOCK}

CASES = sorted(n for n in reference_sql() if hasattr(jobs, n) or n in PARTIAL)
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, folder, con, name):
    sql = reference_sql()[name]
    df = getattr(jobs, PARTIAL.get(name, name))(spark, folder, **ARGUMENTS.get(name, {}))
    if name in PARTIAL:
        df = df.select(*duck_columns(con, sql))
    assert df.columns == duck_columns(con, sql)
    expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
