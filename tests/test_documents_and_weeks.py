"""Results that hold lists or estimates, which plain row comparison can't check."""

import math

import pytest
from orderlake.plans.documents import ORDER_DOCUMENTS_SQL, order_documents_job
from orderlake.plans.weekly import EXACT_ROLLING_WEEK_SALES_SQL, rolling_week_sales_job
from orderlake.streaming.publication import  publish_recovery_topic_job
from tests.conftest import duck

FOLDERS = pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])


@FOLDERS
def test_order_documents_hold_everything_in_order(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {r.order_id: tuple(r.asDict(recursive=True).values()) for r in order_documents_job(spark, data).collect()}
    expected = {r[0]: r for r in duck(data).sql(ORDER_DOCUMENTS_SQL).fetchall()}
    assert got == expected


@FOLDERS
def test_weekly_figures_are_within_their_error(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = {r.day: r for r in rolling_week_sales_job(spark, data).collect()}
    expected = duck(data).sql(EXACT_ROLLING_WEEK_SALES_SQL).fetchall()
    assert len(got) == len(expected)
    for day, customers, sales in expected:
        row, sales = got[day], sales or []
        assert abs(row.customers_est - customers) <= 0.05 * customers and row.lines == len(sales)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90)):
            if not sales:
                assert estimate is None
                continue
            low, high = (min(max(f((q + e) * len(sales)), 1), len(sales)) for f, e in ((math.floor, -0.01), (math.ceil, 0.01)))
            assert sales[low - 1] <= estimate <= sales[high - 1]
