"""Every job with a plain-SQL statement of its result, checked on the small
folder and on the folder with nulls, repeated rows and repeated keys."""

import pytest

from orderlake.plans import (
    approximate, audits, model,
)
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_distinct_customer_estimate_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = approximate.approx_distinct_customers_by_territory_job(spark, data_dir).toPandas()
    exact = duck(data_dir).sql(approximate.EXACT_DISTINCT_CUSTOMERS_BY_TERRITORY_SQL).df()
    merged = got.merge(exact, on="territory", how="outer", suffixes=("_est", "_exact"))
    assert len(merged) == len(exact) == len(got)
    for _, r in merged.iterrows():
        assert abs(r.customers_est_est - r.customers_est_exact) <= 0.05 * r.customers_est_exact


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_heavy_hitters_cover_every_large_product(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = approximate.approx_top_products_job(spark, data_dir).toPandas()
    con = duck(data_dir)
    n = con.sql("SELECT count(*) FROM raw_orderline WHERE productID IS NOT NULL").fetchall()[0][0]
    exact = dict(con.sql(
        "SELECT productID, count(*) FROM raw_orderline WHERE productID IS NOT NULL GROUP BY 1"
    ).fetchall())
    must = {p for p, c in exact.items() if c >= 0.02 * n}
    assert must <= set(got.productID)
    for _, r in got.iterrows():
        assert exact[r.productID] >= 0.015 * n
        assert abs(r.lines_est - exact[r.productID]) <= 0.005 * n


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_sales_quantiles_within_rank_bounds(spark, request, folder):
    import math

    data_dir = request.getfixturevalue(folder)
    got = approximate.sales_quantiles_by_product_line_job(spark, data_dir).toPandas()
    lines = duck(data_dir).sql("""
        WITH l AS (SELECT DISTINCT ON ("partition", "offset") * FROM raw_orderline WHERE sales IS NOT NULL),
             p AS (SELECT productID, arg_max_null(productLine, ("offset", "partition")) AS pl FROM raw_product
                   WHERE productID IS NOT NULL GROUP BY productID)
        SELECT p.pl AS product_line, l.sales FROM l LEFT JOIN p ON l.productID = p.productID
    """).df()
    for _, r in got.iterrows():
        key = lines.product_line.isna() if r.product_line is None else lines.product_line == r.product_line
        values = sorted(lines[key].sales)
        n = len(values)
        assert r.lines == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= est <= values[hi - 1]


def test_preview_rows_come_from_the_table(spark, sf_small):
    got = audits.table_preview_job(spark, sf_small).toPandas()
    table = duck(sf_small).sql("SELECT * FROM raw_order").df()
    assert len(got) == min(20, len(table))
    from tests.compare import normalise

    pool = normalise(table)
    for row in normalise(got):
        assert row in pool
        pool.remove(row)
