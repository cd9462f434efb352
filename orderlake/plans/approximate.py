"""Fast dashboard tiles from sketches: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.latest import distinct_positions, latest_per_key
from orderlake.operators.sketches import heavy_hitters
from orderlake.session import prepare
from orderlake.sources.raw import read_raw

# HyperLogLog++ relative standard deviation; 1% keeps every territory well
# inside a 5% error while the sketch stays a few kilobytes.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.02


def approx_distinct_customers_by_territory(tables: dict[str, DataFrame], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ordering customers per territory.

    Orders are reduced to their distinct customer ids before the join (a
    busy account collapses map-side), customers to distinct (id, territory),
    so the join moves one row per customer; a customer listed under several
    territories counts in each.
    """
    ordering = tables["raw_order"].where(F.col("customerID").isNotNull()).select("customerID").distinct()
    territories = (
        tables["raw_customer"].where(F.col("customerID").isNotNull())
        .select(F.col("customerID").alias("_cid"), "territory").distinct()
    )
    pairs = ordering.join(territories, ordering.customerID == territories._cid)
    return pairs.groupBy("territory").agg(
        F.approx_count_distinct("customerID", rsd).cast("double").alias("customers_est")
    )


def sales_quantiles_by_product_line(tables: dict[str, DataFrame], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of line sales per product line."""
    lines = distinct_positions(tables["raw_orderline"], "productID", "sales").where(F.col("sales").isNotNull())
    current = latest_per_key(tables["raw_product"], "productID", ["productLine"]).withColumnRenamed("productID", "_pid")
    joined = lines.join(current, lines.productID == current._pid, "left")
    return joined.groupBy(F.col("productLine").alias("product_line")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("sales", [0.5, 0.9], accuracy).alias("_q"),
    ).select("product_line", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_products(tables: dict[str, DataFrame], share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products holding at least ``share`` of all order lines (repeats counted)."""
    return heavy_hitters(tables["raw_orderline"], "productID", share, out="lines_est")


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        prepare(spark)
        return fn(read_raw(spark, data_dir))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the raw tables of a data folder."
    return run


approx_distinct_customers_by_territory_job = _job(approx_distinct_customers_by_territory)
sales_quantiles_by_product_line_job = _job(sales_quantiles_by_product_line)
approx_top_products_job = _job(approx_top_products)

# Exact statements of what the estimates approximate (tests allow the stated error).
EXACT_DISTINCT_CUSTOMERS_BY_TERRITORY_SQL = """
SELECT c.territory, CAST(count(DISTINCT o.customerID) AS DOUBLE) AS customers_est
FROM raw_order o JOIN raw_customer c ON o.customerID = c.customerID GROUP BY c.territory
"""
EXACT_TOP_PRODUCTS_SQL = """
SELECT productID, CAST(count(*) AS DOUBLE) AS lines_est FROM raw_orderline WHERE productID IS NOT NULL
GROUP BY productID HAVING count(*) >= 0.02 * (SELECT count(*) FROM raw_orderline WHERE productID IS NOT NULL)
"""
