"""Sales figures over any range of days from small stored summaries.

Each day keeps a sketch of its customers and one of its line sales.  Sketches
merge, so a week, a month or any other range is answered from a few rows,
without reading orders or lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.latest import distinct_positions, latest_per_key
from orderlake.session import new_run_dir, prepare
from orderlake.sources import raw

# Sizes of the sketches: errors of about 0.8 % in the number of customers and
# 0.3 % in the rank of a quantile.
CUSTOMER_SKETCH_BITS = 14
SALES_SKETCH_SIZE = 1000
WEEK = 7


def daily_summaries(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per day with an order: ``day``, a sketch of its ``customers``,
    and the number and a sketch of its line ``sales``.

    An order counts on the UTC day of its latest record.  Sketches are built in
    every task and merged, so neither a busy day nor a busy customer is gathered.
    """
    latest = latest_per_key(orders, "orderID", ["customerID", "orderDate"]).where("orderDate IS NOT NULL").select(
        "orderID", "customerID", F.to_date(F.timestamp_millis("orderDate")).alias("day")
    )
    sold = distinct_positions(lines.where("sales IS NOT NULL"), "orderLineID", "sales")
    per_day = latest.join(sold, latest.orderID == sold.orderLineID).groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.kll_sketch_agg_double("sales", SALES_SKETCH_SIZE).alias("sales")
    )
    customers = latest.groupBy("day").agg(F.hll_sketch_agg("customerID", CUSTOMER_SKETCH_BITS).alias("customers"))
    return customers.join(per_day, "day", "left").select("day", "customers", F.coalesce("lines", F.lit(0)).alias("lines"), "sales")


def sales_over_days(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Customers and typical line sales of each of ``ranges (name, first, last)``
    from the summaries of the days in it.

    Both tables have one row per day or range, which is few."""
    days = ranges.select("name", F.explode(F.sequence("first", "last")).alias("day"))
    merged = days.join(summaries, "day").groupBy("name").agg(
        F.hll_union_agg("customers").alias("customers"), F.sum("lines").alias("lines"), F.kll_merge_agg_double("sales").alias("sales")
    )
    quantile = lambda q: F.when(F.col("lines") > 0, F.kll_sketch_get_quantile_double("sales", F.lit(q)))
    return merged.select(
        "name", F.hll_sketch_estimate("customers").cast("double").alias("customers_est"), "lines", quantile(0.5).alias("p50"), quantile(0.9).alias("p90")
    )


def rolling_week_sales_job(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """For every day with an order, the week that ends with it.

    The daily summaries are stored in the folder ``summaries``; other ranges of
    days can be asked of them with ``sales_over_days``."""
    prepare(spark)
    path = summaries or new_run_dir(spark, "daily-sales")
    tables = [raw.read_table(spark, data_dir, t.name) for t in (raw.ORDER, raw.ORDER_LINE)]
    built = daily_summaries(*tables)
    built.write.parquet(path)
    stored = spark.read.schema(built.schema).parquet(path)
    weeks = stored.select(F.col("day").alias("name"), F.date_sub("day", WEEK - 1).alias("first"), F.col("day").alias("last"))
    return sales_over_days(stored, weeks).withColumnRenamed("name", "day")


# Exact figures: customers, and all sales of the week in order.
EXACT_ROLLING_WEEK_SALES_SQL = """
WITH o AS (SELECT orderID, c AS customerID, CAST(make_timestamp(d * 1000) AS DATE) AS day FROM (
             SELECT orderID, arg_max_null(customerID, ("offset", "partition")) AS c,
                    arg_max_null(orderDate, ("offset", "partition")) AS d
             FROM raw_order WHERE orderID IS NOT NULL GROUP BY orderID) WHERE d IS NOT NULL),
     l AS (SELECT DISTINCT ON ("partition", "offset") orderLineID, sales FROM raw_orderline WHERE sales IS NOT NULL),
     d AS (SELECT DISTINCT day FROM o)
SELECT d.day, (SELECT count(DISTINCT customerID) FROM o WHERE o.day BETWEEN d.day - 6 AND d.day) AS customers,
       (SELECT list(sales ORDER BY sales) FROM o JOIN l ON orderLineID = orderID WHERE o.day BETWEEN d.day - 6 AND d.day) AS sales
FROM d
"""
