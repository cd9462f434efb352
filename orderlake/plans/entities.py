"""Entity reports straight from the landed raw tables.

These avoid the model's row multiplication: lines and status events are first
reduced to one row per record position (copies from retried sink batches
collapse), then grouped per entity.  Latest/first picks use ``max_by`` /
``min_by`` aggregates, which combine map-side, so a busy customer or a
best-selling product never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.time import epoch_millis_to_timestamp
from orderlake.operators.latest import distinct_positions, earliest_per_key, latest_per_key
from orderlake.session import prepare
from orderlake.sources.raw import CUSTOMER, read_raw


def order_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Per order id (exact text): line count, units and landed sales."""
    lines = distinct_positions(tables["raw_orderline"], "orderLineID", "quantityOrdered", "sales").where(F.col("orderLineID").isNotNull())
    return lines.groupBy(F.col("orderLineID").alias("order_id")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantityOrdered").alias("quantity"),
        F.sum("sales").alias("sales"),
    )


def product_sales_summary(tables: dict[str, DataFrame]) -> DataFrame:
    lines = distinct_positions(tables["raw_orderline"], "productID", "quantityOrdered", "sales", "priceEach").where(F.col("productID").isNotNull())
    return lines.groupBy("productID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantityOrdered").alias("quantity"),
        F.sum("sales").alias("sales"),
        F.avg("priceEach").alias("avg_price"),
    )


def customer_order_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per customer: distinct orders, their landed lines and sales, first and
    last order time.

    Lines are summed per order id first (one row per order), so the join to
    orders moves one row per order rather than one per line.
    """
    orders = (
        tables["raw_order"]
        .where(F.col("orderID").isNotNull() & F.col("customerID").isNotNull())
        .select("orderID", "customerID", "orderDate")
        .distinct()
    )
    per_order_lines = (
        distinct_positions(tables["raw_orderline"], "orderLineID", "sales")
        .where(F.col("orderLineID").isNotNull())
        .groupBy("orderLineID")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sales").alias("_sales"))
    )
    # One row per (customer, order id): an order id landed with several
    # dates still counts its lines once for that customer.
    cust_orders = orders.groupBy("customerID", "orderID").agg(
        F.min("orderDate").alias("_first"), F.max("orderDate").alias("_last")
    )
    joined = cust_orders.join(
        per_order_lines, cust_orders.orderID == per_order_lines.orderLineID, "left"
    )
    return joined.groupBy("customerID").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("_sales").alias("sales"),
        epoch_millis_to_timestamp(F.min("_first")).alias("first_order"),
        epoch_millis_to_timestamp(F.max("_last")).alias("last_order"),
    )


def latest_order_status(tables: dict[str, DataFrame]) -> DataFrame:
    events = distinct_positions(tables["raw_orderstatus"], "orderID", "status")
    return latest_per_key(events, "orderID", ["status", "offset", "partition"], count_as="events")


def customer_latest_profile(tables: dict[str, DataFrame]) -> DataFrame:
    data = [n for n, _ in CUSTOMER.columns if n != "customerID"]
    rows = distinct_positions(tables["raw_customer"], "customerID", *data)
    return latest_per_key(rows, "customerID", data + ["offset", "partition"], count_as="versions")


def product_price_changes(tables: dict[str, DataFrame]) -> DataFrame:
    rows = distinct_positions(tables["raw_product"], "productID", "msrp").where(F.col("productID").isNotNull())
    ordering = F.struct("offset", "partition")
    return (
        rows.groupBy("productID")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("msrp").alias("_prices"),
            F.min_by("msrp", ordering).alias("first_msrp"),
            F.max_by("msrp", ordering).alias("latest_msrp"),
        )
        .where(F.col("_prices") >= 2)
        .select(
            "productID", "versions", "first_msrp", "latest_msrp",
            (F.col("latest_msrp") - F.col("first_msrp")).alias("change"),
        )
    )


def status_transition_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts of consecutive (from, to) status pairs in each order's history.

    ``lag`` over a window per order needs each order's history in one task;
    an order's history is a handful of events, so the window partitions are
    small even when the table is huge.
    """
    events = distinct_positions(tables["raw_orderstatus"], "orderID", "status").where(F.col("orderID").isNotNull())
    w = Window.partitionBy("orderID").orderBy("offset", "partition")
    pairs = events.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    ).where("_has_prev")
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def price_above_msrp_lines(tables: dict[str, DataFrame]) -> DataFrame:
    current = latest_per_key(tables["raw_product"], "productID", ["msrp"])
    current = current.withColumnRenamed("productID", "_pid")
    lines = distinct_positions(tables["raw_orderline"], "orderLineID", "productID", "priceEach")
    return (
        lines.join(current, lines.productID == current._pid, "inner")
        .where(F.col("priceEach") > F.col("msrp"))
        .select(
            "partition", "offset", "orderLineID", "productID", "priceEach", "msrp",
            (F.col("priceEach") - F.col("msrp")).alias("excess"),
        )
    )


def sales_amount_mismatch(tables: dict[str, DataFrame]) -> DataFrame:
    lines = distinct_positions(tables["raw_orderline"], "orderLineID", "quantityOrdered", "priceEach", "sales")
    expected = F.col("quantityOrdered") * F.col("priceEach")
    return lines.where(
        F.col("quantityOrdered").isNotNull() & F.col("priceEach").isNotNull()
        & F.col("sales").isNotNull() & (F.abs(F.col("sales") - expected) > 0.01)
    ).select("partition", "offset", "orderLineID", "quantityOrdered", "priceEach", "sales",
             expected.alias("expected"))


# --- jobs -------------------------------------------------------------------


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        prepare(spark)
        return fn(read_raw(spark, data_dir))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the raw tables of a data folder."
    return run


order_totals_job = _job(order_totals)
product_sales_summary_job = _job(product_sales_summary)
customer_order_summary_job = _job(customer_order_summary)
latest_order_status_job = _job(latest_order_status)
customer_latest_profile_job = _job(customer_latest_profile)
product_price_changes_job = _job(product_price_changes)
status_transition_counts_job = _job(status_transition_counts)
price_above_msrp_lines_job = _job(price_above_msrp_lines)
sales_amount_mismatch_job = _job(sales_amount_mismatch)

_LINES = 'SELECT DISTINCT ON ("partition", "offset") * FROM raw_orderline'

ORDER_TOTALS_SQL = f"""
SELECT orderLineID AS order_id, count(*) AS lines, CAST(sum(quantityOrdered) AS BIGINT) AS quantity, sum(sales) AS sales
FROM ({_LINES}) WHERE orderLineID IS NOT NULL GROUP BY orderLineID
"""
PRODUCT_SALES_SUMMARY_SQL = f"""
SELECT productID, count(*) AS lines, CAST(sum(quantityOrdered) AS BIGINT) AS quantity, sum(sales) AS sales,
       avg(priceEach) AS avg_price
FROM ({_LINES}) WHERE productID IS NOT NULL GROUP BY productID
"""
CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS (SELECT DISTINCT orderID, customerID, orderDate FROM raw_order
           WHERE orderID IS NOT NULL AND customerID IS NOT NULL),
     co AS (SELECT customerID, orderID, min(orderDate) AS f, max(orderDate) AS l FROM o GROUP BY ALL),
     l AS (SELECT orderLineID, count(*) AS n, sum(sales) AS s FROM ({_LINES}) GROUP BY orderLineID)
SELECT co.customerID, count(*) AS orders, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines, sum(l.s) AS sales,
       make_timestamp((min(co.f) // 1000) * 1000000) AS first_order,
       make_timestamp((max(co.l) // 1000) * 1000000) AS last_order
FROM co LEFT JOIN l ON co.orderID = l.orderLineID GROUP BY co.customerID
"""
LATEST_ORDER_STATUS_SQL = """
WITH e AS (SELECT DISTINCT ON ("partition", "offset") * FROM raw_orderstatus WHERE orderID IS NOT NULL)
SELECT orderID, arg_max_null(status, ("offset", "partition")) AS status,
       max("offset") AS "offset", arg_max_null("partition", ("offset", "partition")) AS "partition",
       count(*) AS events
FROM e GROUP BY orderID
"""
CUSTOMER_LATEST_PROFILE_SQL = """
WITH e AS (SELECT DISTINCT ON ("partition", "offset") * FROM raw_customer WHERE customerID IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY "offset" DESC, "partition" DESC) AS rn,
                  count(*) OVER (PARTITION BY customerID) AS versions FROM e)
SELECT customerID, customerName, phone, addressLine1, addressLine2, city, state, postalCode, country,
       territory, "offset", "partition", versions
FROM r WHERE rn = 1
"""
PRODUCT_PRICE_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT ON ("partition", "offset") * FROM raw_product WHERE productID IS NOT NULL),
     g AS (SELECT productID, count(*) AS versions, count(DISTINCT msrp) AS prices,
                  arg_min_null(msrp, ("offset", "partition")) AS first_msrp,
                  arg_max_null(msrp, ("offset", "partition")) AS latest_msrp FROM e GROUP BY productID)
SELECT productID, versions, first_msrp, latest_msrp, latest_msrp - first_msrp AS change
FROM g WHERE prices >= 2
"""
STATUS_TRANSITION_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT ON ("partition", "offset") * FROM raw_orderstatus WHERE orderID IS NOT NULL),
     p AS (SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS rn
           FROM e WINDOW w AS (PARTITION BY orderID ORDER BY "offset", "partition"))
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE rn > 1 GROUP BY ALL
"""
PRICE_ABOVE_MSRP_LINES_SQL = f"""
WITH p AS (SELECT productID, arg_max_null(msrp, ("offset", "partition")) AS msrp FROM raw_product
           WHERE productID IS NOT NULL GROUP BY productID)
SELECT l."partition", l."offset", l.orderLineID, l.productID, l.priceEach, p.msrp,
       l.priceEach - p.msrp AS excess
FROM ({_LINES}) l JOIN p ON l.productID = p.productID WHERE l.priceEach > p.msrp
"""
SALES_AMOUNT_MISMATCH_SQL = f"""
SELECT "partition", "offset", orderLineID, quantityOrdered, priceEach, sales,
       quantityOrdered * priceEach AS expected
FROM ({_LINES})
WHERE quantityOrdered IS NOT NULL AND priceEach IS NOT NULL AND sales IS NOT NULL
  AND abs(sales - quantityOrdered * priceEach) > 0.01
"""
