"""Customers over time: weekly cohorts, and erasure on request."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.json import decode_text
from orderlake.plans.model import order_model
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog
from orderlake.sources.topics import read_log


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each week's cohort order again in later weeks.

    Weeks start on Monday, UTC.  A customer is reduced to the weeks with an
    order before anything is shuffled by customer, so a busy account costs no
    more than its number of weeks.
    """
    known = orders.where("orderID IS NOT NULL AND customerID IS NOT NULL AND orderDate IS NOT NULL")
    week = F.to_date(F.date_trunc("week", F.timestamp_millis("orderDate")))
    weeks = known.groupBy("customerID").agg(F.collect_set(week).alias("weeks"))
    pairs = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("order_week"))
    counts = pairs.groupBy("cohort_week", "order_week").agg(F.count(F.lit(1)).alias("customers"))
    # All of a cohort order in its first week.  A cohort has one row for each week.
    size = F.max("customers").over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "order_week", "customers", size.alias("cohort_size"), (F.col("customers") / size).alias("share"))


def deleted_customers(log: DataFrame) -> DataFrame:
    """``customer_id, deleted_at`` of customers whose last record in the topic
    has no value."""
    records = log.where((F.col("topic") == raw.CUSTOMER.topic) & F.col("key").isNotNull())
    last = F.max_by(F.struct(F.col("value").isNull().alias("deleted"), "timestamp"), F.struct("offset", "partition"))
    return records.groupBy(decode_text("key").alias("customer_id")).agg(last.alias("last")).where("last.deleted").select(
        "customer_id", F.col("last.timestamp").alias("deleted_at")
    )


def erase_customers(catalog: Catalog, deleted: DataFrame) -> DataFrame:
    """Take deleted customers out of the landed tables; returns what went.

    Their customer rows are removed, and their orders stay without a customer.
    Both tables are replaced in one commit, then the order model is rebuilt from
    them.  One row per deleted customer, with the numbers of rows removed and
    changed, which are 0 when the erasure is repeated.
    """
    customers, orders = catalog.read(raw.CUSTOMER.name), catalog.read(raw.ORDER.name)
    folder = f"{catalog.root}/erasures/{uuid.uuid4().hex}"
    rows = lambda df, name: df.where("customerID IS NOT NULL").groupBy(F.col("customerID").alias("customer_id")).agg(F.count(F.lit(1)).alias(name))
    report = deleted
    for df, name in ((customers, "customer_rows"), (orders, "order_rows")):
        report = report.join(rows(df, name), "customer_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    report.write.parquet(f"{folder}/report")
    report = catalog.spark.read.schema(report.schema).parquet(f"{folder}/report")

    gone = report.where("customer_rows + order_rows > 0").select(F.col("customer_id").alias("gone_id"))
    customers.join(gone, F.col("customerID") == F.col("gone_id"), "left_anti").write.parquet(f"{folder}/customers")
    orders.join(gone, F.col("customerID") == F.col("gone_id"), "left").withColumn(
        "customerID", F.when(F.col("gone_id").isNull(), F.col("customerID"))
    ).drop("gone_id").write.parquet(f"{folder}/orders")
    catalog.add_batches({
        raw.CUSTOMER.name: (f"{folder}/customers", customers.schema), raw.ORDER.name: (f"{folder}/orders", orders.schema),
    }, mode="overwrite")
    catalog.write("model", order_model(catalog.tables()))
    return report


def customer_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of customers, and how many of each come back."""
    prepare(spark)
    return customer_retention(raw.read_table(spark, data_dir, raw.ORDER.name))


def erase_deleted_customers_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Erase the customers whose deletion the customer topic reports.  With the
    same ``work_dir``, a later run erases from the tables as they are then."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "erase-customers", work_dir)
    return erase_customers(catalog, deleted_customers(read_log(spark, raw.table_path(data_dir, raw.TOPIC_LOG))))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customerID, CAST(date_trunc('week', make_timestamp(orderDate * 1000)) AS DATE) AS w
           FROM raw_order WHERE orderID IS NOT NULL AND customerID IS NOT NULL AND orderDate IS NOT NULL),
     c AS (SELECT customerID, min(w) AS cohort_week FROM o GROUP BY customerID),
     s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT cohort_week, o.w AS order_week, count(*) AS customers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS share
FROM o JOIN c USING (customerID) JOIN s USING (cohort_week) GROUP BY ALL
"""

ERASE_DELETED_CUSTOMERS_SQL = """
WITH d AS (SELECT decode(key) AS customer_id, arg_max_null("timestamp", ("offset", "partition")) AS deleted_at,
                  arg_max(value IS NULL, ("offset", "partition")) AS gone
           FROM topic_log WHERE topic = 'CustomerEventStream' AND key IS NOT NULL GROUP BY 1)
SELECT customer_id, deleted_at, (SELECT count(*) FROM raw_customer c WHERE c.customerID = customer_id) AS customer_rows,
       (SELECT count(*) FROM raw_order o WHERE o.customerID = customer_id) AS order_rows
FROM d WHERE gone
"""
