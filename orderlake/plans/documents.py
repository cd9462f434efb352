"""One document per order, for order pages and search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.time import epoch_millis_to_timestamp
from orderlake.operators.latest import distinct_positions, latest_per_key
from orderlake.session import prepare
from orderlake.sources import raw

LINES = "array<struct<product_id:string,product_code:string,product_line:string,quantity:bigint,price_each:double,sales:double>>"
POSITION = ("offset", "partition")


def order_documents(tables: dict[str, DataFrame]) -> DataFrame:
    """Every order with its customer, lines and status history.

    Orders, customers and products are described by their latest record.  Lines
    and statuses come in the order in which they were sent.  Each is gathered
    under its order before the join, so the three sides meet already reduced.
    """
    orders = latest_per_key(tables[raw.ORDER.name], "orderID", ["customerID", "orderDate"])
    customers = latest_per_key(tables[raw.CUSTOMER.name], "customerID", ["customerName", "country"])
    products = latest_per_key(tables[raw.PRODUCT.name], "productID", ["productCode", "productLine"])

    lines = distinct_positions(
        tables[raw.ORDER_LINE.name].where("orderLineID IS NOT NULL"), "orderLineID", "productID", "quantityOrdered", "priceEach", "sales"
    ).join(products, "productID", "left").groupBy("orderLineID").agg(F.array_sort(F.collect_list(F.struct(
        *POSITION, F.col("productID").alias("product_id"), F.col("productCode").alias("product_code"),
        F.col("productLine").alias("product_line"), F.col("quantityOrdered").alias("quantity"), F.col("priceEach").alias("price_each"), "sales",
    ))).alias("lines"))
    history = distinct_positions(tables[raw.ORDER_STATUS.name].where("orderID IS NOT NULL"), "orderID", "status").groupBy("orderID").agg(
        F.array_sort(F.collect_list(F.struct(*POSITION, "status"))).alias("history")
    )
    fields = ("product_id", "product_code", "product_line", "quantity", "price_each", "sales")
    return (
        # Customers first: their join may shuffle orders, which are small without their lists.
        orders.join(customers, "customerID", "left").join(lines, F.col("orderID") == lines.orderLineID, "left").join(history, "orderID", "left")
        .select(
            F.col("orderID").alias("order_id"), F.col("customerID").alias("customer_id"), epoch_millis_to_timestamp("orderDate").alias("order_date"),
            F.col("customerName").alias("customer_name"), "country",
            F.coalesce(F.transform("lines", lambda x: F.struct(*[x[f].alias(f) for f in fields])), F.array()).cast(LINES).alias("lines"),
            F.coalesce(F.col("history.status"), F.array()).cast("array<string>").alias("status_history"),
        )
    )


def order_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per landed order."""
    prepare(spark)
    return order_documents(raw.read_raw(spark, data_dir))


ORDER_DOCUMENTS_SQL = """
WITH o AS (SELECT orderID, arg_max_null(customerID, ("offset", "partition")) AS customerID,
                  arg_max_null(orderDate, ("offset", "partition")) AS d FROM raw_order WHERE orderID IS NOT NULL GROUP BY 1),
     c AS (SELECT customerID, arg_max_null(customerName, ("offset", "partition")) AS customer_name,
                  arg_max_null(country, ("offset", "partition")) AS country FROM raw_customer WHERE customerID IS NOT NULL GROUP BY 1),
     p AS (SELECT productID, arg_max_null(productCode, ("offset", "partition")) AS product_code,
                  arg_max_null(productLine, ("offset", "partition")) AS product_line FROM raw_product WHERE productID IS NOT NULL GROUP BY 1),
     l AS (SELECT orderLineID, list({'product_id': productID, 'product_code': product_code, 'product_line': product_line,
                  'quantity': quantityOrdered, 'price_each': priceEach, 'sales': sales} ORDER BY "offset", "partition") AS lines
           FROM (SELECT DISTINCT ON ("partition", "offset") * FROM raw_orderline) LEFT JOIN p USING (productID) GROUP BY 1),
     s AS (SELECT orderID, list(status ORDER BY "offset", "partition") AS h
           FROM (SELECT DISTINCT ON ("partition", "offset") * FROM raw_orderstatus) GROUP BY 1)
SELECT o.orderID AS order_id, o.customerID AS customer_id, make_timestamp((o.d // 1000) * 1000000) AS order_date, customer_name,
       country, coalesce(lines, []) AS lines, coalesce(h, []) AS status_history
FROM o LEFT JOIN c ON o.customerID = c.customerID LEFT JOIN l ON o.orderID = orderLineID LEFT JOIN s ON o.orderID = s.orderID
"""
