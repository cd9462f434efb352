"""The analysis-ready order model.

Joins the five landed raw tables into one 19-column row per matching
combination of order, status row, customer version, order line and product
version:

* order ⋈ status on ``orderID`` (inner: orders without a status row vanish,
  an order with n status rows appears n times);
* ⟕ customer on ``customerID``, ⟕ line on ``orderID = orderLineID``,
  ⟕ product on the line's ``productID``.

Keys match as exact strings and NULL keys never match.  No deduplication:
summing ``sales`` over the model counts a line once per status row.

Plan shape.  The status side only multiplies rows, so it is pre-aggregated to
``(orderID, n)`` before its shuffle and carried as a weight; the line join
reuses the ``orderID`` partitioning of the first join; for product and customer
versions adaptive execution chooses the join by their measured size.  Left joins whose conditions touch only the order and one other
table commute, so joining lines before customers gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.time import epoch_millis_to_timestamp
from orderlake.operators.weights import WEIGHT, expand, key_counts
from orderlake.session import prepare
from orderlake.sources import raw

MODEL_COLUMNS = (
    "order_number", "quantity_ordered", "price_each", "product_code", "sales",
    "order_date", "status", "product_line", "msrp", "customer_name", "phone",
    "address_line1", "address_line2", "city", "state", "postal_code", "country",
    "territory", "deal_size",
)

# Model column <- customer column.
CUSTOMER_FIELDS = (
    ("customer_name", "customerName"), ("phone", "phone"), ("address_line1", "addressLine1"),
    ("address_line2", "addressLine2"), ("city", "city"), ("state", "state"),
    ("postal_code", "postalCode"), ("country", "country"), ("territory", "territory"),
)


def weighted_model(
    tables: dict[str, DataFrame],
    status_from: str = "order",
    line_key: str = "orderLineID",
) -> DataFrame:
    """The model with a ``_copies`` weight instead of repeated rows.

    ``status_from='order'`` takes ``status`` from the order row (the current
    model); ``'status'`` takes it from the matched status row (the model as it
    was before the status member reached order events).
    """
    if status_from not in ("order", "status"):
        raise ValueError("status_from must be 'order' or 'status'")
    orders = tables[raw.ORDER.name].select(
        F.col("orderID").alias("o_id"), F.col("customerID").alias("o_customer"),
        F.col("orderDate").alias("o_date"), *([F.col("status").alias("o_status")] if status_from == "order" else []),
    )
    if status_from == "order":
        weights = key_counts(tables[raw.ORDER_STATUS.name], ["orderID"])
        joined = orders.join(weights, orders.o_id == weights.orderID, "inner").drop("orderID")
        status_col = F.col("o_status")
    else:
        weights = key_counts(tables[raw.ORDER_STATUS.name], ["orderID", "status"])
        weights = weights.withColumnRenamed("status", "s_status")
        joined = orders.join(weights, orders.o_id == weights.orderID, "inner").drop("orderID")
        status_col = F.col("s_status")

    lines = tables[raw.ORDER_LINE.name].select(
        F.col(line_key).alias("l_order"), F.col("productID").alias("l_product"),
        F.col("quantityOrdered").alias("quantity_ordered"), F.col("priceEach").alias("price_each"),
        F.col("sales"), F.col("dealSize").alias("deal_size"),
    )
    joined = joined.join(lines, joined.o_id == lines.l_order, "left")

    products = tables[raw.PRODUCT.name].where(F.col("productID").isNotNull()).select(
        F.col("productID").alias("p_id"), F.col("productCode").alias("product_code"),
        F.col("productLine").alias("product_line"), F.col("msrp"),
    )
    joined = joined.join(products, joined.l_product == products.p_id, "left")

    customers = tables[raw.CUSTOMER.name].where(F.col("customerID").isNotNull()).select(
        F.col("customerID").alias("c_id"), *[F.col(src).alias(dst) for dst, src in CUSTOMER_FIELDS]
    )
    joined = joined.join(customers, joined.o_customer == customers.c_id, "left")

    return joined.select(
        F.col("o_id").alias("order_number"),
        "quantity_ordered", "price_each", "product_code", "sales",
        epoch_millis_to_timestamp("o_date").alias("order_date"),
        status_col.alias("status"),
        "product_line", "msrp",
        *[dst for dst, _ in CUSTOMER_FIELDS],
        "deal_size",
        WEIGHT,
    )


def order_model(tables: dict[str, DataFrame], status_from: str = "order", **kw) -> DataFrame:
    """The model, one row per matching combination (weights expanded)."""
    return expand(weighted_model(tables, status_from, **kw)).select(*MODEL_COLUMNS)


# --- jobs -------------------------------------------------------------------


def _build_and_store(spark: SparkSession, data_dir: str, status_from: str, job: str) -> DataFrame:
    from orderlake.sources.catalog import Catalog

    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, job)
    model = order_model(catalog.tables(), status_from)
    catalog.write("model", model)
    return catalog.read("model")


def order_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order model (status from the order table) from the raw tables
    of ``data_dir`` and publish it as the catalog's ``model`` table, replacing
    any earlier model in one step; returns the published model."""
    return _build_and_store(spark, data_dir, "order", "order-model")


def order_model_legacy_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pre-migration model: same joins, status from the matched status row."""
    return _build_and_store(spark, data_dir, "status", "order-model-legacy")


# Reference statement of the model in plain SQL (DuckDB dialect over views
# named like the raw tables), used by the tests to check the Spark plan.
ORDER_MODEL_SQL = """
SELECT o.orderID AS order_number, l.quantityOrdered AS quantity_ordered,
       l.priceEach AS price_each, p.productCode AS product_code, l.sales AS sales,
       make_timestamp((o.orderDate // 1000) * 1000000) AS order_date,
       o.status AS status, p.productLine AS product_line, p.msrp AS msrp,
       c.customerName AS customer_name, c.phone AS phone,
       c.addressLine1 AS address_line1, c.addressLine2 AS address_line2,
       c.city AS city, c.state AS state, c.postalCode AS postal_code,
       c.country AS country, c.territory AS territory, l.dealSize AS deal_size
FROM raw_order o
JOIN raw_orderstatus s ON o.orderID = s.orderID
LEFT JOIN raw_customer c ON o.customerID = c.customerID
LEFT JOIN raw_orderline l ON o.orderID = l.orderLineID
LEFT JOIN raw_product p ON l.productID = p.productID
"""

ORDER_MODEL_LEGACY_STATUS_SQL = ORDER_MODEL_SQL.replace("o.status AS status", "s.status AS status")
