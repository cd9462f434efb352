"""Dashboard figures and data-quality counts over the order model.

All figures aggregate the weighted model (see ``plans.model``): a row that the
model repeats n times contributes n to row counts and n times its sales, so
the status multiplication is never materialised.  Every aggregate has a
map-side partial phase, so a hot customer, product or status is reduced
inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.weights import weighted_count, weighted_sum
from orderlake.plans.model import weighted_model
from orderlake.session import prepare
from orderlake.sources.raw import read_raw


def status_counts(tables: dict[str, DataFrame], status_from: str = "order") -> DataFrame:
    """Model rows per status, NULL a group of its own, values compared exactly."""
    return (
        weighted_model(tables, status_from)
        .groupBy("status")
        .agg(weighted_count().alias("rows"))
    )


def sales_by_product_line(tables: dict[str, DataFrame]) -> DataFrame:
    return (
        weighted_model(tables)
        .groupBy("product_line")
        .agg(
            weighted_count().alias("rows"),
            weighted_sum("quantity_ordered").cast("bigint").alias("quantity"),
            weighted_sum("sales").alias("sales"),
        )
    )


def sales_by_territory_country(tables: dict[str, DataFrame]) -> DataFrame:
    return (
        weighted_model(tables)
        .groupBy("territory", "country")
        .agg(
            F.countDistinct("order_number").alias("orders"),
            weighted_count().alias("rows"),
            weighted_sum("sales").alias("sales"),
        )
    )


def daily_order_volume(tables: dict[str, DataFrame]) -> DataFrame:
    return (
        weighted_model(tables)
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(
            F.countDistinct("order_number").alias("orders"),
            weighted_count().alias("rows"),
            weighted_sum("sales").alias("sales"),
        )
    )


def deal_size_mix(tables: dict[str, DataFrame]) -> DataFrame:
    grouped = (
        weighted_model(tables)
        .groupBy("deal_size")
        .agg(weighted_count().alias("rows"), weighted_sum("sales").alias("sales"))
    )
    # The window sees one row for each deal size, after the aggregation.
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy())
    return grouped.select("deal_size", "rows", "sales", share.alias("share"))


def _top(grouped: DataFrame, order: list, k: int) -> DataFrame:
    # orderBy + limit plans as a per-task top-k merged once (TakeOrderedAndProject),
    # so only k rows per task ever move; the rank window then sees k rows.
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_customers_by_sales(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    grouped = (
        weighted_model(tables)
        .where(F.col("customer_name").isNotNull())
        .groupBy("customer_name")
        .agg(weighted_sum("sales").alias("sales"), weighted_count().alias("rows"))
    )
    order = [F.col("sales").desc_nulls_last(), F.col("customer_name").asc()]
    return _top(grouped, order, k).select("rank", "customer_name", "sales", "rows")


def top_products_by_quantity(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    grouped = (
        weighted_model(tables)
        .where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(
            weighted_sum("quantity_ordered").cast("bigint").alias("quantity"),
            weighted_sum("sales").alias("sales"),
        )
    )
    order = [F.col("quantity").desc_nulls_last(), F.col("product_code").asc()]
    return _top(grouped, order, k).select("rank", "product_code", "quantity", "sales")


def model_overcount_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders the model repeats because they have several status rows.

    ``status_rows`` is the order's weight in the model (its status row count);
    ``line_sales`` is the plain sum over its landed lines, for comparison with
    the inflated ``model_sales``.
    """
    per_order = (
        weighted_model(tables)
        .groupBy("order_number")
        .agg(
            F.max("_copies").cast("bigint").alias("status_rows"),
            weighted_count().alias("model_rows"),
            weighted_sum("sales").alias("model_sales"),
        )
        .where(F.col("status_rows") > 1)
    )
    line_sales = (
        tables["raw_orderline"]
        .where(F.col("orderLineID").isNotNull())
        .groupBy(F.col("orderLineID").alias("_line_order"))
        .agg(F.sum("sales").alias("line_sales"))
    )
    return per_order.join(
        line_sales, per_order.order_number == line_sales._line_order, "left"
    ).select("order_number", "status_rows", "model_rows", "model_sales", "line_sales")


# --- jobs -------------------------------------------------------------------


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        prepare(spark)
        return fn(read_raw(spark, data_dir))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run ``{fn.__name__}`` over the raw tables of a data folder."
    return run


status_counts_job = _job(status_counts)
sales_by_product_line_job = _job(sales_by_product_line)
sales_by_territory_country_job = _job(sales_by_territory_country)
daily_order_volume_job = _job(daily_order_volume)
deal_size_mix_job = _job(deal_size_mix)
top_customers_by_sales_job = _job(top_customers_by_sales)
top_products_by_quantity_job = _job(top_products_by_quantity)
model_overcount_audit_job = _job(model_overcount_audit)


# Reference statements in DuckDB SQL over the model's own SQL statement.
def _over_model(select: str) -> str:
    from orderlake.plans.model import ORDER_MODEL_SQL

    return f"WITH m AS ({ORDER_MODEL_SQL}) {select}"


STATUS_COUNTS_SQL = _over_model("SELECT status, count(*) AS rows FROM m GROUP BY status")
SALES_BY_PRODUCT_LINE_SQL = _over_model(
    "SELECT product_line, count(*) AS rows, CAST(sum(quantity_ordered) AS BIGINT) AS quantity, "
    "sum(sales) AS sales FROM m GROUP BY product_line"
)
SALES_BY_TERRITORY_COUNTRY_SQL = _over_model(
    "SELECT territory, country, count(DISTINCT order_number) AS orders, count(*) AS rows, "
    "sum(sales) AS sales FROM m GROUP BY territory, country"
)
DAILY_ORDER_VOLUME_SQL = _over_model(
    "SELECT CAST(order_date AS DATE) AS day, count(DISTINCT order_number) AS orders, "
    "count(*) AS rows, sum(sales) AS sales FROM m GROUP BY 1"
)
DEAL_SIZE_MIX_SQL = _over_model(
    "SELECT deal_size, count(*) AS rows, sum(sales) AS sales, "
    "count(*) / sum(count(*)) OVER () AS share FROM m GROUP BY deal_size"
)
TOP_CUSTOMERS_BY_SALES_SQL = _over_model(
    "SELECT CAST(row_number() OVER (ORDER BY sum(sales) DESC NULLS LAST, customer_name) AS INT) AS rank, "
    "customer_name, sum(sales) AS sales, count(*) AS rows FROM m WHERE customer_name IS NOT NULL "
    "GROUP BY customer_name ORDER BY rank LIMIT 10"
)
TOP_PRODUCTS_BY_QUANTITY_SQL = _over_model(
    "SELECT CAST(row_number() OVER (ORDER BY sum(quantity_ordered) DESC NULLS LAST, product_code) AS INT) AS rank, "
    "product_code, CAST(sum(quantity_ordered) AS BIGINT) AS quantity, sum(sales) AS sales FROM m "
    "WHERE product_code IS NOT NULL GROUP BY product_code ORDER BY rank LIMIT 10"
)
MODEL_OVERCOUNT_AUDIT_SQL = _over_model(
    "SELECT m.order_number, s.n AS status_rows, count(*) AS model_rows, sum(m.sales) AS model_sales, "
    "(SELECT sum(l.sales) FROM raw_orderline l WHERE l.orderLineID = m.order_number) AS line_sales "
    "FROM m JOIN (SELECT orderID, count(*) AS n FROM raw_orderstatus GROUP BY orderID) s "
    "ON s.orderID = m.order_number WHERE s.n > 1 GROUP BY m.order_number, s.n"
)
