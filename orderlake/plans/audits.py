"""Data-quality audits over the landed raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import prepare
from orderlake.sources.raw import RAW_TABLES, read_raw, read_table

# (check name, referring table, its reference column, target table, target key)
REFERENCE_CHECKS = (
    ("line_order", "raw_orderline", "orderLineID", "raw_order", "orderID"),
    ("line_product", "raw_orderline", "productID", "raw_product", "productID"),
    ("order_customer", "raw_order", "customerID", "raw_customer", "customerID"),
    ("status_order", "raw_orderstatus", "orderID", "raw_order", "orderID"),
)


def _reference_check(name: str, referring: DataFrame, ref: str, target: DataFrame, key: str) -> DataFrame:
    # Count rows per reference value first (map-side combined, so a hot value
    # shrinks to one row per task), then match distinct values to distinct keys.
    per_value = referring.groupBy(F.col(ref).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
    keys = target.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    matched = per_value.join(keys, per_value._ref == keys._key, "left")
    return matched.agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_key").isNull(), F.col("_n"))), F.lit(0)
        ).cast("bigint").alias("orphans"),
    )


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose reference matches nothing in the table it points to."""
    parts = [
        _reference_check(name, tables[src], ref, tables[dst], key)
        for name, src, ref, dst, key in REFERENCE_CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def orders_without_status(tables: dict[str, DataFrame]) -> DataFrame:
    """Orders with no status row (NULL order ids form one row)."""
    orders = tables["raw_order"].groupBy("orderID").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.when(
            (F.count("customerID") == F.count(F.lit(1))) & (F.min("customerID") == F.max("customerID")),
            F.min("customerID"),
        ).alias("customerID"),
    )
    with_status = tables["raw_orderstatus"].select(F.col("orderID").alias("_sid")).where("_sid IS NOT NULL").distinct()
    return orders.join(with_status, orders.orderID == with_status._sid, "left_anti")


def landed_duplicate_batches(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, positions landed more than once."""
    parts = []
    for t in RAW_TABLES:
        df = tables[t.name]
        cols = df.columns
        # One shuffle on the position: both groupings below are clustered by it.
        by_row = df.repartition("partition", "offset").groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        by_pos = by_row.groupBy("partition", "offset").agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        parts.append(by_pos.agg(
            F.lit(t.label).alias("label"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.when(F.col("_rows") > 1, True)).cast("bigint").alias("repeated_positions"),
        ))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))


def offset_high_water_marks(tables: dict[str, DataFrame]) -> DataFrame:
    """The last landed offset of each raw table in each partition."""
    parts = [
        tables[t.name].groupBy("partition").agg(F.max("offset").alias("max_offset"))
        .select(F.lit(t.label).alias("label"), "partition", "max_offset")
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def filter_populated(orders: DataFrame) -> DataFrame:
    """Orders that carry a status: not NULL and not the literal text 'NULL'."""
    return orders.where("status IS NOT NULL AND status <> 'NULL'")


def table_preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` arbitrary rows of a table for a quick look."""
    return df.limit(n)


# --- jobs -------------------------------------------------------------------


def orphan_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return orphan_references(read_raw(spark, data_dir))


def orders_without_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return orders_without_status(read_raw(spark, data_dir))


def landed_duplicate_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return landed_duplicate_batches(read_raw(spark, data_dir))


def offset_high_water_marks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return offset_high_water_marks(read_raw(spark, data_dir))


def filter_populated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return filter_populated(read_table(spark, data_dir, "raw_order"))


def table_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return table_preview(read_table(spark, data_dir, "raw_order"))


def _ref_sql(name, src, ref, dst, key):
    return (
        f"SELECT '{name}' AS check_name, count(*) AS rows, count(*) FILTER (WHERE r.{ref} IS NULL) AS null_refs, "
        f"count(*) FILTER (WHERE r.{ref} IS NOT NULL AND r.{ref} NOT IN "
        f"(SELECT {key} FROM {dst} WHERE {key} IS NOT NULL)) AS orphans FROM {src} r"
    )


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(_ref_sql(*c) for c in REFERENCE_CHECKS)
ORDERS_WITHOUT_STATUS_SQL = """
SELECT orderID, count(*) AS order_rows,
       CASE WHEN count(customerID) = count(*) AND min(customerID) = max(customerID)
            THEN min(customerID) END AS customerID
FROM raw_order o
WHERE NOT EXISTS (SELECT 1 FROM raw_orderstatus s WHERE s.orderID = o.orderID)
GROUP BY orderID
"""
LANDED_DUPLICATE_BATCHES_SQL = " UNION ALL ".join(
    f"SELECT '{t.label}' AS label, (SELECT count(*) FROM {t.name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t.name})) AS distinct_rows, "
    f"(SELECT count(*) FROM (SELECT 1 FROM {t.name} GROUP BY \"partition\", \"offset\" HAVING count(*) > 1)) "
    f"AS repeated_positions, "
    f"(SELECT count(*) FROM {t.name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t.name})) AS extra_rows"
    for t in RAW_TABLES
)
OFFSET_HIGH_WATER_MARKS_SQL = " UNION ALL ".join(
    f"SELECT '{t.label}' AS label, \"partition\", max(\"offset\") AS max_offset FROM {t.name} GROUP BY \"partition\""
    for t in RAW_TABLES
)
FILTER_POPULATED_SQL = "SELECT * FROM raw_order WHERE coalesce(status, 'NULL') <> 'NULL'"
