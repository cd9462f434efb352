"""Rewrites of the landed order table: append-deduplicate and status backfill.

Both replace ``raw_order`` through the catalog: the new rows are written as a
new batch first and a single commit switches readers over, so a failure
leaves the old table readable and intact.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.dashboards import status_counts
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.catalog import MAIN, Catalog
from orderlake.sources.raw import read_raw
from orderlake.sources.topics import decode_topic, read_log

log = logging.getLogger(__name__)

ORDER_COLUMNS = [n for n, _ in raw.ORDER.all_columns]
BACKFILL_COUNTS = "backfill-counts"
BACKFILL_COLUMNS = ["customerID", "offset", "orderDate", "orderID", "status", "table", "partition"]


def append_deduplicated(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct rows of old ∪ new over all columns (NULLs equal).

    Idempotent: appending the same rows again changes nothing, and copies
    already stored collapse too.  The shuffle is keyed on whole rows, which
    differ at least in their position, so it is evenly spread.
    """
    cols = list(old.columns)
    return old.select(*cols).unionByName(new.select(*cols)).distinct()


def backfill_status(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Orders with ``status`` taken from their status rows, one row per
    distinct (order row, status); orders without a status row disappear.

    Order rows are made distinct before the join, and the distinct statuses of
    an order are gathered in one row.  They are combined map-side, so an order
    with many status events shrinks early, and shuffled once, by the key of the
    join.  The joined rows are then already distinct, with no shuffle after it.
    """
    o = orders.where(F.col("orderID").isNotNull()).select(
        "customerID", "offset", "orderDate", "orderID", "table", "partition"
    ).distinct()
    # In a struct, since collect_set leaves out plain NULLs.
    s = statuses.where(F.col("orderID").isNotNull()).groupBy("orderID").agg(F.collect_set(F.struct("status")).alias("_statuses"))
    return o.join(s, "orderID").select("*", F.inline("_statuses")).select(*BACKFILL_COLUMNS)


def backfill_status_diff(tables: dict[str, DataFrame]) -> DataFrame:
    """Model rows per status before and after the backfill replaces raw_order."""
    after_tables = dict(tables)
    after_tables[raw.ORDER.name] = backfill_status(tables[raw.ORDER.name], tables[raw.ORDER_STATUS.name])
    before = status_counts(tables).select("status", F.col("rows").alias("b"), F.lit(0).cast("bigint").alias("a"))
    after = status_counts(after_tables).select("status", F.lit(0).cast("bigint").alias("b"), F.col("rows").alias("a"))
    return before.unionByName(after).groupBy("status").agg(
        F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after")
    )


def run_backfill(catalog: Catalog, branch: str = MAIN) -> tuple[int, int]:
    """Replace ``raw_order`` on ``branch`` with its status backfill; returns
    the row counts before and after and adds them to the Parquet
    folder ``BACKFILL_COUNTS`` below the catalog's root."""
    orders = catalog.read(raw.ORDER.name, branch)
    before = orders.count()
    catalog.write(raw.ORDER.name, backfill_status(orders, catalog.read(raw.ORDER_STATUS.name, branch)), branch)
    after = catalog.read(raw.ORDER.name, branch).count()
    log.info("backfill on %s: raw_order %d rows before, %d after", branch, before, after)
    counts = catalog.spark.range(1).select(F.lit(before).cast("bigint").alias("rows_before"), F.lit(after).cast("bigint").alias("rows_after"))
    counts.withColumn("branch", F.lit(branch)).write.mode("append").parquet(f"{catalog.root}/{BACKFILL_COUNTS}")
    return before, after


# --- jobs -------------------------------------------------------------------


def append_deduplicated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the order topic's records to the landed order table, storing the
    distinct union; returns the replaced table."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "append-deduplicated")
    new = decode_topic(read_log(spark, f"{data_dir.rstrip('/')}/{raw.TOPIC_LOG}.parquet"), raw.ORDER)
    catalog.write(raw.ORDER.name, append_deduplicated(catalog.read(raw.ORDER.name), new))
    return catalog.read(raw.ORDER.name)


def backfill_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the order table with statuses from the status table."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "backfill-status")
    run_backfill(catalog)
    return catalog.read(raw.ORDER.name).select(*BACKFILL_COLUMNS)


def backfill_status_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return backfill_status_diff(read_raw(spark, data_dir))


BACKFILL_STATUS_SQL = """
SELECT DISTINCT o.customerID, o."offset", o.orderDate, o.orderID, s.status, o."table", o."partition"
FROM raw_order o JOIN raw_orderstatus s ON o.orderID = s.orderID
"""

APPEND_DEDUPLICATED_SQL = """
WITH t AS (SELECT "partition", "offset", decode(value) AS v FROM topic_log WHERE topic = 'OrderEventStream'),
     j AS (SELECT "partition", "offset", CASE WHEN json_valid(v) THEN v END AS v FROM t),
     n AS (SELECT json_extract_string(v, '$.orderID') AS orderID,
                  json_extract_string(v, '$.customerID') AS customerID,
                  TRY_CAST(json_extract(v, '$.orderDate') AS BIGINT) AS orderDate,
                  json_extract_string(v, '$.status') AS status,
                  "offset", "partition", 'order' AS "table"
           FROM j WHERE json_type(v) = 'OBJECT')
SELECT DISTINCT * FROM (SELECT * FROM raw_order UNION ALL SELECT * FROM n)
"""


def _status_counts_sql(order_table: str) -> str:
    from orderlake.plans.model import ORDER_MODEL_SQL

    model_sql = ORDER_MODEL_SQL.replace("FROM raw_order o", f"FROM {order_table} o")
    return f"SELECT status, count(*) AS rows FROM ({model_sql}) GROUP BY status"


BACKFILL_STATUS_DIFF_SQL = f"""
WITH bf AS ({BACKFILL_STATUS_SQL}),
     b AS ({_status_counts_sql('raw_order')}),
     a AS ({_status_counts_sql('bf')})
SELECT coalesce(b.status, a.status) AS status, coalesce(b.rows, 0) AS rows_before, coalesce(a.rows, 0) AS rows_after
FROM b FULL OUTER JOIN a ON b.status IS NOT DISTINCT FROM a.status
"""
