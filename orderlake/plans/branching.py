"""Write-audit-publish on branches of the table catalog.

Each job opens a fresh catalog whose ``main`` holds the raw tables of a data
folder (registered, not copied), changes tables on a branch, and reports what
main and the branch read afterwards.  Branch writes add Parquet batches that
only the branch lists, so main never sees unpublished rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans.dashboards import status_counts
from orderlake.plans.maintenance import backfill_status, run_backfill
from orderlake.plans.model import order_model
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.catalog import MAIN, BranchNotFound, Catalog, MergeConflict
from orderlake.sources.topics import committed_positions, decode_topic, read_commits, read_log

ORDER_COLUMNS = [n for n, _ in raw.ORDER.all_columns]


def _log(spark, data_dir):
    return read_log(spark, f"{data_dir.rstrip('/')}/{raw.TOPIC_LOG}.parquet")


def branch_read(catalog: Catalog, table: str, branches: list[str]) -> DataFrame:
    """Rows of ``table`` as read on each branch, tagged with the branch name;
    columns missing on one side read as NULL."""
    parts = [catalog.read(table, b).select(F.lit(b).alias("branch"), "*") for b in branches]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def multiset_difference_counts(left: DataFrame, right: DataFrame) -> tuple[DataFrame, list[str]]:
    """``(only_left, only_right)`` row counts of two tables compared as
    multisets over all columns, NULLs equal, in one shuffle keyed on whole
    rows.  A column that one side lacks is NULL there."""
    cols = sorted(set(left.columns) | set(right.columns))
    whole = lambda df: df.select("*", *[F.lit(None).alias(c) for c in cols if c not in df.columns])
    left, right = whole(left), whole(right)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("_nl"), F.sum("_r").alias("_nr"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("_nl") - F.col("_nr"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_main"),
        F.coalesce(F.sum(F.greatest(F.col("_nr") - F.col("_nl"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_branch"),
    ), cols


def branch_diff(catalog: Catalog, branch: str, base: str = MAIN) -> DataFrame:
    """Per table: rows only on ``base`` and rows only on ``branch`` (as
    multisets).  Tables whose version is identical on both are 0/0 without
    reading any data."""
    spark = catalog.spark
    names = sorted(set(catalog.list_tables(base)) | set(catalog.list_tables(branch)))
    parts = []
    for name in names:
        on_base = catalog.head(base).tables.get(name)
        on_branch = catalog.head(branch).tables.get(name)
        if on_base == on_branch:
            parts.append(spark.createDataFrame([(name, 0, 0)], "table_name string, only_main bigint, only_branch bigint"))
            continue
        left = catalog.read(name, base) if on_base else None
        right = catalog.read(name, branch) if on_branch else None
        if left is None or right is None:
            present = left if left is not None else right
            n = present.groupBy().count().withColumnRenamed("count", "_n")
            parts.append(n.select(
                F.lit(name).alias("table_name"),
                (F.col("_n") if left is not None else F.lit(0)).cast("bigint").alias("only_main"),
                (F.col("_n") if right is not None else F.lit(0)).cast("bigint").alias("only_branch"),
            ))
            continue
        counts, _ = multiset_difference_counts(left, right)
        parts.append(counts.select(F.lit(name).alias("table_name"), "only_main", "only_branch"))
    return reduce(DataFrame.unionByName, parts)


def table_presence(catalog: Catalog, table: str, branches: list[str]) -> DataFrame:
    """Whether ``table`` can be read on each branch, and its row count there."""
    parts = []
    for b in branches:
        if catalog.exists(table, b):
            parts.append(catalog.read(table, b).groupBy().count().select(
                F.lit(b).alias("branch"), F.lit(table).alias("table_name"),
                F.lit(True).alias("present"), F.col("count").cast("bigint").alias("rows"),
            ))
        else:
            parts.append(catalog.spark.createDataFrame(
                [(b, table, False, None)], "branch string, table_name string, present boolean, rows bigint"
            ))
    return reduce(DataFrame.unionByName, parts)


def migrate_on_branch(catalog: Catalog, branch: str = "migrate_status", target: str = MAIN) -> DataFrame:
    """Backfill order status on a branch, rebuild the model there, audit the
    model's status counts and merge into ``target`` only if no model row has
    a NULL status.  Returns the audit rows (read back from a stored table)."""
    catalog.create_branch(branch, target)
    run_backfill(catalog, branch)
    catalog.write("model", order_model(catalog.tables(branch)), branch)
    audit = catalog.read("model", branch).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    catalog.write("status_audit", audit, branch)
    stored = catalog.read("status_audit", branch)
    if stored.where(F.col("status").isNull()).isEmpty():
        catalog.merge(branch, target, only=[raw.ORDER.name, "model"])
    return stored


def schema_change_history(catalog: Catalog) -> DataFrame:
    """Versions at which a table's schema differs from its previous version
    on the same branch, with the schema before and after."""
    from pyspark.sql import Window

    hist = catalog.history().where(F.col("table_name").isNotNull())
    w = Window.partitionBy("branch", "table_name").orderBy("version")
    return (
        hist.withColumn("schema_before", F.lag("schema").over(w))
        .where(F.col("schema_before").isNotNull() & (F.col("schema_before") != F.col("schema")))
        .select("table_name", "branch", "version", "op", "schema_before", F.col("schema").alias("schema_after"))
    )


# --- jobs -------------------------------------------------------------------


def branch_read_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_order on main, then on branch ``b`` after a status backfill there."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "branch-read")
    catalog.create_branch("b")
    run_backfill(catalog, "b")
    return branch_read(catalog, raw.ORDER.name, [MAIN, "b"]).select("branch", *ORDER_COLUMNS)


def branch_discard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append topic records to raw_order on branch ``b``, discard ``b`` (twice,
    the second a no-op) and return raw_order as main reads it."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "branch-discard")
    catalog.create_branch("b")
    catalog.write(raw.ORDER.name, decode_topic(_log(spark, data_dir), raw.ORDER), "b", mode="append")
    catalog.drop_branch("b")
    catalog.drop_branch("b")
    try:
        catalog.read(raw.ORDER.name, "b")
    except BranchNotFound:
        pass
    else:
        raise AssertionError("a discarded branch must not be readable")
    return catalog.read(raw.ORDER.name).select(*ORDER_COLUMNS)


def branch_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "branch-diff")
    catalog.create_branch("b")
    run_backfill(catalog, "b")
    return branch_diff(catalog, "b")


def branch_merge_conflict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch ``a`` backfills raw_order, branch ``b`` appends records from the
    sink's committed positions; merging ``a`` publishes, merging ``b`` then
    conflicts and leaves main as it was."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "branch-merge")
    catalog.create_branch("a")
    catalog.create_branch("b")
    run_backfill(catalog, "a")
    log = _log(spark, data_dir)
    commits = read_commits(spark, f"{data_dir.rstrip('/')}/{raw.OFFSET_COMMITS}.parquet")
    starts = committed_positions(commits.where(F.col("group_id") == raw.SINK_GROUP)).select(
        "topic", "partition", F.col("offset").alias("_start")
    )
    after = log.join(F.broadcast(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("_start"))
    catalog.write(raw.ORDER.name, decode_topic(after.drop("_start"), raw.ORDER), "b", mode="append")
    rows = []
    for no, source in ((1, "a"), (2, "b")):
        try:
            catalog.merge(source)
            ok = True
        except MergeConflict:
            ok = False
        rows.append((no, source, ok, catalog.read(raw.ORDER.name).count()))
    return spark.createDataFrame(rows, "merge_no int, source string, succeeded boolean, main_rows bigint")


def table_drop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "table-drop")
    catalog.create_branch("b")
    catalog.drop_table(raw.PRODUCT.name, "b")
    catalog.drop_table(raw.PRODUCT.name, "b")
    return table_presence(catalog, raw.PRODUCT.name, [MAIN, "b"])


def migrate_on_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "migrate-on-branch")
    return migrate_on_branch(catalog)


BRANCH_READ_SQL = """
SELECT 'main' AS branch, orderID, customerID, orderDate, status, "offset", "partition", "table" FROM raw_order
UNION ALL
SELECT DISTINCT 'b', o.orderID, o.customerID, o.orderDate, s.status, o."offset", o."partition", o."table"
FROM raw_order o JOIN raw_orderstatus s ON o.orderID = s.orderID
"""
BRANCH_DISCARD_SQL = "SELECT * FROM raw_order"
TABLE_DROP_SQL = """
SELECT 'main' AS branch, 'raw_product' AS table_name, true AS present, (SELECT count(*) FROM raw_product) AS rows
UNION ALL SELECT 'b', 'raw_product', false, NULL
"""

_BACKFILL_CTE = (
    'WITH bf AS (SELECT DISTINCT o.orderID, o.customerID, o.orderDate, s.status, o."offset", o."partition", o."table" '
    "FROM raw_order o JOIN raw_orderstatus s ON o.orderID = s.orderID)"
)
BRANCH_DIFF_SQL = f"""
{_BACKFILL_CTE}
SELECT 'raw_order' AS table_name,
       (SELECT count(*) FROM (SELECT * FROM raw_order EXCEPT ALL SELECT * FROM bf)) AS only_main,
       (SELECT count(*) FROM (SELECT * FROM bf EXCEPT ALL SELECT * FROM raw_order)) AS only_branch
UNION ALL SELECT 'raw_orderstatus', 0, 0 UNION ALL SELECT 'raw_orderline', 0, 0
UNION ALL SELECT 'raw_product', 0, 0 UNION ALL SELECT 'raw_customer', 0, 0
"""
BRANCH_MERGE_CONFLICT_SQL = f"""
{_BACKFILL_CTE}
SELECT 1 AS merge_no, 'a' AS source, true AS succeeded, (SELECT count(*) FROM bf) AS main_rows
UNION ALL SELECT 2, 'b', false, (SELECT count(*) FROM bf)
"""


def _migrate_sql() -> str:
    from orderlake.plans.model import ORDER_MODEL_SQL

    model_sql = ORDER_MODEL_SQL.replace("FROM raw_order o", "FROM bf o")
    return f"{_BACKFILL_CTE} SELECT status, count(*) AS rows FROM ({model_sql}) GROUP BY status"


MIGRATE_ON_BRANCH_SQL = _migrate_sql()
