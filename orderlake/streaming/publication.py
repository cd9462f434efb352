"""Publication of a staged recovery topic as clean order events.

A replay stages one record for each order event and status row, some of them
twice and some unusable.  Of each order, the event with its latest status goes
back to the order topic; records that can't be used are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json import is_json_object, member_text, parse_payload, to_record_json
from orderlake.plans.histories import RECOVERY_LOG
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog
from orderlake.sources.topics import decodable, read_log, with_payload
from orderlake.streaming.recovery import LOG_TABLE, append_to_topic

QUARANTINE_TABLE = "recovery_quarantine"
PUBLISHED_ORDERS = "recovered_orders"
COLUMNS = ("partition", "order_id", "customer_id", "order_date", "status")
KNOWN_STATUS = ("order_id", "status", "status_partition", "status_offset")


def checked_records(staged: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every staged record with what it says and whether it is ``usable``: it
    names a landed status row exactly and carries an order event as text."""
    recs = with_payload(staged)
    event = F.try_variant_get("parsed", "$.value", "variant")
    read = recs.select(
        *staged.columns, decodable(recs).alias("readable"), member_text("parsed", "orderID").alias("order_id"), member_text("parsed", "status").alias("status"),
        F.try_variant_get("parsed", "$.partition", "int").alias("status_partition"), F.try_variant_get("parsed", "$.offset", "bigint").alias("status_offset"),
        F.when(F.schema_of_variant(event) == "STRING", member_text("parsed", "value")).alias("event_text"),
    ).withColumn("event", parse_payload("event_text"))
    known = statuses.select("orderID", "status", "partition", "offset").distinct().toDF(*KNOWN_STATUS).withColumn("known", F.lit(True))
    usable = F.col("readable") & F.col("known").isNotNull() & is_json_object("event_text", "event")
    return read.join(known, list(KNOWN_STATUS), "left").withColumn("usable", usable)


def corrected_events(checked: DataFrame) -> DataFrame:
    """One order event for each recovery partition and order, with the latest
    status that a usable record gives it."""
    latest = F.max_by(
        F.struct(member_text("event", "customerID").alias("customer_id"), F.try_variant_get("event", "$.orderDate", "bigint").alias("order_date"), "status"),
        F.struct("status_offset", "status_partition", "offset"),
    )
    return checked.where("usable").groupBy("partition", "order_id").agg(latest.alias("event")).select("partition", "order_id", "event.*")


def publish_recovery(catalog: Catalog, staged: DataFrame, statuses: DataFrame) -> DataFrame:
    """Publish the orders of a staged topic that no earlier run published, and
    return all that were.

    What a run publishes is recorded first; a run that failed before it wrote to
    the topic is completed by the next."""
    checked = checked_records(staged, statuses)
    events = corrected_events(checked)
    catalog.create_table(PUBLISHED_ORDERS, events.withColumn("run", F.lit(0)).schema)

    def publish(run: int) -> None:
        rows = catalog.read(PUBLISHED_ORDERS).where(F.col("run") == run)
        append_to_topic(catalog, LOG_TABLE, raw.ORDER.topic, rows.select(
            F.col("order_id").alias("key"), "partition",
            to_record_json(F.col("order_id").alias("orderID"), F.col("customer_id").alias("customerID"), F.col("order_date").alias("orderDate"), F.col("status")).alias("value"),
            F.col("order_id").alias("_src_offset"), F.lit(0).alias("_s_offset"), F.lit(0).alias("_s_partition"),
        ), f"recovered orders:{run}")

    last = catalog.read(PUBLISHED_ORDERS).agg(F.max("run")).first()[0]
    if last is not None:
        publish(last)
    run = 0 if last is None else last + 1
    new = events.join(catalog.read(PUBLISHED_ORDERS).select("partition", "order_id"), ["partition", "order_id"], "left_anti")
    catalog.write(PUBLISHED_ORDERS, new.withColumn("run", F.lit(run)), mode="append")
    publish(run)
    catalog.write(QUARANTINE_TABLE, checked.where(~F.col("usable")).select(staged.columns))
    return catalog.read(PUBLISHED_ORDERS).select(*COLUMNS)


def publish_recovery_topic_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean the staged recovery log and publish one corrected event per order.
    With the same ``work_dir``, a later run adds only orders staged since."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "publish-recovery", work_dir)
    log_path = raw.table_path(data_dir, raw.TOPIC_LOG)
    if not catalog.exists(LOG_TABLE):
        catalog.add_batches({LOG_TABLE: (log_path, read_log(spark, log_path).schema)})
    return publish_recovery(catalog, read_log(spark, raw.table_path(data_dir, RECOVERY_LOG)), catalog.read(raw.ORDER_STATUS.name))


PUBLISH_RECOVERY_TOPIC_SQL = """
WITH r AS (SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM recovery_log),
     m AS (SELECT "partition", "offset", json_extract_string(v, '$.orderID') AS id, json_extract_string(v, '$.status') AS status,
                  TRY_CAST(json_extract(v, '$.partition') AS INT) AS sp, TRY_CAST(json_extract(v, '$.offset') AS BIGINT) AS so,
                  CASE WHEN json_type(v, '$.value') = 'VARCHAR' AND json_valid(json_extract_string(v, '$.value'))
                       THEN json_extract_string(v, '$.value') END AS e
           FROM r WHERE json_type(v) = 'OBJECT'),
     u AS (SELECT m.* FROM m WHERE json_type(e) = 'OBJECT' AND EXISTS (
             SELECT 1 FROM raw_orderstatus s WHERE s.orderID = m.id AND s.status = m.status AND s."partition" = sp AND s."offset" = so)),
     k AS (SELECT *, row_number() OVER (PARTITION BY "partition", id ORDER BY so DESC, sp DESC, "offset" DESC) AS n FROM u)
SELECT "partition", id AS order_id, json_extract_string(e, '$.customerID') AS customer_id,
       TRY_CAST(json_extract(e, '$.orderDate') AS BIGINT) AS order_date, status FROM k WHERE n = 1
"""
