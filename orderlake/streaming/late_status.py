"""Repair of order events from a status that may arrive later than they do.

Order events sent with a null status and status events are two streams.  Each
waits for the other in streaming state, joined on the order's id and at most a
day apart.  Watermarks let go of events that can no longer meet a partner, so
the state holds about three days, however long the streams run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json import member_text, null_status_marker, to_record_json
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog
from orderlake.sources.topics import decodable, stream_log, with_payload
from orderlake.streaming.ingest import FILES_PER_BATCH
from orderlake.streaming.recovery import RECOVERY_TOPIC, append_to_topic
from orderlake.streaming.runner import batch_tag, run_available

# Longest time between an order event and a status that repairs it, and how far
# behind the newest event of its stream an event may arrive.
WITHIN = "24 hours"
LATENESS = "48 hours"

REPAIRS_TABLE = "late_status_repairs"
REPAIRS = (
    "partition int, offset bigint, order_id string, customer_id string, order_date bigint, status string, "
    "status_partition int, status_offset bigint"
)


def late_status_repairs(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Each order event with a null status, with every status event of the same
    order that is near enough in time, plus the event's ``key``.

    Both are broker logs, as streams or tables.  Payloads that are no JSON
    object, and ids or statuses that are missing or null, match nothing.
    """
    broken = with_payload(orders.where((F.col("topic") == raw.ORDER.topic) & null_status_marker(F.col("value").cast("string"))))
    broken = broken.where(decodable(broken)).select(
        "partition", "offset", F.col("key_text").alias("key"), member_text("parsed", "orderID").alias("order_id"),
        member_text("parsed", "customerID").alias("customer_id"),
        F.try_variant_get("parsed", "$.orderDate", "bigint").alias("order_date"), F.col("timestamp").alias("ordered_at"),
    ).where("order_id IS NOT NULL").withWatermark("ordered_at", LATENESS)
    known = with_payload(statuses.where(F.col("topic") == raw.ORDER_STATUS.topic))
    known = known.where(decodable(known)).select(
        member_text("parsed", "orderID").alias("status_id"), member_text("parsed", "status").alias("status"),
        F.col("partition").alias("status_partition"), F.col("offset").alias("status_offset"), F.col("timestamp").alias("known_at"),
    ).where("status_id IS NOT NULL AND status IS NOT NULL").withWatermark("known_at", LATENESS)
    near = F.expr(f"known_at BETWEEN ordered_at - INTERVAL {WITHIN} AND ordered_at + INTERVAL {WITHIN}")
    return broken.join(known, (F.col("order_id") == F.col("status_id")) & near).drop("status_id", "ordered_at", "known_at")


def repair_stream(spark: SparkSession, log: str, catalog: Catalog, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
    """Run the repair over all available records of ``log``; with the same
    checkpoint, a later run continues.  Each micro-batch is written once, then
    recorded as repairs and appended to the recovery topic as order events."""
    repairs = late_status_repairs(stream_log(spark, log, files_per_batch), stream_log(spark, log, files_per_batch))
    tag = batch_tag(checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if catalog.committed(f"topic {tag}:{batch_id}"):
            return
        folder = f"{catalog.root}/late-status/{tag}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        rows = spark.read.schema(batch.schema).parquet(folder)
        if rows.isEmpty():
            return
        if not catalog.committed(f"repairs {tag}:{batch_id}"):
            catalog.add_batches({REPAIRS_TABLE: (folder, rows.drop("key").schema)}, key=f"repairs {tag}:{batch_id}")
        events = rows.select(
            "key", "partition", F.col("offset").alias("_src_offset"), F.col("status_offset").alias("_s_offset"),
            F.col("status_partition").alias("_s_partition"),
            to_record_json(F.col("order_id").alias("orderID"), F.col("customer_id").alias("customerID"), F.col("order_date").alias("orderDate"), F.col("status")).alias("value"),
        )
        append_to_topic(catalog, RECOVERY_TOPIC, RECOVERY_TOPIC, events, f"topic {tag}:{batch_id}")

    run_available(repairs, sink, checkpoint)


def stream_repair_late_status_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Order events sent with a null status and the status events that repair
    them, whichever arrived first; one row for each pair."""
    prepare(spark)
    catalog = Catalog.for_data_folder(spark, data_dir, "repair-late-status", work_dir)
    catalog.create_table(REPAIRS_TABLE, spark.createDataFrame([], REPAIRS).schema)
    repair_stream(spark, f"{data_dir.rstrip('/')}/{raw.TOPIC_LOG}.parquet", catalog, f"{catalog.root}/checkpoints/late-status")
    return catalog.read(REPAIRS_TABLE).select(*spark.createDataFrame([], REPAIRS).columns)


STREAM_REPAIR_LATE_STATUS_SQL = """
WITH j AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM topic_log),
     o AS (SELECT *, json_extract_string(v, '$.orderID') AS id FROM j
           WHERE topic = 'OrderEventStream' AND json_type(v) = 'OBJECT' AND contains(v, '"status":null')),
     s AS (SELECT *, json_extract_string(v, '$.orderID') AS id, json_extract_string(v, '$.status') AS status FROM j
           WHERE topic = 'OrderStatusEventStream' AND json_type(v) = 'OBJECT')
SELECT o."partition", o."offset", o.id AS order_id, json_extract_string(o.v, '$.customerID') AS customer_id,
       TRY_CAST(json_extract(o.v, '$.orderDate') AS BIGINT) AS order_date, s.status,
       s."partition" AS status_partition, s."offset" AS status_offset
FROM o JOIN s ON o.id = s.id AND s.status IS NOT NULL
 AND s."timestamp" BETWEEN o."timestamp" - INTERVAL 24 HOURS AND o."timestamp" + INTERVAL 24 HOURS
"""
