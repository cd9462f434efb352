"""Repair order events broken by a bad producer release.

Order events are read from the broker log as a stream, matched to the status
table (a stream-static join: each micro-batch joins against the table as it
is, with no streaming state), and written to a recovery topic through
``foreachBatch``.  Every appended micro-batch gets broker-style offsets per
partition and is committed under its checkpoint's batch id, so a rerun or a
retried batch adds no records.

Two payload shapes are produced:

* ``wrapped`` — a JSON object with the event's ``orderID``, the original
  payload text as the string member ``value``, and the matched status row's
  ``status``, ``offset``, ``partition`` and ``table``; NULL members are left
  out.  Good for inspection, but not an order event.
* ``patched`` — the order's own ``orderID``, ``customerID`` and ``orderDate``
  with ``status`` set from the status row: an order event that can be
  published back to the order topic once a gate has checked it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json import member_text, null_status_marker, parse_payload, to_record_json
from orderlake.operators.numbering import number_within
from orderlake.plans.topics import INCIDENT_START
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog
from orderlake.sources.topics import read_commits, read_log, resume_positions, stream_log, with_payload
from orderlake.streaming.ingest import FILES_PER_BATCH, from_positions
from orderlake.streaming.runner import batch_tag, run_available

RECOVERY_TOPIC = "order-recovery"
STAGING_TOPIC = "OrderEventRecovery"
LOG_TABLE = "topic_log"
# Which staged records each run of a publication took.
PUBLISHED_TABLE = "published_ranges"
PUBLISHED_RANGE = "run int, partition int, from_offset bigint, to_offset bigint"


def _status_rows(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.col("orderID").isNotNull()).select(
        F.col("orderID").alias("_sid"), F.col("status").alias("s_status"),
        F.col("offset").alias("s_offset"), F.col("partition").alias("s_partition"),
        F.col("table").alias("s_table"),
    )


def match_statuses(order_events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Order events joined to every status row of their ``orderID`` (exact
    text); events whose id is missing, unreadable or unknown are dropped."""
    recs = with_payload(order_events).withColumn("orderID", member_text("parsed", "orderID"))
    return recs.join(_status_rows(statuses), F.col("orderID") == F.col("_sid"), "inner")


def wrapped(matched: DataFrame) -> DataFrame:
    return matched.select(
        F.col("key_text").alias("key"),
        to_record_json(
            F.col("orderID"), F.col("text").alias("value"), F.col("s_status").alias("status"),
            F.col("s_offset").alias("offset"), F.col("s_partition").alias("partition"),
            F.col("s_table").alias("table"),
        ).alias("value"),
        "partition", F.col("offset").alias("_src_offset"), F.col("s_partition").alias("_s_partition"),
        F.col("s_offset").alias("_s_offset"),
    )


def patched(matched: DataFrame) -> DataFrame:
    return matched.select(
        F.col("key_text").alias("key"),
        to_record_json(
            F.col("orderID"),
            F.try_variant_get("parsed", "$.customerID", "string").alias("customerID"),
            F.try_variant_get("parsed", "$.orderDate", "bigint").alias("orderDate"),
            F.col("s_status").alias("status"),
        ).alias("value"),
        "partition", F.col("offset").alias("_src_offset"), F.col("s_partition").alias("_s_partition"),
        F.col("s_offset").alias("_s_offset"),
    )


def append_to_topic(catalog: Catalog, table: str, topic: str, records: DataFrame, key: str) -> None:
    """Append ``(key, value, partition)`` records to a topic kept as a catalog
    table, numbering offsets per partition after the current end, in the
    order of the records' source positions.  Idempotent per ``key``."""
    if catalog.committed(key):
        return
    start = None
    if catalog.exists(table):
        start = (
            catalog.read(table).where(F.col("topic") == topic)
            .groupBy("partition").agg((F.max("offset") + 1).alias("_start"))
        )
    numbered = number_within(records, "partition", ["_src_offset", "_s_offset", "_s_partition"], start)
    out = numbered.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), F.col("partition").cast("int").alias("partition"), "offset",
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    catalog.write(table, out, mode="append", key=key)


def stage_stream(
    spark: SparkSession, log: str | DataFrame, statuses: DataFrame, catalog: Catalog, topic: str,
    shape, checkpoint: str, starts: DataFrame | None = None, marker_only: bool = False,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Stream order events, match statuses, and append ``shape`` records to ``topic``.

    ``log`` is a folder of Parquet files or a streaming DataFrame, such as a
    Kafka source."""
    stream = log if isinstance(log, DataFrame) else stream_log(spark, log, max_files_per_trigger)
    events = stream.where(F.col("topic") == raw.ORDER.topic)
    if starts is not None:
        events = from_positions(events, starts)
    if marker_only:
        events = events.where(null_status_marker(F.col("value").cast("string")))
    records = shape(match_statuses(events, statuses))
    tag = batch_tag(checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_to_topic(catalog, topic, topic, batch, f"{topic} {tag}:{batch_id}")

    run_available(records, sink, checkpoint)


def read_topic(catalog: Catalog, topic: str) -> DataFrame:
    if not catalog.exists(topic):
        return catalog.spark.createDataFrame([], "key string, value string")
    return catalog.read(topic).select(F.col("key").cast("string").alias("key"),
                                      F.col("value").cast("string").alias("value"))


def _setup(spark: SparkSession, data_dir: str, job: str, work_dir: str | None):
    prepare(spark)
    d = data_dir.rstrip("/")
    log_path = f"{d}/{raw.TOPIC_LOG}.parquet"
    catalog = Catalog.for_data_folder(spark, data_dir, job, work_dir)
    return log_path, catalog, catalog.read(raw.ORDER_STATUS.name)


def _incident_starts(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    commits = read_commits(spark, f"{data_dir.rstrip('/')}/{raw.OFFSET_COMMITS}.parquet")
    starts = resume_positions(read_log(spark, log_path), commits, raw.SINK_GROUP, INCIDENT_START)
    return starts.where(F.col("topic") == raw.ORDER.topic)


def repair_null_status_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Events sent with ``"status":null`` (text test), matched to their status
    rows and written as wrapped records to the recovery topic.  With the same
    ``work_dir`` a later run continues and adds only what is new."""
    log_path, catalog, statuses = _setup(spark, data_dir, "repair-null-status", work_dir)
    stage_stream(spark, log_path, statuses, catalog, RECOVERY_TOPIC, wrapped,
                 f"{catalog.root}/checkpoints/repair", marker_only=True)
    return read_topic(catalog, RECOVERY_TOPIC)


def recover_from_offset_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """All order events from the sink's position before the incident, with
    status rows attached, staged as wrapped records.  With the same ``work_dir``
    a later run continues and adds only what is new."""
    log_path, catalog, statuses = _setup(spark, data_dir, "recover-from-offset", work_dir)
    starts = _incident_starts(spark, data_dir, log_path)
    stage_stream(spark, log_path, statuses, catalog, STAGING_TOPIC, wrapped,
                 f"{catalog.root}/checkpoints/recover", starts=starts)
    return read_topic(catalog, STAGING_TOPIC)


def validate_and_republish(catalog: Catalog, staged_topic: str, target_table: str, target_topic: str,
                           key: str) -> DataFrame:
    """Gate everything staged, then publish it or nothing.

    The gate reads the whole staged topic before any write: it passes only if
    no staged event lacks a status.  If it passes, the staged records that no
    earlier run published are appended to ``target_topic`` in their source
    partitions.  Which ones these are is recorded under ``key`` first, so a run
    that failed in between is completed by the next, and nothing is published
    twice.  Returns per partition with staged events: staged, null_status,
    published, end_offset.
    """
    staged = catalog.read(staged_topic)
    checked = staged.select(
        "partition", "offset", "key", "value",
        member_text(parse_payload(F.col("value").cast("string")), "status").isNull().alias("_null"),
    )
    per = checked.groupBy("partition").agg(
        F.count(F.lit(1)).alias("staged"), F.count(F.when(F.col("_null"), True)).alias("null_status")
    )
    passed = per.where(F.col("null_status") > 0).isEmpty()
    if passed:
        _publish_new(catalog, staged, target_table, target_topic, key)
    ends = (
        catalog.read(target_table).where(F.col("topic") == target_topic)
        .groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    )
    return per.join(ends, "partition", "left").select(
        "partition", "staged", "null_status", F.lit(passed).alias("published"), "end_offset"
    )


def _publish_new(catalog: Catalog, staged: DataFrame, target_table: str, target_topic: str, key: str) -> None:
    """Append the staged records after the last recorded range.

    A range is one row for each staged partition: few rows, whatever was staged."""
    catalog.create_table(PUBLISHED_TABLE, catalog.spark.createDataFrame([], PUBLISHED_RANGE).schema)

    def publish(run: int) -> None:
        own = catalog.read(PUBLISHED_TABLE).where(F.col("run") == run).select(F.col("partition").alias("_p"), "from_offset", "to_offset")
        inside = (F.col("partition") == F.col("_p")) & (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("to_offset"))
        append_to_topic(catalog, target_table, target_topic, staged.join(F.broadcast(own), inside).select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "partition", F.col("offset").alias("_src_offset"),
            F.lit(0).cast("bigint").alias("_s_offset"), F.lit(0).alias("_s_partition"),
        ), f"{key}:{run}")

    last = catalog.read(PUBLISHED_TABLE).agg(F.max("run")).first()[0]
    if last is not None:
        publish(last)  # does nothing unless that run failed before it published
    run = 0 if last is None else last + 1
    known = catalog.read(PUBLISHED_TABLE).groupBy("partition").agg(F.max("to_offset").alias("from_offset"))
    new = staged.groupBy("partition").agg((F.max("offset") + 1).alias("to_offset")).join(known, "partition", "left").select(
        F.lit(run).alias("run"), "partition", F.coalesce("from_offset", F.lit(0)).cast("bigint").alias("from_offset"), "to_offset"
    ).where("to_offset > from_offset")
    if not new.isEmpty():
        catalog.write(PUBLISHED_TABLE, new, mode="append")
        publish(run)


def validate_and_republish_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage status-patched order events from the pre-incident position, gate
    on none lacking a status, and publish them to the order topic."""
    log_path, catalog, statuses = _setup(spark, data_dir, "validate-republish", work_dir)
    if not catalog.exists(LOG_TABLE):
        catalog.add_batches({LOG_TABLE: (log_path, read_log(spark, log_path).schema)})
    starts = _incident_starts(spark, data_dir, log_path)
    stage_stream(spark, log_path, statuses, catalog, STAGING_TOPIC, patched,
                 f"{catalog.root}/checkpoints/stage", starts=starts)
    if not catalog.exists(STAGING_TOPIC):
        return spark.createDataFrame(
            [], "partition int, staged bigint, null_status bigint, published boolean, end_offset bigint"
        )
    return validate_and_republish(catalog, STAGING_TOPIC, LOG_TABLE, raw.ORDER.topic,
                                  f"publish {batch_tag(catalog.root)}")


# --- reference SQL (DuckDB over views named like the tables) ----------------

def _matches_sql(where: str) -> str:
    return f"""
    e AS (SELECT l."partition", l."offset", decode(l.key) AS key, decode(l.value) AS text,
                 CASE WHEN json_valid(decode(l.value)) THEN decode(l.value) END AS j
          FROM topic_log l WHERE l.topic = 'OrderEventStream' AND {where}),
    m AS (SELECT e.*, json_extract_string(e.j, '$.orderID') AS orderID, s.status AS s_status,
                 s."offset" AS s_offset, s."partition" AS s_partition, s."table" AS s_table
          FROM e JOIN raw_orderstatus s ON json_extract_string(e.j, '$.orderID') = s.orderID)"""


_WRAPPED = """SELECT key, CAST(json_merge_patch('{}', json_object('orderID', orderID, 'value', text,
       'status', s_status, 'offset', s_offset, 'partition', s_partition, 'table', s_table)) AS VARCHAR) AS value FROM m"""

_INCIDENT_STARTS = """starts AS (
    SELECT b.topic, b."partition", greatest(coalesce(c."offset", b.log_start), b.log_start) AS start_offset, b.log_end
    FROM (SELECT topic, "partition", min("offset") AS log_start, max("offset") + 1 AS log_end FROM topic_log
          GROUP BY ALL) b
    LEFT JOIN (SELECT topic, "partition", arg_max("offset", (commit_time, "offset")) AS "offset" FROM offset_commits
               WHERE group_id = 'lake-sink-connector' AND commit_time <= TIMESTAMPTZ '2026-03-24 08:00:00+00'
               GROUP BY ALL) c USING (topic, "partition"))"""
_AFTER = ('l."offset" >= (SELECT s.start_offset FROM starts s WHERE s.topic = l.topic '
          'AND s."partition" = l."partition")')

REPAIR_NULL_STATUS_SQL = "WITH " + _matches_sql("contains(decode(l.value), '\"status\":null')") + " " + _WRAPPED
RECOVER_FROM_OFFSET_SQL = "WITH " + _INCIDENT_STARTS + "," + _matches_sql(_AFTER) + " " + _WRAPPED
VALIDATE_AND_REPUBLISH_SQL = "WITH " + _INCIDENT_STARTS + "," + _matches_sql(_AFTER) + """,
    p AS (SELECT "partition", count(*) AS staged, count(*) FILTER (WHERE s_status IS NULL) AS null_status
          FROM m GROUP BY ALL),
    g AS (SELECT sum(null_status) = 0 AS ok FROM p)
SELECT p."partition", p.staged, p.null_status, g.ok AS published,
       s.log_end + CASE WHEN g.ok THEN p.staged ELSE 0 END AS end_offset
FROM p, g, starts s WHERE s.topic = 'OrderEventStream' AND s."partition" = p."partition"
"""
