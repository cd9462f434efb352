"""Running counts over the broker log, kept current as records arrive.

Each monitor is a streaming aggregation whose state lives in its checkpoint
(a restart continues the counts).  After every micro-batch the complete
result replaces a catalog table in one commit, so readers always see a
consistent table.  Windows are whole UTC hours on the record's create time;
no watermark is set, so a late record still counts in its own window (the
state is one row per topic and hour, which stays small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json import has_member, member_is_null, member_text
from orderlake.session import new_run_dir, prepare
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog
from orderlake.sources.topics import decodable, stream_log, with_payload
from orderlake.streaming.runner import run_available

HOUR = "1 hour"


def status_event_counts(log: DataFrame) -> DataFrame:
    """Status events per status value (missing or JSON null is NULL)."""
    recs = with_payload(log.where(F.col("topic") == raw.ORDER_STATUS.topic))
    return recs.where(decodable(recs)).groupBy(member_text("parsed", "status").alias("status")).agg(
        F.count(F.lit(1)).alias("events")
    )


def records_per_hour(log: DataFrame) -> DataFrame:
    """Records, payload bytes and NULL values per topic and UTC hour."""
    return log.groupBy("topic", F.window("timestamp", HOUR).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count(F.when(F.col("value").isNull(), True)).alias("null_values"),
    ).select("topic", F.col("w.start").alias("window_start"), "records", "value_bytes", "null_values")


def null_status_rate_by_hour(log: DataFrame) -> DataFrame:
    """Per UTC hour: order events, those with a status member, those whose
    status is JSON null, and the share of the latter."""
    recs = with_payload(log.where(F.col("topic") == raw.ORDER.topic))
    recs = recs.where(decodable(recs))
    per = recs.groupBy(F.window("timestamp", HOUR).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(has_member("parsed", "status"), True)).alias("with_status_key"),
        F.count(F.when(member_is_null("parsed", "status"), True)).alias("null_status"),
    )
    return per.select(
        F.col("w.start").alias("window_start"), "events", "with_status_key", "null_status",
        F.when(F.col("with_status_key") > 0, F.col("null_status") / F.col("with_status_key")).alias("rate"),
    )


def run_monitor(
    spark: SparkSession, log: str | DataFrame, build, catalog: Catalog, table: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run ``build(stream)`` over the log, replacing ``table`` after each batch."""
    stream = build(log if isinstance(log, DataFrame) else stream_log(spark, log, max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        catalog.write(table, batch)

    run_available(stream, publish, checkpoint, output_mode="complete")
    return catalog.read(table)


def _monitor_job(build, table: str):
    def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
        prepare(spark)
        catalog = Catalog.create(spark, work_dir or new_run_dir(spark, table.replace("_", "-")), {})
        log_path = f"{data_dir.rstrip('/')}/{raw.TOPIC_LOG}.parquet"
        return run_monitor(spark, log_path, build, catalog, table, f"{catalog.root}/checkpoints/{table}")

    run.__name__ = f"{table}_job"
    run.__doc__ = f"Stream the retained log through ``{build.__name__}`` and return the final table; with the same ``work_dir`` a later run continues the counts."
    return run


stream_status_counts_job = _monitor_job(status_event_counts, "stream_status_counts")
stream_records_per_hour_job = _monitor_job(records_per_hour, "stream_records_per_hour")
null_status_rate_by_hour_job = _monitor_job(null_status_rate_by_hour, "null_status_rate_by_hour")

_OBJ = "json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT'"
STREAM_STATUS_COUNTS_SQL = f"""
SELECT json_extract_string(CASE WHEN json_valid(decode(value)) THEN decode(value) END, '$.status') AS status,
       count(*) AS events
FROM topic_log WHERE topic = 'OrderStatusEventStream' AND {_OBJ} GROUP BY 1
"""
STREAM_RECORDS_PER_HOUR_SQL = """
SELECT topic, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS records,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_log GROUP BY ALL
"""
NULL_STATUS_RATE_BY_HOUR_SQL = f"""
WITH r AS (SELECT "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
           FROM topic_log WHERE topic = 'OrderEventStream' AND {_OBJ}),
     g AS (SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS events,
                  count(*) FILTER (WHERE json_type(v, '$.status') IS NOT NULL) AS with_status_key,
                  count(*) FILTER (WHERE json_type(v, '$.status') = 'NULL') AS null_status
           FROM r GROUP BY 1)
SELECT *, CASE WHEN with_status_key > 0 THEN null_status / with_status_key END AS rate FROM g
"""
