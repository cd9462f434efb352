"""Reports over the broker log and consumer positions.

Payloads are decoded JVM-side (``try_parse_json``); every report groups by
record position or by topic partition with map-side partial aggregation, and
joins to the landed tables only through small per-partition summaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.json import decode_columns, has_member, member_is_null, member_text, null_status_marker
from orderlake.operators.scan import prior_max
from orderlake.session import new_run_dir, prepare
from orderlake.sources import raw
from orderlake.sources.catalog import Catalog
from orderlake.sources.raw import RAW_TABLES, read_raw, read_table
from orderlake.sources.topics import (
    committed_positions, decodable, decode_topic, log_bounds, read_commits, read_log, with_payload,
)

ORDER_TOPIC = raw.ORDER.topic
STATUS_TOPIC = raw.ORDER_STATUS.topic
# A record is late when its create time is this far behind what its
# partition had already seen.
LATE_AFTER_MS = 3_600_000
# Point in time used to reset consumer positions before a replay: the start
# of the bad producer release.
INCIDENT_START = "2026-03-24 08:00:00"


def topic_scan_multi(log: DataFrame, topics: list[str]) -> DataFrame:
    """Records of several topics with key and value as text, nothing parsed."""
    return log.where(F.col("topic").isin(topics)).select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def _landed_marks(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        tables[t.name].groupBy("partition").agg((F.max("offset") + 1).alias("landed_next"))
        .withColumn("topic", F.lit(t.topic))
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def topic_lag(log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per topic partition: retained range, next unlanded offset, records
    still pending and whether retention already dropped unlanded records."""
    marks = F.broadcast(_landed_marks(tables))  # one row for each topic partition
    joined = log.select("topic", "partition", "offset").join(marks, ["topic", "partition"], "left")
    per = joined.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"),
        (F.max("offset") + 1).alias("log_end"),
        F.first("landed_next", ignorenulls=True).alias("landed_next"),
        F.count(F.when(F.col("landed_next").isNull() | (F.col("offset") >= F.col("landed_next")), True))
        .cast("bigint").alias("pending"),
    )
    return per.withColumn(
        "gap", F.coalesce(F.col("landed_next") < F.col("log_start"), F.lit(False))
    )


def consumer_group_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    latest = committed_positions(commits)
    ends = log_bounds(log).select("topic", "partition", "log_end")
    return latest.join(ends, ["topic", "partition"], "left").select(
        "group_id", "topic", "partition", F.col("offset").alias("committed"), "committed_at",
        "log_end", (F.col("log_end") - F.col("offset")).alias("lag"),
    )


def commit_positions_as_of(commits: DataFrame, as_of: str = INCIDENT_START) -> DataFrame:
    return committed_positions(commits, as_of)


def fulfilment_latency(log: DataFrame) -> DataFrame:
    """Hours from an order's first PLACED to its first DELIVERED status record."""
    recs = with_payload(log.where(F.col("topic") == STATUS_TOPIC))
    recs = recs.where(decodable(recs)).select(
        member_text("parsed", "orderID").alias("orderID"),
        member_text("parsed", "status").alias("status"),
        "timestamp",
    )
    per = recs.where(F.col("orderID").isNotNull()).groupBy("orderID").agg(
        F.min(F.when(F.col("status") == "PLACED", F.col("timestamp"))).alias("placed_at"),
        F.min(F.when(F.col("status") == "DELIVERED", F.col("timestamp"))).alias("delivered_at"),
    )
    per = per.where(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull())
    micros = F.unix_micros("delivered_at") - F.unix_micros("placed_at")
    return per.withColumn("hours", micros / F.lit(3_600_000_000.0))


def null_marker_audit(log: DataFrame) -> DataFrame:
    """How the substring test for a null status compares with parsing."""
    recs = with_payload(log.where(F.col("topic") == ORDER_TOPIC))
    parsed_null = ~has_member("parsed", "status") | member_is_null("parsed", "status")
    return recs.groupBy(
        null_status_marker("text").alias("marker"), parsed_null.alias("parsed_null")
    ).agg(F.count(F.lit(1)).alias("records"))


def member_first_seen(log: DataFrame) -> DataFrame:
    """First position of each top-level JSON member per topic partition."""
    recs = with_payload(log)
    recs = recs.where(decodable(recs))
    members = recs.select(
        "topic", "partition", "offset", "timestamp",
        F.explode(F.array_distinct(F.json_object_keys("text"))).alias("member"),
    )
    per = members.groupBy("topic", "partition", "member").agg(
        F.min_by(F.struct("offset", "timestamp"), F.col("offset")).alias("_first"),
        F.count(F.lit(1)).alias("records_with"),
    )
    return per.select(
        "topic", "partition", "member", F.col("_first.offset").alias("first_offset"),
        F.col("_first.timestamp").alias("first_timestamp"), "records_with",
    )


def _id_member() -> F.Column:
    return reduce(
        lambda acc, t: acc.when(F.col("topic") == t.topic, member_text("parsed", t.id_member)),
        RAW_TABLES[1:],
        F.when(F.col("topic") == RAW_TABLES[0].topic, member_text("parsed", RAW_TABLES[0].id_member)),
    )


def quarantine_reasons(log: DataFrame) -> DataFrame:
    """Every record with ``reason``: NULL when it can be landed, else the first
    failed check of null_value, invalid_json (not a JSON object), missing_id."""
    recs = with_payload(log)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~decodable(recs), "invalid_json")
        .when(_id_member().isNull(), "missing_id")
    )
    return recs.withColumn("reason", reason)


def malformed_payload_quarantine(log: DataFrame) -> DataFrame:
    checked = quarantine_reasons(log)
    return checked.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason",
        F.col("key_text").alias("key"), F.col("text").alias("value"),
    )


def quarantine_and_land(catalog: Catalog, log: DataFrame) -> DataFrame:
    """Write the failing records of ``log`` to the ``quarantine`` table, which
    is returned, and land the others in the raw tables."""
    from orderlake.streaming.ingest import Lander

    catalog.write("quarantine", malformed_payload_quarantine(log))
    passing = quarantine_reasons(log).where("reason IS NULL").select(log.columns)
    Lander(catalog, f"{catalog.root}/quarantine").land(passing, 0, "passed quarantine")
    return catalog.read("quarantine")


def late_record_report(log: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records whose create time is more than ``late_after_ms`` behind the
    largest create time already seen earlier in their partition."""
    recs = log.select("topic", "partition", "offset", "timestamp")
    with_prior = prior_max(recs, ["topic", "partition"], "offset", "timestamp", "_seen")
    lateness = (F.unix_micros("_seen") - F.unix_micros("timestamp")) / F.lit(1000)
    return with_prior.select(
        "topic", "partition", "offset", "timestamp", F.floor(lateness).cast("bigint").alias("lateness_ms")
    ).where(F.col("lateness_ms") > late_after_ms)


def producer_retry_duplicates(log: DataFrame) -> DataFrame:
    """Identical (topic, key, value) sent at several offsets."""
    per = log.where(F.col("value").isNotNull()).groupBy("topic", "key", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("offset", "partition")).alias("_first"),
    )
    return per.where(F.col("copies") > 1).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "copies", F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
    )


def landed_topic_reconcile(log: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Positions where landed rows and retained records disagree.

    One join on the position compares all topics, so every record is decoded
    once.  Records that can't be decoded take part in it: rows at their
    positions are not missing from the log.
    """
    position = ["topic", "partition", "offset"]
    types = dict(column for t in RAW_TABLES for column in t.columns)
    topics_with = {n: [t.topic for t in RAW_TABLES if n in dict(t.columns)] for n in types}
    log = log.where(F.col("topic").isin([t.topic for t in RAW_TABLES]))
    landed = reduce(DataFrame.unionByName, [
        tables[t.name].select(F.lit(t.topic).alias("topic"), "partition", "offset", *[
            (F.col(n) if t.topic in topics_with[n] else F.lit(None).cast(kind)).alias(n) for n, kind in types.items()
        ]) for t in RAW_TABLES
    ])
    starts = log.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"))
    ends = landed.groupBy("topic", "partition").agg(F.max("offset").alias("_hi"))
    # One row for each topic partition.
    bounds = F.broadcast(starts.join(ends, ["topic", "partition"]))
    overlap = lambda rows: rows.join(bounds, ["topic", "partition"]).where("offset BETWEEN _lo AND _hi")

    recs = with_payload(overlap(log))
    members = zip(types, decode_columns("parsed", list(types.items())))
    sent = recs.select(*position, decodable(recs).alias("_decodable"), F.struct(*[
        F.when(F.col("topic").isin(topics_with[n]), value).alias(n) for n, value in members
    ]).alias("_sent"))
    rows = overlap(landed).select(*position, F.struct(*types).alias("_landed")).distinct()
    issue = (
        F.when(F.col("_decodable").isNull(), "not_in_log")
        .when(F.col("_decodable") & F.col("_landed").isNull(), "missing")
        .when(F.col("_decodable") & ~F.col("_sent").eqNullSafe(F.col("_landed")), "differs")
    )
    return sent.join(rows, position, "full_outer").select(*position, issue.alias("issue")).where("issue IS NOT NULL").distinct()


def incident_recovery_coverage(log: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per partition: order events sent with a JSON-null status and how many
    of them a status row can repair."""
    recs = with_payload(log.where(F.col("topic") == ORDER_TOPIC))
    nulls = recs.where(decodable(recs) & member_is_null("parsed", "status")).select(
        "partition", "offset", member_text("parsed", "orderID").alias("orderID")
    )
    known = statuses.where(F.col("orderID").isNotNull() & F.col("status").isNotNull()).select(
        F.col("orderID").alias("_known")
    ).distinct()
    flagged = nulls.join(known, nulls.orderID == known._known, "left")
    per = flagged.groupBy("partition").agg(
        F.count(F.lit(1)).alias("null_events"),
        F.count("_known").alias("repairable"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return per.select(
        "partition", "null_events", "repairable",
        (F.col("null_events") - F.col("repairable")).alias("unrepairable"), "first_offset", "last_offset",
    )


# --- jobs -------------------------------------------------------------------


def _log(spark, data_dir):
    return read_log(spark, f"{data_dir.rstrip('/')}/{raw.TOPIC_LOG}.parquet")


def _commits(spark, data_dir):
    return read_commits(spark, f"{data_dir.rstrip('/')}/{raw.OFFSET_COMMITS}.parquet")


def topic_scan_multi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records of the order, order line and product topics."""
    prepare(spark)
    return topic_scan_multi(_log(spark, data_dir), [ORDER_TOPIC, raw.ORDER_LINE.topic, raw.PRODUCT.topic])


def topic_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return topic_lag(_log(spark, data_dir), read_raw(spark, data_dir))


def consumer_group_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return consumer_group_lag(_commits(spark, data_dir), _log(spark, data_dir))


def commit_positions_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return commit_positions_as_of(_commits(spark, data_dir))


def fulfilment_latency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return fulfilment_latency(_log(spark, data_dir))


def null_marker_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return null_marker_audit(_log(spark, data_dir))


def member_first_seen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return member_first_seen(_log(spark, data_dir))


def malformed_payload_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every record before ingest.  Failing records are written to a
    ``quarantine`` table and returned, the others are landed in raw tables
    beside it."""
    prepare(spark)
    return quarantine_and_land(Catalog.create(spark, new_run_dir(spark, "quarantine"), {}), _log(spark, data_dir))


def late_record_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return late_record_report(_log(spark, data_dir))


def producer_retry_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return producer_retry_duplicates(_log(spark, data_dir))


def landed_topic_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return landed_topic_reconcile(_log(spark, data_dir), read_raw(spark, data_dir))


def incident_recovery_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return incident_recovery_coverage(_log(spark, data_dir), read_table(spark, data_dir, "raw_orderstatus"))


# --- reference SQL (DuckDB over views named like the tables) ----------------

TOPIC_SCAN_MULTI_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS value
FROM topic_log WHERE topic IN ('OrderEventStream', 'OrderLineEventStream', 'ProductEventStream')
"""
TOPIC_LAG_SQL = """
WITH m AS (""" + " UNION ALL ".join(
    f"SELECT '{t.topic}' AS topic, \"partition\", max(\"offset\") + 1 AS landed_next FROM {t.name} GROUP BY \"partition\""
    for t in RAW_TABLES
) + """)
SELECT l.topic, l."partition", min(l."offset") AS log_start, max(l."offset") + 1 AS log_end,
       any_value(m.landed_next) AS landed_next,
       count(*) FILTER (WHERE m.landed_next IS NULL OR l."offset" >= m.landed_next) AS pending,
       coalesce(any_value(m.landed_next) < min(l."offset"), false) AS gap
FROM topic_log l LEFT JOIN m ON l.topic = m.topic AND l."partition" = m."partition"
GROUP BY l.topic, l."partition"
"""
CONSUMER_GROUP_LAG_SQL = """
WITH c AS (SELECT group_id, topic, "partition",
                  arg_max("offset", (commit_time, "offset")) AS committed, max(commit_time) AS committed_at
           FROM offset_commits GROUP BY ALL),
     e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM topic_log GROUP BY ALL)
SELECT c.group_id, c.topic, c."partition", c.committed, c.committed_at, e.log_end, e.log_end - c.committed AS lag
FROM c LEFT JOIN e USING (topic, "partition")
"""
COMMIT_POSITIONS_AS_OF_SQL = """
SELECT group_id, topic, "partition", arg_max("offset", (commit_time, "offset")) AS "offset",
       max(commit_time) AS committed_at
FROM offset_commits WHERE commit_time <= TIMESTAMPTZ '2026-03-24 08:00:00+00' GROUP BY ALL
"""
FULFILMENT_LATENCY_SQL = """
WITH t AS (SELECT decode(value) AS v, "timestamp" AS ts FROM topic_log WHERE topic = 'OrderStatusEventStream'),
     j AS (SELECT CASE WHEN json_valid(v) THEN v END AS v, ts FROM t),
     r AS (SELECT json_extract_string(v, '$.orderID') AS orderID, json_extract_string(v, '$.status') AS status, ts
           FROM j WHERE json_type(v) = 'OBJECT'),
     g AS (SELECT orderID, min(ts) FILTER (WHERE status = 'PLACED') AS placed_at,
                  min(ts) FILTER (WHERE status = 'DELIVERED') AS delivered_at
           FROM r WHERE orderID IS NOT NULL GROUP BY orderID)
SELECT orderID, placed_at, delivered_at,
       (epoch_us(delivered_at) - epoch_us(placed_at)) / 3600000000.0 AS hours
FROM g WHERE placed_at IS NOT NULL AND delivered_at IS NOT NULL
"""
NULL_MARKER_AUDIT_SQL = """
WITH r AS (SELECT decode(value) AS v FROM topic_log WHERE topic = 'OrderEventStream'),
     j AS (SELECT v, CASE WHEN json_valid(v) THEN v END AS ok FROM r)
SELECT contains(v, '"status":null') AS marker,
       coalesce(json_type(ok, '$.status'), 'NULL') = 'NULL' AS parsed_null,
       count(*) AS records
FROM j GROUP BY ALL
"""
LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
           FROM topic_log)
SELECT topic, "partition", "offset", "timestamp",
       CAST(floor((epoch_us(seen) - epoch_us("timestamp")) / 1000) AS BIGINT) AS lateness_ms
FROM r WHERE (epoch_us(seen) - epoch_us("timestamp")) / 1000 > 3600000
"""
PRODUCER_RETRY_DUPLICATES_SQL = """
SELECT topic, decode(key) AS key, decode(value) AS value, count(*) AS copies,
       arg_min("partition", ("offset", "partition")) AS first_partition, min("offset") AS first_offset
FROM topic_log WHERE value IS NOT NULL GROUP BY topic, key, value HAVING count(*) > 1
"""
INCIDENT_RECOVERY_COVERAGE_SQL = """
WITH r AS (SELECT "partition", "offset", decode(value) AS v FROM topic_log WHERE topic = 'OrderEventStream'),
     j AS (SELECT "partition", "offset", CASE WHEN json_valid(v) THEN v END AS v FROM r),
     n AS (SELECT "partition", "offset", json_extract_string(v, '$.orderID') AS orderID FROM j
           WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.status') = 'NULL'),
     k AS (SELECT DISTINCT orderID FROM raw_orderstatus WHERE orderID IS NOT NULL AND status IS NOT NULL)
SELECT n."partition", count(*) AS null_events, count(k.orderID) AS repairable,
       count(*) - count(k.orderID) AS unrepairable, min(n."offset") AS first_offset, max(n."offset") AS last_offset
FROM n LEFT JOIN k ON n.orderID = k.orderID GROUP BY n."partition"
"""
MEMBER_FIRST_SEEN_SQL = """
WITH r AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM topic_log),
     j AS (SELECT topic, "partition", "offset", "timestamp", CASE WHEN json_valid(v) THEN v END AS v FROM r),
     o AS (SELECT * FROM j WHERE json_type(v) = 'OBJECT'),
     m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", unnest(json_keys(v)) AS member FROM o)
SELECT topic, "partition", member, min("offset") AS first_offset,
       arg_min("timestamp", "offset") AS first_timestamp, count(*) AS records_with
FROM m GROUP BY ALL
"""
MALFORMED_PAYLOAD_QUARANTINE_SQL = """
WITH r AS (SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM topic_log),
     j AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS ok FROM r),
     c AS (SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                          WHEN ok IS NULL OR json_type(ok) <> 'OBJECT' THEN 'invalid_json'
                          WHEN json_extract_string(ok, '$.' || CASE topic
                                 WHEN 'OrderEventStream' THEN 'orderID' WHEN 'OrderStatusEventStream' THEN 'orderID'
                                 WHEN 'OrderLineEventStream' THEN 'orderLineID' WHEN 'ProductEventStream' THEN 'productID'
                                 WHEN 'CustomerEventStream' THEN 'customerID' END) IS NULL THEN 'missing_id'
                     END AS reason FROM j)
SELECT topic, "partition", "offset", reason, key, value FROM c WHERE reason IS NOT NULL
"""
