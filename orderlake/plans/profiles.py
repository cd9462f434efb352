"""Profiles of what producers send, and where a replay has to start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.topics import INCIDENT_START
from orderlake.session import prepare
from orderlake.sources import raw
from orderlake.sources.topics import decodable, read_commits, read_log, resume_positions, with_payload


def topic_member_profile(log: DataFrame) -> DataFrame:
    """How often each JSON member of a topic is filled, day by day.

    Records are counted by topic, day and member inside every task; all that
    follows works on these few counts.  A member counts on every day of its
    topic, so one that disappears shows as absent.
    """
    records = with_payload(log)
    records = records.where(decodable(records)).select("topic", F.to_date("timestamp").alias("day"), "text")
    days = records.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("records"))
    values = F.from_json("text", "map<string,string>")
    seen = records.select("topic", "day", values.alias("values"), F.explode(F.array_distinct(F.json_object_keys("text"))).alias("member")).groupBy(
        "topic", "member", "day"
    ).agg(F.count(F.lit(1)).alias("present"), F.count(F.when(F.element_at("values", F.col("member")).isNull(), True)).alias("nulls"))
    full = seen.select("topic", "member").distinct().join(days, "topic").join(seen, ["topic", "member", "day"], "left")
    counts = full.select(
        "topic", "member", "day", "records", (F.col("records") - F.coalesce("present", F.lit(0))).alias("absent"), F.coalesce("nulls", F.lit(0)).alias("nulls")
    ).withColumn("filled_share", (F.col("records") - F.col("absent") - F.col("nulls")) / F.col("records"))
    return counts.withColumn("previous_share", F.lag("filled_share").over(Window.partitionBy("topic", "member").orderBy("day")))


def starting_offsets(positions: DataFrame) -> DataFrame:
    """``positions (topic, partition, start_offset)`` as the text that a Kafka
    source takes for its option ``startingOffsets``, so that it reads nothing
    before them.  One number for each topic partition."""
    per_topic = positions.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("partition", "start_offset"))).alias("starts"))
    every = per_topic.agg(F.array_sort(F.collect_list(F.struct("topic", "starts"))).alias("topics"))
    inner = lambda t: F.map_from_entries(F.transform(t["starts"], lambda p: F.struct(p["partition"].cast("string"), p["start_offset"])))
    return every.select(F.to_json(F.map_from_entries(F.transform("topics", lambda t: F.struct(t["topic"], inner(t))))).alias("starting_offsets"))


def topic_member_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profile of every JSON member in every topic."""
    prepare(spark)
    return topic_member_profile(read_log(spark, raw.table_path(data_dir, raw.TOPIC_LOG)))


def replay_starting_offsets_job(spark: SparkSession, data_dir: str, as_of: str = INCIDENT_START) -> DataFrame:
    """Start positions of a replay from where the sink stood at ``as_of``."""
    prepare(spark)
    log, commits = (raw.table_path(data_dir, name) for name in (raw.TOPIC_LOG, raw.OFFSET_COMMITS))
    return starting_offsets(resume_positions(read_log(spark, log), read_commits(spark, commits), raw.SINK_GROUP, as_of))


TOPIC_MEMBER_PROFILE_SQL = """
WITH r AS (SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, decode(value) AS v FROM topic_log
           WHERE json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT'),
     d AS (SELECT topic, day, count(*) AS records FROM r GROUP BY ALL),
     k AS (SELECT topic, day, v, unnest(list_distinct(json_keys(v))) AS member FROM r),
     s AS (SELECT topic, member, day, count(*) AS present, count(*) FILTER (WHERE json_type(v, '$."' || member || '"') = 'NULL') AS nulls
           FROM k GROUP BY ALL),
     f AS (SELECT m.topic, m.member, d.day, d.records, d.records - coalesce(s.present, 0) AS absent, coalesce(s.nulls, 0) AS nulls
           FROM (SELECT DISTINCT topic, member FROM s) m JOIN d ON m.topic = d.topic
           LEFT JOIN s ON s.topic = m.topic AND s.member = m.member AND s.day = d.day),
     g AS (SELECT *, (records - absent - nulls) / records AS filled_share FROM f)
SELECT *, lag(filled_share) OVER (PARTITION BY topic, member ORDER BY day) AS previous_share FROM g
"""

REPLAY_STARTING_OFFSETS_SQL = f"""
WITH b AS (SELECT topic, "partition", min("offset") AS first FROM topic_log GROUP BY ALL),
     c AS (SELECT topic, "partition", arg_max("offset", (commit_time, "offset")) AS o FROM offset_commits
           WHERE group_id = '{raw.SINK_GROUP}' AND commit_time <= TIMESTAMPTZ '{INCIDENT_START}+00' GROUP BY ALL),
     s AS (SELECT b.topic, '{{' || string_agg('"' || b."partition" || '":' || greatest(coalesce(o, first), first), ',' ORDER BY b."partition") || '}}' AS t
           FROM b LEFT JOIN c ON b.topic = c.topic AND b."partition" = c."partition" GROUP BY 1)
SELECT '{{' || string_agg('"' || topic || '":' || t, ',' ORDER BY topic) || '}}' AS starting_offsets FROM s
"""
