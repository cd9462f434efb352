"""The broker log as DataFrames.

A topic is a set of records with Kafka's envelope columns (``key``, ``value``
as bytes, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``); ``(topic, partition, offset)`` identifies a record.  The
retained log is read as Parquet, in batch or as a file stream; a Kafka source
produces the same columns (``spark.readStream.format("kafka")``), so every
transform here works on either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.json import decode_columns, decode_text, is_json_object, parse_payload
from orderlake.operators.latest import latest_per_key
from orderlake.sources.raw import RawTable

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

COMMITS = T.StructType([
    T.StructField("group_id", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("commit_time", T.TimestampType(), True),
])


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a retained log (a Parquet file or folder of segments)."""
    return spark.read.schema(ENVELOPE).option("recursiveFileLookup", "true").parquet(path)


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The stream source lists a folder; a single Parquet file is turned into a
    one-file glob (``topic_log.parque[t]``) so it can be streamed as well.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The retained log as a stream, starting from its earliest records."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMITS).parquet(path)


def with_payload(log: DataFrame) -> DataFrame:
    """Add ``key_text``, ``text`` (the value as UTF-8) and ``parsed`` (VARIANT)."""
    return (
        log.withColumn("key_text", decode_text("key"))
        .withColumn("text", decode_text("value"))
        .withColumn("parsed", parse_payload("text"))
    )


def decodable(payload: DataFrame) -> Column:
    """A record that can be landed: its value is a JSON object."""
    return is_json_object("text", "parsed")


def decode_topic(log: DataFrame, table: RawTable) -> DataFrame:
    """Records of ``table``'s topic as raw-table rows.

    Each top-level member named like a column gives that column (numbers read
    as bigint or double, a missing member or JSON null as NULL); invalid JSON
    and NULL values are skipped.  ``offset`` and ``partition`` come from the
    record, ``table`` is the table's short name.
    """
    recs = with_payload(log.where(F.col("topic") == table.topic))
    return recs.where(decodable(recs)).select(
        *decode_columns("parsed", table.columns),
        F.col("offset"), F.col("partition"), F.lit(table.label).alias("table"),
    )


def log_bounds(log: DataFrame) -> DataFrame:
    """Per topic partition: ``log_start`` (first retained offset) and
    ``log_end`` (next offset to be written)."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )


def utc(ts: str | dt.datetime) -> Column:
    """A UTC timestamp literal from ``'YYYY-MM-DD HH:MM:SS'`` or a datetime."""
    if isinstance(ts, dt.datetime):
        ts = ts.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(f"{ts}+00:00").cast("timestamp")


def committed_positions(commits: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Each group's latest committed position per topic partition, optionally
    among commits at or before ``as_of``.  Ties on commit time take the larger
    offset.  Columns: group_id, topic, partition, offset, committed_at."""
    if as_of is not None:
        commits = commits.where(F.col("commit_time") <= utc(as_of))
    keyed = commits.withColumn("_gtp", F.struct("group_id", "topic", "partition"))
    latest = latest_per_key(keyed, "_gtp", ["offset", "commit_time"], order=("commit_time", "offset"))
    return latest.select(
        "_gtp.group_id", "_gtp.topic", "_gtp.partition", "offset",
        F.col("commit_time").alias("committed_at"),
    )


def resume_positions(
    log: DataFrame, commits: DataFrame, group: str, as_of: str | dt.datetime | None = None
) -> DataFrame:
    """Where a replay starts in each retained topic partition: the group's
    committed position (as of a time, if given), raised to the first retained
    offset when it is lower or missing.  Columns: topic, partition,
    start_offset, log_end."""
    pos = committed_positions(commits.where(F.col("group_id") == group), as_of)
    bounds = log_bounds(log)
    joined = bounds.join(pos.select("topic", "partition", "offset"), ["topic", "partition"], "left")
    return joined.select(
        "topic", "partition",
        F.greatest(F.coalesce(F.col("offset"), F.col("log_start")), F.col("log_start")).alias("start_offset"),
        "log_end",
    )
