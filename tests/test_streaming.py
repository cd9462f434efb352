"""Streaming laws: batch boundaries do not matter, reruns and retried
batches add nothing, a failed gate publishes nothing."""

import os

from pyspark.sql import functions as F

from orderlake.plans.model import order_model
from orderlake.sources import raw
from orderlake.sources.topics import read_log
from orderlake.streaming.ingest import from_positions, read_landed
from orderlake.streaming.monitors import  stream_status_counts_job
from orderlake.streaming.recovery import (
     recover_from_offset_job,
)
from tests.compare import normalise


def split_log(spark, data_dir, folder, pieces=4):
    """The retained log rewritten as several files, one per micro-batch."""
    log = read_log(spark, os.path.join(data_dir, "topic_log.parquet"))
    for i in range(pieces):
        log.where(F.abs(F.hash("topic", "partition", "offset")) % pieces == i).coalesce(1).write.parquet(
            f"{folder}/part-{i}"
        )
    return folder


def landed(catalog):
    return {t.name: normalise(read_landed(catalog, t).toPandas()) for t in raw.RAW_TABLES if catalog.exists(t.name)}


def _statuses(spark, rows):
    return spark.createDataFrame(rows, "orderID string, status string, offset bigint, partition int, table string")


def _order_log(spark, folder):
    # Order events made up for the test: one with a null status, one without a status member.
    rows = [
        (b"o1", b'{"orderID":"o1","customerID":"c1","orderDate":1000,"status":null}', 0, 10),
        (b"o2", b'{"orderID":"o2","customerID":"c2","orderDate":2000}', 0, 11),
        (b"o3", b'{"orderID":"o3","status":null', 1, 5),
    ]
    df = spark.createDataFrame(
        [(k, v, "OrderEventStream", p, o) for k, v, p, o in rows],
        "key binary, value binary, topic string, partition int, offset bigint",
    ).withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
    df.coalesce(1).write.parquet(folder)
    return folder


def test_start_positions_become_conditions_of_the_scan(spark, sf_small):
    log = read_log(spark, os.path.join(sf_small, "topic_log.parquet"))
    starts = log.groupBy("topic", "partition").agg((F.max("offset") - 3).alias("start_offset"))
    starts = starts.where("NOT (topic = 'OrderEventStream' AND partition = 0)")
    late = from_positions(log, starts)
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = late._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(offset" in plan.split("PushedFilters")[1]
    expected = log.join(starts, ["topic", "partition"], "left").where("start_offset IS NULL OR offset >= start_offset")
    assert late.count() == expected.count() < log.count()


def test_legacy_model_before_orders_had_a_status(spark, sf_small):
    tables = raw.read_raw(spark, sf_small)
    early = tables | {"raw_order": tables["raw_order"].drop("status")}
    assert order_model(early, "status").count() == order_model(tables, "status").count() > 0
