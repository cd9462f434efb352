"""Orders that wait too long for their next status, watched as events arrive.

An event's wait is decided by what follows within three days, so of each order
only the first time and the last event of each day matter.  A micro-batch stores
these as small summaries that merge by minimum and maximum, then judges again
only the days whose verdict its records can change.  An event that arrives late,
however late, withdraws the alerts that it disproves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.json import member_text
from orderlake.session import new_run_dir, prepare
from orderlake.sources import raw
from orderlake.sources.topics import decodable, stream_log, with_payload
from orderlake.streaming.ingest import FILES_PER_BATCH
from orderlake.streaming.runner import run_available

# An order stalls if more time passes without another event.  The days that the
# wait can reach into follow from it.
WAIT_DAYS = 3
DAY_MICROS = 86_400_000_000
WAIT_MICROS = WAIT_DAYS * DAY_MICROS
# No further status is expected after these, in any ASCII case and with blanks around.
FINAL_STATUS = r"(?i)\A *(DELIVERED|CANCELLED|RETURNED) *\z"

SUMMARIES = "order_id string, first_at bigint, last struct<at:bigint,offset:bigint,partition:int,status:string>, day int"
ALERTS = "partition int, offset bigint, order_id string, status string, since timestamp, day int"
# Days that a batch judged, and the time of the newest event by then.
JUDGED = "day int, newest bigint"


def daily_summaries(log: DataFrame) -> DataFrame:
    """Of each order and UTC day in a broker log: the time of the first status
    event, and the ``last`` event.  Records that are no JSON object or lack an
    id or a status are left out; the time counts microseconds."""
    recs = with_payload(log.where(F.col("topic") == raw.ORDER_STATUS.topic))
    events = recs.where(decodable(recs)).select(
        member_text("parsed", "orderID").alias("order_id"), member_text("parsed", "status").alias("status"),
        F.unix_micros("timestamp").alias("at"), "offset", "partition",
    ).where("order_id IS NOT NULL AND status IS NOT NULL")
    return merged(events.select(
        "order_id", F.col("at").alias("first_at"), F.struct("at", "offset", "partition", "status").alias("last"),
        ((F.col("at") - F.pmod("at", F.lit(DAY_MICROS))) / DAY_MICROS).cast("int").alias("day"),
    ))


def merged(summaries: DataFrame) -> DataFrame:
    """One summary for each order and day.  Tasks merge theirs before the
    shuffle, so an id that very many events share is not gathered."""
    return summaries.groupBy("order_id", "day").agg(F.min("first_at").alias("first_at"), F.max("last").alias("last"))


def stalls(summaries: DataFrame, newest: int) -> DataFrame:
    """The stalled events among the last ones of each day, as of the time
    ``newest``.  Of each order, the summaries of the ``WAIT_DAYS`` days after a
    day must be there for that day's rows to be right."""
    following = F.lead("first_at").over(Window.partitionBy("order_id").orderBy("day"))
    until = F.col("last.at") + WAIT_MICROS
    waiting = merged(summaries).withColumn("next_at", following).where(
        ~F.col("last.status").rlike(FINAL_STATUS) & (until < newest) & (F.col("next_at").isNull() | (F.col("next_at") > until))
    )
    return waiting.select(
        "last.partition", "last.offset", "order_id", "last.status", F.timestamp_micros("last.at").alias("since"), "day"
    )


class StallWatch:
    """Summaries and alerts in the folder ``root``, one subfolder for each
    micro-batch.  A repeated batch replaces its own subfolders by equal ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        for table, columns in (("summaries", SUMMARIES), ("alerts", ALERTS), ("judged", JUDGED)):
            spark.createDataFrame([], f"{columns}, batch int").write.mode("ignore").partitionBy("batch").parquet(f"{root}/{table}")

    def _read(self, table: str, columns: str) -> DataFrame:
        return self.spark.read.schema(f"{columns}, batch int").parquet(f"{self.root}/{table}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        daily_summaries(batch).write.mode("overwrite").partitionBy("day").parquet(f"{self.root}/summaries/batch={batch_id}")
        summaries = self._read("summaries", SUMMARIES).where(F.col("batch") <= batch_id)
        # One row for each day that the batch has events of.
        arrived = dict(summaries.where(F.col("batch") == batch_id).groupBy("day").agg(F.max("last.at")).collect())
        if not arrived:
            return
        before = self._read("judged", JUDGED).where(F.col("batch") < batch_id).agg(F.max("newest")).first()[0]
        newest = max(arrived.values()) if before is None else max(before, *arrived.values())
        days = {day - back for day in arrived for back in range(WAIT_DAYS + 1)}
        if before is not None:
            # Time went on, so waits that began on these days may now be too long.
            days |= set(range((before - WAIT_MICROS) // DAY_MICROS, (newest - WAIT_MICROS) // DAY_MICROS + 1))
        needed = {day + ahead for day in days for ahead in range(WAIT_DAYS + 1)}
        found = stalls(summaries.where(F.col("day").isin(sorted(needed))).drop("batch"), newest)
        found.where(F.col("day").isin(sorted(days))).write.mode("overwrite").parquet(f"{self.root}/alerts/batch={batch_id}")
        # Written last: from here on, readers take these days from this batch.
        self.spark.createDataFrame([(day, newest) for day in sorted(days)], JUDGED).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/judged/batch={batch_id}"
        )

    def alerts(self) -> DataFrame:
        """The alerts that stand: those of each day's latest judgement."""
        latest = self._read("judged", JUDGED).groupBy("day").agg(F.max("batch").alias("batch"))
        return self._read("alerts", ALERTS).join(latest, ["day", "batch"], "left_semi").drop("day", "batch")


def watch_stalls(spark: SparkSession, log: str | DataFrame, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Judge all available records of ``log``, a folder of Parquet files or a
    streaming DataFrame, and return the alerts that stand.  With the same
    ``root``, a later run continues."""
    watch = StallWatch(spark, root)
    stream = log if isinstance(log, DataFrame) else stream_log(spark, log, files_per_batch)
    run_available(stream, watch, f"{root}/checkpoint")
    return watch.alerts()


def stream_stalled_orders_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Status events that their order stayed at for more than three days though
    they are not final; one row for each, with the time ``since`` when."""
    prepare(spark)
    return watch_stalls(spark, raw.table_path(data_dir, raw.TOPIC_LOG), work_dir or new_run_dir(spark, "stalled-orders"))


STREAM_STALLED_ORDERS_SQL = """
WITH j AS (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
           FROM topic_log WHERE topic = 'OrderStatusEventStream'),
     e AS (SELECT "partition", "offset", "timestamp" AS since, json_extract_string(v, '$.orderID') AS order_id,
                  json_extract_string(v, '$.status') AS status FROM j WHERE json_type(v) = 'OBJECT'),
     w AS (SELECT *, lead(since) OVER (PARTITION BY order_id ORDER BY since, "offset", "partition") AS next_at,
                  max(since) OVER () AS newest
           FROM e WHERE order_id IS NOT NULL AND status IS NOT NULL)
SELECT "partition", "offset", order_id, status, since FROM w
WHERE upper(trim(status)) NOT IN ('DELIVERED', 'CANCELLED', 'RETURNED')
  AND coalesce(next_at, newest) > since + INTERVAL 72 HOURS
"""
