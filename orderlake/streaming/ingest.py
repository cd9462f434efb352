"""Land the broker log into the raw tables with Structured Streaming.

Each micro-batch is decoded once (JSON parsed JVM-side into VARIANT), written
as one Parquet batch folder holding all five tables' rows (one folder per
table inside it), and published with a single catalog commit tagged with the
query's checkpoint and batch id.  A retried batch finds its tag committed and
adds nothing; a restart continues from the checkpoint.  Because each record
becomes exactly one row, the landed tables do not depend on how the stream
was cut into batches.

Schemas grow with the data: a table is created on the first record of its
topic, and a declared column joins its schema with the first batch that
carries a non-null value for it; older batches read it as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.json import decode_columns
from orderlake.sources import raw
from orderlake.sources.catalog import MAIN, Catalog
from orderlake.sources.raw import RAW_TABLES, SPARK_TYPES
from orderlake.sources.topics import decodable, stream_log, with_payload
from orderlake.streaming.runner import batch_tag, run_available

# Every declared data column of any raw table.  Shared names (orderID,
# status, productID, customerID) have the same type in every table.
WIDE_COLUMNS: tuple[tuple[str, str], ...] = tuple(
    dict((n, t) for table in RAW_TABLES for n, t in table.columns).items()
)


# Folder of records that no table takes.
REJECTED = "rejected"
# Files of the log that one micro-batch reads.
FILES_PER_BATCH = 64


def _label_of_topic() -> F.Column:
    return reduce(
        lambda acc, t: acc.when(F.col("topic") == t.topic, F.lit(t.label)),
        RAW_TABLES[1:],
        F.when(F.col("topic") == RAW_TABLES[0].topic, F.lit(RAW_TABLES[0].label)),
    )


class Lander:
    """``foreachBatch`` function landing log records into catalog tables."""

    def __init__(self, catalog: Catalog, checkpoint: str, branch: str = MAIN, after_batch=None):
        self.catalog = catalog
        self.branch = branch
        self.tag = batch_tag(checkpoint)
        self.after_batch = after_batch
        self.stats_dir = f"{catalog.root}/ingest-stats/{self.tag}"
        # First batch that this run landed itself.
        self.first_batch: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = f"ingest {self.tag}:{batch_id}"
        if not self.catalog.committed(key):
            self.land(batch, batch_id, key)
        if self.after_batch is not None:
            self.after_batch(self, batch_id)

    def land(self, batch: DataFrame, batch_id: int, key: str) -> None:
        """Write the batch once, and count from what was written."""
        if self.first_batch is None:
            self.first_batch = batch_id
        recs = with_payload(batch).withColumn("table", _label_of_topic())
        landed = decodable(recs) & F.col("table").isNotNull()
        folder = f"{self.catalog.root}/landing/{self.tag}/batch={batch_id}"
        recs.select(
            *decode_columns("parsed", WIDE_COLUMNS), "offset", "partition", "table", "topic",
            F.when(landed, F.col("table")).otherwise(REJECTED).alias("_t"),
        ).write.mode("overwrite").partitionBy("_t").parquet(folder)
        columns = ", ".join(f"{n} {t}" for n, t in WIDE_COLUMNS)
        written = self.catalog.spark.read.schema(f"{columns}, offset bigint, partition int, topic string, _t string").parquet(folder)
        # One row for each topic partition: its rows, and how many have each column.
        counts = written.groupBy("topic", "partition", "_t").agg(
            F.count(F.lit(1)).alias("records"), (F.max("offset") + 1).alias("next_offset"),
            *[F.count(n).alias(n) for n, _ in WIDE_COLUMNS],
        )
        counts.write.mode("overwrite").parquet(f"{self.stats_dir}/batch={batch_id}")
        seen = self.catalog.spark.read.schema(counts.schema).parquet(f"{self.stats_dir}/batch={batch_id}").where(
            F.col("_t") != REJECTED
        ).groupBy("_t").agg(*[F.sum(n).alias(n) for n, _ in WIDE_COLUMNS]).collect()
        additions = {}
        for r in seen:
            table = raw.BY_LABEL[r["_t"]]
            present = [(n, t) for n, t in table.columns if r[n] > 0]
            schema = T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t in (*present, *raw.POSITION_COLUMNS)])
            additions[table.name] = (f"{folder}/_t={table.label}", schema)
        if additions:
            self.catalog.add_batches(additions, self.branch, "append", key)

    def arrived(self, batch_id: int) -> dict[str, DataFrame]:
        """The rows that one batch added to each raw table."""
        columns = ", ".join(f"`{n}` {t}" for n, t in (*WIDE_COLUMNS, *raw.POSITION_COLUMNS))
        rows = self.catalog.spark.read.schema(f"{columns}, _t string").parquet(f"{self.catalog.root}/landing/{self.tag}/batch={batch_id}")
        return {t.name: rows.where(F.col("_t") == t.label).select(*[n for n, _ in t.all_columns]) for t in raw.RAW_TABLES}

    def stats(self, spark: SparkSession) -> DataFrame:
        """Per topic partition: records read and records landed by this query
        since its checkpoint began, the rows among them that this run
        ``appended``, and the ``next_offset`` to read."""
        schema = "topic string, partition int, _t string, records bigint, next_offset bigint, batch bigint"
        try:
            df = spark.read.schema(schema).parquet(self.stats_dir)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            df = spark.createDataFrame([], schema)  # no batch yet
        landed = F.col("_t") != REJECTED
        this_run = F.lit(False) if self.first_batch is None else F.col("batch") >= self.first_batch
        rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("records"))), F.lit(0))
        return df.groupBy("topic", "partition").agg(
            F.sum("records").alias("records"), rows(landed).alias("decoded"),
            rows(landed & this_run).alias("appended"), F.max("next_offset").alias("next_offset"),
        )


def from_positions(log: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after a start offset per topic partition.

    ``starts`` (topic, partition, start_offset) has one row per retained topic
    partition.  It is read once and becomes conditions that file scans skip
    data by; partitions absent from it are read from the beginning."""
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition, start in starts.select("topic", "partition", "start_offset").collect():
        offsets.setdefault(topic, {})[partition] = start
    wanted = ~F.col("topic").isin(list(offsets)) if offsets else F.lit(True)
    for topic, known in offsets.items():
        inside = ~F.col("partition").isin(list(known))
        for partition, start in known.items():
            inside = inside | ((F.col("partition") == partition) & (F.col("offset") >= start))
        wanted = wanted | ((F.col("topic") == topic) & inside)
    return log.where(wanted)


def ingest(
    spark: SparkSession,
    log: str | DataFrame,
    catalog: Catalog,
    checkpoint: str,
    branch: str = MAIN,
    starts: DataFrame | None = None,
    after_batch=None,
    processing_time: str | None = None,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> Lander:
    """Stream a log into the catalog's raw tables.

    ``log`` is a folder of Parquet files, or any streaming DataFrame with a
    broker's columns, such as a Kafka source.  Kafka limits its micro-batches
    by ``maxOffsetsPerTrigger``; of files, ``max_files_per_trigger`` are read.
    """
    stream = log if isinstance(log, DataFrame) else stream_log(spark, log, max_files_per_trigger)
    if starts is not None:
        stream = from_positions(stream, starts)
    lander = Lander(catalog, checkpoint, branch, after_batch)
    run_available(stream, lander, checkpoint, processing_time=processing_time)
    return lander


def read_landed(catalog: Catalog, table: raw.RawTable, branch: str = MAIN) -> DataFrame:
    """A landed raw table with all declared columns (absent ones as NULL)."""
    df = catalog.read(table.name, branch)
    return df.select(*[
        (F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in table.all_columns
    ])
