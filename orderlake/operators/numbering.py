"""Consecutive numbering within groups, computed across many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def number_within(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    start: DataFrame | None = None,
    out: str = "offset",
) -> DataFrame:
    """Add ``out`` = start + 0, 1, 2, ... to the rows of each ``group`` in
    ``order`` (the way a broker assigns offsets to appended records).

    ``row_number`` over a window per group would put a whole group, possibly
    a third of the rows, into one task.  Here rows are range-partitioned and
    sorted by ``(group, order)`` across all tasks; each task numbers its rows
    locally, a small table of per-task counts (at most tasks x groups rows)
    gives every task its starting point, and that table is joined back.
    The numbered rows are checkpointed first so task ids and local numbers
    stay fixed if a stage is recomputed after an executor loss.

    ``start`` holds ``(group, _start)``; groups missing from it start at 0.
    """
    order = list(order)
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    tagged = (
        ranged.withColumn("_task", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint()
    )
    per_task = tagged.groupBy(group, "_task").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if start is not None:
        per_task = per_task.join(start, group, "left")
    else:
        per_task = per_task.withColumn("_start", F.lit(0).cast("bigint"))
    per_task = per_task.select(
        group, "_task", "_first",
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_before")).alias("_base"),
    )
    numbered = tagged.join(F.broadcast(per_task), [group, "_task"])
    return numbered.withColumn(
        out, (F.col("_base") + F.col("_seq") - F.col("_first")).cast("bigint")
    ).drop("_task", "_seq", "_first", "_base")
