"""Running aggregates along an ordered log without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Offsets per chunk: the most rows one window task holds for a running value.
CHUNK_OFFSETS = 1_000_000


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    out: str,
    chunk: int = CHUNK_OFFSETS,
) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows of the same ``keys`` with
    a smaller ``position`` (NULL for the first row).

    A plain window over ``keys`` would put a whole topic partition, possibly a
    third of the log, into one task.  Instead positions are cut into chunks of
    ``chunk`` consecutive offsets: each chunk's own maximum is computed once
    (a small table), every chunk receives the maximum of all earlier chunks of
    its key, and the running maximum inside a chunk is a window bounded by the
    chunk size.
    """
    keys = list(keys)
    with_chunk = df.withColumn("_chunk", F.floor(F.col(position) / F.lit(chunk)))
    per_chunk = with_chunk.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    carry_w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, "_chunk", F.max("_chunk_max").over(carry_w).alias("_carry"))
    inner_w = (
        Window.partitionBy(*keys, "_chunk").orderBy(position)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = with_chunk.withColumn("_local", F.max(value).over(inner_w))
    joined = local.join(carry, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_chunk", "_local", "_carry")
