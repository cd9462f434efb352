"""Approximate aggregates for dashboard tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.totals import with_grand_total


def heavy_hitters(df: DataFrame, key: str, share: float, out: str = "count_est") -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL rows, with their counts.

    Counting per key is one aggregation with a map-side combine, so a key
    holding a third of the rows is reduced inside every task and the shuffle
    carries one row per key per task; the grand total comes from the same
    shuffle output (exchange reuse) and is joined back as a single row.  The
    counts are exact, which meets any error bound asked of an estimate.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    with_total = with_grand_total(counts, "_n", "_total")
    return with_total.where(F.col("_n") >= F.lit(share) * F.col("_total")).select(
        key, F.col("_n").cast("double").alias(out)
    )
