"""Attach a grand total to grouped rows without funnelling them into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_grand_total(grouped: DataFrame, column: str, total_name: str) -> DataFrame:
    """Add ``total_name`` = the sum of ``column`` over all rows of ``grouped``.

    The total is a one-row aggregate joined back by broadcast on a constant
    key, so the grouped rows stay spread over their tasks (a window over the
    whole frame would pull them all into one).  Spark reuses the shuffle that
    produced ``grouped`` for both branches.
    """
    total = grouped.agg(F.sum(column).alias(total_name)).withColumn("_all", F.lit(1))
    return (
        grouped.withColumn("_all", F.lit(1))
        .join(F.broadcast(total), "_all")
        .drop("_all")
    )
