"""Weighted rows: carry a repeat count instead of repeated rows.

A join whose one side only multiplies rows (n identical matches) is cheaper
as a join against ``(key, n)``: the multiplying side is pre-aggregated before
its shuffle, every later join moves one row instead of n, and aggregates can
use the weight directly.  Rows are expanded only where the result must list
them one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT = "_copies"


def key_counts(df: DataFrame, keys: list[str], weight: str = WEIGHT) -> DataFrame:
    """``(keys..., weight)``: how many rows of ``df`` carry each key combination.

    Rows with a NULL in the first key are dropped: that key is the join key
    and NULL never matches.  Later keys keep NULL as a value of their own.
    """
    return (
        df.where(F.col(keys[0]).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def expand(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """One row per unit of weight, dropping the weight column."""
    return (
        df.withColumn(weight, F.explode(F.array_repeat(F.lit(True), F.col(weight).cast("int"))))
        .drop(weight)
    )


def weighted_count(weight: str = WEIGHT) -> Column:
    return F.sum(F.col(weight)).cast("bigint")


def weighted_sum(c: str | Column, weight: str = WEIGHT) -> Column:
    """Sum of ``c`` over the expanded rows; NULLs ignored, NULL if all NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col * F.col(weight))
