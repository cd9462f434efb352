"""Latest row per key and distinct record positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_positions(df: DataFrame, *columns: str) -> DataFrame:
    """``columns``, ``partition`` and ``offset``, one row per position.

    Landed rows with equal positions are copies of one record (at-least-once
    delivery), so keeping distinct rows is exact, and it is a hash aggregate
    without a sort.  Positions are unique per record, so no key is hot.
    """
    return df.select(*columns, "partition", "offset").distinct()


def latest_per_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str] = ("offset", "partition"),
    count_as: str | None = None,
) -> DataFrame:
    """For each ``key``, the ``columns`` of its row with the largest ``order``.

    Built on ``max_by`` over a struct, a declarative aggregate with a partial
    (map-side) phase, so a key holding a third of the rows is reduced inside
    each task before the shuffle instead of landing whole in one task.
    Rows with a NULL key are skipped.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), ordering)
    # Unpacked within the aggregate: adaptive execution broadcasts a side by its
    # measured size only if no projection stands between it and the join.
    aggs = [latest[c].alias(c) for c in columns]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def earliest_per_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str] = ("offset", "partition"),
) -> DataFrame:
    """For each ``key``, the ``columns`` of its row with the smallest ``order``."""
    ordering = F.struct(*[F.col(c) for c in order])
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), ordering).alias("_first")
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(picked)
    return out.select(key, *[F.col(f"_first.{c}").alias(c) for c in columns])
