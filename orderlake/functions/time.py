"""Time conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis_to_timestamp(millis: str | Column) -> Column:
    """Epoch milliseconds to a timestamp with whole seconds.

    Milliseconds are dropped toward zero (-1500 ms is one second before the
    epoch), matching an integer division by 1000; NULL stays NULL.
    """
    c = F.col(millis) if isinstance(millis, str) else millis
    return F.timestamp_millis(c - c % F.lit(1000))
