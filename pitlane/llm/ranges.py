"""Ranges of a column that hold about equally many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_ranges(df: DataFrame, value: Column, ranges: int = 256) -> Column:
    """The number of the range that ``value`` falls into, from 0 on; null for null.

    The borders follow the distribution of the values in ``df``, so a few far-off ones
    do not crowd the rest into one range. Only rows with the same value always share one.
    """
    shares = [i / ranges for i in range(1, ranges)]
    found = df.agg(F.percentile_approx(value, shares, 100 * ranges).alias("borders")).first()
    borders = sorted(set(found["borders"] or []))
    if not borders:
        return F.when(value.isNotNull(), F.lit(0))
    return F.when(value.isNotNull(), F.size(F.filter(F.lit(borders), lambda b: b < value)))
