"""As-of join: each row with the state that was in force at its time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.operators.series import with_nearest

AT = "_at"
STATE = "_state"


def join_as_of(
    rows: DataFrame,
    row_time: str,
    history: DataFrame,
    history_time: str,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    bucket: int,
) -> DataFrame:
    """Add ``measures`` of the latest ``history`` entry with the same ``keys`` whose
    time is not after ``row_time``; NULL where there is none.

    ``measures`` are aggregates, as several entries may share a time. A measure that is
    NULL at the latest time stays NULL. Every row comes back once, also those with a NULL
    key or time.

    Entries and the distinct times of the rows form one series for each key, cut into
    buckets of ``bucket`` time units, along which the last entry is carried forward. So
    neither a long series nor many rows at a few times meet in one task.
    """
    keys = list(keys)
    entries = history.groupBy(*keys, F.col(history_time).alias(AT)).agg(
        F.struct(*[value.alias(name) for name, value in measures.items()]).alias(STATE)
    )
    times = rows.select(*keys, F.col(row_time).alias(AT)).distinct()
    known = F.col(AT).isNotNull()
    for key in keys:
        known &= F.col(key).isNotNull()
    series = entries.unionByName(times, allowMissingColumns=True).filter(known)
    series = series.groupBy(*keys, AT).agg(F.first(STATE, ignorenulls=True).alias(STATE))
    series = series.withColumn("_bucket", F.floor(F.col(AT) / F.lit(bucket)).cast("bigint"))
    found = with_nearest(series, keys, "_bucket", AT, [STATE]).select(
        *keys, F.col(AT).alias(row_time), *[F.col(f"{STATE}__before")[name].alias(name) for name in measures]
    )
    return rows.join(found, [*keys, row_time], "left").select(*rows.columns, *measures)
