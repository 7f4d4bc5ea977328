"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def ieee_divide(a: Column, b: Column) -> Column:
    """Division that never fails: x/0 is ±Inf, 0/0 is NaN, NULL gives NULL.

    Under ANSI mode a plain ``/`` by zero raises and ``try_divide`` gives NULL;
    warehouse-style IEEE division keeps the infinities instead.
    """
    a = a.cast("double")
    b = b.cast("double")
    return F.when(b == 0, a * F.lit(INF)).otherwise(a / b)


def safe_divide(a: Column, b: Column) -> Column:
    """Division giving NULL when the divisor is NULL or zero."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; infinities and NULL stay."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def corner_status(speed: Column, lateral: Column) -> Column:
    """Corner class of a sample from its speed (km/h) and lateral load (m/s²).

    The first matching class wins; anything else, NULLs included, is a straight.
    """
    return (
        F.when(speed.between(1, 100) & (lateral > 2), F.lit("SLOW_CORNER"))
        .when(speed.between(100, 170) & (lateral > 5), F.lit("MEDIUM_CORNER"))
        .when((speed > 170) & (lateral > 8), F.lit("FAST_CORNER"))
        .otherwise(F.lit("STRAIGHT"))
    )


def acceleration_status(longitudinal: Column, braking: Column, throttle: Column) -> Column:
    """Braking zone, full-throttle acceleration zone, or low longitudinal load."""
    return (
        F.when((longitudinal < -1) & braking, F.lit("BRAKING_ZONE"))
        .when((longitudinal > 1) & (throttle > 95), F.lit("ACCELERATION_ZONE"))
        .otherwise(F.lit("LOW_LONGITUDINAL_LOAD"))
    )


# A UTC offset as Python prints a timedelta: "3:00:00", "5:30:00",
# "-1 day, 19:00:00" (that is -5 h), optionally with fractional seconds.
_OFFSET = r"^\s*(?:(-?\d+) days?, )?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\s*$"


def offset_seconds(text: Column) -> Column:
    """Seconds of a timedelta-style offset text; NULL when NULL or unparsable."""
    days = F.coalesce(F.regexp_extract(text, _OFFSET, 1).try_cast("bigint"), F.lit(0))
    hours = F.regexp_extract(text, _OFFSET, 2).try_cast("bigint")
    minutes = F.regexp_extract(text, _OFFSET, 3).try_cast("bigint")
    seconds = F.regexp_extract(text, _OFFSET, 4).try_cast("double")
    total = days * 86400 + hours * 3600 + minutes * 60 + seconds
    return F.when(text.rlike(_OFFSET), total)
