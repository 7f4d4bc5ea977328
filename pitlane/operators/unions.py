"""Appending frames: strict, type-widening, by name with missing columns, and
tagged. All keep duplicates (UNION ALL)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_strict(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames of the same columns by name; frames with no columns (an
    empty extract) are skipped."""
    parts = [f for f in frames if f.columns]
    return reduce(lambda a, b: a.unionByName(b), parts)


def union_relaxed(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames whose column types differ, widening each column to the
    common type (for example bigint with double gives double)."""
    parts = [f for f in frames if f.columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)  # Catalyst widens to the common type
    return out


def union_diagonal(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; a column missing from a frame is NULL."""
    parts = [f for f in frames if f.columns]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def union_tagged(frames: dict[str, DataFrame], column: str = "asset_type") -> DataFrame:
    """Append frames, tagging each row with its frame's name."""
    parts = [df.withColumn(column, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
