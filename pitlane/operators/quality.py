"""Data-quality checks. Each check returns the offending rows; the report
counts them per check and warns instead of stopping the build."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL (NaN passes)."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside the list (exact comparison)."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row carries."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    c = child.filter(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_parent_key"], "left_anti")


def check_at_least(df: DataFrame, column: str, min_value: float) -> DataFrame:
    """Rows below the minimum; equality passes, NULL passes."""
    return df.filter(F.col(column) < F.lit(min_value))


def check_in_range(df: DataFrame, column: str, min_value: float, max_value: float) -> DataFrame:
    """Rows outside the closed range; NULL and NaN pass."""
    c = F.col(column)
    nan = F.isnan(c.cast("double"))
    return df.filter(~nan & ~c.between(min_value, max_value))


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    name: str
    kind: str
    args: tuple = ()


def _failures(models: dict[str, DataFrame], check: Check) -> DataFrame:
    df = models[check.model]
    if check.kind == "not_null":
        return check_not_null(df, check.column)
    if check.kind == "accepted_values":
        return check_accepted_values(df, check.column, check.args[0])
    if check.kind == "relationships":
        parent, field = check.args
        return check_relationships(df, check.column, models[parent], field)
    if check.kind == "at_least":
        return check_at_least(df, check.column, check.args[0])
    if check.kind == "in_range":
        return check_in_range(df, check.column, *check.args)
    raise ValueError(f"unknown check kind {check.kind}")


def quality_report(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: model, column, check name, failing row count and
    'pass' or 'warn'. Checks of one model are counted in a single aggregate
    where they are row filters; relationship checks are anti-joins."""
    parts = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == "relationships":
            parts.append(
                _failures(models, c).agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                    F.lit(c.name).alias("check_name"), "failures",
                )
            )
        else:
            by_model.setdefault(c.model, []).append(c)
    for model, cs in by_model.items():
        df = models[model]
        conds = []
        for c in cs:
            col = F.col(c.column)
            if c.kind == "not_null":
                cond = col.isNull()
            elif c.kind == "accepted_values":
                cond = col.isNotNull() & ~col.isin(list(c.args[0]))
            elif c.kind == "at_least":
                cond = col < F.lit(c.args[0])
            else:
                cond = ~F.isnan(col.cast("double")) & ~col.between(*c.args)
            conds.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{len(conds)}"))
        counts = df.agg(*conds)
        stack = ", ".join(
            f"'{c.model}', '{c.column}', '{c.name}', _c{i}" for i, c in enumerate(cs)
        )
        parts.append(counts.selectExpr(f"stack({len(cs)}, {stack}) AS (model, column_name, check_name, failures)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("warn")))


def warn_failures(report_rows) -> None:
    """Log a warning for each failing check of a collected report."""
    for r in report_rows:
        if r["failures"]:
            log.warning("data check %s on %s.%s: %d failing rows", r["check_name"], r["model"], r["column_name"], r["failures"])
