"""Intermediate tables in the shared folder, and column names that cannot clash."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pitlane.session import shared_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The table replaces the plan that made it: later steps neither repeat that
    work nor lose it with an executor. The files stay for as long as the
    returned DataFrame may be read; clear the shared folder between jobs.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
