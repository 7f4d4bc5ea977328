"""Partitioned landing files and warehouse tables.

Landing data is written one partition per season (and round) so a rerun of one
race weekend replaces only its own folder: writes use dynamic partition
overwrite, and an explicitly named partition is replaced even when the new
data is empty. Every read declares its schema.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def _partition_path(path: str, values: dict[str, object]) -> str:
    return os.path.join(path, *[f"{k}={v}" for k, v in values.items()])


def write_parquet_partitions(
    df: DataFrame, path: str, keys: Sequence[str], partition: dict[str, object] | None = None,
) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions it
    holds (dynamic overwrite). The rows of a partition are brought together first, so
    that it gets few files however many tasks there are. With an explicit ``partition`` (key -> value)
    that partition is replaced by the rows of ``df`` that belong to it, and
    blanked when there are none. Returns nothing; count with :func:`partition_counts`."""
    spark = df.sparkSession
    if partition is not None:
        for k, v in partition.items():
            df = df.filter(F.col(k) == F.lit(v))
        target = _partition_path(path, partition)
        # Write the partition's own folder directly so an empty frame blanks it.
        (df.drop(*partition.keys()).write.mode("overwrite").parquet(target))
        return
    with _dynamic_overwrite(spark):
        df.hint("rebalance", *keys).write.mode("overwrite").partitionBy(*keys).parquet(path)


class _dynamic_overwrite:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.key = "spark.sql.sources.partitionOverwriteMode"

    def __enter__(self):
        self.old = self.spark.conf.get(self.key, "static")
        self.spark.conf.set(self.key, "dynamic")

    def __exit__(self, *exc):
        self.spark.conf.set(self.key, self.old)


def read_parquet_partitions(
    spark: SparkSession, path: str, schema: StructType, partition: dict[str, object] | None = None,
) -> DataFrame:
    """Scan one partition or the whole partitioned table with a declared
    schema (partition columns included in ``schema`` or discovered from the
    path). A file that cannot be read fails the scan."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    if partition:
        for k, v in partition.items():
            df = df.filter(F.col(k) == F.lit(v))
    return df


def partition_counts(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Rows per partition of a written table."""
    return read_parquet_partitions(spark, path, schema).groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def write_json_partitions(df: DataFrame, path: str, keys: Sequence[str]) -> dict[tuple, int]:
    """Write one JSON array document per partition (dynamic overwrite: only
    the partitions present in ``df`` are replaced) and return the number of
    payloads in each document. A partition's payloads have to fit one document."""
    payload = F.struct(*[c for c in df.columns if c not in keys])
    length = Observation()
    documents = df.groupBy(*keys).agg(F.collect_list(payload).alias("payloads"))
    lengths = F.collect_list(F.struct(*keys, F.size("payloads").alias("length")))
    documents = documents.observe(length, lengths.alias("lengths"))
    with _dynamic_overwrite(df.sparkSession):
        documents.select(*keys, F.to_json("payloads")).write.mode("overwrite").partitionBy(*keys).text(path)
    return {tuple(row[k] for k in keys): row["length"] for row in length.get["lengths"]}


def blank_json_partition(spark: SparkSession, path: str, partition: dict[str, object]) -> None:
    """Replace one partition by an empty JSON array document."""
    target = _partition_path(path, partition)
    spark.createDataFrame([("[]",)], "value string").coalesce(1).write.mode("overwrite").text(target)


def read_json_partitions(
    spark: SparkSession, path: str, schema: StructType, partition: dict[str, object] | None = None,
    multiline: bool = False, keys: Sequence[str] = ("season",),
) -> DataFrame:
    """Read JSON payload documents with a declared schema.

    A document may be one payload per line or a JSON array of payloads
    (``multiline`` for arrays spread over several lines). An empty array
    yields no row; an empty object ``{}`` would yield an all-NULL row, which
    is dropped. Partition columns (``keys``) come from the folder names.
    """
    df = spark.read.schema(schema).option("multiLine", multiline).option("basePath", path).json(path)
    if partition:
        for k, v in partition.items():
            df = df.filter(F.col(k) == F.lit(v))
    payload_cols = [f.name for f in schema.fields if f.name in df.columns and f.name not in keys]
    return df.dropna(how="all", subset=payload_cols)


def read_csv_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A hand-kept lookup CSV with a header, read with a declared schema.
    Empty fields read as NULL; text is kept as written."""
    return (
        spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
        .option("enforceSchema", False).csv(path)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header; text keeps its outer spaces."""
    writer = df.coalesce(1).write.mode("overwrite").option("header", True)
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def load_table(df: DataFrame, path: str) -> None:
    """Truncate and reload a consolidated table at ``path`` (overwrite, so
    loading twice gives the same table, not a doubled one)."""
    df.write.mode("overwrite").parquet(path)


def _files_by_columns(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """The Parquet files grouped by the columns and types that they hold; those without
    any column are left out. The footers are read by the executors."""
    @F.udf("string")
    def columns(file):
        from pyarrow import fs, parquet

        system, name = fs.FileSystem.from_uri(file)
        return str(parquet.read_schema(name, filesystem=system).remove_metadata())

    if not files:
        return []
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    alike = listed.groupBy(columns("file").alias("columns")).agg(F.sort_array(F.collect_list("file")).alias("files"))
    # Spark lists files as URIs and reads them by plain path.
    return [[unquote(f) for f in r["files"]] for r in alike.orderBy("columns").collect() if r["columns"]]


def read_signal(spark: SparkSession, root: str, signal: str, schema: StructType) -> DataFrame:
    """Every landed file of one signal (``root/<signal>/<partition folders>``) as
    one table of the declared ``schema``, although column types differ from file to
    file (for example a lap's ``Deleted`` flag, boolean or text).

    Files that hold the same types are read together with these types, then cast.
    Files without columns (an empty extract) are passed over; any other file that
    cannot be read fails the scan.
    """
    path = os.path.join(root, signal)
    files = spark.read.schema(schema).option("basePath", path).parquet(path).inputFiles()
    base = unquote(next(iter(files), path)).partition(f"/{signal}/")[0] + f"/{signal}"
    table = spark.createDataFrame([], schema)
    for alike in _files_by_columns(spark, files):
        types = {f.name: f.dataType for f in spark.read.parquet(alike[0]).schema.fields}
        own = StructType([StructField(f.name, types.get(f.name, f.dataType)) for f in schema.fields])
        rows = spark.read.schema(own).option("basePath", base).parquet(*alike)
        table = table.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    return table


def materialize(df: DataFrame, name: str, kind: str, path: str | None = None) -> dict:
    """Publish a model as a temporary view (``kind='view'``) or a Parquet
    table at ``path`` (``kind='table'``); returns its row count and column
    names and types. Counting a view runs its query once."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        rows = df.count()
    elif kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        load_table(df, path)
        rows = df.sparkSession.read.parquet(path).count()
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return {"model": name, "kind": kind, "rows": rows, "columns": [(f.name, f.dataType.simpleString()) for f in df.schema.fields]}


def read_drifting_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON documents, one a line, whose fields and types differ from one to the next.

    Each document is read as a variant and then brought to ``schema``: a field that it
    lacks, or whose value does not fit, is NULL, and numbers written as text are numbers.
    No document is lost, and text stays as it is.
    """
    reader = spark.read.option("singleVariantColumn", "document").option("recursiveFileLookup", "true")
    return reader.json(path).select(F.try_variant_get("document", "$", schema.simpleString()).alias("d")).select(
        *(F.col(f"d.{f.name}") for f in schema.fields)
    )
