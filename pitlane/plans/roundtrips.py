"""Landing-format jobs: fantasy payload JSON per season, partitioned lap
Parquet, and the hand-kept lookup CSV. Each writes into a fresh folder of the
shared folder and reads the result back with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitlane.schemas import FANTASY_PAYLOAD, LAP_TIMINGS, LOOKUP_CSV
from pitlane.session import work_dir
from pitlane.sources import read_table
from pitlane.sources.files import (
    blank_json_partition,
    read_csv_lookup,
    read_json_partitions,
    read_parquet_partitions,
    read_signal,
    write_csv,
    write_json_partitions,
    write_parquet_partitions,
)

PAYLOAD_WITH_SEASON = StructType([*FANTASY_PAYLOAD.fields, StructField("season", LongType())])


def fantasy_payload_documents(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Write the fantasy payloads as JSON documents partitioned by season,
    plus an empty document for the season after the last one, and return the
    document length (payloads) per season partition as read back."""
    payloads = read_table(spark, raw, "fantasy_results")
    write_json_partitions(payloads, out, ["season"])
    last = payloads.agg(F.max("season")).first()[0]
    if last is not None:
        blank_json_partition(spark, out, {"season": int(last) + 1})
    docs = read_json_partitions(spark, out, PAYLOAD_WITH_SEASON)
    return docs.groupBy("season").agg(F.count(F.lit(1)).alias("payloads"))


def json_partition_roundtrip(spark: SparkSession, raw: str) -> DataFrame:
    """Payloads written per season and read back with the declared schema."""
    out = work_dir(spark, "fantasy_json")
    fantasy_payload_documents(spark, raw, out)
    docs = read_json_partitions(spark, out, PAYLOAD_WITH_SEASON)
    return docs.select("season", "abbreviation", "constructor", F.size("race_results").alias("n_race_results"))


def laps_by_weekend(spark: SparkSession, raw: str) -> DataFrame:
    """Laps with their meeting's season and round."""
    meetings = read_table(spark, raw, "race_meetings").select(F.col("id").alias("event_id"), "season", "round_number")
    return read_table(spark, raw, "lap_timings").join(meetings, "event_id", "inner")


LAPS_PARTITIONED = StructType([*LAP_TIMINGS.fields, StructField("season", LongType()), StructField("round_number", LongType())])


def parquet_partition_roundtrip(spark: SparkSession, raw: str) -> DataFrame:
    """Laps written partitioned by season and round (dynamic overwrite) and
    scanned back whole; rows per partition."""
    out = work_dir(spark, "laps_parquet")
    write_parquet_partitions(laps_by_weekend(spark, raw), out, ["season", "round_number"])
    back = read_parquet_partitions(spark, out, LAPS_PARTITIONED)
    return back.groupBy("season", "round_number").agg(F.count(F.lit(1)).alias("row_count"))


def drifting_signal_read(spark: SparkSession, raw: str) -> DataFrame:
    """Laps landed in two batches, one with ``Deleted`` as boolean and one as text,
    and read back as one table in which it is text."""
    out = work_dir(spark, "drifting_laps")
    laps = read_table(spark, raw, "lap_timings")
    flag = F.when(F.col("Deleted") == "True", True).when(F.col("Deleted") == "False", False)
    even = F.col("session_id") % 2 == 0
    laps.where(even).withColumn("Deleted", flag).write.parquet(f"{out}/laps/batch=flags")
    laps.where(~even).write.parquet(f"{out}/laps/batch=text")
    return read_signal(spark, out, "laps", LAP_TIMINGS).select("session_id", "Driver", "LapNumber", "LapTime", "Deleted")


#: What ``drifting_signal_read`` returns (DuckDB dialect).
DRIFTING_SIGNAL_SQL = """
SELECT session_id, Driver, LapNumber, LapTime, CASE WHEN session_id % 2 = 1 THEN Deleted
    WHEN Deleted = 'True' THEN 'true' WHEN Deleted = 'False' THEN 'false' END AS Deleted
FROM lap_timings
"""


def csv_lookup_read(spark: SparkSession, raw: str) -> DataFrame:
    """The lookup written as one CSV file per kind (with a header) and read
    back with the declared schema."""
    out = work_dir(spark, "lookup_csv")
    lookup = read_table(spark, raw, "fantasy_lookup")
    kinds = ("driver", "constructor")
    for kind in kinds:
        write_csv(lookup.filter(F.col("kind") == kind).drop("kind"), os.path.join(out, kind))
    parts = [read_csv_lookup(spark, os.path.join(out, k), LOOKUP_CSV).select(F.lit(k).alias("kind"), "*") for k in kinds]
    return parts[0].unionByName(parts[1])


# Reference SQL over the source tables: a round trip returns what went in.
JSON_PARTITION_ROUNDTRIP_SQL = """
SELECT season, abbreviation, constructor, len(race_results)::INTEGER AS n_race_results FROM fantasy_results
"""

PARQUET_PARTITION_ROUNDTRIP_SQL = """
SELECT m.season, m.round_number, count(*)::BIGINT AS row_count
FROM lap_timings l JOIN race_meetings m ON l.event_id = m.id GROUP BY m.season, m.round_number
"""

CSV_LOOKUP_READ_SQL = """
SELECT kind, id, name, active, team_id, parent_team FROM fantasy_lookup WHERE kind IN ('driver', 'constructor')
"""
