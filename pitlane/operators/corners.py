"""Speed at the corners: where on the track a car gains or loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.laps import valid_laps
from pitlane.plans.joins import broadcast_if_small

# Samples and laps meet in buckets of this many nanoseconds of session time.
BUCKET_NS = 60_000_000_000


def nearest_site(x: Column, y: Column, sites: Column) -> Column:
    """The element of ``sites`` (structs with ``x``, ``y`` and further fields) closest to
    a point; of equally close ones, the first by the further fields.

    Meant for a few dozen sites: every row measures its distance to each of them, so no
    join multiplies the rows.
    """
    distance = lambda s: F.pow(s["x"] - x, 2) + F.pow(s["y"] - y, 2)
    return F.array_min(F.transform(sites, lambda s: F.struct(distance(s).alias("distance"), s["site"].alias("site"))))["site"]


def session_corners(sessions: DataFrame, meetings: DataFrame, corners: DataFrame) -> DataFrame:
    """``session_id`` with the corners of its circuit in that season as one array.
    Corners without a position can't be nearest; sessions without corners drop."""
    site = F.struct(
        F.col("X").alias("x"),
        F.col("Y").alias("y"),
        F.struct(F.col("Number").alias("turn_number"), F.col("Letter").alias("Letter")).alias("site"),
    )
    placed = corners.filter(F.col("X").isNotNull() & F.col("Y").isNotNull())
    circuits = placed.groupBy(F.col("year").alias("season"), F.col("circuit_key").alias("Circuit_Key")).agg(
        F.collect_set(site).alias("corners")
    )
    held = meetings.select(F.col("id").alias("event_id"), "season", "Circuit_Key").join(broadcast_if_small(circuits), ["season", "Circuit_Key"])
    return sessions.select(F.col("id").alias("session_id"), "event_id").join(held, "event_id").select("session_id", "corners").distinct()


def corner_apex_speeds(samples: DataFrame, laps: DataFrame, corners: DataFrame) -> DataFrame:
    """Per session, car and corner: the mean over valid laps of the lowest speed near that
    corner, in how many laps there was one, and how far it is below the best car's.

    ``corners`` comes from :func:`session_corners`. A sample belongs to the corner nearest
    to it and to the laps whose session time holds it. Laps are listed once for each
    minute they touch, so samples meet only laps of their own minute, and a busy car is
    spread over many tasks. Repeated laps and samples change nothing.
    """
    minute = lambda time: F.floor(F.col(time) / F.lit(BUCKET_NS)).cast("bigint")
    spans = valid_laps(laps).select(
        "session_id", F.col("DriverNumber").alias("car_number"), "LapNumber", F.col("LapStartTime").alias("start"), F.col("Time").alias("end")
    )
    spans = spans.filter(F.col("start") < F.col("end")).distinct()
    spans = spans.withColumn("minute", F.explode(F.sequence(minute("start"), minute("end"))))
    placed = samples.filter((F.col("Speed") >= 1) & ~F.isnan("Speed") & F.col("X").isNotNull() & F.col("Y").isNotNull())
    placed = placed.select("session_id", "car_number", "SessionTime", "Speed", "X", "Y", minute("SessionTime").alias("minute"))
    driven = placed.join(spans, ["session_id", "car_number", "minute"]).filter(
        (F.col("start") <= F.col("SessionTime")) & (F.col("SessionTime") < F.col("end"))
    )
    driven = driven.join(broadcast_if_small(corners), "session_id")
    turn = ["session_id", "car_number", "turn_number", "Letter"]
    near = driven.select(
        "session_id", "car_number", "LapNumber", "Speed", nearest_site(F.col("X"), F.col("Y"), F.col("corners")).alias("corner")
    ).select("*", "corner.*")
    apexes = near.groupBy(*turn, "LapNumber").agg(F.min("Speed").alias("apex_speed"))
    cars = apexes.groupBy(*turn).agg(F.count(F.lit(1)).alias("laps"), F.avg("apex_speed").alias("avg_apex_speed"))
    best = F.max("avg_apex_speed").over(Window.partitionBy("session_id", "turn_number", "Letter"))  # one row a car
    return cars.select(*turn, "laps", "avg_apex_speed", (best - F.col("avg_apex_speed")).alias("gap_to_best"))


# Reference SQL (DuckDB, raw tables as views): every sample against every corner.
CORNER_APEX_SPEEDS_SQL = """
WITH lap AS (
  SELECT DISTINCT session_id, DriverNumber, LapNumber, LapStartTime, Time FROM lap_timings
  WHERE PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1'
), corner AS (
  SELECT DISTINCT s.id AS session_id, c.Number, c.Letter, c.X, c.Y FROM track_sessions s
  JOIN race_meetings m ON s.event_id = m.id
  JOIN circuit_corners c ON c.year = m.season AND c.circuit_key = m.Circuit_Key
  WHERE c.X IS NOT NULL AND c.Y IS NOT NULL
), sample AS (
  SELECT DISTINCT session_id, car_number, SessionTime, Speed, X, Y FROM telemetry_samples
  WHERE Speed >= 1 AND NOT isnan(Speed) AND X IS NOT NULL AND Y IS NOT NULL
), near AS (
  SELECT t.*, c.Number, c.Letter FROM sample t JOIN corner c USING (session_id)
  QUALIFY row_number() OVER (PARTITION BY t.session_id, t.car_number, t.SessionTime, t.Speed, t.X, t.Y
    ORDER BY (c.X - t.X) * (c.X - t.X) + (c.Y - t.Y) * (c.Y - t.Y), c.Number, c.Letter) = 1
), apex AS (
  SELECT n.session_id, n.car_number, n.Number, n.Letter, l.LapNumber, min(n.Speed) AS speed
  FROM near n JOIN lap l ON n.session_id = l.session_id AND n.car_number = l.DriverNumber
    AND l.LapStartTime <= n.SessionTime AND n.SessionTime < l.Time
  GROUP BY ALL
), car AS (
  SELECT session_id, car_number, Number AS turn_number, Letter, count(*) AS laps, avg(speed) AS avg_apex_speed
  FROM apex GROUP BY ALL
)
SELECT *, max(avg_apex_speed) OVER (PARTITION BY session_id, turn_number, Letter) - avg_apex_speed AS gap_to_best FROM car
"""
