"""Lap timing: validity intervals, staging, and tyre degradation.

Tyre degradation answers "how much slower does each driver get per lap of tyre
age, on each compound?". Valid (green-flag, non-pit) laps are compared with the
driver's best lap on that compound; the least-squares slope of that gap against
tyre age is the degradation rate. Stints are compared with the constructor's
best stint pace at the meeting.

Group minima are computed as aggregates joined back on their keys rather than
as unordered windows: the aggregate is partial (map-side), and the join lets
adaptive execution split a hot key instead of sending a whole group to one
task. A NULL key then matches nothing, which is the intended semantics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions import ieee_divide, safe_divide
from pitlane.operators.as_of import join_as_of
from pitlane.operators.series import next_name, with_neighbours

LAP_SERIES = ["session_id", "Driver"]
LAP_BUCKET = "_lap_bucket"
# Laps of a driver's session are cut into buckets of this many lap numbers.
LAPS_PER_BUCKET = 25


def valid_laps(laps: DataFrame) -> DataFrame:
    """Green-flag laps that neither start nor end in the pit lane.

    ``TrackStatus`` is text and must be exactly ``'1'``.
    """
    return laps.filter(F.col("PitInTime").isNull() & F.col("PitOutTime").isNull() & (F.col("TrackStatus") == "1"))


def _join_back(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    return df.join(groups, on=keys, how="left")


def lap_gaps(laps: DataFrame) -> DataFrame:
    """Valid laps with ``pct_away_from_best_lap``: the lap's relative gap to the
    fastest valid lap of the same session, driver and compound (all stints).

    NULL when the lap time, the compound or the best is NULL, or the best is 0.
    """
    keys = ["session_id", "Driver", "Compound"]
    v = valid_laps(laps)
    best = v.groupBy(*keys).agg(F.min("LapTime").alias("_best_lap"))
    j = _join_back(v, best, keys)
    return j.withColumn(
        "pct_away_from_best_lap", safe_divide(F.col("LapTime"), F.col("_best_lap")) - F.lit(1.0)
    ).drop("_best_lap")


SECTORS = ["Sector1Time", "Sector2Time", "Sector3Time"]


def sector_gap_to_best(laps: DataFrame) -> DataFrame:
    """Valid laps with each sector time's relative gap to the driver's best
    valid time in that sector on the same compound in the session (the bests
    may come from different laps), showing where on the lap a tyre loses
    time. NULL when the sector time, the compound or the best is NULL, or the
    best is 0. The bests are one partial aggregate joined back, as for the
    lap gap."""
    keys = ["session_id", "Driver", "Compound"]
    v = valid_laps(laps)
    best = v.groupBy(*keys).agg(*[F.min(c).alias(f"_best_{c}") for c in SECTORS])
    j = _join_back(v, best, keys)
    return j.select(
        "session_id", "event_id",
        F.col("Driver").alias("driver_code"), F.col("Compound").alias("tyre_compound"),
        F.col("LapNumber").alias("lap_number"), F.col("TyreLife").alias("tyre_age_laps"),
        *[(safe_divide(F.col(c), F.col(f"_best_{c}")) - F.lit(1.0)).alias(f"sector{i}_pct_away_from_best")
          for i, c in enumerate(SECTORS, start=1)],
    )


def lap_gap_to_best(laps: DataFrame) -> DataFrame:
    return lap_gaps(laps).select(
        "session_id", "event_id",
        F.col("Driver").alias("driver_code"), F.col("Compound").alias("tyre_compound"),
        F.col("LapNumber").alias("lap_number"), F.col("TyreLife").alias("tyre_age_laps"),
        "pct_away_from_best_lap",
    )


def least_squares_slope(x: Column, y: Column, complete_cases: bool = False, prefix: str = "_") -> tuple[Column, ...]:
    """Aggregates whose combination is the slope of y on x.

    ``n`` counts every row, including rows with a NULL x or y, while each sum
    skips its own NULLs (the warehouse's definition); ``complete_cases``
    restricts all of them to rows where both are known. ``prefix`` names the
    sums, so several slopes can share one aggregate.
    """
    if complete_cases:
        both = x.isNotNull() & y.isNotNull()
        x = F.when(both, x)
        y = F.when(both, y)
        n = F.count_if(both)
    else:
        n = F.count(F.lit(1))
    return (
        n.alias(f"{prefix}n"), F.sum(x).alias(f"{prefix}sx"), F.sum(y).alias(f"{prefix}sy"),
        F.sum(x * y).alias(f"{prefix}sxy"), F.sum(x * x).alias(f"{prefix}sxx"),
    )


def slope_from_sums(prefix: str = "_") -> Column:
    n = F.col(f"{prefix}n").cast("double")
    sx, sy, sxy, sxx = (F.col(f"{prefix}{c}") for c in ("sx", "sy", "sxy", "sxx"))
    return ieee_divide(n * sxy - sx * sy, n * sxx - sx * sx)


def tyre_aging_slopes(laps: DataFrame, complete_cases: bool = False) -> DataFrame:
    """Per session, meeting, team, driver and compound, the least-squares slope
    of the gap to best against tyre age. x/0 is ±Inf and 0/0 NaN (one lap, or
    one tyre age repeated), never an error."""
    g = lap_gaps(laps)
    out = g.groupBy("session_id", "event_id", "Team", "Driver", "Compound").agg(
        *least_squares_slope(F.col("TyreLife"), F.col("pct_away_from_best_lap"), complete_cases)
    )
    return out.select(
        "session_id", "event_id",
        F.col("Team").alias("constructor_name"), F.col("Driver").alias("driver_code"),
        F.col("Compound").alias("tyre_compound"),
        slope_from_sums().alias("tyre_age_factor"),
    )


def tyre_stints(laps: DataFrame) -> DataFrame:
    """Per driver stint on one compound: total time of its valid laps (ns) and
    the number of those laps with a known tyre age."""
    v = valid_laps(laps)
    return v.groupBy("session_id", "event_id", "Team", "Driver", "DriverNumber", "Stint", "Compound").agg(
        F.sum("LapTime").alias("total_stint_time"), F.count("TyreLife").alias("stint_length")
    ).select(
        "session_id", "event_id",
        F.col("Team").alias("constructor_name"), F.col("Driver").alias("driver_code"),
        F.col("DriverNumber").alias("driver_number"), F.col("Stint").alias("stint_number"),
        F.col("Compound").alias("tyre_compound"), "total_stint_time", "stint_length",
    )


def stint_gap_to_best(stints: DataFrame) -> DataFrame:
    """Each stint's pace (mean lap time) relative to the best stint pace of its
    constructor at the meeting. A stint with no known tyre age has infinite or
    NaN pace; NULL when the best is 0 or a key is NULL."""
    keys = ["event_id", "constructor_name"]
    s = stints.withColumn("_pace", ieee_divide(F.col("total_stint_time"), F.col("stint_length")))
    best = s.groupBy(*keys).agg(F.min("_pace").alias("_best_pace"))
    j = _join_back(s, best, keys)
    return j.select(
        "event_id", "constructor_name", "tyre_compound", "driver_code", "stint_number",
        (safe_divide(F.col("_pace"), F.col("_best_pace")) - F.lit(1.0)).alias("pct_away_from_best_tyre"),
    )


def constructor_tyre_aging(slopes: DataFrame, finite_only: bool = False) -> DataFrame:
    """Mean degradation slope per meeting, constructor and compound. One NaN
    makes the mean NaN unless ``finite_only`` skips non-finite slopes."""
    f = F.col("tyre_age_factor")
    if finite_only:
        f = F.when(~F.isnan(f) & (F.abs(f) != F.lit(float("inf"))), f)
    return slopes.groupBy("event_id", "constructor_name", "tyre_compound").agg(F.avg(f).alias("avg_tyre_age_factor"))


def tyre_event_constructor(stint_gaps: DataFrame, aging: DataFrame) -> DataFrame:
    """Each stint's pace gap beside its constructor's mean slope on that
    compound at the meeting: one row per stint, NULL keys never match."""
    keys = ["event_id", "constructor_name", "tyre_compound"]
    return stint_gaps.join(aging, on=keys, how="inner").select(
        *keys, "avg_tyre_age_factor", "pct_away_from_best_tyre"
    )


def tyre_event_performance(facts: DataFrame, dim_events: DataFrame) -> DataFrame:
    """Per meeting and compound, plain means of the degradation slope and of
    the stint-pace gap over the stint rows, with the meeting's names."""
    agg = facts.groupBy("event_id", "tyre_compound").agg(
        F.avg("avg_tyre_age_factor").alias("avg_tyre_age_factor"),
        F.avg("pct_away_from_best_tyre").alias("avg_pct_away_from_best_tyre"),
    )
    names = dim_events.select("event_id", "season", "event_name", "country_code", "circuit_shortname")
    return agg.join(names, on="event_id", how="inner").select(
        "event_id", "season", "event_name", "country_code", "circuit_shortname",
        "tyre_compound", "avg_tyre_age_factor", "avg_pct_away_from_best_tyre",
    )


def _lap_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("LapNumber", "Time", "LapStartDate", "LapTime", "Stint", "TyreLife")]


def with_lap_intervals(laps: DataFrame) -> DataFrame:
    """Add ``next_lap_start_timestamp``: the start of the driver's next lap in
    the session (by lap number, then time), NULL on the last lap."""
    b = laps.withColumn(LAP_BUCKET, F.floor(F.col("LapNumber") / F.lit(LAPS_PER_BUCKET)).cast("bigint"))
    x = with_neighbours(b, LAP_SERIES, LAP_BUCKET, _lap_order(), ["LapStartDate"], after=1)
    return x.select(*laps.columns, F.col(next_name("LapStartDate", 1)).alias("next_lap_start_timestamp"))


def lap_intervals(laps: DataFrame) -> DataFrame:
    x = with_lap_intervals(laps.select("session_id", "Driver", "LapNumber", "Time", "LapStartDate", "LapTime", "Stint", "TyreLife"))
    return x.select(
        "session_id", F.col("Driver").alias("driver_code"), F.col("LapNumber").alias("lap_number"),
        F.col("Time").alias("session_time_lap_end"), F.col("LapStartDate").alias("lap_start_timestamp"),
        "next_lap_start_timestamp",
    )


# Lap starts and weather samples meet in buckets of this many nanoseconds (30 minutes).
WEATHER_BUCKET_NS = 1_800_000_000_000


def lap_weather(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Each lap with the weather of its session when it started: the latest sample not
    after the start. Laps before the first sample, without a start or in a session
    without weather have NULL measures. Samples at the same time are averaged; it rains
    if any of them says so."""
    measures = {
        "air_temperature": F.avg("AirTemp"),
        "track_temperature": F.avg("TrackTemp"),
        "humidity": F.avg("Humidity"),
        "wind_speed": F.avg("WindSpeed"),
        "is_raining": F.bool_or("Rainfall"),
    }
    rows = laps.select("session_id", "Driver", "LapNumber", "LapTime", "LapStartTime")
    return join_as_of(rows, "LapStartTime", weather, "Time", ["session_id"], measures, WEATHER_BUCKET_NS).select(
        "session_id", F.col("Driver").alias("driver_code"), F.col("LapNumber").alias("lap_number"),
        F.col("LapTime").alias("lap_time"), *measures,
    )


def stage_laps(laps: DataFrame) -> DataFrame:
    """Laps with their public column names and validity interval."""
    x = with_lap_intervals(laps)
    return x.select(
        "session_id", "event_id",
        F.col("Driver").alias("driver_code"), F.col("DriverNumber").alias("driver_number"),
        F.col("Time").alias("session_time_lap_end"), F.col("LapTime").alias("lap_time"),
        F.col("LapNumber").alias("lap_number"), F.col("Stint").alias("stint_number"),
        F.col("PitOutTime").alias("pit_out_time"), F.col("PitInTime").alias("pit_in_time"),
        F.col("Sector1Time").alias("sector_1_time"), F.col("Sector2Time").alias("sector_2_time"),
        F.col("Sector3Time").alias("sector_3_time"),
        F.col("Sector1SessionTime").alias("sector_1_session_time"),
        F.col("Sector2SessionTime").alias("sector_2_session_time"),
        F.col("Sector3SessionTime").alias("sector_3_session_time"),
        F.col("SpeedI1").alias("speed_trap_1"), F.col("SpeedI2").alias("speed_trap_2"),
        F.col("SpeedFL").alias("speed_trap_start_finish"), F.col("SpeedST").alias("speed_trap_longest_straight"),
        F.col("IsPersonalBest").alias("is_personal_best"), F.col("Compound").alias("tyre_compound"),
        F.col("TyreLife").alias("tyre_age_laps"), F.col("FreshTyre").alias("is_fresh_tyre"),
        F.col("Team").alias("constructor_name"), F.col("LapStartTime").alias("session_time_lap_start"),
        F.col("LapStartDate").alias("lap_start_timestamp"), "next_lap_start_timestamp",
        F.col("TrackStatus").alias("track_status"), F.col("Position").alias("current_position"),
        F.col("Deleted").alias("is_deleted"), F.col("DeletedReason").alias("deleted_reason"),
        F.col("IsGenerated").alias("is_generated"), F.col("IsAccurate").alias("is_accurate"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) used by the tests.

_VALID = "SELECT * FROM lap_timings WHERE PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1'"

VALID_LAPS_SQL = f"""
SELECT session_id, event_id, Driver, LapNumber, LapTime, TrackStatus FROM ({_VALID})
"""

_GAPS = f"""
SELECT v.*, CASE WHEN b.best = 0 THEN NULL ELSE v.LapTime / b.best END - 1.0 AS pct_away_from_best_lap
FROM ({_VALID}) v
LEFT JOIN (SELECT session_id, Driver, Compound, min(LapTime) AS best FROM ({_VALID})
           GROUP BY ALL) b
  ON v.session_id = b.session_id AND v.Driver = b.Driver AND v.Compound = b.Compound
"""

LAP_GAP_TO_BEST_SQL = f"""
SELECT session_id, event_id, Driver AS driver_code, Compound AS tyre_compound,
  LapNumber AS lap_number, TyreLife AS tyre_age_laps, pct_away_from_best_lap
FROM ({_GAPS})
"""

SECTOR_GAP_TO_BEST_SQL = f"""
SELECT v.session_id, v.event_id, v.Driver AS driver_code, v.Compound AS tyre_compound,
  v.LapNumber AS lap_number, v.TyreLife AS tyre_age_laps,
  CASE WHEN b.b1 = 0 THEN NULL ELSE v.Sector1Time / b.b1 END - 1.0 AS sector1_pct_away_from_best,
  CASE WHEN b.b2 = 0 THEN NULL ELSE v.Sector2Time / b.b2 END - 1.0 AS sector2_pct_away_from_best,
  CASE WHEN b.b3 = 0 THEN NULL ELSE v.Sector3Time / b.b3 END - 1.0 AS sector3_pct_away_from_best
FROM ({_VALID}) v
LEFT JOIN (SELECT session_id, Driver, Compound, min(Sector1Time) AS b1, min(Sector2Time) AS b2,
             min(Sector3Time) AS b3 FROM ({_VALID}) GROUP BY ALL) b
  ON v.session_id = b.session_id AND v.Driver = b.Driver AND v.Compound = b.Compound
"""

TYRE_AGING_SLOPES_SQL = f"""
WITH s AS (
  SELECT session_id, event_id, Team, Driver, Compound, count(*)::DOUBLE AS n,
    sum(TyreLife) AS sx, sum(pct_away_from_best_lap) AS sy,
    sum(TyreLife * pct_away_from_best_lap) AS sxy, sum(TyreLife * TyreLife) AS sxx
  FROM ({_GAPS}) GROUP BY ALL
)
SELECT session_id, event_id, Team AS constructor_name, Driver AS driver_code, Compound AS tyre_compound,
  CASE WHEN n * sxx - sx * sx = 0 THEN (n * sxy - sx * sy) * 'inf'::DOUBLE
       ELSE (n * sxy - sx * sy) / (n * sxx - sx * sx) END AS tyre_age_factor
FROM s
"""

TYRE_STINTS_SQL = f"""
SELECT session_id, event_id, Team AS constructor_name, Driver AS driver_code, DriverNumber AS driver_number,
  Stint AS stint_number, Compound AS tyre_compound, sum(LapTime)::BIGINT AS total_stint_time,
  count(TyreLife)::BIGINT AS stint_length
FROM ({_VALID}) GROUP BY ALL
"""

_STINT_GAPS = f"""
WITH s AS (
  SELECT *, CASE WHEN stint_length = 0 THEN total_stint_time * 'inf'::DOUBLE
                 ELSE total_stint_time / stint_length END AS pace
  FROM ({TYRE_STINTS_SQL})
), b AS (SELECT event_id, constructor_name, min(pace) AS best FROM s GROUP BY ALL)
SELECT s.event_id, s.constructor_name, s.tyre_compound, s.driver_code, s.stint_number,
  CASE WHEN b.best = 0 THEN NULL ELSE s.pace / b.best END - 1.0 AS pct_away_from_best_tyre
FROM s LEFT JOIN b ON s.event_id = b.event_id AND s.constructor_name = b.constructor_name
"""

STINT_GAP_TO_BEST_SQL = _STINT_GAPS

CONSTRUCTOR_TYRE_AGING_SQL = f"""
SELECT event_id, constructor_name, tyre_compound, avg(tyre_age_factor) AS avg_tyre_age_factor
FROM ({TYRE_AGING_SLOPES_SQL}) GROUP BY ALL
"""

TYRE_EVENT_CONSTRUCTOR_SQL = f"""
SELECT g.event_id, g.constructor_name, g.tyre_compound, a.avg_tyre_age_factor, g.pct_away_from_best_tyre
FROM ({_STINT_GAPS}) g
JOIN ({CONSTRUCTOR_TYRE_AGING_SQL}) a
  ON g.event_id = a.event_id AND g.constructor_name = a.constructor_name AND g.tyre_compound = a.tyre_compound
"""

LAP_INTERVALS_SQL = """
SELECT session_id, Driver AS driver_code, LapNumber AS lap_number, Time AS session_time_lap_end,
  LapStartDate AS lap_start_timestamp,
  lead(LapStartDate) OVER (PARTITION BY session_id, Driver ORDER BY LapNumber ASC NULLS FIRST,
    Time ASC NULLS FIRST, LapStartDate ASC NULLS FIRST, LapTime ASC NULLS FIRST,
    Stint ASC NULLS FIRST, TyreLife ASC NULLS FIRST) AS next_lap_start_timestamp
FROM lap_timings
"""

LAP_WEATHER_SQL = """
WITH w AS (
  SELECT session_id, Time, avg(AirTemp) AS air_temperature, avg(TrackTemp) AS track_temperature,
    avg(Humidity) AS humidity, avg(WindSpeed) AS wind_speed, bool_or(Rainfall) AS is_raining
  FROM weather_samples WHERE Time IS NOT NULL GROUP BY ALL
)
SELECT l.session_id, l.Driver AS driver_code, l.LapNumber AS lap_number, l.LapTime AS lap_time,
  w.air_temperature, w.track_temperature, w.humidity, w.wind_speed, w.is_raining
FROM lap_timings l ASOF LEFT JOIN w ON l.session_id = w.session_id AND l.LapStartTime >= w.Time
"""

STG_LAPS_SQL = f"""
SELECT l.session_id, l.event_id, l.Driver AS driver_code, l.LapNumber AS lap_number, l.LapTime AS lap_time,
  l.Compound AS tyre_compound, l.TyreLife AS tyre_age_laps, l.TrackStatus AS track_status,
  l.Deleted AS is_deleted
FROM lap_timings l
"""


def tyre_event_performance_sql(dim_events_sql: str) -> str:
    return f"""
SELECT f.event_id, e.season, e.event_name, e.country_code, e.circuit_shortname, f.tyre_compound,
  f.avg_tyre_age_factor, f.avg_pct_away_from_best_tyre
FROM (SELECT event_id, tyre_compound, avg(avg_tyre_age_factor) AS avg_tyre_age_factor,
        avg(pct_away_from_best_tyre) AS avg_pct_away_from_best_tyre
      FROM ({TYRE_EVENT_CONSTRUCTOR_SQL}) GROUP BY ALL) f
JOIN ({dim_events_sql}) e ON f.event_id = e.event_id
"""


def _tyre_event_performance_sql() -> str:
    from pitlane.operators.sessions import DIM_EVENTS_SQL

    return tyre_event_performance_sql(DIM_EVENTS_SQL)


TYRE_EVENT_PERFORMANCE_SQL = _tyre_event_performance_sql()


# Samples and lap intervals meet in buckets of this many seconds.
LAP_JOIN_BUCKET_SECONDS = 60
EPOCH = "1970-01-01 00:00:00"


def _second_bucket(ts: Column, width: int) -> Column:
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, ts) / F.lit(width)).cast("bigint")


def attach_laps(
    samples: DataFrame,
    laps: DataFrame,
    bucket_seconds: int = LAP_JOIN_BUCKET_SECONDS,
    time_col: str = "Date",
    keep: tuple[str, ...] = ("SessionTime", "Date", "Speed"),
) -> DataFrame:
    """Each sample with the lap whose validity interval holds its timestamp
    (``time_col``, the raw ``Date`` by default):
    ``lap_start_timestamp <= Date < end``, where the end is the next lap's
    start, or for a driver's last lap its start plus its lap time. Samples in
    no lap keep NULL lap columns; a sample inside two overlapping intervals
    gets a row for each.

    This is a range join done as an equi-join: every interval is listed once
    per time bucket it touches (a lap spans two or three one-minute buckets),
    samples are keyed by their own bucket, and the join on (session, car,
    bucket) plus the interval condition never compares all pairs of a car's
    samples and laps, and splits a busy car over many join tasks.
    """
    intervals = with_lap_intervals(laps).select(
        "session_id", F.col("DriverNumber").alias("_car"), F.col("LapNumber").alias("lap_number"),
        F.col("LapStartDate").alias("lap_start_timestamp"),
        F.coalesce(
            F.col("next_lap_start_timestamp"),
            F.timestamp_add("MICROSECOND", F.expr("LapTime div 1000"), F.col("LapStartDate")),
        ).alias("lap_end_timestamp"),
    ).filter(F.col("lap_start_timestamp").isNotNull() & (F.col("lap_end_timestamp") > F.col("lap_start_timestamp")))
    spread = intervals.withColumn(
        "_bucket",
        F.explode(F.sequence(_second_bucket(F.col("lap_start_timestamp"), bucket_seconds),
                             _second_bucket(F.col("lap_end_timestamp"), bucket_seconds))),
    )
    s = samples.withColumn("_bucket", _second_bucket(F.col(time_col), bucket_seconds))
    cond = (
        (s["session_id"] == spread["session_id"]) & (s["car_number"] == spread["_car"]) & (s["_bucket"] == spread["_bucket"])
        & (s[time_col] >= spread["lap_start_timestamp"]) & (s[time_col] < spread["lap_end_timestamp"])
    )
    j = s.join(spread, cond, "left")
    return j.select(
        s["session_id"], s["car_number"], *[s[c] for c in keep], "lap_number", "lap_start_timestamp",
        "lap_end_timestamp",
    )


# Each lap's validity interval, as the brute-force range joins below use it.
LAP_VALIDITY_SQL = """
  SELECT session_id, DriverNumber, LapNumber AS lap_number, LapStartDate AS lap_start_timestamp,
    coalesce(lead(LapStartDate) OVER (PARTITION BY session_id, Driver ORDER BY LapNumber ASC NULLS FIRST,
      Time ASC NULLS FIRST, LapStartDate ASC NULLS FIRST, LapTime ASC NULLS FIRST, Stint ASC NULLS FIRST,
      TyreLife ASC NULLS FIRST), LapStartDate + to_microseconds(CAST(trunc(LapTime / 1000) AS BIGINT))) AS lap_end_timestamp
  FROM lap_timings
"""

# Brute-force reference: every sample against every interval of its car.
TELEMETRY_LAP_POSITIONS_SQL = f"""
WITH li AS ({LAP_VALIDITY_SQL})
SELECT t.session_id, t.car_number, t.SessionTime, t.Date, t.Speed, li.lap_number, li.lap_start_timestamp,
  li.lap_end_timestamp
FROM telemetry_samples t
LEFT JOIN li ON t.session_id = li.session_id AND t.car_number = li.DriverNumber
  AND li.lap_start_timestamp IS NOT NULL AND li.lap_end_timestamp > li.lap_start_timestamp
  AND t.Date >= li.lap_start_timestamp AND t.Date < li.lap_end_timestamp
"""
