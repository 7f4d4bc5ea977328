"""Sessions, weather, circuits and the meeting and session dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pitlane.functions import offset_seconds
from pitlane.operators.series import next_name, with_neighbours

WEATHER_BUCKET = "_weather_bucket"
# Weather samples of a session are cut into buckets of this many nanoseconds (30 minutes).
WEATHER_BUCKET_NS = 1_800_000_000_000


def session_utc_times(sessions: DataFrame, true_utc: bool = False) -> DataFrame:
    """Parse local start and end times and the UTC offset text.

    By default the offset is *added* to the local time, which keeps the
    warehouse's historical values; ``true_utc`` subtracts it instead. A NULL or unparsable
    offset shifts nothing.
    """
    secs = F.coalesce(offset_seconds(F.col("local_timezone_utc_offset")), F.lit(0.0))
    micros = (secs * F.lit(1_000_000)).cast("bigint")
    if true_utc:
        micros = -micros

    def shift(c: str):
        return F.timestamp_add("MICROSECOND", micros, F.col(c).try_cast("timestamp_ntz"))

    return sessions.select(
        F.col("id").alias("session_id"), "event_id", "session_number",
        F.col("name").alias("session_name"), F.col("type").alias("session_type"),
        shift("start_date").alias("utc_start_datetime"), shift("end_date").alias("utc_end_datetime"),
    )


def weather_intervals(weather: DataFrame, session_times: DataFrame) -> DataFrame:
    """Each weather sample gets an absolute start (session start + elapsed
    time, truncated to microseconds) and ends at the next sample of its
    session; the last sample ends at its own start."""
    starts = session_times.select("session_id", "utc_start_datetime")
    w = weather.join(starts, on="session_id", how="inner").withColumn(
        "from_timestamp",
        F.timestamp_add("MICROSECOND", F.expr("Time div 1000"), F.col("utc_start_datetime")),
    ).withColumn(WEATHER_BUCKET, F.floor(F.col("Time") / F.lit(WEATHER_BUCKET_NS)).cast("bigint"))
    x = with_neighbours(
        w, ["session_id"], WEATHER_BUCKET, [F.col("Time").asc_nulls_first()], ["from_timestamp"], after=1
    )
    return x.select(
        "session_id", "event_id", "from_timestamp",
        F.coalesce(F.col(next_name("from_timestamp", 1)), F.col("from_timestamp")).alias("to_timestamp"),
        F.col("AirTemp").alias("air_temperature"), F.col("TrackTemp").alias("track_temperature"),
        F.col("Humidity").alias("humidity"), F.col("Pressure").alias("pressure"),
        F.col("Rainfall").alias("is_raining"), F.col("WindDirection").alias("wind_direction_degrees"),
        F.col("WindSpeed").alias("wind_speed"),
    )


def session_weather(weather: DataFrame) -> DataFrame:
    """Per session: mean air and track temperature, humidity and wind speed,
    and the share of samples with rain (by sample count, not time)."""
    return weather.groupBy("session_id", "event_id").agg(
        F.avg("AirTemp").alias("avg_air_temperature"),
        F.avg("TrackTemp").alias("avg_track_temperature"),
        F.avg("Humidity").alias("avg_humidity"),
        F.avg("WindSpeed").alias("avg_wind_speed"),
        F.avg(F.col("Rainfall").cast("double")).alias("raining_percentage_of_session_time"),
    )


def corner_spacing(corners: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Straight-line distance from each corner to the previous one of its
    circuit and season (turn number, then letter); the first corner is
    measured from ``fill`` (the origin) or is NULL when ``fill`` is None.

    A circuit has a few dozen corners, so one window per circuit is small.
    """
    w = Window.partitionBy("year", "circuit_key").orderBy(F.col("Number").asc_nulls_first(), F.col("Letter").asc_nulls_first())
    if fill is None:
        px, py = F.lag("X", 1).over(w), F.lag("Y", 1).over(w)
    else:
        px, py = F.lag("X", 1, fill).over(w), F.lag("Y", 1, fill).over(w)
    return corners.select(
        F.col("year").alias("season"), "circuit_key", F.col("Number").alias("turn_number"), "Letter",
        F.col("X").alias("x_coordinate"), F.col("Y").alias("y_coordinate"), F.col("Angle").alias("turn_angle"),
        F.sqrt(F.pow(F.col("X") - px, 2) + F.pow(F.col("Y") - py, 2)).alias("distance_from_last_corner"),
    )


CIRCUIT_MEASURES = [
    "count_slow_corners", "count_medium_corners", "count_fast_corners", "straight_length",
    "count_short_accelerations", "count_medium_accelerations", "count_long_accelerations",
]


def dim_circuits(spacing: DataFrame) -> DataFrame:
    """Per season and circuit, corner counts by angle and straight counts by
    length. Buckets overlap at 60° and 300 m, and values below 1 count nowhere,
    by definition."""
    a, d = F.col("turn_angle"), F.col("distance_from_last_corner")
    return spacing.groupBy("season", "circuit_key").agg(
        F.count_if(a > 90).alias("count_slow_corners"),
        F.count_if(a.between(60, 90)).alias("count_medium_corners"),
        F.count_if(a.between(1, 60)).alias("count_fast_corners"),
        F.sum(d).alias("straight_length"),
        F.count_if(d.between(1, 300)).alias("count_short_accelerations"),
        F.count_if(d.between(300, 700)).alias("count_medium_accelerations"),
        F.count_if(d > 700).alias("count_long_accelerations"),
    )


def stage_events(meetings: DataFrame) -> DataFrame:
    return meetings.select(
        F.col("id").alias("event_id"), F.col("name").alias("event_name"),
        F.col("Country_Key").alias("country_key"), F.col("Country_Code").alias("country_code"),
        F.col("Circuit_Key").alias("circuit_key"), F.col("Circuit_ShortName").alias("circuit_shortname"),
        "season", "round_number",
    )


def dim_events(meetings: DataFrame, circuits: DataFrame) -> DataFrame:
    """Meetings with their circuit's measures for that season; meetings whose
    circuit has no corners drop out (inner join)."""
    e = stage_events(meetings)
    return e.join(circuits, on=["circuit_key", "season"], how="inner").select(
        "event_id", "event_name", "country_key", "country_code", "circuit_key", "circuit_shortname",
        "season", "round_number", *CIRCUIT_MEASURES,
    )


def dim_sessions(events: DataFrame, session_times: DataFrame, weather: DataFrame, rounds: DataFrame) -> DataFrame:
    """Sessions with their meeting, circuit measures, session weather and the
    fantasy round's format. Sessions without weather and meetings without
    corners drop; a missing fantasy round leaves NULLs."""
    j = events.join(session_times, on="event_id", how="inner")
    j = j.join(weather, on=["session_id", "event_id"], how="inner")
    r = rounds.select("season", "round_number", "event_format", "has_fantasy_results")
    j = j.join(r, on=["season", "round_number"], how="left")
    return j.select(
        "session_id", "event_id", "session_number", "session_name", "session_type",
        "utc_start_datetime", "utc_end_datetime", "season", "round_number", "event_name",
        "country_key", "country_code", "circuit_key", "circuit_shortname", *CIRCUIT_MEASURES,
        "avg_air_temperature", "avg_track_temperature", "avg_humidity", "avg_wind_speed",
        "raining_percentage_of_session_time", "event_format", "has_fantasy_results",
    )


def tyre_compound_rows(tyres: DataFrame) -> DataFrame:
    """One row per compound of each season's compound-to-colour map."""
    return tyres.select(F.explode("compound_colors").alias("compound", "color"), "season")


def completed_event_counts(meetings: DataFrame, as_of) -> DataFrame:
    """Per season, meetings that are not testing and are scheduled on or
    before ``as_of`` (a timestamp or its text)."""
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    done = (F.col("EventFormat") != "testing") & (F.col("EventDate") <= cutoff)
    return meetings.groupBy("season").agg(F.count_if(done).alias("completed_events"))


def valid_rounds(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Requested (season, round) pairs within the season's completed count."""
    c = counts.select(F.col("season").alias("_season"), "completed_events")
    return requests.join(
        c, (requests["season"] == c["_season"]) & (requests["round_number"] <= c["completed_events"]), "left_semi"
    )


def signal_coverage(sessions: DataFrame, meetings: DataFrame, signals: dict[str, DataFrame]) -> DataFrame:
    """Sessions with no saved rows of a signal, named
    ``missing_{signal}_{season}_{round}_{session_number}``."""
    keyed = sessions.select(F.col("id").alias("session_id"), "event_id", "session_number").join(
        meetings.select(F.col("id").alias("event_id"), "season", "round_number"), on="event_id", how="inner"
    )
    gaps = None
    for name, df in signals.items():
        present = df.select("session_id").distinct()
        missing = keyed.join(present, on="session_id", how="left_anti").select(
            "session_id", F.lit(name).alias("signal"),
            F.concat_ws("_", F.lit("missing"), F.lit(name), F.col("season").cast("string"),
                        F.col("round_number").cast("string"), F.col("session_number")).alias("gap"),
        )
        gaps = missing if gaps is None else gaps.unionByName(missing)
    return gaps


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) used by the tests.

_OFFSET_SECONDS = r"""(CASE WHEN regexp_matches(local_timezone_utc_offset,
  '^\s*(?:(-?\d+) days?, )?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\s*$') THEN
  coalesce(TRY_CAST(regexp_extract(local_timezone_utc_offset, '^\s*(?:(-?\d+) days?, )?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\s*$', 1) AS BIGINT), 0) * 86400
  + TRY_CAST(regexp_extract(local_timezone_utc_offset, '^\s*(?:(-?\d+) days?, )?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\s*$', 2) AS BIGINT) * 3600
  + TRY_CAST(regexp_extract(local_timezone_utc_offset, '^\s*(?:(-?\d+) days?, )?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\s*$', 3) AS BIGINT) * 60
  + TRY_CAST(regexp_extract(local_timezone_utc_offset, '^\s*(?:(-?\d+) days?, )?(\d+):(\d{1,2}):(\d{1,2}(?:\.\d+)?)\s*$', 4) AS DOUBLE)
  ELSE 0 END)"""

SESSION_UTC_TIMES_SQL = f"""
SELECT id AS session_id, event_id, session_number, name AS session_name, type AS session_type,
  TRY_CAST(start_date AS TIMESTAMP) + to_microseconds(CAST({_OFFSET_SECONDS} * 1000000 AS BIGINT)) AS utc_start_datetime,
  TRY_CAST(end_date AS TIMESTAMP) + to_microseconds(CAST({_OFFSET_SECONDS} * 1000000 AS BIGINT)) AS utc_end_datetime
FROM track_sessions
"""

_FROM_TS = """(SELECT w.*, s.utc_start_datetime + to_microseconds(CAST(trunc(w.Time / 1000) AS BIGINT)) AS from_timestamp
  FROM weather_samples w JOIN ({sessions}) s ON w.session_id = s.session_id)"""

WEATHER_INTERVALS_SQL = f"""
SELECT session_id, event_id, from_timestamp,
  coalesce(lead(from_timestamp) OVER (PARTITION BY session_id ORDER BY Time), from_timestamp) AS to_timestamp,
  AirTemp AS air_temperature, TrackTemp AS track_temperature, Humidity AS humidity, Pressure AS pressure,
  Rainfall AS is_raining, WindDirection AS wind_direction_degrees, WindSpeed AS wind_speed
FROM {_FROM_TS.format(sessions=SESSION_UTC_TIMES_SQL)}
"""

SESSION_WEATHER_SQL = """
SELECT session_id, event_id, avg(AirTemp) AS avg_air_temperature, avg(TrackTemp) AS avg_track_temperature,
  avg(Humidity) AS avg_humidity, avg(WindSpeed) AS avg_wind_speed,
  avg(CAST(Rainfall AS DOUBLE)) AS raining_percentage_of_session_time
FROM weather_samples GROUP BY session_id, event_id
"""

CORNER_SPACING_SQL = """
SELECT year AS season, circuit_key, Number AS turn_number, Letter, X AS x_coordinate, Y AS y_coordinate,
  Angle AS turn_angle,
  sqrt(pow(X - coalesce(lag(X) OVER w, 0.0), 2) + pow(Y - coalesce(lag(Y) OVER w, 0.0), 2))
    AS distance_from_last_corner
FROM circuit_corners
WINDOW w AS (PARTITION BY year, circuit_key ORDER BY Number, Letter)
"""

DIM_CIRCUITS_SQL = f"""
SELECT season, circuit_key,
  count(*) FILTER (WHERE turn_angle > 90)::BIGINT AS count_slow_corners,
  count(*) FILTER (WHERE turn_angle BETWEEN 60 AND 90)::BIGINT AS count_medium_corners,
  count(*) FILTER (WHERE turn_angle BETWEEN 1 AND 60)::BIGINT AS count_fast_corners,
  sum(distance_from_last_corner) AS straight_length,
  count(*) FILTER (WHERE distance_from_last_corner BETWEEN 1 AND 300)::BIGINT AS count_short_accelerations,
  count(*) FILTER (WHERE distance_from_last_corner BETWEEN 300 AND 700)::BIGINT AS count_medium_accelerations,
  count(*) FILTER (WHERE distance_from_last_corner > 700)::BIGINT AS count_long_accelerations
FROM ({CORNER_SPACING_SQL}) GROUP BY season, circuit_key
"""

DIM_EVENTS_SQL = f"""
SELECT m.id AS event_id, m.name AS event_name, m.Country_Key AS country_key, m.Country_Code AS country_code,
  m.Circuit_Key AS circuit_key, m.Circuit_ShortName AS circuit_shortname, m.season, m.round_number,
  c.count_slow_corners, c.count_medium_corners, c.count_fast_corners, c.straight_length,
  c.count_short_accelerations, c.count_medium_accelerations, c.count_long_accelerations
FROM race_meetings m JOIN ({DIM_CIRCUITS_SQL}) c ON m.Circuit_Key = c.circuit_key AND m.season = c.season
"""

FANTASY_ROUNDS_SQL = """
SELECT season, r.round_number, r.country_code, r.event_format, r.has_any_results AS has_fantasy_results
FROM (SELECT season, unnest(races) AS r FROM fantasy_calendar)
"""

DIM_SESSIONS_SQL = f"""
SELECT s.session_id, s.event_id, s.session_number, s.session_name, s.session_type, s.utc_start_datetime,
  s.utc_end_datetime, e.season, e.round_number, e.event_name, e.circuit_key, w.avg_air_temperature,
  w.raining_percentage_of_session_time, r.event_format, r.has_fantasy_results
FROM ({DIM_EVENTS_SQL}) e
JOIN ({SESSION_UTC_TIMES_SQL}) s ON s.event_id = e.event_id
JOIN ({SESSION_WEATHER_SQL}) w ON w.session_id = s.session_id AND w.event_id = s.event_id
LEFT JOIN ({FANTASY_ROUNDS_SQL}) r ON r.season = e.season AND r.round_number = e.round_number
"""

TYRE_COMPOUND_ROWS_SQL = """
SELECT k.key AS compound, k.value AS color, season
FROM (SELECT season, unnest(map_entries(compound_colors)) AS k FROM tyre_compounds)
"""

SIGNAL_COVERAGE_SQL = """
WITH keyed AS (
  SELECT s.id AS session_id, s.session_number, m.season, m.round_number
  FROM track_sessions s JOIN race_meetings m ON s.event_id = m.id
)
SELECT session_id, 'weather' AS signal,
  'missing_weather_' || season || '_' || round_number || '_' || session_number AS gap
FROM keyed WHERE session_id NOT IN (SELECT session_id FROM weather_samples)
UNION ALL
SELECT session_id, 'telemetry' AS signal,
  'missing_telemetry_' || season || '_' || round_number || '_' || session_number AS gap
FROM keyed WHERE session_id NOT IN (SELECT session_id FROM telemetry_samples)
"""


def _flatten(prefix: str, struct_type: StructType, path: str) -> list:
    cols = []
    for f in struct_type.fields:
        name = f"{prefix}_{f.name}" if prefix else f.name
        if isinstance(f.dataType, StructType):
            cols += _flatten(name, f.dataType, f"{path}.{f.name}")
        else:
            cols.append(F.col(f"{path}.{f.name}").alias(name))
    return cols


def flatten_events(session_info: DataFrame, season: int | None = None, round_number: int | None = None,
                   session_number: str | None = "4") -> DataFrame:
    """Meeting rows from nested session-info records (one per session): the
    meeting's ``Key`` and ``Name`` become ``id`` and ``name``, nested structs
    such as ``Country`` and ``Circuit`` are flattened with ``_``; the record
    of ``session_number`` represents the weekend. Without a session number every
    record counts, and a meeting takes its row from the one that knows most of it."""
    one = session_number is not None and "Number" in session_info.columns
    info = session_info.filter(F.col("Number").cast("string") == session_number) if one else session_info
    meeting = info.schema["Meeting"].dataType
    cols = []
    for f in meeting.fields:
        if f.name == "Key":
            cols.append(F.col("Meeting.Key").alias("id"))
        elif f.name == "Name":
            cols.append(F.col("Meeting.Name").alias("name"))
        elif isinstance(f.dataType, StructType):
            cols += _flatten(f.name, f.dataType, f"Meeting.{f.name}")
        else:
            cols.append(F.col(f"Meeting.{f.name}").alias(f.name))
    out = info.select(*cols)
    if session_number is None:
        unknown = sum((F.col(c).isNull().cast("int") for c in out.columns), F.lit(0))
        fullest = F.min(F.struct(unknown.alias("unknown"), *out.columns)).alias("m")
        out = out.filter("id is not null").groupBy(F.col("id").alias("meeting")).agg(fullest).select(*(f"m.{c}" for c in out.columns))
    if season is not None:
        out = out.withColumn("season", F.lit(season).cast("bigint"))
    if round_number is not None:
        out = out.withColumn("round_number", F.lit(round_number).cast("bigint"))
    return out


def session_records(session_info: DataFrame) -> DataFrame:
    """Session rows from nested session-info records: id, number, meeting,
    name, type, ISO local start and end and the UTC offset as text. Starts and
    ends that are text already stay as they are."""
    def iso(c: str) -> Column:
        is_text = isinstance(session_info.schema[c].dataType, StringType)
        return F.col(c) if is_text else F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss")

    return session_info.select(
        F.col("Key").alias("id"), F.col("Number").cast("string").alias("session_number"),
        F.col("Meeting.Key").alias("event_id"), F.col("Name").alias("name"), F.col("Type").alias("type"),
        iso("StartDate").alias("start_date"), iso("EndDate").alias("end_date"),
        F.col("GmtOffset").cast("string").alias("local_timezone_utc_offset"),
    )


def completed_event_counts_sql(as_of: str) -> str:
    return f"""
SELECT season, count(*) FILTER (WHERE EventFormat <> 'testing' AND EventDate <= TIMESTAMP '{as_of}')::BIGINT AS completed_events
FROM race_meetings GROUP BY season
"""


def valid_rounds_sql(as_of: str, max_round: int) -> str:
    return f"""
SELECT r.season, r.round_number
FROM (SELECT DISTINCT season, unnest(range(1, {max_round} + 1))::BIGINT AS round_number FROM race_meetings) r
JOIN ({completed_event_counts_sql(as_of)}) c ON r.season = c.season AND r.round_number <= c.completed_events
"""
