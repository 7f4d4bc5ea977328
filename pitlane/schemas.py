"""Declared schemas of the raw landing tables.

Landing files are always read with these schemas, never inferred, so a drifting
file fails loudly instead of silently changing a column's type. Durations are
nanosecond counts held as ``bigint``; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, TS = StringType(), LongType(), DoubleType(), BooleanType(), TimestampNTZType()

RACE_MEETINGS = _struct(
    ("id", L), ("name", S), ("Country_Key", L), ("Country_Code", S), ("Country_Name", S),
    ("Circuit_Key", L), ("Circuit_ShortName", S), ("season", L), ("round_number", L),
    ("track_map_rotation_degrees", D), ("EventFormat", S), ("EventDate", TS),
)

TRACK_SESSIONS = _struct(
    ("id", L), ("session_number", S), ("event_id", L), ("name", S), ("type", S),
    ("start_date", S), ("end_date", S), ("local_timezone_utc_offset", S),
)

TELEMETRY_SAMPLES = _struct(
    ("session_id", L), ("car_number", S), ("Date", TS), ("SessionTime", L), ("Time", L),
    ("RPM", D), ("Speed", D), ("nGear", L), ("Throttle", D), ("Brake", B), ("DRS", L),
    ("Source", S), ("Status", S), ("X", D), ("Y", D), ("Z", D),
)

LAP_TIMINGS = _struct(
    ("session_id", L), ("event_id", L), ("Time", L), ("Driver", S), ("DriverNumber", S),
    ("LapTime", L), ("LapNumber", D), ("Stint", D), ("PitOutTime", L), ("PitInTime", L),
    ("Sector1Time", L), ("Sector2Time", L), ("Sector3Time", L),
    ("Sector1SessionTime", L), ("Sector2SessionTime", L), ("Sector3SessionTime", L),
    ("SpeedI1", D), ("SpeedI2", D), ("SpeedFL", D), ("SpeedST", D),
    ("IsPersonalBest", B), ("Compound", S), ("TyreLife", D), ("FreshTyre", B), ("Team", S),
    ("LapStartTime", L), ("LapStartDate", TS), ("TrackStatus", S), ("Position", D),
    ("Deleted", S), ("DeletedReason", S), ("IsGenerated", B), ("IsAccurate", B),
)

WEATHER_SAMPLES = _struct(
    ("session_id", L), ("event_id", L), ("Time", L), ("AirTemp", D), ("Humidity", D),
    ("Pressure", D), ("Rainfall", B), ("TrackTemp", D), ("WindDirection", L), ("WindSpeed", D),
)

SESSION_RESULTS = _struct(
    ("session_id", L), ("event_id", L), ("DriverNumber", S), ("BroadcastName", S),
    ("Abbreviation", S), ("DriverId", S), ("TeamName", S), ("TeamColor", S), ("TeamId", S),
    ("FirstName", S), ("LastName", S), ("FullName", S), ("HeadshotUrl", S), ("CountryCode", S),
    ("Position", D), ("ClassifiedPosition", S), ("GridPosition", D), ("Q1", L), ("Q2", L),
    ("Q3", L), ("Time", L), ("Status", S), ("Points", D),
)

CIRCUIT_CORNERS = _struct(
    ("year", L), ("circuit_key", L), ("Number", L), ("Letter", S), ("X", D), ("Y", D),
    ("Angle", D), ("Distance", D),
)

TYRE_COMPOUNDS = _struct(("season", L), ("compound_colors", MapType(S, S, True)))

FANTASY_ATTRIBUTE = _struct(("id", S), ("points_per_race_list", ArrayType(D, True)))

FANTASY_RACE_RESULT = _struct(
    ("id", S),
    ("results_per_race_list", ArrayType(D, True)),
    ("fantasy_results", ArrayType(FANTASY_ATTRIBUTE, True)),
)

# One fantasy asset's season payload, as served by the fantasy API.
FANTASY_PAYLOAD = _struct(
    ("abbreviation", S), ("color", S), ("constructor", B),
    ("race_results", ArrayType(FANTASY_RACE_RESULT, True)),
)

FANTASY_RESULTS = StructType([StructField("season", L, True), *FANTASY_PAYLOAD.fields])

FANTASY_RACE = _struct(
    ("round_number", L), ("country_code", S), ("event_format", S), ("has_any_results", B),
)

FANTASY_CALENDAR = _struct(("season", L), ("races", ArrayType(FANTASY_RACE, True)))

FANTASY_LOOKUP = _struct(
    ("kind", S), ("id", S), ("name", S), ("active", L), ("team_id", L), ("parent_team", S),
)

# The hand-kept lookup file as landed: one CSV per kind, with a header.
LOOKUP_CSV = _struct(("id", S), ("name", S), ("active", L), ("team_id", L), ("parent_team", S))

# One session's record, as served by the timing service. Keys may come as text.
SESSION_RECORD = _struct(
    ("Key", L), ("Number", S), ("Name", S), ("Type", S), ("StartDate", S), ("EndDate", S), ("GmtOffset", S),
    ("Meeting", _struct(
        ("Key", L), ("Name", S),
        ("Country", _struct(("Key", L), ("Code", S), ("Name", S))),
        ("Circuit", _struct(("Key", L), ("ShortName", S))),
    )),
)

_ASSET_LIST = ArrayType(_struct(("abbreviation", S)), True)
FANTASY_CURRENT = _struct(("season", L), ("drivers", _ASSET_LIST), ("constructors", _ASSET_LIST))

TABLES: dict[str, StructType] = {
    "race_meetings": RACE_MEETINGS,
    "track_sessions": TRACK_SESSIONS,
    "telemetry_samples": TELEMETRY_SAMPLES,
    "lap_timings": LAP_TIMINGS,
    "weather_samples": WEATHER_SAMPLES,
    "session_results": SESSION_RESULTS,
    "circuit_corners": CIRCUIT_CORNERS,
    "tyre_compounds": TYRE_COMPOUNDS,
    "fantasy_results": FANTASY_RESULTS,
    "fantasy_calendar": FANTASY_CALENDAR,
    "fantasy_lookup": FANTASY_LOOKUP,
    "fantasy_current": FANTASY_CURRENT,
}
