"""Query functions: each takes a Spark session and a data folder holding the
raw tables (one Parquet file per table) and returns a DataFrame.

They compose the operators the way the warehouse does; nothing is collected
to the driver. Jobs that write (landing, the warehouse build) live in
:mod:`pitlane.plans.pipelines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.operators import fantasy as fa
from pitlane.operators import laps as lp
from pitlane.operators import races as rc
from pitlane.operators import sessions as ss
from pitlane.operators import telemetry as tm
from pitlane.operators.corners import corner_apex_speeds as apex_speeds
from pitlane.operators.corners import session_corners
from pitlane.operators.forecast import points_forecast
from pitlane.operators.pace import driver_car_pace as pace_effects
from pitlane.operators.quality import (
    check_accepted_values,
    check_at_least,
    check_in_range,
    check_not_null,
    check_relationships,
)
from pitlane.operators.teams import best_teams
from pitlane.sources import read_table

# Cut-off date for "completed" meetings when no date is given.
DEFAULT_AS_OF = "2024-07-01 00:00:00"
# Requested rounds per season in the round-validation stand-in.
MAX_REQUESTED_ROUND = 30


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# --- circuits, meetings, sessions, weather ----------------------------------

def corner_spacing(spark: SparkSession, root: str) -> DataFrame:
    return ss.corner_spacing(_t(spark, root, "circuit_corners"))


def dim_circuits(spark: SparkSession, root: str) -> DataFrame:
    return ss.dim_circuits(corner_spacing(spark, root))


def dim_events(spark: SparkSession, root: str) -> DataFrame:
    return ss.dim_events(_t(spark, root, "race_meetings"), dim_circuits(spark, root))


def session_utc_times(spark: SparkSession, root: str) -> DataFrame:
    return ss.session_utc_times(_t(spark, root, "track_sessions"))


def weather_intervals(spark: SparkSession, root: str) -> DataFrame:
    return ss.weather_intervals(_t(spark, root, "weather_samples"), session_utc_times(spark, root))


def session_weather(spark: SparkSession, root: str) -> DataFrame:
    return ss.session_weather(_t(spark, root, "weather_samples"))


def fantasy_rounds(spark: SparkSession, root: str) -> DataFrame:
    return fa.fantasy_rounds(_t(spark, root, "fantasy_calendar"))


def dim_sessions_full(spark: SparkSession, root: str) -> DataFrame:
    return ss.dim_sessions(
        dim_events(spark, root), session_utc_times(spark, root), session_weather(spark, root),
        fantasy_rounds(spark, root),
    )


DIM_SESSIONS_COLUMNS = [
    "session_id", "event_id", "session_number", "session_name", "session_type", "utc_start_datetime",
    "utc_end_datetime", "season", "round_number", "event_name", "circuit_key", "avg_air_temperature",
    "raining_percentage_of_session_time", "event_format", "has_fantasy_results",
]


def dim_sessions(spark: SparkSession, root: str) -> DataFrame:
    return dim_sessions_full(spark, root).select(*DIM_SESSIONS_COLUMNS)


def tyre_compound_rows(spark: SparkSession, root: str) -> DataFrame:
    return ss.tyre_compound_rows(_t(spark, root, "tyre_compounds"))


def completed_event_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return ss.completed_event_counts(_t(spark, root, "race_meetings"), as_of)


def valid_rounds(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    meetings = _t(spark, root, "race_meetings")
    requests = meetings.select("season").distinct().select(
        "season", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(MAX_REQUESTED_ROUND).cast("bigint"))).alias("round_number")
    )
    return ss.valid_rounds(requests, ss.completed_event_counts(meetings, as_of)).select("season", "round_number")


def signal_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ss.signal_coverage(
        _t(spark, root, "track_sessions"), _t(spark, root, "race_meetings"),
        {"weather": _t(spark, root, "weather_samples"), "telemetry": _t(spark, root, "telemetry_samples")},
    )


# --- results -----------------------------------------------------------------


# --- laps and tyres ------------------------------------------------------------

def valid_laps(spark: SparkSession, root: str) -> DataFrame:
    return lp.valid_laps(_t(spark, root, "lap_timings")).select(
        "session_id", "event_id", "Driver", "LapNumber", "LapTime", "TrackStatus"
    )


def lap_gap_to_best(spark: SparkSession, root: str) -> DataFrame:
    return lp.lap_gap_to_best(_t(spark, root, "lap_timings"))


def sector_gap_to_best(spark: SparkSession, root: str) -> DataFrame:
    """Each valid lap's sector times against the driver's best sectors on the compound."""
    return lp.sector_gap_to_best(_t(spark, root, "lap_timings"))


def tyre_aging_slopes(spark: SparkSession, root: str) -> DataFrame:
    return lp.tyre_aging_slopes(_t(spark, root, "lap_timings"))


def tyre_stints(spark: SparkSession, root: str) -> DataFrame:
    return lp.tyre_stints(_t(spark, root, "lap_timings"))


def stint_gap_to_best(spark: SparkSession, root: str) -> DataFrame:
    return lp.stint_gap_to_best(tyre_stints(spark, root))


def constructor_tyre_aging(spark: SparkSession, root: str) -> DataFrame:
    return lp.constructor_tyre_aging(tyre_aging_slopes(spark, root))


def tyre_event_constructor(spark: SparkSession, root: str) -> DataFrame:
    return lp.tyre_event_constructor(stint_gap_to_best(spark, root), constructor_tyre_aging(spark, root))


def tyre_event_performance(spark: SparkSession, root: str) -> DataFrame:
    return lp.tyre_event_performance(tyre_event_constructor(spark, root), dim_events(spark, root))


def lap_intervals(spark: SparkSession, root: str) -> DataFrame:
    return lp.lap_intervals(_t(spark, root, "lap_timings"))


def lap_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each lap with the weather in force when it started."""
    return lp.lap_weather(_t(spark, root, "lap_timings"), _t(spark, root, "weather_samples"))


def _race_laps(spark: SparkSession, root: str) -> DataFrame:
    return rc.race_laps(_t(spark, root, "lap_timings"), _t(spark, root, "track_sessions"))


def race_lap_chart(spark: SparkSession, root: str) -> DataFrame:
    """Every driver's place, gaps and passes at the end of every race lap."""
    return rc.race_lap_chart(_race_laps(spark, root))


def pit_stop_losses(spark: SparkSession, root: str) -> DataFrame:
    """The time each pit stop of a race cost, and the tyres changed."""
    return rc.pit_stop_losses(_race_laps(spark, root))


def tyre_adjusted_pace(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked per session and compound by pace without the effect of tyre age."""
    return rc.tyre_adjusted_pace(_t(spark, root, "lap_timings"), rc.compound_ageing(tyre_event_constructor(spark, root)))


def race_tyre_strategy(spark: SparkSession, root: str) -> DataFrame:
    """The tyre plan that would have been fastest in each race."""
    laps, ageing = _race_laps(spark, root), rc.compound_ageing(tyre_event_constructor(spark, root))
    pace = rc.tyre_adjusted_pace(laps, ageing)
    return rc.race_tyre_strategy(laps, _t(spark, root, "track_sessions"), pace, ageing, rc.pit_stop_losses(laps))


def driver_car_pace(spark: SparkSession, root: str) -> DataFrame:
    """How much of the pace is due to each driver, and how much to each season's car."""
    return pace_effects(_t(spark, root, "lap_timings"), _t(spark, root, "race_meetings"))


def stg_laps(spark: SparkSession, root: str) -> DataFrame:
    return lp.stage_laps(_t(spark, root, "lap_timings")).select(
        "session_id", "event_id", "driver_code", "lap_number", "lap_time", "tyre_compound",
        "tyre_age_laps", "track_status", "is_deleted",
    )


# --- telemetry -----------------------------------------------------------------

def _motion(spark: SparkSession, root: str) -> DataFrame:
    """The columns that order a car's samples and give its accelerations. Samples
    that agree in all of them are interchangeable, so no other column is moved."""
    return _t(spark, root, "telemetry_samples").select(
        "session_id", "car_number", "SessionTime", "Date", "Source", "X", "Y", "Speed"
    )


def position_lags(spark: SparkSession, root: str) -> DataFrame:
    t = _motion(spark, root)
    return tm.position_lags(t).select(
        "session_id", "car_number", "SessionTime", "X", "Y", "x_prev_1", "y_prev_1", "x_prev_2", "y_prev_2"
    )


def sample_deltas(spark: SparkSession, root: str) -> DataFrame:
    t = _motion(spark, root)
    return tm.sample_deltas(t).select("session_id", "car_number", "SessionTime", "Speed", "delta_time", "delta_speed")


def telemetry_accelerations(spark: SparkSession, root: str) -> DataFrame:
    t = _motion(spark, root)
    return tm.accelerations(t).select(
        "session_id", "car_number", "SessionTime", "Speed", "delta_time", "delta_speed",
        "lateral_acceleration", "longitudinal_acceleration",
    )


def acceleration_outlier_filter(spark: SparkSession, root: str) -> DataFrame:
    return tm.drop_outliers(tm.accelerations(_motion(spark, root), keyed=True)).select(
        "session_id", "car_number", "SessionTime", "lateral_acceleration", "longitudinal_acceleration"
    )


def _smoothed(spark: SparkSession, root: str) -> DataFrame:
    return tm.savgol_smooth(tm.plausible_samples(_motion(spark, root)), keyed=True)


def savgol_smoothing(spark: SparkSession, root: str) -> DataFrame:
    return _smoothed(spark, root).select(
        "session_id", "car_number", "SessionTime", "lateral_acceleration", "longitudinal_acceleration"
    )


def speed_trace_smoothing(spark: SparkSession, root: str, window: int = 11, order: int = 5) -> DataFrame:
    """Each car's speed trace smoothed with a window and polynomial order of choice."""
    return tm.smoothed_speed(_motion(spark, root), window, order).select(
        "session_id", "car_number", "SessionTime", "Speed", "smoothed_speed"
    )


def acceleration_winsorize(spark: SparkSession, root: str) -> DataFrame:
    return tm.winsorize(_smoothed(spark, root)).select(
        "session_id", "car_number", "SessionTime", "lateral_acceleration", "longitudinal_acceleration"
    )


def enriched_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Enriched samples (see :func:`pitlane.operators.telemetry.enrich`)."""
    return tm.enrich(_t(spark, root, "telemetry_samples"))


def stg_telemetry(spark: SparkSession, root: str) -> DataFrame:
    return tm.stage_telemetry(enriched_telemetry(spark, root)).select(
        "session_id", "car_number", "time_from_session_start", "is_drs_enabled", "speed"
    )


def corner_apex_speeds(spark: SparkSession, root: str) -> DataFrame:
    """Each car's usual lowest speed at every corner, and the gap to the session's best."""
    corners = session_corners(*(_t(spark, root, n) for n in ("track_sessions", "race_meetings", "circuit_corners")))
    return apex_speeds(_t(spark, root, "telemetry_samples"), _t(spark, root, "lap_timings"), corners)


# --- fantasy ---------------------------------------------------------------------

def fantasy_asset_results(spark: SparkSession, root: str) -> DataFrame:
    return fa.fantasy_asset_results(_t(spark, root, "fantasy_results"))


def fantasy_points_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A forecast of every asset's points for each round, from the rounds before it."""
    return points_forecast(fantasy_asset_results(spark, root))


def fantasy_contract_check(spark: SparkSession, root: str) -> DataFrame:
    return fa.contract_violations(_t(spark, root, "fantasy_results"))


def fantasy_points_per_price(spark: SparkSession, root: str) -> DataFrame:
    return fa.points_per_price(fantasy_asset_results(spark, root)).select(
        "result_id", "asset_type", "season", "round_number", "points_scored", "price", "points_per_price"
    )


def fantasy_ranks(spark: SparkSession, root: str) -> DataFrame:
    return fa.fantasy_ranks(fa.points_per_price(fantasy_asset_results(spark, root))).select(
        "result_id", "asset_type", "season", "round_number", "rank_value", "rank_points"
    )


def fantasy_value_leaders(spark: SparkSession, root: str) -> DataFrame:
    return fa.value_leaders(fa.fantasy_ranks(fa.points_per_price(fantasy_asset_results(spark, root))))


def fantasy_best_team(spark: SparkSession, root: str) -> DataFrame:
    """The team that would have scored most within the budget, for each round."""
    return best_teams(fantasy_asset_results(spark, root))


def fantasy_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return fa.season_totals(fa.points_per_price(fantasy_asset_results(spark, root)))


def stg_fantasy_attributes(spark: SparkSession, root: str) -> DataFrame:
    r = fantasy_asset_results(spark, root)
    drivers = fa.stage_attributes(r, "Driver").withColumn("asset_type", F.lit("Driver"))
    constructors = fa.stage_attributes(r, "Constructor").withColumn("asset_type", F.lit("Constructor"))
    return drivers.unionByName(constructors).select(
        "result_id", "asset_type", "season", "round_number", "points_scored",
        "race_driver_of_day_points", "race_pit_stop_points",
    )


def fantasy_scores(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Contract-checked payloads -> ranked scores (one row per scored round)."""
    checked = fa.enforce_contract(payloads, strict=strict)
    scored = fa.points_per_price(fa.fantasy_asset_results(checked))
    return fa.fantasy_ranks(scored).select(
        "result_id", "asset_type", "season", "round_number", "price", "price_change", "points_scored",
        "points_per_price", "rank_value", "rank_points",
    )


def fantasy_roster_build(spark: SparkSession, root: str) -> DataFrame:
    return fa.rosters(_t(spark, root, "fantasy_results"), _t(spark, root, "fantasy_lookup"), _t(spark, root, "fantasy_current"))


# --- gold and mart ------------------------------------------------------------------


# --- generic checks ---------------------------------------------------------------------

def data_checks(spark: SparkSession, root: str) -> DataFrame:
    """The generic row checks applied to raw tables, failing rows tagged."""
    results = _t(spark, root, "session_results")
    sessions = _t(spark, root, "track_sessions")
    laps = _t(spark, root, "lap_timings")
    weather = _t(spark, root, "weather_samples")

    def tag(df: DataFrame, check: str, table: str, key) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), key.alias("row_key"))

    weather_key = F.concat_ws("|", F.col("session_id").cast("string"), F.col("Time").cast("string"))
    parts = [
        tag(check_not_null(results, "Abbreviation"), "not_null", "session_results",
            F.concat_ws("|", F.col("session_id").cast("string"), F.col("DriverNumber"))),
        tag(check_accepted_values(sessions, "type", ["Practice", "Qualifying", "Race"]), "accepted_values",
            "track_sessions", F.col("id").cast("string")),
        tag(check_relationships(laps, "session_id", sessions, "id"), "relationships", "lap_timings",
            F.concat_ws("|", F.col("session_id").cast("string"), F.col("Driver"), F.col("LapNumber").cast("string"))),
        tag(check_at_least(weather, "WindSpeed", 0), "at_least", "weather_samples", weather_key),
        tag(check_in_range(weather, "Humidity", 0, 100), "in_range", "weather_samples", weather_key),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def channel_merge(spark: SparkSession, root: str) -> DataFrame:
    """The position and car feeds of the raw samples merged into one series."""
    from pitlane.operators.channels import feeds_from_samples, merge_channels

    pos, car = feeds_from_samples(_t(spark, root, "telemetry_samples"))
    return merge_channels(pos, car)


DATA_CHECKS_SQL = """
SELECT 'not_null' AS check_name, 'session_results' AS table_name, concat_ws('|', session_id::VARCHAR, DriverNumber) AS row_key
FROM session_results WHERE Abbreviation IS NULL
UNION ALL
SELECT 'accepted_values', 'track_sessions', id::VARCHAR FROM track_sessions
WHERE type IS NOT NULL AND type NOT IN ('Practice', 'Qualifying', 'Race')
UNION ALL
SELECT 'relationships', 'lap_timings', concat_ws('|', session_id::VARCHAR, Driver, LapNumber::VARCHAR)
FROM lap_timings WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM track_sessions WHERE id IS NOT NULL)
UNION ALL
SELECT 'at_least', 'weather_samples', concat_ws('|', session_id::VARCHAR, Time::VARCHAR) FROM weather_samples WHERE WindSpeed < 0
UNION ALL
SELECT 'in_range', 'weather_samples', concat_ws('|', session_id::VARCHAR, Time::VARCHAR) FROM weather_samples
WHERE NOT isnan(Humidity) AND NOT (Humidity BETWEEN 0 AND 100)
"""

COMPLETED_EVENT_COUNTS_SQL = ss.completed_event_counts_sql(DEFAULT_AS_OF)
VALID_ROUNDS_SQL = ss.valid_rounds_sql(DEFAULT_AS_OF, MAX_REQUESTED_ROUND)


def telemetry_lap_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each raw sample with the lap it was recorded in."""
    return lp.attach_laps(_t(spark, root, "telemetry_samples"), _t(spark, root, "lap_timings"))
