"""Reference SQL of the queries, by query name.

Each statement is plain SQL over the raw tables registered as views under
their own names (DuckDB dialect). Tests run it and compare the result with the
Spark query of the same name; the statements themselves live beside the
operators they describe.
"""

from __future__ import annotations

from pitlane.operators import channels as ch
from pitlane.operators import fantasy as fa
from pitlane.operators import laps as lp
from pitlane.operators import races as rc
from pitlane.operators import sessions as ss
from pitlane.operators import telemetry as tm
from pitlane.operators.corners import CORNER_APEX_SPEEDS_SQL
from pitlane.plans import queries as q
from pitlane.plans import roundtrips as rt

REFERENCE_SQL: dict[str, str] = {
    "corner_spacing": ss.CORNER_SPACING_SQL,
    "dim_circuits": ss.DIM_CIRCUITS_SQL,
    "dim_events": ss.DIM_EVENTS_SQL,
    "session_utc_times": ss.SESSION_UTC_TIMES_SQL,
    "weather_intervals": ss.WEATHER_INTERVALS_SQL,
    "session_weather": ss.SESSION_WEATHER_SQL,
    "dim_sessions": ss.DIM_SESSIONS_SQL,
    "tyre_compound_rows": ss.TYRE_COMPOUND_ROWS_SQL,
    "signal_coverage": ss.SIGNAL_COVERAGE_SQL,
    "valid_laps": lp.VALID_LAPS_SQL,
    "lap_gap_to_best": lp.LAP_GAP_TO_BEST_SQL,
    "sector_gap_to_best": lp.SECTOR_GAP_TO_BEST_SQL,
    "tyre_aging_slopes": lp.TYRE_AGING_SLOPES_SQL,
    "tyre_stints": lp.TYRE_STINTS_SQL,
    "stint_gap_to_best": lp.STINT_GAP_TO_BEST_SQL,
    "constructor_tyre_aging": lp.CONSTRUCTOR_TYRE_AGING_SQL,
    "tyre_event_constructor": lp.TYRE_EVENT_CONSTRUCTOR_SQL,
    "tyre_event_performance": lp.TYRE_EVENT_PERFORMANCE_SQL,
    "lap_intervals": lp.LAP_INTERVALS_SQL,
    "lap_weather": lp.LAP_WEATHER_SQL,
    "race_lap_chart": rc.RACE_LAP_CHART_SQL,
    "pit_stop_losses": rc.PIT_STOP_LOSSES_SQL,
    "tyre_adjusted_pace": rc.tyre_adjusted_pace_sql(lp.TYRE_EVENT_CONSTRUCTOR_SQL),
    "corner_apex_speeds": CORNER_APEX_SPEEDS_SQL,
    "telemetry_lap_positions": lp.TELEMETRY_LAP_POSITIONS_SQL,
    "stg_laps": lp.STG_LAPS_SQL,
    "position_lags": tm.POSITION_LAGS_SQL,
    "sample_deltas": tm.SAMPLE_DELTAS_SQL,
    "acceleration_outlier_filter": tm.ACCELERATION_OUTLIER_FILTER_SQL,
    "acceleration_winsorize": tm.ACCELERATION_WINSORIZE_SQL,
    "stg_telemetry": tm.STG_TELEMETRY_SQL,
    "telemetry_enrichment": tm.TELEMETRY_ENRICHMENT_SQL,
    "telemetry_accelerations": tm.TELEMETRY_ACCELERATIONS_OUT_SQL,
    "savgol_smoothing": tm.SAVGOL_SMOOTHING_SQL,
    "completed_event_counts": q.COMPLETED_EVENT_COUNTS_SQL,
    "valid_rounds": q.VALID_ROUNDS_SQL,
    "data_checks": q.DATA_CHECKS_SQL,
    "fantasy_asset_results": fa.FANTASY_ASSET_RESULTS_SQL,
    "stg_fantasy_attributes": fa.STG_FANTASY_ATTRIBUTES_SQL,
    "fantasy_contract_check": fa.FANTASY_CONTRACT_CHECK_SQL,
    "json_partition_roundtrip": rt.JSON_PARTITION_ROUNDTRIP_SQL,
    "parquet_partition_roundtrip": rt.PARQUET_PARTITION_ROUNDTRIP_SQL,
    "drifting_signal_read": rt.DRIFTING_SIGNAL_SQL,
    "csv_lookup_read": rt.CSV_LOOKUP_READ_SQL,
    "fantasy_rounds": fa.FANTASY_ROUNDS_SQL,
    "channel_merge": ch.CHANNEL_MERGE_SQL,
    "fantasy_points_per_price": fa.FANTASY_POINTS_PER_PRICE_SQL,
    "fantasy_ranks": fa.FANTASY_RANKS_SQL,
    "fantasy_value_leaders": fa.FANTASY_VALUE_LEADERS_SQL,
    "fantasy_season_totals": fa.FANTASY_SEASON_TOTALS_SQL,
    "fantasy_scores_build": fa.FANTASY_SCORES_BUILD_SQL,
    "fantasy_roster_build": fa.FANTASY_ROSTER_BUILD_SQL,
}
