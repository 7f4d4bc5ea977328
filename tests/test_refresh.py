"""Refreshing the warehouse after corrections and after a stop."""

import pytest

from pitlane.plans.pipelines import PARTITION_KEYS, TABLE_MODELS, race_weekend_landing, warehouse_build
from pitlane.schemas import TABLES
from pitlane.sources import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return {name: read_table(spark, data_dir("sf0.001"), name) for name in TABLES}


def same_rows(spark, name, one, other):
    a, b = (spark.read.parquet(f"{path}/{name}") for path in (one, other))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_landed_columns_are_all_counted(spark):
    got = {r.signal: r.column_count for r in race_weekend_landing(spark, data_dir("sf0.001")).collect()}
    own = {"meetings": 0, "sessions": 2, "laps": 2, "weather": 2, "results": 2, "telemetry": 3}  # keys added to each table
    names = {"meetings": "race_meetings", "sessions": "track_sessions", "laps": "lap_timings", "weather": "weather_samples",
             "results": "session_results", "telemetry": "telemetry_samples"}
    assert got == {signal: len(TABLES[names[signal]].fields) + n for signal, n in own.items()}


def test_every_declared_check_is_reported(spark):
    drivers, tyres, scores = TABLE_MODELS
    rows = warehouse_build(spark, data_dir("sf0.001")).collect()
    found = {(r.model, r.column_name, r.check_name) for r in rows}
    assert len(rows) == len(found) == 40
    of = lambda model, check: {c for m, c, k in found if (m, k) == (model, check)}
    assert {"asset_type", "asset_id", "asset_name", "event_id", "driver_number"} < of(drivers, "not_null") and len(of(drivers, "not_null")) == 11
    assert of(drivers, "relationships") == {"asset_id", "event_id", "session_id"} and of(drivers, "at_least") == {"max_speed"}
    assert of(tyres, "not_null") == {"event_id", "tyre_compound", "avg_tyre_age_factor", "avg_pct_away_from_best_tyre"}
    assert of(tyres, "relationships") == {"event_id", "tyre_compound"} and of(tyres, "at_least") == {"avg_pct_away_from_best_tyre"}
    assert len(of(scores, "not_null")) == 8 and len(of(scores, "in_range")) == 6
    assert of(scores, "relationships") == {"constructor_name", "event_id"}
    assert of("dim_sessions", "in_range") == {"raining_percentage_of_session_time"}
    assert all((r.status == "pass") == (r.failures == 0) for r in rows)
