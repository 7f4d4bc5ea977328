"""Each default semantic choice and its option, on rows built here."""

import datetime as dt
import math

from pyspark.sql import functions as F

from pitlane.operators import fantasy as fa
from pitlane.operators import laps as lp
from pitlane.operators import sessions as ss
from pitlane.schemas import FANTASY_RESULTS, LAP_TIMINGS, TRACK_SESSIONS


def test_utc_offset_added_or_subtracted(spark):
    rows = [(1, "1", 10, "FP1", "Practice", "2023-05-12T14:00:00", "2023-05-12T15:00:00", "-1 day, 19:00:00"),
            (2, "2", 10, "FP2", "Practice", "2023-05-12T14:00:00", "2023-05-12T15:00:00", "5:30:00"),
            (3, "3", 10, "FP3", "Practice", "2023-05-12T14:00:00", "2023-05-12T15:00:00", None),
            (4, "4", 10, "Q", "Qualifying", "2023-05-12T14:00:00", "2023-05-12T15:00:00", "garbage")]
    s = spark.createDataFrame(rows, TRACK_SESSIONS)
    added = {r["session_id"]: r["utc_start_datetime"] for r in ss.session_utc_times(s).collect()}
    true = {r["session_id"]: r["utc_start_datetime"] for r in ss.session_utc_times(s, true_utc=True).collect()}
    assert added[1] == dt.datetime(2023, 5, 12, 9, 0) and true[1] == dt.datetime(2023, 5, 12, 19, 0)
    assert added[2] == dt.datetime(2023, 5, 12, 19, 30) and true[2] == dt.datetime(2023, 5, 12, 8, 30)
    assert added[3] == added[4] == dt.datetime(2023, 5, 12, 14, 0)


def test_price_change_repeats_price_unless_by_id(spark):
    # Made-up payload of one asset with two rounds.
    entries = [("weekend_current_points", [3.0, 4.0], []), ("price_at_lock", [10.0, 11.0], []),
               ("price_change", [0.5, -0.5], []), ("weekend_PPM", [0.3, 0.4], [])]
    df = spark.createDataFrame([(2023, "AAA", "#000", False, entries)], FANTASY_RESULTS)
    kept = [r["price_change"] for r in fa.fantasy_asset_results(df).orderBy("round_number").collect()]
    fixed = [r["price_change"] for r in fa.fantasy_asset_results(df, price_change_by_id=True).orderBy("round_number").collect()]
    assert kept == [10.0, 11.0] and fixed == [0.5, -0.5]


def lap(age, lap_time, compound="SOFT", team="T"):
    row = {f.name: None for f in LAP_TIMINGS.fields}
    row.update(session_id=1, event_id=1, Team=team, Driver="AAA", DriverNumber="1", Stint=1.0, LapTime=lap_time,
               Compound=compound, TyreLife=None if age is None else float(age), TrackStatus="1",
               LapNumber=float(age or 0))
    return tuple(row[f.name] for f in LAP_TIMINGS.fields)


def test_slope_count_includes_unknown_laps_unless_complete_cases(spark):
    laps = spark.createDataFrame([lap(0, 90), lap(1, 95), lap(2, 100), lap(3, None)], LAP_TIMINGS)
    kept = lp.tyre_aging_slopes(laps).first()["tyre_age_factor"]
    fixed = lp.tyre_aging_slopes(laps, complete_cases=True).first()["tyre_age_factor"]
    assert math.isclose(fixed, 0.05555555555555558, rel_tol=1e-12)
    assert not math.isclose(kept, fixed)


def test_nan_slope_propagates_unless_finite_only(spark):
    slopes = spark.createDataFrame([(1, "T", "SOFT", float("nan")), (1, "T", "SOFT", 0.2)],
                                   "event_id long, constructor_name string, tyre_compound string, tyre_age_factor double")
    assert math.isnan(lp.constructor_tyre_aging(slopes).first()["avg_tyre_age_factor"])
    assert lp.constructor_tyre_aging(slopes, finite_only=True).first()["avg_tyre_age_factor"] == 0.2


def test_first_corner_from_origin_unless_no_fill(spark):
    corners = spark.createDataFrame([(2023, 1, 1, "", 3.0, 4.0, 90.0, 100.0), (2023, 1, 2, "", 6.0, 8.0, 45.0, 200.0)],
                                    "year long, circuit_key long, Number long, Letter string, X double, Y double, Angle double, Distance double")
    kept = [r["distance_from_last_corner"] for r in ss.corner_spacing(corners).orderBy("turn_number").collect()]
    fixed = [r["distance_from_last_corner"] for r in ss.corner_spacing(corners, fill=None).orderBy("turn_number").collect()]
    assert kept == [5.0, 5.0] and fixed == [None, 5.0]


def test_zero_price_gives_null_value(spark):
    df = spark.createDataFrame([("A", "Driver", 2024, 1, None, 0.0, 5.0)],
                               "result_id string, asset_type string, season long, round_number long, price_change double, price double, points_scored double")
    assert fa.points_per_price(df).first()["points_per_price"] is None


def test_tyre_models_do_not_depend_on_input_partitioning(spark):
    from tests.conftest import data_dir
    from pitlane.sources import read_table

    laps = read_table(spark, data_dir("sf0.001"), "lap_timings")
    shuffled = laps.repartition(7, "Time").sortWithinPartitions(F.rand(3))

    def rows(df):
        out = []
        for r in df.collect():
            out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else (round(v, 9) if isinstance(v, float) else v) for v in r))
        return sorted(out, key=str)

    for build in (lp.tyre_aging_slopes, lp.tyre_stints, lp.lap_intervals):
        assert rows(build(laps)) == rows(build(shuffled))
