"""Two golden cases: raw accelerations on three samples, and tyre
degradation slopes on eight laps."""

import datetime as dt
import math

from pyspark.sql import functions as F

from pitlane.operators import laps as lp
from pitlane.operators import telemetry as tm
from pitlane.schemas import LAP_TIMINGS, TELEMETRY_SAMPLES

BASE = dt.datetime(2024, 1, 30, 12, 15, 5, 500000)


def close(a, b, rel=1e-12):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def telemetry_rows(spark, rows):
    data = []
    for i, (t_us, speed, x, y) in enumerate(rows):
        data.append((1, "44", BASE + dt.timedelta(microseconds=t_us), t_us * 1000, t_us * 1000, 10000.0, speed,
                     5, 100.0, False, 0, "car", "OnTrack", x, y, 0.0))
    return spark.createDataFrame(data, TELEMETRY_SAMPLES)


def test_golden_accelerations(spark):
    # Two leading samples put (-10, -20) and (-5, -10) before the three golden rows.
    rows = [(10, 100.0, -10.0, -20.0), (20, 100.0, -5.0, -10.0),
            (50, 100.0, 0.0, 0.0), (240, 150.0, 5.0, 15.0), (340, 50.0, 0.0, 5.0)]
    out = tm.accelerations(telemetry_rows(spark, rows)).orderBy("SessionTime").collect()[2:]
    assert out[0]["lateral_acceleration"] is None
    assert close(out[1]["lateral_acceleration"], 1.8237004563850359)
    assert close(out[2]["lateral_acceleration"], 1.0912141684977585)
    assert out[1]["delta_time"] == 190000 and out[2]["delta_time"] == 100000
    assert close(out[1]["longitudinal_acceleration"], (50 / 3.6) / (190000 / 1e9))
    assert close(out[1]["longitudinal_acceleration"], 73099.41520467836)
    assert close(out[2]["longitudinal_acceleration"], -277777.77777777775)


def test_turn_radius_matches_circle(spark):
    # Points on a circle of radius 25 around (3, 4) give radius 25.
    pts = [(3 + 25 * math.cos(a), 4 + 25 * math.sin(a)) for a in (0.1, 0.9, 2.0)]
    df = spark.createDataFrame([(pts[0][0], pts[0][1], pts[1][0], pts[1][1], pts[2][0], pts[2][1])],
                               "x double, y double, x1 double, y1 double, x2 double, y2 double")
    r = df.select(tm.turn_radius(*[F.col(c) for c in df.columns]).alias("r")).first()["r"]
    assert close(r, 25.0, 1e-9)


def lap(event, team, driver, number, end, lap_time, compound, age, pit_out, status):
    row = {f.name: None for f in LAP_TIMINGS.fields}
    row.update(session_id=1, event_id=event, Team=team, Driver=driver, DriverNumber=number, Stint=1.0,
               Time=end, LapTime=lap_time, Compound=compound, TyreLife=float(age), PitOutTime=pit_out,
               TrackStatus=status, LapNumber=float(age + 1))
    return tuple(row[f.name] for f in LAP_TIMINGS.fields)


def test_golden_tyre_aging(spark):
    # Gaps to the best lap are 0, 5/90 and 10/90 at ages 0, 1 and 2: a slope of 5/90.
    laps = [lap(1, "North", "ANA", "7", 1000 + 100 * age, time, "Soft", age, None, "1") for age, time in enumerate((90, 95, 100))]
    # 80, 84, 82 and 90 s: gaps 0, 4, 2 and 10 eightieths around age 4.5. The slope is
    # (0 * -1.5 + 4 * -0.5 + 2 * 0.5 + 10 * 1.5) / 80 / 5 = 14 / 400.
    laps += [lap(1, "South", "BEN", "8", 2000 + 100 * age, time, "Hard", age, None, "1") for age, time in zip((3, 4, 5, 6), (80, 84, 82, 90))]
    # A yellow flag and a pit exit leave one lap, which has no slope.
    laps += [lap(2, "West", "CEM", "9", 3000, 70, "Wet", 4, None, "1"), lap(2, "West", "CEM", "9", 3100, 60, "Wet", 5, None, "2"),
             lap(2, "West", "CEM", "9", 3200, 75, "Wet", 6, 3150, "1")]
    out = {r["driver_code"]: r["tyre_age_factor"] for r in lp.tyre_aging_slopes(spark.createDataFrame(laps, LAP_TIMINGS)).collect()}
    assert close(out["ANA"], 5 / 90) and close(out["BEN"], 14 / 400) and math.isnan(out["CEM"])
