"""Channel merge on two small feeds built here."""

import datetime as dt
import re

from pitlane.operators import channels
from pitlane.operators.channels import merge_channels
from pitlane.schemas import TELEMETRY_SAMPLES

BASE = dt.datetime(2024, 3, 1, 12, 0, 0)


def sample(car, t, source, x=None, speed=None, gear=None):
    return (1, car, BASE + dt.timedelta(seconds=t), t * 1_000_000_000, t * 1_000_000_000, None, speed, gear, None,
            None, None, source, "OnTrack", x, None if x is None else 0.0, None if x is None else 0.0)


def test_merge_interpolates_holds_and_carries(spark):
    rows = [
        sample("7", 0, "pos", x=0.0), sample("7", 10, "pos", x=100.0), sample("7", 30, "pos", x=300.0),
        sample("7", 5, "car", speed=50.0, gear=3), sample("7", 10, "car", speed=60.0, gear=4),
        sample("7", 40, "car", speed=90.0, gear=None),
        sample("9", 0, "pos", x=1.0),  # a car with no car feed gives no rows
    ]
    df = spark.createDataFrame(rows, TELEMETRY_SAMPLES)
    pos, car = df.filter("Source = 'pos'"), df.filter("Source = 'car'")
    out = {r["SessionTime"] // 1_000_000_000: r for r in merge_channels(pos, car, bucket_ns=7_000_000_000).collect()}
    assert sorted(out) == [0, 5, 10, 30, 40]
    assert {r["car_number"] for r in out.values()} == {"7"}
    assert out[5]["X"] == 50.0 and out[40]["X"] == 300.0  # interpolated; held after the last sample
    assert out[0]["Speed"] == 50.0 and out[30]["Speed"] == 80.0  # held before the first; interpolated
    assert out[0]["nGear"] == 3 and out[40]["nGear"] == 4  # next value at the start; previous value after
    assert [out[t]["Source"] for t in (0, 5, 10, 30, 40)] == ["pos", "car", "interpolation", "pos", "car"]


def test_more_samples_are_merged_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(channels, "ROWS_PER_TASK", 10)
    rows = [sample("7", t, "pos" if t % 2 else "car", x=1.0, speed=2.0) for t in range(95)]
    df = spark.createDataFrame([*rows, sample("9", 0, "car", speed=1.0)], TELEMETRY_SAMPLES)
    merged = merge_channels(df.filter("Source = 'pos'"), df.filter("Source = 'car'"))
    assert "_time_bucket" in (plan := merged._jdf.queryExecution().optimizedPlan().toString())
    assert re.search(r"RepartitionByExpression \[session_id[^]]*\], 11\b", plan)
    assert merged.count() == 95
