"""Tyre plans against every possible plan, and smoothed speeds against a plain fit."""

import itertools
import random

import numpy as np
import pytest

from pitlane.operators.races import fastest_plan
from pitlane.operators.telemetry import smoothed_speed
from pitlane.plans import queries as q
from tests.conftest import data_dir


def every_plan(laps, tyres, stop):
    """All ways to cut the laps into stints, with all tyres for each stint."""
    for cuts in range(1, laps):
        for at in itertools.combinations(range(1, laps), cuts):
            lengths = [b - a for a, b in zip((0, *at), (*at, laps))]
            for used in itertools.product(tyres, repeat=len(lengths)):
                if len({t[0] for t in used}) > 1:
                    yield stop * cuts + sum(b * (1 + a * k) for (_, b, a), n in zip(used, lengths) for k in range(1, n + 1))


def test_fastest_plan_equals_the_best_of_all():
    rng = random.Random(4)
    for _ in range(60):
        laps = rng.randrange(2, 8)
        tyres = [(name, rng.uniform(80, 95), rng.choice([0, 0.01, 0.3])) for name in "SMH"[: rng.choice([2, 3])]]
        stop = rng.choice([-5.0, 0.0, 2.0, 22.0])
        total, used, lengths = fastest_plan(laps, tyres, stop)
        assert total == pytest.approx(min(every_plan(laps, tyres, stop)))
        by_name = {t[0]: t for t in tyres}
        driven = sum(by_name[t][1] * (1 + by_name[t][2] * k) for t, n in zip(used, lengths) for k in range(1, n + 1))
        assert total == pytest.approx(driven + stop * (len(used) - 1)) and sum(lengths) == laps and len(set(used)) > 1
    assert fastest_plan(1, tyres, 1.0) is None and fastest_plan(9, tyres[:1], 1.0) is None


def test_plans_of_races(spark):
    root = data_dir("sf0.001")
    pace = {(r.session_id, r.tyre_compound) for r in q.tyre_adjusted_pace(spark, root).collect()}
    rows = q.race_tyre_strategy(spark, root).collect()
    assert rows and len({r.session_id for r in rows}) == len(rows)
    for r in rows:
        assert r.stops == len(r.stint_laps) - 1 == len(r.tyre_compounds) - 1
        assert {(r.session_id, c) for c in r.tyre_compounds} <= pace


def test_smoothed_speed(spark):
    rng = random.Random(2)
    cars = {"1": [float(rng.randrange(300)) for _ in range(40)], "2": [0.1 * k**3 - k for k in range(20)], "3": [5.0, 9.0, 1.0]}
    rows = [(7, car, 10**9 * k, None, "car", None, None, v) for car, speeds in cars.items() for k, v in enumerate(speeds)]
    rows += [(7, "1", 5, None, "car", None, None, None)]
    schema = "session_id long, car_number string, SessionTime long, Date timestamp_ntz, Source string, X double, Y double, Speed double"
    got = smoothed_speed(spark.createDataFrame(rows, schema), 7, 3, bucket_ns=6 * 10**9).orderBy("SessionTime").collect()
    assert len(got) == len(rows) and [r.smoothed_speed for r in got if r.Speed is None] == [None]
    for car, speeds in cars.items():
        want = speeds
        if len(speeds) >= 7:
            starts = [min(max(i - 3, 0), len(speeds) - 7) for i in range(len(speeds))]
            want = [np.polyval(np.polyfit(range(7), speeds[s : s + 7], 3), i - s) for i, s in enumerate(starts)]
        assert [r.smoothed_speed for r in got if r.car_number == car and r.Speed is not None] == pytest.approx(want)
