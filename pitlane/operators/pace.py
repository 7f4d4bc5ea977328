"""How much of the pace is the driver's, and how much the car's."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.laps import valid_laps

PACE_EFFECTS = "kind string, name string, season bigint, results bigint, pace_effect double"


def session_gaps(laps: DataFrame, meetings: DataFrame) -> DataFrame:
    """Each driver's best valid lap per session and car, in percent slower than the mean
    of the session's best laps. A car is a team in a season; how its name is spaced at the
    ends or capitalised doesn't matter."""
    seasons = meetings.select(F.col("id").alias("event_id"), "season")
    team = F.lower(F.regexp_replace("Team", r"(?U)^\s+|\s+$", ""))
    best = valid_laps(laps).filter("Team is not null and LapTime is not null").join(seasons, "event_id").groupBy(
        "session_id", "Driver", team.alias("team"), "season"
    ).agg(F.min("LapTime").alias("best"))
    field = F.avg("best").over(Window.partitionBy("session_id"))
    return best.select("session_id", "Driver", "team", "season", (100 * (F.col("best") / field - 1)).alias("gap"))


def driver_car_pace(laps: DataFrame, meetings: DataFrame) -> DataFrame:
    """One effect per driver over all seasons and one per car, in percent (negative is
    faster), whose sums fit the session gaps best by ridge regression with penalty 1.

    Spark reduces the laps to one row for each driver and car that the driver has driven.
    Only these rows, a few for each driver's season, reach the driver process, where the
    normal equations are solved.
    """
    cells = session_gaps(laps, meetings).groupBy("Driver", "team", "season").agg(F.count("*").alias("n"), F.sum("gap").alias("gap")).collect()
    drivers = sorted({("driver", r["Driver"], None) for r in cells})
    cars = sorted({("car", r["team"], r["season"]) for r in cells})
    names = [*drivers, *cars]
    place = {name: i for i, name in enumerate(names)}
    normal, gaps, results = np.eye(len(names)), np.zeros(len(names)), np.zeros(len(names), int)
    for r in cells:
        pair = [place["driver", r["Driver"], None], place["car", r["team"], r["season"]]]
        normal[np.ix_(pair, pair)] += r["n"]
        gaps[pair] += r["gap"]
        results[pair] += r["n"]
    effects = np.linalg.solve(normal, gaps)
    rows = [(*name, int(n), float(effect)) for name, n, effect in zip(names, results, effects)]
    return laps.sparkSession.createDataFrame(rows, PACE_EFFECTS)
