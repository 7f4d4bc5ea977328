"""Driver and car effects against least squares over every single result."""

import numpy as np
import pytest

from pitlane.plans import queries as q
from tests.compare import duckdb_for
from tests.conftest import odd_dir

GAPS_SQL = """
WITH b AS (
  SELECT session_id, Driver, lower(trim(Team)) AS team, season, min(LapTime) AS best
  FROM lap_timings l JOIN race_meetings m ON l.event_id = m.id
  WHERE PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1' AND LapTime IS NOT NULL AND Team IS NOT NULL GROUP BY ALL
)
SELECT Driver, team, season, 100 * (best / avg(best) OVER (PARTITION BY session_id) - 1) FROM b
"""


def test_equals_least_squares_over_all_results(spark):
    root = odd_dir()
    results = duckdb_for(root).sql(GAPS_SQL).fetchall()
    names = sorted({("driver", d, 0) for d, *_ in results} | {("car", t, s) for _, t, s, _ in results})
    design = np.zeros((len(results) + len(names), len(names)))
    for i, (driver, team, season, _) in enumerate(results):
        design[i, [names.index(("driver", driver, 0)), names.index(("car", team, season))]] = 1
    design[len(results):] = np.eye(len(names))  # the penalty
    effects = np.linalg.lstsq(design, np.array([r[3] for r in results] + [0.0] * len(names)))[0]
    got = {(r.kind, r.name, r.season or 0): r for r in q.driver_car_pace(spark, root).collect()}
    assert sorted(got) == names
    assert [got[n].pace_effect for n in names] == pytest.approx(effects, abs=1e-9)
    assert [got[n].results for n in names] == list(design[: len(results)].sum(axis=0))


def test_no_laps(spark):
    from pitlane.operators.pace import driver_car_pace

    laps, meetings = (spark.read.parquet(f"{odd_dir()}/{t}.parquet") for t in ("lap_timings", "race_meetings"))
    assert driver_car_pace(laps.limit(0), meetings).count() == 0
