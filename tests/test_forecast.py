"""Forecasts beat the plain mean and never look ahead."""

import math

from pyspark.sql import functions as F

from pitlane.operators.forecast import points_forecast
from pitlane.plans import queries as q
from tests.conftest import odd_dir


def test_no_worse_than_the_mean_of_earlier_scores(spark):
    results = q.fantasy_asset_results(spark, odd_dir())
    key = lambda r: (r.asset_type, r.result_id, r.season)
    points, last = {}, {}
    for r in results.collect():
        last[key(r)] = max(last.get(key(r), 0), r.round_number)
        if r.points_scored is not None:
            points.setdefault(key(r), {})[r.round_number] = r.points_scored
    rows = points_forecast(results).collect()
    assert sorted((key(r), r.round_number) for r in rows) == sorted((k, n) for k, end in last.items() for n in range(2, end + 2))
    errors, plain = [], []
    for r in rows:
        assert math.isfinite(r.predicted_points) and r.points_scored == points.get(key(r), {}).get(r.round_number)
        earlier = [v for n, v in points.get(key(r), {}).items() if n < r.round_number]
        if earlier and r.points_scored is not None:
            errors.append(abs(r.predicted_points - r.points_scored))
            plain.append(abs(sum(earlier) / len(earlier) - r.points_scored))
    assert errors and sum(errors) <= sum(plain)


def test_later_points_change_no_earlier_forecast(spark):
    results = q.fantasy_asset_results(spark, odd_dir()).select("asset_type", "result_id", "season", "round_number", "points_scored")
    later = (F.col("season") > 2023) | ((F.col("season") == 2023) & (F.col("round_number") >= 9))
    changed = results.withColumn("points_scored", F.when(later, F.lit(1e6)).otherwise(F.col("points_scored")))
    until = "season < 2023 or season = 2023 and round_number <= 9"
    forecasts = lambda df: {tuple(r)[:5] for r in points_forecast(df).filter(until).collect()}
    assert forecasts(changed) == forecasts(results)
