"""Races lap by lap: places and passes, pit stops, and tyre plans.

Laps are paired with the one before or after by giving each lap two keys, its own
number and its neighbour's, and aggregating once per key. That merges repeated laps in
the same step and needs one shuffle and no join. Windows then only hold the cars of one
lap, or one row per driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.operators.laps import valid_laps

NS = 1e9
LAP = ["session_id", "Driver", "lap_number"]


def race_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """The laps of races, sprints included."""
    races = sessions.filter(F.col("type") == "Race").select(F.col("id").alias("session_id"))
    return laps.join(races, "session_id", "left_semi")


def _with_neighbour(laps: DataFrame, step: int) -> DataFrame:
    """Every lap twice: as itself (``own``), and for the lap that lies ``step`` laps away."""
    own = F.explode(F.array(F.lit(True), F.lit(False))).alias("own")
    lap = F.col("LapNumber") + F.when(F.col("own"), 0).otherwise(step)
    return laps.select("*", own).withColumn("lap_number", lap)


def _of(own: bool, value: str) -> Column:
    return F.min(F.when(F.col("own") == own, F.col(value)))


def race_lap_chart(laps: DataFrame) -> DataFrame:
    """Every driver's place, gaps and passes at the end of every lap of a race.

    Drivers are compared on the same lap number. A pass counts if the order of two
    drivers turned since the lap before and neither was in the pits on either lap.
    Repeated laps count once, with their earliest end; laps without an end are left out.
    """
    pits = F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull()
    rows = _with_neighbour(laps.select("session_id", "Driver", "LapNumber", "Time", pits.alias("pits")), 1)
    rows = rows.groupBy(*LAP).agg(
        _of(True, "Time").alias("now"), _of(False, "Time").alias("before"), F.bool_or("pits").alias("pits")
    ).filter(F.col("now").isNotNull())

    lap = Window.partitionBy("session_id", "lap_number")
    by_time = lap.orderBy("now")
    racing = F.col("before").isNotNull() & ~F.col("pits")
    rows = rows.select(
        "*",
        F.rank().over(by_time).alias("place"),
        F.min("now").over(lap).alias("leader"),
        F.max("now").over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("ahead"),
        F.collect_list(F.when(racing, F.struct("before", "now"))).over(lap).alias("field"),
    )

    def turned(other_was_ahead: bool) -> Column:
        def test(other: Column) -> Column:
            first, second = (other, rows) if other_was_ahead else (rows, other)
            return (first["before"] < second["before"]) & (first["now"] > second["now"])

        return F.when(racing, F.size(F.filter("field", test))).otherwise(0).cast("bigint")

    return rows.select(
        "session_id", F.col("Driver").alias("driver_code"), "lap_number", "place",
        ((F.col("now") - F.col("leader")) / NS).alias("gap_to_leader"),
        ((F.col("now") - F.col("ahead")) / NS).alias("gap_to_ahead"),
        turned(True).alias("passes_made"), turned(False).alias("passes_suffered"),
    )


def pit_stop_losses(laps: DataFrame) -> DataFrame:
    """What each pit stop of a race cost against the driver's usual lap, and the tyres
    taken off and put on.

    A stop is a lap into the pits followed by a lap out of them. The usual lap is the
    median of the driver's valid laps in the session. Of a repeated lap each column takes
    its smallest known value. What is unknown is NULL and the stop keeps its row.
    """
    columns = ["PitInTime", "PitOutTime", "Compound", "LapTime"]
    rows = _with_neighbour(laps.select("session_id", "Driver", "LapNumber", *columns), -1)
    stops = rows.groupBy(*LAP).agg(
        _of(True, "PitInTime").alias("in"), _of(False, "PitOutTime").alias("out"),
        _of(True, "Compound").alias("tyre_before"), _of(False, "Compound").alias("tyre_after"),
        (_of(True, "LapTime") + _of(False, "LapTime")).alias("both_laps"),
    ).filter("`in` is not null and out is not null")
    usual = valid_laps(laps).groupBy("session_id", "Driver").agg(F.median("LapTime").alias("usual"))
    return stops.join(usual, ["session_id", "Driver"], "left").select(
        "session_id", F.col("Driver").alias("driver_code"), "lap_number", "tyre_before", "tyre_after",
        (F.col("usual") / NS).alias("usual_lap_seconds"),
        ((F.col("both_laps") - 2 * F.col("usual")) / NS).alias("time_lost_seconds"),
    )


def compound_ageing(stint_facts: DataFrame) -> DataFrame:
    """How fast each compound ages at each meeting: the mean of its finite factors in the
    rows of ``tyre_event_constructor``."""
    factor = F.col("avg_tyre_age_factor")
    finite = factor.isNotNull() & ~F.isnan(factor) & (F.abs(factor) != float("inf"))
    return stint_facts.filter(finite).groupBy("event_id", F.col("tyre_compound").alias("Compound")).agg(F.avg(factor).alias("ageing"))


def tyre_adjusted_pace(laps: DataFrame, ageing: DataFrame) -> DataFrame:
    """Each driver's mean lap per session and compound with the effect of tyre age taken
    out, and the driver's rank and gap on that compound.

    Valid laps with known time, age and compound count, if ``ageing`` knows the compound
    at the meeting and leaves a lap time above zero.
    """
    known = valid_laps(laps).filter("LapTime is not null and TyreLife is not null and Compound is not null")
    aged = 1 + F.col("ageing") * F.col("TyreLife")
    drivers = known.join(ageing, ["event_id", "Compound"]).filter(aged > 0).groupBy("session_id", "Driver", "Compound").agg(
        F.count(F.lit(1)).alias("laps"),
        (F.avg("LapTime") / NS).alias("avg_lap_time_seconds"),
        (F.avg(F.col("LapTime") / aged) / NS).alias("fresh_tyre_lap_time_seconds"),
    )
    rivals = Window.partitionBy("session_id", "Compound")
    fresh = F.col("fresh_tyre_lap_time_seconds")
    return drivers.select(
        "session_id", F.col("Driver").alias("driver_code"), F.col("Compound").alias("tyre_compound"),
        "laps", "avg_lap_time_seconds", fresh,
        (fresh / F.min(fresh).over(rivals) - 1).alias("gap_to_best"),
        F.rank().over(rivals.orderBy(fresh)).alias("pace_rank"),
    )


def fastest_plan(laps: int, tyres: list[tuple[str, float, float]], stop: float) -> tuple[float, list[str], list[int]] | None:
    """The least total time for ``laps`` laps on at least two compounds, with the stints
    that give it; None if there is no such plan.

    ``tyres`` lists (compound, seconds of a fresh lap, ageing per lap). The best ways to
    have driven k laps are kept for each compound used alone and for any mix, and each
    is extended by one more stint.
    """
    if laps < 2 or len(tyres) < 2:
        return None
    age = np.arange(laps + 1)
    stints = np.array([base * (age + ageing * age * (age + 1) / 2) for _, base, ageing in tyres])
    mixed = len(tyres)  # the row for plans with several compounds
    best = np.full((mixed + 1, laps + 1), np.inf)
    last: dict[tuple[int, int], tuple[int, int, int]] = {}  # (row, laps) -> (row before, compound, stint length)
    for k in range(1, laps + 1):
        for tyre in range(mixed):
            best[tyre, k], last[tyre, k] = stints[tyre, k], (-1, tyre, k)
            # Column i is a last stint of k - i laps, after i laps driven before it.
            totals = best[:, 1:k] + stop + stints[tyre, k - 1 : 0 : -1]
            for row in range(mixed + 1):
                into = tyre if row == tyre else mixed
                if k > 1 and totals[row].min() < best[into, k]:
                    i = int(totals[row].argmin())
                    best[into, k], last[into, k] = totals[row, i], (row, tyre, k - 1 - i)
    row, left, plan = mixed, laps, []
    while row >= 0:
        row, tyre, length = last[row, left]
        plan.append((tyres[tyre][0], length))
        left -= length
    return float(best[mixed, laps]), [t for t, _ in plan[::-1]], [n for _, n in plan[::-1]]


def race_tyre_strategy(laps: DataFrame, races: DataFrame, pace: DataFrame, ageing: DataFrame, stops: DataFrame) -> DataFrame:
    """For each race the fastest tyre plan, by how each compound ages at the meeting and
    what a stop costs.

    ``pace`` and ``stops`` are the results of :func:`tyre_adjusted_pace` and
    :func:`pit_stop_losses`. A race without a known stop or with fewer than two known
    compounds has no plan and no row. What reaches a task for one race is its length, the
    cost of a stop and one entry for each compound.
    """
    length = laps.groupBy("session_id").agg(F.max("LapNumber").cast("int").alias("n"))
    cost = stops.groupBy("session_id").agg(F.median("time_lost_seconds").alias("stop")).filter("stop is not null")
    fresh = pace.groupBy("session_id", F.col("tyre_compound").alias("Compound")).agg(F.avg("fresh_tyre_lap_time_seconds").alias("fresh"))
    meetings = races.filter(F.col("type") == "Race").select(F.col("id").alias("session_id"), "event_id")
    tyres = fresh.join(meetings, "session_id").join(ageing, ["event_id", "Compound"]).groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("Compound", "fresh", F.greatest("ageing", F.lit(0.0)).alias("ageing")))).alias("tyres")
    )

    @F.udf("total_seconds double, tyre_compounds array<string>, stint_laps array<int>", useArrow=True)
    def plan(n, tyres, stop):
        return fastest_plan(n, [(t["Compound"], t["fresh"], t["ageing"]) for t in tyres], stop)

    found = length.join(cost, "session_id").join(tyres, "session_id").select("session_id", plan("n", "tyres", "stop").alias("plan"))
    return found.filter("plan is not null").select(
        "session_id", "plan.total_seconds", (F.size("plan.stint_laps") - 1).alias("stops"), "plan.tyre_compounds", "plan.stint_laps"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) used by the tests.

_RACE_LAPS = "SELECT l.* FROM lap_timings l WHERE session_id IN (SELECT id FROM track_sessions WHERE type = 'Race')"

# Every pair of drivers of a lap is compared.
RACE_LAP_CHART_SQL = f"""
WITH l AS (
  SELECT session_id, Driver, LapNumber, min(Time) AS t, bool_or(PitInTime IS NOT NULL OR PitOutTime IS NOT NULL) AS pits
  FROM ({_RACE_LAPS}) GROUP BY ALL HAVING min(Time) IS NOT NULL
), b AS (
  SELECT l.*, p.t AS was, p.t IS NOT NULL AND NOT l.pits AND NOT p.pits AS racing
  FROM l LEFT JOIN l p ON p.session_id = l.session_id AND p.Driver = l.Driver AND p.LapNumber = l.LapNumber - 1
)
SELECT a.session_id, a.Driver AS driver_code, a.LapNumber AS lap_number,
  (1 + count(*) FILTER (WHERE o.t < a.t))::INTEGER AS place,
  (a.t - min(o.t)) / 1e9 AS gap_to_leader, (a.t - max(o.t) FILTER (WHERE o.t < a.t)) / 1e9 AS gap_to_ahead,
  count(*) FILTER (WHERE a.racing AND o.racing AND o.was < a.was AND o.t > a.t) AS passes_made,
  count(*) FILTER (WHERE a.racing AND o.racing AND o.was > a.was AND o.t < a.t) AS passes_suffered
FROM b a JOIN b o ON a.session_id = o.session_id AND a.LapNumber = o.LapNumber
GROUP BY a.session_id, a.Driver, a.LapNumber, a.t
"""

PIT_STOP_LOSSES_SQL = f"""
WITH l AS (
  SELECT session_id, Driver, LapNumber, min(PitInTime) AS pit_in, min(PitOutTime) AS pit_out, min(Compound) AS tyre, min(LapTime) AS t
  FROM ({_RACE_LAPS}) GROUP BY ALL
), u AS (
  SELECT session_id, Driver, median(LapTime) AS usual FROM ({_RACE_LAPS})
  WHERE PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1' GROUP BY ALL
)
SELECT a.session_id, a.Driver AS driver_code, a.LapNumber AS lap_number, a.tyre AS tyre_before, b.tyre AS tyre_after,
  u.usual / 1e9 AS usual_lap_seconds, (a.t + b.t - 2 * u.usual) / 1e9 AS time_lost_seconds
FROM l a JOIN l b ON a.session_id = b.session_id AND a.Driver = b.Driver AND b.LapNumber = a.LapNumber + 1
LEFT JOIN u ON a.session_id = u.session_id AND a.Driver = u.Driver
WHERE a.pit_in IS NOT NULL AND b.pit_out IS NOT NULL
"""


def tyre_adjusted_pace_sql(tyre_event_constructor_sql: str) -> str:
    return f"""
WITH a AS (
  SELECT event_id, tyre_compound, avg(avg_tyre_age_factor) AS ageing FROM ({tyre_event_constructor_sql})
  WHERE isfinite(avg_tyre_age_factor) GROUP BY ALL
), d AS (
  SELECT l.session_id, l.Driver AS driver_code, l.Compound AS tyre_compound, count(*) AS laps, avg(l.LapTime) / 1e9 AS avg_lap_time_seconds,
    avg(l.LapTime / (1 + a.ageing * l.TyreLife)) / 1e9 AS fresh_tyre_lap_time_seconds
  FROM lap_timings l JOIN a ON l.event_id = a.event_id AND l.Compound = a.tyre_compound
  WHERE PitInTime IS NULL AND PitOutTime IS NULL AND TrackStatus = '1' AND LapTime IS NOT NULL AND 1 + a.ageing * l.TyreLife > 0
  GROUP BY ALL
)
SELECT *, fresh_tyre_lap_time_seconds / min(fresh_tyre_lap_time_seconds) OVER (PARTITION BY session_id, tyre_compound) - 1 AS gap_to_best,
  (rank() OVER (PARTITION BY session_id, tyre_compound ORDER BY fresh_tyre_lap_time_seconds))::INTEGER AS pace_rank
FROM d
"""
