"""Channel merge: align a car's position feed and car-data feed on time.

The two feeds sample at different instants. The merged series has one row per
distinct session time of either feed; a channel a feed did not sample at that
time is interpolated linearly in session time between the feed's nearest
earlier and later samples (held at the ends), and discrete channels take the
previous value, else the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.operators.series import with_nearest

SERIES = ["session_id", "car_number"]
BUCKET = "_time_bucket"
DEFAULT_BUCKET_NS = 120_000_000_000
ROWS_PER_TASK = 250_000

POSITION_CHANNELS = ["X", "Y", "Z"]
CAR_CONTINUOUS = ["Speed", "RPM", "Throttle"]
CAR_DISCRETE = ["nGear", "Brake", "DRS"]


def _interpolate(c: str) -> Column:
    b, a = F.col(f"{c}__before"), F.col(f"{c}__after")
    tb, ta = F.col(f"{c}__before_at"), F.col(f"{c}__after_at")
    t = F.col("SessionTime")
    slope = (a - b) * ((t - tb).cast("double") / (ta - tb).cast("double"))
    return (
        F.when(tb == t, b)
        .when(tb.isNull(), a)
        .when(ta.isNull(), b)
        .otherwise(b + slope)
    )


def _earliest(c: str, feed: Column) -> Column:
    """The feed's earliest known value of ``c`` at one time (by Date, then value)."""
    return F.min(F.when(feed & F.col(c).isNotNull(), F.struct(F.col("Date").alias("d"), F.col(c).alias("v"))))["v"]


def merge_channels(position: DataFrame, car: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Merge a position feed (X, Y, Z) and a car feed (Speed, RPM, Throttle,
    nGear, Brake, DRS) of the same cars. ``Source`` is 'pos', 'car', or
    'interpolation' where both feeds sampled the same time. A car missing
    either feed gives no rows.

    Both feeds are shuffled once, together, on (session, car, time bucket);
    the per-time merge and the neighbour search run on that partitioning, in
    as many tasks as keep to about ``ROWS_PER_TASK`` samples each: sorted with
    all their neighbours, samples take far more memory than in the shuffle.
    Where a feed repeats a time, each channel takes its earliest known value there.
    """
    is_pos, is_car = F.col("_feed") == "pos", F.col("_feed") == "car"
    feeds = position.select(*SERIES, "SessionTime", "Date", *POSITION_CHANNELS, F.lit("pos").alias("_feed")).unionByName(
        car.select(*SERIES, "SessionTime", "Date", *CAR_CONTINUOUS, *CAR_DISCRETE, F.lit("car").alias("_feed")),
        allowMissingColumns=True,
    ).filter(F.col("SessionTime").isNotNull())
    cars = feeds.groupBy(*SERIES).agg(F.count_if(is_pos).alias("pos"), F.count_if(is_car).alias("car"), F.count(F.lit(1)).alias("n"))
    size = cars.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("cars")).first()
    tasks = 2 + (size["rows"] or 0) // ROWS_PER_TASK
    both = cars.filter("pos > 0 and car > 0")
    feeds = feeds.join(F.broadcast(both) if size["cars"] < 1_000_000 else both, SERIES, "left_semi")
    feeds = feeds.withColumn(BUCKET, F.floor(F.col("SessionTime") / F.lit(bucket_ns)).cast("bigint"))
    feeds = feeds.repartition(tasks, *SERIES, BUCKET)
    merged = feeds.groupBy(*SERIES, BUCKET, "SessionTime").agg(
        *[_earliest(c, is_pos).alias(c) for c in POSITION_CHANNELS],
        *[_earliest(c, is_car).alias(c) for c in CAR_CONTINUOUS + CAR_DISCRETE],
        F.when(F.max(is_pos.cast("int")) == 1, F.lit(True)).alias("_has_pos"),
        F.when(F.max(is_car.cast("int")) == 1, F.lit(True)).alias("_has_car"),
    )
    x = with_nearest(merged, SERIES, BUCKET, "SessionTime", POSITION_CHANNELS + CAR_CONTINUOUS + CAR_DISCRETE, keyed=True)
    cols = [F.col(c) for c in (*SERIES, "SessionTime")]
    cols += [_interpolate(c).alias(c) for c in POSITION_CHANNELS + CAR_CONTINUOUS]
    cols += [F.coalesce(F.col(f"{c}__before"), F.col(f"{c}__after")).alias(c) for c in CAR_DISCRETE]
    source = (
        F.when(F.col("_has_pos") & F.col("_has_car"), F.lit("interpolation"))
        .when(F.col("_has_pos"), F.lit("pos")).otherwise(F.lit("car"))
    )
    return x.select(*cols, source.alias("Source"))


def feeds_from_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split merged samples back into a position feed (Source 'pos') and a
    car feed (Source 'car')."""
    return samples.filter(F.col("Source") == "pos"), samples.filter(F.col("Source") == "car")


# Reference SQL over the raw samples table (DuckDB), used by the tests.
CHANNEL_MERGE_SQL = """
WITH pos AS (
  SELECT session_id, car_number, SessionTime,
    (min({'d': Date, 'v': X}) FILTER (WHERE X IS NOT NULL)).v AS X,
    (min({'d': Date, 'v': Y}) FILTER (WHERE Y IS NOT NULL)).v AS Y,
    (min({'d': Date, 'v': Z}) FILTER (WHERE Z IS NOT NULL)).v AS Z
  FROM telemetry_samples WHERE Source = 'pos' GROUP BY ALL
), car AS (
  SELECT session_id, car_number, SessionTime,
    (min({'d': Date, 'v': Speed}) FILTER (WHERE Speed IS NOT NULL)).v AS Speed,
    (min({'d': Date, 'v': RPM}) FILTER (WHERE RPM IS NOT NULL)).v AS RPM,
    (min({'d': Date, 'v': Throttle}) FILTER (WHERE Throttle IS NOT NULL)).v AS Throttle,
    (min({'d': Date, 'v': nGear}) FILTER (WHERE nGear IS NOT NULL)).v AS nGear,
    (min({'d': Date, 'v': Brake}) FILTER (WHERE Brake IS NOT NULL)).v AS Brake,
    (min({'d': Date, 'v': DRS}) FILTER (WHERE DRS IS NOT NULL)).v AS DRS
  FROM telemetry_samples WHERE Source = 'car' GROUP BY ALL
), cars AS (
  SELECT DISTINCT session_id, car_number FROM pos INTERSECT SELECT DISTINCT session_id, car_number FROM car
), m AS (
  SELECT coalesce(p.session_id, c.session_id) AS session_id, coalesce(p.car_number, c.car_number) AS car_number,
    coalesce(p.SessionTime, c.SessionTime) AS t, p.X, p.Y, p.Z, c.Speed, c.RPM, c.Throttle, c.nGear, c.Brake, c.DRS,
    p.session_id IS NOT NULL AS has_pos, c.session_id IS NOT NULL AS has_car
  FROM pos p FULL JOIN car c ON p.session_id = c.session_id AND p.car_number = c.car_number AND p.SessionTime = c.SessionTime
), k AS (SELECT m.* FROM m SEMI JOIN cars ON m.session_id = cars.session_id AND m.car_number = cars.car_number)
SELECT session_id, car_number, t AS SessionTime,
  {interp_X}, {interp_Y}, {interp_Z}, {interp_Speed}, {interp_RPM}, {interp_Throttle},
  coalesce(last(nGear IGNORE NULLS) OVER up, first(nGear IGNORE NULLS) OVER down) AS nGear,
  coalesce(last(Brake IGNORE NULLS) OVER up, first(Brake IGNORE NULLS) OVER down) AS Brake,
  coalesce(last(DRS IGNORE NULLS) OVER up, first(DRS IGNORE NULLS) OVER down) AS DRS,
  CASE WHEN has_pos AND has_car THEN 'interpolation' WHEN has_pos THEN 'pos' ELSE 'car' END AS Source
FROM k
WINDOW up AS (PARTITION BY session_id, car_number ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       down AS (PARTITION BY session_id, car_number ORDER BY t ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def _interp_sql(c: str) -> str:
    b = f"last(CASE WHEN {c} IS NOT NULL THEN {{'at': t, 'v': {c}}} END IGNORE NULLS) OVER up"
    a = f"first(CASE WHEN {c} IS NOT NULL THEN {{'at': t, 'v': {c}}} END IGNORE NULLS) OVER down"
    return (f"CASE WHEN ({b}).at = t THEN ({b}).v WHEN ({b}) IS NULL THEN ({a}).v WHEN ({a}) IS NULL THEN ({b}).v "
            f"ELSE ({b}).v + (({a}).v - ({b}).v) * (CAST(t - ({b}).at AS DOUBLE) / CAST(({a}).at - ({b}).at AS DOUBLE)) END AS {c}")


CHANNEL_MERGE_SQL = CHANNEL_MERGE_SQL.replace("{interp_X}", _interp_sql("X")).replace(
    "{interp_Y}", _interp_sql("Y")).replace("{interp_Z}", _interp_sql("Z")).replace(
    "{interp_Speed}", _interp_sql("Speed")).replace("{interp_RPM}", _interp_sql("RPM")).replace(
    "{interp_Throttle}", _interp_sql("Throttle"))
