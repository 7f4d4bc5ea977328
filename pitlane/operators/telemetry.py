"""Telemetry enrichment: per-sample cornering and braking loads.

A series is one car in one session, ordered by session time (ties broken by
the remaining columns so the order is total). The enrichment chain is

    position lags + sample deltas -> raw accelerations -> plausibility filter
    -> Savitzky-Golay smoothing over the kept rows -> clamping

and every step is a column expression over neighbour columns produced by
:func:`pitlane.operators.series.with_neighbours`. Each of the two neighbour
passes (lags over all samples, smoothing over the kept ones) shuffles the
samples once, on (session, car, time bucket), so a car that logs at several
times the rate of the others does not pile up in one task.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlane.functions import ieee_divide, nan_to_null
from pitlane.operators.series import LEN, POS, around_name, prev_name, with_neighbours
from pitlane.session import work_dir

SERIES = ["session_id", "car_number"]
BUCKET = "_time_bucket"
# Session time is cut into buckets of this many nanoseconds (two minutes).
DEFAULT_BUCKET_NS = 120_000_000_000

# Outlier bounds in m/s² (strict) and clamp bounds for smoothed values.
LATERAL_MAX = 58.0
LONGITUDINAL_MIN = -58.0
LONGITUDINAL_MAX = 39.0

# Rows that smoothing fits a polynomial to, and its order.
SAVGOL_WINDOW = 5
SAVGOL_ORDER = 3

ENRICHED_COLUMNS = [
    "session_id", "car_number", "Date", "SessionTime", "RPM", "Speed", "nGear", "Throttle",
    "Brake", "DRS", "Source", "Status", "X", "Y", "Z", "delta_time", "delta_speed",
    "lateral_acceleration", "longitudinal_acceleration",
]

_TIEBREAK = ["RPM", "Throttle", "nGear", "Brake", "DRS", "Status", "Z", "Time"]


def series_order(df: DataFrame) -> list[Column]:
    """Total order of a car's samples: session time, then Date, Source, X, Y,
    Speed, then every other column, NULLs first."""
    primary = ["SessionTime", "Date", "Source", "X", "Y", "Speed"]
    rest = [c for c in _TIEBREAK if c in df.columns]
    return [F.col(c).asc_nulls_first() for c in [*primary, *rest]]


def with_time_bucket(df: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col("SessionTime") / F.lit(bucket_ns)).cast("bigint"))


def _lagged(df: DataFrame, values: list[str], before: int, bucket_ns: int, keyed: bool = False) -> DataFrame:
    b = with_time_bucket(df, bucket_ns)
    return with_neighbours(
        b, SERIES, BUCKET, series_order(b), values, before=before, keyed=keyed, bucket_source="SessionTime"
    )


def _position_lag_columns(fill: float | None) -> list[Column]:
    cols = []
    for i in (1, 2):
        for axis in ("X", "Y"):
            value = F.col(prev_name(axis, i))
            if fill is not None:
                value = F.when(F.col(POS) > i, value).otherwise(F.lit(float(fill)))
            cols.append(value.alias(f"{axis.lower()}_prev_{i}"))
    return cols


def _delta_columns() -> list[Column]:
    return [
        (F.col("SessionTime") - F.col(prev_name("SessionTime", 1))).alias("delta_time"),
        (F.col("Speed") - F.col(prev_name("Speed", 1))).alias("delta_speed"),
    ]


def position_lags(df: DataFrame, fill: float | None = 0.0, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Add ``x_prev_{1,2}``, ``y_prev_{1,2}``: the positions one and two rows
    back in the car's series. A missing predecessor is ``fill`` (0 by default,
    so the first corner of a series is measured from the origin); a NULL
    position in an existing predecessor stays NULL."""
    x = _lagged(df, ["X", "Y"], 2, bucket_ns)
    return x.select(*df.columns, *_position_lag_columns(fill))


def sample_deltas(df: DataFrame, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Add ``delta_time`` (ns) and ``delta_speed``: differences to the previous
    sample of the series, NULL on its first sample."""
    x = _lagged(df, ["SessionTime", "Speed"], 1, bucket_ns)
    return x.select(*df.columns, *_delta_columns())


def turn_radius(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Radius of the circle through three points: abc / (2 |cross|).

    NULL when the points are collinear (including repeated points) or any
    coordinate is NULL.
    """

    a = F.sqrt(F.pow(x - x1, 2) + F.pow(y - y1, 2))
    b = F.sqrt(F.pow(x1 - x2, 2) + F.pow(y1 - y2, 2))
    c = F.sqrt(F.pow(x - x2, 2) + F.pow(y - y2, 2))
    cross = (x1 - x) * (y2 - y) - (y1 - y) * (x2 - x)
    return F.when(cross != 0, a * b * c / (F.lit(2.0) * F.abs(cross)))


def lateral_acceleration(speed_kmh: Column, radius: Column, metres_per_unit: float = 10.0) -> Column:
    """(v in m/s)² / radius, unsigned. Positions are scaled by ``metres_per_unit``
    to get metres; the default 10 keeps the warehouse's historical values."""
    return nan_to_null(F.pow(speed_kmh / F.lit(3.6), 2) / (radius * F.lit(metres_per_unit)))


def longitudinal_acceleration(delta_speed: Column, delta_time_ns: Column) -> Column:
    """Δv (m/s) / Δt (s); a zero time step gives ±Inf, 0/0 gives NULL."""
    return nan_to_null(ieee_divide(delta_speed / F.lit(3.6), delta_time_ns / F.lit(1e9)))


def accelerations(
    df: DataFrame, fill: float | None = 0.0, metres_per_unit: float = 10.0,
    bucket_ns: int = DEFAULT_BUCKET_NS, keyed: bool = False,
) -> DataFrame:
    """Raw lateral and longitudinal acceleration per sample, with both deltas.

    The position lags are used and dropped; every other input column is kept.
    Samples without session, car or time have no accelerations; ``keyed``
    leaves them out, which saves a read of the input.
    """
    x = _lagged(df, ["X", "Y", "SessionTime", "Speed"], 2, bucket_ns, keyed)
    x = x.select(*x.columns, *_position_lag_columns(fill), *_delta_columns())
    return _with_raw_accelerations(x, metres_per_unit).select(
        *df.columns, "delta_time", "delta_speed", "lateral_acceleration", "longitudinal_acceleration"
    )


def _with_raw_accelerations(x: DataFrame, metres_per_unit: float) -> DataFrame:
    radius = turn_radius(
        F.col("X"), F.col("Y"), F.col("x_prev_1"), F.col("y_prev_1"), F.col("x_prev_2"), F.col("y_prev_2")
    )
    lateral = lateral_acceleration(F.col("Speed"), radius, metres_per_unit).alias("lateral_acceleration")
    longitudinal = longitudinal_acceleration(F.col("delta_speed"), F.col("delta_time")).alias("longitudinal_acceleration")
    # Taken out of an array of one, both are computed once for each sample: a filter on
    # them would else move below and repeat the whole formula for each of its bounds.
    return x.select("*", F.inline_outer(F.array(F.struct(lateral, longitudinal))))


def plausible(lateral: Column, longitudinal: Column) -> Column:
    """Strict physical bounds; a NULL in either fails."""
    return (
        (lateral > 0) & (lateral < LATERAL_MAX)
        & (longitudinal > LONGITUDINAL_MIN) & (longitudinal < LONGITUDINAL_MAX)
    )


def drop_outliers(df: DataFrame) -> DataFrame:
    """Keep samples whose raw accelerations are physically plausible."""
    return df.filter(plausible(F.col("lateral_acceleration"), F.col("longitudinal_acceleration")))


def plausible_samples(
    telemetry: DataFrame, fill: float | None = 0.0, metres_per_unit: float = 10.0, bucket_ns: int = DEFAULT_BUCKET_NS,
) -> DataFrame:
    """Samples with plausible raw accelerations, written once to a Parquet table in
    the shared folder (``spark.checkpoint.dir``): the smoothing pass reads its input
    more than once, and would compute the lags again each time.
    """
    # A sample without a series key has no accelerations and would be dropped here.
    x = drop_outliers(accelerations(telemetry, fill, metres_per_unit, bucket_ns, keyed=True))
    x, path = with_time_bucket(x, bucket_ns), work_dir(telemetry.sparkSession, "samples")
    x.write.mode("overwrite").parquet(path)
    return telemetry.sparkSession.read.schema(x.schema).parquet(path)


def savgol_weights(window: int, order: int) -> np.ndarray:
    """Row i holds the weights that give point i of the polynomial of ``order`` fitted by
    least squares to ``window`` evenly spaced points."""
    if window % 2 == 0 or not 0 <= order < window:
        raise ValueError("the window must be odd and longer than the order")
    basis, _ = np.linalg.qr(np.vander(np.linspace(-1, 1, window), order + 1))
    return basis @ basis.T


def _savgol(c: str, weights: np.ndarray) -> Column:
    """The fit at the row's place in its window, which ``_place`` holds."""
    window = len(weights)
    place, around = F.col("_place"), F.col(around_name(c))
    points = (F.get(around, F.lit(window - 1 + k) - place) for k in range(window))
    factors = (F.get(F.array(*[F.lit(float(w)) for w in weights[:, k]]), place) for k in range(window))
    return F.when(F.col(LEN) < window, F.col(c)).otherwise(reduce(add, (w * p for w, p in zip(factors, points))))


SMOOTHED = ["lateral_acceleration", "longitudinal_acceleration"]


def savgol_smooth(
    df: DataFrame, columns: list[str] = SMOOTHED, bucket_ns: int = DEFAULT_BUCKET_NS, keyed: bool = False,
    window: int = SAVGOL_WINDOW, order: int = SAVGOL_ORDER,
) -> DataFrame:
    """Savitzky-Golay smoothing of ``columns`` along each car's series, by row
    position (time spacing is ignored): each row takes the value of the polynomial of
    ``order`` fitted to the ``window`` rows around it. Rows near an end take the fit
    through the first or last ``window`` rows; shorter series pass through unchanged."""
    weights = savgol_weights(window, order)
    b = df if BUCKET in df.columns else with_time_bucket(df, bucket_ns)
    reach = window - 1
    x = with_neighbours(b, SERIES, BUCKET, series_order(b), columns, before=reach, after=reach, keyed=keyed, arrays=True)
    # A row stands in the middle of its window, except near the ends of the series.
    middle, left = window // 2, F.col(LEN) - F.col(POS)
    place = F.when(F.col(POS) <= middle, F.col(POS) - 1).when(left < middle, F.lit(window - 1) - left).otherwise(middle)
    x = x.withColumn("_place", place.cast("int"))
    smoothed = {c: _savgol(c, weights).alias(c) for c in columns}
    return x.select(*[smoothed.get(c, F.col(c)) for c in df.columns])


def smoothed_speed(df: DataFrame, window: int, order: int, bucket_ns: int = DEFAULT_BUCKET_NS) -> DataFrame:
    """Add ``smoothed_speed``: the Savitzky-Golay fit along the car's samples with a known
    speed. Samples without a speed keep their rows, with NULL."""
    known = df.filter("Speed is not null").withColumn("smoothed_speed", F.col("Speed"))
    rest = df.filter("Speed is null").withColumn("smoothed_speed", F.col("Speed"))
    return savgol_smooth(known, ["smoothed_speed"], bucket_ns, keyed=True, window=window, order=order).unionByName(rest)


def winsorize(df: DataFrame, preserve_sign: bool = False) -> DataFrame:
    """Clamp smoothed accelerations: lateral to [0, 58]; longitudinal below -58
    to -58 and above 39 to -39 (the warehouse's historical sign flip) unless
    ``preserve_sign``, which clamps to +39. NULL stays NULL."""
    lat, lon = F.col("lateral_acceleration"), F.col("longitudinal_acceleration")
    high = LONGITUDINAL_MAX if preserve_sign else -LONGITUDINAL_MAX
    return df.withColumn(
        "lateral_acceleration",
        F.when(lat < 0, F.lit(0.0)).when(lat > LATERAL_MAX, F.lit(LATERAL_MAX)).otherwise(lat),
    ).withColumn(
        "longitudinal_acceleration",
        F.when(lon < LONGITUDINAL_MIN, F.lit(LONGITUDINAL_MIN)).when(lon > LONGITUDINAL_MAX, F.lit(high)).otherwise(lon),
    )


def enrich(
    telemetry: DataFrame, fill: float | None = 0.0, metres_per_unit: float = 10.0,
    preserve_sign: bool = False, bucket_ns: int = DEFAULT_BUCKET_NS,
) -> DataFrame:
    """Merged car samples -> enriched samples with smoothed accelerations.

    Drops ``Time``; lags, deltas and raw accelerations are computed on every
    sample, implausible samples are dropped, and smoothing and clamping see
    only the kept samples. Each pass shuffles the samples once, and the
    input is read once.
    """
    kept = plausible_samples(telemetry.drop("Time"), fill, metres_per_unit, bucket_ns)
    out = winsorize(savgol_smooth(kept, bucket_ns=bucket_ns, keyed=True), preserve_sign=preserve_sign)
    return out.select(*[c for c in ENRICHED_COLUMNS if c in out.columns])


def stage_telemetry(enriched: DataFrame) -> DataFrame:
    """Public column names; deltas dropped; any non-zero DRS code is enabled."""
    return enriched.select(
        "session_id",
        "car_number",
        F.col("Date").alias("telemetry_datetime"),
        F.col("SessionTime").alias("time_from_session_start"),
        F.col("RPM").alias("rpm"),
        F.col("Speed").alias("speed"),
        F.col("nGear").alias("gear_number"),
        F.col("Throttle").alias("throttle_percentage"),
        F.col("Brake").alias("is_braking"),
        (F.col("DRS") != 0).alias("is_drs_enabled"),
        F.col("Source").alias("telemetry_source"),
        F.col("Status").alias("on_track_status"),
        F.col("X").alias("x_coordinate"),
        F.col("Y").alias("y_coordinate"),
        F.col("Z").alias("z_coordinate"),
        "lateral_acceleration",
        "longitudinal_acceleration",
    )


_SERIES_WINDOW = """PARTITION BY session_id, car_number ORDER BY SessionTime ASC NULLS FIRST,
    Date ASC NULLS FIRST, Source ASC NULLS FIRST, X ASC NULLS FIRST, Y ASC NULLS FIRST,
    Speed ASC NULLS FIRST, RPM ASC NULLS FIRST, Throttle ASC NULLS FIRST, nGear ASC NULLS FIRST,
    Brake ASC NULLS FIRST, DRS ASC NULLS FIRST, Status ASC NULLS FIRST, Z ASC NULLS FIRST,
    Time ASC NULLS FIRST"""

# Raw accelerations per sample, written as plain per-series windows over the
# raw samples table (reference SQL for tests).
TELEMETRY_ACCELERATIONS_SQL = f"""
WITH lagged AS (
  SELECT *,
    row_number() OVER w AS pos,
    lag(X, 1) OVER w AS lx1, lag(Y, 1) OVER w AS ly1,
    lag(X, 2) OVER w AS lx2, lag(Y, 2) OVER w AS ly2,
    lag(SessionTime, 1) OVER w AS lt1, lag(Speed, 1) OVER w AS lv1
  FROM telemetry_samples
  WINDOW w AS ({_SERIES_WINDOW})
), prev AS (
  SELECT *,
    CASE WHEN pos > 1 THEN lx1 ELSE 0.0 END AS x_prev_1,
    CASE WHEN pos > 1 THEN ly1 ELSE 0.0 END AS y_prev_1,
    CASE WHEN pos > 2 THEN lx2 ELSE 0.0 END AS x_prev_2,
    CASE WHEN pos > 2 THEN ly2 ELSE 0.0 END AS y_prev_2,
    SessionTime - lt1 AS delta_time,
    Speed - lv1 AS delta_speed
  FROM lagged
), geo AS (
  SELECT *,
    sqrt(pow(X - x_prev_1, 2) + pow(Y - y_prev_1, 2)) AS sa,
    sqrt(pow(x_prev_1 - x_prev_2, 2) + pow(y_prev_1 - y_prev_2, 2)) AS sb,
    sqrt(pow(X - x_prev_2, 2) + pow(Y - y_prev_2, 2)) AS sc,
    (x_prev_1 - X) * (y_prev_2 - Y) - (y_prev_1 - Y) * (x_prev_2 - X) AS cross_z,
    (delta_speed / 3.6) AS dv, (delta_time / 1e9) AS dt
  FROM prev
), acc AS (
  SELECT *,
    pow(Speed / 3.6, 2) / ((CASE WHEN cross_z <> 0 THEN sa * sb * sc / (2.0 * abs(cross_z)) END) * 10.0) AS lat_raw,
    CASE WHEN dt = 0 THEN dv * 'inf'::DOUBLE ELSE dv / dt END AS lon_raw
  FROM geo
)
SELECT session_id, car_number, Date, SessionTime, Time, RPM, Speed, nGear, Throttle, Brake, DRS,
  Source, Status, X, Y, Z, delta_time, delta_speed,
  CASE WHEN isnan(lat_raw) THEN NULL ELSE lat_raw END AS lateral_acceleration,
  CASE WHEN isnan(lon_raw) THEN NULL ELSE lon_raw END AS longitudinal_acceleration
FROM acc
"""

# Full enrichment: raw accelerations, outlier filter, smoothing over the kept
# rows of each series and clamping (reference SQL for tests).
_SMOOTHED_CTES = f"""
WITH raw AS ({TELEMETRY_ACCELERATIONS_SQL}),
kept AS (
  SELECT * FROM raw
  WHERE lateral_acceleration > 0 AND lateral_acceleration < 58
    AND longitudinal_acceleration > -58 AND longitudinal_acceleration < 39
), nb AS (
  SELECT *,
    row_number() OVER w AS p, count(*) OVER (PARTITION BY session_id, car_number) AS n,
    lag(lateral_acceleration, 4) OVER w AS a_4, lag(lateral_acceleration, 3) OVER w AS a_3,
    lag(lateral_acceleration, 2) OVER w AS a_2, lag(lateral_acceleration, 1) OVER w AS a_1,
    lead(lateral_acceleration, 1) OVER w AS a1, lead(lateral_acceleration, 2) OVER w AS a2,
    lead(lateral_acceleration, 3) OVER w AS a3, lead(lateral_acceleration, 4) OVER w AS a4,
    lag(longitudinal_acceleration, 4) OVER w AS o_4, lag(longitudinal_acceleration, 3) OVER w AS o_3,
    lag(longitudinal_acceleration, 2) OVER w AS o_2, lag(longitudinal_acceleration, 1) OVER w AS o_1,
    lead(longitudinal_acceleration, 1) OVER w AS o1, lead(longitudinal_acceleration, 2) OVER w AS o2,
    lead(longitudinal_acceleration, 3) OVER w AS o3, lead(longitudinal_acceleration, 4) OVER w AS o4
  FROM kept
  WINDOW w AS ({_SERIES_WINDOW})
), sm AS (
  SELECT *,
    CASE WHEN n < 5 THEN lateral_acceleration
      WHEN p = 1 THEN (69.0 * lateral_acceleration + 4.0 * a1 + -6.0 * a2 + 4.0 * a3 + -1.0 * a4) / 70.0
      WHEN p = 2 THEN (4.0 * a_1 + 54.0 * lateral_acceleration + 24.0 * a1 + -16.0 * a2 + 4.0 * a3) / 70.0
      WHEN n - p + 1 = 1 THEN (-1.0 * a_4 + 4.0 * a_3 + -6.0 * a_2 + 4.0 * a_1 + 69.0 * lateral_acceleration) / 70.0
      WHEN n - p + 1 = 2 THEN (4.0 * a_3 + -16.0 * a_2 + 24.0 * a_1 + 54.0 * lateral_acceleration + 4.0 * a1) / 70.0
      ELSE (-6.0 * a_2 + 24.0 * a_1 + 34.0 * lateral_acceleration + 24.0 * a1 + -6.0 * a2) / 70.0 END AS lat_s,
    CASE WHEN n < 5 THEN longitudinal_acceleration
      WHEN p = 1 THEN (69.0 * longitudinal_acceleration + 4.0 * o1 + -6.0 * o2 + 4.0 * o3 + -1.0 * o4) / 70.0
      WHEN p = 2 THEN (4.0 * o_1 + 54.0 * longitudinal_acceleration + 24.0 * o1 + -16.0 * o2 + 4.0 * o3) / 70.0
      WHEN n - p + 1 = 1 THEN (-1.0 * o_4 + 4.0 * o_3 + -6.0 * o_2 + 4.0 * o_1 + 69.0 * longitudinal_acceleration) / 70.0
      WHEN n - p + 1 = 2 THEN (4.0 * o_3 + -16.0 * o_2 + 24.0 * o_1 + 54.0 * longitudinal_acceleration + 4.0 * o1) / 70.0
      ELSE (-6.0 * o_2 + 24.0 * o_1 + 34.0 * longitudinal_acceleration + 24.0 * o1 + -6.0 * o2) / 70.0 END AS lon_s
  FROM nb
)
"""

TELEMETRY_ENRICHMENT_SQL = _SMOOTHED_CTES + """
SELECT session_id, car_number, Date, SessionTime, RPM, Speed, nGear, Throttle, Brake, DRS,
  Source, Status, X, Y, Z, delta_time, delta_speed,
  CASE WHEN lat_s < 0 THEN 0.0 WHEN lat_s > 58 THEN 58.0 ELSE lat_s END AS lateral_acceleration,
  CASE WHEN lon_s < -58 THEN -58.0 WHEN lon_s > 39 THEN -39.0 ELSE lon_s END AS longitudinal_acceleration
FROM sm
"""

POSITION_LAGS_SQL = f"""
SELECT session_id, car_number, SessionTime, X, Y,
  CASE WHEN row_number() OVER w > 1 THEN lag(X, 1) OVER w ELSE 0.0 END AS x_prev_1,
  CASE WHEN row_number() OVER w > 1 THEN lag(Y, 1) OVER w ELSE 0.0 END AS y_prev_1,
  CASE WHEN row_number() OVER w > 2 THEN lag(X, 2) OVER w ELSE 0.0 END AS x_prev_2,
  CASE WHEN row_number() OVER w > 2 THEN lag(Y, 2) OVER w ELSE 0.0 END AS y_prev_2
FROM telemetry_samples
WINDOW w AS ({_SERIES_WINDOW})
"""

SAMPLE_DELTAS_SQL = f"""
SELECT session_id, car_number, SessionTime, Speed,
  SessionTime - lag(SessionTime) OVER w AS delta_time, Speed - lag(Speed) OVER w AS delta_speed
FROM telemetry_samples
WINDOW w AS ({_SERIES_WINDOW})
"""

ACCELERATION_OUTLIER_FILTER_SQL = f"""
SELECT session_id, car_number, SessionTime, lateral_acceleration, longitudinal_acceleration
FROM ({TELEMETRY_ACCELERATIONS_SQL})
WHERE lateral_acceleration > 0 AND lateral_acceleration < 58
  AND longitudinal_acceleration > -58 AND longitudinal_acceleration < 39
"""

ACCELERATION_WINSORIZE_SQL = f"""
SELECT session_id, car_number, SessionTime, lateral_acceleration, longitudinal_acceleration
FROM ({TELEMETRY_ENRICHMENT_SQL})
"""

STG_TELEMETRY_SQL = f"""
SELECT session_id, car_number, SessionTime AS time_from_session_start, DRS <> 0 AS is_drs_enabled, Speed AS speed
FROM ({TELEMETRY_ENRICHMENT_SQL})
"""


def circle_center(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> tuple[Column, Column]:
    """Centre of the circle through three points, where the perpendicular
    bisectors of two chords meet; NULL when the points are collinear."""
    d = F.lit(2.0) * (x * (y1 - y2) + x1 * (y2 - y) + x2 * (y - y1))
    s0, s1, s2 = x * x + y * y, x1 * x1 + y1 * y1, x2 * x2 + y2 * y2
    cx = F.when(d != 0, (s0 * (y1 - y2) + s1 * (y2 - y) + s2 * (y - y1)) / d)
    cy = F.when(d != 0, (s0 * (x2 - x1) + s1 * (x - x2) + s2 * (x1 - x)) / d)
    return cx, cy

TELEMETRY_ACCELERATIONS_OUT_SQL = f"""
SELECT session_id, car_number, SessionTime, Speed, delta_time, delta_speed, lateral_acceleration,
  longitudinal_acceleration
FROM ({TELEMETRY_ACCELERATIONS_SQL})
"""

# Smoothing without the clamp: the enrichment SQL's smoothed values before
# the final bounds.
SAVGOL_SMOOTHING_SQL = _SMOOTHED_CTES + """
SELECT session_id, car_number, SessionTime, lat_s AS lateral_acceleration, lon_s AS longitudinal_acceleration FROM sm
"""
