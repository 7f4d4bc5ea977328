"""Bucketed neighbours equal plain per-series windows, whatever the bucket
size; smoothing leaves a cubic unchanged; order and partitioning do not
change results."""

import datetime as dt
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitlane.operators import telemetry as tm
from pitlane.operators.series import next_name, prev_name, with_nearest, with_neighbours
from pitlane.schemas import TELEMETRY_SAMPLES


def series_frame(spark, n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["a", "b", "c"])
        pos = rnd.randint(0, 200)  # repeated positions on purpose
        value = None if rnd.random() < 0.1 else rnd.random()
        rows.append((key, pos, i, value))
    return spark.createDataFrame(rows, "k string, pos long, id long, v double")


def test_neighbours_equal_plain_window(spark):
    df = series_frame(spark)
    order = [F.col("pos"), F.col("id")]
    w = Window.partitionBy("k").orderBy(*order)
    plain = df.select(
        "id", *[F.lag("v", i).over(w).alias(f"p{i}") for i in (1, 2, 3)],
        *[F.lead("v", i).over(w).alias(f"n{i}") for i in (1, 2, 3)],
        F.row_number().over(w).alias("pos_in_series"),
    ).orderBy("id").collect()
    for width, group in ((1, 1024), (1, 2), (3, 3), (17, 1), (1000, 1024)):
        b = df.withColumn("bucket", F.floor(F.col("pos") / width))
        got = with_neighbours(b, ["k"], "bucket", order, ["v"], before=3, after=3, group=group).select(
            "id", *[F.col(prev_name("v", i)).alias(f"p{i}") for i in (1, 2, 3)],
            *[F.col(next_name("v", i)).alias(f"n{i}") for i in (1, 2, 3)],
            F.col("series_pos").alias("pos_in_series"),
        ).orderBy("id").collect()
        assert got == plain, f"bucket width {width}, group {group}"


def test_nearest_known_values(spark):
    df = series_frame(spark).dropDuplicates(["k", "pos"])
    w_up = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    w_down = Window.partitionBy("k").orderBy("pos").rowsBetween(0, Window.unboundedFollowing)
    known = F.when(F.col("v").isNotNull(), F.struct(F.col("pos").alias("at"), F.col("v").alias("v")))
    plain = df.select("k", "pos", F.last(known, True).over(w_up).alias("b"), F.first(known, True).over(w_down).alias("a"))
    want = sorted((r["k"], r["pos"], r["b"] and r["b"]["v"], r["a"] and r["a"]["at"]) for r in plain.collect())
    for width, group in ((1, 2), (5, 1), (50, 1024)):
        b = df.withColumn("bucket", F.floor(F.col("pos") / width))
        got = with_nearest(b, ["k"], "bucket", "pos", ["v"], group=group).collect()
        assert sorted((r["k"], r["pos"], r["v__before"], r["v__after_at"]) for r in got) == want


def samples(spark, values, car="1", session=7):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i, v in enumerate(values):
        rows.append((session, car, base + dt.timedelta(seconds=i), i * 1_000_000_000, i * 1_000_000_000, 9000.0, 150.0,
                     5, 50.0, False, 0, "car", "OnTrack", float(i), float(v), 0.0))
    return spark.createDataFrame(rows, TELEMETRY_SAMPLES)


def test_savgol_keeps_a_cubic(spark):
    xs = list(range(12))
    cubic = [0.5 * x ** 3 - 2 * x ** 2 + x - 3 for x in xs]
    df = samples(spark, xs).withColumn("lateral_acceleration", F.lit(0.0)).withColumn("longitudinal_acceleration", F.lit(0.0))
    vals = spark.createDataFrame([(i * 1_000_000_000, c) for i, c in enumerate(cubic)], "SessionTime long, c double")
    df = df.join(vals, "SessionTime").withColumn("lateral_acceleration", F.col("c")).drop("c")
    out = tm.savgol_smooth(df, bucket_ns=3_000_000_000).orderBy("SessionTime").select("lateral_acceleration").collect()
    for got, want in zip([r[0] for r in out], cubic):
        assert abs(got - want) < 1e-9 * max(1, abs(want))


def test_savgol_keeps_polynomials_up_to_its_order(spark):
    for window, order in ((3, 1), (7, 2), (9, 4), (5, 0)):
        values = [sum((k + 1) * (x / 10) ** k for k in range(order + 1)) for x in range(23)]
        df = samples(spark, values).withColumn("lateral_acceleration", F.col("Y")).withColumn("longitudinal_acceleration", F.col("Y"))
        out = tm.savgol_smooth(df, bucket_ns=4_000_000_000, window=window, order=order).orderBy("SessionTime").collect()
        assert all(abs(r["lateral_acceleration"] - v) < 1e-9 for r, v in zip(out, values)), (window, order)
    noisy = [(-1) ** i for i in range(9)]
    df = samples(spark, noisy).withColumn("lateral_acceleration", F.col("Y")).withColumn("longitudinal_acceleration", F.col("Y"))
    out = tm.savgol_smooth(df, window=3, order=1).orderBy("SessionTime").collect()
    assert abs(out[4]["lateral_acceleration"] + 1 / 3) < 1e-12  # the mean of -1, 1 and -1
    with pytest.raises(ValueError):
        tm.savgol_weights(4, 2)


def test_short_series_pass_through(spark):
    df = samples(spark, [1, 2, 3, 4]).withColumn("lateral_acceleration", F.col("Y")).withColumn("longitudinal_acceleration", F.col("X"))
    out = tm.savgol_smooth(df).orderBy("SessionTime").collect()
    assert [r["lateral_acceleration"] for r in out] == [1.0, 2.0, 3.0, 4.0]


def test_enrichment_independent_of_input_order_and_partitions(spark):
    rnd = random.Random(3)
    rows = []
    base = dt.datetime(2024, 1, 1)
    for car in ("1", "2"):
        x = y = 0.0
        for i in range(80):
            x += rnd.uniform(5, 20)
            y += rnd.uniform(-15, 15)
            rows.append((9, car, base + dt.timedelta(milliseconds=250 * i), 250_000_000 * i, 250_000_000 * i,
                         10000.0, rnd.uniform(80, 300), 6, rnd.choice([40.0, 100.0]), rnd.random() < 0.3, 0, "pos",
                         "OnTrack", x, y, 1.0))
    rows.append(rows[10])  # an exact duplicate sample
    df = spark.createDataFrame(rows, TELEMETRY_SAMPLES)
    a = sorted(tm.enrich(df).collect())
    shuffled = spark.createDataFrame(rnd.sample(rows, len(rows)), TELEMETRY_SAMPLES).repartition(5)
    b = sorted(tm.enrich(shuffled, bucket_ns=2_000_000_000).collect())
    assert a == b


def test_winsorize_flips_large_positive_longitudinal(spark):
    df = spark.createDataFrame([(-1.0, 40.0), (60.0, -60.0), (10.0, 39.0), (None, None)],
                               "lateral_acceleration double, longitudinal_acceleration double")
    out = [tuple(r) for r in tm.winsorize(df).collect()]
    assert out == [(0.0, -39.0), (58.0, -58.0), (10.0, 39.0), (None, None)]
    kept = [tuple(r) for r in tm.winsorize(df, preserve_sign=True).collect()]
    assert kept[0] == (0.0, 39.0)


def test_neighbours_property(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    rows_strategy = st.lists(
        st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40), st.one_of(st.none(), st.floats(-5, 5))),
        min_size=1, max_size=40,
    )

    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=rows_strategy, width=st.integers(1, 15), group=st.integers(1, 4),
           before=st.integers(0, 3), after=st.integers(0, 3))
    def check(rows, width, group, before, after):
        data = [(k, p, i, v) for i, (k, p, v) in enumerate(rows)]
        df = spark.createDataFrame(data, "k string, pos long, id long, v double")
        order = [F.col("pos"), F.col("id")]
        w = Window.partitionBy("k").orderBy(*order)
        want = df.select(
            "id", *[F.lag("v", i).over(w).alias(f"p{i}") for i in range(1, before + 1)],
            *[F.lead("v", i).over(w).alias(f"n{i}") for i in range(1, after + 1)],
            F.row_number().over(w).alias("at"),
        ).orderBy("id").collect()
        b = df.withColumn("bucket", F.floor(F.col("pos") / width))
        got = with_neighbours(b, ["k"], "bucket", order, ["v"], before=before, after=after, group=group).select(
            "id", *[F.col(prev_name("v", i)).alias(f"p{i}") for i in range(1, before + 1)],
            *[F.col(next_name("v", i)).alias(f"n{i}") for i in range(1, after + 1)],
            F.col("series_pos").alias("at"),
        ).orderBy("id").collect()
        assert got == want

    check()


def test_rows_without_a_series_key_pass_through(spark):
    df = spark.createDataFrame([("a", 1, 1, 1.0), ("a", 2, 2, 2.0), (None, 3, 3, 3.0)], "k string, pos long, id long, v double")
    b = df.withColumn("bucket", F.col("pos"))
    out = {r["id"]: r for r in with_neighbours(b, ["k"], "bucket", [F.col("pos")], ["v"], before=1).collect()}
    assert len(out) == 3
    assert out[2][prev_name("v", 1)] == 1.0 and out[2]["series_pos"] == 2
    assert out[3][prev_name("v", 1)] is None and out[3]["series_pos"] is None
