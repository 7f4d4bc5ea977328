"""Unions, circle centres and nested session records (rows made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from pitlane.operators import sessions as ss
from pitlane.operators import telemetry as tm
from pitlane.operators.unions import union_diagonal, union_relaxed, union_strict, union_tagged


def test_unions(spark):
    a = spark.createDataFrame([(1, 2.0)], "k long, v double")
    b = spark.createDataFrame([(2, 3)], "k long, v long")
    c = spark.createDataFrame([(3,)], "k long")
    assert union_relaxed([a, b]).schema["v"].dataType.simpleString() == "double"
    assert union_strict([a, a]).count() == 2
    d = union_diagonal([a, c]).orderBy("k").collect()
    assert d[1]["v"] is None
    t = union_tagged({"Driver": c, "Constructor": c}).groupBy("asset_type").count().collect()
    assert sorted((r[0], r[1]) for r in t) == [("Constructor", 1), ("Driver", 1)]


def test_circle_center(spark):
    df = spark.createDataFrame([(5.0, 0.0, 0.0, 5.0, -5.0, 0.0), (0.0, 0.0, 1.0, 1.0, 2.0, 2.0)],
                               "x double, y double, x1 double, y1 double, x2 double, y2 double")
    cx, cy = tm.circle_center(*[F.col(c) for c in df.columns])
    rows = df.select(cx.alias("cx"), cy.alias("cy")).collect()
    assert abs(rows[0]["cx"]) < 1e-12 and abs(rows[0]["cy"]) < 1e-12
    assert rows[1]["cx"] is None


def test_session_info_records(spark):
    info = spark.createDataFrame(
        [(9158, 4, "Qualifying", "Qualifying", dt.datetime(2023, 5, 12, 14, 0), dt.datetime(2023, 5, 12, 15, 0), "-1 day, 19:00:00",
          (1208, "Made-up Grand Prix", (10, "MUP"), (7, "Ring")))],
        "Key long, Number int, Name string, Type string, StartDate timestamp_ntz, EndDate timestamp_ntz, GmtOffset string, "
        "Meeting struct<Key:long, Name:string, Country:struct<Key:long, Code:string>, Circuit:struct<Key:long, ShortName:string>>",
    )
    ev = ss.flatten_events(info, 2023, 6).collect()[0].asDict()
    assert ev == {"id": 1208, "name": "Made-up Grand Prix", "Country_Key": 10, "Country_Code": "MUP", "Circuit_Key": 7,
                  "Circuit_ShortName": "Ring", "season": 2023, "round_number": 6}
    s = ss.session_records(info)
    t = ss.session_utc_times(s).collect()[0]
    assert t["utc_start_datetime"] == dt.datetime(2023, 5, 12, 9, 0)
