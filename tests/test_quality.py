"""Data checks report planted faults and pass clean rows."""

import math

from pitlane.operators.quality import (
    Check,
    check_accepted_values,
    check_at_least,
    check_in_range,
    check_not_null,
    check_relationships,
    quality_report,
)


def test_row_checks(spark):
    df = spark.createDataFrame(
        [(1, "Driver", 5.0), (2, "driver", -1.0), (3, None, float("nan")), (None, "Constructor", 11.0)],
        "id long, kind string, v double",
    )
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    assert check_not_null(df, "kind").count() == 1
    assert check_not_null(df, "v").count() == 0  # NaN is not NULL
    assert [r["id"] for r in check_accepted_values(df, "kind", ["Driver", "Constructor"]).collect()] == [2]
    assert [r["id"] for r in check_relationships(df, "id", parent, "id").collect()] == [3]
    assert [r["id"] for r in check_at_least(df, "v", 0).collect()] == [2]
    assert sorted(r["v"] for r in check_in_range(df, "v", 0, 10).collect()) == [-1.0, 11.0]

    report = quality_report(
        {"m": df, "p": parent},
        [Check("m", "kind", "not_null", "not_null"), Check("m", "id", "relationships", "relationships", ("p", "id")),
         Check("m", "v", "in_range", "in_range", (0, 10)), Check("m", "id", "not_null", "not_null")],
    )
    got = {(r["column_name"], r["check_name"]): (r["failures"], r["status"]) for r in report.collect()}
    assert got == {("kind", "not_null"): (1, "warn"), ("id", "relationships"): (1, "warn"),
                   ("v", "in_range"): (2, "warn"), ("id", "not_null"): (1, "warn")}
    assert not math.isnan(0.0)
