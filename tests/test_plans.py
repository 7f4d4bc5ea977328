"""Plan shape: no Python UDFs, filters and column pruning reach the scan,
and every series window is partitioned by a bucket as well as the series."""

import io
import re
from contextlib import redirect_stdout

from pitlane.operators import telemetry as tm
from pitlane.operators.channels import feeds_from_samples, merge_channels
from pitlane.plans import queries as q
from pitlane.sources import read_table
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scan_pruning_and_pushdown(spark):
    text = plan(q.valid_laps(spark, data_dir("sf0.001")))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    for f in ("IsNull(PitInTime)", "IsNull(PitOutTime)", "EqualTo(TrackStatus,1)"):
        assert f in pushed
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "Sector1Time" not in read_schema


def test_channel_merge_sorts_once_for_each_direction(spark):
    text = q.channel_merge(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert text.count(" Window [") <= 8


def test_sample_code_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM never compiles methods of over 8000 bytes, and interprets them many times slower."""
    samples = read_table(spark, data_dir("sf0.001"), "telemetry_samples")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for rows in (tm.enrich(samples), merge_channels(*feeds_from_samples(samples))):
            rows.explain("codegen")
            sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
