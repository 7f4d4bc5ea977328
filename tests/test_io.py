"""Landing files: JSON documents per season, partitioned Parquet with
dynamic overwrite and blanking, and the lookup CSV."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitlane.plans import pipelines, roundtrips
from pitlane.schemas import LOOKUP_CSV
from pitlane.sources import read_table
from pitlane.sources.files import (
    read_csv_lookup,
    read_json_partitions,
    read_parquet_partitions,
    write_parquet_partitions,
)
from tests.conftest import data_dir, odd_dir


def test_json_documents_round_trip(spark):
    raw = odd_dir()
    out = tempfile.mkdtemp(prefix="json-")
    counts = {r["season"]: r["payloads"] for r in roundtrips.fantasy_payload_documents(spark, raw, out).collect()}
    src = read_table(spark, raw, "fantasy_results")
    assert counts == {r["season"]: r["count"] for r in src.groupBy("season").count().collect()}
    # An empty-object document and a pretty-printed array in a season of their own.
    os.makedirs(os.path.join(out, "season=1999"))
    with open(os.path.join(out, "season=1999", "a.json"), "w") as f:
        f.write("{}\n")
    back = read_json_partitions(spark, out, roundtrips.PAYLOAD_WITH_SEASON)
    assert back.filter(F.col("season") == 1999).count() == 0
    cols = ["season", "abbreviation", "color", "constructor", "race_results"]
    assert back.select(*cols).exceptAll(src.select(*cols)).count() == 0
    assert src.select(*cols).exceptAll(back.select(*cols)).count() == 0
    one = read_json_partitions(spark, out, roundtrips.PAYLOAD_WITH_SEASON, {"season": 2023})
    assert one.count() == src.filter("season = 2023").count()


def test_parquet_partitions_overwrite_and_blank(spark):
    raw = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="laps-")
    laps = roundtrips.laps_by_weekend(spark, raw)
    write_parquet_partitions(laps, out, ["season", "round_number"])
    write_parquet_partitions(laps, out, ["season", "round_number"])  # rewrite: no doubling
    back = read_parquet_partitions(spark, out, roundtrips.LAPS_PARTITIONED)
    assert back.count() == laps.count()
    part = laps.select("season", "round_number").first()
    p = {"season": part["season"], "round_number": part["round_number"]}
    write_parquet_partitions(laps.limit(0), out, ["season", "round_number"], p)
    assert read_parquet_partitions(spark, out, roundtrips.LAPS_PARTITIONED, p).count() == 0


def test_csv_lookup_keeps_text(spark):
    out = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(out, "driver.csv")
    # Made-up lookup rows with a non-ASCII name and empty fields.
    with open(path, "w", encoding="utf-8") as f:
        f.write("id,name,active,team_id,parent_team\nZÖE,Zoë Ñúñez,1,,\nXX ,Trailing Space,0,7,Parent\n")
    rows = sorted(tuple(r) for r in read_csv_lookup(spark, path, LOOKUP_CSV).collect())
    assert rows == [("XX ", "Trailing Space", 0, 7, "Parent"), ("ZÖE", "Zoë Ñúñez", 1, None, None)]


def test_landing_rerun_is_idempotent(spark):
    raw = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    season, rnd = pipelines._weekends(spark, raw)[0]
    first = {r["signal"]: r["row_count"] for r in pipelines.land_weekend(spark, raw, landing, season, rnd).collect()}
    again = {r["signal"]: r["row_count"] for r in pipelines.land_weekend(spark, raw, landing, season, rnd).collect()}
    assert first == again
    landed = {s: pipelines.read_landed(spark, landing, s).count() for s in pipelines.SIGNALS}
    assert landed == first
    assert pipelines.land_weekend(spark, raw, landing, 1900, 1).count() == 0


def test_signal_reader_and_materialize(spark):
    from pitlane.sources.files import materialize, read_signal

    raw = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="signal-")
    season, rnd = pipelines._weekends(spark, raw)[0]
    pipelines.land_weekend(spark, raw, landing, season, rnd)
    laps = read_signal(spark, landing, "laps", pipelines.landed_schema("laps"))
    assert laps.count() == read_table(spark, raw, "lap_timings").count()
    view = materialize(laps.select("session_id", "Driver"), "landed_laps_view", "view")
    assert view["rows"] == laps.count() and view["columns"][0] == ("session_id", "bigint")
    table = materialize(laps.select("session_id"), "landed_laps_table", "table", os.path.join(landing, "t"))
    assert table["rows"] == view["rows"]
    assert spark.table("landed_laps_view").count() == view["rows"]


def test_signal_keeps_drifting_types_skips_empty_files_and_fails_on_broken_ones(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from pitlane.sources.files import read_signal

    root = tempfile.mkdtemp(prefix="drift-")
    schema = "id long, Deleted string, season long"
    schema = spark.createDataFrame([], schema).schema
    tables = {2022: pa.table({"id": [1, 2], "Deleted": [True, None]}), 2023: pa.table({"id": [3], "Deleted": ["False"]}), 2024: pa.table({})}
    for season, table in tables.items():
        os.makedirs(f"{root}/laps/season={season}")
        pq.write_table(table, f"{root}/laps/season={season}/part.parquet")
    pq.write_table(pa.table({"Deleted": ["maybe"], "id": [4]}), f"{root}/laps/season=2022/late part.parquet")  # types differ in one folder
    got = sorted(tuple(r) for r in read_signal(spark, root, "laps", schema).collect())
    assert got == [(1, "true", 2022), (2, None, 2022), (3, "False", 2023), (4, "maybe", 2022)]

    whole = open(f"{root}/laps/season=2023/part.parquet", "rb").read()
    with open(f"{root}/laps/season=2023/part.parquet", "wb") as file:
        file.write(whole[: len(whole) // 2])  # cut off on purpose
    with pytest.raises(Exception):
        read_signal(spark, root, "laps", schema).collect()


def test_text_and_documents_survive_the_round_trip(spark):
    from pitlane.sources.files import read_json_partitions, write_csv, write_json_partitions

    out = tempfile.mkdtemp(prefix="trip-")
    rows = [(" AB ", "name ", 1, None, None)]
    write_csv(spark.createDataFrame(rows, LOOKUP_CSV), f"{out}/csv")
    assert [tuple(r) for r in read_csv_lookup(spark, f"{out}/csv", LOOKUP_CSV).collect()] == rows

    data = spark.createDataFrame([(2022, "a", [1.0, None]), (2022, "b", None), (2023, "a", [])], "season long, id string, points array<double>")
    assert write_json_partitions(data, f"{out}/json", ["season"]) == {(2022,): 2, (2023,): 1}
    assert spark.read.text(f"{out}/json").count() == 2  # one array for each season
    back = read_json_partitions(spark, f"{out}/json", data.schema).select(*data.columns)
    assert sorted(map(str, back.collect())) == sorted(map(str, data.collect()))


def test_a_partition_gets_few_files_from_many_tasks(spark, tmp_path):
    rows = spark.range(400).repartition(20).select("id", (F.col("id") % 4).alias("season"))
    write_parquet_partitions(rows, str(tmp_path), ["season"])
    assert [len(list(tmp_path.glob(f"season={i}/*.parquet"))) for i in range(4)] == [1] * 4
    assert spark.read.parquet(str(tmp_path)).count() == 400
