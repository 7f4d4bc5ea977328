"""Batch jobs that write: landing, consolidation, enrichment, the warehouse
build, the quality report, reruns and restarts.

Every job writes under a folder it is given; query wrappers pass a fresh
folder inside the shared folder named by ``spark.checkpoint.dir``. Writes
replace whole partitions (dynamic overwrite), so rerunning a job after a stop
or with corrected data leaves exactly one copy of every row.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pitlane.operators import fantasy as fa
from pitlane.operators import laps as lp
from pitlane.operators import performance as pf
from pitlane.operators import results as rs
from pitlane.operators import sessions as ss
from pitlane.operators import telemetry as tm
from pitlane.operators.quality import Check, quality_report, warn_failures
from pitlane.plans import queries as q
from pitlane.plans.joins import broadcast_if_small
from pitlane.schemas import TABLES
from pitlane.session import work_dir
from pitlane.sources import read_table
from pitlane.sources.files import (
    load_table,
    read_parquet_partitions,
    write_parquet_partitions,
)

PARTITION_KEYS = ["season", "round_number"]

# Landing signal -> raw table.
SIGNALS = {
    "meetings": "race_meetings",
    "sessions": "track_sessions",
    "laps": "lap_timings",
    "weather": "weather_samples",
    "results": "session_results",
    "telemetry": "telemetry_samples",
}

REPORT_SCHEMA = StructType([
    StructField("signal", StringType()), StructField("season", LongType()),
    StructField("round_number", LongType()), StructField("row_count", LongType()),
    StructField("column_count", LongType()),
])


def _observed_write(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the number of rows it wrote, counted while
    writing (no second pass)."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


# --- landing -----------------------------------------------------------------------

def weekend_signals(spark: SparkSession, raw: str, season: int, round_number: int) -> dict[str, DataFrame] | None:
    """The raw rows per signal of all meetings with that season and round, or None
    when no non-testing meeting has them."""
    meetings = read_table(spark, raw, "race_meetings").filter((F.col("season") == season) & (F.col("round_number") == round_number))
    if meetings.filter(F.col("EventFormat") != "testing").isEmpty():
        return None
    event_ids = meetings.select("id")
    sessions = read_table(spark, raw, "track_sessions").join(
        F.broadcast(event_ids.withColumnRenamed("id", "event_id")), "event_id", "left_semi"
    )
    # One weekend has a handful of sessions: their ids become a pushed-down IN filter.
    ids = [r["id"] for r in sessions.select("id").collect()]
    keyed = sessions.select(F.col("id").alias("session_id"), "event_id")
    out = {"meetings": meetings, "sessions": sessions}
    for signal in ("laps", "weather", "results"):
        out[signal] = read_table(spark, raw, SIGNALS[signal]).filter(F.col("session_id").isin(ids))
    telemetry = read_table(spark, raw, "telemetry_samples").filter(F.col("session_id").isin(ids))
    out["telemetry"] = telemetry.join(F.broadcast(keyed), "session_id", "inner")
    return out


def land_weekend(spark: SparkSession, raw: str, landing: str, season: int, round_number: int) -> DataFrame:
    """Land one race weekend: each signal's rows are written to its
    ``season=…/round_number=…`` partition, replacing only that partition (an
    empty signal blanks it). Returns one row per signal written."""
    signals = weekend_signals(spark, raw, season, round_number)
    if signals is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    part = {"season": season, "round_number": round_number}
    rows = []
    for signal, df in signals.items():
        df = df.drop(*[k for k in PARTITION_KEYS if k in df.columns])
        staged = df.withColumns({"season": F.lit(season).cast("bigint"), "round_number": F.lit(round_number).cast("bigint")})
        n = _observed_write(staged, lambda d, s=signal: write_parquet_partitions(d, os.path.join(landing, s), PARTITION_KEYS, part))
        rows.append((signal, season, round_number, n, len(staged.columns)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def weekend_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of every non-testing weekend per signal, with ``season`` and
    ``round_number``. ``tables`` holds the raw tables by name."""
    meetings = tables["race_meetings"].filter(F.col("EventFormat") != "testing")
    keys = meetings.select(F.col("id").alias("event_id"), "season", "round_number")
    sessions = tables["track_sessions"].join(keys, "event_id", "inner")
    session_keys = broadcast_if_small(sessions.select(F.col("id").alias("session_id"), "event_id", "season", "round_number"))
    held = {s: tables[SIGNALS[s]].drop("event_id").join(session_keys, "session_id", "inner") for s in ("laps", "weather", "results", "telemetry")}
    return {"meetings": meetings, "sessions": sessions, **held}


def land_all(spark: SparkSession, raw: str, landing: str) -> None:
    """Land every non-testing weekend in one pass per signal (dynamic
    partition overwrite)."""
    for signal, df in weekend_rows({name: read_table(spark, raw, name) for name in SIGNALS.values()}).items():
        write_parquet_partitions(df, os.path.join(landing, signal), PARTITION_KEYS)


def landed_schema(signal: str) -> StructType:
    base = TABLES[SIGNALS[signal]]
    fields = [f for f in base.fields if f.name not in PARTITION_KEYS]
    if signal == "telemetry":
        fields.append(StructField("event_id", LongType()))
    return StructType(fields + [StructField("season", LongType()), StructField("round_number", LongType())])


def read_landed(spark: SparkSession, landing: str, signal: str, partition: dict | None = None) -> DataFrame:
    """A landed signal, all partitions or one; an unreadable file is an error."""
    return read_parquet_partitions(spark, os.path.join(landing, signal), landed_schema(signal), partition)


def race_weekend_landing(spark: SparkSession, raw: str, season: int | None = None, round_number: int | None = None) -> DataFrame:
    """Land one weekend into a fresh folder of the shared folder. Without a
    season and round, the earliest non-testing meeting's weekend is landed."""
    if season is None or round_number is None:
        first = (read_table(spark, raw, "race_meetings").filter(F.col("EventFormat") != "testing")
                 .orderBy("season", "round_number").select("season", "round_number").first())
        if first is None:
            return spark.createDataFrame([], REPORT_SCHEMA)
        season, round_number = int(first["season"]), int(first["round_number"])
    return land_weekend(spark, raw, work_dir(spark, "landing"), season, round_number)


# --- consolidation -------------------------------------------------------------------

CONSOLIDATED = [
    "race_meetings", "track_sessions", "lap_timings", "weather_samples", "session_results",
    "telemetry_samples", "circuit_corners", "tyre_compounds",
]


def consolidate(spark: SparkSession, raw: str, out: str) -> DataFrame:
    """Read each signal whole with its declared schema and truncate-and-load
    its consolidated table. Returns row and column counts per signal."""
    rows = []
    for name in CONSOLIDATED:
        df = spark.read.schema(TABLES[name]).parquet(os.path.join(raw, f"{name}.parquet"))
        n = _observed_write(df, lambda d, n=name: load_table(d, os.path.join(out, n)))
        rows.append((name, n, len(df.columns)))
    return spark.createDataFrame(rows, "signal string, row_count bigint, column_count bigint")


def bronze_consolidation(spark: SparkSession, raw: str) -> DataFrame:
    return consolidate(spark, raw, work_dir(spark, "bronze"))


# --- enrichment ---------------------------------------------------------------------------

def weekend_keys(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """session_id -> season, round_number (one row per session)."""
    m = meetings.select(F.col("id").alias("event_id"), "season", "round_number")
    return sessions.select(F.col("id").alias("session_id"), "event_id").join(m, "event_id", "inner").drop("event_id")


def write_enriched(enriched: DataFrame, keys: DataFrame, out: str, partition: dict | None = None) -> None:
    """Write enriched telemetry partitioned by season and round (dynamic
    overwrite: a rerun of one weekend replaces only that partition). With an
    explicit ``partition`` that weekend is replaced even if no sample is left."""
    # Left join: samples of a session without a meeting are kept (their
    # partition values are NULL) rather than silently dropped.
    tagged = enriched.join(broadcast_if_small(keys), "session_id", "left")
    write_parquet_partitions(tagged, out, PARTITION_KEYS, partition)


ENRICHED_SCHEMA = StructType(
    [f for f in TABLES["telemetry_samples"].fields if f.name != "Time"]
    + [StructField("delta_time", LongType()), StructField("delta_speed", TABLES["telemetry_samples"]["Speed"].dataType),
       StructField("lateral_acceleration", TABLES["telemetry_samples"]["Speed"].dataType),
       StructField("longitudinal_acceleration", TABLES["telemetry_samples"]["Speed"].dataType),
       StructField("season", LongType()), StructField("round_number", LongType())]
)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_partitions(spark, path, ENRICHED_SCHEMA)


def telemetry_enrichment(spark: SparkSession, raw: str) -> DataFrame:
    """Enrich the raw samples, write them per race weekend, and return the
    written table."""
    out = work_dir(spark, "enriched")
    keys = weekend_keys(read_table(spark, raw, "track_sessions"), read_table(spark, raw, "race_meetings"))
    write_enriched(tm.enrich(read_table(spark, raw, "telemetry_samples")), keys, out)
    return read_enriched(spark, out).select(*tm.ENRICHED_COLUMNS)


# --- warehouse -----------------------------------------------------------------------------

def declared_checks() -> list[Check]:
    """The data checks declared on the gold tables and the mart."""
    dsp, tep, cep = "driver_session_performance", "tyre_event_performance", "constructor_event_performance"
    checks = [Check(dsp, c, "not_null", "not_null") for c in
              ["asset_id", "asset_name", "asset_type", "event_id", "driver_number", *pf.MEASURES]]
    checks += [
        Check(dsp, "asset_type", "accepted_values", "accepted_values", (["Driver", "Constructor"],)),
        Check(dsp, "asset_id", "relationships", "relationships", ("dim_assets", "asset_id")),
        Check(dsp, "event_id", "relationships", "relationships", ("dim_events", "event_id")),
        Check(dsp, "session_id", "relationships", "relationships", ("dim_sessions", "session_id")),
        Check(dsp, "max_speed", "at_least", "at_least", (0,)),
    ]
    checks += [Check(tep, c, "not_null", "not_null") for c in
               ["event_id", "tyre_compound", "avg_tyre_age_factor", "avg_pct_away_from_best_tyre"]]
    checks += [
        Check(tep, "event_id", "relationships", "relationships", ("dim_events", "event_id")),
        Check(tep, "tyre_compound", "relationships", "relationships", ("stg_tyres", "compound")),
        Check(tep, "avg_pct_away_from_best_tyre", "at_least", "at_least", (0,)),
    ]
    checks += [Check(cep, c, "not_null", "not_null") for c in ["constructor_name", "event_id"] + [n for n, _ in pf.SCORE_COLUMNS]]
    checks += [
        Check(cep, "constructor_name", "relationships", "relationships", ("dim_assets", "constructor_name")),
        Check(cep, "event_id", "relationships", "relationships", ("dim_events", "event_id")),
    ]
    checks += [Check(cep, n, "in_range", "in_range", (0, 10)) for n, _ in pf.SCORE_COLUMNS]
    checks += [Check("dim_sessions", "raining_percentage_of_session_time", "in_range", "in_range", (0, 1))]
    return checks


def build_models(spark: SparkSession, raw: str, enriched: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every model over the raw tables in the folder ``raw``."""
    return models_of({name: read_table(spark, raw, name) for name in TABLES}, enriched)


def models_of(t: Mapping[str, DataFrame], enriched: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every staging, silver, gold and mart model, in dependency order, as
    DataFrames (nothing is executed here)."""
    m: dict[str, DataFrame] = {}
    m["stg_events"] = ss.stage_events(t["race_meetings"])
    m["stg_laps"] = lp.stage_laps(t["lap_timings"])
    m["stg_results"] = rs.stage_results(t["session_results"])
    m["stg_sessions"] = ss.session_utc_times(t["track_sessions"])
    m["stg_tyres"] = ss.tyre_compound_rows(t["tyre_compounds"])
    m["stg_weather"] = ss.weather_intervals(t["weather_samples"], m["stg_sessions"])
    m["stg_circuit_corners"] = ss.corner_spacing(t["circuit_corners"])
    asset_results = fa.fantasy_asset_results(t["fantasy_results"])
    m["stg_fantasy_driver_attributes"] = fa.stage_attributes(asset_results, "Driver")
    m["stg_fantasy_constructor_attributes"] = fa.stage_attributes(asset_results, "Constructor")
    roster = fa.rosters(t["fantasy_results"], t["fantasy_lookup"], t["fantasy_current"])
    m["stg_fantasy_drivers"] = roster.filter(F.col("asset_type") == "Driver").select(F.col("id").alias("asset_id"), F.col("name").alias("asset_name"))
    m["stg_fantasy_constructors"] = roster.filter(F.col("asset_type") == "Constructor").select(F.col("id").alias("asset_id"), F.col("name").alias("asset_name"))
    m["stg_fantasy_races"] = fa.fantasy_rounds(t["fantasy_calendar"])
    if enriched is None:
        enriched = tm.enrich(t["telemetry_samples"])
    m["stg_telemetry"] = tm.stage_telemetry(enriched)

    m["dim_circuits"] = ss.dim_circuits(m["stg_circuit_corners"])
    m["dim_events"] = ss.dim_events(t["race_meetings"], m["dim_circuits"])
    m["dim_sessions"] = ss.dim_sessions(m["dim_events"], m["stg_sessions"], ss.session_weather(t["weather_samples"]), m["stg_fantasy_races"])
    m["dim_assets"] = fa.dim_assets(roster, rs.event_entrants(t["session_results"]))
    m["fact_accelerations"] = pf.fact_accelerations(enriched, m["dim_sessions"])
    m["fact_tyre_stints"] = lp.tyre_stints(t["lap_timings"])
    m["fact_tyre_aging"] = lp.tyre_aging_slopes(t["lap_timings"])
    m["fact_tyre_event_constructor"] = lp.tyre_event_constructor(
        lp.stint_gap_to_best(m["fact_tyre_stints"]), lp.constructor_tyre_aging(m["fact_tyre_aging"])
    )
    m["fact_fantasy_scores"] = q.fantasy_scores(t["fantasy_results"])

    m["driver_session_performance"] = pf.driver_session_performance(pf.car_zone_profile(m["fact_accelerations"]), m["dim_assets"])
    m["tyre_event_performance"] = lp.tyre_event_performance(m["fact_tyre_event_constructor"], m["dim_events"])
    m["constructor_event_performance"] = pf.constructor_event_performance(m["driver_session_performance"])
    return m


TABLE_MODELS = ["driver_session_performance", "tyre_event_performance", "constructor_event_performance"]


def build_warehouse(spark: SparkSession, raw: str, out: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Materialise the warehouse under ``out``: enriched telemetry and the
    gold and mart tables are written as Parquet tables, every other model is
    published as a temporary view. Returns the models (tables read back) and
    the quality report over them."""
    keys = weekend_keys(read_table(spark, raw, "track_sessions"), read_table(spark, raw, "race_meetings"))
    enriched_path = os.path.join(out, "enriched_telemetry")
    write_enriched(tm.enrich(read_table(spark, raw, "telemetry_samples")), keys, enriched_path)
    enriched = read_enriched(spark, enriched_path).drop(*PARTITION_KEYS)
    models = build_models(spark, raw, enriched)
    for name in TABLE_MODELS:
        load_table(models[name], os.path.join(out, name))
        models[name] = spark.read.parquet(os.path.join(out, name))
        if name == "driver_session_performance":  # else the scores would read all samples again
            models["constructor_event_performance"] = pf.constructor_event_performance(models[name])
    for name, df in models.items():
        if name not in TABLE_MODELS:
            df.createOrReplaceTempView(name)
    report = quality_report(models, declared_checks())
    return models, report


def warehouse_build(spark: SparkSession, raw: str) -> DataFrame:
    """Build the whole warehouse and return the data-check report (failing
    checks warn; they do not stop the build)."""
    _, report = build_warehouse(spark, raw, work_dir(spark, "warehouse"))
    found = report.collect()  # one row per check
    warn_failures(found)
    return spark.createDataFrame(found, report.schema)


def publish_table(model: DataFrame, name: str, parents: dict[str, DataFrame], path: str) -> DataFrame:
    """Write a gold or mart model to ``path``, run the checks declared for it on
    the written rows and return them. A failing check logs a warning; the table
    stays. ``parents`` holds the models that relationship checks look up."""
    load_table(model, path)
    table = model.sparkSession.read.parquet(path)
    checks = [c for c in declared_checks() if c.model == name]
    warn_failures(quality_report({**parents, name: table}, checks).collect())
    return table


def driver_session_performance(spark: SparkSession, raw: str) -> DataFrame:
    """The written and checked table of loads and top speed per driver and session."""
    parents = {"dim_assets": q.dim_assets(spark, raw), "dim_events": q.dim_events(spark, raw), "dim_sessions": q.dim_sessions(spark, raw)}
    model = q.driver_session_performance(spark, raw)
    return publish_table(model, "driver_session_performance", parents, work_dir(spark, "driver_session_performance"))


def tyre_event_performance(spark: SparkSession, raw: str) -> DataFrame:
    """The written and checked table of tyre degradation per meeting and compound."""
    model = q.tyre_event_performance(spark, raw)
    parents = {"dim_events": q.dim_events(spark, raw), "stg_tyres": q.tyre_compound_rows(spark, raw)}
    return publish_table(model, "tyre_event_performance", parents, work_dir(spark, "tyre_event_performance"))


def constructor_event_performance(spark: SparkSession, raw: str) -> DataFrame:
    """The written and checked mart of constructor scores per meeting."""
    model = q.constructor_event_performance(spark, raw)
    parents = {"dim_events": q.dim_events(spark, raw), "dim_assets": q.dim_assets(spark, raw)}
    return publish_table(model, "constructor_event_performance", parents, work_dir(spark, "constructor_event_performance"))


def quality_report_query(spark: SparkSession, raw: str) -> DataFrame:
    """Counts of failing rows per declared check over a freshly built warehouse."""
    return warehouse_build(spark, raw)


# --- fantasy builds --------------------------------------------------------------------------

def fantasy_scores_build(spark: SparkSession, raw: str, strict: bool = False) -> DataFrame:
    """Check every asset against the scoring contract (violations are written
    as a report; ``strict`` fails the job instead), reshape, rank, and write
    the scores table. Returns the written scores."""
    out = work_dir(spark, "fantasy_scores")
    payloads = read_table(spark, raw, "fantasy_results")
    fa.contract_violations(payloads).write.mode("overwrite").parquet(os.path.join(out, "contract_violations"))
    load_table(q.fantasy_scores(payloads, strict=strict), os.path.join(out, "fact_fantasy_scores"))
    return spark.read.parquet(os.path.join(out, "fact_fantasy_scores"))


def fantasy_roster_build(spark: SparkSession, raw: str) -> DataFrame:
    """Write the driver roster and the constructor roster; return both."""
    out = work_dir(spark, "fantasy_rosters")
    payloads, lookup, current = (read_table(spark, raw, n) for n in ("fantasy_results", "fantasy_lookup", "fantasy_current"))
    for kind in ("driver", "constructor"):
        load_table(fa.roster(payloads, lookup, current, kind), os.path.join(out, kind))
    return spark.read.parquet(os.path.join(out, "driver")).unionByName(spark.read.parquet(os.path.join(out, "constructor")))


# --- reruns and restarts -----------------------------------------------------------------------

def _weekends(spark: SparkSession, raw: str) -> list[tuple[int, int]]:
    rows = (read_table(spark, raw, "race_meetings").filter(F.col("EventFormat") != "testing")
            .select("season", "round_number").distinct().orderBy("season", "round_number").collect())
    return [(int(r["season"]), int(r["round_number"])) for r in rows]


def enrich_landed(spark: SparkSession, landing: str, out: str, partition: dict | None = None) -> None:
    """Enrich landed telemetry (all weekends, or one) into ``out``."""
    t = read_landed(spark, landing, "telemetry", partition)
    keys = t.select("session_id", "season", "round_number").distinct()
    write_enriched(tm.enrich(t.drop("event_id", *PARTITION_KEYS)), keys, out, partition)
