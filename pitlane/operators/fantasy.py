"""Fantasy league: reshape payloads, check the scoring contract, score and rank.

Each fantasy asset (a driver or a constructor) has one payload per season:
``race_results`` entries ``weekend_current_points`` (points per round, with the
scoring attributes nested in it), ``price_at_lock``, ``price_change`` and
``weekend_PPM``, each holding one value per round (list position + 1).

Payload rows are exploded with ``posexplode`` and attributes are looked up by
id with higher-order functions, so the reshape is a single narrow stage with
no shuffle and no pivot. Ranking windows are per asset type, season and round;
such a group holds one row per asset of the league (tens of rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitlane.functions import safe_divide

POINTS_ENTRY = "weekend_current_points"
PRICE_ENTRY = "price_at_lock"
PRICE_CHANGE_ENTRY = "price_change"

# Scoring attribute ids in contract order (each id ends in "_points").
SPRINT_ATTRIBUTES = [
    "sprint_pos_gained", "sprint_overtake", "sprint_fastest_lap",
    "sprint_not_classified", "sprint_disqualified", "sprint_pos",
]
QUALI_ATTRIBUTES = ["quali_not_classified", "quali_disqualified", "quali_pos"]
QUALI_CONSTRUCTOR_ATTRIBUTES = ["quali_teamwork"]
RACE_ATTRIBUTES = [
    "race_pos_gained", "race_overtake", "race_fastest_lap",
    "race_not_classified", "race_disqualified", "race_pos",
]
DRIVER_LAST_ATTRIBUTE = "race_dotd"
CONSTRUCTOR_LAST_ATTRIBUTE = "race_pit_stop"


def contract_ids(constructor: bool, sprint: bool = True) -> list[str]:
    """Attribute ids of the scoring contract, in order: 16 for drivers and 17
    for constructors, or 10 and 11 without the sprint attributes."""
    ids = (SPRINT_ATTRIBUTES if sprint else []) + QUALI_ATTRIBUTES
    if constructor:
        ids = ids + QUALI_CONSTRUCTOR_ATTRIBUTES
    ids = ids + RACE_ATTRIBUTES + [CONSTRUCTOR_LAST_ATTRIBUTE if constructor else DRIVER_LAST_ATTRIBUTE]
    return [f"{i}_points" for i in ids]


# Output attribute column -> (payload id, asset types that carry it).
ATTRIBUTE_COLUMNS: list[tuple[str, str, tuple[bool, ...]]] = [
    *[(f"{a}_points", f"{a}_points", (False, True)) for a in SPRINT_ATTRIBUTES + QUALI_ATTRIBUTES],
    ("quali_teamwork_points", "quali_teamwork_points", (True,)),
    *[(f"{a}_points", f"{a}_points", (False, True)) for a in RACE_ATTRIBUTES],
    ("race_driver_of_day_points", "race_dotd_points", (False,)),
    ("race_pit_stop_points", "race_pit_stop_points", (True,)),
]
ATTRIBUTE_NAMES = [name for name, _, _ in ATTRIBUTE_COLUMNS]


def asset_type(constructor: Column) -> Column:
    return F.when(constructor, F.lit("Constructor")).otherwise(F.lit("Driver"))


def _entry(payload: Column, entry_id: str) -> Column:
    return F.get(F.filter(payload, lambda r: r["id"] == F.lit(entry_id)), 0)


def fantasy_asset_results(payloads: DataFrame, price_change_by_id: bool = False) -> DataFrame:
    """One row per asset and round with price, points and every attribute.

    ``price`` is entry 2's value when entry 2 is ``price_at_lock``.
    ``price_change`` is set when entry 3 is ``price_change``; by default it
    repeats entry 2's value, which keeps historical score tables, and
    ``price_change_by_id`` reads entry 3's own list instead. Attributes are
    matched by id, so their order does not matter; attributes of the other
    asset type are NULL. NULL points are kept.
    """
    rr = F.col("race_results")
    points_entry = _entry(rr, POINTS_ENTRY)
    base = payloads.select(
        "season", "abbreviation", "constructor",
        F.get(rr, 1).alias("_e2"), F.get(rr, 2).alias("_e3"),
        points_entry["fantasy_results"].alias("_attrs"),
        F.posexplode(points_entry["results_per_race_list"]).alias("_i", "points_scored"),
    )
    i = F.col("_i")
    e2, e3 = F.col("_e2"), F.col("_e3")
    price = F.when(e2["id"] == PRICE_ENTRY, F.get(e2["results_per_race_list"], i))
    change_source = e3 if price_change_by_id else e2
    change = F.when(e3["id"] == PRICE_CHANGE_ENTRY, F.get(change_source["results_per_race_list"], i))
    attrs = []
    for name, payload_id, kinds in ATTRIBUTE_COLUMNS:
        value = F.get(_entry(F.col("_attrs"), payload_id)["points_per_race_list"], i)
        allowed = F.col("constructor") if kinds == (True,) else (~F.col("constructor") if kinds == (False,) else F.lit(True))
        attrs.append(F.when(allowed, value).alias(name))
    return base.select(
        F.col("abbreviation").alias("result_id"),
        asset_type(F.col("constructor")).alias("asset_type"),
        "season",
        (i + 1).cast("bigint").alias("round_number"),
        price.alias("price"),
        change.alias("price_change"),
        "points_scored",
        *attrs,
    )


STAGED_ATTRIBUTE_COLUMNS = ["result_id", "round_number", "season", "price", "price_change", "points_scored", *ATTRIBUTE_NAMES]


def stage_attributes(results: DataFrame, kind: str) -> DataFrame:
    """The shared 24-column staging layout for one asset type ('Driver' or
    'Constructor'); attributes of the other type are NULL."""
    return results.filter(F.col("asset_type") == kind).select(*STAGED_ATTRIBUTE_COLUMNS)


def contract_violations(payloads: DataFrame) -> DataFrame:
    """Assets whose attribute ids break the contract in number or order.

    Each asset is checked on its own: the no-sprint contract applies when none
    of its ids contains 'sprint'. Reason 'count' when the number differs,
    else 'order'.
    """
    ids = F.transform(_entry(F.col("race_results"), POINTS_ENTRY)["fantasy_results"], lambda a: a["id"])
    has_sprint = F.exists(ids, lambda x: F.instr(x, "sprint") > 0)

    def expected(constructor: bool) -> Column:
        return F.when(has_sprint, F.array(*[F.lit(x) for x in contract_ids(constructor, True)])).otherwise(
            F.array(*[F.lit(x) for x in contract_ids(constructor, False)])
        )

    want = F.when(F.col("constructor"), expected(True)).otherwise(expected(False))
    n = F.coalesce(F.size(ids), F.lit(0))
    checked = payloads.select(
        "season", "abbreviation", "constructor",
        n.cast("int").alias("n_ids"),
        F.when(n != F.size(want), F.lit("count")).when(~F.coalesce(ids == want, F.lit(False)), F.lit("order")).alias("reason"),
    )
    return checked.filter(F.col("reason").isNotNull())


def enforce_contract(payloads: DataFrame, strict: bool = True) -> DataFrame:
    """Payloads unchanged; with ``strict`` the query fails on the first asset
    that breaks the contract, naming it."""
    if not strict:
        return payloads
    bad = contract_violations(payloads).select("season", "abbreviation", "constructor", "reason")
    flagged = payloads.join(bad, on=["season", "abbreviation", "constructor"], how="left")
    message = F.concat(F.lit("fantasy contract broken by "), F.col("abbreviation"), F.lit(" in "),
                       F.col("season").cast("string"), F.lit(": "), F.col("reason"))
    # The check sits in a filter so the optimizer cannot prune it away.
    guard = F.when(F.col("reason").isNotNull(), F.raise_error(message))
    return flagged.filter(guard.isNull()).drop("reason")


def points_per_price(results: DataFrame) -> DataFrame:
    """Scored rounds (points not NULL) with points per unit of price; NULL
    when the price is NULL or 0."""
    return results.filter(F.col("points_scored").isNotNull()).select(
        "result_id", "asset_type", "season", "round_number", "points_scored", "price",
        safe_divide(F.col("points_scored"), F.col("price")).alias("points_per_price"),
        *[c for c in ("price_change",) if c in results.columns],
    )


def fantasy_ranks(scores: DataFrame) -> DataFrame:
    """Competition ranks (ties share, gaps follow) by points per price and by
    points, highest first and NULLs last, per asset type, season and round."""
    part = Window.partitionBy("asset_type", "season", "round_number")
    return scores.withColumns({
        "rank_value": F.rank().over(part.orderBy(F.col("points_per_price").desc_nulls_last())),
        "rank_points": F.rank().over(part.orderBy(F.col("points_scored").desc_nulls_last())),
    })


def value_leaders(ranked: DataFrame, top: int = 5) -> DataFrame:
    """The top assets by points per price in each round (ties at the cut all
    appear); a team-picking report."""
    return ranked.filter((F.col("rank_value") <= top) & F.col("points_per_price").isNotNull()).select(
        "asset_type", "season", "round_number", "result_id", "points_per_price", "rank_value"
    )


def season_totals(scores: DataFrame) -> DataFrame:
    """Per asset and season: total points, rounds scored, the latest known
    price and total points per unit of it."""
    latest = F.max(F.when(F.col("price").isNotNull(), F.struct("round_number", "price")))
    agg = scores.groupBy("asset_type", "result_id", "season").agg(
        F.sum("points_scored").alias("total_points"),
        F.count(F.lit(1)).alias("rounds_scored"),
        latest["price"].alias("last_price"),
    )
    return agg.withColumn("total_per_price", safe_divide(F.col("total_points"), F.col("last_price")))


def fantasy_rounds(calendar: DataFrame) -> DataFrame:
    """One row per round of each season's fantasy calendar."""
    return calendar.select("season", F.inline("races")).select(
        "season", "round_number", "country_code", "event_format",
        F.col("has_any_results").alias("has_fantasy_results"),
    )


def roster(payloads: DataFrame, lookup: DataFrame, current: DataFrame, kind: str) -> DataFrame:
    """Every asset id of one kind ('driver' or 'constructor') seen in past
    results, the hand-kept lookup or the current asset list, with the lookup's
    name and active flag (NULL when the lookup lacks the id). Ids compare
    exactly."""
    is_constructor = kind == "constructor"
    from_results = payloads.filter(F.col("constructor") == F.lit(is_constructor)).select(F.col("abbreviation").alias("id"))
    lk = lookup.filter(F.col("kind") == kind).select("id", "name", "active").dropDuplicates(["id"])
    listed = current.select(F.inline("constructors" if is_constructor else "drivers")).select(F.col("abbreviation").alias("id"))
    ids = from_results.unionByName(lk.select("id")).unionByName(listed).filter(F.col("id").isNotNull()).distinct()
    return ids.join(lk, on="id", how="left").select(
        F.lit("Constructor" if is_constructor else "Driver").alias("asset_type"), "id", "name", "active"
    )


def rosters(payloads: DataFrame, lookup: DataFrame, current: DataFrame) -> DataFrame:
    return roster(payloads, lookup, current, "driver").unionByName(roster(payloads, lookup, current, "constructor"))


def dim_assets(assets: DataFrame, entrants: DataFrame) -> DataFrame:
    """Every asset, with a driver's race identity per meeting where results
    name it (joined on asset id = driver code, for both kinds). An asset with
    several matching entrant rows gets one row each."""
    a = assets.select(F.col("id").alias("asset_id"), F.col("name").alias("asset_name"), "asset_type")
    e = entrants.withColumnRenamed("driver_code", "asset_id")
    return a.join(e, on="asset_id", how="left").select(
        "asset_id", "asset_name", "asset_type", "event_id", "driver_number", "broadcast_name",
        "source_driver_id", "constructor_name", "constructor_color", "source_constructor_id",
        "driver_first_name", "driver_last_name", "driver_full_name", "driver_photo_url", "driver_country_code",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables as views) used by the tests.

FANTASY_ROUNDS_SQL = """
SELECT season, r.round_number, r.country_code, r.event_format, r.has_any_results AS has_fantasy_results
FROM (SELECT season, unnest(races) AS r FROM fantasy_calendar)
"""

_ASSET_ROUNDS = """
WITH p AS (
  SELECT season, abbreviation, constructor, race_results,
    list_filter(race_results, lambda r: r.id = 'weekend_current_points')[1] AS pe
  FROM fantasy_results
), e AS (
  SELECT *, unnest(generate_series(1, len(pe.results_per_race_list))) AS rnd FROM p
)
SELECT abbreviation AS result_id, CASE WHEN constructor THEN 'Constructor' ELSE 'Driver' END AS asset_type,
  season, rnd AS round_number,
  CASE WHEN race_results[2].id = 'price_at_lock' THEN race_results[2].results_per_race_list[rnd] END AS price,
  CASE WHEN race_results[3].id = 'price_change' THEN race_results[2].results_per_race_list[rnd] END AS price_change,
  pe.results_per_race_list[rnd] AS points_scored
FROM e
"""

FANTASY_POINTS_PER_PRICE_SQL = f"""
SELECT result_id, asset_type, season, round_number, points_scored, price,
  CASE WHEN price = 0 THEN NULL ELSE points_scored / price END AS points_per_price
FROM ({_ASSET_ROUNDS}) WHERE points_scored IS NOT NULL
"""

FANTASY_RANKS_SQL = f"""
SELECT result_id, asset_type, season, round_number,
  CAST(rank() OVER (PARTITION BY asset_type, season, round_number ORDER BY points_per_price DESC NULLS LAST) AS INTEGER) AS rank_value,
  CAST(rank() OVER (PARTITION BY asset_type, season, round_number ORDER BY points_scored DESC NULLS LAST) AS INTEGER) AS rank_points
FROM ({FANTASY_POINTS_PER_PRICE_SQL})
"""

FANTASY_SCORES_BUILD_SQL = f"""
WITH s AS (
  SELECT r.*, CASE WHEN price = 0 THEN NULL ELSE points_scored / price END AS points_per_price
  FROM ({_ASSET_ROUNDS}) r WHERE points_scored IS NOT NULL
)
SELECT result_id, asset_type, season, round_number, price, price_change, points_scored, points_per_price,
  CAST(rank() OVER (PARTITION BY asset_type, season, round_number ORDER BY points_per_price DESC NULLS LAST) AS INTEGER) AS rank_value,
  CAST(rank() OVER (PARTITION BY asset_type, season, round_number ORDER BY points_scored DESC NULLS LAST) AS INTEGER) AS rank_points
FROM s
"""

FANTASY_VALUE_LEADERS_SQL = f"""
SELECT asset_type, season, round_number, result_id, points_per_price, rank_value
FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY asset_type, season, round_number ORDER BY points_per_price DESC NULLS LAST) AS INTEGER) AS rank_value
  FROM ({FANTASY_POINTS_PER_PRICE_SQL})
) WHERE rank_value <= 5 AND points_per_price IS NOT NULL
"""

FANTASY_SEASON_TOTALS_SQL = f"""
SELECT asset_type, result_id, season, sum(points_scored) AS total_points, count(*)::BIGINT AS rounds_scored,
  arg_max(price, round_number) FILTER (WHERE price IS NOT NULL) AS last_price,
  CASE WHEN arg_max(price, round_number) FILTER (WHERE price IS NOT NULL) = 0 THEN NULL
       ELSE sum(points_scored) / arg_max(price, round_number) FILTER (WHERE price IS NOT NULL) END AS total_per_price
FROM ({FANTASY_POINTS_PER_PRICE_SQL}) GROUP BY ALL
"""

FANTASY_ROSTER_BUILD_SQL = """
WITH lk AS (SELECT DISTINCT kind, id, name, active FROM fantasy_lookup),
ids AS (
  SELECT CASE WHEN constructor THEN 'constructor' ELSE 'driver' END AS kind, abbreviation AS id FROM fantasy_results
  UNION SELECT kind, id FROM lk
  UNION SELECT 'driver', unnest(drivers).abbreviation FROM fantasy_current
  UNION SELECT 'constructor', unnest(constructors).abbreviation FROM fantasy_current
)
SELECT CASE WHEN ids.kind = 'constructor' THEN 'Constructor' ELSE 'Driver' END AS asset_type, ids.id, lk.name, lk.active
FROM ids LEFT JOIN lk ON lk.kind = ids.kind AND lk.id = ids.id
WHERE ids.id IS NOT NULL
"""

DIM_ASSETS_SQL = f"""
SELECT r.id AS asset_id, r.name AS asset_name, r.asset_type, e.event_id, e.DriverNumber AS driver_number,
  e.BroadcastName AS broadcast_name, e.DriverId AS source_driver_id, e.TeamName AS constructor_name,
  e.TeamColor AS constructor_color, e.TeamId AS source_constructor_id, e.FirstName AS driver_first_name,
  e.LastName AS driver_last_name, e.FullName AS driver_full_name, e.HeadshotUrl AS driver_photo_url,
  e.CountryCode AS driver_country_code
FROM ({FANTASY_ROSTER_BUILD_SQL}) r
LEFT JOIN (SELECT DISTINCT event_id, DriverNumber, BroadcastName, Abbreviation, DriverId, TeamName, TeamColor,
             TeamId, FirstName, LastName, FullName, HeadshotUrl, CountryCode FROM session_results) e
  ON r.id = e.Abbreviation
"""


def _attribute_sql(name: str, payload_id: str, kinds: tuple[bool, ...]) -> str:
    value = (f"list_filter(pe.fantasy_results, lambda a: a.id = '{payload_id}')[1].points_per_race_list[rnd]")
    if kinds == (True,):
        return f"CASE WHEN constructor THEN {value} END AS {name}"
    if kinds == (False,):
        return f"CASE WHEN NOT constructor THEN {value} END AS {name}"
    return f"{value} AS {name}"


FANTASY_ASSET_RESULTS_SQL = f"""
WITH p AS (
  SELECT season, abbreviation, constructor, race_results,
    list_filter(race_results, lambda r: r.id = 'weekend_current_points')[1] AS pe
  FROM fantasy_results
), e AS (SELECT *, unnest(generate_series(1, len(pe.results_per_race_list))) AS rnd FROM p)
SELECT abbreviation AS result_id, CASE WHEN constructor THEN 'Constructor' ELSE 'Driver' END AS asset_type,
  season, rnd AS round_number,
  CASE WHEN race_results[2].id = 'price_at_lock' THEN race_results[2].results_per_race_list[rnd] END AS price,
  CASE WHEN race_results[3].id = 'price_change' THEN race_results[2].results_per_race_list[rnd] END AS price_change,
  pe.results_per_race_list[rnd] AS points_scored,
  {", ".join(_attribute_sql(n, i, k) for n, i, k in ATTRIBUTE_COLUMNS)}
FROM e
"""

STG_FANTASY_ATTRIBUTES_SQL = f"""
SELECT result_id, asset_type, season, round_number, points_scored, race_driver_of_day_points, race_pit_stop_points
FROM ({FANTASY_ASSET_RESULTS_SQL})
"""


def _contract_sql(constructor: bool, sprint: bool) -> str:
    return "[" + ", ".join(f"'{i}'" for i in contract_ids(constructor, sprint)) + "]"


FANTASY_CONTRACT_CHECK_SQL = f"""
WITH a AS (
  SELECT season, abbreviation, constructor,
    coalesce(list_transform(list_filter(race_results, lambda r: r.id = 'weekend_current_points')[1].fantasy_results,
                            lambda x: x.id), []) AS ids
  FROM fantasy_results
), c AS (
  SELECT *, CASE WHEN len(list_filter(ids, lambda x: contains(x, 'sprint'))) > 0
              THEN CASE WHEN constructor THEN {_contract_sql(True, True)} ELSE {_contract_sql(False, True)} END
              ELSE CASE WHEN constructor THEN {_contract_sql(True, False)} ELSE {_contract_sql(False, False)} END
            END AS want
  FROM a
)
SELECT season, abbreviation, constructor, len(ids)::INTEGER AS n_ids,
  CASE WHEN len(ids) <> len(want) THEN 'count' ELSE 'order' END AS reason
FROM c WHERE ids IS DISTINCT FROM want
"""
