"""The best fantasy team of a round: an exact choice within a budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUND = ["season", "round_number"]
# Sums are compared at this precision, which is finer than any price or score.
DIGITS = 6


def _contenders(results: DataFrame, asset_type: str, picks: int) -> DataFrame:
    """The assets of one type that a best team may need, one row each.

    An asset beats another if it scores as much for no higher price. Whoever is beaten
    by ``picks`` other assets can always be replaced by one that is not in the team yet.
    """
    asset = F.struct(F.col("result_id").alias("id"), F.col("points_scored").alias("points"), "price")
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("points_scored", "price")]
    listed = results.filter((F.col("asset_type") == asset_type) & F.col("result_id").isNotNull() & known[0] & known[1])
    rosters = listed.groupBy(*ROUND).agg(F.collect_set(asset).alias("roster"))

    def beats(a: Column, b: Column) -> Column:
        equal = (a["points"] == b["points"]) & (a["price"] == b["price"])
        return (a["points"] >= b["points"]) & (a["price"] <= b["price"]) & (~equal | (a["id"] < b["id"]))

    def needed(a: Column) -> Column:
        better = F.filter("roster", lambda b: beats(b, a))
        ids = F.array_distinct(F.transform(better, lambda b: b["id"]))
        return ~F.array_contains(ids, a["id"]) & (F.size(ids) < picks)

    return rosters.select(*ROUND, F.explode(F.filter("roster", needed)).alias("asset")).select(*ROUND, "asset.*")


def _groups(results: DataFrame, asset_type: str, picks: int) -> DataFrame:
    """The best choice of ``picks`` different assets for each price it can have."""
    assets = _contenders(results, asset_type, picks)
    chosen = assets.select(*ROUND, F.array("id").alias("ids"), "points", "price")
    for _ in range(picks - 1):
        more = assets.select(*ROUND, "id", F.col("points").alias("_points"), F.col("price").alias("_price"))
        chosen = chosen.join(more, ROUND).filter(F.col("id") > F.element_at("ids", -1))  # each set once, ids ascending
        chosen = chosen.select(
            *ROUND, F.concat("ids", F.array("id")).alias("ids"), (F.col("points") + F.col("_points")).alias("points"),
            (F.col("price") + F.col("_price")).alias("price"),
        )
    best = F.max_by(F.struct("ids", "points"), F.struct(F.round("points", DIGITS), "ids"))
    return chosen.groupBy(*ROUND, F.round("price", DIGITS).alias("price")).agg(best.alias("best")).select(*ROUND, "price", "best.*")


def best_teams(results: DataFrame, drivers: int = 5, constructors: int = 2, budget: float = 100.0) -> DataFrame:
    """Per season and round, the team with the most points whose price, rounded to one
    decimal, is within ``budget``; of equal teams a cheapest one.

    Assets without points or price can't be picked, and rounds without a team drop. The
    work for a round is bounded by its roster, a few dozen assets.
    """
    cars = _groups(results, "Driver", drivers).select(*ROUND, F.col("ids").alias("driver_ids"), F.col("points").alias("p1"), F.col("price").alias("c1"))
    makers = _groups(results, "Constructor", constructors).select(*ROUND, F.col("ids").alias("constructor_ids"), F.col("points").alias("p2"), F.col("price").alias("c2"))
    teams = cars.join(makers, ROUND).select(
        *ROUND, (F.col("p1") + F.col("p2")).alias("total_points"), F.round(F.col("c1") + F.col("c2"), 1).alias("total_price"),
        "driver_ids", "constructor_ids",
    )
    merit = F.struct(F.round("total_points", DIGITS), -F.col("total_price"), "driver_ids", "constructor_ids")
    team = F.struct("total_points", "total_price", "driver_ids", "constructor_ids")
    best = teams.filter(F.col("total_price") <= budget).groupBy(*ROUND).agg(F.max_by(team, merit).alias("team"))
    return best.select(*ROUND, "team.*")
