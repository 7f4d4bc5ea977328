"""Forecasts of fantasy points from what was known before a round."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How many rounds of its own an asset needs before they weigh as much as the field.
FIELD_WEIGHT = 2.0
ASSET = ["asset_type", "result_id", "season"]


def points_forecast(results: DataFrame, field_weight: float = FIELD_WEIGHT) -> DataFrame:
    """The expected points of every asset for rounds 2 up to one past its last.

    The forecast is the mean of the asset's earlier scores of the season, drawn towards
    the mean of all assets of its type: that counts like ``field_weight`` rounds, so it
    decides early in a season and fades later. The field's mean runs over all earlier
    rounds, those of earlier seasons included; before any score is known it is 0.
    Unknown scores (NULL or NaN) are skipped and their rounds get a forecast too.

    An asset has one row per round of a season, so each window is small: one asset's
    season, or one row per round of all seasons.
    """
    score = F.nanvl("points_scored", F.lit(None).cast("double"))
    known = results.select(*ASSET, "round_number", score.alias("points_scored"))
    rounds = known.groupBy(*ASSET).agg(F.max("round_number").alias("last"))
    rounds = rounds.select(*ASSET, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("last") + 1)).alias("round_number"))
    rows = rounds.join(known, [*ASSET, "round_number"], "left")

    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    by_round = before(Window.partitionBy("asset_type").orderBy("season", "round_number"))
    field = rows.groupBy("asset_type", "season", "round_number").agg(F.sum("points_scored").alias("sum"), F.count("points_scored").alias("n"))
    field = field.select(
        "asset_type", "season", "round_number", F.coalesce(F.sum("sum").over(by_round) / F.nullif(F.sum("n").over(by_round), F.lit(0)), F.lit(0.0)).alias("field")
    )
    own = before(Window.partitionBy(*ASSET).orderBy("round_number"))
    total, scores = F.coalesce(F.sum("points_scored").over(own), F.lit(0.0)), F.count("points_scored").over(own)
    rows = rows.select("*", total.alias("total"), scores.alias("scores")).join(field, ["asset_type", "season", "round_number"])
    forecast = (F.col("total") + field_weight * F.col("field")) / (F.col("scores") + field_weight)
    return rows.filter("round_number > 1").select(*ASSET, "round_number", forecast.alias("predicted_points"), "points_scored")
