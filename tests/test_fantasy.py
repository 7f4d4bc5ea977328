"""Fantasy payload reshaping and the scoring-contract check on payloads built
here (asset ids and points are made up for the test)."""

import pytest
from pyspark.errors import PySparkException

from pitlane.operators import fantasy as fa
from pitlane.plans import queries as q
from pitlane.schemas import FANTASY_RESULTS


def payload(season, abbr, constructor, ids, points, prices=None, changes=True):
    attrs = [(i, [float(n) for n in range(len(points))]) for i in ids]
    entries = [("weekend_current_points", points, attrs)]
    if prices is not None:
        entries.append(("price_at_lock", prices, []))
    if changes:
        entries.append(("price_change", [0.1] * len(points), []))
    entries.append(("weekend_PPM", [1.0] * len(points), []))
    return (season, abbr, "#fff", constructor, entries)


def test_contract_check_and_reshape(spark):
    driver_ids = fa.contract_ids(False)
    no_sprint = fa.contract_ids(True, sprint=False)
    swapped = list(driver_ids)
    swapped[0], swapped[1] = swapped[1], swapped[0]
    rows = [
        payload(2023, "AAA", False, driver_ids, [10.0, None, 3.0], prices=[20.0, 0.0, 10.0]),
        payload(2022, "BBB", True, no_sprint, [5.0, 6.0]),
        payload(2023, "CCC", False, swapped, [1.0], prices=[5.0]),
        payload(2023, "DDD", False, driver_ids[:-1], [1.0], prices=[5.0]),
    ]
    df = spark.createDataFrame(rows, FANTASY_RESULTS)
    bad = {(r["abbreviation"], r["reason"], r["n_ids"]) for r in fa.contract_violations(df).collect()}
    assert bad == {("CCC", "order", 16), ("DDD", "count", 15)}

    res = {(r["result_id"], r["round_number"]): r for r in fa.fantasy_asset_results(df).collect()}
    assert res[("AAA", 2)]["points_scored"] is None
    assert res[("AAA", 3)]["price"] == 10.0
    assert res[("AAA", 3)]["price_change"] == 10.0  # repeats the price by default
    assert res[("AAA", 2)]["race_driver_of_day_points"] == 1.0
    assert res[("AAA", 2)]["race_pit_stop_points"] is None
    assert res[("BBB", 1)]["price"] is None and res[("BBB", 1)]["asset_type"] == "Constructor"
    assert res[("BBB", 2)]["quali_teamwork_points"] == 1.0
    # matched by id: the swapped asset still reads its own attribute values
    assert res[("CCC", 1)]["sprint_pos_gained_points"] == 0.0

    scored = fa.points_per_price(fa.fantasy_asset_results(df))
    ppp = {(r["result_id"], r["round_number"]): r["points_per_price"] for r in scored.collect()}
    assert ("AAA", 2) not in ppp and ppp[("AAA", 1)] == 0.5 and ppp[("BBB", 1)] is None

    with pytest.raises(PySparkException):
        q.fantasy_scores(df, strict=True).collect()
    assert q.fantasy_scores(df, strict=False).count() == 6


def test_ranks_share_and_skip(spark):
    df = spark.createDataFrame(
        [("A", "Driver", 2024, 1, 10.0, 2.0, 5.0), ("B", "Driver", 2024, 1, 10.0, 2.0, 5.0),
         ("C", "Driver", 2024, 1, 4.0, 1.0, 4.0), ("D", "Driver", 2024, 1, 1.0, None, None)],
        "result_id string, asset_type string, season long, round_number long, points_scored double, price double, points_per_price double",
    )
    ranks = {r["result_id"]: (r["rank_value"], r["rank_points"]) for r in fa.fantasy_ranks(df).collect()}
    assert ranks == {"A": (1, 1), "B": (1, 1), "C": (3, 3), "D": (4, 4)}
