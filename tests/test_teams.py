"""The best team against every team, on small rounds made up for the test."""

import itertools
import random

from pitlane.operators.teams import best_teams


def best_by_all_teams(assets, drivers, constructors, budget):
    found = None
    pick = lambda kind, n: [c for c in itertools.combinations([a for a in assets if a[1] == kind], n) if len({a[0] for a in c}) == n]
    for cars in pick("Driver", drivers):
        for makers in pick("Constructor", constructors):
            price = round(sum(a[3] for a in cars + makers), 1)
            points = round(sum(a[2] for a in cars + makers), 6)
            if price <= budget and (found is None or (points, -price) > found):
                found = (points, -price)
    return found


def test_equals_the_best_of_all_teams(spark):
    rng = random.Random(9)
    rows, want = [], {}
    for number in range(40):
        prices = [round(rng.uniform(4, 30), 1) for _ in range(5)]
        assets = [(f"D{i}", "Driver", float(rng.randrange(-5, 12)), rng.choice(prices)) for i in range(rng.choice([2, 7, 9]))]
        assets += [(f"D{i}", "Constructor", rng.randrange(0, 60) / 2, rng.choice(prices)) for i in range(rng.choice([2, 4]))]
        assets += rng.sample(assets, 1) + [("D1", "Driver", 9.0, 25.0)]  # an asset listed twice
        best = best_by_all_teams(assets, 3, 2, 70.0)
        if best:
            want[number] = best
        assets += [("free", "Driver", None, 0.0), ("rich", "Driver", 99.0, None), ("nan", "Constructor", float("nan"), 1.0)]
        rows += [(*a, 2024, number) for a in assets]
    results = spark.createDataFrame(
        rows, "result_id string, asset_type string, points_scored double, price double, season long, round_number long"
    )
    got = best_teams(results, drivers=3, constructors=2, budget=70.0).collect()
    assert {r.round_number: (round(r.total_points, 6), -r.total_price) for r in got} == want
    for r in got:
        assert r.driver_ids == sorted(set(r.driver_ids)) and len(r.driver_ids) == 3 and len(r.constructor_ids) == 2
        listed = {(kind, i): [(p, c) for a, k, p, c, _, n in rows if (a, k, n) == (i, kind, r.round_number)]
                  for kind, ids in (("Driver", r.driver_ids), ("Constructor", r.constructor_ids)) for i in ids}
        sums = {(round(sum(p for p, _ in way), 6), round(sum(c for _, c in way), 1)) for way in itertools.product(*listed.values())}
        assert (round(r.total_points, 6), r.total_price) in sums
    assert best_teams(results.limit(0)).count() == 0
