"""Service areas against merging by definition, on made-up trips between zones."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from meterlake.operators.areas import service_areas

ROUTES = "PULocationID int, DOLocationID int"


def merged_by_definition(trips):
    areas = {z: {z} for route in trips for z in route}

    def gain(a, b):
        between = sum((p in areas[a] and d in areas[b]) or (p in areas[b] and d in areas[a]) for p, d in trips)
        ends = [sum((p in areas[x]) + (d in areas[x]) for p, d in trips) for x in (a, b)]
        return 2 * len(trips) * between - ends[0] * ends[1]

    while len(areas) > 1:
        best, a, b = max((gain(a, b), -a, -b) for a, b in combinations(sorted(areas), 2))
        if best <= 0:
            break
        areas[-a] |= areas.pop(-b)
    return {z: a for a, zones in areas.items() for z in zones}


@pytest.mark.parametrize("seed", range(4))
def test_areas_match_merging_by_definition(spark, seed):
    pick = random.Random(seed)
    zones = pick.sample(range(-3, 300), 14)
    trips = [(pick.choice(zones), pick.choice(zones)) for _ in range(pick.choice([12, 30, 90]))]
    got = {r.zone_id: r.area for r in service_areas(spark.createDataFrame(trips, ROUTES)).collect()}
    assert got == merged_by_definition(trips)
    turned = {r.zone_id: r.area for r in service_areas(spark.createDataFrame([(d, p) for p, d in trips], ROUTES)).collect()}
    assert turned == got


def test_planted_areas_are_found_and_odd_rows_are_allowed(spark):
    pick = random.Random(1)
    trips = [(10 * area + pick.randrange(8), 10 * (area if pick.random() < 0.9 else pick.randrange(5)) + pick.randrange(8)) for area in pick.choices(range(5), k=4000)]
    frame = spark.createDataFrame([*trips, (None, 3), (99, None), (77, 77)], ROUTES)
    got = {r.zone_id: r.area for r in service_areas(frame).collect()}
    assert got == {z: z // 10 * 10 for trip in trips for z in trip} | {77: 77}
    assert service_areas(frame.limit(0)).count() == 0
