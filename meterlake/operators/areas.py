"""Service areas: zones that exchange more trips than their sizes alone would explain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONE_AREA = "zone_id int, area int"


def merge_areas(between: np.ndarray, trips: int) -> np.ndarray:
    """The area of each zone, as the lowest zone in it, from trips ``between`` zones (a square, from row to column).

    The gain of two areas is the trips between them, against what their ends would give by
    chance, in whole numbers of any size.  The gain of a merged area is the sum of
    its parts' gains, so a merge adds two rows.  Each area keeps its best later partner;
    a merge only renews those that it may have changed.
    """
    n = len(between)
    ends = between.sum(axis=0) + between.sum(axis=1)
    gain = 2 * trips * (between + between.T) - np.outer(ends, ends)
    area, open_ = np.arange(n), np.ones(n, bool)
    best = np.zeros(n, object)
    partner = np.full(n, -1)

    def renew(a: int) -> None:
        later = np.flatnonzero(open_[a + 1 :]) + a + 1
        partner[a] = later[np.argmax(gain[a, later])] if len(later) else -1  # the first of equals
        best[a] = gain[a, partner[a]] if len(later) else 0

    for a in range(n):
        renew(a)
    while n and best.max() > 0:
        a = int(np.argmax(best))
        b = int(partner[a])
        gain[a] += gain[b]
        gain[:, a] = gain[a]
        area[area == b], open_[b], best[b] = a, False, 0
        for c in np.flatnonzero(open_[:b]):
            if c == a or partner[c] in (a, b):
                renew(c)
            elif c < a and (gain[c, a], -a) > (best[c], -partner[c]):
                best[c], partner[c] = gain[c, a], a
        renew(a)
    return area


def service_areas(trips: DataFrame) -> DataFrame:
    """``zone_id`` and ``area``, the lowest id of its service area, for every pickup or dropoff zone.

    Starting from single zones, the two areas that exchange most trips beyond chance merge,
    until no two exchange more than that; equal gains go to the lower ids.  Repeated rows
    count; trips without one of the ids take no part.  Spark counts the trips of each route;
    only those counts reach the driver, whose number depends on the zones and not on the trips.
    """
    known = trips.where("PULocationID is not null and DOLocationID is not null")
    routes = known.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n")).toPandas()
    zones, numbers = np.unique(routes[["PULocationID", "DOLocationID"]].to_numpy().T, return_inverse=True)
    start, end = numbers.reshape(2, -1)
    between = np.zeros((len(zones), len(zones)), object)
    between[start, end] = [int(n) for n in routes["n"]]
    areas = zones[merge_areas(between, int(routes["n"].sum()))] if len(zones) else zones
    return trips.sparkSession.createDataFrame([(int(z), int(a)) for z, a in zip(zones, areas)], ZONE_AREA)
