"""Travel times against all chains found by brute force."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest

from compare import assert_rows_equal
from tripflow.operators.travel import direct_times, travel_times

T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)
TRIPS = "pickup_zip INT, dropoff_zip INT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP"


def _expected(trips, zips, min_trips):
    legs = defaultdict(list)
    for a, b, start, end in trips:
        if a != b and {a, b} <= zips and None not in (start, end) and end > start:
            legs[a, b].append((end - start) / timedelta(minutes=1))
    direct = {pair: median(times) for pair, times in legs.items() if len(times) >= min_trips}
    best, places = dict(direct), sorted({zip_ for pair in direct for zip_ in pair})
    into, out = defaultdict(set), defaultdict(set)
    for a, b in best:
        out[a].add(b), into[b].add(a)
    for via in places:
        for a in list(into[via]):
            for b in list(out[via]):
                if a != b and best[a, via] + best[via, b] < best.get((a, b), float("inf")):
                    best[a, b] = best[a, via] + best[via, b]
                    out[a].add(b), into[b].add(a)
    return [(a, b, minutes, direct.get((a, b))) for (a, b), minutes in best.items()]


def _rows(trips):
    return [tuple(r) for r in trips.select("pickup_zip", "dropoff_zip", "tpep_pickup_datetime", "tpep_dropoff_datetime").collect()]


def test_long_chains_detours_and_busy_pairs(spark):
    # Made-up trips: a line of ZIPs 1 to 12, a slow direct way from 1 to 12 that a third of all trips take, and rows to leave out.
    trip = lambda a, b, seconds: (a, b, T0, seconds if seconds is None else T0 + timedelta(seconds=seconds))
    trips = [trip(i, i + 1, s) for i in range(1, 12) for s in (60, 61, 90, 600)]
    trips += [trip(1, 12, 5000 + i % 7) for i in range(30)]
    trips += [trip(12, 1, 60), trip(3, 3, 60), trip(5, 99, 1), trip(5, 99, 1), trip(None, 4, 60), trip(2, 9, -5), trip(2, 9, 0), trip(2, 9, None)]
    zips = spark.createDataFrame([(i,) for i in [*range(1, 13), 1, None]], "zip INT")
    got = {(r.from_zip, r.to_zip): r for r in travel_times(direct_times(spark.createDataFrame(trips, TRIPS), zips, 2)).collect()}
    assert_rows_equal([tuple(r) for r in got.values()], _expected(trips, set(range(1, 13)), 2))
    assert got[1, 12].travel_minutes == pytest.approx(11 * 75.5 / 60) and got[1, 12].direct_minutes > 80
    assert (12, 1) not in got


def test_no_trips(spark):
    zips = spark.createDataFrame([(1,)], "zip INT")
    assert travel_times(direct_times(spark.createDataFrame([], TRIPS), zips)).collect() == []
