"""Fare estimates, fare percentiles and matches of landing rows, against brute force."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime, timedelta, timezone
from statistics import median

import duckdb
import pytest

from compare import assert_rows_equal
from tripflow import jobs
from tripflow.operators.estimates import fare_estimates, learn_fares
from tripflow.operators.matching import match_trips
from tripflow.operators.percentiles import daily_fare_sketches, fare_percentiles

TRIPS = ("trip_id BIGINT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, trip_distance DOUBLE, "
         "fare_amount DOUBLE, pickup_zip INT")
LANDED = "source_path STRING, tpep_pickup_datetime TIMESTAMP, pickup_zip INT, fare_amount DOUBLE, trip_id BIGINT"
T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fare_estimates_meet_their_bound(spark, request, folder):
    rows = jobs.fare_estimates(spark, request.getfixturevalue(folder)).collect()
    assert len({r.trip_id for r in rows}) == len(rows)
    assert all(math.isfinite(r.estimated_fare) for r in rows)
    held = [r for r in rows if r.held_back and r.fare_amount is not None]
    middle = median(r.fare_amount for r in held)
    error = median(abs(r.fare_amount - r.estimated_fare) for r in held)
    assert error <= 0.5 * median(abs(r.fare_amount - middle) for r in held)


def test_fares_are_learned_despite_errors_and_nulls(spark):
    rng = random.Random(0)
    rows = []
    for i in range(2000):
        miles, minutes = rng.uniform(0.5, 20), rng.uniform(3, 60)
        rows.append((i, T0, T0 + timedelta(minutes=minutes), miles, 3 + 2 * miles + 0.5 * minutes, 1))
    # Made-up errors: huge fares and distances, dropoff before pickup, nulls and values that are no numbers.
    bad = [(T0, T0 + timedelta(minutes=9), 5.0, 99999.0), (T0, T0, 8000.0, 5.0), (T0, T0 - timedelta(1), 3.0, 1e300), (None, None, None, None),
           (T0, None, math.nan, math.nan), (None, T0, math.inf, math.inf), (T0, T0 + timedelta(minutes=9), -1.0, -5.0)]
    rows += [(2000 + i, *bad[i % len(bad)], None) for i in range(70)]
    got = {r.trip_id: r.estimated_fare for r in fare_estimates(spark.createDataFrame(rows, TRIPS), T0 + timedelta(days=1)).collect()}
    assert all(abs(got[r[0]] - r[4]) < 0.01 for r in rows[:2000])
    assert all(math.isfinite(v) for v in got.values())


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, None, None, None, None, None)], TRIPS)
    assert [r.estimated_fare for r in fare_estimates(none, T0).collect()] == [0.0]
    same = spark.createDataFrame([(i, T0, T0 + timedelta(minutes=5), 1.0, 7.0, 1) for i in range(3)], TRIPS)
    assert same.select(learn_fares(same).estimate()).distinct().collect() == [(7.0,)]


def _made_up_matches():
    """Made-up trips and landing rows with ties, repeats, nulls, times around slot edges, and a ZIP with a third of all rows."""
    rng = random.Random(1)
    time = lambda: T0 + timedelta(seconds=rng.choice([rng.randrange(14_400), 3600 * rng.randrange(5), 300 * rng.randrange(48)]), microseconds=rng.randrange(2))
    zips = [1, 1, 1, 2, 3, 4, 5, None, 6]
    trips = [(rng.choice([-1, 1]) * i, rng.choice([time(), time(), time(), None]), T0, 1.0, float(i), rng.choice(zips)) for i in range(1, 900)]
    landed = [("f", rng.choice([time(), time(), time(), None]), rng.choice(zips), rng.choice([None, 2.5]), 7) for _ in range(300)]
    return trips, landed + landed[:20]


@pytest.mark.parametrize("slot_minutes", [4, 10, 60])
def test_matches_equal_comparing_all_pairs(spark, slot_minutes):
    trips, landed = _made_up_matches()
    got = match_trips(spark.createDataFrame(landed, LANDED), spark.createDataFrame(trips, TRIPS), slot_minutes=slot_minutes)
    expected = []
    for path, at, zip_, fare, _ in landed:
        near = [(abs(t[1] - at), t[0], t[1], t[4]) for t in trips if at and t[1] and zip_ and t[5] == zip_ and abs(t[1] - at) <= timedelta(minutes=10)]
        expected.append((path, at, zip_, fare, len(near), *(min(near)[1:] if near else (None,) * 3)))
    naive = lambda rows: [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in rows]
    assert_rows_equal(naive(got.collect()), naive(expected))


def test_matching_shuffles_plain_columns_only(spark, capsys):
    trips, landed = _made_up_matches()
    match_trips(spark.createDataFrame(landed, LANDED), spark.createDataFrame(trips, TRIPS)).explain(mode="formatted")
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(pickup_zip", capsys.readouterr().out)
    assert [set(re.findall(r"(\w+)#", columns)) for columns in shuffled] == [
        {"row", "source_path", "pickup_zip", "slot", "at", "fare_amount", "trip_id"}]


def _check_ranks(got, fares):
    for r in got:
        own = fares[r.from_date, r.to_date, r.pickup_zip]
        for share, estimate in ((0.1, r.p10_fare), (0.5, r.p50_fare), (0.9, r.p90_fare)):
            assert sum(f < estimate for f in own) <= (share + 0.01) * len(own)
            assert sum(f <= estimate for f in own) >= (share - 0.01) * len(own)


def test_percentiles_of_many_days_and_one_hot_zip(spark):
    rng = random.Random(2)
    rows = [(i, T0 + timedelta(days=rng.randrange(60)), T0, 1.0, round(rng.lognormvariate(2, 1), 2), 1 if i % 3 else i % 7) for i in range(60_000)]
    sketches = daily_fare_sketches(spark.createDataFrame(rows, TRIPS)).persist()
    span = (T0.date(), (T0 + timedelta(days=59)).date())
    got = fare_percentiles(sketches, [span, span]).collect()
    fares = {}
    for r in rows:
        fares.setdefault((*span, r[5]), []).append(r[4])
    assert len(got) == len(fares)
    _check_ranks(got, fares)
