from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tripflow.operators.history import fare_restatements, peak_underway, version_history

T0 = datetime(2026, 1, 1)
SCHEMA = "trip_id long, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, fare_amount double, ingested_at timestamp"


def hours(n):
    return T0 + timedelta(hours=n)


@pytest.fixture(scope="module")
def log():
    rng = random.Random(5)
    rows = []
    for trip in range(60):
        for _ in range(rng.randrange(1, 4)):
            start = rng.choice([None, *range(0, 72, 3)])
            end = None if rng.random() < 0.1 else (start or 0) + rng.choice([-1, 0, 1, 5, 24, 40])
            row = (trip, None if start is None else hours(start), None if end is None else hours(end),
                   rng.choice([None, 1.25, 10.0, -3.5]), hours(rng.randrange(0, 150)))
            if not any(r[0] == trip and r[4] == row[4] for r in rows):
                rows += [row] * rng.randrange(1, 3)
    return rows


def known(log, before):
    """The latest version of each trip among those ingested before an instant."""
    latest = {}
    for row in sorted((r for r in log if r[4] < before), key=lambda r: r[4]):
        latest[row[0]] = row
    return list(latest.values())


def test_version_spans_join_up_and_give_the_trips_known_at_any_time(spark, log):
    rows = version_history(spark.createDataFrame(log, SCHEMA)).collect()
    assert len(rows) == len({(r[0], r[4]) for r in log})
    for at in range(0, 160, 7):
        current = [tuple(r)[:5] for r in rows if r.valid_from <= hours(at) and (r.valid_to is None or r.valid_to > hours(at))]
        assert sorted(current, key=str) == sorted(known(log, hours(at) + timedelta(microseconds=1)), key=str)


def test_restatements_match_brute_force(spark, log):
    last, expected = max(r[4] for r in log).date(), {}
    for day in {r[1].date() for r in log if r[1]}:
        as_of = day
        while as_of <= last:
            of_day = [r for r in known(log, datetime.combine(as_of, datetime.min.time()) + timedelta(days=1)) if r[1] and r[1].date() == day]
            fares = [Decimal(str(r[3])) for r in of_day if r[3] is not None]
            expected[day, as_of] = (len(of_day), sum(fares) if fares else None)
            as_of += timedelta(days=1)
    rows = fare_restatements(spark.createDataFrame(log, SCHEMA)).collect()
    assert {(r.pickup_date, r.as_of_date): (r.n_trips, r.total_fare) for r in rows} == expected and len(rows) == len(expected)
    for r in rows:
        final = expected[r.pickup_date, last][1]
        assert r.share_of_final == (pytest.approx(float(r.total_fare / final)) if r.total_fare is not None and final else None)


def test_peaks_match_brute_force(spark, log):
    runs = [(r[1], r[2]) for r in known(log, hours(1000)) if r[1] and r[2] and r[1] < r[2]]
    expected, day = {}, min(s for s, _ in runs).date()
    while day <= max(e for _, e in runs).date():
        midnight = datetime.combine(day, datetime.min.time())
        moments = [midnight + timedelta(hours=h) for h in range(24)]
        counts = [sum(s <= m < e for s, e in runs) for m in moments]
        expected[day] = (max(counts), moments[counts.index(max(counts))])
        day += timedelta(days=1)
    rows = peak_underway(spark.createDataFrame(log, SCHEMA)).collect()
    assert {r.service_date: (r.peak_trips, r.peak_at) for r in rows} == expected and len(rows) == len(expected)
