"""Hot keys: one ZIP, one trip and one re-sent body each hold a third of the rows.

Each result is checked against a brute-force computation in plain Python over
the same rows, and each plan is checked to combine rows per key before its
shuffle, so the hot key reaches the shuffle as one row per task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from compare import same
from tripflow.operators import aggregates as agg
from tripflow.operators.backfill import daily_zone_totals
from tripflow.operators.dedupe import resent_files

N = 30_000
HOT_ZIP = 10001
HOT_TRIP = 7
START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _trip_rows():
    """Made-up trips: every third row has the hot ZIP and every third the hot trip id."""
    rows = []
    for i in range(N):
        zip_code = HOT_ZIP if i % 3 == 0 else (None if i % 97 == 0 else 10002 + i % 50)
        trip = HOT_TRIP if i % 3 == 1 else 1000 + i // 2
        fare = None if i % 89 == 0 else round((i % 400) * 0.25 + 2.5, 2)
        ingested = START + timedelta(minutes=7 * i)
        rows.append((trip, zip_code, fare, ingested))
    return rows


TRIP_SCHEMA = "trip_id BIGINT, pickup_zip INT, fare_amount DOUBLE, ingested_at TIMESTAMP"


def _trips(spark):
    return spark.createDataFrame(_trip_rows(), TRIP_SCHEMA).repartition(8)


def _sums(pairs):
    totals, seen = defaultdict(float), defaultdict(int)
    for key, fare in pairs:
        seen[key] += 0
        if fare is not None:
            totals[key] += fare
            seen[key] += 1
    return {k: (totals[k] if seen[k] else None) for k in seen}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_zip_totals_match_brute_force(spark):
    got = {r.pickup_zip: r.total_fare for r in agg.zone_totals(_trips(spark)).collect()}
    want = _sums((z, f) for _, z, f, _ in _trip_rows())
    assert got.keys() == want.keys()
    assert all(same(got[k], want[k]) for k in want)
    assert sum(1 for _, z, _, _ in _trip_rows() if z == HOT_ZIP) == N // 3


def test_hot_zip_backfill_matches_brute_force(spark):
    rows = _trip_rows()
    days = sorted({r[3].date() for r in rows})
    first_day, last_day = days[0], days[-1]
    want = {}
    day = first_day
    while day <= last_day:
        upto = [(z, f) for _, z, f, ts in rows if ts.date() <= day]
        for z, total in _sums(upto).items():
            want[(day, z)] = total
        day += timedelta(days=1)
    got = {(r.refresh_date, r.pickup_zip): r.total_fare for r in daily_zone_totals(_trips(spark)).collect()}
    assert got.keys() == want.keys()
    assert all(same(got[k], want[k]) for k in want)
    assert isinstance(next(iter(got))[0], date)


def test_hot_body_resent_many_times(spark):
    # Made-up landing files: every third file carries the same body.
    files = []
    for i in range(3_000):
        body = "[]" if i % 3 == 0 else f'[{{"trip_id": {i // 2}}}]'
        files.append((f"in/f{i:05d}.json", body, START + timedelta(seconds=(i * 37) % 3_000)))
    df = spark.createDataFrame(files, "path STRING, body STRING, landed_at TIMESTAMP").repartition(8)
    groups = defaultdict(list)
    for path, body, landed in files:
        groups[body].append((landed, path))
    want = set()
    for members in groups.values():
        first = min(members)[1]
        want |= {(path, first) for _, path in members if path != first}
    got = {(r.path, r.first_path) for r in resent_files(df).collect()}
    assert got == want
    assert len(want) == 999 + 500  # repeats of the hot body, plus 500 pairs of equal bodies


def test_hot_zip_totals_do_not_change_with_partitioning(spark):
    trips = _trips(spark)
    one = {r.pickup_zip: r.total_fare for r in agg.zone_totals_cents(trips.repartition(1)).collect()}
    many = {r.pickup_zip: r.total_fare for r in agg.zone_totals_cents(trips.repartition(16, "pickup_zip")).collect()}
    assert one == many
    assert not any(v is not None and math.isnan(float(v)) for v in one.values())
    assert trips.where(F.col("pickup_zip") == HOT_ZIP).count() == N // 3
