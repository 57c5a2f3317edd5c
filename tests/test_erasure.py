"""Erased trips leave every stored table, its files included, and stay out."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from tripflow.plans.catalog import new_namespace
from tripflow.plans.erasure import erase_trips
from tripflow.plans.refresh import incremental_refresh, refresh, zones_audit
from tripflow.session import ensure_checkpoint_dir, work_root

TRIPS = "pickup_zip INT, fare_amount DOUBLE, trip_id BIGINT, ingested_at TIMESTAMP"
T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)
# Made-up log: trip 2 has two versions and a copy, trip 3 is the only one of its ZIP and the newest.
LOG = [(10, 1.0, 1, T0), (10, 2.0, 2, T0), (10, 2.0, 2, T0), (11, 3.0, 2, T0 + timedelta(1)), (12, 4.0, 3, T0 + timedelta(2)), (11, None, 4, T0)]
LATER = [(10, 8.0, 2, T0 + timedelta(3)), (11, 16.0, 5, T0 + timedelta(3))]
IDS = "trip_id BIGINT"


@pytest.fixture
def schema(spark):
    ensure_checkpoint_dir(spark)
    name = new_namespace(spark, "erase")
    refresh(spark, spark.createDataFrame(LOG, TRIPS), name)
    refresh(spark, spark.createDataFrame(LOG, TRIPS), name)  # fills the second copy too
    return name


def _zones(spark, schema):
    return {r.pickup_zip: r.total_fare for r in spark.read.table(f"{schema}.zones").collect()}


def _stored_ids(spark, schema):
    """Trip ids in all files of the stored trips, current or not."""
    ids = set()
    for copy in ("va", "vb"):
        files = spark.read.option("recursiveFileLookup", "true").schema(TRIPS).parquet(f"{work_root(spark)}/schemas/{schema}.db/trips__{copy}")
        ids |= {r.trip_id for r in files.collect()}
    return ids


def test_erased_trips_are_gone_for_good(spark, schema):
    assert _stored_ids(spark, schema) == {1, 2, 3, 4}
    ids = spark.createDataFrame([(2,), (2,), (3,), (999,), (None,)], IDS)
    for _ in range(2):  # the second time changes nothing
        erase_trips(spark, ids, schema)
        assert _zones(spark, schema) == {10: 1.0, 11: None}
        assert _stored_ids(spark, schema) == {1, 4}
    refresh(spark, spark.createDataFrame(LOG, TRIPS), schema)
    assert _zones(spark, schema) == {10: 1.0, 11: None} and _stored_ids(spark, schema) == {1, 4}
    incremental_refresh(spark, spark.createDataFrame(LOG + LATER, TRIPS), schema)
    assert _zones(spark, schema) == {10: 1.0, 11: 16.0} and _stored_ids(spark, schema) == {1, 4, 5}
    assert zones_audit(spark, schema).isEmpty()


def test_later_lists_add_up_and_increments_continue(spark, schema):
    erase_trips(spark, spark.createDataFrame([(3,)], IDS), schema)
    incremental_refresh(spark, spark.createDataFrame(LOG + LATER, TRIPS), schema)
    assert _zones(spark, schema) == {10: 13.0, 11: 19.0}
    erase_trips(spark, spark.createDataFrame([(1,)], IDS), schema, added={"newest": lambda s: s.read.table("trips").orderBy("trip_id").limit(1)})
    refresh(spark, spark.createDataFrame(LOG + LATER, TRIPS), schema)
    assert _zones(spark, schema) == {10: 12.0, 11: 19.0}
    assert [r.trip_id for r in spark.read.table(f"{schema}.newest").collect()] == [2]
