"""Refreshes behind checks: both tables change, or neither does."""

from __future__ import annotations

import pytest

from tripflow.plans.catalog import new_namespace
from tripflow.plans.gate import CHECKS, checked_refresh
from tripflow.plans.refresh import refresh

TRIPS = "pickup_zip INT, fare_amount DOUBLE, trip_id BIGINT"
GOOD = [(i % 2, 1.0, i) for i in range(6)]


def _contents(spark, schema):
    return [sorted(map(repr, spark.read.table(f"{schema}.{t}").collect())) for t in ("trips", "zones")]


def test_only_good_sources_are_published(spark):
    schema = new_namespace(spark, "gate")
    frame = lambda rows: spark.createDataFrame(rows, TRIPS)
    assert checked_refresh(spark, frame(GOOD[:5]), schema) == {"min_rows": False, "no_lost_trips": True}
    assert not spark.catalog.tableExists(f"{schema}.trips")
    assert all(checked_refresh(spark, frame(GOOD), schema).values())
    before = _contents(spark, schema)
    assert before[1] == ["Row(pickup_zip=0, total_fare=3.0)", "Row(pickup_zip=1, total_fare=3.0)"]
    assert checked_refresh(spark, frame(GOOD[1:] * 2), schema) == {"min_rows": True, "no_lost_trips": False}
    assert checked_refresh(spark, frame([]), schema) == {"min_rows": False, "no_lost_trips": False}
    assert _contents(spark, schema) == before
    no_free_trips = {**CHECKS, "no_free_trips": lambda source, stored: source.where("fare_amount = 0").isEmpty()}
    assert not checked_refresh(spark, frame([*GOOD, (7, 0.0, 7)]), schema, checks=no_free_trips)["no_free_trips"]
    assert _contents(spark, schema) == before
    assert all(checked_refresh(spark, frame([*GOOD, (7, 5.0, 7), (7, 5.0, 7)]), schema, checks=no_free_trips).values())
    assert "Row(pickup_zip=7, total_fare=10.0)" in _contents(spark, schema)[1]


def test_tables_of_a_plain_refresh_are_left_alone(spark):
    schema = new_namespace(spark, "gate")
    refresh(spark, spark.createDataFrame(GOOD, TRIPS), schema)
    before = _contents(spark, schema)
    with pytest.raises(ValueError, match="does not belong to a set"):
        checked_refresh(spark, spark.createDataFrame([*GOOD, (7, 5.0, 7)], TRIPS), schema)
    assert _contents(spark, schema) == before
