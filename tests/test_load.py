"""The nightly load: four tables that change together, and a stop between any two writes."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tripflow.plans.catalog import new_namespace
from tripflow.plans.load import CLEAN_TRIPS, CLEAN_ZONES, REFUSED_FILES, REFUSED_TRIPS, load_clean, resent_by_format

TRIPS = ("trip_id BIGINT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, trip_distance DOUBLE, "
         "fare_amount DOUBLE, pickup_zip INT, dropoff_zip INT, ingested_at TIMESTAMP")
FILES = "path STRING, body STRING, landed_at TIMESTAMP"
T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)
TABLES = (CLEAN_TRIPS, REFUSED_TRIPS, REFUSED_FILES, CLEAN_ZONES)


def _trip(i, fare=1.0, zip_=10, hours=0, pickup=T0, dropoff=T0):
    return (i, pickup, dropoff, 1.0, fare, zip_, 2, T0 + timedelta(hours=hours))


# Made-up rows: the latest version of trip 2 lost its fare, and trips 3 to 5 lack other things.
LOG = [_trip(1), _trip(1), _trip(2, 5.0), _trip(2, None, hours=1), _trip(3, zip_=None), _trip(4, pickup=None),
       _trip(5, dropoff=T0 - timedelta(1)), _trip(6, -1.0, dropoff=None)]
# Made-up exports: one sent twice, the same text under another format, one that cannot be read.
ROW = '{"trip_id": 1, "fare_amount": 2.5, "pickup_zip": 10, "tpep_pickup_datetime": "2026-02-01T00:00:00Z"}'
LANDED = [("b.json", f"[{ROW}, {ROW}]", T0), ("a.json", f"[{ROW}, {ROW}]", T0 + timedelta(1)), ("c.csv", f"[{ROW}, {ROW}]", T0),
          ("d.json", "[", T0), ("e.txt", "x", T0)]


def _contents(spark, schema):
    return {name: sorted(map(repr, spark.read.table(f"{schema}.{name}").collect())) for name in TABLES}


def test_rows_and_files_are_sorted_out(spark):
    schema = new_namespace(spark, "load")
    got = load_clean(spark, spark.createDataFrame(LOG, TRIPS), spark.createDataFrame(LANDED, FILES), schema)
    assert sorted((r.source_path or "", r.trip_id, r.fare_amount) for r in got.collect()) == [
        ("", 1, 1.0), ("", 6, -1.0), ("b.json", 1, 2.5), ("b.json", 1, 2.5)]
    refused = spark.read.table(f"{schema}.{REFUSED_TRIPS}").where("source_path IS NULL").collect()
    assert {r.trip_id: r.reason for r in refused} == {2: "no_fare", 3: "no_pickup_zip", 4: "no_pickup_time", 5: "dropoff_before_pickup"}
    files = {r.path: r.reason for r in spark.read.table(f"{schema}.{REFUSED_FILES}").collect()}
    assert files.items() >= {"a.json": "resent", "d.json": "malformed", "e.txt": "unsupported_suffix"}.items()
    assert [tuple(r) for r in spark.read.table(f"{schema}.{CLEAN_ZONES}").collect()] == [(10, 5.0)]


def test_each_landing_file_is_read_twice(spark):
    reads, bodies = spark.sparkContext.accumulator(0), {path: body for path, body, _ in LANDED}

    @F.udf("string")
    def body(path):
        reads.add(1)
        return bodies[path]

    files = spark.createDataFrame(LANDED, FILES).withColumn("body", body("path"))
    load_clean(spark, spark.createDataFrame(LOG, TRIPS), files, new_namespace(spark, "load"))
    # Once to find re-sent files, and once to parse the others.
    assert 0 < reads.value <= 2 * len(LANDED)


def test_resent_files_have_an_earlier_one_of_the_same_format(spark):
    # Made-up files: bodies that are null or empty, one text in two formats, one file listed twice, files without a format or a path.
    rows = [("a.json", None, T0), ("b.json", None, T0 + timedelta(1)), ("c.csv", None, T0), ("d.json", "", T0), ("e.JSON", "", T0),
            ("f.csv", "x", T0), ("g.json", "x", T0), ("h.csv", "x", T0 + timedelta(1)), ("h.csv", "x", T0 + timedelta(1)),
            ("i.txt", "y", T0), ("j.txt", "y", T0), (None, "x", T0 - timedelta(1))]
    resent = resent_by_format(spark.createDataFrame(rows, FILES))
    assert sorted(r.path for r in resent.collect()) == ["b.json", "e.JSON", "h.csv", "h.csv"]


@pytest.mark.parametrize("stop", TABLES)
def test_a_stop_leaves_the_old_set(spark, stop):
    schema = new_namespace(spark, "load")
    old, new = spark.createDataFrame(LOG, TRIPS), spark.createDataFrame([*LOG, _trip(7, 70.0), _trip(8, None)], TRIPS)
    files, fewer = spark.createDataFrame(LANDED, FILES), spark.createDataFrame(LANDED[:1], FILES)
    load_clean(spark, old, files, schema)
    before = _contents(spark, schema)

    def stopping(table):
        if table == stop:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        load_clean(spark, new, fewer, schema, on_written=stopping)
    assert _contents(spark, schema) == before
    load_clean(spark, new, fewer, schema)
    after = _contents(spark, schema)
    assert all(after[name] != before[name] for name in TABLES)
    if stop == CLEAN_ZONES:  # the same load again
        load_clean(spark, new, fewer, schema)
        assert _contents(spark, schema) == after
