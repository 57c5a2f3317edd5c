"""Namespaces, safe table replacement, and the refresh pipeline on small inputs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal
from tripflow import TRIP_COLUMNS
from tripflow.operators.aggregates import zone_totals
from tripflow.plans import catalog, refresh as pipeline, tables
from tripflow.plans.job import cli_preview, parse_flags, run_job

TRIPS_SCHEMA = (
    "trip_id BIGINT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, trip_distance DOUBLE, "
    "fare_amount DOUBLE, pickup_zip INT, dropoff_zip INT, ingested_at TIMESTAMP"
)
T0 = datetime(2026, 2, 1, tzinfo=timezone.utc)
CUT = datetime(2026, 2, 15, tzinfo=timezone.utc)


def _trip(i, zip_, fare, days):
    return (i, T0, T0, 1.0, fare, zip_, 1, T0 + timedelta(days=days))


OLD_ROWS = [_trip(1, 10, 5.0, 1), _trip(1, 10, 5.0, 1), _trip(2, None, 2.0, 2), _trip(3, 11, None, 3)]
NEW_ROWS = [_trip(4, 12, 7.5, 20), _trip(1, 10, 6.0, 21), _trip(5, None, None, 22)]


@pytest.fixture
def source(spark):
    df = spark.createDataFrame(OLD_ROWS + NEW_ROWS, TRIPS_SCHEMA)
    schema = catalog.new_namespace(spark, "src")
    return tables.materialize(df, "taxi_trips", schema), f"spark_catalog.{schema}.taxi_trips"


def _zones(df):
    return {r.pickup_zip: r.total_fare for r in df.collect()}


def test_names_are_validated(spark):
    for bad in ["dev-1", "a b", "x`y", "", "dev;drop"]:
        with pytest.raises(ValueError):
            catalog.validate_name(bad)
    assert catalog.validate_name("prod_2") == "prod_2"


def test_namespace_is_restored_after_error(spark):
    schema = catalog.new_namespace(spark, "ns")
    before = (spark.catalog.currentCatalog(), spark.catalog.currentDatabase())
    with pytest.raises(RuntimeError):
        with catalog.namespace(spark, "spark_catalog", schema):
            assert spark.catalog.currentDatabase() == schema
            raise RuntimeError("boom")
    assert (spark.catalog.currentCatalog(), spark.catalog.currentDatabase()) == before


def test_failed_write_keeps_previous_version(spark):
    schema = catalog.new_namespace(spark, "safe")
    tables.materialize(spark.range(3), "t", schema)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error("write fails")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        tables.materialize(broken, "t", schema)
    assert sorted(r.id for r in tables.stored(spark, "t", schema).collect()) == [0, 1, 2]


def test_rewrite_replaces_not_appends(spark):
    schema = catalog.new_namespace(spark, "again")
    for _ in range(3):
        tables.materialize(spark.range(4), "t", schema)
    assert tables.stored(spark, "t", schema).count() == 4


def test_full_refresh_and_rerun(spark, source):
    _, name = source
    dev = catalog.new_namespace(spark, "dev")
    for _ in range(2):
        zones = _zones(pipeline.refresh(spark, name, dev))
    assert zones == {10: 16.0, None: 2.0, 11: None, 12: 7.5}
    assert tables.stored(spark, "trips", dev).count() == 7
    assert tables.stored(spark, "trips", dev).columns == list(TRIP_COLUMNS)


def test_selective_refresh(spark, source):
    src, name = source
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev)
    old_zones = _zones(tables.stored(spark, "zones", dev))
    pipeline.refresh(spark, name, dev, only=["trips"])
    assert _zones(tables.stored(spark, "zones", dev)) == old_zones
    assert tables.stored(spark, "trips", dev).count() == 7
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev, only=["zones"])
    assert _zones(tables.stored(spark, "zones", dev)) == {10: 16.0, None: 2.0, 11: None, 12: 7.5}


def test_unknown_table_rejected_before_any_write(spark, source):
    src, name = source
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev)
    for selection in (["trips", "zone"], ["Trips"], [" zones"]):
        with pytest.raises(ValueError, match="zone|Trips"):
            pipeline.refresh(spark, name, dev, only=selection)
    assert tables.stored(spark, "trips", dev).count() == 4


def test_namespaces_are_isolated(spark, source):
    src, name = source
    dev, prod = catalog.new_namespace(spark, "dev"), catalog.new_namespace(spark, "prod")
    for schema in (dev, prod):
        pipeline.refresh(spark, pipeline.as_of(src, CUT), schema)
    pipeline.refresh(spark, name, dev)
    assert tables.stored(spark, "trips", dev).count() == 7
    assert tables.stored(spark, "trips", prod).count() == 4
    with catalog.namespace(spark, "spark_catalog", prod):
        assert spark.read.table("trips").count() == 4


def test_incremental_equals_full(spark, source):
    src, name = source
    dev, full = catalog.new_namespace(spark, "dev"), catalog.new_namespace(spark, "full")
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev)
    got = _zones(pipeline.incremental_refresh(spark, name, dev))
    assert got == _zones(pipeline.refresh(spark, name, full))
    assert tables.stored(spark, "trips", dev).count() == 7
    assert pipeline.high_water(spark, dev) == (T0 + timedelta(days=22)).replace(tzinfo=None)
    assert _zones(pipeline.incremental_refresh(spark, name, dev)) == got


def test_incremental_takes_rows_without_ingest_time_once(spark):
    rows = OLD_ROWS + [(9, T0, T0, 1.0, 4.0, 13, 1, None)]
    name = tables.materialize(spark.createDataFrame(rows, TRIPS_SCHEMA), "taxi_trips", catalog.new_namespace(spark, "src"))
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, name, dev)
    for _ in range(2):
        zones = _zones(pipeline.incremental_refresh(spark, name, dev))
    assert zones == {10: 10.0, None: 2.0, 11: None, 13: 4.0}
    assert tables.stored(spark, "trips", dev).count() == 5


def test_incremental_rerun_after_stop_does_not_double(spark, source):
    src, name = source
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev)
    mark = tables.stored(spark, "_zone_loads", dev).select(F.unix_micros(F.max("high_water"))).first()[0]
    new_rows = spark.read.table(name).where(F.col("ingested_at") >= F.lit(CUT))
    tables.append_partition(new_rows, "trips", dev, "_load_id", f"after_{mark}")
    zones = _zones(pipeline.incremental_refresh(spark, name, dev))
    assert tables.stored(spark, "trips", dev).count() == 7
    assert zones == {10: 16.0, None: 2.0, 11: None, 12: 7.5}


def test_restart_after_failure(spark, source):
    src, name = source
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev)

    def stop(table):
        if table == "trips":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        pipeline.refresh(spark, name, dev, on_written=stop)
    assert tables.stored(spark, "zones", dev).count() == 3
    assert _zones(pipeline.refresh(spark, name, dev))[12] == 7.5
    assert tables.stored(spark, "trips", dev).count() == 7


def test_cli_flags(spark, source):
    _, name = source
    with pytest.raises(ValueError):
        parse_flags(["--catalog", "spark_catalog"])
    with pytest.raises(ValueError):
        parse_flags(["--catalog", "spark_catalog", "--schema", "bad-name"])
    dev = catalog.new_namespace(spark, "dev")
    with catalog.namespace(spark, "spark_catalog", "default"):
        rows = cli_preview(spark, ["--catalog", "spark_catalog", "--schema", dev, "--source", name]).collect()
        assert spark.catalog.currentDatabase() == dev
    assert len(rows) == 5


def test_job_skips_later_tasks_when_notebook_fails(spark, source):
    _, name = source
    dev = catalog.new_namespace(spark, "dev")
    with pytest.raises(Exception):
        run_job(spark, "spark_catalog", dev, source="spark_catalog.missing_schema.taxi_trips")
    assert not spark.catalog.tableExists(f"spark_catalog.{dev}.zones")
    seen = []
    zones = run_job(spark, "spark_catalog", dev, source=name, show=lambda df, n: seen.append(len(df.collect())))
    assert seen == [7, 5] and zones.count() == 4


def test_new_rows_bound_reaches_the_scan(spark, sf001):
    from tripflow.sources.tables import TAXI_TRIPS, read_data_table

    trips = read_data_table(spark, sf001, TAXI_TRIPS)
    mark = trips.select(F.unix_micros(F.max("ingested_at"))).first()[0] - 86_400_000_000
    plan = pipeline.rows_after(trips, mark)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(ingested_at," in plan
    assert pipeline.rows_after(trips, None).count() == trips.count()


def _check_against_full(spark, name, dev):
    got = _zones(pipeline.incremental_refresh(spark, name, dev))
    assert got == _zones(pipeline.refresh(spark, name, catalog.new_namespace(spark, "full")))
    assert tables.stored(spark, "trips", dev).count() == spark.read.table(name).count()
    assert pipeline.zones_audit(spark, dev).count() == 0


def test_incremental_after_a_stop_before_the_zones_are_written(spark, source, monkeypatch):
    src, name = source
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev)
    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "_store_zones", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            pipeline.incremental_refresh(spark, name, dev)
    _check_against_full(spark, name, dev)


def test_incremental_after_a_selective_or_stopped_refresh(spark, source):
    src, name = source
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev)
    pipeline.refresh(spark, name, dev, only=["trips"])
    assert {r.pickup_zip for r in pipeline.zones_audit(spark, dev).collect()} == {10, 12}
    _check_against_full(spark, name, dev)


def test_incremental_matches_columns_by_name_and_takes_late_ties(spark, source):
    src, _ = source
    dev, own = catalog.new_namespace(spark, "dev"), catalog.new_namespace(spark, "src")
    pipeline.refresh(spark, src, dev)
    last = src.orderBy(F.desc("ingested_at")).limit(1)
    for fare in (100.0, 50.0):
        late = last.withColumn("fare_amount", F.lit(fare))
        src = src.unionByName(late).unionByName(late).select(*reversed(src.columns))
        tables.materialize(src, "taxi_trips", own)
        _check_against_full(spark, f"spark_catalog.{own}.taxi_trips", dev)


def test_added_table_is_refreshed_selected_and_kept_after_a_failure(spark, source):
    src, name = source
    dev = catalog.new_namespace(spark, "dev")
    count = {"zone_count": lambda s: s.read.table("zones").agg(F.count("*").alias("n"))}
    n = lambda: tables.stored(spark, "zone_count", dev).first().n
    pipeline.refresh(spark, pipeline.as_of(src, CUT), dev, added=count)
    assert n() == 3
    pipeline.refresh(spark, name, dev)
    assert n() == 3
    broken = {"zone_count": lambda s: s.range(1).select(F.raise_error(F.lit("write fails")).cast("long").alias("n"))}
    with pytest.raises(Exception, match="write fails"):
        pipeline.refresh(spark, name, dev, only=["zone_count"], added=broken)
    assert n() == 3
    pipeline.refresh(spark, name, dev, only=["zone_count"], added=count)
    assert n() == 4
    with pytest.raises(ValueError):
        pipeline.refresh(spark, name, dev, added={"trips": count["zone_count"]})


def test_daily_replacement_keeps_two_copies(spark):
    schema = catalog.new_namespace(spark, "days")
    for day in range(5):
        tables.materialize(spark.range(day), "t", schema)
    kept = [t.tableName for t in spark.sql(f"SHOW TABLES IN {schema}").collect()]
    assert sorted(kept) == ["t", "t__va", "t__vb"] and tables.stored(spark, "t", schema).count() == 4


def test_job_refreshes_even_when_the_preview_fails(spark, source):
    _, name = source
    dev = catalog.new_namespace(spark, "dev")

    def show(df, n):
        if n == 5:
            raise RuntimeError("preview fails")

    with pytest.raises(RuntimeError, match="preview fails"):
        run_job(spark, "spark_catalog", dev, source=name, show=show)
    assert tables.stored(spark, "zones", dev).count() == 4


def test_incremental_refresh_with_changed_columns(spark, source):
    """The new source has a column more, one less, a wider one, and another order."""
    src, _ = source
    dev = catalog.new_namespace(spark, "dev")
    pipeline.refresh(spark, pipeline.as_of(src, CUT).drop("dropoff_zip"), dev)
    new = src.where(F.col("ingested_at") >= F.lit(CUT))
    changed = new.drop("trip_distance").withColumn("pickup_zip", F.col("pickup_zip").cast("bigint"))
    changed = changed.select(*reversed(changed.columns))
    zones = _zones(pipeline.incremental_refresh(spark, changed, dev))
    stored = tables.stored(spark, "trips", dev)
    assert dict(stored.dtypes) == dict(src.dtypes) | {"pickup_zip": "bigint"}
    old = pipeline.as_of(src, CUT).withColumn("dropoff_zip", F.lit(None).cast("int"))
    expected = old.unionByName(new.withColumn("trip_distance", F.lit(None).cast("double"))).select(*stored.columns)
    assert_rows_equal([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()])
    assert zones == _zones(zone_totals(src))
    # The same again changes nothing, and a type that would damage values is refused before any write.
    assert _zones(pipeline.incremental_refresh(spark, changed, dev)) == zones
    write = tables.last_write(spark, "trips", dev)
    for kind in ("boolean", "string"):
        with pytest.raises(ValueError, match="fare_amount"):
            pipeline.incremental_refresh(spark, src.withColumn("fare_amount", F.lit(None).cast(kind)), dev)
    assert tables.last_write(spark, "trips", dev) == write
    assert tables.stored(spark, "trips", dev).count() == 7
    # A full refresh takes exactly the new source's columns.
    pipeline.refresh(spark, changed, dev)
    assert tables.stored(spark, "trips", dev).columns == changed.columns
