"""Runnable jobs over a data folder holding the project's Parquet tables.

Each job takes a Spark session and the folder that holds ``taxi_trips``,
``landing_files`` and ``zip_zones`` (one ``<name>.parquet`` each), and returns
its result as a DataFrame.  Jobs that store tables write them into a fresh
namespace of their own, under the shared work folder, and return what they
stored read back by name.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import aggregates as agg
from tripflow.operators.backfill import daily_zone_totals
from tripflow.operators.dedupe import resent_files
from tripflow.operators import demand, estimates, history, matching, percentiles, publication, quality, travel
from tripflow.operators.lookup import unlisted_pickup_zips as unlisted
from tripflow.operators.lookup import zone_totals_all_levels as all_levels
from tripflow.operators.lookup import zone_totals_by_borough as by_borough
from tripflow.operators.lookup import zone_totals_named as named
from tripflow.operators.versions import latest_versions, merge_latest
from tripflow.operators.versions import zone_totals_latest as totals_latest
from tripflow.plans.catalog import SESSION_CATALOG, namespace, new_namespace, qualified, register_source
from tripflow.plans.job import cli_preview, notebook_preview, run_job
from tripflow.plans.load import load_clean
from tripflow.plans.refresh import refresh
from tripflow.plans.tables import materialize, stored
from tripflow.session import ensure_checkpoint_dir
from tripflow.sources import landing
from tripflow.sources.tables import LANDING_FILES, TAXI_TRIPS, ZIP_ZONES, read_data_table, table_path


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_data_table(spark, data_dir, TAXI_TRIPS)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_data_table(spark, data_dir, LANDING_FILES)


def source_table(spark: SparkSession, data_dir: str) -> str:
    """Register the folder's trips as a catalog table; return its qualified name."""
    return register_source(spark, table_path(data_dir, TAXI_TRIPS), TAXI_TRIPS)


# ------------------------------------------------------------------ landing


def read_json_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the JSON exports with types inferred from the values."""
    return landing.read_json_exports(_files(spark, data_dir))


def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the CSV exports, every field as the text written."""
    return landing.read_csv_exports(_files(spark, data_dir))


def ingest_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file, the format its suffix selects, or none."""
    return landing.classify(_files(spark, data_dir))


def ingest_landing(spark: SparkSession, files: DataFrame, schema: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """Parse landing files once; store typed rows and quarantine refused files.

    The parse is kept while both outputs are written, so they come from one pass
    over the file bodies.  Returns the stored typed rows.
    """
    parsed = landing.parse_files(files).persist()
    materialize(landing.rejects_from_parsed(parsed), "landing_rejects", schema, catalog)
    rows = materialize(landing.rows_from_parsed(parsed), "landed_trips", schema, catalog)
    parsed.unpersist()
    return rows


def ingest_landing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows from every supported landing file, stored and read back."""
    ensure_checkpoint_dir(spark)
    schema = new_namespace(spark, "landing")
    return ingest_landing(spark, _files(spark, data_dir), schema)


def landing_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files the ingest refuses, with the reason."""
    return landing.rejected_files(_files(spark, data_dir))


def json_export_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level JSON key: records carrying it, and those with a non-null value."""
    return landing.json_key_counts(_files(spark, data_dir))


def landing_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone totals and row counts over source trips plus trips ingested from landing files."""
    columns = ["pickup_zip", "fare_amount"]
    both = _trips(spark, data_dir).select(*columns).unionByName(
        landing.trip_rows(_files(spark, data_dir)).select(*columns)
    )
    return agg.zone_totals_with_counts(both)


def resent_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files whose body repeats an earlier file, with that first file."""
    return resent_files(_files(spark, data_dir))


def landing_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file with trip rows: its newest pickup and the hours until it landed."""
    files = _files(spark, data_dir)
    return quality.landing_lag(landing.trip_rows(files), files)


def landing_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted landing file: its format, rows yielded and whether it yields any."""
    return landing.file_counts(_files(spark, data_dir))


# --------------------------------------------------------------- trip reports


def scan_trips_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole source by its qualified name, read while another namespace is current."""
    source = source_table(spark, data_dir)
    elsewhere = new_namespace(spark, "elsewhere")
    with namespace(spark, SESSION_CATALOG, elsewhere):
        return spark.read.table(source)


def select_trip_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.select_fare(_trips(spark, data_dir))


def zone_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total fare per pickup ZIP over all trips."""
    return agg.zone_totals(_trips(spark, data_dir))


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.row_count(_trips(spark, data_dir))


def check_min_row_count(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    return agg.check_row_count(_trips(spark, data_dir), more_than)


def source_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source must hold more than five rows."""
    return agg.check_row_count(spark.read.table(source_table(spark, data_dir)), 5)


def preview_trips_ordered(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return agg.preview(_trips(spark, data_dir), n, order_by=["trip_id", "ingested_at"])


def preview_zone_totals(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return agg.preview(agg.zone_totals(_trips(spark, data_dir)), n)


def zone_totals_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.zone_totals_cents(_trips(spark, data_dir))


def approx_distinct_pickup_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.approx_distinct(_trips(spark, data_dir), "pickup_zip", alias="n_zips")


def zone_totals_named(spark: SparkSession, data_dir: str) -> DataFrame:
    return named(_trips(spark, data_dir), read_data_table(spark, data_dir, ZIP_ZONES))


def unlisted_pickup_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted(_trips(spark, data_dir), read_data_table(spark, data_dir, ZIP_ZONES))


def zone_totals_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare totals per borough of the pickup ZIP; unlisted ZIPs under a null borough."""
    return by_borough(_trips(spark, data_dir), read_data_table(spark, data_dir, ZIP_ZONES))


def zone_totals_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and fare totals per ZIP, per borough and for the whole city in one table."""
    return all_levels(_trips(spark, data_dir), read_data_table(spark, data_dir, ZIP_ZONES))


def dropoff_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare totals per dropoff ZIP."""
    return agg.dropoff_zone_totals(_trips(spark, data_dir))


def zone_totals_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_latest(_trips(spark, data_dir))


def pickup_day_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare totals per UTC pickup day and pickup ZIP."""
    return quality.pickup_day_zone_totals(_trips(spark, data_dir))


def trip_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingest day, rows delivered and the counts of each kind of dirty row."""
    return quality.trip_quality_summary(_trips(spark, data_dir), read_data_table(spark, data_dir, ZIP_ZONES))


def backfill_daily_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_zone_totals(_trips(spark, data_dir))


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw log into a stored table keyed by trip_id; newest version wins."""
    schema = new_namespace(spark, "latest")
    log = _trips(spark, data_dir)
    target = qualified(SESSION_CATALOG, schema, "latest_trips")
    current = spark.read.table(target) if spark.catalog.tableExists(target) else log.limit(0)
    return materialize(merge_latest(current, log), "latest_trips", schema)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every trip with the span in which it was current."""
    return history.version_history(_trips(spark, data_dir))


def daily_fare_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup day's trips and fare total as known at the end of every later day."""
    return history.fare_restatements(_trips(spark, data_dir))


def peak_trips_underway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most trips underway at one moment and when that was first so."""
    return history.peak_underway(_trips(spark, data_dir))


HELD_BACK_FROM = datetime(2026, 3, 1, tzinfo=timezone.utc)


def fare_estimates(spark: SparkSession, data_dir: str, held_back_from: datetime = HELD_BACK_FROM) -> DataFrame:
    """Every trip's fare beside an estimate learned from the trips before ``held_back_from``."""
    return estimates.fare_estimates(latest_versions(_trips(spark, data_dir)), held_back_from)


def hourly_demand_forecast(spark: SparkSession, data_dir: str, start: datetime = HELD_BACK_FROM) -> DataFrame:
    """Trips expected in each ZIP in each hour of the week from ``start`` on, from what was known by then."""
    return demand.demand_forecast(_trips(spark, data_dir), read_data_table(spark, data_dir, ZIP_ZONES), start)


def public_trip_release(spark: SparkSession, data_dir: str, k: int = publication.SMALLEST_GROUP) -> DataFrame:
    """Trip counts and fare totals of groups of at least ``k`` trips, at the finest detail that has such groups."""
    return publication.public_groups(latest_versions(_trips(spark, data_dir)), k)


def zip_travel_times(spark: SparkSession, data_dir: str, min_trips: int = 3) -> DataFrame:
    """Travel time between any two ZIPs that past trips connect, directly or by way of others."""
    ensure_checkpoint_dir(spark)
    trips, zips = latest_versions(_trips(spark, data_dir)), read_data_table(spark, data_dir, ZIP_ZONES)
    return travel.travel_times(travel.direct_times(trips, zips, min_trips))


def match_landing_trips(spark: SparkSession, data_dir: str, within_minutes: int = matching.WITHIN_MINUTES) -> DataFrame:
    """Every trip of the landing exports with the source trip that it most likely repeats."""
    return matching.match_trips(landing.trip_rows(_files(spark, data_dir)), latest_versions(_trips(spark, data_dir)), within_minutes)


DATE_RANGES = ((date(2026, 1, 1), date(2026, 3, 31)), (date(2026, 1, 20), date(2026, 2, 10)), (date(2026, 2, 14), date(2026, 2, 14)))


def fare_percentiles_any_range(spark: SparkSession, data_dir: str, ranges: Iterable[tuple[date, date]] = DATE_RANGES) -> DataFrame:
    """Store fare sketches per day and ZIP, then answer ranges of days from these alone."""
    schema = new_namespace(spark, "fares")
    sketches = percentiles.daily_fare_sketches(latest_versions(_trips(spark, data_dir)))
    return percentiles.fare_percentiles(materialize(sketches, "daily_fare_sketches", schema), ranges)


# ------------------------------------------------------------ stored tables


def load_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly load: clean trips of the log and the landing exports, with refusals and fare totals stored beside them."""
    ensure_checkpoint_dir(spark)
    return load_clean(spark, _trips(spark, data_dir), _files(spark, data_dir), new_namespace(spark, "load"))


def materialize_trips_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the source in a target namespace and read it back."""
    schema = new_namespace(spark, "copy")
    return materialize(spark.read.table(source_table(spark, data_dir)), "trips", schema)


def materialize_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the copy, then the zone totals computed from the stored copy."""
    schema = new_namespace(spark, "zones")
    materialize(spark.read.table(source_table(spark, data_dir)), "trips", schema)
    return materialize(agg.zone_totals(stored(spark, "trips", schema)), "zones", schema)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled refresh into a target namespace; returns the stored zones."""
    schema = new_namespace(spark, "dev")
    return refresh(spark, source_table(spark, data_dir), schema)


def cli_trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command-line entry point with its two flags; five source rows."""
    source = source_table(spark, data_dir)
    schema = new_namespace(spark, "dev")
    with namespace(spark, SESSION_CATALOG, schema):
        return cli_preview(spark, ["--catalog", SESSION_CATALOG, "--schema", schema, "--source", source])


def notebook_trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook task with its job parameters; ten source rows."""
    source = source_table(spark, data_dir)
    schema = new_namespace(spark, "dev")
    with namespace(spark, SESSION_CATALOG, schema):
        return notebook_preview(spark, {"catalog": SESSION_CATALOG, "schema": schema}, source)


def sample_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily job; returns the stored zones it leaves behind."""
    schema = new_namespace(spark, "dev")
    return run_job(spark, SESSION_CATALOG, schema, source_table(spark, data_dir), show=lambda df, n: df.collect())
