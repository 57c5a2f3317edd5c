"""The nightly load: source log and landing exports into one clean trips table.

Rows that cannot be used and files that cannot be read are stored with the
reason, and fare totals come from the clean rows.  The four tables change
together (see ``release``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.aggregates import zone_totals
from tripflow.operators.dedupe import resent_files
from tripflow.operators.versions import latest_versions
from tripflow.plans.catalog import SESSION_CATALOG
from tripflow.plans.release import release
from tripflow.sources import landing

CLEAN_TRIPS, REFUSED_TRIPS, REFUSED_FILES, CLEAN_ZONES = "clean_trips", "refused_trips", "refused_files", "clean_zones"
RESENT = "resent"
COLUMNS = ("source_path", "trip_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", "fare_amount",
           "pickup_zip", "dropoff_zip")


def refusal() -> Column:
    """Why a trip row cannot be used, or null for a clean one.  Zero and negative fares and unlisted ZIPs are clean."""
    pickup = F.col("tpep_pickup_datetime")
    return (F.when(pickup.isNull(), "no_pickup_time")
            .when(F.col("pickup_zip").isNull(), "no_pickup_zip")
            .when(F.col("fare_amount").isNull(), "no_fare")
            .when(F.col("tpep_dropoff_datetime") < pickup, "dropoff_before_pickup"))


def resent_by_format(files: DataFrame) -> DataFrame:
    """``path`` of the files that repeat an earlier file of the same format."""
    fmt = landing.file_format(F.col("path"))
    return resent_files(files.where(fmt.isNotNull()), kind=fmt).select("path")


def load_clean(
    spark: SparkSession,
    log: DataFrame,
    files: DataFrame,
    schema: str,
    catalog: str = SESSION_CATALOG,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load the latest version of every trip of ``log`` and the trips of all landing ``files``; return the clean trips.

    A trip whose latest version is refused is not replaced by an older one, and
    landing rows are all kept, since their ids match nothing.  Of files of one
    format with equal contents only the first is loaded.  Running the load again
    gives the same tables.
    """
    resent = resent_by_format(files).persist()
    # Once they are counted, Spark knows how few re-sent files there are, and need not shuffle all bodies to leave these out.
    resent.count()
    parsed = landing.parse_files(files, left_out=resent).persist()
    landed = landing.rows_from_parsed(parsed)
    incoming = latest_versions(log).withColumn("source_path", F.lit(None).cast("string")).select(*COLUMNS).unionByName(
        landed.select(*COLUMNS)).withColumn("reason", refusal())
    # Kept while the clean and the refused rows are written, so that both come from one merge and one parse.
    incoming = incoming.persist()
    refused_files = landing.rejects_from_parsed(parsed).unionByName(resent.withColumn("reason", F.lit(RESENT)))
    try:
        release(spark, {
            CLEAN_TRIPS: incoming.where("reason IS NULL").drop("reason"),
            REFUSED_TRIPS: incoming.where("reason IS NOT NULL"),
            REFUSED_FILES: refused_files,
            CLEAN_ZONES: lambda written: zone_totals(written(CLEAN_TRIPS)),
        }, "clean_load", schema, catalog, on_written)
    finally:
        for kept in (incoming, parsed, resent):
            kept.unpersist()
    return spark.read.table(f"`{catalog}`.`{schema}`.`{CLEAN_TRIPS}`")
