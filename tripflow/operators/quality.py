"""Trip reports by day: fare totals per pickup day, and a data-quality summary.

Both are grouped aggregates with a partial aggregate before the shuffle.
The quality summary flags unlisted ZIPs with a left join to the ZIP lookup
after counting per day and ZIP; the planner broadcasts the lookup only when
its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.backfill import utc_date

# Reference SQL over ``taxi_trips`` and ``zip_zones``, used to test the plans.
PICKUP_DAY_ZONE_TOTALS_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(tpep_pickup_datetime) // 86400000000 AS INTEGER) AS pickup_date,
       pickup_zip, COUNT(*) AS n_trips, SUM(fare_amount) AS total_fare
FROM taxi_trips GROUP BY ALL
"""
TRIP_QUALITY_SUMMARY_SQL = """
SELECT DATE '1970-01-01' + CAST(epoch_us(t.ingested_at) // 86400000000 AS INTEGER) AS ingest_date,
       COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE fare_amount IS NULL) AS n_null_fare,
       COUNT(*) FILTER (WHERE fare_amount <= 0 OR fare_amount > 500) AS n_bad_fare,
       COUNT(*) FILTER (WHERE trip_distance <= 0 OR trip_distance > 200) AS n_bad_distance,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS n_dropoff_before_pickup,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime - tpep_pickup_datetime > INTERVAL 6 HOUR) AS n_long_trips,
       COUNT(*) FILTER (WHERE t.pickup_zip IS NOT NULL AND z.zip IS NULL) AS n_unlisted_pickup_zip
FROM taxi_trips t LEFT JOIN zip_zones z ON t.pickup_zip = z.zip
GROUP BY 1
"""

MAX_FARE = 500.0
MAX_DISTANCE = 200.0
MAX_HOURS = 6


def pickup_day_zone_totals(trips: DataFrame) -> DataFrame:
    """``(pickup_date, pickup_zip, n_trips, total_fare)`` per UTC pickup day and pickup ZIP."""
    return (
        trips.select(utc_date(F.col("tpep_pickup_datetime")).alias("pickup_date"), "pickup_zip", "fare_amount")
        .groupBy("pickup_date", "pickup_zip")
        .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("fare_amount").alias("total_fare"))
    )


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def trip_quality_summary(
    trips: DataFrame,
    zip_zones: DataFrame,
    max_fare: float = MAX_FARE,
    max_distance: float = MAX_DISTANCE,
    max_hours: int = MAX_HOURS,
) -> DataFrame:
    """Per UTC ingest day: rows delivered and how many carry each kind of dirt.

    The counts are taken per (ingest day, pickup ZIP) first, so the lookup join
    sees one row per day and ZIP rather than one per trip, and a hot ZIP never
    fills one join partition; a second aggregate rolls the counts up to days.
    """
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    too_long = (F.unix_micros(dropoff) - F.unix_micros(pickup)) > F.lit(max_hours * 3_600_000_000)
    counts = {
        "n_rows": F.count(F.lit(1)),
        "n_null_fare": _count_if(fare.isNull()),
        "n_bad_fare": _count_if((fare <= 0) | (fare > max_fare)),
        "n_bad_distance": _count_if((dist <= 0) | (dist > max_distance)),
        "n_dropoff_before_pickup": _count_if(dropoff < pickup),
        "n_long_trips": _count_if(too_long),
    }
    per_zip = trips.groupBy(utc_date(F.col("ingested_at")).alias("ingest_date"), "pickup_zip").agg(
        *[c.alias(name) for name, c in counts.items()]
    )
    known = zip_zones.select(F.col("zip"), F.lit(True).alias("listed"))
    flagged = per_zip.join(known, per_zip["pickup_zip"] == known["zip"], "left")
    unlisted = F.when(F.col("pickup_zip").isNotNull() & F.col("listed").isNull(), F.col("n_rows")).otherwise(0)
    return flagged.groupBy("ingest_date").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.sum(unlisted).alias("n_unlisted_pickup_zip"),
    )


def landing_lag(trip_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing file that yields trip rows, how long after its newest pickup it landed.

    ``trip_rows`` are typed rows with ``source_path`` (as the landing ingest
    yields them) and ``files`` the landing table.  Columns: ``path``,
    ``landed_at``, ``n_rows``, ``latest_pickup`` (null when no pickup time
    parses) and ``lag_hours``, fractional hours from ``latest_pickup`` to
    ``landed_at`` (negative when a pickup lies after the landing time).

    All rows of a file sit in one task, so the partial aggregate leaves one row
    per file before the shuffle; the join then pairs one row per file on each
    side and reads only ``path`` and ``landed_at`` from the landing table.
    """
    per_file = trip_rows.groupBy(F.col("source_path").alias("path")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("tpep_pickup_datetime").alias("latest_pickup")
    )
    landed = files.select("path", "landed_at")
    micros = F.unix_micros("landed_at") - F.unix_micros("latest_pickup")
    return per_file.join(landed, "path").select(
        "path",
        "landed_at",
        "n_rows",
        "latest_pickup",
        (micros / F.lit(3_600_000_000.0)).alias("lag_hours"),
    )
