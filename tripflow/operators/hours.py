"""Totals per UTC pickup hour, kept in parts that add up exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.aggregates import cents

# Reference SQL over ``taxi_trips``: what became final in time, and what came 24 hours or more after its hour.
FINAL_HOURLY_TOTALS_SQL = """
WITH t AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS pickup_hour, CAST(fare_amount AS DECIMAL(18,2)) AS fare,
         coalesce(ingested_at >= date_trunc('hour', tpep_pickup_datetime) + INTERVAL 25 HOUR, true) AS late
  FROM taxi_trips)
SELECT pickup_hour, COUNT(*) FILTER (NOT late) AS n_rows, SUM(fare) FILTER (NOT late) AS total_fare,
       COUNT(*) FILTER (late) AS n_late_rows, SUM(fare) FILTER (late) AS late_fare
FROM t GROUP BY pickup_hour
"""


def pickup_hour() -> Column:
    """The start of a trip's UTC pickup hour."""
    hour = 3_600_000_000
    return F.timestamp_micros((F.floor(F.unix_micros("tpep_pickup_datetime") / F.lit(hour)) * hour).cast("long"))


def hour_sums(trips: DataFrame) -> DataFrame:
    """Rows and exact fare total per ``pickup_hour`` of some trips."""
    return trips.groupBy(pickup_hour().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(cents(F.col("fare_amount"))).alias("total_fare"))


def hour_totals(sums: DataFrame) -> DataFrame:
    """Add up the sums of several batches."""
    return sums.groupBy("pickup_hour").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_fare").cast("decimal(28,2)").alias("total_fare"))


def with_late_rows(totals: DataFrame, late: DataFrame) -> DataFrame:
    """The final hours beside what came too late for them; an hour may have only one of the two."""
    late = hour_sums(late).select("pickup_hour", F.col("n_rows").alias("n_late_rows"), F.col("total_fare").alias("late_fare"))
    both = totals.unionByName(late, allowMissingColumns=True).groupBy("pickup_hour")
    return both.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"), F.max("total_fare").alias("total_fare"),
                    F.coalesce(F.sum("n_late_rows"), F.lit(0)).alias("n_late_rows"), F.max("late_fare").alias("late_fare"))
