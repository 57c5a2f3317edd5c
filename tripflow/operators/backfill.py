"""Backfill of daily refreshes: what each day's refresh would have stored.

For every UTC day ``D`` from the first to the last ingest date, and every
pickup ZIP seen in rows ingested before the end of ``D``, the total fare over
those rows.  The plan never re-reads the trips per day: it sums each
(ingest day, ZIP) once, takes a running sum per ZIP, and repeats each running
total over the following days that bring the ZIP no new rows.  After the first
aggregate a ZIP holds at most one row per day, so a hot ZIP costs no more than
any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


# Reference SQL over ``taxi_trips``, used to test the plan: one row per day and
# ZIP seen by then, summing every row ingested up to the end of that day.
DAILY_ZONE_TOTALS_SQL = """
WITH t AS (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ingested_at) // 86400000000 AS INTEGER) AS day,
         pickup_zip, fare_amount
  FROM taxi_trips),
days AS (
  SELECT CAST(d AS DATE) AS refresh_date
  FROM generate_series((SELECT MIN(day) FROM t), (SELECT MAX(day) FROM t), INTERVAL 1 DAY) g(d)),
firsts AS (SELECT pickup_zip, MIN(day) AS first_day FROM t GROUP BY pickup_zip)
SELECT d.refresh_date, f.pickup_zip,
       (SELECT SUM(fare_amount) FROM t
        WHERE t.day <= d.refresh_date AND t.pickup_zip IS NOT DISTINCT FROM f.pickup_zip) AS total_fare
FROM days d JOIN firsts f ON f.first_day <= d.refresh_date
"""


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def daily_zone_totals(trips: DataFrame, ts: str = "ingested_at") -> DataFrame:
    """``(refresh_date, pickup_zip, total_fare)``: cumulative zone totals as of each day's end.

    One window per ZIP over its daily sums gives the running total at each
    day with new rows, and ``lead`` the next such day; each running total is
    then repeated for the days up to that next day (or to the last day of the
    log).  Rows without an ingest time belong to no day and are left out.
    """
    day = utc_date(F.col(ts))
    daily = (
        trips.where(F.col(ts).isNotNull())
        .select(day.alias("day"), "pickup_zip", "fare_amount")
        .groupBy("pickup_zip", "day")
        .agg(F.sum("fare_amount").alias("fare"), F.count("fare_amount").alias("n_fares"))
    )
    last_day = trips.select(F.max(day)).scalar()
    by_day = Window.partitionBy("pickup_zip").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        "pickup_zip",
        "day",
        F.when(F.sum("n_fares").over(upto) > 0, F.sum("fare").over(upto)).alias("total_fare"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day).alias("until"),
    )
    return running.select(
        F.explode(F.sequence("day", "until")).alias("refresh_date"), "pickup_zip", "total_fare"
    )
