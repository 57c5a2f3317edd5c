"""How many trips will start in each ZIP in each hour of the coming week."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.versions import latest_versions

_HOUR = 3_600_000_000
HOURS = 168
#: Weeks of history to learn from.
WEEKS = 8
#: A ZIP's own count in an hour of the week weighs as much as the general pattern after so many weeks.
_PATTERN_WEEKS = 8


def demand_forecast(trips: DataFrame, zips: DataFrame, start: datetime) -> DataFrame:
    """``pickup_zip``, ``pickup_hour`` and ``expected_trips`` for every known ZIP and each of the 168 hours from ``start`` on.

    Only rows ingested before ``start`` count, each trip in its latest version
    among them.  The general pattern is the ZIP's share of all trips times the
    trips of that hour of the week; the ZIP's own counts in that hour of the week
    correct it, the more so the longer the history.  Without earlier trips 0 is
    expected.
    """
    first_micros = F.unix_micros(F.lit(start))
    age = F.floor((F.unix_micros("tpep_pickup_datetime") - first_micros) / F.lit(_HOUR))
    known = zips.select(F.col("zip").alias("pickup_zip")).distinct()
    past = latest_versions(trips.where(F.col("ingested_at") < F.lit(start)).select(
        "trip_id", "ingested_at", "tpep_pickup_datetime", "pickup_zip"))
    hours = past.select("pickup_zip", age.alias("age")).where(F.col("age").between(-HOURS * WEEKS, -1)).groupBy(
        "pickup_zip", "age").agg(F.count(F.lit(1)).alias("n")).join(known, "pickup_zip", "left_semi")
    counts = hours.groupBy("pickup_zip", F.pmod("age", F.lit(HOURS)).alias("hour")).agg(
        F.sum("n").alias("own"), F.min("age").alias("oldest"))
    # One row for each hour of the week, so 168 at most.
    by_hour = counts.groupBy("hour").agg(F.sum("own").alias("in_hour"), F.min("oldest").alias("oldest"))
    all_hours = Window.partitionBy(F.lit(0))
    by_hour = by_hour.select("hour", "in_hour", F.sum("in_hour").over(all_hours).alias("in_all"),
                             (-F.min("oldest").over(all_hours) / HOURS).alias("weeks"))
    grid = known.withColumn("hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOURS - 1).cast("long"))))
    filled = grid.join(counts.drop("oldest"), ["pickup_zip", "hour"], "left").join(F.broadcast(by_hour), "hour", "left")
    own = F.coalesce("own", F.lit(0))
    in_zip = F.sum(own).over(Window.partitionBy("pickup_zip"))
    # Less than a week of history counts as one week.
    weeks = F.greatest("weeks", F.lit(1.0))
    pattern = in_zip * F.col("in_hour") / F.col("in_all") / weeks
    expected = (own + _PATTERN_WEEKS * pattern) / (weeks + _PATTERN_WEEKS)
    return filled.select("pickup_zip", F.timestamp_micros(first_micros + F.col("hour") * _HOUR).alias("pickup_hour"),
                         F.coalesce(expected.cast("double"), F.lit(0.0)).alias("expected_trips"))
