"""Trips over time: every version, restated daily totals, and how many trips run at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.backfill import utc_date
from tripflow.operators.versions import latest_versions


def version_history(trips: DataFrame) -> DataFrame:
    """Every version of every trip with the span in which it was the current one.

    A version is a distinct ingest time of a trip.  ``valid_from`` is that time
    and ``valid_to`` the next version's, null for the latest, so the trips as
    known at any instant are the rows whose span holds it.
    """
    versions = trips.dropDuplicates(["trip_id", "ingested_at"])
    following = F.lead("ingested_at").over(Window.partitionBy("trip_id").orderBy("ingested_at"))
    return versions.withColumn("valid_to", following).withColumnRenamed("ingested_at", "valid_from").select(
        *("valid_from" if c == "ingested_at" else c for c in trips.columns if c != "ingested_at"), "valid_from", "valid_to")


def fare_restatements(trips: DataFrame) -> DataFrame:
    """How each pickup day's trips and fare total looked at the end of every later day.

    A version counts from the day it arrived until the day before its successor's.
    Those steps are summed per pickup day and day of change first, so the running
    totals see one row per pair of days, however many trips there are.
    """
    day = lambda c: utc_date(F.col(c))
    rows = version_history(trips).select(
        day("tpep_pickup_datetime").alias("pickup_date"), F.col("fare_amount").cast("decimal(18,2)").alias("fare"),
        day("valid_from").alias("first"), day("valid_to").alias("until")).where("pickup_date is not null")
    current = rows.withColumn("first", F.greatest("first", "pickup_date")).where("until is null or until > first")
    step = lambda at, sign: F.struct(F.col(at).alias("as_of_date"), F.lit(sign).alias("sign"))
    steps = current.select("pickup_date", "fare", F.inline(F.array(step("first", 1), step("until", -1)))).where("as_of_date is not null")
    changes = steps.groupBy("pickup_date", "as_of_date").agg(
        F.sum("sign").alias("trips"), F.sum(F.when(F.col("fare").isNotNull(), F.col("sign"))).alias("fares"),
        F.sum(F.when(F.col("sign") > 0, F.col("fare")).otherwise(-F.col("fare"))).alias("amount"))
    last = F.lit(trips.agg(F.max(day("ingested_at"))).first()[0]).cast("date")
    days = rows.select("pickup_date").distinct().where(F.col("pickup_date") <= last).select(
        "pickup_date", F.explode(F.sequence("pickup_date", last)).alias("as_of_date"))
    so_far = Window.partitionBy("pickup_date").orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    known = days.join(changes, ["pickup_date", "as_of_date"], "left").select(
        "pickup_date", "as_of_date", total("trips").alias("n_trips"),
        F.when(total("fares") > 0, F.sum("amount").over(so_far).cast("decimal(28,2)")).alias("total_fare"))
    final = F.last("total_fare").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.withColumn("share_of_final", F.try_divide(F.col("total_fare").cast("double"), final.cast("double")))


def peak_underway(trips: DataFrame) -> DataFrame:
    """The highest number of trips underway at one moment of each UTC day, and when it was first reached.

    A trip enters each day that it touches at its pickup or at midnight, and
    leaves at its dropoff.  Days are independent of each other, and each sees one
    row per moment of change.
    """
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    runs = latest_versions(trips).where(start < end).select(start.alias("start"), end.alias("end"))
    start, end = F.col("start"), F.col("end")
    touched = runs.select("start", "end", F.explode(F.sequence(utc_date(start), utc_date(end))).alias("service_date"))
    midnight = F.timestamp_micros(F.unix_date("service_date").cast("long") * 86_400_000_000)
    enter = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    leave = F.when(utc_date(F.col("end")) == F.col("service_date"), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    moments = touched.select("service_date", F.inline(F.array_compact(F.array(enter, leave)))).groupBy("service_date", "at").agg(
        F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("service_date").orderBy("at"))
    return moments.withColumn("underway", running).groupBy("service_date").agg(F.max(F.struct("underway", (-F.unix_micros("at")).alias("earliest"))).alias("peak")).join(
        _all_days(runs), "service_date", "right").select(
        "service_date",
        F.greatest(F.coalesce("peak.underway", F.lit(0)), F.lit(0)).alias("peak_trips"),
        F.when(F.col("peak.underway") > 0, F.timestamp_micros(-F.col("peak.earliest"))).otherwise(midnight).alias("peak_at"))


def _all_days(runs: DataFrame) -> DataFrame:
    ends = runs.agg(utc_date(F.min("start")).alias("first"), utc_date(F.max("end")).alias("last")).where("first is not null")
    return ends.select(F.explode(F.sequence("first", "last")).alias("service_date"))
