"""Typical fares per pickup ZIP over any range of days, from stored daily sketches.

Every day and ZIP has a quantile sketch (KLL) of its fares, of a few kilobytes at
most.  Sketches of several days merge into one with the same error, so a question
about a new range reads the sketches of its days and never the trips.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch.  Ranks are off by about 0.3% of the fares (99 times in 100), well within 1%; up to so many fares are exact.
SKETCH_SIZE = 1000
SHARES = {"p10_fare": 0.1, "p50_fare": 0.5, "p90_fare": 0.9}


def daily_fare_sketches(trips: DataFrame) -> DataFrame:
    """One row per UTC pickup ``day`` and ``pickup_zip`` with the number of fares and their ``sketch``.

    Trips without a pickup time or fare are left out.  Tasks sketch their own
    rows first, so a ZIP with most of the trips sends a few kilobytes from each.
    """
    known = trips.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("tpep_pickup_datetime") / F.lit(86_400_000_000)).cast("int"))
    return known.groupBy(day.alias("day"), "pickup_zip").agg(
        F.count(F.lit(1)).alias("n_fares"), F.kll_sketch_agg_double("fare_amount", SKETCH_SIZE).alias("sketch"))


def fare_percentiles(sketches: DataFrame, ranges: Iterable[tuple[date, date]]) -> DataFrame:
    """Number of fares and their 10th, 50th and 90th percentile per range of days, both ends included, and pickup ZIP.

    ``ranges`` is a question, a few dates; a ZIP without fares in a range has no row for it.
    """
    spark = sketches.sparkSession
    asked = spark.createDataFrame(list(ranges), "from_date DATE, to_date DATE").distinct()
    merged = sketches.join(F.broadcast(asked), F.col("day").between(F.col("from_date"), F.col("to_date"))).groupBy(
        "from_date", "to_date", "pickup_zip").agg(
        F.sum("n_fares").alias("n_fares"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("from_date", "to_date", "pickup_zip", "n_fares",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in SHARES.items()])
