"""Travel times between ZIPs, also where hardly any trip went directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lengths are whole half microseconds: a median can lie between two times, and whole sums do not depend on their order.
_PER_MINUTE = 120_000_000
_PAIR = ["from_zip", "to_zip"]


def direct_times(trips: DataFrame, zips: DataFrame, min_trips: int = 3) -> DataFrame:
    """``from_zip``, ``to_zip`` and the median ``length`` of the trips between two different known ZIPs.

    Pairs with fewer than ``min_trips`` trips are left out, as are trips that do
    not end after they start.  Equal durations are counted first, so a busy pair
    reaches its task as one row per duration.
    """
    known = zips.select("zip").distinct()
    micros = F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")
    durations = trips.where("pickup_zip <> dropoff_zip").select(
        F.col("pickup_zip").alias("from_zip"), F.col("dropoff_zip").alias("to_zip"), micros.alias("micros")).where("micros > 0")
    counted = durations.groupBy(*_PAIR, "micros").agg(F.count("micros").alias("n"))
    medians = counted.groupBy(*_PAIR).agg(F.sum("n").alias("n"), F.percentile("micros", 0.5, F.col("n")).alias("median"))
    for column in _PAIR:
        medians = medians.join(known.withColumnRenamed("zip", column), column, "left_semi")
    return medians.where(F.col("n") >= min_trips).select(*_PAIR, (F.col("median") * 2).cast("long").alias("length"))


def travel_times(direct: DataFrame) -> DataFrame:
    """The quickest chain of direct legs between any two ZIPs: ``travel_minutes``, beside ``direct_minutes`` or null.

    Every round adds one leg to the chains that the round before found or
    shortened, until there are none.  The work depends on the number of ZIP pairs,
    not of trips, and each round is stored before the next.  The session needs a
    checkpoint folder.
    """
    direct = direct.checkpoint()
    leg = direct.select(F.col("from_zip").alias("via"), F.col("to_zip").alias("next"), F.col("length").alias("more"))
    chains = direct.withColumn("before", F.lit(None).cast("long"))
    quicker = F.col("before").isNull() | (F.col("length") < F.col("before"))
    while not chains.where(quicker).isEmpty():
        longer = chains.where(quicker).join(leg, F.col("to_zip") == F.col("via")).where("from_zip <> next").select(
            "from_zip", F.col("next").alias("to_zip"), (F.col("length") + F.col("more")).alias("length"), F.lit(None).cast("long").alias("before"))
        chains = chains.withColumn("before", F.col("length")).unionByName(longer).groupBy(*_PAIR).agg(
            F.min("length").alias("length"), F.min("before").alias("before")).checkpoint()
    minutes = lambda c: (F.col(c) / F.lit(_PER_MINUTE)).cast("double")
    return chains.select(*_PAIR, minutes("length").alias("travel_minutes")).join(
        direct.select(*_PAIR, minutes("length").alias("direct_minutes")), _PAIR, "left")
