"""Trip figures for public release, as detailed as they can be while each trip stays hidden among others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.aggregates import cents

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR
#: Levels from fine to coarse: name, microseconds that share a group, and whether dropoff ZIPs are told apart.
LEVELS = (("hour", _HOUR, True), ("day", _DAY, True), ("origin", _DAY, False))
SMALLEST_GROUP = 5

# Reference SQL over ``taxi_trips``, used to test the plan.
PUBLIC_GROUPS_SQL = """
WITH latest AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS h, date_trunc('day', tpep_pickup_datetime) AS d, pickup_zip AS p,
         dropoff_zip AS o, CAST(fare_amount AS DECIMAL(18,2)) AS fare
  FROM taxi_trips QUALIFY ROW_NUMBER() OVER (PARTITION BY trip_id ORDER BY ingested_at DESC) = 1),
one AS (SELECT *, COUNT(*) OVER (PARTITION BY h, p, o) >= 5 AS out FROM latest),
two AS (SELECT *, COUNT(*) OVER (PARTITION BY d, p, o) >= 5 AS out2 FROM one WHERE NOT out),
three AS (SELECT *, COUNT(*) OVER (PARTITION BY d, p) >= 5 AS out3 FROM two WHERE NOT out2),
released AS (
  SELECT 'hour' AS detail, h AS pickup_from, p, o, fare FROM one WHERE out
  UNION ALL SELECT 'day', d, p, o, fare FROM two WHERE out2
  UNION ALL SELECT 'origin', d, p, NULL, fare FROM three WHERE out3)
SELECT detail, pickup_from, p AS pickup_zip, o AS dropoff_zip, COUNT(*) AS n_trips,
       CASE WHEN COUNT(fare) >= 5 THEN SUM(fare) END AS total_fare
FROM released GROUP BY detail, pickup_from, p, o
"""


def public_groups(trips: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """Groups of at least ``k`` trips: ``detail``, ``pickup_from``, both ZIPs, ``n_trips`` and the exact ``total_fare``.

    Each trip counts in the finest level where its group is large enough, and in
    none if all are too small.  A total over fewer than ``k`` fares is null.  Nulls
    form groups like other values.  Each level adds up the small groups of the one
    before, so trips themselves are grouped once.
    """
    fare = cents(F.col("fare_amount"))
    left = trips.select(F.unix_micros("tpep_pickup_datetime").alias("start"), "pickup_zip", "dropoff_zip",
                        F.lit(1).alias("n_trips"), fare.isNotNull().cast("int").alias("n_fares"), fare.alias("total_fare"))
    released = []
    for detail, span, by_dropoff in LEVELS:
        start = F.col("start") - F.pmod("start", F.lit(span))
        dropoff = F.col("dropoff_zip") if by_dropoff else F.lit(None).cast("int")
        groups = left.groupBy(start.alias("start"), "pickup_zip", dropoff.alias("dropoff_zip")).agg(
            *[F.sum(c).alias(c) for c in ("n_trips", "n_fares", "total_fare")])
        released.append(groups.where(F.col("n_trips") >= k).withColumn("detail", F.lit(detail)))
        left = groups.where(F.col("n_trips") < k)
    total = F.when(F.col("n_fares") >= k, F.col("total_fare")).cast("decimal(28,2)")
    return reduce(DataFrame.unionByName, [groups.select(
        "detail", F.timestamp_micros("start").alias("pickup_from"), "pickup_zip", "dropoff_zip", "n_trips",
        total.alias("total_fare")) for groups in released])
