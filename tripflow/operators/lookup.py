"""Reports that join trips to the ZIP lookup table.

The trips are aggregated to one row per pickup ZIP before any join, so the
join sees a few thousand rows on each side however many trips there are, and a
hot ZIP never makes a skewed join partition.  The join strategy is left to
the planner: it broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.aggregates import cents, zone_totals

_EDGE_SPACE = r"^\s+|\s+$"


# Reference SQL over ``taxi_trips`` and ``zip_zones``, used to test the plans.
ZONE_TOTALS_NAMED_SQL = r"""
SELECT t.pickup_zip,
       regexp_replace(z.borough, '^\s+|\s+$', '', 'g') AS borough,
       regexp_replace(z.zone_name, '^\s+|\s+$', '', 'g') AS zone_name,
       t.total_fare
FROM (SELECT pickup_zip, SUM(fare_amount) AS total_fare FROM taxi_trips GROUP BY pickup_zip) t
LEFT JOIN zip_zones z ON t.pickup_zip = z.zip
"""
UNLISTED_PICKUP_ZIPS_SQL = """
SELECT pickup_zip, COUNT(*) AS n_rows FROM taxi_trips
WHERE pickup_zip IS NOT NULL AND pickup_zip NOT IN (SELECT zip FROM zip_zones)
GROUP BY pickup_zip
"""


def clean_zones(zip_zones: DataFrame) -> DataFrame:
    """The lookup with surrounding white space removed from ``borough`` and ``zone_name``.

    Inner text, letter case and accents are kept as they are.
    """
    return zip_zones.select(
        F.col("zip"),
        F.regexp_replace("borough", _EDGE_SPACE, "").alias("borough"),
        F.regexp_replace("zone_name", _EDGE_SPACE, "").alias("zone_name"),
    )


def zone_totals_named(trips: DataFrame, zip_zones: DataFrame) -> DataFrame:
    """Zone totals labelled with the borough and zone name of each pickup ZIP.

    Unlisted and null ZIPs keep their totals with null labels.
    """
    totals = zone_totals(trips)
    zones = clean_zones(zip_zones)
    joined = totals.join(zones, totals["pickup_zip"] == zones["zip"], "left")
    return joined.select("pickup_zip", "borough", "zone_name", "total_fare")


def unlisted_pickup_zips(trips: DataFrame, zip_zones: DataFrame) -> DataFrame:
    """Non-null pickup ZIPs that the lookup does not list, with ``n_rows`` per ZIP."""
    counts = (
        trips.where(F.col("pickup_zip").isNotNull())
        .groupBy("pickup_zip")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    known = zip_zones.select(F.col("zip"))
    return counts.join(known, counts["pickup_zip"] == known["zip"], "left_anti")


# Boroughs are grouped by their trimmed, lower-cased name and shown in title case.
ZONE_TOTALS_BY_BOROUGH_SQL = r"""
SELECT CASE WHEN z.zip IS NULL THEN NULL
            ELSE upper(substr(b, 1, 1)) || substr(b, 2) END AS borough,
       SUM(t.n_trips) AS n_trips,
       SUM(t.total_fare) AS total_fare
FROM (SELECT pickup_zip, COUNT(*) AS n_trips, SUM(fare_amount) AS total_fare
      FROM taxi_trips GROUP BY pickup_zip) t
LEFT JOIN (SELECT zip, lower(regexp_replace(borough, '^\s+|\s+$', '', 'g')) AS b FROM zip_zones) z
  ON t.pickup_zip = z.zip
GROUP BY 1
"""


def zone_totals_by_borough(trips: DataFrame, zip_zones: DataFrame) -> DataFrame:
    """Trips and fare totals rolled up from pickup ZIP to borough.

    Borough names are matched without surrounding space or letter case, so
    ``' queens'`` and ``'QUEENS'`` are one borough.  Unlisted and null pickup
    ZIPs form one group with a null borough.  Trips are summed per ZIP before
    the join, so the join and the second grouping see one row per ZIP.
    """
    per_zip = trips.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("fare_amount").alias("total_fare")
    )
    key = F.lower(F.regexp_replace("borough", _EDGE_SPACE, ""))
    zones = zip_zones.select("zip", key.alias("borough_key"))
    joined = per_zip.join(zones, per_zip["pickup_zip"] == zones["zip"], "left")
    shown = F.concat(F.upper(F.substring("borough_key", 1, 1)), F.substring("borough_key", 2, 1 << 30))
    return (
        joined.groupBy(shown.alias("borough"))
        .agg(F.sum("n_trips").alias("n_trips"), F.sum("total_fare").alias("total_fare"))
    )


ZONE_TOTALS_ALL_LEVELS_SQL = r"""
WITH t AS (
  SELECT pickup_zip, CAST(fare_amount AS DECIMAL(18,2)) AS fare,
         lower(regexp_replace(z.borough, '^\s+|\s+$', '', 'g')) AS borough
  FROM taxi_trips LEFT JOIN zip_zones z ON pickup_zip = z.zip)
SELECT 'zip' AS level, borough, pickup_zip, COUNT(*) AS n_rows, SUM(fare) AS total_fare FROM t GROUP BY borough, pickup_zip
UNION ALL SELECT 'borough', borough, NULL, COUNT(*), SUM(fare) FROM t GROUP BY borough
UNION ALL SELECT 'city', NULL, NULL, COUNT(*), SUM(fare) FROM t
"""


def zone_totals_all_levels(trips: DataFrame, zip_zones: DataFrame) -> DataFrame:
    """Row counts and exact fare totals per ZIP, per borough and for the whole city: levels that add up.

    ``level`` tells a ZIP or borough that is null from a total over all of them.
    Unlisted and null ZIPs belong to the null borough.  The trips are scanned
    once and summed per ZIP; the levels are rolled up from these few rows.
    """
    per_zip = trips.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents(F.col("fare_amount"))).alias("fare"))
    zones = zip_zones.select("zip", F.lower(F.regexp_replace("borough", _EDGE_SPACE, "")).alias("borough"))
    levels = per_zip.join(zones, per_zip["pickup_zip"] == zones["zip"], "left").rollup("borough", "pickup_zip").agg(
        F.grouping_id().alias("id"), F.sum("n").alias("n_rows"), F.sum("fare").cast("decimal(28,2)").alias("total_fare"))
    level = F.when(F.col("id") == 0, "zip").when(F.col("id") == 1, "borough").otherwise("city")
    return levels.select(level.alias("level"), "borough", "pickup_zip", "n_rows", "total_fare")
