"""Match landing rows to source trips that are near in time.

Exports often carry no trip id, so a row is matched by pickup ZIP and time.  No
pairs of rows are made: both sides are put in order of time, and one pass in each
direction carries along the last trip seen and how many there were.  The order is
cut into time slots, so that a ZIP with a large share of all trips is dealt to
many tasks; a landing row near the edge of a slot also looks into the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import ensure_checkpoint_dir

#: Largest distance in time between a landing row and its trip, and the length of a time slot.
WITHIN_MINUTES, SLOT_MINUTES = 10, 60

# Reference SQL over ``landed``, the ingested landing rows, and ``latest``, the latest trip versions.
MATCH_SQL = """
SELECT source_path, tpep_pickup_datetime, pickup_zip, fare_amount, n_candidates,
       best.trip_id AS matched_trip_id, best.pickup AS matched_pickup, best.fare AS matched_fare
FROM (SELECT *, row_number() OVER () AS id FROM landed) l, LATERAL (
  SELECT COUNT(*) AS n_candidates,
         arg_min({'trip_id': trip_id, 'pickup': t.tpep_pickup_datetime, 'fare': t.fare_amount},
                 (abs(epoch_us(t.tpep_pickup_datetime) - epoch_us(l.tpep_pickup_datetime)), trip_id)) AS best
  FROM latest t
  WHERE t.pickup_zip = l.pickup_zip
    AND abs(epoch_us(t.tpep_pickup_datetime) - epoch_us(l.tpep_pickup_datetime)) <= 600000000)
"""


def match_trips(landed: DataFrame, trips: DataFrame, within_minutes: int = WITHIN_MINUTES, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """For every row of ``landed`` the trip with the same pickup ZIP that is nearest in pickup time, and how many there are.

    ``trips`` has one row per ``trip_id``.  Trips up to ``within_minutes`` away,
    before or after, are candidates; of equally near ones the smallest
    ``trip_id`` is matched.  Rows without a pickup time or ZIP have none.
    """
    ensure_checkpoint_dir(landed.sparkSession)
    reach, width = within_minutes * 60_000_000, slot_minutes * 60_000_000
    own = ["source_path", "tpep_pickup_datetime", "pickup_zip", "fare_amount"]
    # Stored before it is used, so that a row keeps its number when a task runs again.
    rows = landed.select(*own).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    at = F.unix_micros("tpep_pickup_datetime")
    slot = lambda time: F.floor(time / F.lit(width)).cast("long")
    known = F.col("tpep_pickup_datetime").isNotNull() & F.col("pickup_zip").isNotNull()
    # A trip is in one slot only, and a landing row looks into every slot that it reaches: trips are usually the many.
    looks = rows.where(known).select(
        "row", "source_path", "pickup_zip", F.explode(F.sequence(slot(at - reach), slot(at + reach))).alias("slot"), at.alias("at"), "fare_amount")
    seen = trips.where(known).select("trip_id", "pickup_zip", slot(at).alias("slot"), at.alias("at"), "fare_amount")
    # Dealt out here and not by the windows, whose shuffle would also carry the structs that they compare.
    line = looks.unionByName(seen, allowMissingColumns=True).repartition("pickup_zip", "slot")
    place, is_trip = Window.partitionBy("pickup_zip", "slot"), F.col("row").isNull()
    until = lambda shift: place.orderBy("at").rangeBetween(Window.unboundedPreceding, shift)
    since = place.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    n_until = lambda shift: F.count(F.when(is_trip, 1)).over(until(shift))
    # Of trips at one time, both directions take the smallest id.
    earlier = F.max(F.when(is_trip, F.struct("at", F.bitwise_not("trip_id").alias("not_id"), "fare_amount"))).over(until(0))
    later = F.min(F.when(is_trip, F.struct("at", "trip_id", "fare_amount"))).over(since)
    line = line.select(*looks.drop("slot").columns, (n_until(reach) - n_until(-reach - 1)).alias("n"), earlier.alias("earlier"), later.alias("later"))
    near = lambda trip, trip_id: F.when(F.abs(trip["at"] - F.col("at")) <= reach, F.struct(
        F.abs(trip["at"] - F.col("at")).alias("apart"), trip_id.alias("trip_id"), trip["at"].alias("at"), trip["fare_amount"].alias("fare")))
    earlier, later = F.col("earlier"), F.col("later")
    found = line.where(~is_trip).groupBy("row").agg(
        F.any_value(F.struct("source_path", F.timestamp_micros("at").alias("tpep_pickup_datetime"), "pickup_zip", "fare_amount")).alias("own"),
        F.sum("n").alias("n_candidates"),
        F.min(F.least(near(earlier, F.bitwise_not(earlier["not_id"])), near(later, later["trip_id"]))).alias("best"))
    matched = found.select(
        "own.*", "n_candidates", F.col("best.trip_id").alias("matched_trip_id"),
        F.timestamp_micros("best.at").alias("matched_pickup"), F.col("best.fare").alias("matched_fare"))
    others = rows.where(~known).select(*own, F.lit(0).cast("long").alias("n_candidates"))
    return matched.unionByName(others, allowMissingColumns=True)
