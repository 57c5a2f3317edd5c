"""tripflow: batch and streaming analytics for taxi-trip data on Apache Spark.

The library reads a raw trips log and landing-folder exports, stores a copy of
the trips and the fare total per pickup ZIP as refreshable tables in a chosen
namespace, and offers the reports built on them.  Every function takes and
returns Spark DataFrames; the work runs on the cluster, never on the driver.
"""

TRIP_COLUMNS = (
    "trip_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
    "ingested_at",
)
