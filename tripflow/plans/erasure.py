"""Trips erased on request: they leave every stored table, and later refreshes do not bring them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.catalog import SESSION_CATALOG, qualified
from tripflow.plans.refresh import ERASED, TRIPS, ZONE_LOADS, ZONES, Definitions, refresh
from tripflow.plans.tables import clear_previous, materialize, stored


def erase_trips(
    spark: SparkSession,
    trip_ids: DataFrame,
    schema: str,
    catalog: str = SESSION_CATALOG,
    added: Definitions | None = None,
) -> DataFrame:
    """Erase every row of the trips in ``trip_ids`` from the refreshed tables of a namespace; return the stored zones.

    The ids join a stored list that full and incremental refreshes leave out.  The
    list is written first, so after a stop the next refresh erases the trips too,
    and running the erasure again completes it.  Tables are then made anew from the
    stored trips, those in ``added`` included, and their previous copies emptied.
    Repeated, unknown and null ids change nothing.
    """
    ids = trip_ids.select("trip_id").dropna()
    if spark.catalog.tableExists(qualified(catalog, schema, ERASED)):
        ids = ids.unionByName(stored(spark, ERASED, schema, catalog))
    materialize(ids.distinct(), ERASED, schema, catalog)
    zones = refresh(spark, stored(spark, TRIPS, schema, catalog), schema, catalog, added=added)
    for table in (TRIPS, ZONE_LOADS, ZONES, *(added or {})):
        clear_previous(spark, table, schema, catalog)
    return zones
