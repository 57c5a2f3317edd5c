"""The daily refresh behind checks: a source that fails one never replaces good tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.aggregates import zone_totals
from tripflow.plans.catalog import SESSION_CATALOG, qualified
from tripflow.plans.refresh import TRIPS, ZONES
from tripflow.plans.release import release

# Takes the new source and the stored trips, which are None before the first refresh.
Check = Callable[[DataFrame, DataFrame | None], bool]


def min_rows(source: DataFrame, stored_trips: DataFrame | None, more_than: int = 5) -> bool:
    """The source has more than so many rows; reading stops when they are found."""
    return source.limit(more_than + 1).count() > more_than


def no_lost_trips(source: DataFrame, stored_trips: DataFrame | None) -> bool:
    """Every stored trip also occurs in the source."""
    if stored_trips is None:
        return True
    return stored_trips.select("trip_id").dropna().join(source.select("trip_id"), "trip_id", "left_anti").isEmpty()


CHECKS: Mapping[str, Check] = {"min_rows": min_rows, "no_lost_trips": no_lost_trips}


def checked_refresh(
    spark: SparkSession,
    source: DataFrame,
    schema: str,
    catalog: str = SESSION_CATALOG,
    checks: Mapping[str, Check] = CHECKS,
) -> dict[str, bool]:
    """Replace the stored trips and zones by those of ``source`` if it passes all ``checks``; return each check's outcome.

    All checks run, and before anything is written.  Both tables change at once
    or not at all (see ``release``), so they need a namespace apart from the tables
    of the plain refresh.
    """
    name = qualified(catalog, schema, TRIPS)
    current = spark.read.table(name) if spark.catalog.tableExists(name) else None
    passed = {check: run(source, current) for check, run in checks.items()}
    if all(passed.values()):
        release(spark, {TRIPS: source, ZONES: lambda written: zone_totals(written(TRIPS))}, "checked_refresh", schema, catalog)
    return passed
