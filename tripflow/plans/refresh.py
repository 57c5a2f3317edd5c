"""The refresh pipeline: the stored trips copy, then the zone totals read from it.

Both stored tables live in one target namespace.  A full refresh replaces them
(never appends), so a rerun on the same source leaves the same contents, and a
rerun after a failure repairs both.  A selective refresh rebuilds only the
named tables: the zones are always recomputed from the stored copy, never
from the source, so refreshing zones alone keeps them consistent with the
copy, and refreshing trips alone leaves the zones as they were.

An incremental refresh appends only the rows ingested since the previous run.
The totals of every load are kept apart, together with the ingest time that it
reached and the copy of the trips that it belongs to, and the zones are their
sum.  A rerun replaces its load, and totals that belong to another copy are
computed anew, so the result equals a full recompute after any stop.

Users can add tables of their own, which are refreshed after the built-in two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DoubleType, FloatType, IntegerType, LongType, NullType, ShortType

from tripflow.operators.aggregates import zone_totals
from tripflow.plans.catalog import SESSION_CATALOG, ensure_schema, namespace, qualified
from tripflow.plans.tables import append_partition, current_version, last_write, materialize, stored
from tripflow.session import ensure_checkpoint_dir, run_id

TRIPS = "trips"
ZONES = "zones"
# Tables the pipeline defines, in the order a refresh writes them.
PIPELINE_TABLES = (TRIPS, ZONES)

LOAD_COLUMN = "_load_id"
# Zone totals of each load of trips.
ZONE_LOADS = "_zone_loads"
# Ids of trips that were erased on request (see ``erasure``) and stay out of every refresh.
ERASED = "_erased_trips"

# A user's table: its name, and a function that reads upstream tables by bare name and returns its rows.
Definitions = Mapping[str, Callable[[SparkSession], DataFrame]]


def check_selection(only: Iterable[str] | None, added: Iterable[str] = ()) -> tuple[str, ...]:
    """The tables to refresh, in pipeline order; unknown names raise ``ValueError``.

    Names must match exactly; case and surrounding spaces are not forgiven.
    The check runs before anything is written.
    """
    defined = (*PIPELINE_TABLES, *added)
    if len(set(defined)) < len(defined):
        raise ValueError("an added table has the name of a built-in one")
    if only is None:
        return defined
    chosen = list(only)
    unknown = [t for t in chosen if t not in defined]
    if unknown:
        raise ValueError(f"unknown table(s) in refresh selection: {', '.join(map(repr, unknown))}")
    return tuple(t for t in defined if t in chosen)


def _source_frame(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    return spark.read.table(source) if isinstance(source, str) else source


def _without_erased(trips: DataFrame, schema: str, catalog: str) -> DataFrame:
    if not trips.sparkSession.catalog.tableExists(qualified(catalog, schema, ERASED)):
        return trips
    return trips.join(stored(trips.sparkSession, ERASED, schema, catalog), "trip_id", "left_anti").select(*trips.columns)


def refresh(
    spark: SparkSession,
    source: str | DataFrame,
    schema: str,
    catalog: str = SESSION_CATALOG,
    only: Iterable[str] | None = None,
    on_written: Callable[[str], None] | None = None,
    added: Definitions | None = None,
) -> DataFrame:
    """Rebuild the pipeline's tables in ``catalog.schema``; return the stored zones.

    ``source`` is a table name or a DataFrame.  ``only`` selects tables by name;
    ``on_written`` is called with each table name after it is stored, for
    progress reporting.  ``added`` defines further tables, which are written in
    the given order after the built-in ones and can be selected like them.
    """
    added = added or {}
    selection = check_selection(only, added)
    ensure_schema(spark, catalog, schema)
    with namespace(spark, catalog, schema):
        for table in selection:
            if table == TRIPS:
                trips = _without_erased(_source_frame(spark, source), schema, catalog)
                load = run_id()
                materialize(trips.withColumn(LOAD_COLUMN, F.lit(load)), TRIPS, schema, catalog,
                            partition_by=LOAD_COLUMN)
            elif table == ZONES:
                _total_all_trips(spark, schema, catalog)
                _store_zones(spark, schema, catalog)
            else:
                materialize(added[table](spark), table, schema, catalog)
            if on_written is not None:
                on_written(table)
    return stored(spark, ZONES, schema, catalog)


def _load_totals(trips: DataFrame, write: str | None, ts: str = "ingested_at") -> DataFrame:
    """Zone totals of some rows, with the highest ingest time and the trips copy they come from."""
    reached = F.max(ts) if ts in trips.columns else F.lit(None).cast("timestamp")
    return trips.groupBy("pickup_zip").agg(F.sum("fare_amount").alias("total_fare"), reached.alias("high_water")).withColumn(
        "trips_write", F.lit(write or ""))


def _total_all_trips(spark: SparkSession, schema: str, catalog: str, ts: str = "ingested_at") -> None:
    """Replace the kept load totals by those of the whole stored copy."""
    totals = _load_totals(stored(spark, TRIPS, schema, catalog), _trips_write(spark, schema, catalog), ts)
    materialize(totals.withColumn(LOAD_COLUMN, F.lit("all")), ZONE_LOADS, schema, catalog, partition_by=LOAD_COLUMN)


def _trips_write(spark: SparkSession, schema: str, catalog: str) -> str:
    return last_write(spark, TRIPS, schema, catalog) or ""


def _store_zones(spark: SparkSession, schema: str, catalog: str) -> None:
    loads = stored(spark, ZONE_LOADS, schema, catalog)
    materialize(loads.groupBy("pickup_zip").agg(F.sum("total_fare").alias("total_fare")), ZONES, schema, catalog)


def high_water(spark: SparkSession, schema: str, catalog: str = SESSION_CATALOG) -> datetime | None:
    """The latest ``ingested_at`` whose rows are part of the stored zones."""
    return stored(spark, ZONE_LOADS, schema, catalog).agg(F.max("high_water")).first()[0]


def rows_after(trips: DataFrame, mark: int | None, ts: str = "ingested_at") -> DataFrame:
    """Rows with ``ts`` after ``mark`` (microseconds since the epoch); all rows when there is no mark.

    The bound is a literal, so it reaches the Parquet scan, where row-group
    statistics skip the already loaded part of an append log.  Rows without an
    ingest time were taken by the first load and are not taken again.
    """
    if mark is None:
        return trips
    return trips.where(F.col(ts) > F.timestamp_micros(F.lit(mark)))


def merged_type(name: str, old: DataType, new: DataType) -> DataType:
    """The type that holds both stored and new values of a column; ``ValueError`` names a column without one."""
    # From narrow to wide; every whole number of up to 32 bits is a double too.
    for widening in ((ByteType, ShortType, IntegerType, LongType), (FloatType, DoubleType), (ByteType, ShortType, IntegerType, DoubleType)):
        if type(old) in widening and type(new) in widening:
            return max(old, new, key=lambda t: widening.index(type(t)))
    if old == new or isinstance(new, NullType):
        return old
    if isinstance(old, NullType):
        return new
    raise ValueError(f"column {name!r} is stored as {old.simpleString()} and cannot take {new.simpleString()} values")


def adapt_columns(spark: SparkSession, source: DataFrame, schema: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """Make the stored trips ready for a source whose columns changed; return the source with all stored columns.

    Columns are matched by name.  New ones are added to the stored trips, with
    nulls, and where types differ the wider one holds for old and new rows;
    columns that the source no longer has are null in its rows.  A type that
    would damage values is refused before anything is written.  The stored trips
    are written again only if one of their columns is added or widened.
    """
    files = spark.read.table(current_version(spark, TRIPS, schema, catalog))
    stored_types = {f.name: f.dataType for f in files.schema if f.name != LOAD_COLUMN}
    source_types = {f.name: f.dataType for f in source.schema}
    types = {name: merged_type(name, stored_types.get(name, kind), source_types.get(name, kind))
             for name, kind in (source_types | stored_types).items()}
    # Stored columns keep their order and new ones follow.
    types = {name: types[name] for name in [*stored_types, *source_types]}
    full = lambda df: [(F.col(name) if name in df.columns else F.lit(None)).cast(kind).alias(name) for name, kind in types.items()]
    if types != stored_types:
        materialize(files.select(*full(files), LOAD_COLUMN), TRIPS, schema, catalog, partition_by=LOAD_COLUMN)
    return source.select(*full(source))


def incremental_refresh(
    spark: SparkSession,
    source: str | DataFrame,
    schema: str,
    catalog: str = SESSION_CATALOG,
    ts: str = "ingested_at",
) -> DataFrame:
    """Append the rows ingested since the last refresh and add their totals to the zones.

    The new rows become one partition of the stored trips, and their totals one
    partition of the load totals, each written whole or not at all.  Rows that
    arrive late with exactly the ingest time reached before are found by
    comparing the rows of that one instant.  Columns may have changed since the
    last refresh (see ``adapt_columns``).
    """
    ensure_checkpoint_dir(spark)
    source_rows = _without_erased(adapt_columns(spark, _source_frame(spark, source), schema, catalog), schema, catalog)
    write = _trips_write(spark, schema, catalog)
    known = spark.catalog.tableExists(qualified(catalog, schema, ZONE_LOADS)) and {
        r.trips_write for r in stored(spark, ZONE_LOADS, schema, catalog).select("trips_write").distinct().limit(2).collect()}
    if known != {write}:
        _total_all_trips(spark, schema, catalog, ts)
    mark = stored(spark, ZONE_LOADS, schema, catalog).select(F.unix_micros(F.max("high_water"))).first()[0]
    # The partition is named by the mark it starts from: a rerun after a stop
    # rewrites the same partition instead of adding the rows again.
    load = f"after_{mark if mark is not None else 'start'}"
    rows = rows_after(source_rows, mark, ts)
    copy = current_version(spark, TRIPS, schema, catalog)
    if mark is not None:
        at_mark = F.col(ts) == F.timestamp_micros(F.lit(mark))
        taken = spark.read.table(copy).where(at_mark & (F.col(LOAD_COLUMN) != load)).select(*source_rows.columns)
        # Checkpointed, because the copy cannot be read while it is written.
        rows = rows.unionByName(source_rows.where(at_mark).exceptAll(taken).checkpoint())
    append_partition(rows, TRIPS, schema, LOAD_COLUMN, load, catalog)
    # Totals of exactly the rows just stored, read back by partition, so rows
    # that reach the source during the refresh cannot enter one table only.
    loaded = spark.read.table(copy).where(F.col(LOAD_COLUMN) == load)
    append_partition(_load_totals(loaded, write, ts), ZONE_LOADS, schema, LOAD_COLUMN, load, catalog)
    _store_zones(spark, schema, catalog)
    return stored(spark, ZONES, schema, catalog)


def zones_audit(spark: SparkSession, schema: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """Pickup ZIPs whose stored total differs from the total of the stored trips by half a cent or more.

    A ZIP that only one side has, or that is null on one side only, is listed
    too.  Both sides have one row per ZIP before they meet.
    """
    has = lambda side: F.lit(side).alias("side")
    kept = stored(spark, ZONES, schema, catalog).select("pickup_zip", "total_fare", has("stored"))
    again = zone_totals(stored(spark, TRIPS, schema, catalog)).select("pickup_zip", "total_fare", has("recomputed"))
    of = lambda side: F.max(F.when(F.col("side") == side, F.col("total_fare"))).alias(f"{side}_total")
    both = kept.unionByName(again).groupBy("pickup_zip").agg(of("stored"), of("recomputed"), F.count("side").alias("sides"))
    a, b = F.col("stored_total"), F.col("recomputed_total")
    differs = (F.col("sides") < 2) | (a.isNull() != b.isNull()) | F.coalesce(F.abs(a - b) >= 0.005, F.lit(False))
    return both.where(differs).select("pickup_zip", "stored_total", "recomputed_total")


def stored_counts(spark: SparkSession, schema: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """``(table_name, n_rows)`` for each stored pipeline table."""
    frames = [
        stored(spark, t, schema, catalog).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in PIPELINE_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def as_of(trips: DataFrame, cutoff: datetime, ts: str = "ingested_at") -> DataFrame:
    """The append log as it stood at ``cutoff``: rows ingested strictly before it."""
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=timezone.utc)
    return trips.where(F.col(ts) < F.lit(cutoff))

