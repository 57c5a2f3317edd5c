"""Stored tables that are replaced safely.

A plain overwrite of a Parquet table deletes the old files before the new ones
are complete, so a failed write leaves no table.  Instead the view ``<name>``
reads one of two tables, ``<name>__va`` and ``<name>__vb``.  Each write replaces
the one that the view does not read, and only then is the view pointed at it.
Readers of the name see the old contents until the new ones are complete, and
after a failure the old ones stay in place.  DataFrames opened before a write
stay readable until the next one, and a table that is replaced every day never
takes more room than two copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.catalog import SESSION_CATALOG, qualified, validate_name
from tripflow.session import run_id

# View properties: the table that the view reads, and an id of the write that filled it.
_VERSION_KEY = "tripflow.version"
_WRITE_KEY = "tripflow.write"


def materialize(
    df: DataFrame,
    name: str,
    schema: str,
    catalog: str = SESSION_CATALOG,
    partition_by: str | None = None,
) -> DataFrame:
    """Store ``df`` as ``catalog.schema.name``, replacing earlier contents.

    With ``partition_by`` the table is partitioned by that column and the view
    leaves it out, so later loads can add partitions (see ``append_partition``).
    Returns the stored table read back by name.
    """
    spark = df.sparkSession
    validate_name(name, "table")
    view = qualified(catalog, schema, name)
    current = _property(spark, view, _VERSION_KEY) if spark.catalog.tableExists(view) else None
    version = f"{name}__vb" if current and _suffix(current) == "va" else f"{name}__va"
    target = qualified(catalog, schema, version)
    _write_copy(df, version, schema, catalog, partition_by)
    columns = ", ".join(f"`{c}`" for c in df.columns if c != partition_by)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_VERSION_KEY}' = '{_suffix(version)}', '{_WRITE_KEY}' = '{run_id()}') "
        f"AS SELECT {columns} FROM {target}"
    )
    return spark.read.table(view)


def _write_copy(df: DataFrame, version: str, schema: str, catalog: str, partition_by: str | None = None) -> None:
    spark = df.sparkSession
    folder = spark.sql(f"DESCRIBE SCHEMA `{catalog}`.`{schema}`").where("info_name = 'Location'").first().info_value
    # With its path given, a table whose last write was cut off can be written again.
    writer = df.write.mode("overwrite").format("parquet").option("path", f"{folder.rstrip('/')}/{version}")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.saveAsTable(qualified(catalog, schema, version))


def clear_previous(spark: SparkSession, name: str, schema: str, catalog: str = SESSION_CATALOG) -> None:
    """Empty the copy that a stored table read before its last write, so that no old rows stay in its files."""
    version = f"{name}__{'va' if _suffix(current_version(spark, name, schema, catalog)) == 'vb' else 'vb'}"
    if spark.catalog.tableExists(qualified(catalog, schema, version)):
        columns = spark.read.table(qualified(catalog, schema, version)).schema
        _write_copy(spark.createDataFrame([], columns), version, schema, catalog)


def _suffix(version: str) -> str:
    """``va`` or ``vb``.  Only this is kept: Spark hides properties that hold a word like "url", as table names may."""
    return version.rstrip("`")[-2:]


def _property(spark: SparkSession, view: str, key: str) -> str | None:
    row = spark.sql(f"SHOW TBLPROPERTIES {view} ('{key}')").first()
    return None if row is None or "does not have property" in row.value else row.value


def last_write(spark: SparkSession, name: str, schema: str, catalog: str = SESSION_CATALOG) -> str | None:
    """An id of the write that last replaced a stored table; added partitions do not change it."""
    return _property(spark, qualified(catalog, schema, name), _WRITE_KEY)


def current_version(spark: SparkSession, name: str, schema: str, catalog: str = SESSION_CATALOG) -> str:
    """The version table the view ``name`` reads from."""
    version = _property(spark, qualified(catalog, schema, name), _VERSION_KEY)
    if version is None:
        raise ValueError(f"{catalog}.{schema}.{name} is not a stored table")
    return qualified(catalog, schema, f"{name}__{_suffix(version)}")


def append_partition(df: DataFrame, name: str, schema: str, partition_by: str, value: str,
                     catalog: str = SESSION_CATALOG) -> DataFrame:
    """Add ``df`` to the current version of a partitioned stored table as one partition.

    The partition is written with a static ``INSERT OVERWRITE``: Spark's commit
    protocol makes it appear whole or not at all, and a rerun with the same
    ``value`` replaces it instead of adding the rows twice.
    """
    spark = df.sparkSession
    target = current_version(spark, name, schema, catalog)
    validate_name(value, "partition value")
    temp = f"_append_{run_id()}"
    df.createOrReplaceTempView(temp)
    try:
        # Columns are matched by name: the statement itself goes by position.
        columns = ", ".join(f"`{c}`" for c in spark.read.table(target).columns if c != partition_by)
        spark.sql(
            f"INSERT OVERWRITE TABLE {target} PARTITION (`{partition_by}` = '{value}') "
            f"SELECT {columns} FROM {temp}"
        )
    finally:
        spark.catalog.dropTempView(temp)
    return spark.read.table(qualified(catalog, schema, name))


def put_partition(df: DataFrame, name: str, schema: str, partition_by: str, value: str, catalog: str = SESSION_CATALOG) -> None:
    """Write one partition of a stored table as ``append_partition`` does; the first one creates the table."""
    if df.sparkSession.catalog.tableExists(qualified(catalog, schema, name)):
        append_partition(df, name, schema, partition_by, value, catalog)
    else:
        materialize(df.withColumn(partition_by, F.lit(value)), name, schema, catalog, partition_by)


def stored(spark: SparkSession, name: str, schema: str, catalog: str = SESSION_CATALOG) -> DataFrame:
    """Read a stored table by its qualified name."""
    return spark.read.table(qualified(catalog, schema, name))
