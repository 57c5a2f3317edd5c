"""Sets of stored tables that change together.

Each table holds two copies of its rows, and one small view, the set's pointer,
names the copy that all readers see.  A release writes every table's other copy
and then moves the pointer, in one catalog change.  Readers see all of the old
set until then and all of the new one afterwards, and a release that stops on the
way changes nothing for them.  One release of a set runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans.catalog import SESSION_CATALOG, ensure_schema, qualified, validate_name
from tripflow.session import run_id

_COPY = "_copy"
# A table's rows, or a function that makes them from tables written earlier in the same release, read by name.
Rows = DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]


def release(
    spark: SparkSession,
    tables: Mapping[str, Rows],
    name: str,
    schema: str,
    catalog: str = SESSION_CATALOG,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Replace the contents of all ``tables`` in ``catalog.schema`` at once; ``name`` is the set's own.

    Tables are written in the given order, and ``on_written`` is called with the
    name of each.  Columns are matched by name and stay as in the first release.
    """
    ensure_schema(spark, catalog, schema)
    pointer = qualified(catalog, schema, f"{validate_name(name)}__current")
    if not spark.catalog.tableExists(pointer):
        _point(spark, pointer, "none")
    for table in tables:
        if spark.catalog.tableExists(qualified(catalog, schema, table)) and not spark.catalog.tableExists(_files(table, schema, catalog)):
            raise ValueError(f"{catalog}.{schema}.{table} exists and does not belong to a set")
    copy = "b" if spark.read.table(pointer).first()[0] == "a" else "a"

    def written(table: str) -> DataFrame:
        return spark.read.table(_files(table, schema, catalog)).where(f"{_COPY} = '{copy}'").drop(_COPY)

    for table, rows in tables.items():
        _write(rows if isinstance(rows, DataFrame) else rows(written), _files(table, schema, catalog), copy)
        if on_written:
            on_written(table)
    for table in tables:
        view, columns = qualified(catalog, schema, table), ", ".join(f"`{c}`" for c in written(table).columns)
        if not spark.catalog.tableExists(view):
            spark.sql(f"CREATE VIEW {view} AS SELECT {columns} FROM {_files(table, schema, catalog)} "
                      f"WHERE {_COPY} = (SELECT copy FROM {pointer})")
    _point(spark, pointer, copy)


def _files(table: str, schema: str, catalog: str) -> str:
    return qualified(catalog, schema, f"{validate_name(table, 'table')}__copies")


def _point(spark: SparkSession, pointer: str, copy: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {pointer} AS SELECT '{copy}' AS copy")


def _write(rows: DataFrame, files: str, copy: str) -> None:
    """Replace one copy of a table."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(files):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {files} ({columns}, {_COPY} STRING) USING parquet PARTITIONED BY ({_COPY})")
    temp = f"_release_{run_id()}"
    rows.createOrReplaceTempView(temp)
    try:
        columns = ", ".join(f"`{c}`" for c in spark.read.table(files).columns if c != _COPY)
        spark.sql(f"INSERT OVERWRITE TABLE {files} PARTITION ({_COPY} = '{copy}') SELECT {columns} FROM {temp}")
    finally:
        spark.catalog.dropTempView(temp)
