"""Namespaces: the (catalog, schema) pair that bare table names resolve in.

A job reads and writes one namespace, for example ``dev`` or ``prod``, and must
never touch the same-named tables of another.  Names are validated before they
reach SQL, and the caller's current namespace is restored afterwards, even when
the job fails.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import run_id, work_root

SESSION_CATALOG = "spark_catalog"

_NAME = re.compile(r"[A-Za-z0-9_]+")


def validate_name(name: str, what: str = "name") -> str:
    """Return ``name`` if it holds only letters, digits and underscores."""
    if not isinstance(name, str) or not _NAME.fullmatch(name):
        raise ValueError(f"invalid {what}: {name!r}; use only letters, digits and '_'")
    return name


def qualified(catalog: str, schema: str, table: str) -> str:
    """Three-part table name with every part validated and quoted."""
    parts = (
        validate_name(catalog, "catalog"),
        validate_name(schema, "schema"),
        validate_name(table, "table"),
    )
    return ".".join(f"`{p}`" for p in parts)


def ensure_schema(spark: SparkSession, catalog: str, schema: str, location: str | None = None) -> None:
    """Create the schema if it is missing, under ``location`` when one is given."""
    name = f"`{validate_name(catalog, 'catalog')}`.`{validate_name(schema, 'schema')}`"
    if location is None:
        location = f"{work_root(spark)}/schemas/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{location}'")


@contextmanager
def namespace(spark: SparkSession, catalog: str, schema: str) -> Iterator[None]:
    """Make (catalog, schema) current for the block, then restore the caller's."""
    validate_name(catalog, "catalog")
    validate_name(schema, "schema")
    before = (spark.catalog.currentCatalog(), spark.catalog.currentDatabase())
    spark.catalog.setCurrentCatalog(catalog)
    try:
        spark.catalog.setCurrentDatabase(schema)
        yield
    finally:
        spark.catalog.setCurrentCatalog(before[0])
        spark.catalog.setCurrentDatabase(before[1])


def use_namespace(spark: SparkSession, catalog: str, schema: str) -> None:
    """Set the current namespace for the rest of the session (entry points)."""
    validate_name(catalog, "catalog")
    validate_name(schema, "schema")
    spark.catalog.setCurrentCatalog(catalog)
    spark.catalog.setCurrentDatabase(schema)


def register_source(
    spark: SparkSession,
    path: str,
    table: str,
    catalog: str = SESSION_CATALOG,
    schema: str | None = None,
) -> str:
    """Expose a Parquet folder or file as an external catalog table; return its name.

    Registering only writes catalog metadata: the files are read in place and
    never copied or changed.  Without a schema, one is derived from the path so
    that two data folders never share a table name.
    """
    path = os.path.abspath(path) if "://" not in path else path
    if schema is None:
        schema = "source_" + hashlib.sha1(path.encode()).hexdigest()[:10]
    ensure_schema(spark, catalog, schema)
    name = qualified(catalog, schema, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    return name


def new_namespace(spark: SparkSession, label: str, catalog: str = SESSION_CATALOG) -> str:
    """Create an empty, uniquely named schema for one run and return its name."""
    schema = f"{validate_name(label, 'label')}_{run_id()}"
    ensure_schema(spark, catalog, schema)
    return schema


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table by qualified or bare name; bare names use the current namespace."""
    return spark.read.table(name)
