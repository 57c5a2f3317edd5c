"""Reading the project's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAXI_TRIPS = "taxi_trips"
LANDING_FILES = "landing_files"
ZIP_ZONES = "zip_zones"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_data_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input has fewer partitions than cores.

    A small landing table can arrive as one Parquet row group, which would
    leave one task to parse every file.  Larger inputs keep their scan
    partitioning and pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
