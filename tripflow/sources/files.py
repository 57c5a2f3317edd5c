"""Reading JSON and CSV files from a path (a file, a folder or a glob).

For exports already collected in a table, see ``tripflow.sources.landing``;
these readers serve files on shared storage, using Spark's own readers.

* JSON: each file holds one top-level value; an array gives one row per
  element.  Types are inferred, keys missing from a record are null.  Files
  are not split across tasks, so parallelism comes from the number of files.
  With ``multi_line=False`` the input is JSON Lines instead, split freely.
  Of a key that a record repeats, the last value counts.
* CSV: a header row, every column read as text, fields may be quoted and hold
  commas and line breaks, an empty field is ''.  Columns come back sorted by
  name.  A row longer than the header fails the read.
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.sources.landing import as_variants


def _schema_with_repeated_keys(spark: SparkSession, path: str, multi_line: bool) -> StructType:
    """The schema of JSON files as Spark infers it, with one column for a key that a record repeats."""
    values = as_variants(spark.read.text(path, wholetext=multi_line).where("trim(value) != ''"), "value")
    records = values.select(F.explode(F.coalesce(F.try_variant_get("v", "$", "array<variant>"), F.array("v"))).alias("record"))
    merged = records.select(F.expr("schema_of_variant_agg(record)")).first()[0].replace("OBJECT<", "STRUCT<")
    merged = re.sub(r"\bDECIMAL\(\d+, ?\d+\)(?=[,>])", "DOUBLE", re.sub(r"\b(?:VOID|VARIANT)(?=[,>])", "STRING", merged))
    return spark.range(0).select(F.lit(None).cast(merged).alias("record")).schema["record"].dataType


def read_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Rows of JSON files with inferred types; fails on malformed input.

    Spark's reader takes the first value of a file and leaves the rest, so a file
    that goes on after its array or object, such as JSON Lines, is refused.
    """
    if multi_line:
        texts = spark.read.text(path, wholetext=True)
        # Wrapped in an array, one value and nothing else is an array of one value.
        single = F.size(F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<string>")) == 1
        if not texts.where(~F.coalesce(single, F.lit(False))).isEmpty():
            raise ValueError(f"not one JSON value in each file: {path}")
    reader = spark.read.options(multiLine=multi_line, mode="FAILFAST")
    try:
        return reader.json(path)
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        return reader.schema(_schema_with_repeated_keys(spark, path, multi_line)).json(path)


def read_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Rows of CSV files with a header, every field as text, columns sorted by name."""
    df = spark.read.options(
        header=True, multiLine=multi_line, escape='"', mode="FAILFAST", enforceSchema=False
    ).csv(path)
    return df.na.fill("").select(*[F.col(f"`{c}`") for c in sorted(df.columns)])


def read_file(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read by suffix, in any letter case: '.json' or '.csv'; anything else raises before reading."""
    suffix = os.path.splitext(path)[1].lower()
    if suffix == ".json":
        return read_json(spark, path, multi_line)
    if suffix == ".csv":
        return read_csv(spark, path, multi_line)
    raise ValueError(f"unsupported file type for: {path}")
