"""The daily job and its entry points.

The job has three tasks over one (catalog, schema) target:

1. the notebook task previews ten source rows after setting the namespace
   from its job parameters;
2. the command-line task parses ``--catalog`` and ``--schema``, sets the
   namespace and previews five source rows;
3. the pipeline task refreshes the stored trips, then the zone totals.

Tasks 2 and 3 depend only on task 1; when task 1 fails neither runs and no
table changes.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.aggregates import preview
from tripflow.plans.catalog import namespace, use_namespace, validate_name
from tripflow.plans.refresh import refresh

# The source the entry points read when none is named: a fully qualified
# name, so the chosen namespace never changes which rows come back.
DEFAULT_SOURCE = "spark_catalog.samples.taxi_trips"

# Task name -> names of the tasks it waits for, in a valid run order.
TASKS: dict[str, tuple[str, ...]] = {
    "notebook": (),
    "cli": ("notebook",),
    "pipeline": ("notebook",),
}


def notebook_preview(spark: SparkSession, params: Mapping[str, str], source: str = DEFAULT_SOURCE) -> DataFrame:
    """The notebook task: set the namespace from job parameters, then ten source rows."""
    use_namespace(spark, params["catalog"], params["schema"])
    return preview(spark.read.table(source), 10)


def parse_flags(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the command line; both ``--catalog`` and ``--schema`` are required."""
    parser = argparse.ArgumentParser(description="Preview the taxi trips source table.")
    parser.add_argument("--catalog", required=True)
    parser.add_argument("--schema", required=True)
    parser.add_argument("--source", default=DEFAULT_SOURCE)
    try:
        args = parser.parse_args(argv)
    except SystemExit as exc:
        raise ValueError(f"bad command line: {list(argv or [])}") from exc
    validate_name(args.catalog, "catalog")
    validate_name(args.schema, "schema")
    return args


def cli_preview(spark: SparkSession, argv: Sequence[str] | None) -> DataFrame:
    """The command-line task: validate the flags, set the namespace, five source rows."""
    args = parse_flags(argv)
    use_namespace(spark, args.catalog, args.schema)
    return preview(spark.read.table(args.source), 5)


def main(argv: Sequence[str] | None = None) -> None:
    """Console entry point: print five rows of the source table."""
    spark = SparkSession.builder.getOrCreate()
    cli_preview(spark, argv).show(5)


def run_job(
    spark: SparkSession,
    catalog: str,
    schema: str,
    source: str = DEFAULT_SOURCE,
    show: Callable[[DataFrame, int], None] | None = None,
) -> DataFrame:
    """Run the three tasks in dependency order; return the stored zones.

    ``show`` receives each preview and its row count (default: ``DataFrame.show``).
    A failing task stops only the tasks that wait for it; then the first error is raised.
    The caller's namespace is restored afterwards.
    """
    show = show or (lambda df, n: df.show(n))
    validate_name(catalog, "catalog")
    validate_name(schema, "schema")
    with namespace(spark, catalog, schema):
        steps: dict[str, Callable[[], object]] = {
            "notebook": lambda: show(notebook_preview(spark, {"catalog": catalog, "schema": schema}, source), 10),
            "cli": lambda: show(cli_preview(spark, ["--catalog", catalog, "--schema", schema, "--source", source]), 5),
            "pipeline": lambda: refresh(spark, source, schema, catalog),
        }
        done: set[str] = set()
        errors: list[Exception] = []
        for task, needs in TASKS.items():
            if not all(n in done for n in needs):
                continue
            try:
                steps[task]()
                done.add(task)
            except Exception as error:
                errors.append(error)
        if errors:
            raise errors[0]
    return spark.read.table(f"`{catalog}`.`{schema}`.`zones`")
