"""Aggregates and previews over trips.

All of these are plain DataFrame plans.  Grouped sums run as a partial
aggregate before the shuffle and a final one after it, so a hot pickup ZIP
(one ZIP can hold a large share of all rows) shrinks to one row per task before
anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Reference SQL over the raw trips table ``taxi_trips``, used to test the plans.
ZONE_TOTALS_SQL = "SELECT pickup_zip, SUM(fare_amount) AS total_fare FROM taxi_trips GROUP BY pickup_zip"
ZONE_TOTALS_CENTS_SQL = (
    "SELECT pickup_zip, SUM(CAST(fare_amount AS DECIMAL(18,2))) AS total_fare FROM taxi_trips GROUP BY pickup_zip"
)
SELECT_FARE_SQL = "SELECT pickup_zip, fare_amount AS fare FROM taxi_trips"
ROW_COUNT_SQL = "SELECT COUNT(*) AS n_rows FROM taxi_trips"
CHECK_ROW_COUNT_SQL = "SELECT COUNT(*) AS n_rows, COUNT(*) > 5 AS passed FROM taxi_trips"
ALL_TRIPS_SQL = "SELECT * FROM taxi_trips"
PREVIEW_ORDERED_SQL = "SELECT * FROM taxi_trips ORDER BY trip_id, ingested_at LIMIT 10"


def select_fare(trips: DataFrame, key: str = "pickup_zip", amount: str = "fare_amount") -> DataFrame:
    """Project the grouping key and the measure, renaming the measure to ``fare``."""
    return trips.select(F.col(key), F.col(amount).alias("fare"))


def zone_totals(trips: DataFrame, key: str = "pickup_zip", amount: str = "fare_amount") -> DataFrame:
    """Total fare per pickup ZIP: one ``(key, total_fare)`` row per key.

    Spark's ``sum``: null keys form one group, null fares are skipped, a group
    whose fares are all null totals null, NaN propagates.
    """
    return trips.groupBy(F.col(key)).agg(F.sum(amount).alias("total_fare"))


def zone_totals_with_counts(trips: DataFrame, key: str = "pickup_zip", amount: str = "fare_amount") -> DataFrame:
    """Zone totals plus ``n_rows``, the number of rows in each group."""
    return trips.groupBy(F.col(key)).agg(
        F.sum(amount).alias("total_fare"), F.count(F.lit(1)).alias("n_rows")
    )


def cents(amount: Column) -> Column:
    """An amount as an exact ``DECIMAL(18,2)``, rounded to the nearest cent, halves away from zero.

    Values that cannot be a cent amount (NaN, infinity, out of range) become null.
    """
    return amount.try_cast("decimal(18,2)")


def zone_totals_cents(trips: DataFrame, key: str = "pickup_zip", amount: str = "fare_amount") -> DataFrame:
    """Zone totals summed as exact cents (``DECIMAL(28,2)``).

    Decimal addition is associative, so the totals are identical however the
    rows are split into partitions; double sums differ in their last bits.
    """
    return trips.groupBy(F.col(key)).agg(F.sum(cents(F.col(amount))).alias("total_fare"))


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: every row counted, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def check_row_count(df: DataFrame, more_than: int = 5) -> DataFrame:
    """One row: ``n_rows`` and ``passed``, true exactly when ``n_rows > more_than``."""
    return row_count(df).select("n_rows", (F.col("n_rows") > F.lit(more_than)).alias("passed"))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows; in ``order_by`` order when given, else in no defined order.

    With an order this plans as a top-n per task and a final merge of n rows
    per task, never a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc() for c in order_by])
    return df.limit(n)


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.015, alias: str = "n_distinct") -> DataFrame:
    """Estimated number of distinct non-null values, by HyperLogLog++.

    Each task keeps a sketch of a few kilobytes whatever the data size; the
    sketches merge after one tiny shuffle.  ``rsd=0.015`` gives 8192 registers,
    a standard error near 1.2%, so a 5% miss is over four standard errors
    away; halving the error again would double the sketch and the cost.
    """
    return df.agg(F.approx_count_distinct(column, rsd).alias(alias))


DROPOFF_TOTALS_SQL = (
    "SELECT dropoff_zip, COUNT(*) AS n_trips, SUM(fare_amount) AS total_fare FROM taxi_trips GROUP BY dropoff_zip"
)


def dropoff_zone_totals(trips: DataFrame) -> DataFrame:
    """Trips and total fare per dropoff ZIP, the dropoff-side mirror of the zone totals."""
    return trips.groupBy("dropoff_zip").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("fare_amount").alias("total_fare")
    )
