"""Grouped sums, counts, checks and previews on small hand-built inputs."""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripflow.operators import aggregates as agg

SCHEMA = "pickup_zip INT, fare_amount DOUBLE"
# Each case: ZIP, its fares, and the expected total.
EDGE_ROWS = [
    (1, 10.5), (1, 4.25), (1, None),      # null fares are skipped
    (2, None),                            # an all-null group totals null, not 0
    (None, 3.0), (None, 2.0),             # null keys form one group
    (3, -2.5), (3, 2.5),                  # negative fares count
    (4, float("nan")), (4, 1.0),          # NaN propagates
    (5, 7.0), (5, 7.0),                   # repeated rows count each time
]


def test_zone_totals_edge_cases(spark):
    got = {r.pickup_zip: r.total_fare for r in agg.zone_totals(spark.createDataFrame(EDGE_ROWS, SCHEMA)).collect()}
    assert set(got) == {1, 2, None, 3, 4, 5}
    assert got[1] == 14.75 and got[2] is None and got[None] == 5.0 and got[3] == 0.0
    assert math.isnan(got[4]) and got[5] == 14.0


def test_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert agg.zone_totals(empty).count() == 0
    assert agg.row_count(empty).first().n_rows == 0
    assert agg.check_row_count(empty).first().passed is False


def test_check_row_count_boundary(spark):
    five = spark.createDataFrame([(i, 1.0) for i in range(5)], SCHEMA)
    six = five.unionByName(spark.createDataFrame([(9, None)], SCHEMA))
    assert tuple(agg.check_row_count(five, 5).first()) == (5, False)
    assert tuple(agg.check_row_count(six, 5).first()) == (6, True)


def test_row_count_keeps_repeats_and_nulls(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, 2.0)], SCHEMA)
    assert agg.row_count(df).first().n_rows == 3


def test_preview_sizes(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(7)], SCHEMA)
    assert agg.preview(df, 5).count() == 5
    assert agg.preview(df, 50).count() == 7
    ordered = [r.pickup_zip for r in agg.preview(df, 3, order_by=["fare_amount"]).collect()]
    assert ordered == [0, 1, 2]


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 0.125), (1, 0.005), (2, -0.125), (3, float("nan")), (3, None)], SCHEMA)
    got = {r.pickup_zip: r.total_fare for r in agg.zone_totals_cents(df).collect()}
    assert got[1] == Decimal("0.14") and got[2] == Decimal("-0.13") and got[3] is None
    assert agg.zone_totals_cents(df).schema["total_fare"].dataType.simpleString() == "decimal(28,2)"


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.integers(-100_000, 100_000)), min_size=1, max_size=60),
    st.integers(1, 7),
)
def test_cents_do_not_depend_on_partitioning(spark, rows, parts):
    df = spark.createDataFrame([(z, c / 100) for z, c in rows], SCHEMA)
    one = {r.pickup_zip: r.total_fare for r in agg.zone_totals_cents(df.repartition(1)).collect()}
    many = {r.pickup_zip: r.total_fare for r in agg.zone_totals_cents(df.repartition(parts)).collect()}
    assert one == many
    assert sum(one.values()) == sum(Decimal(c) / 100 for _, c in rows)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20_000).select((F.col("id") % 5_000).cast("int").alias("pickup_zip"))
    n = agg.approx_distinct(df.unionByName(df), "pickup_zip").first().n_distinct
    assert abs(n - 5_000) / 5_000 < 0.05


def test_zone_totals_plan_reads_two_columns_and_shuffles_once(spark, sf001, capsys):
    from tripflow import jobs

    jobs.zone_fare_totals(spark, sf001).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<fare_amount:double,pickup_zip:int>" in plan
    assert plan.count("Exchange (") == 1
    assert "partial_sum" in plan
    assert "Python" not in plan
