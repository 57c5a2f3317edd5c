"""What a trip should cost, learned from past trips.

A fare follows from distance and time.  Both slopes come from means and
covariances, which Spark sums up in one pass with partial aggregates, so
training costs one scan however many trips there are.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values beyond so many times the 99th percentile are taken for errors.
_IMPLAUSIBLE = 5


@dataclass
class FareModel:
    """Mean values of trips, the highest plausible ones, and what a mile and a minute add to the fare.

    ``both`` are the slopes where distance and minutes are known, ``single`` where only one of them is.
    """

    highest: dict[str, float]
    mean: dict[str, float]
    both: dict[str, float]
    single: dict[str, float]

    def estimate(self) -> Column:
        """The estimated fare of a trip: a finite number, never null, whatever columns are null or implausible."""
        known = {name: _plausible(value, self.highest[name]) for name, value in _features().items()}
        add = lambda slopes, name: F.lit(slopes[name]) * (known[name] - F.lit(self.mean[name]))
        return F.lit(self.mean["fare"]) + F.coalesce(
            add(self.both, "miles") + add(self.both, "minutes"), add(self.single, "miles"), add(self.single, "minutes"), F.lit(0.0))


def _features() -> dict[str, Column]:
    micros = F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")
    return {"miles": F.col("trip_distance"), "minutes": micros / F.lit(60e6)}


def _plausible(value: Column, highest: float) -> Column:
    return F.when((value > 0) & (value <= highest), value)


def learn_fares(trips: DataFrame) -> FareModel:
    """Learn from all ``trips`` with a plausible fare, distance and duration.

    Two scans: one finds what is plausible, the other sums up.  Without such
    trips every estimate is 0.
    """
    columns = _features() | {"fare": F.col("fare_amount")}
    trips = trips.select(*[value.alias(name) for name, value in columns.items()])
    high = trips.agg(*[F.percentile_approx(_plausible(F.col(c), sys.float_info.max), 0.99, 1000).alias(c) for c in columns]).first()
    highest = {c: _IMPLAUSIBLE * (high[c] or 0.0) for c in columns}
    whole = trips.select(*[_plausible(F.col(c), highest[c]).alias(c) for c in columns]).dropna()
    pairs = [(a, b) for a in columns for b in columns]
    sums = whole.agg(*[F.avg(c).alias(c) for c in columns], *[F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs]).first()
    mean = {c: sums[c] or 0.0 for c in columns}
    cov = {(a, b): sums[f"{a}_{b}"] or 0.0 for a, b in pairs}
    slope = lambda top, bottom: top / bottom if bottom > 1e-9 else 0.0
    single = {c: slope(cov[c, "fare"], cov[c, c]) for c in ("miles", "minutes")}
    spread = cov["miles", "miles"] * cov["minutes", "minutes"] - cov["miles", "minutes"] ** 2
    both = {a: slope(cov[a, "fare"] * cov[b, b] - cov[b, "fare"] * cov["miles", "minutes"], spread)
            for a, b in (("miles", "minutes"), ("minutes", "miles"))}
    # Where distance and time always go together, distance alone decides.
    return FareModel(highest, mean, both if spread > 1e-9 else {"miles": single["miles"], "minutes": 0.0}, single)


def fare_estimates(trips: DataFrame, held_back_from: datetime) -> DataFrame:
    """``trip_id``, ``fare_amount``, ``held_back`` and ``estimated_fare`` for every trip.

    Trips picked up at or after ``held_back_from`` play no part in learning, so
    they show how good the estimates are; trips without a pickup time do.
    """
    held_back = F.coalesce(F.col("tpep_pickup_datetime") >= F.lit(held_back_from), F.lit(False))
    model = learn_fares(trips.where(~held_back))
    return trips.select("trip_id", "fare_amount", held_back.alias("held_back"), model.estimate().alias("estimated_fare"))
