"""Approximate distinct counts and percentiles.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose state
per group is a fixed-size register array merged on the mappers, so a busy
day or a hot customer costs the same as a quiet one. Groups whose estimate
is small are recounted exactly, which makes counts below a threshold exact
while large groups keep the bounded sketch cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
SKETCH_RSD = 0.01
# Counts below this are always exact.
EXACT_BELOW = 100
# Rank accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, keys: Sequence[str], value: str, name: str,
                      exact_below: int = EXACT_BELOW, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per group, the number of distinct ``value``: exact when small, else estimated.

    A group is recounted exactly when its estimate is below 1.5 x
    ``exact_below``; with a 1% sketch error a true count below
    ``exact_below`` is never estimated that high. Only the small groups'
    rows are shuffled for the exact count.
    """
    estimates = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = estimates.filter(F.col("_est") < int(exact_below * 1.5)).select(*keys)
    exact = (df.join(small, list(keys), "left_semi").groupBy(*keys)
             .agg(F.count_distinct(value).alias("_exact")))
    return (estimates.join(exact, list(keys), "left")
            .select(*keys, F.coalesce("_exact", "_est").cast("bigint").alias(name)))


def daily_customers(lines: DataFrame) -> DataFrame:
    """Distinct ordering customers per calendar day of order time."""
    rows = lines.select(F.to_date("order_time").alias("order_date"), "customer_id")
    return distinct_estimate(rows, ["order_date"], "customer_id", "customers")


def monthly_topping_demand(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Distinct customers adding each topping as an extra, per month."""
    rows = (lines.select(F.trunc("order_time", "month").alias("month"), "customer_id",
                         F.explode(F.array_distinct("extras")).alias("topping_id"))
            .join(toppings, "topping_id")
            .select("month", "topping_name", "customer_id"))
    return distinct_estimate(rows, ["month", "topping_name"], "customer_id", "customers")


def duration_percentiles(runs: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile delivery minutes per courier.

    The percentile sketch returns durations that occur in the data, within
    ``n / accuracy`` ranks of the exact ones.
    """
    rows = runs.filter(F.col("cancellation").isNull() & F.col("duration").isNotNull())
    pct = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (rows.groupBy("runner_id").agg(pct.alias("_p"))
            .select("runner_id", F.col("_p")[0].cast("int").alias("p50"),
                    F.col("_p")[1].cast("int").alias("p90")))
