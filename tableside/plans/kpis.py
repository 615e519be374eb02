"""Headline delivery KPIs, each a single-row result.

The classic duration KPIs read the unitless minutes as an interval of
seconds, so they come out 60 times too small; the ``*_fixed`` forms use
minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableside.operators.relational import top_k
from tableside.plans.cleaning import CLEANED_SQL
from tableside.plans.delivery import order_first_times

# Length of one courier time slot, in minutes.
SLOT_MINUTES = 60


def _ratio(numerator, denominator):
    """Exact sum (or count) divided once, as a double; NULL for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def success_rate(runs: DataFrame) -> DataFrame:
    """Delivered dispatch rows as a percentage of all dispatch rows."""
    delivered = F.count_if(F.col("cancellation").isNull())
    return runs.agg(_ratio(delivered * 100, F.count(F.lit(1))).alias("delivery_success_rate"))


def mean_of(rows: DataFrame, value, name: str) -> DataFrame:
    """Mean of ``value`` over ``rows`` as a double (exact sum divided once)."""
    return rows.agg(_ratio(F.sum(value), F.count(value)).alias(name))


def _timed(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("cancellation").isNull() & F.col("duration").isNotNull())


def average_delivery_time(runs: DataFrame, minutes_as_seconds: bool) -> DataFrame:
    """Mean duration of delivered rows; ``minutes_as_seconds`` divides by 60."""
    rows = _timed(runs)
    count = F.count(F.lit(1)) * (60 if minutes_as_seconds else 1)
    return rows.agg(_ratio(F.sum(F.col("duration").cast("bigint")), count)
                    .alias("average_delivery_time_minutes"))


def courier_efficiency(runs: DataFrame, minutes_as_seconds: bool,
                       slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Delivery minutes as a percentage of one slot per delivery."""
    rows = _timed(runs)
    total = F.sum(F.col("duration").cast("bigint")) * 100
    slots = F.count(F.lit(1)) * slot_minutes * (60 if minutes_as_seconds else 1)
    return rows.agg(_ratio(total, slots).alias("runner_efficiency"))


def average_rating(ratings: DataFrame) -> DataFrame:
    return ratings.agg(_ratio(F.sum(F.col("rating").cast("bigint")), F.count("rating"))
                       .alias("average_customer_rating"))


def average_distance(runs: DataFrame) -> DataFrame:
    rows = runs.filter(F.col("cancellation").isNull())
    return rows.agg(_ratio(F.sum("distance"), F.count("distance"))
                    .alias("average_distance_covered"))


def peak_pickup_hour(runs: DataFrame) -> DataFrame:
    """Busiest pickup hour of delivered rows; a NULL pickup forms its own group."""
    counts = (runs.filter(F.col("cancellation").isNull())
              .groupBy(F.hour("pickup_time").alias("peak_hour"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    return top_k(counts, 1, [F.desc("order_count"), F.asc_nulls_first("peak_hour")])


def peak_order_hour(delivered_lines: DataFrame) -> DataFrame:
    """Hour of day in which most delivered orders were placed (earliest line time)."""
    counts = (order_first_times(delivered_lines)
              .groupBy(F.hour("order_time").alias("peak_hour"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    return top_k(counts, 1, [F.desc("order_count"), F.asc("peak_hour")])


def average_order_value(rows: DataFrame, price) -> DataFrame:
    """Mean ``price`` per row of ``rows``."""
    return mean_of(rows, price, "average_order_value")


def average_order_value_by_order(delivered_lines: DataFrame, price) -> DataFrame:
    """Mean value of a delivered order (sum of its line prices)."""
    per_order = delivered_lines.groupBy("order_id").agg(F.sum(price).alias("_value"))
    return mean_of(per_order, F.col("_value"), "average_order_value")


# Reference SQL (DuckDB dialect) of each KPI, built on the cleaned frames.
_sql = CLEANED_SQL.__add__

SUCCESS_RATE_SQL = _sql("""
SELECT CAST(100 * count(*) FILTER (WHERE cancellation IS NULL) AS DOUBLE) / count(*)
       AS delivery_success_rate FROM runs""")
AVERAGE_ORDER_VALUE_SQL = _sql("""
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS DOUBLE) / count(*)
       AS average_order_value FROM dmods""")
AVERAGE_ORDER_VALUE_FIXED_SQL = _sql("""
SELECT CAST(sum(v) AS DOUBLE) / count(*) AS average_order_value
FROM (SELECT order_id, sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) v FROM dlines GROUP BY 1)""")
AVERAGE_DELIVERY_TIME_SQL = _sql("""
SELECT CAST(sum(duration) AS DOUBLE) / (60 * count(*)) AS average_delivery_time_minutes
FROM runs WHERE cancellation IS NULL AND duration IS NOT NULL""")
AVERAGE_DELIVERY_TIME_FIXED_SQL = _sql("""
SELECT CAST(sum(duration) AS DOUBLE) / count(*) AS average_delivery_time_minutes
FROM runs WHERE cancellation IS NULL AND duration IS NOT NULL""")
COURIER_EFFICIENCY_SQL = _sql("""
SELECT CAST(100 * sum(duration) AS DOUBLE) / (60 * 60 * count(*)) AS runner_efficiency
FROM runs WHERE cancellation IS NULL AND duration IS NOT NULL""")
COURIER_EFFICIENCY_FIXED_SQL = _sql("""
SELECT CAST(100 * sum(duration) AS DOUBLE) / (60 * count(*)) AS runner_efficiency
FROM runs WHERE cancellation IS NULL AND duration IS NOT NULL""")
AVERAGE_RATING_SQL = """
SELECT CAST(sum(rating) AS DOUBLE) / count(rating) AS average_customer_rating
FROM customer_ratings"""
AVERAGE_DISTANCE_SQL = _sql("""
SELECT CAST(sum(distance) AS DOUBLE) / count(distance) AS average_distance_covered
FROM runs WHERE cancellation IS NULL""")
PEAK_HOUR_SQL = _sql("""
SELECT CAST(hour(pickup_time) AS INTEGER) AS peak_hour, count(*) AS order_count
FROM runs WHERE cancellation IS NULL GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 1""")
PEAK_HOUR_FIXED_SQL = _sql("""
SELECT CAST(hour(t) AS INTEGER) AS peak_hour, count(*) AS order_count
FROM (SELECT order_id, min(order_time) t FROM dlines GROUP BY 1)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""")
