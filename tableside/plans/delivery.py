"""Courier and delivery experience reports.

Durations are whole minutes, distances ``decimal(9,1)`` km. Means that are
reported rounded are computed as an exact decimal ratio of a sum and a count
and then rounded half away from zero, so the result does not depend on
floating-point summation order or partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableside.functions.parsing import exact_ratio, round_half_up, seconds_between
from tableside.plans.cleaning import CLEANED_SQL

# Start of the first seven-day signup period.
SIGNUP_ANCHOR = dt.date(2021, 1, 1)


def weekly_signups_iso(runners: DataFrame) -> DataFrame:
    """Couriers registered per ISO week number, years pooled; NULL dates their own row."""
    return runners.groupBy(F.weekofyear("registration_date").alias("week_joined")).agg(
        F.count("runner_id").alias("runner_signed"))


def weekly_signups(runners: DataFrame, anchor: dt.date = SIGNUP_ANCHOR) -> DataFrame:
    """Couriers registered per seven-day period counted from ``anchor`` (week 1)."""
    days = F.datediff(F.col("registration_date"), F.lit(anchor))
    week = (F.floor(days / 7) + 1).cast("int")
    return (runners.filter(F.col("registration_date").isNotNull())
            .groupBy(week.alias("week_joined"))
            .agg(F.count(F.lit(1)).alias("runner_signed")))


def _mean_minutes(seconds_col: str, digits: int = 2, precision: int = 12):
    """Rounded mean minutes of non-NULL second counts."""
    mean = exact_ratio(F.sum(seconds_col), F.count(seconds_col) * 60)
    return round_half_up(mean, digits, precision)


def pickup_minutes_as_written(mods: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per courier over modifier rows (left join)."""
    rows = mods.join(runs.select("order_id", "runner_id", "pickup_time"), "order_id", "left")
    lag = seconds_between(F.col("order_time"), F.col("pickup_time"))
    return (rows.withColumn("_secs", lag).groupBy("runner_id")
            .agg(_mean_minutes("_secs").alias("time_require_estm")))


def order_first_times(lines: DataFrame) -> DataFrame:
    """Earliest order time of each order."""
    return lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))


def order_pickup_lags(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (courier, order): seconds from the order's earliest order time to the
    courier's earliest pickup of it. Orders without a pickup are absent."""
    pickups = (runs.filter(F.col("pickup_time").isNotNull())
               .groupBy("runner_id", "order_id").agg(F.min("pickup_time").alias("pickup")))
    return (pickups.join(order_first_times(lines), "order_id")
            .select("runner_id", "order_id",
                    seconds_between(F.col("order_time"), F.col("pickup")).alias("lag_secs")))


def pickup_minutes(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per courier, each order once."""
    return (order_pickup_lags(lines, runs).groupBy("runner_id")
            .agg(_mean_minutes("lag_secs").alias("time_require_estm")))


def prep_by_size_as_written(mods: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes by modifier rows per (order, lag) group."""
    rows = runs.select("order_id", "pickup_time").join(mods, "order_id")
    groups = (rows.withColumn("_secs", seconds_between(F.col("order_time"), F.col("pickup_time")))
              .groupBy("order_id", "_secs").agg(F.count("pizza_id").alias("qty_pizzas")))
    return groups.groupBy("qty_pizzas").agg(_mean_minutes("_secs").alias("avg_prep_time"))


def prep_by_size(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes by pizzas per order, orders with a pickup."""
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("qty_pizzas"),
                                              F.min("order_time").alias("order_time"))
    pickups = (runs.filter(F.col("pickup_time").isNotNull())
               .groupBy("order_id").agg(F.min("pickup_time").alias("pickup")))
    rows = per_order.join(pickups, "order_id").withColumn(
        "_secs", seconds_between(F.col("order_time"), F.col("pickup")))
    return rows.groupBy("qty_pizzas").agg(_mean_minutes("_secs").alias("avg_prep_time"))


def _mean_km(col: str):
    return round_half_up(exact_ratio(F.sum(col), F.count(col)), 1, 10)


def distance_by_customer_as_written(mods: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean delivered km per customer over modifier rows."""
    rows = (mods.join(runs.select("order_id", "distance", "cancellation"), "order_id")
            .filter(F.col("cancellation").isNull()))
    return rows.groupBy("customer_id").agg(_mean_km("distance").alias("dist_trav"))


def distance_by_customer(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean delivered km per customer, each order once (its delivered rows' mean)."""
    per_order = (runs.filter(F.col("cancellation").isNull())
                 .groupBy("order_id")
                 .agg(exact_ratio(F.sum("distance"), F.count("distance")).alias("km")))
    owners = lines.select("order_id", "customer_id").distinct()
    rows = owners.join(per_order.filter(F.col("km").isNotNull()), "order_id")
    return rows.groupBy("customer_id").agg(
        round_half_up(F.avg("km"), 1, 10).alias("dist_trav"))


def duration_range(runs: DataFrame) -> DataFrame:
    return runs.agg((F.max("duration") - F.min("duration")).cast("int")
                    .alias("duration_difference"))


def speed(runs: DataFrame) -> DataFrame:
    """Mean km/h per courier and delivered order, rounded to 1 decimal."""
    kmph = F.try_divide(F.col("distance") * 60, F.col("duration").cast("decimal(10,0)"))
    return (runs.filter(F.col("cancellation").isNull())
            .withColumn("_kmph", F.when(F.col("duration") != 0, kmph))
            .groupBy("runner_id", "order_id")
            .agg(round_half_up(F.avg("_kmph"), 1, 10).alias("average_kmph")))


def success_by_courier(runs: DataFrame) -> DataFrame:
    """Dispatch rows, delivered rows and the delivered fraction per courier."""
    per = runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("cancellation").isNull()).alias("successful_deliveries"))
    share = exact_ratio(F.col("successful_deliveries"), F.col("total_deliveries"))
    return per.withColumn("perc_successful", round_half_up(share, 2, 5))


# Reference SQL (DuckDB dialect) of each report, built on the cleaned frames.
_sql = CLEANED_SQL.__add__
# Mean minutes of second counts, rounded half away from zero to 2 decimals
# with integer arithmetic only.
_MEAN_MIN = ("CAST(sign(sum({s})) * ((200 * abs(sum({s})) + 60 * count({s})) "
             "// (120 * count({s}))) / 100 AS DECIMAL(12,2))")

WEEKLY_SIGNUPS_SQL = _sql("""
SELECT CAST(weekofyear(registration_date) AS INTEGER) AS week_joined, count(runner_id) AS runner_signed
FROM runners GROUP BY 1""")
WEEKLY_SIGNUPS_FIXED_SQL = _sql("""
SELECT CAST(floor((registration_date - DATE '2021-01-01') / 7) + 1 AS INTEGER) AS week_joined,
       count(*) AS runner_signed
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1""")
PICKUP_MINUTES_SQL = _sql(f"""
SELECT runner_id, {_MEAN_MIN.format(s='secs')} AS time_require_estm
FROM (SELECT r.runner_id, date_diff('second', m.order_time, r.pickup_time) AS secs
      FROM mods m LEFT JOIN runs r USING (order_id)) GROUP BY 1""")
PICKUP_MINUTES_FIXED_SQL = _sql(f"""
SELECT runner_id, {_MEAN_MIN.format(s='secs')} AS time_require_estm
FROM (SELECT p.runner_id, date_diff('second', o.t, p.pickup) AS secs
      FROM (SELECT runner_id, order_id, min(pickup_time) pickup FROM runs
            WHERE pickup_time IS NOT NULL GROUP BY 1, 2) p
      JOIN (SELECT order_id, min(order_time) t FROM order_lines GROUP BY 1) o USING (order_id))
GROUP BY 1""")
PREP_BY_SIZE_SQL = _sql(f"""
SELECT qty_pizzas, {_MEAN_MIN.format(s='secs')} AS avg_prep_time
FROM (SELECT order_id, date_diff('second', m.order_time, r.pickup_time) AS secs,
             count(pizza_id) AS qty_pizzas
      FROM runs r JOIN mods m USING (order_id) GROUP BY 1, 2) GROUP BY 1""")
PREP_BY_SIZE_FIXED_SQL = _sql(f"""
SELECT qty_pizzas, {_MEAN_MIN.format(s='secs')} AS avg_prep_time
FROM (SELECT o.qty_pizzas, date_diff('second', o.t, p.pickup) AS secs
      FROM (SELECT order_id, count(*) qty_pizzas, min(order_time) t FROM order_lines GROUP BY 1) o
      JOIN (SELECT order_id, min(pickup_time) pickup FROM runs WHERE pickup_time IS NOT NULL
            GROUP BY 1) p USING (order_id))
GROUP BY 1""")
DISTANCE_BY_CUSTOMER_SQL = _sql("""
SELECT customer_id,
       CAST((2 * CAST(sum(distance) * 10 AS HUGEINT) + count(distance))
            // (2 * count(distance)) / 10 AS DECIMAL(10,1)) AS dist_trav
FROM mods m JOIN runs r USING (order_id) WHERE r.cancellation IS NULL GROUP BY 1""")
DURATION_RANGE_SQL = _sql(
    "SELECT CAST(max(duration) - min(duration) AS INTEGER) AS duration_difference FROM runs")
SUCCESS_BY_COURIER_SQL = _sql("""
SELECT runner_id, count(*) AS total_deliveries,
       count(*) FILTER (WHERE cancellation IS NULL) AS successful_deliveries,
       CAST((200 * count(*) FILTER (WHERE cancellation IS NULL) + count(*))
            // (2 * count(*)) / 100 AS DECIMAL(5,2)) AS perc_successful
FROM runs GROUP BY 1""")
DISTANCE_BY_CUSTOMER_FIXED_SQL = _sql("""
SELECT customer_id,
       CAST((sum(q) + count(*) * 500000000) // (count(*) * 1000000000) / 10 AS DECIMAL(10,1))
       AS dist_trav
FROM (SELECT DISTINCT order_id, customer_id FROM order_lines) o
JOIN (SELECT order_id,
             CAST(sum(distance) * 10 AS HUGEINT) * 1000000000 // count(distance) AS q
      FROM runs WHERE cancellation IS NULL GROUP BY 1 HAVING count(distance) > 0) d USING (order_id)
GROUP BY 1""")
SPEED_SQL = _sql("""
SELECT runner_id, order_id,
       CAST((sum(q) + count(q) * 500000000) // (count(q) * 1000000000) / 10 AS DECIMAL(10,1))
       AS average_kmph
FROM (SELECT runner_id, order_id,
             CASE WHEN duration <> 0 THEN
                  CAST(distance * 10 AS HUGEINT) * 60 * 1000000000 // duration END AS q
      FROM runs WHERE cancellation IS NULL)
GROUP BY 1, 2""")
