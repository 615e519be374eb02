"""Order volume reports.

Each report comes in two forms. The classic form keeps the long-standing
definition and counts the modifier grain (``mods``: one row per pizza and
modifier position), so a pizza with two exclusions counts twice. The ``*_fixed``
form counts pizzas at line grain and calls an order delivered only when a
dispatch row for it has no cancellation.

All inputs are cleaned frames from :mod:`tableside.plans.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableside.operators.relational import top_k
from tableside.plans.cleaning import CLEANED_SQL


def _count() -> Column:
    return F.count(F.lit(1))


def delivered_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner join to dispatch rows, keeping those without cancellation.

    An order with two dispatch rows is repeated, as a plain join does.
    """
    return (rows.join(runs.select("order_id", "cancellation"), "order_id")
            .filter(F.col("cancellation").isNull()))


def item_count(rows: DataFrame) -> DataFrame:
    """Number of rows, reported as pizzas ordered."""
    return rows.agg(_count().alias("pizza_orders"))


def distinct_orders(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count_distinct("order_id").alias("distinct_orders"))


def successful_orders(runs: DataFrame) -> DataFrame:
    """Delivered dispatch rows as one total."""
    return runs.agg(F.count_if(F.col("cancellation").isNull()).alias("successful_orders"))


def successful_by_courier(runs: DataFrame) -> DataFrame:
    """Distinct delivered orders per courier, 0 for couriers with none."""
    delivered = F.when(F.col("cancellation").isNull(), F.col("order_id"))
    return runs.groupBy("runner_id").agg(F.count_distinct(delivered).alias("successful_orders"))


def delivered_by_type(rows: DataFrame) -> DataFrame:
    """Delivered rows per pizza id; ``rows`` are already restricted to deliveries."""
    return rows.groupBy(F.col("pizza_id").alias("pizzas")).agg(
        _count().alias("successfully_delivered"))


def type_by_customer(rows: DataFrame, first: int = 1, second: int = 2) -> DataFrame:
    """Rows of pizza ``first`` and of pizza ``second`` per customer."""
    return rows.groupBy("customer_id").agg(
        F.count_if(F.col("pizza_id") == first).alias("meatlover"),
        F.count_if(F.col("pizza_id") == second).alias("vegetarian"))


def largest(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` orders with most rows, ties to the smaller order id."""
    counts = rows.groupBy("order_id").agg(_count().alias("most_ordered"))
    return top_k(counts, k, [F.desc("most_ordered"), F.asc("order_id")])


def changed_vs_plain(rows: DataFrame, changed: Column) -> DataFrame:
    """Rows with and without a change per customer."""
    return rows.groupBy("customer_id").agg(
        F.count_if(changed).alias("changes_made"),
        F.count_if(~changed).alias("changes_not_made"))


def both_changes(rows: DataFrame, both: Column) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.count_if(both).alias("changes_made"))


def mod_changed() -> Column:
    return F.col("exclusion").isNotNull() | F.col("extra").isNotNull()


def mod_both() -> Column:
    return F.col("exclusion").isNotNull() & F.col("extra").isNotNull()


def line_changed() -> Column:
    return (F.size("exclusions") > 0) | (F.size("extras") > 0)


def line_both() -> Column:
    return (F.size("exclusions") > 0) & (F.size("extras") > 0)


def changed_vs_plain_as_written(mods: DataFrame, runs: DataFrame) -> DataFrame:
    """Left join to dispatch rows: undispatched orders count as delivered."""
    rows = (mods.join(runs.select("order_id", "cancellation"), "order_id", "left")
            .filter(F.col("cancellation").isNull()))
    return changed_vs_plain(rows, mod_changed())


def by_hour(rows: DataFrame) -> DataFrame:
    """Rows per hour of order time, busiest first."""
    counts = rows.groupBy(F.hour("order_time").alias("hour")).agg(
        _count().alias("order_count"))
    return counts.orderBy(F.desc("order_count"), F.asc("hour"))


def by_weekday(rows: DataFrame) -> DataFrame:
    """Rows per weekday of order time (Sunday = 0), busiest first."""
    counts = rows.groupBy((F.dayofweek("order_time") - 1).alias("day_of_week")).agg(
        _count().alias("count_of_orders"))
    return counts.orderBy(F.desc("count_of_orders"), F.asc("day_of_week"))


# Reference SQL (DuckDB dialect) of each report, built on the cleaned frames.
_sql = CLEANED_SQL.__add__


ITEM_COUNT_SQL = _sql("SELECT count(*) AS pizza_orders FROM mods")
ITEM_COUNT_FIXED_SQL = _sql("SELECT count(*) AS pizza_orders FROM order_lines")
DISTINCT_COUNT_SQL = _sql("SELECT count(DISTINCT order_id) AS distinct_orders FROM mods")
SUCCESSFUL_SQL = _sql(
    "SELECT count(*) AS successful_orders FROM runs WHERE cancellation IS NULL")
SUCCESSFUL_FIXED_SQL = _sql("""
SELECT runner_id, count(DISTINCT CASE WHEN cancellation IS NULL THEN order_id END)
       AS successful_orders FROM runs GROUP BY 1""")
DELIVERED_BY_TYPE_SQL = _sql(
    "SELECT pizza_id AS pizzas, count(*) AS successfully_delivered FROM dmods GROUP BY 1")
DELIVERED_BY_TYPE_FIXED_SQL = _sql(
    "SELECT pizza_id AS pizzas, count(*) AS successfully_delivered FROM dlines GROUP BY 1")
TYPE_BY_CUSTOMER_SQL = _sql("""
SELECT customer_id, count(*) FILTER (WHERE pizza_id = 1) AS meatlover,
       count(*) FILTER (WHERE pizza_id = 2) AS vegetarian FROM mods GROUP BY 1""")
TYPE_BY_CUSTOMER_FIXED_SQL = _sql("""
SELECT customer_id, count(*) FILTER (WHERE pizza_id = 1) AS meatlover,
       count(*) FILTER (WHERE pizza_id = 2) AS vegetarian FROM order_lines GROUP BY 1""")
LARGEST_SQL = _sql("""
SELECT order_id, count(*) AS most_ordered FROM mods GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 4""")
LARGEST_FIXED_SQL = _sql("""
SELECT order_id, count(*) AS most_ordered FROM dlines GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""")
CHANGED_VS_PLAIN_SQL = _sql("""
SELECT customer_id,
       count(*) FILTER (WHERE exclusion IS NOT NULL OR extra IS NOT NULL) AS changes_made,
       count(*) FILTER (WHERE exclusion IS NULL AND extra IS NULL) AS changes_not_made
FROM mods m LEFT JOIN runs r USING (order_id) WHERE r.cancellation IS NULL GROUP BY 1""")
CHANGED_VS_PLAIN_FIXED_SQL = _sql("""
SELECT customer_id,
       count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS changes_made,
       count(*) FILTER (WHERE len(exclusions) = 0 AND len(extras) = 0) AS changes_not_made
FROM dlines GROUP BY 1""")
BOTH_CHANGES_SQL = _sql("""
SELECT customer_id, count(*) FILTER (WHERE exclusion IS NOT NULL AND extra IS NOT NULL)
       AS changes_made FROM dmods GROUP BY 1""")
BOTH_CHANGES_FIXED_SQL = _sql("""
SELECT customer_id, count(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0)
       AS changes_made FROM dlines GROUP BY 1""")
BY_HOUR_SQL = _sql("""
SELECT CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS order_count FROM mods
GROUP BY 1 ORDER BY 2 DESC, 1""")
BY_HOUR_FIXED_SQL = _sql("""
SELECT CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS order_count FROM order_lines
GROUP BY 1 ORDER BY 2 DESC, 1""")
BY_WEEKDAY_SQL = _sql("""
SELECT CAST(dayofweek(order_time) AS INTEGER) AS day_of_week, count(*) AS count_of_orders
FROM mods GROUP BY 1 ORDER BY 2 DESC, 1""")
BY_WEEKDAY_FIXED_SQL = _sql("""
SELECT CAST(dayofweek(order_time) AS INTEGER) AS day_of_week, count(*) AS count_of_orders
FROM order_lines GROUP BY 1 ORDER BY 2 DESC, 1""")
