"""Star schema of the delivery service: order lines as facts, with pizzas, couriers, customers and dates.

Pizzas and couriers have keys from 1, in the order of their ids; row 0 stands for a
missing or unknown one, so that joining facts to a dimension never loses a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableside.operators.relational import dense_serial_id
from tableside.plans.cleaning import CLEANED_SQL
from tableside.plans.pricing import line_price
from tableside.plans.profiles import order_status

UNKNOWN = 0
# Column that facts share with each dimension.
KEYS = {"pizzas": "pizza_key", "couriers": "courier_key", "customers": "customer_id", "dates": "order_date"}


def keyed_dimension(rows: DataFrame, id_column: str, key: str, num_buckets: int) -> DataFrame:
    """``rows`` with a ``key`` from 1 in the order of their unique ids, and row 0 with NULL in all other columns."""
    unknown = rows.sparkSession.range(1).select(F.lit(UNKNOWN).cast("bigint").alias(key))
    keyed = dense_serial_id(rows, [id_column], id_column, num_buckets, key)
    return keyed.withColumn(key, F.col(key).cast("bigint")).unionByName(unknown, allowMissingColumns=True)


def order_line_facts(order_lines: DataFrame, runs: DataFrame, pizzas: DataFrame, couriers: DataFrame) -> DataFrame:
    """One row per order line with its price, its order's status and the keys of pizza and courier.

    Couriers are looked up once per order, before the lines are joined.
    """
    outcomes = (order_status(runs).join(couriers.select("runner_id", "courier_key"), "runner_id", "left")
                .select("order_id", "status", "courier_key"))
    lines = order_lines.join(outcomes, "order_id", "left").join(pizzas.select("pizza_id", "pizza_key"), "pizza_id", "left")
    return lines.select(
        "order_id", "line_no", F.to_date("order_time").alias("order_date"), "customer_id",
        F.coalesce("pizza_key", F.lit(UNKNOWN)).cast("bigint").alias("pizza_key"),
        F.coalesce("courier_key", F.lit(UNKNOWN)).cast("bigint").alias("courier_key"),
        F.coalesce("status", F.lit("undispatched")).alias("status"), line_price().cast("bigint").alias("price"))


def customers(order_lines: DataFrame) -> DataFrame:
    """Every customer with the days of the first and latest order."""
    day = F.to_date("order_time")
    return order_lines.groupBy("customer_id").agg(F.min(day).alias("first_order"), F.max(day).alias("latest_order"))


def dates(order_lines: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order, also those without one; weeks as in ISO 8601."""
    span = order_lines.agg(F.min("order_time").alias("first"), F.max("order_time").alias("last"))
    days = span.select(F.explode(F.sequence(F.to_date("first"), F.to_date("last"))).alias("order_date"))
    return days.select(
        "order_date", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
        F.month("order_date").alias("month"), F.weekofyear("order_date").alias("iso_week"),
        (F.weekday("order_date") + 1).alias("iso_weekday"))


def star_schema(order_lines: DataFrame, runs: DataFrame, pizza_names: DataFrame, runners: DataFrame,
                num_buckets: int) -> dict[str, DataFrame]:
    """The fact table and its four dimensions by name; keys are numbered in ``num_buckets`` tasks."""
    pizzas = keyed_dimension(pizza_names, "pizza_id", "pizza_key", num_buckets)
    couriers = keyed_dimension(runners, "runner_id", "courier_key", num_buckets)
    return {"facts": order_line_facts(order_lines, runs, pizzas, couriers), "pizzas": pizzas, "couriers": couriers,
            "customers": customers(order_lines), "dates": dates(order_lines)}


def check_keys(tables: dict[str, DataFrame]) -> None:
    """Raise ``ValueError`` unless every key in the facts has exactly one row in its dimension."""
    for name, key in KEYS.items():
        used = tables["facts"].groupBy(key).agg(F.count(F.lit(1)).alias("lines"))
        found = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        wrong = used.join(found, key, "left").filter("rows IS NULL OR rows > 1").select(key).take(5)
        if wrong:
            raise ValueError(f"facts need exactly one row in {name} for {key} {[row[0] for row in wrong]}")


# Reference SQL (DuckDB dialect) of the fact table.
FACTS_SQL = CLEANED_SQL + """,
pizzas AS (SELECT pizza_id, row_number() OVER (ORDER BY pizza_id) AS pizza_key FROM pizza_names),
couriers AS (SELECT runner_id, row_number() OVER (ORDER BY runner_id) AS courier_key FROM runners),
outcomes AS (
  SELECT order_id, CASE WHEN bool_or(cancellation IS NULL) THEN 'delivered' ELSE 'cancelled' END AS status,
         min(runner_id) FILTER (pickup_time IS NOT DISTINCT FROM latest) AS runner_id
  FROM (SELECT *, max(pickup_time) OVER (PARTITION BY order_id) AS latest FROM runs) GROUP BY order_id)
SELECT order_id, line_no, order_time::DATE AS order_date, customer_id, coalesce(pizza_key, 0) AS pizza_key,
       coalesce(courier_key, 0) AS courier_key, coalesce(status, 'undispatched') AS status,
       CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras) AS price
FROM order_lines LEFT JOIN outcomes USING (order_id) LEFT JOIN pizzas USING (pizza_id) LEFT JOIN couriers USING (runner_id)"""
