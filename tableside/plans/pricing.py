"""Revenue, cost and profit of delivered pizzas.

Prices are whole currency units: 12 for pizza 1, 10 for any other pizza, plus
an optional fee per extra topping. Couriers are paid per km. Money and
distance are summed as exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableside.plans.cleaning import CLEANED_SQL

# Price of pizza 1, of every other pizza, and of one extra topping.
PREMIUM_PIZZA_ID = 1
PREMIUM_PRICE = 12
STANDARD_PRICE = 10
EXTRA_FEE = 1
# Price by pizza name, used by the profit report.
PRICE_BY_NAME = {"Smokehouse": 12, "Garden Patch": 10}
# Courier pay per km.
PAY_PER_KM = Decimal("0.30")


def base_price() -> Column:
    """12 for pizza 1, else 10 (NULL and unknown pizza ids pay 10)."""
    return F.when(F.col("pizza_id") == PREMIUM_PIZZA_ID, F.lit(PREMIUM_PRICE)).otherwise(
        F.lit(STANDARD_PRICE)).cast("bigint")


def line_price(extra_fee: int = EXTRA_FEE) -> Column:
    """Price of one pizza line: base price plus a fee per listed extra."""
    return base_price() + F.size("extras").cast("bigint") * extra_fee


def revenue(rows: DataFrame, price: Column) -> DataFrame:
    """Summed ``price`` over ``rows``; NULL when there are none."""
    return rows.agg(F.sum(price).cast("bigint").alias("total_cash_earned"))


def name_price() -> Column:
    expr = None
    for name, price in PRICE_BY_NAME.items():
        cond = F.col("pizza_name") == name
        expr = F.when(cond, F.lit(price)) if expr is None else expr.when(cond, F.lit(price))
    return expr.cast("bigint")


def profit_as_written(mods: DataFrame, names: DataFrame, runs: DataFrame,
                      per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """Revenue, per-km cost and courier pay combined as the classic report does.

    Distance is summed per modifier row, added to revenue, and multiplied by
    the number of distinct couriers.
    """
    rate = F.lit(per_km).cast("decimal(3,2)")
    rows = (mods.join(names, "pizza_id")
            .join(runs.select("order_id", "runner_id", "distance", "cancellation"), "order_id")
            .filter(F.col("cancellation").isNull()))
    sums = rows.agg(F.sum(name_price()).alias("total_pizza_cost"),
                    F.sum(F.col("distance") * rate).alias("_delivery"),
                    F.sum("distance").alias("_km"),
                    F.count_distinct("runner_id").alias("_couriers"))
    money = "decimal(20,2)"
    delivery = F.col("_delivery").cast(money)
    total = (F.col("total_pizza_cost") + F.col("_delivery")).cast(money)
    payment = (F.col("_couriers") * rate * F.col("_km")).cast(money)
    return sums.select("total_pizza_cost", delivery.alias("total_delivery_cost"),
                       total.alias("total_cost"), payment.alias("total_runner_payment"),
                       (total - payment).cast(money).alias("profit_left_over"))


def profit(lines: DataFrame, names: DataFrame, runs: DataFrame,
           per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """Pizza revenue of delivered lines, courier pay once per order, and the rest.

    ``lines`` are delivered lines. An order's distance is the largest
    distance among its delivered dispatch rows.
    """
    rate = F.lit(per_km).cast("decimal(3,2)")
    km_type = "decimal(19,1)"
    revenue_rows = lines.join(names, "pizza_id", "left").select(
        name_price().alias("_rev"), F.lit(None).cast(km_type).alias("_km"))
    delivered_ids = lines.select("order_id").distinct()
    km_rows = (runs.filter(F.col("cancellation").isNull())
               .groupBy("order_id").agg(F.max("distance").alias("km"))
               .join(delivered_ids, "order_id", "left_semi")
               .select(F.lit(None).cast("bigint").alias("_rev"),
                       F.col("km").cast(km_type).alias("_km")))
    # One global aggregate over both row kinds, instead of joining two totals.
    sums = revenue_rows.unionByName(km_rows).agg(
        F.coalesce(F.sum("_rev"), F.lit(0).cast("bigint")).alias("_rev"),
        F.coalesce(F.sum("_km"), F.lit(0).cast(km_type)).alias("_km"))
    money = "decimal(20,2)"
    payment = (F.col("_km") * rate).cast(money)
    return sums.select(
        F.col("_rev").alias("total_pizza_cost"),
        payment.alias("total_runner_payment"),
        (F.col("_rev") - payment).cast(money).alias("profit_left_over"))


# Reference SQL (DuckDB dialect) of each report, built on the cleaned frames.
_sql = CLEANED_SQL.__add__

REVENUE_SQL = _sql("""
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS total_cash_earned
FROM dmods""")
REVENUE_FIXED_SQL = _sql("""
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS BIGINT) AS total_cash_earned
FROM dlines""")
REVENUE_WITH_EXTRAS_SQL = _sql("""
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END
                + CASE WHEN extra IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS total_cash_earned
FROM dmods""")
REVENUE_WITH_EXTRAS_FIXED_SQL = _sql("""
SELECT CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras)) AS BIGINT)
       AS total_cash_earned FROM dlines""")
PROFIT_SQL = _sql("""
SELECT CAST(p AS BIGINT) AS total_pizza_cost, CAST(d AS DECIMAL(20,2)) AS total_delivery_cost,
       CAST(p + d AS DECIMAL(20,2)) AS total_cost, CAST(n * 0.30 * km AS DECIMAL(20,2))
       AS total_runner_payment, CAST(p + d - n * 0.30 * km AS DECIMAL(20,2)) AS profit_left_over
FROM (SELECT sum(CASE WHEN pizza_name = 'Smokehouse' THEN 12
                      WHEN pizza_name = 'Garden Patch' THEN 10 END) p,
             sum(distance * 0.30) d, sum(distance) km, count(DISTINCT runner_id) n
      FROM mods m JOIN pizza_names USING (pizza_id) JOIN runs r USING (order_id)
      WHERE r.cancellation IS NULL)""")
PROFIT_FIXED_SQL = _sql(""", rev AS (SELECT coalesce(sum(CASE WHEN pizza_name = 'Smokehouse' THEN 12
                                      WHEN pizza_name = 'Garden Patch' THEN 10 END), 0) p
             FROM dlines LEFT JOIN pizza_names USING (pizza_id)),
     km AS (SELECT coalesce(sum(k), 0) k FROM (
              SELECT order_id, max(distance) k FROM runs WHERE cancellation IS NULL
              AND order_id IN (SELECT order_id FROM order_lines) GROUP BY 1))
SELECT CAST(p AS BIGINT) AS total_pizza_cost, CAST(0.30 * k AS DECIMAL(20,2)) AS total_runner_payment,
       CAST(p - 0.30 * k AS DECIMAL(20,2)) AS profit_left_over FROM rev, km""")
