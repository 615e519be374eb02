"""Whether delivery customers come back, by month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(customer_orders: DataFrame) -> DataFrame:
    """Share of each monthly cohort that orders again in the months after its first.

    A customer's months are collected as a set, which mappers combine, so one who
    places a large share of all orders adds no more than a few values. Months in
    which nobody of a cohort ordered have no row.
    """
    month = F.trunc(F.to_date("order_time"), "month")
    customers = customer_orders.groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    active = customers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    # All of a cohort are active in its first month, so the largest count is its size.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_since", size.alias("cohort_size"), "customers",
                         (F.col("customers") / size).alias("retention"))


# Reference SQL (DuckDB dialect).
CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_time) AS DATE) AS month FROM customer_orders),
firsts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, cohort_size, count(*) AS customers,
       count(*) / any_value(cohort_size) AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, months_since, cohort_size"""
