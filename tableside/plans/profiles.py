"""Per-order, per-courier, per-day and sales summaries over the cleaned frames.

Every summary is keyed by one entity (order, courier, day, pizza type or
customer). Inputs are first reduced to one row per order with aggregates
that combine on the mappers; the per-order frames are then joined on
``order_id``, which Spark plans as co-partitioned sort-merge joins.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableside.operators.relational import top_k
from tableside.plans.cleaning import CLEANED_SQL
from tableside.plans.delivery import order_pickup_lags
from tableside.plans.pricing import PAY_PER_KM, line_price


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of each order and how many rating rows it had.

    The latest ``rating_time`` wins; among rows at that time the larger
    rating, then the larger comment (NULL lowest) wins, so exact resends
    collapse and the choice does not depend on input order.
    """
    pick = F.max(F.struct(F.col("rating_time").alias("t"), F.col("rating").alias("r"),
                          F.col("comments").alias("c")))
    return (ratings.groupBy("order_id")
            .agg(pick.alias("_p"), F.count(F.lit(1)).alias("ratings"))
            .select("order_id", F.col("_p.r").alias("rating"), F.col("_p.c").alias("comments"),
                    F.col("_p.t").alias("rating_time"), "ratings"))


def current_rating(ratings: DataFrame) -> DataFrame:
    """``rating`` of each order as in :func:`latest_ratings`, which comments never decide."""
    pick = F.max(F.struct("rating_time", "rating"))
    return ratings.groupBy("order_id").agg(pick.alias("_p")).select("order_id", "_p.rating")


def order_status(runs: DataFrame) -> DataFrame:
    """Per dispatched order: delivery status and its latest-pickup dispatch row.

    The kept row has the latest pickup time (NULL last), ties to the smaller
    courier id.
    """
    pick = F.max(F.struct(F.col("pickup_time").alias("p"), (-F.col("runner_id")).alias("nr"),
                          F.col("runner_id").alias("runner_id"),
                          F.col("distance").alias("distance"),
                          F.col("duration").alias("duration")))
    return (runs.groupBy("order_id")
            .agg(F.max(F.col("cancellation").isNull()).alias("_delivered"), pick.alias("_r"))
            .select("order_id",
                    F.when(F.col("_delivered"), F.lit("delivered")).otherwise(F.lit("cancelled"))
                    .alias("status"),
                    F.col("_r.runner_id").alias("runner_id"),
                    F.col("_r.distance").alias("distance"),
                    F.col("_r.duration").alias("duration")))


def order_receipts(order_lines: DataFrame, runs: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per order: pizzas, extras, price, delivery outcome and rating."""
    first = F.min(F.struct(F.col("line_no").alias("n"), F.col("customer_id").alias("c"),
                           F.col("order_time").alias("t")))
    per_order = order_lines.groupBy("order_id").agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("pizzas"),
        F.sum(F.size("extras")).cast("bigint").alias("extras"),
        F.sum(line_price()).cast("bigint").alias("price"))
    current = current_rating(ratings)
    joined = (per_order.join(order_status(runs), "order_id", "left")
              .join(current, "order_id", "left"))
    return joined.select(
        "order_id", F.col("_first.c").alias("customer_id"), F.col("_first.t").alias("order_time"),
        "pizzas", "extras", "price",
        F.coalesce(F.col("status"), F.lit("undispatched")).alias("status"),
        "runner_id", "distance", "duration", "rating")


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _valid_rating() -> Column:
    return F.col("rating").between(1, 5)


def daily_delivery_kpis(receipts: DataFrame) -> DataFrame:
    """Daily orders, pizzas, deliveries, success rate, revenue, duration and rating."""
    delivered = F.col("status") == "delivered"
    duration = F.when(delivered, F.col("duration"))
    rating = F.when(_valid_rating(), F.col("rating"))
    return receipts.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pizzas").cast("bigint").alias("pizzas"),
        F.count_if(delivered).alias("delivered"),
        _ratio(F.count_if(delivered), F.count(F.lit(1))).alias("success_rate"),
        F.coalesce(F.sum(F.when(delivered, F.col("price"))), F.lit(0)).cast("bigint")
        .alias("revenue"),
        _ratio(F.sum(duration), F.count(duration)).alias("mean_duration"),
        _ratio(F.sum(rating), F.count(rating)).alias("mean_rating"))


def courier_scorecard(runners: DataFrame, runs: DataFrame, order_lines: DataFrame,
                      ratings: DataFrame, per_km: Decimal = PAY_PER_KM) -> DataFrame:
    """One row per courier: dispatches, deliveries, km, pay, speed, pickup lag, rating."""
    delivered_rows = runs.filter(F.col("cancellation").isNull())
    counts = runs.groupBy("runner_id").agg(
        F.count_distinct("order_id").alias("dispatched"),
        F.count_distinct(F.when(F.col("cancellation").isNull(), F.col("order_id")))
        .alias("delivered"))
    per_order = delivered_rows.groupBy("runner_id", "order_id").agg(
        F.max("distance").alias("km"))
    current = current_rating(ratings)
    rated = per_order.join(current, "order_id", "left")
    rating = F.when(_valid_rating(), F.col("rating"))
    order_side = rated.groupBy("runner_id").agg(
        F.sum("km").alias("km"), _ratio(F.sum(rating), F.count(rating)).alias("mean_rating"))
    kmph = F.try_divide(F.col("distance") * 60, F.col("duration").cast("decimal(10,0)"))
    speed = (delivered_rows.filter(F.col("distance").isNotNull() & (F.col("duration") != 0))
             .groupBy("runner_id").agg(F.avg(kmph).cast("double").alias("mean_kmph")))
    lags = (order_pickup_lags(order_lines, runs).groupBy("runner_id")
            .agg(_ratio(F.sum("lag_secs"), F.count("lag_secs") * 60)
                 .alias("mean_pickup_minutes")))
    zero = F.lit(0).cast("bigint")
    km = F.coalesce(F.col("km"), F.lit(0)).cast("decimal(20,1)")
    rate = F.lit(per_km).cast("decimal(3,2)")
    return (runners.select("runner_id", "registration_date")
            .join(counts, "runner_id", "left")
            .join(order_side, "runner_id", "left")
            .join(speed, "runner_id", "left")
            .join(lags, "runner_id", "left")
            .select("runner_id", "registration_date",
                    F.coalesce("dispatched", zero).alias("dispatched"),
                    F.coalesce("delivered", zero).alias("delivered"),
                    km.alias("km"), (km * rate).cast("decimal(20,2)").alias("pay"),
                    "mean_kmph", "mean_pickup_minutes", "mean_rating"))


def courier_daily_load(runs: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per courier and order date: dispatched, delivered and cancelled orders,
    delivered km and delivery minutes, for shift planning.

    An order's date is the date of its earliest order time; its delivered km
    and minutes come from its delivered dispatch rows of that courier
    (largest distance, longest duration).
    """
    dates = order_lines.groupBy("order_id").agg(
        F.to_date(F.min("order_time")).alias("order_date"))
    per_order = runs.groupBy("runner_id", "order_id").agg(
        F.max(F.col("cancellation").isNull()).alias("_delivered"),
        F.max(F.col("cancellation").isNotNull()).alias("_cancelled"),
        F.max(F.when(F.col("cancellation").isNull(), F.col("distance"))).alias("_km"),
        F.max(F.when(F.col("cancellation").isNull(), F.col("duration"))).alias("_minutes"))
    return (per_order.join(dates, "order_id")
            .groupBy("runner_id", "order_date").agg(
                F.count(F.lit(1)).alias("dispatched"),
                F.count_if("_delivered").alias("delivered"),
                F.count_if("_cancelled").alias("cancelled"),
                F.coalesce(F.sum("_km"), F.lit(0)).cast("decimal(20,1)").alias("km"),
                F.coalesce(F.sum("_minutes"), F.lit(0)).cast("bigint").alias("minutes")))


def sales_distribution(delivered_lines: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered pizzas and revenue per pizza name with each name's revenue share."""
    per = (delivered_lines.join(names, "pizza_id")
           .groupBy("pizza_name").agg(F.count(F.lit(1)).alias("items"),
                                      F.sum(line_price()).cast("bigint").alias("revenue")))
    # One row per pizza name: the grand total runs over that small result.
    total = F.sum("revenue").over(Window.partitionBy())
    return per.withColumn("revenue_share", _ratio(F.col("revenue"), total))


def sales_top_customers(delivered_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest delivered spend, ties to smaller id."""
    per = delivered_lines.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum(line_price()).cast("bigint").alias("spend"))
    order = [F.desc("spend"), F.asc("customer_id")]
    top = top_k(per, k, order)
    # The window runs over at most k rows, after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "orders", "items", "spend")


def sales_by_period(delivered_lines: DataFrame, grain: str = "day") -> DataFrame:
    """Delivered orders, pizzas and revenue per ``grain`` (hour, day, month ...)."""
    period = F.date_trunc(grain, F.col("order_time")).cast("timestamp_ntz")
    return delivered_lines.groupBy(period.alias("period")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum(line_price()).cast("bigint").alias("revenue"))




def menu_sales(purchases: DataFrame, menu: DataFrame, dims: tuple[str, ...] = ("period", "product_name"),
               grain: str = "month") -> DataFrame:
    """Items, revenue and share of the period's revenue per ``dims``.

    ``dims`` holds ``period``, ``product_name`` or both; ``grain`` is day,
    month or year. Purchases without a date form a period of their own.
    """
    counted = purchases.groupBy("product_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    rows = counted.join(menu, "product_id").withColumn(
        "period", F.to_date(F.date_trunc(grain, "order_date")))
    sales = rows.groupBy(*dims).agg(
        F.sum("n").alias("items"),
        F.coalesce(F.sum(F.col("price") * F.col("n")), F.lit(0)).cast("bigint").alias("revenue"))
    # The window runs over report rows: one per period and menu item.
    whole = F.sum("revenue").over(Window.partitionBy(*(d for d in dims if d == "period")))
    return sales.withColumn("revenue_share", F.try_divide(F.col("revenue").cast("double"), whole.cast("double")))


# Reference SQL (DuckDB dialect) of each summary, built on the cleaned frames.
_sql = CLEANED_SQL.__add__
_LATEST = """, latest AS (
  SELECT order_id, rating FROM (
    SELECT order_id, rating, row_number() OVER (PARTITION BY order_id ORDER BY rating_time DESC,
           rating DESC NULLS LAST, comments DESC NULLS LAST) AS rn FROM customer_ratings)
  WHERE rn = 1)"""
ORDER_RECEIPTS_SQL = _sql(_LATEST + """,
per AS (SELECT order_id, arg_min(customer_id, line_no) AS customer_id,
               arg_min(order_time, line_no) AS order_time, count(*) AS pizzas,
               CAST(sum(len(extras)) AS BIGINT) AS extras,
               CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras)) AS BIGINT) AS price
        FROM order_lines GROUP BY 1),
st AS (SELECT order_id, delivered, runner_id, distance, duration FROM (
         SELECT *, bool_or(cancellation IS NULL) OVER (PARTITION BY order_id) AS delivered,
                row_number() OVER (PARTITION BY order_id ORDER BY pickup_time DESC NULLS LAST,
                                   runner_id, distance DESC NULLS LAST,
                                   duration DESC NULLS LAST) AS rn
         FROM runs) WHERE rn = 1)
SELECT p.order_id, p.customer_id, p.order_time, p.pizzas, p.extras, p.price,
       CASE WHEN st.delivered THEN 'delivered' WHEN st.order_id IS NOT NULL THEN 'cancelled'
            ELSE 'undispatched' END AS status,
       st.runner_id, st.distance, st.duration, l.rating
FROM per p LEFT JOIN st USING (order_id) LEFT JOIN latest l USING (order_id)""")
_RECEIPTS_BODY = ORDER_RECEIPTS_SQL[len(CLEANED_SQL):]
_RECEIPTS_CTES, _RECEIPTS_SELECT = _RECEIPTS_BODY.rsplit("\nSELECT p.order_id", 1)
DAILY_DELIVERY_KPIS_SQL = CLEANED_SQL + _RECEIPTS_CTES + """,
receipts AS (SELECT p.order_id""" + _RECEIPTS_SELECT + """)
SELECT CAST(order_time AS DATE) AS order_date, count(*) AS orders,
       CAST(sum(pizzas) AS BIGINT) AS pizzas,
       count(*) FILTER (WHERE status = 'delivered') AS delivered,
       CAST(count(*) FILTER (WHERE status = 'delivered') AS DOUBLE) / count(*) AS success_rate,
       CAST(coalesce(sum(price) FILTER (WHERE status = 'delivered'), 0) AS BIGINT) AS revenue,
       CAST(sum(duration) FILTER (WHERE status = 'delivered') AS DOUBLE)
         / count(duration) FILTER (WHERE status = 'delivered') AS mean_duration,
       CAST(sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS DOUBLE)
         / count(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM receipts GROUP BY 1"""
SALES_DISTRIBUTION_SQL = _sql("""
SELECT pizza_name, count(*) AS items,
       CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras)) AS BIGINT) AS revenue,
       CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras)) AS DOUBLE)
         / sum(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras))) OVER () AS revenue_share
FROM dlines JOIN pizza_names USING (pizza_id) GROUP BY 1""")
SALES_TOP_CUSTOMERS_SQL = _sql("""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, *
FROM (SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS items,
             CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras)) AS BIGINT) AS spend
      FROM dlines GROUP BY 1)
ORDER BY spend DESC, customer_id LIMIT 10""")
SALES_BY_PERIOD_SQL = _sql("""
SELECT date_trunc('day', order_time)::TIMESTAMP AS period, count(DISTINCT order_id) AS orders,
       count(*) AS items,
       CAST(sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END + len(extras)) AS BIGINT) AS revenue
FROM dlines GROUP BY 1""")
COURIER_SCORECARD_SQL = _sql(_LATEST + """,
cnt AS (SELECT runner_id, count(DISTINCT order_id) AS dispatched,
               count(DISTINCT order_id) FILTER (WHERE cancellation IS NULL) AS delivered
        FROM runs GROUP BY 1),
po AS (SELECT runner_id, order_id, max(distance) AS km FROM runs WHERE cancellation IS NULL
       GROUP BY 1, 2),
os AS (SELECT runner_id, sum(km) AS km,
              CAST(sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS DOUBLE)
                / count(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
       FROM po LEFT JOIN latest USING (order_id) GROUP BY 1),
sp AS (SELECT runner_id, avg(CAST(distance AS DOUBLE) * 60 / duration) AS mean_kmph
       FROM runs WHERE cancellation IS NULL AND distance IS NOT NULL AND duration <> 0 GROUP BY 1),
lag AS (SELECT runner_id, CAST(sum(secs) AS DOUBLE) / (60 * count(*)) AS mean_pickup_minutes
        FROM (SELECT p.runner_id, date_diff('second', o.t, p.pickup) AS secs
              FROM (SELECT runner_id, order_id, min(pickup_time) pickup FROM runs
                    WHERE pickup_time IS NOT NULL GROUP BY 1, 2) p
              JOIN (SELECT order_id, min(order_time) t FROM order_lines GROUP BY 1) o USING (order_id))
        GROUP BY 1)
SELECT r.runner_id, r.registration_date, coalesce(dispatched, 0) AS dispatched,
       coalesce(delivered, 0) AS delivered, CAST(coalesce(km, 0) AS DECIMAL(20,1)) AS km,
       CAST(coalesce(km, 0) * 0.30 AS DECIMAL(20,2)) AS pay, mean_kmph, mean_pickup_minutes,
       mean_rating
FROM runners r LEFT JOIN cnt USING (runner_id) LEFT JOIN os USING (runner_id)
LEFT JOIN sp USING (runner_id) LEFT JOIN lag USING (runner_id)""")
COURIER_DAILY_LOAD_SQL = _sql("""
SELECT runner_id, order_date, count(*) AS dispatched,
       count(*) FILTER (WHERE d) AS delivered, count(*) FILTER (WHERE c) AS cancelled,
       CAST(coalesce(sum(km), 0) AS DECIMAL(20,1)) AS km,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS minutes
FROM (SELECT runner_id, order_id, bool_or(cancellation IS NULL) AS d,
             bool_or(cancellation IS NOT NULL) AS c,
             max(distance) FILTER (WHERE cancellation IS NULL) AS km,
             max(duration) FILTER (WHERE cancellation IS NULL) AS m
      FROM runs GROUP BY 1, 2) p
JOIN (SELECT order_id, CAST(min(order_time) AS DATE) AS order_date FROM order_lines GROUP BY 1) o
USING (order_id)
GROUP BY 1, 2""")
MENU_SALES_SQL = """
WITH sales AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, product_name, count(*) AS items,
         CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
  FROM purchases JOIN menu USING (product_id) GROUP BY 1, 2)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY period), 0)::DOUBLE AS revenue_share FROM sales"""
