"""Forecast of the toppings that the coming days will need.

A topping's need on a day is its mean over the same weekday in the whole
history; a weekday that the history doesn't have takes the mean of all days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_portions(portions: DataFrame) -> DataFrame:
    """Portions per topping and date, from one row per portion."""
    return (portions.filter(F.col("order_date").isNotNull())
            .groupBy("order_date", "topping_name").agg(F.count(F.lit(1)).alias("portions")))


def forecast_days(history: DataFrame, days: int = 7) -> DataFrame:
    """Expected portions of every topping on the ``days`` after the latest date."""
    first, last = (history.agg(limit("order_date")).scalar() for limit in (F.min, F.max))
    span = history.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).filter("last IS NOT NULL")
    calendar = (span.select(F.explode(F.sequence("first", "last")).alias("day"))
                .groupBy(F.dayofweek("day").alias("weekday")).agg(F.count(F.lit(1)).alias("n_days")))
    by_weekday = (history.groupBy("topping_name", F.dayofweek("order_date").alias("weekday"))
                  .agg(F.sum("portions").alias("on_weekday")))
    by_topping = (history.groupBy("topping_name").agg(F.sum("portions").alias("in_all"))
                  .withColumns({"first": first, "last": last}))
    coming = by_topping.select(
        "topping_name", (F.col("in_all") / (F.datediff("last", "first") + 1)).alias("mean"),
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days))).alias("order_date"))
    return (coming.withColumn("weekday", F.dayofweek("order_date"))
            .join(calendar, "weekday", "left").join(by_weekday, ["topping_name", "weekday"], "left")
            .select("order_date", "topping_name",
                    F.when(F.col("n_days").isNull(), F.col("mean"))
                    .otherwise(F.coalesce("on_weekday", F.lit(0)) / F.col("n_days")).alias("forecast")))


def forecast_errors(history: DataFrame, days: int = 7) -> DataFrame:
    """Forecast and actual portions of the latest ``days``, forecast from the days before them."""
    last = history.agg(F.max("order_date")).scalar()
    marked = history.withColumn("held_out", F.col("order_date") > F.date_sub(last, days))
    actual = marked.filter("held_out").select("order_date", "topping_name", "portions")
    expected = forecast_days(marked.filter("NOT held_out").select("order_date", "topping_name", "portions"), days)
    return (expected.join(actual, ["order_date", "topping_name"], "full")
            .select("order_date", "topping_name", F.coalesce("portions", F.lit(0)).alias("portions"),
                    F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
            .withColumn("error", F.abs(F.col("forecast") - F.col("portions"))))


def stock_forecast(history: DataFrame, days: int = 7) -> DataFrame:
    """History rows followed by forecast rows."""
    return (history.withColumn("forecast", F.lit(None).cast("double"))
            .unionByName(forecast_days(history, days).withColumn("portions", F.lit(None).cast("bigint"))
                         .select("order_date", "topping_name", "portions", "forecast")))
