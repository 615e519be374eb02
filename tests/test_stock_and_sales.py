"""Menu sales, topping forecasts, arriving ratings and row numbering, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tableside import jobs
from tableside.operators.relational import dense_serial_id
from tableside.plans import forecast, loyalty, profiles
from tableside.streaming import jobs as stream_jobs

JAN, FEB = dt.date(2021, 1, 4), dt.date(2021, 2, 1)
PURCHASES = "customer_id string, order_date date, product_id long"


def menu(spark):
    return spark.createDataFrame([(1, "soup", 10), (2, "tea", None), (3, "soup", 20)],
                                 "product_id long, product_name string, price int")


def test_menu_sales_rows(spark):
    bought = spark.createDataFrame(
        [("A", JAN, 1), ("A", JAN, 1), ("B", JAN, 3), ("B", JAN, 2), ("B", FEB, 2), ("C", None, 3), ("C", JAN, 77)], PURCHASES)
    month = dt.date(2021, 1, 1)
    assert {tuple(r) for r in profiles.menu_sales(bought, menu(spark)).collect()} == {
        (month, "soup", 3, 40, 1.0), (month, "tea", 1, 0, 0.0), (FEB, "tea", 1, 0, None), (None, "soup", 1, 20, 1.0)}
    by_item = profiles.menu_sales(bought, menu(spark), dims=("product_name",))
    assert {tuple(r) for r in by_item.collect()} == {("soup", 4, 60, 1.0), ("tea", 2, 0, 0.0)}


def test_promotion_doubles_once_and_counts_repeats(spark):
    bought = spark.createDataFrame(
        [("a ", JAN, 1), ("A", JAN, 1), ("A", JAN - dt.timedelta(days=1), 3), ("A", FEB, 1), ("B", JAN, 1)], PURCHASES)
    members = spark.createDataFrame([("A", JAN), ("A", FEB)], "customer_id string, join_date date")
    rows = loyalty.promo_points(bought, menu(spark), members, bonus_name="none").collect()
    # Two soups of 10 in the first week at 20 points a unit, one of 20 before it at 10; February is too late.
    assert [tuple(r) for r in rows] == [("A", 2 * 10 * 20 + 20 * 10)]
    ranked = loyalty.member_ranking(bought, menu(spark), members).collect()
    assert sorted((r.customer_id, str(r.order_date), r.member, r.ranking) for r in ranked if r.customer_id == "A") == [
        ("A", "2021-01-03", "N", None), ("A", "2021-01-04", "Y", 1), ("A", "2021-01-04", "Y", 1), ("A", "2021-02-01", "Y", 2)]


def test_forecast_repeats_a_weekly_pattern(spark):
    days = [JAN + dt.timedelta(days=i) for i in range(28)]
    rows = [(day, "olive", 10 + day.weekday()) for day in days] + [(days[0], "basil", 4)]
    history = spark.createDataFrame(rows, "order_date date, topping_name string, portions long")
    coming = {(r.order_date, r.topping_name): r.forecast for r in forecast.forecast_days(history, 9).collect()}
    assert len(coming) == 18 and min(d for d, _ in coming) == days[-1] + dt.timedelta(days=1)
    assert all(value == 10 + day.weekday() for (day, name), value in coming.items() if name == "olive")
    assert forecast.forecast_errors(history.filter("topping_name = 'olive'")).agg(F.max("error")).first()[0] == 0
    assert forecast.stock_forecast(history.limit(0)).isEmpty()


def test_stock_forecast_keeps_all_portions(spark, sf001):
    rows = jobs.topping_stock_forecast(spark, sf001)
    sums = {tuple(r) for r in rows.filter("portions IS NOT NULL").groupBy("topping_name").agg(F.sum("portions")).collect()}
    assert sums == {tuple(r) for r in jobs.ingredients_usage_fixed(spark, sf001).collect()}
    assert rows.filter("portions IS NULL AND (forecast IS NULL OR forecast < 0)").isEmpty()


def test_arriving_ratings_equal_the_batch_merge(spark, sf001):
    streamed = stream_jobs.stream_ratings_upsert(spark, sf001)
    merged = jobs.ratings_upsert(spark, sf001)
    assert streamed.columns == merged.columns
    assert streamed.exceptAll(merged).isEmpty() and merged.exceptAll(streamed).isEmpty()


def test_numbering_survives_an_outlying_id(spark):
    rows = spark.range(1000).withColumn("k", F.when(F.col("id") == 999, 10**12).otherwise(F.col("id") % 400)).drop("id")
    numbered = dense_serial_id(rows.withColumn("r", F.monotonically_increasing_id()), ["k", "r"], "k", 16).collect()
    assert sorted(r.id for r in numbered) == list(range(1, 1001))
    assert [r.k for r in sorted(numbered, key=lambda r: r.id)] == sorted(r.k for r in numbered)
    assert dense_serial_id(spark.range(0).withColumnRenamed("id", "k"), ["k"], "k", 4).isEmpty()
