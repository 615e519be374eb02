"""Helpers and parsing expressions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tableside.functions import parsing
from tableside.operators import relational
from tableside.operators.relational import (
    dense_serial_id, not_in_join, pick_per_group, top_per_group_with_ties)
from tableside.plans import loyalty, offers, orders
from tableside.plans.cleaning import Cleaned, clean_recipes, modifier_rows, parsed_order_lines


def test_not_in_is_null_aware(spark):
    left = spark.createDataFrame([(1, 5), (1, 6), (2, 5), (3, None), (4, 7)],
                                 "k int, v int")
    right = spark.createDataFrame([(1, 5), (2, None), (2, 9), (4, 8)], "k int, w int")
    got = sorted(tuple(r) for r in not_in_join(left, right, "k", "v", "w").collect())
    # k=1: 6 survives; k=2: a NULL in the set rejects everything; k=3: empty set keeps
    # the row even with a NULL value; k=4: 7 differs from 8.
    assert got == [(1, 6), (3, None), (4, 7)]


def test_pick_per_group_orders_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("a", 1, None, "x"), ("a", 1, 3, "y"), ("a", 0, 9, "z"), ("b", None, 1, "w")],
        "g string, t int, r int, v string")
    latest = {r.g: r.v for r in pick_per_group(df, ["g"], [F.col("t"), F.col("r")], ["v"])
              .collect()}
    first = {r.g: r.v for r in pick_per_group(df, ["g"], [F.col("t"), F.col("r")], ["v"],
                                              largest=False).collect()}
    assert latest == {"a": "y", "b": "w"}
    assert first == {"a": "z", "b": "w"}


def test_ties_are_kept(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 2), ("a", "z", 1), ("b", "x", 1)],
                               "g string, item string, n int")
    got = sorted((r.g, r.item) for r in top_per_group_with_ties(df, ["g"], "n").collect())
    assert got == [("a", "x"), ("a", "y"), ("b", "x")]


def test_dense_ids_follow_the_order_with_skewed_keys(spark):
    # One key holds most rows; ids must still be 1..N in (key, pos) order.
    rows = [(1, i) for i in range(500)] + [(k, 0) for k in range(2, 40)] + [(10_000, 1)]
    df = spark.createDataFrame(rows, "key bigint, pos int").repartition(7)
    got = dense_serial_id(df, ["key", "pos"], "key", 5).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(rows) + 1))
    assert [(r.key, r.pos) for r in got] == sorted(rows)


def test_modifiers_pair_by_position(spark):
    lines = spark.createDataFrame(
        [(1, 1, 7, 1, [4, 5], [9]), (1, 2, 7, 2, [], []), (2, 1, 8, 3, [], [1, 1, 2])],
        "order_id bigint, line_no int, customer_id bigint, pizza_id bigint, "
        "exclusions array<bigint>, extras array<bigint>")
    got = sorted((r.order_id, r.line_no, r.k, r.exclusion, r.extra)
                 for r in modifier_rows(lines).collect())
    assert got == [(1, 1, 1, 4, 9), (1, 1, 2, 5, None), (1, 2, 1, None, None),
                   (2, 1, 1, None, 1), (2, 1, 2, None, 1), (2, 1, 3, None, 2)]


def test_order_line_parsing_keeps_repeats_and_drops_malformed(spark):
    t = dt.datetime(2021, 1, 1, 12, 0)
    # Made-up order lines covering sentinels, spacing, repeats and junk lists.
    raw = spark.createDataFrame(
        [(1, 1, 1, "2, 6", "null", t), (1, 1, 1, "2, 6", "null", t), (2, 1, 1, " 3", "", t),
         (3, 1, 1, "8 , 12", "NaN", t), (4, 1, 1, "no onion", None, t),
         (5, 1, 1, "4,,6", None, t), (6, 1, 1, " null", None, t), (7, 1, 1, "4, 4", "½", t)],
        "order_id bigint, customer_id bigint, pizza_id bigint, exclusions string, "
        "extras string, order_time timestamp_ntz")
    got = sorted((r.order_id, r.exclusions, r.extras)
                 for r in parsed_order_lines(raw).collect())
    assert got == [(1, [2, 6], []), (1, [2, 6], []), (2, [3], []), (3, [8, 12], [])]


def test_delivery_value_parsing(spark):
    # Made-up courier entries in the formats and mistakes couriers type.
    df = spark.createDataFrame(
        [("20km", "32 minutes", "2020-01-01 18:15:34"), ("23.4 km", "20 mins", "null"),
         ("12.5KM", "9 Minutes", "2020-13-01 00:00:00"), ("7  km", "25mins", None),
         ("", "0", "2020-01-01 18:15")],
        "distance string, duration string, pickup string")
    got = [(r.d, r.m, r.p) for r in df.select(
        parsing.parse_distance(F.col("distance")).alias("d"),
        parsing.parse_duration(F.col("duration")).alias("m"),
        parsing.parse_pickup(parsing.null_sentinels(F.col("pickup"))).alias("p")).collect()]
    assert got == [(Decimal("20.0"), 32, dt.datetime(2020, 1, 1, 18, 15, 34)),
                   (Decimal("23.4"), 20, None), (None, None, None), (Decimal("7.0"), 25, None),
                   (None, 0, None)]


def test_recipes_split_and_drop_null(spark):
    df = spark.createDataFrame([(1, "1, 2, 2"), (10, None)], "pizza_id bigint, toppings string")
    assert sorted(tuple(r) for r in clean_recipes(df).collect()) == [(1, 1), (1, 2), (1, 2)]


def test_customer_key_ignores_case_and_trailing_spaces(spark):
    # Made-up customer ids.
    df = spark.createDataFrame([("c000012345 ",), ("C000012345",), (" C1",)], "c string")
    got = [r.k for r in df.select(parsing.customer_key(F.col("c")).alias("k")).collect()]
    assert got == ["C000012345", "C000012345", " C1"]


def _small_orders(spark) -> Cleaned:
    """Made-up orders 0 to 99 with two lines each; every fourth order was cancelled."""
    lines = spark.range(200).selectExpr("id % 100 as order_id", "id % 7 as customer_id", "1L as pizza_id", "'2, 3' as exclusions",
                                        "cast(null as string) as extras", "timestamp_ntz'2021-01-01 10:00:00' as order_time")
    runs = spark.range(100).selectExpr("id as order_id", "1L as runner_id", "'2021-01-01 10:30:00' as pickup_time", "'5km' as distance",
                                       "'9 minutes' as duration", "if(id % 4 = 0, 'Customer', null) as cancellation")
    return Cleaned(lines, runs, spark.createDataFrame([], "pizza_id long, toppings string"), 8)


def _tasks_used(rows) -> int:
    return rows.select(F.spark_partition_id()).distinct().count()


def test_delivered_lines_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 20)
    lines = _small_orders(spark).delivered_lines
    assert _tasks_used(lines) > 5
    assert sorted(r["order_id"] for r in lines.collect()) == sorted(2 * [i for i in range(100) if i % 4])


def test_repeated_dispatch_rows_are_removed_in_tasks_that_grow_with_them(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 20)
    orders_once = _small_orders(spark)
    twice = Cleaned(orders_once.customer_orders, orders_once.runner_orders.union(orders_once.runner_orders), orders_once.pizza_recipes, 8)
    assert _tasks_used(twice.runs) > 5
    assert sorted(twice.runs.collect(), key=lambda r: r["order_id"]) == sorted(orders_once.runs.collect(), key=lambda r: r["order_id"])


def test_modifier_rows_and_dispatches_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 20)
    rows = orders.delivered_rows(*_small_orders(spark).mods_and_runs)
    assert _tasks_used(rows) > 5 and rows.count() == 300


def test_customer_profiles_are_the_same_in_any_number_of_tasks(spark):
    purchases = spark.range(300).selectExpr("concat('C', id % 40) as customer_id", "date_add(date'2021-01-01', cast(id % 9 as int)) as order_date",
                                            "id % 3 as product_id")
    menu = spark.createDataFrame([(0, "Soup", 4), (1, "Stew", 9)], "product_id long, product_name string, price int")
    members = spark.sql("select 'C1' as customer_id, date'2021-01-03' as join_date")
    spread = loyalty.customer_360(purchases, menu, members, 6)
    assert "REPARTITION_BY_NUM" in spread._jdf.queryExecution().executedPlan().toString()
    assert sorted(spread.collect()) == sorted(loyalty.customer_360(purchases, menu, members).collect())


def test_recommendations_are_scored_in_tasks_of_whole_customers(spark):
    bought = spark.range(400).selectExpr("concat('C', id % 60) as customer_id", "concat('Item ', id * id % 7) as product_name").distinct()
    menu = spark.range(9).selectExpr("id as product_id", "concat('Item ', id) as product_name")
    spread = offers.recommend(bought, menu, 3, 6)
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "BroadcastHashJoin [product_name" in plan
    assert sorted(spread.collect()) == sorted(offers.recommend(bought, menu).collect())
