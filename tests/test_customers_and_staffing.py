"""Retention, offers, comment words and courier staffing against reference SQL, brute force and made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
import regex
from pyspark.sql import functions as F

from tableside import jobs
from tableside.functions.parsing import is_id_list, parse_pickup
from tableside.plans import comments, offers, retention, staffing

from .oracle import assert_same_rows

CASES = [
    (jobs.customer_retention, retention.CUSTOMER_RETENTION_SQL),
    (jobs.rating_comment_words, comments.COMMENT_WORDS_SQL),
    (jobs.couriers_needed_by_hour, staffing.COURIERS_BY_HOUR_SQL),
    (jobs.courier_shifts, staffing.COURIER_SHIFTS_SQL),
    (jobs.pizza_suggestions, offers.PIZZA_SUGGESTIONS_SQL),
]
NOON = dt.datetime(2021, 3, 1, 12)
RUNS = "runner_id long, pickup_time timestamp_ntz, duration int, cancellation string"


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)


def test_retention_laws(spark, sf001):
    rows = jobs.customer_retention(spark, sf001).collect()
    first = [row for row in rows if row.months_since == 0]
    assert all(row.retention == 1 for row in first) and all(0 < row.retention <= 1 for row in rows)
    customers = spark.read.parquet(f"{sf001}/customer_orders.parquet").select("customer_id").distinct().count()
    assert sum(row.cohort_size for row in first) == customers


def trips(seed: int, n: int = 150) -> list[tuple]:
    """Made-up dispatch rows of three couriers around midnight, some without a delivery."""
    draw = random.Random(seed)
    rows = [(draw.randrange(3), NOON + dt.timedelta(seconds=draw.randrange(3 * 86400)), draw.choice([1, 20, 59, 60, 200, 1500]), None)
            for _ in range(n)]
    return rows + [(9, NOON, 10, "Customer Cancellation"), (9, None, 10, None), (9, NOON, 0, None), (9, NOON, None, None)]


def test_hours_equal_a_count_at_every_second_that_matters(spark):
    rows = trips(1)
    found = {row.hour_start: tuple(row)[1:] for row in staffing.couriers_by_hour(spark.createDataFrame(rows, RUNS)).collect()}
    under_way = [(who, start, start + dt.timedelta(minutes=minutes)) for who, start, minutes, no in rows if start and minutes and not no]
    hour, expected = NOON, {}
    while hour < max(end for _, _, end in under_way):
        after = hour + dt.timedelta(hours=1)
        inside = [(who, max(start, hour), min(end, after)) for who, start, end in under_way if start < after and end > hour]
        if inside:
            expected[hour] = (sum(hour <= start < after for _, start, _ in under_way), len({who for who, _, _ in inside}),
                              max(sum(b <= time < e for _, b, e in inside) for _, time, _ in inside),
                              sum((e - b).total_seconds() for _, b, e in inside) / 60)
        hour = after
    assert found == expected
    assert sum(row[0] for row in found.values()) == 150
    assert sum(row[3] for row in found.values()) == pytest.approx(sum(minutes for *_, minutes, _ in rows[:150]))


@pytest.mark.parametrize("gap", [0, 60])
def test_shifts_equal_a_walk_through_each_courier(spark, gap):
    rows = trips(2, 60)
    found = sorted(map(tuple, staffing.courier_shifts(spark.createDataFrame(rows, RUNS), gap).collect()))
    expected = []
    for who in range(3):
        shift = None
        for start, minutes in sorted((start, minutes) for courier, start, minutes, _ in rows[:60] if courier == who):
            end = start + dt.timedelta(minutes=minutes)
            if shift is None or start > shift[2] + dt.timedelta(minutes=gap):
                shift = [who, start, end, 0, 0]
                expected.append(shift)
                shift[4] += minutes
            else:
                shift[4] += max(0, (end - max(start, shift[2])).total_seconds() / 60)
            shift[2], shift[3] = max(shift[2], end), shift[3] + 1
    assert [row[:4] for row in found] == [tuple(row[:4]) for row in expected]
    for row, (_, start, end, _, busy) in zip(found, expected):
        assert row[4:] == pytest.approx((busy, busy * 60 / (end - start).total_seconds())) and 0 < row[5] <= 1


def test_words_of_any_script(spark):
    texts = ["Kalt, KALT & zu spät!", "été été", "中文 \U0001f355pizza\U0001f355 4x4", "don't", " \t\n", "",
             "ΟΔΟΣ", "\U00010400 naïve", "x" * 9000 + " last"]
    rows = [(1 + i % 5, text) for i, text in enumerate(texts)] + [(None, "null"), (6, "six"), (0, "zero"), (3, None)]
    found = {row.word: (row.ratings, row.low_ratings) for row in comments.comment_words(
        spark.createDataFrame(rows, "rating int, comments string")).collect()}
    expected = {}
    for rating, text in rows[:len(texts)]:
        for word in {word.lower() for word in regex.findall(r"[\p{L}\p{M}]+", text)}:
            total, low = expected.get(word, (0, 0))
            expected[word] = (total + 1, low + (rating <= 2))
    assert found == expected


def test_recommendations(spark, sf001):
    rows = jobs.menu_recommendations(spark, sf001).collect()
    bought = {tuple(row) for row in offers.bought_items(*jobs._loyalty_inputs(spark, sf001)[:2]).collect()}
    assert rows and not {(row.customer_id, row.product_name) for row in rows} & bought
    by_customer = {}
    for row in rows:
        by_customer.setdefault(row.customer_id, []).append(row)
    assert all([row.rank for row in sorted(found)] == list(range(1, len(found) + 1)) for found in
               [[r for r in group] for group in by_customer.values()] for found in [sorted(found, key=lambda r: r.rank)])
    names = spark.read.parquet(f"{sf001}/menu.parquet").select("product_name").distinct().count()
    for customer in {customer for customer, _ in bought}:
        left = names - sum(who == customer for who, _ in bought)
        assert len(by_customer.get(customer, [])) == min(3, left)


def test_withheld_items_are_recommended_more_often_than_by_chance(spark, sf001):
    purchases, menu, _ = jobs._loyalty_inputs(spark, sf001)
    quality = offers.recommendation_quality(offers.bought_items(purchases, menu), menu).first()
    assert quality.customers > 100 and quality.hit_rate > 1.5 * quality.random_rate


def test_recommendations_follow_what_similar_customers_bought(spark):
    menu = spark.createDataFrame([(i, name) for i, name in enumerate("soup tea cake wine cake".split())], "product_id long, product_name string")
    bought = [("A", 0), ("A", 1), ("B", 0), ("B", 1), ("C", 3), ("C", 2), ("D", 3), ("D", 4), ("e ", 0), ("F", 3), ("F", 77), ("G", 77), ("H", None)]
    items = offers.bought_items(spark.createDataFrame(bought, "customer_id string, product_id long"), menu)
    rows = {(row.customer_id, row.rank): row.product_name for row in offers.recommend(items, menu, 1).collect()}
    assert rows[("E", 1)] == "tea" and rows[("F", 1)] == "cake" and {customer for customer, _ in rows} == set("ABCDEF")


def test_unreadable_requests_rule_out_every_topped_pizza(spark):
    names = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "pizza_id long, pizza_name string")
    recipes = spark.createDataFrame([(1, "1, 2"), (2, "3"), (3, None), (9, "1")], "pizza_id long, toppings string")
    orders = [(1, None), (1, "NaN"), (2, " 2"), (2, "3,99"), (3, "no onion"), (3, "3"), (4, "2"), (5, "99999999999999999999"), (6, "3\n")]
    found = offers.pizza_suggestions(spark.createDataFrame(orders, "customer_id long, exclusions string"), names, recipes)
    fits = {}
    for row in found.collect():
        fits.setdefault(row.customer_id, []).append(row.pizza_id)
    assert {customer: sorted(ids) for customer, ids in fits.items()} == {1: [1, 2, 3], 2: [3], 3: [3], 4: [2, 3], 5: [1, 2, 3], 6: [3]}


def test_a_final_line_break_makes_a_value_unreadable(spark):
    row = spark.createDataFrame([("4\n", "2021-01-01 10:00:00\n")], "ids string, time string").select(
        is_id_list(F.col("ids")).alias("ids"), parse_pickup(F.col("time")).alias("time")).first()
    assert tuple(row) == (False, None)
