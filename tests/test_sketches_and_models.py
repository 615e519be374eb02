"""Approximate counts, frequent sets, segments and models: checked against exact
computation, brute force or held-out data."""

from __future__ import annotations

import itertools
import math

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from tableside import jobs
from tableside.plans import approx, itemsets
from tableside.plans.cleaning import Cleaned
from tableside.sources.tables import Tables


def _check_counts(estimates, exact):
    for key, est in estimates.items():
        true = exact[key]
        if true < 100:
            assert est == true, (key, est, true)
        else:
            assert abs(est - true) <= 0.05 * true, (key, est, true)
    assert set(estimates) == set(exact)


def test_daily_customers_within_tolerance(spark, sf001):
    got = {r.order_date: r.customers for r in jobs.approx_daily_customers(spark, sf001).collect()}
    lines = Cleaned.from_raw(Tables(spark, sf001)).parsed_lines
    exact = {r.d: r.n for r in lines.groupBy(F.to_date("order_time").alias("d"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    _check_counts(got, exact)


def test_large_groups_use_the_sketch(spark):
    # Made-up rows: one group with 5000 distinct values, one with 7.
    rows = [("big", i) for i in range(5000)] + [("small", i % 7) for i in range(70)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: r.n for r in approx.distinct_estimate(df, ["g"], "v", "n").collect()}
    assert got["small"] == 7
    assert abs(got["big"] - 5000) <= 250


def test_monthly_topping_demand_within_tolerance(spark, odd):
    got = {(r.month, r.topping_name): r.customers
           for r in jobs.approx_monthly_topping_demand(spark, odd).collect()}
    t = Tables(spark, odd)
    rows = (t.cleaned.parsed_lines
            .select(F.trunc("order_time", "month").alias("m"), "customer_id",
                    F.explode("extras").alias("topping_id"))
            .join(t.pizza_toppings, "topping_id"))
    exact = {(r.m, r.topping_name): r.n for r in rows.groupBy("m", "topping_name")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    _check_counts(got, exact)


def test_duration_percentiles_are_near_exact_ranks(spark, odd):
    got = {r.runner_id: (r.p50, r.p90)
           for r in jobs.approx_duration_percentiles(spark, odd).collect()}
    runs = jobs.clean_deliveries(spark, odd).filter(
        F.col("cancellation").isNull() & F.col("duration").isNotNull())
    values = {}
    for r in runs.select("runner_id", "duration").collect():
        values.setdefault(r.runner_id, []).append(r.duration)
    assert set(got) == set(values)
    for runner, ds in values.items():
        ds.sort()
        n = len(ds)
        slack = max(1, math.ceil(0.01 * n))
        for p, est in zip((0.5, 0.9), got[runner]):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, d in enumerate(ds) if d == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def _brute_force(sets, min_support):
    need = min_support * len(sets)
    items = sorted({i for s in sets for i in s})
    found = {}
    for size in range(1, len(items) + 1):
        any_frequent = False
        for combo in itertools.combinations(items, size):
            n = sum(1 for s in sets if set(combo) <= s)
            if n >= need and n > 0:
                found[combo] = n
                any_frequent = True
        if not any_frequent:
            break
    return found


def test_frequent_sets_equal_brute_force(spark):
    # Made-up baskets, including an empty one and an unknown topping 99.
    baskets = [[1, 2, 3], [1, 2], [2, 3], [1, 3, 99], [], [1, 2, 3, 4], [4], [2, 4], [1, 2, 4],
               [3, 99]]
    sets = spark.createDataFrame([(b,) for b in baskets], "items array<bigint>")
    toppings = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "topping_id bigint")
    got = {tuple(r["items"]): r["lines"]
           for r in itemsets.frequent_sets(sets, toppings, 0.2).collect()}
    want = {k: v for k, v in _brute_force([set(b) for b in baskets], 0.2).items()
            if 99 not in k}
    assert got == want


def test_frequent_sets_on_tables_are_closed_and_counted(spark, odd):
    got = {tuple(r["items"]): r["lines"]
           for r in jobs.topping_sets_frequent(spark, odd).collect()}
    c = Cleaned.from_raw(Tables(spark, odd))
    sets = itemsets.line_topping_sets(c.delivered_lines, c.recipes).cache()
    total = sets.count()
    for items, lines in list(got.items())[:15]:
        n = sets.filter(F.size(F.array_except(F.array(*[F.lit(i) for i in items]),
                                              F.col("items"))) == 0).count()
        assert n == lines and lines >= 0.01 * total
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sub in got
    singles = (sets.select(F.explode("items").alias("t")).groupBy("t").count()
               .filter(F.col("count") >= 0.01 * total))
    known = {r.topping_id for r in Tables(spark, odd).pizza_toppings.collect()}
    for r in singles.collect():
        assert ((r.t,) in got) == (r.t in known)


def test_segments_cover_every_customer(spark, odd):
    seg = jobs.customer_segments(spark, odd)
    assert seg.count() == jobs.loyalty_visit_days(spark, odd).count()
    assert seg.filter(F.col("segment").isNull() | ~F.col("r_score").between(1, 5)).count() == 0


def test_duration_model_beats_the_mean_on_held_out_orders(spark, sf001):
    scored = jobs.delivery_duration_model(spark, sf001).filter(F.col("split") == "test")
    r2 = RegressionEvaluator(labelCol="duration", predictionCol="predicted_minutes",
                             metricName="r2").evaluate(scored)
    assert r2 > 0.5


def test_classifiers_are_calibrated_on_held_out_orders(spark, sf001):
    low = jobs.low_rating_model(spark, sf001).filter(
        (F.col("split") == "test") & F.col("label").isNotNull())
    rate, mean_p = low.agg(F.avg("label"), F.avg("probability")).first()
    assert abs(rate - mean_p) < 0.03
    risk = jobs.cancellation_risk_model(spark, sf001).filter(
        (F.col("split") == "test") & F.col("label").isNotNull())
    rate, mean_p = risk.agg(F.avg("label"), F.avg("risk")).first()
    assert abs(rate - mean_p) < 0.03
