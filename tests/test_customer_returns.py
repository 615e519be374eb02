"""Return predictions on withheld orders, features of made-up customers, and tables too short to learn from."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tableside import jobs
from tableside.plans import returns

END = dt.datetime(2021, 6, 30, 12)
ORDERS = "order_id long, customer_id long, order_time timestamp_ntz"


def test_customers_who_return_have_higher_chances(spark, sf001, tmp_path):
    orders = jobs.Tables(spark, sf001).customer_orders
    cut = orders.agg(F.max("order_time")).first()[0] - dt.timedelta(days=returns.DAYS)
    early = F.col("order_time") <= F.lit(str(cut)).cast("timestamp_ntz")
    orders.filter(early).write.parquet(f"{tmp_path}/customer_orders.parquet")
    chances = jobs.customer_return_model(spark, str(tmp_path))
    later = orders.filter(~early).select("customer_id").distinct().withColumn("returned", F.lit(1))
    rows = chances.join(later, "customer_id", "left").select("probability", F.coalesce("returned", F.lit(0)).alias("returned"))
    groups = {row.returned: row for row in rows.groupBy("returned").agg(F.avg("probability").alias("p"), F.count(F.lit(1)).alias("n")).collect()}
    total = groups[0].n + groups[1].n
    share, mean = groups[1].n / total, sum(group.p * group.n for group in groups.values()) / total
    assert min(groups[0].n, groups[1].n) >= 100 and groups[1].p > groups[0].p and share / 2 < mean < 2 * share, (groups, share, mean)
    quality = spark.table("delivery.return_quality").first()
    assert quality.customers > 0 and quality.mean_if_returned > quality.mean_if_not, quality


def test_every_customer_has_one_chance(spark, odd):
    rows = jobs.customer_return_model(spark, odd).collect()
    orders = jobs.Tables(spark, odd).customer_orders.groupBy("customer_id").agg(F.max("order_time").alias("last")).collect()
    assert {row.customer_id: row.last_order for row in rows} == {row.customer_id: row["last"] for row in orders}
    assert len(rows) == len(orders) and all(0 <= row.probability <= 1 for row in rows)


def test_examples_hold_only_what_was_known(spark):
    # Made-up orders, by days before the end: customer 1 orders 0, 5 and 65 days before it, customer 2 30 days before.
    days = [(1, 1, 0), (1, 1, 0), (2, 1, 5), (3, 1, 65), (4, 2, 30)]
    orders = spark.createDataFrame([(order, who, END - dt.timedelta(days=ago)) for order, who, ago in days], ORDERS)
    rows = {(row.customer_id, row.period): row for row in returns.examples(returns.period_activity(orders)).collect()}
    assert {key: row.label for key, row in rows.items()} == {(1, 0): None, (1, 1): 1, (1, 2): 0, (2, 0): None, (2, 1): 0}

    def plain(key: tuple) -> list[float]:
        return [round(math.expm1(rows[key][name]), 6) for name in returns.FEATURES]

    assert plain((1, 2)) == [5, 1, 1, 1, 1] and plain((1, 1)) == [35, 0, 1, 0.5, 2]
    assert plain((1, 0)) == [0, 2, 3, 1, 3] and plain((2, 0)) == [30, 0, 1, 0.5, 2]


def test_short_and_empty_tables(spark):
    one = spark.createDataFrame([(1, 1, END)], ORDERS)
    scored = returns.score_returns(returns.examples(returns.period_activity(one)))
    assert [(row.customer_id, row.last_order, row.probability) for row in scored.collect()] == [(1, END, returns.UNKNOWN)]
    assert returns.score_returns(returns.examples(returns.period_activity(one.limit(0)))).isEmpty()
