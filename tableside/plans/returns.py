"""How likely each delivery customer is to order again within the coming days.

Time is cut backwards from the latest order into periods of equal length. At the end of
every past period, each customer known by then is one example: their history up to
there, and whether they ordered in the next period. The latest period is kept out of
training, to measure the predictions on it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableside.functions.parsing import seconds_between
from tableside.plans.models import MAX_ITERATIONS

DAYS = 30
#: Probability given where there is no earlier period to learn from.
UNKNOWN = 0.5
FEATURES = ["days_since_order", "orders_in_period", "orders_in_three_periods", "orders_per_period", "periods_known"]


def period_activity(customer_orders: DataFrame, days: int = DAYS) -> DataFrame:
    """Orders and latest order time per customer and period; period 0 ends with the latest order of all.

    Orders are counted in two steps that both combine before the shuffle, so that a
    customer with a large share of all orders doesn't fill one task.
    """
    latest = customer_orders.agg(F.max("order_time").cast("string")).first()[0]
    end = F.lit(latest).cast("timestamp_ntz")
    age = seconds_between(F.col("order_time"), end)
    per_order = (customer_orders.withColumn("period", F.floor(age / (86400 * days)).cast("int"))
                 .groupBy("customer_id", "period", "order_id")
                 .agg(F.max("order_time").alias("last_order"), F.min(age).alias("age")))
    return per_order.groupBy("customer_id", "period").agg(
        F.count(F.lit(1)).cast("double").alias("orders"), F.max("last_order").alias("last_order"), F.min("age").alias("age"))


def examples(activity: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per customer and period since their first order, with features and ``label`` (NULL for period 0).

    A customer has at most as many rows as there are periods.
    """
    spans = activity.groupBy("customer_id").agg(F.max("period").alias("first_period"))
    periods = spans.select("customer_id", "first_period", F.explode(F.sequence(F.lit(0), "first_period")).alias("period"))
    history = Window.partitionBy("customer_id").orderBy(F.desc("period"))
    known = F.col("first_period") - F.col("period") + 1
    rows = periods.join(activity, ["customer_id", "period"], "left").select(
        "customer_id", "period",
        F.max("last_order").over(history).alias("last_order"),
        (F.min("age").over(history) / 86400 - F.col("period") * days).alias("days_since_order"),
        F.coalesce("orders", F.lit(0.0)).alias("orders_in_period"),
        F.coalesce(F.sum("orders").over(history.rowsBetween(-2, 0)), F.lit(0.0)).alias("orders_in_three_periods"),
        (F.sum("orders").over(history) / known).alias("orders_per_period"),
        known.cast("double").alias("periods_known"),
        F.lead(F.col("orders").isNotNull().cast("double")).over(history).alias("label"))
    # Counts and ages are spread over several orders of magnitude.
    return rows.withColumns({name: F.log1p(F.greatest(F.col(name), F.lit(0.0))) for name in FEATURES})


def score_returns(rows: DataFrame) -> DataFrame:
    """``rows`` of the last two periods with a ``probability``, learned from all earlier periods."""
    train, recent = rows.filter("period >= 2"), rows.filter("period < 2")
    if train.isEmpty():
        return recent.withColumn("probability", F.lit(UNKNOWN))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", probabilityCol="chances", maxIter=MAX_ITERATIONS),
    ]).fit(train)
    return model.transform(recent).select(*rows.columns, vector_to_array("chances")[1].alias("probability"))


def return_quality(scored: DataFrame) -> DataFrame:
    """Predictions for the latest period against what customers did; one row, means NULL where there are none."""
    returned = F.col("label") == 1
    return scored.filter("period = 1").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("label").alias("share_returned"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.when(returned, F.col("probability"))).alias("mean_if_returned"),
        F.avg(F.when(~returned, F.col("probability"))).alias("mean_if_not"),
        F.avg(F.pow(F.col("probability") - F.col("label"), F.lit(2))).alias("brier_score"))
