"""Warnings about orders that no courier picked up in time, kept right as late rows arrive.

Spark's state store holds one small row per order: when it was placed, its earliest
pickup and how it ended. These are minima and maxima, so repeated rows and the order of
arrival don't matter. No order is forgotten, since a row may arrive days later.

Time is told by the latest order seen. Orders whose limit hasn't passed by then are
kept in a table of their own, so that each micro-batch looks at them and at the orders
it touches, never at the whole history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.functions.parsing import null_sentinels, parse_pickup, seconds_between
from tableside.plans.cleaning import CLEANED_SQL, parsed_order_lines
from tableside.streaming.changelog import Changelog, read_stream, stream_dir

LIMIT_MINUTES = 30
OPEN = "open_orders"
ORDER_SCHEMA = "order_id bigint, order_time timestamp_ntz, pickup_time timestamp_ntz, late boolean"


def order_progress(lines: DataFrame, dispatches: DataFrame) -> DataFrame:
    """What is known of every order: earliest order time and pickup, and whether it stands.

    ``stands`` is NULL before the first dispatch row and false while all of them are cancelled.
    """
    placed = parsed_order_lines(lines).select(
        "order_id", "order_time", F.lit(None).cast("timestamp_ntz").alias("pickup_time"), F.lit(None).cast("boolean").alias("stands"))
    picked = dispatches.select(
        "order_id", F.lit(None).cast("timestamp_ntz").alias("order_time"),
        parse_pickup(null_sentinels(F.col("pickup_time"))).alias("pickup_time"),
        null_sentinels(F.col("cancellation")).isNull().alias("stands"))
    return placed.unionByName(picked).groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.min("pickup_time").alias("pickup_time"), F.max("stands").alias("stands"))


def with_verdict(orders: DataFrame, limit_minutes: int) -> DataFrame:
    """Placed orders, with ``late`` where no pickup is known within the limit and they aren't cancelled."""
    in_time = F.col("pickup_time") <= F.timestamp_add("MINUTE", F.lit(limit_minutes), F.col("order_time"))
    late = F.coalesce("stands", F.lit(True)) & ~F.coalesce(in_time, F.lit(False))
    return orders.filter("order_time IS NOT NULL").select("order_id", "order_time", "pickup_time", late.alias("late"))


class OverdueWarnings:
    """The stored warnings of one stream, and the orders that may still become overdue."""

    def __init__(self, spark: SparkSession, folder: str, limit_minutes: int):
        self.limit_minutes = limit_minutes
        self._no_orders = spark.createDataFrame([], ORDER_SCHEMA)
        self.log = Changelog(spark, f"{folder}/out", self._no_orders.schema)

    def _open_orders(self) -> DataFrame:
        stored = self.log.store.read(OPEN)
        return self._no_orders if stored is None else stored

    def update(self, touched: DataFrame, epoch: int) -> None:
        """``foreachBatch`` handler: warn of orders whose limit has passed and withdraw what new rows disprove.

        The open orders are replaced last. A batch that stopped before that starts
        again from the same ones, and one that is complete changes nothing.
        """
        store = self.log.store
        if str(epoch) in store.merged_batches(OPEN):
            return
        touched = with_verdict(touched, self.limit_minutes).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            waiting = self._open_orders().join(touched, "order_id", "left_anti")
            orders = (waiting.withColumn("touched", F.lit(False))
                      .unionByName(touched.withColumn("touched", F.lit(True))))
            # As text, so that no time zone is applied on the way.
            now = F.lit(orders.agg(F.max("order_time").cast("string")).first()[0]).cast("timestamp_ntz")
            passed = F.timestamp_add("MINUTE", F.lit(self.limit_minutes), F.col("order_time")) < now
            self.log.write_epoch(orders.filter((passed & F.col("late")) | (F.col("touched") & ~F.col("late")))
                                 .drop("touched"), epoch)
            store.write(OPEN, orders.filter(~passed).drop("touched"), [str(epoch)])
        finally:
            touched.unpersist()

    def warnings(self) -> DataFrame:
        """Orders that are overdue by the time of the latest order."""
        return self.log.read_latest(["order_id"]).filter("late").select("order_id", "order_time", "pickup_time")

    def final(self) -> DataFrame:
        """Overdue orders if nothing more arrives: all warnings, and open orders without a pickup in time."""
        newly = self._open_orders().filter("late").select("order_id", "order_time", "pickup_time")
        return self.warnings().join(newly, "order_id", "left_anti").unionByName(newly)


def stream_overdue_orders(spark: SparkSession, data_dir: str, limit_minutes: int = LIMIT_MINUTES) -> DataFrame:
    """Orders without a pickup within ``limit_minutes``, and the minutes they waited (NULL without any pickup).

    Cancelled orders are left out. A pickup before the order was placed counts as in time.
    """
    folder = stream_dir(spark, f"overdue_orders_{limit_minutes}", data_dir)
    overdue = OverdueWarnings(spark, folder, limit_minutes)
    progress = order_progress(read_stream(spark, data_dir, "customer_orders"), read_stream(spark, data_dir, "runner_orders"))
    query = (progress.writeStream.outputMode("update").foreachBatch(overdue.update)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    overdue.log.compact()
    waited = seconds_between(F.col("order_time"), F.col("pickup_time")) / 60
    return overdue.final().withColumn("minutes_waited", waited.cast("double"))


# Reference SQL (DuckDB dialect) of the final result.
OVERDUE_SQL = CLEANED_SQL + f""",
placed AS (SELECT order_id, min(order_time) AS order_time FROM order_lines GROUP BY order_id),
picked AS (SELECT order_id, min(pickup_time) AS pickup_time, bool_or(cancellation IS NULL) AS stands FROM runs GROUP BY order_id)
SELECT order_id, order_time, pickup_time, epoch(pickup_time - order_time) / 60 AS minutes_waited
FROM placed LEFT JOIN picked USING (order_id)
WHERE coalesce(stands, true) AND coalesce(pickup_time > order_time + INTERVAL {LIMIT_MINUTES} MINUTE, true)"""
