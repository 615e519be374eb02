"""Streaming jobs: incremental cleaning and running counters.

Each job streams raw tables from a data folder in file order (new files
arriving later are picked up by the next run), keeps its progress and
operator state in a checkpoint under the session's shared work folder, and
writes micro-batch results to an exactly-once changelog. The returned
DataFrame is the job's current result after all available input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.functions.parsing import (
    customer_key, null_sentinels, parse_distance, parse_duration, parse_pickup,
    seconds_between)
from tableside.plans.cleaning import (
    RUN_COLUMNS, number_lines, order_line_problems, parsed_order_lines)
from tableside.plans.loyalty import points_expr
from tableside.plans.upserts import combine_ratings, current, rating_batch, upsert_ratings
from tableside.sources.store import TableStore
from tableside.sources.tables import read_table
from tableside.streaming.changelog import (
    Changelog, read_arrived, read_stream, run_batches, run_to_changelog, stream_dir)

# How long the order-line and dispatch streams wait for late rows before
# rows without a match are dropped (order lines arrive up to three days late).
LINE_LATENESS = "4 days"
DISPATCH_LATENESS = "4 days"
# Longest time from order to pickup that the dispatch join matches.
JOIN_HOURS = 6


def event_time(column: str):
    """Wall-clock time as the ``timestamp`` type that watermarks require.

    Both casts use the session time zone, so the pair is an identity.
    """
    return F.col(column).cast("timestamp")


def _raw_row() -> Column:
    """Digest of a raw dispatch row; its JSON text tells NULL from empty values."""
    return F.md5(F.to_json(F.struct(*RUN_COLUMNS))).alias("raw_row")


def stored_dispatches(log: Changelog) -> DataFrame:
    """The typed dispatch rows of a changelog, exact resends of a raw row once."""
    return log.read_all().dropDuplicates(["raw_row"]).select(RUN_COLUMNS)


def _typed_runs(raw: DataFrame, *more: Column) -> DataFrame:
    return raw.select(
        *more,
        "order_id", "runner_id",
        parse_pickup(null_sentinels(F.col("pickup_time"))).alias("pickup_time"),
        parse_distance(F.col("distance")).alias("distance"),
        parse_duration(F.col("duration")).alias("duration"),
        null_sentinels(F.col("cancellation")).alias("cancellation"))


def stream_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and pizzas per clock hour of order time, late lines included.

    State: lines per (hour, order) in the state store; the changelog holds
    the latest count of every (hour, order) touched by a micro-batch.
    """
    folder = stream_dir(spark, "orders_by_hour", data_dir)
    lines = parsed_order_lines(read_stream(spark, data_dir, "customer_orders"))
    per_order = (lines.groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz")
                               .alias("window_start"), "order_id")
                 .agg(F.count(F.lit(1)).alias("items")))
    log = run_to_changelog(per_order, folder, "update")
    state = log.read_latest(["window_start", "order_id"])
    return state.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"),
                                             F.sum("items").cast("bigint").alias("items"))


def stream_courier_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatched, delivered and cancelled distinct orders per courier.

    State: one flag pair per (courier, order), so repeated dispatch rows are
    absorbed however far apart they arrive.
    """
    folder = stream_dir(spark, "courier_status", data_dir)
    runs = _typed_runs(read_stream(spark, data_dir, "runner_orders"))
    flags = runs.groupBy("runner_id", "order_id").agg(
        F.max(F.col("cancellation").isNull()).alias("delivered"),
        F.max(F.col("cancellation").isNotNull()).alias("cancelled"))
    log = run_to_changelog(flags, folder, "update")
    state = log.read_latest(["runner_id", "order_id"])
    return state.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("dispatched"),
        F.count_if("delivered").alias("delivered"),
        F.count_if("cancelled").alias("cancelled"))


def stream_ratings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rating counts and mean valid rating, exact resends ignored."""
    folder = stream_dir(spark, "ratings_daily", data_dir)
    # The state keeps a digest of each comment, not the comment.
    ratings = read_stream(spark, data_dir, "customer_ratings").select(
        "order_id", "rating", "rating_time", F.md5("comments").alias("comments")).dropDuplicates()
    valid = F.col("rating").between(1, 5)
    daily = ratings.groupBy(F.to_date("rating_time").alias("rating_date")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_if(valid).alias("valid"),
        F.sum(F.when(valid, F.col("rating"))).cast("bigint").alias("_sum"))
    log = run_to_changelog(daily, folder, "update")
    state = log.read_latest(["rating_date"])
    return state.select("rating_date", "ratings", "valid",
                        F.try_divide(F.col("_sum").cast("double"), F.col("valid").cast("double"))
                        .alias("mean_rating"))


def stream_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running loyalty points per customer as purchases arrive.

    Each purchase is joined to the static menu (a stream-static join), so
    identical purchases each earn points.
    """
    folder = stream_dir(spark, "loyalty_points", data_dir)
    menu = read_table(spark, data_dir, "menu").select("product_id", "price")
    purchases = read_stream(spark, data_dir, "purchases")
    earned = (purchases.join(menu, "product_id")
              .groupBy(customer_key(F.col("customer_id")).alias("customers"))
              .agg(F.sum(points_expr()).alias("total_points")))
    log = run_to_changelog(earned, folder, "update")
    return log.read_latest(["customers"]).select("customers", "total_points")


def _within_hours(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Order times joined to the dispatch rows of their order picked up in time."""
    latest = F.col("order_time") + F.expr(f"INTERVAL {JOIN_HOURS} HOURS")
    return lines.join(runs, "order_id").filter(F.col("pickup_time").between(F.col("order_time"), latest))


def _passed(lines: DataFrame, runs: DataFrame, line_lateness: str, dispatch_lateness: str) -> Column | None:
    """The time that no later row lies before, None until both streams have rows.

    Both are taken to have advanced as far as the one further behind.
    """
    ordered = lines.agg(F.max("order_time") - F.expr(f"INTERVAL {line_lateness}")).first()[0]
    picked = runs.agg(F.max("pickup_time") - F.expr(f"INTERVAL {dispatch_lateness}")).first()[0]
    return None if ordered is None or picked is None else F.lit(min(ordered, picked)).cast("timestamp_ntz")


def stream_dispatch_join(spark: SparkSession, data_dir: str, line_lateness: str = LINE_LATENESS,
                         dispatch_lateness: str = DISPATCH_LATENESS) -> DataFrame:
    """Order lines joined to dispatch rows picked up within six hours of ordering.

    Each micro-batch joins its order times and dispatch rows to each other and to
    those stored as still open, then stores what later rows can match. Rows that
    no later row can match any more are left out, so what is stored is bounded by
    the six hours and the lateness. Rows that arrive later than ``line_lateness``
    or ``dispatch_lateness`` may find no match; a larger value keeps more rows.
    Lateness counts from the earlier micro-batches, since a backlog comes in any order.

    Lines are joined by order and order time, which decide the match. The line
    numbers, which depend on all lines of an order, are attached when the result is read.
    """
    folder = stream_dir(spark, "dispatch_join", data_dir)
    lines = parsed_order_lines(read_stream(spark, data_dir, "customer_orders")).select("order_id", "order_time")
    runs = (read_stream(spark, data_dir, "runner_orders")
            .withColumn("pickup_time", parse_pickup(null_sentinels(F.col("pickup_time"))))
            .filter(F.col("pickup_time").isNotNull()))
    arriving = lines.unionByName(runs, allowMissingColumns=True)
    log = Changelog(spark, f"{folder}/out", arriving.schema)
    store = log.store

    def join_batch(batch: DataFrame, epoch: int) -> None:
        if str(epoch) in store.merged_batches("open_runs"):
            return
        new_lines = all_lines = batch.filter("order_time IS NOT NULL").select(lines.columns).distinct()
        new_runs = all_runs = batch.filter("pickup_time IS NOT NULL").select(runs.columns).distinct()
        passed = None
        if store.parts("open_runs"):
            old_lines, old_runs = store.read("open_lines"), store.read("open_runs")
            all_lines, all_runs = old_lines.unionByName(new_lines), old_runs.unionByName(new_runs)
            passed = _passed(old_lines, old_runs, line_lateness, dispatch_lateness)
            pairs = _within_hours(new_lines, all_runs).unionByName(_within_hours(old_lines, new_runs))
        else:
            pairs = _within_hours(new_lines, new_runs)
        log.write_epoch(pairs, epoch)
        if passed is not None:
            all_lines = all_lines.filter(F.col("order_time") + F.expr(f"INTERVAL {JOIN_HOURS} HOURS") >= passed)
            all_runs = all_runs.filter(F.col("pickup_time") >= passed)
        # One commit for both, after the pairs: a batch that stopped before it finds the earlier rows again.
        store.write_together({"open_lines": all_lines, "open_runs": all_runs}, batch=str(epoch))

    run_batches(arriving, folder, "append", join_batch)
    log.compact()
    pairs = log.read_all().drop("_epoch").distinct()
    numbered = number_lines(parsed_order_lines(read_arrived(spark, data_dir, "customer_orders")))
    return numbered.join(pairs, ["order_id", "order_time"]).select(
        "order_id", "line_no", "pizza_id", "order_time", "runner_id", "pickup_time",
        (seconds_between(F.col("order_time"), F.col("pickup_time")).cast("double") / 60).alias("lag_minutes"))


def delivery_clean_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean order lines and dispatch rows as they arrive; return the order lines.

    Each micro-batch appends its valid parsed lines, its malformed lines (to
    the quarantine) and its typed dispatch rows to changelogs. Line numbers
    depend on every line of an order, late ones included, so they are
    assigned when the stored lines are read; the result equals a full clean.
    Dispatch rows carry a digest of the raw row, by which readers drop exact
    resends (:func:`stored_dispatches`), so the stream remembers none.
    """
    folder = stream_dir(spark, "clean_incremental", data_dir)
    raw_lines = read_stream(spark, data_dir, "customer_orders")
    lines_log = run_to_changelog(parsed_order_lines(raw_lines), f"{folder}/lines", "append")
    run_to_changelog(order_line_problems(raw_lines), f"{folder}/quarantine", "append")
    raw_runs = read_stream(spark, data_dir, "runner_orders")
    run_to_changelog(_typed_runs(raw_runs, _raw_row()), f"{folder}/runs", "append")
    stored = lines_log.read_all()
    return number_lines(stored).select(
        "order_id", "line_no", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


def stream_orders_watermarked(spark: SparkSession, data_dir: str,
                              lateness: str = "2 hours") -> DataFrame:
    """Hourly order counts that close each window once the watermark passes it.

    Rows arriving more than ``lateness`` behind the latest order time seen
    are dropped; each hour is emitted once, when it closes (append mode), so
    the result holds only final counts. Two chained windowed aggregations
    count exactly: lines per (hour, order) first, then orders and lines per
    hour, both with state bounded by the watermark.
    """
    folder = stream_dir(spark, f"orders_watermarked_{lateness.replace(' ', '_')}", data_dir)
    lines = (parsed_order_lines(read_stream(spark, data_dir, "customer_orders"))
             .withColumn("_ordered", event_time("order_time"))
             .withWatermark("_ordered", lateness))
    per_order = (lines.groupBy(F.window("_ordered", "1 hour").alias("w"), "order_id")
                 .agg(F.count(F.lit(1)).alias("_items")))
    hourly = (per_order.groupBy(F.window(F.window_time("w"), "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("_items").alias("items")))
    out = hourly.select(F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
                        "orders", F.col("items").cast("bigint").alias("items"))
    log = run_to_changelog(out, folder, "append")
    return log.read_all().drop("_epoch")


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per order, merged into a stored table as ratings arrive.

    Each micro-batch is merged under its epoch number, so a batch processed
    again after a restart changes nothing. No rating is too late: the merge
    compares it with the stored one.
    """
    folder = stream_dir(spark, "ratings_upsert", data_dir)
    store = TableStore(spark, f"{folder}/tables", f"ratings_{folder.rpartition('/')[2]}")
    ratings = read_stream(spark, data_dir, "customer_ratings")

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        upsert_ratings(store, batch, f"epoch-{epoch}")

    run_batches(ratings, folder, "append", merge_batch)
    stored = current(store, "ratings_current", combine_ratings)
    if stored is None:  # no file has arrived yet
        return combine_ratings(rating_batch(read_arrived(spark, data_dir, "customer_ratings")))
    return stored
