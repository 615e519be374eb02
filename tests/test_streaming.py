"""Streaming jobs equal their batch counterparts, across a stop and restart.

Input tables are split into several files; the jobs first see part of the
files, are stopped, then see the rest and resume from their checkpoints.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tableside import jobs
from tableside.plans.cleaning import Cleaned
from tableside.sources.store import TableStore
from tableside.sources.tables import Tables, ddl
from tableside.streaming import jobs as stream_jobs
from tableside.streaming.changelog import stream_dir

STREAMED = ("customer_orders", "runner_orders", "customer_ratings", "purchases")
STATIC = ("menu", "pizza_names", "pizza_toppings", "pizza_recipes", "runners", "members")
PARTS = 3


def _split(src_dir: str, dst_dir: str, upto: int) -> None:
    """Write parts [0, upto) of each streamed table and copy the static ones."""
    os.makedirs(dst_dir, exist_ok=True)
    for name in STREAMED:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        size = -(-table.num_rows // PARTS)
        for i in range(upto):
            path = os.path.join(dst_dir, f"{name}-{i}.parquet")
            if not os.path.exists(path):
                pq.write_table(table.slice(i * size, size), path)
    for name in STATIC:
        path = os.path.join(dst_dir, f"{name}.parquet")
        if not os.path.exists(path):
            pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), path)


@pytest.fixture(scope="module")
def arrived(odd, tmp_path_factory):
    """Run every streaming job on two thirds of the input, then add the rest."""
    folder = str(tmp_path_factory.mktemp("arriving"))
    _split(odd, folder, PARTS - 1)
    return folder


def _rows(df):
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)
    return sorted((tuple(r) for r in df.collect()), key=key)


def _resume(spark, job, folder, odd):
    job(spark, folder).collect()
    _split(odd, folder, PARTS)
    return job(spark, folder)


def test_orders_by_hour(spark, arrived, odd):
    got = _resume(spark, stream_jobs.stream_orders_by_hour, arrived, odd)
    lines = Cleaned.from_raw(Tables(spark, odd)).parsed_lines
    want = lines.groupBy(F.date_trunc("hour", "order_time").cast("timestamp_ntz")
                         .alias("window_start")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"))
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_courier_status(spark, arrived, odd):
    got = _resume(spark, stream_jobs.stream_courier_status, arrived, odd)
    runs = jobs.clean_deliveries(spark, odd)
    want = runs.groupBy("runner_id").agg(
        F.count_distinct("order_id").alias("dispatched"),
        F.count_distinct(F.when(F.col("cancellation").isNull(), F.col("order_id")))
        .alias("delivered"),
        F.count_distinct(F.when(F.col("cancellation").isNotNull(), F.col("order_id")))
        .alias("cancelled"))
    assert _rows(got) == _rows(want)


def test_ratings_daily(spark, arrived, odd):
    got = _resume(spark, stream_jobs.stream_ratings_daily, arrived, odd)
    ratings = Tables(spark, odd).customer_ratings.distinct()
    valid = F.col("rating").between(1, 5)
    want = ratings.groupBy(F.to_date("rating_time").alias("rating_date")).agg(
        F.count(F.lit(1)).alias("ratings"), F.count_if(valid).alias("valid"),
        F.avg(F.when(valid, F.col("rating"))).alias("mean_rating"))
    g, w = _rows(got), _rows(want)
    assert [r[:3] for r in g] == [r[:3] for r in w]
    assert all(a[3] is b[3] or abs(a[3] - b[3]) < 1e-9 for a, b in zip(g, w))


def test_loyalty_points(spark, arrived, odd):
    got = _resume(spark, stream_jobs.stream_loyalty_points, arrived, odd)
    assert _rows(got) == _rows(jobs.loyalty_points(spark, odd))


def test_incremental_cleaning_equals_full_clean(spark, arrived, odd):
    got = _resume(spark, stream_jobs.delivery_clean_incremental, arrived, odd)
    assert _rows(got) == _rows(jobs.clean_order_lines(spark, odd))


def test_dispatch_join(spark, arrived, odd):
    got = _resume(spark, stream_jobs.stream_dispatch_join, arrived, odd)
    lines = jobs.clean_order_lines(spark, odd)
    runs = jobs.clean_deliveries(spark, odd).filter(F.col("pickup_time").isNotNull())
    pairs = lines.join(runs.select(F.col("order_id").alias("r"), "runner_id", "pickup_time"),
                       (F.col("order_id") == F.col("r"))
                       & (F.col("pickup_time") >= F.col("order_time"))
                       & (F.col("pickup_time") <= F.col("order_time") + F.expr("INTERVAL 6 HOURS")))
    want = pairs.select("order_id", "line_no", "pizza_id", "order_time", "runner_id",
                        "pickup_time",
                        (F.timestamp_diff("SECOND", "order_time", "pickup_time") / 60)
                        .cast("double").alias("lag_minutes"))
    assert _rows(got) == _rows(want)


def test_watermarked_windows_drop_rows_later_than_the_allowance(spark, tmp_path):
    # Made-up order lines arriving in two files; the second holds one row far
    # behind the watermark and one on time.
    import datetime as dt

    import pyarrow as pa

    folder = str(tmp_path / "late")
    os.makedirs(folder)

    def write(name, rows):
        table = pa.table({
            "order_id": pa.array([r[0] for r in rows], pa.int64()),
            "customer_id": pa.array([7] * len(rows), pa.int64()),
            "pizza_id": pa.array([1] * len(rows), pa.int64()),
            "exclusions": pa.array([None] * len(rows), pa.string()),
            "extras": pa.array([None] * len(rows), pa.string()),
            "order_time": pa.array([r[1] for r in rows], pa.timestamp("us"))})
        pq.write_table(table, os.path.join(folder, name))

    t = dt.datetime(2021, 3, 1)
    write("customer_orders-0.parquet",
          [(1, t.replace(hour=10, minute=5)), (1, t.replace(hour=10, minute=5)),
           (2, t.replace(hour=10, minute=50)), (3, t.replace(hour=14, minute=0))])
    stream_jobs.stream_orders_watermarked(spark, folder).collect()
    write("customer_orders-1.parquet",
          [(4, t.replace(hour=9, minute=30)), (5, t.replace(hour=14, minute=20)),
           (6, t.replace(hour=18, minute=0))])
    got = {(r.window_start.hour, r.orders, r.items)
           for r in stream_jobs.stream_orders_watermarked(spark, folder).collect()}
    # Hour 9 arrived after the watermark (12:00) passed it: dropped. Hour 14
    # closed once the 18:00 row moved the watermark to 16:00; hour 18 is open.
    assert got == {(10, 2, 3), (14, 2, 2)}


def test_dispatch_join_keeps_only_rows_that_can_still_match(spark, tmp_path):
    # Made-up lines and dispatch rows: each order is placed in one file and picked up in the next.
    import datetime as dt

    start = dt.datetime(2021, 3, 1, 10)

    def write(part, line_days, run_days):
        lines = [(day, 7, 1, None, None, start + dt.timedelta(days=day)) for day in line_days]
        runs = [(day, 3, str(start + dt.timedelta(days=day, hours=1)), "2km", "10", None) for day in run_days]
        for name, rows in (("customer_orders", lines), ("runner_orders", runs)):
            table = spark.createDataFrame(rows, ddl(name)).toArrow()
            pq.write_table(table, str(tmp_path / f"{name}-{part}.parquet"))

    folder = str(tmp_path)
    write(0, range(0, 30), range(0, 29))
    assert stream_jobs.stream_dispatch_join(spark, folder).count() == 29
    write(1, range(30, 40), range(29, 39))
    assert {r.order_id for r in stream_jobs.stream_dispatch_join(spark, folder).collect()} == set(range(39))
    store = TableStore(spark, f"{stream_dir(spark, 'dispatch_join', folder)}/out")
    assert {r.order_id for r in store.read("open_lines").collect()} == set(range(24, 40))
    assert {r.order_id for r in store.read("open_runs").collect()} == set(range(24, 39))
