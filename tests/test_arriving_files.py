"""Upserts and streams over tables stored as folders, as part files arrive or change."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from tableside import jobs
from tableside.streaming import jobs as stream_jobs

DAY = dt.date(2021, 1, 1)
NOON = dt.datetime(2021, 1, 1, 12)


def put(folder, table, part, rows, schema):
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema)), path / part)


MEMBERS = {"customer_id": pa.string(), "join_date": pa.date32()}
RATINGS = {"order_id": pa.int64(), "rating": pa.int32(), "comments": pa.string(), "rating_time": pa.timestamp("us")}
RUNS = {"order_id": pa.int64(), "runner_id": pa.int64(), "pickup_time": pa.string(), "distance": pa.string(),
        "duration": pa.string(), "cancellation": pa.string()}


def test_upserts_follow_the_files_of_their_own_folder(spark, tmp_path):
    one, other = tmp_path / "one", tmp_path / "other"
    put(one, "members", "a.parquet", [("C1", DAY), ("c2 ", DAY)], MEMBERS)
    put(other, "members", "a.parquet", [("C9", DAY)], MEMBERS)
    state = lambda folder: {r.customer_id: r.join_date for r in jobs.members_upsert(spark, str(folder)).collect()}
    assert state(one) == {"C1": DAY, "C2": DAY} and state(other) == {"C9": DAY} and state(one).keys() == {"C1", "C2"}
    earlier = DAY - dt.timedelta(days=3)
    put(one, "members", "b.parquet", [("C1", earlier), ("C3", DAY), ("C4", None)], MEMBERS)
    assert state(one) == {"C1": earlier, "C2": DAY, "C3": DAY}
    put(one, "members", "a.parquet", [("C5", DAY)], MEMBERS)  # rewritten, so its old rows go
    assert state(one) == state(one) == {"C1": earlier, "C3": DAY, "C5": DAY}


def test_ratings_count_each_file_once(spark, tmp_path):
    put(tmp_path, "customer_ratings", "a.parquet", [(1, 4, "x", NOON), (1, 4, "x", NOON)], RATINGS)
    run = lambda: [tuple(r) for r in jobs.ratings_upsert(spark, str(tmp_path)).collect()]
    assert run() == run() == [(1, 4, "x", NOON, 2)]
    put(tmp_path, "customer_ratings", "b.parquet", [(1, 5, None, NOON)], RATINGS)
    assert run() == run() == [(1, 5, None, NOON, 3)]


def test_dispatch_quarantine_keeps_earlier_batches(spark, tmp_path):
    for part, order in (("a.parquet", 1), ("b.parquet", 2)):
        put(tmp_path, "runner_orders", part, [(order, 7, "2021-01-01 12:00:00", "1.2.3", "9 mins", None)], RUNS)
        rows = jobs.runner_orders_upsert(spark, str(tmp_path)).collect()
    assert sorted((r.order_id, r.distance, r.duration) for r in rows) == [(1, None, 9), (2, None, 9)]
    store = next(d.name for d in spark.catalog.listDatabases() if d.name.startswith("upserts_")
                 and spark.catalog.tableExists(f"{d.name}.dispatch_quarantine"))
    assert {r.order_id for r in spark.table(f"{store}.dispatch_quarantine").collect()} == {1, 2}


def test_streams_read_folders_and_empty_tables(spark, tmp_path):
    put(tmp_path, "customer_ratings", "a.parquet", [], RATINGS)
    run = lambda: [tuple(r) for r in stream_jobs.stream_ratings_daily(spark, str(tmp_path)).collect()]
    assert run() == []
    put(tmp_path, "customer_ratings", "b.parquet", [(1, 4, "x", NOON), (1, 4, "x", NOON), (2, 9, "x", NOON)], RATINGS)
    assert run() == [(DAY, 2, 1, 4.0)]
    put(tmp_path, "customer_ratings", "c.parquet", [(1, 4, "x", NOON), (3, 5, None, NOON)], RATINGS)
    assert run() == run() == [(DAY, 3, 2, 4.5)]
