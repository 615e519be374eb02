"""Stored tables made of parts: small batches, rewritten input, compaction, stops, and all reports in one commit."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tableside import jobs
from tableside.plans import upserts
from tableside.sources.store import TableStore, list_files
from tableside.sources.tables import Tables
from tableside.streaming.changelog import Changelog

from .test_arriving_files import DAY, MEMBERS, NOON, RATINGS, RUNS, put


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rows_under_new_file_names_count_once(spark, tmp_path):
    source, ratings = tmp_path / "customer_ratings.parquet", [(1, 4, "x", NOON), (1, 4, "x", NOON), (2, 5, None, NOON)]
    runs = [(1, 7, "2021-01-01 12:00:00", "1.2.3", "9 mins", None)]
    put(tmp_path, "customer_ratings", "a.parquet", ratings, RATINGS)
    put(tmp_path, "runner_orders", "a.parquet", runs, RUNS)
    first = rows(jobs.ratings_upsert(spark, str(tmp_path)))
    jobs.runner_orders_upsert(spark, str(tmp_path))
    for table in ("customer_ratings", "runner_orders"):
        os.rename(tmp_path / f"{table}.parquet" / "a.parquet", tmp_path / f"{table}.parquet" / "b.parquet")
    assert source.exists() and rows(jobs.ratings_upsert(spark, str(tmp_path))) == first == [(1, 4, "x", NOON, 2), (2, 5, None, NOON, 1)]
    jobs.runner_orders_upsert(spark, str(tmp_path))
    assert jobs._upsert_store(spark, str(tmp_path)).read("dispatch_quarantine").count() == 1


def test_a_small_batch_leaves_stored_files_unchanged(spark, tmp_path):
    put(tmp_path, "members", "a.parquet", [(f"C{i}", DAY) for i in range(500)], MEMBERS)
    jobs.members_upsert(spark, str(tmp_path))
    store = jobs._upsert_store(spark, str(tmp_path))
    before = set(list_files(spark, *store.parts("members_dim")))
    put(tmp_path, "members", "b.parquet", [("c3 ", DAY - dt.timedelta(days=1))], MEMBERS)
    merged = {row.customer_id: row.join_date for row in jobs.members_upsert(spark, str(tmp_path)).collect()}
    assert len(merged) == 500 and merged["C3"] == DAY - dt.timedelta(days=1)
    assert before < set(list_files(spark, *store.parts("members_dim")))


def test_compaction_changes_no_row(spark, odd, tmp_path):
    # Stored tables belong to a data folder and outlive the session, so this test needs one of its own.
    for name in ("members", "customer_ratings", "runner_orders"):
        shutil.copy(f"{odd}/{name}.parquet", tmp_path)
    odd = str(tmp_path)
    expected = {"members_upsert": rows(upserts.member_batch(Tables(spark, odd).members)),
                "ratings_upsert": rows(upserts.rating_batch(Tables(spark, odd).customer_ratings)),
                "runner_orders_upsert": rows(upserts.current_dispatches(upserts.dispatch_batch(Tables(spark, odd).runner_orders)))}
    report = {row.query: row for row in jobs.stored_tables_compact(spark, odd, batches=4).collect()}
    assert {name: row.rows for name, row in report.items()} == {name: len(found) for name, found in expected.items()}
    assert all(row.files_after < row.files_before for row in report.values())
    for name, found in expected.items():
        assert rows(getattr(jobs, name)(spark, odd)) == found
    again = jobs.stored_tables_compact(spark, odd).collect()
    assert all(row.files_after == row.files_before and row.rows == report[row.query].rows for row in again)


def test_slices_left_by_a_stop_are_merged_once(spark, tmp_path):
    put(tmp_path, "customer_ratings", "a.parquet", [(i % 40, 4, "x", NOON) for i in range(200)], RATINGS)
    files = upserts.file_ids(spark, str(tmp_path / "customer_ratings.parquet"))
    store, read = TableStore(spark, str(tmp_path / "store")), lambda paths: spark.read.parquet(*paths)
    left = []

    def stop_after_two(batch):
        left.append(0)
        if len(left) == 3:
            raise KeyboardInterrupt
        return upserts.rating_batch(batch)

    with pytest.raises(KeyboardInterrupt):
        upserts.merge_files(store, "r", files, read, stop_after_two, upserts.combine_ratings, slices=5)
    assert len(store.parts("r")) == 2
    for _ in range(2):
        merged = upserts.merge_files(store, "r", files, read, upserts.rating_batch, upserts.combine_ratings)
        assert merged.count() == 40 and merged.agg(F.sum("ratings")).first()[0] == 200


def test_readers_and_later_batches_survive_compaction_and_stops(spark, tmp_path, monkeypatch):
    store, total = TableStore(spark, str(tmp_path)), lambda: upserts.current(store, "t", combine).agg(F.sum("n")).first()[0]
    combine = lambda found: found.groupBy("k").agg(F.sum("n").alias("n"))
    batch = lambda i: spark.createDataFrame([(1, 1), (i, 1)], "k long, n long")
    for i in range(2, 7):
        upserts.merge(store, "t", batch(i), combine, f"b{i}")
    store.write("other", batch(9))
    reader = upserts.current(store, "t", combine)
    with monkeypatch.context() as stopped:  # the new files are written, but never committed
        stopped.setattr(TableStore, "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.compact("t", combine)
    assert total() == 10 and len(store.parts("t")) == 5
    store.compact("t", combine)
    store.compact_log()
    assert total() == 10 == reader.agg(F.sum("n")).first()[0] and len(store.parts("t")) == 1
    for i in (3, 7):  # one that was merged before, and a new one
        upserts.merge(store, "t", batch(i), combine, f"b{i}")
    store.compact_log()
    assert total() == 12 and store.read("other").count() == 2 and store.merged_batches("t") == {f"b{i}" for i in range(2, 8)}


def test_changelog_reads_the_same_after_compaction(spark, tmp_path):
    log = Changelog(spark, str(tmp_path), spark.range(0).schema)
    for epoch in (0, 1, 2, 1):
        log.write_epoch(spark.range(epoch + 2), epoch)
    before = rows(log.read_all())
    log.compact(least_parts=2)
    log.write_epoch(spark.range(50), 2)
    assert rows(log.read_all()) == before and len(before) == 9 and len(log.store.parts("rows")) == 1
    assert rows(log.read_latest(["id"])) == [(0, 2), (1, 2), (2, 2), (3, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_delivery_report_is_stored_as_its_query_returns_it(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts = {row.report: row.rows for row in jobs.delivery_reports_refresh(spark, data_dir).collect()}
    assert len(counts) == 33
    for name, count in counts.items():
        stored, direct = spark.table(f"delivery_reports.{name}"), getattr(jobs, name)(spark, data_dir)
        assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in direct.schema], name
        found, expected = rows(stored), rows(direct)
        assert len(found) == count == len(expected), name
        for row, same in zip(found, expected):
            assert row == pytest.approx(same, rel=1e-9) if all(isinstance(v, (int, float)) for v in same) else row == same, name
