"""Quarantine rules, typed loads, the stored cleaning job and keyed upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableside import jobs
from tableside.plans import upserts, validation
from tableside.plans.cleaning import Cleaned
from tableside.sources.store import TableStore
from tableside.sources.tables import Tables

from .oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dispatch_rules_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.delivery_validate(spark, data_dir), data_dir,
                     validation.DISPATCH_VIOLATIONS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_order_line_rules_match_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.order_lines_validate(spark, data_dir), data_dir,
                     validation.ORDER_LINE_VIOLATIONS_SQL)


def _rows(df):
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)
    return sorted((tuple(r) for r in df.collect()), key=key)


def test_ingest_round_trip_keeps_every_row(spark, odd):
    stored = jobs.loyalty_ingest(spark, odd)
    raw = Tables(spark, odd).purchases
    assert stored.exceptAll(raw).count() == 0 and raw.exceptAll(stored).count() == 0
    counts = {r.table_name: r.row_count for r in jobs.delivery_ingest(spark, odd).collect()}
    assert counts["customer_orders"] == Tables(spark, odd).customer_orders.count()
    assert len(counts) == 7
    ratings = jobs.ratings_table(spark, odd)
    assert ratings.exceptAll(Tables(spark, odd).customer_ratings).count() == 0


def test_cleaning_job_is_rerunnable_and_equals_the_lazy_frames(spark, odd):
    first = jobs.delivery_clean(spark, odd)
    second = jobs.delivery_clean(spark, odd)
    assert _rows(first) == _rows(second)
    lazy = Cleaned.from_raw(Tables(spark, odd)).mods
    assert _rows(first) == _rows(lazy)
    ids = [r.id for r in first.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_member_upsert_is_order_and_replay_invariant(spark, odd, tmp_path):
    members = Tables(spark, odd).members
    whole = upserts.upsert_members(TableStore(spark, str(tmp_path / "a"), "t_a"), members, "all")
    store = TableStore(spark, str(tmp_path / "b"), "t_b")
    parts = members.randomSplit([0.5, 0.3, 0.2], seed=7)
    for i in (2, 0, 1):
        upserts.upsert_members(store, parts[i], f"part{i}")
    replayed = upserts.upsert_members(store, parts[0], "part0")
    assert _rows(whole) == _rows(replayed)
    assert whole.groupBy("customer_id").count().filter("count > 1").count() == 0


def test_rating_upsert_counts_rows_once_per_batch(spark, odd, tmp_path):
    ratings = Tables(spark, odd).customer_ratings
    store = TableStore(spark, str(tmp_path / "r"), "t_r")
    parts = ratings.randomSplit([0.6, 0.4], seed=3)
    upserts.upsert_ratings(store, parts[1], "p1")
    upserts.upsert_ratings(store, parts[0], "p0")
    merged = upserts.upsert_ratings(store, parts[1], "p1")
    assert merged.agg(F.sum("ratings")).first()[0] == ratings.count()
    whole = upserts.upsert_ratings(TableStore(spark, str(tmp_path / "w"), "t_w"), ratings, "all")
    assert _rows(merged) == _rows(whole)


def test_dispatch_upsert_keeps_one_row_per_order(spark, odd, tmp_path):
    raw = Tables(spark, odd).runner_orders
    store = TableStore(spark, str(tmp_path / "d"), "t_d")
    parts = raw.randomSplit([0.5, 0.5], seed=11)
    upserts.upsert_dispatches(store, parts[0], "a")
    merged = upserts.upsert_dispatches(store, parts[1], "b")
    whole = upserts.upsert_dispatches(TableStore(spark, str(tmp_path / "e"), "t_e"), raw, "all")
    assert _rows(merged) == _rows(whole)
    assert merged.count() == raw.select("order_id").distinct().count()
