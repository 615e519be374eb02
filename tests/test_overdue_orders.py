"""Overdue orders: the final result against reference SQL, and warnings that come, change and go."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableside.streaming.changelog import stream_dir
from tableside.streaming.overdue import LIMIT_MINUTES, OVERDUE_SQL, OverdueWarnings, stream_overdue_orders

from .oracle import assert_same_rows

NOON = dt.datetime(2021, 3, 1, 12)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_final_result_matches_reference_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(stream_overdue_orders(spark, data_dir), data_dir, OVERDUE_SQL)


def _arrive(folder: str, part: int, orders: list[tuple[int, int]], dispatches: list[tuple]) -> None:
    """Made-up rows: orders as (id, minute placed), dispatches as (id, minute picked up or None, cancellation)."""
    ids = [order for order, _ in orders]
    texts = pa.array([None] * len(ids), pa.string())
    pq.write_table(pa.table({
        "order_id": pa.array(ids, pa.int64()), "customer_id": pa.array([1] * len(ids), pa.int64()),
        "pizza_id": pa.array([1] * len(ids), pa.int64()), "exclusions": texts, "extras": texts,
        "order_time": pa.array([NOON + dt.timedelta(minutes=minute) for _, minute in orders], pa.timestamp("us"))}),
        os.path.join(folder, f"customer_orders-{part}.parquet"))
    times = [None if minute is None else str(NOON + dt.timedelta(minutes=minute)) for _, minute, _ in dispatches]
    unknown = pa.array([None] * len(times), pa.string())
    pq.write_table(pa.table({
        "order_id": pa.array([row[0] for row in dispatches], pa.int64()),
        "runner_id": pa.array([1] * len(times), pa.int64()), "pickup_time": pa.array(times, pa.string()),
        "distance": unknown, "duration": unknown,
        "cancellation": pa.array([row[2] for row in dispatches], pa.string())}),
        os.path.join(folder, f"runner_orders-{part}.parquet"))


def test_warnings_follow_the_rows_across_restarts(spark, tmp_path):
    folder = str(tmp_path)

    def run() -> tuple[dict, set]:
        final = {row.order_id: row.minutes_waited for row in stream_overdue_orders(spark, folder).collect()}
        stored = OverdueWarnings(spark, stream_dir(spark, f"overdue_orders_{LIMIT_MINUTES}", folder), LIMIT_MINUTES)
        return final, {row.order_id for row in stored.warnings().collect()}

    # Order 2 is picked up at the limit, 3 too late, 4 before it was placed; 5 is cancelled, 9 was never ordered.
    _arrive(folder, 0, [(1, 0), (1, 0), (2, 0), (3, 0), (4, 5), (5, 0), (6, 20)],
            [(2, 30, None), (3, 31, ""), (4, 4, None), (5, None, "Customer Cancellation"), (9, 0, None)])
    final, warned = run()
    assert final == {1: None, 3: 31.0, 6: None} and warned == set()  # by minute 20, no limit has passed
    # Minute 45 has come: 1 and 3 are overdue without any new row of theirs.
    _arrive(folder, 1, [(7, 45)], [(3, 31, "")])
    final, warned = run()
    assert final == {1: None, 3: 31.0, 6: None, 7: None} and warned == {1, 3}
    # Late rows: 1 was in time after all, 3 gets an earlier pickup that is late too, 5 was delivered late, 6 cancelled.
    _arrive(folder, 2, [(8, 5000)], [(1, 10, None), (3, 30.5, None), (5, 40, None), (6, None, "Restaurant Cancellation")])
    final, warned = run()
    assert final == {3: 30.5, 5: 40.0, 7: None, 8: None} and warned == {3, 5, 7}
    assert run() == (final, warned)


def test_a_batch_that_is_processed_again_changes_nothing(spark, tmp_path):
    stored = OverdueWarnings(spark, str(tmp_path), LIMIT_MINUTES)
    columns = "order_id long, order_time timestamp_ntz, pickup_time timestamp_ntz, stands boolean"
    batch = spark.createDataFrame([(1, NOON, None, None), (2, NOON + dt.timedelta(hours=1), None, None)], columns)
    for _ in range(2):
        stored.update(batch, 0)
    assert [row.order_id for row in stored.warnings().collect()] == [1]
    assert {row.order_id for row in stored.final().collect()} == {1, 2}
    assert stored.log.read_all().count() == 1
