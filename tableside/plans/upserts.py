"""Keyed tables kept current by merging batches of raw rows.

Each batch is reduced to one row per key and added to the stored table as a part
of its own, so a small batch writes little and leaves all stored files as they
are. Reading reduces the parts once more. Every reduction is associative and
commutative (earliest date, greatest row under a total order, summed counts), so
batches merged in any order give the same table, and an aggregate, so a hot key
is combined on the mappers before the shuffle. The merged batch ids are recorded
with the parts, and a replayed batch is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.functions.parsing import (
    customer_key, null_sentinels, parse_distance, parse_duration, parse_pickup)
from tableside.plans.cleaning import RUN_COLUMNS, delivery_value_problems
from tableside.plans.profiles import latest_ratings
from tableside.sources.store import REBUILT, TableStore, list_files


def all_rows(rows: DataFrame) -> DataFrame:
    """Reduction of a table without a key."""
    return rows


def current(store: TableStore, name: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Stored table ``name`` with one row per key, None before its first batch."""
    parts = store.parts(name)
    rows = store.spark.read.parquet(*parts) if parts else None
    return combine(rows) if len(parts) > 1 else rows


def merge(store: TableStore, name: str, batch: DataFrame,
          combine: Callable[[DataFrame], DataFrame], batch_id: str) -> DataFrame:
    """Merge an already reduced ``batch`` into stored table ``name``.

    ``combine`` reduces the union of stored and new rows to one row per key.
    A batch id that was merged before leaves the table unchanged.
    """
    if batch_id not in store.merged_batches(name):
        store.append(name, batch, [batch_id], register=combine is all_rows)
    return current(store, name, combine)


def file_ids(spark: SparkSession, path: str) -> dict[str, str]:
    """Path and id of every file of a table; a rewritten file gets a new id.

    Reading a table lists its files in the driver too, so their number is no burden.
    """
    return {file.path: f"{file.path}|{file.length}|{file.modificationTime.timestamp()}" for file in list_files(spark, path)}


def _missing_slices(files: dict[str, str], merged: set[str], slices: int) -> dict[tuple[int, int], list[str]]:
    """Files that lack each slice (number, of how many); a file begun in slices goes on with as many."""
    begun: dict[str, set[tuple[int, int]]] = {}
    for batch in merged:
        file, _, part = batch.rpartition("#")
        if file:
            begun.setdefault(file, set()).add(tuple(map(int, part.split("/"))))
    missing: dict[tuple[int, int], list[str]] = {}
    for path, file in files.items():
        done = begun.get(file, set())
        of = next(iter(done))[1] if done else slices
        for part in set() if file in merged else {(i, of) for i in range(of)} - done:
            missing.setdefault(part, []).append(path)
    return missing


def merge_files(store: TableStore, name: str, files: dict[str, str],
                read: Callable[[list[str]], DataFrame],
                reduce_batch: Callable[[DataFrame], DataFrame],
                combine: Callable[[DataFrame], DataFrame], slices: int = 1) -> DataFrame:
    """Merge the files that stored table ``name`` doesn't hold yet.

    If a merged file is gone or was rewritten, its old rows can't be taken out
    again, and the table is built anew from all files. ``slices`` spreads the rows
    of new files over several batches, for tables too large to merge at once.
    """
    merged = store.merged_batches(name)
    if {batch.rpartition("#")[0] or batch for batch in merged} - set(files.values()):
        store.write(name, reduce_batch(read(list(files))), [*files.values(), REBUILT])
        return current(store, name, combine)
    for (part, of), paths in sorted(_missing_slices(files, merged, slices).items()):
        rows = read(paths)
        if of > 1:
            rows = rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(of)) == part)
        store.append(name, reduce_batch(rows), [files[path] + (f"#{part}/{of}" if of > 1 else "") for path in paths],
                     register=combine is all_rows)
    return current(store, name, combine)


# --- members -------------------------------------------------------------

def member_batch(members: DataFrame) -> DataFrame:
    """Raw enrolment rows reduced to one row per customer key (earliest date)."""
    return combine_members(members.select(customer_key(F.col("customer_id")).alias("customer_id"),
                                          "join_date"))


def combine_members(rows: DataFrame) -> DataFrame:
    return (rows.filter(F.col("join_date").isNotNull())
            .groupBy("customer_id").agg(F.min("join_date").alias("join_date")))


def upsert_members(store: TableStore, members: DataFrame, batch_id: str) -> DataFrame:
    return merge(store, "members_dim", member_batch(members), combine_members, batch_id)


# --- dispatch rows -------------------------------------------------------

def dispatch_batch(runner_orders: DataFrame) -> DataFrame:
    """Raw dispatch rows reduced to one candidate row per order.

    Rows keep the parsed pickup and the raw distance, duration and
    cancellation texts, which break ties between rows of one order.
    """
    typed = runner_orders.select(
        "order_id", "runner_id",
        parse_pickup(null_sentinels(F.col("pickup_time"))).alias("pickup_time"),
        F.col("distance").alias("raw_distance"), F.col("duration").alias("raw_duration"),
        F.col("cancellation").alias("raw_cancellation"))
    return combine_dispatches(typed)


def combine_dispatches(rows: DataFrame) -> DataFrame:
    """Per order: latest pickup (NULL lowest), then greatest raw distance,
    duration, cancellation and courier id (binary order, NULL lowest)."""
    pick = F.max(F.struct("pickup_time", "raw_distance", "raw_duration", "raw_cancellation",
                          "runner_id"))
    return (rows.groupBy("order_id").agg(pick.alias("_k"))
            .select("order_id", "_k.runner_id", "_k.pickup_time", "_k.raw_distance",
                    "_k.raw_duration", "_k.raw_cancellation"))


def current_dispatches(state: DataFrame) -> DataFrame:
    """The stored dispatch state in the cleaned column layout."""
    return state.select("order_id", "runner_id", "pickup_time",
                        parse_distance(F.col("raw_distance")).alias("distance"),
                        parse_duration(F.col("raw_duration")).alias("duration"),
                        null_sentinels(F.col("raw_cancellation")).alias("cancellation"))


def upsert_dispatches(store: TableStore, runner_orders: DataFrame, batch_id: str) -> DataFrame:
    """Merge raw dispatch rows; unparsable values of the batch are quarantined."""
    merge(store, "dispatch_quarantine", delivery_value_problems(runner_orders), all_rows, batch_id)
    state = merge(store, "dispatch_state", dispatch_batch(runner_orders), combine_dispatches,
                  batch_id)
    return current_dispatches(state).select(RUN_COLUMNS)


# --- ratings ---------------------------------------------------------------

def rating_batch(ratings: DataFrame) -> DataFrame:
    return latest_ratings(ratings)


def combine_ratings(rows: DataFrame) -> DataFrame:
    """Per order: the row with the latest time, then larger rating, then larger
    comment (NULL lowest); ``ratings`` sums the rows seen."""
    pick = F.max(F.struct(F.col("rating_time").alias("t"), F.col("rating").alias("r"),
                          F.col("comments").alias("c")))
    return (rows.groupBy("order_id")
            .agg(pick.alias("_p"), F.sum("ratings").alias("ratings"))
            .select("order_id", F.col("_p.r").alias("rating"), F.col("_p.c").alias("comments"),
                    F.col("_p.t").alias("rating_time"), F.col("ratings").cast("bigint")))


def upsert_ratings(store: TableStore, ratings: DataFrame, batch_id: str) -> DataFrame:
    return merge(store, "ratings_current", rating_batch(ratings), combine_ratings, batch_id)


# Reference SQL (DuckDB dialect) of each merged table over all raw rows.
MEMBERS_SQL = """
SELECT upper(rtrim(customer_id)) AS customer_id, min(join_date) AS join_date
FROM members WHERE join_date IS NOT NULL GROUP BY 1"""
RATINGS_SQL = """
SELECT order_id, rating, comments, rating_time, ratings FROM (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS ratings,
         row_number() OVER (PARTITION BY order_id ORDER BY rating_time DESC,
                            rating DESC NULLS LAST, comments DESC NULLS LAST) AS rn
  FROM customer_ratings) WHERE rn = 1"""
DISPATCHES_SQL = """
SELECT order_id, runner_id, pickup AS pickup_time,
       TRY_CAST(NULLIF(trim(regexp_replace(distance, '[a-z]+', '', 'g')), '') AS DECIMAL(9,1)) AS distance,
       TRY_CAST(NULLIF(trim(regexp_replace(duration, '[a-z]+', '', 'g')), '') AS INTEGER) AS duration,
       CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pickup DESC NULLS LAST,
             distance DESC NULLS LAST, duration DESC NULLS LAST, cancellation DESC NULLS LAST,
             runner_id DESC) AS rn
      FROM (SELECT *, CASE WHEN regexp_full_match(pickup_time,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup FROM runner_orders))
WHERE rn = 1"""
