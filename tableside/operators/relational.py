"""Relational helpers that Spark does not offer as a single call.

They are designed for skewed data: one customer may own a third of all rows,
so per-group work is done with aggregates that combine map-side (partial
aggregation before the shuffle) rather than windows that pull a whole group
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


# Rows that one task sorts or groups.
ROWS_PER_TASK = 500_000


def tasks_for(total: int) -> int:
    """Number of tasks for ``total`` rows."""
    return 1 + total // ROWS_PER_TASK


def spread_by_key(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Deal ``rows`` to so many ``tasks`` by ``key``; one task leaves the plan to Spark.

    Spark sizes tasks by compressed bytes. Ids compress so well that it would
    sort or group very many rows in one task.
    """
    return rows.repartition(tasks, key) if tasks > 1 else rows


def pick_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Sequence[str], largest: bool = True) -> DataFrame:
    """One row per group: the row whose ``order`` tuple is largest (or smallest).

    ``order`` columns compare left to right with NULL lowest; the picked row's
    ``values`` columns are returned beside the keys. Implemented as ``max`` /
    ``min`` of a struct, which Spark aggregates partially on each mapper, so a
    hot key never brings all its rows to one task.
    """
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(v).alias(v) for v in values]
    packed = F.struct(*fields)
    agg = F.max(packed) if largest else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_pick"))
            .select(*keys, *[F.col(f"_pick.{v}").alias(v) for v in values]))


def top_per_group_with_ties(df: DataFrame, keys: Sequence[str], measure: str,
                            largest: bool = True) -> DataFrame:
    """Rows whose ``measure`` equals the best value of their group, ties kept.

    Callers pass pre-aggregated rows (for example counts per customer and
    item), so each group here is already bounded by the item domain.
    """
    window = Window.partitionBy(*keys)
    best = F.max(measure).over(window) if largest else F.min(measure).over(window)
    return (df.withColumn("_best", best)
            .filter(F.col(measure) == F.col("_best")).drop("_best"))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order: ties broken by keys).

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k``
    and only those reach the final merge.
    """
    return df.orderBy(*order).limit(k)


def not_in_join(left: DataFrame, right: DataFrame, key: str,
                left_value: str, right_value: str) -> DataFrame:
    """SQL ``left_value NOT IN (SELECT right_value ... WHERE key matches)``.

    Null-aware, as SQL defines it per key: a row survives when its key has no
    right rows, or when its value is non-NULL and differs from every right
    value and no right value is NULL. A plain ``left_anti`` join would keep
    rows that ``NOT IN`` rejects.
    """
    cond = (left[key] == right[key]) & F.coalesce(
        left[left_value] == right[right_value], F.lit(True))
    return left.join(right, cond, "left_anti")


def long_array(values: Sequence[int]) -> Column:
    """Array literal of 64-bit integers."""
    return F.array(*map(F.lit, values)).cast("array<bigint>")


def rank_among(value: Column, cuts: Sequence[int]) -> Column:
    """Number of sorted ``cuts`` below ``value``, found in two short scans."""
    size = max(1, round(len(cuts) ** 0.5))

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut < value))

    block = below(long_array(cuts[size - 1::size])) * size
    return block + below(F.slice(long_array(cuts), block + 1, size))


def dense_serial_id(df: DataFrame, order: Sequence[str], cluster: str,
                    num_buckets: int, name: str = "id") -> DataFrame:
    """Add ``name`` numbering all rows 1 to N without gaps in ``order``.

    ``order`` must be a total order whose first column is the integer
    ``cluster``. Rows fall into up to ``num_buckets`` contiguous ranges of
    ``cluster``, cut at its quantiles so that outlying values don't fill one
    range. The range is a function of the value, so a recomputed task assigns
    the same one. Inside a range rows are numbered by a window ordered on
    ``order``; each range's offset is the running total of the range sizes, a
    table with at most ``num_buckets`` rows that is broadcast back.
    """
    steps = [i / num_buckets for i in range(1, num_buckets)] or [0.5]
    cuts = df.agg(F.percentile_approx(cluster, steps, 20 * num_buckets)).first()[0]
    keyed = df.withColumn("_bucket", rank_among(F.col(cluster), sorted(set(cuts or []))))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most num_buckets rows: the running total runs in one small task.
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_offset"))
    position = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (keyed.withColumn("_pos", position)
            .join(F.broadcast(offsets), "_bucket")
            .withColumn(name, F.col("_offset") + F.col("_pos"))
            .drop("_bucket", "_pos", "_offset"))
