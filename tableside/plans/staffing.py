"""Couriers on the road: how many an hour needs, and the shifts they worked.

Both reports work on intervals from pickup to the end of a delivery. Rows are
added up per second, hour or day before anything is ordered, so the rows that meet
in one window are bounded by the calendar, however many deliveries there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableside.functions.parsing import seconds_between
from tableside.plans.upserts import DISPATCHES_SQL

GAP_MINUTES = 60


def deliveries(dispatches: DataFrame) -> DataFrame:
    """``runner_id``, ``pickup`` and ``done`` of every delivery that has a pickup time and took time.

    ``dispatches`` has one row per order.
    """
    return (dispatches.filter("cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0")
            .select("runner_id", F.col("pickup_time").alias("pickup"),
                    F.timestamp_add("MINUTE", F.col("duration"), F.col("pickup_time")).alias("done")))


def _hour(time: Column) -> Column:
    """Start of the clock hour, for times in whole seconds."""
    return F.timestamp_add("SECOND", -(60 * F.minute(time) + F.second(time)).cast("int"), time)


def hourly_pieces(trips: DataFrame) -> DataFrame:
    """Deliveries cut at the full hours: one row per delivery and hour that it touches."""
    first = _hour(F.col("pickup"))
    last_hour = F.floor((seconds_between(first, F.col("done")) - 1) / 3600).cast("int")
    hours = trips.select("*", F.explode(F.sequence(F.lit(0), last_hour)).alias("n"))
    start = F.timestamp_add("HOUR", F.col("n"), first)
    return hours.select("runner_id", start.alias("hour_start"), (F.col("n") == 0).alias("picked_up"),
                        F.greatest("pickup", start).alias("begin"),
                        F.least("done", F.timestamp_add("HOUR", F.lit(1), start)).alias("end"))


def couriers_by_hour(dispatches: DataFrame) -> DataFrame:
    """Pickups, couriers, most simultaneous deliveries and busy minutes of every hour with a delivery under way."""
    pieces = hourly_pieces(deliveries(dispatches))
    totals = pieces.groupBy("hour_start").agg(
        F.count_if("picked_up").alias("pickups"), F.count_distinct("runner_id").alias("couriers"),
        (F.sum(seconds_between(F.col("begin"), F.col("end"))) / 60).alias("busy_minutes"))
    # An hour has 3600 seconds, so the running count below has at most as many steps.
    change = F.explode(F.array(F.struct(F.col("begin").alias("time"), F.lit(1).alias("by")),
                               F.struct(F.col("end").alias("time"), F.lit(-1).alias("by"))))
    changes = (pieces.select("hour_start", change.alias("change"))
               .groupBy("hour_start", "change.time").agg(F.sum("change.by").alias("by")))
    running = F.sum("by").over(Window.partitionBy("hour_start").orderBy("time"))
    peaks = changes.withColumn("running", running).groupBy("hour_start").agg(F.max("running").alias("peak_deliveries"))
    return totals.join(peaks, "hour_start").select("hour_start", "pickups", "couriers", "peak_deliveries", "busy_minutes")


def _latest_end_before(*keys: str) -> Column:
    order = Window.partitionBy(*keys).orderBy("pickup").rowsBetween(Window.unboundedPreceding, -1)
    return F.max("done").over(order)


def busy_stretches(trips: DataFrame) -> DataFrame:
    """Disjoint times with a delivery under way, per courier and day of pickup, with their deliveries."""
    starts = (trips.groupBy("runner_id", "pickup").agg(F.max("done").alias("done"), F.count(F.lit(1)).alias("deliveries"))
              .withColumn("day", F.to_date("pickup")))
    new = F.col("before").isNull() | (F.col("pickup") > F.col("before"))
    day = Window.partitionBy("runner_id", "day").orderBy("pickup")
    return (starts.withColumn("before", _latest_end_before("runner_id", "day"))
            .withColumn("stretch", F.sum(new.cast("int")).over(day)).groupBy("runner_id", "day", "stretch")
            .agg(F.min("pickup").alias("pickup"), F.max("done").alias("done"), F.sum("deliveries").alias("deliveries")))


def courier_shifts(dispatches: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Shifts of every courier, with their deliveries, busy minutes and the share of time spent delivering.

    A delivery picked up over ``gap_minutes`` after all earlier ones ended starts a
    new shift. Overlapping deliveries count once as busy time. A day has few busy
    stretches, so a courier's whole history is short by the time it is put in order.
    """
    history = Window.partitionBy("runner_id").orderBy("pickup")
    new = F.col("before").isNull() | (F.col("pickup") > F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("before")))
    # Part of a stretch that no earlier one covers.
    fresh = F.greatest(F.lit(0), seconds_between(F.greatest("pickup", F.coalesce("before", "pickup")), F.col("done")))
    shifts = (busy_stretches(deliveries(dispatches)).withColumn("before", _latest_end_before("runner_id"))
              .withColumn("shift", F.sum(new.cast("int")).over(history)).groupBy("runner_id", "shift").agg(
                  F.min("pickup").alias("shift_start"), F.max("done").alias("shift_end"),
                  F.sum("deliveries").alias("deliveries"), (F.sum(fresh) / 60).alias("busy_minutes")))
    return shifts.select("runner_id", "shift_start", "shift_end", "deliveries", "busy_minutes",
                         (60 * F.col("busy_minutes") / seconds_between(F.col("shift_start"), F.col("shift_end")))
                         .alias("utilisation"))


# Reference SQL (DuckDB dialect).
TRIPS_SQL = f"""
WITH trips AS (
  SELECT runner_id, pickup_time AS pickup, pickup_time + to_minutes(duration) AS done
  FROM ({DISPATCHES_SQL}) WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration > 0)"""
COURIERS_BY_HOUR_SQL = TRIPS_SQL + """,
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', pickup), done - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM trips),
pieces AS (
  SELECT *, greatest(pickup, hour_start) AS b, least(done, hour_start + INTERVAL 1 HOUR) AS e FROM hours),
under_way AS (
  SELECT x.hour_start, x.b, count(*) AS n
  FROM (SELECT DISTINCT hour_start, b FROM pieces) x JOIN pieces y ON x.hour_start = y.hour_start AND y.b <= x.b AND y.e > x.b
  GROUP BY ALL),
peaks AS (SELECT hour_start, max(n) AS peak_deliveries FROM under_way GROUP BY hour_start)
SELECT hour_start, count(*) FILTER (pickup >= hour_start) AS pickups, count(DISTINCT runner_id) AS couriers,
       any_value(peak_deliveries) AS peak_deliveries, sum(epoch(e - b)) / 60 AS busy_minutes
FROM pieces JOIN peaks USING (hour_start) GROUP BY hour_start"""
COURIER_SHIFTS_SQL = TRIPS_SQL + f""",
ends AS (
  SELECT *, max(done) OVER (PARTITION BY runner_id ORDER BY pickup, done
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM trips),
shifts AS (
  SELECT *, sum(CASE WHEN before IS NULL OR pickup > before + INTERVAL {GAP_MINUTES} MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY runner_id ORDER BY pickup, done) AS shift FROM ends)
SELECT runner_id, min(pickup) AS shift_start, max(done) AS shift_end, count(*) AS deliveries,
       sum(greatest(0, epoch(done - greatest(pickup, coalesce(before, pickup))))) / 60 AS busy_minutes,
       sum(greatest(0, epoch(done - greatest(pickup, coalesce(before, pickup))))) / epoch(max(done) - min(pickup)) AS utilisation
FROM shifts GROUP BY runner_id, shift"""
