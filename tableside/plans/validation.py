"""Rule checks on raw rows, producing quarantine rows with a reason each.

Checks run on the distinct raw rows with their multiplicity, so identical
rows are tested once; the output then repeats each failing row once per
copy (and, for the ``repeat`` rule, once per copy beyond the first). The
multiplicity is computed by an aggregate, which combines on the mappers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableside.functions.parsing import (
    SENTINELS, is_id_list, parse_distance, parse_duration, parse_id_list, parse_pickup,
    strip_units)
from tableside.plans.cleaning import RUN_COLUMNS

LINE_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]


def _rule(cond: Column, reason: str) -> Column:
    return F.when(cond, F.lit(reason))


def _copies(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row ``count`` times (0 gives no rows)."""
    count = count.cast("bigint")
    return (df.filter(count >= 1)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), count)))
            .drop("_copy"))


def dispatch_rule_violations(runner_orders: DataFrame, customer_orders: DataFrame,
                             runners: DataFrame) -> DataFrame:
    """Every rule each raw dispatch row breaks, one output row per rule and copy."""
    distinct = runner_orders.groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    first_time = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("_ordered"))
    known_runners = runners.select("runner_id").distinct().withColumn("_runner", F.lit(True))
    rows = (distinct.join(first_time, "order_id", "left")
            .join(known_runners, "runner_id", "left"))
    pickup = F.col("pickup_time")
    parsed_pickup = parse_pickup(pickup)
    bad_pickup = pickup.isNotNull() & (pickup != "null") & parsed_pickup.isNull()

    def bad_number(col: str, parsed: Column) -> Column:
        return F.col(col).isNotNull() & strip_units(F.col(col)).isNotNull() & parsed.isNull()

    reasons = F.array_compact(F.array(
        _rule(bad_pickup, "bad_pickup"),
        _rule(bad_number("distance", parse_distance(F.col("distance"))), "bad_distance"),
        _rule(bad_number("duration", parse_duration(F.col("duration"))), "bad_duration"),
        _rule(F.col("_ordered").isNull(), "no_order"),
        _rule(F.col("_runner").isNull(), "no_runner"),
        _rule(parsed_pickup < F.col("_ordered"), "pickup_before_order")))
    per_copy = _copies(rows.select(*RUN_COLUMNS, "_n", F.explode(reasons).alias("reason")),
                       F.col("_n"))
    repeats = _copies(rows.filter(F.col("_n") > 1).select(*RUN_COLUMNS, "_n",
                                                          F.lit("repeat").alias("reason")),
                      F.col("_n") - 1)
    return per_copy.unionByName(repeats).drop("_n")


def _empty(col: Column) -> Column:
    return col.isNull() | col.isin(*SENTINELS)


def order_line_rule_violations(customer_orders: DataFrame, pizza_names: DataFrame,
                               pizza_toppings: DataFrame) -> DataFrame:
    """Every rule each raw order line breaks, one output row per rule and copy."""
    distinct = customer_orders.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))

    def parsed(col: str) -> Column:
        c = F.col(col)
        ok = ~_empty(c) & is_id_list(c)
        return F.when(ok, parse_id_list(c)).otherwise(F.array().cast("array<bigint>"))

    # Unknown topping ids: explode the distinct rows' ids and look them up.
    ids = (distinct.select(*LINE_COLUMNS, F.explode(F.concat(parsed("exclusions"),
                                                               parsed("extras"))).alias("_tid"))
           .join(pizza_toppings.select(F.col("topping_id").alias("_tid"),
                                       F.lit(True).alias("_known")), "_tid", "left")
           .filter(F.col("_known").isNull())
           .select(*[F.col(c).alias(f"_u_{c}") for c in LINE_COLUMNS]).distinct()
           .withColumn("_unknown", F.lit(True)))
    cond = None
    for c in LINE_COLUMNS:
        same = F.col(c).eqNullSafe(F.col(f"_u_{c}"))
        cond = same if cond is None else cond & same
    flagged = distinct.join(ids, cond, "left").select(*LINE_COLUMNS, "_n", "_unknown")
    mixed = (customer_orders.groupBy("order_id")
             .agg(((F.count_distinct("customer_id") > 1)
                   | (F.count_distinct("order_time") > 1)).alias("_mixed")))
    names = pizza_names.select("pizza_id", F.lit(True).alias("_named"))
    rows = flagged.join(mixed, "order_id", "left").join(names, "pizza_id", "left")

    def bad_list(col: str) -> Column:
        return ~_empty(F.col(col)) & ~is_id_list(F.col(col))

    reasons = F.array_compact(F.array(
        _rule(bad_list("exclusions"), "bad_exclusions"),
        _rule(bad_list("extras"), "bad_extras"),
        _rule(F.col("_unknown").isNotNull(), "unknown_topping"),
        _rule(F.col("pizza_id").isNull(), "no_pizza"),
        _rule(F.col("pizza_id").isNotNull() & F.col("_named").isNull(), "unknown_pizza"),
        _rule(F.coalesce(F.col("_mixed"), F.lit(False)), "mixed_order")))
    out = rows.select(*LINE_COLUMNS, "_n", F.explode(reasons).alias("reason"))
    return _copies(out, F.col("_n")).drop("_n")


# Reference SQL (DuckDB dialect) of both rule checks.
_ID_LIST = "' *[0-9]+ *(, *[0-9]+ *)*'"
_RAW_RUN = "order_id, runner_id, pickup_time, distance, duration, cancellation"
DISPATCH_VIOLATIONS_SQL = f"""
WITH first AS (SELECT order_id, min(order_time) AS t FROM customer_orders GROUP BY 1),
known AS (SELECT DISTINCT runner_id, true AS known FROM runners),
typed AS (
  SELECT r.*, f.t, k.known,
         CASE WHEN regexp_full_match(pickup_time,
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS p,
         NULLIF(trim(regexp_replace(distance, '[a-z]+', '', 'g')), '') AS d,
         NULLIF(trim(regexp_replace(duration, '[a-z]+', '', 'g')), '') AS m
  FROM runner_orders r LEFT JOIN first f USING (order_id) LEFT JOIN known k USING (runner_id))
SELECT {_RAW_RUN}, 'bad_pickup' AS reason FROM typed
  WHERE pickup_time IS NOT NULL AND pickup_time <> 'null' AND p IS NULL
UNION ALL SELECT {_RAW_RUN}, 'bad_distance' FROM typed
  WHERE d IS NOT NULL AND TRY_CAST(d AS DECIMAL(9,1)) IS NULL
UNION ALL SELECT {_RAW_RUN}, 'bad_duration' FROM typed
  WHERE m IS NOT NULL AND TRY_CAST(m AS INTEGER) IS NULL
UNION ALL SELECT {_RAW_RUN}, 'no_order' FROM typed WHERE t IS NULL
UNION ALL SELECT {_RAW_RUN}, 'no_runner' FROM typed WHERE known IS NULL
UNION ALL SELECT {_RAW_RUN}, 'pickup_before_order' FROM typed WHERE p < t
UNION ALL SELECT {_RAW_RUN}, 'repeat' FROM (
  SELECT *, row_number() OVER (PARTITION BY {_RAW_RUN}) AS rn FROM runner_orders) WHERE rn > 1"""

_RAW_LINE = "order_id, customer_id, pizza_id, exclusions, extras, order_time"
ORDER_LINE_VIOLATIONS_SQL = f"""
WITH base AS (
  SELECT *, row_number() OVER () AS rid,
         exclusions IS NULL OR exclusions IN ('', 'null', 'NaN') AS ex_empty,
         extras IS NULL OR extras IN ('', 'null', 'NaN') AS x_empty
  FROM customer_orders),
ids AS (
  SELECT rid, unnest(list_transform(string_split(exclusions, ','),
                                    lambda p: trim(p)::BIGINT)) AS tid
  FROM base WHERE NOT ex_empty AND regexp_full_match(exclusions, {_ID_LIST})
  UNION ALL
  SELECT rid, unnest(list_transform(string_split(extras, ','), lambda p: trim(p)::BIGINT))
  FROM base WHERE NOT x_empty AND regexp_full_match(extras, {_ID_LIST})),
unknown AS (SELECT DISTINCT rid FROM ids WHERE tid NOT IN (SELECT topping_id FROM pizza_toppings)),
mixed AS (SELECT order_id FROM customer_orders GROUP BY 1
          HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_time) > 1)
SELECT {_RAW_LINE}, 'bad_exclusions' AS reason FROM base
  WHERE NOT ex_empty AND NOT regexp_full_match(exclusions, {_ID_LIST})
UNION ALL SELECT {_RAW_LINE}, 'bad_extras' FROM base
  WHERE NOT x_empty AND NOT regexp_full_match(extras, {_ID_LIST})
UNION ALL SELECT {_RAW_LINE}, 'unknown_topping' FROM base WHERE rid IN (SELECT rid FROM unknown)
UNION ALL SELECT {_RAW_LINE}, 'no_pizza' FROM base WHERE pizza_id IS NULL
UNION ALL SELECT {_RAW_LINE}, 'unknown_pizza' FROM base
  WHERE pizza_id IS NOT NULL AND pizza_id NOT IN (SELECT pizza_id FROM pizza_names)
UNION ALL SELECT {_RAW_LINE}, 'mixed_order' FROM base WHERE order_id IN (SELECT order_id FROM mixed)"""
