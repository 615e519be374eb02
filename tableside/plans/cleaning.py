"""The delivery cleaning pipeline.

Raw order lines carry modifier lists as text (``'2, 6'``) with sentinels for
missing values, and couriers type distances and durations with unit words.
This module turns them into typed frames at three grains:

- ``lines``: raw rows with the sentinels set to NULL (line grain, text lists).
- ``order_lines``: valid lines with parsed ``array<bigint>`` lists and a line
  number within the order (line grain: one row per pizza).
- ``mods``: one row per pizza and modifier position, exclusions and extras
  paired by position and padded with NULL, plus a dense serial id. This is
  the grain the classic reports count as "pizzas".

Dispatch rows become ``runs`` with typed pickup time, distance, duration and
cancellation; recipes become one row per pizza and topping. Rows that cannot
be parsed are listed in a quarantine frame with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableside.functions.parsing import (
    SENTINELS, is_id_list, null_sentinels, parse_distance, parse_duration, parse_id_list,
    parse_pickup, strip_units)
from tableside.operators.relational import dense_serial_id, spread_by_key, tasks_for

LINE_COLUMNS = ["order_id", "line_no", "customer_id", "pizza_id", "exclusions",
                "extras", "order_time"]
MOD_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusion", "extra",
               "order_time", "id"]
RUN_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration",
               "cancellation"]


def clean_order_sentinels(customer_orders: DataFrame) -> DataFrame:
    """Set ``''``, ``'null'`` and ``'NaN'`` modifier texts to NULL.

    Every row is kept, identical rows included; malformed lists are left
    as they are for the validity check.
    """
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id",
        null_sentinels(F.col("exclusions")).alias("exclusions"),
        null_sentinels(F.col("extras")).alias("extras"),
        "order_time")


def _valid_list(name: str):
    return F.col(name).isNull() | is_id_list(F.col(name))


def _valid_lists(lines: DataFrame) -> DataFrame:
    return lines.filter(_valid_list("exclusions") & _valid_list("extras"))


def parsed_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Valid order lines with parsed modifier arrays, without line numbers.

    A narrow transformation (no shuffle); reports that only count lines use
    it directly.
    """
    lines = _valid_lists(clean_order_sentinels(customer_orders))
    return lines.select(
        "order_id", "customer_id", "pizza_id",
        parse_id_list(F.col("exclusions")).alias("exclusions"),
        parse_id_list(F.col("extras")).alias("extras"),
        "order_time",
        F.col("exclusions").alias("_exclusions_text"),
        F.col("extras").alias("_extras_text"))


def number_lines(parsed: DataFrame) -> DataFrame:
    """Add ``line_no``, the place of a parsed line within its order."""
    order = Window.partitionBy("order_id").orderBy(*(F.col(c).asc_nulls_first() for c in (
        "pizza_id", "_exclusions_text", "_extras_text", "customer_id", "order_time")))
    return parsed.withColumn("line_no", F.row_number().over(order))


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Valid order lines, numbered 1.. within their order.

    ``line_no`` follows pizza id, then the cleaned exclusion and extra
    texts (binary order, NULL first), then customer and order time, so that
    it does not depend on file order. The window is partitioned by
    ``order_id`` only; an order has at most a handful of lines.
    """
    parsed = parsed_order_lines(customer_orders)
    return number_lines(parsed).select(LINE_COLUMNS)


def modifier_rows(order_lines: DataFrame) -> DataFrame:
    """Pair exclusions and extras by position: max(1, |E|, |X|) rows per line.

    Position ``k`` (from 1) carries the k-th exclusion and k-th extra, NULL
    where a list is shorter, so two lists are zipped rather than crossed.
    """
    width = F.greatest(F.size("exclusions"), F.size("extras"), F.lit(1))
    keep = [c for c in ("order_id", "line_no", "customer_id", "pizza_id",
                        "order_time") if c in order_lines.columns]
    return (order_lines
            .select(*keep, "exclusions", "extras",
                    F.explode(F.sequence(F.lit(1), width)).alias("k"))
            .select(*keep, "k",
                    F.try_element_at("exclusions", F.col("k")).alias("exclusion"),
                    F.try_element_at("extras", F.col("k")).alias("extra")))


def clean_order_modifiers(order_lines: DataFrame, num_buckets: int) -> DataFrame:
    """Modifier rows with a dense ``id`` ordered by order, line and position.

    ``num_buckets`` sets how many order-id ranges are numbered in parallel.
    """
    rows = modifier_rows(order_lines)
    with_id = dense_serial_id(rows, ["order_id", "line_no", "k"], "order_id",
                              num_buckets)
    return with_id.select(MOD_COLUMNS)


def clean_exclusions(mods: DataFrame) -> DataFrame:
    """Exclusion bridge: one row per modifier row, NULL exclusions kept."""
    return mods.select("id", "order_id", F.col("exclusion").alias("exclusion_id"))


def clean_extras(mods: DataFrame) -> DataFrame:
    """Extras bridge: one row per modifier row, NULL extras kept."""
    return mods.select("id", "order_id", F.col("extra").alias("extra_id"))


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Typed dispatch rows, one per distinct raw row.

    An exact resend of a raw row counts once; different rows of one order
    are all kept. Unit words are stripped; unreadable values become NULL
    (they are listed by :func:`delivery_value_problems`).
    """
    raw = runner_orders.dropDuplicates(RUN_COLUMNS)
    return raw.select(
        "order_id", "runner_id",
        parse_pickup(null_sentinels(F.col("pickup_time"))).alias("pickup_time"),
        parse_distance(F.col("distance")).alias("distance"),
        parse_duration(F.col("duration")).alias("duration"),
        null_sentinels(F.col("cancellation")).alias("cancellation"))


def delivery_value_problems(runner_orders: DataFrame) -> DataFrame:
    """Raw dispatch rows with a present but unreadable value, one row per value.

    Columns: the raw row plus ``reason`` (``bad_pickup``, ``bad_distance``
    or ``bad_duration``).
    """
    pickup = F.col("pickup_time")
    pickup_bad = (pickup.isNotNull() & (pickup != "null")
                  & parse_pickup(pickup).isNull())
    dist_bad = (F.col("distance").isNotNull() & strip_units(F.col("distance")).isNotNull()
                & parse_distance(F.col("distance")).isNull())
    dur_bad = (F.col("duration").isNotNull() & strip_units(F.col("duration")).isNotNull()
               & parse_duration(F.col("duration")).isNull())
    reasons = F.array_compact(F.array(
        F.when(pickup_bad, F.lit("bad_pickup")),
        F.when(dist_bad, F.lit("bad_distance")),
        F.when(dur_bad, F.lit("bad_duration"))))
    return runner_orders.select(*RUN_COLUMNS, F.explode(reasons).alias("reason"))


def _empty_modifier(col):
    return col.isNull() | col.isin(*SENTINELS)


def order_line_problems(customer_orders: DataFrame) -> DataFrame:
    """Raw order lines whose modifier text is not an id list, with a reason.

    Columns: the raw row, unchanged, plus ``reason`` (``bad_exclusions`` or
    ``bad_extras``); a line with both problems appears twice.
    """
    raw_cols = ["order_id", "customer_id", "pizza_id", "exclusions", "extras",
                "order_time"]
    reasons = F.array_compact(F.array(*[
        F.when(~_empty_modifier(F.col(c)) & ~is_id_list(F.col(c)), F.lit(f"bad_{c}"))
        for c in ("exclusions", "extras")]))
    return customer_orders.select(*raw_cols, F.explode(reasons).alias("reason"))


def clean_recipes(pizza_recipes: DataFrame) -> DataFrame:
    """One row per pizza and standard topping; NULL recipes give no rows.

    Pieces are split on ``', '`` and cast strictly: a non-integer piece fails
    the job, as it would in the source database.
    """
    return pizza_recipes.select(
        "pizza_id",
        F.explode(F.transform(F.split("toppings", ", "),
                              lambda p: p.cast("bigint"))).alias("topping"))


def store_cleaned(customer_orders: DataFrame, runner_orders: DataFrame,
                  pizza_recipes: DataFrame, store, num_buckets: int) -> DataFrame:
    """Run the whole cleaning job and store every cleaned table.

    Stores ``lines``, ``order_lines``, ``mods``, ``exclusions``, ``extras``,
    ``runs`` and ``recipes`` plus the quarantine tables ``quarantine_lines``
    (malformed modifier lists) and ``quarantine_runs`` (unreadable pickup,
    distance or duration). Later stages read the stored earlier stages, which
    cuts the lineage. Returns the stored ``mods``; a rerun on the same input
    stores identical tables, ids included.
    """
    store.write("quarantine_lines", order_line_problems(customer_orders))
    store.write("quarantine_runs", delivery_value_problems(runner_orders))
    store.write("lines", clean_order_sentinels(customer_orders))
    order_lines = store.write("order_lines", clean_order_lines(customer_orders))
    mods = store.write("mods", clean_order_modifiers(order_lines, num_buckets))
    store.write("exclusions", clean_exclusions(mods))
    store.write("extras", clean_extras(mods))
    store.write("runs", clean_deliveries(runner_orders))
    store.write("recipes", clean_recipes(pizza_recipes))
    return mods


@dataclass
class Cleaned:
    """The cleaned delivery frames of one set of raw tables, built lazily."""

    customer_orders: DataFrame
    runner_orders: DataFrame
    pizza_recipes: DataFrame
    num_partitions: int

    @classmethod
    def from_raw(cls, tables) -> "Cleaned":
        parts = int(tables.spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(tables.customer_orders, tables.runner_orders,
                   tables.pizza_recipes, parts)

    @cached_property
    def lines(self) -> DataFrame:
        return clean_order_sentinels(self.customer_orders)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        return parsed_order_lines(self.customer_orders).drop(
            "_exclusions_text", "_extras_text")

    @cached_property
    def order_lines(self) -> DataFrame:
        return clean_order_lines(self.customer_orders)

    @cached_property
    def mod_rows(self) -> DataFrame:
        """Modifier grain without the serial id (no ordering shuffle)."""
        return modifier_rows(self.parsed_lines)

    @cached_property
    def mods(self) -> DataFrame:
        return clean_order_modifiers(self.order_lines, 4 * self.num_partitions)

    @cached_property
    def runs(self) -> DataFrame:
        rows = self.runner_orders
        return clean_deliveries(spread_by_key(rows, "order_id", tasks_for(rows.count())))

    @cached_property
    def recipes(self) -> DataFrame:
        return clean_recipes(self.pizza_recipes)

    @cached_property
    def delivered_orders(self) -> DataFrame:
        """Distinct order ids with a dispatch row whose cancellation is NULL."""
        return self.by_order(self.runs.filter(F.col("cancellation").isNull()).select("order_id")).distinct()

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """Parsed lines of delivered orders, each line once."""
        return self.by_order(self.parsed_lines).join(self.delivered_orders, "order_id", "left_semi")

    @cached_property
    def mods_and_runs(self) -> tuple[DataFrame, DataFrame]:
        """Modifier rows and dispatch rows, ready for a join by order id."""
        return self.by_order(self.mod_rows), self.by_order(self.runs)

    @cached_property
    def order_tasks(self) -> int:
        return tasks_for(self.customer_orders.count())

    def by_order(self, rows: DataFrame) -> DataFrame:
        """Deal ``rows`` by order id to tasks whose number grows with the order lines."""
        return spread_by_key(rows, "order_id", self.order_tasks)


# Reference SQL (DuckDB dialect) of the cleaned frames, as a WITH prefix
# that the reports' reference SQL builds on. ``mods`` carries the dense id.
CLEANED_SQL = r"""
WITH lines AS (
  SELECT order_id, customer_id, pizza_id,
         CASE WHEN exclusions IN ('', 'null', 'NaN') THEN NULL ELSE exclusions END AS exclusions,
         CASE WHEN extras IN ('', 'null', 'NaN') THEN NULL ELSE extras END AS extras,
         order_time
  FROM customer_orders),
parsed AS (
  SELECT order_id, customer_id, pizza_id, order_time,
         exclusions AS ex_text, extras AS x_text,
         CASE WHEN exclusions IS NULL THEN []::BIGINT[]
              ELSE list_transform(string_split(exclusions, ','), lambda p: trim(p)::BIGINT) END AS exclusions,
         CASE WHEN extras IS NULL THEN []::BIGINT[]
              ELSE list_transform(string_split(extras, ','), lambda p: trim(p)::BIGINT) END AS extras
  FROM lines
  WHERE (exclusions IS NULL OR regexp_full_match(exclusions, ' *[0-9]+ *(, *[0-9]+ *)*'))
    AND (extras IS NULL OR regexp_full_match(extras, ' *[0-9]+ *(, *[0-9]+ *)*'))),
order_lines AS (
  SELECT order_id,
         CAST(row_number() OVER (PARTITION BY order_id ORDER BY pizza_id NULLS FIRST,
              ex_text NULLS FIRST, x_text NULLS FIRST, customer_id, order_time) AS INTEGER) AS line_no,
         customer_id, pizza_id, exclusions, extras, order_time
  FROM parsed),
positions AS (
  SELECT *, unnest(range(1, greatest(len(exclusions), len(extras), 1) + 1)) AS k FROM order_lines),
mods AS (
  SELECT order_id, customer_id, pizza_id, exclusions[k] AS exclusion, extras[k] AS extra,
         order_time, row_number() OVER (ORDER BY order_id, line_no, k) AS id
  FROM positions),
runs AS (
  SELECT order_id, runner_id,
         CASE WHEN regexp_full_match(pickup_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
         TRY_CAST(NULLIF(trim(regexp_replace(distance, '[a-z]+', '', 'g')), '') AS DECIMAL(9,1)) AS distance,
         TRY_CAST(NULLIF(trim(regexp_replace(duration, '[a-z]+', '', 'g')), '') AS INTEGER) AS duration,
         CASE WHEN cancellation IN ('', 'null', 'NaN') THEN NULL ELSE cancellation END AS cancellation
  FROM (SELECT DISTINCT * FROM runner_orders)),
recipes AS (
  SELECT pizza_id, CAST(unnest(string_split(toppings, ', ')) AS BIGINT) AS topping
  FROM pizza_recipes WHERE toppings IS NOT NULL),
delivered AS (SELECT DISTINCT order_id FROM runs WHERE cancellation IS NULL),
dlines AS (SELECT * FROM order_lines WHERE order_id IN (SELECT order_id FROM delivered)),
dmods AS (SELECT m.* FROM mods m JOIN runs r USING (order_id) WHERE r.cancellation IS NULL)
"""

SENTINELS_SQL = CLEANED_SQL + "SELECT * FROM lines"
ORDER_LINES_SQL = CLEANED_SQL + "SELECT * FROM order_lines"
MODIFIERS_SQL = CLEANED_SQL + "SELECT * FROM mods"
EXCLUSIONS_SQL = CLEANED_SQL + "SELECT id, order_id, exclusion AS exclusion_id FROM mods"
EXTRAS_SQL = CLEANED_SQL + "SELECT id, order_id, extra AS extra_id FROM mods"
DELIVERIES_SQL = CLEANED_SQL + "SELECT * FROM runs"
RECIPES_SQL = CLEANED_SQL + "SELECT * FROM recipes"
