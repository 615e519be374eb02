"""Ingredient reports: standard recipes, popular modifiers, labels and usage.

Topping ids are mapped to names by joining the (small, size-checked)
``pizza_toppings`` dimension. Texts of a whole line are built within its row
from a map of topping names, so they need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.operators.relational import top_k
from tableside.plans.cleaning import CLEANED_SQL

# Fixed labels of the classic order-label report: (pizza_id, exclusion,
# extra) -> label, None meaning "no value". Any other combination has no label.
CLASSIC_LABELS = [
    (1, None, None, "Smokehouse"),
    (2, None, None, "Garden Patch"),
    (1, 4, None, "Smokehouse - Exclude Mozzarella"),
    (2, 4, None, "Garden Patch - Exclude Mozzarella"),
    (1, None, 1, "Smokehouse - Extra Pancetta"),
    (2, None, 1, "Garden Patch - Extra Pancetta"),
    (1, 4, 1, "Smokehouse - Exclude Mozzarella - Extra Pancetta and Roast Turkey"),
    (1, 4, 5, "Smokehouse - Exclude Mozzarella - Extra Pancetta and Roast Turkey"),
    (1, 2, 1, "Smokehouse - Exclude Smoky Glaze and Portobello - Extra Pancetta and Mozzarella"),
    (1, 6, 4, "Smokehouse - Exclude Smoky Glaze and Portobello - Extra Pancetta and Mozzarella"),
]


def standard(recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per pizza name and standard topping name, sorted by both."""
    return (recipes.join(names, "pizza_id")
            .join(toppings, F.col("topping") == F.col("topping_id"))
            .select("pizza_name", "topping_name")
            .orderBy("pizza_name", "topping_name"))


def _top_modifier(mods: DataFrame, toppings: DataFrame, column: str, out: str) -> DataFrame:
    counts = (mods.filter(F.col(column).isNotNull())
              .join(toppings, F.col(column) == F.col("topping_id"))
              .groupBy("topping_name").agg(F.count(F.lit(1)).alias(out)))
    return top_k(counts, 1, [F.desc(out), F.asc("topping_name")])


def top_extra(mods: DataFrame, toppings: DataFrame) -> DataFrame:
    return _top_modifier(mods, toppings, "extra", "most_added")


def top_exclusion(mods: DataFrame, toppings: DataFrame) -> DataFrame:
    return _top_modifier(mods, toppings, "exclusion", "most_exclusion")


def classic_labels(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        CLASSIC_LABELS, "pizza_id bigint, exclusion bigint, extra bigint, order_item string")


def order_label_as_written(mods: DataFrame, names: DataFrame, labels: DataFrame) -> DataFrame:
    """Label each modifier row from the fixed label table; NULL when not listed."""
    rows = mods.join(names, "pizza_id")
    cond = ((rows["pizza_id"] == labels["pizza_id"])
            & rows["exclusion"].eqNullSafe(labels["exclusion"])
            & rows["extra"].eqNullSafe(labels["extra"]))
    return rows.join(F.broadcast(labels), cond, "left").select(
        rows["order_id"], rows["pizza_id"], "pizza_name", rows["exclusion"], rows["extra"],
        labels["order_item"])


def _recipe_pairs(mods: DataFrame, recipes: DataFrame, names: DataFrame,
                  toppings: DataFrame) -> DataFrame:
    """(modifier row, surviving topping) pairs of the classic detail report.

    Rows with a NULL exclusion yield nothing; recipe toppings equal to the
    row's exclusion are removed; extras outside the recipe are not added.
    """
    return (mods.filter(F.col("exclusion").isNotNull())
            .join(recipes, "pizza_id")
            .filter(F.col("topping") != F.col("exclusion"))
            .join(toppings, F.col("topping") == F.col("topping_id"))
            .join(names, "pizza_id")
            .withColumn("_double", F.col("topping") == F.col("extra")))


def _fold(name: Column, shown: Column) -> Column:
    """``', '``-joined ``shown`` values ordered by ``name`` (binary order)."""
    ordered = F.array_sort(F.collect_list(F.struct(name.alias("n"), shown.alias("s"))))
    return F.array_join(F.transform(ordered, lambda x: x["s"]), ", ")


def order_detail_as_written(mods: DataFrame, recipes: DataFrame, names: DataFrame,
                            toppings: DataFrame) -> DataFrame:
    pairs = _recipe_pairs(mods, recipes, names, toppings)
    shown = F.when(F.col("_double"), F.concat(F.lit("2x"), F.col("topping_name"))).otherwise(
        F.col("topping_name"))
    folded = pairs.groupBy("id", "order_id", "pizza_name").agg(
        _fold(F.col("topping_name"), shown).alias("_list"))
    return folded.select("id", "order_id",
                         F.concat(F.col("pizza_name"), F.lit(": "), F.col("_list"))
                         .alias("order_detail"))


def usage_as_written(mods: DataFrame, recipes: DataFrame, names: DataFrame,
                     toppings: DataFrame) -> DataFrame:
    pairs = _recipe_pairs(mods, recipes, names, toppings)
    portions = F.when(F.col("_double"), F.lit(2)).otherwise(F.lit(1))
    return (pairs.groupBy("topping_name").agg(F.sum(portions).cast("bigint")
                                              .alias("total_quantity"))
            .orderBy(F.desc("total_quantity"), F.asc("topping_name")))


def recipe_arrays(recipes: DataFrame) -> DataFrame:
    """One row per pizza with its distinct standard topping ids."""
    return recipes.groupBy("pizza_id").agg(
        F.array_distinct(F.collect_list("topping")).alias("recipe"))


def _pizzas_with_names(names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per pizza name with ``known``, a map from topping ids to their names.

    Lists of toppings can then be named within a line's row, without splitting
    it into rows per topping. ``copies`` counts repeated rows of a pizza name.
    """
    known = (toppings.filter("topping_id IS NOT NULL").groupBy("topping_id")
             .agg(F.array_sort(F.collect_list("topping_name")).alias("names"))
             .agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "names")))).scalar())
    return names.groupBy("pizza_id", "pizza_name").agg(
        F.count(F.lit(1)).cast("int").alias("copies")).withColumn("known", known)


def _known_names(topping: Column) -> Column:
    return F.coalesce(F.try_element_at("known", topping), F.array().cast("array<string>"))


def order_detail(lines: DataFrame, recipes: DataFrame, names: DataFrame,
                 toppings: DataFrame) -> DataFrame:
    """Ingredient list per line: ``'Name: 2xA, B'`` ordered by bare topping name.

    A topping has one portion if it is in the recipe and not excluded, and one
    for each time it is listed as an extra.
    """
    pizzas = _pizzas_with_names(names, toppings).join(recipe_arrays(recipes), "pizza_id", "left")
    kept = F.array_except(F.coalesce("recipe", F.array().cast("array<bigint>")), "exclusions")
    portions = lines.join(pizzas, "pizza_id").select(
        "order_id", "line_no", "pizza_name", "copies", "known", F.concat(kept, "extras").alias("all"))

    def entries(topping: Column) -> Column:
        count = F.size(F.filter("all", lambda other: other == topping))
        times = F.when(count >= 2, F.concat(count.cast("string"), F.lit("x"))).otherwise(F.lit(""))
        return F.transform(_known_names(topping), lambda name: F.struct(name.alias("n"), F.concat(times, name).alias("s")))

    shown = F.flatten(F.array_repeat(F.flatten(F.transform(F.array_distinct("all"), entries)), F.col("copies")))
    listed = F.array_join(F.transform(F.array_sort(shown), lambda entry: entry["s"]), ", ")
    return portions.select("order_id", "line_no", F.concat("pizza_name", F.lit(": "), listed).alias("order_detail"))


def named_portions(lines: DataFrame, recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """One row per portion used on lines of named pizzas, with ``topping_name`` and ``order_date``."""
    with_recipe = (lines.join(names.select("pizza_id"), "pizza_id", "left_semi")
                   .join(recipe_arrays(recipes), "pizza_id", "left"))
    kept = F.array_except(F.coalesce(F.col("recipe"), F.array().cast("array<bigint>")), F.col("exclusions"))
    used = with_recipe.select(F.to_date("order_time").alias("order_date"),
                              F.explode(F.concat(kept, F.col("extras"))).alias("topping_id"))
    return used.join(toppings, "topping_id").select("order_date", "topping_name")


def usage(lines: DataFrame, recipes: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Portions per topping name over ``lines`` of named pizzas, most used first."""
    return (named_portions(lines, recipes, names, toppings)
            .groupBy("topping_name").agg(F.count(F.lit(1)).alias("total_quantity"))
            .orderBy(F.desc("total_quantity"), F.asc("topping_name")))


def order_label(lines: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Readable label per line: ``'Name - Exclude a, b - Extra c'``, each topping once, in written order."""

    def part(label: str, ids: str) -> Column:
        named = F.array_join(F.flatten(F.transform(F.array_distinct(ids), lambda topping: F.array_sort(
            F.flatten(F.array_repeat(_known_names(topping), F.col("copies")))))), ", ")
        return F.when(named != "", F.concat(F.lit(label), named))

    return lines.join(_pizzas_with_names(names, toppings), "pizza_id").select(
        "order_id", "line_no", "pizza_id",
        F.concat_ws("", "pizza_name", part(" - Exclude ", "exclusions"), part(" - Extra ", "extras")).alias("order_item"))


# Reference SQL (DuckDB dialect) of each report, built on the cleaned frames.
_sql = CLEANED_SQL.__add__

STANDARD_SQL = _sql("""
SELECT pizza_name, topping_name FROM recipes JOIN pizza_names USING (pizza_id)
JOIN pizza_toppings ON topping = topping_id ORDER BY 1, 2""")
TOP_EXTRA_SQL = _sql("""
SELECT topping_name, count(*) AS most_added FROM mods JOIN pizza_toppings ON extra = topping_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""")
TOP_EXCLUSION_SQL = _sql("""
SELECT topping_name, count(*) AS most_exclusion FROM mods
JOIN pizza_toppings ON exclusion = topping_id GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1""")
_LABEL_VALUES = ", ".join(
    "({}, {}, {}, '{}')".format(*["NULL" if v is None else v for v in row])
    for row in CLASSIC_LABELS)
ORDER_LABEL_SQL = _sql(f""", labels(pizza_id, exclusion, extra, order_item) AS (
  VALUES {_LABEL_VALUES})
SELECT m.order_id, m.pizza_id, n.pizza_name, m.exclusion, m.extra, l.order_item
FROM mods m JOIN pizza_names n USING (pizza_id)
LEFT JOIN labels l ON m.pizza_id = l.pizza_id AND m.exclusion IS NOT DISTINCT FROM l.exclusion
                   AND m.extra IS NOT DISTINCT FROM l.extra""")
_PAIRS = """, pairs AS (
  SELECT m.id, m.order_id, n.pizza_name, t.topping_name, r.topping = m.extra AS dbl
  FROM mods m JOIN recipes r USING (pizza_id) JOIN pizza_toppings t ON r.topping = t.topping_id
  JOIN pizza_names n ON n.pizza_id = m.pizza_id
  WHERE m.exclusion IS NOT NULL AND r.topping <> m.exclusion)
"""
ORDER_DETAIL_SQL = _sql(_PAIRS + """
SELECT id, order_id, pizza_name || ': ' || string_agg(CASE WHEN dbl THEN '2x' ELSE '' END
       || topping_name, ', ' ORDER BY topping_name) AS order_detail
FROM pairs GROUP BY id, order_id, pizza_name""")
USAGE_SQL = _sql(_PAIRS + """
SELECT topping_name, CAST(sum(CASE WHEN dbl THEN 2 ELSE 1 END) AS BIGINT) AS total_quantity
FROM pairs GROUP BY 1 ORDER BY 2 DESC, 1""")
_PORTIONS = """, ra AS (SELECT pizza_id, list_distinct(list(topping)) AS recipe FROM recipes GROUP BY 1),
lp AS (SELECT l.order_id, l.line_no, l.pizza_id,
              list_concat(list_filter(coalesce(ra.recipe, []::BIGINT[]),
                                      lambda t: NOT list_contains(l.exclusions, t)), l.extras) AS alls
       FROM {lines} l LEFT JOIN ra USING (pizza_id)),
por AS (SELECT order_id, line_no, t, count(*) AS p
        FROM (SELECT order_id, line_no, unnest(alls) AS t FROM lp) GROUP BY 1, 2, 3),
named AS (SELECT order_id, line_no, topping_name, p,
                 CASE WHEN p >= 2 THEN CAST(p AS VARCHAR) || 'x' ELSE '' END || topping_name AS shown
          FROM por JOIN pizza_toppings ON t = topping_id)
"""
ORDER_DETAIL_FIXED_SQL = _sql(_PORTIONS.format(lines="order_lines") + """
SELECT lp.order_id, lp.line_no, n.pizza_name || ': ' || coalesce(f.s, '') AS order_detail
FROM lp JOIN pizza_names n USING (pizza_id)
LEFT JOIN (SELECT order_id, line_no, string_agg(shown, ', ' ORDER BY topping_name) s
           FROM named GROUP BY 1, 2) f USING (order_id, line_no)""")
USAGE_FIXED_SQL = _sql(_PORTIONS.format(
    lines="(SELECT * FROM dlines WHERE pizza_id IN (SELECT pizza_id FROM pizza_names))") + """
SELECT topping_name, CAST(sum(p) AS BIGINT) AS total_quantity FROM named
GROUP BY 1 ORDER BY 2 DESC, 1""")
_FIRST_NAMES = """(SELECT order_id, line_no, string_agg(topping_name, ', ' ORDER BY pos) s
 FROM (SELECT order_id, line_no, t, min(pos) pos FROM (
         SELECT order_id, line_no, unnest({col}) AS t, generate_subscripts({col}, 1) AS pos
         FROM order_lines) GROUP BY 1, 2, 3) JOIN pizza_toppings ON t = topping_id
 GROUP BY 1, 2)"""
ORDER_LABEL_FIXED_SQL = _sql(f"""
SELECT l.order_id, l.line_no, l.pizza_id,
       n.pizza_name || coalesce(' - Exclude ' || e.s, '') || coalesce(' - Extra ' || x.s, '')
       AS order_item
FROM order_lines l JOIN pizza_names n USING (pizza_id)
LEFT JOIN {_FIRST_NAMES.format(col='exclusions')} e USING (order_id, line_no)
LEFT JOIN {_FIRST_NAMES.format(col='extras')} x USING (order_id, line_no)""")
