"""Frequent topping sets of delivered pizzas.

Each delivered line becomes the set of topping ids it carries (at least one
portion, known to the topping list). Spark MLlib's FP-growth mines every set
contained in at least ``min_support`` of the lines; it is exact and runs as
parallel conditional FP-trees, one group of items per task.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableside.plans.ingredients import recipe_arrays

MIN_SUPPORT = 0.01


def line_topping_sets(delivered_lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per delivered line with the distinct topping ids it carries.

    A topping is carried when it is in the recipe and not excluded, or is
    listed as an extra. Lines with no topping keep an empty set, so they
    count in the support denominator.
    """
    with_recipe = delivered_lines.join(recipe_arrays(recipes),
                                       "pizza_id", "left")
    kept = F.array_except(F.coalesce(F.col("recipe"), F.array().cast("array<bigint>")),
                          F.col("exclusions"))
    return with_recipe.select(F.array_distinct(F.concat(kept, F.col("extras"))).alias("items"))


def frequent_sets(sets: DataFrame, toppings: DataFrame, min_support: float = MIN_SUPPORT,
                  num_partitions: int | None = None) -> DataFrame:
    """Every set of known toppings contained in at least ``min_support`` of the rows.

    Mining runs on the full sets; sets holding an id missing from
    ``toppings`` are dropped afterwards, which leaves the counts of the
    remaining sets (and the support denominator) unchanged.
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    found = fp.fit(sets).freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("lines"))
    unknown = (found.select("items", F.explode("items").alias("topping_id"))
               .join(toppings.select("topping_id"), "topping_id", "left_anti")
               .select("items").distinct())
    return found.join(unknown, "items", "left_anti")
