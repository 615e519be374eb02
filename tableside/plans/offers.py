"""What to offer whom: menu items a guest would like, and pizzas a delivery customer can eat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableside.functions.parsing import customer_key, is_id_list, null_sentinels, parse_id_list
from tableside.operators.relational import not_in_join, spread_by_key, tasks_for
from tableside.plans.cleaning import CLEANED_SQL, clean_recipes


def bought_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each menu item name that a customer bought, once."""
    return (purchases.join(menu.select("product_id", "product_name"), "product_id")
            .select(customer_key(F.col("customer_id")).alias("customer_id"), "product_name").distinct())


def also_bought(bought: DataFrame, menu: DataFrame) -> DataFrame:
    """For every two item names: the share of buyers of ``product_name`` who also bought ``other``.

    The table has the square of the menu's names. Pairs are counted within each customer's items, which the
    menu bounds too.
    """
    baskets = bought.groupBy("customer_id").agg(F.collect_set("product_name").alias("items"))
    pairs = (baskets.select("items", F.explode("items").alias("product_name"))
             .select("product_name", F.explode("items").alias("other"))
             .groupBy("product_name", "other").agg(F.count(F.lit(1)).alias("both")))
    buyers = pairs.filter("product_name = other").select("product_name", F.col("both").alias("buyers"))
    names = menu.agg(F.collect_set("product_name")).scalar()
    every = menu.select("product_name").distinct().select("product_name", F.explode(names).alias("other"))
    return (every.join(buyers, "product_name").join(pairs, ["product_name", "other"], "left")
            .select("product_name", "other", (F.coalesce("both", F.lit(0)) / F.col("buyers")).alias("share")))


def scoring_tasks(bought: DataFrame, menu: DataFrame) -> int:
    """Number of tasks that score every menu item for every bought one."""
    return tasks_for(bought.count() * menu.count())


def recommend(bought: DataFrame, menu: DataFrame, k: int = 3, tasks: int = 1) -> DataFrame:
    """The ``k`` item names that each customer never bought and would most likely buy.

    An item's score adds up, over all the customer bought, the share of those
    items' buyers who bought it too. Equal scores go by name. Customers are dealt to
    so many ``tasks``, each of which gets the shares: joined by sorting, all buyers of an item would meet in one.
    """
    bought = spread_by_key(bought, "customer_id", tasks)
    scores = (bought.join(F.broadcast(also_bought(bought, menu)), "product_name")
              .groupBy("customer_id", F.col("other").alias("product_name"))
              .agg(F.sum("share").alias("score"), F.bool_or(F.col("product_name") == F.col("other")).alias("known")))
    # Scores are rounded, since the order in which shares are added can differ.
    order = Window.partitionBy("customer_id").orderBy(F.desc(F.round("score", 9)), "product_name")
    return (scores.filter("NOT known").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("customer_id", "rank", "product_name"))


def recommendation_quality(bought: DataFrame, menu: DataFrame, k: int = 3) -> DataFrame:
    """How often one withheld item of each customer is recommended, and how often a random choice would hit it.

    One row: ``customers`` with several items, ``hit_rate`` and ``random_rate``.
    """
    draw = F.xxhash64("customer_id", "product_name")
    withheld = (bought.groupBy("customer_id").agg(F.min_by("product_name", draw).alias("product_name"),
                                                  F.count(F.lit(1)).alias("items")).filter("items > 1"))
    known = bought.join(withheld.drop("items"), ["customer_id", "product_name"], "left_anti")
    hits = (withheld.join(recommend(known, menu, k, scoring_tasks(bought, menu)), ["customer_id", "product_name"], "left"))
    names = menu.agg(F.count_distinct("product_name")).scalar()
    chance = F.least(F.lit(1.0), k / (names - F.col("items") + 1))
    return hits.agg(F.count(F.lit(1)).alias("customers"), F.avg(F.col("rank").isNotNull().cast("int")).alias("hit_rate"),
                    F.avg(chance).alias("random_rate"))


def avoided_toppings(customer_orders: DataFrame) -> DataFrame:
    """Toppings that each customer ever left out; NULL stands for an unreadable request, which could mean any."""
    asked = customer_orders.select("customer_id", null_sentinels(F.col("exclusions")).alias("text")).filter("text IS NOT NULL")
    # Numbers too large for an id are no topping.
    ids = F.when(is_id_list(F.col("text")), F.array_compact(parse_id_list(F.col("text")))).otherwise(
        F.array(F.lit(None).cast("bigint")))
    return asked.select("customer_id", F.explode(ids).alias("topping")).distinct()


def pizza_suggestions(customer_orders: DataFrame, pizza_names: DataFrame, pizza_recipes: DataFrame) -> DataFrame:
    """Every pizza without any standard topping that the customer ever left out.

    A pizza without standard toppings suits everyone. The others must be ``NOT IN``
    the pizzas that the customer's requests rule out; an unreadable request could
    rule out any, so it leaves none of them.
    """
    toppings = clean_recipes(pizza_recipes)
    pizzas = (pizza_names.join(pizza_recipes.select("pizza_id", F.col("toppings").isNotNull().alias("topped")), "pizza_id")
              .agg(F.collect_list(F.struct("pizza_id", "pizza_name", "topped"))).scalar())
    offers = (customer_orders.select("customer_id").distinct()
              .select("customer_id", F.explode(pizzas).alias("pizza")).select("customer_id", "pizza.*"))
    avoided = avoided_toppings(customer_orders)
    ruled_out = (avoided.join(toppings, "topping").select("customer_id", "pizza_id")
                 .unionByName(avoided.filter("topping IS NULL")
                              .select("customer_id", F.lit(None).cast("bigint").alias("pizza_id"))).distinct())
    fitting = not_in_join(offers.filter("topped"), ruled_out, "customer_id", "pizza_id", "pizza_id")
    return fitting.unionByName(offers.filter("NOT topped")).select("customer_id", "pizza_id", "pizza_name")


# Reference SQL (DuckDB dialect).
PIZZA_SUGGESTIONS_SQL = CLEANED_SQL + """,
asked AS (
  SELECT customer_id, exclusions, regexp_full_match(exclusions, ' *[0-9]+ *(, *[0-9]+ *)*') AS readable
  FROM lines WHERE exclusions IS NOT NULL),
avoided AS (
  SELECT customer_id, TRY_CAST(trim(unnest(string_split(exclusions, ','))) AS BIGINT) AS topping FROM asked WHERE readable)
SELECT c.customer_id, n.pizza_id, n.pizza_name
FROM (SELECT DISTINCT customer_id FROM customer_orders) c, pizza_names n JOIN pizza_recipes r USING (pizza_id)
WHERE r.toppings IS NULL
   OR (c.customer_id NOT IN (SELECT customer_id FROM asked WHERE NOT readable)
       AND (c.customer_id, n.pizza_id) NOT IN (SELECT (customer_id, pizza_id) FROM avoided JOIN recipes USING (topping)))"""
