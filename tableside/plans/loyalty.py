"""Loyalty reports over till purchases, the menu and member enrolments.

Customer ids arrive with stray case and trailing spaces; every report keys
customers by :func:`customer_key`. A member is a key with a non-NULL join
date, and its join date is the earliest one. Purchases are a bag: identical
rows are separate purchases and all count.

Per-customer work is done with aggregates that combine on the mappers, and
rankings run only over pre-aggregated rows (one per customer and date or
item), so the busiest customer never brings all its purchases to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableside.functions.parsing import customer_key
from tableside.operators.relational import pick_per_group, spread_by_key, top_per_group_with_ties

K = "customer"

# Points per currency unit, and the product id that earns them twice.
POINTS_PER_UNIT = 10
BONUS_PRODUCT_ID = 1
BONUS_MULTIPLIER = 2


def keyed_purchases(purchases: DataFrame) -> DataFrame:
    """Purchases with the normalised customer key in column ``customer``."""
    return purchases.select(customer_key(F.col("customer_id")).alias(K),
                            "order_date", "product_id")


def member_dates(members: DataFrame) -> DataFrame:
    """One row per member key with its earliest non-NULL join date."""
    return (members.filter(F.col("join_date").isNotNull())
            .groupBy(customer_key(F.col("customer_id")).alias(K))
            .agg(F.min("join_date").alias("join_date")))


def matched(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Keyed purchases whose product is on the menu, with name and price."""
    return keyed_purchases(purchases).join(
        menu.select("product_id", "product_name", "price"), "product_id")


def counted_purchases(purchases: DataFrame) -> DataFrame:
    """Number of purchases ``n`` per customer key, date and product.

    Counting before any join on the customer bounds a regular's rows by dates
    and products, however much they buy.
    """
    return keyed_purchases(purchases).groupBy(K, "order_date", "product_id").agg(F.count(F.lit(1)).alias("n"))


def member_purchases(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Counted purchases of members, each with the member's ``join_date``."""
    return counted_purchases(purchases).join(member_dates(members), K)


def total_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Summed menu price per customer (NULL when every price is NULL)."""
    return (matched(purchases, menu).groupBy(K)
            .agg(F.sum("price").cast("bigint").alias("price_spent"))
            .withColumnRenamed(K, "customers"))


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct non-NULL visit dates per customer, menu match not required."""
    return (keyed_purchases(purchases).groupBy(K)
            .agg(F.count_distinct("order_date").alias("visiting_days"))
            .withColumnRenamed(K, "customers"))


def _items_on_extreme_date(rows: DataFrame, latest: bool) -> DataFrame:
    """Distinct (customer, product_name) bought on each customer's first or last date."""
    days = rows.select(K, "order_date", "product_name").distinct()
    pick = F.max("order_date") if latest else F.min("order_date")
    edge = rows.groupBy(K).agg(pick.alias("order_date"))
    return (days.join(edge, [K, "order_date"])
            .select(F.col(K).alias("customer"), F.col("product_name").alias("product")))


def first_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct item names each customer bought on their first visit day."""
    rows = matched(purchases, menu).filter(F.col("order_date").isNotNull())
    return _items_on_extreme_date(rows, latest=False)


def best_seller(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` item names sold most often (ties to the smaller name)."""
    counts = (matched(purchases, menu).groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("most_times_sold")))
    return (counts.orderBy(F.desc("most_times_sold"), F.asc("product_name")).limit(k)
            .select(F.col("product_name").alias("product"), "most_times_sold"))


def favourite_items(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought item names, every tie kept."""
    counts = matched(purchases, menu).groupBy(K, "product_name").agg(
        F.count(F.lit(1)).alias("n"))
    return (top_per_group_with_ties(counts, [K], "n")
            .select(F.col(K).alias("customer"), F.col("product_name").alias("product")))


def first_after_join(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """The item of each member's first purchase strictly after joining.

    Purchases are ordered by date, then product id with NULL first; when
    that first purchase has no menu item the member has no row.
    """
    after = member_purchases(purchases, members).filter(
        F.col("order_date") > F.col("join_date"))
    first = pick_per_group(after, [K], [F.col("order_date"), F.col("product_id")],
                           ["product_id"], largest=False)
    return (first.join(menu.select("product_id", "product_name"), "product_id")
            .select(F.col(K).alias("customer"),
                    F.col("product_name").alias("product_before_joining")))


def nth_purchase_by_join(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                         n: int = 3) -> DataFrame:
    """Each member's ``n``-th purchase on or before the join day.

    Purchases are ordered by date, then product id (NULL first); identical
    purchases take separate positions. Counting runs over rows grouped by
    (customer, date, product), so each window is bounded by the distinct
    dates and products of one customer rather than their purchase count.
    """
    rows = member_purchases(purchases, members).filter(
        F.col("order_date") <= F.col("join_date"))
    order = Window.partitionBy(K).orderBy(
        F.col("order_date"), F.col("product_id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = rows.withColumn("upto", F.sum("n").over(order))
    nth = cum.filter((F.col("upto") >= n) & (F.col("upto") - F.col("n") < n))
    return (nth.join(menu.select("product_id", "product_name"), "product_id")
            .select(F.col(K).alias("customer"), F.col("product_name").alias("product")))


def last_visit_before_join(purchases: DataFrame, menu: DataFrame,
                           members: DataFrame) -> DataFrame:
    """Item names each member bought on their last visit strictly before joining."""
    rows = (member_purchases(purchases, members)
            .filter(F.col("order_date") < F.col("join_date"))
            .join(menu.select("product_id", "product_name"), "product_id"))
    return _items_on_extreme_date(rows, latest=True)


def pre_member_spend(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items and spend of each member strictly before the join day."""
    rows = (member_purchases(purchases, members)
            .filter(F.col("order_date") < F.col("join_date"))
            .join(menu.select("product_id", "price"), "product_id"))
    return (rows.groupBy(K).agg(F.sum("n").alias("total_prod"),
                                F.sum(F.col("price") * F.col("n")).cast("bigint").alias("amt_spent"))
            .withColumnRenamed(K, "customers"))


def points_expr(bonus_id: int = BONUS_PRODUCT_ID, rate: int = POINTS_PER_UNIT,
                multiplier: int = BONUS_MULTIPLIER):
    """Points of one matched purchase: ``rate`` per unit, times ``multiplier``
    for product ``bonus_id`` (by id, not by name)."""
    factor = F.when(F.col("product_id") == bonus_id, F.lit(rate * multiplier)).otherwise(
        F.lit(rate))
    return F.col("price").cast("bigint") * factor


def points(purchases: DataFrame, menu: DataFrame, bonus_id: int = BONUS_PRODUCT_ID,
           rate: int = POINTS_PER_UNIT, multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Loyalty points per customer, members or not."""
    return (matched(purchases, menu).groupBy(K)
            .agg(F.sum(points_expr(bonus_id, rate, multiplier)).alias("total_points"))
            .withColumnRenamed(K, "customers"))


def promo_points(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                 bonus_name: str = "salmon roll", days: int = 7, month: str = "2021-01",
                 rate: int = POINTS_PER_UNIT, multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Members' points up to the end of ``month`` with a first-week promotion.

    A purchase earns ``multiplier`` times the rate when its item is the bonus
    item (name compared ignoring case) or when it falls on the join day or
    the ``days - 1`` calendar days after; the two never stack. Purchases
    before joining count at the normal rate.
    """
    month_end = F.last_day(F.lit(dt.date.fromisoformat(f"{month}-01")))
    rows = (member_purchases(purchases, members)
            .filter(F.col("order_date") <= month_end)
            .join(menu.select("product_id", "product_name", "price"), "product_id"))
    promo = (F.lower(F.col("product_name")) == F.lit(bonus_name.lower())) | \
        F.col("order_date").between(F.col("join_date"),
                                    F.date_add(F.col("join_date"), days - 1))
    earned = F.col("price").cast("bigint") * F.when(promo, F.lit(rate * multiplier)).otherwise(
        F.lit(rate))
    return (rows.groupBy(K).agg(F.sum(earned * F.col("n")).alias("points"))
            .withColumnRenamed(K, "customers"))


def member_flag(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every matched purchase with item, price and a 'Y'/'N' member-at-the-time flag."""
    rows = matched(purchases, menu).join(member_dates(members), K, "left")
    is_member = F.col("join_date").isNotNull() & (F.col("order_date") >= F.col("join_date"))
    return rows.select(F.col(K).alias("customer_id"), "order_date", "product_name", "price",
                       F.when(is_member, F.lit("Y")).otherwise(F.lit("N")).alias("member"))


def member_ranking(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """:func:`member_flag` plus the dense rank of each member-time visit date.

    Only the distinct dates of each customer are joined to the members and
    ranked. Purchases then join them on customer and date, and have the flag
    'Y' where they find a rank, so a customer's purchases spread over their dates.
    """
    rows = matched(purchases, menu)
    visits = rows.select(K, "order_date").distinct().join(member_dates(members), K)
    ranks = visits.filter(F.col("order_date") >= F.col("join_date")).select(
        K, "order_date", F.dense_rank().over(Window.partitionBy(K).orderBy("order_date")).cast("int").alias("ranking"))
    return rows.join(ranks, [K, "order_date"], "left").select(
        F.col(K).alias("customer_id"), "order_date", "product_name", "price",
        F.when(F.col("ranking").isNotNull(), F.lit("Y")).otherwise(F.lit("N")).alias("member"), "ranking")


def top_customers(purchases: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most visit days, ties to larger spend then smaller key."""
    rows = keyed_purchases(purchases).join(
        menu.select("product_id", F.col("price"), F.lit(True).alias("_on_menu")),
        "product_id", "left")
    per = rows.groupBy(K).agg(
        F.count_distinct("order_date").alias("visits"),
        F.count("_on_menu").alias("items"),
        F.coalesce(F.sum("price").cast("bigint"), F.lit(0).cast("bigint")).alias("spend"))
    top = per.orderBy(F.desc("visits"), F.desc("spend"), F.asc(K)).limit(k)
    # The window runs over at most k rows, after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("visits"), F.desc("spend"), F.asc(K)))
        .cast("int").alias("rank"),
        F.col(K).alias("customer_id"), "visits", "items", "spend")


def customer_360(purchases: DataFrame, menu: DataFrame, members: DataFrame, tasks: int = 1) -> DataFrame:
    """One profile row per customer key found in purchases or members.

    Customers are dealt to so many ``tasks``, if more than one.
    """
    joins = (members.groupBy(customer_key(F.col("customer_id")).alias(K))
             .agg(F.min("join_date").alias("join_date")))
    rows = (spread_by_key(counted_purchases(purchases)
                          .join(menu.select("product_id", "product_name", "price",
                                            F.lit(True).alias("_on_menu")), "product_id", "left"), K, tasks)
            .join(joins, K, "left"))
    on_menu = F.col("_on_menu").isNotNull()

    def total(amount):
        return F.coalesce(F.sum(amount).cast("bigint"), F.lit(0).cast("bigint"))

    per = rows.groupBy(K).agg(
        F.count_distinct("order_date").alias("visit_days"),
        F.min("order_date").alias("first_visit"),
        F.max("order_date").alias("last_visit"),
        total(F.when(on_menu, F.col("n"))).alias("items"),
        total(F.col("price") * F.col("n")).alias("spend"),
        total(F.when(on_menu, points_expr() * F.col("n"))).alias("points"),
        total(F.when(on_menu & (F.col("order_date") >= F.col("join_date")), F.col("n")))
        .alias("member_items"))
    counts = (rows.filter(on_menu).groupBy(K, "product_name")
              .agg(F.sum("n").alias("n")))
    favourite = pick_per_group(counts, [K], [-F.col("n"), F.col("product_name")],
                               ["product_name"], largest=False)
    zero = F.lit(0).cast("bigint")
    profile = (per.join(joins, K, "full").join(favourite, K, "left"))
    return profile.select(
        F.col(K).alias("customer_id"),
        F.coalesce("visit_days", zero).alias("visit_days"),
        "first_visit", "last_visit",
        F.coalesce("items", zero).alias("items"),
        F.coalesce("spend", zero).alias("spend"),
        F.coalesce("points", zero).alias("points"),
        "join_date",
        F.coalesce("member_items", zero).alias("member_items"),
        F.col("product_name").alias("favourite"))


# Reference SQL (DuckDB dialect) stating what each report returns; the
# tests run it over the same tables and compare results.
_KEYED = "(SELECT upper(rtrim(customer_id)) AS k, order_date, product_id FROM purchases)"
_MEMBERS = ("(SELECT upper(rtrim(customer_id)) AS k, min(join_date) AS j FROM members "
            "WHERE join_date IS NOT NULL GROUP BY 1)")

TOTAL_SPEND_SQL = f"""
SELECT p.k AS customers, CAST(sum(m.price) AS BIGINT) AS price_spent
FROM {_KEYED} p JOIN menu m USING (product_id) GROUP BY p.k"""

VISIT_DAYS_SQL = f"""
SELECT k AS customers, count(DISTINCT order_date) AS visiting_days FROM {_KEYED} GROUP BY k"""

FIRST_ITEMS_SQL = f"""
WITH r AS (SELECT p.k, p.order_date, m.product_name FROM {_KEYED} p JOIN menu m USING (product_id)
           WHERE p.order_date IS NOT NULL)
SELECT DISTINCT r.k AS customer, r.product_name AS product FROM r
JOIN (SELECT k, min(order_date) d FROM r GROUP BY k) f ON r.k = f.k AND r.order_date = f.d"""

BEST_SELLER_SQL = f"""
SELECT m.product_name AS product, count(*) AS most_times_sold
FROM {_KEYED} p JOIN menu m USING (product_id) GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

FAVOURITE_ITEMS_SQL = f"""
WITH c AS (SELECT p.k, m.product_name, count(*) n FROM {_KEYED} p JOIN menu m USING (product_id)
           GROUP BY 1, 2)
SELECT k AS customer, product_name AS product FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.k = c.k)"""

FIRST_AFTER_JOIN_SQL = f"""
WITH r AS (SELECT p.k, p.order_date, p.product_id,
                  row_number() OVER (PARTITION BY p.k ORDER BY p.order_date,
                                     p.product_id NULLS FIRST) rn
           FROM {_KEYED} p JOIN {_MEMBERS} mb ON p.k = mb.k WHERE p.order_date > mb.j)
SELECT r.k AS customer, m.product_name AS product_before_joining
FROM r JOIN menu m USING (product_id) WHERE rn = 1"""

BEFORE_JOIN_SQL = f"""
WITH r AS (SELECT p.k, p.product_id,
                  row_number() OVER (PARTITION BY p.k ORDER BY p.order_date,
                                     p.product_id NULLS FIRST) rn
           FROM {_KEYED} p JOIN {_MEMBERS} mb ON p.k = mb.k WHERE p.order_date <= mb.j)
SELECT r.k AS customer, m.product_name AS product
FROM r JOIN menu m USING (product_id) WHERE rn = 3"""

BEFORE_JOIN_FIXED_SQL = f"""
WITH r AS (SELECT p.k, p.order_date, m.product_name
           FROM {_KEYED} p JOIN {_MEMBERS} mb ON p.k = mb.k JOIN menu m USING (product_id)
           WHERE p.order_date < mb.j)
SELECT DISTINCT r.k AS customer, r.product_name AS product FROM r
JOIN (SELECT k, max(order_date) d FROM r GROUP BY k) l ON r.k = l.k AND r.order_date = l.d"""

PRE_MEMBER_SPEND_SQL = f"""
SELECT p.k AS customers, count(*) AS total_prod, CAST(sum(m.price) AS BIGINT) AS amt_spent
FROM {_KEYED} p JOIN {_MEMBERS} mb ON p.k = mb.k JOIN menu m USING (product_id)
WHERE p.order_date < mb.j GROUP BY 1"""

POINTS_SQL = f"""
SELECT p.k AS customers,
       CAST(sum(m.price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM {_KEYED} p JOIN menu m USING (product_id) GROUP BY 1"""

PROMO_POINTS_SQL = f"""
SELECT p.k AS customers,
       CAST(sum(m.price * CASE WHEN lower(m.product_name) = 'salmon roll' THEN 20
                               WHEN p.order_date BETWEEN mb.j AND mb.j + 6 THEN 20
                               ELSE 10 END) AS BIGINT) AS points
FROM {_KEYED} p JOIN {_MEMBERS} mb ON p.k = mb.k JOIN menu m USING (product_id)
WHERE p.order_date <= DATE '2021-01-31' GROUP BY 1"""

MEMBER_FLAG_SQL = f"""
SELECT p.k AS customer_id, p.order_date, m.product_name, m.price,
       CASE WHEN mb.j IS NOT NULL AND p.order_date >= mb.j THEN 'Y' ELSE 'N' END AS member
FROM {_KEYED} p JOIN menu m USING (product_id) LEFT JOIN {_MEMBERS} mb ON p.k = mb.k"""

MEMBER_RANKING_SQL = f"""
WITH f AS ({MEMBER_FLAG_SQL})
SELECT *, CASE WHEN member = 'Y' THEN CAST(dense_rank() OVER (PARTITION BY customer_id, member
                                                              ORDER BY order_date) AS INT) END
          AS ranking
FROM f"""

TOP_CUSTOMERS_SQL = f"""
WITH per AS (SELECT p.k, count(DISTINCT p.order_date) visits, count(m.product_id) items,
                    CAST(coalesce(sum(m.price), 0) AS BIGINT) spend
             FROM {_KEYED} p LEFT JOIN menu m USING (product_id) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY visits DESC, spend DESC, k) AS INT) AS rank,
       k AS customer_id, visits, items, spend
FROM per ORDER BY visits DESC, spend DESC, k LIMIT 10"""

CUSTOMER_360_SQL = f"""
WITH j AS (SELECT upper(rtrim(customer_id)) AS k, min(join_date) AS join_date FROM members GROUP BY 1),
r AS (SELECT p.k, p.order_date, p.product_id, m.product_name, m.price, m.product_id IS NOT NULL AS on_menu,
             j.join_date
      FROM {_KEYED} p LEFT JOIN menu m USING (product_id) LEFT JOIN j ON p.k = j.k),
per AS (SELECT k, count(DISTINCT order_date) AS visit_days, min(order_date) AS first_visit,
               max(order_date) AS last_visit, count(*) FILTER (WHERE on_menu) AS items,
               CAST(coalesce(sum(price), 0) AS BIGINT) AS spend,
               CAST(coalesce(sum(CASE WHEN on_menu THEN price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END END), 0) AS BIGINT) AS points,
               count(*) FILTER (WHERE on_menu AND order_date >= join_date) AS member_items
        FROM r GROUP BY 1),
fav AS (SELECT k, product_name FROM (
          SELECT k, product_name, row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, product_name) rn
          FROM r WHERE on_menu GROUP BY 1, 2) WHERE rn = 1)
SELECT coalesce(per.k, j.k) AS customer_id, coalesce(visit_days, 0) AS visit_days, first_visit,
       last_visit, coalesce(items, 0) AS items, coalesce(spend, 0) AS spend,
       coalesce(points, 0) AS points, j.join_date, coalesce(member_items, 0) AS member_items,
       fav.product_name AS favourite
FROM per FULL JOIN j ON per.k = j.k LEFT JOIN fav ON fav.k = coalesce(per.k, j.k)"""
