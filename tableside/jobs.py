"""Runnable reports: one function per report taking ``(spark, data_dir)``.

``data_dir`` holds the raw tables as ``<name>.parquet``. Each function reads
what it needs, applies the report from :mod:`tableside.plans` and returns
the result DataFrame without running it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.plans import (
    approx, cleaning, comments, delivery, forecast, ingredients, itemsets, kpis, loyalty, models, offers, orders,
    pricing, profiles, retention, returns, segments, staffing, star_schema, upserts, validation)
from tableside.operators.relational import tasks_for
from tableside.sources import ingest
from tableside.sources.store import TableStore, list_files
from tableside.plans.cleaning import Cleaned
from tableside.session import work_dir
from tableside.sources.tables import PinnedTables, Tables, table_path, typed


def _loyalty_inputs(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.purchases, t.dim("menu"), t.members


def loyalty_total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return loyalty.total_spend(p, m)


def loyalty_visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.visit_days(Tables(spark, data_dir).purchases)


def loyalty_first_items(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return loyalty.first_items(p, m)


def menu_sales_by_period(spark: SparkSession, data_dir: str,
                         dims: tuple[str, ...] = ("period", "product_name"),
                         grain: str = "month") -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return profiles.menu_sales(p, m, dims, grain)


def loyalty_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return loyalty.best_seller(p, m)


def loyalty_favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return loyalty.favourite_items(p, m)


def loyalty_first_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.first_after_join(*_loyalty_inputs(spark, data_dir))


def loyalty_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.nth_purchase_by_join(*_loyalty_inputs(spark, data_dir), n=3)


def loyalty_before_join_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.last_visit_before_join(*_loyalty_inputs(spark, data_dir))


def loyalty_pre_member_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.pre_member_spend(*_loyalty_inputs(spark, data_dir))


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return loyalty.points(p, m)


def loyalty_promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.promo_points(*_loyalty_inputs(spark, data_dir))


def loyalty_member_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.member_flag(*_loyalty_inputs(spark, data_dir))


def loyalty_member_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.member_ranking(*_loyalty_inputs(spark, data_dir))


def loyalty_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return loyalty.top_customers(p, m)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, members = _loyalty_inputs(spark, data_dir)
    return loyalty.customer_360(p, m, members, tasks_for(p.count()))


# --- delivery cleaning -------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str | Tables) -> Tables:
    """The raw tables of a folder, or those that a job running several reports gives."""
    return data_dir if isinstance(data_dir, Tables) else Tables(spark, data_dir)


def _clean(spark: SparkSession, data_dir: str | Tables) -> Cleaned:
    return _tables(spark, data_dir).cleaned


def clean_order_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).lines


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).order_lines


def clean_order_modifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).mods


def clean_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_exclusions(_clean(spark, data_dir).mods)


def clean_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_extras(_clean(spark, data_dir).mods)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed dispatch rows; rows with unreadable values also go to the stored ``quarantine_runs``."""
    t = Tables(spark, data_dir)
    _store(spark, "delivery").write("quarantine_runs", cleaning.delivery_value_problems(t.runner_orders))
    return t.cleaned.runs


def clean_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir).recipes


# --- order volumes -----------------------------------------------------------

def orders_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.item_count(_clean(spark, data_dir).mod_rows)


def orders_item_count_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.item_count(_clean(spark, data_dir).parsed_lines)


def orders_distinct_count(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.distinct_orders(_clean(spark, data_dir).parsed_lines)


def orders_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.successful_orders(_clean(spark, data_dir).runs)


def orders_successful_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.successful_by_courier(_clean(spark, data_dir).runs)


def orders_delivered_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return orders.delivered_by_type(orders.delivered_rows(*c.mods_and_runs))


def orders_delivered_by_type_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.delivered_by_type(_clean(spark, data_dir).delivered_lines)


def orders_type_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.type_by_customer(_clean(spark, data_dir).mod_rows)


def orders_type_by_customer_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.type_by_customer(_clean(spark, data_dir).parsed_lines)


def orders_largest(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.largest(_clean(spark, data_dir).mod_rows, 4)


def orders_largest_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.largest(_clean(spark, data_dir).delivered_lines, 1)


def orders_changed_vs_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return orders.changed_vs_plain_as_written(*c.mods_and_runs)


def orders_changed_vs_plain_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.changed_vs_plain(_clean(spark, data_dir).delivered_lines,
                                   orders.line_changed())


def orders_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return orders.both_changes(orders.delivered_rows(*c.mods_and_runs), orders.mod_both())


def orders_both_changes_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.both_changes(_clean(spark, data_dir).delivered_lines, orders.line_both())


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.by_hour(_clean(spark, data_dir).mod_rows)


def orders_by_hour_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.by_hour(_clean(spark, data_dir).parsed_lines)


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.by_weekday(_clean(spark, data_dir).mod_rows)


def orders_by_weekday_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return orders.by_weekday(_clean(spark, data_dir).parsed_lines)


# --- couriers and delivery experience ---------------------------------------

def delivery_weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery.weekly_signups_iso(Tables(spark, data_dir).runners)


def delivery_weekly_signups_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return delivery.weekly_signups(_tables(spark, data_dir).runners)


def delivery_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return delivery.pickup_minutes_as_written(*c.mods_and_runs)


def delivery_pickup_minutes_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c = _clean(spark, data_dir)
    return delivery.pickup_minutes(c.parsed_lines, c.runs)


def delivery_prep_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return delivery.prep_by_size_as_written(*c.mods_and_runs)


def delivery_prep_by_size_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c = _clean(spark, data_dir)
    return delivery.prep_by_size(c.parsed_lines, c.runs)


def delivery_distance_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return delivery.distance_by_customer_as_written(*c.mods_and_runs)


def delivery_distance_by_customer_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c = _clean(spark, data_dir)
    return delivery.distance_by_customer(c.parsed_lines, c.runs)


def delivery_duration_range(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return delivery.duration_range(_clean(spark, data_dir).runs)


def delivery_speed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return delivery.speed(_clean(spark, data_dir).runs)


def delivery_success_by_courier(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return delivery.success_by_courier(_clean(spark, data_dir).runs)


# --- ingredients -------------------------------------------------------------

def _ingredient_inputs(spark: SparkSession, data_dir: str | Tables):
    t = _tables(spark, data_dir)
    return t.cleaned, t.dim("pizza_names"), t.dim("pizza_toppings")


def ingredients_standard(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c, names, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.standard(c.recipes, names, toppings)


def ingredients_top_extra(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c, _, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.top_extra(c.mod_rows, toppings)


def ingredients_top_exclusion(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c, _, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.top_exclusion(c.mod_rows, toppings)


def ingredients_order_label(spark: SparkSession, data_dir: str) -> DataFrame:
    c, names, _ = _ingredient_inputs(spark, data_dir)
    return ingredients.order_label_as_written(c.mod_rows, names,
                                              ingredients.classic_labels(spark))


def ingredients_order_label_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c, names, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.order_label(c.order_lines, names, toppings)


def ingredients_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    c, names, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.order_detail_as_written(c.mods, c.recipes, names, toppings)


def ingredients_order_detail_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c, names, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.order_detail(c.order_lines, c.recipes, names, toppings)


def ingredients_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    c, names, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.usage_as_written(c.mod_rows, c.recipes, names, toppings)


def ingredients_usage_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    c, names, toppings = _ingredient_inputs(spark, data_dir)
    return ingredients.usage(c.delivered_lines, c.recipes, names, toppings)


def topping_stock_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Daily portions per topping, and a forecast of the next ``days``.

    The errors of a forecast of the latest ``days`` from the earlier ones are
    stored as ``topping_forecast_errors``.
    """
    c, names, toppings = _ingredient_inputs(spark, data_dir)
    store = _store(spark, "delivery")
    history = store.write("topping_portions", forecast.daily_portions(
        ingredients.named_portions(c.delivered_lines, c.recipes, names, toppings)))
    store.write("topping_forecast_errors", forecast.forecast_errors(history, days))
    return forecast.stock_forecast(history, days)


# --- pricing -----------------------------------------------------------------

def pricing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return pricing.revenue(orders.delivered_rows(*c.mods_and_runs), pricing.base_price())


def pricing_revenue_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return pricing.revenue(_clean(spark, data_dir).delivered_lines, pricing.base_price())


def pricing_revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    price = pricing.base_price() + F.when(F.col("extra").isNotNull(), 1).otherwise(0)
    return pricing.revenue(orders.delivered_rows(*c.mods_and_runs), price)


def pricing_revenue_with_extras_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return pricing.revenue(_clean(spark, data_dir).delivered_lines, pricing.line_price())


def pricing_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    mods, runs = t.cleaned.mods_and_runs
    return pricing.profit_as_written(mods, t.dim("pizza_names"), runs)


def pricing_profit_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    t = _tables(spark, data_dir)
    return pricing.profit(t.cleaned.delivered_lines, t.dim("pizza_names"), t.cleaned.runs)


# --- KPIs --------------------------------------------------------------------

def kpi_success_rate(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return kpis.success_rate(_clean(spark, data_dir).runs)


def kpi_average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return kpis.average_order_value(orders.delivered_rows(*c.mods_and_runs),
                                    pricing.base_price())


def kpi_average_order_value_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return kpis.average_order_value_by_order(_clean(spark, data_dir).delivered_lines,
                                             pricing.base_price())


def kpi_average_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.average_delivery_time(_clean(spark, data_dir).runs, minutes_as_seconds=True)


def kpi_average_delivery_time_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return kpis.average_delivery_time(_clean(spark, data_dir).runs, minutes_as_seconds=False)


def kpi_courier_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.courier_efficiency(_clean(spark, data_dir).runs, minutes_as_seconds=True)


def kpi_courier_efficiency_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return kpis.courier_efficiency(_clean(spark, data_dir).runs, minutes_as_seconds=False)


def kpi_average_rating(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return kpis.average_rating(_tables(spark, data_dir).customer_ratings)


def kpi_average_distance(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return kpis.average_distance(_clean(spark, data_dir).runs)


def kpi_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.peak_pickup_hour(_clean(spark, data_dir).runs)


def kpi_peak_hour_fixed(spark: SparkSession, data_dir: str | Tables) -> DataFrame:
    return kpis.peak_order_hour(_clean(spark, data_dir).delivered_lines)


# --- combined summaries ------------------------------------------------------

def order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.order_receipts(t.cleaned.order_lines, t.cleaned.runs, t.customer_ratings)


def daily_delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.daily_delivery_kpis(order_receipts(spark, data_dir))


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.courier_scorecard(t.runners, t.cleaned.runs, t.cleaned.parsed_lines,
                                      t.customer_ratings)


def courier_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _clean(spark, data_dir)
    return profiles.courier_daily_load(c.runs, c.parsed_lines)


def sales_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.sales_distribution(t.cleaned.delivered_lines, t.dim("pizza_names"))


def sales_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sales_top_customers(_clean(spark, data_dir).delivered_lines)


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sales_by_period(_clean(spark, data_dir).delivered_lines, "day")


# --- all reports of the delivery service at once ------------------------------

DELIVERY_REPORTS = (
    orders_item_count_fixed, orders_distinct_count, orders_successful_fixed,
    orders_delivered_by_type_fixed, orders_type_by_customer_fixed, orders_largest_fixed,
    orders_changed_vs_plain_fixed, orders_both_changes_fixed, orders_by_hour_fixed,
    orders_by_weekday_fixed, ingredients_standard, ingredients_top_extra,
    ingredients_top_exclusion, ingredients_order_label_fixed, ingredients_order_detail_fixed,
    ingredients_usage_fixed, pricing_revenue_fixed, pricing_revenue_with_extras_fixed,
    pricing_profit_fixed, kpi_success_rate, kpi_average_order_value_fixed,
    kpi_average_delivery_time_fixed, kpi_courier_efficiency_fixed, kpi_average_rating,
    kpi_average_distance, kpi_peak_hour_fixed, delivery_weekly_signups_fixed,
    delivery_pickup_minutes_fixed, delivery_prep_by_size_fixed, delivery_distance_by_customer_fixed,
    delivery_duration_range, delivery_speed, delivery_success_by_courier)


def delivery_reports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every delivery report on one state of the tables and store each result under its name.

    Order lines and dispatch rows are cleaned, and delivered lines found, once for all reports. Results replace
    the earlier ones in one commit. Returns each report's number of rows.
    """
    tables, inputs = PinnedTables(spark, data_dir), _store(spark, "delivery_report_inputs")
    cleaned = tables.cleaned
    cleaned.runs = inputs.write("runs", cleaned.runs)
    delivered = cleaned.delivered_orders.withColumn("delivered", F.lit(True))
    lines = inputs.write("order_lines", cleaned.order_lines.join(delivered, "order_id", "left"))
    cleaned.order_lines = lines.drop("delivered")
    cleaned.parsed_lines = cleaned.order_lines.drop("line_no")
    cleaned.delivered_lines = lines.filter("delivered").drop("line_no", "delivered")
    stored = _store(spark, "delivery_reports").write_together(
        {report.__name__: report(spark, tables) for report in DELIVERY_REPORTS})
    return spark.createDataFrame([(name, rows.count()) for name, rows in stored.items()], "report string, rows bigint")


# --- customers, offers and staffing ------------------------------------------

def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.customer_retention(Tables(spark, data_dir).customer_orders)


def menu_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Items to offer each customer.

    How often withheld purchases are recommended is stored as ``recommendation_quality``.
    """
    p, m, _ = _loyalty_inputs(spark, data_dir)
    store = _store(spark, "loyalty")
    bought = store.write("bought_items", offers.bought_items(p, m))
    store.write("recommendation_quality", offers.recommendation_quality(bought, m, k))
    return offers.recommend(bought, m, k, offers.scoring_tasks(bought, m))


def pizza_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return offers.pizza_suggestions(t.customer_orders, t.dim("pizza_names"), t.dim("pizza_recipes"))


def rating_comment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.comment_words(profiles.latest_ratings(Tables(spark, data_dir).customer_ratings))


def _dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current dispatch row of every order."""
    return upserts.current_dispatches(upserts.dispatch_batch(Tables(spark, data_dir).runner_orders))


def couriers_needed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.couriers_by_hour(_dispatches(spark, data_dir))


def courier_shifts(spark: SparkSession, data_dir: str, gap_minutes: int = staffing.GAP_MINUTES) -> DataFrame:
    return staffing.courier_shifts(_dispatches(spark, data_dir), gap_minutes)


# --- stored tables: loads, cleaning, upserts and quarantine -----------------

def _store(spark: SparkSession, namespace: str) -> TableStore:
    return TableStore.in_work_dir(spark, namespace)


def loyalty_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.loyalty_ingest(spark, data_dir, _store(spark, "loyalty"))


def delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.delivery_ingest(spark, data_dir, _store(spark, "delivery"))


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ratings_table(spark, data_dir, _store(spark, "delivery"))


def delivery_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cleaning.store_cleaned(t.customer_orders, t.runner_orders, t.pizza_recipes,
                                  _store(spark, "delivery_clean"), buckets)


def delivery_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the delivery service's facts and dimensions in the namespace ``delivery_star``; return the facts."""
    t = PinnedTables(spark, data_dir)
    tables = star_schema.star_schema(t.cleaned.order_lines, t.cleaned.runs, t.pizza_names, t.runners,
                                     int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _store(spark, "delivery_star").write_together(tables, star_schema.check_keys)["facts"]


# Stored tables behind each upsert: how a batch is reduced, and how its rows are combined with stored ones.
UPSERTS = {
    "members_upsert": ("members", {"members_dim": (upserts.member_batch, upserts.combine_members)}),
    "runner_orders_upsert": ("runner_orders", {
        "dispatch_quarantine": (cleaning.delivery_value_problems, upserts.all_rows),
        "dispatch_state": (upserts.dispatch_batch, upserts.combine_dispatches)}),
    "ratings_upsert": ("customer_ratings", {"ratings_current": (upserts.rating_batch, upserts.combine_ratings)}),
}


def _upsert_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The stored state belongs to the data folder."""
    return _store(spark, f"upserts_{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")


def _merge_new_files(spark: SparkSession, data_dir: str, upsert: str, slices: int = 1) -> DataFrame:
    """Bring the stored tables of an upsert up to date with a raw table's files; return the last one."""
    table, targets = UPSERTS[upsert]
    store = _upsert_store(spark, data_dir)
    files = upserts.file_ids(spark, table_path(data_dir, table))

    def read(paths: list[str]) -> DataFrame:
        return typed(spark.read.parquet(*paths), table)

    for name, (reduce_batch, combine) in targets.items():
        merged = upserts.merge_files(store, name, files, read, reduce_batch, combine, slices)
    return merged


def members_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_new_files(spark, data_dir, "members_upsert")


def runner_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserts.current_dispatches(_merge_new_files(spark, data_dir, "runner_orders_upsert"))


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _merge_new_files(spark, data_dir, "ratings_upsert")


def stored_tables_compact(spark: SparkSession, data_dir: str, batches: int = 10) -> DataFrame:
    """Merge the small files of all upserted tables; return rows and files of each main table.

    Input that isn't merged yet is merged first, in ``batches``. Readers and later
    upserts go on as before, and a job that stopped can simply run again.
    """
    store, report = _upsert_store(spark, data_dir), []
    for upsert, (_, targets) in UPSERTS.items():
        _merge_new_files(spark, data_dir, upsert, batches)
        for name, (_, combine) in targets.items():
            before = len(list_files(spark, *store.parts(name)))
            store.compact(name, combine, register=combine is upserts.all_rows)
            parts = store.parts(name)
        report.append((upsert, spark.read.parquet(*parts).count(), before, len(list_files(spark, *parts))))
    store.compact_log()
    return spark.createDataFrame(report, "query string, rows bigint, files_before bigint, files_after bigint")


def delivery_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    bad = validation.dispatch_rule_violations(t.runner_orders, t.customer_orders, t.runners)
    return _store(spark, "delivery").write("dispatch_violations", bad)


def order_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    bad = validation.order_line_rule_violations(t.customer_orders, t.dim("pizza_names"),
                                                t.dim("pizza_toppings"))
    return _store(spark, "delivery").write("order_line_violations", bad)


# --- approximate counts, frequent sets, segments and models ------------------

def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.daily_customers(_clean(spark, data_dir).parsed_lines)


def approx_monthly_topping_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return approx.monthly_topping_demand(t.cleaned.parsed_lines, t.dim("pizza_toppings"))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.duration_percentiles(_clean(spark, data_dir).runs)


def topping_sets_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    sets = itemsets.line_topping_sets(t.cleaned.delivered_lines, t.cleaned.recipes)
    return itemsets.frequent_sets(sets, t.dim("pizza_toppings"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    p, m, _ = _loyalty_inputs(spark, data_dir)
    return segments.customer_segments(p, m)


def _order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    work_dir(spark)  # models checkpoint their scores to the shared folder
    c = _clean(spark, data_dir)
    return models.order_features(order_receipts(spark, data_dir), c.order_lines)


def delivery_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.delivery_duration_model(_order_features(spark, data_dir))


def low_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.low_rating_model(_order_features(spark, data_dir))


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.cancellation_risk_model(_order_features(spark, data_dir))


def customer_return_model(spark: SparkSession, data_dir: str, days: int = returns.DAYS) -> DataFrame:
    """Chance that each delivery customer orders again within ``days`` after the latest order of all.

    How well it foretold the latest ``days``, which it didn't learn from, is stored as
    ``delivery.return_quality``.
    """
    store = _store(spark, "delivery")
    activity = returns.period_activity(Tables(spark, data_dir).customer_orders, days)
    scored = store.write("return_scores", returns.score_returns(
        store.write("return_examples", returns.examples(activity, days))))
    store.write("return_quality", returns.return_quality(scored))
    return scored.filter("period = 0").select("customer_id", "last_order", "probability")
