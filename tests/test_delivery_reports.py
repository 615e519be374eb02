"""Cleaning, order, courier, pricing and KPI reports against their reference SQL."""

from __future__ import annotations

import datetime as dt
import pytest

from tableside import jobs
from tableside.plans import cleaning, delivery, kpis, orders, pricing
from tableside.sources.tables import ddl

from .oracle import assert_same_rows

UNORDERED = [
    (jobs.clean_order_sentinels, cleaning.SENTINELS_SQL),
    (jobs.clean_order_lines, cleaning.ORDER_LINES_SQL),
    (jobs.clean_order_modifiers, cleaning.MODIFIERS_SQL),
    (jobs.clean_exclusions, cleaning.EXCLUSIONS_SQL),
    (jobs.clean_extras, cleaning.EXTRAS_SQL),
    (jobs.clean_deliveries, cleaning.DELIVERIES_SQL),
    (jobs.clean_recipes, cleaning.RECIPES_SQL),
    (jobs.orders_item_count, orders.ITEM_COUNT_SQL),
    (jobs.orders_item_count_fixed, orders.ITEM_COUNT_FIXED_SQL),
    (jobs.orders_distinct_count, orders.DISTINCT_COUNT_SQL),
    (jobs.orders_successful, orders.SUCCESSFUL_SQL),
    (jobs.orders_successful_fixed, orders.SUCCESSFUL_FIXED_SQL),
    (jobs.orders_delivered_by_type, orders.DELIVERED_BY_TYPE_SQL),
    (jobs.orders_delivered_by_type_fixed, orders.DELIVERED_BY_TYPE_FIXED_SQL),
    (jobs.orders_type_by_customer, orders.TYPE_BY_CUSTOMER_SQL),
    (jobs.orders_type_by_customer_fixed, orders.TYPE_BY_CUSTOMER_FIXED_SQL),
    (jobs.orders_largest, orders.LARGEST_SQL),
    (jobs.orders_largest_fixed, orders.LARGEST_FIXED_SQL),
    (jobs.orders_changed_vs_plain, orders.CHANGED_VS_PLAIN_SQL),
    (jobs.orders_changed_vs_plain_fixed, orders.CHANGED_VS_PLAIN_FIXED_SQL),
    (jobs.orders_both_changes, orders.BOTH_CHANGES_SQL),
    (jobs.orders_both_changes_fixed, orders.BOTH_CHANGES_FIXED_SQL),
    (jobs.delivery_weekly_signups, delivery.WEEKLY_SIGNUPS_SQL),
    (jobs.delivery_weekly_signups_fixed, delivery.WEEKLY_SIGNUPS_FIXED_SQL),
    (jobs.delivery_pickup_minutes, delivery.PICKUP_MINUTES_SQL),
    (jobs.delivery_pickup_minutes_fixed, delivery.PICKUP_MINUTES_FIXED_SQL),
    (jobs.delivery_prep_by_size, delivery.PREP_BY_SIZE_SQL),
    (jobs.delivery_prep_by_size_fixed, delivery.PREP_BY_SIZE_FIXED_SQL),
    (jobs.delivery_distance_by_customer, delivery.DISTANCE_BY_CUSTOMER_SQL),
    (jobs.delivery_duration_range, delivery.DURATION_RANGE_SQL),
    (jobs.delivery_success_by_courier, delivery.SUCCESS_BY_COURIER_SQL),
    (jobs.delivery_distance_by_customer_fixed, delivery.DISTANCE_BY_CUSTOMER_FIXED_SQL),
    (jobs.delivery_speed, delivery.SPEED_SQL),
    (jobs.pricing_revenue, pricing.REVENUE_SQL),
    (jobs.pricing_revenue_fixed, pricing.REVENUE_FIXED_SQL),
    (jobs.pricing_revenue_with_extras, pricing.REVENUE_WITH_EXTRAS_SQL),
    (jobs.pricing_revenue_with_extras_fixed, pricing.REVENUE_WITH_EXTRAS_FIXED_SQL),
    (jobs.pricing_profit, pricing.PROFIT_SQL),
    (jobs.pricing_profit_fixed, pricing.PROFIT_FIXED_SQL),
    (jobs.kpi_success_rate, kpis.SUCCESS_RATE_SQL),
    (jobs.kpi_average_order_value, kpis.AVERAGE_ORDER_VALUE_SQL),
    (jobs.kpi_average_order_value_fixed, kpis.AVERAGE_ORDER_VALUE_FIXED_SQL),
    (jobs.kpi_average_delivery_time, kpis.AVERAGE_DELIVERY_TIME_SQL),
    (jobs.kpi_average_delivery_time_fixed, kpis.AVERAGE_DELIVERY_TIME_FIXED_SQL),
    (jobs.kpi_courier_efficiency, kpis.COURIER_EFFICIENCY_SQL),
    (jobs.kpi_courier_efficiency_fixed, kpis.COURIER_EFFICIENCY_FIXED_SQL),
    (jobs.kpi_average_rating, kpis.AVERAGE_RATING_SQL),
    (jobs.kpi_average_distance, kpis.AVERAGE_DISTANCE_SQL),
    (jobs.kpi_peak_hour, kpis.PEAK_HOUR_SQL),
    (jobs.kpi_peak_hour_fixed, kpis.PEAK_HOUR_FIXED_SQL),
]
ORDERED = [
    (jobs.orders_by_hour, orders.BY_HOUR_SQL),
    (jobs.orders_by_hour_fixed, orders.BY_HOUR_FIXED_SQL),
    (jobs.orders_by_weekday, orders.BY_WEEKDAY_SQL),
    (jobs.orders_by_weekday_fixed, orders.BY_WEEKDAY_FIXED_SQL),
]
CASES = [(j, q, False) for j, q in UNORDERED] + [(j, q, True) for j, q in ORDERED]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_delivered_lines_are_found_once_for_all_reports(spark, tmp_path, monkeypatch):
    lines = [(i, 7, 1, None, None, dt.datetime(2021, 1, 1)) for i in range(4)]
    runs = [(i, 1, None, None, None, "Customer" if i else None) for i in range(3)]
    for name, rows in (("customer_orders", lines), ("runner_orders", runs), ("pizza_recipes", [])):
        spark.createDataFrame(rows, ddl(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    plans = []

    def pricing_revenue_fixed(spark, tables):
        plans.append(tables.cleaned.delivered_lines._jdf.queryExecution().executedPlan().toString())
        return jobs.pricing_revenue_fixed(spark, tables)

    monkeypatch.setattr(jobs, "DELIVERY_REPORTS", (pricing_revenue_fixed,))
    jobs.delivery_reports_refresh(spark, str(tmp_path))
    assert "Join" not in plans[0] and "Exchange" not in plans[0]
    assert spark.table("delivery_reports.pricing_revenue_fixed").collect() == [(12,)]
