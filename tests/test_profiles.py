"""Order receipts, daily KPIs, courier scorecard and sales reports against reference SQL."""

from __future__ import annotations

import pytest

from tableside import jobs
from tableside.plans import profiles

from .oracle import assert_same_rows

CASES = [
    (jobs.order_receipts, profiles.ORDER_RECEIPTS_SQL, False),
    (jobs.daily_delivery_kpis, profiles.DAILY_DELIVERY_KPIS_SQL, False),
    (jobs.courier_scorecard, profiles.COURIER_SCORECARD_SQL, False),
    (jobs.sales_distribution, profiles.SALES_DISTRIBUTION_SQL, False),
    (jobs.sales_top_customers, profiles.SALES_TOP_CUSTOMERS_SQL, True),
    (jobs.sales_by_period, profiles.SALES_BY_PERIOD_SQL, False),
    (jobs.courier_daily_load, profiles.COURIER_DAILY_LOAD_SQL, False),
    (jobs.menu_sales_by_period, profiles.MENU_SALES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_sales_shares_sum_to_one(spark, sf001):
    total = jobs.sales_distribution(spark, sf001).agg({"revenue_share": "sum"}).first()[0]
    assert abs(total - 1.0) < 1e-9
