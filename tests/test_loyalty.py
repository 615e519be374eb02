"""Loyalty reports against their reference SQL on the shared and odd tables."""

from __future__ import annotations

import pytest

from tableside import jobs
from tableside.plans import loyalty

from .oracle import assert_same_rows

CASES = [
    (jobs.loyalty_total_spend, loyalty.TOTAL_SPEND_SQL),
    (jobs.loyalty_visit_days, loyalty.VISIT_DAYS_SQL),
    (jobs.loyalty_first_items, loyalty.FIRST_ITEMS_SQL),
    (jobs.loyalty_best_seller, loyalty.BEST_SELLER_SQL),
    (jobs.loyalty_favourite_items, loyalty.FAVOURITE_ITEMS_SQL),
    (jobs.loyalty_first_after_join, loyalty.FIRST_AFTER_JOIN_SQL),
    (jobs.loyalty_before_join, loyalty.BEFORE_JOIN_SQL),
    (jobs.loyalty_before_join_fixed, loyalty.BEFORE_JOIN_FIXED_SQL),
    (jobs.loyalty_pre_member_spend, loyalty.PRE_MEMBER_SPEND_SQL),
    (jobs.loyalty_points, loyalty.POINTS_SQL),
    (jobs.loyalty_promo_points, loyalty.PROMO_POINTS_SQL),
    (jobs.loyalty_member_flag, loyalty.MEMBER_FLAG_SQL),
    (jobs.loyalty_member_ranking, loyalty.MEMBER_RANKING_SQL),
    (jobs.loyalty_top_customers, loyalty.TOP_CUSTOMERS_SQL),
    (jobs.customer_360, loyalty.CUSTOMER_360_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    ordered = job is jobs.loyalty_top_customers
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
