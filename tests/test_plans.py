"""Plan checks: no Python evaluation and no Cartesian products in any batch report,
and filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tableside import jobs

# Reports that store tables or train models run Spark jobs when called; they
# are checked elsewhere.
SIDE_EFFECTS = {"loyalty_ingest", "delivery_ingest", "ratings_table", "delivery_clean",
                "members_upsert", "runner_orders_upsert", "ratings_upsert",
                "delivery_validate", "order_lines_validate", "topping_sets_frequent",
                "delivery_duration_model", "low_rating_model", "cancellation_risk_model"}
REPORTS = sorted(n for n in re.findall(
    r"^def ([a-z][a-z0-9_]*)\(spark: SparkSession, data_dir: str",
    open(jobs.__file__).read(), re.M) if n not in SIDE_EFFECTS)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, (name, node)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.loyalty_visit_days(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<customer_id:string,order_date:date>"], schemas


def test_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.pricing_revenue_fixed(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
