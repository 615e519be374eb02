"""Ingredient reports against their reference SQL."""

from __future__ import annotations

import pytest

from tableside import jobs
from tableside.plans import ingredients

from .oracle import assert_same_rows

CASES = [
    (jobs.ingredients_standard, ingredients.STANDARD_SQL, True),
    (jobs.ingredients_top_extra, ingredients.TOP_EXTRA_SQL, False),
    (jobs.ingredients_top_exclusion, ingredients.TOP_EXCLUSION_SQL, False),
    (jobs.ingredients_order_label, ingredients.ORDER_LABEL_SQL, False),
    (jobs.ingredients_order_label_fixed, ingredients.ORDER_LABEL_FIXED_SQL, False),
    (jobs.ingredients_order_detail, ingredients.ORDER_DETAIL_SQL, False),
    (jobs.ingredients_order_detail_fixed, ingredients.ORDER_DETAIL_FIXED_SQL, False),
    (jobs.ingredients_usage, ingredients.USAGE_SQL, True),
    (jobs.ingredients_usage_fixed, ingredients.USAGE_FIXED_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_texts_of_lines_are_built_within_their_rows(spark):
    lines = spark.createDataFrame([(1, 1, 7, [2], [3, 3, 9]), (1, 2, 8, [], [])],
                                  "order_id long, line_no int, pizza_id long, exclusions array<long>, extras array<long>")
    recipes = spark.createDataFrame([(7, 1), (7, 2), (7, 3)], "pizza_id long, topping long")
    names = spark.createDataFrame([(7, "Round"), (8, "Bare")], "pizza_id long, pizza_name string")
    toppings = spark.createDataFrame([(1, "Olive"), (2, "Onion"), (3, "Feta")], "topping_id long, topping_name string")
    detail = ingredients.order_detail(lines, recipes, names, toppings)
    label = ingredients.order_label(lines, names, toppings)
    assert {r["order_detail"] for r in detail.collect()} == {"Round: 3xFeta, Olive", "Bare: "}
    assert {r["order_item"] for r in label.collect()} == {"Round - Exclude Onion - Extra Feta", "Bare"}
    for result in (detail, label):
        assert "Generate" not in result._jdf.queryExecution().optimizedPlan().toString()
