"""The stored star schema: facts against reference SQL, whole dimensions, and keys that always find their row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tableside import jobs
from tableside.plans import star_schema

from .oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facts_match_reference_sql_and_join_to_every_dimension(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    facts = jobs.delivery_star_schema(spark, data_dir)
    assert_same_rows(facts, data_dir, star_schema.FACTS_SQL)
    dimensions = {name: spark.table(f"delivery_star.{name}") for name in star_schema.KEYS}
    for name, key in star_schema.KEYS.items():
        assert facts.join(dimensions[name], key).count() == facts.count()
    tables = jobs.Tables(spark, data_dir)
    assert dimensions["pizzas"].count() == tables.pizza_names.count() + 1
    assert dimensions["couriers"].count() == tables.runners.count() + 1
    first, last = facts.agg(F.min("order_date"), F.max("order_date")).first()
    assert dimensions["dates"].count() == (last - first).days + 1


def test_prices_add_up_to_the_receipts_and_reruns_give_the_same_keys(spark, odd):
    facts = jobs.delivery_star_schema(spark, odd)
    sums = {row.order_id: row.price for row in facts.groupBy("order_id").agg(F.sum("price").alias("price")).collect()}
    assert sums == {row.order_id: row.price for row in jobs.order_receipts(spark, odd).collect()}
    again = jobs.delivery_star_schema(spark, odd)
    assert again.exceptAll(facts).isEmpty() and facts.exceptAll(again).isEmpty()


def test_facts_without_a_dimension_row_are_not_published(spark, odd):
    facts = jobs.delivery_star_schema(spark, odd)
    tables = {name: spark.table(f"delivery_star.{name}") for name in star_schema.KEYS} | {"facts": facts}
    lost = tables | {"couriers": tables["couriers"].filter("courier_key > 0")}
    twice = tables | {"pizzas": tables["pizzas"].union(tables["pizzas"])}
    store = jobs._store(spark, "delivery_star")
    before = store.parts("facts")
    for wrong in (lost, twice):
        with pytest.raises(ValueError, match="exactly one row"):
            store.write_together(wrong, star_schema.check_keys)
    assert store.parts("facts") == before


def test_no_orders_give_empty_facts_and_dates(spark, odd):
    cleaned = jobs.Tables(spark, odd).cleaned
    tables = star_schema.star_schema(cleaned.order_lines.limit(0), cleaned.runs, jobs.Tables(spark, odd).pizza_names,
                                     jobs.Tables(spark, odd).runners.limit(0), 4)
    star_schema.check_keys(tables)
    assert {name: rows.count() for name, rows in tables.items() if name != "pizzas"} == {
        "facts": 0, "couriers": 1, "customers": 0, "dates": 0}
