"""Declared schemas of the raw tables and typed reads of them.

Raw tables live as ``<data_dir>/<name>.parquet``. Reads go through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan; the declared types are applied with ANSI casts, which fail loudly on a
value that does not fit instead of dropping it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column types of every raw table, in table order.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    # loyalty scheme
    "purchases": [("customer_id", "string"), ("order_date", "date"),
                  ("product_id", "bigint")],
    "menu": [("product_id", "bigint"), ("product_name", "string"),
             ("price", "int")],
    "members": [("customer_id", "string"), ("join_date", "date")],
    # pizza delivery
    "customer_orders": [("order_id", "bigint"), ("customer_id", "bigint"),
                        ("pizza_id", "bigint"), ("exclusions", "string"),
                        ("extras", "string"), ("order_time", "timestamp_ntz")],
    "runner_orders": [("order_id", "bigint"), ("runner_id", "bigint"),
                      ("pickup_time", "string"), ("distance", "string"),
                      ("duration", "string"), ("cancellation", "string")],
    "runners": [("runner_id", "bigint"), ("registration_date", "date")],
    "customer_ratings": [("order_id", "bigint"), ("rating", "int"),
                         ("comments", "string"),
                         ("rating_time", "timestamp_ntz")],
    "pizza_names": [("pizza_id", "bigint"), ("pizza_name", "string")],
    "pizza_recipes": [("pizza_id", "bigint"), ("toppings", "string")],
    "pizza_toppings": [("topping_id", "bigint"), ("topping_name", "string")],
}

LOYALTY_TABLES = ("purchases", "menu", "members")
DELIVERY_TABLES = ("customer_orders", "runner_orders", "runners",
                   "pizza_names", "pizza_recipes", "pizza_toppings",
                   "customer_ratings")


def ddl(name: str) -> str:
    """The declared schema of a raw table as a Spark DDL string."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])


def typed(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` with their declared types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared column types."""
    return typed(spark.read.parquet(table_path(data_dir, name)), name)


class Tables:
    """Lazy accessor for the raw tables of one data folder.

    Each attribute is a typed DataFrame; nothing is read until an action
    runs, and Catalyst prunes the columns a report does not use.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def dim(self, name: str) -> DataFrame:
        """A dimension table; the planner broadcasts it if its bytes allow."""
        return self.read(name)

    @cached_property
    def cleaned(self):
        """The cleaned delivery frames derived from these raw tables."""
        from tableside.plans.cleaning import Cleaned
        return Cleaned.from_raw(self)


class PinnedTables(Tables):
    """Tables whose files are listed once, so that all reports built from them read the same state."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.frames: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self.frames:
            self.frames[name] = super().read(name)
        return self.frames[name]
