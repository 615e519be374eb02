"""Typed loads of the raw tables into stored namespaces.

A load reads each raw table, applies its declared types with ANSI casts (a
value that does not fit fails the load instead of being dropped) and stores
it as a new version, replacing the earlier load atomically. Rerunning a
load stores the same rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.sources.store import TableStore
from tableside.sources.tables import DELIVERY_TABLES, LOYALTY_TABLES, read_table


def load_tables(spark: SparkSession, data_dir: str, names, store: TableStore) -> dict[str, DataFrame]:
    """Store each named raw table with its declared types; return the stored frames."""
    return {name: store.write(name, read_table(spark, data_dir, name)) for name in names}


def loyalty_ingest(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Load purchases, menu and members; return the stored purchases."""
    return load_tables(spark, data_dir, LOYALTY_TABLES, store)["purchases"]


def delivery_ingest(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Load the seven delivery tables; return one row count per stored table."""
    stored = load_tables(spark, data_dir, DELIVERY_TABLES, store)
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def ratings_table(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Store customer ratings with their declared schema; return the stored rows."""
    return load_tables(spark, data_dir, ["customer_ratings"], store)["customer_ratings"]
