"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def salted_left_join(rows: DataFrame, table: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """Left join of ``rows`` with a ``table`` that has one row per ``key``.

    Rows of one key are spread over ``SALTS`` parts by a hash of ``spread_by``,
    and ``table`` is repeated for each part, so no task gets all rows of a
    common key.
    """
    salt = F.pmod(F.xxhash64(*spread_by), F.lit(SALTS)).cast("int")
    copies = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", salt).join(copies, [key, "salt"], "left").drop("salt")
