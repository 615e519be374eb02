"""Recency, frequency and spend segments of loyalty customers.

Each customer gets a 1-5 score for recency (days from their last visit to
the last date in the data), visit frequency (distinct visit days) and spend,
using quintile cut points estimated with ``percentile_approx``. The cut
points are one small row brought to the driver; scoring then runs as plain
column expressions. Named segments follow the usual RFM reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableside.plans.loyalty import K, keyed_purchases

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment name by (recency score, frequency score) rule, first match wins.
SEGMENT_RULES = [
    ("champions", (4, 5), (4, 5)),
    ("loyal", (3, 5), (3, 5)),
    ("new", (4, 5), (1, 2)),
    ("promising", (3, 3), (1, 2)),
    ("at_risk", (1, 2), (3, 5)),
    ("hibernating", (1, 2), (1, 2)),
]


def customer_rfm(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per customer key: days since last visit, visit days and spend."""
    rows = keyed_purchases(purchases).join(menu.select("product_id", "price"), "product_id", "left")
    per = rows.groupBy(K).agg(F.max("order_date").alias("last_visit"),
                              F.count_distinct("order_date").alias("visits"),
                              F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"))
    end = rows.agg(F.max("order_date")).first()[0]
    return per.withColumn("recency_days", F.datediff(F.lit(end), F.col("last_visit")))


def _score(col: str, cuts: list[float], higher_is_better: bool) -> Column:
    """1-5 score from quintile cut points."""
    value = F.col(col)
    expr = F.lit(5)
    for i, cut in reversed(list(enumerate(cuts))):
        expr = F.when(value <= F.lit(cut), F.lit(i + 1)).otherwise(expr)
    if not higher_is_better:
        expr = F.lit(6) - expr
    return F.when(value.isNull(), F.lit(None)).otherwise(expr).cast("int")


def customer_segments(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """One row per customer key with R, F and M scores and a segment name."""
    rfm = customer_rfm(purchases, menu)
    cuts = rfm.agg(*[F.percentile_approx(c, QUINTILES, 10_000).alias(c)
                     for c in ("recency_days", "visits", "spend")]).first()
    scored = rfm.select(
        F.col(K).alias("customer_id"), "recency_days", "visits", "spend",
        _score("recency_days", list(cuts["recency_days"] or []), higher_is_better=False)
        .alias("r_score"),
        _score("visits", list(cuts["visits"] or []), higher_is_better=True).alias("f_score"),
        _score("spend", list(cuts["spend"] or []), higher_is_better=True).alias("m_score"))
    segment = F.lit("needs_attention")
    for name, (r_lo, r_hi), (f_lo, f_hi) in reversed(SEGMENT_RULES):
        cond = F.col("r_score").between(r_lo, r_hi) & F.col("f_score").between(f_lo, f_hi)
        segment = F.when(cond, F.lit(name)).otherwise(segment)
    return scored.withColumn("segment", segment)
