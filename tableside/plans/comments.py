"""Words of customers' rating comments, to find what complaints have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableside.plans.upserts import RATINGS_SQL

LOW_RATING = 2


def distinct_words(text: Column) -> Column:
    """The lower-cased words of a text, each once: longest runs of letters and combining marks of any script."""
    words = F.transform(F.split(text, r"[^\p{L}\p{M}]+"), F.lower)
    return F.array_remove(F.array_distinct(words), "")


def comment_words(latest: DataFrame) -> DataFrame:
    """Ratings, low ratings and mean rating of the comments that contain each word.

    ``latest`` has one rating row per order. Ratings outside 1 to 5 are left out.
    """
    said = latest.filter("rating BETWEEN 1 AND 5 AND comments IS NOT NULL").select(
        "rating", F.explode(distinct_words(F.col("comments"))).alias("word"))
    return said.groupBy("word").agg(F.count(F.lit(1)).alias("ratings"),
                                    F.count_if(F.col("rating") <= LOW_RATING).alias("low_ratings"),
                                    F.avg("rating").alias("mean_rating"))


# Reference SQL (DuckDB dialect).
COMMENT_WORDS_SQL = rf"""
WITH said AS (
  SELECT rating, unnest(list_distinct(list_transform(
           regexp_split_to_array(comments, '[^\p{{L}}\p{{M}}]+'), lambda w: lower(w)))) AS word
  FROM ({RATINGS_SQL}) WHERE rating BETWEEN 1 AND 5)
SELECT word, count(*) AS ratings, count(*) FILTER (rating <= {LOW_RATING}) AS low_ratings, avg(rating) AS mean_rating
FROM said WHERE word <> '' GROUP BY word"""
