"""How quality filters interact: what each one removes after, before and without the others.

Every document becomes a 32-bit word with one bit for each subset of the five
filters, set if the document survives that subset. Positional popcounts of these
words (carry-save adders over whole batches) count the survivors of every
subset at once. All figures of all filter orders follow from those 32 counts, so
the filters run once, not once for each order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.session import work_dir

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: Word of surviving subsets by the set of filters that a document fails.
SURVIVAL = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed)
                     for failed in range(SUBSETS)], np.uint32)
GROUP = ["part", "good", "toxic"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails filters A to D.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of the
    characters are A to Z. D: has one of the characters ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return [F.size(words) < 50,
            100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
            text.rlike(r"[#$%&*|]")]


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and ``failed`` (one bit per filter) of each document.

    Filter E fails documents whose text a smaller ``doc_id`` has too. Null texts
    count as empty, null sources as an empty name. Rows without ``doc_id`` never
    fail E nor make others fail it; rows that repeat an id don't fail each other.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    bits = sum(failed.cast("int") * (1 << i) for i, failed in enumerate(text_failures(text)))
    path = f"{work_dir(spark)}/filter_audits/{uuid.uuid4().hex}"
    # Texts are read once; what follows needs these short rows only.
    docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), bits.alias("failed"),
                F.unhex(F.md5(text)).alias("digest")).write.parquet(path)
    rows = spark.read.parquet(path)
    firsts = (rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("first", F.lit(True)))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(firsts, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + repeated.cast("int") * (SUBSETS >> 1)).alias("failed"))


def positional_popcounts(words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """How many words of each group have each bit set.

    ``groups`` numbers the groups from 0, ascending. Carry-save adders turn three
    words of a group into one word of sums and one of carries, all bits at once,
    until each group has one word for each power of two.
    """
    n, weight = int(groups[-1]) + 1, 1
    counts = np.zeros((n, SUBSETS), np.int64)
    while len(words):
        carries, owners = [words[:0]], [groups[:0]]
        while (sizes := np.bincount(groups, minlength=n)).max() > 1:
            adders = -(-sizes // 3)
            padding = 3 * adders - sizes
            lanes = np.zeros(3 * adders.sum(), np.uint32)
            lanes[np.arange(len(words)) + (np.cumsum(padding) - padding)[groups]] = words
            first, second, third = lanes.reshape(-1, 3).T
            half = first ^ second
            words, groups = half ^ third, np.repeat(np.arange(n), adders)
            carries.append(first & second | half & third)
            owners.append(groups)
        counts[groups] += weight * (words[:, None] >> np.arange(SUBSETS, dtype=np.uint32) & 1)
        weight *= 2
        words, groups = np.concatenate(carries), np.concatenate(owners)
        order = np.argsort(groups, kind="stable")
        words, groups = words[order], groups[order]
    return counts


def _batch_survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        groups = batch.groupby(GROUP, sort=False).ngroup().to_numpy()
        order = np.argsort(groups, kind="stable")
        counts = positional_popcounts(SURVIVAL[batch["failed"].to_numpy()[order]], groups[order])
        names = batch[GROUP].drop_duplicates()
        yield (names.loc[names.index.repeat(SUBSETS)]
               .assign(subset=np.tile(np.arange(SUBSETS), len(names)), n=counts.ravel()))


def subset_survivors(failed: DataFrame) -> DataFrame:
    """Survivors of each subset of filters per part: ``survivors`` has ``kept``, ``good`` and ``toxic`` by subset."""
    counts = (failed.select(*GROUP, "failed")
              .mapInPandas(_batch_survivors, "part string, good boolean, toxic boolean, subset int, n long")
              .groupBy("part", "subset").agg(
                  F.sum("n").alias("kept"),
                  F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                  F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))
    return counts.groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("survivors"))


def _filter_set(letters: Column) -> Column:
    return sum(F.contains(letters, F.lit(name)).cast("int") * (1 << i) for i, name in enumerate(FILTERS))


def _shapley(survivors: Column, bit: Column) -> Column:
    """What a filter removes, summed over all orders: each set of filters before it stands for several orders."""
    orders = F.array(*[F.lit(factorial(n) * factorial(len(FILTERS) - 1 - n)) for n in range(len(FILTERS))])

    def removed(before: Column) -> Column:
        return F.get(survivors, before)["kept"] - F.get(survivors, before.bitwiseOR(bit))["kept"]

    return F.reduce(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), F.lit(0).cast("long"), lambda total, before: total + F.when(
        before.bitwiseAND(bit) == 0, F.get(orders, F.bit_count(before)) * removed(before)).otherwise(0))


def filter_order_report(survivors: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step, from the survivors of every subset."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    everything = SUBSETS - 1

    def left(subset: Column | int, of: str = "kept") -> Column:
        return F.get("survivors", subset if isinstance(subset, Column) else F.lit(subset))[of]

    before, after, bit = F.col("before"), F.col("after"), F.col("after") - F.col("before")
    removed = left(before) - left(after)
    # The order of filters doesn't change what a filter removes in all orders together.
    shapley = F.array(*[_shapley(F.col("survivors"), F.lit(1 << i)) for i in range(len(FILTERS))])
    return (survivors.withColumn("shapley", shapley)
            .select("*", F.explode(orders).alias("filter_order"))
            .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
            .withColumn("before", _filter_set(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
            .withColumn("after", _filter_set(F.substring("filter_order", F.lit(1), F.col("step"))))
            .select("part", "filter_order", "step", left(after).alias("kept"), removed.alias("removed"),
                    (left(0) - left(bit) - removed).alias("redundant"),
                    (left(F.lit(everything) - bit) - left(everything)).alias("unique_fails"),
                    (left(before, "good") - left(after, "good")).alias("good_lost"),
                    (left(before, "toxic") - left(after, "toxic")).alias("toxic_lost"),
                    F.get("shapley", F.log2(bit).cast("int")).alias("shapley")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of the five filters in each of their 120 orders, per source.

    ``labels`` marks good (``quality`` 1) and toxic (``toxic`` 1) documents; an id with
    several labels has a mark if one of them sets it. Returns one row per ``part``,
    ``filter_order`` and ``step``: documents ``kept`` after the step, ``removed`` in it,
    ``redundant`` (they fail its filter but were removed earlier), ``unique_fails``
    (they fail no other filter), ``good_lost``, ``toxic_lost``, and ``shapley``, the
    filter's removed documents in all orders together. No documents give no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failed_filters(docs).join(marks, "doc_id", "left")
    return filter_order_report(subset_survivors(
        marked.withColumns({mark: F.coalesce(mark, F.lit(False)) for mark in ("good", "toxic")})))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter audit of the whole ``documents`` table."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
