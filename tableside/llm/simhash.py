"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A fingerprint has one bit for every position at which more than half of the
document's shingle hashes have a one. To find all fingerprints within two
bits, each is cut into two halves of 32 bits. Two bits fall either

* at most once into the upper half: the halves then agree once the right bit
  is deleted from both, so each fingerprint is indexed under its 32 variants
  with one deleted bit, or
* twice into the upper half: the lower halves are then equal, so one more key
  holds the lower half.

Fingerprints that share a key are compared exactly. Each link is accepted
under one of its keys only, so it appears once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.llm.components import connected_components
from tableside.session import work_dir

SEED = 42
BLOCK = 1 << 15
LAST_ID = (1 << 63) - 1


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a text; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words. A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], stops[:-1]))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], SEED) for i, j in zip(
        starts[:len(words) - width + 1].tolist(), (stops[width - 1:] - 1).tolist())])
    octets = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(octets[i:i + BLOCK], axis=1).sum(axis=0, dtype=np.int32)
               for i in range(0, len(octets), BLOCK))
    return int(np.packbits(2 * ones > len(octets)).view(">i8")[0])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Documents link when their fingerprints differ in two bits or fewer.
    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits)
    and ``component_id``, the smallest ``doc_id`` reachable over links. Null,
    empty and blank texts have fingerprint zero and link like any other. A
    null ``doc_id`` is kept but never names a group unless all of its
    documents lack one. Other columns are ignored.
    """
    return _grouped(docs, shingle_words).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Documents with the smallest ``doc_id`` of each near-duplicate group, with all their columns.

    Of rows with equal id and text one stays. Ids that are null come last.
    """
    place = F.coalesce("doc_id", F.lit(LAST_ID)).alias("place")
    kept = (_grouped(docs, shingle_words).groupBy("root").agg(F.min(F.struct(place, "version")).alias("first"))
            .select("first.*"))
    return (docs.select(F.struct("*").alias("row"), place, F.xxhash64("text").alias("version"))
            .join(kept.hint("merge"), ["place", "version"], "left_semi").dropDuplicates(["place", "version"]).select("row.*"))


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Every document's ``print``, ``version`` (a hash of its text), ``component_id`` and group, named by ``root``.

    Tables that grow with the documents are joined by sorting. Broadcasts would
    gather several of them in the driver at once.
    """
    work_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, shingle_words) for text in texts], dtype="int64")

    prints = docs.select("doc_id", F.xxhash64("text").alias("version"), fingerprint("text").alias("print")).checkpoint()
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_pairs(classes.select("print")))
    classes = classes.join(roots.withColumnRenamed("node", "print").hint("merge"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    firsts = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(firsts.hint("merge"), "root").select("print", "root", "component_id")
    return prints.join(named.hint("merge"), "print")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of distinct 64-bit values in ``print`` that differ in one or two bits.

    Spark takes the 33 keys of a value for one row when it estimates sizes, so
    the hint keeps it from sending all keys through the driver.
    """
    upper = F.shiftrightunsigned("print", 32)
    deleted = [F.lit(bit << 32).bitwiseOR(upper.bitwiseAND(~(1 << bit) & 0xFFFFFFFF)) for bit in range(32)]
    lower = F.lit(32 << 32).bitwiseOR(F.col("print").bitwiseAND(0xFFFFFFFF))
    keyed = prints.select("print", F.explode(F.array(*deleted, lower)).alias("key"))
    a, b = (keyed.select("key", F.col("print").alias(name)) for name in "ab")
    return a.join(b.hint("merge"), "key").where("""
        a < b and bit_count(a ^ b) <= 2
        and case bit_count(shiftrightunsigned(a ^ b, 32))
            when 0 then key >> 32 = 0
            when 1 then shiftrightunsigned(a ^ b, 32) = shiftleft(1L, cast(key >> 32 as int))
            else key >> 32 = 32 end""").select("a", "b")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table, three-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
