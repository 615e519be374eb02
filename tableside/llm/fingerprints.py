"""Document fingerprints that add up: a multiset hash over paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each of the 64 lanes modulo 2**32. Hence the
order of paragraphs doesn't matter, and a paragraph is inserted or deleted by
adding or subtracting its vector, without reading the rest of the document.

A paragraph's vector is itself a sum: of one vector of +1 and -1 per pair of
neighbouring words, and one for the paragraph as a whole. The squared length of
the difference of two such sums estimates how many of these pieces the two
documents don't share, which gives their likeness.

All work is done by Spark's own expressions, in one stage after one shuffle of
the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableside.operators.relational import long_array, rank_among

LANES = 64
MODULUS = 1 << 32
RANGES_PER_PARTITION = 4
LOWEST_ID = -(1 << 63)


def multiset_lanes(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Fingerprint lanes (array of 64 integers) for the texts of each key, as ``lanes``.

    Paragraphs are separated by line feeds. Texts under one key add up, so
    chunks of one document may stand in several rows.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(text, "\n")).alias("paragraph"))
    words = F.concat(F.split("paragraph", " "), F.array("paragraph"))
    pieces = (paragraphs.select(*keys, words.alias("words"))
              .select(*keys, F.explode(F.arrays_zip("words", F.expr("slice(words, 2, size(words))").alias("next")))
                      .alias("pair"))
              .select(*keys, F.xxhash64("pair.words", "pair.next").alias("hash")))
    # One sum counts two of the 64 hash bits, in its lower and upper 32 bits.
    half = LANES // 2
    sums = [F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND((1 << half) + 1)).alias(f"s{bit}")
            for bit in range(half)]
    counted = pieces.groupBy(*keys).agg(F.count("*").alias("n"), *sums)
    ones = [F.col(f"s{bit}").bitwiseAND((1 << half) - 1) for bit in range(half)]
    ones += [F.shiftrightunsigned(f"s{bit}", half) for bit in range(half)]
    return counted.select(*keys, F.transform(
        F.array(*ones), lambda count: F.pmod(2 * count - F.col("n"), F.lit(MODULUS))).alias("lanes"))


def add_lanes(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both documents together."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(MODULUS)))


def subtract_lanes(a: Column, b: Column) -> Column:
    """Fingerprint of ``a`` once the paragraphs of ``b`` are deleted from it."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def lanes_text(lanes: Column) -> Column:
    """Lanes as text, eight hex digits each."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of pieces that two documents have in common, 0 to 1."""
    def energy(lanes: Column) -> Column:
        signed = F.transform(lanes, lambda x: F.when(x >= MODULUS // 2, x - MODULUS).otherwise(x).cast("double"))
        return F.aggregate(signed, F.lit(0.0), lambda total, x: total + x * x)
    both = energy(a) + energy(b)
    shared = 1 - energy(subtract_lanes(a, b)) / both
    return F.when(both == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), shared)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """Documents in ranges of ``doc_id``, each with the text of the next lower id.

    After the lowest id comes the highest. Rows are cut into ranges at
    ``doc_id`` values of the table, and the first row of each range is copied
    to the end of the range before it, so no range needs another one. Returns
    ``range``, ``place`` (order within the range), ``copied``, ``doc_id``,
    ``text`` and ``next_text``.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("id"))
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [step / ranges for step in range(1, ranges)]
    found = rows.agg(F.percentile_approx("id", steps, 10 * ranges), F.max("id")).first()
    cuts = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])})
    last = len(cuts) - 1
    own = F.struct(F.col("rank").alias("range"), F.lit(0).alias("copied"))
    copy = F.struct(F.when(F.col("rank") == last, 0).otherwise(F.col("rank") + 1).alias("range"),
                    F.when(F.col("rank") == last, 2).otherwise(1).alias("copied"))
    is_first = F.get(long_array(cuts), "rank") == F.col("id")
    placed = (rows.withColumn("rank", rank_among(F.col("id"), cuts))
              .select("doc_id", "text", "id", F.explode(
                  F.when(is_first, F.array(own, copy)).otherwise(F.array(own))).alias("at"))
              .select("doc_id", "text", "id", "at.*"))
    order = Window.partitionBy("range").orderBy("copied", F.desc("id"), "text")
    return placed.select("range", F.row_number().over(order).alias("place"), (F.col("copied") > 0).alias("copied"),
                         "doc_id", "text", F.lead("text").over(order).alias("next_text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each.

    The edit replaces the last third of the characters by the first as many of
    the next document, in descending order of ``doc_id``. Returns one row per
    input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the fingerprint to the edited
    text's (``near_edited``) and to the next document's (``near_next``). Null
    texts count as empty, null ids come last, equal ids are ordered by text,
    and other columns are ignored.
    """
    edited = F.concat(F.expr("left(text, n_chars - third)"), F.expr("left(next_text, third)"))
    keys = ["range", "place", "copied", "doc_id", "n_chars", "edited_sha256", "version"]
    versions = (with_next_text(docs)
                .withColumn("n_chars", F.length("text"))
                .withColumn("third", F.floor(F.col("n_chars") / 3).cast("int"))
                .withColumn("edited", F.coalesce(edited, "text"))
                .withColumn("edited_sha256", F.sha2("edited", 256))
                .select(*keys[:-1], F.posexplode(F.array("text", "edited")).alias("version", "text")))
    order = Window.partitionBy("range").orderBy("place", "version")
    lanes = multiset_lanes(versions, keys).select(
        "*", F.lead("lanes", 1).over(order).alias("edited_lanes"), F.lead("lanes", 2).over(order).alias("next_lanes"))
    return lanes.where("version = 0 and not copied").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
        lanes_text(F.col("lanes")).alias("fingerprint"), lanes_text(F.col("edited_lanes")).alias("edited_fingerprint"),
        likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
        likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and edit likeness over the whole ``documents`` table."""
    return fingerprint_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
