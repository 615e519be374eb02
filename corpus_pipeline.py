"""Prepare a document corpus for language-model training, from raw texts to token ids.

Every stage reads all documents that the one before it kept. Between stages the
documents are written as Parquet, so a failed stage can start again from there.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.llm import bpe, mixing, repeats, simhash, toxicity
from tableside.session import work_dir


def _packed(docs: DataFrame) -> DataFrame:
    """The columns that operators read, and all but the text once more, so that results don't replace columns of the same name."""
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", "source", "lang", F.struct(*others).alias("original"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the present text."""
    return rows.select(*(F.col("text" if name == "text" else f"original.`{name}`").alias(name) for name in docs.columns))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are predicted to be toxic; null and empty texts stay."""
    model = toxicity.train_on_open_folds(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _unpacked(toxicity.score_toxicity(_packed(docs), model).where("predicted = 0"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; null, empty and blank texts are one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of the texts.

    A character of which only some bytes repeat is dropped, as are replacement
    characters in texts that were cut. Documents stay even if nothing is left
    of their text.
    """
    cut = repeats.remove_repeats(_packed(docs))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, whole).otherwise(F.col("text"))
    return _unpacked(cut.withColumn("text", text), docs).withColumn("n_chars", F.length("text").cast("long"))


def sample_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample or repeat documents so that sources, languages and topics meet their target weights."""
    return _unpacked(mixing.repeat_by_weight(mixing.sample_mixture(_packed(docs))), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: ``token_ids`` (four little-endian bytes each), ``n_tokens``, and whether they decode exactly."""
    tokens = bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return tokens.select("doc_id", "lang", "source", "token_ids",
                         (F.length("token_ids") / 4).cast("long").alias("n_tokens"), exact.alias("decodes_exactly"))


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", sample_to_targets),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    folder = f"{work_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
