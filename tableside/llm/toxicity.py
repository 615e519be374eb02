"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds the words that labelled toxic documents use far more often
than clean ones. A document is searched for its terms, also misspelt by one
letter unless that spelling is a word of clean documents, and every hit is judged by the words around it: a term inside quotation
marks or after a reporting word is likely quoted, one among further hits is
likely abuse. A logistic model turns the sums into a probability. It is fitted
on documents that the lexicon was not learned from.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.llm.lexicon import FuzzyLexicon
from tableside.session import work_dir

WORD = re.compile(r"[^\W\d_]+")
QUOTES = re.compile("[\"“”„«»]")
# Words that announce a quotation, in the languages of the corpus.
REPORTING = frozenset(
    "said says wrote called quoted quote dijo escribió llamó añadió dit écrit appelé sagte schrieb nannte".split())
WINDOW_CHARS = 60
KNOWN_WORDS = 200_000
# Least log-odds of a term, and what a misspelling takes off: only strong terms count when misspelt.
LEAST_WEIGHT = math.log(20)
FEATURES = 4
TOXIC_AT = 0.7
# Models for corpora without toxic labels, and with too few to fit weights.
NO_TERMS = [-30.0, *[0.0] * FEATURES]
FEW_LABELS = [-4.0, 3.0, 0.0, 0.0, 0.0]


class ToxicityModel(NamedTuple):
    """Weight of every lexicon term, clean words that resemble one, and the logistic model's intercept and weights."""

    terms: dict[str, float]
    clean: list[str]
    weights: list[float]


def words_of(text: str | None) -> list[str]:
    """Lower-case words, made of letters only."""
    return WORD.findall((text or "").lower())


class HitScorer:
    """Sums the lexicon hits of texts, by spelling and context."""

    def __init__(self, terms: dict[str, float], clean: list[str]):
        self.terms = terms
        self.clean = frozenset(clean)
        self.lexicon = FuzzyLexicon(terms)
        self.known: set[str] = set()
        self.hits: dict[str, tuple[str, int]] = {}

    def features(self, text: str | None) -> list[float]:
        """Logarithms of the summed weights of abusive, quoted and clustered hits, and of the vocabulary."""
        words = set(words_of(text))
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        sums = [0.0, 0.0, 0.0, float(len(words))]
        new = words - self.known
        self.known |= new
        self.hits.update((word, found) for word in new - self.clean if (found := self.lexicon.find(word)))
        words &= self.hits.keys()
        last = -WINDOW_CHARS
        text = text.lower() if words else ""  # can be longer than the text as written, so all positions refer to it
        for match in WORD.finditer(text):
            if match[0] in words:
                term, distance = self.hits[match[0]]
                weight = self.terms[term] - distance * LEAST_WEIGHT
                quoted = self._is_quoted(text, match.start(), match.end())
                sums[quoted] += weight
                sums[2] += weight * (not quoted and match.start() - last < WINDOW_CHARS)
                last = match.end()
        return np.log1p(sums).tolist()

    @staticmethod
    def _is_quoted(text: str, start: int, end: int) -> bool:
        before, after = text[max(0, start - WINDOW_CHARS):start], text[end:end + WINDOW_CHARS]
        opened = len(QUOTES.findall(before)) % 2 == 1 and QUOTES.search(after) is not None
        return opened or any(word in REPORTING for word in words_of(before)[-3:])


def hit_features(docs: DataFrame, terms: dict[str, float], clean: list[str], text: str = "text") -> DataFrame:
    """All columns of ``docs`` with the array ``hit_features`` for their ``text``."""

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = HitScorer(terms, clean)
        for texts in batches:
            yield pd.Series([scorer.features(text) for text in texts], dtype=object)

    return docs.withColumn("hit_features", features(text))


def learn_terms(docs: DataFrame, least_share: float = 0.01) -> tuple[dict[str, float], list[str]]:
    """Log-odds of words that mark toxic documents, and clean words one edit away from them.

    ``docs`` has ``text`` and ``toxic``. A term stands in at least three toxic
    documents and in ``least_share`` of them, and its share of toxic documents
    is at least 20 times its share of clean ones.
    """

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(words_of(text))) for text in texts], dtype=object)

    toxic, clean = docs.agg(*(F.count_if(F.col("toxic") == value) for value in (1, 0))).first()
    if not toxic:
        return {}, []
    words = (docs.select("toxic", F.explode(distinct_words("text")).alias("word")).groupBy("word")
             .agg(F.count_if(F.col("toxic") == 1).alias("toxic_docs"),
                  F.count_if(F.col("toxic") == 0).alias("clean_docs")).checkpoint())
    rate = F.log((F.col("toxic_docs") / toxic) / ((F.col("clean_docs") + 0.5) / (clean + 1)))
    terms = {row["word"]: row["weight"] for row in
             words.where(F.col("toxic_docs") >= max(3, least_share * toxic))
             .select("word", rate.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT).collect()}

    @F.pandas_udf("boolean")
    def resembles_term(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = FuzzyLexicon(terms)
        for batch in batches:
            yield pd.Series([lexicon.find(word) is not None for word in batch], dtype=bool)

    near = words.where("clean_docs > 0").where(resembles_term("word")).select("word").collect()
    return terms, sorted(row["word"] for row in near if row["word"] not in terms)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1) -> list[float]:
    """Intercept and weights of a ridge-penalised logistic regression, by Newton's method."""
    rows = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(rows.shape[1])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 30_000) -> ToxicityModel:
    """Learn lexicon and weights from labelled documents.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    their id: half for the lexicon, half for the weights. Labels other than 0
    and 1 are ignored, and a document labelled twice counts as toxic if one
    label says so. Without any toxic document every score is 0.
    """
    work_dir(docs.sparkSession)
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .withColumn("draw", F.xxhash64("doc_id")).orderBy("draw", "doc_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "draw").checkpoint()
    terms, clean = learn_terms(sample.where("draw % 2 = 0"))
    if not terms:
        return ToxicityModel({}, [], NO_TERMS)
    rows = hit_features(sample.where("draw % 2 <> 0"), terms, clean).select("hit_features", "toxic").toPandas()
    if rows["toxic"].nunique() < 2:
        return ToxicityModel(terms, clean, FEW_LABELS)
    weights = fit_logistic(np.stack(rows["hit_features"]), rows["toxic"].to_numpy(float))
    return ToxicityModel(terms, clean, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC_AT``).

    Every whole text is read; null and empty texts score like a text without
    hits. Columns of these two names are replaced.
    """
    total = sum((F.get("hit_features", F.lit(i)) * weight for i, weight in enumerate(model.weights[1:])),
                F.lit(model.weights[0]))
    packed = docs.drop("score", "predicted").select(F.struct("*").alias("doc"))
    scored = hit_features(packed, model.terms, model.clean, "doc.text").select("doc", (1 / (1 + F.exp(-total))).alias("score"))
    return scored.select("doc.*", "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))


def fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def train_on_open_folds(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Model from the labels of all documents but those of the held-out third."""
    return train_toxicity(docs, labels.where(fold(3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table; a third of its ids is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_on_open_folds(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
