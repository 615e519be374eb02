"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary; only their probabilities are
learned, one set per language. A word may be cut into pieces in many ways. The
forward algorithm adds up the probability of all of them, so no single
segmentation has to be right, and expectation maximisation learns the
probabilities from the same sums. A text's evidence is the sum over its words.

Words are scored in batches: one array step handles one (position, piece length)
pair for all words and languages.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG = logging.getLogger(__name__)
VOCABULARY = "piece_bpe_32k.model"
LETTERS = regex.compile(r"\p{L}+")
WORD_START = "▁"
LONGEST_WORD = 20  # longer runs of letters are cut here; all parts count
LONGEST_PIECE = 12
#: Learning ends once no language moves more than this share of its probability between pieces.
LEAST_CHANGE = 0.005
ROUNDS = 100
SMOOTHING = 0.1
KNOWN_WORDS = 500_000
BATCH = 8_192
TEXTS = 1_000
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """Pieces with their row, and per row and language a probability; row 0 is no piece, row 1 an unknown letter."""

    pieces: dict[str, int]
    languages: list[str]
    chances: np.ndarray
    priors: np.ndarray


def load_pieces(model_path: str) -> dict[str, int]:
    """Lower-case pieces of letters in a vocabulary file, numbered from 2, and 0 for each mere beginning of one."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    names = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    usable = [name for name in names if len(name) <= LONGEST_PIECE and name == name.lower()
              and LETTERS.fullmatch(name.removeprefix(WORD_START) or "a")]
    return {name[:i]: 0 for name in usable for i in range(1, len(name))} | {
        name: row for row, name in enumerate(usable, 2)}


def words_of(text: str | None) -> list[str]:
    """Lower-case runs of letters, cut to at most ``LONGEST_WORD`` letters."""
    words = LETTERS.findall((text or "").lower())
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [word[i:i + LONGEST_WORD] for word in words for i in range(0, len(word), LONGEST_WORD)]


def lattice(words: Sequence[str], pieces: dict[str, int]) -> np.ndarray:
    """Row of the piece that ends at each position, by length: (word, end, length), 0 where there is none."""
    ends, lengths = max(map(len, words), default=0) + 2, LONGEST_PIECE + 1
    rows, find, spots, found = np.zeros(len(words) * ends * lengths, np.uint16), pieces.get, [], []
    for number, word in enumerate(words):
        marked, origin = WORD_START + word, number * ends * lengths
        for start in range(len(marked)):
            spot = origin + start * lengths
            spots.append(spot + lengths + 1)
            found.append(find(marked[start]) or 1)
            for length in range(2, min(LONGEST_PIECE, len(marked) - start) + 1):
                row = find(marked[start:start + length])
                if row is None:  # no piece begins like this
                    break
                if row:
                    spots.append(spot + length * (lengths + 1))
                    found.append(row)
    rows[spots] = found
    return rows.reshape(len(words), ends, lengths)


def forward(rows: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Probability of every prefix over all of its segmentations: (end, word, language)."""
    sums = np.zeros((rows.shape[1], rows.shape[0], chances.shape[1]))
    sums[0] = 1
    for end in range(1, rows.shape[1]):
        for length in range(1, min(end, LONGEST_PIECE) + 1):
            if rows[:, end, length].any():
                sums[end] += sums[end - length] * chances[rows[:, end, length]]
    return sums


def expected_counts(rows: np.ndarray, lengths: np.ndarray, counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``counts`` times (word, language)."""
    before = forward(rows, chances)
    every = np.arange(len(rows))
    after = np.zeros_like(before)
    after[lengths, every] = counts / before[lengths, every]
    expected = np.zeros_like(chances)
    for end in range(rows.shape[1] - 1, 0, -1):
        for length in range(1, min(end, LONGEST_PIECE) + 1):
            used = rows[:, end, length]
            if used.any():
                passed = chances[used] * after[end]
                after[end - length] += passed
                gain = passed * before[end - length]
                for column in range(chances.shape[1]):
                    expected[:, column] += np.bincount(used, gain[:, column], len(chances))
    return expected


def fit_language_model(counts: pd.DataFrame, priors: dict[str, float], pieces: dict[str, int]) -> LanguageModel:
    """Learn piece probabilities from ``lang``, ``word`` and ``n``, by expectation maximisation.

    Ends once the probabilities hardly change, and logs if that takes over ``ROUNDS`` rounds.
    """
    languages = sorted(priors)
    table = counts.pivot_table("n", "word", "lang", "sum", fill_value=0).reindex(columns=languages, fill_value=0)
    rows = lattice(list(table.index), pieces)
    lengths = np.array([len(word) + 1 for word in table.index], int)
    seen = table.to_numpy(float)
    chances = np.full((max(pieces.values(), default=1) + 1, len(languages)), 1 / (len(pieces) + 1))
    for _ in range(ROUNDS):
        before = chances
        chances[0] = 0
        parts = (slice(i, i + BATCH) for i in range(0, len(rows), BATCH))
        chances = sum((expected_counts(rows[part], lengths[part], seen[part], chances) for part in parts),
                      np.full_like(chances, SMOOTHING))
        chances[0] = 0
        chances /= chances.sum(axis=0)
        if np.abs(chances - before).sum(axis=0).max(initial=0) <= 2 * LEAST_CHANGE:
            break
    else:
        LOG.warning("Piece probabilities still change after %s rounds", ROUNDS)
    return LanguageModel(pieces, languages, chances, np.log([priors[language] for language in languages]))


class LanguageScorer:
    """Scores texts in batches and remembers words it has scored."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """Likeliest language of each text and its posterior probability."""
        texts = [words_of(text) for text in texts]
        if len(self.places) > KNOWN_WORDS:
            self.places, self.scores = {}, self.scores[:0]
        new = sorted({word for words in texts for word in words} - self.places.keys(), key=len)
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        parts = [self.scores]
        for i in range(0, len(new), BATCH):
            part = new[i:i + BATCH]
            sums = forward(lattice(part, self.model.pieces), self.model.chances)
            parts.append(np.log(sums[[len(word) + 1 for word in part], np.arange(len(part))]))
        self.scores = np.concatenate(parts)
        names, chances = [], []
        for words in texts:
            if not words:
                names.append(UNDETERMINED)
                chances.append(0.0)
                continue
            total = self.scores[[self.places[word] for word in words]].sum(axis=0) + self.model.priors
            best = int(total.argmax())
            names.append(self.model.languages[best])
            chances.append(float(1 / np.exp(total - total[best]).sum()))
        return names, chances


def sample_per_language(docs: DataFrame, rows_per_language: int) -> tuple[DataFrame, dict[str, int]]:
    """At most ``rows_per_language`` documents of every ``lang``, by a hash of their id, and the size of each language.

    A share by hash leaves about twice the rows wanted, so that no task has to
    order a whole language.
    """
    known = docs.where("lang is not null and doc_id is not null")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return known.limit(0), sizes
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    bounds = known.sparkSession.createDataFrame(
        [(lang, int(min(1, 2 * rows_per_language / size) * (1 << 40))) for lang, size in sizes.items()], "lang string, bound long")
    likely = known.join(F.broadcast(bounds), "lang").withColumn("draw", draw).where("draw < bound")
    order = Window.partitionBy("lang").orderBy("draw", "doc_id", "text")
    return likely.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language), sizes


def train_language_model(docs: DataFrame, pieces: dict[str, int], rows_per_language: int = 500) -> LanguageModel:
    """Fit on at most ``rows_per_language`` documents of every language, however rare it is.

    Only words and counts of these documents reach the driver. How common each
    language is counts over all documents.
    """
    sample, sizes = sample_per_language(docs.select("doc_id", "lang", "text"), rows_per_language)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{LONGEST_WORD}}}"), F.lit(0)))
    counts = sample.select("lang", word.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")).toPandas()
    return fit_language_model(counts, {lang: n / sum(sizes.values()) for lang, n in sizes.items()}, pieces)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``, its posterior probability.

    Every whole text is read. Texts without a letter, null ones included, get
    ``und`` and score 0, as do all texts if the model knows no language.
    Columns of these two names are replaced.
    """
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit(UNDETERMINED)).withColumn("score", F.lit(0.0))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(model)
        for texts in batches:
            parts = [scorer.predict(texts[i:i + TEXTS]) for i in range(0, len(texts), TEXTS)]
            yield pd.DataFrame({"lang_pred": [name for names, _ in parts for name in names],
                                "score": [chance for _, chances in parts for chance in chances]})

    found = docs.withColumn("predicted_language", predict("text"))
    return found.withColumn("lang_pred", F.col("predicted_language.lang_pred")).withColumn(
        "score", F.col("predicted_language.score")).drop("predicted_language")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from training.

    ``tokenizer_dir`` holds the piece vocabulary and defaults to the
    environment's ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    pieces = load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
    model = train_language_model(docs.where(~held_out), pieces)
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
