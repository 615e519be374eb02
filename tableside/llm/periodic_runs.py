"""Periodic stretches of text: words that repeat with a period three times or more.

Templates, loops of a broken crawler and degenerate model output repeat a short
passage over and over. Every such run holds a block of words that recurs whole, one
period later. Texts are cut into blocks at dyadic scales, and a convolution of
each block with the words after it gives the sum of squared differences at every
distance. The sums are exact (number-theoretic transform); where one is zero, the
block recurs, and the run is extended from there in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableside.llm.word_pieces import word_pieces

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Prime with roots of unity for all transforms of up to 2**23 places, and one of its generators.
PRIME, GENERATOR = 119 * 2**23 + 1, 3
#: Places that are transformed at once, and words of short texts that are searched together.
TRANSFORM_PLACES = 1 << 20
CHUNK_WORDS = 1 << 18
FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


@lru_cache(maxsize=None)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.int64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    shape, size = rows.shape, rows.shape[1]
    while size > 1:
        pairs = rows.reshape(-1, 2, size // 2)
        low, high = pairs[:, 0], pairs[:, 1]
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME * _roots(size, False) % PRIME], axis=1)
        size //= 2
    return rows.reshape(shape)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """Inverse of ``transform``."""
    shape, size = rows.shape, 2
    while size <= shape[1]:
        pairs = rows.reshape(-1, 2, size // 2)
        low, high = pairs[:, 0], pairs[:, 1] * _roots(size, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low - high) % PRIME], axis=1)
        size *= 2
    return rows.reshape(shape) * pow(shape[1], -1, PRIME) % PRIME


def squared_differences(blocks: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo ``PRIME``, of each block and its following words at every distance.

    ``following`` has three block lengths from the start of the block on; distances run from 0 to twice that length.
    """
    size = blocks.shape[1]
    padded = np.zeros((2, len(blocks), 4 * size), np.int64)
    padded[0, :, :size], padded[1, :, :3 * size] = blocks[:, ::-1], following
    first, second = (transform(part) for part in padded)
    products = transform_back(first * second % PRIME)[:, size - 1:3 * size]
    squares = np.zeros((len(blocks), 3 * size + 1), np.int64)
    np.cumsum(following * following % PRIME, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (own + squares[:, size:] - squares[:, :-size] - 2 * products) % PRIME


def next_distances(numbers: np.ndarray) -> np.ndarray:
    """Distance from each word to its next occurrence; the length of the text if there is none."""
    order = np.argsort(numbers, kind="stable")
    distances = np.full(len(numbers), len(numbers))
    same = numbers[order[1:]] == numbers[order[:-1]]
    distances[order[:-1][same]] = np.diff(order)[same]
    return distances


def block_recurrences(numbers: np.ndarray, size: int, next_: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of blocks of ``size`` words, and distances under ``2 * size`` at which they recur.

    A block can only recur if each of its words does, so others aren't transformed.
    """
    whole = len(numbers) // size
    starts = np.flatnonzero(next_[:whole * size].reshape(-1, size).max(axis=1) < 2 * size) * size
    # A number that no word has follows the text.
    padded = np.concatenate([numbers, np.full(3 * size, numbers.max() + 1)])
    step = max(1, TRANSFORM_PLACES // (4 * size))
    for first in range(0, len(starts), step):
        part = starts[first:first + step]
        following = padded[part[:, None] + np.arange(3 * size)]
        rows, distances = np.nonzero(squared_differences(following[:, :size], following)[:, 1:2 * size] == 0)
        yield part[rows], distances + 1


def agreement(numbers: np.ndarray, place: int, distance: int, step: int) -> int:
    """How many words from ``place`` on (backwards if ``step`` is -1) equal the word ``distance`` later."""
    length, size = 0, 64
    while True:
        start = place + step * length
        room = min(size, len(numbers) - distance - start if step > 0 else start + 1)
        if room <= 0:
            return length
        part = slice(start, start + room) if step > 0 else slice(start - room + 1, start + 1)
        differ = numbers[part] != numbers[part.start + distance:part.stop + distance]
        if differ.any():
            return length + int(np.argmax(differ[::step]))
        length, size = length + room, 2 * size


def periodic_runs(numbers: np.ndarray, longest: int, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and smallest ``period`` of every run in a sequence of word numbers, by start.

    Runs are as long as they can be, have ``least_words`` or more and three periods or
    more. ``longest`` bounds their length. At scale B, blocks of B words find all
    periods from B to 2B: a run has room for an aligned block and its recurrence.
    """
    runs: dict[tuple[int, int], int] = {}
    next_ = next_distances(numbers)
    # End and period of the stretch known at each place that reaches furthest.
    reach, known = np.zeros(len(numbers), np.int64), np.ones(len(numbers), np.int64)
    size = 1 << (least_words // LEAST_PERIODS).bit_length() - 1
    smallest = 1
    while smallest * LEAST_PERIODS <= longest:
        for places, distances in block_recurrences(numbers, size, next_):
            for distance in np.unique(distances[distances >= smallest]):
                seeds = places[distances == distance]
                # Inside a known stretch, a multiple of its period tells nothing new.
                seeds = seeds[(reach[seeds] < seeds + distance + size) | (distance % known[seeds] > 0)]
                at = 0
                while at < len(seeds):
                    start = int(seeds[at]) - agreement(numbers, int(seeds[at]) - 1, int(distance), -1)
                    end = int(seeds[at] + agreement(numbers, int(seeds[at]), int(distance), 1) + distance)
                    if end - start >= max(least_words, LEAST_PERIODS * distance):
                        runs.setdefault((start, end), int(distance))
                    inner = np.flatnonzero(reach[start:end] < end) + start
                    reach[inner], known[inner] = end, distance
                    at = max(at + 1, int(np.searchsorted(seeds, end - distance - size, "right")))
        size, smallest = 2 * size, 2 * size
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def collapse(words: Sequence[bytes], runs: Sequence[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that repeat the first period of a run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def search(texts: Sequence[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Runs and collapsed text of each list of words."""
    fresh, seen = count(), {}
    parts = []
    for words in texts:
        numbers = np.fromiter(map(seen.setdefault, words, fresh), np.int64, len(words))
        parts += [numbers, np.array([next(fresh)])]  # no run passes the end of a text
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    found: list[list] = [[] for _ in texts]
    for start, length, period in periodic_runs(np.concatenate(parts), max(map(len, texts))):
        owner = int(np.searchsorted(starts, start, "right")) - 1
        found[owner].append((start - int(starts[owner]), length, period))
    return [(runs, collapse(words, runs).decode()) for words, runs in zip(texts, found)]


def _find(texts: pd.Series) -> pd.DataFrame:
    found, waiting, size = [], [], 0
    for text in texts:
        waiting.append([word for piece in word_pieces((text or "").encode()) for word in piece])
        size += len(waiting[-1])
        if size > CHUNK_WORDS:
            found += search(waiting)
            waiting, size = [], 0
    found += search(waiting) if waiting else []
    runs = [[{"start": start, "length": length, "period": period} for start, length, period in runs] for runs, _ in found]
    return pd.DataFrame({"runs": runs, "collapsed": [text for _, text in found]})


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of whole texts, and the texts with each run cut to its first period.

    Words stand between blanks (space, tab to carriage return) and are numbered from
    0. A run has at least 24 words and three periods, and ends where its neighbours
    break the period. Returns all columns with ``runs`` (by start, then period) and
    ``collapsed`` (the words left, joined by one blank), in place of columns of
    these names. Null texts have no words: no runs and an empty text.
    """
    find = F.pandas_udf(_find, FOUND)
    return (docs.drop("runs", "collapsed").select(F.struct("*").alias("doc"), find("text").alias("found"))
            .select("doc.*", "found.*"))


def summarise_runs(found: DataFrame) -> DataFrame:
    """``doc_id``, number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the smaller period.
    """
    no_run = F.lit(None).cast("struct<start: long, length: long, period: long>")
    most = F.reduce("runs", no_run, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
