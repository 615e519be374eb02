"""Benchmark decontamination: which documents hold passages of test items.

Every ten consecutive words of a test item are a window. All windows are searched
at once in the Wu-Manber manner, with words in place of characters: a table of
word pairs says how far the search can move on without missing a window; where
it can't, the pairs at both ends of the window select the test strings, and
comparing all words confirms an occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.llm.joins import salted_left_join
from tableside.llm.word_pieces import word_pieces

WINDOW_WORDS = 10
#: Bytes of windows that are searched at once and sent to every executor.
BLOCK_BYTES = 32 << 20
#: Words that are searched with one row of cursors, and words of each cursor.
CHUNK_WORDS = 1 << 20
STRETCH = 256
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lower-cases A to Z and makes blanks of all other ASCII characters but letters and digits.
TO_WORDS = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode()))
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "n_words long, hits array<int>, items array<string>"


class WindowTable(NamedTuple):
    """Windows of one length as rows of word numbers, sorted by the key of their outer word pairs."""

    windows: np.ndarray
    keys: np.ndarray
    shifts: np.ndarray
    items: list[Sequence[str]]


class SearchTables(NamedTuple):
    """Numbers of all words in the windows (0 is any other word), and a table for each window length."""

    words: dict[bytes, int]
    tables: list[WindowTable]


def _pairs(numbers: np.ndarray, last: np.ndarray, block: int) -> np.ndarray:
    """Hash of the ``block`` words (one or two) that end at ``last``."""
    code = numbers[..., last].astype(np.uint64) + np.uint64(1)
    if block > 1:
        code += numbers[..., last - 1].astype(np.uint64) << np.uint64(32)
    return code * MIX


def _slots(pairs: np.ndarray, size: int) -> np.ndarray:
    return (pairs >> np.uint64(65 - size.bit_length())).astype(np.int64)


def _key(numbers: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    block = min(2, length)
    first = _pairs(numbers, last - length + block, block)
    return _pairs(numbers, last, block) ^ (first >> np.uint64(29)) * MIX


def window_table(windows: np.ndarray, items: list[Sequence[str]]) -> WindowTable:
    """Shift and key tables for equally long windows."""
    length = windows.shape[1]
    block = min(2, length)
    shifts = np.full(1 << max(12, (16 * windows.size).bit_length()), length - block + 1, np.int64)
    for last in range(block - 1, length):
        np.minimum.at(shifts, _slots(_pairs(windows, np.array(last), block), len(shifts)), length - 1 - last)
    keys = _key(windows, np.array(length - 1), length)
    order = np.argsort(keys, kind="stable")
    return WindowTable(windows[order], keys[order], shifts, [items[i] for i in order])


def read_windows(windows: Sequence[tuple[str, Sequence[str]]]) -> SearchTables:
    """Search tables for windows (words joined by blanks) with the ids of their items."""
    words: dict[bytes, int] = {}
    by_length: dict[int, list] = {}
    for text, items in windows:
        row = [words.setdefault(word, len(words) + 1) for word in text.encode().split()]
        by_length.setdefault(len(row), []).append((row, items))
    return SearchTables(words, [window_table(np.array([row for row, _ in found]), [items for _, items in found])
                             for found in by_length.values()])


def occurrences(numbers: np.ndarray, table: WindowTable) -> tuple[np.ndarray, np.ndarray]:
    """Last word and window of every occurrence in a sequence of word numbers.

    Many cursors run at once, each over ``STRETCH`` places where a window can end.
    """
    length = table.windows.shape[1]
    block = min(2, length)
    ends = np.arange(length - 1, len(numbers), STRETCH)
    stops, reached = np.minimum(ends + STRETCH, len(numbers)), [ends[:0]]
    while len(ends):
        shifts = table.shifts[_slots(_pairs(numbers, ends, block), len(table.shifts))]
        reached.append(ends[shifts == 0])
        ends = ends + np.maximum(shifts, 1)
        ends, stops = ends[ends < stops], stops[ends < stops]
    ends = np.concatenate(reached)
    keys = _key(numbers, ends, length)
    first = np.searchsorted(table.keys, keys)
    sizes = np.searchsorted(table.keys, keys, "right") - first
    ends = np.repeat(ends, sizes)
    candidates = np.arange(len(ends)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
    same = np.ones(len(ends), bool)
    for place in range(length):
        same &= numbers[ends - length + 1 + place] == table.windows[candidates, place]
    return ends[same], candidates[same]


def word_numbers(text: str | None, words: dict[bytes, int]) -> np.ndarray:
    """Number of each word of a text."""
    pieces = [np.fromiter(map(words.get, piece, repeat(0)), np.int64, len(piece))
              for piece in word_pieces((text or "").encode().translate(TO_WORDS))]
    return np.concatenate(pieces) if pieces else np.zeros(0, np.int64)


def search(texts: Sequence[np.ndarray], tests: SearchTables) -> list[tuple[int, np.ndarray, list[str]]]:
    """Number of words, places of hit words and sorted item ids for each text, given as word numbers."""
    # One word that no window has stands between texts, so no occurrence spans two of them.
    numbers = np.concatenate([part for text in texts for part in (text, np.zeros(1, np.int64))])
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    change, items = np.zeros(len(numbers) + 1, np.int64), [set() for _ in texts]
    for table in tests.tables:
        ends, windows = occurrences(numbers, table)
        np.add.at(change, ends - table.windows.shape[1] + 1, 1)
        np.add.at(change, ends + 1, -1)
        owners = np.searchsorted(starts, ends, "right") - 1
        for owner, window in set(zip(owners.tolist(), windows.tolist())):
            items[owner].update(table.items[window])
    hit = np.cumsum(change) > 0
    return [(len(text), np.flatnonzero(hit[start:start + len(text)]), sorted(found))
            for text, start, found in zip(texts, starts, items)]


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every distinct ``window`` of all items with the ids of its items; a shorter item is one window."""
    text = F.translate("text", UPPER, LOWER)
    words = F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    windows = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1)),
                          lambda first: F.array_join(F.slice("words", first, window_words), " "))
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words"))
            .where("size(words) > 0").select("item", F.explode(windows).alias("window"))
            .groupBy("window").agg(F.collect_set("item").alias("items")))


def find_test_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Occurrences of test items in whole texts.

    Words are runs of letters and digits, with A to Z in lower case, and of all
    characters beyond ASCII. Returns all columns with ``n_words``, ``hits`` (numbers
    of the words inside an occurrence, from 0) and ``items`` (sorted ids of the items
    found), in place of columns of these names. Null texts have no words, items
    without words are never found, and items without an id count as one with an
    empty id. Windows beyond ``block_bytes`` are searched in several blocks, each
    against all documents.
    """
    spark = docs.sparkSession
    windows = item_windows(items, window_words).withColumn(
        "bytes", F.octet_length("window") + F.reduce("items", F.lit(0), lambda total, item: total + F.octet_length(item)))
    blocks = 1 + (windows.agg(F.sum("bytes")).first()[0] or 0) // block_bytes
    windows = windows.withColumn("block", F.pmod(F.xxhash64("window"), F.lit(blocks)))
    docs = docs.drop("n_words", "hits", "items")
    found = [_search_block(spark, windows.where(F.col("block") == block)) for block in range(blocks)]
    if blocks == 1:
        return docs.select(F.struct("*").alias("doc"), found[0]("text").alias("found")).select("doc.*", "found.*")
    # Equal texts have equal occurrences, so blocks are put together by text.
    key = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    parts = [docs.select(key, search_block("text").alias("found")).select("digest", "found.*") for search_block in found]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    merged = merged.distinct().groupBy("digest").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    packed = docs.select(F.struct("*").alias("doc"), key)
    return salted_left_join(packed, merged, "digest", ["doc"]).select("doc.*", "n_words", "hits", "items")


def _search_block(spark: SparkSession, windows: DataFrame):
    tests = spark.sparkContext.broadcast(read_windows(windows.select("window", "items").collect()))

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        found, waiting, size = [], [], 0
        for text in texts:
            waiting.append(word_numbers(text, tests.value.words))
            size += len(waiting[-1])
            if size > CHUNK_WORDS:
                found += search(waiting, tests.value)
                waiting, size = [], 0
        found += search(waiting, tests.value) if waiting else []
        return pd.DataFrame(found, columns=["n_words", "hits", "items"])

    return find


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and items of the ``benchmark`` table found in each of the ``documents``."""
    found = find_test_items(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                            spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
