"""Periodic runs, test items in documents and the filter audit against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tableside.llm import decontamination, filter_audit, periodic_runs
from tableside.llm.word_pieces import word_pieces

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean".split()


def prose(seed: int, words: int, choices=WORDS) -> list[str]:
    return random.Random(seed).choices(choices, k=words)


# --- periodic runs ---------------------------------------------------------

def brute_runs(words):
    """Runs by definition: for each period, maximal stretches in which words one period apart agree."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for place in range(len(words) - period + 1):
            if place == len(words) - period or words[place] != words[place + period]:
                if place + period - start >= max(24, 3 * period) and place > start:
                    found.setdefault((start, place + period), period)
                start = place + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looped(seed: int) -> list[str]:
    """Random words with several repeated stretches, some of them nested or next to each other."""
    draw = random.Random(seed)
    words = []
    for _ in range(draw.randint(1, 6)):
        words += prose(draw.random(), draw.randint(0, 30), WORDS[:draw.choice([2, 4, 15])])
        period = prose(draw.random(), draw.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 40]), WORDS[:draw.choice([2, 15])])
        words += (period * 12)[:draw.randint(1, 12 * len(period))]
    return words


def test_runs_equal_those_found_by_definition():
    texts = [looped(seed) for seed in range(300)] + [[], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 700]
    found = periodic_runs.search([[word.encode() for word in words] for words in texts])
    for words, (runs, collapsed) in zip(texts, found):
        expected = brute_runs(words)
        assert runs == expected
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert collapsed == " ".join(word for i, word in enumerate(words) if i not in repeated)
    assert sum(len(runs) > 1 for runs, _ in found) > 30


def test_squared_differences_are_exact():
    numbers = np.random.default_rng(1).integers(0, 1000, (5, 48))
    sums = periodic_runs.squared_differences(numbers[:, :16], numbers)
    for distance in range(32):
        assert (sums[:, distance] == ((numbers[:, :16] - numbers[:, distance:distance + 16]) ** 2).sum(axis=1)).all()


def test_run_columns_of_odd_rows(spark):
    rows = [(1, "x y " * 20, "old"), (1, "x y " * 20, "old"), (2, None, None), (None, "", ""),
            (3, "\t a\nb\x0bc " * 9 + "é é", "old"), (4, " ".join(prose(4, 60_000)), "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumn("doc", F.lit("kept"))
    found = periodic_runs.find_periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "doc", "runs", "collapsed"]
    summary = [tuple(row) for row in periodic_runs.summarise_runs(found).collect()]
    empty = hashlib.sha256(b"").hexdigest()
    run = (1, 1, 0, 40, 2, 20_000, hashlib.sha256(b"0,40,2\n").hexdigest(), hashlib.sha256(b"x y").hexdigest())
    assert summary[:4] == [run, run, (2, 0, None, None, None, None, empty, empty), (None, 0, None, None, None, None, empty, empty)]
    assert summary[4][1:6] == (1, 0, 27, 3, 9000)
    assert summary[5][1] == 0 and summary[5][7] == hashlib.sha256(rows[5][1].encode()).hexdigest()
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def test_the_run_with_most_periods_is_the_first_of_equals(spark):
    runs = [(0, 30, 10), (40, 24, 8), (70, 35, 10), (110, 70, 20)]
    found = spark.createDataFrame([(1, runs, "")], "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    assert tuple(periodic_runs.summarise_runs(found).first())[2:6] == (70, 35, 10, 3500)


def test_word_pieces_are_all_words(monkeypatch):
    monkeypatch.setattr("tableside.llm.word_pieces.PIECE_BYTES", 5)
    data = b"  one two\nthree fourfivesix\t seven "
    assert [word for piece in word_pieces(data) for word in piece] == data.split()


# --- test items in documents -----------------------------------------------

def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_items(text, items, size=10):
    words, hits, found = item_words(text), set(), set()
    for item, item_text in items:
        parts = item_words(item_text)
        for first in range(max(1, len(parts) - size + 1) if parts else 0):
            window = parts[first:first + size]
            for place in range(len(words) - len(window) + 1):
                if words[place:place + len(window)] == window:
                    found.add(str(item))
                    hits |= set(range(place, place + len(window)))
    return len(words), sorted(hits), sorted(found)


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 900])
def test_items_equal_those_found_by_comparing_every_place(spark, block_bytes):
    items = [(i, " ".join(prose(i, 10 + i % 9))) for i in range(12)]
    items += [(20, "Éclair, été 7!"), (21, "ocean"), (22, None), (23, "--"), (3, "fjord grove"), (24, items[5][1].upper()), (24, "a b")]
    texts = [" ".join(prose(100 + i, 80)) for i in range(20)]
    texts += [f"{texts[i]} {items[i][1].replace(' ', ', ').title()} {texts[i]}" for i in range(12)]
    texts += [None, "", "...", "Éclair été\n7", "éclair été 77", "École", "OCEAN", items[2][1], items[2][1][:-1], texts[21],
              " ".join(prose(9, 50_000, WORDS[:14]))]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, hits string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_items(docs, tests, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [(row["n_words"], row["hits"], row["items"]) for row in found] == [brute_items(text, items) for text in texts]


def test_items_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(row) for row in decontamination.find_test_items(docs, items).collect()] == [(1, "one two", 2, [], [])] * 2
    assert decontamination.find_test_items(docs.limit(0), items).count() == 0


def test_cursors_find_every_occurrence_among_few_words():
    draw = np.random.default_rng(5)
    numbers, windows = draw.integers(0, 3, 20_000), draw.integers(1, 3, (40, 6))
    table = decontamination.window_table(np.unique(windows, axis=0), [()] * 40)
    ends, found = decontamination.occurrences(numbers, table)
    places = np.lib.stride_tricks.sliding_window_view(numbers, 6)
    expected = {(int(place) + 5, i) for i, window in enumerate(table.windows) for place in np.flatnonzero((places == window).all(axis=1))}
    assert set(zip(ends.tolist(), found.tolist())) == expected and len(ends) == len(expected)


# --- filter audit ----------------------------------------------------------

def brute_audit(docs, quality, toxic):
    def fails(doc, name):
        text = doc[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                "E": doc[0] is not None and any(other[0] is not None and other[0] < doc[0] and (other[1] or "") == text for other in docs)}[name]

    failed = [{name for name in "ABCDE" if fails(doc, name)} for doc in docs]
    rows, sums = {}, {}
    for part in {doc[2] or "" for doc in docs}:
        inside = [(doc[0], failed[i]) for i, doc in enumerate(docs) if (doc[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [doc for doc in left if name in doc[1]]
                left = [doc for doc in left if name not in doc[1]]
                rows[part, order, step] = [len(left), len(gone), sum(name in doc[1] for doc in inside) - len(gone),
                                           sum(doc[1] == {name} for doc in inside),
                                           sum(doc[0] in quality for doc in gone), sum(doc[0] in toxic for doc in gone)]
                sums[part, name] = sums.get((part, name), 0) + len(gone)
    return sorted((*key, *values, sums[key[0], key[1][key[2] - 1]]) for key, values in rows.items())


def test_audit_equals_filters_applied_in_every_order(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = []
    for i in range(120):
        text = " ".join(prose(i, draw.choice([30, 49, 50, 51, 90]), vocabulary[:draw.choice([30, 300])]))
        text = text.upper() if draw.random() < .2 else text
        docs.append((i, text + draw.choice(["", "", " 50%", " a b\tc"]), draw.choice(["web", "books", None, ""])))
    docs += [(200 + i, docs[draw.randrange(40)][1], "web") for i in range(40)]
    docs += [(300, None, "nulls"), (301, "", "nulls"), (None, docs[0][1], "web"), docs[5], docs[5]]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 240, 2)]
    found = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("part", F.lit(1)),
        spark.createDataFrame(labels + labels[:3], "doc_id long, quality int, toxic int"))
    expected = brute_audit(docs, {i for i, good, _ in labels if good}, {i for i, _, bad in labels if bad})
    assert sorted(map(tuple, found.collect())) == expected


def test_audit_of_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_popcounts_of_many_groups():
    draw = np.random.default_rng(2)
    words, groups = draw.integers(0, 1 << 32, 5000).astype(np.uint32), np.sort(draw.integers(0, 70, 5000) ** 2 // 70)
    counts = filter_audit.positional_popcounts(words, groups)
    for group in range(groups[-1] + 1):
        assert (counts[group] == (words[groups == group][:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0)).all()
