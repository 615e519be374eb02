"""Exact removal of passages that repeat anywhere in the corpus.

A byte is removed if it is covered by a window of 100 bytes that also starts
earlier in the corpus. Sorting a suffix for every byte of a large corpus would
move a hundred times its size, so most bytes are settled without sorting:

1. Every window names its smallest 32-byte gram (by hash, the first among equals).
   Neighbouring windows mostly name the same one and form a run, about 30 windows long. Equal windows
   name equal grams, so a run whose gram occurs nowhere else is unique.
2. Runs with equal gram and equal text are copies; all but the earliest go.
3. What is left are runs that share a gram but differ somewhere, as at the edges
   of a passage. Their windows are compared exactly, by deep-shallow suffix
   sorting of the runs' text, one set of grams per task.

Copies within one task are settled before the first shuffle, so a text with very
many copies sends few rows. A gram with very many different runs is cut into
parts, whose remaining windows are then compared by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableside.llm.suffixes import equal_windows
from tableside.session import work_dir

WINDOW = 100
GRAM = 32
BLOCK = 1 << 18
RUNS_PER_TABLE = 200_000
RUNS_PER_SORT = 5_000
RUNS_PER_PART = 10_000
MULTIPLIER = 0x9E3779B97F4A7C15
LAST_ID = (1 << 63) - 1
SPANS = "id long, version long, start long, windows long"


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    def powers(base: int) -> np.ndarray:
        return np.multiply.accumulate(np.array([1] + [base] * (BLOCK + WINDOW), np.uint64))
    return powers(MULTIPLIER), powers(pow(MULTIPLIER, -1, 1 << 64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima of half the width."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def window_runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows whose smallest gram stands at the same place: gram hash, text hash, first start and number of windows."""
    powers, inverses = _powers()
    for offset in range(0, len(text) - WINDOW + 1, BLOCK):
        block = np.frombuffer(text[offset:offset + BLOCK + WINDOW - 1], np.uint8)
        sums = np.concatenate(([np.uint64(0)], np.cumsum((block + np.uint64(1)) * powers[:len(block)])))
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * inverses[:len(sums) - GRAM])
        least = _sliding_least(grams, WINDOW - GRAM + 1)
        passed = grams[:len(least) - 1] == least[:-1]  # the next window begins after the gram's place
        starts = np.flatnonzero(np.concatenate(([True], passed | (least[1:] != least[:-1]))))
        stops = np.append(starts[1:], len(least))
        texts = _mixed((sums[stops + WINDOW - 1] - sums[starts]) * inverses[starts]) + (stops - starts).astype(np.uint64)
        yield least[starts], texts, starts + offset, stops - starts


def _joined(spans: pd.DataFrame) -> pd.DataFrame:
    """Merge spans of one text that follow each other without a gap."""
    spans = spans.sort_values(["id", "version", "start"])
    stops = spans["start"] + spans["windows"]
    same = (spans["id"] == spans["id"].shift()) & (spans["version"] == spans["version"].shift())
    group = (~(same & (spans["start"] == stops.shift()))).cumsum()
    return spans.groupby(group, sort=False).agg(
        {"id": "first", "version": "first", "start": "first", "windows": "sum"}).reset_index(drop=True)


def _later_copies(table: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Rows whose ``keys`` also stand at an earlier ``id`` and ``start``; ``table`` is sorted by keys and place."""
    first = ~table.duplicated(keys)
    number = first.cumsum().to_numpy() - 1
    places = table.loc[first, ["id", "start"]].to_numpy()[number]
    return (table[["id", "start"]].to_numpy() != places).any(axis=1)


def _settle_copies(table: pd.DataFrame) -> pd.DataFrame:
    """Runs of one task; those with an earlier copy in it are joined, and marked by a negative ``windows``."""
    table = table.sort_values(["gram", "text", "id", "start"])
    later = _later_copies(table, ["gram", "text"])
    copies = _joined(table[later])
    return pd.concat([table[~later], copies.assign(gram=copies["version"], text=0, windows=-copies["windows"])])


def find_runs(texts: DataFrame) -> DataFrame:
    """Runs of all texts: ``gram``, ``text``, ``id``, ``version``, ``start`` and ``windows``."""
    columns = ["gram", "text", "start", "windows"]

    def table(parts: list[tuple], owners: list[tuple[int, int]]) -> pd.DataFrame:
        found = pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))))
        sizes = [len(part[0]) for part in parts]
        found["id"], found["version"] = (np.repeat(np.array(values, np.int64), sizes) for values in zip(*owners))
        return _settle_copies(found)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, owners, size = [], [], 0
        for batch in batches:
            for number, version, text in zip(batch["id"], batch["version"], batch["text"]):
                for gram, content, start, windows in window_runs(text.encode()):
                    parts.append((gram.view(np.int64), content.view(np.int64), start, windows))
                    owners.append((number, version))
                    size += len(gram)
                if size > RUNS_PER_TABLE:
                    yield table(parts, owners)
                    parts, owners, size = [], [], 0
        if parts:
            yield table(parts, owners)

    return texts.mapInPandas(runs, f"gram long, text long, {SPANS}")


def compare_runs(runs: DataFrame) -> DataFrame:
    """Windows with an earlier equal window among runs of the same gram and part.

    ``runs`` holds ``gram``, ``part``, ``parts``, ``content`` and the place of
    each run. Returns joined spans; windows that were first in their part, for
    grams with several parts, come singly with their ``digest``.
    """

    def compare(tables: list[pd.DataFrame]) -> pd.DataFrame:
        table = pd.concat(tables, ignore_index=True)
        counts = table["windows"].to_numpy()
        sizes = table["content"].map(len).to_numpy()
        row = np.repeat(np.arange(len(table)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(np.cumsum(sizes) - sizes, counts) + step
        text = b"".join(table["content"])
        found = pd.DataFrame({
            "id": table["id"].to_numpy()[row], "version": table["version"].to_numpy()[row],
            "start": table["start"].to_numpy()[row] + step, "windows": 1,
            "same": equal_windows(text, starts, WINDOW), "at": starts, "parts": table["parts"].to_numpy()[row]})
        found = found.sort_values(["same", "id", "start"])
        later = _later_copies(found, ["same"])
        rest = found[~later & (found["parts"] > 1).to_numpy()]
        rest = rest.assign(digest=[xxhash.xxh3_128_digest(text[at:at + WINDOW]) for at in rest["at"]])
        return pd.concat([_joined(found[later]).assign(digest=None), rest])[
            ["id", "version", "start", "windows", "digest"]]

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            last = (batch["gram"] == batch["gram"].iloc[-1]) & (batch["part"] == batch["part"].iloc[-1])
            if size + len(batch) > RUNS_PER_SORT and not last.all():
                yield compare([*waiting, batch[~last]])
                waiting, size = [], 0
                batch = batch[last]
            waiting.append(batch)
            size += len(batch)
        if waiting:
            yield compare(waiting)

    return (runs.repartition("gram", "part").sortWithinPartitions("gram", "part")
            .mapInPandas(windows, f"{SPANS}, digest binary"))


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Spans of windows that also start earlier: ``id``, ``version``, ``start`` and ``windows``.

    ``texts`` has ``id``, ``version`` (a hash of the text) and ``text``.
    """
    in_gram = Window.partitionBy("gram")
    in_text = Window.partitionBy("gram", "text").orderBy("id", "start")
    place = F.struct("id", "start")
    settled = (find_runs(texts.where(F.octet_length("text") >= WINDOW))
               .select("*", (place > F.first(place).over(in_text)).alias("later"),
                       (F.min("text").over(in_gram) < F.max("text").over(in_gram)).alias("differs"),
                       F.ceil(F.count("*").over(in_gram) / RUNS_PER_PART).alias("parts"))
               .select("gram", "parts", "id", "version", "start", F.abs("windows").alias("windows"),
                       ((F.col("windows") < 0) | F.col("later")).alias("removed"), "differs")
               .where("removed or differs").drop("differs").checkpoint())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 200):
                rows = batch.iloc[i:i + 200]
                sizes = rows["start"].map(len)
                runs = pd.DataFrame({name: np.concatenate(list(rows[name])) for name in ("gram", "parts", "start", "windows")})
                runs["id"], runs["version"] = np.repeat(rows["id"].to_numpy(), sizes), np.repeat(rows["version"].to_numpy(), sizes)
                runs["part"] = (runs["id"] + runs["start"]) % runs["parts"]
                texts = np.repeat(np.array([text.encode() for text in rows["text"]], object), sizes)
                runs["content"] = [text[start:start + windows + WINDOW - 1]
                                   for text, start, windows in zip(texts, runs["start"], runs["windows"])]
                yield runs

    unclear = (settled.where("not removed").groupBy("id", "version")
               .agg(F.collect_list(F.struct("gram", "parts", "start", "windows")).alias("runs"))
               .select("id", "version", "runs.gram", "runs.parts", "runs.start", "runs.windows"))
    columns = "gram long, parts long, part long, content binary"
    found = compare_runs(texts.join(unclear, ["id", "version"]).mapInPandas(cut, f"{columns}, {SPANS}")).checkpoint()

    firsts = found.where("digest is not null")
    earliest = firsts.groupBy("digest").agg(F.min(place).alias("earliest"))
    across = firsts.join(earliest, "digest").where(place > F.col("earliest"))
    spans = ["id", "version", "start", "windows"]
    return (settled.where("removed").select(spans).unionByName(found.where("digest is null").select(spans))
            .unionByName(across.select(spans)))


def cut_spans(text: bytes, starts: np.ndarray, windows: np.ndarray) -> tuple[bytes, int, int]:
    """Text without the bytes that the windows cover, number of removed bytes and of removed stretches."""
    kept, position, stretches = [], 0, 0
    for start, stop in sorted(zip(starts.tolist(), (starts + windows + WINDOW - 1).tolist())):
        if start > position or not stretches:
            kept.append(text[position:start])
            stretches += 1
        position = max(position, stop)
    kept = b"".join([*kept, text[position:]])
    return kept, len(text) - len(kept), stretches


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` with ``kept`` (binary), ``n_removed`` and ``n_spans``.

    Every byte of ``text`` that is covered by a window of ``WINDOW`` bytes which
    also starts earlier is removed: in a row with a smaller ``doc_id``, or
    earlier in the same one. Windows are judged on the input, so overlapping
    repeats all go, and none reaches across rows. Null texts are empty, a null
    ``doc_id`` comes last, rows with equal ids count as one place, and repeated
    rows get the same result. Columns with the new names are replaced.
    """
    work_dir(docs.sparkSession)
    rows = docs.drop("kept", "n_removed", "n_spans").select(
        F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    spans = (repeated_windows(rows.select("id", "version", "text")).groupBy("id", "version")
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.DataFrame:
        found = [((text or "").encode(), 0, 0) if start is None else cut_spans(text.encode(), start, count)
                 for text, start, count in zip(texts, starts, windows)]
        return pd.DataFrame(found, columns=["kept", "n_removed", "n_spans"])

    return rows.drop("text").join(spans, ["id", "version"], "left").select(
        "row", cut("row.text", "spans.start", "spans.windows").alias("cut")).select("row.*", "cut.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats in the whole ``documents`` table, with a digest of the remaining bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
