"""Byte-level BPE encoding and decoding of a text column.

A text is cut into pre-tokens by the vocabulary's split pattern. Most of them
are tokens as they stand, which a minimal perfect hash over the vocabulary tells
with one lookup. The others are merged from single bytes: the pieces form a
linked list, and a heap holds the ranks of neighbouring pairs, so a pre-token of
n bytes takes n log n steps however long it is.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableside.llm.perfect_hash import PerfectHash

# The split pattern that belongs to the vocabulary's rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Texts whose ids and decoded bytes are in memory at once.
ROWS = 500
#: Pre-tokens that a generation of the memo holds, and their greatest length.
MEMO_TOKENS = 75_000
MEMO_LENGTH = 64


class Memo(dict):
    """Results of ``encode`` by pre-token: those of late and those of the generation before.

    Frequent pre-tokens so stay known while ever new ones pass through.
    """

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode = encode
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode(piece.encode())
        if len(piece) <= MEMO_LENGTH:
            if len(self) >= MEMO_TOKENS:
                self._older = self.copy()
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary; ids are ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._ids = list(ranks.values())
        self._byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        self._whole = PerfectHash(list(ranks))
        self._tokens = {number: token for token, number in ranks.items()}
        self._split = regex.compile(pattern)
        self._memo = Memo(self._encode_piece)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._memo.__getitem__, self._split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a sequence of ids."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_piece(self, piece: bytes) -> bytes:
        whole = self._whole.find(piece)
        ids = [self._ids[whole]] if whole >= 0 else self._merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is a token."""
        end, rank_of = len(piece), self._ranks.get
        ids = list(map(self._byte_ids.__getitem__, piece))  # of the part that begins here; None once it was merged away
        stop, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        # One number holds a pair's rank and, in its low bits, where it begins.
        shift = end.bit_length()
        low = (1 << shift) - 1
        pairs: list[int | None] = [None] * end
        heap = []
        for start in range(end - 1):
            rank = rank_of(piece[start:start + 2])
            if rank is not None:
                pairs[start] = pair = rank << shift | start
                heap.append(pair)
        heapify(heap)
        while heap:
            pair = heappop(heap)
            start = pair & low
            if pairs[start] != pair:
                continue  # one of the two parts has changed since
            middle = stop[start]
            last = stop[start] = stop[middle]
            ids[start] = pair >> shift
            ids[middle] = pairs[middle] = pairs[start] = None
            if last < end:
                before[last] = start
                rank = rank_of(piece[start:stop[last]])
                if rank is not None:
                    pairs[start] = pair = rank << shift | start
                    heappush(heap, pair)
            if start:
                first = before[start]
                pairs[first] = None
                rank = rank_of(piece[first:last])
                if rank is not None:
                    pairs[first] = pair = rank << shift | first
                    heappush(heap, pair)
        return [number for number in ids if number is not None]


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Vocabulary of a rank file: a base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(maxsize=2)
def _codec(rank_file: bytes) -> ByteBpe:
    """One codec per Python worker, kept between tasks."""
    return ByteBpe(parse_ranks(rank_file))


def decode_column(ids: Column | str, rank_file: bytes) -> Column:
    """Bytes that packed token ids stand for."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(rank_file)
        for rows in batches:
            yield pd.Series([codec.decode(ids or b"") for ids in rows], dtype=object)

    return decode(ids)


def tokenize(docs: DataFrame, rank_path: str) -> DataFrame:
    """All columns of ``docs`` with ``token_ids`` and ``decoded``, both binary.

    Every whole text is encoded without special tokens, then its ids are
    decoded. Null texts count as empty; columns of these two names are replaced.
    """
    with open(rank_path, "rb") as file:
        rank_file = file.read()

    @F.pandas_udf("token_ids binary, decoded binary")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(rank_file)
        for texts in batches:
            for start in range(0, len(texts), ROWS):
                ids = [codec.encode(text or "") for text in texts[start:start + ROWS]]
                yield pd.DataFrame({"token_ids": ids, "decoded": [codec.decode(row) for row in ids]})

    # One function for both ways, so that a task needs one Python worker.
    return (docs.drop("token_ids", "decoded").select(F.struct("*").alias("doc"), round_trip("text").alias("found"))
            .select("doc.*", "found.*"))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded bytes per document, for comparing runs."""
    return tokenize(docs.select("doc_id", "text"), rank_path).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of the whole ``documents`` table.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment's
    ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_digests(docs, os.path.join(folder, VOCABULARY))
