"""The corpus pipeline from end to end, and its stages on extra columns, over a small corpus made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tableside.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Temporary and result names of the stages, which documents may have as columns too.
CLASHES = ["cut", "row", "doc", "kept", "found", "factor", "weight", "stems", "draw", "topic", "hit_features", "score", "place", "version",
           "round_trip", "token_ids", "id", "spans", "cell_source"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghinorst", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    shared = prose(7777, 60)
    texts = {i: prose(i, 60) + (" you rottenish rottenish " if i % 5 == 0 else " ") + prose(i + 5000, 20) for i in range(300)}
    texts |= {400: texts[1], 401: texts[2] + " ", 402: f"{prose(402, 50)} {shared}", 403: f"{prose(403, 50)} {shared}", 404: None, 405: ""}
    rows = [(i, text, "en", f"site{i % 3}", 0) for i, text in texts.items()] + [(None, prose(9999, 50), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_from_texts_to_tokens(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {row["doc_id"] for row in found}
    assert not ids & {i for i in range(300) if i % 5 == 0}, "toxic documents are left"
    assert not ids & {400, 401}, "copies are left"
    assert len(ids) > 200 and all(row["decodes_exactly"] for row in found)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY), "rb") as file:
        peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(file.read()), special_tokens={})
    texts = {row["doc_id"]: peer.decode(np.frombuffer(row["token_ids"], "<u4").tolist()) for row in found}
    shared = prose(7777, 60)
    assert 402 not in texts or shared in texts[402]
    assert 403 not in texts or shared not in texts[403] and texts[403].startswith(prose(403, 50)[:100])


def test_stages_keep_documents_with_clashing_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.lit(name) for name in CLASHES})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.where(" or ".join(f"{column} <> '{column}' or {column} is null" for column in CLASHES)).isEmpty(), name
    tokens = corpus_pipeline.encode_tokens(spark, docs, folder)
    assert tokens.count() == docs.count() and tokens.where("not decodes_exactly").isEmpty()


def test_stages_of_an_empty_corpus(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty(), name
