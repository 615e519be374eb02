"""Document operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import sample_to_targets
from tableside.llm import bpe, fingerprints, language, mixing, repeats, simhash, toxicity
from tableside.llm.components import connected_components
from tableside.llm.lexicon import FuzzyLexicon
from tableside.llm.perfect_hash import PerfectHash
from tableside.llm.suffixes import equal_windows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", 0) for i, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts with copies, edits, a shared passage, a periodic text, nulls and repeated rows."""
    shared = prose(1, 40)
    rows = [(i, prose(i + 10, 60)) for i in range(6)]
    rows += [(20, rows[0][1]), (21, rows[1][1] + " tail"), (22, f"{prose(50, 9)} {shared}"), (23, f"{shared} ünï {prose(51, 9)}")]
    rows += [(30, "ab " * 200), (31, ""), (32, None), (33, "a"), (None, rows[2][1]), (20, rows[0][1]), (34, prose(7, 3000))]
    return rows


def components(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_connected_components_of_chain_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200), (5, 4), (5, 4)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = components({i for link in links for i in link}, links)
    assert {row["node"]: row["root"] for row in found.collect()} == {i: r for i, r in expected.items() if i != r}
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


@pytest.mark.parametrize("chain", [[1, 3, 4, 5, 2], random.Random(47).sample(range(12), 12)])
def test_connected_components_of_shuffled_chains(spark, chain):
    links = list(zip(chain, chain[1:]))
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((row["node"], row["root"]) for row in found) == [(i, min(chain)) for i in sorted(chain)[1:]]


def test_simhash_groups_match_all_pairs(spark, odd_rows):
    base = 0x0123456789ABCDEF
    prints = [base, base ^ 1, base ^ (3 << 40), base ^ (1 << 33) ^ (1 << 5), base ^ 7, 1 << 62, 0]
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    assert {(r["a"], r["b"]) for r in pairs} == {
        (a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    assert len(pairs) == len(set(pairs))

    found = simhash.near_duplicate_groups(documents(spark, odd_rows)).collect()
    assert len(found) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in found}
    links = [(a["doc_id"], b["doc_id"]) for a in found for b in found if None not in (a["doc_id"], b["doc_id"])
             and (int(a["fingerprint"], 16) ^ int(b["fingerprint"], 16)).bit_count() <= 2]
    roots = components(by_id.keys() - {None}, links)
    assert {i: r["component_id"] for i, r in by_id.items() if i is not None} == roots
    assert by_id[None]["component_id"] == 2 and by_id[32]["fingerprint"] == "0" * 16 and roots[32] == 31


def test_simhash_keys_are_not_sent_through_the_driver(spark):
    pairs = simhash.close_pairs(spark.range(1000).withColumnRenamed("id", "print"))
    pairs.collect()
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_near_duplicate_joins_send_no_table_through_the_driver(spark, odd_rows):
    for found in (simhash.drop_near_duplicates(documents(spark, odd_rows)), simhash.near_duplicate_groups(documents(spark, odd_rows))):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_simhash_bits_are_majorities():
    text = "One two\tTHREE  four two"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("one two three", "two three four", "three four two")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) >= 2)
    assert simhash.simhash(text, 3) % (1 << 64) == expected
    assert simhash.simhash("Two Words", 3) % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)


def test_one_document_per_group_stays(spark, odd_rows):
    docs = documents(spark, odd_rows)
    kept = [r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()]
    assert kept.count(0) == 1 and 20 not in kept and None not in kept and 31 in kept and 32 not in kept
    assert simhash.drop_near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("parts", [50_000, 2])
def test_repeats_match_a_set_of_windows(spark, odd_rows, monkeypatch, parts):
    monkeypatch.setattr(repeats, "RUNS_PER_PART", parts)  # 2: the runs of common grams are compared in parts
    docs = documents(spark, odd_rows).withColumn("kept", F.lit("clash"))
    found = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for number, text in sorted(set(odd_rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            window = data[start:start + 100]
            if window in seen:
                gone[start:start + 100] = True
            seen.add(window)
        kept = bytes(b for b, removed in zip(data, gone) if not removed)
        assert (bytes(found[number]["kept"]), found[number]["n_removed"]) == (kept, gone.sum()), number
    assert repeats.remove_repeats(docs.limit(0)).isEmpty()


def test_equal_windows_match_a_dictionary():
    rng = random.Random(5)
    for length in (5, 70, 100):
        text = b"".join(rng.choice([b"abcabd" * 20, b"x", b"ab" * 40]) for _ in range(12))
        starts = np.arange(len(text) - length + 1)
        classes = equal_windows(text, starts, length)
        windows = {}
        for start in starts:
            windows.setdefault(text[start:start + length], set()).add(int(classes[start]))
        assert all(len(found) == 1 for found in windows.values())
        assert len(set.union(*windows.values())) == len(windows)


def test_bpe_equals_tiktoken_and_round_trips(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    with open(path, "rb") as file:
        ranks = bpe.parse_ranks(file.read())
    peer = tiktoken.Encoding("peer", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_rows, (40, "I'll pay 12½ € — naïve 日本語 \x1f\u00a0 \r\n\n  x<|endoftext|>"), (41, "z" * 5000)]
    docs = documents(spark, texts).withColumn("token_ids", F.lit("clash"))
    for row in bpe.tokenize(docs, path).collect():
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == peer.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert bpe.tokenize(docs.limit(0), path).isEmpty()


def test_bpe_merges_frequent_words_once_among_many_new_ones(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_TOKENS", 4)
    codec, merged = bpe.ByteBpe({bytes([byte]): byte for byte in range(256)}), []
    monkeypatch.setattr(codec, "_merge", lambda piece: merged.append(piece) or list(piece))
    codec.encode("".join(f" often {number:b}{'x' * number}" for number in range(1, 30)))
    assert merged.count(b" often") == 1 and merged.count(b" 1") == 1


def test_perfect_hash_is_minimal_and_rejects_strangers():
    keys = [str(i).encode() for i in range(3000)]
    table = PerfectHash(keys)
    assert [table.find(key) for key in keys] == list(range(3000)) and table.find(b"x") == -1
    assert PerfectHash([]).find(b"x") == -1


def test_fingerprints_of_edits_and_neighbours(spark, odd_rows):
    docs = documents(spark, odd_rows)
    found = fingerprints.fingerprint_edits(docs).collect()
    order = sorted(odd_rows, key=lambda row: (row[0] is None, -(row[0] or 0)))
    expected = []
    for place, (number, text) in enumerate(order):
        text, after = text or "", order[(place + 1) % len(order)][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        expected.append((str(number), len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"]) for r in found) == sorted(expected)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[0]["fingerprint"] == by_id[20]["fingerprint"] != by_id[1]["fingerprint"]
    assert by_id[34]["near_edited"] > 0.5 and all(0 <= r["near_next"] <= 1 for r in found)
    assert fingerprints.fingerprint_edits(docs.limit(0)).isEmpty()


def test_fingerprints_add_up(spark):
    rows = [("ab", "one two\nthree four"), ("ba", "three four\none two"), ("a", "one two"), ("b", "three four")]
    lanes = fingerprints.multiset_lanes(spark.createDataFrame(rows, "name string, text string"), ["name"])
    wide = lanes.groupBy().pivot("name", ["ab", "ba", "a", "b"]).agg(F.first("lanes"))
    row = wide.select("ab", "ba", "a", fingerprints.add_lanes(F.col("a"), F.col("b")).alias("sum"),
                      fingerprints.subtract_lanes(F.col("ab"), F.col("b")).alias("less")).first()
    assert row["ab"] == row["ba"] == row["sum"] and row["less"] == row["a"]


def test_long_repetitive_texts_stay_alike(spark):
    found = fingerprints.fingerprint_edits(documents(spark, [(2, "amber " * 100_000), (1, "birch")])).collect()
    assert {r["doc_id"]: r["near_edited"] for r in found}[2] == pytest.approx(0.92, abs=0.01)


def test_lexicon_finds_one_edit_only():
    lexicon = FuzzyLexicon(["rotten", "vile"])
    assert lexicon.find("rotten") == ("rotten", 0)
    assert all(lexicon.find(word) == ("rotten", 1) for word in ("roten", "rottten", "r0tten", "rotte", "xrotten"))
    assert lexicon.find("rooten") == ("rotten", 1) and lexicon.find("vil") is None and lexicon.find("raten") is None


def test_toxicity_on_held_out_rows(spark):
    """Made-up insults mark the toxic half; every fourth toxic text misspells them."""
    def text(i):
        insult = "rottenish" if i % 4 else "rotenish"
        return prose(i, 30) + (f" you {insult} {insult} " if i % 2 else " ") + prose(i + 999, 10)
    docs = documents(spark, [(i, text(i)) for i in range(400)] + [(1000, None), (1001, ""), (None, "amber")])
    docs = docs.withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    held_out = [r for r in scored if r["doc_id"] is not None and 300 <= r["doc_id"] < 400]
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held_out) >= 98
    assert all(0 <= r["score"] < 0.5 for r in scored if not r["text"])
    unlabelled = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).where("predicted = 1").isEmpty()


def test_quoted_terms_count_as_quoted():
    scorer = toxicity.HitScorer({"rottenish": 5.0}, [])
    abuse, quoted = scorer.features("you rottenish thing"), scorer.features('they read "a rottenish day" aloud')
    assert abuse[0] > 0 == abuse[1] and quoted[1] > 0 == quoted[0]
    grown = scorer.features("İ" * 70 + ' they read "a rottenish day" aloud')  # each İ takes two characters in lower case
    assert grown[1] > 0 == grown[0]


def test_a_rare_language_is_learned_and_predicted(spark):
    # Made-up sentences: one document in 2,000 is Finnish, and the others alone would fill the sample.
    pieces = language.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    english, finnish = "the ship left the harbour early in the morning", "laiva lähti satamasta varhain aamulla"
    rows = spark.range(4_000).selectExpr(
        "id as doc_id", f"if(id % 2000 = 7, '{finnish}', concat('{english} ', id)) as text", "if(id % 2000 = 7, 'fi', 'en') as lang")
    sample, sizes = language.sample_per_language(rows, 20)
    assert sizes == {"en": 3998, "fi": 2}
    assert {r["lang"]: r["count"] for r in sample.groupBy("lang").count().collect()} == {"en": 20, "fi": 2}
    model = language.train_language_model(rows, pieces, 20)
    new = spark.createDataFrame([(1, "varhain aamulla satamasta"), (2, "early in the harbour")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.predict_language(new, model).collect()} == {1: "fi", 2: "en"}


def test_language_on_held_out_rows(spark):
    pieces = language.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY))
    vocabularies = {"en": "the water under this old bridge was cold and dark".split(),
                    "de": "das wasser unter dieser alten brücke war kalt und dunkel".split()}
    rows = [(i, " ".join(random.Random(i).choices(vocabularies[("en", "de")[i % 2]], k=8)), ("en", "de")[i % 2], "web", 0)
            for i in range(200)]
    odd = [(900, None, "en", "web", 0), (901, "12 ½ !", "de", "web", 0), (902, "thewateruntil" * 50, None, None, 0)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    model = language.train_language_model(docs.where("doc_id < 100 or doc_id >= 900"), pieces)
    found = {r["doc_id"]: r for r in language.predict_language(docs, model).collect()}
    assert all(found[i]["lang_pred"] == ("en", "de")[i % 2] for i in range(100, 200))
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[902]["lang_pred"] == "en"
    empty = language.train_language_model(docs.limit(0), pieces)
    assert {r["lang_pred"] for r in language.predict_language(docs, empty).collect()} == {"und"}


def test_learning_pieces_ends_once_they_hardly_change(monkeypatch, caplog):
    pieces = {"▁": 2, "▁a": 3, "a": 4, "ab": 5, "b": 6}
    counts = pd.DataFrame({"lang": ["x", "x", "y"], "word": ["ab", "b", "ba"], "n": [5, 2, 3]})
    fitted = language.fit_language_model(counts, {"x": 0.5, "y": 0.5}, pieces)
    assert not caplog.records
    monkeypatch.setattr(language, "LEAST_CHANGE", 1e-9)
    exact = language.fit_language_model(counts, {"x": 0.5, "y": 0.5}, pieces)
    assert np.allclose(fitted.chances, exact.chances, atol=0.05)
    monkeypatch.setattr(language, "ROUNDS", 1)
    language.fit_language_model(counts, {"x": 0.5, "y": 0.5}, pieces)
    assert "still change after 1 rounds" in caplog.text


def test_forward_sums_all_segmentations():
    pieces = {"▁": 2, "▁a": 3, "a": 4, "ab": 5, "b": 6}
    chances = np.array([[0.0], [0.1], [0.2], [0.3], [0.05], [0.15], [0.2]])
    total = language.forward(language.lattice(["ab"], pieces), chances)[3, 0, 0]
    assert total == pytest.approx(0.2 * 0.05 * 0.2 + 0.2 * 0.15 + 0.3 * 0.2)


def test_mixture_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, prose(i, 20), rng.choice(["en", "de", None]), "big" if i % 3 else "small", 0) for i in range(900)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, 0), rows[0]], SCHEMA).withColumn("weight", F.lit("clash"))
    half = {"source": spark.createDataFrame([("big", 0.5), ("small", 0.5)], "source string, share double")}
    mixed = mixing.sample_mixture(docs, half, power=1.0).cache()
    assert mixed.count() == 902
    expected = mixed.groupBy("source").agg(F.sum(F.expr("n_tokens * probability * weight")).alias("n")).collect()
    shares = {r["source"]: r["n"] for r in expected}
    assert shares["big"] == pytest.approx(shares["small"], rel=0.01)
    assert mixed.where("probability > 1 or weight < 1").isEmpty() and not mixed.where("not sampled").isEmpty()
    assert mixing.sample_mixture(docs.limit(0)).isEmpty()


def test_raking_goes_on_while_related_targets_come_nearer(spark):
    cells = spark.createDataFrame([("a", "x", 1000), ("a", "y", 10), ("b", "x", 10), ("b", "y", 1000)],
                                  "source string, lang string, tokens long")
    goals = {"source": {"a": 0.7, "b": 0.3}, "lang": {"x": 0.4, "y": 0.6}}
    targets = {name: spark.createDataFrame([*goal.items()], f"{name} string, share double") for name, goal in goals.items()}
    raked = mixing.rake(cells, targets).collect()
    for name, goal in goals.items():
        for value, share in goal.items():
            assert sum(r["tokens"] * r["factor"] for r in raked if r[name] == value) / 2020 == pytest.approx(share, rel=2e-3)


def test_raking_ends_on_contradictory_targets(spark, caplog):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 0.7), ("b", 0.3)], "source string, share double"),
               "lang": spark.createDataFrame([("x", 0.5), ("y", 0.5)], "lang string, share double")}
    assert {round(r["off_source"], 3) for r in mixing.rake(cells, targets).collect()} == {0.286, 0.667}
    assert "source" in caplog.text


def test_sampled_corpus_meets_targets_of_growing_sources(spark):
    rows = [(i, prose(i, 20), "en", "small" if i % 10 == 0 else "big", 0) for i in range(2000)]
    sampled = sample_to_targets(spark, spark.createDataFrame(rows, SCHEMA), "")
    counts = {r["source"]: r["count"] for r in sampled.groupBy("source").count().collect()}
    assert counts["small"] / sum(counts.values()) == pytest.approx(1 / (1 + 9 ** 0.7), rel=0.1)


def test_topics_that_stand_late_in_long_texts_are_learned(spark):
    tails = ["birch cedar delta ember", "marsh north ocean ledge"]
    docs = documents(spark, [(i, "amber " * 3400 + tails[i % 2]) for i in range(30)])
    found = {(r["doc_id"] % 2, r["topic"]) for r in mixing.sample_mixture(docs, topics=2).collect()}
    assert len(found) == 2 and {topic for _, topic in found} == {0, 1}
