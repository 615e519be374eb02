"""Page and embedding operators on small made-up rows, odd ones included."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tableside.llm import url_filter, vectors

PAGES = "page_id long, url string, html string"


def test_url_rules_and_link_graph(spark):
    rules = spark.createDataFrame([
        ("block", "net", "/"), ("allow", "good.net", "/en/"), ("allow", "fine.org", "/"), ("block", "bad.org", "/")],
        "verdict string, host string, path string")
    to_bad, to_fine = '<a class=x href="http://bad.org/1">b</a>', "<A HREF='//FINE.org/2'>f</A>"
    rows = [(1, "http://A.Good.NET/en/x?q#f", None), (2, "http://good.net/de/", None), (3, "x://good.nets/en/", ""),
            (4, "http://good.net", None), (5, "http://farm.com/a", to_bad), (6, "http://blog.com/a", to_bad + to_fine),
            (7, "http://bad.org/1", to_fine), (8, "http://fine.org/2", None), (9, None, None), (10, "no scheme", None),
            (5, "http://farm.com/a", to_bad)]
    pages = spark.createDataFrame(rows, PAGES).withColumn("host", F.lit("clash"))
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[1] == ("a.good.net", "/en/x", "good.net/en/", "allow") and found[2][2:] == ("net/", "block")
    assert found[3][2:] == found[9][2:] == found[10][2:] == (None, "allow") and found[9][:2] == ("", "")
    assert found[4] == ("good.net", "", None, "allow")
    assert found[5][2:] == (None, "block")  # links to a blocked host only
    assert found[6][2:] == (None, "allow") and found[7][3] == "block"
    assert url_filter.judge_urls(pages.limit(0), rules).isEmpty()


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 15)
    rng = np.random.default_rng(1)
    rows = []
    for i in range(60):
        base = rng.normal(size=12)
        rows += [(10 * i + k, (base + k * 0.05 * rng.normal(size=12)).tolist(), i % 3) for k in range(3)]
    rows += [(1000, rows[5][1], rows[5][2]), (1001, rows[5][1], None), (1002, [0.0] * 12, 1), (1003, None, 1),
             (1004, [float("nan")] * 12, 1), (1005, [None] * 12, 1), (1006, [1.0, 2.0], 1), (1007, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("kept", F.lit("clash"))
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    good = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if i <= 1000}
    labels = {i: label for i, _, label in rows}
    links = {i: {j for j in good if j != i and labels[i] == labels[j] and good[i] @ good[j] >= 0.98} for i in good}
    assert any(links.values())
    for i in found:
        group, waiting = {i}, [i]
        while waiting:
            new = links.get(waiting.pop(), set()) - group
            group |= new
            waiting += new
        expected = (len(links.get(i, ())), min(group), i == min(group))
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == expected, i
    assert vectors.near_duplicate_vectors(table.limit(0)).isEmpty()
