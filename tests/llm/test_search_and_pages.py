"""Nearest vectors against brute force, page rendering, and fingerprints of edited texts."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carledger.llm import neighbours, spotsigs
from carledger.llm.html_text import render, render_pages

VECTORS = "vec_id long, embedding array<float>, score string"


def test_recall_against_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 24)) + 3 * rng.normal(size=(8, 24))[rng.integers(0, 8, 3000)]).astype(np.float32)
    vectors[100:160] = vectors[7]
    odd = [(5000, None, ""), (5001, [0.0] * 24, ""), (5002, [float("nan")] * 24, ""), (5003, [None] * 24, ""), (5004, [1.0], "")]
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)] + odd, VECTORS)
    monkeypatch.setattr(neighbours, "CELL_ROWS", 400)
    found = defaultdict(list)
    for r in neighbours.nearest(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        cosine = exact @ exact[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine.round(12)))[:5]
        hits += len({*best} & {v for v, _ in found[q]})
        assert all(abs(cosine[v] - s) < 1e-12 for v, s in found[q]) and len(found[q]) == 5
    assert len(found) == 60 and hits / 300 >= 0.9
    assert [v for v, _ in found[150]] == [7, 100, 101, 102, 103]


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], ""), (50, [0.0, 2.0], "")], VECTORS)
    assert [(r.query_id, r["rank"], r.vec_id) for r in neighbours.nearest(few, few).orderBy("query_id").collect()] == [(0, 1, 50), (50, 1, 0)]
    assert neighbours.nearest(few.limit(0), few.limit(0)).count() == 0


def test_layout_of_blocks_lists_and_tables():
    html = """<title>no</title><h1>Head &amp; line</h1><p>One <b>two</b>\n three<p>Para<br>after<ul><li>a<li>b
      <ol><li>x<li>y</ol><li>c</ul><div hidden>no</div><div style="display: none"><p>no</div><script>"</p>"</script>
      <table><tr><th>Name<th>Qty<tr><td>Apple<td>3<tr><td rowspan=2>Pear tree<td>12<tr><td>7</table><span>in</span>line"""
    assert render(html) == ("Head & line\n\nOne two three\n\nPara\nafter\n\n- a\n- b\n  1. x\n  2. y\n- c\n\n"
                            "Name       Qty\nApple      3\nPear tree  12\n           7\n\ninline")


def test_drawings_show_their_texts_only():
    assert render('<a><svg class="i"/> Label</a>') == "Label"
    assert render("<svg><title>no</title><path d='M0'/><style/><g>no<text x=1>One <tspan>bar</tspan></text><text>Two</text></g></svg>end") == (
        "One bar Two end")
    assert render("<svg><defs><text>no</text></defs><foreignObject><p>Note</foreignObject>no</svg>") == "Note"
    assert render("<p hidden><svg/><svg><text>no</text></svg></p><svg class=a/>no</svg>yes") == "yes"


def test_hidden_parents_with_visible_children():
    assert render('<div style="visibility: hidden">no<p style="visibility:visible">yes <i style="visibility:hidden">no</i>too</p>no</div>end') == (
        "yes too\n\nend")
    assert render('<div style="display:none"><p style="visibility: visible">no</div>end') == "end"


@pytest.mark.parametrize("deep", ["<div>", "<p><button><div>", "<svg><g>", "<ul><li>", "<table><tr><td>"])
def test_time_follows_the_length_of_deep_pages(deep):
    times = []
    for n in (3_000, 24_000):
        start = time.process_time()
        assert render(deep * n + "<svg><text>x" + "</i>" * n)[-1:] == "x"
        times.append(time.process_time() - start)
    assert times[1] < 24 * times[0] + 1


def test_broken_pages(spark):
    assert render("a < b <b") == "a < b <b"
    assert render("</p></table><td>x</td><li>y") == "x\n- y"
    assert render("<div>" * 5000 + "deep") == "deep"
    rows = spark.createDataFrame([(1, None, None), (2, "u", "")], "page_id long, url string, html string")
    assert [r.text for r in render_pages(rows).collect()] == [None, ""]


def plain_signatures(text: str | None) -> set[tuple]:
    content, anchored, after = [], [], True
    for word in re.findall(r"[^\W_]+", (text or "").lower()):
        if word in spotsigs.COMMON_WORDS:
            after = True
        else:
            content.append(word)
            anchored.append(after)
            after = False
    return {tuple(content[i:i + 3]) for i in range(len(content)) if anchored[i] or not any(anchored[max(0, i - 2):i])}


def test_likeness_equals_the_overlap_of_plain_signatures(spark):
    """Made-up texts with many and few common words, marks, repeats and letters beyond ASCII."""
    rng = random.Random(4)
    words = ["the", "la", "Der", "cat", "sat", "été", "mat.", "dog,", "42", "far-away"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(120)] + [None, "", "!!", "the la", "abcé"]
    rows = [(i % 50, texts[i], texts[(i * 7 + 1) % len(texts)], "x") for i in range(len(texts))]
    found = spark.createDataFrame(rows, "doc_id long, text string, other string, near string")
    for column in ("text", "other"):
        found = spotsigs.with_signatures(found, column, f"{column}_signatures")
    found = found.withColumn("near_other", spotsigs.likeness(F.col("text_signatures"), F.col("other_signatures"))).collect()
    assert len(found) == len(rows)
    for r in found:
        a, b = plain_signatures(r.text), plain_signatures(r.other)
        assert (len(r.text_signatures), len(r.other_signatures)) == (len(a), len(b))
        assert r.near_other == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)


def test_every_part_of_a_text_is_fingerprinted(spark):
    far = " ".join(f"w{i}" for i in range(60))
    texts = [f"{far} the", f"x{far} the", f"{far} la y", f"{far} la z", "", "one the two a three four five six", "two three four",
             "the " * 100_000 + "one"]
    rows = spotsigs.with_signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "text", "found")
    found = {r.doc_id: set(r.found) for r in rows.collect()}
    assert found[4] == set() and len(found[0]) == 58
    assert len(found[0] - found[1]) == 1 and found[2] != found[3] and len(found[2] & found[3]) > 50
    assert found[6] < found[5] and len(found[5]) == 4 and len(found[7]) == 1
