"""Benchmark passages in documents against a scan of all windows in plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from carledger.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def plain_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


def plain_hits(text: str | None, items: list[tuple], size: int) -> tuple[int, set[int], list[str]]:
    grams = {}
    for item_id, item in items:
        w = plain_words(item)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            grams.setdefault(tuple(w[i:i + size]), set()).add(str(item_id))
    words, hit, found = plain_words(text), set(), set()
    for n in {len(g) for g in grams}:
        for i in range(len(words) - n + 1):
            if ids := grams.get(tuple(words[i:i + n])):
                hit |= {*range(i, i + n)}
                found |= ids
    return len(words), hit, sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: whole items, parts of them, other case and marks, shared windows, other scripts."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdÉé中", k=4))
    a, b = [word() for _ in range(25)], [word() for _ in range(14)]
    items = [(1, " ".join(a)), (2, ", ".join(b)), (10, " ".join(a[5:18])), (3, "Only Three words"), (4, None), (5, " !"), (6, "x" * 9 + " y"),
             (3, "Only Three words"), (None, "nameless item text")]
    texts = [" ".join(a), " ".join(a[:9]), ".\n".join(a[3:14]).upper(), "  (x) " + " ".join(b[:12]) + "! and " + " ".join(a[10:22]) + " end.",
             "we say only three-words, Only, three WORDS", None, "", " . ", "xxxxxxxxx", "nameless item text", " ".join(a[:10] + a[9:19]),
             " ".join([word() for _ in range(3000)] + b), "É" + " ".join(b[1:]) + " "]
    return items, [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "only three words", "extra"), (1, " ".join(a), "same id")]


def test_hits_equal_a_scan_of_all_windows(spark, rows):
    items, docs = rows
    frames = spark.createDataFrame(docs + docs[:1], "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    for size, limit in ((10, 1 << 20), (4, 2000)):
        got = decontamination.find_passages(*frames, ngram=size, broadcast_bytes=limit).collect()
        assert len(got) == len(docs)
        want = sorted((str(i), *plain_hits(t, items, size)) for i, t, _ in docs)
        assert sorted((str(r.doc_id), r.n_words, {w for s in r.spans for w in range(s.start, s.end)},
                       [i for i in r.items]) for r in got) == [(i, n, h, [x for x in f if x != "None"]) for i, n, h, f in want]


def test_passages_are_cut_or_documents_dropped(spark, rows):
    items, docs = rows
    frames = spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    kept = {(r.doc_id, r.item_id): r.text for r in decontamination.decontaminate(*frames, max_share=1.0).collect()}
    assert len(kept) == len(docs)
    for i, text, extra in docs:
        _, hit, _ = plain_hits(text, items, 10)
        assert plain_words(kept[i, extra]) == [w for k, w in enumerate(plain_words(text)) if k not in hit]
        assert hit or kept[i, extra] == text
    assert kept[3, "extra"] == "  (x) and end."
    clean = decontamination.decontaminate(*frames, max_share=0.0).collect()
    assert {r.text for r in clean} == {t for _, t, _ in docs if not plain_hits(t, items, 10)[1]}


def test_empty_tables(spark, rows):
    items, docs = rows
    none = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_passages(none[0], spark.createDataFrame(items, "item_id long, text string")).count() == 0
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string, x string"), none[1])
    assert found.where("size(spans) = 0").count() == len(docs)


def test_report_of_stored_tables(spark, sf_tiny):
    got = {r.doc_id: r for r in queries.contaminated_documents(spark, sf_tiny).collect()}
    items = [tuple(r) for r in spark.read.parquet(f"{sf_tiny}/benchmark.parquet").select("item_id", "text").collect()]
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").collect()
    assert len(got) == len(docs) and any(r.contaminated for r in got.values())
    for doc_id, text in docs:
        n, hit, found = plain_hits(text, items, 10)
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n, len(hit), len(found), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
