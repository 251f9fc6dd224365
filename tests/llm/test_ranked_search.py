"""Ranked search against scores computed one by one in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from carledger.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def plain_ranks(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(i, Counter(t.translate(UPPER) for t in TERM.findall(text or ""))) for i, text in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    wanted: dict = {}
    for item_id, text in items:
        if item_id is not None:
            wanted.setdefault(item_id, set()).update(t.translate(UPPER) for t in TERM.findall(text or ""))
    out = []
    for item_id, found in wanted.items():
        scores = []
        for doc_id, c in counts:
            m = 100 - 90 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in found if t in c)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_ranks_equal_plain_scores(spark):
    """Made-up texts with ties, copies, one very long text, empty ones and rows without ids."""
    rng = random.Random(2)
    words = ["Alpha", "beta", "été", "Été", "中文", "x1", "the", "rare", "12"]
    text = lambda n: "-".join(rng.choices(words[:8], range(1, 9), k=n))
    docs = [(i, text(rng.randrange(1, 30))) for i in range(60)] + [(i, "the beta") for i in range(100, 130)]
    docs += [(200, None), (201, ""), (202, "?! ."), (None, "rare rare"), (203, text(50_000)), (204, "12"), (204, "12")]
    items = [("a", "ALPHA beta, beta"), ("b", "the"), ("c", "missing"), ("d", None), ("e", "été 中文 12"), (None, "the"), ("b", "rare Rare")]
    frames = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id string, text string")
    for k, block in ((5, 1000), (10, 3), (100, 1000)):
        got = ranked_search.rank_documents(frames[0].repartition(3), frames[1], k=k, block_postings=block).collect()
        assert sorted(map(tuple, got)) == plain_ranks(docs, items, k)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


def test_report_of_stored_tables(spark, sf_tiny):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_tiny}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, queries.documents_by_item(spark, sf_tiny).collect())) == plain_ranks(docs, items, 10)
