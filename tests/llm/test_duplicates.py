"""SimHash groups and repeated passages against plain restatements of their rules."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from carledger.llm import simhash, substring
from carledger.llm.components import connected_components

SCHEMA = "doc_id long, text string, component_id string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def odd_rows() -> list[tuple]:
    """Made-up texts: copies, near copies, nested repeats, blanks, marks and other scripts."""
    a, b = words(1, 200), words(2, 120)
    texts = [" ".join(a), " ".join(a), " ".join(a[:199] + ["new"]), " ".join(b + a[40:100]), "\n".join(b[:60]) + "\t x",
             " ".join(a[:30] + b[:49]), None, "", " \n ", "one", "One", "two words", " ".join(["same"] * 130), "é ü   日本",
             " ".join(b[60:] + b[:60])]
    return [(i * 3, t, "extra") for i, t in enumerate(texts)]


def plain_fingerprint(text: str | None) -> int:
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_simhash_groups_match_all_pairs(spark):
    rows = odd_rows()
    want = {i: plain_fingerprint(t) for i, t, _ in rows}
    for limit in (1, 64):
        got = simhash.near_duplicate_groups(spark.createDataFrame(rows + rows[:2], SCHEMA), bucket_limit=limit).collect()
        assert len(got) == len(rows) + 2
        assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == want
        assert {r.doc_id: r.component_id for r in got} == plain_groups(want, 2)


def test_links_in_crowded_buckets_are_complete(spark):
    rng = random.Random(3)
    prints = {}
    for i in range(150):
        value = 0x0123456789ABCDEF
        for _ in range(rng.randrange(5)):
            value ^= 1 << rng.randrange(64)
        prints[i] = value
    prints = {i: v for i, v in prints.items() if v not in [prints[j] for j in range(i)]}
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()]
    for bits in (1, 2):
        want = {k: v for k, v in plain_groups(prints, bits).items() if k != v}
        for limit in (3, 1000):
            found = simhash.links(spark.createDataFrame(rows, "first_id long, fingerprint long"), bits, limit)
            assert {r.node: r.component for r in connected_components(found).collect()} == want


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    hub = spark.range(1001, 1400).select(F.lit(1000).cast("long").alias("u"), F.col("id").alias("v"))
    found = {r.node: r.component for r in connected_components(chain.union(hub)).collect()}
    assert found == {i: 0 for i in range(1, 300)} | {i: 1000 for i in range(1001, 1400)}


def test_repeated_passages_match_a_scan_of_all_windows(spark):
    rows = odd_rows()
    got = {r.doc_id: r for r in substring.remove_repeats(spark.createDataFrame(rows, SCHEMA), 50).collect()}
    seen: dict[tuple, int] = {}
    for doc_id, text, _ in rows:
        w = (text or "").encode().split()
        gone = set()
        for p in range(len(w) - 49):
            if seen.setdefault(tuple(w[p:p + 50]), doc_id) < doc_id:
                gone |= {*range(p, p + 50)}
        result = got[doc_id]
        assert (result.n_words, result.n_removed) == (len(w), len(gone))
        assert (result.text or "").encode().split() == [x for i, x in enumerate(w) if i not in gone]
        if not gone:
            assert result.text == text


def test_duplicate_removal_of_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert substring.remove_repeats(empty).count() == 0
