"""Near words, forms and roots against comparisons of all pairs in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from carledger.llm import spelling
from carledger.llm.suffix_index import SuffixIndex


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed: int, alphabet: str, sizes: range, n: int) -> list[str]:
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(alphabet, k=rng.choice(sizes))) for _ in range(n)})


def test_index_finds_all_words_one_error_away():
    for words in (made_up_words(1, "ab", range(1, 8), 150), made_up_words(2, "aé中𝄞", range(1, 5), 200), ["aaaa", "aaa", "aa" * 300], ["x"]):
        index, every = SuffixIndex(words), np.arange(len(words))
        number, found = index.one_error(every, np.zeros(len(words), int), index.lengths)
        assert {*zip(number, found)} == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if near(a, b)}
        half = index.lengths // 2
        number, found = index.one_error(every, half, index.lengths)
        assert {*zip(number, found)} == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                                         if near(a, b) and b.startswith(a[:half[i]]) and near(a[half[i]:], b[half[i]:])}


def test_near_words_equal_all_pairs(spark):
    words = made_up_words(3, "abc", range(1, 9), 500) + ["prefix" + w for w in made_up_words(4, "xyz", range(1, 6), 120)]
    want = {(a, b) for a in words for b in words if near(a, b)}
    table = spark.createDataFrame([(w,) for w in words + words[:5] + [None, ""]], "word string")
    for limit in (10, 100_000):
        got = spelling.near_words(table, limit).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def plain_forms(counts: dict[str, int], ratio: int) -> list[tuple]:
    rows, form = [], {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(w, o))
        form[w] = others[0][1] if others and -others[0][0] >= ratio * n else None
        rows.append((w, form[w], n, len(others), counts.get(form[w])))
    root = lambda w: root(form[w]) if form[w] else w
    return sorted((w, f, root(w), *rest) for w, f, *rest in rows)


def test_forms_and_roots_of_texts(spark):
    """Made-up texts with chains of variants, ties, capitals and letters beyond ASCII."""
    chain = {"walking": 700, "walkin": 130, "walkn": 26, "wakn": 5, "wélkin": 6, "Wélkin": 4, "ÉTUDES": 9, "éTUDES": 90, "abcdeé": 20, "abcdef": 4}
    texts = [f"{w}, " * n for w, n in chain.items()] + [None, "", "12 ?", "walking" + "x" * 200_000]
    texts += [" ".join(random.Random(5).choices(made_up_words(6, "abé", range(3, 6), 150), k=6000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 5}
    found = spelling.group_variants(spelling.count_words(docs, min_chars=4, min_count=5), ratio=5).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == plain_forms(counts, 5)
    assert {r.word: r.root for r in found}["wakn"] == "walking"


def test_no_words(spark):
    assert spelling.group_variants(spelling.count_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
