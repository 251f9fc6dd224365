"""Token counts and packed sequences against the tokenizer's own output."""

from __future__ import annotations

import os
import time
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from carledger.llm import packing, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILE = os.path.join(FOLDER, "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no folder with vocabularies")

#: Made-up texts with all kinds of blanks, marks, scripts and a special token written out.
TEXTS = ["a  b", "a \n  b ", "x   y  z   ", "it's 12² ½ don't!!", "<|endoftext|> hi", "\x1c a\x1f b", "日本語 text  テ", " ", "", None,
         "\n\n a\t\tb", "é ", "​ x", "😀😀 ok", "\x85 q", "a\r\n b", "word,word. Word;", "long " * 3000, "it's", "it's"]


def test_counts_equal_the_library(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = tokenizers.Tokenizer.from_file(FILE)
    for frequent in (0, 5, 1000):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(df, FILE, frequent=frequent).collect()}
        assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                       for i, t in enumerate(TEXTS)}


def test_counts_with_sentencepiece(spark):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    got = tokens.count_tokens(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), file).collect()
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(model.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_packing_is_an_exact_round_trip(spark):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    library = tokenizers.Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(df, FILE, end_id=1, window=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS * 3):
        joined = [x for start, ids in sorted(pieces[i]) for x in ids]
        assert joined == library.encode(text or "", add_special_tokens=False).ids + [1]
    sizes = []
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        sizes.append(end)
    assert max(sizes) == 256 and sum(s < 256 for s in sizes) <= 1


def test_windows_are_filled_with_like_texts():
    rng = np.random.default_rng(0)
    topics = [rng.integers(100 * k, 100 * k + 100, (20, 60)) for k in range(5)]
    ids = [topics[i % 5][i // 5].astype("<u2") for i in range(100)]
    rarity = np.ones(500, np.float32)
    pieces, _ = packing.fill_windows(ids, rarity, 240, -1)
    by_window = defaultdict(set)
    for doc, _, _, sequence, _ in pieces:
        by_window[sequence].add(doc % 5)
    assert np.mean([len(t) == 1 for t in by_window.values()]) > 0.7


def test_matches_come_best_first_and_equal_ones_in_order():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        for scores in (rng.random(size) * (rng.random(size) < 0.6), rng.integers(0, 4, size).astype(float)):
            assert list(packing.ranked(scores)) == sorted(np.flatnonzero(scores).tolist(), key=lambda d: (-scores[d], d))


def test_many_short_texts_in_one_shard():
    rng = np.random.default_rng(6)
    ids = [np.append(x, 1) for x in rng.integers(2, 20_000, (100_000, 10))]
    rarity = np.ones(20_000, np.float32)
    start = time.process_time()
    pieces, _ = packing.fill_windows(ids, rarity, 2048, 0)
    assert time.process_time() - start < 20
    assert sum(p[2] for p in pieces) == 1_100_000 and len({p[0] for p in pieces}) == 100_000
