"""Removal of word passages that an earlier document already has.

Seed and extend: anchors picked by winnowing (Schleimer et al., 2003) bring
together the places that may share a passage, and hashes of the text on both
sides decide how far the repeat reaches. Every passage of ``min_words`` words
contains at least one anchor that depends on the passage alone, so no repeat
is missed.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from carledger.llm.common import staged
from carledger.session import ship_package

WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def remove_repeats(docs: DataFrame, min_words: int = 50, anchor_words: int = 20) -> DataFrame:
    """Cut every word inside a passage that a document with a smaller id has too.

    A passage is ``min_words`` consecutive words; words are runs of non-blanks,
    compared unchanged. All passages are judged on the input, not on what is
    left. Returns ``doc_id``, ``text`` (each removed word goes with the blanks
    after it; an unharmed text stays as it was), ``n_words`` and ``n_removed``,
    row for row. A null text stays null and has no words. Repeats inside one
    document, and copies of a row under the same ``doc_id``, are left alone.
    Rows without ``doc_id`` neither lose words nor cost others any.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    runs = staged(_runs(texts.where("doc_id is not null"), min_words, anchor_words), "passage-runs")
    places = staged(_judge_runs(runs), "passage-places")
    windows = _windows(texts, places.where("not repeated"), min_words, anchor_words)
    cuts = places.where("repeated").select("doc_id", "start", "windows").union(_judge_windows(windows))
    by_doc = cuts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("cuts"))
    return _cut(texts.join(by_doc, "doc_id", "left"), min_words)


class Hashes:
    """Hashes of any stretch of a text's words, from sums over prefixes."""

    def __init__(self, words: list[bytes], base: int):
        values = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        steps = np.ones((2, len(words) + 1), np.uint64)
        steps[:, 1:] = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
        up, self.down = np.cumprod(steps, axis=1)
        self.sums = np.append(np.uint64(0), np.cumsum(values * up[:-1]))

    def of(self, start, size) -> np.ndarray:
        """Hashes of the ``size`` words from ``start`` on; both may be arrays."""
        value = (self.sums[start + size] - self.sums[start]) * self.down[start]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))


def find_anchors(hashes: Hashes, n_words: int, min_words: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor each window selects: its place and hash. Ties go to the leftmost."""
    grams = hashes.of(np.arange(n_words - anchor_words + 1), anchor_words)
    n = n_words - min_words + 1
    least, at = grams[:n].copy(), np.arange(n)
    for step in range(1, min_words - anchor_words + 1):
        lower = grams[step:step + n] < least
        least[lower] = grams[step:step + n][lower]
        at[lower] = np.flatnonzero(lower) + step
    return at, least


def _runs(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Per anchor, the windows that select it: first window, their number, hashes of anchor and stretch."""
    def run(batches):
        for batch in batches:
            ids, rows = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (text.as_py() or b"").split()
                if len(words) < min_words:
                    continue
                hashes = Hashes(words, BASES[0])
                at, least = find_anchors(hashes, len(words), min_words, anchor_words)
                start = np.append(0, np.flatnonzero(np.diff(at)) + 1)
                count = np.diff(np.append(start, len(at)))
                ids.append(np.full(len(start), doc_id))
                rows.append((start, count, least[start].view(np.int64), hashes.of(start, count + min_words - 1).view(np.int64)))
            if rows:
                start, count, anchor, stretch = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids), pa.int64()), pa.array(start, pa.int32()), pa.array(count, pa.int32()),
                     pa.array(anchor), pa.array(stretch)], ["doc_id", "start", "windows", "anchor", "stretch"])

    return texts.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start int, windows int, anchor long, stretch long")


def _judge_runs(runs: DataFrame) -> DataFrame:
    """Runs that are repeated as a whole, and those of which single windows may be.

    Occurrences with equal stretches are copies: all but those in the first
    document are repeats. Only the first one's windows need comparing with
    other stretches around the same anchor.
    """
    stretches = runs.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    several = stretches.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    shared = stretches.join(several, "anchor", "left").where("first_id < last_id or variants > 1")
    return runs.join(shared, ["anchor", "stretch"]).select(
        "doc_id", "start", "windows", (F.col("first_id") < F.col("doc_id")).alias("repeated"), "variants",
    ).where("repeated or variants > 1").drop("variants")


def _windows(texts: DataFrame, places: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """A row with a 128-bit hash for each window of the given runs."""
    def run(batches):
        for batch in batches:
            for doc_id, text, places in zip(*(batch.column(i) for i in range(3))):
                words = text.as_py().split()
                at = np.unique(np.concatenate([np.arange(p["start"], p["start"] + p["windows"]) for p in places.as_py()]))
                one, two = (Hashes(words, base).of(at, min_words).view(np.int64) for base in BASES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc_id.as_py()), pa.int64()), pa.array(at, pa.int32()), pa.array(one), pa.array(two)],
                    ["doc_id", "start", "one", "two"])

    by_doc = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    return texts.join(by_doc, "doc_id").select(F.col("doc_id").cast("long"), "text", "places").mapInArrow(
        run, "doc_id long, start int, one long, two long")


def _judge_windows(windows: DataFrame) -> DataFrame:
    windows = staged(windows, "passage-windows")
    first = windows.groupBy("one", "two").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return windows.join(first.where("first_id < last_id").drop("last_id"), ["one", "two"]).where("first_id < doc_id").select(
        "doc_id", "start", F.lit(1).alias("windows"))


def _cut(texts: DataFrame, min_words: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                words, cuts = (text or b"").split(), cuts.as_py()
                gone = covered(len(words), cuts or [], min_words)
                kept.append(drop_words(text, gone) if gone.any() else text)
                sizes.append(len(words))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    cut = texts.select("doc_id", "text", "cuts").mapInArrow(run, f"doc_id {kind}, text binary, n_words long, n_removed long")
    return cut.withColumn("text", F.col("text").cast("string"))


def covered(n_words: int, cuts: list[dict], min_words: int) -> np.ndarray:
    """Which words lie in a window of the given runs."""
    edge = np.zeros(n_words + 1, np.int64)
    np.add.at(edge, [c["start"] for c in cuts], 1)
    np.add.at(edge, [c["start"] + c["windows"] + min_words - 1 for c in cuts], -1)
    return np.cumsum(edge[:-1]) > 0


def drop_words(text: bytes, gone: np.ndarray) -> bytes:
    words = WORD.findall(text)
    lead = text[:len(text) - sum(map(len, words))]
    return lead + b"".join(w for w, g in zip(words, gone) if not g)
