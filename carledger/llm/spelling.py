"""Groups spelling variants: rare words one character away from a far more frequent one.

One differing character leaves one half of a word intact. So words are dealt
out by their halves, and each task indexes its share of the vocabulary
(:mod:`carledger.llm.suffix_index`), matches the half exactly and goes on
through the other half allowing one error.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from carledger.llm.common import staged
from carledger.llm.suffix_index import SuffixIndex
from carledger.session import ship_package

#: Latin letters, accented ones included.
LETTERS = "A-Za-zÀ-ÿ"
COUNTED_WORDS = 1 << 19
GROUP_WORDS = 50_000
BLOCK_WORDS = 100_000
KEY = ["backward", "size", "left", "right"]


def count_words(docs: DataFrame, letters: str = LETTERS, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of some length and frequency.

    Words are the longest runs of ``letters`` with only A-Z lowered. Null texts
    have none. Each task adds up its counts before they are shuffled.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        runs, counts = re.compile(f"[{letters}]+"), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(runs.findall(text.as_py().lower().decode()))
                if len(counts) >= COUNTED_WORDS:
                    yield _counted(counts, min_chars)
                    counts = Counter()
        yield _counted(counts, min_chars)

    # Lowered as bytes, where only A-Z have a lower case.
    texts = docs.where("text is not null").select(F.col("text").cast("binary"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _counted(counts: Counter, min_chars: int) -> pa.RecordBatch:
    kept = [w for w in counts if len(w) >= min_chars]
    return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([counts[w] for w in kept], pa.int64())], ["word", "n"])


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """All ordered pairs ``word``, ``near`` of one inserted, deleted or replaced character.

    ``vocabulary`` has the column ``word``; null and empty words take no part,
    and repeated ones count once.
    """
    ship_package(vocabulary.sparkSession)
    rows = _dealt(_halves(vocabulary.where("word != ''").select("word").distinct()), group_words)
    rows = rows.select("backward", "text", "size", "left", "right", _group().alias("group"))

    def search(batches):
        for block in _blocks(batches):
            for backward in (False, True):
                part = block.filter(pa.compute.equal(block.column("backward"), backward))
                if part.num_rows:
                    yield _near(part, backward)

    # Whole groups come one after another, so that a block never cuts one.
    grouped = rows.repartition("group").sortWithinPartitions("backward", "group")
    return grouped.mapInArrow(search, "word string, near string").distinct()


def _halves(words: DataFrame) -> DataFrame:
    """Each word read from both ends, with the first half fixed, for itself and for words one shorter or longer."""
    both = words.select(F.explode(F.array(F.struct(F.lit(False).alias("backward"), F.col("word").alias("text")),
                                          F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("text")))).alias("w")).select("w.*")
    length = F.char_length("text")
    sized = both.select("*", F.explode(F.array(length - 1, length, length + 1)).alias("size")).where("size > 0")
    half = F.floor((F.col("size") + F.col("backward").cast("int")) / 2).cast("int")
    return sized.select("backward", "text", "size", half.alias("left"), F.lit(0).alias("right"))


def _group() -> Column:
    """Hash of what a word shares with all that can be found beside it: both fixed ends and the length sought."""
    length = F.char_length("text")
    return F.xxhash64(*KEY, F.substring("text", F.lit(1), F.col("left")), F.substring("text", length - F.col("right") + 1, F.col("right")))


def _dealt(rows: DataFrame, group_words: int) -> DataFrame:
    """Split groups of over ``group_words`` by further fixed characters until none is left.

    The open part between the fixed ends is halved: the error is in one half
    or in the other, and the half without it becomes fixed.
    """
    while True:
        sizes = rows.groupBy(_group().alias("group"), (F.col("size") - F.col("left") - F.col("right")).alias("open")).agg(F.count("*").alias("n"))
        crowded = staged(sizes.where((F.col("n") > group_words) & (F.col("open") > 1)).select("group"), "crowded-words")
        if crowded.isEmpty():
            return rows
        keyed = rows.withColumn("group", _group())
        half = F.floor((F.col("size") - F.col("left") - F.col("right")) / 2).cast("int")
        ends = F.array(F.struct((F.col("left") + half).alias("left"), "right"), F.struct("left", (F.col("size") - F.col("left") - half).alias("right")))
        split = keyed.join(crowded, "group", "left_semi").select("backward", "text", "size", F.explode(ends).alias("ends"))
        rows = staged(keyed.join(crowded, "group", "left_anti").drop("group").unionByName(
            split.select("backward", "text", "size", "ends.left", "ends.right")), "dealt-words")


def _blocks(batches):
    """Tables of whole groups, of about ``BLOCK_WORDS`` rows or one larger group."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_WORDS:
            table = pa.Table.from_batches(held)
            group = table.column("group").to_numpy()
            before = np.flatnonzero(group != group[-1])
            if len(before):
                yield table.slice(0, before[-1] + 1)
                held = table.slice(before[-1] + 1).to_batches()
                size = table.num_rows - before[-1] - 1
    if size:
        yield pa.Table.from_batches(held)


def _near(rows: pa.Table, backward: bool) -> pa.RecordBatch:
    text = rows.column("text").combine_chunks().dictionary_encode()
    words = text.dictionary.to_pylist()
    index = SuffixIndex(words)
    word, size, left, right = text.indices.to_numpy(), *(rows.column(c).to_numpy() for c in ("size", "left", "right"))
    asks = index.lengths[word] == size
    number, near = index.one_error(word[asks], left[asks], (size - right)[asks])
    if backward:
        words = [w[::-1] for w in words]
    words = pa.array(words, pa.string())
    return pa.RecordBatch.from_arrays([words.take(pa.array(word[asks][number])), words.take(pa.array(near))], ["word", "near"])


def group_variants(counts: DataFrame, ratio: int = 5, group_words: int = GROUP_WORDS) -> DataFrame:
    """The usual form of each word, from words with their counts (``word``, ``n``).

    Adds ``n_near``, the number of words one character away; ``form``, the most
    frequent of these (ties: the first in code-point order) if it is at least
    ``ratio`` times as frequent, else null; ``form_n``, its count; and
    ``root``, where following the forms ends. Words are expected once each.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    counts = staged(counts, "word-counts")
    other = counts.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = near_words(counts, group_words).join(other, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = F.col("best.near_n") >= ratio * F.col("n")
    words = staged(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, F.col("best.near_n")).alias("form_n")), "word-forms")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with each form, which bounds the way to the root; each round doubles what is covered.
    low, high = counts.agg(F.min("n"), F.max("n")).first()
    steps = math.log((high or 1) / max(1, low or 1), ratio) + 1
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
