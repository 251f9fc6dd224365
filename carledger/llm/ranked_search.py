"""Ranks all documents for each item of a query set by the terms they share.

The search runs in reverse: the small side, the items, makes the inverted
index. It is broadcast, each document's term counts stream through it, and
every task keeps a heap of the best documents for each item. Only these heaps
are merged. A term counts the more, the fewer documents hold it, and the less,
the more terms its document has.
"""

from __future__ import annotations

import heapq
import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from carledger.llm.common import staged
from carledger.session import ship_package

#: Digits and letters in lower case, and all bytes of characters beyond ASCII; the rest separates terms.
TERM_BYTES = bytes(c if chr(c) in string.ascii_lowercase + string.digits or c > 127 else 32
                   for c in bytes(range(256)).lower())
#: How many (item, term) pairs are broadcast at once.
BLOCK_POSTINGS = 2_000_000
SCORE_CELLS = 1 << 21


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z lowered."""
    return (text or b"").translate(TERM_BYTES).split()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` (long) and ``text``, ``items`` needs ``item_id``
    and ``text``. Documents that share no term of any weight with an item are
    not ranked for it; equal scores go by ascending ``doc_id``. Rows with a
    null id take no part, and null texts have no terms. Repeated documents are
    ranked apart; items with the same id are one item with the terms of all.

    Items are searched in blocks of about ``block_postings`` terms, so the
    broadcast index stays bounded however many items there are.
    """
    ship_package(docs.sparkSession)
    postings = staged(_item_terms(items), "item-terms")
    blocks = max(1, math.ceil(postings.count() / block_postings))
    parts = [_search(docs, postings.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _item_terms(items: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            found = [sorted({*terms(t.as_py())}) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], ["item_id", "terms"])

    texts = items.where("item_id is not null").select("item_id", F.col("text").cast("binary"))
    kind = texts.schema["item_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"item_id {kind}, terms array<binary>").select("item_id", F.explode("terms").alias("term")).distinct()


class ItemIndex:
    """Inverted index of a block of items: which items hold each term."""

    def __init__(self, postings: pa.Table):
        column = postings.column("term").combine_chunks().dictionary_encode()
        items = postings.column("item_id").combine_chunks().dictionary_encode()
        self.ids, self.number = items.dictionary, {t.as_py(): i for i, t in enumerate(column.dictionary)}
        held, holder = column.indices.to_numpy(), items.indices.to_numpy()
        order = np.argsort(held, kind="stable")
        self.items = holder[order]
        self.first = np.searchsorted(held[order], np.arange(len(self.number) + 1))

    def counts(self, text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of terms of a text, and which terms of the items it has how often."""
        found = terms(text)
        known = np.fromiter(map(self.number.get, found, [-1] * len(found)), np.int64, len(found))
        which, times = np.unique(known[known >= 0], return_counts=True)
        return len(found), which, times


def _search(docs: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """The best documents of each task for each item of one block."""
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(ItemIndex(postings.toArrow()))

    def count(batches):
        for batch in batches:
            found = [index.value.counts(t.as_py()) for t in batch.column(1)]
            sizes, which, times = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(which, pa.list_(pa.int64())).cast(pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "times"])

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    counted = staged(texts.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0"), "document-terms")
    documents, total = counted.agg(F.count("*"), F.sum("n")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    weight = np.zeros(len(index.value.number), np.int64)
    for term, df in zip(*holders.to_pydict().values()):
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))

    def search(batches):
        heaps = Heaps(index.value, k)
        for batch in batches:
            heaps.add(batch, weight, documents, total)
        yield from heaps.batches()

    kind = postings.schema["item_id"].dataType.simpleString()
    return counted.mapInArrow(search, f"item_id {kind}, doc_id long, score long")


class Heaps:
    """The ``k`` best documents seen so far for each item."""

    def __init__(self, index: ItemIndex, k: int):
        self.index, self.k = index, k
        self.best: list[list[tuple[int, int]]] = [[] for _ in range(len(index.ids))]
        self.floor = np.ones(len(index.ids), np.int64)

    def add(self, batch: pa.RecordBatch, weight: np.ndarray, documents: int, total: int) -> None:
        step = max(1, SCORE_CELLS // max(1, len(self.best)))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            ids, sizes = part.column(0).to_numpy(), part.column(1).to_numpy()
            held = part.column(2)
            doc = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy(zero_copy_only=False))
            self._offer(ids, self._scores(doc, held.flatten().to_numpy(), part.column(3).flatten().to_numpy(), weight,
                                          100 - 90 + 90 * sizes * documents // total))

    def _scores(self, doc, term, times, weight, long) -> np.ndarray:
        """Exact score of every document (row) for every item (column)."""
        value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * long[doc]))
        first, after = self.index.first[term], self.index.first[term + 1]
        holders = after - first
        ends = np.cumsum(holders)
        item = self.index.items[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - holders), holders)]
        scores = np.zeros((len(long), len(self.best)), np.int64)
        np.add.at(scores.reshape(-1), np.repeat(doc * len(self.best), holders) + item, np.repeat(value, holders))
        return scores

    def _offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Push what can still be among the best; a score under the item's floor can't."""
        if len(ids) > self.k and len(self.best):
            self.floor = np.maximum(self.floor, np.partition(scores, -self.k, axis=0)[-self.k])
        for row, item in zip(*np.nonzero(scores >= self.floor)):
            heap, entry = self.best[item], (int(scores[row, item]), -int(ids[row]))
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.floor[item] = max(self.floor[item], heap[0][0])

    def batches(self):
        for at in range(0, len(self.best), 10_000):
            heaps = self.best[at:at + 10_000]
            item = np.repeat(np.arange(at, at + len(heaps)), [len(h) for h in heaps])
            found = [entry for heap in heaps for entry in heap]
            yield pa.RecordBatch.from_arrays(
                [self.index.ids.take(pa.array(item)), pa.array([-d for _, d in found], pa.int64()), pa.array([s for s, _ in found], pa.int64())],
                ["item_id", "doc_id", "score"])
