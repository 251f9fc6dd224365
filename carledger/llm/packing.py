"""Packing of documents into fixed windows, each filled with texts on like matters.

The documents are dealt into shards by a lexical key. Each shard has an
inverted index scored by BM25: an unused document opens a window, and the
unused ones that match it best fill the window. The last is cut where the
window ends, and its rest opens the next one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from carledger.llm.common import staged
from carledger.llm.tokens import TokenIds, chunks
from carledger.session import ship_package

K1, B = 1.2, 0.75
QUERY_TERMS = 16
COMMON_SHARE = 0.1
SHARD_TOKENS = 1 << 21
PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 2048) -> DataFrame:
    """Cut all documents into pieces and pack these into windows of ``window`` tokens.

    A document is the token ids of its whole text, then ``end_id``; a null
    text counts as empty. Returns a row per piece: ``doc_id``, ``start`` (ids
    of the document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in that sequence, and ``ids`` as little-endian 32-bit integers.
    Every id is in exactly one piece and sequences have no gaps. Only the last
    sequence of a shard (about two million tokens) may be shorter than the
    window. Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    tokens = staged(tokenize(docs, tokenizer_file, end_id), "packing-tokens")
    texts = tokens.where("ids is not null").drop("holders")
    total, count = texts.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0)), F.count("*")).first()
    holders = tokens.where("holders is not null").select(F.posexplode("holders")).groupBy("pos").agg(F.sum("col").alias("n"))
    rarity = spark.sparkContext.broadcast(_rarity(holders, count))
    id_type = TokenIds.shared(tokenizer_file).type

    def run(batches):
        number = (TaskContext.get().partitionId() << 33) - 1
        for doc_ids, ids in _shards(batches, id_type):
            pieces, number = fill_windows(ids, rarity.value, window, number)
            doc, start, length, sequence, offset = np.array(pieces, np.int64).reshape(-1, 5).T
            cut = [ids[d][a:a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length)]
            sizes = np.array([len(x) for x in ids])
            for at in range(0, len(doc), 10_000):
                part = slice(at, at + 10_000)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(doc[part])), *map(pa.array, (start[part], length[part], sizes[doc[part]],
                     sequence[part], offset[part])), pa.array(cut[part], pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    shards = texts.repartitionByRange(max(1, total // SHARD_TOKENS), "topic", "doc_id").sortWithinPartitions("topic", "doc_id")
    return shards.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, {PIECE}")


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``ids``, ``doc_tokens`` and ``topic`` of every document.

    ``topic`` is the document's first id in a fixed random order of all ids, a
    min-hash that puts texts with like words side by side. A task's last row
    has only ``holders``: how many of its documents hold each id.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encoder = TokenIds.shared(tokenizer_file)
        names = ["doc_id", "ids", "doc_tokens", "topic", "holders"]
        holders, none = np.zeros(encoder.vocabulary, np.int32), pa.list_(pa.int32())
        order = np.random.default_rng(0).permutation(encoder.vocabulary).astype(np.int32)
        end, kind_of_id = np.array([end_id], encoder.type).tobytes(), pa.null()
        for batch in batches:
            kind_of_id = batch.column(0).type
            ids, sizes, topics = [], [], []
            for texts in chunks(batch.column(1)):
                for value in encoder.encode(texts):
                    found = np.frombuffer(value, encoder.type)
                    held = np.zeros(len(holders), bool)
                    held[found] = True
                    holders += held
                    topics.append(int(order[found].min(initial=encoder.vocabulary)))
                    sizes.append(len(found) + 1)
                    ids.append(value + end)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(topics, pa.int32()),
                 pa.nulls(len(ids), none)], names)
        if kind_of_id != pa.null():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind_of_id), pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int32()),
                 pa.array([holders], none)], names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {kind}, ids binary, doc_tokens long, topic int, holders array<int>")


def _rarity(holders: DataFrame, count: int) -> np.ndarray:
    """Inverse document frequency by token id over all documents; 0 for ids in over a tenth of them.

    One number per id of the vocabulary reaches the driver.
    """
    rows = holders.toArrow()
    held = np.zeros(rows.num_rows)
    held[rows.column("pos").to_numpy()] = rows.column("n").to_numpy()
    rarity = np.log1p((count - held + 0.5) / (held + 0.5))
    return np.where((held > 0) & (held <= max(2, COMMON_SHARE * count)), rarity, 0).astype(np.float32)


def _shards(batches, id_type: str):
    """Consecutive documents of about two million tokens together, or one longer document."""
    names, ids, size = [], [], 0
    for batch in batches:
        at = 0
        for i, value in enumerate(batch.column(1)):
            ids.append(np.frombuffer(value.as_py(), id_type))
            size += len(ids[-1])
            if size >= SHARD_TOKENS:
                yield pa.concat_arrays([*names, batch.column(0).slice(at, i + 1 - at)]), ids
                names, ids, size, at = [], [], 0, i + 1
        names.append(batch.column(0).slice(at))
    if ids:
        yield pa.concat_arrays(names), ids


class Index:
    """Inverted index of one shard with a BM25 weight in each posting."""

    def __init__(self, ids: list[np.ndarray], rarity: np.ndarray):
        self.ids, self.rarity, self.size = ids, rarity, len(ids)
        lengths = np.array([len(x) for x in ids])
        term, doc = np.concatenate(ids), np.repeat(np.arange(self.size), lengths)
        telling = rarity[term] > 0
        key, times = np.unique(term[telling].astype(np.int64) * self.size + doc[telling], return_counts=True)
        term, self.doc = np.divmod(key, self.size)
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = rarity[term] * times * (K1 + 1) / (times + norm[self.doc])
        self.first = np.searchsorted(term, np.arange(len(rarity) + 1))

    def scores(self, query: int) -> np.ndarray:
        """BM25 of all documents for the most telling terms of one of them."""
        term, times = np.unique(self.ids[query][self.rarity[self.ids[query]] > 0], return_counts=True)
        best = np.argsort(-self.rarity[term] * times / (times + K1), kind="stable")[:QUERY_TERMS]
        spans = [slice(self.first[t], self.first[t + 1]) for t in term[best]]
        if not spans:
            return np.zeros(self.size)
        return np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), self.size)


def ranked(scores: np.ndarray):
    """Documents with a score, best first and equal ones in order; sorts only as many as are asked for."""
    left, size = np.flatnonzero(scores), 32
    while len(left):
        found = scores[left]
        least = np.partition(found, -size)[-size] if len(left) > size else 0
        best = left[found >= least]
        yield from best[np.argsort(-scores[best], kind="stable")].tolist()
        left, size = left[found < least], 8 * size


def fill_windows(ids: list[np.ndarray], rarity: np.ndarray, window: int, number: int) -> tuple[list[tuple], int]:
    """Pieces (document, start, length, sequence, offset) of one shard, and the last sequence's number.

    Sequences are numbered from ``number`` + 1. Where no unused document
    shares a telling term with the seed, the next one in order fills up.
    """
    index, pieces = Index(ids, rarity), []
    unused, done, following = np.ones(len(ids), bool), [0] * len(ids), 0
    space, matches = 0, None

    def place(doc: int) -> None:
        nonlocal space, number, matches
        unused[doc] = False
        while done[doc] < len(ids[doc]):
            if not space:
                space, number, matches = window, number + 1, None
            size = min(space, len(ids[doc]) - done[doc])
            pieces.append((doc, done[doc], size, number, window - space))
            done[doc] += size
            space -= size

    doc = 0
    while following < len(ids):
        if not unused[following]:
            following += 1
            continue
        if space:
            if matches is None:
                matches = ranked(index.scores(doc))
            doc_next = next((d for d in matches if unused[d]), following)
        else:
            doc_next = following
        before = number
        place(doc_next)
        doc = doc_next if number > before else doc
    return pieces, number
