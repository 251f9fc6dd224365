"""Near-duplicate groups by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from carledger.llm.common import staged
from carledger.llm.components import connected_components
from carledger.session import ship_package

BLOCK_BITS = 16
BLOCKS = 4
BUCKET_LIMIT = 64
VOTES = 1 << 16


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                          bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Give each document its fingerprint and the group of its near-duplicates.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Two documents are linked when their fingerprints differ in at most
    ``max_distance`` bits (1 or 2). Returns ``doc_id``, ``fingerprint`` (long)
    and ``component_id``, the smallest ``doc_id`` reachable over links. Texts
    without words, null ones included, have fingerprint zero. Repeated rows
    come back repeated. Rows without ``doc_id`` join no group unless others
    share their fingerprint, whose group they then get.
    """
    prints = staged(fingerprints(docs, shingle_words), "simhash")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    distinct = staged(distinct, "simhash-distinct")
    roots = connected_components(links(distinct, max_distance, bucket_limit))
    groups = distinct.join(roots, distinct.first_id == roots.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash of each text, as a signed long.

    Words are runs of non-blank bytes with A-Z lowered. A bit is set when more
    than half of the XXH64 hashes (seed 42) of the word shingles have it set.
    A text of fewer words has one shingle; a text without words gives zero.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            values = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long")


def simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    count = len(words) - size + 1
    for at in range(0, count, VOTES):
        hashes = [digest(line[a:b - 1], 42) for a, b in zip(starts[at:min(at + VOTES, count)], ends[at + size - 1:])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def links(distinct: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Pairs ``u``, ``v`` that connect all fingerprints within ``max_distance`` bits.

    Fingerprints are split into four blocks. Two differing bits touch at most
    two of them, so a close pair agrees on the other two: fingerprints meet in
    buckets of equal block pairs, and the Hamming distance decides. A bucket
    of more than ``bucket_limit`` fingerprints is not paired up. There each
    fingerprint is entered under itself and under each single-bit change; two
    are within two bits exactly if they share such an entry, and an entry has
    at most 33 owners. So links stay complete and grow in proportion.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    masks = [sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in pair) for pair in combinations(range(BLOCKS), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = distinct.select(
        "first_id", "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(m).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
                            for m in signed])).alias("bucket"),
    ).select("first_id", "fingerprint", "bucket.mask", "bucket.part")
    sizes = entries.groupBy("mask", "part").agg(F.count("*").alias("members")).where("members > 1")
    entries = staged(entries.join(sizes, ["mask", "part"]), "simhash-buckets")
    return _paired(entries.where(F.col("members") <= bucket_limit), max_distance).union(
        _midpoints(entries.where(F.col("members") > bucket_limit), max_distance))


def _paired(entries: DataFrame, max_distance: int) -> DataFrame:
    a, b = entries.alias("a"), entries.alias("b")
    close = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    same = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.part") == F.col("b.part"))
    return a.join(b, same & (F.col("a.first_id") > F.col("b.first_id")) & close).select(
        F.col("a.first_id").alias("u"), F.col("b.first_id").alias("v"))


def _midpoints(entries: DataFrame, max_distance: int) -> DataFrame:
    flips = [0, *(1 << b for b in range(63)), -(1 << 63)]
    middle = entries.select("first_id", "fingerprint", "mask", "part", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    middle = middle.where(F.col("flip").bitwiseAND(F.col("mask")) == 0).select(
        "first_id", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    centre = F.col("first_id") if max_distance == 2 else F.when(F.col("fingerprint") == F.col("middle"), F.col("first_id"))
    nearest = middle.groupBy("middle").agg(F.min(centre).alias("v"), F.count("*").alias("owners")).where(
        "owners > 1 and v is not null")
    return middle.join(nearest, "middle").where("first_id != v").select(F.col("first_id").alias("u"), "v")
