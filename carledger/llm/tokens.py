"""Token counts of whole texts, with the tokenizer's library as the authority.

A byte-level tokenizer never merges across the point where a blank follows a
non-blank character. A text therefore splits into pieces, each a run of
non-blanks with the blank before it, that can be encoded one by one. Most
pieces of a corpus are few and repeat, so their lengths are looked up and
only new ones are encoded.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carledger.session import ship_package

#: White space as Unicode defines it; Python's \s also takes U+001C to U+001F.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: How byte-level tokenizers split a piece further.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARKS = ".,;:!?|*#$%&"
CHUNK_CHARS = 1 << 20
CACHE_ENTRIES = 1 << 20
_TOKENIZERS: dict[str, "Lengths"] = {}
_ENCODERS: dict[str, "TokenIds"] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, frequent: int = 1 << 16, sample_rows: int = 20_000,
                 cache_entries: int = CACHE_ENTRIES) -> DataFrame:
    """Count the bytes and tokens of every text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per input
    row; a null text counts as empty. No begin, end or padding tokens are
    added; special tokens written out in a text count as the library counts
    them. ``tokenizer_file`` is a ``.json`` file of the tokenizers library or
    a ``.model`` file of sentencepiece, readable on every worker.

    Lengths come from two tiers: a broadcast table of at most ``frequent``
    pieces, chosen from about ``sample_rows`` documents, and a cache of at
    most ``cache_entries`` pieces in each worker. Both only save time: a piece
    found in neither is encoded, so every count is exact and no piece is
    shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    common = _frequent_lengths(texts, tokenizer_file, frequent, sample_rows) if splits_at_blanks(tokenizer_file) else {}
    table = spark.sparkContext.broadcast(common)

    def run(batches):
        lengths = _lengths(tokenizer_file, cache_entries)
        for batch in batches:
            counts = [n for part in chunks(batch.column(1)) for n in lengths.count(part, table.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    sizes = texts.select(F.struct("doc_id", F.octet_length("text").cast("long").alias("n_bytes")).alias("doc_id"), "text")
    kind = sizes.schema["doc_id"].dataType.simpleString()
    return sizes.mapInArrow(run, f"doc_id {kind}, n_tokens long").select("doc_id.doc_id", "doc_id.n_bytes", "n_tokens")


def chunks(column):
    """Lists of consecutive texts, each of about a million characters or one longer text."""
    part, size = [], 0
    for value in column:
        text = value.as_py()
        part.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def splits_at_blanks(tokenizer_file: str) -> bool:
    """Whether the tokenizer splits texts the byte-level way, without rewriting them."""
    if not tokenizer_file.endswith(".json"):
        return False
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    return (spec.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space"))


def load_encoder(tokenizer_file: str):
    """A function from texts to token ids, the strings that are special tokens, and the number of ids."""
    if tokenizer_file.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file)
        return (lambda texts: model.encode(texts, num_threads=1)), [], model.get_piece_size()
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers
    model = tokenizers.Tokenizer.from_file(tokenizer_file)
    model.no_truncation()
    model.no_padding()
    special = [t.content for t in model.get_added_tokens_decoder().values()]
    return (lambda texts: [x.ids for x in model.encode_batch_fast(texts, add_special_tokens=False)]), special, model.get_vocab_size()


def ranked_encoder(tokenizer_file: str):
    """The same byte-level BPE in tiktoken, which encodes single pieces about three times as fast.

    It merges by rank alone, so it gives the same ids only where every merge
    makes the next higher id; None where that doesn't hold.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)["model"]
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    ids = [model["vocab"].get(m, -1) for m in merges]
    if ids != sorted(set(ids)) or model.get("ignore_merges"):
        return None
    import tiktoken
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    made = {*merges, *value}
    ranks = {bytes(map(value.__getitem__, t)): i for t, i in model["vocab"].items() if t in made}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Lengths:
    """Token counts of texts, piece by piece, with a bounded cache of new pieces."""

    def __init__(self, tokenizer_file: str, cache_entries: int):
        encode, self.special, _ = load_encoder(tokenizer_file)
        self.encode = lambda texts: [len(ids) for ids in encode(texts)]
        self.by_piece = splits_at_blanks(tokenizer_file)
        self.cache: dict[str, int] = {}
        self.cache_entries = cache_entries

    def count(self, texts: list[str], common: dict[str, int]) -> list[int]:
        if not self.by_piece:
            return self.encode(texts)
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.special)}
        pieces = [[] if i in whole else PIECES.findall(t) for i, t in enumerate(texts)]
        if len(self.cache) > self.cache_entries:
            self.cache = {}
        new = list(set().union(*pieces).difference(common, self.cache))
        self.cache.update(zip(new, self.encode(new)))
        get, more = common.get, self.cache
        counts = [sum([get(p) or more[p] for p in ps]) for ps in pieces]
        for i, n in zip(whole, self.encode([texts[i] for i in whole])):
            counts[i] = n
        return counts


def _lengths(tokenizer_file: str, cache_entries: int) -> Lengths:
    """One per worker process: the cache outlives a task."""
    if tokenizer_file not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_file] = Lengths(tokenizer_file, cache_entries)
    return _TOKENIZERS[tokenizer_file]


def _frequent_lengths(texts: DataFrame, tokenizer_file: str, frequent: int, sample_rows: int) -> dict[str, int]:
    """Token counts of the pieces seen most often in a sample of the texts."""
    share = sample_rows / max(texts.count(), 1)
    sample = texts if share >= 1 else texts.sample(share, seed=1)

    def tally(batches):
        for batch in batches:
            seen = Counter()
            for part in chunks(batch.column(0)):
                for text in part:
                    seen.update(PIECES.findall(text))
            top = seen.most_common(frequent)
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"])

    rows = (sample.select("text").mapInArrow(tally, "piece string, n long").where(F.length("piece") <= 64)
            .groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(frequent).collect())
    pieces = [r.piece for r in rows]
    return dict(zip(pieces, map(len, load_encoder(tokenizer_file)[0](pieces))))


class PieceIds(dict):
    """Packed ids by piece, encoded when first asked for.

    A word and the marks after it are split by the tokenizer in any case, so
    they are looked up apart before the piece is encoded as a whole.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        apart = len(word) < len(piece) and word[-1:].isalpha()
        value = self[piece] = self[word] + self[piece[len(word):]] if apart else self.encode(piece)
        return value


class TokenIds:
    """Token ids of texts as packed little-endian integers, with a bounded cache of pieces."""

    def __init__(self, tokenizer_file: str):
        self.encode_texts, self.special, self.vocabulary = load_encoder(tokenizer_file)
        self.by_piece = splits_at_blanks(tokenizer_file)
        self.ranked = ranked_encoder(tokenizer_file) if self.by_piece else None
        self.type, self.code = ("<u2", "H") if self.vocabulary <= 1 << 16 else ("<u4", "I")
        encode = self.ranked or (lambda piece: self.encode_texts([piece])[0])
        self.cache = PieceIds(lambda piece: self.pack(encode(piece)))

    @classmethod
    def shared(cls, tokenizer_file: str) -> "TokenIds":
        """One per worker process: the cache outlives a task."""
        if tokenizer_file not in _ENCODERS:
            _ENCODERS[tokenizer_file] = cls(tokenizer_file)
        return _ENCODERS[tokenizer_file]

    def packed(self, texts: list[str]) -> list[bytes]:
        return [self.pack(ids) for ids in self.encode_texts(texts)]

    def pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_piece:
            return self.packed(texts)
        whole = [i for i, t in enumerate(texts) if any(s in t for s in self.special)]
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        encoded = [b"".join(map(self.cache.__getitem__, PIECES.findall(t))) for t in texts]
        for i, ids in zip(whole, self.packed([texts[i] for i in whole])):
            encoded[i] = ids
        return encoded
