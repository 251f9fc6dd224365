"""Language of texts and of their parts, word by word.

A word's script narrows the languages it can be in, its letter triples score
those that are left, and a Viterbi pass with a penalty for each switch labels
the spans of texts that mix languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carledger.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 15
CHUNK_CHARS = 1 << 19

#: First and last code point of the main blocks of each script; all else is one further script.
SCRIPTS = [
    ("Latin", 0x41, 0x24F), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x370, 0x3FF), ("Greek", 0x1F00, 0x1FFF),
    ("Cyrillic", 0x400, 0x52F), ("Armenian", 0x530, 0x58F), ("Hebrew", 0x590, 0x5FF), ("Arabic", 0x600, 0x6FF),
    ("Arabic", 0x750, 0x77F), ("Devanagari", 0x900, 0x97F), ("Bengali", 0x980, 0x9FF), ("Gurmukhi", 0xA00, 0xA7F),
    ("Gujarati", 0xA80, 0xAFF), ("Tamil", 0xB80, 0xBFF), ("Telugu", 0xC00, 0xC7F), ("Kannada", 0xC80, 0xCFF),
    ("Malayalam", 0xD00, 0xD7F), ("Sinhala", 0xD80, 0xDFF), ("Thai", 0xE00, 0xE7F), ("Lao", 0xE80, 0xEFF),
    ("Tibetan", 0xF00, 0xFFF), ("Myanmar", 0x1000, 0x109F), ("Georgian", 0x10A0, 0x10FF), ("Ethiopic", 0x1200, 0x137F),
    ("Khmer", 0x1780, 0x17FF), ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x4DBF), ("Han", 0x4E00, 0x9FFF),
    ("Han", 0x20000, 0x323AF), ("Hangul", 0x1100, 0x11FF), ("Hangul", 0xAC00, 0xD7AF),
]
SCRIPT_NAMES = ["Other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]
_TABLES: list[np.ndarray] = []


def _script_table() -> np.ndarray:
    """Script number of every letter, -1 for all that is no letter; built once per process."""
    if not _TABLES:
        table = np.zeros(0x110000, np.int8)
        for name, first, last in SCRIPTS:
            table[first:last + 1] = SCRIPT_NAMES.index(name)
        table[[not chr(c).isalpha() for c in range(0x110000)]] = -1
        _TABLES.append(table)
    return _TABLES[0]


@dataclass
class Words:
    """The words of some texts: runs of letters, with the triples inside them."""

    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    triples: np.ndarray
    first: np.ndarray


def _lower(text: str) -> str:
    """Lower case that keeps every character's place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def find_words(texts: list[str]) -> Words:
    """``triples`` has a hashed triple per letter; ``first`` is each text's first word, and the end."""
    line = "\n".join(["", *map(_lower, texts), ""])
    points = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    script = _script_table()[points]
    letter = script >= 0
    points = np.where(letter, points, 32)
    mixed = points[:-2] * 0x9E3779B1 + points[1:-1] * 0x85EBCA77 + points[2:] * 0xC2B2AE3D
    mixed = ((mixed ^ (mixed >> 15)) * 0x2C1B3C6D >> 17) & (BUCKETS - 1)
    at = np.flatnonzero(letter)
    opens = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    rank = np.searchsorted(at, opens)
    lengths = np.diff(np.append(rank, len(at)))
    ends = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(opens, lengths, script[opens], mixed[at - 1].astype(np.int64), np.searchsorted(opens, ends))


@dataclass
class Model:
    """``triples``: log probability by bucket and language; ``allowed``: by script and language."""

    languages: list[str]
    triples: np.ndarray
    allowed: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        scores = np.add.reduceat(self.triples[words.triples], np.cumsum(words.lengths) - words.lengths)
        allowed = self.allowed[words.scripts]
        scores = np.where(allowed, scores, scores.min(axis=1, keepdims=True) - 50)
        return np.where(allowed.any(axis=1, keepdims=True), scores, 0).astype(np.float32)


def fit(docs: DataFrame, min_script_share: float = 0.01) -> Model:
    """Count letter triples and scripts by ``lang`` over all rows of ``docs``.

    Rows with a null ``lang`` or ``text`` are left out. The counts that reach
    the driver are at most 32,768 buckets and the scripts for each language.
    A language is a candidate for words in the scripts that hold at least
    ``min_script_share`` of its words. Without any rows there are no languages.
    """
    ship_package(docs.sparkSession)
    width = BUCKETS + len(SCRIPT_NAMES)

    def tally(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                total = seen.setdefault(lang, np.zeros(width, np.int64))
                for part in parts(texts):
                    words = find_words(part)
                    total += np.bincount(words.triples, minlength=width)
                    total[BUCKETS:] += np.bincount(words.scripts, minlength=len(SCRIPT_NAMES))
        for lang, total in seen.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slot), pa.string()), pa.array(slot, pa.int32()), pa.array(total[slot])],
                ["lang", "slot", "n"])

    rows = (docs.where("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(tally, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((width, len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    counts[rows.column("slot").to_numpy(), [place[n] for n in names]] = rows.column("n").to_numpy()
    triples, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    return Model(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32),
                 scripts > min_script_share * scripts.sum(axis=0))


def parts(texts: list[str]):
    """Lists of consecutive texts of about half a million characters together, or one longer text."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word when every switch inside a text costs ``penalty``.

    ``first`` holds the texts' first words, and the end. All texts advance
    together, one word a step, longest first so that those at their end drop out.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = first[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0) + 1), side="right")
    own, back = np.arange(scores.shape[1]), np.zeros(scores.shape, np.int16)
    total = np.zeros((len(sizes), scores.shape[1]))
    for t, k in enumerate(running):
        now, word = total[:k], begin[:k] + t
        best = now.argmax(axis=1)
        switched = now[np.arange(k), best] - (penalty if t else 0)
        back[word] = np.where(now >= switched[:, None], own, best[:, None])
        total[:k] = np.maximum(now, switched[:, None]) + scores[word]
    label = np.zeros(len(scores), np.int64)
    current = total.argmax(axis=1)
    for t in range(len(running) - 1, -1, -1):
        k, word = running[t], begin[:running[t]] + t
        label[word] = current[:k]
        current[:k] = back[word, current[:k]]
    return label


def identify(docs: DataFrame, model: Model, penalty: float = 10.0) -> DataFrame:
    """Label every whole text and its spans with languages.

    Returns ``doc_id``, ``lang_pred``, ``score`` and ``spans``, row for row.
    ``lang_pred`` is the language of most letters (ties: the first in order of
    name), ``score`` their share of all letters, and ``spans`` lists
    (``start``, ``length``, ``lang``) in characters, where each span reaches to
    the start of the next. A null text, a text without letters and any text
    under a model without languages give ``und``, 0 and no spans.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            results = []
            for texts in parts([t or "" for t in batch.column(1).to_pylist()]):
                results += label_texts(shared.value, texts, penalty)
            langs, scores, spans = zip(*results) if results else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("lang", pa.string())])))],
                ["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, spans array<struct<start:bigint,length:bigint,lang:string>>")


def label_texts(model: Model, texts: list[str], penalty: float) -> list[tuple[str, float, list[dict]]]:
    words = find_words(texts)
    if not model.languages:
        return [(UNDETERMINED, 0.0, []) for _ in texts]
    label = best_path(model.word_scores(words), words.first, penalty)
    results, offset = [], 1
    for text, a, b in zip(texts, words.first, words.first[1:]):
        if a == b:
            results.append((UNDETERMINED, 0.0, []))
        else:
            letters = np.bincount(label[a:b], words.lengths[a:b], len(model.languages))
            top = int(letters.argmax())
            turns = np.append(0, np.flatnonzero(np.diff(label[a:b])) + 1)
            starts = words.starts[a:b][turns] - offset
            starts[0] = 0
            spans = [{"start": int(s), "length": int(e - s), "lang": model.languages[label[a + t]]}
                     for s, e, t in zip(starts, np.append(starts[1:], len(text)), turns)]
            results.append((model.languages[top], float(letters[top] / letters.sum()), spans))
        offset += len(text) + 1
    return results
