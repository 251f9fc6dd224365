"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, labelled only as a whole. Every passage is
encoded, a gated attention layer weighs the passages, and the weighted mean
is scored (Ilse et al., "Attention-based Deep Multiple Instance Learning",
2018). So a long text is judged by the passages that tell, wherever they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carledger.session import ship_package

PASSAGE_BYTES = 512
CHUNK_PASSAGES = 4096
PLAIN = 129
KINDS = 8


def _kinds() -> np.ndarray:
    """Kind of each byte: lower, upper, digit, blank, line end, stop, symbol, beyond ASCII."""
    kind = np.full(256, 6, np.int64)
    for value, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                     b" \t", b"\n\r", b".,;:?'\"-()")):
        kind[list(members)] = value
    kind[128:] = 7
    return kind


KIND = _kinds()


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and each text's number of passages.

    A passage is 512 bytes. Its features are the shares of the byte values
    (those beyond ASCII together) and of the steps between kinds of bytes,
    which show case, word lengths and runs of symbols. An empty text has one
    passage of zeros.
    """
    counts = np.array([max(1, -(-len(t) // PASSAGE_BYTES)) for t in texts])
    lengths = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(np.cumsum(counts) - counts, lengths) + inside // PASSAGE_BYTES
    total = int(counts.sum())
    plain = np.bincount(passage * PLAIN + np.minimum(data, PLAIN - 1), minlength=total * PLAIN).reshape(total, PLAIN)
    kind = KIND[data]
    same = passage[1:] == passage[:-1]
    steps = (passage[1:] * KINDS + kind[:-1]) * KINDS + kind[1:]
    steps = np.bincount(steps[same], minlength=total * KINDS * KINDS).reshape(total, KINDS * KINDS)
    size = np.maximum(plain.sum(axis=1, keepdims=True), 1)
    return np.sqrt(np.hstack([plain, steps]) / size).astype(np.float32), counts


@dataclass
class Model:
    """Weights of the passage encoder, the gated attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _forward(self.weights, (features - self.mean) / self.scale, counts)["p"]


def _forward(w: dict, x: np.ndarray, counts: np.ndarray) -> dict:
    starts, bag = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (value * gate) @ w["attend"]
    a = np.exp(e - np.maximum.reduceat(e, starts)[bag])
    a /= np.add.reduceat(a, starts)[bag]
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-(z @ w["score"] + w["score_bias"])))
    return {"bag": bag, "starts": starts, "h": h, "value": value, "gate": gate, "a": a, "z": z, "p": p}


def _gradients(w: dict, x: np.ndarray, counts: np.ndarray, y: np.ndarray) -> dict:
    f = _forward(w, x, counts)
    bag, h, value, gate, a = f["bag"], f["h"], f["value"], f["gate"], f["a"]
    d = (f["p"] - y) / len(y)
    dz = d[:, None] * w["score"]
    da = (dz[bag] * h).sum(axis=1)
    de = a * (da - np.add.reduceat(a * da, f["starts"])[bag])
    dvalue = de[:, None] * w["attend"] * gate * (1 - value ** 2)
    dgate = de[:, None] * w["attend"] * value * gate * (1 - gate)
    dh = a[:, None] * dz[bag] + dvalue @ w["value"].T + dgate @ w["gate"].T
    dh *= 1 - h ** 2
    return {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "value": h.T @ dvalue, "gate": h.T @ dgate,
            "attend": (value * gate).T @ de, "score": f["z"].T @ d, "score_bias": d.sum()}


def train(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, hidden: int = 16, epochs: int = 300,
          rate: float = 0.01, decay: float = 1e-3) -> Model:
    """Fit all layers together with Adam on the log loss of the document labels."""
    rng = np.random.default_rng(0)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 0.02
    x, y = (features - mean) / scale, labels.astype(np.float32)
    shapes = {"encode": (x.shape[1], hidden), "encode_bias": (hidden,), "value": (hidden, hidden),
              "gate": (hidden, hidden), "attend": (hidden,), "score": (hidden,), "score_bias": ()}
    w = {k: np.asarray(rng.normal(0, 1 / np.sqrt(s[0]) if s else 0, s), np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, epochs + 1):
        for k, g in _gradients(w, x, counts, y).items():
            g = g + decay * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return Model(mean, scale, w)


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000,
        max_text_bytes: int = 1 << 18) -> Model | float:
    """Learn from at most ``sample_rows`` labelled documents, spread over all ids.

    ``labels`` has ``doc_id`` and a 0/1 column; rows with a null take no part,
    nor do texts of over ``max_text_bytes``, so the sample fits the driver.
    Where the sample has one label only, its share of ones is returned in
    place of a model; without any labelled document that is 1.0.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .select("doc_id", F.col(label).cast("int").alias("wanted")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
             .where(F.octet_length("text") <= max_text_bytes).join(F.broadcast(chosen), "doc_id"))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                features, counts = encode_passages(part.column("text").to_pylist())
                ends = np.cumsum(counts)
                rows = [features[e - n:e].astype("<f4").tobytes() for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), part.column("wanted")], ["features", "wanted"])

    rows = texts.select("doc_id", "text", "wanted").mapInArrow(run, "features binary, wanted int").toArrow()
    wanted = rows.column("wanted").to_numpy()
    if len(set(wanted)) < 2:
        return float(wanted.mean()) if len(wanted) else 1.0
    bags = [np.frombuffer(b, "<f4").reshape(-1, PLAIN + KINDS * KINDS) for b in rows.column("features").to_pylist()]
    return train(np.vstack(bags), np.array([len(b) for b in bags]), wanted)


def score(docs: DataFrame, model: Model | float) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, row for row.

    A null text counts as empty; an empty text is scored like any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            texts, scores, start = batch.column(1).to_pylist(), [], 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (size < CHUNK_PASSAGES or end == start):
                    size += len(texts[end]) // PASSAGE_BYTES + 1
                    end += 1
                scores.append(_score_texts(shared.value, texts[start:end]))
                start = end
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate([*scores, np.zeros(0)]), pa.float64())], ["doc_id", "score"])

    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def _score_texts(model: Model | float, texts: list[bytes]) -> np.ndarray:
    if isinstance(model, float):
        return np.full(len(texts), model)
    return model.score(*encode_passages(texts)).astype(np.float64)
