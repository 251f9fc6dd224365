"""Mixing of documents so that each domain gets its target share of tokens.

Domains are soft: a classifier learnt from labelled documents gives each
document a probability for every domain. Projected-gradient least squares then
fits a rate, 0 or more, to each document so that the expected tokens by domain
meet the targets. A rate is how often a document is to be used: 0 drops it,
1.5 uses it once or twice.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carledger.llm.common import staged
from carledger.session import ship_package

BUCKETS = 1 << 14
#: How much rates near 1 count beside the gap to the targets.
NEARNESS = 1e-6


@dataclass
class Classifier:
    """Softmax regression on which hashed words a text has."""

    domains: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def posterior(self, buckets: np.ndarray) -> np.ndarray:
        return _softmax(self.weights[buckets].sum(axis=0) + self.bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    if not x.shape[-1]:
        return x
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def word_buckets(words: list[bytes]) -> np.ndarray:
    """The distinct hashed words, less the marks around them, in lower case."""
    return np.unique(np.array([zlib.crc32(w.strip(b".,;:!?\"'()")) for w in {*words}], np.int64) % BUCKETS)


def fit_classifier(docs: DataFrame, labelled: DataFrame, sample_rows: int = 4000, max_text_bytes: int = 1 << 18,
                   epochs: int = 150, rate: float = 0.02, decay: float = 1e-3) -> Classifier:
    """Learn domains from at most ``sample_rows`` labelled documents, spread over all ids.

    ``labelled`` has ``doc_id`` and ``domain``; rows with a null take no part,
    nor do texts of over ``max_text_bytes``, so the sample fits the driver. A
    single domain gets probability 1 everywhere. Without any labelled document
    there are no domains.
    """
    ship_package(docs.sparkSession)
    chosen = (labelled.where("doc_id is not null and domain is not null").select("doc_id", "domain")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).cast("binary").alias("text")).where(
        F.octet_length("text") <= max_text_bytes)

    def run(batches):
        for batch in batches:
            buckets = [word_buckets(t.as_py().split()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.list_(pa.int64())), batch.column(1)], ["buckets", "domain"])

    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", "domain").mapInArrow(
        run, "buckets array<long>, domain string").toArrow()
    if not rows.num_rows:
        return Classifier([], np.zeros((BUCKETS, 0)), np.zeros(0))
    names = rows.column("domain").to_pylist()
    domains = sorted(set(names))
    bags = [np.array(b, np.int64) for b in rows.column("buckets").to_pylist()]
    sizes = np.array([len(b) for b in bags])
    doc, word = np.repeat(np.arange(len(bags)), sizes), np.concatenate(bags)
    wanted = np.eye(len(domains))[[domains.index(n) for n in names]]
    weights, bias = np.zeros((BUCKETS, len(domains))), np.log(wanted.mean(axis=0))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, epochs + 1):
        columns = range(len(domains))
        logits = np.stack([np.bincount(doc, weights[word, k], len(bags)) for k in columns], axis=1) + bias
        off = (_softmax(logits) - wanted) / len(bags)
        slope = np.stack([np.bincount(word, off[doc, k], BUCKETS) for k in columns], axis=1) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        bias -= off.sum(axis=0)
    return Classifier(domains, weights.astype(np.float32), bias)


def domain_posteriors(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words between blanks) and ``posterior``, row for row.

    ``posterior`` is in the order of ``classifier.domains``. A null text has no
    tokens; a text without words gets what the classifier expects of any text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(classifier)

    def run(batches):
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                words = text.as_py().split()
                sizes.append(len(words))
                found.append(shared.value.posterior(word_buckets(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.float64()))],
                ["doc_id", "n_tokens", "posterior"])

    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).cast("binary").alias("text"))
    return texts.mapInArrow(
        run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, posterior array<double>")


def fit_rates(posteriors: DataFrame, targets: list[float], tolerance: float = 1e-6, max_steps: int = 60) -> DataFrame:
    """Add each document's ``rate`` so that expected tokens by domain meet ``targets``.

    ``targets`` are weights in the order of the posteriors; they are scaled to
    add up to all tokens. The squared gap between expected and target totals is
    made as small as rates of 0 or more allow; among equally good rates, those
    nearest to 1 are taken. Targets that no rates can meet give the closest
    totals. A table without tokens keeps rate 1.

    The gradient of a document's rate depends only on its posterior and on one
    number per domain. So all moves so far add up to one number per domain,
    from which rates start at 1 and are projected back to 0 where they would
    be negative. Each step is one aggregate over the documents, scaled by the
    domains' Gram matrix of those in use and halved until it descends.
    """
    size = len(targets)
    share = [F.col("posterior")[k] for k in range(size)]
    total = posteriors.agg(F.sum("n_tokens")).first()[0]
    if not total or not sum(targets):
        return posteriors.withColumn("rate", F.lit(1.0))
    wanted = np.array(targets) / sum(targets)

    def measured(moves: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """What is to be made small, its slope and its curvature."""
        rate, tokens = F.col("rate"), F.col("n_tokens")
        found = posteriors.withColumn("rate", _rate(moves, share)).agg(
            F.sum(tokens * rate * rate), *[F.sum(tokens * rate * s) for s in share],
            *[F.sum(F.when(rate > 0, tokens * a * b).otherwise(0.0)) for a in share for b in share]).first()
        found = np.array(found, float) / total
        value = found[0] / 2 + wanted @ moves + NEARNESS * moves @ moves / 2
        return value, wanted - found[1:size + 1] + NEARNESS * moves, found[size + 1:].reshape(size, size) + NEARNESS * np.eye(size)

    moves = np.zeros(size)
    value, slope, curve = measured(moves)
    for _ in range(max_steps):
        if np.abs(slope).max() <= tolerance:
            break
        step = np.linalg.solve(curve, slope)
        while np.abs(step).max() > 1e-12 * (1 + np.abs(moves).max()):
            after = measured(moves - step)
            if after[0] <= value - 1e-4 * slope @ step:
                break
            step = step / 2
        else:
            break
        moves = moves - step
        value, slope, curve = after
    return posteriors.withColumn("rate", _rate(moves, share))


def _rate(moves: np.ndarray, share: list) -> F.Column:
    return F.greatest(F.lit(0.0), 1.0 - sum((float(m) * s for m, s in zip(moves, share)), F.lit(0.0)))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rate of every document for the target weights by domain.

    Returns ``doc_id``, ``n_tokens``, ``posterior`` (a map by domain) and
    ``rate``, row for row. Domains without a target get weight 0. A target for
    a domain that no labelled document has is left out, and the others share
    its weight; if none is left, every rate is 1.
    """
    classifier = fit_classifier(docs, labelled)
    posteriors = staged(domain_posteriors(docs, classifier), "domain-posteriors")
    rated = fit_rates(posteriors, [targets.get(d, 0.0) for d in classifier.domains])
    names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    return rated.withColumn("posterior", F.map_from_arrays(names, "posterior"))


def copies(rate, key) -> F.Column:
    """Whole number of uses with the rate as its mean, always the same for a key."""
    return F.floor(rate + F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 20)) / (1 << 20)).cast("int")
