"""Quality, language and domain models: held-out accuracy and rows that are out of the ordinary."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carledger.llm import language, mixing, quality, queries

SCHEMA = "doc_id long, text string, lang string, score string"


def test_quality_on_held_out_documents(spark, sf_small):
    found = queries.quality_scores(spark, sf_small).where("held_out").join(
        spark.read.parquet(f"{sf_small}/labels.parquet"), "doc_id")
    right = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95


def test_languages_on_held_out_documents(spark, sf_small):
    found = queries.document_languages(spark, sf_small).where("held_out").join(
        spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_quality_gradients_match_differences():
    rng = np.random.default_rng(1)
    w = {k: rng.normal(0, 0.5, s) for k, s in {"encode": (6, 3), "encode_bias": (3,), "value": (3, 3), "gate": (3, 3),
                                               "attend": (3,), "score": (3,), "score_bias": ()}.items()}
    x, counts, y = rng.normal(size=(7, 6)), np.array([3, 1, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = quality._forward(w, x, counts)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, slope in quality._gradients(w, x, counts, y).items():
        place = (0,) * np.ndim(w[name])
        w[name] = np.array(w[name], dtype=float)
        w[name][place] += 1e-5
        above = loss()
        w[name][place] -= 2e-5
        assert np.asarray(slope)[place] == pytest.approx((above - loss()) / 2e-5, abs=1e-6)
        w[name][place] += 1e-5


def test_scores_of_odd_rows_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (2, "", None, "x"), (None, "a", None, "x"), (3, "b " * 90_000, None, "x")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()] == [1.0] * 4
    both = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (3, None)], "doc_id long, quality int")
    scores = quality.score(docs, quality.fit(docs, both)).collect()
    assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)


def test_spans_of_mixed_and_other_scripts(spark):
    rng = random.Random(0)
    vocabulary = {"aa": "banana canal havana", "bb": "quick jinx fuzzy", "cc": "добро город слово"}
    rows = [(i, " ".join(rng.choices(v.split(), k=60)), lang, "") for i, (lang, v) in enumerate([*vocabulary.items()] * 5)]
    model = language.fit(spark.createDataFrame(rows, SCHEMA))
    mixed = "banana canal havana banana canal quick jinx fuzzy quick jinx fuzzy"
    texts = [mixed, "слово", "123 !", None, "", "ΑΒΓ", "İ banana canal"]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert [(mixed[s.start:s.start + s.length].split()[0], s.lang) for s in found[0].spans] == [("banana", "aa"), ("quick", "bb")]
    assert found[1].lang_pred == "cc"
    assert [found[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3
    assert found[6].lang_pred == "aa"


def test_best_path_equals_full_search():
    rng = np.random.default_rng(0)
    first = np.array([0, 5, 5, 6, 12])
    scores = rng.normal(0, 2, (12, 3))
    label = language.best_path(scores, first, 1.5)

    def value(path, a):
        return sum(scores[a + i, k] for i, k in enumerate(path)) - 1.5 * sum(x != y for x, y in zip(path, path[1:]))

    for a, b in zip(first, first[1:]):
        paths = np.stack(np.meshgrid(*[range(3)] * (b - a)), -1).reshape(-1, b - a) if b > a else [()]
        assert value(label[a:b], a) == pytest.approx(max(value(p, a) for p in paths))


@pytest.mark.parametrize("low, high, target", [(0.0, 1.0, 0.7), (0.02, 0.98, 0.9), (0.3, 0.7, 0.69), (0.3, 0.7, 0.95), (0.1, 0.6, 0.05)])
def test_rates_reach_the_closest_totals(spark, low, high, target):
    """With two domains all reachable totals lie between the outermost posteriors, so the closest are known."""
    rng = random.Random(0)
    rows = [(i, rng.randrange(50, 500), (lambda p: [p, 1 - p])(rng.uniform(low, high))) for i in range(500)]
    rated = mixing.fit_rates(spark.createDataFrame(rows, "doc_id long, n_tokens long, posterior array<double>"), [target, 1 - target]).collect()
    total = sum(n for _, n, _ in rows)
    got = np.array([sum(r.n_tokens * r.rate * r.posterior[k] for r in rated) / total for k in (0, 1)])
    wanted, shares = np.array([target, 1 - target]), [p for _, _, (p, _) in rows]
    edge = np.array([min(max(target, min(shares)), max(shares)), 0.0])
    edge[1] = 1 - edge[0]
    closest = edge * (wanted @ edge) / (edge @ edge)
    assert min(r.rate for r in rated) >= 0
    assert got == pytest.approx(closest, abs=2e-3)


def test_mixing_rates_of_stored_tables(spark, sf_small):
    found = queries.mixing_rates(spark, sf_small)
    sums = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("posterior")[d]) / F.sum("n_tokens") for d in queries.DOMAIN_TARGETS]
    assert list(found.agg(*sums).first()) == pytest.approx(list(queries.DOMAIN_TARGETS.values()), abs=1e-4)


def test_mix_without_labels_uses_every_document_once(spark):
    docs = spark.createDataFrame([(1, "a b", None, ""), (2, None, None, "")], SCHEMA)
    mixed = mixing.mix(docs, spark.createDataFrame([], "doc_id long, domain string"), {"clean": 1.0}).collect()
    assert [r.rate for r in mixed] == [1.0, 1.0]
