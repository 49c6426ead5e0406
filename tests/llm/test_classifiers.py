"""Classifiers learn from labelled rows of invented languages and tell held-out rows apart."""

import random

import numpy as np
import pyarrow as pa
from made_up import ODD_TEXTS, documents, words
from pyspark.sql import functions as F

from crumbwise.llm import language_id, quality_model, toxicity

SYLLABLES = {"aa": "ba ke lo mi nu", "bb": "sch wrt pfu zug ock", "cc": "é où ça lé tü"}


def test_factorisation_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    model = quality_model.FactorisationMachine(0.3, rng.normal(0, 0.2, (quality_model.FEATURES, 1 + quality_model.RANK)).astype(np.float32))
    rows = next(quality_model.features(pa.array(["a b b c!", "", None]), np.array([8, 0, 0])))
    for i, score in enumerate(model.scores(rows)):
        x, at = rows.value[rows.at[i]:rows.at[i + 1]], rows.index[rows.at[i]:rows.at[i + 1]]
        w = model.weights[at]
        pairs = sum(x[j] * x[k] * (w[j, 1:] @ w[k, 1:]) for j in range(len(x)) for k in range(j))
        assert abs(score - 1 / (1 + np.exp(-(0.3 + x @ w[:, 0] + pairs)))) < 1e-5


def test_forward_backward_equals_all_paths():
    rng = np.random.default_rng(0)
    model = language_id.Chain(["a", "b", "c"], None, rng.normal(0, 1, (3, 3)))
    emit = rng.random((9, 3)).astype(np.float32)
    got = model.marginals(emit, np.array([0, 5, 5, 9]))
    for a, b in ((0, 5), (5, 9)):
        total = np.zeros((b - a, 3))
        for path in np.ndindex(*(3,) * (b - a)):
            p = np.prod([emit[a + t, y] for t, y in enumerate(path)]) * np.exp(sum(model.moves[x, y] for x, y in zip(path, path[1:], strict=False)))
            total[np.arange(b - a), path] += p
        assert np.allclose(got[a:b], total / total.sum(1, keepdims=True), atol=1e-5)


def test_network_slopes_equal_differences():
    rng = np.random.default_rng(0)
    net, x, labels = toxicity.Network(rng), rng.normal(0, 1, (5, 3, 48)).astype(np.float32), np.array([1, 0, 1], np.float32)
    real = np.arange(5)[:, None] < np.array([5, 3, 1])

    def loss(x):
        return np.log1p(np.exp(-(2 * labels - 1) * net.run(x, real).astype(float))).mean()

    _, slopes = net.slopes(x, real, labels)
    for at in np.ndindex(5, 3):
        step = np.zeros_like(x)
        step[at] = 1e-2 * np.sign(slopes[at])
        assert abs((loss(x + step) - loss(x - step)) / 2e-2 - np.abs(slopes[at]).sum()) < 2e-3


def test_languages(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, SYLLABLES[lang], rng.choice([3, 80])), lang) for i in range(240) for lang in [rng.choice(list(SYLLABLES))]]
    odd = [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)] + [(None, None, "aa"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = language_id.predict(docs).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert sum(by_id[i].lang_pred == lang for i, _, lang in rows if by_id[i].held_out) >= 0.95 * sum(r.held_out for r in got if r.doc_id in range(240))
    for i, text in enumerate(ODD_TEXTS):
        assert (by_id[1000 + i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.predict(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in language_id.predict(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_words_of_mixed_text():
    rng = random.Random(5)
    column = [words(rng, s, 60) for s in SYLLABLES.values() for _ in range(30)]
    model = language_id.fit(pa.array(column), [lang for lang in SYLLABLES for _ in range(30)])
    mixed = words(rng, SYLLABLES["aa"], 15) + " " + words(rng, SYLLABLES["bb"], 15)
    found = [lang for _, lang, _ in language_id.label_words(model, mixed)]
    assert sum(a == b for a, b in zip(found, ["aa"] * 15 + ["bb"] * 15, strict=True)) >= 28


def _labelled(spark, spoil):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        text, bad = words(rng, SYLLABLES["aa"], rng.choice([20, 200])).split(), rng.random() < 0.3
        if bad:
            text = spoil(rng, text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(bad)))
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, None), rows[0]]
    return documents(spark, rows), spark.createDataFrame([*labels, (None, 1), (3, None), (5000, 1)], "doc_id long, label int"), dict(labels)


def _right(found, truth):
    held = [r for r in found if r.held_out and r.doc_id in truth]
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def test_quality(spark):
    docs, labels, truth = _labelled(spark, lambda rng, text: [w + rng.choice("#$%&") * 3 for w in text])
    found = quality_model.score(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert _right(found, truth) >= 0.95
    assert quality_model.score(docs.limit(0), labels).count() == 0
    assert quality_model.score(docs, labels.limit(0)).count() == len(found)


def test_toxicity(spark):
    def spoil(rng, text):  # made-up insults
        for _ in range(3):
            text.insert(rng.randrange(len(text)), rng.choice(["grumfozz", "grumpfizz", "grumwoxx"]))
        return text

    docs, labels, truth = _labelled(spark, spoil)
    found = toxicity.score(docs, labels).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    assert _right(found, truth) >= 0.95
    assert toxicity.score(docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity.score(docs, labels.limit(0)).collect()} == {0.0}
