"""The quality classifier and the language model, on held-out rows and against plain formulas."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from folio.llm import language_model, quality_model, word_values
from tests.llm.rows import ODD, documents, words


def test_quality_model_on_held_out_texts(spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        w = words(rng, rng.randint(30, 200))
        good = i % 4 > 0
        texts.append(" ".join(w) if good else " ".join(x + rng.choice(["###", "$$$"]) for x in w) if i % 8 else " ".join(w).upper())
        labels.append((i, int(good)))
    table = spark.createDataFrame(labels[:300] + [(None, 1), (3, None), (9999, 0), (4, 7)], "doc_id long, quality int")
    rows = quality_model.with_quality_score(documents(spark, texts + ODD), table).select("doc_id", "quality_score").collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.quality_score <= 1 for r in rows)
    held = [r for r in rows if 300 <= r.doc_id < 400]
    assert sum((r.quality_score >= 0.5) == bool(labels[r.doc_id][1]) for r in held) >= 97


def test_quality_model_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.quality_score for r in quality_model.with_quality_score(documents(spark, ["a", None]), none).collect()} == {0.5}
    ones = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    assert all(r.quality_score > 0.5 for r in quality_model.with_quality_score(documents(spark, ["a", None]), ones).collect())


def test_lasso_weights_are_the_least_loss():
    """At the minimum, a weight's slope equals the penalty where the weight isn't zero, and is no larger elsewhere."""
    rng = np.random.default_rng(4)
    fits = rng.random((300, 8)) < 0.4
    fits[:, 7] = fits[:, 6]
    labels = (rng.random(300) < 1 / (1 + np.exp(-2.0 * fits[:, 0] + 1.5 * fits[:, 1]))).astype(float)
    counts = rng.integers(1, 5, 300).astype(float)
    weights = quality_model.lasso_weights(fits, labels, counts, 0.02, exact_to=1e-9)
    wrong = counts / counts.sum() * (1 / (1 + np.exp(-weights[0] - fits @ weights[1:])) - labels)
    slopes = fits.T @ wrong
    assert abs(wrong.sum()) < 1e-6 and np.abs(slopes).max() <= 0.02 + 1e-6
    used = weights[1:] != 0
    assert used[:2].all() and not used.all()
    assert np.allclose(slopes[used], -0.02 * np.sign(weights[1:][used]), atol=1e-6)


def test_quality_model_with_clashing_columns_and_repeated_documents(spark):
    """An id's label counts once, however many rows the id has."""
    docs = documents(spark, ["one two three", "a ### b", None]).selectExpr("*", "'x' AS label", "1 AS stats", "2 AS quality")
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    once = quality_model.with_quality_score(docs, labels)
    twice = quality_model.with_quality_score(docs.unionByName(docs.where("doc_id = 0")), labels.unionByName(labels))
    assert once.columns == [*docs.columns, "quality_score"]
    assert {(r.doc_id, r.quality_score) for r in once.collect()} == {(r.doc_id, r.quality_score) for r in twice.collect()}


SMALL = language_model.Sampling(chains=2, sweeps=6, settling=3)


def test_seating_matches_the_expected_tables():
    """Without a discount, the expected number of tables has a closed form."""
    n, strength = 500, 3.0
    seated = language_model.seat(np.full(4000, n), np.zeros(4000, int), np.ones(4000), strength, 0.0, np.random.default_rng(1))
    assert seated.mean() == pytest.approx(sum(strength / (strength + i) for i in range(n)), rel=0.02)


def test_predictions_sum_to_one(spark):
    """After every word, however rare, over all words and a new one."""
    rng = random.Random(2)
    vocabulary = words(rng, 80)
    texts = [" ".join(rng.choices(vocabulary, range(1, 81), k=40)) for _ in range(60)]
    found, pairs, new, *_ = language_model.probabilities(documents(spark, texts).select("text"), SMALL)
    found, own = found.collect(), Counter()
    for r in pairs.collect():
        assert 0 < r.own < 1
        own[r.context] += r.own
    parent = sum(r.parent for r in found) + new
    assert len(found) == len(set(vocabulary)) + 1 and min(r.parent for r in found) > 0
    assert all(own[r.word] + r.back * parent == pytest.approx(1, abs=1e-6) for r in found)


def test_rare_words_are_predicted_from_their_context(spark):
    """3,000 words, each always followed by the same one: any next word is far likelier than one out of order."""
    names = [f"w{i}" for i in range(3000)]
    texts = [" ".join(names[i:i + 30]) for i in range(0, 3000, 10)]
    for at in (5, 2905):
        texts += [" ".join(names[at:at + 20]), " ".join(names[at:at + 20:2] + names[at + 1:at + 20:2])]
    rows = language_model.score_documents(documents(spark, texts), "doc_id < 300", SMALL).where("doc_id >= 300").collect()
    scores = [r.score for r in sorted(rows, key=lambda r: r.doc_id)]
    assert scores[0] > scores[1] + 20 and scores[2] > scores[3] + 20


def test_scores(spark, monkeypatch):
    rng = random.Random(4)
    follow = {w: rng.sample(vocabulary, 3) for vocabulary in [words(rng, 60)] for w in vocabulary}
    texts = list(ODD)
    for _ in range(300):
        w = [rng.choice(list(follow))]
        while len(w) < 60:
            w.append(rng.choice(follow.get(w[-1], list(follow))) if rng.random() < 0.97 else words(rng, 1)[0] + str(rng.randrange(99)))
        texts.append(" ".join(w))
    monkeypatch.setattr(language_model, "common_words", lambda t: word_values.common_words(t, 70))
    docs = documents(spark, [*texts, texts[50]], [*range(len(texts)), 50])
    rows = language_model.score_documents(docs, "doc_id % 10 != 0", SMALL).collect()
    assert len(rows) == len(texts) + 1
    cut = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), " "]
    counts = Counter(x for i, t in enumerate(texts) if i % 10 for x in cut(t)) + Counter(x for x in cut(texts[50]) if 50 % 10)
    total, kinds, held, plain = sum(counts.values()), len(counts), 0.0, 0.0
    for r in rows:
        t = cut(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(counts[x] > 0 for x in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (kinds + 1))) for x in t))
        if r.doc_id % 10 == 0 and r.doc_id >= len(ODD):
            held, plain = held + r.score, plain + r.base_score
    assert held > 0.8 * plain  # both are negative


def test_no_training_text(spark):
    rows = language_model.score_documents(documents(spark, ["a b", None]), "false", SMALL).collect()
    assert len(rows) == 2 and all(r.train_tokens == 0 and r.n_known == 0 and math.isfinite(r.score) for r in rows)


@pytest.mark.parametrize("common", [70, 100_000])
def test_scores_equal_a_plain_sum_over_tokens(spark, monkeypatch, common):
    """Every pair counts, also one that occurs once and holds rare words."""
    rng = random.Random(6)
    vocabulary = words(rng, 300)
    texts = [" ".join(rng.choices(vocabulary, range(1, 301), k=rng.randint(0, 50))) for _ in range(200)]
    used = []
    probabilities = language_model.probabilities

    def kept(*x):  # the tables behind these rows are removed once the model is written
        result = probabilities(*x)
        used.extend([result[0].collect(), result[1].where("n > 1").collect(), *result[2:4]])
        return result

    monkeypatch.setattr(language_model, "probabilities", kept)
    monkeypatch.setattr(language_model, "common_words", lambda t: word_values.common_words(t, common))
    rows = language_model.score_documents(documents(spark, texts), "doc_id % 4 != 0", SMALL).collect()

    found, pairs, new, d = used
    name = {xxhash.xxh3_64_intdigest(w) - (1 << 64) * (xxhash.xxh3_64_intdigest(w) >> 63): w for w in [*vocabulary, " "]}
    word = {name[r.word]: r for r in found}
    own = {(name[r.context], name[r.word]): r.own for r in pairs}
    cut = lambda t: [*t.split(), " "]
    seen = Counter(pair for i, t in enumerate(texts) if i % 4 for pair in zip([" ", *cut(t)], cut(t)))
    for pair, n in seen.items():
        if n == 1:
            own[pair] = (1 - d) / (SMALL.strength + word[pair[0]].n)
    assert set(own) == set(seen) and min(seen.values()) == 1
    for r in rows:
        t, total = cut(texts[r.doc_id]), 0.0
        for u, w in zip([" ", *t], t):
            back = word[u].back if u in word else 1
            total += math.log10(own.get((u, w), 0) + back * word[w].parent) if w in word else math.log10(new * back)
        assert r.score == pytest.approx(total, abs=1e-6)
    assert len(rows) == len(texts)
