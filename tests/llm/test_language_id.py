"""Language identification. Labelled texts are the example documents or short sentences made up here."""

from itertools import product

import numpy as np
import pytest

from folio.llm import jobs, language_id
from tests.llm.rows import ODD, documents

SENTENCES = {
    "en": "the weather was fine and they walked with their dogs through the wood while the others stayed there",
    "de": "das wetter war schön und sie gingen mit ihren hunden durch den wald während die anderen dort blieben",
    "el": "ο καιρός ήταν καλός και περπατούσαν με τα σκυλιά τους μέσα στο δάσος ενώ οι άλλοι έμειναν εκεί",
    "ru": "погода была хорошая и они гуляли с собаками по лесу а остальные остались там",
}


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame([(t, k) for k, t in SENTENCES.items()] * 3 + [(None, "fr"), ("sans langue", None)], "text string, lang string")


def judged(docs, labelled):
    return {r.doc_id: r for r in language_id.with_language(docs, labelled).collect()}


def test_best_labels_equal_brute_force():
    rng = np.random.default_rng(7)
    for size in [1, 2, 3, 5, 6] * 60:
        scores, switch = rng.normal(0, 3, (size, 3)), rng.choice([0.5, 2.0, 6.0])
        value = lambda path: sum(scores[i, k] for i, k in enumerate(path)) - switch * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, product(range(3), repeat=size)))
        assert value(language_id.best_labels(scores, switch)) == pytest.approx(best)


def test_spans_of_mixed_text(spark, labelled):
    parts = [SENTENCES["en"], SENTENCES["de"], SENTENCES["ru"]]
    text = "«" + "! 12 ".join(parts) + "."
    row = judged(documents(spark, [text, SENTENCES["el"].upper()]), labelled)[0]
    assert [s.lang for s in row.language.spans] == ["en", "de", "ru"]
    assert [text[s.start:s.start + s.length] for s in row.language.spans] == parts
    assert row.language.lang in ("en", "de") and 0.3 < row.language.score < 0.5
    assert row.word == "x" and row.n == 7  # other columns stay


def test_scripts_narrow_the_candidates(spark, labelled):
    found = judged(documents(spark, ["τους", "лесу", "lesu", "हिन्दी भाषा"]), labelled)
    assert [found[i].language.lang for i in range(2)] == ["el", "ru"]
    assert found[2].language.lang in ("en", "de")
    assert found[3].language.lang in SENTENCES and len(found[3].language.spans) == 1  # a script that nothing was learned in


def test_odd_texts_and_nothing_learned(spark, labelled):
    docs = documents(spark, [*ODD, "123 !?", "the dogs " * 100_000])
    found = judged(docs, labelled)
    for i, text in enumerate(ODD):
        letters = any(c.isalpha() for c in text or "")
        assert (found[i].language.lang != "und") == letters and 0 <= found[i].language.score <= 1
        assert bool(found[i].language.spans) == letters
    assert found[len(ODD)].language.lang == "und"
    assert found[len(ODD) + 1].language.lang == "en" and found[len(ODD) + 1].language.spans[0].length == 899_999
    assert {r.language.lang for r in judged(docs, labelled.limit(0)).values()} == {"und"}
    assert judged(docs.limit(0), labelled) == {}


def test_held_out_accuracy(spark, data_root):
    d = f"{data_root}/sf0.01"
    truth = {r.doc_id: r.lang for r in jobs.read(spark, d, "documents").collect()}
    found = [r for r in jobs.identify_languages(spark, d).collect()]
    held_out = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out]
    assert len(found) == len(truth) and len(held_out) > 100
    assert sum(held_out) / len(held_out) > 0.98
