"""Spelling variants against a brute force over words made up here."""

import random
import re
from collections import Counter

import pytest

from folio.llm import spelling_variants
from tests.llm.rows import ODD


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def brute_force(texts, least_letters, min_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    n = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in n.items() if k >= min_count and len(w) >= least_letters}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v)) for w in n if near[w]}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return [(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n]


@pytest.mark.parametrize("least_letters,min_count,ratio", [(6, 5, 5), (1, 1, 2), (3, 2, 2)])
def test_equals_brute_force(spark, least_letters, min_count, ratio):
    rng = random.Random(ratio)
    texts = [*ODD, *["xy" * 2000, "xy" * 2000 + "x"] * 5, *["colouur"] * 6, *["colour"] * 40, *["colours"] * 300]
    for _ in range(250):
        word = "".join(rng.choices("aabéÉ", k=rng.randint(1, 8)))
        texts += [f"{word}, {word.upper()}."] * int(rng.paretovariate(0.5) % 60)
    found = spelling_variants.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"),
                                                least_letters=least_letters, min_count=min_count, ratio=ratio).collect()
    expected = brute_force(texts, least_letters, min_count, ratio)
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert any(r[1] and r[1] != r[2] for r in expected)  # some forms lead on


def test_empty_table(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string, id int")).collect() == []
