"""Phrase mining against a brute force over small texts made up here."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from folio.llm import phrases
from tests.llm.rows import ODD

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, longest, min_count, absorbed, best):
    found, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            found.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    rows = []
    frequent = {x: a for x, a in found.items() if a >= min_count and len(x[1]) > 1}
    for (lang, words), a in frequent.items():
        cuts = [(1000 * a * total[lang] // (found[lang, words[:k]] * found[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        inside = any(g == lang and len(w) > len(words) and 100 * n >= absorbed * a and any(w[i:i + len(words)] == words for i in range(len(w)))
                     for (g, w), n in frequent.items())
        if not inside:
            rows.append((lang, " ".join(words), a, found[lang, words[:k]], found[lang, words[k:]], total[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    out = []
    for lang, *rest in rows:
        ranks[lang] += 1
        if best is None or ranks[lang] <= best:
            out.append((lang, ranks[lang], *rest))
    return out


def texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "New", "york", "é", "city", "of", "x y", "a-b", "İ", "of", "the", "the"]
    for _ in range(n):
        yield ("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "!?"]) for _ in range(rng.randint(0, 60)))
               + "New York City of the", rng.choice(["en", "en", "en", "fr", None, ""]))


@pytest.mark.parametrize("longest,min_count,absorbed,best,shard", [(5, 8, 100, None, 10**7), (5, 5, 60, 12, 700), (2, 3, 100, 5, 300), (3, 1, 100, None, 2000)])
def test_equals_brute_force(spark, monkeypatch, longest, min_count, absorbed, best, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    rows = [*texts(longest, 150), *((t, "odd") for t in ODD if t != "x" * 300_000), *[("same same same", "en")] * 9]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    found = phrases.collocations(docs, longest=longest, min_count=min_count, absorbed=absorbed, best=best).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force(rows, longest, min_count, absorbed, best))


def test_a_task_holds_no_more_than_a_shard(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 100)
    rows = pa.record_batch({"text": ["some words of text"] * 50, "lang": ["en"] * 50})
    sizes = [sum(map(len, shard.texts)) for _, shard in phrases.shards(iter([rows]))]
    assert sizes == [25] * 10


def test_rare_phrases_are_no_candidates_however_many_shards_there_are(spark):
    counts = [phrases.mark_counts(np.array([7, 2**26 + 5, i + 100], np.uint64), np.array([1, 300, 1]), 20) for i in range(20)]
    marks = phrases.frequent_marks(spark.createDataFrame(pa.Table.from_batches(counts)), 20)
    assert np.flatnonzero(np.unpackbits(marks.view(np.uint8), bitorder="little")).tolist() == [7, 2**26 + 5]


def test_large_numbers_stay_exact(spark, monkeypatch):
    counts = [("en", 0, "", 9 * 10**14), ("en", 1, "p", 10**13 + 7), ("en", 1, "q", 10**13 + 9), ("en", 2, "p q", 10**13 + 1)]
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: spark.createDataFrame(counts, "lang string, words int, phrase string, n long"))
    row = phrases.collocations(spark.createDataFrame([("", "en")], "text string, lang string")).first()
    assert row.score == 1000 * (10**13 + 1) * 9 * 10**14 // ((10**13 + 7) * (10**13 + 9))


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string, n int, phrase string")).collect() == []
