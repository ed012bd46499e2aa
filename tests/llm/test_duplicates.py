"""Near duplicates and repeated passages against brute-force versions and planted copies."""

import random
import re
import time
from pathlib import Path

import pytest

from folio.llm import near_duplicates, substring_dedup
from folio.staging import shared_folder
from tests.llm.rows import ODD, documents, words


def grams(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def brute_classes(texts):
    sets, root = [grams(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(texts))]


def edited(rng, text, n):
    w = text.split()
    for _ in range(n):
        w[rng.randrange(len(w))] = words(rng, 1)[0]
    return " ".join(w)


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = " ".join(words(rng, 150))
        texts += [base] + [edited(rng, base, rng.randrange(5)) for _ in range(rng.randrange(6))]
    chain = " ".join(words(rng, 200))
    for _ in range(12):  # each is near the one before, the first and last are far apart
        texts.append(chain)
        chain = edited(rng, chain, 3)
    return texts + texts[-3:] + [texts[-1].upper()]


def test_classes(spark, copies):
    rows = near_duplicates.near_duplicate_classes(documents(spark, copies)).collect()
    want = brute_classes(copies)
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(want))
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(set(want))
    key = lambda t: " ".join((t or "").lower().split())
    for r in rows:
        same = sum(key(t) == key(copies[r.doc_id]) for t in copies) - 1 if key(copies[r.doc_id]) else 0
        assert r.n_copies == same
        near = {key(t) for t in copies if key(t) != key(copies[r.doc_id]) and len(grams(t) & grams(copies[r.doc_id]))
                >= 0.8 * len(grams(t) | grams(copies[r.doc_id])) > 0}
        assert r.n_links == len(near)
        others = {key(copies[i]) for i, c in enumerate(want) if c == want[r.doc_id]}
        assert (r.linked_id is not None) == (len(others) > 1)
        if r.linked_id is not None:
            a, b = grams(copies[r.doc_id]), grams(copies[r.linked_id])
            assert a != b and r.similarity == len(a & b) / len(a | b) >= 0.8


def test_thirty_edited_copies_in_small_blocks(spark, monkeypatch):
    """Each text is linked to one of its class, also when buckets and hubs are split among tasks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "COMPARED", 7)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 50)
    rng = random.Random(8)
    base = " ".join(words(rng, 300))
    texts = [edited(rng, base, 2) for _ in range(30)] + [" ".join(words(rng, 300)) for _ in range(5)]
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert [rows[i].class_id for i in range(35)] == brute_classes(texts) == [0] * 30 + list(range(30, 35))
    for i in range(35):
        assert rows[i].linked_id in (set(range(30)) - {i} if i < 30 else {None})
    assert [rows[i].n_links for i in range(35)] == [29] * 30 + [0] * 5


def test_one_of_each_stays(spark, copies):
    docs = documents(spark, copies).unionByName(documents(spark, [copies[20], "no id", None], [20, None, None]))
    docs = docs.selectExpr("*", "n AS _id", "n AS _hash", "n AS _text_hash", "n AS _kept_id")
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(brute_classes(copies)))
    assert ids.count(None) == 2
    assert near_duplicates.without_near_duplicates(docs.limit(0)).collect() == []


def test_bands_find_pairs_at_the_threshold():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999, 144)
    assert bands * rows <= 144 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_repeated_passages(spark):
    rng = random.Random(2)
    passages = [" ".join(words(rng, 70)) for _ in range(30)]
    texts = [" ".join([*words(rng, rng.randrange(90)), p, *words(rng, rng.randrange(90))]) for p in passages for _ in range(3)]
    clean = [" ".join(words(rng, 200)) for _ in range(20)]
    texts += clean + ODD + [texts[0], " ".join([*words(rng, 5), clean[0][:60], clean[0][:60]])]
    found = {r.doc_id: r for r in substring_dedup.without_repeated_passages(documents(spark, texts)).select("doc_id", "passages.*").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r, w = found[i], (text or "").split()
        left = [x for a, b in zip([0, *r.ends], [*r.starts, len(w)]) for x in w[a:b]]
        assert r.text.split() == left and r.n_words == len(w) and r.n_removed == len(w) - len(left)
        if i < 90 and i % 3:  # a later copy of a passage
            assert r.n_removed >= 70 and i - i % 3 in r.first_ids, i
        elif i != len(texts) - 2:
            assert r.n_removed == 0 and r.text == (text or "") and r.first_ids == []
    assert found[len(texts) - 2].text == ""
    assert substring_dedup.without_repeated_passages(documents(spark, texts).limit(0)).collect() == []


def test_common_runs_go_whole_and_shorter_ones_stay(spark):
    """Against all runs of 51 words of all earlier documents."""
    rng = random.Random(5)
    texts = []
    for n in [20, 30, 49, 50, 51, 51, 51, 52, 55, 60, 80, 120] * 8:
        shared = words(rng, n)
        texts += [" ".join([*words(rng, 40), *shared, *words(rng, 40)]) for _ in range(2)]
        texts.append(" ".join([*words(rng, 10), *shared[:25], *words(rng, 30)]))
    rng.shuffle(texts)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        w = text.split()
        runs = [tuple(w[j:j + 51]) for j in range(len(w) - 50)]
        want[i] = {k for j, run in enumerate(runs) if run in seen for k in range(j, j + 51)}
        seen.update(runs)
    rows = substring_dedup.without_repeated_passages(documents(spark, texts)).select("doc_id", "passages.*").collect()
    assert {r.doc_id: {k for a, b in zip(r.starts, r.ends) for k in range(a, b)} for r in rows} == want
    assert sum(map(bool, want.values())) == 64


def test_odd_ids(spark):
    text = " ".join(words(random.Random(3), 100))
    rows = substring_dedup.without_repeated_passages(documents(spark, [text] * 4, [5, 5, None, 9])).select("doc_id", "passages.text").collect()
    assert sorted((r.doc_id or 0, r.text == text) for r in rows) == [(0, False), (5, True), (5, True), (9, False)]


def test_an_insertion_changes_only_the_chunks_next_to_it():
    rng = random.Random(6)
    text = words(rng, 2000)

    def chunks(w):
        at = [0, *substring_dedup.cuts(substring_dedup.hashes(w)).tolist(), len(w)]
        return [tuple(w[a:b]) for a, b in zip(at, at[1:]) if a < b]

    before, after = chunks(text), chunks([*text[:1000], "inserted", "words", *text[1000:]])
    assert 200 < len(before) < 500 and sum(after, ()) == (*text[:1000], "inserted", "words", *text[1000:])
    assert len(set(before) - set(after)) <= substring_dedup.WINDOW
    assert set(chunks(["new", "start", *text])[8:]) <= set(before)


def test_equal_runs_have_equal_signs():
    rng = random.Random(7)
    for size in (3, 12, 51):
        shared = words(rng, 200)
        a, b = (substring_dedup.runs(" ".join([*words(rng, n), *shared, *words(rng, 30)]), size) for n in (40, 77))
        n = len(shared) - size + 1
        assert (a[0][40:40 + n] == b[0][77:77 + n]).all() and (a[1][40:40 + n] == b[1][77:77 + n]).all()


def test_passages_leave_no_files_of_finished_steps(spark):
    """Neither the signs of all texts nor the texts as they were shuffled lie on the disk until the result is read."""
    rng = random.Random(12)
    passage = " ".join(words(rng, 80))
    docs = documents(spark, [" ".join([*words(rng, 20), passage]) for _ in range(40)])
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {x.split("_")[1] for x in re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(" "))}
    signs = lambda: set(Path(shared_folder(spark)).glob("folio-signs-*"))
    before = shuffled(), signs()
    result = substring_dedup.without_repeated_passages(docs)
    for _ in range(50):
        if shuffled() <= before[0]:
            break
        time.sleep(0.1)
    assert shuffled() <= before[0] and signs() <= before[1]
    assert result.where("passages.n_removed >= 80").count() == 39
