"""Books read together and searches beside the catalogue, against brute force; small logs are made up."""

import datetime as dt
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations
from urllib.parse import unquote_to_bytes

import pytest

from folio import jobs
from folio.operators import search, together
from tests.test_warehouse_loads import rows


def made_up(spark, seed):
    rng = random.Random(seed)
    log, order = [], ["b1", "b2", "b3", "b4", "b5", "b6", "gone"]
    for client in range(40):
        books = list(order) if client == 0 else [b for b in order if rng.random() < 0.6]
        if client % 3 == 0:
            rng.shuffle(books)
        for i, b in enumerate(books * 2):
            log.append({"id": rng.randrange(10**6), "client_id": f"c{client}", "url": f"/Book/Read/{b}?page=1", "book_id": b,
                        "created_at": dt.datetime(2023, 6, 1) + dt.timedelta(minutes=i // 2)})
    log += log[:50] + [{"id": 1, "client_id": "x", "url": "/Book/Read/b1", "book_id": "b1", "created_at": dt.datetime(2023, 6, 1)}]
    rng.shuffle(log)
    return log, rows(spark, "request_log", log), rows(spark, "book", [{"uuid": b, "title": t} for b in order[:-1] for t in ("x", None)])


def begun(log):
    first = {}
    for r in log:
        if "page" in r["url"] and r["book_id"] != "gone":
            key = (r["client_id"], r["book_id"])
            first[key] = min(first.get(key, (dt.datetime.max, 0)), (r["created_at"], r["id"]))
    readers = defaultdict(list)
    for (client, book), at in sorted(first.items(), key=lambda x: x[1]):
        readers[client].append(book)
    return readers


@pytest.mark.parametrize("seed,one_in,least", [(1, 9, 3), (2, 10, 1), (3, 7, 4)])
def test_paths_and_pairs_equal_brute_force(spark, monkeypatch, seed, one_in, least):
    monkeypatch.setattr(together, "BLOCK", 2)
    log, request_log, book = made_up(spark, seed)
    readers = begun(log)
    paths = Counter(p for books in readers.values() for k in range(1, 7) for p in combinations(books, k))
    expected = {p: (n, round(n / paths[p[:-1]], 9)) for p, n in paths.items() if len(p) > 1 and n * one_in >= len(readers) and n >= least}
    found = together.reading_paths(request_log, book, one_in, least).collect()
    assert {tuple(r.path): (r.readers, round(r.continued, 9)) for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) > 2

    both = Counter(p for books in readers.values() for p in combinations(sorted(books), 2))
    one = Counter(b for books in readers.values() for b in books)
    found = together.books_read_together(request_log, book, one_in).collect()
    assert {(r.book_a, r.book_b): (r.readers_a, r.readers_b, r.readers_both) for r in found} == {
        (a, b): (one[a], one[b], n) for (a, b), n in both.items() if n * one_in >= len(readers)}
    assert all(r.lift == pytest.approx(r.readers_both * len(readers) / r.readers_a / r.readers_b) for r in found)


def test_no_reads(spark):
    log, book = rows(spark, "request_log", []), rows(spark, "book", [{"uuid": "b"}])
    assert together.reading_paths(log, book).collect() == [] and together.books_read_together(log, book).collect() == []
    assert search.search_demand_coverage(log, book).collect() == [] and search.search_corrections(log, book).collect() == []


def word_set(text):
    kinds = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return frozenset(w.lower() for w in kinds.split(" ") if w)


def decoded(term):
    """Escapes that aren't UTF-8 stay."""
    def run(match):
        data, out = unquote_to_bytes(match[0]), ""
        while data:
            for size in range(1, 5):
                try:
                    out += data[:size].decode()
                    data = data[size:]
                    break
                except UnicodeDecodeError:
                    pass
            else:
                out += f"%{data[0]:02X}"
                data = data[1:]
        return out
    return re.sub("(?:%[0-9A-Fa-f]{2})+", run, term.replace("+", " "))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_searches_equal_brute_force(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    terms, books = Counter(), [(b.uuid, word_set(f"{b.title or ''} {b.author or ''}")) for b in spark.read.parquet(f"{d}/book.parquet").collect()]
    for r in spark.read.parquet(f"{d}/request_log.parquet").select("url").where("startswith(url, '/Search/Results?Query=')").collect():
        terms[word_set(decoded(r.url.rpartition("Query=")[2].partition("&")[0]))] += 1
    terms.pop(frozenset(), None)
    covered = {r.term: (r.searches, r.matching_books) for r in jobs.search_demand_coverage(spark, d).collect()}
    assert covered == {" ".join(sorted(t)): (n, len({u for u, w in books if t <= w})) for t, n in terms.items()}

    catalogue = defaultdict(set)
    for uuid, words in books:
        for w in words:
            catalogue[w].add(uuid)
    searched = Counter()
    for t, n in terms.items():
        searched.update(dict.fromkeys(t, n))
    found = {r.word: r for r in jobs.search_corrections(spark, d).collect()}
    assert {w: r.searches for w, r in found.items()} == {w: n for w, n in searched.items() if w not in catalogue}
    for w, r in found.items():
        near = [(distance(w, c), -len(u), c) for c, u in catalogue.items() if abs(len(w) - len(c)) <= 2]
        best = min((x for x in near if x[0] <= 2 and 2 * x[0] < len(w)), default=(None, 0, None))
        assert (r.distance, -r.books, r.suggestion) == best, w


def test_corrections_of_short_and_long_words(spark):
    titles = ["ab", "abc", "abcde", "moon", "moons", "x" * 60, "éàü", "longest"]
    asked = ["abd", "ac", "a", "bcd", "mon", "monos", "x" * 58, "y" + "x" * 60 + "y", "eàü", "lngst", "ngest", "acebd"]
    log = rows(spark, "request_log", [{"url": f"/Search/Results?Query={w}"} for w in asked])
    book = rows(spark, "book", [{"uuid": str(i), "title": t} for i, t in enumerate(titles)])
    for r in search.search_corrections(log, book).collect():
        best = min((x for x in ((distance(r.word, t), -1, t) for t in titles) if x[0] <= 2 and 2 * x[0] < len(r.word)), default=(None, 0, None))
        assert (r.distance, -r.books, r.suggestion) == best, r.word
