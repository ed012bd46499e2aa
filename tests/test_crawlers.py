"""Crawler detection against a brute-force computation on a small log built here.

The clients, books and requests below are made up for the test: fifty ordinary readers,
one client that re-reads a single book hundreds of times, one that reads one page of
each of many books, plus repeated rows, a page read without a book and search requests.
"""

import datetime as dt
import math
from collections import defaultdict

from folio import schemas
from folio.operators import quality as Q


def _log_rows():
    t0 = dt.datetime(2023, 6, 1, 8, 0, 0)
    rows, rid = [], 0

    def add(client, book, page=1, url=None):
        nonlocal rid
        rid += 1
        u = url or f"/Book/Read/{book}?page={page}&pageSize=10"
        rows.append((rid, client, f"s-{client}", None, "US", "ua", u, book,
                     t0 + dt.timedelta(seconds=rid)))

    for c in range(50):
        for b in range(1 + c % 3):
            for p in range(1 + c % 4):
                add(f"reader-{c}", f"book-{b}", p + 1)
    for p in range(400):
        add("rate-bot", "book-1", p % 40 + 1)
    for b in range(150):
        add("breadth-bot", f"book-{b}")
    add("reader-7", None, 3)                                   # page read without a book
    add("reader-8", None, url="/Search/Results?Query=cats")   # not a page read
    rows.append(rows[0])                                       # repeated row
    rows.append(rows[5])
    return rows


def _lower_median(values):
    v = sorted(values)
    return v[math.ceil(0.5 * len(v)) - 1]


def _brute_force(rows, factor):
    pages, books = defaultdict(int), defaultdict(set)
    for r in rows:
        if r[6].startswith("/Book/Read/") and "page" in r[6][len("/Book/Read/"):]:
            pages[r[1]] += 1
            if r[7] is not None:
                books[r[1]].add(r[7])
    per = {c: (pages[c], len(books[c])) for c in pages}
    med = [_lower_median([v[i] for v in per.values()]) for i in range(2)]
    mad = [_lower_median([abs(v[i] - med[i]) for v in per.values()]) for i in range(2)]
    out = {}
    for c, v in per.items():
        s = [(v[i] - med[i]) / max(mad[i], 1) for i in range(2)]
        if s[0] > factor or s[1] > factor:
            out[c] = (v[0], v[1], round(s[0], 9), round(s[1], 9))
    return out


def test_crawler_clients_matches_brute_force(spark):
    rows = _log_rows()
    log = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    got = {r.client_id: (r.page_reads, r.books_read, round(r.page_reads_score, 9), round(r.books_read_score, 9))
           for r in Q.crawler_clients(log, factor=10.0).collect()}
    assert got == _brute_force(rows, 10.0)
    assert set(got) == {"rate-bot", "breadth-bot"}


def test_crawler_clients_on_empty_log(spark):
    log = spark.createDataFrame([], schemas.REQUEST_LOG)
    out = Q.crawler_clients(log)
    assert out.count() == 0
    assert out.columns == ["client_id", "page_reads", "books_read", "page_reads_score", "books_read_score"]
