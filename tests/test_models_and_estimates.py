import datetime as dt
from collections import defaultdict
from urllib.parse import unquote_plus

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio import jobs, schemas
from folio.functions import unread
from folio.operators import approx as AP
from folio.operators import graph as G
from folio.operators import quality as Q
from folio.operators import reports as R
from folio.operators import search as SE
from tests.oracle import duck


def _log(spark, rows):
    """Request rows with only the named columns set; the rest are NULL."""
    cols = [f.name for f in schemas.REQUEST_LOG.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.REQUEST_LOG)


def test_identity_groups_match_union_find(spark, data_root):
    d = f"{data_root}/odd"
    got = {r.client_id: r for r in jobs.reader_identity_groups(spark, d).collect()}
    links = duck(d).execute(
        "SELECT DISTINCT client_id, user_id FROM request_log WHERE user_id <> '' AND client_id IS NOT NULL").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, u in links:
        a, b = find(("c", c)), find(("u", u))
        if a != b:
            parent[a] = b
    members, users = defaultdict(set), defaultdict(set)
    for c, u in links:
        members[find(("c", c))].add(c)
        users[find(("c", c))].add(u)
    expected = {}
    for root, cs in members.items():
        for c in cs:
            expected[c] = (min(cs), len(cs), len(users[root]))
    assert {c: (r.group_id, r.group_clients, r.group_users) for c, r in got.items()} == expected


def test_identity_groups_chain(spark):
    # Made-up clients and users: a chain c4-u1-c3-u2-c2-u3-c1, a pair, and unlinked clients.
    rows = [{"id": i, "client_id": c, "user_id": u, "url": "/", "created_at": dt.datetime(2023, 6, 1)}
            for i, (c, u) in enumerate([("c4", "u1"), ("c3", "u1"), ("c3", "u2"), ("c2", "u2"), ("c2", "u3"),
                                         ("c1", "u3"), ("c9", "u9"), ("c8", None), ("c7", "")])]
    out = {r.client_id: (r.group_id, r.group_clients, r.group_users)
           for r in G.reader_identity_groups(_log(spark, rows)).collect()}
    assert out == {"c1": ("c1", 4, 3), "c2": ("c1", 4, 3), "c3": ("c1", 4, 3), "c4": ("c1", 4, 3),
                   "c9": ("c9", 1, 1)}


def test_recommendations_are_unread_and_complete(spark, data_root):
    d = f"{data_root}/sf0.01"
    recs = jobs.book_recommendations(spark, d)
    rows = recs.collect()
    con = duck(d)
    read = set(con.execute("SELECT DISTINCT client_id, book_id FROM request_log "
                           "WHERE url LIKE '/Book/Read/%page%' AND book_id IN (SELECT uuid FROM book)").fetchall())
    books = {b for _, b in read}
    readers = {c for c, _ in read}
    per_client = defaultdict(list)
    for r in rows:
        assert (r.client_id, r.book_id) not in read
        per_client[r.client_id].append(r.rank)
    for c in readers:
        unread = len(books - {b for cc, b in read if cc == c})
        assert sorted(per_client.get(c, [])) == list(range(1, min(10, unread) + 1))


@pytest.mark.parametrize("n,books_in_task", [(3, 10**6), (10, 40)])
def test_best_unread_books_equal_a_comparison_of_all(spark, monkeypatch, n, books_in_task):
    """Also with tiles of a few books, ties, and readers who have read nearly all."""
    monkeypatch.setattr(unread, "BOOKS_IN_TASK", books_in_task)
    monkeypatch.setattr(unread, "BOOKS_AT_ONCE", 16)
    rng = np.random.default_rng(3)
    readers, books = rng.integers(-3, 4, (70, 4)) / 2, rng.integers(-3, 4, (150, 4)) * rng.integers(0, 3, (150, 1)) / 2
    read = [sorted(rng.choice(150, size, replace=False).tolist()) for size in rng.choice([0, 5, 145, 150], 70)]
    tables = [spark.createDataFrame([(u, x.tolist(), r) for u, (x, r) in enumerate(zip(readers, read))], "_u int, features array<float>, _read array<int>"),
              spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(books)], "_i int, features array<float>")]
    found = defaultdict(list)
    for r in unread.top_unread(*tables, n).collect():
        found[r._u].append((-r.score, r._i))
    for u, x in enumerate(readers):
        assert sorted(found[u])[:n] == sorted((-float(x @ v), i) for i, v in enumerate(books) if i not in read[u])[:n]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_estimates_within_bounds(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    con = duck(d)
    exact = {(r[0], r[1]): r[2] for r in con.execute(
        "SELECT c.name, b.title, COUNT(DISTINCT l.client_id) FROM request_log l JOIN book b ON l.book_id = b.uuid "
        "JOIN countries c ON l.country = rtrim(c.code) WHERE url LIKE '/Book/Read/%page%' GROUP BY 1, 2").fetchall()}
    est = {(r[0], r[1]): r[2] for r in jobs.approx_readers_by_country(spark, d).collect()}
    assert est.keys() == exact.keys()
    within5 = sum(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    assert all(abs(est[k] - v) <= 0.10 * v for k, v in exact.items())
    assert within5 >= 0.95 * len(exact)

    days = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT CAST(created_at AS DATE), COUNT(*), COUNT(DISTINCT client_id) FROM request_log "
        "WHERE url LIKE '/Book/Read/%page%' GROUP BY 1").fetchall()}
    got = {r.day: (r.page_reads, r.readers_estimate) for r in jobs.approx_daily_readers(spark, d).collect()}
    assert got.keys() == days.keys()
    for k, (pages, readers) in days.items():
        assert got[k][0] == pages and abs(got[k][1] - readers) <= 0.05 * readers

    counts = dict(con.execute(
        "SELECT regexp_extract(url, '(?s)^.*Query=([^&]*)', 1), COUNT(*) FROM request_log "
        "WHERE starts_with(url, '/Search/Results?Query=') GROUP BY 1").fetchall())
    total = sum(counts.values())
    heavy = {r.term: r.searches_estimate for r in jobs.approx_top_search_terms(spark, d).collect()}
    for term, n in counts.items():
        if n >= 0.01 * total:
            assert term in heavy
        if n < 0.005 * total:
            assert term not in heavy
    for term, n in heavy.items():
        assert abs(n - counts[term]) <= 0.001 * total


def test_dwell_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {r.language_name: r for r in jobs.approx_dwell_quantiles(spark, d).collect()}
    dwell = jobs.page_dwell_time(spark, d).where(F.col("dwell_us").isNotNull())
    t = __import__("folio.tables", fromlist=["Tables"]).Tables(spark, d)
    from folio.functions import dimensions as D
    rows = D.with_language(D.with_book(dwell, t.book, ["language"]), t.languages).select("language_name", "dwell_us")
    groups = defaultdict(list)
    for r in rows.collect():
        groups[r.language_name].append(r.dwell_us)
    assert got.keys() == groups.keys()
    for lang, values in groups.items():
        values.sort()
        n = len(values)
        assert got[lang].timed_pages == n
        for q, v in ((0.5, got[lang].median_dwell_us), (0.9, got[lang].p90_dwell_us)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _python_norm(raw):
    return " ".join(unquote_plus(raw, errors="replace").lower().split())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalised_terms_match_python(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    raws = duck(d).execute(
        "SELECT regexp_extract(url, '(?s)^.*Query=([^&]*)', 1) FROM request_log "
        "WHERE starts_with(url, '/Search/Results?Query=')").fetchall()
    searches, variants = defaultdict(int), defaultdict(set)
    for (raw,) in raws:
        searches[_python_norm(raw)] += 1
        variants[_python_norm(raw)].add(raw)
    got = {r.term: (r.searches, r.raw_variants) for r in jobs.search_terms_normalized(spark, d).collect()}
    assert got == {k: (searches[k], len(variants[k])) for k in searches}


def test_normalised_term_laws(spark):
    # Made-up search URLs exercising case, spacing and escapes.
    urls = ["/Search/Results?Query=Red+Bolt", "/Search/Results?Query=red%20bolt", "/Search/Results?Query=RED bolt+",
            "/Search/Results?Query=%zz+x", "/Search/Results?Query=", "/Search/Results?Query=%C3%A1"]
    log = _log(spark, [{"id": i, "url": u, "client_id": "c", "created_at": dt.datetime(2023, 6, 1)}
                       for i, u in enumerate(urls)])
    got = {r.term: (r.searches, r.raw_variants) for r in SE.search_terms_normalized(log).collect()}
    assert got == {"red bolt": (3, 3), "%zz x": (1, 1), "": (1, 1), "á": (1, 1)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_user_version(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exp = duck(d).execute("SELECT id, max(updatedat) FROM app_user GROUP BY id").fetchall()
    got = [(r.id, r.updatedat) for r in jobs.latest_user_version(spark, d).collect()]
    assert sorted(got, key=str) == sorted(exp, key=str)


def test_cloud_weights(spark, data_root):
    d = f"{data_root}/odd"
    top = [(r.term, r.number_of_searches) for r in jobs.top_search_terms(spark, d).orderBy("rank").collect()][1:]
    got = {r.term: r for r in jobs.search_cloud_weights(spark, d).collect()}
    assert set(got) == {t for t, _ in top}
    biggest = max(n for _, n in top)
    for t, n in top:
        assert got[t].number_of_searches == n
        assert got[t].weight == pytest.approx(n / biggest)
        try:
            label = unquote_plus(t, errors="strict")
        except UnicodeDecodeError:
            label = t
        if "%" not in t.replace("%25", ""):
            assert got[t].label == label


def test_quality_report_has_all_issues(spark, data_root):
    out = {r.issue: r.rows for r in jobs.log_quality_report(spark, f"{data_root}/odd").collect()}
    assert list(out) == Q.ISSUES or set(out) == set(Q.ISSUES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_groups_match_sql(spark, data_root, scale):
    from tests.oracle import assert_same_bag, rows_of_duck, rows_of_spark
    d = f"{data_root}/{scale}"
    assert_same_bag(rows_of_spark(jobs.reader_identity_groups(spark, d)),
                    rows_of_duck(duck(d), G.READER_IDENTITY_GROUPS_SQL))
