"""Hand-sized inputs whose expected results were worked out by hand."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from folio import schemas
from folio.functions import timerange as TR
from folio.operators import summaries as A
from folio.sources import archive as AR

R = "/Book/Read/x?page=1"
S = "/Search/Results?Query="
T0 = dt.datetime(2023, 6, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def fixture(spark):
    # Books, users, lookups and requests below are made up for the test.
    book = spark.createDataFrame(
        [("b1", "Alpha", None, "eng", None, 1), ("b2", "Alpha", None, "eng", None, 2),
         ("b3", "Beta", None, "fra", None, 3), ("b4", "Gamma", None, "zzz", None, 4)], schemas.BOOK)
    users = spark.createDataFrame([("u1", 1, None, None, None), ("u2", 2, None, None, None),
                                   ("u3", 9, None, None, None)], schemas.APP_USER)
    countries = spark.createDataFrame([("Nigeria", "NG  "), ("Côte d'Ivoire", "CI  ")], schemas.COUNTRIES)
    languages = spark.createDataFrame([("eng ", "English", "English"), ("fra ", "French", "French")], schemas.LANGUAGES)
    gender = spark.createDataFrame([(0, "unknown "), (1, "female  "), (2, "male    ")], schemas.GENDER)
    rows = [
        (1, "c1", "u1", "NG", R, "b1"),            # plain read
        (2, "c1", "u1", "NG", R, "b1"),            # a reload counts as another page
        (3, "c1", "u1", "NG", R, "b2"),            # other book, same title
        (4, "c2", None, "NG", R, "b1"),            # anonymous reader
        (5, "c3", "u2", "CI", "/Book/Read/x?pageSize=500", "b3"),  # pageSize alone qualifies
        (6, "c1", "u1", "XX", R, "b4"),            # unknown country and language
        (7, "c4", "u3", "CI", R, "b3"),            # gender code outside the lookup
        (8, "c5", "u2", "NG", R, "b9"),            # unknown book
        (9, "c5", "u2", "NG", "/book/read/x?page=1", "b1"),  # wrong case
        (10, "c5", "u2", "NG", "/Book/Read/x", "b1"),        # no page
        (11, None, None, "NG", R, "b1"),           # a page without a reader
        (12, "c1", "u1", "NG", S + "love", None),  # plain search
        (13, "c2", None, "NG", S + "love&page=2", None),  # paging counts as another search
        (14, "c2", None, "NG", S + "Love", None),  # case is kept
        (15, "c2", None, "NG", S + "%22a+b%22", None),  # encoding is kept
        (16, "c2", None, "NG", S, None),           # empty term
        (17, "c2", None, "NG", S + "a&SubQuery=b", None),  # the last Query= wins
        (18, "c2", None, "NG", "/Search/Results?page=2&Query=x", None),  # Query is not first
    ]
    log = spark.createDataFrame([(i, c, None, u, co, None, url, b, T0) for i, c, u, co, url, b in rows],
                                schemas.REQUEST_LOG)
    return {"log": log, "book": book, "users": users, "countries": countries,
            "languages": languages, "gender": gender}


def test_reading_by_country(fixture):
    out = A.reading_by_country(fixture["log"], fixture["book"], fixture["countries"]).collect()
    assert sorted(map(tuple, out)) == sorted([("Nigeria", "Alpha", 2), ("Côte d'Ivoire", "Beta", 2)])


def test_reading_by_language(fixture):
    out = A.reading_by_language(fixture["log"], fixture["book"], fixture["languages"]).collect()
    assert sorted(map(tuple, out)) == [("English", 1, 5), ("French", 1, 2)]


def test_reading_by_gender(fixture):
    out = A.reading_by_gender(fixture["log"], fixture["book"], fixture["users"], fixture["gender"]).collect()
    assert sorted(map(tuple, out)) == [("female", 2, 4, Decimal("2.00")), ("male", 1, 1, Decimal("1.00"))]


def test_search_summary(fixture):
    out = A.search_summary(fixture["log"]).collect()
    assert sorted(map(tuple, out)) == sorted([("love", 2), ("Love", 1), ("%22a+b%22", 1), ("", 1), ("b", 1)])


def test_page_parameters(fixture):
    out = {r.id: (r.page, r.page_size) for r in A.page_reads(fixture["log"]).collect()}
    assert out[5] == (None, 500) and out[1] == (1, None)
    assert 9 not in out and 10 not in out


@pytest.mark.parametrize("pages,books,expected", [
    (19063, 1175, "16.22"), (11490, 729, "15.76"), (9453, 829, "11.40"), (201, 200, "1.01"), (3, 0, None)])
def test_pages_per_title_rounding(spark, pages, books, expected):
    df = spark.createDataFrame([(pages, books)], "pages_read long, books_read long")
    got = df.select(A.pages_per_title()).first()[0]
    assert got == (Decimal(expected) if expected else None)


def test_day_slice_bounds(spark):
    times = [dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 1, 23, 59, 59, 999999), dt.datetime(2023, 6, 2), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, created_at timestamp_ntz")
    assert sorted(r.id for r in TR.day_slice(df, "created_at", "2023-06-01").collect()) == [0, 1]
    assert sorted(r.id for r in TR.day_slice(df, "created_at", "2023-06").collect()) == [0, 1, 2]
    assert TR.day_row_count(df, "created_at", "2023").first()[0] == 3
    for bad in ["2023-6", "2023-06-31", "23", "2023-06-01 ", "x"]:
        with pytest.raises(ValueError):
            TR.prefix_range(bad)


def test_csv_round_trip(spark):
    # Made-up values that break CSV defaults: NULL vs '', blanks, quotes, commas, newlines.
    values = [None, "", " a ", 'x,"y"', "line1\nline2", "é…\\", "\\N", "  "]
    rows = [(i, f"c{i}", v, None, "NG", "agent", "/", None, dt.datetime(2023, 6, 1, 0, 0, 0, i))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.REQUEST_LOG)
    path = os.path.join(tempfile.mkdtemp(prefix="folio-csv-"), "dump.csv")
    AR.write_dump(df, path)
    back = AR.read_table_dump(spark, path, "request_log")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    AR.write_dump(df.limit(2), path)
    assert AR.read_table_dump(spark, path, "request_log").count() == 2


def test_dumps_take_a_fraction_of_their_text(spark, tmp_path):
    rows = spark.range(5000).selectExpr("id", "repeat('agent ', 20) AS user_agent").coalesce(1)
    AR.write_dump(rows, f"{tmp_path}/dump.csv")
    assert sum(x.stat().st_size for x in (tmp_path / "dump.csv").glob("part-*")) < 5000 * 120 / 5
    assert AR.read_dump(spark, f"{tmp_path}/dump.csv", rows.schema).exceptAll(rows).isEmpty()


def test_malformed_dump_fails(spark):
    folder = tempfile.mkdtemp(prefix="folio-bad-")
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("1,c,s,u,NG,a,/,b,2023-06-01 00:00:00\nnot-a-number,c,s,u,NG,a,/,b,2023-06-01 00:00:00\n")
    with pytest.raises(Exception):
        AR.read_table_dump(spark, folder, "request_log").collect()
