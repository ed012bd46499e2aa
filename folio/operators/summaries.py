"""Page reads, searches and the four summary tables.

* ``reading_by_country``: distinct readers (client ids) of each title in each country.
* ``reading_by_language``: distinct titles and page reads per book language.
* ``reading_by_gender``: the same two counts per gender of registered readers, and pages
  per title.
* ``search_summary``: searches per raw term.

Books are counted by title, so two books with one title are one book; tables are bags,
so a repeated dimension key joins twice. Each summary keeps its own population: an inner
join drops what it cannot match. Every ``*_SQL`` constant states the same result in
DuckDB SQL over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import dimensions as D
from folio.functions import weblog as W


def page_reads(log: DataFrame) -> DataFrame:
    """Page-read requests with their page number and page size; repeats kept."""
    return log.where(W.is_page_read()).select(
        "id", "client_id", "user_id", "book_id",
        W.page_number().alias("page"), W.page_size().alias("page_size"), "created_at")


def search_requests(log: DataFrame) -> DataFrame:
    """Search requests with their raw term; repeats kept."""
    return log.where(W.is_search()).select(
        "id", "client_id", "session_id", W.search_term().alias("term"), "created_at")


def _reads(log: DataFrame, *cols: str) -> DataFrame:
    return log.where(W.is_page_read()).select(*cols)


def reading_by_country(log: DataFrame, book: DataFrame, countries: DataFrame,
                       book_max_rows: int | None = None) -> DataFrame:
    """Distinct non-NULL client ids per (country name, title); a NULL title is a group.

    Spark plans the distinct count as two aggregations: the first is keyed by
    (country, title, client), which spreads a dominant title over all tasks. A book
    table too large to broadcast is joined after the reads are cut to distinct
    (book, client, country) rows.
    """
    return _country_summary(_reads(log, "client_id", "book_id", "country"), book, countries, book_max_rows)


def _country_summary(reads: DataFrame, book: DataFrame, countries: DataFrame, book_max_rows) -> DataFrame:
    rows = D.with_book_counted(reads, book, ["client_id", "country"], ["title"], book_max_rows)
    rows = D.with_country(rows, countries)
    return rows.groupBy("country_name", "title").agg(
        F.count_distinct("client_id").alias("readers_in_country"))


def reading_by_language(log: DataFrame, book: DataFrame, languages: DataFrame,
                        book_max_rows: int | None = None) -> DataFrame:
    """Distinct non-NULL titles and page reads with a title, per language name.

    A book table too large to broadcast is joined to page reads counted per book.
    """
    return _language_summary(_reads(log, "book_id"), book, languages, book_max_rows)


def _language_summary(reads: DataFrame, book: DataFrame, languages: DataFrame, book_max_rows) -> DataFrame:
    rows = D.with_book_counted(reads, book, [], ["title", "language"], book_max_rows)
    rows = D.with_language(rows, languages)
    return rows.groupBy("language_name").agg(
        F.count_distinct("title").alias("books_read"),
        D.weighted_count("title").alias("pages_read"))


def pages_per_title(pages: str = "pages_read", books: str = "books_read"):
    """``pages / books`` rounded half up to two places as decimal(18,2); NULL for 0 books.

    Integer arithmetic keeps the rounding exact: (200 p + b) div 2b gives the hundredths.
    """
    hundredths = F.expr(f"CASE WHEN {books} > 0 THEN (200 * {pages} + {books}) div (2 * {books}) END")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def reading_by_gender(log: DataFrame, book: DataFrame, app_user: DataFrame, gender: DataFrame,
                      book_max_rows: int | None = None) -> DataFrame:
    """Distinct titles, page reads and pages per title for each gender of registered readers.

    A book table too large to broadcast is joined to page reads counted per (book,
    user), which also shrinks the user join that follows.
    """
    return _gender_summary(_reads(log, "book_id", "user_id"), book, app_user, gender, book_max_rows)


def _gender_summary(reads: DataFrame, book: DataFrame, app_user: DataFrame, gender: DataFrame,
                    book_max_rows) -> DataFrame:
    reads = reads.where(F.col("user_id").isNotNull())
    rows = D.with_book_counted(reads, book, ["user_id"], ["title"], book_max_rows)
    rows = D.with_gender(D.with_user(rows, app_user, ["usergender"]), gender)
    agg = rows.groupBy("gender_name").agg(
        F.count_distinct("title").alias("books_read"),
        D.weighted_count("title").alias("pages_read"))
    return agg.withColumn("pages_per_book", pages_per_title())


def page_read_counts(log: DataFrame) -> DataFrame:
    """Page reads counted per (book, client, country, user) in ``_n``: the input of all three
    page-read summaries, so a refresh that computes them together scans the log once."""
    return _reads(log, "book_id", "client_id", "country", "user_id").groupBy(
        "book_id", "client_id", "country", "user_id").agg(F.count(F.lit(1)).alias("_n"))


def summaries_from_counts(counts: DataFrame, book: DataFrame, app_user: DataFrame, countries: DataFrame,
                          languages: DataFrame, gender: DataFrame,
                          book_max_rows: int | None = None) -> dict[str, DataFrame]:
    """The three page-read summaries from `page_read_counts`; same rows as from the log."""
    return {
        "reading_by_country": _country_summary(counts, book, countries, book_max_rows),
        "reading_by_language": _language_summary(counts, book, languages, book_max_rows),
        "reading_by_gender": _gender_summary(counts, book, app_user, gender, book_max_rows),
    }


def search_summary(log: DataFrame) -> DataFrame:
    """Searches per raw term, repeated rows and result paging included."""
    return (log.where(W.is_search())
               .select(W.search_term().alias("term"))
               .groupBy("term").agg(F.count(F.lit(1)).alias("number_of_searches")))


def pages_by_client(log: DataFrame) -> DataFrame:
    """Page-read rows per client id."""
    return _reads(log, "client_id").groupBy("client_id").agg(F.count(F.lit(1)).alias("pages_read"))


def pages_by_user(log: DataFrame) -> DataFrame:
    """Page-read rows per user id; NULL (anonymous) and '' are groups of their own."""
    return _reads(log, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("pages_read"))


# DuckDB statements of the same results, over tables registered under their own names.
_PAGE_READ = "url LIKE '/Book/Read/%page%'"
_SEARCH = "starts_with(url, '/Search/Results?Query=')"
_TERM = "regexp_extract(url, '(?s)^.*Query=([^&]*)', 1)"
_PARAM = ("CASE WHEN regexp_full_match(regexp_extract(url, '^[^?]*\\?(?:[^&]*&)*?{name}(?:=([^&]*))?(?:&|$)', 1), "
          "'[0-9]+') THEN TRY_CAST(regexp_extract(url, '^[^?]*\\?(?:[^&]*&)*?{name}(?:=([^&]*))?(?:&|$)', 1) "
          "AS INTEGER) END")
PAGE_SQL = _PARAM.format(name="page")
PAGE_SIZE_SQL = _PARAM.format(name="pageSize")

PAGE_READS_SQL = f"""
SELECT id, client_id, user_id, book_id, {PAGE_SQL} AS page, {PAGE_SIZE_SQL} AS page_size, created_at
FROM request_log WHERE {_PAGE_READ}
"""

SEARCH_REQUESTS_SQL = f"""
SELECT id, client_id, session_id, {_TERM} AS term, created_at
FROM request_log WHERE {_SEARCH}
"""

READING_BY_COUNTRY_SQL = f"""
SELECT c.name AS country_name, b.title, COUNT(DISTINCT l.client_id) AS readers_in_country
FROM request_log l
JOIN book b ON l.book_id = b.uuid
JOIN countries c ON l.country = rtrim(c.code)
WHERE {_PAGE_READ}
GROUP BY c.name, b.title
"""

READING_BY_LANGUAGE_SQL = f"""
SELECT g.name AS language_name, COUNT(DISTINCT b.title) AS books_read, COUNT(b.title) AS pages_read
FROM request_log l
JOIN book b ON l.book_id = b.uuid
JOIN languages g ON b.language = rtrim(g.code)
WHERE {_PAGE_READ}
GROUP BY g.name
"""

READING_BY_GENDER_SQL = f"""
SELECT gender_name, books_read, pages_read,
       CASE WHEN books_read > 0
            THEN CAST(CAST((200 * pages_read + books_read) // (2 * books_read) AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2))
       END AS pages_per_book
FROM (
  SELECT rtrim(g.name) AS gender_name, COUNT(DISTINCT b.title) AS books_read, COUNT(b.title) AS pages_read
  FROM request_log l
  JOIN book b ON l.book_id = b.uuid
  JOIN app_user u ON l.user_id = u.id
  JOIN gender g ON u.usergender = g.code
  WHERE {_PAGE_READ}
  GROUP BY rtrim(g.name)
)
"""

SEARCH_SUMMARY_SQL = f"""
SELECT {_TERM} AS term, COUNT(*) AS number_of_searches
FROM request_log WHERE {_SEARCH}
GROUP BY 1
"""

PAGES_BY_CLIENT_SQL = f"""
SELECT client_id, COUNT(*) AS pages_read FROM request_log WHERE {_PAGE_READ} GROUP BY client_id
"""

PAGES_BY_USER_SQL = f"""
SELECT user_id, COUNT(*) AS pages_read FROM request_log WHERE {_PAGE_READ} GROUP BY user_id
"""
