"""Ranked reports on the summaries, and the data behind the site's charts.

Every ordering ends in the group key, so ties always come out the same way; text sorts
by code point, and NULL titles or user ids sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import dimensions as D
from folio.functions import sequences as S
from folio.functions import weblog as W
from folio.operators import summaries as A


def top_country_titles(log: DataFrame, book: DataFrame, countries: DataFrame, k: int = 20) -> DataFrame:
    """The `k` (country, title) pairs with most readers, over all countries."""
    rows = A.reading_by_country(log, book, countries)
    order = [F.desc("readers_in_country"), F.asc("country_name"), F.asc_nulls_last("title")]
    return S.ranked_limit(rows, order, k).select(
        F.col("rank").cast("int"), "country_name", "title", "readers_in_country")


def top_languages(log: DataFrame, book: DataFrame, languages: DataFrame, k: int = 20) -> DataFrame:
    """The `k` most read languages by page reads, then titles read."""
    rows = A.reading_by_language(log, book, languages)
    order = [F.desc("pages_read"), F.desc("books_read"), F.asc("language_name")]
    return S.ranked_limit(rows, order, k).select(
        F.col("rank").cast("int"), "language_name", "books_read", "pages_read")


def gender_report(log: DataFrame, book: DataFrame, app_user: DataFrame, gender: DataFrame) -> DataFrame:
    """Every gender summary row, ranked by page reads, then titles read, then name."""
    rows = A.reading_by_gender(log, book, app_user, gender)
    order = [F.desc("pages_read"), F.desc("books_read"), F.asc_nulls_last("gender_name")]
    w = Window.orderBy(*order)  # one row per gender: a handful of rows
    return rows.select(F.row_number().over(w).cast("int").alias("rank"),
                       "gender_name", "books_read", "pages_read", "pages_per_book")


def top_search_terms(log: DataFrame, k: int = 20) -> DataFrame:
    """The `k` most frequent raw search terms."""
    rows = A.search_summary(log)
    order = [F.desc("number_of_searches"), F.asc("term")]
    return S.ranked_limit(rows, order, k).select(F.col("rank").cast("int"), "term", "number_of_searches")


def top_clients(log: DataFrame, k: int = 10) -> DataFrame:
    """The `k` clients with most page reads."""
    rows = A.pages_by_client(log)
    order = [F.desc("pages_read"), F.asc_nulls_last("client_id")]
    return S.ranked_limit(rows, order, k).select(F.col("rank").cast("int"), "client_id", "pages_read")


def top_users(log: DataFrame, k: int = 10) -> DataFrame:
    """The `k` user ids with most page reads; anonymous reads are one group."""
    rows = A.pages_by_user(log)
    order = [F.desc("pages_read"), F.asc_nulls_last("user_id")]
    return S.ranked_limit(rows, order, k).select(F.col("rank").cast("int"), "user_id", "pages_read")


def gender_share(log: DataFrame, book: DataFrame, app_user: DataFrame, gender: DataFrame) -> DataFrame:
    """Each gender's share of titles read and of page reads (the pie charts)."""
    rows = A.reading_by_gender(log, book, app_user, gender)
    w = Window.partitionBy()  # a handful of rows, one per gender
    return rows.select(
        "gender_name",
        F.try_divide(F.col("books_read").cast("double"), F.sum("books_read").over(w).cast("double")).alias("books_share"),
        F.try_divide(F.col("pages_read").cast("double"), F.sum("pages_read").over(w).cast("double")).alias("pages_share"),
    )


def search_cloud_weights(log: DataFrame, k: int = 20) -> DataFrame:
    """Top `k` terms without the first, weighted against the largest count left (word cloud).

    The label decodes ``+`` and ``%XX`` escapes; a term that does not decode keeps its raw text.
    """
    top = top_search_terms(log, k).where(F.col("rank") > 1)
    w = Window.partitionBy()  # at most k - 1 rows
    return top.select(
        "term",
        F.coalesce(W.url_decoded("term"), F.col("term")).alias("label"),
        "number_of_searches",
        (F.col("number_of_searches").cast("double") / F.max("number_of_searches").over(w)).alias("weight"),
    )


def top_titles_per_country(log: DataFrame, book: DataFrame, countries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` titles with most readers within each country."""
    rows = A.reading_by_country(log, book, countries).withColumnRenamed("readers_in_country", "readers")
    order = [F.desc("readers"), F.asc_nulls_last("title")]
    top = S.top_k_per_group(rows, ["country_name"], order, k, split_col="title")
    return top.select("country_name", F.col("rank").cast("int"), "title", "readers")


def top_titles_per_language(log: DataFrame, book: DataFrame, languages: DataFrame, k: int = 10) -> DataFrame:
    """The `k` non-NULL titles with most distinct readers within each language."""
    reads = log.where(W.is_page_read()).select("client_id", "book_id")
    rows = D.with_book_counted(reads, book, ["client_id"], ["title", "language"])
    rows = D.with_language(rows, languages)
    rows = (rows.where(F.col("title").isNotNull())
                .groupBy("language_name", "title")
                .agg(F.count_distinct("client_id").alias("readers")))
    order = [F.desc("readers"), F.asc("title")]
    top = S.top_k_per_group(rows, ["language_name"], order, k, split_col="title")
    return top.select("language_name", F.col("rank").cast("int"), "title", "readers")


_PAGE_READ = "url LIKE '/Book/Read/%page%'"

TOP_COUNTRY_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY readers_in_country DESC, country_name, title NULLS LAST) AS INTEGER) AS rank,
       country_name, title, readers_in_country
FROM ({A.READING_BY_COUNTRY_SQL})
ORDER BY readers_in_country DESC, country_name, title NULLS LAST
LIMIT 20
"""

TOP_LANGUAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pages_read DESC, books_read DESC, language_name) AS INTEGER) AS rank,
       language_name, books_read, pages_read
FROM ({A.READING_BY_LANGUAGE_SQL})
ORDER BY pages_read DESC, books_read DESC, language_name
LIMIT 20
"""

GENDER_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pages_read DESC, books_read DESC, gender_name) AS INTEGER) AS rank,
       gender_name, books_read, pages_read, pages_per_book
FROM ({A.READING_BY_GENDER_SQL})
"""

TOP_SEARCH_TERMS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY number_of_searches DESC, term) AS INTEGER) AS rank, term, number_of_searches
FROM ({A.SEARCH_SUMMARY_SQL})
ORDER BY number_of_searches DESC, term
LIMIT 20
"""

TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pages_read DESC, client_id NULLS LAST) AS INTEGER) AS rank, client_id, pages_read
FROM ({A.PAGES_BY_CLIENT_SQL})
ORDER BY pages_read DESC, client_id NULLS LAST
LIMIT 10
"""

TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pages_read DESC, user_id NULLS LAST) AS INTEGER) AS rank, user_id, pages_read
FROM ({A.PAGES_BY_USER_SQL})
ORDER BY pages_read DESC, user_id NULLS LAST
LIMIT 10
"""

GENDER_SHARE_SQL = f"""
SELECT gender_name,
       CASE WHEN SUM(books_read) OVER () > 0 THEN books_read / SUM(books_read) OVER () END AS books_share,
       CASE WHEN SUM(pages_read) OVER () > 0 THEN pages_read / SUM(pages_read) OVER () END AS pages_share
FROM ({A.READING_BY_GENDER_SQL})
"""

TOP_TITLES_PER_COUNTRY_SQL = f"""
SELECT country_name, CAST(rank AS INTEGER) AS rank, title, readers FROM (
  SELECT country_name, title, readers_in_country AS readers,
         row_number() OVER (PARTITION BY country_name ORDER BY readers_in_country DESC, title NULLS LAST) AS rank
  FROM ({A.READING_BY_COUNTRY_SQL})
) WHERE rank <= 10
"""

TOP_TITLES_PER_LANGUAGE_SQL = f"""
SELECT language_name, CAST(rank AS INTEGER) AS rank, title, readers FROM (
  SELECT language_name, title, readers,
         row_number() OVER (PARTITION BY language_name ORDER BY readers DESC, title) AS rank
  FROM (
    SELECT g.name AS language_name, b.title, COUNT(DISTINCT l.client_id) AS readers
    FROM request_log l
    JOIN book b ON l.book_id = b.uuid
    JOIN languages g ON b.language = rtrim(g.code)
    WHERE {_PAGE_READ} AND b.title IS NOT NULL
    GROUP BY g.name, b.title
  )
) WHERE rank <= 10
"""
