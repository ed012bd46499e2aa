"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet file
or folder per table (``request_log.parquet``, ``book.parquet``, ...), and returns a lazy
DataFrame. The operators they call take DataFrames, so the same logic runs on warehouse
tables, on a stream's micro-batches, or on rows a test builds by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas
from folio.functions import timerange as TR

from folio.operators import approx as AP
from folio.operators import audience as AU
from folio.operators import behaviour as B
from folio.operators import graph as G
from folio.operators import models as M
from folio.operators import quality as Q
from folio.operators import reports as R
from folio.operators import search as SE
from folio.operators import summaries as A
from folio.operators import together as TG
from folio.operators import traffic as TF
from folio.tables import Tables, read_table


def page_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-read requests with page number and page size."""
    return A.page_reads(Tables(spark, tables_dir).request_log)


def search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search requests with their raw term."""
    return A.search_requests(Tables(spark, tables_dir).request_log)


def reading_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct readers of each title in each country."""
    t = Tables(spark, tables_dir)
    return A.reading_by_country(t.request_log, t.book, t.countries)


def reading_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles and page reads per language."""
    t = Tables(spark, tables_dir)
    return A.reading_by_language(t.request_log, t.book, t.languages)


def reading_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles, page reads and pages per title per gender."""
    t = Tables(spark, tables_dir)
    return A.reading_by_gender(t.request_log, t.book, t.app_user, t.gender)


def search_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per raw term."""
    return A.search_summary(Tables(spark, tables_dir).request_log)


def pages_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page reads per client."""
    return A.pages_by_client(Tables(spark, tables_dir).request_log)


def pages_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page reads per user id, anonymous reads as one group."""
    return A.pages_by_user(Tables(spark, tables_dir).request_log)


def top_country_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty (country, title) pairs with most readers."""
    t = Tables(spark, tables_dir)
    return R.top_country_titles(t.request_log, t.book, t.countries)


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most read languages."""
    t = Tables(spark, tables_dir)
    return R.top_languages(t.request_log, t.book, t.languages)


def gender_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All gender summary rows in rank order."""
    t = Tables(spark, tables_dir)
    return R.gender_report(t.request_log, t.book, t.app_user, t.gender)


def top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty most frequent raw search terms."""
    return R.top_search_terms(Tables(spark, tables_dir).request_log)


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten clients with most page reads."""
    return R.top_clients(Tables(spark, tables_dir).request_log)


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten user ids with most page reads."""
    return R.top_users(Tables(spark, tables_dir).request_log)


def gender_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gender's share of titles read and of page reads."""
    t = Tables(spark, tables_dir)
    return R.gender_share(t.request_log, t.book, t.app_user, t.gender)


def search_cloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud weights of the top search terms without the first."""
    return R.search_cloud_weights(Tables(spark, tables_dir).request_log)


def top_titles_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten titles with most readers within each country."""
    t = Tables(spark, tables_dir)
    return R.top_titles_per_country(t.request_log, t.book, t.countries)


def top_titles_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten titles with most readers within each language."""
    t = Tables(spark, tables_dir)
    return R.top_titles_per_language(t.request_log, t.book, t.languages)


# Audience breakdowns ---------------------------------------------------------------

def language_supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's share of catalogue titles beside its share of titles read."""
    t = Tables(spark, tables_dir)
    return AU.language_supply_demand(t.book, t.languages, t.request_log)


def gender_ratio_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct female and male registered readers per country."""
    t = Tables(spark, tables_dir)
    return AU.gender_ratio_by_country(t.request_log, t.app_user, t.countries)


def reading_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading per ten-year age band of registered readers."""
    t = Tables(spark, tables_dir)
    return AU.reading_by_age(t.request_log, t.book, t.app_user)


def reading_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers and page reads per continent."""
    t = Tables(spark, tables_dir)
    return AU.reading_by_continent(t.request_log, t.country_continent)


def favourite_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most read categories per gender and per continent."""
    t = Tables(spark, tables_dir)
    return AU.favourite_categories(t.request_log, t.book_category, t.app_user, t.gender, t.country_continent)


def book_completion_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book length and completion of started books per gender."""
    t = Tables(spark, tables_dir)
    return AU.book_completion_by_gender(t.request_log, t.app_user, t.gender)


def registered_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of page reads by registered users per country."""
    t = Tables(spark, tables_dir)
    return AU.registered_share_by_country(t.request_log, t.countries)


def country_language_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page reads and readers by request country and book language."""
    t = Tables(spark, tables_dir)
    return AU.country_language_matrix(t.request_log, t.book, t.countries, t.languages)


def reading_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers, books and page reads per book category."""
    t = Tables(spark, tables_dir)
    return AU.reading_by_category(t.request_log, t.book_category)


def new_users_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User registrations per day and gender."""
    t = Tables(spark, tables_dir)
    return AU.new_users_by_day(t.app_user, t.gender)


def book_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers, page reads, furthest page and first and last read per requested book."""
    return AU.book_stats(Tables(spark, tables_dir).request_log)


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles carried by more than one book."""
    return AU.shared_titles(Tables(spark, tables_dir).book)


# Traffic over time -----------------------------------------------------------------

def daily_active_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers, registered readers, page reads, searches and requests per day."""
    return TF.daily_active_readers(Tables(spark, tables_dir).request_log)


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, page reads, searches and distinct clients per hour."""
    return TF.hourly_traffic(Tables(spark, tables_dir).request_log)


def daily_reading_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct titles and page reads per language and day."""
    t = Tables(spark, tables_dir)
    return TF.daily_reading_by_language(t.request_log, t.book, t.languages)


def reader_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers of each first-reading day who come back on the following six days."""
    return TF.reader_retention(Tables(spark, tables_dir).request_log)


def search_to_read_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of search sessions per day in which a page read follows a search."""
    return TF.search_to_read_conversion(Tables(spark, tables_dir).request_log)


# Reading behaviour -------------------------------------------------------------------

def page_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from each page read to the client's next page read of the same book."""
    return B.page_dwell_time(Tables(spark, tables_dir).request_log)


def reading_time_by_reader(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reader's timed reading and time per unit of page size."""
    return B.reading_time_by_reader(Tables(spark, tables_dir).request_log)


def reading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's page reads split into sessions at pauses over 30 minutes."""
    return B.reading_sessions(Tables(spark, tables_dir).request_log)


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading sessions counted by their number of pages."""
    return B.session_length_histogram(Tables(spark, tables_dir).request_log)


def reader_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skim, back-step and break rates between consecutive pages per reader."""
    return B.reader_behaviour(Tables(spark, tables_dir).request_log)


def book_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each book's readers who read only one page of it."""
    return B.book_bounce_rate(Tables(spark, tables_dir).request_log)


def page_dropoff_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers who got at least as far as each page of each book."""
    return B.page_dropoff_curve(Tables(spark, tables_dir).request_log)


def next_book_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from one book to another between consecutive page reads."""
    return B.next_book_transitions(Tables(spark, tables_dir).request_log)


def search_then_read_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three titles most often read right after each search term."""
    t = Tables(spark, tables_dir)
    return B.search_then_read_titles(t.request_log, t.book)


# Data quality --------------------------------------------------------------------------

def log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log's data problems counted by kind."""
    t = Tables(spark, tables_dir)
    return Q.log_quality_report(t.request_log, t.book, t.app_user, t.countries)


def duplicate_request_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request ids delivered more than once and whether the copies are identical."""
    return Q.duplicate_request_ids(Tables(spark, tables_dir).request_log)


def latest_user_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent version of each registered user."""
    return Q.latest_user_version(Tables(spark, tables_dir).app_user)


def search_terms_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per normalised term."""
    return SE.search_terms_normalized(Tables(spark, tables_dir).request_log)


# Approximate answers -------------------------------------------------------------------

def approx_readers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct readers per country and title."""
    t = Tables(spark, tables_dir)
    return AP.approx_readers_by_country(t.request_log, t.book, t.countries)


def approx_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile dwell time per book language."""
    t = Tables(spark, tables_dir)
    return AP.approx_dwell_quantiles(t.request_log, t.book, t.languages)


def approx_top_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter search terms with their counts."""
    return AP.approx_top_search_terms(Tables(spark, tables_dir).request_log)


def approx_daily_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct page readers per day."""
    return AP.approx_daily_readers(Tables(spark, tables_dir).request_log)


# Day slices -----------------------------------------------------------------------------

def _latest(df: DataFrame, column: str, fmt: str) -> str:
    value = df.agg(F.date_format(F.max(column), fmt)).first()[0]
    if value is None:
        raise ValueError(f"no {column} values to take a default period from")
    return value


def day_slice(spark: SparkSession, tables_dir: str, prefix: str | None = None, table: str = "request_log") -> DataFrame:
    """Rows of `table` within a year, month or day prefix; by default the latest month present."""
    df = read_table(spark, tables_dir, table)
    column = schemas.TIME_COLUMN[table]
    return TR.day_slice(df, column, prefix or _latest(df, column, "yyyy-MM"))


def day_row_count(spark: SparkSession, tables_dir: str, prefix: str | None = None, table: str = "request_log") -> DataFrame:
    """Rows of `table` within a year, month or day prefix; by default the latest day present."""
    df = read_table(spark, tables_dir, table)
    column = schemas.TIME_COLUMN[table]
    return TR.day_row_count(df, column, prefix or _latest(df, column, "yyyy-MM-dd"))


# Graphs and models -------------------------------------------------------------------------

def reader_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients grouped by shared registered user ids."""
    return G.reader_identity_groups(Tables(spark, tables_dir).request_log)


def reader_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers clustered on skim, backtrack and break rates, with outliers flagged."""
    return M.reader_clusters(Tables(spark, tables_dir).request_log)


def book_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unread books recommended to each reader by collaborative filtering."""
    t = Tables(spark, tables_dir)
    return M.book_recommendations(t.request_log, t.book)


# Further analyses ---------------------------------------------------------------------------

def author_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers, titles read and page reads per author."""
    t = Tables(spark, tables_dir)
    return AU.author_popularity(t.request_log, t.book)


def crawler_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients reading far more pages or books than the typical client."""
    return Q.crawler_clients(Tables(spark, tables_dir).request_log)


def new_book_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers and page reads of each new book in its first week."""
    t = Tables(spark, tables_dir)
    return AU.new_book_uptake(t.request_log, t.book)


def reading_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page reads and readers per weekday and hour of day."""
    return TF.reading_by_hour_of_day(Tables(spark, tables_dir).request_log)


def device_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, readers and page reads per device platform and browser version."""
    return TF.device_platforms(Tables(spark, tables_dir).request_log)


def books_read_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of books that one in a thousand readers share, and how much more often than chance."""
    t = Tables(spark, tables_dir)
    return TG.books_read_together(t.request_log, t.book)


def reading_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders in which one in a thousand readers go from book to book."""
    t = Tables(spark, tables_dir)
    return TG.reading_paths(t.request_log, t.book)


def search_demand_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches per set of words beside the number of books that hold all of them."""
    t = Tables(spark, tables_dir)
    return SE.search_demand_coverage(t.request_log, t.book)


def search_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest catalogue word for each searched word that the catalogue lacks."""
    t = Tables(spark, tables_dir)
    return SE.search_corrections(t.request_log, t.book)
