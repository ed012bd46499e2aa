"""Traffic over time: requests, readers and searches per day or hour, retention and conversion.

Days and hours are taken from ``created_at`` as stored (no zone shift).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions import dimensions as D
from folio.functions import weblog as W


def daily_active_readers(log: DataFrame) -> DataFrame:
    """Requests, page reads, searches, readers and registered readers per day."""
    page = W.is_page_read()
    registered = page & F.col("user_id").isNotNull() & (F.col("user_id") != "")
    rows = log.select(F.to_date("created_at").alias("day"), "client_id", "user_id",
                      page.alias("_page"), W.is_search().alias("_search"), registered.alias("_reg"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_page"), True)).alias("page_reads"),
        F.count(F.when(F.col("_search"), True)).alias("searches"),
        F.count_distinct(F.when(F.col("_page"), F.col("client_id"))).alias("readers"),
        F.count_distinct(F.when(F.col("_reg"), F.col("user_id"))).alias("registered_readers"))


def hourly_traffic(log: DataFrame) -> DataFrame:
    """Requests, page reads, searches and distinct clients per hour."""
    rows = log.select(F.date_trunc("hour", "created_at").alias("hour"), "client_id",
                      W.is_page_read().alias("_page"), W.is_search().alias("_search"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_page"), True)).alias("page_reads"),
        F.count(F.when(F.col("_search"), True)).alias("searches"),
        F.count_distinct("client_id").alias("clients"))


def daily_reading_by_language(log: DataFrame, book: DataFrame, languages: DataFrame) -> DataFrame:
    """Distinct titles and page reads per (day, language); distinct counts are per day."""
    reads = log.where(W.is_page_read()).select("book_id", F.to_date("created_at").alias("day"))
    rows = D.with_book_counted(reads, book, ["day"], ["title", "language"])
    rows = D.with_language(rows, languages)
    return rows.groupBy("day", "language_name").agg(
        F.count_distinct("title").alias("books_read"),
        D.weighted_count("title").alias("pages_read"))


def reader_retention(log: DataFrame, days: int = 7) -> DataFrame:
    """Readers of each first-reading day who read again `offset` days later, offsets 0..days-1."""
    active = (log.where(W.is_page_read())
                 .select("client_id", F.to_date("created_at").alias("day"))
                 .distinct())
    cohorts = active.groupBy("client_id").agg(F.min("day").alias("cohort_day"))
    offsets = (active.join(cohorts, "client_id")
                     .select("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"), "client_id")
                     .where(F.col("day_offset") < days))
    counts = offsets.groupBy("cohort_day", "day_offset").agg(F.count(F.lit(1)).alias("active_readers"))
    grid = (cohorts.select("cohort_day").distinct()
                   .select("cohort_day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_offset")))
    return (grid.join(counts, ["cohort_day", "day_offset"], "left")
                .select("cohort_day", F.col("day_offset").cast("int"),
                        F.coalesce("active_readers", F.lit(0)).cast("long").alias("active_readers")))


def search_to_read_conversion(log: DataFrame) -> DataFrame:
    """Per day, search sessions and the share in which a page read follows the first search."""
    search, read = W.is_search(), W.is_page_read()
    sessions = log.where((search | read) & F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min(F.when(search, F.col("created_at"))).alias("first_search"), F.max(F.when(read, F.col("created_at"))).alias("last_read"),
        F.max(search).alias("_searched")).where("_searched")
    converted = F.coalesce(F.col("last_read") > F.col("first_search"), F.lit(False))
    agg = (sessions.select(F.to_date("first_search").alias("day"), converted.alias("_conv"))
                   .groupBy("day").agg(F.count(F.lit(1)).alias("search_sessions"),
                                       F.count(F.when(F.col("_conv"), True)).alias("converted_sessions")))
    return agg.withColumn("conversion_rate",
                          F.col("converted_sessions").cast("double") / F.col("search_sessions").cast("double"))


_PAGE_READ = "url LIKE '/Book/Read/%page%'"
_SEARCH = "starts_with(url, '/Search/Results?Query=')"

DAILY_ACTIVE_READERS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS requests,
       COUNT(CASE WHEN {_PAGE_READ} THEN 1 END) AS page_reads,
       COUNT(CASE WHEN {_SEARCH} THEN 1 END) AS searches,
       COUNT(DISTINCT CASE WHEN {_PAGE_READ} THEN client_id END) AS readers,
       COUNT(DISTINCT CASE WHEN {_PAGE_READ} AND user_id <> '' THEN user_id END) AS registered_readers
FROM request_log GROUP BY 1
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, COUNT(*) AS requests,
       COUNT(CASE WHEN {_PAGE_READ} THEN 1 END) AS page_reads,
       COUNT(CASE WHEN {_SEARCH} THEN 1 END) AS searches,
       COUNT(DISTINCT client_id) AS clients
FROM request_log GROUP BY 1
"""

DAILY_READING_BY_LANGUAGE_SQL = f"""
SELECT CAST(l.created_at AS DATE) AS day, g.name AS language_name,
       COUNT(DISTINCT b.title) AS books_read, COUNT(b.title) AS pages_read
FROM request_log l
JOIN book b ON l.book_id = b.uuid
JOIN languages g ON b.language = rtrim(g.code)
WHERE {_PAGE_READ}
GROUP BY 1, 2
"""

READER_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT client_id, CAST(created_at AS DATE) AS day FROM request_log WHERE {_PAGE_READ}
), c AS (
  SELECT client_id, min(day) AS cohort_day FROM a GROUP BY client_id
), grid AS (
  SELECT DISTINCT cohort_day, o AS day_offset FROM c, range(0, 7) t(o)
), cnt AS (
  SELECT c.cohort_day, CAST(a.day - c.cohort_day AS INTEGER) AS day_offset, COUNT(*) AS n
  FROM a JOIN c USING (client_id) GROUP BY 1, 2
)
SELECT g.cohort_day, CAST(g.day_offset AS INTEGER) AS day_offset, COALESCE(cnt.n, 0) AS active_readers
FROM grid g LEFT JOIN cnt ON g.cohort_day = cnt.cohort_day AND g.day_offset = cnt.day_offset
"""

SEARCH_TO_READ_CONVERSION_SQL = f"""
WITH s AS (
  SELECT session_id, min(created_at) AS first_search FROM request_log
  WHERE {_SEARCH} AND session_id IS NOT NULL GROUP BY session_id
), r AS (
  SELECT session_id, max(created_at) AS last_read FROM request_log
  WHERE {_PAGE_READ} AND session_id IS NOT NULL GROUP BY session_id
)
SELECT CAST(first_search AS DATE) AS day, COUNT(*) AS search_sessions,
       COUNT(CASE WHEN last_read > first_search THEN 1 END) AS converted_sessions,
       COUNT(CASE WHEN last_read > first_search THEN 1 END) / COUNT(*) AS conversion_rate
FROM s LEFT JOIN r USING (session_id)
GROUP BY 1
"""


def reading_by_hour_of_day(log: DataFrame) -> DataFrame:
    """Page reads and distinct readers per weekday (1 = Monday .. 7 = Sunday) and hour of day."""
    reads = log.where(W.is_page_read()).select(
        "client_id",
        ((F.dayofweek("created_at") + 5) % 7 + 1).alias("weekday"),
        F.hour("created_at").alias("hour"))
    return reads.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("page_reads"),
        F.count_distinct("client_id").alias("readers"))


READING_BY_HOUR_OF_DAY_SQL = f"""
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       COUNT(*) AS page_reads, COUNT(DISTINCT client_id) AS readers
FROM request_log WHERE {_PAGE_READ}
GROUP BY 1, 2
"""


def device_platforms(log: DataFrame, platforms: tuple[str, ...] = ("Andro", "PhoneOS"), browser: str = "Brow") -> DataFrame:
    """Requests, readers and page reads per device platform and major version of the browser.

    The platform is the first of `platforms` in the user agent that a blank and a digit follow, and
    the version is the number after `browser` and a slash; either is NULL where there is none.
    """
    literal = lambda name: "\\Q" + name.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    found = lambda pattern: F.nullif(F.regexp_extract("user_agent", pattern, 1), F.lit(""))
    # Few different user agents stand for many requests, so they are taken apart after counting.
    page = W.is_page_read()
    rows = log.select("user_agent", page.alias("_page"), F.when(page, F.col("client_id")).alias("_reader"))
    counts = rows.groupBy("user_agent", "_reader").agg(F.count(F.lit(1)).alias("_n"), F.count_if("_page").alias("_pages"))
    named = counts.select(found(f"({'|'.join(map(literal, platforms))}) [0-9]").alias("platform"),
                          found(f"{literal(browser)}/([0-9]+)").try_cast("bigint").alias("browser_major"), "_reader", "_n", "_pages")
    return named.groupBy("platform", "browser_major").agg(
        F.sum("_n").alias("requests"), F.count_distinct("_reader").alias("readers"), F.sum("_pages").alias("page_reads"))


DEVICE_PLATFORMS_SQL = """
SELECT nullif(regexp_extract(user_agent, '(Andro|PhoneOS) [0-9]', 1), '') AS platform,
       TRY_CAST(nullif(regexp_extract(user_agent, 'Brow/([0-9]+)', 1), '') AS BIGINT) AS browser_major,
       count(*) AS requests, count(DISTINCT client_id) FILTER (WHERE url LIKE '/Book/Read/%page%') AS readers,
       count(*) FILTER (WHERE url LIKE '/Book/Read/%page%') AS page_reads
FROM request_log GROUP BY 1, 2
"""
