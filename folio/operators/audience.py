"""Who reads what: audience breakdowns by country, language, gender, age, continent and category.

All start from page reads (see ``folio.functions.weblog``) and join the dimensions they
need with inner joins, so each breakdown keeps only the rows it can place. Where a
breakdown needs several distinct counts, the distinct keys are reduced first with a
grouped aggregation, which pre-aggregates on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions import dimensions as D
from folio.functions import sequences as S
from folio.functions import timerange as TR
from folio.functions import weblog as W
from folio.operators.summaries import PAGE_SQL


def _reads(log: DataFrame, *cols: str) -> DataFrame:
    return log.where(W.is_page_read()).select(*cols)


def language_supply_demand(book: DataFrame, languages: DataFrame, log: DataFrame) -> DataFrame:
    """Each language's share of catalogue titles beside its share of titles read."""
    lb = D.with_language(book.select("uuid", "title", "language"), languages)
    available = lb.groupBy("language_name").agg(F.count_distinct("title").alias("books_available"))
    reads = _reads(log, "book_id").distinct()
    read_rows = D.join_dimension(reads, lb.select("uuid", "title", "language_name"),
                                 F.col("book_id") == F.col("uuid")).drop("uuid")
    read = read_rows.groupBy("language_name").agg(F.count_distinct("title").alias("books_read"))
    rows = available.join(read, "language_name", "left").withColumn(
        "books_read", F.coalesce("books_read", F.lit(0)).cast("long"))
    w = Window.partitionBy()  # one row per language: a small result
    return rows.select(
        "language_name", "books_available", "books_read",
        F.try_divide(F.col("books_available").cast("double"), F.sum("books_available").over(w).cast("double")).alias("available_share"),
        F.try_divide(F.col("books_read").cast("double"), F.sum("books_read").over(w).cast("double")).alias("read_share"),
    )


def gender_ratio_by_country(log: DataFrame, app_user: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct female and male registered readers per country, and male per female."""
    reads = _reads(log, "user_id", "country").where(F.col("user_id").isNotNull()).distinct()
    rows = D.with_user(D.with_country(reads, countries), app_user, ["usergender"])
    triples = rows.select("country_name", "user_id", "usergender").distinct()
    agg = triples.groupBy("country_name").agg(
        F.count(F.when(F.col("usergender") == 1, True)).alias("female_readers"),
        F.count(F.when(F.col("usergender") == 2, True)).alias("male_readers"))
    return agg.withColumn(
        "male_female_ratio",
        F.try_divide(F.col("male_readers").cast("double"), F.col("female_readers").cast("double")))


def reading_by_age(log: DataFrame, book: DataFrame, app_user: DataFrame) -> DataFrame:
    """Readers, titles and page reads per ten-year age band of registered readers."""
    reads = _reads(log, "user_id", "book_id").where(F.col("user_id").isNotNull())
    rows = D.with_user(D.with_book_counted(reads, book, ["user_id"], ["title"]), app_user, ["age"])
    rows = rows.withColumn("age_band", (F.floor(F.col("age") / 10) * 10).cast("bigint"))
    return rows.groupBy("age_band").agg(
        F.count_distinct("user_id").alias("readers"),
        F.count_distinct("title").alias("books_read"),
        D.weighted_count("title").alias("pages_read"))


def reading_by_continent(log: DataFrame, country_continent: DataFrame) -> DataFrame:
    """Distinct readers and page reads per continent."""
    reads = _reads(log, "client_id", "country")
    cc = country_continent.select(F.col("country_code").alias("_cc"), "continent")
    rows = D.join_dimension(reads, cc, F.col("country") == F.col("_cc"))
    return rows.groupBy("continent").agg(
        F.count_distinct("client_id").alias("readers"),
        F.count(F.lit(1)).alias("pages_read"))


def favourite_categories(
    log: DataFrame,
    book_category: DataFrame,
    app_user: DataFrame,
    gender: DataFrame,
    country_continent: DataFrame,
    k: int = 3,
) -> DataFrame:
    """The `k` most read categories per gender and per continent, ties by name."""
    reads = _reads(log, "user_id", "country", "book_id").groupBy("user_id", "country", "book_id").agg(F.count(F.lit(1)).alias("_n"))
    cats = book_category.where(F.col("name").isNotNull()).select(
        F.col("book_id").alias("_cat_book"), F.col("name").alias("category"))
    rows = D.join_dimension(reads, cats, F.col("book_id") == F.col("_cat_book")).drop("_cat_book")

    by_gender = D.with_gender(
        D.with_user(rows.where(F.col("user_id").isNotNull()), app_user, ["usergender"]), gender)
    g = by_gender.groupBy(F.col("gender_name").alias("segment"), "category").agg(
        F.sum("_n").alias("pages_read")).withColumn("dimension", F.lit("gender"))

    cc = country_continent.select(F.col("country_code").alias("_cc"), "continent")
    by_cont = D.join_dimension(rows, cc, F.col("country") == F.col("_cc"))
    c = (by_cont.where(F.col("continent").isNotNull())
                .groupBy(F.col("continent").alias("segment"), "category")
                .agg(F.sum("_n").alias("pages_read"))
                .withColumn("dimension", F.lit("continent")))

    both = g.unionByName(c)
    order = [F.desc("pages_read"), F.asc("category")]
    top = S.top_k_per_group(both, ["dimension", "segment"], order, k, split_col="category")
    return top.select("dimension", "segment", "category", "pages_read", F.col("rank").cast("int"))


def book_completion_by_gender(log: DataFrame, app_user: DataFrame, gender: DataFrame) -> DataFrame:
    """Started books per gender, their mean length and mean completion.

    A book's length is the highest page anyone read of it; a (user, book) pair's
    completion is the user's highest page of it over that length.
    """
    reads = log.where(W.is_page_read()).select("user_id", "book_id", W.page_number().alias("page"))
    reads = reads.where(F.col("book_id").isNotNull())
    lengths = reads.groupBy("book_id").agg(F.max("page").alias("book_length"))
    pairs = (reads.where(F.col("page").isNotNull() & F.col("user_id").isNotNull())
                  .groupBy("user_id", "book_id").agg(F.max("page").alias("user_page")))
    pairs = D.with_gender(D.with_user(pairs, app_user, ["usergender"]), gender)
    pairs = pairs.groupBy("gender_name", "user_id", "book_id").agg(F.max("user_page").alias("user_page"))
    rows = pairs.join(lengths, "book_id", "inner")
    return rows.groupBy("gender_name").agg(
        F.count(F.lit(1)).alias("books_started"),
        F.avg(F.col("book_length").cast("double")).alias("avg_book_length"),
        F.avg(F.try_divide(F.col("user_page").cast("double"), F.col("book_length").cast("double"))).alias("avg_completion"))


def registered_share_by_country(log: DataFrame, countries: DataFrame) -> DataFrame:
    """Share of page reads made by registered users, per country."""
    reads = _reads(log, "user_id", "country")
    rows = D.with_country(reads, countries)
    registered = F.col("user_id").isNotNull() & (F.col("user_id") != "")
    agg = rows.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("page_reads"),
        F.count(F.when(registered, True)).alias("registered_page_reads"))
    return agg.withColumn("registered_share",
                          F.col("registered_page_reads").cast("double") / F.col("page_reads").cast("double"))


def country_language_matrix(log: DataFrame, book: DataFrame, countries: DataFrame, languages: DataFrame) -> DataFrame:
    """Page reads and distinct readers per (request country, book language)."""
    reads = _reads(log, "client_id", "book_id", "country")
    rows = D.with_book_counted(reads, book, ["client_id", "country"], ["language"])
    rows = D.with_language(D.with_country(rows, countries), languages)
    return rows.groupBy("country_name", "language_name").agg(
        F.sum("_n").alias("pages_read"),
        F.count_distinct("client_id").alias("readers"))


def reading_by_category(log: DataFrame, book_category: DataFrame) -> DataFrame:
    """Distinct readers, distinct books and page reads per category name."""
    reads = _reads(log, "client_id", "book_id")
    cats = book_category.where(F.col("name").isNotNull()).select(
        F.col("book_id").alias("_cat_book"), F.col("name").alias("category"))
    rows = D.join_dimension(reads, cats, F.col("book_id") == F.col("_cat_book"))
    return rows.groupBy("category").agg(
        F.count_distinct("client_id").alias("readers"),
        F.count_distinct("book_id").alias("books_read"),
        F.count(F.lit(1)).alias("pages_read"))


def new_users_by_day(app_user: DataFrame, gender: DataFrame) -> DataFrame:
    """Distinct registrations per day and gender; unknown codes give a NULL gender."""
    users = app_user.where(F.col("createdat").isNotNull()).select(
        "id", "usergender", F.to_date("createdat").alias("day"))
    rows = D.with_gender(users, gender, how="left")
    return rows.groupBy("day", "gender_name").agg(F.count_distinct("id").alias("new_users"))


def book_stats(log: DataFrame) -> DataFrame:
    """Per requested book id: readers, page reads, furthest page, first and last read."""
    reads = log.where(W.is_page_read() & F.col("book_id").isNotNull()).select(
        "book_id", "client_id", W.page_number().alias("page"), "created_at")
    return reads.groupBy("book_id").agg(
        F.count_distinct("client_id").alias("readers"),
        F.count(F.lit(1)).alias("pages_read"),
        F.max("page").alias("max_page"),
        F.min("created_at").alias("first_read_at"),
        F.max("created_at").alias("last_read_at"))


def shared_titles(book: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct book uuids, which title-based counts merge."""
    return (book.where(F.col("title").isNotNull())
                .groupBy("title")
                .agg(F.count_distinct("uuid").alias("books"),
                     F.count_distinct("language").alias("languages"))
                .where(F.col("books") >= 2))


_PAGE_READ = "url LIKE '/Book/Read/%page%'"

LANGUAGE_SUPPLY_DEMAND_SQL = f"""
WITH lb AS (
  SELECT b.uuid, b.title, g.name AS language_name FROM book b JOIN languages g ON b.language = rtrim(g.code)
), avail AS (
  SELECT language_name, COUNT(DISTINCT title) AS books_available FROM lb GROUP BY language_name
), rd AS (
  SELECT lb.language_name, COUNT(DISTINCT lb.title) AS books_read
  FROM request_log l JOIN lb ON l.book_id = lb.uuid WHERE {_PAGE_READ} GROUP BY lb.language_name
), j AS (
  SELECT a.language_name, a.books_available, COALESCE(r.books_read, 0) AS books_read
  FROM avail a LEFT JOIN rd r ON a.language_name = r.language_name
)
SELECT language_name, books_available, books_read,
       CASE WHEN SUM(books_available) OVER () > 0 THEN books_available / SUM(books_available) OVER () END AS available_share,
       CASE WHEN SUM(books_read) OVER () > 0 THEN books_read / SUM(books_read) OVER () END AS read_share
FROM j
"""

GENDER_RATIO_BY_COUNTRY_SQL = f"""
SELECT country_name, female_readers, male_readers,
       CASE WHEN female_readers > 0 THEN male_readers / female_readers END AS male_female_ratio
FROM (
  SELECT c.name AS country_name,
         COUNT(DISTINCT CASE WHEN u.usergender = 1 THEN l.user_id END) AS female_readers,
         COUNT(DISTINCT CASE WHEN u.usergender = 2 THEN l.user_id END) AS male_readers
  FROM request_log l
  JOIN countries c ON l.country = rtrim(c.code)
  JOIN app_user u ON l.user_id = u.id
  WHERE {_PAGE_READ}
  GROUP BY c.name
)
"""

READING_BY_AGE_SQL = f"""
SELECT CAST(floor(u.age / 10) * 10 AS BIGINT) AS age_band,
       COUNT(DISTINCT l.user_id) AS readers, COUNT(DISTINCT b.title) AS books_read, COUNT(b.title) AS pages_read
FROM request_log l
JOIN book b ON l.book_id = b.uuid
JOIN app_user u ON l.user_id = u.id
WHERE {_PAGE_READ}
GROUP BY 1
"""

READING_BY_CONTINENT_SQL = f"""
SELECT cc.continent, COUNT(DISTINCT l.client_id) AS readers, COUNT(*) AS pages_read
FROM request_log l JOIN country_continent cc ON l.country = cc.country_code
WHERE {_PAGE_READ}
GROUP BY cc.continent
"""

FAVOURITE_CATEGORIES_SQL = f"""
WITH r AS (
  SELECT l.user_id, l.country, bc.name AS category
  FROM request_log l JOIN book_category bc ON l.book_id = bc.book_id
  WHERE {_PAGE_READ} AND bc.name IS NOT NULL
), seg AS (
  SELECT 'gender' AS dimension, rtrim(g.name) AS segment, r.category
  FROM r JOIN app_user u ON r.user_id = u.id JOIN gender g ON u.usergender = g.code
  UNION ALL
  SELECT 'continent', cc.continent, r.category
  FROM r JOIN country_continent cc ON r.country = cc.country_code
  WHERE cc.continent IS NOT NULL
), counts AS (
  SELECT dimension, segment, category, COUNT(*) AS pages_read FROM seg GROUP BY ALL
)
SELECT dimension, segment, category, pages_read, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension, segment ORDER BY pages_read DESC, category) AS rank
  FROM counts
) WHERE rank <= 3
"""

BOOK_COMPLETION_BY_GENDER_SQL = f"""
WITH r AS (
  SELECT user_id, book_id, {PAGE_SQL} AS page FROM request_log WHERE {_PAGE_READ} AND book_id IS NOT NULL
), len AS (
  SELECT book_id, max(page) AS book_length FROM r GROUP BY book_id
), pairs AS (
  SELECT rtrim(g.name) AS gender_name, r.user_id, r.book_id, max(r.page) AS user_page
  FROM r JOIN app_user u ON r.user_id = u.id JOIN gender g ON u.usergender = g.code
  WHERE r.page IS NOT NULL
  GROUP BY ALL
)
SELECT gender_name, COUNT(*) AS books_started, avg(CAST(book_length AS DOUBLE)) AS avg_book_length,
       avg(CASE WHEN book_length <> 0 THEN CAST(user_page AS DOUBLE) / book_length END) AS avg_completion
FROM pairs JOIN len USING (book_id)
GROUP BY gender_name
"""

REGISTERED_SHARE_BY_COUNTRY_SQL = f"""
SELECT c.name AS country_name, COUNT(*) AS page_reads,
       COUNT(CASE WHEN l.user_id IS NOT NULL AND l.user_id <> '' THEN 1 END) AS registered_page_reads,
       COUNT(CASE WHEN l.user_id IS NOT NULL AND l.user_id <> '' THEN 1 END) / COUNT(*) AS registered_share
FROM request_log l JOIN countries c ON l.country = rtrim(c.code)
WHERE {_PAGE_READ}
GROUP BY c.name
"""

COUNTRY_LANGUAGE_MATRIX_SQL = f"""
SELECT c.name AS country_name, g.name AS language_name, COUNT(*) AS pages_read, COUNT(DISTINCT l.client_id) AS readers
FROM request_log l
JOIN book b ON l.book_id = b.uuid
JOIN countries c ON l.country = rtrim(c.code)
JOIN languages g ON b.language = rtrim(g.code)
WHERE {_PAGE_READ}
GROUP BY c.name, g.name
"""

READING_BY_CATEGORY_SQL = f"""
SELECT bc.name AS category, COUNT(DISTINCT l.client_id) AS readers, COUNT(DISTINCT l.book_id) AS books_read,
       COUNT(*) AS pages_read
FROM request_log l JOIN book_category bc ON l.book_id = bc.book_id
WHERE {_PAGE_READ} AND bc.name IS NOT NULL
GROUP BY bc.name
"""

NEW_USERS_BY_DAY_SQL = """
SELECT CAST(u.createdat AS DATE) AS day, rtrim(g.name) AS gender_name, COUNT(DISTINCT u.id) AS new_users
FROM app_user u LEFT JOIN gender g ON u.usergender = g.code
WHERE u.createdat IS NOT NULL
GROUP BY 1, 2
"""

BOOK_STATS_SQL = f"""
SELECT book_id, COUNT(DISTINCT client_id) AS readers, COUNT(*) AS pages_read, max({PAGE_SQL}) AS max_page,
       min(created_at) AS first_read_at, max(created_at) AS last_read_at
FROM request_log WHERE {_PAGE_READ} AND book_id IS NOT NULL
GROUP BY book_id
"""

SHARED_TITLES_SQL = """
SELECT title, COUNT(DISTINCT uuid) AS books, COUNT(DISTINCT language) AS languages
FROM book WHERE title IS NOT NULL
GROUP BY title HAVING COUNT(DISTINCT uuid) >= 2
"""


def author_popularity(log: DataFrame, book: DataFrame) -> DataFrame:
    """Distinct readers, distinct titles read and page reads per author (NULL author a group)."""
    reads = _reads(log, "client_id", "book_id")
    rows = D.with_book_counted(reads, book, ["client_id"], ["title", "author"])
    return rows.groupBy("author").agg(
        F.count_distinct("client_id").alias("readers"),
        F.count_distinct("title").alias("books_read"),
        F.sum("_n").alias("pages_read"))


def new_book_uptake(log: DataFrame, book: DataFrame, days: int = 7) -> DataFrame:
    """For each book, distinct readers and page reads in its first `days` days after ``createtime``.

    Only books created during the log's span can be seen from launch, so a book is listed
    when its creation time is no earlier than the first request of the log. A uuid listed
    twice with different creation times counts once for each time; of several titles the first in order is shown.
    """
    reads = _reads(log, "client_id", "book_id", "created_at")
    log_start = log.agg(F.min("created_at")).first()[0]
    since = F.lit(False) if log_start is None else F.col("createtime") >= TR.ntz(log_start)
    books = book.where(since).groupBy("uuid", "createtime").agg(F.min("title").alias("title"))
    rows = D.join_dimension(reads, books, F.col("book_id") == F.col("uuid"), "inner")
    window_end = F.col("createtime") + F.make_dt_interval(F.lit(days))
    launched = rows.where((F.col("created_at") >= F.col("createtime")) & (F.col("created_at") < window_end))
    counts = launched.groupBy("uuid", "createtime").agg(
        F.count_distinct("client_id").alias("readers"),
        F.count(F.lit(1)).alias("pages_read"))
    return (books.join(counts, ["uuid", "createtime"], "left")
                 .select(F.col("uuid").alias("book_id"), "title", "createtime",
                         F.coalesce("readers", F.lit(0)).cast("long").alias("readers"),
                         F.coalesce("pages_read", F.lit(0)).cast("long").alias("pages_read")))


AUTHOR_POPULARITY_SQL = f"""
SELECT b.author, COUNT(DISTINCT l.client_id) AS readers, COUNT(DISTINCT b.title) AS books_read, COUNT(*) AS pages_read
FROM request_log l JOIN book b ON l.book_id = b.uuid
WHERE {_PAGE_READ}
GROUP BY b.author
"""

NEW_BOOK_UPTAKE_SQL = f"""
WITH b AS (
  SELECT uuid, min(title) AS title, createtime FROM book
  WHERE createtime >= (SELECT min(created_at) FROM request_log) GROUP BY uuid, createtime
), c AS (
  SELECT b.uuid, b.createtime, COUNT(DISTINCT l.client_id) AS readers, COUNT(*) AS pages_read
  FROM request_log l JOIN b ON l.book_id = b.uuid
  WHERE {_PAGE_READ} AND l.created_at >= b.createtime AND l.created_at < b.createtime + INTERVAL 7 DAY
  GROUP BY b.uuid, b.createtime
)
SELECT b.uuid AS book_id, b.title, b.createtime, COALESCE(c.readers, 0) AS readers, COALESCE(c.pages_read, 0) AS pages_read
FROM b LEFT JOIN c ON b.uuid = c.uuid AND b.createtime = c.createtime
"""
