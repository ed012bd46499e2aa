"""Histories that the warehouse keeps: how the summaries grew, and what users' profiles were when they read.

Distinct counts can't be added across days, but who is new on a day can: a reader counts for a
title in a country on the first day only. So the history keeps each group's members with that
day. A further day is compared with these members and needs no earlier requests.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio import schemas
from folio.functions import dimensions as D
from folio.functions import weblog as W
from folio.plans.warehouse import Warehouse
from folio.staging import Stage

#: What tells the rows of a summary apart, as columns of the history.
GROUP = ["summary_name", "name", "title"]


def counted_requests(log: DataFrame) -> DataFrame:
    """Page reads per day, book, client, country and user, and searches per day and term, counted in `_n` in one pass over `log`."""
    read, search = W.is_page_read(), W.is_search()
    keys = [F.when(read, F.col(c)).alias(c) for c in ("book_id", "client_id", "country", "user_id")]
    term = F.when(search, W.search_term()).alias("term")
    return log.where(read | search).groupBy(F.to_date("created_at").alias("day"), *keys, term).agg(F.count(F.lit(1)).alias("_n"))


def _shares(wh: Warehouse, counted: DataFrame, book: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What `counted_requests` add to the summaries: (group, measure, member, day) to be counted once, and (group, measure, n, day) to be added up."""
    reads, searches = counted.where("term IS NULL"), counted.where("term IS NOT NULL")
    country = D.with_country(D.with_book_counted(reads, book, ["day", "client_id", "country"], ["title"]), wh.table("countries"))
    language = D.with_language(D.with_book_counted(reads, book, ["day"], ["title", "language"]), wh.table("languages"))
    gender = D.with_gender(D.with_user(D.with_book_counted(
        reads.where("user_id IS NOT NULL"), book, ["day", "user_id"], ["title"]), users, ["usergender"]), wh.table("gender"))
    group = lambda summary, name, title=None: [F.lit(summary).alias("summary_name"), F.col(name).alias("name"),
                                              (F.col(title) if title else F.lit(None).cast("string")).alias("title")]
    titles = [(language, group("reading_by_language", "language_name")), (gender, group("reading_by_gender", "gender_name"))]
    members = [country.select(*group("reading_by_country", "country_name", "title"), F.lit("readers_in_country").alias("measure"),
                              F.col("client_id").alias("member"), "day")]
    members += [rows.select(*columns, F.lit("books_read").alias("measure"), F.col("title").alias("member"), "day") for rows, columns in titles]
    added = [rows.where("title IS NOT NULL").select(*columns, F.lit("pages_read").alias("measure"), F.col("_n").alias("n"), "day") for rows, columns in titles]
    added.append(searches.select(*group("search_summary", "term"), F.lit("number_of_searches").alias("measure"), F.col("_n").alias("n"), "day"))
    return reduce(DataFrame.unionByName, members).where("member IS NOT NULL"), reduce(DataFrame.unionByName, added)


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> list:
    return [a[c].eqNullSafe(b[c]) for c in columns]


def extend_summary_history(spark: SparkSession, wh: Warehouse, first_day: dt.date | None = None) -> DataFrame:
    """Record what the requests from `first_day` on changed in the four summaries; without it, all requests.

    Each row of the table `summary_history` says how a value of a summary changed on a day. Only
    requests of these days are read, and rows of earlier days stay as they are, so call it
    with each new day. If requests of an older day came late, call it with that day. The other
    tables count as they are now. Returns the history.
    """
    for table, schema in schemas.HISTORY_TABLES.items():
        wh.create(table, schema, schemas.LOAD_DAY)
    new = F.lit(True) if first_day is None else F.col(schemas.LOAD_DAY) >= F.lit(first_day)
    log = wh.table("request_log").where(new & F.col("created_at").isNotNull())
    # Members and sums need all three several times. So the log is read once, and so are the many small files of the dimensions.
    inputs = [Stage(counted_requests(log), "counted-requests"), Stage(wh.source_rows("book").select("uuid", "title", "language").repartition("uuid"), "titles"),
              Stage(wh.source_rows("app_user").select("id", "usergender").repartition("id"), "genders")]
    members, added = _shares(wh, *(stage.df for stage in inputs))

    keys = [*GROUP, "measure"]
    first = members.groupBy(*keys, "member").agg(F.min("day").alias(schemas.LOAD_DAY))
    known = wh.table("summary_members").where(~new)
    joined = Stage(first.join(known, _same(first, known, [*keys, "member"]), "left_anti"), "new-members")
    changes = joined.df.groupBy(*keys, schemas.LOAD_DAY).agg(F.count(F.lit(1)).alias("n")).unionByName(
        added.groupBy(*keys, F.col("day").alias(schemas.LOAD_DAY)).agg(F.sum("n").alias("n")))

    # Values only grow, so the largest one is the last.
    before = wh.table("summary_history").where(~new).groupBy(*keys).agg(F.max("value_after").alias("_kept"))
    grown = changes.join(before, _same(changes, before, keys), "left").select(*(changes[c] for c in changes.columns), "_kept")
    after = F.coalesce("_kept", F.lit(0)) + F.sum("n").over(Window.partitionBy(*keys).orderBy(schemas.LOAD_DAY))
    rows = Stage(grown.withColumn("value_after", after).withColumn("value_before", F.col("value_after") - F.col("n")), "summary-changes")
    for stage in inputs:
        stage.remove()
    for table, stage in (("summary_members", joined), ("summary_history", rows)):
        wh.overwrite_partitions(table, stage.df.select(wh.table(table).columns))
        written = {r[0] for r in stage.df.select(schemas.LOAD_DAY).distinct().collect()}
        wh.drop_partitions(table, [p for p in wh.partitions(table) if p[schemas.LOAD_DAY] not in written
                                   and (first_day is None or p[schemas.LOAD_DAY] >= first_day)])
        stage.remove()
    return wh.table("summary_history")


def user_versions(users: DataFrame) -> DataFrame:
    """Every version of each user's profile with the time it held: from `valid_from` up to but without `valid_to`.

    Versions follow each other by `updatedat`, NULL first. The first one also holds for all earlier
    times, so its `valid_from` is NULL, and the last one's `valid_to` is NULL. Of rows with the
    same time, the one with the greatest gender code counts, then the greatest age.
    """
    versions = users.groupBy("id", "updatedat").agg(F.max(F.struct("usergender", "age")).alias("_p"))
    order = Window.partitionBy("id").orderBy(F.col("updatedat").asc_nulls_first())
    return versions.select("id", F.when(F.row_number().over(order) > 1, F.col("updatedat")).alias("valid_from"),
                           F.lead("updatedat").over(order).alias("valid_to"), "_p.usergender", "_p.age")


def with_page_reads(versions: DataFrame, log: DataFrame) -> DataFrame:
    """`versions` with the page reads that their users made while they held.

    Each read is joined to the few times at which its user's profile changed, and finds the last
    one before it there, so a user of many versions multiplies no rows.
    """
    changes = versions.groupBy(F.col("id").alias("_id")).agg(F.collect_list("valid_from").alias("_changes"))
    reads = log.where(W.is_page_read() & F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).select("user_id", "created_at")
    held = D.join_dimension(reads, changes, F.col("user_id") == F.col("_id")).select(
        "_id", F.array_max(F.filter("_changes", lambda x: x <= F.col("created_at"))).alias("_from"))
    counts = held.groupBy("_id", "_from").agg(F.count(F.lit(1)).alias("page_reads"))
    found = versions.join(counts, (F.col("id") == F.col("_id")) & F.col("valid_from").eqNullSafe(F.col("_from")), "left")
    return found.select(*versions.columns, F.coalesce("page_reads", F.lit(0)).alias("page_reads"))


def keep_user_history(wh: Warehouse) -> DataFrame:
    """Write the versions of all loaded users, with their page reads, to the table `user_history` and return it."""
    wh.create("user_history", schemas.USER_HISTORY)
    wh.replace("user_history", with_page_reads(user_versions(wh.source_rows("app_user")), wh.source_rows("request_log")))
    return wh.table("user_history")


USER_HISTORY_SQL = """
WITH v AS (SELECT id, updatedat, usergender, age,
             row_number() OVER (PARTITION BY id, updatedat ORDER BY usergender DESC NULLS LAST, age DESC NULLS LAST) AS k FROM app_user),
h AS (SELECT id, CASE WHEN row_number() OVER w > 1 THEN updatedat END AS valid_from, lead(updatedat) OVER w AS valid_to, usergender, age
      FROM v WHERE k = 1 WINDOW w AS (PARTITION BY id ORDER BY updatedat NULLS FIRST))
SELECT h.*, (SELECT count(*) FROM request_log l WHERE l.user_id = h.id AND url LIKE '/Book/Read/%page%'
             AND (valid_from IS NULL OR created_at >= valid_from) AND (valid_to IS NULL OR created_at < valid_to)) AS page_reads
FROM h
"""
