"""Joining facts to dimension and lookup tables.

A dimension is broadcast only after a count has shown that it is small; past
that bound the join is left to a shuffle, where adaptive execution splits a skewed key
(one book or one country can carry a large share of the log). Lookup codes are stored
blank-padded, so their codes are right-trimmed before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows after projection to the join key and the wanted columns,
# that is copied to every task instead of being shuffled.
BROADCAST_MAX_ROWS = 500_000


def fits_broadcast(dim: DataFrame, max_rows: int | None = None) -> bool:
    """True when `dim` has at most `max_rows` rows (default `BROADCAST_MAX_ROWS`).

    A count without columns, which a Parquet scan answers from row counts alone.
    """
    bound = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    return dim.count() <= bound


def sized(dim: DataFrame, max_rows: int | None = None) -> DataFrame:
    """`dim` with a broadcast hint when a count proves it small, else unchanged."""
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: Column | list,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join `fact` to `dim`, broadcasting `dim` only if it is proven small."""
    return fact.join(sized(dim, max_rows), on, how)


def trimmed(c: Column | str) -> Column:
    """Right-trimmed text, for blank-padded lookup codes and names."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def country_names(countries: DataFrame) -> DataFrame:
    """Country lookup as (``_country_code``, ``country_name``) with the padding removed."""
    return countries.select(trimmed("code").alias("_country_code"), F.col("name").alias("country_name"))


def language_names(languages: DataFrame) -> DataFrame:
    """Language lookup as (``_language_code``, ``language_name``); a code may have two names."""
    return languages.select(trimmed("code").alias("_language_code"), F.col("name").alias("language_name"))


def gender_names(gender: DataFrame) -> DataFrame:
    """Gender lookup as (``_gender_code``, ``gender_name``) with the name padding removed."""
    return gender.select(F.col("code").cast("bigint").alias("_gender_code"), trimmed("name").alias("gender_name"))


def with_country(reads: DataFrame, countries: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``country_name`` by the request's country code."""
    cn = country_names(countries)
    return join_dimension(reads, cn, F.col("country") == F.col("_country_code"), how).drop("_country_code")


def with_language(rows: DataFrame, languages: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``language_name`` by the book's language code."""
    ln = language_names(languages)
    return join_dimension(rows, ln, F.col("language") == F.col("_language_code"), how).drop("_language_code")


def with_gender(rows: DataFrame, gender: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``gender_name`` by the user's gender code."""
    gn = gender_names(gender)
    return join_dimension(rows, gn, F.col("usergender") == F.col("_gender_code"), how).drop("_gender_code")


def with_book(reads: DataFrame, book: DataFrame, columns=("title",), how: str = "inner") -> DataFrame:
    """Add book columns by ``book_id = uuid``; a uuid listed twice joins twice."""
    b = book.select(F.col("uuid").alias("_uuid"), *columns)
    return join_dimension(reads, b, F.col("book_id") == F.col("_uuid"), how).drop("_uuid")


def with_book_counted(
    reads: DataFrame,
    book: DataFrame,
    keys: list[str],
    columns=("title",),
    max_rows: int | None = None,
) -> DataFrame:
    """`reads` reduced to ``book_id`` and `keys`, with book `columns` and a row weight ``_n``.

    `reads` may already carry a weight ``_n`` (reads counted per key); otherwise each row
    weighs 1. Summing ``_n`` over any grouping gives the number of joined reads, and distinct counts
    of `keys` or book columns are unchanged. When the book projection is proven small,
    every read joins a broadcast copy with weight 1, so the aggregation that follows is
    the only shuffle. Past that bound the reads are first counted per (``book_id``,
    *keys*), partially on the map side, so the shuffle join carries one row per distinct
    key instead of one per read, and a book read by a third of all clients is one row per
    key rather than a third of the log in one task.
    """
    b = book.select(F.col("uuid").alias("_uuid"), *columns)
    on = F.col("book_id") == F.col("_uuid")
    weight = F.col("_n") if "_n" in reads.columns else F.lit(1).cast("long")
    if fits_broadcast(b, max_rows):
        rows = reads.select("book_id", *keys, weight.alias("_n"))
        return rows.join(F.broadcast(b), on).drop("_uuid")
    counted = reads.groupBy("book_id", *keys).agg(F.sum(weight).alias("_n"))
    return counted.join(b, on).drop("_uuid")


def weighted_count(c: str) -> Column:
    """The number of joined reads with a non-NULL `c`, from the weight ``_n``."""
    return F.sum(F.when(F.col(c).isNotNull(), F.col("_n")).otherwise(F.lit(0).cast("long")))


def with_user(reads: DataFrame, app_user: DataFrame, columns=("usergender",), how: str = "inner") -> DataFrame:
    """Add user columns by ``user_id = id``; anonymous requests drop out of an inner join."""
    u = app_user.select(F.col("id").alias("_user_key"), *columns)
    return join_dimension(reads, u, F.col("user_id") == F.col("_user_key"), how).drop("_user_key")
