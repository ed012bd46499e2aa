"""Schemas of the source tables, lookups and summaries, and each table's time column."""

from __future__ import annotations

from pyspark.sql import types as T

REQUEST_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("book_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

BOOK = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("createtime", T.TimestampNTZType()),
    T.StructField("id", T.LongType()),
])

APP_USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("usergender", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("createdat", T.TimestampNTZType()),
    T.StructField("updatedat", T.TimestampNTZType()),
])

BOOK_CATEGORY = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("name", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
])

LANGUAGES = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("name_revert", T.StringType()),
])

GENDER = T.StructType([
    T.StructField("code", T.ShortType()),
    T.StructField("name", T.StringType()),
])

COUNTRY_CONTINENT = T.StructType([
    T.StructField("country_code", T.StringType()),
    T.StructField("continent", T.StringType()),
])

READING_BY_COUNTRY = T.StructType([
    T.StructField("country_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("readers_in_country", T.LongType()),
])

READING_BY_LANGUAGE = T.StructType([
    T.StructField("language_name", T.StringType()),
    T.StructField("books_read", T.LongType()),
    T.StructField("pages_read", T.LongType()),
])

READING_BY_GENDER = T.StructType([
    T.StructField("gender_name", T.StringType()),
    T.StructField("books_read", T.LongType()),
    T.StructField("pages_read", T.LongType()),
    T.StructField("pages_per_book", T.DecimalType(18, 2)),
])

SEARCH_SUMMARY = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("number_of_searches", T.LongType()),
])

# Tables as they arrive from the source, in column order (dumps are positional).
SOURCE_TABLES = {
    "request_log": REQUEST_LOG,
    "book": BOOK,
    "app_user": APP_USER,
}

_GROUP = [T.StructField(c, T.StringType()) for c in ("summary_name", "name", "title", "measure")]

# How the summaries grew: the day on which a member joined a group, and how each value changed on a day.
HISTORY_TABLES = {
    "summary_members": T.StructType([*_GROUP, T.StructField("member", T.StringType())]),
    "summary_history": T.StructType([*_GROUP, T.StructField("value_before", T.LongType()), T.StructField("value_after", T.LongType())]),
}

USER_HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("usergender", T.LongType()),
    T.StructField("age", T.LongType()),
    T.StructField("page_reads", T.LongType()),
])

# Tables that are kept equal to the source; categories have no time column.
SYNCED_TABLES = {**SOURCE_TABLES, "book_category": BOOK_CATEGORY}

LOOKUP_TABLES = {
    "countries": COUNTRIES,
    "languages": LANGUAGES,
    "gender": GENDER,
}

SUMMARY_TABLES = {
    "reading_by_country": READING_BY_COUNTRY,
    "reading_by_language": READING_BY_LANGUAGE,
    "reading_by_gender": READING_BY_GENDER,
    "search_summary": SEARCH_SUMMARY,
}

ALL_INPUT_TABLES = {
    **SOURCE_TABLES,
    **LOOKUP_TABLES,
    "book_category": BOOK_CATEGORY,
    "country_continent": COUNTRY_CONTINENT,
}

# The column that says when a row of a loaded table was created; it decides the
# day a row belongs to, both for the daily slice and for the warehouse partition.
TIME_COLUMN = {
    "request_log": "created_at",
    "book": "createtime",
    "app_user": "createdat",
}

# Partition column of the three loaded warehouse tables.
LOAD_DAY = "load_day"
#: Second partition column of the request log: which load or streamed batch brought a row.
LOAD_BATCH = "load_batch"


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
