"""Comparing a Spark result with a DuckDB statement of the same result, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["request_log", "book", "app_user", "book_category", "countries", "languages",
          "gender", "country_continent"]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_bag(spark_rows, duck_rows, columns=None):
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a != b:
        only_a = list((a - b).items())[:10]
        only_b = list((b - a).items())[:10]
        raise AssertionError(
            f"results differ{' for ' + str(columns) if columns else ''}: "
            f"{sum((a - b).values())} rows only in Spark, e.g. {only_a}; "
            f"{sum((b - a).values())} rows only in DuckDB, e.g. {only_b}")
