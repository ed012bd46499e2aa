"""Bringing the warehouse level with its source.

The daily load never looks at a day again once it holds a row of it. So it misses requests that
arrive late, and edits and deletions of older rows. `warehouse_sync` compares both sides as
bags, in which a row counts as often as it is there, and replaces the days that differ.

Days are compared by fingerprints first: the number of their rows and two sums of row hashes.
These are added up where the rows lie, so of a long history only the days that differ are
moved between machines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import schemas
from folio.operators.quality import row_hash
from folio.plans.daily_load import refresh_summaries
from folio.plans.warehouse import LOADED, Warehouse
from folio.staging import Stage

CHANGES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_day", T.DateType()),
    T.StructField("rows_added", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
])

_DAY = "_day"


def _with_day(rows: DataFrame, table: str) -> DataFrame:
    """Rows in the shape of `table`, each with its day; tables without a time column have no day."""
    schema = schemas.SYNCED_TABLES[table]
    day = F.to_date(schemas.TIME_COLUMN[table]) if table in schemas.TIME_COLUMN else F.lit(None).cast("date")
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], day.alias(_DAY))


def fingerprints(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per day whose values are equal for equal bags of rows, and else almost surely not."""
    total = lambda seed: F.sum(row_hash(columns, seed).cast("decimal(20, 0)"))
    return rows.groupBy(_DAY).agg(F.count(F.lit(1)).alias("n"), total(1).alias("one"), total(2).alias("two"))


def differing_days(source: DataFrame, held: DataFrame, columns: list[str]) -> list[dt.date | None]:
    """The days on which the two bags of rows differ; None stands for rows without a time."""
    both = fingerprints(source, columns).unionByName(fingerprints(held, columns))
    return [r[0] for r in both.groupBy(_DAY, "n", "one", "two").count().where("count = 1").select(_DAY).distinct().collect()]


def bag_difference(source: DataFrame, held: DataFrame, columns: list[str]) -> DataFrame:
    """Per day, how many copies of rows `held` lacks (rows_added) and has too many (rows_removed).

    Rows are told apart by two 64-bit hashes. These are dealt out before they are counted, so what
    a task keeps in memory depends neither on the length of rows nor on how many a file holds.
    """
    hashes = lambda rows, n: rows.select(_DAY, row_hash(columns, 1).alias("_one"), row_hash(columns, 2).alias("_two"), F.lit(n).alias("_n"))
    signed = hashes(source, 1).unionByName(hashes(held, -1)).repartition("_one")
    copies = signed.groupBy(_DAY, "_one", "_two").agg(F.sum("_n").alias("_n")).where("_n != 0")
    return copies.groupBy(_DAY).agg(F.sum(F.greatest("_n", F.lit(0))).alias("rows_added"), F.sum(F.greatest(-F.col("_n"), F.lit(0))).alias("rows_removed"))


def warehouse_sync(spark: SparkSession, wh: Warehouse, source: dict[str, DataFrame]) -> DataFrame:
    """Make books, users, requests and categories equal to their `source` tables, then rebuild the summaries.

    Returns a row for each table and day that changed: how many copies of rows came and went. An
    edited row counts in both. A run right after another one returns none. An interrupted run
    loses nothing and is completed by running again.
    """
    wh.create("book_category", schemas.BOOK_CATEGORY)
    changes = []
    for table in (*LOADED, "book_category"):
        columns = [f.name for f in schemas.SYNCED_TABLES[table].fields]
        new, held = _with_day(source[table], table), _with_day(wh.table(table), table)
        days = differing_days(new, held, columns)
        if not days:
            continue
        changed = F.when(F.col(_DAY).isNull(), F.lit(None in days)).otherwise(F.col(_DAY).isin([d for d in days if d]))
        stage = Stage(new.where(changed), f"sync-{table}")  # the source may go on changing
        found = bag_difference(stage.df, held.where(changed), columns).collect()
        changes += [(table, *row) for row in found]
        if table in LOADED:
            wh.replace_days(table, stage.df.drop(_DAY), days)
        else:
            wh.replace(table, stage.df.drop(_DAY))
        stage.remove()
    refresh_summaries(spark, wh)
    return spark.createDataFrame(changes, CHANGES)
