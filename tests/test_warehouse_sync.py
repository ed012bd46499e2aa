"""Replacing warehouse rows safely, and keeping the warehouse level with its source; all rows are made up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from folio import schemas
from folio.plans import daily_load
from folio.plans.sync import bag_difference, warehouse_sync
from folio.plans.warehouse import LOADED
from folio.sources import archive
from tests.test_warehouse_loads import DAYS, requests, rows, warehouse

AT = dt.datetime(2023, 6, 3, 8)


def bag(df):
    return Counter(map(repr, df.collect()))


def tables(spark, books, users, log, categories):
    return {"book": rows(spark, "book", books), "app_user": rows(spark, "app_user", users), "request_log": log,
            "book_category": spark.createDataFrame(categories, schemas.BOOK_CATEGORY)}


def test_sync_carries_over_late_rows_edits_and_deletions(spark, warehouse):
    wh = warehouse()
    old = tables(spark, [{"uuid": "b3", "title": "Moon", "language": "en", "createtime": AT}] * 2
                 + [{"uuid": "b4", "title": None, "createtime": None}, {"uuid": "b5", "title": "Gone", "createtime": AT - dt.timedelta(3)}],
                 [{"id": "u", "age": None, "usergender": 1}], requests(spark, DAYS[:1]), [])
    for t in LOADED:
        wh.append(t, old[t])
    wh.put_batch(requests(spark, DAYS), "s-0")  # the first day is there twice now
    new = tables(spark, [{"uuid": "b3", "title": "Moon", "language": "en", "createtime": AT}] * 3
                 + [{"uuid": "b4", "title": "", "createtime": None}],
                 [{"id": "u", "age": 1, "usergender": None}], requests(spark, DAYS), [("b3", "Romance"), ("b3", "Romance"), ("b9", None)])

    found = {tuple(r) for r in warehouse_sync(spark, wh, new).collect()}
    assert found == {("book", DAYS[0], 1, 0), ("book", None, 1, 1), ("book", DAYS[0] - dt.timedelta(3), 0, 1), ("app_user", None, 1, 1),
                     ("request_log", DAYS[0], 0, 2), ("book_category", None, 3, 0)}
    for t in LOADED:
        assert bag(wh.source_rows(t)) == bag(new[t])
    assert bag(wh.table("book_category")) == bag(new["book_category"])
    assert [r.readers_in_country for r in wh.table("reading_by_country").collect()] == [1]

    files = lambda: {f for t in (*LOADED, "book_category") for f in wh.table(t).inputFiles()}
    before = files()
    assert warehouse_sync(spark, wh, new).collect() == [] and files() == before


def test_nulls_and_their_places_count(spark, warehouse):
    wh = warehouse()
    wh.append("book", rows(spark, "book", [{"uuid": "b", "title": "x"}]))
    new = tables(spark, [{"uuid": "b", "author": "x"}], [], rows(spark, "request_log", []), [])
    assert [tuple(r) for r in warehouse_sync(spark, wh, new).collect()] == [("book", None, 1, 1)]


def test_bags_are_compared_without_keeping_whole_rows(spark):
    day = lambda found: spark.createDataFrame([(AT.date(), *r) for r in found], "_day date, url string, country string")
    new, held = [("a", None)] * 3 + [("b", "x"), (None, "a")], [("a", None), ("b", "y"), ("b", "x")]
    found = bag_difference(day(new), day(held), ["url", "country"])
    more, fewer = Counter(new) - Counter(held), Counter(held) - Counter(new)
    assert [tuple(r) for r in found.collect()] == [(AT.date(), more.total(), fewer.total())]
    plan = found._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("url" in line for line in grouped)


def test_failed_write_leaves_the_table(spark, warehouse, tmp_path):
    wh = warehouse()
    books = rows(spark, "book", [{"uuid": f"b{i}", "createtime": AT + dt.timedelta(i)} for i in range(9)])
    wh.append("book", books)
    wh.replace("countries", spark.createDataFrame([("A", "B")], schemas.COUNTRIES))
    broken = F.when(F.col("uuid") == "b7", F.raise_error(F.lit("the disk is full")).cast("string")).otherwise(F.lit("new"))
    with pytest.raises(Exception, match="disk is full"):
        wh.replace_days("book", books.withColumn("title", broken))
    assert bag(wh.source_rows("book")) == bag(books)
    with pytest.raises(Exception, match="disk is full"):
        wh.replace("countries", books.select(broken.alias("name"), F.lit("x").alias("code")))
    assert wh.table("countries").collect() == [("A", "B")]


def test_clean_start_and_replay_restore_both_dimensions(spark, warehouse, tmp_path):
    wh = warehouse()
    source = {"book": rows(spark, "book", [{"uuid": f"b{i}", "createtime": t} for i, t in enumerate(
                  [None, AT - dt.timedelta(9), AT, AT, AT + dt.timedelta(1)])]),
              "app_user": rows(spark, "app_user", [{"id": f"u{i}", "createdat": AT + dt.timedelta(i - 1)} for i in range(4)]),
              "request_log": requests(spark, DAYS)}
    for t in LOADED:
        wh.append(t, source[t])
        archive.write_dump(source[t], f"{tmp_path}/raw/{t}.csv")

    class Source:
        def day(self, table, day):
            return archive.day_slice(source[table], table, day)

    counts = dict(daily_load.clean_start(spark, wh, f"{tmp_path}/raw", DAYS).collect())
    assert counts == {"book": 2, "app_user": 2, "request_log": 0}
    for day in DAYS:
        daily_load.daily_etl(spark, Source(), wh, str(tmp_path), day)
    for t in LOADED:
        assert bag(wh.source_rows(t)) == bag(source[t])
