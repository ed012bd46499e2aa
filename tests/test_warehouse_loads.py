"""What the warehouse holds after loads that are repeated, reordered or delivered twice; all rows are made up."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from folio import schemas
from folio.plans import daily_load
from folio.plans.warehouse import LOADED, Warehouse

DAYS = [dt.date(2023, 6, 3), dt.date(2023, 6, 4)]


def rows(spark, table, values):
    """`values` is a list of dicts; columns that they don't name are null."""
    schema = schemas.SOURCE_TABLES[table]
    return spark.createDataFrame([tuple(v.get(f.name) for f in schema.fields) for v in values], schema)


def requests(spark, days):
    return rows(spark, "request_log", [
        {"id": 10 * day.day + i, "client_id": f"c{i}", "country": "US", "url": url, "book_id": "b3",
         "created_at": dt.datetime.combine(day, dt.time(9, i))}
        for day in days for i, url in enumerate(["/Book/Read/b3?page=1", "/Search/Results?Query=moon\r\nlight"])])


class Source:
    """Stands in for the source database."""

    def __init__(self, spark):
        self.tables = {
            "request_log": requests(spark, DAYS),
            "book": rows(spark, "book", [{"uuid": f"b{d.day}", "title": f"Title {d.day}", "language": "en",
                                          schemas.TIME_COLUMN["book"]: dt.datetime.combine(d, dt.time(8))} for d in DAYS]),
            "app_user": rows(spark, "app_user", [{schemas.TIME_COLUMN["app_user"]: dt.datetime.combine(d, dt.time(7))} for d in DAYS])}

    def day(self, table, day):
        return self.tables[table].where(F.to_date(schemas.TIME_COLUMN[table]) == F.lit(day))


@pytest.fixture
def warehouse(spark, tmp_path):
    def new():
        name = f"w_{uuid.uuid4().hex[:10]}"
        wh = Warehouse(spark, str(tmp_path / name), name)
        wh.create_tables()
        wh.replace("countries", spark.createDataFrame([("US", "United States")], "code string, name string").select(
            *[F.col(f.name) if f.name in ("code", "name") else F.lit(None).alias(f.name) for f in schemas.LOOKUP_TABLES["countries"].fields]))
        return wh
    return new


def contents(wh):
    return {t: sorted(map(repr, wh.table(t).collect())) for t in (*LOADED, *schemas.SUMMARY_TABLES)}


def test_repeated_and_reordered_days_end_alike(spark, warehouse, tmp_path):
    source, daily, ranged = Source(spark), warehouse(), warehouse()
    for day in reversed(DAYS):
        daily_load.daily_etl(spark, source, daily, str(tmp_path / "a"), day)
    first = contents(daily)
    assert len(first["request_log"]) == 4 and len(first["reading_by_country"]) == 1 and first["search_summary"]

    again = daily_load.daily_etl(spark, source, daily, str(tmp_path / "a"), DAYS[0]).collect()
    assert {(r.status, r.rows_loaded) for r in again} == {("skipped", 0)}
    assert contents(daily) == first

    daily_load.backfill(spark, source, ranged, str(tmp_path / "b"), *DAYS)
    assert contents(ranged) == first


def test_batch_delivered_again_replaces_itself(spark, warehouse):
    wh, mode = warehouse(), spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    wh.append("request_log", requests(spark, DAYS[:1]))
    for _ in range(2):
        wh.put_batch(requests(spark, DAYS), "s-0")
    wh.put_batch(requests(spark, DAYS[1:]), "s-1")
    days = lambda: {r[0]: r[1] for r in wh.table("request_log").groupBy(schemas.LOAD_DAY).count().collect()}
    assert days() == {DAYS[0]: 4, DAYS[1]: 4}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
    wh.drop_days("request_log", DAYS[:1])
    assert days() == {DAYS[1]: 4}


def test_large_day_is_cut_into_files(spark, warehouse):
    wh, day = warehouse(), dt.datetime(2023, 6, 3)
    books = rows(spark, "book", [{"uuid": f"b{i}", schemas.TIME_COLUMN["book"]: t} for i in range(40) for t in (day, None)])
    wh.append("book", books, rows_per_file=10)
    stored = wh.source_rows("book")
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, books.collect()))
    files = wh.table("book").select(schemas.LOAD_DAY, F.input_file_name()).distinct().groupBy(schemas.LOAD_DAY).count().collect()
    assert len(files) == 2 and all(r["count"] > 1 for r in files)


def test_tasks_of_a_large_load_get_equal_shares(spark, warehouse):
    wh, day = warehouse(), dt.datetime(2023, 6, 3)
    wh.append("book", rows(spark, "book", [{"uuid": f"b{i}", schemas.TIME_COLUMN["book"]: day} for i in range(400)]), rows_per_file=10)
    files = [r["count"] for r in wh.table("book").groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == 400 and max(files) <= 15


def test_rows_of_several_days_are_written_without_sorting(spark, warehouse):
    wh = warehouse()
    requests(spark, DAYS).createOrReplaceTempView("arrived")
    with wh.side_by_side(spark):
        plan = spark.sql(f"EXPLAIN INSERT INTO {wh.name('request_log')} SELECT *, to_date(created_at), 'daily' FROM arrived").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
