"""Odd values that the analyses and the load path must get right; all rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folio import schemas
from folio.functions import timerange, weblog
from folio.operators import audience
from folio.plans import daily_load
from folio.plans.warehouse import Warehouse
from folio.sources import archive


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


def test_page_numbers_with_leading_zeros(spark):
    assert one(spark, weblog.page_number, "/Book/Read/x?page=00000000012") == 12
    assert one(spark, weblog.page_number, "/Book/Read/x?page=99999999999") is None


@pytest.mark.parametrize("raw, label, folded", [
    ("caf%C3%A9", "café", "café"), ("caf%E9", None, "caf%e9"), ("caf%E1+x", None, "caf%e1 x"), ("%F0%9F%98%80", "😀", "😀"),
    ("100%", None, "100%"), ("%C3%A9%E9", None, "é%e9"), ("a+b", "a b", "a b")])
def test_escapes_outside_utf8_stay(spark, raw, label, folded):
    assert one(spark, weblog.url_decoded, raw) == label
    assert one(spark, weblog.normalised_term, raw) == folded


def test_days_are_written_in_ascii_digits():
    with pytest.raises(ValueError):
        timerange.prefix_range("२०२३")


def log(spark, rows):
    """Requests (id, client, session, url, book, time); the rest is null."""
    t = spark.createDataFrame(rows, "id long, client_id string, session_id string, url string, book_id string, created_at timestamp_ntz")
    return t.select(*[F.col(f.name) if f.name in t.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in schemas.REQUEST_LOG.fields])


NOON = dt.datetime(2023, 6, 3, 12)


def test_a_book_listed_twice_counts_once(spark):
    reads = log(spark, [(1, "a", "s", "/Book/Read/x?page=1", "x", NOON + dt.timedelta(hours=1)), (2, "a", "s", "/", None, NOON)])
    book = spark.createDataFrame([("x", "T", NOON), ("x", "t", NOON)], "uuid string, title string, createtime timestamp_ntz")
    assert [tuple(r) for r in audience.new_book_uptake(reads, book).collect()] == [("x", "T", NOON, 1, 1)]


def test_carriage_returns_survive_the_archive(spark, tmp_path):
    values = ["a\rb", "a\r\nb", "a\nb", "\r", "", None]
    archive.write_dump(spark.createDataFrame(enumerate(values), "i int, v string"), f"{tmp_path}/x.csv")
    read = archive.read_dump(spark, f"{tmp_path}/x.csv", spark.createDataFrame([], "i int, v string").schema)
    assert [r.v for r in read.orderBy("i").collect()] == values


def test_failed_loads_change_nothing(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/warehouse", "corrections")
    wh.create_tables()
    wh.append("book", spark.createDataFrame([("u", "T", "A", "eng", NOON, 1)], schemas.SOURCE_TABLES["book"]), day=NOON.date())
    with pytest.raises(Exception):
        daily_load.reload_day(spark, wh, f"{tmp_path}/nowhere", NOON.date(), ["book"])
    (tmp_path / "bad.csv").write_text('"u","T","A","eng","no time","x"\n')
    with pytest.raises(Exception):
        daily_load.snapshot_load(spark, wh, "book", f"{tmp_path}/bad.csv")
    assert wh.row_count("book") == 1
