"""Histories of summaries and users; all rows are made up."""

import datetime as dt
from collections import Counter

from folio.plans import history
from folio.plans.warehouse import LOADED
from tests.test_warehouse_loads import DAYS, requests, rows, warehouse


def changes(wh):
    return {(r.load_day, r.measure, r["name"], r.value_before, r.value_after) for r in wh.table("summary_history").collect()}


def test_new_days_extend_the_history_and_late_ones_correct_it(spark, warehouse):
    wh = warehouse()
    wh.append("book", rows(spark, "book", [{"uuid": "b3", "title": None}]))
    term, after = "moon\r\nlight", DAYS[1] + dt.timedelta(1)
    wh.append("request_log", requests(spark, DAYS[:1]))
    history.extend_summary_history(spark, wh)
    first = {(DAYS[0], "readers_in_country", "United States", 0, 1), (DAYS[0], "number_of_searches", term, 0, 1)}
    assert changes(wh) == first
    files = set(wh.table("summary_history").inputFiles())

    wh.append("request_log", requests(spark, [after]))
    for _ in range(2):  # the same reader again, so only searches grow; a second run changes nothing
        history.extend_summary_history(spark, wh, after)
        assert changes(wh) == first | {(after, "number_of_searches", term, 1, 2)}
    assert files < set(wh.table("summary_history").inputFiles())

    wh.append("request_log", requests(spark, DAYS[1:]))
    history.extend_summary_history(spark, wh, DAYS[1])
    assert changes(wh) == first | {(DAYS[1], "number_of_searches", term, 1, 2), (after, "number_of_searches", term, 2, 3)}


def test_each_loaded_table_is_read_once(spark, warehouse, monkeypatch):
    wh, read = warehouse(), Counter()

    class Watched(history.Stage):
        def __init__(self, df, label):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
            read.update({table: leaves.count(f"{wh.database}.{table}[") for table in LOADED})
            super().__init__(df, label)

    monkeypatch.setattr(history, "Stage", Watched)
    wh.append("request_log", requests(spark, DAYS))
    history.extend_summary_history(spark, wh)
    assert read == dict.fromkeys(LOADED, 1)


def test_repeats_and_missing_values_in_the_history(spark, warehouse):
    wh = warehouse()
    wh.replace("languages", spark.createDataFrame([("en", "English", "English")], "code string, name string, name_revert string"))
    wh.append("book", rows(spark, "book", [{"uuid": "b", "title": "Title", "language": "en"}, {"title": "No uuid", "language": "en"}]))
    read = {"client_id": "c", "country": "US", "url": "/Book/Read/b?page=1", "book_id": "b"}
    log = [read, read, read | {"country": None}, read | {"client_id": None}, read | {"book_id": None}, read | {"url": None},
           *({"url": f"/Search/Results?Query={term}", "book_id": "b", "client_id": "d", "country": "US"} for term in ("", "moon", "moon"))]
    wh.append("request_log", rows(spark, "request_log", [r | {"created_at": dt.datetime.combine(DAYS[0], dt.time(9))} for r in log] + [read]))
    history.extend_summary_history(spark, wh)
    assert changes(wh) == {(DAYS[0], *change) for change in [
        ("readers_in_country", "United States", 0, 1), ("books_read", "English", 0, 1), ("pages_read", "English", 0, 4),
        ("number_of_searches", "", 0, 1), ("number_of_searches", "moon", 0, 2)]}


def test_reads_count_under_the_profile_of_their_time(spark):
    at = lambda h: dt.datetime(2023, 6, 3, h)
    users = rows(spark, "app_user", [{"id": "u", "usergender": 1, "updatedat": at(10)}, {"id": "u", "usergender": 2, "updatedat": at(12)},
                                     {"id": "u", "usergender": None, "age": 9, "updatedat": at(12)}, {"id": "v", "usergender": 0}])
    log = rows(spark, "request_log", [{"user_id": "u", "url": "/Book/Read/b?page=1", "created_at": at(h)} for h in (8, 10, 11, 12, 12)]
               + [{"user_id": None, "url": "/Book/Read/b?page=1", "created_at": at(9)}])
    found = history.with_page_reads(history.user_versions(users), log).collect()
    assert sorted((r.id, r.valid_from or at(0), r.valid_to, r.usergender, r.page_reads) for r in found) == [
        ("u", at(0), at(12), 1, 3), ("u", at(12), None, 2, 2), ("v", at(0), None, 0, 0)]
