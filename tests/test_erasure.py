"""Erasing users from warehouse, archive and snapshot; all rows are made up."""

import datetime as dt
import os
from collections import Counter

import pytest

from folio.plans import erasure
from folio.plans.erasure import erase_users
from folio.sources import archive
from tests.test_warehouse_loads import DAYS, rows, warehouse


@pytest.fixture
def stores(spark, warehouse, tmp_path):
    at = lambda d: dt.datetime.combine(d, dt.time(7))
    users = rows(spark, "app_user", [{"id": i, "age": a, "createdat": at(d) if d else None} for i, a, d in
                                     [("u1", 1, DAYS[0]), ("u1", 2, DAYS[0]), ("u2", 3, DAYS[1]), ("U1", 4, None), ("u3", 5, None)]])
    log = rows(spark, "request_log", [{"id": i, "user_id": u, "client_id": "c", "url": "/", "created_at": at(DAYS[i % 2])}
                                      for i, u in enumerate(["u1", "u2", "u1", None, "", "u2", "u3", "u2"])])
    tables, wh = {"app_user": users, "request_log": log}, warehouse()
    for name, table in tables.items():
        wh.append(name, table)
        for day in DAYS:
            archive.write_day_archive(table, name, day, str(tmp_path))
    archive.write_dump(users, f"{tmp_path}/raw/app_user.csv")
    return tables, wh, str(tmp_path), f"{tmp_path}/raw/app_user.csv"


def bag(df, without=()):
    return Counter(repr(r) for r in df.collect() if (r.user_id if "user_id" in r else r.id) not in without)


def test_users_go_everywhere_and_untouched_files_stay(spark, stores):
    tables, wh, root, snapshot = stores
    ids = spark.createDataFrame([("u1",), ("u1",), ("u3",), (None,), ("nobody",)], "user_id string")
    second_day = [archive.dump_path(root, t, DAYS[1]) for t in tables]
    files = lambda: {(f, os.path.getmtime(f"{d}/{f}")) for d in second_day for f in os.listdir(d)}
    before, parts = files(), set(wh.table("request_log").where(f"load_day = '{DAYS[1]}'").inputFiles())
    found = {(r.store, r.table_name): (r.rows_removed, r.rows_left) for r in erase_users(spark, wh, ids, root, snapshot).collect()}
    assert found == {("warehouse", "app_user"): (3, 2), ("warehouse", "request_log"): (3, 5), ("archive", "app_user"): (2, 1),
                     ("archive", "request_log"): (3, 5), ("snapshot", "app_user"): (3, 2)}
    for name, table in tables.items():
        expected = bag(table, ("u1", "u3"))
        assert bag(wh.source_rows(name)) == expected
        dumps = [archive.read_table_dump(spark, archive.dump_path(root, name, d), name) for d in DAYS]
        assert bag(dumps[0]) + bag(dumps[1]) == Counter({k: v for k, v in expected.items() if name == "request_log" or "createdat=None" not in k})
    assert bag(archive.read_table_dump(spark, snapshot, "app_user")) == bag(tables["app_user"], ("u1", "u3"))
    assert files() == before and parts == set(wh.table("request_log").where(f"load_day = '{DAYS[1]}'").inputFiles())
    again = erase_users(spark, wh, ids, root, snapshot).collect()
    assert {r.rows_removed for r in again} == {0} and {(r.store, r.table_name): r.rows_left for r in again} == {k: v[1] for k, v in found.items()}


def test_the_list_may_come_from_the_tables_that_lose_rows(spark, stores):
    tables, wh, root, snapshot = stores
    erase_users(spark, wh, wh.source_rows("app_user").where("age < 3").select("id"), root, snapshot)
    for name, table in tables.items():
        assert bag(wh.source_rows(name)) == bag(table, ("u1",))


def test_interrupted_run_is_completed_by_the_next(spark, stores, monkeypatch):
    tables, wh, root, snapshot = stores
    ids, write = spark.createDataFrame([("u2",)], "id string"), archive.write_dump

    def stops(df, path):
        if path == archive.dump_path(root, "request_log", DAYS[1]):
            write(df.limit(0), path)  # the old dump is gone, the new one isn't there
            os.remove(f"{path}/_SUCCESS")
            raise OSError("the machine was switched off")
        write(df, path)

    monkeypatch.setattr(erasure.AR, "write_dump", stops)
    with pytest.raises(OSError):
        erase_users(spark, wh, ids, root, snapshot)
    monkeypatch.undo()
    erase_users(spark, wh, ids, root, snapshot)
    for name, column in (("app_user", "createdat"), ("request_log", "created_at")):
        left = sum((bag(archive.read_table_dump(spark, archive.dump_path(root, name, d), name)) for d in DAYS), Counter())
        assert left == bag(tables[name].where(f"{column} IS NOT NULL"), ("u2",))
        assert bag(wh.source_rows(name)) == bag(tables[name], ("u2",))
