"""The physical plans we rely on: pushed filters, pruned columns, broadcast lookups, no Python."""

import inspect

import pytest

from folio import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")

# Jobs that take only (spark, tables_dir) and build a plan without running side effects.
PLAIN_JOBS = [f for name, f in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and f.__module__ == jobs.__name__
              and name not in {"reader_identity_groups", "book_recommendations", "reader_clusters",
                               "approx_top_search_terms"}]


def _plan(df):
    jvm = df.sparkSession._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[f.__name__ for f in PLAIN_JOBS])
def test_no_python_in_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_pushes_filters_and_prunes_columns(spark, data_root):
    df = jobs.reading_by_country(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "StringStartsWith(url,/Book/Read/)" in plan
    assert "ReadSchema: struct<client_id:string,country:string,url:string,book_id:string>" in plan
    assert plan.count("BroadcastExchange") >= 2


def test_day_slice_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.day_slice(spark, f"{data_root}/sf0.01", "2023-06-02"))
    assert "GreaterThanOrEqual(created_at,2023-06-02T00:00)" in plan
    assert "LessThan(created_at,2023-06-03T00:00)" in plan


def test_search_prefix_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.search_summary(spark, f"{data_root}/sf0.01"))
    assert "StringStartsWith(url,/Search/Results?Query=)" in plan


def test_repeated_requests_are_compared_without_moving_them(spark, data_root):
    plan = _plan(jobs.duplicate_request_ids(spark, f"{data_root}/sf0.01"))
    assert "HashAggregate" in plan and "Join" not in plan


def test_searches_and_reads_are_dealt_out_by_session_only(spark, data_root):
    plan = _plan(jobs.search_then_read_titles(spark, f"{data_root}/sf0.01"))
    assert "hashpartitioning(session_id#" in plan and "hashpartitioning(id#" not in plan


def test_warehouse_day_check_prunes_partitions(spark, tmp_path):
    import datetime as dt
    import uuid

    from pyspark.sql import functions as F

    from folio import schemas
    from folio.plans.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path / "wh"), f"wh_{uuid.uuid4().hex[:8]}")
    wh.create_tables()
    day = dt.date(2023, 6, 1)
    part = wh.table("request_log").where(F.col(schemas.LOAD_DAY) == F.lit(day))
    plan = _plan(part)
    assert "PartitionFilters: [isnotnull(load_day" in plan and "(load_day#" in plan and "= 2023-06-01)" in plan
