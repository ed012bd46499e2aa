"""Erasing registered users from everything that holds their rows.

These are the warehouse, the dated archives and the snapshot of all users. Only partitions and
dumps that hold a row of a listed user are written again, without those rows; all others stay
untouched. New files are complete before old ones go, so a run that is interrupted loses
nothing, and the same run again completes it.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import schemas
from folio.functions.dimensions import sized
from folio.plans.daily_load import DUMPS_AT_ONCE, refresh_summaries
from folio.plans.warehouse import Warehouse
from folio.sources import archive as AR
from folio.staging import Stage, remove_own, shared_folder

#: The column that names a registered user in each table.
USER_COLUMN = {"app_user": "id", "request_log": "user_id"}

ERASED = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("rows_left", T.LongType()),
])

_LISTED = "_listed"


def _with_listed(rows: DataFrame, table: str, users: DataFrame) -> DataFrame:
    """`rows` with a column that is true where they belong to one of `users`."""
    marked = rows.join(users, F.col(USER_COLUMN[table]) == F.col("_user"), "left")
    return marked.withColumn(_LISTED, F.col("_user").isNotNull()).drop("_user")


def _counts(rows: DataFrame, *keys) -> list:
    """Listed and other rows for each value of `keys`."""
    return rows.groupBy(*keys).agg(F.count_if(_LISTED).alias("removed"), F.count_if(~F.col(_LISTED)).alias("left")).collect()


def erase_from_warehouse(wh: Warehouse, table: str, users: DataFrame) -> tuple[int, int]:
    """Remove the users' rows from a loaded table; returns how many rows went and stayed."""
    rows = wh.spark.table(wh.name(table))
    keys = [c for c in rows.columns if c in (schemas.LOAD_DAY, schemas.LOAD_BATCH)]
    marked = _with_listed(rows, table, users)
    found = _counts(marked, *keys)
    touched = [r for r in found if r.removed]
    if touched:
        # The days let Spark skip all other partitions; their number bounds the list.
        days = [r[schemas.LOAD_DAY] for r in touched]
        here = F.when(F.col(schemas.LOAD_DAY).isNull(), F.lit(None in days)).otherwise(F.col(schemas.LOAD_DAY).isin([d for d in days if d]))
        schema = T.StructType([rows.schema[k] for k in keys])
        parts = wh.spark.createDataFrame([tuple(r[k] for k in keys) for r in touched], schema).select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        kept = marked.where(here & ~F.col(_LISTED)).join(F.broadcast(parts), same, "left_semi").select(rows.columns)
        wh.overwrite_partitions(table, kept)
        wh.drop_partitions(table, [{k: r[k] for k in keys} for r in touched if not r.left])
    return sum(r.removed for r in found), sum(r.left for r in found)


def _spare(spark: SparkSession, root: str) -> str:
    """Where the new content of dumps under `root` is kept until it is in place."""
    return f"{shared_folder(spark)}/folio-erasure-{hashlib.sha256(root.encode()).hexdigest()[:32]}"


def erase_from_dumps(spark: SparkSession, table: str, dumps: dict[str, tuple[str, str]], users: DataFrame) -> tuple[int, int]:
    """Remove the users' rows from CSV dumps of `table`; returns how many rows went and stayed.

    `dumps` has each dump's path and the path of its spare copy, by the day in its path as
    YYYY/MM/DD, or '' for a dump that isn't dated.
    """
    for path, spare in dumps.values():
        # An earlier run may have stopped while it wrote this dump; its spare copy is complete.
        if not AR.is_complete(spark, path) and AR.is_complete(spark, spare):
            AR.write_dump(AR.read_table_dump(spark, spare, table), path)
    if not dumps:
        return 0, 0
    day = F.regexp_extract("_metadata.file_path", r"/dumps/(\d{4}/\d\d/\d\d)/[^/]*/[^/]*$", 1) if "" not in dumps else F.lit("")
    rows = AR.read_table_dump(spark, [path for path, _ in dumps.values()], table).withColumn("_dump", day)
    found = _counts(_with_listed(rows, table, users), "_dump")

    def rewrite(path: str, spare: str) -> None:
        marked = _with_listed(AR.read_table_dump(spark, path, table), table, users)
        AR.write_dump(marked.where(~F.col(_LISTED)).drop(_LISTED), spare)
        AR.write_dump(AR.read_table_dump(spark, spare, table), path)
        remove_own(spark, spare)

    with ThreadPoolExecutor(DUMPS_AT_ONCE) as pool:
        list(pool.map(lambda r: rewrite(*dumps[r._dump]), [r for r in found if r.removed]))
    return sum(r.removed for r in found), sum(r.left for r in found)


def erase_users(spark: SparkSession, wh: Warehouse, user_ids: DataFrame, archive_root: str, snapshot: str) -> DataFrame:
    """Remove the users in the first column of `user_ids` from all stores, then rebuild the summaries.

    Their rows are those of `app_user` with their id and those of `request_log` with their
    user_id; ids are compared exactly, and NULL names nobody. Returns how many rows went from
    each store and table and how many are left. With the same users again, nothing goes.
    """
    # Every store and dump is compared with the list, which may be costly to compute.
    listed = Stage(user_ids.select(F.col(user_ids.columns[0]).alias("_user")).where("_user IS NOT NULL").distinct(), "erased-users")
    users = sized(listed.df)
    rows = []
    spare = _spare(spark, archive_root)
    for table in USER_COLUMN:
        days = {*AR.dump_days(spark, archive_root, table), *AR.dump_days(spark, spare, table)}
        dumps = {f"{d:%Y/%m/%d}": (AR.dump_path(archive_root, table, d), AR.dump_path(spare, table, d)) for d in days}
        rows.append(("archive", table, *erase_from_dumps(spark, table, dumps, users)))
    rows.append(("snapshot", "app_user", *erase_from_dumps(spark, "app_user", {"": (snapshot, _spare(spark, snapshot))}, users)))
    rows += [("warehouse", table, *erase_from_warehouse(wh, table, users)) for table in USER_COLUMN]
    listed.remove()
    refresh_summaries(spark, wh)
    return spark.createDataFrame(rows, ERASED)
