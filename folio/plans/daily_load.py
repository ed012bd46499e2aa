"""The daily load and its companions: setup, refresh, backfill, reset and reload.

One day of ``book``, ``app_user`` and ``request_log`` goes from the source, through a
dated CSV dump in the archive, into the warehouse:

1. extract the day slice of each table and write it as ``dumps/YYYY/MM/DD/<table>.csv``,
   replacing an earlier dump of that day;
2. for each table, append the dump unless the table already holds a row of that day
   (then report ``skipped``); one existing row blocks the whole day;
3. rebuild the four summaries from all loaded history.

Each function returns a small status DataFrame; the data itself moves executor to
executor, and only counts and flags reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import schemas
from folio.operators import summaries as A
from folio.operators.models import materialised
from folio.plans.warehouse import ALL_TABLES, LOADED, Warehouse
from folio.sources import archive as AR
from folio.sources import lookups as LK
from folio.staging import staged as parsed

STATUS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("load_day", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])

COUNTS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

SUMMARY_COUNTS = T.StructType([
    T.StructField("summary_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])

# Most rows that a snapshot load writes to one file of a day, roughly.
ROWS_PER_FILE = 1_000_000
# How many dumps of a backfill are written at once.
DUMPS_AT_ONCE = 8

# Days still to be replayed after a reset, by default.
REPLAY_DAYS = (dt.date(2023, 6, 5), dt.date(2023, 6, 6), dt.date(2023, 6, 7))


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    if last < first:
        raise ValueError(f"empty range: {first} .. {last}")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def warehouse_setup(spark: SparkSession, wh: Warehouse, countries_csv: str, languages_tab: str) -> DataFrame:
    """Create the ten tables and fill the three lookups; return each table's row count."""
    wh.create_tables()
    wh.replace("countries", LK.read_countries(spark, countries_csv))
    wh.replace("languages", LK.read_languages(spark, languages_tab))
    wh.replace("gender", LK.gender_lookup(spark))
    rows = [(t, wh.row_count(t)) for t in ALL_TABLES]
    return spark.createDataFrame(rows, COUNTS)


def compute_summaries(wh: Warehouse, book: DataFrame | None = None, users: DataFrame | None = None,
                      read_counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """The four summaries over everything loaded, as lazy DataFrames.

    `read_counts`, when given, is ``page_read_counts`` of the loaded log, which the three
    page-read summaries then share instead of each scanning the log.
    """
    log = wh.source_rows("request_log")
    book = wh.source_rows("book") if book is None else book
    users = wh.source_rows("app_user") if users is None else users
    countries, languages, gender = wh.table("countries"), wh.table("languages"), wh.table("gender")
    if read_counts is None:
        out = {
            "reading_by_country": A.reading_by_country(log, book, countries),
            "reading_by_language": A.reading_by_language(log, book, languages),
            "reading_by_gender": A.reading_by_gender(log, book, users, gender),
        }
    else:
        out = A.summaries_from_counts(read_counts, book, users, countries, languages, gender)
    out["search_summary"] = A.search_summary(log)
    return out


def refresh_summaries(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Replace the four summaries with full recomputations over all loaded history.

    Distinct counts cannot be added across days, so nothing is merged. All four results
    are first written to staging tables; only when every one of them has been computed
    do the staged tables take the places of the summaries, so a failure while computing
    leaves every summary as it was.
    """
    staged: dict[str, str] = {}
    # The dimensions are read once for the three summaries that join them: a dimension
    # with years of day partitions is costly to list and open, and it is small next to
    # the log. The log is scanned once for the three page-read summaries: its page reads
    # are counted per (book, client, country, user) and that much smaller table is
    # checkpointed, so a lost executor recomputes nothing from the log.
    book = wh.source_rows("book").persist()
    users = wh.source_rows("app_user").persist()
    read_counts = materialised(A.page_read_counts(wh.source_rows("request_log")))
    try:
        for name, rows in compute_summaries(wh, book, users, read_counts).items():
            staged[name] = wh.stage(rows, name)
        for name, qualified in staged.items():
            wh.swap(name, qualified)
    finally:
        for qualified in staged.values():
            wh.drop_staged(qualified)
        book.unpersist()
        users.unpersist()
    rows = [(name, wh.row_count(name)) for name in schemas.SUMMARY_TABLES]
    return spark.createDataFrame(rows, SUMMARY_COUNTS)


def dated_csv_load(spark: SparkSession, wh: Warehouse, table: str, day: dt.date | str, archive_root: str) -> DataFrame:
    """Append the dump of `table` for `day` to the warehouse, unconditionally.

    The dump is parsed by position with the table's schema inside the write job, so a
    malformed line fails the job and nothing of the file is committed.
    """
    d = AR.as_day(day)
    rows = AR.read_table_dump(spark, AR.dump_path(archive_root, table, d), table)
    wh.append(table, rows, day=d)
    return wh.table(table)


def load_day_if_absent(spark: SparkSession, wh: Warehouse, table: str, day: dt.date | str, archive_root: str) -> tuple:
    """Append the day's dump unless the table already holds a row of that day.

    Returns ``(table, day, 'loaded' | 'skipped', rows appended)``.
    """
    d = AR.as_day(day)
    if wh.has_day(table, d):
        return (table, d, "skipped", 0)
    rows = AR.read_table_dump(spark, AR.dump_path(archive_root, table, d), table)
    wh.append(table, rows, day=d)
    loaded = wh.table(table).where(F.col(schemas.LOAD_DAY) == F.lit(d)).count()
    return (table, d, "loaded", loaded)


def daily_etl(spark: SparkSession, source, wh: Warehouse, archive_root: str, day: dt.date | str) -> DataFrame:
    """Load one day of the three tables through the dated archive, then rebuild the summaries.

    `source` provides ``day(table, day) -> DataFrame`` (see ``folio.sources.jdbc``).
    A second run of the same day changes no warehouse row and reports ``skipped`` for
    every table the first run loaded with rows; days may run in any order.
    """
    d = AR.as_day(day)
    for t in LOADED:
        AR.write_dump(source.day(t, d), AR.dump_path(archive_root, t, d))
    statuses = [load_day_if_absent(spark, wh, t, d, archive_root) for t in LOADED]
    refresh_summaries(spark, wh)
    return spark.createDataFrame(statuses, STATUS)


def backfill(
    spark: SparkSession, source, wh: Warehouse, archive_root: str, first_day: dt.date | str, last_day: dt.date | str
) -> DataFrame:
    """Load every day of [first_day, last_day] and rebuild the summaries once.

    Each day is archived as in `daily_etl`. Per table, the days already present are found
    with one partition-pruned query, and all missing days are appended in one write.
    The end state equals one `daily_etl` per day, in any order.
    """
    days = _days(AR.as_day(first_day), AR.as_day(last_day))
    with ThreadPoolExecutor(DUMPS_AT_ONCE) as pool:
        list(pool.map(lambda x: AR.write_dump(source.day(*x), AR.dump_path(archive_root, *x)), product(LOADED, days)))
    statuses = []
    for t in LOADED:
        present = {r[0] for r in wh.loaded_days(t, days[0], days[-1]).collect()}
        todo = [d for d in days if d not in present]
        if todo:
            paths = [AR.dump_path(archive_root, t, d) for d in todo]
            rows = AR.read_dump(spark, paths, schemas.SOURCE_TABLES[t])
            wh.append(t, rows)
            counts = dict(wh.table(t).where(F.col(schemas.LOAD_DAY).isin(todo))
                            .groupBy(schemas.LOAD_DAY).count().collect())
        else:
            counts = {}
        for d in days:
            if d in present:
                statuses.append((t, d, "skipped", 0))
            else:
                statuses.append((t, d, "loaded", int(counts.get(d, 0))))
    refresh_summaries(spark, wh)
    return spark.createDataFrame(statuses, STATUS)


def _parsed_snapshot(spark: SparkSession, table: str, snapshot: str, exclude_days: Iterable[dt.date]) -> DataFrame:
    """The rows of a snapshot file, read to its end, without those created on `exclude_days`."""
    rows = AR.read_table_dump(spark, snapshot, table)
    days = [AR.as_day(d) for d in exclude_days]
    if days:
        created = F.to_date(schemas.TIME_COLUMN[table])
        rows = rows.where(created.isNull() | ~created.isin(days))
    return parsed(rows, table)


def snapshot_load(spark: SparkSession, wh: Warehouse, table: str, snapshot: str,
                  exclude_days: Iterable[dt.date] = ()) -> DataFrame:
    """Replace a dimension with a full headerless CSV snapshot, partitioned by creation day.

    Rows created on `exclude_days` are left out; rows without a creation time are kept. A
    snapshot that can't be parsed or written to its end changes nothing.
    """
    wh.replace_days(table, _parsed_snapshot(spark, table, snapshot, exclude_days), rows_per_file=ROWS_PER_FILE)
    return wh.table(table)


def clean_start(spark: SparkSession, wh: Warehouse, raw_dir: str,
                replay_days: Iterable[dt.date | str] = REPLAY_DAYS) -> DataFrame:
    """Empty the request log and reload both dimensions without the replay days.

    Both snapshots are parsed before any table changes, and the log is emptied last, so a
    failure loses nothing that can't be had by running again. Summaries are left as they are.
    Returns each loaded table's row count afterwards.
    """
    days = [AR.as_day(d) for d in replay_days]
    snapshots = {t: _parsed_snapshot(spark, t, f"{raw_dir.rstrip('/')}/{t}.csv", days) for t in ("book", "app_user")}
    for t, rows in snapshots.items():
        wh.replace_days(t, rows, rows_per_file=ROWS_PER_FILE)
    wh.truncate("request_log")
    rows = [(t, wh.row_count(t)) for t in LOADED]
    return spark.createDataFrame(rows, COUNTS)


def delete_days(wh: Warehouse, table: str, days: Iterable[dt.date | str]) -> DataFrame:
    """Remove the rows of `table` created on `days`; return the table afterwards."""
    wh.drop_days(table, [AR.as_day(d) for d in days])
    return wh.source_rows(table)


def reload_day(spark: SparkSession, wh: Warehouse, archive_root: str, day: dt.date | str,
               tables: Iterable[str] = LOADED) -> DataFrame:
    """Drop a day from the tables and load it again from its archived dumps, then refresh.

    Recovers a daily load that stopped midway: the dumps replace whatever part of the day was
    appended, so the result equals one uninterrupted load of the day. All dumps are
    parsed before any table changes, so a missing or malformed one changes nothing.
    """
    d = AR.as_day(day)
    statuses = []
    dumps = {t: parsed(AR.read_table_dump(spark, AR.dump_path(archive_root, t, d), t), t) for t in tables}
    for t, rows in dumps.items():
        wh.replace_days(t, rows, [d])
        n = wh.table(t).where(F.col(schemas.LOAD_DAY) == F.lit(d)).count()
        statuses.append((t, d, "reloaded", n))
    refresh_summaries(spark, wh)
    return spark.createDataFrame(statuses, STATUS)


def load_countries(spark: SparkSession, wh: Warehouse, countries_csv: str) -> DataFrame:
    """Replace the country lookup from a CSV file with one header line; return the table."""
    wh.replace("countries", LK.read_countries(spark, countries_csv))
    return wh.table("countries")


def load_languages(spark: SparkSession, wh: Warehouse, languages_tab: str) -> DataFrame:
    """Replace the language lookup from a tab-separated file with one header line; return the table."""
    wh.replace("languages", LK.read_languages(spark, languages_tab))
    return wh.table("languages")
