"""The warehouse: a Spark database of Parquet tables under one root folder.

Ten tables: ``book``, ``app_user`` and ``request_log`` as loaded, each partitioned by
``load_day`` (the calendar day of its time column, NULL for rows without one); the
``countries``, ``languages`` and ``gender`` lookups; and the four summaries.

Days are the unit of change. A day is loaded by appending one partition, deleted by
dropping it, and tested for presence by reading only that partition, so none of these
operations scans the history. The request log also takes streamed batches. Within a day,
each has a partition of its own (``load_batch``), so a batch that is delivered again replaces
itself. Tables are managed by Spark, so ``TRUNCATE TABLE`` and
``ALTER TABLE ... DROP PARTITION`` remove their files.

Rows are replaced only by rows that have been written completely: days by Spark's dynamic
partition overwrite, which moves new files into place when all are there, and whole tables by
a new table that takes the name of the old one. A write that fails leaves what was there.
"""

from __future__ import annotations

import datetime as dt
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import schemas

LOADED = ("book", "app_user", "request_log")
ALL_TABLES = (*LOADED, "countries", "languages", "gender", *schemas.SUMMARY_TABLES)

#: ``load_batch`` of the rows that don't come from a stream.
DAILY = "daily"
#: Files of different days that a task keeps open; with rows of more days, it sorts the rest.
DAYS_AT_ONCE = "16"

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _lookup_schema(name: str) -> T.StructType:
    return schemas.LOOKUP_TABLES[name]


class Warehouse:
    """Handle on the warehouse database `database`, stored under `root`."""

    def __init__(self, spark: SparkSession, root: str, database: str = "folio_warehouse"):
        if not _NAME.match(database):
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")

    # Names and access ---------------------------------------------------------------

    def name(self, table: str) -> str:
        """Qualified name of a warehouse table."""
        return f"`{self.database}`.`{table}`"

    def table(self, table: str) -> DataFrame:
        """A warehouse table as a DataFrame."""
        return self.spark.table(self.name(table)).drop(schemas.LOAD_BATCH)

    def source_rows(self, table: str) -> DataFrame:
        """A loaded table without its partition column, as the source had it."""
        return self.table(table).select([F.col(f.name) for f in schemas.SOURCE_TABLES[table].fields])

    # Structure ------------------------------------------------------------------------

    def _create_loaded(self, t: str) -> None:
        cols = schemas.ddl(schemas.SOURCE_TABLES[t])
        parts = {schemas.LOAD_DAY: "date"} | ({schemas.LOAD_BATCH: "string"} if t == "request_log" else {})
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(t)} ({cols}, {', '.join(f'`{k}` {v}' for k, v in parts.items())}) "
                       f"USING parquet PARTITIONED BY ({', '.join(f'`{k}`' for k in parts)})")

    def create_tables(self) -> None:
        """Create the ten tables where they do not exist yet; existing ones are kept."""
        for t in LOADED:
            self._create_loaded(t)
        for t, schema in {**schemas.LOOKUP_TABLES, **schemas.SUMMARY_TABLES}.items():
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(t)} ({schemas.ddl(schema)}) USING parquet")

    def create(self, table: str, schema: T.StructType, day_column: str | None = None) -> None:
        """Create a further table if it isn't there yet; with `day_column`, partitioned by that date."""
        day = f", `{day_column}` date) USING parquet PARTITIONED BY (`{day_column}`)" if day_column else ") USING parquet"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schemas.ddl(schema)}{day}")

    def truncate(self, table: str) -> None:
        """Remove every row of `table`, keeping its definition.

        A loaded table is dropped and created again: that removes its folder in one
        recursive delete, where ``TRUNCATE`` would visit each of its day partitions in turn.
        """
        if table in LOADED:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self._create_loaded(table)
        else:
            self.spark.sql(f"TRUNCATE TABLE {self.name(table)}")

    # Days --------------------------------------------------------------------------------

    def has_day(self, table: str, day: dt.date) -> bool:
        """True when `table` holds any row of `day`. Reads only that day's partition."""
        part = self.table(table).where(F.col(schemas.LOAD_DAY) == F.lit(day))
        return not part.limit(1).isEmpty()

    def loaded_days(self, table: str, first: dt.date, last: dt.date) -> DataFrame:
        """The days in [first, last] that `table` already holds, one row each."""
        part = self.table(table).where(F.col(schemas.LOAD_DAY).between(F.lit(first), F.lit(last)))
        return part.select(schemas.LOAD_DAY).distinct()

    def append(self, table: str, rows: DataFrame, day: dt.date | None = None,
               rows_per_file: int | None = None) -> None:
        """Append source-shaped `rows` to a loaded table.

        Each row's partition is `day` when given, else the day of its time column.
        With `rows_per_file`, rows are first dealt out in ranges of about so many, by day and
        within a day by a hash of the row. So a load spanning years of days writes one or two files for a
        small day instead of one from every task, and no task gets more, however large a day or the load is.
        """
        with self.side_by_side(self.spark):
            self._shaped(table, rows, day, rows_per_file).write.insertInto(self.name(table))

    @staticmethod
    @contextmanager
    def side_by_side(spark: SparkSession, **more: str) -> Iterator[None]:
        """Inside it, tasks write several days side by side instead of sorting their rows by day first."""
        settings = {"spark.sql.maxConcurrentOutputFileWriters": DAYS_AT_ONCE, **more}
        before = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)

    def _shaped(self, table: str, rows: DataFrame, day: dt.date | None = None, rows_per_file: int | None = None) -> DataFrame:
        """Source-shaped `rows` with the partition columns of `table`."""
        fields = schemas.SOURCE_TABLES[table].fields
        part = F.lit(day).cast("date") if day is not None else F.to_date(schemas.TIME_COLUMN[table])
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in fields], part.alias(schemas.LOAD_DAY))
        if rows_per_file:
            # An explicit number of ranges keeps the write of a small dimension spread over every core:
            # adaptive execution would otherwise coalesce it into one task that writes every day's file in turn.
            parts = max(self.spark.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_file))
            out = out.repartitionByRange(parts, F.col(schemas.LOAD_DAY), F.xxhash64(*[F.col(f.name) for f in fields]))
        return out.withColumn(schemas.LOAD_BATCH, F.lit(DAILY)) if table == "request_log" else out

    def put_batch(self, rows: DataFrame, batch: str) -> None:
        """Add streamed request rows to the log, or replace them if `batch` is there already."""
        self.overwrite_partitions("request_log", self._shaped("request_log", rows).withColumn(schemas.LOAD_BATCH, F.lit(batch)))

    def overwrite_partitions(self, table: str, rows: DataFrame) -> None:
        """Replace those partitions of `table` that `rows`, which has all its columns, has any row of.

        `rows` may read the table itself.
        """
        # A streamed batch has its own session.
        with self.side_by_side(rows.sparkSession, **{"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            rows.write.insertInto(self.name(table), overwrite=True)

    def replace_days(self, table: str, rows: DataFrame, days: Iterable[dt.date | None] | None = None,
                     rows_per_file: int | None = None) -> None:
        """Let `rows`, which are source-shaped, be all rows of `days` in a loaded table; None stands for rows without a time.

        Without `days`, they are all rows of the table. New rows come before old ones go, so an
        interruption loses nothing; the same call again completes it. `rows` is read several
        times, so stage it if that is costly. If only one day is given, all rows go there.
        """
        days = None if days is None else list(days)
        day = days[0] if days and len(days) == 1 else None
        self.overwrite_partitions(table, self._shaped(table, rows, day, rows_per_file))
        written = {r[0] for r in self._shaped(table, rows, day).select(schemas.LOAD_DAY).distinct().collect()}
        old = [p for p in self.partitions(table) if p.get(schemas.LOAD_BATCH, DAILY) != DAILY or p[schemas.LOAD_DAY] not in written]
        self.drop_partitions(table, old if days is None else [p for p in old if p[schemas.LOAD_DAY] in set(days)])

    def partitions(self, table: str) -> list[dict]:
        """The values of the partition columns in each partition of a loaded table."""
        found = []
        for (text,) in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect():
            values = dict(x.split("=", 1) for x in text.split("/"))
            day = values[schemas.LOAD_DAY]
            found.append(values | {schemas.LOAD_DAY: None if day in ("null", "__HIVE_DEFAULT_PARTITION__") else dt.date.fromisoformat(day)})
        return found

    def drop_partitions(self, table: str, partitions: Iterable[dict]) -> None:
        """Remove whole partitions, each given by the values of its columns."""
        text = lambda v: "NULL" if v is None else f"DATE'{v.isoformat()}'" if isinstance(v, dt.date) else f"'{v}'"
        for part in partitions:
            values = ", ".join(f"`{k}` = {text(v)}" for k, v in part.items())
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({values})")

    def drop_days(self, table: str, days: list[dt.date]) -> None:
        """Remove the rows of the given days from a loaded table; rows without a time stay."""
        self.drop_partitions(table, [p for p in self.partitions(table) if p[schemas.LOAD_DAY] in set(days)])

    # Whole-table replacement ---------------------------------------------------------

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace the contents of an unpartitioned table with `rows`, which may read the table itself."""
        self.swap(table, self.stage(rows, table))

    def swap(self, table: str, staged: str) -> None:
        """Let the table made by `stage` take the place of an unpartitioned `table`, whose columns it has."""
        old = self.name(f"_old_{table}_{uuid.uuid4().hex[:12]}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {old}")
        self.spark.sql(f"ALTER TABLE {staged} RENAME TO {self.name(table)}")
        self.spark.sql(f"DROP TABLE {old}")

    def stage(self, rows: DataFrame, table: str) -> str:
        """Write `rows` to a new table with the columns of `table` and return its qualified name."""
        name = f"_stage_{table}_{uuid.uuid4().hex[:12]}"
        rows.select([F.col(f.name).cast(f.dataType) for f in self.table(table).schema.fields]).write.format("parquet").saveAsTable(self.name(name))
        return self.name(name)

    def drop_staged(self, qualified: str) -> None:
        """Drop a staging table made by `stage`."""
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")

    def row_count(self, table: str) -> int:
        """Number of rows in `table`."""
        return self.table(table).count()
