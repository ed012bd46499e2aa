"""Dated CSV dumps: ``<root>/dumps/YYYY/MM/DD/<table>.csv``, headerless, in column order.

A dump must read back exactly as it was written: NULL and ``''`` stay distinct, leading
and trailing blanks, quotes, commas, newlines, Unicode and microseconds survive. Spark's
CSV defaults break several of these, so both sides set their options explicitly:

* values are quoted and escaped with ``"``; blanks are never trimmed;
* timestamps carry six fractional digits;
* NULL is written as a bare empty field and ``''`` as ``""``. The reader's own NULL
  marker is set to a NUL character, so only a bare empty field reads as NULL;
* lines end with a newline; a carriage return is part of its value;
* values may span lines, so a file cannot be split while reading; the writer leaves
  one part file per task, which keeps the read parallel. So nothing is lost by compressing
  the files with gzip, and a log takes a fraction of the disk. Plain files are read as well.

A dump is a folder of part files; a rewrite replaces the whole folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folio import schemas
from folio.functions import timerange as TR

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def as_day(day: dt.date | str) -> dt.date:
    """A day given as a date or ``YYYY-MM-DD`` text."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    start, _ = TR.day_range(day)
    return start.date()


def dump_path(root: str, table: str, day: dt.date | str) -> str:
    """Path of the dump of `table` for `day` under the archive `root`."""
    d = as_day(day)
    return f"{root.rstrip('/')}/dumps/{d:%Y}/{d:%m}/{d:%d}/{table}.csv"


def write_dump(df: DataFrame, path: str) -> None:
    """Write `df` as a headerless CSV dump at `path`, replacing an earlier one."""
    df.write.mode("overwrite").options(compression="gzip", **WRITE_OPTIONS).csv(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True if the dump at `path` was written to its end."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def dump_days(spark: SparkSession, root: str, table: str) -> list[dt.date]:
    """The days for which the archive under `root` holds a dump of `table`."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/dumps/*/*/*/{table}.csv")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(dt.date(*map(int, str(x.getPath().getParent()).split("/")[-3:])) for x in found)


def read_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dump by position with `schema`; a malformed line fails the read."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_table_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a dump of one of the loaded tables with that table's schema."""
    return read_dump(spark, path, schemas.SOURCE_TABLES[table])


def day_slice(df: DataFrame, table: str, day: dt.date | str) -> DataFrame:
    """Rows of source table `table` created on `day` (NULL times excluded)."""
    start, end = TR.day_range(as_day(day).isoformat())
    return df.where(TR.in_range(schemas.TIME_COLUMN[table], start, end))


def write_day_archive(source_table: DataFrame, table: str, day: dt.date | str, root: str) -> str:
    """Write the `day` slice of `table` to its dated dump and return the dump's path."""
    path = dump_path(root, table, day)
    cols = [F.col(f.name) for f in schemas.SOURCE_TABLES[table].fields]
    write_dump(day_slice(source_table, table, day).select(cols), path)
    return path


def dated_archive(source_table: DataFrame, table: str, day: dt.date | str, root: str) -> DataFrame:
    """Archive one day of `table` and return the dump as read back with the table's schema."""
    path = write_day_archive(source_table, table, day, root)
    return read_table_dump(source_table.sparkSession, path, table)
