"""Reading the input tables of a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `<tables_dir>/<name>.parquet`, projected to its schema.

    The projection fixes column order and types, so code downstream never depends on
    how a file happened to be written; Parquet still prunes to the columns a query uses.
    """
    schema = schemas.ALL_INPUT_TABLES[name]
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """Lazy accessor for the tables of one folder: `Tables(spark, path).request_log`."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.ALL_INPUT_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
