"""Intermediate tables in the folder that all executors share.

An intermediate result that several later steps read, or that cuts a long lineage, is
written once as Parquet under ``spark.checkpoint.dir`` and read back. Unlike a cached or
locally checkpointed table, it survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a temporary one only where a single machine does all the work."""
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="folio-"))
    return sc.getCheckpointDir()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Stage:
    """A DataFrame written to a new folder under the shared one; `df` reads it back."""

    def __init__(self, df: DataFrame, label: str):
        self._spark = df.sparkSession
        self.path = f"{shared_folder(self._spark)}/folio-{label}-{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(self.path)
        self.df = self._spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the folder, which this object made, once nothing will read it any more."""
        remove_own(self._spark, self.path)


def staged(df: DataFrame, label: str) -> DataFrame:
    """`df` computed once and read back from the shared folder.

    The files stay for as long as the result may be read, so give the folder an expiry rule.
    """
    return Stage(df, label).df


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside it, Spark deletes the shuffle files of each finished write at once, as no later step reads them."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
