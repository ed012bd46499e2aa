"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those it keeps, with the
same columns; the last returns the pieces of the sequences. Stages read their input from
Parquet, so a failed run can go on from the last finished stage.

Documents with a null or empty text fail the quality rules; given to a later stage alone, they
pass it, but have no words left after the third. Documents without an id take part like others.
An empty table gives an empty result, and further columns stay up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import decontamination, jobs, near_duplicates, packing, quality_rules, substring_dedup
from folio.staging import staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return quality_rules.with_repetition(docs, into="_quality").where("_quality.kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of documents with nearly the same five-word shingles, the one with the smallest id."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those with no words left go."""
    cut = substring_dedup.without_repeated_passages(docs, into="_passages")
    left = cut.where(F.col("_passages.n_removed") < F.col("_passages.n_words"))
    text = F.when(F.col("_passages.n_removed") > 0, F.col("_passages.text")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.with_benchmark_hits(docs, jobs.read(spark, tables_dir, "benchmark"), into="_hits")
    return found.where("NOT _hits.contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents` of a folder; each result is written before the next stage."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
