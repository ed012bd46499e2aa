"""Runnable jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns its result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (decontamination, language_id, language_model, near_duplicates, packing, phrases, quality_model,
                       quality_rules, sharding, substring_dedup, token_counts, url_filter)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Which of `folds` parts a document belongs to; part 0 is held out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def join_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the class of near duplicates it belongs to, its copies, its links to other texts, and the most similar one."""
    found = near_duplicates.near_duplicate_classes(documents(spark, tables_dir))
    return found.select("doc_id", "class_id", "n_copies", "n_links", "linked_id", "similarity", "kept")


def decontaminate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how much of it is benchmark text, and from which items."""
    found = decontamination.with_benchmark_hits(documents(spark, tables_dir),
                                                read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "hits.n_words", "hits.n_hit", "hits.n_items", "hits.items_sha256", "hits.contaminated")


#: Which sites are wanted, by host and path prefix.
SITE_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))
#: Rules for hosts that none of these sites covers.
HOST_RULES = Path(__file__).with_name("url_rules.txt")


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, its host and path, the rule that decides about its URL, and the verdict."""
    rules = [url_filter.site_rule(*x) for x in SITE_RULES] + url_filter.read_rules(HOST_RULES.read_text().splitlines())
    judged = url_filter.with_url_verdict(read(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "url_verdict.*")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; one in five has no part in the training."""
    labels = read(spark, tables_dir, "labels").where(fold(5) != 0)
    scored = quality_model.with_quality_score(documents(spark, tables_dir), labels)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether they exceed a context of 4,096."""
    counted = token_counts.count_tokens(documents(spark, tables_dir), tokenizer("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer("byte_bpe_50k.json"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one has, and which documents those are."""
    found = substring_dedup.without_repeated_passages(documents(spark, tables_dir))
    return found.select("doc_id", "passages.*")


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of each document; one in ten has no part in the training."""
    held_out = "pmod(crc32(cast(cast(doc_id AS string) AS binary)), 10) = 0"
    scored = language_model.score_documents(documents(spark, tables_dir), f"NOT coalesce({held_out}, false)")
    return scored.select("doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how much it repeats itself, and whether it is kept."""
    found = quality_rules.with_repetition(documents(spark, tables_dir))
    return found.select("doc_id", "quality.*")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with a checksum of each text as it arrived."""
    sharded = sharding.shard_by_bytes(documents(spark, tables_dir))
    return sharded.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; one in four has no part in the training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    found = language_id.with_language(docs.drop("lang"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 closest collocations of up to five words in each language."""
    return phrases.collocations(read(spark, tables_dir, "documents").select("text", "lang"), best=2000)
