"""Shards of nearly equal bytes."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from folio.llm import sharding
from tests.llm.rows import ODD, documents, words


def check(rows, n_docs, n_shards):
    assert len(rows) == n_docs
    shards = defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < n_shards
        shards[r.shard].append(r)
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    return [sum(r["size"] for r in shards[i]) for i in range(n_shards)]


def test_even_bytes_and_whole_groups(spark):
    rng = random.Random(1)
    texts = [" ".join(words(rng, rng.randrange(40))) for _ in range(6000)]
    texts += texts[:50]
    docs = documents(spark, texts).drop("size")
    rows = sharding.shard_by_bytes(docs, 8, part_bytes=20_000).collect()
    sizes = check(rows, len(texts), 8)
    assert max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 8
    for r in rows:
        assert r["size"] == len(r.text.encode()) + 1
    where = defaultdict(set)
    for r in rows:
        where[r.text].add(r.shard)
    assert sum(len(x) > 1 for x in where.values()) <= 7


def test_a_text_that_fills_shards_is_split(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "the same text again").otherwise(
        F.col("id").cast("string")).alias("text"))
    sizes = check(sharding.shard_by_bytes(docs, 8).collect(), 4000, 8)
    assert max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 8


def test_few_and_odd_documents(spark):
    check(sharding.shard_by_bytes(documents(spark, ODD)).collect(), len(ODD), 8)
    check(sharding.shard_by_bytes(documents(spark, ["a"] * 5, [1, 1, None, None, 2]), 3).collect(), 5, 3)
    assert sharding.shard_by_bytes(documents(spark, []).limit(0)).collect() == []
    assert {r.shard for r in sharding.shard_by_bytes(documents(spark, ["a", "b"]), 1).collect()} == {0}


def test_other_columns_stay(spark):
    docs = documents(spark, ["a", "b", None]).selectExpr("doc_id", "text", "n AS _key", "n AS _part", "n AS rank", "n AS _before")
    found = sharding.shard_by_bytes(docs, 2)
    assert set(found.columns) == {*docs.columns, "size", "shard", "slot"}
    assert all(r._key == r._part == r._before == 7 for r in found.collect())
