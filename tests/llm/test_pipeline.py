"""Each stage of the corpus pipeline on planted documents, odd rows and an empty table. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD, words

RNG = random.Random(11)
GOOD = [" ".join(words(RNG, 300)) for _ in range(6)]
PASSAGE = " ".join(words(RNG, 60))
ITEM = " ".join(words(RNG, 40))
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id long, _key string"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", len(t or ""), 5, "k") for i, t in texts], COLUMNS)


def ids(docs):
    assert docs.columns == [x.split()[0] for x in COLUMNS.split(", ")]
    rows = docs.collect()
    assert all(r._id == 5 and r._key == "k" and r.n_chars == len(r.text or "") for r in rows)
    return sorted(r.doc_id for r in rows if r.doc_id is not None), {r.doc_id: r.text for r in rows}


def test_quality_rules_drop_what_repeats_itself(spark, tables_dir):
    docs = table(spark, [*enumerate(GOOD), (10, "same old words " * 100), (None, GOOD[0]), *enumerate(ODD, 20)])
    kept = corpus_pipeline.keep_good_texts(spark, docs, tables_dir)
    assert ids(kept)[0] == list(range(6)) and kept.count() == 7


def test_one_of_near_duplicates_stays(spark, tables_dir):
    copies = [(7, GOOD[0]), (8, GOOD[1] + " more"), (9, GOOD[2].upper())]
    docs = table(spark, [*enumerate(GOOD), *copies, (3, GOOD[3]), (30, None), (31, "")])
    assert ids(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables_dir))[0] == [*range(6), 30, 31]


def test_repeated_passages_go(spark, tables_dir):
    docs = table(spark, [*enumerate(GOOD), (7, f"{PASSAGE} {GOOD[4][::-1]}"), (8, f"{GOOD[5][::-1]} {PASSAGE}"), (9, PASSAGE), (30, None)])
    left, texts = ids(corpus_pipeline.cut_repeated_passages(spark, docs, tables_dir))
    assert left == [*range(6), 7, 8]
    assert texts[7].startswith(PASSAGE) and texts[8].strip() == GOOD[5][::-1] and texts[0] == GOOD[0]


def test_benchmark_texts_go(spark, tables_dir):
    docs = table(spark, [*enumerate(GOOD), (7, f"{GOOD[0]} {ITEM.upper()}"), (30, None)])
    assert ids(corpus_pipeline.drop_benchmark_texts(spark, docs, tables_dir))[0] == [*range(6), 30]


def test_packing_takes_every_document(spark, tables_dir):
    docs = table(spark, [*enumerate(GOOD), (30, None)])
    pieces = corpus_pipeline.pack(spark, docs, tables_dir)
    found = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert sorted(r.doc_id for r in found) == [*range(6), 30] and all(r.n == r["all"] for r in found)


def test_stages_take_an_empty_table(spark, tables_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, [(1, "x")]).limit(0), tables_dir).count() == 0
