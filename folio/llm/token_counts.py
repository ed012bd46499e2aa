"""Counting the tokens of documents without tokenising them.

A SentencePiece BPE model never joins characters across the start of a run of spaces, so a
text's tokens are those of its pre-tokens: the pieces between such places. Tokens are counted
once for each distinct pre-token of the corpus. A document's count is the sum of those over
its pre-tokens, weighted by how often it has them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.word_values import common_words, count_words
from folio.staging import staged

#: A space after anything but a space begins a pre-token.
BREAK = re.compile(r"(?<=[^ ]) ")
MARK = "▁"  # the model's own sign for a space


def pretokens(text: str | None) -> list[str]:
    """A text's pre-tokens, each without its first space; the model puts one before every text."""
    if not text:
        return []
    if MARK in text:
        text = text.replace(MARK, " ")
    return BREAK.split(text) if "  " in text or text[0] == " " else text.split(" ")


@lru_cache(maxsize=1)
def _model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def _pieces(words: DataFrame, model: str) -> DataFrame:
    """`words` (word, n) with n_tokens, the number of tokens of each pre-token."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _model(model).encode(batch.column(0).to_pylist(), num_threads=1)
            # A space at the end of a text is a token, though the model gives none for an empty text.
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(x) or 1 for x in ids], pa.int64())],
                                             ["word", "n", "n_tokens"])

    return words.mapInArrow(count, "word string, n long, n_tokens long")


def count_tokens(docs: DataFrame, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document: doc_id, text_hash, n_bytes (UTF-8), n_tokens.

    `model` is the path of a SentencePiece BPE model on every machine. No begin, end or other
    special tokens are counted. Null and empty texts have no tokens. text_hash, Spark's
    xxhash64 of the text, tells documents with equal or null ids apart; rows that are equal
    in both each get the same result.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    table = staged(_pieces(count_words(docs.select(text), pretokens), model), "pieces")
    common = common_words(table).select("word", "n_tokens").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(dict(zip(common[0].to_pylist(), common[1].to_pylist())))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document a row with what its common pre-tokens add up to, and one for each other pre-token."""
        known = sent.value
        for batch in batches:
            at, words, times, sums, sizes, rows = [], [], [], [], [], []
            for i, value in enumerate(batch.column(2)):
                value = value.as_py() or ""
                parts = pretokens(value)
                counts = [known.get(x, 0) for x in parts]
                rest = Counter([x for x, n in zip(parts, counts) if not n]) if 0 in counts else {}
                # The sum travels with one of the document's own words, so no key gathers all documents.
                rest = rest or {parts[-1] if parts else "": 0}
                at += [i] * len(rest)
                words += rest.keys()
                times += rest.values()
                sums += [sum(counts)] + [0] * (len(rest) - 1)
                sizes += [len(value.encode())] + [0] * (len(rest) - 1)
                rows += [1] + [0] * (len(rest) - 1)
            take = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(take), batch.column(1).take(take), pa.array(words, pa.string()),
                 *(pa.array(x, pa.int64()) for x in (times, sums, sizes, rows))],
                ["doc_id", "text_hash", "word", "times", "common", "bytes", "rows"])

    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_hash long, word string, times long, " \
             "common long, bytes long, rows long"
    found = source.mapInArrow(frequencies, schema).join(table.select("word", "n_tokens"), "word", "left")
    tokens = F.sum(F.col("times") * F.coalesce("n_tokens", F.lit(0)) + F.col("common"))
    totals = found.groupBy("doc_id", "text_hash").agg(F.sum("bytes").alias("_b"), tokens.alias("_t"), F.sum("rows").alias("_r"))
    return totals.select("doc_id", "text_hash", F.expr("_b div _r").alias("n_bytes"), F.expr("_t div _r").alias("n_tokens"),
                         F.explode(F.sequence(F.lit(1), "_r")).alias("_row")).drop("_row")
