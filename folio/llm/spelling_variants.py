"""Grouping the spellings of a word: rare words one letter away from a much more frequent one.

Words are paths in two trees of letters, one read forwards and one backwards. Each node has a
number, made from its parent's number and its letter. A word is then a pair of numbers at each
gap between its letters: the node of all letters before the gap and that of all after it. If a
letter is skipped, the pair is that of the nodes on both sides of it. Two words differ in one
letter exactly if they share a pair with a letter skipped in both, or skipped in the longer one
only. So neighbours meet by joining on pairs of integers, and no word is compared with all others.

At one pair meet at most one whole word and as many others as there are letters, however large
the vocabulary is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.word_values import count_words
from folio.staging import staged

#: How a word has come to a pair: whole, with a letter skipped, or with one skipped that is equal to the letter before it.
WHOLE, SKIPPED, SKIPPED_TWIN = 0, 1, 2
_FACTOR = 0x9E3779B97F4A7C15


def words_of(text: str | None, least_letters: int = 6) -> list[str]:
    """Runs of at least `least_letters` Latin letters (A to Z and U+00C0 to U+00FF), with A-Z in lower case."""
    return re.findall(f"[a-zÀ-ÿ]{{{least_letters},}}", (text or "").encode().lower().decode())


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of `words`, none of which is empty: (word's place, node before, node after, how)."""
    size = np.array(list(map(len, words)))
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    end = np.cumsum(size)
    start = end - size
    of = np.repeat(np.arange(len(words)), size)
    at = np.arange(len(letters))
    power = np.multiply.accumulate(np.full(size.max(), _FACTOR, np.uint64))
    zero = np.zeros(1, np.uint64)
    before = np.concatenate([zero, np.cumsum(letters * power[at - start[of]])])
    after = np.concatenate([zero, np.cumsum(letters * power[end[of] - 1 - at])])
    twin = (at > start[of]) & (letters == np.roll(letters, 1))
    gap_of = np.repeat(np.arange(len(words)), size + 1)
    gap = np.arange(len(gap_of)) - gap_of
    return (np.concatenate([of, gap_of]),
            np.concatenate([before[at] - before[start[of]], before[gap] - before[start[gap_of]]]),
            np.concatenate([after[end[of]] - after[at + 1], after[end[gap_of]] - after[gap]]),
            np.concatenate([np.where(twin, SKIPPED_TWIN, SKIPPED), np.full(len(gap), WHOLE)]))


def neighbours(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for each of `words` (id, word, n) that has others one letter away.

    best is the most frequent of them (of equals the one with the smallest id) as a struct of its
    n and its negative id.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                of, before, after, how = node_pairs(part.column(1).to_pylist())
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays([part.column(0).take(of), part.column(2).take(of), pa.array(before.view(np.int64)), pa.array(after.view(np.int64)),
                                                  pa.array(how.astype(np.int8))], ["id", "n", "before", "after", "how"])

    met = words.select("id", "word", "n").mapInArrow(pairs, "id long, n long, before long, after long, how byte").groupBy("before", "after").agg(
        F.collect_list(F.struct("n", "id", "how")).alias("met")).where(F.size("met") > 1)
    near = F.expr("""transform(met, x -> struct(x.id, transform(
        filter(met, y -> y.id != x.id AND ((x.how > 0 AND y.how > 0) OR x.how + y.how = 1)), y -> struct(y.n AS n, -y.id AS id)) AS near))""")
    found = met.select(F.explode(near).alias("x")).where(F.size("x.near") > 0)
    return found.groupBy("x.id").agg(F.sum(F.size("x.near")).alias("n_near"), F.max(F.array_max("x.near")).alias("best"))


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of `docs` with `least_letters` and `min_count` occurrences.

    n_near counts the other words that differ from it by one inserted, deleted or replaced letter. Its form is
    the most frequent of these (of equals the first by code point), if that one is at least
    `ratio` times as frequent as the word itself, and form_n is how often the form occurs. Its
    root is where the forms lead in the end; a word without a form is its own root.

    Null and empty texts have no words, repeated rows count repeatedly, and an empty table gives
    an empty result. See `words_of` for what a word is.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as the word, or forms could lead in circles")
    counted = count_words(docs.select(text), lambda x: words_of(x, least_letters)).where(F.col("n") >= min_count)
    # Numbers in the order of the words, so that the smallest number is the first word.
    words = staged(counted.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = words.join(neighbours(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("best.n") >= ratio * F.col("n"), F.struct((-F.col("best.id")).alias("id"), F.col("best.n").alias("n"))).alias("form"))
    near = staged(near, "neighbours")

    # Each step doubles how far a word sees along the forms, and each form is `ratio` times as frequent as the one before.
    most = near.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log2(max(1, math.log(max(most / min_count, 1), ratio) + 1)))
    roots = near.where("form IS NOT NULL").select("id", F.col("form.id").alias("root"))
    for _ in range(steps):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")
    name = lambda column: words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    named = near.join(roots, "id", "left").withColumn("form_id", F.col("form.id")).join(name("form_id"), "form_id", "left").join(name("root"), "root", "left")
    return named.select("word", F.col("form_id_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near",
                        F.col("form.n").alias("form_n"))
