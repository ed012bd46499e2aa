"""Removing passages that an earlier document already has.

A passage counts as repeated from `min_words` words on: a word goes if any run of that many
words around it also stands in an earlier document. So whole common runs are removed, to the
word, and shorter ones stay.

Digests of all runs would be as many as there are words. They are therefore only compared
where whole chunks agree: a gear hash rolls over the words, and a text is cut wherever it falls
below a bound. A cut depends on the `WINDOW` words before it alone, so a passage is cut alike
wherever it stands, and an insertion changes only the chunks next to it. The sign of a run is the
longest chunk that its own words determine. Equal runs have equal signs, neighbouring runs
mostly share theirs, and a run without a whole chunk is its own sign, so none is missed.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import per_text, unused_names
from folio.staging import Stage, dropping_shuffles, staged

WORD = re.compile(r"\S+")
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 2**64)
#: Words that the gear hash sees, which is one for each of its bits.
WINDOW = 8
#: A text is cut after each word at which the gear hash is below this, of 2 ** WINDOW: every sixth on average.
CUT_BELOW = 43

FIELDS = "n_words long, n_removed long, starts array<long>, ends array<long>, text string"


def hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def cuts(values: np.ndarray) -> np.ndarray:
    """Where chunks begin in a text with these word hashes, but for the first, which may hang on what stood before."""
    gear, part = np.zeros(len(values), np.uint8), values.astype(np.uint8)
    for back in range(min(WINDOW, len(values))):
        gear[back:] += part[:len(part) - back] << np.uint8(back)
    return np.flatnonzero(gear < CUT_BELOW) + 1


def runs(text: str | None, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Digest and sign of the run of `min_words` words that starts at each word; a shorter text has none."""
    words = (text or "").split()
    if len(words) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    values = hashes(words)
    # Digests are differences of one running sum, moved to the same power of the base.
    powers, unpowers = np.full(len(words) + 1, BASE, np.uint64), np.full(len(words) + 1, UNBASE, np.uint64)
    powers[0] = unpowers[0] = 1
    powers, unpowers = np.multiply.accumulate(powers), np.multiply.accumulate(unpowers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:-1], dtype=np.uint64)])
    digests = ((sums[min_words:] - sums[:-min_words]) * unpowers[:len(words) - min_words + 1]).view(np.int64)

    at = cuts(values)
    starts, ends = at[:-1], at[1:]
    chunks = ((sums[ends] - sums[starts]) * unpowers[starts]).view(np.int64)
    # A run has a chunk if it holds both cuts and the words that decide them.
    first, last = np.maximum(ends - min_words, 0), starts - WINDOW + 1
    fitting = np.flatnonzero(first < last)
    signs = digests.copy()
    for i in fitting[np.lexsort((-starts[fitting], (ends - starts)[fitting]))].tolist():  # the longest, then the first, comes last
        signs[first[i]:last[i]] = chunks[i]
    return digests, signs


def cut_out(text: str | None, digests: list[int] | None, min_words: int) -> tuple:
    """The values of `FIELDS` for a text without the runs of the given digests."""
    text = text or ""
    words = [m.start() for m in WORD.finditer(text)] + [len(text)]
    if not digests:
        return len(words) - 1, 0, [], [], text
    repeated = np.flatnonzero(np.isin(runs(text, min_words)[0], np.array(digests, np.int64)))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, repeated + 1, 1)
    np.add.at(cover, repeated + min_words + 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(cover) > 0))
    starts, ends = edges[::2].tolist(), edges[1::2].tolist()
    kept = [text[words[a]:words[b]] for a, b in zip([0, *ends], [*starts, len(words) - 1])]
    return len(words) - 1, sum(ends) - sum(starts), starts, ends, "".join(kept)


def _shared(found: DataFrame) -> DataFrame:
    """The digests of `found` (_id, _digest) that several documents have, and the first of these."""
    first = found.groupBy("_digest").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"),
                                         F.max(F.col("_id").isNull()).alias("_any"))
    return first.where((F.col("_first") < F.col("_last")) | (F.col("_any") & F.col("_first").isNotNull())).select("_digest", "_first")


def without_repeated_passages(docs: DataFrame, min_words: int = 51, doc_id: str = "doc_id",
                              text: str = "text", into: str = "passages") -> DataFrame:
    """`docs` with a struct column `into`: the values of `FIELDS`, and the ids of earlier documents.

    starts and ends are the removed spans, in words of the original text; text is what is
    left; first_ids are the documents that keep the removed passages, which are those with the
    smallest ids. Every passage of `min_words` words or more that an earlier document has is
    removed whole, and nothing else is.

    Passages repeated within one document stay, and rows with equal ids are one document in
    this respect. Rows without an id give way to documents with one. Null and empty texts
    come back empty. Other columns stay, whatever their names; one named `into` is replaced.
    """
    def signs(x):
        return (np.unique(runs(x, min_words)[1]).tolist(),)

    def suspected(x, wanted):
        digests, signs = runs(x, min_words)
        return (np.unique(digests[np.isin(signs, np.array(wanted, np.int64))]).tolist(),)

    # Rows without an id are told apart by their texts, so that they don't all end up in one group.
    unnamed = F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(0)
    only = docs.select(F.col(doc_id).alias("_id"), unnamed.alias("_hash"), F.col(text).alias("_text"))
    # What these steps shuffle, whole texts among it, is not kept beside what the last one will.
    with dropping_shuffles(docs.sparkSession):
        stage = Stage(only.select("_id", "_hash", F.explode(per_text(signs, "d array<bigint>")("_text")["d"]).alias("_digest")), "signs")
        wanted = (stage.df.join(_shared(stage.df).select("_digest"), "_digest")
                          .groupBy(F.col("_id").alias("_of"), F.col("_hash").alias("_of_hash")).agg(F.collect_set("_digest").alias("_signs")))
        alike = only.join(wanted, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_hash") == F.col("_of_hash")))
        found = staged(alike.select("_id", "_hash", F.explode(per_text(suspected, "d array<bigint>")("_text", "_signs")["d"]).alias("_digest")), "runs")
        stage.remove()

    later_id, later_hash, digests, firsts = unused_names(docs, "later", "later_hash", "digests", "firsts")
    later = found.join(_shared(found), "_digest").where(~F.col("_id").eqNullSafe(F.col("_first")))
    later = later.groupBy(F.col("_id").alias(later_id), F.col("_hash").alias(later_hash)).agg(
        F.collect_set("_digest").alias(digests), F.collect_set("_first").alias(firsts))
    cut = per_text(lambda x, y: cut_out(x, y, min_words), FIELDS)
    joined = docs.join(later, F.col(doc_id).eqNullSafe(F.col(later_id)) & (unnamed == F.col(later_hash)), "left")
    first_ids = F.coalesce(firsts, F.array().cast(later.schema[firsts].dataType))
    return (joined.withColumn(into, cut(text, digests)).withColumn(into, F.col(into).withField("first_ids", first_ids))
                  .drop(later_id, later_hash, digests, firsts))
