"""Mining phrases whose words belong together, with counts by hash first (the PCY algorithm).

Each phrase has a mark, a hash of 27 bits. A first pass adds up how often the phrases of each mark
occur in the whole corpus, which takes a few bytes for each phrase of a shard. Only phrases whose
mark occurs `min_count` times can be frequent; a second pass counts these exactly, by their text. A
phrase that owes this to others with its mark is counted needlessly and drops out by its count.

This happens first for words and pairs, then for longer phrases, which can only be frequent if
all pairs in them are. What a task receives is a table of all marks, whose size is fixed, and how
texts are cut into shards changes neither the results nor which phrases are counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folio.functions.sequences import top_k_per_group
from folio.staging import staged

#: The language of texts that have none.
UNKNOWN = "und"
#: Most bytes of text that a task holds at once, unless one text is longer. It needs some fifteen times the memory.
SHARD_BYTES = 16_000_000
#: Binary logarithm of the number of marks.
MARKS = 27
#: Binary logarithm of the number of marks whose counts are added up together.
BLOCK = 16

#: Ends a piece of text; no word can be equal to it.
_END = b"."
#: A-Z to lower case, tabs to spaces, and what ends a piece to `_END`. Other bytes, and so all characters beyond ASCII, stay.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _END * 9)


@dataclass
class Shard:
    """Texts of one language as numbers of words; 0 stands between pieces."""

    words: dict[bytes, int] = field(default_factory=lambda: defaultdict(None, {_END: 0}))
    texts: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self):
        self.words.default_factory = self.words.__len__

    def add(self, text: bytes) -> None:
        found = text.translate(_PLAIN).replace(_END, b" . ").split()
        self.texts.append(np.fromiter(chain(map(self.words.__getitem__, found), (0,)), np.int32, len(found) + 1))

    def phrases(self, longest: int, keep: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length up to `longest`: (length, first places, counts, marks) of the phrases to keep.

        `keep` gets the length, counts and marks of all phrases whose parts were kept, and tells
        which of them to keep.
        """
        ids = np.concatenate(self.texts)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        at, rank = np.flatnonzero(ids), np.zeros(len(ids), np.int64)
        for size in range(1, longest + 1):
            if size > 1:  # phrases one word shorter must have been kept here and at the next word
                at = at[:-1][np.diff(at) == 1]
            if not len(at):
                return
            _, first, of, count = np.unique(rank[at] * len(hashes) + ids[at + size - 1],
                                            return_index=True, return_inverse=True, return_counts=True)
            place = at[first]
            mixed = hashes[ids[place]]
            for k in range(1, size):
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[ids[place + k]]
            marks = ((mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - MARKS)
            kept = keep(size, count, marks)
            yield size, place[kept], count[kept], marks[kept]
            rank[at] = of
            at = at[kept[of]]

    def text_of(self, size: int, places: np.ndarray) -> list[bytes]:
        """The phrases of `size` words at `places`, their words joined by spaces."""
        ids, names = np.concatenate(self.texts), list(self.words)
        return [b" ".join([names[i] for i in row]) for row in ids[places[:, None] + np.arange(size)].tolist()]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """(language, shard) for all rows (text, lang) of a task; those held at once have `SHARD_BYTES` at most, or one text."""
    found: dict[str, Shard] = defaultdict(Shard)
    held = 0
    for batch in batches:
        for text, lang in zip(batch.column(0).cast(pa.binary()), batch.column(1).to_pylist()):
            size = len(text.as_py()) + 1
            if held and held + size > SHARD_BYTES:
                yield from found.items()
                found.clear()
                held = 0
            found[lang].add(text.as_py())
            held += size
    yield from found.items()


def marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (marks[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) > 0


def united(rows: DataFrame) -> np.ndarray:
    """A table of all marks in rows (place, bits), each of 64 marks."""
    found = rows.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    marks = np.zeros(2**(MARKS - 6), np.uint64)
    marks[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def mark_counts(marks: np.ndarray, n: np.ndarray, enough: int) -> pa.RecordBatch:
    """Rows (block, places, counts) that say how often each mark occurs, where more than `enough` is as good as that."""
    order = np.argsort(marks)
    marks, n = marks[order], np.minimum(n[order], enough).astype(np.min_scalar_type(enough))
    blocks, first = np.unique(marks >> np.uint64(BLOCK), return_index=True)
    cut = lambda values: pa.array([x.tobytes() for x in np.split(values, first[1:])], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), cut((marks % np.uint64(2**BLOCK)).astype(np.uint16)), cut(n)],
                                      ["block", "places", "counts"])


def frequent_marks(rows: DataFrame, enough: int) -> np.ndarray:
    """A table of the marks that occur at least `enough` times, from rows of `mark_counts`."""
    def add(block: pa.Table) -> pa.Table:
        total = np.zeros(2**BLOCK, np.int64)
        for places, counts in zip(block["places"], block["counts"]):
            np.add.at(total, np.frombuffer(places.as_py(), np.uint16), np.frombuffer(counts.as_py(), np.min_scalar_type(enough)).astype(np.int64))
        return pa.table({"block": block["block"][:1], "bits": [np.packbits(total >= enough, bitorder="little").tobytes()]})

    found = rows.groupBy("block").applyInArrow(add, "block int, bits binary").toArrow()
    marks = np.zeros((2**(MARKS - BLOCK), 2**(BLOCK - 6)), np.uint64)
    for block, bits in zip(found["block"].to_pylist(), found["bits"]):
        marks[block] = np.frombuffer(bits.as_py(), np.uint64)
    return marks.ravel()


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of `docs` (text, lang) that occur at least `min_count` times.

    The row of a language with the empty phrase has the number of all its words.
    """
    send = docs.sparkSession.sparkContext.broadcast
    found, known = [], None
    for first, last in ((1, min(longest, 2)), (3, longest)):
        if first > last:
            break

        def mine(batches: Iterator[pa.RecordBatch], first=first, last=last, known=known) -> Iterator[pa.RecordBatch]:
            """How often each mark occurs in each shard."""
            for _, shard in shards(batches):
                for size, _, n, marks in shard.phrases(last, lambda size, n, marks: np.ones(len(n), bool) if size >= first else marked(known.value, marks)):
                    if size >= first and len(n):
                        yield mark_counts(marks, n, min_count)

        candidates = send(frequent_marks(docs.mapInArrow(mine, "block int, places binary, counts binary"), min_count))

        def count(batches: Iterator[pa.RecordBatch], first=first, last=last, known=known, candidates=candidates) -> Iterator[pa.RecordBatch]:
            """How often each candidate occurs in each shard."""
            for lang, shard in shards(batches):
                if first == 1:
                    yield _rows(lang, 0, [b""], [sum(map(np.count_nonzero, shard.texts))], [0])
                for size, at, n, places in shard.phrases(last, lambda size, n, places: marked((candidates if size >= first else known).value, places)):
                    if size >= first:
                        yield _rows(lang, size, shard.text_of(size, at), n, places)

        counted = docs.mapInArrow(count, "lang string, words int, phrase string, n long, mark long").groupBy("lang", "words", "phrase", "mark").agg(
            F.sum("n").alias("n"))
        found.append(staged(counted.where((F.col("n") >= min_count) | (F.col("words") == 0)), "phrases"))
        known = send(united(found[-1].where("words > 0").selectExpr("int(shiftright(mark, 6)) AS place", "shiftleft(1L, int(mark & 63)) AS bits")))
    return reduce(DataFrame.unionByName, found).drop("mark")


def _rows(lang: str, words: int, phrases: list[bytes], n: list, marks: list) -> pa.RecordBatch:
    size = len(phrases)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * size, pa.string()), pa.array([words] * size, pa.int32()), pa.array(phrases, pa.binary()).cast(pa.string()),
         pa.array(np.asarray(n, np.int64)), pa.array(np.asarray(marks, np.int64))], ["lang", "words", "phrase", "n", "mark"])


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 5, min_count: int = 100,
                 absorbed: int = 100, best: int | None = None) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): phrases of 2 to `longest` words that occur together more than by chance.

    Words are what stands between blanks and tabs, with A-Z in lower case. A phrase lies within a
    piece, which a line break or one of ``.,;:!?`` ends. All counts are of one language: `a` those
    of the phrase, `n` of all words. `score` is 1000 times how much more often the phrase occurs
    than its two parts would meet by chance, rounded down, for the cut into parts where that is
    least (of equals, after the fewest words); `l` and `r` count these parts. A phrase is left
    out if one that holds it occurs at least `absorbed` percent as often.

    `rank` orders the phrases of a language by score, then a, then text; only those up to `best`
    are returned, or all if that is None. Null texts are empty, rows without a language form the
    language `und`, repeated rows count repeatedly, and without frequent phrases the result is
    empty. Languages must be few: how much text each has is sent to all tasks.
    """
    counts = count_phrases(docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang")),
                           longest, min_count)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("_words"))
    part = lambda start, size: F.concat_ws(" ", F.slice("_words", start, size))
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"), "_words", "words").select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    cuts = cuts.join(F.broadcast(counts.where("words = 0").select("lang", "n")), "lang")
    # Products may pass 64 bits; decimals keep them exact.
    score = F.expr("(1000 * cast(a AS decimal(19, 0)) * cast(n AS decimal(15, 0))) div (cast(l AS decimal(19, 0)) * cast(r AS decimal(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = phrases.where("words > 2").select("lang", "a", "_words", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("_size"))
    inside = inside.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("words") - F.col("_size") + 1), lambda i: F.concat_ws(" ", F.slice("_words", i, F.col("_size"))))).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < absorbed * F.col("a"), F.lit(True)))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = (top_k_per_group(kept, ["lang"], order, best, split_col="phrase") if best is not None
              else kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))))
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
