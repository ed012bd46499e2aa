"""Packing tokenised documents into training sequences with little padding.

Documents are tokenised and cut into pieces of at most one sequence. How the pieces share
sequences depends only on how many there are of each length, so it is decided on that
histogram, by shortest-pack-first (Krell et al., "Efficient Sequence Packing without
Cross-contamination"): lengths are placed from the longest to the shortest, each into the
emptiest packs that exist, and packs with the same lengths are one pattern with a count.
The patterns are then joined back to the pieces by each piece's rank among those of its
length. The histogram and the patterns have a size set by the sequence length alone.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.staging import staged

#: Texts are cut before each space that begins a word: no token of a byte-level BPE spans that place.
WORD_START = re.compile(r"(?= \S)")
#: Distinct pieces of text whose ids a Python process remembers.
REMEMBERED = 1_000_000

#: The split pattern of the byte-level pre-tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def fast_encoder(path: str) -> Callable[[str], list[int]]:
    """The ids of a text without special tokens, for a byte-level BPE whose merges are in the order of their ids.

    tiktoken merges the same vocabulary several times as fast as tokenizers does.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    vocabulary, merges = saved["model"]["vocab"], saved["model"]["merges"]
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
    if saved["pre_tokenizer"]["type"] != "ByteLevel" or [vocabulary[x] for x in joined] != list(range(256, 256 + len(joined))):
        raise ValueError(f"{path} is no byte-level BPE with its merges in the order of their ids")
    # The file writes printable bytes as themselves and the others as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in printable]
    byte = {chr(x): x for x in printable} | {chr(256 + i): x for i, x in enumerate(others)}
    special = {x["content"] for x in saved["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return Encoding("pieces", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class OddSpace(KeyError):
    """A part between two spaces that is empty or begins with white space."""


class IdBytes(dict):
    """Ids as little-endian 32-bit bytes; remembers those of parts of texts that follow a space."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.whole, self.encode = Tokenizer.from_file(path), fast_encoder(path)
        special = [x.content for x in self.whole.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace():
            raise OddSpace(part)
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[part] = array("I", self.encode(" " + part)).tobytes()
        return ids

    def of(self, text: str) -> bytes:
        if self.special.search(text):  # a special string is one token, wherever it stands
            return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *parts = text.split(" ")
        try:
            return array("I", self.encode(first)).tobytes() + b"".join([self[x] for x in parts])
        except OddSpace:
            return b"".join([self[x[1:]] if x[:1] == " " and x[1:2].strip() else array("I", self.encode(x)).tobytes()
                             for x in WORD_START.split(text)])


@lru_cache(maxsize=1)
def id_bytes(path: str) -> IdBytes:
    return IdBytes(path)


def tokenised_pieces(docs: DataFrame, tokenizer: str, length: int, doc_id: str, text: str, end_id: int) -> DataFrame:
    """A row for each piece: doc_id, start, length, ids_crc32, doc_tokens, ids, and its task and number there.

    `_nth` counts a task's pieces of the same length, so ranks need no sort of all pieces.
    """
    schema = StructType.fromDDL(f"doc_id {docs.schema[doc_id].dataType.simpleString()}, start long, length long, "
                                "ids_crc32 long, doc_tokens long, _task int, _nth long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, task, seen = id_bytes(tokenizer), array("I", [end_id]).tobytes(), TaskContext.get().partitionId(), [0] * (length + 1)
        for batch in batches:
            source, rows = [], []
            for i, value in enumerate(batch.column(1)):
                ids = known.of(value.as_py() or "") + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    n = len(piece) // 4
                    source.append(i)
                    rows.append((at // 4, n, crc32(piece), len(ids) // 4, task, seen[n]))
                    seen[n] += 1
            columns = [batch.column(0).take(pa.array(source, pa.int64()))]
            columns += [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, [pa.int64()] * 4 + [pa.int32(), pa.int64()])]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(doc_id, text).mapInArrow(cut, schema)


def pack_patterns(histogram: dict[int, int], length: int) -> list[tuple[int, list[int]]]:
    """Packs of at most `length` tokens that use up the histogram: (how many such packs, their lengths)."""
    packs: list[list[tuple[int, list[int]]]] = [[] for _ in range(length + 1)]  # by the tokens they hold
    for size in sorted(histogram, reverse=True):
        left, fill = histogram[size], 0
        while left:
            while fill <= length - size and not packs[fill]:
                fill += 1
            if fill > length - size:  # none has room: open as few packs as hold the rest
                each = length // size
                for count, copies in ((left // each, each), (1, left % each)):
                    if count and copies:
                        packs[copies * size].append((count, [size] * copies))
                break
            count, pack = packs[fill].pop()
            if count > left:
                packs[fill].append((count - left, pack))
            packs[fill + size].append((min(count, left), [*pack, size]))
            left -= min(count, left)
    return [pack for same in packs for pack in same]


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, doc_id: str = "doc_id", text: str = "text",
                   end_id: int = 0) -> DataFrame:
    """A row for each piece of each document, with its place in a sequence of at most `length` tokens.

    A document's ids are those of its text, without added special tokens, then `end_id`.
    It is cut into pieces of `length` ids and a rest. Columns: doc_id; start (ids before the
    piece), length, ids_crc32 (of its little-endian unsigned 32-bit ids), doc_tokens,
    sequence_id, and offset within the sequence. Null and empty texts are one piece, the end
    id alone. `tokenizer` is the path, on every machine, of a tokenizers JSON file with a
    byte-level BPE. Rows are packed one by one, also those with equal or null ids.
    """
    pieces = staged(tokenised_pieces(docs, tokenizer, length, doc_id, text, end_id), "pieces")
    per_task = pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    places, sequence, used = [], 0, dict.fromkeys(histogram, 0)
    for count, pack in pack_patterns(histogram, length):
        offset = 0
        for size in pack:
            places.append((size, used[size], used[size] + count, sequence, offset))
            used[size] += count
            offset += size
        sequence += count
    patterns = docs.sparkSession.createDataFrame(
        places, "length long, _from long, _to long, _sequence long, offset long")

    ahead = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("_task", "length", F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["_task", "length"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    fits = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (ranked.join(F.broadcast(patterns.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & fits)
                  .select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                          (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset"))
