"""Finding passages of benchmark items in documents.

An item is cut into windows of 13 consecutive words, and each document is searched for all
windows at once with the algorithm of Wu and Manber, on words instead of characters. A table
says for each pair of words how far the search may jump ahead, because no window can end
sooner; ordinary text jumps almost a whole window each time. Where a window may end, a hash
bucket of the last words names the candidates, which are then compared word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import per_text

WINDOW = 13
#: Characters of benchmark text whose windows are searched together.
BLOCK_CHARS = 32_000_000

#: Words are runs of digits, letters a-z and anything beyond ASCII; A-Z count as a-z.
_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
               for c in range(256))

FIELDS = "n_words long, n_hit long, n_items long, items array<string>, items_sha256 string, contaminated boolean"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()


class WindowSearch:
    """Searches for many windows of one length."""

    def __init__(self, windows: dict[tuple[bytes, ...], set], length: int):
        self.length = length
        self.block = min(2, length)
        self.suffix = min(6, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[int, list] = {}
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block:end]
                self.shifts[key] = min(self.shifts.get(key, length), length - end)
            self.buckets.setdefault(hash(window[-self.suffix:]), []).append((window, items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(position of the first word, items) of each occurrence."""
        length, block, suffix, shifts = self.length, self.block, self.suffix, self.shifts
        farthest = length - block + 1
        end = length
        while end <= len(words):
            shift = shifts.get(tuple(words[end - block:end]), farthest)
            if shift:
                end += shift
                continue
            for window, items in self.buckets.get(hash(tuple(words[end - suffix:end])), ()):
                if window == tuple(words[end - length:end]):
                    yield end - length, items
            end += 1


def searches(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> list[WindowSearch]:
    """One search for each window length: `window` words, or all words of an item with fewer."""
    by_length: dict[int, dict[tuple[bytes, ...], set]] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, {}).setdefault(tuple(words[i:i + length]), set()).add(item)
    return [WindowSearch(windows, length) for length, windows in by_length.items()]


def find(text: str | None, block: list[WindowSearch]) -> tuple[list[int], list[int], list[str | None]]:
    """First word, number of words and item of each occurrence of a window in a text."""
    words = words_of(text)
    spans = [(start, search.length, item) for search in block for start, items in search.find(words) for item in items]
    return tuple(map(list, zip(*spans))) if spans else ([], [], [])


def judge(text: str | None, starts: list | None, lengths: list | None, items: list | None, percent: int = 5) -> tuple:
    """The values of `FIELDS` for one text and the windows found in it."""
    hit = bytearray(len(words_of(text)))
    for start, length in set(zip(starts or (), lengths or ())):
        hit[start:start + length] = b"\x01" * length
    n_hit, names = sum(hit), sorted({x for x in items or () if x is not None})
    return (len(hit), n_hit, len(names), names, hashlib.sha256(",".join(names).encode()).hexdigest(),
            n_hit > 0 and 100 * n_hit >= percent * len(hit))


def _blocks(benchmark: DataFrame, item: str, text: str, chars: int) -> Iterator[list]:
    """The benchmark's rows in lists of at most `chars` characters, or one longer text."""
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if block and size + len(row[1] or "") > chars:
            yield block
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1] or "")
    yield block


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = WINDOW, percent: int = 5,
                        block_chars: int = BLOCK_CHARS, into: str = "hits") -> DataFrame:
    """`docs` with a struct column `into`: the values of `FIELDS`.

    A document's word is hit when it lies in any occurrence of a window of any item. The
    document is contaminated when at least `percent` percent of its words are hit. The
    benchmark is the set of questions, small beside the documents: it is sent to the tasks
    in blocks of `block_chars` characters. A benchmark of several blocks takes one pass over
    the documents for each, and the passes' findings are joined by the texts' digests.

    A null or empty text has no words and no hits; the same holds for items. Windows of an
    item without an id count as hits but name no item. Every row is judged on its own.
    """
    finders = []
    for block in _blocks(benchmark, item_id, item_text, block_chars):
        sent, built = docs.sparkSession.sparkContext.broadcast(block), []

        def search(x, sent=sent, built=built):
            if not built:
                built.append(searches(sent.value, window))
            return find(x, built[0])

        finders.append(search)
    if len(finders) == 1:
        return docs.withColumn(into, per_text(lambda x: judge(x, *finders[0](x), percent), FIELDS)(F.col(text)))

    digest, spans = F.sha2(F.col(text), 256), "starts array<int>, lengths array<int>, items array<string>"
    found = reduce(DataFrame.unionByName, [
        docs.select(digest.alias("_digest"), per_text(f, spans)(F.col(text)).alias("_s"))
            .where(F.size("_s.starts") > 0).dropDuplicates(["_digest"]) for f in finders])
    found = found.groupBy("_digest").agg(*[F.flatten(F.collect_list(f"_s.{x}")).alias(f"_{x}")
                                           for x in ("starts", "lengths", "items")])
    return (docs.withColumn("_digest", digest).join(found, "_digest", "left")
                .withColumn(into, per_text(lambda *x: judge(*x, percent), FIELDS)(text, "_starts", "_lengths", "_items"))
                .drop("_digest", "_starts", "_lengths", "_items"))
