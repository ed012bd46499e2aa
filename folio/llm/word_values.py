"""Looking up a value for every word of every document in a table that may be large.

The table has one row for each distinct word of the corpus. Its most frequent words, at most
`COMMON` of them whatever the corpus, are sent to all tasks and cover most of any text. The
other words of each document are joined to the table by a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most words of a table that are sent to the tasks.
COMMON = 500_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 400_000


def count_words(texts: DataFrame, split: Callable[[str | None], list[str]]) -> DataFrame:
    """(word, n): how often each word occurs in the first column of `texts`, cut up by `split`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def batch() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return found

        for texts in batches:
            for text in texts.column(0):
                seen.update(split(text.as_py()))
                if len(seen) >= COUNTED:
                    yield batch()
        yield batch()

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(table: DataFrame, most: int = COMMON) -> DataFrame:
    """The rows of `table` (word, n, ...) with the highest n: as many as fit under `most`, ties all or none.

    The limit is read off a histogram of n with a few hundred bins, so nothing is sorted.
    """
    size = F.floor(F.log2(F.col("n").cast("double")) * 8).cast("int")
    bins = table.groupBy(size.alias("_bin")).agg(F.count(F.lit(1)).alias("_words")).collect()
    least, total = 0, 0
    for row in sorted(bins, key=lambda r: -r._bin):
        total += row._words
        if total > most:
            least = row._bin + 1
            break
    return table.where(size >= least)
