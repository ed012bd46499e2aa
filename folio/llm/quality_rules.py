"""Rejecting texts that repeat themselves.

For several n-gram lengths, the share of a text's characters that lie in n-grams occurring
earlier in the same text is measured, and the same for repeated lines. Every n-gram length
takes one step of a rolling hash over all positions at once: the hash of n + 1 words is the
hash of the first n, times a base, plus the next word. The default limits are those
published for the MassiveText corpus (Rae et al., "Scaling Language Models", table A1).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import per_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
BASE = np.uint64(0x9E3779B97F4A7C15)

FIELDS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
            repetitive boolean, dup_line_share double, dup_line_char_share double,
            top_ngram_share double, dup_ngram_share double"""


@dataclass(frozen=True)
class Limits:
    """Largest accepted shares; n-gram limits are by number of words."""

    min_words: int = 50
    repeat_percent: int = 50
    dup_lines: float = 0.30
    dup_line_chars: float = 0.20
    top_ngram: dict[int, float] = field(default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16})
    dup_ngrams: dict[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})


def _scattered(ids: np.ndarray) -> np.ndarray:
    """A pseudo-random 64-bit value for each word number (the splitmix64 finaliser)."""
    x = (ids + np.uint64(1)) * BASE
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of `size` words lie in a window of n words that begins at one of `starts`."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(text: str | None, limits: Limits = Limits()) -> tuple:
    """The values of `FIELDS` for one text; a missing text is an empty one."""
    text = text or ""
    words = WORD.findall(text)
    size = len(words)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    first: set[str] = set()
    repeated = [x for x in lines if x in first or first.add(x)]
    chars = np.fromiter(map(len, words), np.int64, size)
    total = int(chars.sum())
    line_share = len(repeated) / max(len(lines), 1)
    line_chars = sum(map(len, repeated)) / max(sum(map(len, lines)), 1)

    numbers: dict[str, int] = {}
    values = _scattered(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, size))
    before = np.concatenate([[0], np.cumsum(chars)])
    rolling, n_repeat, top_excess, dup_excess, top, dup = values, 0, False, False, 0.0, 0.0
    for n in range(2, max([3, *limits.top_ngram, *limits.dup_ngrams]) + 1):
        if size < n:
            break
        rolling = rolling[:-1] * BASE + values[n - 1:]
        order = np.argsort(rolling, kind="stable")
        ranked = rolling[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        if new.all():  # no n-gram repeats, so no longer one does
            break
        if n == 3:
            twice = ~new
            twice[:-1] |= ~new[1:]
            n_repeat = int(_covered(order[twice], n, size).sum())
        if n in limits.top_ngram:
            counts = np.diff(np.append(np.flatnonzero(new), len(ranked)))
            begin = order[np.flatnonzero(new)]
            share = int(((before[begin + n] - before[begin]) * counts)[counts > 1].max()) / total
            top, top_excess = max(top, share), top_excess or share > limits.top_ngram[n]
        if n in limits.dup_ngrams:
            share = int(chars[_covered(order[~new], n, size)].sum()) / total
            dup, dup_excess = max(dup, share), dup_excess or share > limits.dup_ngrams[n]
    repetitive = line_share > limits.dup_lines or line_chars > limits.dup_line_chars or top_excess or dup_excess
    return (size, total, sum(map(text.count, SYMBOLS)), len(repeated), n_repeat,
            bool(repetitive), line_share, line_chars, top, dup)


def with_repetition(docs: DataFrame, text: str = "text", limits: Limits = Limits(), into: str = "quality") -> DataFrame:
    """`docs` with a struct column `into`: the values of `FIELDS`, `base_failed` and `kept`.

    A text fails the base rules when it has under `min_words` words, or when over
    `repeat_percent` percent of them lie in three-word windows that occur twice or more; it
    is kept when it passes them and is not repetitive. A null or empty text has no words and
    so isn't kept. Every row is judged on its own: repeated rows get the same result.
    """
    found = docs.withColumn(into, per_text(lambda x: measure(x, limits), FIELDS)(F.col(text)))
    q = F.col(into)
    failed = ((q["n_words"] < limits.min_words)
              | (100 * q["n_repeat_words"] > limits.repeat_percent * q["n_words"]))
    return found.withColumn(into, q.withField("base_failed", failed)
                                   .withField("kept", ~failed & ~q["repetitive"]))
