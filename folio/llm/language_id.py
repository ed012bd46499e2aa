"""Telling the languages of texts apart, also within one text.

A text is cut into words: runs of letters and marks of one script. The script of a word leaves
only those languages as candidates that are written in it. Each candidate gets the word's score,
the log probability of its letters in groups with those before them. The Viterbi algorithm then
finds the labels of all words of a text with the best total, less a penalty for each change of
language, so that a stray word doesn't start a span of its own.

A word is scored once and remembered, as most words of a text are frequent ones. What a model
learns is one row of fixed size for each language, whatever the corpus.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The language of texts without letters.
UNKNOWN = "und"
#: Letters that are looked at together, at most; a word's start counts as one.
LONGEST = 5
#: Counters for the letter groups of each language; groups may share one.
PLACES = 2**16
#: Costs of changing the language between two words, in units of log probability.
SWITCH = 12.0
#: A language is written in a script that has at least this share of its letters.
LEAST_SHARE = 0.01
#: Most languages that a model can hold: 0.3 MB each are sent to every task.
MOST_LANGUAGES = 500
#: Texts of each language that a model learns from, about.
SAMPLE = 5_000
#: Different words, and letters in them, that a task remembers.
REMEMBERED, REMEMBERED_LETTERS = 200_000, 4_000_000

#: First and last code points of scripts. Letters elsewhere form a script of their own.
SCRIPTS = [
    ("Latin", 0x0041, 0x024F), ("Latin", 0x1E00, 0x1EFF), ("Greek", 0x0370, 0x03FF), ("Greek", 0x1F00, 0x1FFF),
    ("Cyrillic", 0x0400, 0x052F), ("Armenian", 0x0530, 0x058F), ("Hebrew", 0x0590, 0x05FF),
    ("Arabic", 0x0600, 0x06FF), ("Arabic", 0x0750, 0x077F), ("Devanagari", 0x0900, 0x097F),
    ("Bengali", 0x0980, 0x09FF), ("Gurmukhi", 0x0A00, 0x0A7F), ("Gujarati", 0x0A80, 0x0AFF),
    ("Tamil", 0x0B80, 0x0BFF), ("Telugu", 0x0C00, 0x0C7F), ("Kannada", 0x0C80, 0x0CFF),
    ("Malayalam", 0x0D00, 0x0D7F), ("Sinhala", 0x0D80, 0x0DFF), ("Thai", 0x0E00, 0x0E7F),
    ("Lao", 0x0E80, 0x0EFF), ("Tibetan", 0x0F00, 0x0FFF), ("Burmese", 0x1000, 0x109F),
    ("Georgian", 0x10A0, 0x10FF), ("Hangul", 0x1100, 0x11FF), ("Hangul", 0xAC00, 0xD7AF),
    ("Ethiopic", 0x1200, 0x137F), ("Khmer", 0x1780, 0x17FF), ("Hiragana", 0x3040, 0x309F),
    ("Katakana", 0x30A0, 0x30FF), ("Han", 0x3400, 0x4DBF), ("Han", 0x4E00, 0x9FFF), ("Han", 0x20000, 0x323AF),
]
_NAMES = ["other", *dict.fromkeys(name for name, _, _ in SCRIPTS)]


class Alphabet:
    """Patterns that find the words of a text, and the script of each letter."""

    def __init__(self):
        kinds = np.array([unicodedata.category(chr(i))[0] for i in range(0x32400)])
        self.scripts = np.zeros(0x110000, np.uint8)
        for name, first, last in SCRIPTS:
            self.scripts[first:last + 1] = _NAMES.index(name)
        marks = self._ranges(np.flatnonzero(kinds[:0x10000] == "M"))
        letters = [self._ranges(np.flatnonzero((kinds == "L") & (self.scripts[:len(kinds)] == k))) for k in range(len(_NAMES))]
        latin = letters[_NAMES.index("Latin")]
        self.latin = re.compile(f"[{latin}][{latin}{marks}]*")
        self.all = re.compile(rf"(?=[^\W\d_])(?:{'|'.join(f'[{x}][{x}{marks}]*' for x in [latin, *letters] if x)})")
        self.foreign = re.compile("[^\\0-\u024f\u1e00-\u1eff\u2000-\u206f]")

    @staticmethod
    def _ranges(points: np.ndarray) -> str:
        """`points`, which ascend, as the inside of a character class."""
        runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1) if len(points) else []
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    def pattern(self, text: str) -> re.Pattern:
        """What finds the words of `text`: runs of letters of one script, with the marks after them."""
        return self.latin if text.isascii() or not self.foreign.search(text) else self.all


@lru_cache(maxsize=1)
def alphabet() -> Alphabet:
    return Alphabet()


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all groups of 1 to `LONGEST` letters in `words`, and each word's first row.

    There is a row for each letter of a word and one for its end, with the groups that end there.
    """
    lower = [w.lower() for w in words]
    size = np.array([len(w) + 1 for w in lower])
    points = np.frombuffer("\0".join([*lower, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    first = np.cumsum(size) - size
    depth = np.arange(len(points)) - np.repeat(first, size)
    key, groups = points, np.empty((len(points), LONGEST), np.uint16)
    for n in range(LONGEST):
        if n:
            earlier = np.concatenate([np.zeros(n, np.uint64), points[:-n]])[:len(points)]
            key = key * np.uint64(0x9E3779B1) + np.where(depth >= n, earlier + np.uint64(1), np.uint64(0))
        mixed = (key + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93)
        groups[:, n] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)
    return groups, first


@dataclass(frozen=True)
class Model:
    """Languages, the log probability of each letter group in each, and which scripts each is written in."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray

    def of_words(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language; far less where the language isn't written in its script."""
        groups, first = letter_groups(words)
        scores = np.zeros((len(groups), len(self.languages)), np.float32)
        for n in range(LONGEST):
            scores += self.scores[groups[:, n]]
        scores = np.add.reduceat(scores, first, 0) / LONGEST
        allowed = self.written[alphabet().scripts[[ord(w[0]) for w in words]]]
        return np.where(allowed | ~allowed.any(1, keepdims=True), scores, scores - 1000)


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """A model of about `sample` texts of each language in `labelled`, or all if there are fewer.

    A hash of a text decides whether it is in the sample, so equal input gives an equal model and
    copies of a text are in it together.
    Rows without a text or language teach nothing.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"the labels name more than {MOST_LANGUAGES} languages")
    languages = sorted(r.lang for r in sizes)
    if not languages:
        return Model([], np.zeros((PLACES, 0), np.float32), np.zeros((len(_NAMES), 0), bool))
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r.lang, min(1.0, sample / r.n))))
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(2**20)) < share[F.col("lang")] * 2**20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's sums for each language: places of letter groups, and after those one for each script's letters."""
        seen: dict[str, Counter] = {}
        sums: dict[str, np.ndarray] = {}

        def add() -> None:
            for name, found in seen.items():
                total = sums.setdefault(name, np.zeros(PLACES + len(_NAMES)))
                words, n = list(found), np.array(list(found.values()))
                if words:
                    groups, first = letter_groups(words)
                    size = np.diff(first, append=len(groups))
                    total[:PLACES] += np.bincount(groups.ravel(), np.repeat(np.repeat(n, size), LONGEST), PLACES)
                    total[PLACES:] += np.bincount(alphabet().scripts[[ord(w[0]) for w in words]], n * (size - 1), len(_NAMES))
            seen.clear()

        new = 0
        for batch in batches:
            for x, name in zip(batch.column(0), batch.column(1).to_pylist()):
                found = alphabet().pattern(x.as_py()).findall(x.as_py())
                seen.setdefault(name, Counter()).update(found)
                new += len(found)
                if new > 10 * REMEMBERED:
                    add()
                    new = 0
        add()
        for name, total in sums.items():
            places = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(places), pa.string()), pa.array(places.astype(np.int32)),
                                              pa.array(total[places].astype(np.int64))], ["lang", "place", "n"])

    table = rows.mapInArrow(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    table = table.toArrow()
    n = np.zeros((PLACES + len(_NAMES), len(languages)))
    for i, name in enumerate(languages):
        mine = table.filter(pc.equal(table["lang"], name))
        n[mine["place"].to_numpy(), i] = mine["n"].to_numpy()
    scores = np.log((n[:PLACES] + 0.5) / (n[:PLACES].sum(0) + 0.5 * PLACES))
    return Model(languages, scores.astype(np.float32), n[PLACES:] >= LEAST_SHARE * np.maximum(n[PLACES:].sum(0), 1))


def best_labels(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word (a row of `scores`) that gives the best total less `switch` for each change.

    Most texts get one language at once: no change can pay if no stretch of words speaks for
    another language than the best one of the whole text by more than the penalty, nor a
    beginning and an end together.
    """
    best = int(scores.sum(0).argmax())
    gain = np.cumsum(scores - scores[:, [best]], 0)
    low = np.minimum(np.minimum.accumulate(gain, 0), 0)
    if (gain - low).max() <= switch and gain.max() + (gain[-1] - low).max() <= switch:
        return np.full(len(scores), best)
    total, came = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(total)
        other, least = total.index(top), top - switch
        came.append([i if v >= least else other for i, v in enumerate(total)])
        total = [(v if v >= least else least) + s for v, s in zip(total, row)]
    labels = [total.index(max(total))]
    for back in reversed(came):
        labels.append(back[labels[-1]])
    return np.array(labels[::-1])


FIELDS = "lang string, score double, spans array<struct<start: int, length: int, lang: string>>"


class Scorer(dict):
    """Scores of words, each computed once as long as it is remembered; as a dict, the row of each word."""

    def __init__(self, model: Model):
        self.model, self.new, self.letters = model, [], 0
        self.scores = np.zeros((REMEMBERED, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        self.new.append(word)
        return row

    def __call__(self, words: list[str]) -> np.ndarray:
        """A row of scores for each of `words`."""
        if len(self) > REMEMBERED or self.letters > REMEMBERED_LETTERS:
            self.clear()
            self.letters = 0
        rows = list(map(self.__getitem__, words))
        if self.new:
            if len(self) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros((len(self), self.scores.shape[1]), np.float32)])
            self.scores[len(self) - len(self.new):len(self)] = self.model.of_words(self.new)
            self.letters += sum(map(len, self.new))
            self.new = []
        return self.scores[rows]


def label_text(text: str, words: list[str], scores: np.ndarray, languages: list[str], switch: float) -> tuple[str, float, list[dict]]:
    """(language, score, spans) of a text with the given words and their scores."""
    if not words or not languages:
        return UNKNOWN, 0.0, []
    labels = best_labels(scores, switch)
    change = np.flatnonzero(np.diff(labels, prepend=-1))
    if len(change) == 1:  # from the first word to the last
        chosen, share, own = labels[0], 1.0, scores.sum(0)
        edges = [(text.find(words[0]), text.rfind(words[-1]) + len(words[-1]))]
    else:
        letters = np.bincount(labels, list(map(len, words)), len(languages))
        chosen = int(letters.argmax())
        share, own = letters[chosen] / letters.sum(), scores[labels == chosen].sum(0)
        places = [m.span() for m in alphabet().pattern(text).finditer(text)]
        edges = [(places[i][0], places[j - 1][1]) for i, j in zip(change, [*change[1:], len(words)])]
    sure = 1 / np.exp(np.minimum(own - own[chosen], 50)).sum()
    return (languages[chosen], float(share * sure),
            [{"start": a, "length": b - a, "lang": languages[labels[i]]} for i, (a, b) in zip(change, edges)])


def language_of(model: Model, switch: float = SWITCH):
    """A column function from texts to structs of `FIELDS`."""
    scorer = Scorer(model)
    span = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("lang", pa.string())])

    def judge(column: pa.Array) -> pa.Array:
        found, texts, words = [], [], []

        def label() -> None:
            scores = np.split(scorer(list(chain.from_iterable(words))), np.cumsum(list(map(len, words)))[:-1])
            found.extend(map(label_text, texts, words, scores, repeat(model.languages), repeat(switch)))
            texts.clear()
            words.clear()

        waiting = 0
        for x in column:
            texts.append(x.as_py() or "")
            words.append(alphabet().pattern(texts[-1]).findall(texts[-1]))
            waiting += len(words[-1])
            if waiting > REMEMBERED:
                label()
                waiting = 0
        if texts:
            label()
        lang, score, spans = zip(*found) if found else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(spans, pa.list_(span))],
                                          ["lang", "score", "spans"])

    return F.arrow_udf(judge, returnType=FIELDS, functionType=F.ArrowUDFType.SCALAR).asNondeterministic()


def with_language(docs: DataFrame, labelled: DataFrame, text: str = "text", into: str = "language", labels: str = "lang",
                  switch: float = SWITCH) -> DataFrame:
    """`docs` with a struct column `into`: lang, score and spans, learned from the texts and languages in `labelled`.

    spans are the stretches of one language in order, by first code point and length, from
    first to last letter. lang has most of the text's letters in its spans (of equals the first
    by name); score is this share, times how sure the model is that they are in lang.

    Texts that are null, empty or without letters have the language `und`, the score 0 and no
    spans, and so have all texts if nothing is labelled. Words in a script that no learned
    language is written in may be in any of them. Other columns stay; one called `into` is
    replaced.
    """
    model = learn(labelled, text, labels)
    return docs.withColumn(into, language_of(model, switch)(F.col(text)))
