"""Scoring documents with a hierarchical Pitman-Yor language model.

The words that follow each word are the customers of its own restaurant, and all these
restaurants get their dishes from one parent restaurant, whose customers are their tables
(Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes"). A dish that the
parent serves for the first time is a new word, so it has one table there for each word.
Sampling seats the customers: in a sweep, those of each dish in each restaurant get up
together and are seated again, given how all others sat after the sweep before. The
probabilities are those at the mean number of tables over several sweeps of several chains.

Every word has a restaurant, and every pair of words counts. A pair that occurs once has one
table whatever the others do, so it needs no seating, and what it adds follows from its two
words. It is looked up only for texts that aren't learned from. All other pairs are a table
with a row for each, words in it are their 64-bit hashes, and a sweep seats its rows in
parallel. The rows with the highest counts are also sent to all tasks, which spares most
tokens a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.phrases import MARKS, marked, united
from folio.llm.word_values import common_words
from folio.staging import Stage, dropping_shuffles, staged

#: Ends every document; no word can hold a space.
END = b" "
#: In place of a context, marks what holds for a word alone.
ALONE = 0
#: Binary logarithm of the places in the table of frequent rows that tasks get.
PLACES = 21

_LEARNED = "_train"


def pairs_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and word of each token of all texts, and each text's number of tokens; a text begins as if after an end.

    Tokens are the words between ASCII white space, with A-Z in lower case, then `END`. Methods of
    bytes change and split at ASCII characters only.
    """
    found = [np.fromiter(map(xxhash.xxh3_64_intdigest, [*(x.as_py() or b"").lower().split(), END]), np.uint64) for x in texts.cast(pa.binary())]
    word, sizes = np.concatenate(found).view(np.int64), np.array([len(x) for x in found])
    context = np.roll(word, 1)
    context[np.cumsum(sizes) - sizes] = word[-1]
    return context, word, sizes


def keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One well mixed number for each pair."""
    mixed = context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Sampling:
    """How the model is sampled: independent chains, sweeps of each, and those that settle it."""

    chains: int = 4
    sweeps: int = 4
    settling: int = 2
    strength: float = 1.0


def discount(one: int, two: int) -> float:
    """The usual estimate of a Pitman-Yor discount from how many counts are one and two."""
    return min(max(one / (one + 2 * two), 0.05), 0.95) if one else 0.5


def seat(n: np.ndarray, elsewhere: np.ndarray, p: np.ndarray, strength: float, d: float,
         rng: np.random.Generator) -> np.ndarray:
    """Tables taken by the n customers of each dish, seated one after another.

    `elsewhere` are the tables of the restaurant's other dishes and `p` is the parent's
    probability of the dish. A customer opens a table with probability in proportion to
    (strength + d * tables) * p and joins one in proportion to its customers less d. Beyond
    the first 32, customers come in groups of a thirty-second of those seated, which share
    their probability.
    """
    tables, seated, active = np.ones(len(n), np.int64), 1, np.flatnonzero(n > 1)
    while len(active):
        coming = max(1, seated // 32)
        opening = (strength + d * (elsewhere[active] + tables[active])) * p[active]
        tables[active] += rng.binomial(np.minimum(coming, n[active] - seated),
                                       opening / (opening + seated - d * tables[active]))
        seated += coming
        active = active[n[active] > seated]
    return tables


def count_pairs(texts: DataFrame) -> DataFrame:
    """(context, word, n): how often each word follows each other one, and with the context `ALONE` how often it occurs.

    The first column has the texts. If there is a second one, only texts for which it is true
    are learned from, and pairs that occur once are left out unless one of the others has them.
    """
    every = len(texts.columns) == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 5000):
                part = batch.slice(at, 5000)
                context, word, sizes = pairs_of(part.column(0))
                learned = np.ones(len(word), bool) if every else np.repeat(part.column(1).to_numpy(zero_copy_only=False), sizes)
                _, first, of = np.unique(keys(context, word), return_index=True, return_inverse=True)
                n = np.bincount(of, learned, len(first)).astype(np.int64)
                asked = np.bincount(of, ~learned | every, len(first)) > 0
                words, n_words = np.unique(word[learned], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([context[first], np.full(len(words), ALONE)])), pa.array(np.concatenate([word[first], words])),
                    pa.array(np.concatenate([n, n_words])), pa.array(np.concatenate([asked, np.ones(len(words), bool)]))], ["context", "word", "n", "asked"])

    counts = texts.mapInArrow(count, "context long, word long, n long, asked boolean").groupBy("context", "word").agg(
        F.sum("n").alias("n"), F.max("asked").alias("asked"))
    return counts.where("n > 1 OR n = 1 AND asked").drop("asked")


def hashed(table: DataFrame) -> DataFrame:
    """`table`, which is the smaller side of a join, to be hashed in each task instead of sorting both sides."""
    return table.hint("shuffle_hash")


def _with_tables(words: DataFrame, seated: DataFrame, names: list[str]) -> DataFrame:
    """`words` with its tables in all restaurants (sent_...) and those in its own (here_...), for each column in `names`."""
    sent = seated.groupBy("word").agg(*(F.sum(x).alias(f"_sent_{x}") for x in names))
    here = seated.groupBy(F.col("context").alias("word")).agg(*(F.sum(x).alias(f"_here_{x}") for x in names))
    return words.join(hashed(sent), "word", "left").join(hashed(here), "word", "left").select(
        "word", "n", *((F.coalesce(f"_{kind}_{x}", F.lit(0)) + F.col(f"single_{kind}")).alias(f"{kind}_{x}")
                       for kind in ("sent", "here") for x in names))


def sample(pairs: DataFrame, words: DataFrame, d: float, how: Sampling) -> tuple[Stage, float]:
    """Pairs that occur more than once with their mean number of `tables`, and the parent's mean discount.

    A pair that occurs once has one table, whatever the others do.
    """
    names = [f"t{k}" for k in range(how.chains)]
    last = Stage(pairs.where("n > 1").select("*", *(F.lit(1).cast("long").alias(x) for x in names), F.lit(0).cast("long").alias("total")), "seats")
    discounts = []
    for sweep in range(how.sweeps):
        totals = Stage(_with_tables(words, last.df, names), "tables")
        sums = totals.df.agg(*(f(F.col(f"sent_{x}")).alias(f"{label}_{x}") for x in names for label, f in (
            ("all", F.sum), ("one", lambda c: F.count_if(c == 1)), ("two", lambda c: F.count_if(c == 2))))).first().asDict()
        parents = [(sums[f"all_{x}"] or 0, discount(sums[f"one_{x}"], sums[f"two_{x}"])) for x in names]
        kept = sweep >= how.settling
        discounts += [d0 for _, d0 in parents] if kept else []

        def reseat(batches: Iterator[pa.RecordBatch], sweep=sweep, parents=parents, kept=kept) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng([sweep, TaskContext.get().partitionId()])
            for batch in batches:
                column = {x: batch.column(x).to_numpy() for x in batch.schema.names}
                total, found = column["total"], []
                for x, (everywhere, d0) in zip(names, parents):
                    old = column[x]  # these leave the parent, but for the first, which is taken again at once
                    p = (column[f"sent_{x}"] - old + 1 - d0) / (how.strength + everywhere - old + 1)
                    found.append(seat(column["n"], column[f"here_{x}"] - old, p, how.strength, d, rng))
                    total = total + found[-1] * kept
                yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("context", "word", "n")), *map(pa.array, found), pa.array(total)],
                                                 ["context", "word", "n", *names, "total"])

        sent = totals.df.select("word", *(f"sent_{x}" for x in names))
        here = totals.df.select(F.col("word").alias("context"), *(f"here_{x}" for x in names))
        seats = Stage(last.df.join(hashed(sent), "word").join(hashed(here), "context").mapInArrow(reseat, last.df.schema), "seats")
        last.remove()
        totals.remove()
        last = seats
    kept = how.chains * (how.sweeps - how.settling)
    seated = Stage(last.df.select("context", "word", "n", (F.col("total") / kept).alias("tables")), "seated")
    last.remove()
    return seated, sum(discounts) / len(discounts)


def probabilities(texts: DataFrame, how: Sampling) -> tuple[DataFrame, DataFrame, float, float, list[Stage]]:
    """(word, n, parent, back), (context, word, n, own), the parent's probability of a new word, the discount, and what to remove.

    After a context, a word has the probability own + back * parent: `own` is that of its pair,
    or 0 for a pair that isn't there, and `back` is the context's, or 1 for a new one. The pairs
    are those that `count_pairs` returns for `texts`. The stages at the end hold both tables.
    """
    counts = Stage(count_pairs(texts), "pairs")
    alone, pairs = counts.df.where(F.col("context") == ALONE).select("word", "n"), counts.df.where(F.col("context") != ALONE)
    repeated = pairs.where("n > 1")
    # Each token is a word once and a context once; what repeated pairs don't explain are pairs that occur once.
    once = lambda name: F.col("n") - F.coalesce(name, F.lit(0))
    words = Stage(alone.join(repeated.groupBy("word").agg(F.sum("n").alias("_sent")), "word", "left").join(
        repeated.groupBy(F.col("context").alias("word")).agg(F.sum("n").alias("_here")), "word", "left").select(
        "word", "n", once("_sent").alias("single_sent"), once("_here").alias("single_here")), "words")
    one = words.df.agg(F.coalesce(F.sum("single_sent"), F.lit(0))).first()[0]
    d = discount(one, repeated.where("n = 2").count())
    seated, d0 = sample(pairs, words.df, d, how)
    totals = Stage(_with_tables(words.df, seated.df, ["tables"]), "tables")
    words.remove()
    everywhere, types = totals.df.agg(F.coalesce(F.sum("sent_tables"), F.lit(0.0)), F.count(F.lit(1))).first()
    customers = how.strength + F.col("n")
    found = totals.df.select("word", "n", ((F.col("sent_tables") - d0) / (how.strength + everywhere)).alias("parent"),
                          ((how.strength + d * F.col("here_tables")) / customers).alias("back"))
    follows = seated.df.unionByName(pairs.where("n = 1").withColumn("tables", F.lit(1.0))).join(
        hashed(totals.df.select(F.col("word").alias("context"), customers.alias("_customers"))), "context")
    return (found, follows.select("context", "word", "n", ((F.col("n") - d * F.col("tables")) / F.col("_customers")).alias("own")),
            (how.strength + d0 * types) / (how.strength + everywhere), d, [counts, seated, totals])


def word_model(texts: DataFrame, how: Sampling) -> tuple[DataFrame, float, float]:
    """A table (context, word, n, value, parent) whose values add up to log10 probabilities, the value of a new word, and the discount.

    Each token counts with its word's row, whose context is `ALONE`, and with its pair's row if
    there is one. As each token of a text is a context once and a word once, a word's row
    holds both its part as a context and its part as a word. `parent` is that of words only.
    """
    words, pairs, new, d, used = probabilities(texts, how)
    alone = words.select(F.lit(ALONE).cast("long").alias("context"), "word", "n", F.log10(F.col("parent") * F.col("back")).alias("value"), "parent")
    follows = pairs.join(hashed(words.select(F.col("word").alias("context"), "back")), "context").join(hashed(words.select("word", "parent")), "word")
    model = staged(alone.unionByName(follows.select(
        "context", "word", "n", F.log10(1 + F.col("own") / (F.col("back") * F.col("parent"))).alias("value"),
        F.lit(None).cast("double").alias("parent"))), "model")
    for stage in used:
        stage.remove()
    return model, float(np.log10(new)), d


def _mark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marks of pairs (context, word), for `united`."""
    for batch in batches:
        at = keys(batch.column(0).to_numpy(), batch.column(1).to_numpy()) >> np.uint64(64 - MARKS)
        yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int32)),
                                          pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["place", "bits"])


def score_documents(docs: DataFrame, train: str, how: Sampling = Sampling(), doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """A row for each document: doc_id, text_hash, n_tokens, n_known, train_tokens, base_score, score.

    Documents that fulfil the SQL condition `train` are learned from. score is the log10
    probability of a document's tokens; a token that no learned document has counts as the
    event of meeting a new word. base_score is that of single tokens, with 0.1 added to all
    counts, and n_known counts the tokens seen in training. Perplexity is
    10 ** (-score / n_tokens).

    Null and empty texts have one token, their end. text_hash, Spark's xxhash64 of the text,
    tells documents with equal or null ids apart; rows equal in both each get the same
    result. Without any training text all tokens are new.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"),
                         F.coalesce(F.expr(train), F.lit(False)).alias(_LEARNED))
    with dropping_shuffles(docs.sparkSession):
        return _scores(source, *word_model(source.select("text", _LEARNED), how), how.strength)


def _scores(source: DataFrame, model: DataFrame, new: float, d: float, strength: float) -> DataFrame:
    """The result of `score_documents` for rows (doc_id, text_hash, text, whether it was learned from)."""
    send = source.sparkSession.sparkContext.broadcast
    n_all, distinct = model.where(F.col("context") == ALONE).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    base = n_all + 0.1 * (distinct + 1)

    # Of frequent rows that fall on one place, the most frequent stays; the others are joined like rare ones.
    common = common_words(model).toArrow().sort_by("n")
    key = keys(common["context"].to_numpy(), common["word"].to_numpy())
    places = np.zeros(2**PLACES, [("key", np.uint64), ("n", np.int64), ("value", np.float64), ("parent", np.float64)])
    at = key >> np.uint64(64 - PLACES)
    for name, column in (("key", key), *((x, common[x].to_numpy()) for x in ("n", "value", "parent"))):
        places[name][at] = column
    sent = send(places)
    marks = send(united(model.where(F.col("context") != ALONE).select("context", "word").mapInArrow(_mark_rows, "place int, bits long")))

    def known_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document a row with what its frequent rows add up to, and one for each other token and pair."""
        places = sent.value

        def look_up(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            row = places[key >> np.uint64(64 - PLACES)]
            return row, (row["key"] == key) & (row["n"] > 0)

        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                context, word, sizes = pairs_of(batch.column(2))
                size, of = len(batch), np.repeat(np.arange(len(batch)), sizes)
                learned = batch.column(3).to_numpy(zero_copy_only=False)[of]
                alone = np.full(len(word), ALONE, np.int64)
                row, known = look_up(keys(alone, word))
                pair_key = keys(context, word)
                pair, paired = look_up(pair_key)
                # A pair that isn't in the model occurs once if its text was learned from, and else never.
                ends = np.cumsum(sizes)
                before = np.arange(len(word)) - 1
                before[ends - sizes] = ends - 1
                both = known & known[before]
                once = np.zeros(len(word))
                at = np.flatnonzero(both & learned & ~paired)
                u, w = row[before[at]], row[at]
                once[at] = np.log10(1 + (1 - d) / ((strength + u["n"]) * 10**u["value"] / u["parent"] * w["parent"]))
                hard = learned & ~both & ~paired
                asked = ~paired & (hard | marked(marks.value, pair_key >> np.uint64(64 - MARKS)))
                full = np.where(known, row["value"], 0) + np.where(paired, pair["value"], np.where(asked, 0, once))
                plain = np.where(known, np.log10((row["n"] + 0.1) / base), 0)
                rest, zeros = np.concatenate([of[~known], of[asked]]), np.zeros(np.sum(~known) + np.sum(asked), np.int64)
                take = pa.array(np.concatenate([np.arange(size), rest]))
                # A document's own row has a key that no pair has, so that these rows spread over all tasks.
                own = batch.column(1).to_numpy() | 1
                columns = [np.concatenate([own, alone[~known], context[asked]]), np.concatenate([np.arange(size), word[~known], word[asked]]),
                           np.concatenate([sizes, zeros]), np.concatenate([np.bincount(of[known], minlength=size), zeros]),
                           np.concatenate([np.ones(size, np.int64), zeros]), np.concatenate([np.bincount(of, plain, size), zeros]),
                           np.concatenate([np.bincount(of, full, size), np.full(np.sum(~known), new), once[asked]]),
                           np.concatenate([np.zeros(size + np.sum(~known), bool), hard[asked]])]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take), *map(pa.array, columns)],
                                                 ["doc_id", "text_hash", "context", "word", "_tokens", "_known", "_rows", "_plain", "_full", "_hard"])

    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_hash long, context long, word long, " \
             "_tokens long, _known long, _rows long, _plain double, _full double, _hard boolean"
    found = staged(source.mapInArrow(known_part, schema), "tokens")
    single, c = F.col("context") == ALONE, F.coalesce("n", F.lit(0))
    sums = ("doc_id", "text_hash", "_rows", "_tokens")
    easy = found.where("NOT _hard").join(hashed(model.drop("parent")), ["context", "word"], "left").select(
        *sums, (F.col("_known") + F.when(single & (c > 0), 1).otherwise(0)).alias("_known"),
        (F.col("_plain") + F.when(single, F.log10((c + 0.1) / base)).otherwise(0)).alias("_plain"), F.coalesce("value", "_full").alias("_full"))
    # Pairs of a learned text with a rare word: those that the model lacks follow from the rows of their words.
    alone = model.where(single)
    hard = found.where("_hard").join(hashed(model.where(~single).select("context", "word", "value")), ["context", "word"], "left")
    hard = hard.join(alone.select("word", F.col("parent").alias("_parent")), "word").join(
        alone.select(F.col("word").alias("context"), ((strength + F.col("n")) * F.pow(F.lit(10.0), "value") / F.col("parent")).alias("_open")), "context")
    hard = hard.select(*sums, "_known", "_plain", F.coalesce("value", F.log10(1 + (1 - d) / (F.col("_open") * F.col("_parent")))).alias("_full"))
    totals = easy.unionByName(hard).groupBy("doc_id", "text_hash").agg(
        F.sum("_rows").alias("_r"), F.sum("_tokens").alias("_n"), F.sum("_known").alias("_k"), F.sum("_plain").alias("_b"), F.sum("_full").alias("_s"))
    return totals.select("doc_id", "text_hash", F.expr("_n div _r").alias("n_tokens"), F.expr("_k div _r").alias("n_known"),
                         F.lit(n_all).cast("long").alias("train_tokens"), (F.col("_b") / F.col("_r")).alias("base_score"),
                         (F.col("_s") / F.col("_r")).alias("score"), F.explode(F.sequence(F.lit(1), "_r")).alias("_row")).drop("_row")
