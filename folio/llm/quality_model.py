"""A quality classifier made of a few readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root to a node is a
rule, such as "under 2% symbols and over 60% different words", and a logistic regression with
an L1 penalty gives most rules the weight zero (Friedman and Popescu, "Predictive Learning via
Rule Ensembles"). What is left is compiled into one Spark column expression over the
statistics, so scoring needs no model object.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.texts import per_text, unused_names
from folio.staging import staged

#: Statistics of a text; shares are of its characters or words.
STATISTICS = ("log_chars", "n_words", "mean_word", "upper", "digits", "marks", "symbols", "bars", "exclaimed",
              "different_words", "same_as_last", "repeated_lines", "line_words", "beyond_ascii")

#: How many different hashes of ids choose the examples.
HASHES = 2**40

_UPPER, _DIGITS = bytes(range(0x41, 0x5B)), bytes(range(0x30, 0x3A))
_MARKS, _SYMBOLS = b".,;:?'\"()-", b"#*$%&<>@^~=+_{}[]\\/"


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of `STATISTICS`; all are 0 for a null or empty text."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    chars, n = max(len(data), 1), max(len(words), 1)
    share = lambda drop: (len(data) - len(data.translate(None, drop))) / chars
    return (math.log1p(len(data)), float(len(words)), sum(map(len, words)) / n, share(_UPPER), share(_DIGITS), share(_MARKS),
            share(_SYMBOLS), share(b"|"), share(b"!"), len(set(words)) / n, sum(a == b for a, b in zip(words, words[1:])) / n,
            1 - len(set(lines)) / max(len(lines), 1) if lines else 0.0, len(words) / max(len(lines), 1),
            share(bytes(range(0x80, 0x100))))


@dataclass(frozen=True)
class RuleModel:
    """Weights of rules, each an SQL condition over the statistics."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self, of: str) -> Column:
        """Probability of label 1 as an expression over the struct column `of` of statistics."""
        log_odds = F.lit(self.intercept)
        for rule, weight in self.rules:
            log_odds = log_odds + F.when(F.expr(re.sub(r"\[(\w+)\]", rf"{of}.\1", rule)), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))


def tree_rules(description: str) -> list[str]:
    """The conjunction that leads to each node below the roots, from the text form of a Spark tree ensemble."""
    rules, path = [], []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth, number, sign, value = len(found[1]), int(found[2]), found[3], found[4]
            path = [x for x in path if x[0] < depth] + [(depth, f"[{STATISTICS[number]}] {sign} {float(value)!r}D")]
            rules.append(" AND ".join(x[1] for x in path))
        elif "Tree" in line:
            path = []
    return list(dict.fromkeys(rules))


def lasso_weights(fits: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float, exact_to: float = 1e-5,
                  most_steps: int = 200) -> np.ndarray:
    """The intercept and the weight of each column of `fits` that minimise logistic loss plus `penalty` times all |weights|.

    Row i stands for `counts[i]` examples. Newton's method: each step minimises the loss's
    parabola plus the penalty, one weight after the other, and is halved until the loss falls.
    """
    x = np.column_stack([np.ones(len(fits)), fits])
    share = counts / counts.sum()
    price = np.full(x.shape[1], penalty)
    price[0] = 0.0

    def loss(w: np.ndarray) -> float:
        return share @ (np.logaddexp(0.0, x @ w) - labels * (x @ w)) + price @ np.abs(w)

    weights = np.zeros(x.shape[1])
    for _ in range(most_steps):
        chance = 1 / (1 + np.exp(-(x @ weights)))
        slope = x.T @ (share * (chance - labels))
        bend = (x * (share * chance * (1 - chance))[:, None]).T @ x + 1e-9 * np.eye(x.shape[1])
        step = np.zeros(x.shape[1])
        for _ in range(100):
            last = step.copy()
            for j in range(len(step)):
                best = weights[j] + step[j] - (slope[j] + bend[j] @ step) / bend[j, j]
                step[j] = np.sign(best) * max(abs(best) - price[j] / bend[j, j], 0.0) - weights[j]
            if np.abs(step - last).max() < exact_to / 10:
                break
        while np.abs(step).max() >= exact_to and loss(weights + step) > loss(weights):
            step /= 2
        if np.abs(step).max() < exact_to:
            break
        weights += step
    return weights


def fit_rules(examples: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit to rows of a struct column `stats` and a column `label` of 0 and 1.

    Their number must be bounded: the rules' weights are found on the driver.
    With labels of one kind only, or none, the model is that constant share of label 1.
    """
    n, positive = examples.agg(F.count(F.lit(1)), F.sum("label")).first()
    share = ((positive or 0) + 0.5) / (n + 1)
    constant = RuleModel(math.log(share / (1 - share)), ())
    if not n or positive in (0, n):
        return constant
    flat = examples.select(F.col("label").cast("double").alias("label"), "stats", "stats.*")
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed).fit(features)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return constant
    # Examples that fit the same rules are one row, so few and short rows reach the weights' hundreds of passes.
    fits = F.concat(*(F.when(F.expr(re.sub(r"\[(\w+)\]", r"stats.\1", r)), "1").otherwise("0") for r in rules))
    rows = examples.groupBy(fits.alias("fits"), "label").agg(F.count(F.lit(1)).alias("n")).orderBy("fits", "label").collect()
    table = np.frombuffer("".join(r.fits for r in rows).encode(), np.uint8).reshape(len(rows), len(rules)) == ord("1")
    intercept, *weights = lasso_weights(table, np.array([float(r.label) for r in rows]), np.array([float(r.n) for r in rows]), penalty).tolist()
    return RuleModel(intercept, tuple((r, w) for r, w in zip(rules, weights) if w))


def with_quality_score(docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, doc_id: str = "doc_id",
                       text: str = "text", label: str = "quality", into: str = "quality_score") -> DataFrame:
    """`docs` with the column `into`: how likely each text has label 1, from 0 to 1.

    `labels` names documents by `doc_id`. The model is fitted to at most `most_examples` of
    them, chosen by the hashes of their ids; every document is scored. Labels that are
    null or name no document, and documents without an id, teach nothing. An id with both
    labels counts once for each, and one of several documents' texts. Null and empty texts get a score like others.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
                   .select(F.col(doc_id).alias("_id"), F.col(label).alias("label"), F.pmod(F.xxhash64(doc_id), F.lit(HASHES)).alias("_hash")))
    # The filter leaves about as many as are wanted, so that no task sorts many more.
    chosen = (known.where(F.col("_hash") < HASHES * most_examples / max(known.count(), 1))
                   .orderBy("_hash", "_id", "label").limit(most_examples).drop("_hash"))
    stats = per_text(statistics, ", ".join(f"{x} double" for x in STATISTICS))
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    found = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).select("_id", "label", stats("_text").alias("stats"))
    examples = staged(found.groupBy("_id", "label").agg(F.min("stats").alias("stats")), "examples")
    model = fit_rules(examples)
    [temporary] = unused_names(docs, "stats")
    return docs.withColumn(temporary, stats(text)).withColumn(into, model.score(temporary)).drop(temporary)
