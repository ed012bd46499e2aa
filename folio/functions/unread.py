"""The best unread books of each reader, by the factors that a recommendation model has for both.

Tasks import this module alone, without the library that trains the model.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most readers and books that a task compares, about.
READERS_IN_TASK, BOOKS_IN_TASK = 100_000, 400_000
#: How many of them it compares at once.
READERS_AT_ONCE, BOOKS_AT_ONCE = 256, 4096


def best_unread(readers: pa.Table, books: pa.Table, n: int) -> pa.Table:
    """(_u, _i, score): the `n` books with the highest scores for each reader, of those that the reader hasn't read.

    `readers` are (_u, features, _read) and `books` are (_i, features); a score is the product of both
    features. Books come in tiles by falling length of their features. No score is above the
    product of both lengths, so the search ends once no later book can be among the best.
    """
    matrix = lambda t: np.array(t["features"].combine_chunks().flatten(), np.float32).reshape(len(t), -1)
    factors, ids = matrix(books), books["_i"].to_numpy()
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    factors, ids, lengths = factors[order], ids[order], lengths[order]
    by_id = np.argsort(ids)
    found = []
    for start in range(0, len(readers), READERS_AT_ONCE):
        part = readers.slice(start, READERS_AT_ONCE)
        wanted, read = matrix(part), part["_read"].combine_chunks()
        reach = np.linalg.norm(wanted, axis=1) * np.float32(1.0001)  # above any rounding of a score
        book = read.flatten().to_numpy()
        at = by_id[np.minimum(np.searchsorted(ids, book, sorter=by_id), len(ids) - 1)]
        here = ids[at] == book
        at, who = at[here], np.repeat(np.arange(len(part)), read.value_lengths().to_numpy())[here]
        rank = np.argsort(at)
        at, who = at[rank], who[rank]
        best, which = np.full((len(part), n), -np.inf, np.float32), np.full((len(part), n), -1, np.int64)
        for first in range(0, len(ids), BOOKS_AT_ONCE):
            least = best[:, -1]
            if np.all(reach * lengths[first] < least):
                break
            scores = wanted @ factors[first:first + BOOKS_AT_ONCE].T
            a, b = np.searchsorted(at, [first, first + BOOKS_AT_ONCE])
            scores[who[a:b], at[a:b] - first] = -np.inf
            if first == 0 and scores.shape[1] > n:
                least = np.partition(scores, -n, axis=1)[:, -n]
            least = np.maximum(least, np.finfo(np.float32).min)
            k = np.flatnonzero(scores.max(axis=1) >= least)
            if len(k):  # the best so far and the new ones, sorted by reader, score and book
                u, i = np.nonzero(scores[k] >= least[k, None])
                u = k[u]
                rows = np.concatenate([np.repeat(k, n), u])
                values, names = np.concatenate([best[k].ravel(), scores[u, i]]), np.concatenate([which[k].ravel(), ids[first + i]])
                rank = np.lexsort((names, -values, rows))
                top = rank[np.searchsorted(rows[rank], k)[:, None] + np.arange(n)]
                best[k], which[k] = values[top], names[top]
        u, i = np.nonzero(which >= 0)
        found.append(pa.table({"_u": part["_u"].to_numpy()[u], "_i": which[u, i].astype(np.int32), "score": best[u, i]}))
    return pa.concat_tables(found)


def top_unread(readers: DataFrame, books: DataFrame, n: int) -> DataFrame:
    """`best_unread` for tables of any size, in which `_u` and `_i` count from 0.

    Each task compares one group of readers with one group of books, so a reader gets up to `n`
    rows from each group of books.
    """
    cores = readers.sparkSession.sparkContext.defaultParallelism
    n_readers, n_books = max(4 * cores, math.ceil(readers.count() / READERS_IN_TASK)), math.ceil(books.count() / BOOKS_IN_TASK) or 1
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)))
    left = readers.withColumn("_books", every(n_books)).withColumn("_readers", F.col("_u") % n_readers)
    right = books.withColumn("_readers", every(n_readers)).withColumn("_books", F.col("_i") % n_books)
    groups = [x.repartition(n_readers * n_books, "_readers", "_books").groupBy("_readers", "_books") for x in (left, right)]

    def search(readers: pa.Table, books: pa.Table) -> pa.Table:
        if not len(readers) or not len(books):
            return pa.table({"_u": pa.array([], pa.int32()), "_i": pa.array([], pa.int32()), "score": pa.array([], pa.float32())})
        return best_unread(readers, books, n)

    return groups[0].cogroup(groups[1]).applyInArrow(search, "_u int, _i int, score float")
