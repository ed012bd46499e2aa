"""Books that the same readers read: pairs, and the orders in which books follow each other.

Both count readers, not reads, and look for what a given share of all readers have in common.
A pair or path can't have more readers than any book in it, so rare books go first, before
anything is combined. What is left of a reader is at most one small number for each frequent
book, also of a crawler that has read them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import weblog as W
from folio.functions.dimensions import join_dimension, sized
from folio.staging import Stage, staged

#: Books of one reader that a task pairs with all others of that reader.
BLOCK = 64


def _begun(log: DataFrame, book: DataFrame) -> DataFrame:
    """(client_id, book_id, at): each reader's books in the catalogue, and when each was begun."""
    first = log.where(W.is_page_read() & F.col("book_id").isNotNull() & F.col("client_id").isNotNull()).groupBy("client_id", "book_id").agg(
        F.min(F.struct("created_at", "id")).alias("at"))
    return join_dimension(first, book.select(F.col("uuid").alias("_uuid")).distinct(), F.col("book_id") == F.col("_uuid"), "left_semi")


def _frequent_books(begun: DataFrame, enough: Column) -> DataFrame:
    """(book, book_id, readers) of the books with `enough` readers, numbered in the order of their ids."""
    counts = begun.groupBy("book_id").agg(F.count(F.lit(1)).alias("readers")).where(enough)
    return staged(counts.orderBy("book_id").select(F.monotonically_increasing_id().alias("book"), "book_id", "readers"), "frequent-books")


def books_read_together(log: DataFrame, book: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of books that at least one in `one_in` readers have both read.

    ``lift`` is how much more readers they share than if readers chose books independently. The
    books of a reader are paired in blocks, which spread over all tasks, and pairs are
    added up where they arise, so a reader of very many books holds nobody up.
    """
    begun = staged(_begun(log, book).select("client_id", "book_id"), "begun-books")
    n = begun.select("client_id").distinct().count()
    enough = F.col("readers") * one_in >= n
    frequent = _frequent_books(begun, enough)
    books = join_dimension(begun, frequent.select("book", F.col("book_id").alias("_id")), F.col("book_id") == F.col("_id"))
    shelves = books.groupBy("client_id").agg(F.array_sort(F.collect_list("book")).alias("books")).where(F.size("books") > 1)
    blocks = shelves.select("client_id", "books", F.explode(F.sequence(F.lit(1), F.size("books") - 1, F.lit(BLOCK))).alias("start"))
    blocks = blocks.repartition("client_id", "start")
    pairs = blocks.select("books", F.explode(F.sequence("start", F.least(F.col("start") + BLOCK, F.size("books")) - 1)).alias("i")).select(
        F.element_at("books", F.col("i")).alias("a"), F.explode(F.slice("books", F.col("i") + 1, F.size("books"))).alias("b"))
    both = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("readers")).where(enough).withColumnRenamed("readers", "readers_both")
    for side in "ab":
        names = frequent.select(F.col("book").alias(side), F.col("book_id").alias(f"book_{side}"), F.col("readers").alias(f"readers_{side}"))
        both = both.join(sized(names), side)
    real = lambda c: F.col(c).cast("double")
    return both.select("book_a", "book_b", "readers_a", "readers_b", "readers_both",
                       (real("readers_both") * n / (real("readers_a") * real("readers_b"))).alias("lift"))


def reading_paths(log: DataFrame, book: DataFrame, one_in: int = 1000, min_readers: int = 3) -> DataFrame:
    """The orders of two or more books in which at least one in `one_in` readers, and `min_readers`, began them.

    ``continued`` is the share of those who followed a path up to its last book and began that one
    too. Paths grow by one book at a time. A reader who follows a path goes on with it over the
    frequent pairs that start at its last book, so only what may be frequent is ever counted.
    """
    begun = staged(_begun(log, book), "begun-books")
    n = begun.select("client_id").distinct().count()
    enough = (F.col("readers") * one_in >= n) & (F.col("readers") >= min_readers)
    frequent = _frequent_books(begun, enough)
    books = join_dimension(begun, frequent.select("book", F.col("book_id").alias("_id")), F.col("book_id") == F.col("_id"))
    order = books.groupBy("client_id").agg(F.array_sort(F.collect_list(F.struct("at", "book"))).alias("_b")).select(
        "client_id", F.transform("_b", lambda x: x.book).alias("books")).where(F.size("books") > 1)
    steps = order.select("client_id", "books", F.explode(F.sequence(F.lit(1), F.size("books") - 1)).alias("i")).repartition("client_id", "i").select(
        "client_id", F.element_at("books", F.col("i")).alias("last"), F.explode(F.slice("books", F.col("i") + 1, F.size("books"))).alias("next"))
    common = steps.groupBy("last", "next").agg(F.count(F.lit(1)).alias("readers")).where(enough).select("last", "next")
    steps = staged(steps.join(sized(common), ["last", "next"]), "steps")

    found, before = [], frequent.select(F.array("book").alias("path"), "readers")
    followers = Stage(steps.select("client_id", F.array("last", "next").alias("path")), "followers")
    while True:
        counts = staged(followers.df.groupBy("path").agg(F.count(F.lit(1)).alias("readers")).where(enough), "paths")
        if counts.isEmpty():
            break
        parent = before.select(F.col("path").alias("_start"), F.col("readers").alias("_before"))
        start = F.slice("path", F.lit(1), F.size("path") - 1)
        found.append(counts.join(sized(parent), start == F.col("_start")).select("path", "readers", (F.col("readers") / F.col("_before")).alias("continued")))
        going = followers.df.join(sized(counts.select("path")), "path").withColumn("last", F.element_at("path", -1))
        longer = Stage(going.join(steps, ["client_id", "last"]).select("client_id", F.concat("path", F.array("next")).alias("path")), "followers")
        followers.remove()
        followers, before = longer, counts
    followers.remove()
    if not found:
        return frequent.limit(0).select(F.array("book_id").alias("path"), "readers", F.lit(0.0).alias("continued"))
    paths = found[0]
    for more in found[1:]:
        paths = paths.unionByName(more)
    # Numbers back to ids; a path has few books.
    one = paths.select("path", "readers", "continued", F.posexplode("path").alias("_i", "book")).join(sized(frequent.select("book", "book_id")), "book")
    named = one.groupBy("path", "readers", "continued").agg(F.array_sort(F.collect_list(F.struct("_i", "book_id"))).alias("_b"))
    return named.select(F.transform("_b", lambda x: x.book_id).alias("path"), "readers", "continued")


BOOKS_READ_TOGETHER_SQL = """
WITH r AS (SELECT DISTINCT client_id, book_id FROM request_log
           WHERE url LIKE '/Book/Read/%page%' AND book_id IN (SELECT uuid FROM book)),
n AS (SELECT count(DISTINCT client_id) AS n FROM r),
c AS (SELECT book_id, count(*) AS readers FROM r GROUP BY 1),
p AS (SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS readers_both
      FROM r a JOIN r b ON a.client_id = b.client_id AND a.book_id < b.book_id GROUP BY 1, 2)
SELECT book_a, book_b, ca.readers AS readers_a, cb.readers AS readers_b, readers_both,
       CAST(readers_both * n AS DOUBLE) / (ca.readers * cb.readers) AS lift
FROM p JOIN c ca ON ca.book_id = book_a JOIN c cb ON cb.book_id = book_b, n
WHERE readers_both * 1000 >= n
"""
