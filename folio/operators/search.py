"""What readers search for: terms folded to one spelling, what the catalogue has for them, and corrections.

A term or title is seen as a set of words: the longest runs of letters, marks and decimal
digits, in lower case. No search is compared with every book: an index of the catalogue's words
leads from a search's rarest word to the few books that may hold all of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import weblog as W
from folio.functions.dimensions import sized


def search_terms_normalized(log: DataFrame) -> DataFrame:
    """Searches and distinct raw spellings per normalised term ('' included).

    Raw terms are counted first (one row per raw term per task), so the heavy term that
    makes up a large share of all searches is folded once per task, not once per row.
    """
    raw = (log.where(W.is_search())
              .select(W.search_term().alias("raw"))
              .groupBy("raw").agg(F.count(F.lit(1)).alias("_n")))
    return (raw.select(W.normalised_term("raw").alias("term"), "raw", "_n")
               .groupBy("term")
               .agg(F.sum("_n").cast("long").alias("searches"), F.count(F.lit(1)).alias("raw_variants")))


def words(text: Column) -> Column:
    """The different words of a text in code point order; none for NULL."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(found, F.lower)))


def searched_words(log: DataFrame) -> DataFrame:
    """(words, searches) for each raw term with a word, counted before it is decoded."""
    raw = log.where(W.is_search()).select(W.search_term().alias("raw")).groupBy("raw").agg(F.count(F.lit(1)).alias("searches"))
    return raw.select(words(W.lenient_url_decoded("raw")).alias("words"), "searches").where(F.size("words") > 0)


def catalogue_words(book: DataFrame) -> DataFrame:
    """(uuid, words) of each book row's title and author; rows with the same words once."""
    return book.select("uuid", words(F.concat_ws(" ", "title", "author")).alias("words")).where(F.size("words") > 0).distinct()


def search_demand_coverage(log: DataFrame, book: DataFrame) -> DataFrame:
    """Searches per set of words, and how many books hold all of these words in title and author.

    Case, quotes, the order of words and repeated words don't matter. A book counts once,
    whatever the number of its rows, but one row must hold all words.
    """
    terms = searched_words(log).groupBy("words").agg(F.sum("searches").alias("searches")).select(F.concat_ws(" ", "words").alias("term"), "words", "searches")
    index = catalogue_words(book).select("uuid", "words", F.explode("words").alias("word"))
    books = index.groupBy("word").agg(F.count_distinct("uuid").alias("_books"))
    known = terms.select("term", "words", F.explode("words").alias("word")).join(sized(books), "word").groupBy("term", "words").agg(
        F.count(F.lit(1)).alias("_known"), F.min(F.struct("_books", "word")).alias("rarest")).where(F.col("_known") == F.size("words"))
    single = known.where(F.size("words") == 1).select("term", F.col("rarest._books").alias("matching_books"))
    several = known.where(F.size("words") > 1).select("term", F.col("words").alias("_wanted"), F.col("rarest.word").alias("word"))
    held = several.join(index, "word").where(F.size(F.array_except("_wanted", "words")) == 0)
    found = single.unionByName(held.groupBy("term").agg(F.count_distinct("uuid").alias("matching_books")))
    return terms.join(found, "term", "left").select("term", "searches", F.coalesce("matching_books", F.lit(0)).alias("matching_books"))


#: Most letters between a searched word and its correction.
MOST_EDITS = 2


def _cut(word: str, parts: str) -> str:
    """SQL for (part, text) of `word` cut into `parts` nearly equal parts."""
    start = f"(length({word}) * i div {parts})"
    return f"transform(sequence(0, {parts} - 1), i -> struct(i AS part, substring({word}, {start} + 1, length({word}) * (i + 1) div {parts} - {start}) AS text))"


def search_corrections(log: DataFrame, book: DataFrame) -> DataFrame:
    """The nearest catalogue word for each searched word that the catalogue lacks.

    Nearest is the one with the fewest inserted, deleted and replaced letters: at most two, and fewer
    than half of the searched word's. Of equals, the word of most books wins, then the first
    by code point.

    If a catalogue word is cut into one part more than there may be edits, one part is left whole.
    It then stands in the searched word at most that many places off. So only words that share
    such a part are compared.
    """
    searched = searched_words(log).select(F.explode("words").alias("word"), "searches").groupBy("word").agg(F.sum("searches").alias("searches"))
    catalogue = catalogue_words(book).select("uuid", F.explode("words").alias("suggestion")).groupBy("suggestion").agg(
        F.count_distinct("uuid").alias("books"))
    missing = searched.join(catalogue.select(F.col("suggestion").alias("word")), "word", "left_anti")
    edits = F.least(F.lit(MOST_EDITS), F.expr("(length(word) - 1) div 2"))
    wanted = missing.select("word", edits.alias("edits")).where("edits > 0")
    # Each part of a catalogue word of a given length lies at a known place, give or take the edits.
    places = wanted.select("word", "edits", F.explode(F.expr("sequence(length(word) - edits, length(word) + edits)")).alias("size")).select(
        "word", "edits", "size", F.explode(F.expr("sequence(0, edits)")).alias("part"))
    places = places.withColumn("start", F.expr("size * part div (edits + 1)")).withColumn("length", F.expr("size * (part + 1) div (edits + 1) - start"))
    places = places.select("word", "edits", "size", "part", "length", F.explode(F.expr(
        "sequence(greatest(0, start - edits), greatest(0, start - edits, start + edits))")).alias("at"))
    probes = places.where("at + length <= length(word)").select("word", "edits", "size", "part", F.expr("substring(word, at + 1, length)").alias("text")).distinct()
    parts = catalogue.select("suggestion", "books", F.length("suggestion").alias("size"), F.explode(F.sequence(F.lit(1), F.lit(MOST_EDITS))).alias("edits"))
    parts = parts.where("size > edits").select("suggestion", "books", "size", "edits", F.explode(F.expr(_cut("suggestion", "(edits + 1)"))).alias("p")).select(
        "suggestion", "books", "size", "edits", "p.part", "p.text")
    near = probes.join(parts, ["edits", "size", "part", "text"]).select(
        "word", "edits", "suggestion", "books", F.levenshtein("word", "suggestion").alias("distance")).where("distance <= edits")
    best = near.groupBy("word").agg(F.min(F.struct("distance", (-F.col("books")).alias("_books"), "suggestion")).alias("best"))
    return missing.join(best, "word", "left").select("word", "searches", "best.suggestion", "best.distance", F.coalesce(-F.col("best._books"), F.lit(0)).alias("books"))
