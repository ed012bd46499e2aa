"""Approximate answers with bounded error and bounded memory per group, for fast dashboards.

* distinct readers use HyperLogLog sketches (``hll_sketch_agg``), merged across tasks,
  instead of shipping every client id of a group to one task. Small groups are kept as
  lists of hashes within the sketch, and so are exact or nearly so;
* dwell quantiles use ``percentile_approx``, whose answers are values of the group;
* heavy-hitter search terms use the frequent-items sketch behind ``approx_top_k``, which
  keeps a bounded number of counters however many terms there are.

Each reads the log once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import dimensions as D
from folio.functions import weblog as W
from folio.operators import behaviour as B


def distinct_estimate(column: str, precision: int) -> Column:
    """Estimated number of distinct non-NULL values, with a relative standard error of 1.04 / sqrt(2 ** precision)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)), F.lit(0)).cast("long")


def approx_readers_by_country(log: DataFrame, book: DataFrame, countries: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct readers per (country name, title)."""
    reads = log.where(W.is_page_read()).select("client_id", "book_id", "country")
    rows = D.with_country(D.with_book_counted(reads, book, ["client_id", "country"], ["title"]), countries)
    return rows.groupBy("country_name", "title").agg(distinct_estimate("client_id", precision).alias("readers_estimate"))


def approx_daily_readers(log: DataFrame, precision: int = 14) -> DataFrame:
    """Exact page reads and estimated distinct readers per day."""
    reads = log.where(W.is_page_read()).select("client_id", F.to_date("created_at").alias("day"))
    return reads.groupBy("day").agg(F.count(F.lit(1)).alias("page_reads"),
                                    distinct_estimate("client_id", precision).alias("readers_estimate"))


def approx_dwell_quantiles(
    log: DataFrame, book: DataFrame, languages: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Timed pages, and approximate median and 90th-percentile dwell time, per book language.

    A rank error of at most 1/`accuracy` of the group size is guaranteed.
    """
    d = B.page_dwell_time(log).where(F.col("dwell_us").isNotNull()).select("book_id", "dwell_us")
    rows = D.with_language(D.with_book(d, book, ["language"]), languages)
    q = F.percentile_approx("dwell_us", [0.5, 0.9], accuracy)
    return rows.groupBy("language_name").agg(
        F.count(F.lit(1)).alias("timed_pages"), q.alias("_q")).select(
        "language_name", "timed_pages",
        F.col("_q")[0].cast("long").alias("median_dwell_us"),
        F.col("_q")[1].cast("long").alias("p90_dwell_us"))


def approx_top_search_terms(log: DataFrame, min_share: float = 0.0075, counters: int = 10_000) -> DataFrame:
    """Search terms with about `min_share` of all searches or more, with their estimated counts.

    A count is off by at most 3.5 / `counters` of all searches.
    """
    terms = log.where(W.is_search()).select(W.search_term().alias("term"))
    most = int(1 / min_share) + 1
    found = terms.agg(F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k(term, {most}, {counters})").alias("_top"))
    return (found.select("_n", F.inline("_top").alias("term", "searches_estimate"))
                 .where(F.col("searches_estimate") >= min_share * F.col("_n")).select("term", "searches_estimate"))
