"""Checks of the raw request log and dimensions before they are loaded or trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.functions import dimensions as D
from folio.functions import weblog as W
from folio.operators.models import materialised

ISSUES = [
    "repeated_row",
    "book_page_without_book",
    "unknown_book",
    "null_country",
    "unknown_country",
    "empty_user",
    "unknown_user",
    "page_read_without_page",
]


def _unknown_key_rows(keys: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Log rows whose non-NULL `key` is missing from `known` (one column of dimension keys).

    The rows are counted per key first (partially on the map side), so the anti join
    carries one row per distinct key, and a key held by a third of the log is one row.
    """
    per_key = keys.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = D.join_dimension(per_key, known.distinct(), F.col(key) == F.col("_known"), "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"))


def log_quality_report(log: DataFrame, book: DataFrame, app_user: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows of the request log with each kind of problem; all eight kinds are always listed.

    Problems seen in a row alone are counted in one aggregation pass; the three "unknown"
    kinds anti-join per-key row counts to the distinct keys of their lookup, so no log
    row and no URL is shuffled for them.
    """
    url = F.col("url")
    book_page = url.startswith(W.PAGE_READ_PREFIX) | url.startswith(W.BOOK_DETAILS_PREFIX)

    def n(cond):
        return F.count(F.when(cond, True))

    in_row = log.agg(
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("repeated_row"),
        n(book_page & F.col("book_id").isNull()).alias("book_page_without_book"),
        n(F.col("country").isNull()).alias("null_country"),
        n(F.col("user_id") == "").alias("empty_user"),
        n(W.is_page_read() & W.page_number().isNull()).alias("page_read_without_page"),
    )
    kinds = ["repeated_row", "book_page_without_book", "null_country", "empty_user", "page_read_without_page"]
    stack = ", ".join(f"'{i}', `{i}`" for i in kinds)
    parts = [in_row.selectExpr(f"stack({len(kinds)}, {stack}) AS (issue, rows)")]

    registered = log.where(F.col("user_id") != "")
    for issue, rows, key, known in [
        ("unknown_book", log, "book_id", book.select(F.col("uuid").alias("_known"))),
        ("unknown_country", log, "country", countries.select(D.trimmed("code").alias("_known"))),
        ("unknown_user", registered, "user_id", app_user.select(F.col("id").alias("_known"))),
    ]:
        counted = _unknown_key_rows(rows.select(key), key, known)
        parts.append(counted.select(F.lit(issue).alias("issue"), "rows"))

    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select("issue", F.col("rows").cast("long"))


def row_hash(columns: list[str], seed: int) -> Column:
    """A 64-bit hash of a row; rows with nulls in different columns differ in it too."""
    # Null columns leave a hash as it is, so where the nulls are is hashed as well.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return F.xxhash64(F.lit(seed), nulls, *columns)


def duplicate_request_ids(log: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with the number of copies and whether all are equal.

    Copies are compared by two 64-bit hashes of their rows, so one aggregation finds both, and
    no row moves between machines with its texts.
    """
    hashes = log.select("id", row_hash(log.columns, 1).alias("_one"), row_hash(log.columns, 2).alias("_two"))
    per_id = hashes.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), *(f(c).alias(f"{c}_{f.__name__}") for c in ("_one", "_two") for f in (F.min, F.max)))
    return per_id.where("copies > 1").select("id", "copies", F.expr("_one_min = _one_max AND _two_min = _two_max").alias("identical"))


def latest_user_version(app_user: DataFrame) -> DataFrame:
    """One row per user id: the version with the latest ``updatedat`` (NULL is oldest)."""
    cols = app_user.columns
    newest = F.max_by(F.struct(*cols), F.struct(F.col("updatedat").isNotNull(), F.col("updatedat")))
    return app_user.groupBy("id").agg(newest.alias("_v")).select("_v.*")


LOG_QUALITY_REPORT_SQL = """
WITH l AS (SELECT * FROM request_log),
bk AS (SELECT DISTINCT uuid FROM book), uk AS (SELECT DISTINCT id FROM app_user),
ck AS (SELECT DISTINCT rtrim(code) AS code FROM countries),
x AS (
  SELECT l.*, bk.uuid IS NOT NULL AS book_known, uk.id IS NOT NULL AS user_known, ck.code IS NOT NULL AS country_known
  FROM l LEFT JOIN bk ON l.book_id = bk.uuid LEFT JOIN uk ON l.user_id = uk.id LEFT JOIN ck ON l.country = ck.code
), c AS (
  SELECT
    COUNT(*) - COUNT(DISTINCT id) AS repeated_row,
    COUNT(CASE WHEN (starts_with(url, '/Book/Read/') OR starts_with(url, '/Book/Details/')) AND book_id IS NULL THEN 1 END) AS book_page_without_book,
    COUNT(CASE WHEN book_id IS NOT NULL AND NOT book_known THEN 1 END) AS unknown_book,
    COUNT(CASE WHEN country IS NULL THEN 1 END) AS null_country,
    COUNT(CASE WHEN country IS NOT NULL AND NOT country_known THEN 1 END) AS unknown_country,
    COUNT(CASE WHEN user_id = '' THEN 1 END) AS empty_user,
    COUNT(CASE WHEN user_id <> '' AND NOT user_known THEN 1 END) AS unknown_user,
    COUNT(CASE WHEN url LIKE '/Book/Read/%page%' AND (CASE WHEN regexp_full_match(regexp_extract(url, '^[^?]*\\?(?:[^&]*&)*?page(?:=([^&]*))?(?:&|$)', 1), '[0-9]+') THEN TRY_CAST(regexp_extract(url, '^[^?]*\\?(?:[^&]*&)*?page(?:=([^&]*))?(?:&|$)', 1) AS INTEGER) END) IS NULL THEN 1 END) AS page_read_without_page
  FROM x
)
SELECT issue, CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR issue IN (repeated_row, book_page_without_book, unknown_book, null_country, unknown_country,
                            empty_user, unknown_user, page_read_without_page))
"""

DUPLICATE_REQUEST_IDS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM request_log GROUP BY ALL)
SELECT id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) = 1 AS identical FROM v GROUP BY id HAVING SUM(n) >= 2
"""


def reconcile_day_counts(source: dict[str, DataFrame], warehouse: dict[str, DataFrame], first_day, last_day) -> DataFrame:
    """Source and warehouse rows per (table, day) over [first_day, last_day], and the difference.

    The guarded daily load skips a day that is already present, so rows that reach the
    source after their day was loaded never arrive; ``missing_rows`` shows where.
    Both sides are reduced to one count per day before they meet.
    """
    from folio import schemas
    from folio.sources.archive import as_day

    first, last = as_day(first_day), as_day(last_day)
    parts = []
    for table in ("book", "app_user", "request_log"):
        t = schemas.TIME_COLUMN[table]

        def per_day(df: DataFrame, col: str) -> DataFrame:
            d = F.to_date(F.col(t))
            return (df.where(d.between(F.lit(first), F.lit(last)))
                      .groupBy(d.alias("day")).agg(F.count(F.lit(1)).alias(col)))

        days = (source[table].sparkSession.range(1)
                .select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")))
        rows = (days.join(per_day(source[table], "source_rows"), "day", "left")
                    .join(per_day(warehouse[table], "warehouse_rows"), "day", "left")
                    .select(F.lit(table).alias("table_name"), "day",
                            F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"),
                            F.coalesce("warehouse_rows", F.lit(0)).cast("long").alias("warehouse_rows")))
        parts.append(rows)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("missing_rows", F.col("source_rows") - F.col("warehouse_rows"))


def crawler_clients(log: DataFrame, factor: float = 10.0, accuracy: int = 10_000) -> DataFrame:
    """Clients whose page reads or breadth of books is far above the typical client.

    Per client: page reads and distinct books read. The typical client is the median over
    all reading clients and the spread the median absolute deviation (MAD); both come
    from ``percentile_approx`` sketches merged across tasks, so no list of clients meets
    in one task, and only the four numbers reach the Spark driver. A client is listed
    when either score ``(count - median) / max(MAD, 1)`` exceeds `factor`. Median and MAD
    are hardly moved by the crawlers themselves, which a mean and standard deviation are.

    The distinct book count is grouped by (client, book) first, so a client holding a
    large share of the log is spread over all tasks.
    """
    reads = log.where(W.is_page_read()).select("client_id", "book_id")
    per_client = materialised(reads.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("page_reads"),
        F.count_distinct("book_id").alias("books_read")))
    measures = ["page_reads", "books_read"]
    median = per_client.agg(*[F.percentile_approx(m, 0.5, accuracy).alias(m) for m in measures]).first()
    if median is None or median["page_reads"] is None:
        return per_client.where(F.lit(False)).select(
            "client_id", *measures, *[F.lit(0.0).alias(f"{m}_score") for m in measures])
    mad = per_client.agg(*[
        F.percentile_approx(F.abs(F.col(m) - F.lit(median[m])), 0.5, accuracy).alias(m)
        for m in measures]).first()
    scores = [((F.col(m) - F.lit(median[m])) / F.lit(float(max(mad[m], 1)))).alias(f"{m}_score")
              for m in measures]
    scored = per_client.select("client_id", *measures, *scores)
    return scored.where((F.col("page_reads_score") > factor) | (F.col("books_read_score") > factor))
