"""Ordered per-key sequences (a client's page reads in time order) without hot-key tasks.

A plain window ``partitionBy(client_id).orderBy(created_at)`` sends every row of a client
to one task, and the log has crawler-like clients with a large share of all rows. Here
the window runs per (key, time bucket) instead; one small row per bucket carries the
bucket's first and last row, and a window over those bucket rows (a key has at most one
per hour of the log's span) stitches the edges. The result is exactly the per-key lag and
lead, but no task sees more than one bucket of one key.

Buckets are hours. An hour of one key holding more than `max_bucket_rows` rows is cut
into minutes: the hot (key, hour) pairs are found by one grouped count, pre-aggregated on
the map side, and only their rows get the finer bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_seq_bucket"

# Most rows of one key in one bucket before the bucket is cut into minutes.
MAX_BUCKET_ROWS = 2_000_000


def hot_buckets(rows: DataFrame, keys: Sequence[str], time_col: str = "created_at", unit: str = "hour",
                max_bucket_rows: int = MAX_BUCKET_ROWS) -> DataFrame:
    """The (key, `unit` bucket) pairs of `rows` holding more than `max_bucket_rows` rows.

    A grouped count that combines on the map side. It can run on the raw rows before any
    de-duplication: copies only make a bucket look a little hotter.
    """
    return (rows.groupBy(*keys, F.date_trunc(unit, F.col(time_col)).alias(BUCKET))
                .agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > max_bucket_rows)
                .select(*keys, BUCKET))


def bucketed(df: DataFrame, keys: Sequence[str], time_col: str, unit: str = "hour",
             max_bucket_rows: int | None = MAX_BUCKET_ROWS, hot: DataFrame | None = None) -> DataFrame:
    """Add the time bucket column ``BUCKET``: `unit` buckets, hot ones cut into minutes.

    `hot` lists the hot (key, bucket) pairs (see `hot_buckets`); without it they are found
    from `df` itself, unless `max_bucket_rows` is None.
    """
    coarse = F.date_trunc(unit, F.col(time_col))
    if hot is None and not max_bucket_rows:
        return df.withColumn(BUCKET, coarse)
    df = df.withColumn(BUCKET, coarse)
    if hot is None:
        hot = hot_buckets(df, keys, time_col, unit, max_bucket_rows)
    hot = hot.select(*keys, BUCKET, F.lit(True).alias("_hot"))
    # Each hot pair holds more than `max_bucket_rows` rows, so there are at most
    # rows / max_bucket_rows of them (500,000 for 10^12 rows): small enough to broadcast,
    # which keeps the rows from being shuffled once more just to attach the flag.
    df = df.join(F.broadcast(hot), [*keys, BUCKET], "left")
    fine = F.when(F.col("_hot"), F.date_trunc("minute", F.col(time_col))).otherwise(F.col(BUCKET))
    return df.withColumn(BUCKET, fine).drop("_hot")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str],
    time_col: str = "created_at",
    tiebreak: str = "id",
    unit: str = "hour",
    prev: bool = True,
    nxt: bool = True,
    max_bucket_rows: int | None = MAX_BUCKET_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add struct columns ``prev`` and ``next``: the neighbouring rows of the same `keys`.

    Rows are ordered by (`time_col`, `tiebreak`); each struct holds the `carry` columns
    of the neighbour and is NULL at either end of the key's sequence. Key columns must
    not be NULL. `unit` is the time bucket (``date_trunc`` unit) that bounds the work of
    one task.
    """
    keys = list(keys)
    rec = F.struct(*[F.col(c) for c in carry])
    order = F.struct(F.col(time_col), F.col(tiebreak))
    b = bucketed(df, keys, time_col, unit, max_bucket_rows, hot).withColumn("_rec", rec)
    w = Window.partitionBy(*keys, BUCKET).orderBy(time_col, tiebreak)
    if prev:
        b = b.withColumn("_prev_in", F.lag("_rec").over(w))
    if nxt:
        b = b.withColumn("_next_in", F.lead("_rec").over(w))

    aggs = []
    if list(carry) == [time_col]:
        # Only the time is carried: the first and last rows hold the bucket's min and max.
        edge_first = F.struct(F.min(time_col).alias(time_col))
        edge_last = F.struct(F.max(time_col).alias(time_col))
    else:
        edge_first, edge_last = F.min_by("_rec", order), F.max_by("_rec", order)
    if prev:
        aggs.append(edge_last.alias("_last"))
    if nxt:
        aggs.append(edge_first.alias("_first"))
    edges = b.groupBy(*keys, BUCKET).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    cols = [*keys, BUCKET]
    if prev:
        cols.append(F.lag("_last").over(wk).alias("_prev_edge"))
    if nxt:
        cols.append(F.lead("_first").over(wk).alias("_next_edge"))
    edges = edges.select(*cols)

    out = b.join(edges, [*keys, BUCKET], "inner")
    if prev:
        out = out.withColumn("prev", F.coalesce("_prev_in", "_prev_edge"))
    if nxt:
        out = out.withColumn("next", F.coalesce("_next_in", "_next_edge"))
    return out.drop("_rec", "_prev_in", "_next_in", "_prev_edge", "_next_edge", BUCKET)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    split_col: str | None = None,
    splits: int = 32,
) -> DataFrame:
    """Keep the first `k` rows of each group by `order` and number them from 1.

    With `split_col`, a group is first cut into `splits` parts by a hash of that column
    and each part keeps its own top `k`; the exact top `k` of the group is among those
    survivors, so a group with very many rows never sorts in one task. `order` must be
    a total order within a group for the ranks to be deterministic.
    """
    group = list(group)
    if split_col is not None:
        part = F.pmod(F.xxhash64(F.col(split_col)), F.lit(splits))
        w1 = Window.partitionBy(*group, part).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ranked_limit(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of `df` by `order`, numbered from 1 in column `rank_col`.

    The limit runs first (a top-k per partition, then a merge of at most `k` rows per
    partition), so the numbering window only ever sees `k` rows.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))


def session_numbers(
    df: DataFrame,
    keys: Sequence[str],
    gap_us: int,
    out: str = "session_no",
    time_col: str = "created_at",
    tiebreak: str = "id",
    unit: str = "hour",
    max_bucket_rows: int | None = MAX_BUCKET_ROWS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add `out`: the key's session number (from 1), a new session starting after a pause
    of more than `gap_us` microseconds.

    One window per (key, bucket) gives each row its pause since the previous row of the
    bucket and the running number of breaks inside the bucket. One summary row per
    bucket (first and last time, breaks inside) is then stitched along the key: whether
    the bucket's first row starts a session, and how many sessions began in earlier
    buckets. A single join hands that offset back to the rows.
    """
    keys = list(keys)
    b = bucketed(df, keys, time_col, unit, max_bucket_rows, hot)
    w = Window.partitionBy(*keys, BUCKET).orderBy(time_col, tiebreak)
    prev_t = F.lag(time_col).over(w)
    b = b.withColumn("_brk", F.coalesce(
        (F.timestamp_diff("MICROSECOND", prev_t, F.col(time_col)) > gap_us).cast("long"), F.lit(0)))
    b = b.withColumn("_run", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = b.groupBy(*keys, BUCKET).agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last"), F.sum("_brk").alias("_n"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    prev_last = F.lag("_last").over(wk)
    per_bucket = per_bucket.withColumn(
        "_starts", F.when(prev_last.isNull(), 1)
                    .when(F.timestamp_diff("MICROSECOND", prev_last, F.col("_first")) > gap_us, 1)
                    .otherwise(0).cast("long"))
    before = F.coalesce(F.sum(F.col("_starts") + F.col("_n")).over(
        wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per_bucket = per_bucket.select(*keys, BUCKET, (before + F.col("_starts")).alias("_base"))
    return (b.join(per_bucket, [*keys, BUCKET], "inner")
             .withColumn(out, F.col("_base") + F.col("_run"))
             .drop("_brk", "_run", "_base", BUCKET))
