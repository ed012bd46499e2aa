"""Cutting documents into shards of nearly equal bytes by a histogram sort.

Each document gets a numeric key from hashes of its text and id, so equal texts lie next to
each other. The boundaries between shards are found by counting exact bytes below candidate
boundaries over all documents: first at 4,096 evenly spaced keys, then at 4,096 finer ones
inside each gap that holds a boundary, until every boundary is close enough to its target
(Solomonik and Kalé, "Highly Scalable Parallel Sorting"). Only then do documents move, once.

Counting reads a narrow table of keys and sizes. The driver sees at most 4,096 counts for
each shard and round, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.llm.texts import unused_names
from folio.staging import staged

#: Bits of a key: 38 from the text, then 24 from the id, which only split a large group of equal texts.
TEXT_BITS, ID_BITS = 38, 24
ROUND_BITS = 12


def _key(doc_id: str, text: str) -> Column:
    top = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 64 - TEXT_BITS), ID_BITS)
    return top + F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.lit(1)), 64 - ID_BITS)


def find_splitters(sizes: DataFrame, n_shards: int, tolerance: float) -> list[int]:
    """Ascending keys that begin shards 1, 2, ...; `sizes` has the columns _key and _size.

    A boundary is accepted once the bytes below it are within `tolerance` of a shard's size
    from an even split, or when no documents with different keys remain around it.
    """
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    found: dict[int, int] = {}
    gaps = {0: (0, [(i, total * i / n_shards) for i in range(1, n_shards)])}  # by prefix: bytes below it, its targets
    bits = TEXT_BITS + ID_BITS
    while gaps:
        wide, bits = bits, max(bits - ROUND_BITS, 0)
        inside = F.shiftright("_key", wide).isin(list(gaps)) if wide < TEXT_BITS + ID_BITS else F.lit(True)
        counted = (sizes.where(inside).groupBy(F.shiftright("_key", bits).alias("_p"))
                        .agg(F.sum("_size").alias("_bytes"), F.min("_key").alias("_a"), F.max("_key").alias("_b"))
                        .orderBy("_p").collect())
        finer: dict[int, tuple[int, list]] = {}
        for prefix, (below, targets) in gaps.items():
            cells = [c for c in counted if c._p >> (wide - bits) == prefix]
            for cell in cells:
                above = below + cell._bytes
                for i, target in [t for t in targets if below <= t[1] < above or cell is cells[-1] and t[1] >= above]:
                    edge, off = min(((cell._p << bits, abs(target - below)), ((cell._p + 1) << bits, abs(above - target))),
                                    key=lambda x: x[1])
                    if off <= tolerance * total / n_shards or cell._a == cell._b or bits == 0:
                        found[i] = edge
                    else:
                        finer.setdefault(cell._p, (below, []))[1].append((i, target))
                below = above
            for i, _ in [] if cells else targets:
                found[i] = 0
        gaps = finer
    return [found[i] for i in sorted(found)]


def shard_by_bytes(docs: DataFrame, n_shards: int = 8, doc_id: str = "doc_id", text: str = "text",
                   tolerance: float = 0.01, part_bytes: int = 32_000_000) -> DataFrame:
    """`docs` with size (UTF-8 bytes of the text plus 1), shard, and slot, gapless from 0 within the shard.

    Shards differ in size by about `tolerance`, or by one document where documents are large
    beside a shard. Equal texts share a shard unless that would upset the balance. Null texts
    count as empty. A shard's documents are numbered in parts of about `part_bytes`, so no
    task holds a whole shard. Rows equal in id and text are interchangeable in their slots. Other
    columns stay, whatever their names; those named size, shard or slot are replaced.
    """
    key, part, rank, before = unused_names(docs, "key", "part", "rank", "before")
    keyed = docs.withColumn(key, _key(doc_id, text)).withColumn("size", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long"))
    sizes = staged(keyed.select(F.col(key).alias("_key"), F.col("size").alias("_size")), "sizes")
    splitters = find_splitters(sizes, n_shards, tolerance)
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    parts = int(total // (n_shards * part_bytes)) + 1
    edges = F.array(*[F.lit(x).cast("long") for x in splitters]) if splitters else F.expr("array(bigint(null))")

    def placed(rows: DataFrame, by: str) -> DataFrame:
        return rows.withColumns({"shard": F.size(F.filter(edges, lambda x: x <= F.col(by))), part: F.pmod(F.xxhash64(by), F.lit(parts))})

    counts = placed(sizes, "_key").groupBy("shard", part).agg(F.count(F.lit(1)).alias("_n"))
    ahead = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.select("shard", part, F.coalesce(F.sum("_n").over(ahead), F.lit(0)).alias(before))
    order = Window.partitionBy("shard", part).orderBy(key)
    return (placed(keyed, key).withColumn(rank, F.row_number().over(order) - 1)
                 .join(sums, ["shard", part])
                 .withColumn("slot", (F.col(before) + F.col(rank)).cast("long"))
                 .drop(key, part, rank, before))
