"""Joining documents whose sets of five-word shingles are nearly the same.

MinHash signatures are cut into bands; documents that agree on any band meet in a bucket, and
their Jaccard similarity is then computed on the full shingle sets. A bucket's documents are
first compared with one of them, its hub: the one with the most companions over all buckets,
which in a group of edited copies is the original. That links nearly every copy of a group of n
by n comparisons instead of n * n / 2. Documents of a bucket that are still in different groups
are then compared with each other, unless their shingle bitmaps differ in more places than the
sets of two similar documents can (Sandes, Teodoro and Melo, "Bitmap Filter"). So no link
between two groups is lost, and hardly a pair is compared in vain.

Within a class, all texts are then compared with each other to count the links of each. Their
common shingles are a product of matrices, so even a large class takes little time, and its
result is a row for each text, not for each pair.

Documents with the same words are one text from the start, however many there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folio.functions.components import connected_components
from folio.llm.texts import per_text, unused_names
from folio.staging import staged

SHINGLE = 5
#: 64-bit words of a shingle bitmap. A bit says whether an odd number of shingles hash to it.
BITMAP = 16
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A bucket, or the comparisons with one hub, are split among tasks for each so many members.
BLOCK = 10_000
#: Most texts of a class, about, that a task compares with as many others at once.
COMPARED = 1_500
#: Shingles whose texts are held as one matrix.
COLUMNS = 4096


def choose_bands(threshold: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """(bands, rows): the longest bands that find a pair at `threshold` with probability `recall`.

    A pair of similarity s agrees on a band of r rows with probability s ** r, so longer bands
    let fewer dissimilar pairs meet but take more of them, up to `most_hashes` in all.
    """
    best = (most_hashes, 1)
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    return best


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Hashes of the distinct shingles: runs of `size` lower-cased words, or all words of a shorter text."""
    words = (text or "").lower().split()
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))
    rolling = hashed[:len(hashed) - min(size, len(words)) + 1] if words else hashed
    for i in range(1, min(size, len(words))):
        rolling = rolling * BASE + hashed[i:i + len(rolling)]
    return np.unique(rolling)


class Signer:
    """What is kept of a text: a digest of its words, its number of shingles, their bitmap, and its bands' hashes."""

    FIELDS = "words binary, size int, bits array<bigint>, bands array<bigint>"

    def __init__(self, bands: int, rows: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.factor = rng.integers(0, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.term = rng.integers(0, 2**63, bands * rows, np.uint64)
        self.mix = rng.integers(0, 2**63, rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.shape = (bands, rows)

    def __call__(self, text: str | None) -> tuple:
        grams = shingles(text)
        if not len(grams):
            return None, 0, None, None
        least = np.full(len(self.factor), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(grams), 4096):
            block = grams[at:at + 4096]
            hashed = np.multiply.outer(self.factor, block ^ (block >> np.uint64(29))) + self.term[:, None]
            np.minimum(least, hashed.min(axis=1), out=least)
        least = (least ^ (least >> np.uint64(32))).reshape(self.shape)
        bands = (least * self.mix).sum(axis=1, dtype=np.uint64)
        words = " ".join((text or "").lower().split())
        odd = np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=64 * BITMAP) % 2
        return (xxhash.xxh3_128_digest(words), len(grams), np.packbits(odd.astype(np.uint8)).view(np.int64).tolist(),
                bands.view(np.int64).tolist())


def similarity(a: str | None, b: str | None) -> tuple[float]:
    """Jaccard similarity of two texts' full shingle sets."""
    x, y = shingles(a), shingles(b)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return (both / max(len(x) + len(y) - both, 1),)


def _may_be_similar(x: str, y: str, threshold: float) -> Column:
    """False only where the shingle sets of `x` and `y` differ in too many members for the threshold.

    A similarity of t or more means that at most (1 - t) / (1 + t) of both sets' members are in
    one set only, and each of those changes at most one bit.
    """
    differing = sum(F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(BITMAP))
    return differing <= (F.col(f"{x}.size") + F.col(f"{y}.size")) * ((1 - threshold) / (1 + threshold)) + 1e-6


def _met(one: DataFrame, other: DataFrame, differing: Column, threshold: float) -> DataFrame:
    """Pairs of `one` as x and `other` as y in the same bucket; each row of y goes to every block of a large bucket."""
    blocks = F.col("n_members") / BLOCK
    x = one.withColumn("block", F.pmod(F.xxhash64("words"), F.floor(blocks) + 1))
    y = other.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(blocks))))
    return x.alias("x").join(y.alias("y"), ["bucket", "block"]).where(differing & _may_be_similar("x", "y", threshold))


def _similar(met: DataFrame, texts: DataFrame, loads: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) for the pairs that met as x and y and whose similarity reaches the threshold.

    `loads` has the number of `blocks` for each `words` of y, so that a text that meets very
    many others is compared with them in several tasks.
    """
    pairs = met.select(F.col("x.words").alias("a"), F.col("y.words").alias("b"),
                       F.pmod(F.xxhash64("x.words"), F.col("y.blocks")).alias("block")).distinct()
    first = texts.select(F.col("words").alias("a"), F.col("text").alias("_a"))
    second = texts.join(loads, "words").select(F.col("words").alias("b"), F.col("text").alias("_b"),
                                               F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    both = pairs.join(first, "a").join(second, ["b", "block"])
    compared = both.select("a", "b", per_text(similarity, "sim double")("_a", "_b")["sim"].alias("sim"))
    return compared.where(F.col("sim") >= threshold).select("a", "b")


def _components(buckets: DataFrame, sketches: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """(words, component): texts connected by a similarity of `threshold` within a bucket are in one component.

    `buckets` has the columns bucket, words and n_members, which is the bucket's number of texts.
    """
    company = buckets.groupBy("words").agg(F.sum("n_members").alias("company"))
    members = staged(buckets.join(company.join(sketches, "words"), "words"), "members")
    hubs = members.groupBy("bucket", "n_members").agg(F.max(F.struct("company", "words", "size", "bits")).alias("_hub"))
    hubs = staged(hubs.select("bucket", "n_members", "_hub.*"), "hubs")
    loads = hubs.groupBy("words").agg((F.floor(F.sum("n_members") / BLOCK) + 1).alias("blocks"))
    met = _met(members, hubs.join(loads, "words"), F.col("x.words") != F.col("y.words"), threshold)
    links = staged(_similar(met, texts, loads, threshold), "links")

    groups = staged(connected_components(links), "groups")
    placed = members.join(groups, F.col("words") == F.col("node"), "left").withColumn("group", F.coalesce("component", "words"))
    at_hub = hubs.select("bucket", "words").join(groups, F.col("words") == F.col("node"), "left").select(
        "bucket", F.coalesce("component", "words").alias("main"))
    placed = staged(placed.join(at_hub, "bucket").select("bucket", "n_members", "words", "size", "bits", "group", "main"), "placed")
    strays = placed.where(F.col("group") != F.col("main"))
    loads = strays.groupBy("words").agg((F.floor(F.sum("n_members") / BLOCK) + 1).alias("blocks"))
    once = (F.col("x.group") == F.col("x.main")) | (F.col("x.words") < F.col("y.words"))  # two strays meet both ways
    met = _met(placed, strays.join(loads, "words"), once & (F.col("x.group") != F.col("y.group")), threshold)
    between = staged(_similar(met, texts, loads, threshold), "links")

    # Whole groups are joined by the links between them, so the second search has few nodes.
    group = placed.select("words", "group").distinct()
    ends = between.select("a", "b").join(group.toDF("a", "_a"), "a").join(group.toDF("b", "_b"), "b")
    joined = connected_components(ends.select(F.col("_a").alias("a"), F.col("_b").alias("b")))
    return group.join(joined, F.col("group") == F.col("node"), "left").select("words", F.coalesce("component", "group").alias("component"))


def similarities(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Jaccard similarity of each shingle set in `one` with each in `other`."""
    sizes = np.array([len(x) for x in (*one, *other)])
    _, column, n = np.unique(np.concatenate([*one, *other]), return_inverse=True, return_counts=True)
    shared = n[column] > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[shared], (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(one), len(other)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sizes), column[part][-1] - start + 1), np.float32)
        has[row[part], column[part] - start] = 1
        both += has[:len(one)] @ has[len(one):].T
    return both / (sizes[:len(one), None] + sizes[None, len(one):] - both)


def _links(texts: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """(words, n_links, _partner) for `texts` (words, id, text) that aren't alone in their component.

    n_links counts the texts with a similarity of `threshold` or more; _partner has the
    similarity and the id of the most similar one. A component is cut into blocks, and each
    task compares two of them.
    """
    def compare(pair: pa.Table) -> pa.Table:
        grams, at = [shingles(x.as_py()) for x in pair["text"]], pair["block"].to_numpy()
        x, y = np.flatnonzero(at == at.min()), np.flatnonzero(at == at.max())
        within = pair["first"][0] == pair["second"][0]
        if not within and at.min() == at.max():  # the other block is empty
            return schema.empty_table()
        found, ids = similarities([grams[i] for i in x], [grams[i] for i in y]), pair["id"].combine_chunks()
        if within:
            np.fill_diagonal(found, -1)
        results = []
        for rows, others, similar in [(x, y, found)] if within else [(x, y, found), (y, x, found.T)]:
            best = similar.argmax(axis=1)
            results.append(pa.Table.from_arrays([pair["words"].take(rows), pa.array((similar >= threshold).sum(axis=1)), ids.take(others[best]),
                                                 pa.array(similar[np.arange(len(rows)), best])], schema=schema))
        return pa.concat_tables(results)

    fields = StructType.fromDDL("words binary, n_links long").add("id", texts.schema["id"].dataType).add("similarity", "double")
    schema = to_arrow_schema(fields)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / COMPARED)
    placed = components.join(sizes, "component").select("component", "words", F.pmod(F.xxhash64("words"), blocks).alias("block"),
                                                        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_with"))
    pairs = placed.join(texts, "words").select("component", F.least("block", "_with").alias("first"), F.greatest("block", "_with").alias("second"),
                                               "block", "words", "id", "text")
    found = pairs.groupBy("component", "first", "second").applyInArrow(compare, fields)
    similar = F.when(F.col("similarity") >= threshold, F.struct("similarity", "id"))
    return found.groupBy("words").agg(F.sum("n_links").alias("n_links"), F.max(similar).alias("_partner"))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, most_hashes: int = 144,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document: doc_id, text_hash, class_id, n_copies, n_links, linked_id, similarity, kept.

    A class is all documents connected by links of similarity `threshold` or more; class_id
    is its smallest id, and `kept` marks that document. n_copies counts the other documents
    with the same words, and n_links the texts with different words whose similarity reaches the
    threshold, each once however many copies it has. linked_id is a document with the most similar
    of these texts, and similarity is theirs; both are null where there is none. Words are split
    at white space and lower-cased; texts of under five words are compared by all their words.

    text_hash, Spark's xxhash64 of the text, tells documents with equal ids apart; rows equal
    in both are one document. Documents without words (null or empty texts) match nothing:
    they are classes of their own, and kept. Null ids take part like others.
    """
    found, texts, components = _classes(docs, threshold, recall, most_hashes, doc_id, text)
    found = found.join(_links(texts, components, threshold), "words", "left")
    return found.select("doc_id", "text_hash", "class_id", "n_copies", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.col("_partner.id").alias("linked_id"), F.col("_partner.similarity").alias("similarity"), "kept")


def _classes(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999, most_hashes: int = 144,
             doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Documents with their `words` and class, the texts (words, id, text) that share a band with others, and their components."""
    signer = Signer(*choose_bands(threshold, recall, most_hashes))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    signature = per_text(signer, Signer.FIELDS)
    signed = staged(source.select("doc_id", "text_hash", signature("text").alias("_s"))
                          .select("doc_id", "text_hash", "_s.*"), "signatures")
    documents = signed.select("doc_id", "text_hash", "words").distinct()

    # Bands that at least two different texts share, and those texts.
    members = (signed.where(F.col("words").isNotNull()).groupBy("words").agg(F.first("bands").alias("bands"))
                     .select("words", F.posexplode("bands")).select(F.xxhash64("pos", "col").alias("bucket"), "words"))
    shared = members.groupBy("bucket").agg(F.min("words").alias("_a"), F.max("words").alias("_b"),
                                          F.count(F.lit(1)).alias("n_members")).where("_a < _b")
    buckets = staged(members.join(shared.select("bucket", "n_members"), "bucket"), "buckets")
    one = (documents.join(buckets.select("words").distinct(), "words")
                    .groupBy("words").agg(F.min(F.struct("doc_id", "text_hash")).alias("_d"), F.min("doc_id").alias("id")))
    same = F.col("doc_id").eqNullSafe(F.col("_d.doc_id")) & (F.col("text_hash") == F.col("_d.text_hash"))
    texts = staged(source.join(one, same).select("words", "id", "text").dropDuplicates(["words"]), "texts")
    sketches = signed.join(one.select("words"), "words").select("words", "size", "bits").dropDuplicates(["words"])
    components = staged(_components(buckets, sketches, texts, threshold), "components")

    copies = documents.groupBy("words").agg((F.count(F.lit(1)) - 1).alias("n_copies"), F.min(F.struct("doc_id", "text_hash")).alias("_first"),
                                            F.min("doc_id").alias("_id")).where(F.col("words").isNotNull())
    per_words = copies.join(components, "words", "left").withColumn("component", F.coalesce("component", "words"))
    classes = per_words.groupBy("component").agg(F.min("_id").alias("class_id"), F.min("_first").alias("_first"))
    found = documents.join(per_words.drop("_first", "_id").join(classes, "component"), "words", "left")
    first = F.struct("doc_id", "text_hash").eqNullSafe(F.col("_first"))
    found = found.select("words", "doc_id", "text_hash", F.when(F.col("words").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                         F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"), (first | F.col("words").isNull()).alias("kept"))
    return found, texts, components


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """`docs` with one document of each class, the one with the smallest id; see `near_duplicate_classes`."""
    kept_id, kept_hash, text_hash = unused_names(docs, "kept_id", "kept_hash", "text_hash")
    kept = _classes(docs, doc_id=doc_id, text=text, **options)[0].where("kept").select(
        F.col("doc_id").alias(kept_id), F.col("text_hash").alias(kept_hash))
    keyed = docs.withColumn(text_hash, F.xxhash64(text))
    return (keyed.join(kept, F.col(doc_id).eqNullSafe(F.col(kept_id)) & (F.col(text_hash) == F.col(kept_hash)), "left_semi")
                 .dropDuplicates([doc_id, text_hash]).drop(text_hash))
