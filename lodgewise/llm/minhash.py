"""Near-duplicate documents by circulant MinHash, banding and exact confirmation.

A document is the set of its word shingles.  One permutation scatters the
shingles over the circle of 32-bit numbers; a second one, shifted by one place
more for each coordinate, gives all coordinates of the signature.  Documents
that agree in a whole band of coordinates are compared on their full sets.

Equal sets are first reduced to one representative.  In each bucket all
members are compared with the smallest one.  Members of one component need no
further comparison, so a large group of copies costs one comparison each.  While
many pairs share a bucket and are in different components, another member takes
the smallest one's place.  Of the pairs that are then left, those whose
signatures allow the likeness are compared on their sets.

With 40 bands of five coordinates a pair at the limit of 0.8 is missed with a
probability of 1 in 8 million, and closer pairs are practically never missed.

A null or empty text has an empty set and is linked with nothing; with fewer
words than a shingle, all words form one.  Rows without an id are kept and have
no component.  Rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs, window_hashes, word_hashes
from lodgewise.llm.components import connected_components
from lodgewise.llm.store import materialise
from lodgewise.sources.tables import read_table

BANDS, ROWS = 40, 5
ELEMENTS_AT_ONCE = 1 << 16
# Four bits of 192 coordinates tell how alike two sets can be.  At a likeness of 0.8
# they differ in 77 bits on average, with a standard deviation below 13.
SKETCH, SKETCH_BITS, MOST_DIFFERENT = 12, 4, 155


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one text after the other, and each set's size."""
    words, counts = word_hashes(texts)
    doc = np.repeat(np.arange(len(counts)), counts)
    found = window_hashes(words, length)
    inside = doc[:len(found)] == doc[length - 1:]
    short = np.flatnonzero((counts > 0) & (counts < length))
    ends = np.cumsum(counts)
    whole = [window_hashes(words[ends[i] - counts[i]:ends[i]], int(counts[i]))[0] ^ np.uint64(counts[i]) for i in short]
    of = np.concatenate([doc[:len(found)][inside], short])
    hashes = np.concatenate([found[inside], np.array(whole, np.uint64)])
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(of[new], minlength=len(counts))


def _permute(x: np.ndarray, spare: np.ndarray) -> None:
    """A permutation of the 32-bit numbers, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)


def circulant_signatures(hashes: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """``length`` MinHash coordinates for each of the non-empty sets that lie one after the other."""
    out = np.empty((len(sizes), length), np.uint32)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        begin = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + ELEMENTS_AT_ONCE, "right")))
        scattered = (hashes[begin:ends[last - 1]] ^ hashes[begin:ends[last - 1]] >> np.uint64(32)).astype(np.uint32)
        starts = ends[first:last] - sizes[first:last] - begin
        x, spare = np.empty_like(scattered), np.empty_like(scattered)
        _permute(scattered, spare)
        for k in range(length):
            np.add(scattered, np.uint32(k), out=x)
            _permute(x, spare)
            out[first:last, k] = np.minimum.reduceat(x, starts)
        first = last
    return out


def _sign(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_runs(batches):
        hashes, sizes = shingle_sets(texts, shingle)
        full = np.flatnonzero(sizes)
        bands: list = [None] * len(sizes)
        digests: list = [None] * len(sizes)
        sketches: list = [None] * len(sizes)
        if len(full):
            signature = circulant_signatures(hashes, sizes[full], BANDS * ROWS)
            nibbles = signature[:, :SKETCH * 16].reshape(len(full), SKETCH, 16).astype(np.uint64) & np.uint64(15)
            sketch = np.bitwise_or.reduce(nibbles << np.arange(0, 64, SKETCH_BITS, dtype=np.uint64), axis=2).view(np.int64)
            signature = signature.reshape(len(full), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS))
            for r in range(ROWS):
                keys = (keys ^ signature[:, :, r]) * np.uint64(0x9E3779B97F4A7C15)
                keys = keys ^ keys >> np.uint64(31)
            starts = np.cumsum(sizes[full]) - sizes[full]
            # Two independent sums over a set of well-mixed numbers tell sets apart.
            sums = [np.add.reduceat(hashes * np.uint64(a) ^ hashes >> np.uint64(b), starts) for a, b in ((1, 23), (0xD6E8FEB86659FD93, 29))]
            for i, key, bits, x, y in zip(full.tolist(), keys.view(np.int64), sketch, *sums):
                bands[i], sketches[i], digests[i] = key, bits, int(x).to_bytes(8, "big") + int(y).to_bytes(8, "big")
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                          pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                                          pa.array(sketches, pa.list_(pa.int64()))],
                                         ["doc_id", "n_shingles", "digest", "bands", "sketch"])


def _alike(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of pairs with both texts, those whose full sets are alike enough."""
    for batch in batches:
        a, b = (batch.column(i).cast(pa.large_string()) for i in (2, 3))
        step = 500
        kept = []
        for at in range(0, len(a), step):
            (ha, na), (hb, nb) = (shingle_sets(x.slice(at, step), shingle) for x in (a, b))
            of = np.concatenate([np.repeat(np.arange(len(n)), n) for n in (na, nb)])
            h = np.concatenate([ha, hb])
            order = np.lexsort((h, of))
            of, h = of[order], h[order]
            shared = np.bincount(of[1:][(of[1:] == of[:-1]) & (h[1:] == h[:-1])], minlength=len(na))
            kept.append(100 * shared >= percent * (na + nb - shared))
        if kept:
            yield batch.select([0, 1]).filter(pa.array(np.concatenate(kept)))


def _short_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Sets as 32-bit hashes: a shared hash too many lets a pair pass, and none is lost."""
    for ids, texts in text_runs(batches):
        hashes, sizes = shingle_sets(texts, shingle)
        cuts = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        short = pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(cuts, short)], ["id", "shingles"])


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id reachable over links) and kept.

    Two documents are linked when their sets of ``shingle``-word shingles share
    at least ``percent`` percent of their union.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    signed = materialise(docs.mapInArrow(lambda b: _sign(b, shingle), "doc_id bigint, n_shingles bigint, digest binary, "
                                              "bands array<bigint>, sketch array<bigint>"), "signatures")
    sets = materialise(signed.filter("digest is not null and doc_id is not null").groupBy("digest")
                             .agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("r")).select("digest", "r.*"), "sets")
    banded = sets.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    heads = banded.groupBy("bucket").agg(F.min("id").alias("head"), F.count("*").alias("n")).filter("n > 1").drop("n")
    met = materialise(banded.join(heads, "bucket"), "buckets")
    texts = materialise(docs.join(met.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "candidates")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "uv")
        both = pairs.join(a, "u").join(b, "v").select("u", "v", "text_u", "text_v")
        return both.mapInArrow(lambda x: _alike(x, shingle, percent), "u bigint, v bigint")

    pairs = met.filter("id <> head").select(F.col("id").alias("u"), F.col("head").alias("v")).distinct()
    links = materialise(confirmed(pairs), "links")
    met = met.drop("head")
    before = float("inf")
    while True:
        groups = connected_components(links)
        placed = materialise(met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
        apart = (placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
                       .groupBy("bucket").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("same"))
                       .filter("all * all > same"))
        split = placed.join(apart.select("bucket"), "bucket")
        n_open = apart.agg(F.coalesce(F.sum((F.col("all") * F.col("all") - F.col("same")) / 2), F.lit(0.0))).first()[0]
        if n_open <= placed.count() or n_open > before / 2:
            break
        # Another member stands for the bucket, so that links to others than the smallest are found too.
        before = n_open
        head = split.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id"), "id", "component")).alias("h"))
        pairs = _ordered(split.join(head, "bucket").filter("component <> h.component").select(F.col("id").alias("u"), F.col("h.id").alias("v")))
        links = materialise(links.union(confirmed(pairs)), "links")
    sides = split.join(sets.select(F.col("doc_id").alias("id"), *[F.col("sketch")[i].alias(f"k{i}") for i in range(SKETCH)]), "id")
    sides = sides.join(texts.mapInArrow(lambda b: _short_sets(b, shingle), "id bigint, shingles array<int>"), "id")
    a, b = sides.alias("a"), sides.alias("b")
    different = sum(F.bit_count(F.col(f"a.k{i}").bitwiseXOR(F.col(f"b.k{i}"))) for i in range(SKETCH))
    shared = F.size(F.array_intersect("a.shingles", "b.shingles"))
    pairs = _ordered(a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") < F.col("b.component"))
                            & (different <= MOST_DIFFERENT) & (100 * shared >= percent * (F.size("a.shingles") + F.size("b.shingles") - shared))).select(F.col("a.id").alias("u"), F.col("b.id").alias("v")))
    groups = connected_components(links.union(confirmed(pairs)))
    members = (sets.join(groups, sets["doc_id"] == groups["id"], "left")
                   .select("digest", F.coalesce("component", "doc_id").alias("component_id")))
    component = F.coalesce("component_id", "doc_id")
    return (signed.join(members, "digest", "left")
                  .select("doc_id", "n_shingles", component.alias("component_id"),
                          F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]), shingle=2)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without the near copies of a document with a smaller id."""
    copies = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
