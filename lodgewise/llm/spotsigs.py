"""Document fingerprints from spot signatures.

Where a common word (an anchor, such as "the") stands before a content word,
that anchor and the chain of ``CHAIN`` content words that begins there form one
signature.  Headings, menus and other text without common words leave few
traces, while an edit changes only the signatures around it.  The fingerprint
of a text is the set of its signatures as sorted 32-bit hashes in hexadecimal.

Two sets can only have a Jaccard likeness of ``t`` when their sizes differ by a
factor of at most ``1 / t``.  Sets are therefore partitioned by length, and a
comparison stops at the lengths where it can.

A null or empty text has no signatures and an empty fingerprint; two empty
fingerprints are alike.  A text without any anchor has one signature, its
words.  Only column expressions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.llm.quality import STOP_WORDS
from lodgewise.sources.tables import read_table

CHAIN = 2
MARK = "\u0001"
HEX_DIGITS = 8
ROWS_PER_BLOCK = 250
MIN_BLOCKS, MAX_BLOCKS = 64, 1 << 16


def signatures(text: Column, anchors: list[str] | None = None) -> Column:
    """Sorted distinct signature hashes of a text, ``array<int>``."""
    common = anchors or STOP_WORDS
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Common words are glued to the content word after them: "of the house" becomes "of|the|house".
    glued = F.array_join(F.transform(words, lambda w: F.when(w.isin(common), F.concat(w, F.lit(MARK)))
                                                       .otherwise(F.concat(w, F.lit(" ")))), "")
    spots = F.split(glued, " ")

    def chains(s: Column) -> Column:
        follow = lambda i: [F.substring_index(F.get(s, i + k), MARK, -1) for k in range(1, CHAIN)]
        found = F.transform(s, lambda w, i: F.when(F.contains(w, F.lit(MARK)),
                                                   F.hash(F.substring_index(w, MARK, -2), *follow(i))))
        return F.array_compact(found)

    spotted = F.transform(F.array(spots), chains)[0]
    whole = F.when(glued == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(glued)))
    return F.transform(F.array(spotted), lambda x: F.when(F.size(x) > 0, F.sort_array(F.array_distinct(x)))
                                                    .otherwise(whole))[0]


def fingerprint(sigs: Column) -> Column:
    """Signature hashes as one string of eight hexadecimal digits each."""
    return F.array_join(F.transform(sigs, lambda x: F.right(F.concat(F.lit("0" * HEX_DIGITS), F.lower(F.hex(x))),
                                                            F.lit(HEX_DIGITS))), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard likeness of two signature sets; 0 where their lengths rule out ``at_least``."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (F.when(longer == 0, F.lit(1.0))
             .when((shorter == 0) | (shorter < at_least * longer), F.lit(0.0))
             .otherwise(shared / (F.size(a) + F.size(b) - shared)))


def length_partition(sigs: Column, at_least: float) -> Column:
    """Number of the length range of a set; alike sets lie in the same or in neighbouring ranges."""
    return F.floor(F.log(F.greatest(F.size(sigs), F.lit(1))) / math.log(1 / at_least) + 1e-9).cast("int")


def near_pairs(prints: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Pairs (id_a < id_b) of different, non-empty signature sets whose likeness reaches ``at_least``.

    ``prints`` has ``doc_id`` and ``sigs``.  Equal sets are represented by their
    smallest id.  Of each set only the rarest signatures are looked up: two alike
    sets must share one of them.
    """
    sets = prints.filter(F.size("sigs") > 0).groupBy("sigs").agg(F.min("doc_id").alias("id"))
    frequency = sets.select(F.explode("sigs").alias("sig")).groupBy("sig").agg(F.count("*").alias("n"))
    ranked = (sets.select("id", F.size("sigs").alias("len"), F.explode("sigs").alias("sig")).join(frequency, "sig")
                  .groupBy("id", "len").agg(F.sort_array(F.collect_list(F.struct("n", "sig"))).alias("by_rarity")))
    rare = F.slice("by_rarity", F.lit(1), (F.col("len") - F.ceil(F.lit(at_least) * F.col("len")) + 1).cast("int"))
    probes = (ranked.select("id", F.explode(rare).alias("r")).select("id", "r.sig")
                    .join(sets.select("id", length_partition(F.col("sigs"), at_least).alias("part")), "id"))
    left = probes.select(F.col("id").alias("id_x"), "sig", F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"))
    met = (left.join(probes.select(F.col("id").alias("id_y"), "sig", "part"), ["sig", "part"])
               .filter("id_x <> id_y")
               .select(F.least("id_x", "id_y").alias("id_a"), F.greatest("id_x", "id_y").alias("id_b")).distinct())
    a, b = (sets.select(F.col("id").alias(f"id_{x}"), F.col("sigs").alias(f"sigs_{x}")) for x in "ab")
    return (met.join(a, "id_a").join(b, "id_b")
               .withColumn("likeness", likeness(F.col("sigs_a"), F.col("sigs_b"), at_least))
               .filter(F.col("likeness") >= at_least).select("id_a", "id_b", "likeness"))


def _numbers(values: list[int]) -> Column:
    """A constant array, parsed once when the query is planned."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _block_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at or below the id, by binary search."""
    table = _numbers(bounds)
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    found = F.lit(0)
    search = lambda lo, step: F.when(F.get(table, lo + step - 1) <= doc_id, lo + step).otherwise(lo)
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), found, search)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the ``next_text`` and ``next_sigs`` of the document with the next smaller id.

    After the smallest id comes the greatest.  The texts are shuffled once, in
    blocks of neighbouring ids; each block also gets a copy of the first
    document of the block after it.  Rows without an id come last.
    """
    lowest = -(1 << 63)
    key = F.coalesce(F.col("doc_id"), F.lit(lowest))
    ids = docs.select(key.alias("id"))
    blocks = min(MAX_BLOCKS, max(MIN_BLOCKS, ids.count() // ROWS_PER_BLOCK))
    cuts = ids.approxQuantile("id", [i / blocks for i in range(1, blocks)], 1 / (4 * blocks))
    bounds = sorted({int(c) for c in cuts}) or [lowest]
    placed = docs.select("doc_id", "text", key.alias("id")).withColumn("block", _block_of(F.col("id"), bounds))
    tops = placed.groupBy("block").agg(F.max("id").alias("top")).orderBy("block").collect()
    if not tops:
        tops = [{"block": 0, "top": lowest}]
    # The greatest id of a block follows the smallest id of the filled block above it.
    top, above = {}, {}
    for i, r in enumerate(tops):
        top[r["block"]], above[r["block"]] = r["top"], tops[(i + 1) % len(tops)]["block"]
    every = range(len(bounds) + 1)
    top_of = F.get(_numbers([top.get(b, lowest) for b in every]), F.col("block"))
    lent = F.when(F.col("id") == top_of, F.get(_numbers([above.get(b, 0) for b in every]), F.col("block")).cast("int"))
    roles = F.array_compact(F.array(F.struct(F.col("block").alias("to"), F.lit(False).alias("lent")),
                                    F.when(lent.isNotNull(), F.struct(lent.alias("to"), F.lit(True).alias("lent")))))
    dealt = (placed.withColumn("r", F.explode(roles)).select("doc_id", "text", "id", "r.to", "r.lent")
                   .repartition("to").sortWithinPartitions("to", "lent", F.col("id").desc())
                   .withColumn("sigs", signatures(F.col("text"))))
    order = Window.partitionBy("to").orderBy("lent", F.col("id").desc())
    return (dealt.withColumns({"next_text": F.lead("text").over(order), "next_sigs": F.lead("sigs").over(order)})
                 .filter(~F.col("lent")).select("doc_id", "text", "sigs", "next_text", "next_sigs"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with likenesses.

    The edit replaces the second half of a text by the beginning of the next
    document's text.
    """
    docs = with_next_text(read_table(spark, root, "documents", ["doc_id", "text"]))
    text, after = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.left(text, F.length(text) - half), F.left(after, half))
    made = (docs.select("doc_id", F.length(text).cast("long").alias("n_chars"), edited.alias("edited"), "sigs", "next_sigs")
                .withColumn("edited_sigs", signatures(F.col("edited"))))
    return made.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       fingerprint(F.col("sigs")).alias("fingerprint"),
                       fingerprint(F.col("edited_sigs")).alias("edited_fingerprint"),
                       likeness(F.col("sigs"), F.col("edited_sigs")).alias("near_edited"),
                       likeness(F.col("sigs"), F.col("next_sigs")).alias("near_next"))
