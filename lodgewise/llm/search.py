"""Ranked word search: the best documents for each query by integer BM25-like scores.

Queries are taken in blocks of bounded size.  For each block the documents are
read once into rows that hold how often the block's terms occur in them; these
give the statistics of the whole table.  Each task then searches its rows in
segments and keeps the best documents of each query.

Within a segment every term has a list of its documents and the greatest score it
adds to one (MaxScore).  For pairs of frequent terms, the list of documents that
have both is also gone through beforehand and its greatest joint score kept.  A
query puts its terms together into the pairs that lower the bound most.  Groups of terms
that cannot reach the query's present threshold even together select no documents;
they only add to those found by the other groups, while these can still get in.
No document is lost: one is passed over only when its bound is below the score
of the last document kept.

Rows without an id and texts without a term are not ranked.  Repeated rows
count and are ranked one by one.  Queries with one id are one query with the terms of
all its rows; those without an id or a term give no rows.  Further columns are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs
from lodgewise.llm.store import materialise
from lodgewise.sources.tables import read_table

BLOCK_CHARS = 4_000_000  # text of the queries that are searched together
SEGMENT_POSTINGS = 2_000_000
PAIR_TERMS = 48  # the most frequent terms of a segment have joint bounds
SATURATION, LENGTH_PERCENT = 20, 50

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum()).encode()
FOLD = bytes.maketrans(_BREAKS + string.ascii_uppercase.encode(), b" " * len(_BREAKS) + string.ascii_lowercase.encode())


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct terms, the code of each term in turn, and the number of terms of each text."""
    folded = pa.array([t.translate(FOLD).strip() for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())
    some = pc.greater(pc.binary_length(folded), 0)
    cut = pc.ascii_split_whitespace(folded.filter(some))
    counts = np.zeros(len(texts), np.int64)
    counts[some.to_numpy(zero_copy_only=False)] = pc.list_value_length(cut).to_numpy(zero_copy_only=False)
    coded = pc.list_flatten(cut).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), counts


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Per document with a term: number of terms ``n``, and which terms of the vocabulary occur how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_runs(batches):
            found, codes, n = text_terms(texts)
            known = pc.fill_null(pc.index_in(found, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
            codes = known[codes].astype(np.int64) if len(codes) else codes
            doc = np.repeat(np.arange(len(n)), n)[codes >= 0]
            keys, times = np.unique(doc * len(vocabulary) + codes[codes >= 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(n) + 1) * len(vocabulary)).astype(np.int32)
            batch = pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(n),
                pa.ListArray.from_arrays(pa.array(ends), pa.array((keys % max(1, len(vocabulary))).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int32)))], ["doc_id", "n", "terms", "times"])
            yield batch.filter(pa.array(n > 0))

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("doc_id is not null")
                .mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>"))


class Segment:
    """Term lists of some documents, with the greatest scores of terms and of pairs of terms."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.ids, self.docs, self.scores = ids, doc[order], scores[order]
        sizes = np.bincount(terms, minlength=n_terms)
        self.ends = np.append(0, np.cumsum(sizes))
        self.most = np.zeros(n_terms, np.int64)
        held = np.flatnonzero(sizes)
        if len(held):
            self.most[held] = np.maximum.reduceat(self.scores, self.ends[held])
        self.slot = np.full(n_terms, -1)
        frequent = held[np.argsort(-sizes[held], kind="stable")][:PAIR_TERMS]
        self.slot[frequent] = np.arange(len(frequent))
        self.joint = self._joint_scores(frequent)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.ends[term], self.ends[term + 1]
        return self.docs[a:b], self.scores[a:b]

    def _joint_scores(self, frequent: np.ndarray) -> np.ndarray:
        """Greatest score that a document gets from either or both terms of each pair."""
        table = np.zeros((len(frequent), len(self.ids)), np.int64)
        for row, term in enumerate(frequent):
            docs, scores = self.postings(term)
            table[row, docs] = scores
        joint = np.maximum.outer(self.most[frequent], self.most[frequent])
        for row, term in enumerate(frequent):
            docs, scores = self.postings(term)
            joint[row] = np.maximum(joint[row], (table[:, docs] + scores).max(axis=1))
        return joint

    def groups(self, terms: np.ndarray) -> tuple[list[tuple[int, ...]], np.ndarray]:
        """The terms in pairs and alone, and the greatest score of each group."""
        paired = terms[self.slot[terms] >= 0]
        slots = self.slot[paired]
        saved = self.most[paired][:, None] + self.most[paired] - self.joint[np.ix_(slots, slots)]
        a, b = np.triu_indices(len(paired), 1)
        free, found, bounds = set(terms.tolist()), [], []
        for k in np.argsort(-saved[a, b], kind="stable"):
            pair = int(paired[a[k]]), int(paired[b[k]])
            if saved[a[k], b[k]] <= 0 or len(free) < 2:
                break
            if free.issuperset(pair):
                free.difference_update(pair)
                found.append(pair)
                bounds.append(self.joint[slots[a[k]], slots[b[k]]])
        return [*found, *((t,) for t in sorted(free))], np.array([*bounds, *(self.most[t] for t in sorted(free))], np.int64)

    def search(self, terms: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of all documents that reach the threshold, and perhaps of others with their full scores."""
        groups, bounds = self.groups(terms[self.most[terms] > 0])
        order = np.argsort(bounds, kind="stable")
        sums = np.cumsum(bounds[order])
        optional = int(np.searchsorted(sums, threshold))
        total = np.zeros(len(self.ids), np.int64)
        for g in order[optional:]:
            for t in groups[g]:
                docs, scores = self.postings(t)
                total[docs] += scores
        found = np.flatnonzero(total)
        for k in range(optional - 1, -1, -1):
            found = found[total[found] + sums[k] >= threshold]
            if not len(found):
                break
            for t in groups[order[k]]:
                docs, scores = self.postings(t)
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                total[found] += np.where(docs[at] == found, scores[at], 0)
        return total[found], self.ids[found]


def best_documents(batches: Iterator[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray,
                   n_docs: int, n_terms: int, top: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scores and ids of the ``top`` best of the given documents for each query."""
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    for batch in batches:
        sizes = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64)
        run = np.cumsum(sizes) // SEGMENT_POSTINGS
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            ids, n = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            terms, times = (pc.list_flatten(part.column(i)).to_numpy(zero_copy_only=False).astype(np.int64) for i in (2, 3))
            doc = np.repeat(np.arange(b - a), sizes[a:b])
            length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // n_terms
            scores = weights[terms] * (1_000_000_000 * times // (1000 * times + SATURATION * length[doc]))
            segment = Segment(ids, doc, terms, scores, len(weights))
            for q, wanted in enumerate(queries):
                kept_scores, kept_ids = best[q]
                more_scores, more_ids = segment.search(wanted, int(kept_scores[-1]) if len(kept_scores) == top else 1)
                all_scores, all_ids = np.append(kept_scores, more_scores), np.append(kept_ids, more_ids)
                order = np.lexsort((all_ids, -all_scores))[:top]
                best[q] = all_scores[order], all_ids[order]
    return best


def _search_block(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    texts = items.toArrow()
    found, codes, counts = text_terms(texts.column("text").combine_chunks().cast(pa.large_string()))
    item = np.repeat(texts.column("item_id").to_numpy(), counts)
    item_ids = np.unique(item)
    queries = [np.unique(codes[item == i]) for i in item_ids]

    rows = materialise(term_counts(docs, found), "term-counts")
    n_docs, n_terms = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(found), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most one row per term
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (scores, ids) in zip(item_ids, best_documents(batches, queries, weights, n_docs, n_terms, top)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i)), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    ranks = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (rows.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
                .select("item_id", F.row_number().over(ranks).alias("rank"), "doc_id", "score").filter(F.col("rank") <= top))


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents for the text of each item: item_id, rank, doc_id, score.

    Terms are weighted by their rarity among the documents.  Documents with equal
    scores are ranked by ascending id; those without a score above 0 are left out.
    """
    items = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).filter("item_id is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    found = None
    for k in range(blocks):
        part = _search_block(docs, items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k), top)
        found = part if found is None else found.union(part)
    return found


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return search_documents(read_table(spark, root, "documents", ["doc_id", "text"]),
                            read_table(spark, root, "benchmark", ["item_id", "text"]))


# Scores of the best documents, as SQL (DuckDB dialect).
BEST_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
times AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM times, totals GROUP BY term),
scored AS (
    SELECT item_id, doc_id,
           sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN times USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 50
"""
