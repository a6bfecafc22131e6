"""Repeated passages, exact or edited, by collinear chaining of shared seeds.

Seeds are five-word shingles; of every ``SPACING`` neighbouring ones the one with
the smallest hash is used, so equal passages choose equal seeds.  Each occurrence of a seed
is matched with its first occurrence in the table (smallest doc_id), which keeps
the matches of a passage in a thousand documents at a thousand.  A seed that
returns within a document is matched with the same return in the source, and with
the first occurrence there.  Neighbouring seeds with different first occurrences
are also matched together, with the first document that has both.  The matches of
two documents are then chained in order: a Fenwick tree over the places in the
source finds the best chain so far to continue, and gaps on either side cost
score.  A chain ends where more than ``REACH`` words lie between matches.  The
chained stretch and ``REACH`` words on both sides of it are aligned word by word, the
alignment is cut wherever it is unlike for long, and each part is reported when it
has at least ``MIN_WORDS`` words of which four fifths agree.

The seeds are shuffled once, packed in buckets of bounded size, and only seeds of two or more
documents go on.  When a stretch of input has a seed more than ``FREQUENT`` times, one row
stands for the others there and brings them their source; the others go to another bucket.

The passage stays in the document with the smallest id.  Null and empty texts
have no passages, and rows without an id are not compared.  Repeats inside one
document are not reported.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs, window_hashes, word_hashes
from lodgewise.llm.store import materialise
from lodgewise.sources.tables import read_table

SEED_WORDS = 5
SPACING = 6
MIN_WORDS = 50
MIN_IDENTITY = 0.8
GAP_COST = 0.1
REACH = 64
ANCHOR_WORDS = 4
UNLIKE = 20
STRETCH_PARTS = 16
FREQUENT = 64
BUCKET_BYTES = 8_000_000  # of text whose seeds are compared at once, on average
SEED_ROW = np.dtype([("seed", "<i8"), ("doc_id", "<i8"), ("place", "<i4"), ("part", "<i4"), ("again", "?"), ("stands", "?")])
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def pick_seeds(hashes: np.ndarray, spacing: int) -> np.ndarray:
    """Places of the smallest hash among every ``spacing`` neighbours."""
    if len(hashes) < spacing:
        return np.flatnonzero(hashes == hashes.min())[:1] if len(hashes) else np.zeros(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, spacing)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def turns(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each hash has occurred before in its document."""
    order = np.lexsort((hashes, doc))
    new = np.ones(len(order), bool)
    new[1:] = (doc[order][1:] != doc[order][:-1]) | (hashes[order][1:] != hashes[order][:-1])
    count = np.arange(len(order))
    out = np.empty(len(order), np.int64)
    out[order] = count - np.maximum.accumulate(np.where(new, count, 0))
    return out


def seed_rows(ids: list[int], texts: pa.Array) -> np.ndarray:
    """The seeds of a run of texts, with their document and place."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    hashes = window_hashes(words, SEED_WORDS)
    # Windows over the whole run; those that cross from one text into the next are dropped.
    doc = np.repeat(np.arange(len(counts)), counts)[:len(hashes)]
    inside = np.arange(len(hashes)) + SEED_WORDS <= ends[doc]
    found = [pick_seeds(hashes[a:b], SPACING) + a for a, b in
             zip((ends - counts).tolist(), np.maximum(ends - counts, ends - SEED_WORDS + 1).tolist())]
    at = np.concatenate(found).astype(np.int64) if found else np.zeros(0, np.int64)
    at = at[inside[at]]
    turn = turns(doc[at], hashes[at])
    again = np.flatnonzero(turn)
    rows = np.zeros(len(at) + len(again), SEED_ROW)
    rows["seed"][:len(at)] = (hashes[at] + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
    rows["seed"][len(at):] = hashes[at[again]].view(np.int64)
    rows["again"][len(at):] = True
    at = np.concatenate([at, at[again]])
    rows["doc_id"], rows["place"] = np.array(ids, np.int64)[doc[at]], at - (ends - counts)[doc[at]]
    set_frequent_apart(rows)
    return rows


def set_frequent_apart(rows: np.ndarray) -> None:
    """Give the rows of a frequent seed a part of this run's own, all but the first row
    of its smallest document, which stands for them."""
    _, which, times = np.unique(rows["seed"], return_inverse=True, return_counts=True)
    many = np.flatnonzero(times[which] > FREQUENT)
    if len(many):
        many = many[np.lexsort((rows["again"][many], rows["doc_id"][many], which[many]))]
        first = np.r_[True, which[many][1:] != which[many][:-1]]
        rows["stands"][many[first]] = True
        rows["part"][many[~first]] = 1 + hash((int(rows["doc_id"][0]), len(rows))) % (2**31 - 1)


def first_occurrences(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose seed another document has too, and for each the row of its first occurrence.

    Rows that stand for others stay in any case, and so do those of other parts than 0,
    whose first occurrence is in part 0."""
    several = np.argsort(rows["seed"])
    equal = np.diff(rows["seed"][several]) == 0
    rows = rows[several[np.r_[False, equal] | np.r_[equal, False] | (rows["part"] > 0)[several] | rows["stands"][several]]]
    rows = rows[np.lexsort((rows["place"], rows["again"], rows["doc_id"], rows["part"], rows["seed"]))]
    new = np.r_[True, (np.diff(rows["seed"]) != 0) | (np.diff(rows["part"]) != 0)][:len(rows)]
    begin = np.flatnonzero(new)
    source = rows[begin][np.cumsum(new) - 1]
    other = rows["doc_id"] != source["doc_id"]
    keep = other | rows["stands"] | (rows["part"] > 0)
    keep[begin] |= other[np.r_[begin[1:], len(rows)][:len(begin)] - 1]  # the last row tells whether another document has the seed
    return rows[keep], source[keep]


def repeated_seeds(docs: DataFrame) -> DataFrame:
    """Seeds of two or more documents: seed, doc_id, place, again, and the first occurrence as source_id and there."""
    n_buckets = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_runs(batches, 2_000_000):
            rows = seed_rows(ids, texts)
            mixed = (rows["seed"].view(np.uint64) ^ rows["part"].astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
            bucket = (mixed >> np.uint64(20)) % np.uint64(n_buckets)
            order = np.argsort(bucket, kind="stable")
            found, begin = np.unique(bucket[order], return_index=True)
            offsets = np.append(begin, len(rows)).astype(np.int64) * SEED_ROW.itemsize
            packed = pa.Array.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(offsets), pa.py_buffer(rows[order].tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), packed.cast(pa.binary())], ["bucket", "rows"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list[bytes]) -> pa.RecordBatch:
            rows, source = first_occurrences(np.frombuffer(b"".join(parts), SEED_ROW))
            apart = rows["part"] > 0
            return pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(rows[c])) for c in ("seed", "part", "doc_id", "place", "again", "stands")]
                + [pa.array(np.ascontiguousarray(source[c]), mask=apart) for c in ("doc_id", "place")],
                ["seed", "part", "doc_id", "place", "again", "stands", "source_id", "there"])

        bucket, held = None, []
        for batch in batches:
            for b, rows in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if b != bucket and held:
                    yield found(held)
                    held = []
                bucket = b
                held.append(rows)
        if held:
            yield found(held)

    found = materialise(docs.mapInArrow(pack, "bucket bigint, rows binary").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        compare, "seed bigint, part int, doc_id bigint, place int, again boolean, stands boolean, source_id bigint, there int"), "repeated-seeds")
    columns = ["seed", "doc_id", "place", "again", "source_id", "there"]
    brought = found.filter("stands").groupBy("seed").agg(F.first("source_id").alias("source_id"), F.first("there").alias("there"))
    # The rows of a part come from one run of texts, so their number is bounded.
    apart = found.filter("part > 0").groupBy("seed", "part").agg(F.collect_list(F.struct("doc_id", "place", "again")).alias("rows"))
    apart = apart.join(brought, "seed").select("seed", "source_id", "there", F.inline("rows"))
    return found.filter("part = 0").select(columns).union(apart.select(columns))


def chain_matches(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Best collinear chains of matches as (first here, last here, first there, last there).

    A match is worth the words of a seed; between two matches every word on
    either side costs ``GAP_COST``.  Matches more than ``REACH`` words apart are
    in different chains, and a match alone is none.
    """
    order = np.lexsort((there, here))
    x, y = here[order].tolist(), there[order].tolist()
    rank = (np.unique(there, return_inverse=True)[1] + 1)[order].tolist()
    size = max(rank)
    best: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)
    score, came = [0.0] * len(x), [-1] * len(x)
    waiting: list[int] = []
    for j in range(len(x)):
        if waiting and x[waiting[0]] < x[j]:  # matches at the same word cannot follow each other
            for i in waiting:
                entry, r = (score[i] + GAP_COST * (x[i] + y[i]), i), rank[i]
                while r <= size:
                    if entry > best[r]:
                        best[r] = entry
                    r += r & -r
            waiting = []
        top, r = (-1e18, -1), rank[j] - 1
        while r:
            top = max(top, best[r])
            r -= r & -r
        gain = top[0] - GAP_COST * (x[j] + y[j])
        score[j], came[j] = SEED_WORDS + max(gain, 0.0), top[1] if gain > 0 else -1
        waiting.append(j)
    used, chains = [False] * len(x), []
    for end in sorted(range(len(x)), key=lambda j: -score[j]):
        j, last = end, end
        while j >= 0 and not used[j]:
            used[j], before = True, came[j]
            if before < 0 or used[before] or max(x[j] - x[before], y[j] - y[before]) > REACH:
                if j != last:
                    chains.append((x[j], x[last], y[j], y[last]))
                last = before
            j = before
    return chains


def even_chains(pair: np.ndarray, here: np.ndarray, there: np.ndarray, n: int) -> np.ndarray:
    """Which pairs of documents have all matches in step and close together.

    Each match then continues the one before it, so the best chain has them all."""
    order = np.lexsort((here, pair))
    step = np.diff(here[order])
    uneven = (np.diff((there - here)[order]) != 0) | (step * 2 * GAP_COST >= SEED_WORDS)
    inside = np.diff(pair[order]) == 0
    return np.bincount(pair[order][1:][inside & uneven], minlength=n) == 0


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: list[tuple] = []
        ends = np.cumsum(pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False))
        x, y = (pc.list_flatten(batch.column(2)).field(i).to_numpy().astype(np.int64) for i in (0, 1))
        even = even_chains(np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)), x, y, len(ends)).tolist()
        for doc, source, begin, end, in_step in zip(*(batch.column(i).to_pylist() for i in (0, 1)), [0, *ends[:-1].tolist()], ends.tolist(), even):
            here, there = x[begin:end], y[begin:end]
            if in_step:
                a, b, c, d = int(here.min()), int(here.max()), int(there.min()), int(there.max())
                chains = [(a, b, c, d)] if b > a else []
            else:
                chains = chain_matches(*np.unique(np.stack([here, there]), axis=1))
            for a, b, c, d in chains:
                out.append((doc, source, a, b + SEED_WORDS, c, d + SEED_WORDS))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                             ["doc_id", "source_id", "a", "b", "c", "d"])


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each wanted stretch and of ``REACH`` words on both sides of it, as 32-bit hashes."""
    for whole in batches:
        texts = whole.column(1).cast(pa.large_string())
        for at in range(0, len(whole), 256):
            batch = whole.slice(at, 256)
            hashes, counts = word_hashes(texts.slice(at, 256))
            per_text = pc.list_value_length(batch.column(0)).to_numpy(zero_copy_only=False)
            wanted = pc.list_flatten(batch.column(0))
            begins, sizes = (np.repeat(x, per_text).tolist() for x in (np.cumsum(counts) - counts, counts))
            words = [hashes[s + max(0, a - REACH):s + min(n, b + REACH)].astype(np.uint32).tobytes() for s, n, a, b in
                     zip(begins, sizes, wanted.field(2).to_pylist(), wanted.field(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([wanted.field(0), wanted.field(1), pa.array(words, pa.binary())],
                                             ["chain", "is_source", "words"])


def common_places(x: np.ndarray, y: np.ndarray, a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    """Places in both texts, in order, from which ``ANCHOR_WORDS`` words agree.

    They are taken from shingles that occur once in either text.  The stretches
    a to b and c to d begin and end together.
    """
    hx, hy = (window_hashes(t.astype(np.uint64), ANCHOR_WORDS) for t in (x, y))
    (ux, ix, nx), (uy, iy, ny) = (np.unique(h, return_index=True, return_counts=True) for h in (hx, hy))
    _, px, py = np.intersect1d(ux[nx == 1], uy[ny == 1], assume_unique=True, return_indices=True)
    i, j = ix[nx == 1][px], iy[ny == 1][py]
    b, d = b - ANCHOR_WORDS, d - ANCHOR_WORDS
    fits = ((i < a) & (j < c)) | ((i > a) & (i < b) & (j > c) & (j < d)) | ((i > b) & (j > d))
    i, j = np.append(i[fits], [a, b]), np.append(j[fits], [c, d])
    order = np.argsort(i, kind="stable")
    i, j = i[order].tolist(), j[order].tolist()
    # Longest run of places that rise in both texts.
    tops: list[int] = []
    ends: list[int] = []
    came = []
    for k, place in enumerate(j):
        at = bisect_left(tops, place)
        came.append(ends[at - 1] if at else -1)
        tops[at:at + 1], ends[at:at + 1] = [place], [k]
    k, out = ends[-1], []
    while k >= 0:
        out.append((i[k], j[k]))
        k = came[k]
    return out[::-1]


def align(x: np.ndarray, y: np.ndarray, a: int, b: int, c: int, d: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Alignment of two texts in which the stretches a to b and c to d begin and end together.

    Per column: whether the words agree, and the places in both texts.  Where the
    texts shift against each other between two common places, the
    shift is put where most words agree.
    """
    shift = c - a
    first, last = max(0, -shift), min(len(x), len(y) - shift)
    same = x[first:last] == y[first + shift:last + shift]
    if b - a == d - c and same.mean() >= 0.95:
        return same, np.arange(first, last), np.arange(first, last) + shift
    places = common_places(x, y, a, b, c, d)
    shift = places[0][1] - places[0][0]
    i = max(0, -shift)
    j = i + shift
    parts = []

    def straight(i: int, j: int, n: int) -> None:
        parts.append((x[i:i + n] == y[j:j + n], np.arange(i, i + n), np.arange(j, j + n)))

    for (p, q), (r, s) in zip(places, places[1:]):
        if s - r == q - p:
            continue
        straight(i, j, p - i)
        n = min(r - p, s - q)
        before, after = x[p:p + n] == y[q:q + n], x[r - n:r] == y[s - n:s]
        turn = int(np.argmax(np.append(0, np.cumsum(before)) + after.sum() - np.append(0, np.cumsum(after))))
        straight(p, q, turn)
        skipped = np.arange(abs((r - p) - (s - q)))
        long_x = r - p > s - q
        parts.append((np.zeros(len(skipped), bool), p + turn + skipped * long_x, q + turn + skipped * (not long_x)))
        straight(r - n + turn, s - n + turn, n - turn)
        i, j = r, s
    straight(i, j, min(len(x) - i, len(y) - j))
    return tuple(np.concatenate(c) for c in zip(*parts))


def best_stretch(same: np.ndarray, cost: int) -> tuple[int, int]:
    """The columns with the highest sum, where words that agree count 1 and others ``-cost``."""
    sums = np.append(0, np.cumsum(np.where(same, 1, -cost)))
    lowest = np.minimum.accumulate(sums)
    end = len(same) - int(np.argmax((sums - lowest)[::-1]))
    return int(np.argmin(sums[:end + 1])), end


def alike_parts(same: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of an alignment that are alike enough and long enough.

    No stretch crosses ``UNLIKE`` columns of which under a quarter agree.
    """
    sums = np.append(0, np.cumsum(same))
    unlike = np.flatnonzero(sums[UNLIKE:] - sums[:-UNLIKE] < UNLIKE / 4) + UNLIKE // 2 if len(same) >= UNLIKE else []
    edges = [-1, *unlike, len(same)]
    todo, found = [(p + 1, q) for p, q in zip(edges, edges[1:]) if q - p > MIN_WORDS // 2], []
    while todo:
        p, q = todo.pop()
        for cost in (2, 4):  # at 4, what is left agrees in four fifths at least
            a, b = best_stretch(same[p:q], cost)
            if same[p + a:p + b].sum() >= MIN_IDENTITY * (b - a):
                break
        if b - a >= MIN_WORDS:
            found.append((p + a, p + b))
            todo += [t for t in ((p, p + a), (p + b, q)) if t[1] - t[0] >= MIN_WORDS]
    return sorted(found)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "first_word", "n_words", "source_id", "source_first_word", "source_words"]
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            x, y = (np.frombuffer(r[k], np.uint32) for k in ("here", "there"))
            if len(x) < 5 * REACH:
                known = set(y.tolist())
                if sum(w in known for w in x.tolist()) < MIN_IDENTITY * MIN_WORDS:
                    continue  # too few words of one text are in the other at all
            # Where the cut-outs begin in their texts.
            i, j = max(0, r["a"] - REACH), max(0, r["c"] - REACH)
            same, here, there = align(x, y, r["a"] - i, r["b"] - i, r["c"] - j, r["d"] - j)
            for p, q in alike_parts(same):
                a, b, c, d = here[p] + i, here[q - 1] + 1 + i, there[p] + j, there[q - 1] + 1 + j
                if a < r["b"] and b > r["a"]:  # others belong to another chain
                    out.append((r["doc_id"], a, b - a, r["source_id"], c, d - c, same[p:q].sum() / max(b - a, d - c)))
        if out:
            cols = list(zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cols[:6]] + [pa.array(cols[6], pa.float64())],
                                             [*names, "identity"])


def joint_matches(repeated: DataFrame) -> DataFrame:
    """Further matches where neighbouring seeds first occur in different documents.

    Two such seeds together are matched with the first document that has them
    side by side, so a passage made of sentences that each stand alone in earlier
    documents still meets its first full copy.  Where either document goes on
    beyond the joint, its own matches cover the place.
    """
    in_text = Window.partitionBy("doc_id").orderBy("place", "seed")
    in_source = Window.partitionBy("doc_id", "source_id").orderBy("place", "seed")
    before = lambda c: F.lag(c).over(in_text)
    far = lambda place: F.coalesce(F.abs(F.col("place") - place) > REACH, F.lit(True))
    joints = (repeated.filter("not again").select("seed", "doc_id", "place", "source_id").repartition("doc_id")
              .withColumns({"begins": far(F.lag("place").over(in_source)), "ends": far(F.lead("place").over(in_source))})
              .select("doc_id", "place", "source_id", "begins", F.xxhash64(before("seed"), "seed").alias("joint"),
                      before("place").alias("place_before"), before("source_id").alias("source_before"), before("ends").alias("ended"))
              .filter((F.col("source_id") != F.col("source_before")) & F.col("begins") & F.col("ended") & ~far(F.col("place_before")))
              .select("joint", "doc_id", "place", "place_before"))
    first = (joints.groupBy("joint").agg(F.min("doc_id").alias("source_id"), F.min_by("place", "doc_id").alias("there"),
                                         F.min_by("place_before", "doc_id").alias("there_before"), F.max("doc_id").alias("last"))
                   .filter("source_id < last").drop("last"))
    found = joints.join(first, "joint").filter("doc_id <> source_id")
    both = F.array(F.struct("place", "there"), F.struct(F.col("place_before").alias("place"), F.col("there_before").alias("there")))
    return found.select("doc_id", "source_id", F.inline(both))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of a document that an earlier document has too.

    Columns: doc_id, first_word, n_words, source_id, source_first_word,
    source_words, identity (share of words that agree).  Words are counted from 0.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("doc_id is not null")
    repeated = repeated_seeds(docs)
    pairs = (repeated.filter("doc_id <> source_id").select("doc_id", "source_id", "place", "there").union(joint_matches(repeated))
                     .groupBy("doc_id", "source_id").agg(F.collect_list(F.struct("place", "there")).alias("matches"))
                     .filter(F.size("matches") > 1))
    chains = materialise(pairs.mapInArrow(_chains, "doc_id bigint, source_id bigint, a bigint, b bigint, c bigint, d bigint")
                              .withColumn("chain", F.xxhash64("doc_id", "source_id", "a", "c")), "chains")
    wanted = (chains.select("chain", F.lit(False).alias("is_source"), "doc_id", F.col("a").alias("first"), F.col("b").alias("last"))
                    .union(chains.select("chain", F.lit(True), "source_id", "c", "d")))
    # A text meets all its stretches at once, or a part of them, so the source of many passages is not copied for each.
    wanted = (wanted.groupBy("doc_id", F.pmod("chain", F.lit(STRETCH_PARTS)))
                    .agg(F.collect_list(F.struct("chain", "is_source", "first", "last")).alias("wanted")))
    cut = (wanted.join(docs, "doc_id").select("wanted", "text")
                 .mapInArrow(_cut_words, "chain bigint, is_source boolean, words binary"))
    sides = cut.groupBy("chain").agg(F.max(F.when(~F.col("is_source"), F.col("words"))).alias("here"),
                                     F.max(F.when(F.col("is_source"), F.col("words"))).alias("there"))
    return chains.join(sides, "chain").mapInArrow(
        _aligned, "doc_id bigint, first_word bigint, n_words bigint, source_id bigint, source_first_word bigint, "
                  "source_words bigint, identity double").distinct()


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of all documents that repeat an earlier document."""
    return repeated_passages(read_table(spark, root, "documents", ["doc_id", "text"]))


def cut_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of the (first, number) spans and the white space after them."""
    raw = text.encode()
    starts = [m.start() for m in WORD.finditer(raw)] + [len(raw)]
    kept, at = [], 0
    for first, n in sorted(spans):
        a, b = starts[min(first, len(starts) - 1)], starts[min(first + n, len(starts) - 1)]
        if a > at:
            kept.append(raw[at:a])
        at = max(at, b)
    return b"".join([*kept, raw[at:]]).decode()


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with each repeated passage left only where it occurs first; ``n_chars`` follows the text.

    All other columns stay as they are, whatever their names."""
    free = "_" * (1 + max(map(len, docs.columns)))  # longer than every name in use
    spans = (repeated_passages(docs).groupBy(F.col("doc_id").alias(f"{free}of"))
             .agg(F.collect_list(F.struct("first_word", "n_words")).alias(free)))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t if t is None or not s else cut_spans(t, [(x["first_word"], x["n_words"]) for x in s])
                     for t, s in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    joined = docs.join(spans, docs["doc_id"] == spans[f"{free}of"], "left").select(*[docs[c] for c in docs.columns], free)
    out = joined.mapInArrow(rewrite, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
