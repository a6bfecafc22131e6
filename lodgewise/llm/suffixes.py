"""Exact removal of repeated strings by sorting suffixes, deep and shallow.

A byte is removed when it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same document.

Only suffixes that can matter are sorted.  Every string of ``LENGTH`` bytes has
an anchor, its ``GRAM``-byte piece with the smallest hash, and equal strings have equal
anchors.  Strings whose anchor occurs once in the corpus are therefore unique.
The others meet, by anchor, as short stretches of text.  There all suffixes that begin a
string are sorted to ``SHALLOW`` bytes by multikey quicksort, whose characters are
eight bytes wide; what still shares its beginning with others is ordered by
blind tries.  Neighbours that agree over ``LENGTH`` bytes are repeats, and the
earliest of them stays.

Of equal stretches that a task reads, only the earliest is sent on to be sorted, so a
string that many documents share does not fill one task.

Null and empty texts have no bytes.  Rows without an id are not compared, and
lose nothing.  Rows that share an id are compared like documents of their own, so a
repeated row loses what its first copy keeps.  Further columns are ignored, and an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs
from lodgewise.llm.store import materialise
from lodgewise.sources.tables import read_table

LENGTH = 100
GRAM = 32
SHALLOW = 64
BLOCK_BYTES = 4_000_000


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one big-endian number; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(LENGTH + 8, np.uint8)])
    return np.ndarray(len(data) + LENGTH, ">u8", padded, strides=(1,)).astype(np.uint64)


def anchored_strings(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: (anchor hash, text number, first start in it, number of starts)."""
    ends = np.cumsum(lengths)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    v = _eights(data)
    h = np.zeros(len(data), np.uint64)
    for i in range(0, GRAM, 8):
        h = (h ^ v[i:i + len(data)]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    # Smallest hash among the pieces of each string; the place breaks ties, leftmost first.
    low = np.uint64((1 << 24) - 1)
    m = (h & ~low) | (np.arange(len(h), dtype=np.uint64) & low)
    pieces, span = LENGTH - GRAM + 1, 1
    while 2 * span <= pieces:
        m = np.minimum(m[:-span], m[span:])
        span *= 2
    m = np.minimum(m[:len(m) - (pieces - span)], m[pieces - span:]) if pieces > span else m
    start = np.arange(len(m))
    anchor = start + (((m & low).astype(np.int64) - start) & int(low))
    text = np.searchsorted(ends, start, "right")
    inside = start + LENGTH <= ends[np.minimum(text, len(ends) - 1)]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return (h[anchor[first]].view(np.int64), text[first], start[first] - (ends - lengths)[text[first]],
            np.diff(np.append(first, len(start))))


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    raw = texts.cast(pa.large_binary())
    return np.frombuffer(b"".join(raw.to_pylist()), np.uint8), pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_runs(batches, BLOCK_BYTES):
        gram, text, start, n = anchored_strings(*_bytes_of(texts))
        # Of an anchor that occurs more than once here, one row is compared with other
        # tasks' rows.  The others are known to be shared and are dealt out evenly.
        _, first, which, times = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
        speaks = np.zeros(len(gram), bool)
        speaks[first] = True
        spread = (text * 1_000_003 + start) * np.int64(0x9E3779B97F4A7C1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.where(speaks, gram, spread)), pa.array(gram, mask=speaks), pa.array(times[which] > 1),
            pa.array(ids, pa.int64()).take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int16))],
            ["route", "gram", "known", "doc_id", "start", "n"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by route, those whose anchor another row has too."""
    held, before = None, None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        route = table.column(0).to_numpy()
        same = route[1:] == route[:-1]
        keep = np.concatenate([[route[0] == before], same]) | np.append(same, False) | table.column(2).to_numpy()
        # The last row waits for its successor.
        yield from _with_gram(table.slice(0, len(table) - 1).filter(pa.array(keep[:-1])))
        held = table.slice(len(table) - 1).combine_chunks().to_batches()[0]
        before = route[-2] if len(route) > 1 else before
    if held is not None and (held.column(2)[0].as_py() or held.column(0)[0].as_py() == before):
        yield from _with_gram(pa.Table.from_batches([held]))


def _with_gram(table: pa.Table) -> list[pa.RecordBatch]:
    gram = pc.coalesce(table.column("gram"), table.column("route"))
    return pa.table([gram, *[table.column(c) for c in ("doc_id", "start", "n")]], names=["gram", "doc_id", "start", "n"]).to_batches()


def _blind_order(strings: list[bytes]) -> list[int]:
    """Order of strings of one length by a blind trie.

    A node knows at which byte its branches differ, and no more.  A new string
    goes down blindly, is compared once with the leaf it reaches, and branches off
    where it first differs.
    """
    root: list = [len(strings[0]), {}, [0]]  # [byte that branches, branches, strings of a leaf]
    for i, s in enumerate(strings[1:], 1):
        node = root
        while node[1]:
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        other = strings[node[2][0]]
        if other == s:
            node[2].append(i)
            continue
        at = next(k for k in range(len(s)) if s[k] != other[k])
        node = root
        while node[0] < at:
            node = node[1][s[node[0]]]
        if node[0] == at:
            node[1][s[at]] = [len(s), {}, [i]]
        else:
            node[:] = [at, {other[at]: node[:], s[at]: [len(s), {}, [i]]}, []]
    order: list[int] = []
    stack = [root]
    while stack:
        _, branches, leaf = stack.pop()
        order += leaf
        stack += [branches[b] for b in sorted(branches, reverse=True)]
    return order


def sort_suffixes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share all of their first ``LENGTH`` bytes with another one.

    Returns their places in ``starts`` in sorted order, and a group number for each
    set of equal ones.
    """
    v = _eights(data)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        key = v[starts[rows] + depth]
        order = np.lexsort((key, group))
        rows, group, key = rows[order], group[order], key[order]
        new = np.ones(len(rows), bool)
        new[1:] = (group[1:] != group[:-1]) | (key[1:] != key[:-1])
        number = np.cumsum(new) - 1
        several = np.bincount(number, minlength=1)[number] > 1 if len(rows) else new
        rows, group = rows[several], number[several]
    # Most of what is left equals the first of its group in all other bytes.
    if not len(rows):
        return rows, group
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    head = rows[first][np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1]
    equal = np.ones(len(rows), bool)
    for depth in (*range(SHALLOW, LENGTH - 8, 8), LENGTH - 8):
        equal &= v[starts[rows] + depth] == v[starts[head] + depth]
    uneven = np.zeros(int(group.max()) + 1, bool)
    uneven[group[~equal]] = True
    deep = uneven[group]
    out_rows, out_group = [rows[~deep]], [2 * LENGTH * len(starts) + group[~deep]]
    raw = data.tobytes()
    left, number = rows[deep], group[deep]
    cuts = np.flatnonzero(np.r_[True, number[1:] != number[:-1], True]) if len(left) else np.zeros(0, np.int64)
    serial = 0
    for a, b in zip(cuts, cuts[1:]):
        members = left[a:b]
        tails = [raw[s + SHALLOW:s + LENGTH] for s in starts[members].tolist()]
        order = _blind_order(tails)
        numbers = []
        for i, j in zip([order[0], *order], order):
            serial += tails[i] != tails[j]
            numbers.append(serial)
        serial += 1
        out_rows.append(members[order])
        out_group.append(np.array(numbers))
    rows, group = np.concatenate(out_rows), np.concatenate(out_group)
    _, number, times = np.unique(group, return_inverse=True, return_counts=True)
    several = times[number] > 1
    return rows[several], number[several]


def later_copies(gram: np.ndarray, doc: np.ndarray, start: np.ndarray, text: pa.Array) -> np.ndarray:
    """Marks stretches that equal an earlier one of the same anchor."""
    code = text.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    order = np.lexsort((start, doc, code, gram))
    later = np.zeros(len(order), bool)
    later[order[1:]] = (gram[order][1:] == gram[order][:-1]) & (code[order][1:] == code[order][:-1])
    return later


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run of strings with a shared anchor.

    A later copy has its length instead, and a number of its own in place of the anchor."""
    for whole in batches:
        texts = whole.column(1).cast(pa.large_binary())
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            per_text = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
            runs = pc.list_flatten(batch.column(2))
            gram, start, n = (runs.field(i).to_numpy().astype(np.int64) for i in range(3))
            doc = np.repeat(batch.column(0).to_numpy(), per_text)
            size, cut, i = n + LENGTH - 1, [], 0
            for raw, k in zip(texts.slice(at, 500).to_pylist(), per_text.tolist()):
                cut += [raw[s:s + m] for s, m in zip(start[i:i + k].tolist(), size[i:i + k].tolist())]
                i += k
            text = pa.array(cut, pa.binary())
            later = later_copies(gram, doc, start, text)
            route = np.where(later, (doc * 1_000_003 + start) * np.int64(0x9E3779B97F4A7C1), gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(route), pa.array(doc), pa.array(start), pa.array(size, mask=~later),
                 pc.if_else(pa.array(later), pa.scalar(None, pa.binary()), text)], ["anchor", "doc_id", "start", "copied", "bytes"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges (doc_id, first, last) to remove, from stretches of which those with one anchor follow each other."""
    def found(table: pa.Table) -> pa.RecordBatch:
        gram, doc, start = (table.column(i).to_numpy() for i in range(3))
        text = table.column(4).combine_chunks()
        size = pc.coalesce(table.column(3), pc.binary_length(text).cast(pa.int64())).to_numpy()
        # Equal stretches of one anchor: all but the earliest go as a whole.
        gone = text.is_null().to_numpy(zero_copy_only=False)
        left = np.flatnonzero(~gone)
        gone[left] = later_copies(gram[left], doc[left], start[left], text.take(pa.array(left)))
        kept = np.flatnonzero(~gone)
        kept = kept[np.argsort(gram[kept], kind="stable")]
        out = [(doc[gone], start[gone], start[gone] + size[gone])]
        alone = np.ones(len(kept), bool)
        alone[1:] &= gram[kept][1:] != gram[kept][:-1]
        alone[:-1] &= gram[kept][1:] != gram[kept][:-1]
        kept = kept[~alone]
        if len(kept):
            data = np.frombuffer(b"".join(text.take(pa.array(kept)).to_pylist()), np.uint8)
            n = size[kept] - LENGTH + 1
            of = np.repeat(np.arange(len(kept)), n)
            inner = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            rows, group = sort_suffixes(data, (np.cumsum(size[kept]) - size[kept])[of] + inner)
            d, s = doc[kept][of[rows]], start[kept][of[rows]] + inner[rows]
            by_age = np.lexsort((s, d, group))
            repeat = by_age[1:][group[by_age][1:] == group[by_age][:-1]]
            d, s = d[repeat], s[repeat]
            # Neighbouring strings make one range.
            by_place = np.lexsort((s, d))
            d, s = d[by_place], s[by_place]
            new = np.ones(len(d), bool)
            new[1:] = (d[1:] != d[:-1]) | (s[1:] > s[:-1] + 1)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(d)) - 1 if len(d) else first
            out.append((d[first], s[first], s[last] + LENGTH))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*out)], ["doc_id", "first", "last"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BLOCK_BYTES:
            table = pa.Table.from_batches(held)
            gram = table.column(0).to_numpy()
            others = np.flatnonzero(gram != gram[-1])
            if len(others):
                yield found(table.slice(0, int(others[-1]) + 1))
                held = table.slice(int(others[-1]) + 1).to_batches()
                size = sum(b.nbytes for b in held)
    if size:
        yield found(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            raw, kept, at, spans, removed = r["text"].encode(), [], 0, 0, 0
            for x in sorted(r["ranges"], key=lambda x: x["first"]):
                if x["first"] > at or not spans:
                    kept.append(raw[at:x["first"]])
                    at, spans = x["first"], spans + 1
                if x["last"] > at:
                    removed += x["last"] - at
                    at = x["last"]
            kept.append(raw[at:])
            out.append((r["doc_id"], removed, spans, b"".join(kept)))
        if out:
            ids, removed, spans, rest = zip(*out)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                                              pa.array([hashlib.sha256(x).hexdigest() for x in rest])],
                                             ["doc_id", "n_removed", "n_spans", "kept_sha256"])


def repeated_ranges(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with a shared anchor, and the byte ranges (doc_id, first, last) to remove from them."""
    known = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).filter("doc_id is not null and text is not null")
    anchors = known.mapInArrow(_anchors, "route bigint, gram bigint, known boolean, doc_id bigint, start int, n smallint")
    shared = (anchors.repartition("route").sortWithinPartitions("route")
                     .mapInArrow(_shared, "gram bigint, doc_id bigint, start int, n smallint")
                     .groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "n")).alias("runs")))
    touched = materialise(known.join(shared, "doc_id").select("doc_id", "text", "runs"), "touched")
    ranges = (touched.mapInArrow(_stretches, "anchor bigint, doc_id bigint, start bigint, copied bigint, bytes binary")
                     .repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(_repeats, "doc_id bigint, first bigint, last bigint"))
    return touched.select("doc_id", "text"), ranges


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (removed runs) and the digest of the bytes that stay."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    if docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").isEmpty():
        return _remainders(docs)
    # Rows in the order of their ids get keys of their own; written once, the keys stay.
    keyed = materialise(docs.filter("doc_id is not null").repartitionByRange("doc_id")
                            .sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn("key", F.monotonically_increasing_id()), "keyed-rows")
    found = _remainders(keyed.select(F.col("key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "key")
    return keyed.select("doc_id", "key").join(found, "key").drop("key").union(_remainders(docs.filter("doc_id is null")))


def _remainders(docs: DataFrame) -> DataFrame:
    """``without_repeated_strings`` for rows with different ids or without one."""
    touched, ranges = repeated_ranges(docs)
    cut = (touched.join(ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("ranges")), "doc_id")
                  .select("doc_id", "text", "ranges")
                  .mapInArrow(_remove, "doc_id bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    whole = docs.select(F.col("doc_id").cast("bigint"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_whole"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_removed", "n_spans")],
        F.coalesce("kept_sha256", "_whole").alias("kept_sha256"))


def document_remainders(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings that occur earlier."""
    return without_repeated_strings(read_table(spark, root, "documents", ["doc_id", "text"]))
