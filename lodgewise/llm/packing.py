"""Packing documents into fixed training windows by multiway differencing.

Each task tokenises its documents and packs them itself, so token ids never
leave the task.  Full windows are cut from long documents first.  What is left
of the documents is gathered into batches worth ``BATCH`` windows and divided
into near-equal windows by Karmarkar-Karp differencing: every piece starts as a
partial partition of its own, and the two partitions with the greatest
imbalance are merged again and again, the fullest windows of one onto the
emptiest of the other.  When a window comes out over capacity, the number of
windows rises and the batch is divided anew.

A null or empty text is packed as its end token alone.  An empty table gives an
empty result.  The windows depend on the order of the input files' rows, which
is the same when a lost task runs again.
"""

from __future__ import annotations

import heapq
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.batches import REMEMBERED, WordIds, text_runs
from lodgewise.sources.tables import read_table

CAPACITY = 4096
END = np.uint32(2)
PIECE = 512
BATCH = 256
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class WordEncoder:
    """Token ids of texts by a ``tokenizers`` file whose words end at white space.

    Such a tokenizer gives the same ids for a text as for its words one by one,
    so each distinct word is encoded once.  It must also part letters from
    punctuation, and keep a run of ASCII letters whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.words = WordIds(self._learn)
        self.pieces: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> list[bytes]:
        # The steps of the tokenizer one by one, as "word," and "word" share a piece.
        normal, cut = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        merge, known = self.tokenizer.model.tokenize, self.pieces
        if len(known) > REMEMBERED:
            known.clear()
        out = []
        for word in words:
            ids = []
            if word.isascii() and word.isalpha():
                pieces = [word]
            elif word.isascii() and word[:-1].isalpha() and word[-1] in ".,":
                pieces = [word[:-1], word[-1]]
            else:
                pieces = [p for p, _ in cut(word if word.isascii() else normal(word))]
            for piece in pieces:
                if piece not in known:
                    known[piece] = array("I", [t.id for t in merge(piece)]).tobytes()
                ids.append(known[piece])
            out.append(b"".join(ids))
        return out

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        # Line feeds are white space like any other; ASCII letters are lowered anyhow.
        return self.words.of_texts(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), keep_space=False)


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def difference_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """Window number of every piece, by multiway Karmarkar-Karp differencing."""
    n = len(sizes)
    # A partial partition: the loads of all windows in falling order, and for
    # each the tree of pieces in it (leaves 0 to n-1, merged nodes from n on).
    children: list[np.ndarray] = []
    count = n
    heap = []
    for i, size in enumerate(sizes):
        loads, trees = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        loads[0], trees[0] = size, i
        heap.append((-int(size), i, loads, trees))
    heapq.heapify(heap)
    serial = n
    while len(heap) > 1:
        _, _, a, ta = heapq.heappop(heap)
        _, _, b, tb = heapq.heappop(heap)
        loads, tb = a + b[::-1], tb[::-1]
        both = np.flatnonzero((ta >= 0) & (tb >= 0))
        trees = np.maximum(ta, tb)
        if len(both):
            children.append(np.stack([ta[both], tb[both]], axis=1))
            trees[both] = np.arange(count, count + len(both))
            count += len(both)
        order = np.argsort(-loads, kind="stable")
        loads, trees = loads[order], trees[order]
        heapq.heappush(heap, (int(loads[-1] - loads[0]), serial, loads, trees))
        serial += 1
    window = np.zeros(count, np.int64)
    roots = heap[0][3]
    window[roots[roots >= 0]] = np.flatnonzero(roots >= 0)
    if children:
        for node, (x, y) in zip(range(count - 1, n - 1, -1), np.concatenate(children)[::-1]):
            window[x] = window[y] = window[node]
    return window[:n]


def pack_pieces(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Window numbers with no window over ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        placed = difference_windows(sizes, windows)
        if np.bincount(placed, sizes, windows).max() <= capacity:
            return placed
        windows += 1


def _pack_partition(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    next_id = TaskContext.get().partitionId() << 40
    full, rest, waiting = [], [], 0

    def rows(found: list, places: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*zip(*found), places, offsets)], COLUMNS)

    def packed() -> pa.RecordBatch:
        nonlocal next_id
        sizes = np.array([r[2] for r in rest], np.int64)
        places = pack_pieces(sizes, capacity)
        order = np.argsort(places, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.r_[True, np.diff(places[order]) > 0]
        begun = np.maximum.accumulate(np.where(first, ends - sizes[order], 0))
        out = rows([rest[i] for i in order], places[order] + next_id, ends - sizes[order] - begun)
        next_id += int(places.max()) + 1
        return out

    for doc_ids, texts in text_runs(batches):
        for doc_id, ids in zip(doc_ids, encoder.encode_batch(texts)):
            ids = np.append(ids, END)
            total, whole = len(ids), len(ids) // capacity * capacity
            # The rest is cut into equal pieces, small enough to balance.
            parts = -(-(total - whole) // PIECE)
            cuts = [whole + (total - whole) * k // parts for k in range(parts + 1)] if parts else []
            for start in range(0, whole, capacity):
                full.append((doc_id, start, capacity, zlib.crc32(ids[start:start + capacity]), total))
            for a, b in zip(cuts, cuts[1:]):
                rest.append((doc_id, a, b - a, zlib.crc32(ids[a:b]), total))
                waiting += b - a
            if waiting >= BATCH * capacity:
                yield packed()
                rest, waiting = [], 0
        if full:
            yield rows(full, next_id + np.arange(len(full)), np.zeros(len(full), np.int64))
            next_id += len(full)
            full = []
    if rest:
        yield packed()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: where it begins and how long it is, and its place in a window."""
    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                .mapInArrow(lambda batches: _pack_partition(batches, tokenizer, capacity),
                            ", ".join(f"{c} bigint" for c in COLUMNS)))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in windows of 4,096 tokens."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
