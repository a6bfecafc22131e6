"""Byte-level BPE encoding and decoding with a segment tree over byte positions.

A text is cut by the vocabulary's split pattern and each piece is encoded on its
own: the neighbouring pair with the lowest rank is merged, the leftmost first,
until no pair has a rank.  A segment tree over the positions of a piece holds
that minimum at its root.  A merge changes the pairs at three live positions,
so it updates three leaves and their ancestors.  New pieces are encoded many at a
time: one NumPy step carries out the next merge of each of them.

Pieces that are tokens themselves keep that token, as in the tiktoken library.
A null or empty text has no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.batches import WordIds, text_runs
from lodgewise.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1) << 62
# A space with white space on both sides, or at the end after white space.
_WHITE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SPACE_IN_RUN = f"{_WHITE} (?:{_WHITE}|$)|^ (?:{_WHITE}|$)"
CELLS_AT_ONCE = 1 << 20
COLUMNS = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]


class ByteBPE:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, ranks_path: str, pattern: str = PATTERN):
        import regex

        self.split = regex.compile(pattern).findall
        with open(ranks_path, "rb") as f:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        # Every way to make a token from two others, sorted for look-up.
        pairs = [(self.ranks[t[:i]] << 32 | self.ranks[t[i:]], r) for t, r in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        table = np.array(sorted(pairs) or [(-1, -1)], np.int64)
        self.pair_keys, self.pair_ranks = table[:, 0].copy(), table[:, 1].copy()
        self.words = WordIds(self._learn)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it has none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        ids = self.byte_ids[raw]
        place = np.arange(width)
        live = place < sizes[:, None]
        after = np.broadcast_to(place + 1, (n, width)).copy()
        before = np.broadcast_to(place - 1, (n, width)).copy()
        tree = np.full((n, 2 * width), NONE)

        def leaf(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
            """Rank and position of the pair that begins at a live position."""
            right = after[rows, at]
            has = right < sizes[rows]
            rank = self._rank(ids[rows, at], ids[rows, np.where(has, right, 0)])
            return np.where(has & (rank >= 0), rank * width + at, NONE)

        rows, at = np.nonzero(live)
        tree[rows, width + at] = leaf(rows, at)
        for level in range(width.bit_length() - 2, -1, -1):
            lo = 1 << level
            tree[:, lo:2 * lo] = tree[:, 2 * lo:4 * lo].reshape(n, lo, 2).min(axis=2)

        rows = np.flatnonzero(tree[:, 1] < NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            beyond = after[rows, gone]
            ids[rows, at], after[rows, at], live[rows, gone] = rank, beyond, False
            inside = beyond < sizes[rows]
            before[rows[inside], beyond[inside]] = at[inside]
            prior = before[rows, at]
            changed = np.stack([at, gone, np.where(prior >= 0, prior, at)], axis=1)
            tree[rows, width + gone] = NONE
            tree[rows, width + at] = leaf(rows, at)
            has = prior >= 0
            tree[rows[has], width + prior[has]] = leaf(rows[has], prior[has])
            node, r = changed + width, rows[:, None]
            while node[0, 0] > 1:
                node >>= 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])
            rows = rows[tree[rows, 1] < NONE]
        flat, counts = ids[live].astype("<u4"), live.sum(axis=1)
        ends = 4 * np.cumsum(counts)
        packed = flat.tobytes()
        return [packed[b - 4 * c:b] for b, c in zip(ends.tolist(), counts.tolist())]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Ids of new words, each cut by the pattern into pieces."""
        cut = [self.split(w) for w in words]
        pieces = {p: p.encode() for found in cut for p in found}
        ids: dict[str, bytes] = {}
        by_width: dict[int, list[str]] = {}
        for piece, raw in pieces.items():
            if raw in self.ranks:
                ids[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                by_width.setdefault(max(2, 1 << (len(raw) - 1).bit_length()), []).append(piece)
        for width, found in by_width.items():
            step = max(1, CELLS_AT_ONCE // width)
            for i in range(0, len(found), step):
                part = found[i:i + step]
                ids.update(zip(part, self.merge([pieces[p] for p in part], width)))
        return [b"".join([ids[p] for p in found]) for found in cut]

    def encode_batch(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text.

        The pattern never joins a space to what stands before it, so a text may
        be cut before each space, unless that space is inside a run of white
        space.  Texts with such runs are cut as a whole.
        """
        whole = pc.match_substring_regex(texts, SPACE_IN_RUN).to_numpy(zero_copy_only=False)
        out: list = [None] * len(texts)
        for i, ids in zip(np.flatnonzero(~whole), self.words.of_texts(texts.filter(pa.array(~whole)), keep_space=True)):
            out[i] = ids
        for i, ids in zip(np.flatnonzero(whole), self._learn(texts.filter(pa.array(whole)).to_pylist())):
            out[i] = np.frombuffer(ids, "<u4")
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _bpe(path: str) -> ByteBPE:
    return ByteBPE(path)


def round_trips(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the bytes decoded from them."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks_path)
        for doc_ids, texts in text_runs(batches):
            encoded = bpe.encode_batch(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array([len(x) for x in encoded], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in encoded]),
                pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in encoded])], COLUMNS)
    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
                .mapInArrow(work, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return round_trips(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
