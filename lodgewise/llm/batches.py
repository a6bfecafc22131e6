"""Arrow batches of texts, and token ids of many texts by way of their distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 1_000_000


def text_runs(batches: Iterator[pa.RecordBatch], size: int = 8_000_000) -> Iterator[tuple[list, pa.Array]]:
    """(doc ids, texts) in runs of about ``size`` bytes of text; null texts become empty.

    The first two columns of a batch are the id and the text.
    """
    for batch in batches:
        ids, texts = batch.column(0), pc.fill_null(batch.column(1).cast(pa.large_string()), "")
        run = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield ids.slice(a, b - a).to_pylist(), texts.slice(a, b - a)


class WordIds:
    """Remembers the token ids of words and puts those of whole texts together.

    ``learn`` gives the ids of new words as little-endian 32-bit integers.
    """

    def __init__(self, learn: Callable[[list[str]], list[bytes]]):
        self.learn = learn
        self.known: dict[str, bytes] = {}

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [w for w in words if w not in self.known]
        self.known.update(zip(new, self.learn(new)))
        return [self.known[w] for w in words]

    def of_texts(self, texts: pa.Array, keep_space: bool) -> list[np.ndarray]:
        """Ids of each text, cut at single spaces.

        With ``keep_space`` a word includes the space before it.
        """
        if not len(texts):
            return []
        cut = pc.split_pattern(texts, " ")
        per_text = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = pc.list_flatten(cut).dictionary_encode()
        codes, words = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()
        ends = np.cumsum(per_text)
        if keep_space:
            first = ends - per_text
            opening = [words[c] for c in codes[first]]
            codes[first] = len(words) + np.arange(len(first))
            words = [" " + w for w in words] + opening
        found = self._look_up(words)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(sizes) - sizes
        # Copy each word's run of ids to its place in the text.
        lengths = sizes[codes]
        placed = np.cumsum(lengths)
        source = np.repeat(begins[codes] - (placed - lengths), lengths) + np.arange(placed[-1])
        ids = np.frombuffer(b"".join(found), "<u4")[source]
        return np.split(ids, placed[ends - 1][:-1])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z in lower case, and the number of words in each text.

    Words are what stands between ASCII white space.
    """
    import xxhash

    cut = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(cut).dictionary_encode()
    words = coded.dictionary.to_pylist()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = each[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.zeros(0, np.uint64)
    if "" in words:  # an empty text is cut into one empty word
        empty = pc.equal(pc.ascii_trim_whitespace(texts), "").to_numpy(zero_copy_only=False)
        ends = np.cumsum(counts)
        hashes = np.delete(hashes, (ends - counts)[empty])
        counts[empty] = 0
    return hashes, counts


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that begin at each place where so many remain."""
    n = max(0, len(words) - length + 1)
    h = np.zeros(n, np.uint64)
    for k in range(length):
        h = (h ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h * np.uint64(0xBF58476D1CE4E5B9) ^ h >> np.uint64(32)
