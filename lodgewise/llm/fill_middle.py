"""Fill-in-the-middle rearrangement: documents cut between lines and put in prefix-suffix order.

A document's line boundaries are kept in a learned rank index: straight segments
predict the offset of the boundary with a given rank to within ``MAX_ERROR``
characters, and a stored residual of two bytes per line makes each prediction
exact.  Both cuts of a document are looked up there.

A text that is empty, or that contains one of the markers already, is left plain,
so ``restored_text`` can always rebuild the original.  A null text counts as empty and
a missing id as an empty one.  Each input row gives one row, repeated rows
included, and further columns of the input are ignored.  An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs
from lodgewise.sources.tables import read_table

MAX_ERROR = 1_000
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SCHEMA = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


class RankIndex(NamedTuple):
    """Offsets by rank, as straight segments and what they miss."""

    first: np.ndarray  # first rank of each segment
    start: np.ndarray  # offset there
    slope: np.ndarray
    residual: np.ndarray  # of every rank

    def predict(self, rank: int) -> int:
        s = int(np.searchsorted(self.first, rank, "right")) - 1
        return int(self.start[s] + self.slope[s] * (rank - self.first[s]))

    def offset(self, rank: int) -> int:
        return self.predict(rank) + int(self.residual[rank])


def fit_ranks(offsets: np.ndarray, max_error: int = MAX_ERROR) -> RankIndex:
    """Fewest segments from left to right that stay within ``max_error`` of every offset.

    A segment grows as long as some slope from its first point suits all its points.
    """
    first, slope, at = [], [], 0
    while at < len(offsets):
        low, high, end, step = -np.inf, np.inf, at + 1, 64
        while end < len(offsets):
            stop = min(len(offsets), end + step)
            run, rise = np.arange(end - at, stop - at), offsets[end:stop] - offsets[at]
            lows = np.maximum(np.maximum.accumulate((rise - max_error) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + max_error) / run), high)
            fits = int(np.count_nonzero(lows <= highs))
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if end < stop:
                break
            step *= 2
        first.append(at)
        slope.append((low + high) / 2 if end > at + 1 else 0.0)
        at = end
    first, slope = np.array(first, np.int64), np.array(slope)
    ranks = np.arange(len(offsets))
    of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(offsets))))
    predicted = (offsets[first][of] + slope[of] * (ranks - first[of])).astype(np.int64)
    return RankIndex(first, offsets[first], slope, (offsets - predicted).astype(np.int16))


def line_boundaries(text: str) -> np.ndarray:
    """Character offsets before, between and after the lines; a line keeps its line feed."""
    ends = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 10) + 1
    last = [len(text)] if text and not text.endswith("\n") else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: str, doc_id: int | None, seed: int, percent: int, spm_percent: int) -> tuple:
    """(number of lines, form, characters of the prefix and of the middle, new text)."""
    boundaries = line_boundaries(text)
    n = len(boundaries) - 1
    cut_a, cut_b, chance, order = draws(doc_id, seed)
    if not text or chance % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = fit_ranks(boundaries)
    a, b = (index.offset(r) for r in sorted((cut_a % (n + 1), cut_b % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < spm_percent:
        return n, "spm", a, b - a, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", a, b - a, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, seed: int = 0, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Each document's new text in ``output``, with its form and the lengths of its parts.

    Of all documents ``percent`` are rearranged, and ``spm_percent`` of these begin
    with the suffix.  The cuts depend on the seed and the id alone, so each epoch
    can take a seed of its own.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_runs(batches):
            rows = [(i, *rearrange(t, i, seed, percent, spm_percent)) for i, t in zip(ids, texts.to_pylist())]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(cut, SCHEMA)


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from the new one and its form alone."""
    def between(before: str, after: str | None) -> Column:
        rest = F.split_part(output, F.lit(before), F.lit(2))
        return F.split_part(rest, F.lit(after), F.lit(1)) if after else rest

    psm = F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def document_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Forms and lengths of all documents with seed 7, and digests of the new and the restored texts."""
    out = fill_in_middle(read_table(spark, root, "documents", ["doc_id", "text"]), seed=7)
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("output"), 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
