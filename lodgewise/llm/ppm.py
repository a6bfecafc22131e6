"""Language-model scores by prediction by partial matching over bytes.

The running text of a document is its words, A-Z in lower case, with one space
between them and one end symbol after the last.  The model is a trie of the strings
of up to seven bytes in the training texts.  A symbol is looked up after the six bytes
before it.  If it has been seen there, it gets its share of that context's count
less a discount.  If not, the discounts together are the chance to escape to the
context that is one byte shorter.  There, symbols that the longer context would have
given are excluded.  After the shortest context, all unseen bytes are equally likely.
A shorter context counts how many different longer ones a symbol has followed.

Only the distinct strings of a corpus are scored, each once.  They are dealt by
the three bytes before the symbol, so that a task holds all contexts it needs but
the shortest, which have a table bounded by the number of three-byte strings.  The
frequent strings are then sent to the texts; the rare ones meet them in a join.

Training texts are those whose ``crc32(doc_id)`` modulo 7 is not 2.  The tokens
of a text are its words and one end token.  A null or empty text is its end token
alone.  Rows with one id, or without an id, are scored together as one text; those
without an id are used for training.  An empty table gives an empty result.  Only
the columns ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs
from lodgewise.llm.store import materialise
from lodgewise.sources.tables import read_table

ORDER = 6
NEAR = 3
DISCOUNT = 0.5
FREQUENT_WORDS, FREQUENT_STRINGS = 500_000, 4_000_000
RUN_BYTES = 2_000_000
HELD_STRINGS = 3_000_000
END = "\n"


def _last(strings: np.ndarray, length: int) -> np.ndarray:
    return strings & ((1 << 8 * length) - 1)


def _cut(texts: pa.Array) -> pa.Array:
    """The words of each text; an empty text has one empty word."""
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))


def _tokens(cut: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Codes of all tokens (the end token included), the text of each, and the distinct tokens as bytes."""
    counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = pc.list_flatten(cut).dictionary_encode()
    codes, of = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(counts)), counts)
    # The end token is the empty word.  An empty text has been cut into one already.
    words = coded.dictionary
    end = pc.index(words, pa.scalar("", words.type)).as_py()
    if end < 0:
        end, words = len(words), pa.concat_arrays([words, pa.array([""], words.type)])
    empty = np.zeros(len(counts), bool)
    empty[of[codes == end]] = True
    full = np.flatnonzero(~empty)
    return np.concatenate([codes, np.full(len(full), end)]), np.concatenate([of, full]), words.cast(pa.binary())


def _strings(cut: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of the running texts behind the ``ORDER`` bytes before it, as one number, and the text of each."""
    as_text = lambda x: pa.scalar(x, pa.large_string())
    words = pc.binary_join(cut.cast(pa.list_(pa.string())), " ").cast(pa.large_string())
    running = pc.binary_join_element_wise(as_text(END * 7), words, as_text(END), as_text(""))
    lengths = pc.binary_length(running).to_numpy(zero_copy_only=False).astype(np.int64)
    # Eight bytes are read at every place; of these the last ORDER + 1 are the string.
    windows = np.ndarray(int(lengths.sum()) - 7, ">i8", running.buffers()[2], strides=(1,))
    inside = np.ones(len(windows) + 7, bool)
    inside[((np.cumsum(lengths) - lengths)[:, None] + np.arange(7)).ravel()] = False
    return _last(windows[inside[7:]].astype(np.int64), ORDER + 1), np.repeat(np.arange(len(lengths), dtype=np.int32), lengths - 7)


def is_training(doc_id: int | None) -> bool:
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 != 2


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_runs(batches, RUN_BYTES):
        codes, of, words = _tokens(_cut(texts))
        trained = np.array([is_training(i) for i in ids])[of]
        yield pa.RecordBatch.from_arrays([words, *[pa.array(np.bincount(c, minlength=len(words))) for c in (codes[trained], codes)]],
                                         ["word", "n", "times"])


def _merge(parts: list[tuple]) -> list[tuple]:
    """One table of distinct strings with their counts from several sorted ones."""
    strings = np.concatenate([p[0] for p in parts])
    order = np.argsort(strings, kind="stable")
    strings = strings[order]
    first = np.flatnonzero(np.diff(strings, prepend=-1))
    return [(strings[first], *[np.add.reduceat(np.concatenate([p[i] for p in parts])[order], first, dtype=np.int32) for i in (1, 2)])]


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def rows() -> Iterator[pa.RecordBatch]:
        for table in held:
            for at in range(0, len(table[0]), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(x[at:at + 100_000].astype(np.int64)) for x in table], ["string", "n", "times"])

    for ids, texts in text_runs(batches, RUN_BYTES):
        strings, of = _strings(_cut(texts))
        trained = np.array([is_training(i) for i in ids])[of]
        for part, learnt in ((strings[trained], 1), (strings[~trained], 0)):
            if len(part):
                distinct, times = np.unique(part, return_counts=True)
                times = times.astype(np.int32)
                held.append((distinct, times * np.int32(learnt), times))
        if sum(len(x[0]) for x in held) > HELD_STRINGS:
            held = _merge(held)
            if len(held[0][0]) > HELD_STRINGS // 2:
                yield from rows()
                held = []
    if held:
        held = _merge(held)
        yield from rows()


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Value of each wanted key, 0 where the sorted ``keys`` lack it."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def log_probabilities(strings: np.ndarray, counts: np.ndarray, near: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of each string after the bytes before it.

    ``strings`` are sorted, and hold every trained string whose last ``NEAR`` bytes before the
    symbol occur in them; ``counts`` are 0 for those not trained.  ``near`` has
    the trained strings of ``NEAR`` bytes, sorted, with their counts.
    """
    score, done = np.zeros(len(strings)), np.zeros(len(strings), bool)
    seen, n = strings[counts > 0], counts[counts > 0]
    longer = None
    for order in range(ORDER, -1, -1):
        if order < ORDER:
            above = seen
            if order == NEAR - 1:
                seen, n = near
            else:
                seen, n = np.unique(_last(seen, order + 1), return_counts=True)
        if not len(seen):
            continue
        contexts, first = np.unique(seen >> 8, return_index=True)
        total, kinds = np.add.reduceat(n, first), np.diff(np.append(first, len(seen)))
        here = _last(strings, order + 1)
        left, others = _find(contexts, total, here >> 8), _find(contexts, kinds, here >> 8)
        if longer is not None:
            # Take out what the context that is one byte longer would have given.
            at, begin, known = longer
            context = _last(strings, order + 2) >> 8
            left = left - _find(at, np.add.reduceat(_find(seen, n, _last(above, order + 1)), begin), context)
            others = others - _find(at, known, context)
        found = _find(seen, n, here)
        open_ = ~done & (others > 0)
        hit, escape = open_ & (found > 0), open_ & (found == 0)
        score[hit] += np.log10((found[hit] - DISCOUNT) / left[hit])
        score[escape] += np.log10(DISCOUNT * others[escape] / left[escape])
        done |= hit
        longer = contexts, first, kinds
    score[~done] -= np.log10(256 - len(seen))
    return score


def _score_strings(batches: Iterator[pa.RecordBatch], near) -> Iterator[pa.RecordBatch]:
    """Scores of strings that arrive in order of ``tail``, with all strings of a tail in one task."""
    held: list[pa.RecordBatch] = []

    def scored(table: pa.Table) -> pa.RecordBatch:
        strings, n, times = (table.column(c).to_numpy() for c in ("string", "n", "times"))
        order = np.argsort(strings)
        return pa.RecordBatch.from_arrays([pa.array(strings[order]), pa.array(times[order]),
                                           pa.array(log_probabilities(strings[order], n[order], near.value))], ["string", "times", "score"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= 500_000:
            table = pa.Table.from_batches(held)
            tails = table.column("tail").to_numpy()
            whole = int(np.searchsorted(tails, tails[-1]))
            if whole:
                yield scored(table.slice(0, whole))
                held = table.slice(whole).to_batches()
    if sum(map(len, held)):
        yield scored(pa.Table.from_batches(held))


def _look_up(batches: Iterator[pa.RecordBatch], frequent_words, frequent_strings) -> Iterator[pa.RecordBatch]:
    """Sums over the frequent words and strings of each text, and a row for each other one in it."""
    words, known, base = frequent_words.value
    keys, scores = frequent_strings.value
    place = {w: i for i, w in enumerate(words)}
    names = ["doc_id", "word", "string", "times", "n_tokens", "n_known", "base_score", "score"]
    for ids, texts in text_runs(batches, RUN_BYTES):
        cut, doc_ids = _cut(texts), pa.array(ids, pa.int64())
        codes, of, distinct = _tokens(cut)
        at = np.array([place.get(w, -1) for w in distinct.to_pylist()], np.int64)[codes]
        common = at >= 0
        sums = [np.bincount(of, minlength=len(ids)), np.bincount(of[common], known[at[common]], len(ids)).astype(np.int64),
                np.bincount(of[common], base[at[common]], len(ids))]
        cells, times = np.unique(of[~common] * len(distinct) + codes[~common], return_counts=True)
        doc, code = np.divmod(cells, len(distinct))
        rare = [(doc, distinct.take(pa.array(code)), pa.nulls(len(doc), pa.int64()), times)]

        total = np.zeros(len(ids))
        for at in range(0, len(ids), 256):  # a string has seven bytes, which leaves one for the text
            strings, of = _strings(cut.slice(at, 256))
            cells, times = np.unique(strings.view(np.uint64) << np.uint64(8) | of.astype(np.uint64), return_counts=True)
            strings, doc = (cells >> np.uint64(8)).view(np.int64), (cells & np.uint64(255)).astype(np.int64) + at
            first = np.flatnonzero(np.diff(strings, prepend=-1))
            # A probability of 1 is never given, so a score of 0 marks a rare string.
            score = np.repeat(_find(keys, scores, strings[first]), np.diff(np.append(first, len(strings))))
            total += np.bincount(doc, score * times, len(ids))
            missing = score == 0
            rare.append((doc[missing], pa.nulls(int(missing.sum()), pa.binary()), pa.array(strings[missing]), times[missing]))
        sums.append(total)

        yield pa.RecordBatch.from_arrays([doc_ids, pa.nulls(len(ids), pa.binary()), pa.nulls(len(ids), pa.int64()),
                                          pa.nulls(len(ids), pa.int64()), *map(pa.array, sums)], names)
        for doc, word, string, times in rare:
            if len(doc):
                empty = [pa.nulls(len(doc), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(doc)), word, string, pa.array(times), *empty], names)


def _frequent(table: DataFrame, most: int) -> DataFrame:
    """The rows of the greatest ``times``, down to a power of two that leaves at most ``most`` of them."""
    size = F.floor(F.log2("times"))
    least, rows = 64, 0
    for r in table.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        rows += r["count"]
        if rows > most:
            break
        least = r["size"]
    return table.filter(size >= least)


def score_documents(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the log10 probability under word frequencies with one added
    to each count, ``score`` that of the byte model.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2, F.lit(False))
    sums = [F.sum(c).alias(c) for c in ("n", "times")]

    words = materialise(docs.mapInArrow(_count_words, "word binary, n bigint, times bigint").groupBy("word").agg(*sums), "words")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    words = words.select("word", "times", (F.col("n") > 0).cast("bigint").alias("known"),
                         F.log10((F.col("n") + 1) / F.lit(float(total + kinds + 1))).alias("base"))

    strings = materialise(docs.mapInArrow(_count_strings, "string bigint, n bigint, times bigint").groupBy("string").agg(*sums), "strings")
    ending = lambda length: F.col("string").bitwiseAND(F.lit((1 << 8 * length) - 1))
    near = (strings.filter("n > 0").select(ending(NEAR + 1).alias("string")).distinct()
                   .groupBy(ending(NEAR).alias("string")).count().orderBy("string").toArrow())
    near = spark.sparkContext.broadcast(tuple(near.column(i).to_numpy() for i in range(2)))
    tail = F.shiftright(ending(NEAR + 1), 8)
    scored = materialise(strings.withColumn("tail", tail).repartition("tail").sortWithinPartitions("tail")
                                .mapInArrow(lambda b: _score_strings(b, near), "string bigint, times bigint, score double"), "string-scores")

    common = _frequent(words, FREQUENT_WORDS).toArrow()
    frequent_words = spark.sparkContext.broadcast((common.column("word").to_pylist(), *[common.column(c).to_numpy() for c in ("known", "base")]))
    common = _frequent(scored, FREQUENT_STRINGS).select("string", "score").toArrow()
    keys, values = (common.column(c).to_numpy() for c in ("string", "score"))
    order = np.argsort(keys)
    frequent_strings = spark.sparkContext.broadcast((keys[order], values[order]))

    found = materialise(docs.mapInArrow(lambda b: _look_up(b, frequent_words, frequent_strings),
                                        "doc_id bigint, word binary, string bigint, times bigint, n_tokens bigint, n_known bigint, "
                                        "base_score double, score double"), "text-sums")
    none = F.lit(0).cast("bigint").alias("n_tokens")
    rare_words = (found.filter("word is not null").select("doc_id", "word", F.col("times").alias("k")).join(words, "word")
                       .select("doc_id", none, (F.col("k") * F.col("known")).alias("n_known"), (F.col("k") * F.col("base")).alias("base_score"),
                               F.lit(0.0).alias("score")))
    rare_strings = (found.filter("string is not null").select("doc_id", "string", F.col("times").alias("k"))
                         .join(scored.select("string", F.col("score").alias("each")), "string")
                         .select("doc_id", none, F.lit(0).cast("bigint").alias("n_known"), F.lit(0.0).alias("base_score"),
                                 (F.col("k") * F.col("each")).alias("score")))
    parts = ["n_tokens", "n_known", "base_score", "score"]
    whole = found.filter("word is null and string is null").select("doc_id", *parts)
    return (whole.union(rare_words).union(rare_strings).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in parts])
                 .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                         "base_score", "score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents."""
    return score_documents(read_table(spark, root, "documents", ["doc_id", "text"]))
