"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, forwards and backwards, and
labels every byte with a probability for each language.  A document's
probability is the mean over all its bytes, so a passage in another language counts
as much as it is long.  The network is trained by backpropagation through
time on a bounded sample: at most ``SAMPLE_DOCS`` documents of each language, and of each
an excerpt of ``SAMPLE_CHARS`` characters from a place that its id decides.  Its weights
take a few kilobytes and go to every task; every text is read whole.

A text that is null or has no letter gets the language ``und`` with score 0, and so
does every text when no row is labelled.  Each input row gives one row, repeated rows
and rows without an id included.  Further columns are ignored, and an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgewise.llm.batches import text_runs
from lodgewise.sources.tables import read_table

UNKNOWN = "und"
SAMPLE_DOCS, SAMPLE_CHARS = 300, 1_000
WINDOW, STATES = 128, 12
STEPS, WINDOWS_PER_STEP, BYTES_PER_STEP, RATE = 400, 256, 64, 0.02
PAD = 256  # stands before or after a text and leaves the state as it is
AT_ONCE = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function, written over ``x``."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


class Reader:
    """Gated recurrent units that read bytes in one direction.

    ``tables`` hold what each byte adds to the update gate, the reset gate and the candidate
    state, ``links`` what the state adds.
    """

    def __init__(self, rng: np.random.Generator, states: int):
        self.tables = (rng.normal(size=(3, PAD + 1, states)) * 0.3).astype(np.float32)
        self.links = (rng.normal(size=(3, states, states)) / np.sqrt(states)).astype(np.float32)
        self.tables[:, PAD] = 0
        self.tables[0, PAD] = 60  # the update gate is 1 then: the state stays

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state after the bytes ``x``, with both gates, the candidate and its recurrent part."""
        keep, reset, new = (t.take(x, axis=0) for t in self.tables)
        keep += state @ self.links[0]
        reset += state @ self.links[1]
        past = state @ self.links[2]
        sigmoid(keep), sigmoid(reset)
        new += reset * past
        np.tanh(new, out=new)
        after = state - new
        after *= keep
        after += new
        return after, keep, reset, new, past

    def gradients(self, xs: np.ndarray, states: np.ndarray, kept: list[tuple], outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time: gradients of the tables and links.

        ``outer`` is the gradient that each state gets from its labels.
        """
        tables, links = np.zeros_like(self.tables), np.zeros_like(self.links)
        parts = np.empty((3, *outer.shape), np.float32)
        back = np.zeros_like(outer[0])
        for t in range(len(xs) - 1, -1, -1):
            keep, reset, new, past = kept[t]
            back = back + outer[t]
            into_new = back * (1 - keep) * (1 - new * new)
            into_keep = back * (states[t] - new) * keep * (1 - keep)
            into_reset = into_new * past * reset * (1 - reset)
            back = back * keep
            for k, d in enumerate((into_keep, into_reset, into_new * reset)):
                links[k] += states[t].T @ d
                back += d @ self.links[k].T
            parts[:, t] = into_keep, into_reset, into_new
        flat = xs.ravel()
        for k in range(3):
            for s in range(outer.shape[2]):
                tables[k, :, s] = np.bincount(flat, parts[k, :, :, s].ravel(), PAD + 1)
        tables[:, PAD] = 0
        return tables, links


class LanguageNetwork:
    """Both readers and the layer that turns their states into a probability for each language."""

    def __init__(self, languages: list[str], states: int = STATES, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.readers = Reader(rng, states), Reader(rng, states)
        self.out = (rng.normal(size=(2, states, len(languages))) * 0.1).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.out, self.bias, *(w for r in self.readers for w in (r.tables, r.links))]

    def labels(self, xs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(place, probabilities by language and window) of every byte, from the last place to the first."""
        forward, backward = self.readers
        state = np.zeros((xs.shape[1], self.out.shape[1]), np.float32)
        scores = np.empty((len(xs), len(self.languages), xs.shape[1]), np.float32)
        for t, x in enumerate(xs):
            state = forward.step(x, state)[0]
            np.matmul(self.out[0].T, state.T, out=scores[t])
        state = np.zeros_like(state)
        for t in range(len(xs) - 1, -1, -1):
            state = backward.step(xs[t], state)[0]
            score = scores[t]
            score += self.out[1].T @ state.T
            score += self.bias
            score -= score.max(axis=0)
            np.exp(score, out=score)
            score /= score.sum(axis=0)
            yield t, score

    def loss(self, xs: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross entropy over all bytes, and the gradient of every weight."""
        n_steps, n = xs.shape
        runs = []
        for reader, x in zip(self.readers, (xs, xs[::-1])):
            states, kept = np.zeros((n_steps + 1, n, self.out.shape[1]), np.float32), []
            for t in range(n_steps):
                states[t + 1], *rest = reader.step(x[t], states[t])
                kept.append(rest)
            runs.append((x, states, kept))
        ahead, behind = runs[0][1][1:], runs[1][1][:0:-1]
        score = ahead @ self.out[0] + behind @ self.out[1] + self.bias[:, 0]
        score = np.exp(score - score.max(axis=2, keepdims=True))
        score /= score.sum(axis=2, keepdims=True)
        real = xs != PAD
        total = real.sum()
        loss = -np.log(np.maximum(score[:, np.arange(n), language], 1e-30))[real].sum() / total
        score[:, np.arange(n), language] -= 1
        score *= real[:, :, None] / np.float32(total)
        out = np.stack([np.tensordot(h, score, ((0, 1), (0, 1))) for h in (ahead, behind)])
        grads = [out, score.sum(axis=(0, 1))[:, None]]
        for (x, states, kept), reader, outer in zip(runs, self.readers, (score @ self.out[0].T, (score @ self.out[1].T)[::-1])):
            grads += reader.gradients(x, states, kept, outer)
        return float(loss), grads

    def train(self, texts: list[bytes], language: np.ndarray, steps: int = STEPS, seed: int = 0) -> None:
        """Adam steps on windows from random places of the texts, as many of each language.

        Half of the windows are cut short at random, so short texts are learned too.
        """
        rng = np.random.default_rng(seed)
        of = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        mean, square = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for step in range(1, steps + 1):
            k = rng.integers(0, len(of), WINDOWS_PER_STEP)
            sizes = np.where(rng.random(len(k)) < 0.5, BYTES_PER_STEP, rng.integers(4, BYTES_PER_STEP, len(k)))
            xs = np.full((BYTES_PER_STEP, len(k)), PAD)
            for i, (language_of, size, text, place) in enumerate(zip(k, sizes, rng.random(len(k)), rng.random(len(k)))):
                whole = texts[of[language_of][int(text * len(of[language_of]))]]
                a = int(place * max(1, len(whole) - size + 1))
                piece = np.frombuffer(whole[a:a + size], np.uint8)
                xs[:len(piece), i] = piece
            rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, s in zip(self.weights(), self.loss(xs, k)[1], mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)

    def probabilities(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Mean label of the bytes of each text, by text and language; the texts follow each other in ``data``."""
        windows = -(-lengths // WINDOW)
        of = np.repeat(np.arange(len(lengths)), windows)
        turn = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
        begins = (np.cumsum(lengths) - lengths)[of] + turn * WINDOW
        sizes = np.minimum(lengths[of] - turn * WINDOW, WINDOW)
        order = np.argsort(-sizes, kind="stable")  # whole windows first, so few batches need padding
        total = np.zeros((len(self.languages), len(lengths)))
        for at in range(0, len(order), AT_ONCE):
            chosen = order[at:at + AT_ONCE]
            size = sizes[chosen]
            places = np.arange(size.max())[:, None]
            real = places < size
            xs = np.where(real, data[np.minimum(begins[chosen] + places, len(data) - 1)].astype(np.int64), PAD)
            label = np.zeros((len(self.languages), len(chosen)), np.float32)
            for t, score in self.labels(xs):
                label += score if size[-1] > t else score * real[t]
            for k in range(len(self.languages)):
                total[k] += np.bincount(of[chosen], label[k], len(lengths))
        return (total / np.maximum(lengths, 1)).T


def train_network(labelled: DataFrame) -> LanguageNetwork | None:
    """Network for the languages in ``lang``, trained on a bounded sample of the labelled rows."""
    rows = labelled.select("doc_id", F.col("lang").cast("string")).filter("doc_id is not null and lang is not null")
    # Most rows of a large language are ruled out by their draw before the rows of a language meet.
    rows = rows.withColumn("_draw", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40))
    enough = rows.groupBy("lang").agg((F.lit(8.0 * SAMPLE_DOCS) / F.count("*")).alias("_enough"))
    place = Window.partitionBy("lang").orderBy("_draw", "doc_id")
    chosen = (rows.join(enough, "lang").filter("_draw <= _enough")
                  .withColumn("_place", F.row_number().over(place)).filter(F.col("_place") <= SAMPLE_DOCS))
    ids = [r["doc_id"] for r in chosen.select("doc_id").distinct().collect()]
    span = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    begin = (F.pmod(F.xxhash64("doc_id"), span) + 1).cast("int")
    sample = (labelled.filter(F.col("doc_id").isin(ids) & F.col("lang").isNotNull()).filter("length(text) > 0")
              .select("doc_id", F.col("lang").cast("string"), F.substring(F.col("text"), begin, F.lit(SAMPLE_CHARS)).alias("text"))
              .distinct().orderBy("doc_id", "lang", "text").collect())
    if not sample:
        return None
    languages = sorted({r["lang"] for r in sample})
    network = LanguageNetwork(languages)
    network.train([r["text"].encode() for r in sample], np.array([languages.index(r["lang"]) for r in sample]))
    return network


def predict_languages(docs: DataFrame, network: LanguageNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (the mean probability of that language) of every row."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_runs(batches, 4_000_000):
            lang, score = np.full(len(ids), UNKNOWN, object), np.zeros(len(ids))
            raw = texts.cast(pa.large_binary()).to_pylist()
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            if network is not None and lengths.any():
                found = network.probabilities(np.frombuffer(b"".join(raw), np.uint8), lengths)
                best, some = found.argmax(axis=1), lengths > 0
                lang[some] = np.array(network.languages, object)[best[some]]
                score[some] = np.clip(found[np.arange(len(best)), best][some], 0, 1)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lang, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text").cast("string"))
    return docs.select(F.col("doc_id").cast("bigint"), lettered.alias("text")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double")


def in_test_fold(doc_id: str = "doc_id") -> Column:
    """True for the third of all ids that no training sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; the network learns from two thirds of them."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    found = predict_languages(docs, train_network(docs.filter(~in_test_fold())))
    return found.select("doc_id", in_test_fold().alias("held_out"), "lang_pred", "score")
