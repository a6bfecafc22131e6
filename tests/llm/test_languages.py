import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgewise.llm import languages

# Made-up languages: each has syllables of its own.
SYLLABLES = {"aa": ["the", "ing", "wh", "on", "er"], "bb": ["ción", "de", "os", "ñe", "ja"], "cc": ["ung", "sch", "ü", "ei", "de"]}


def made_up_text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, lang, rng.randint(3, 120)), lang if i % 10 else None, "x")
            for i, lang in enumerate(rng.choices(list(SYLLABLES), k=900))]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string").repartition(5)


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    network = languages.LanguageNetwork(["a", "b", "c"], 4)
    xs = rng.integers(0, 5, (7, 6))
    xs[4:, 2] = xs[2:, 3] = languages.PAD
    language = rng.integers(0, 3, 6)
    # In double precision, so that small differences count.
    network.out, network.bias = network.out.astype(float), network.bias.astype(float)
    for reader in network.readers:
        reader.tables, reader.links = reader.tables.astype(float), reader.links.astype(float)
    for w, g in zip(network.weights(), network.loss(xs, language)[1]):
        for _ in range(12):
            at = tuple(rng.integers(0, n) for n in w.shape)
            if w.shape[-2:] == (languages.PAD + 1, 4):
                at = (at[0], int(rng.integers(0, 5)), at[2])
            old, sides = w[at], []
            for shift in (1e-3, -1e-3):
                w[at] = old + shift
                sides.append(network.loss(xs, language)[0])
            w[at] = old
            assert abs((sides[0] - sides[1]) / 2e-3 - g[at]) < 1e-4 + 0.01 * abs(g[at])


def test_labels_do_not_depend_on_padding_or_neighbours():
    network = languages.LanguageNetwork(["a", "b"])
    texts = [b"one", b"", b"x" * 1000, "é ü".encode(), b"y" * languages.WINDOW]
    together = network.probabilities(np.frombuffer(b"".join(texts), np.uint8), np.array([len(t) for t in texts]))
    for t, p in zip(texts, together):
        if t:
            alone = network.probabilities(np.frombuffer(t, np.uint8), np.array([len(t)]))[0]
            assert np.allclose(p, alone, atol=1e-5) and abs(p.sum() - 1) < 1e-5


def test_held_out_accuracy(docs):
    network = languages.train_network(docs.filter(~languages.in_test_fold()))
    got = languages.predict_languages(docs, network).join(docs.select("doc_id", "lang"), "doc_id").filter("lang is not null").toPandas()
    held = got[[zlib.crc32(str(i).encode()) % 3 == 1 for i in got["doc_id"]]]
    assert len(held) > 200 and (held["lang"] == held["lang_pred"]).mean() > 0.97
    assert got["score"].between(0, 1).all()
    odd = docs.sparkSession.createDataFrame([(1, None), (1, ""), (None, "12 -- 34"), (2, "thewhon " * 50_000), (2, "thewhon " * 50_000)],
                                            "doc_id bigint, text string")
    assert sorted(r["lang_pred"] for r in languages.predict_languages(odd, network).collect()) == ["aa", "aa", "und", "und", "und"]


def test_nothing_to_learn_from(docs, no_docs):
    assert languages.train_network(no_docs) is None
    assert languages.train_network(docs.withColumn("lang", F.lit(None).cast("string"))) is None
    assert {r["lang_pred"] for r in languages.predict_languages(docs, None).collect()} == {"und"}
    assert languages.predict_languages(no_docs, None).count() == 0
