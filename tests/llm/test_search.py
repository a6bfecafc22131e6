import collections
import math
import random
import re

import numpy as np
import pytest

from lodgewise.llm import search
from tests.oracle import assert_same, duck_query

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    """Every document scored for every item."""
    held = [(i, collections.Counter(terms_of(t))) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    queries = collections.defaultdict(set)
    for i, text in items:
        if i is not None:
            queries[i] |= set(terms_of(text))
    out = []
    for item, terms in queries.items():
        found = []
        for doc_id, c in held:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in terms if c[t])
            if score > 0:
                found.append((-score, doc_id))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts(odd_rows):
    rng = random.Random(5)
    words = [f"W{i}é" if i % 7 == 0 else f"w{i}" for i in range(60)]
    made = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(1, 80))) for _ in range(1500)]
    return [(i, t) for i, t, *_ in odd_rows] + [(1000 + i, t) for i, t in enumerate(made)] + [(1000, made[0]), (None, made[1]), (7, "!?\x00-")]


ITEMS = [(1, "w1 w2, w3 W4 w5 w0é"), (1, "w9 w9"), (2, "the of and"), (3, None), (4, ""), (None, "w1"), (5, "nowhere"), (6, "w41 w1 w2 w3 w4 w5 w6 w8")]


@pytest.mark.parametrize("top,batch", [(5, 200), (50, 10_000)])
def test_best_documents_equal_brute_force(spark, texts, top, batch, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CHARS", 30)  # several blocks
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id bigint, text string, score int").repartition(2)
    got = search.search_documents(docs, spark.createDataFrame(ITEMS, "item_id bigint, text string"), top)
    rows = sorted(tuple(r) for r in got.collect())
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert rows == brute_force(texts, ITEMS, top) and rows


def test_bounds_hold_and_are_tighter_than_those_of_single_terms():
    rng = np.random.default_rng(2)
    doc, terms = np.nonzero(rng.random((300, 12)) < 0.4)
    scores = rng.integers(1, 1000, len(doc))
    segment = search.Segment(np.arange(300), doc, terms, scores, 12)
    table = np.zeros((300, 12), np.int64)
    table[doc, terms] = scores
    groups, bounds = segment.groups(np.arange(12))
    assert sorted(t for g in groups for t in g) == list(range(12))
    assert all(table[:, list(g)].sum(axis=1).max() == b for g, b in zip(groups, bounds))
    assert bounds.sum() < segment.most.sum()
    whole = table.sum(axis=1)
    for threshold in (1, 2000, 3500, int(whole.max()), int(whole.max()) + 1):
        found, ids = segment.search(np.arange(12), threshold)
        assert set(ids[found >= threshold]) == set(np.flatnonzero(whole >= threshold)) and (found == whole[ids])[found >= threshold].all()


def test_empty_tables(spark, no_docs, odd_docs):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert search.search_documents(no_docs, items).count() == 0
    assert search.search_documents(odd_docs, items.limit(0)).count() == 0


def test_benchmark_matches_equal_sql(spark, tiny):
    assert_same(search.benchmark_matches(spark, tiny), duck_query(tiny, search.BEST_DOCUMENTS_SQL), ["item_id", "rank"])
