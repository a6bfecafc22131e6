import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgewise.llm import fill_middle


def expected(doc_id, text, seed):
    """Form, parts and new text, by matching the lines one after the other."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def lined_rows(odd_rows):
    extra = ["a\nb\n\nc", "\n", "\n\n\n", "no feed at the end\nlast", "é\n😀\n<\nS>\n", "has <M> inside\nline", "<P", "x<\n<S\n<M"]
    extra.append("\n".join("w" * (i * 7919 % 3000) for i in range(2000)))  # lines of very unequal length
    return [(r[0], r[1]) for r in odd_rows] + [(1000 + i, t) for i, t in enumerate(extra)] + [(1000, "a\nb\n\nc")]


def test_cuts_equal_those_found_line_by_line(spark, lined_rows):
    docs = spark.createDataFrame(lined_rows, "doc_id bigint, text string").withColumn("output", F.lit("other")).repartition(4)
    out = fill_middle.fill_in_middle(docs, seed=7)
    got = sorted(tuple(r) for r in out.collect())
    assert got == sorted((i, *expected(i, t, 7)) for i, t in lined_rows)
    back = out.select("doc_id", fill_middle.restored_text(F.col("output"), F.col("form")).alias("text"))
    assert sorted(tuple(r) for r in back.collect()) == sorted((i, t or "") for i, t in lined_rows)


def test_share_of_plain_documents(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = {r["form"]: r["count"] for r in fill_middle.fill_in_middle(docs, 1, 60, 25).groupBy("form").count().collect()}
    assert abs(forms["plain"] - 1600) < 150 and abs(forms["spm"] - 600) < 110 and sum(forms.values()) == 4000


def test_missing_id_and_empty_table(spark, no_docs):
    row = fill_middle.fill_in_middle(spark.createDataFrame([(None, "a\nb")], "doc_id bigint, text string")).first()
    assert row["doc_id"] is None and row["n"] == 2
    assert fill_middle.fill_in_middle(no_docs).count() == 0


@pytest.mark.parametrize("steps", [[5] * 5000, [1, 5000] * 500, list(range(2000)), [0, 0, 3], [], [40_000] * 3 + [1] * 3000])
def test_rank_index_is_exact_and_its_error_bounded(steps):
    offsets = np.append(0, np.cumsum(steps)).astype(np.int64)
    index = fill_middle.fit_ranks(offsets, 100)
    assert [index.offset(r) for r in range(len(offsets))] == offsets.tolist()
    assert np.abs(index.residual).max() <= 101
    if len(set(steps)) == 1:
        assert len(index.first) == 1
