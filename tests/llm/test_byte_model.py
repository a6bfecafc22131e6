"""The byte model against a plain version of partial matching over dictionaries."""

import collections
import math
import re

import numpy as np

from lodgewise.llm import ppm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def running(text: str | None) -> bytes:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return b"\n" * ppm.ORDER + " ".join(words).encode() + b"\n"


class PlainModel:
    """Counts of each symbol after each context of up to six bytes."""

    def __init__(self, texts: list[str | None]):
        self.after = collections.defaultdict(collections.Counter)
        level = collections.Counter()
        for text in texts:
            r = running(text)
            level.update(r[i - ppm.ORDER:i + 1] for i in range(ppm.ORDER, len(r)))
        for _ in range(ppm.ORDER + 1):
            for string, n in level.items():
                self.after[string[:-1], len(string)][string[-1]] = n
            level = collections.Counter(s[1:] for s in level)

    def log10(self, context: bytes, symbol: int) -> float:
        score, excluded = 0.0, set()
        for length in range(ppm.ORDER, -1, -1):
            seen = self.after.get((context[len(context) - length:], length + 1), {})
            left = {s: n for s, n in seen.items() if s not in excluded}
            if left:
                total = sum(left.values())
                if symbol in left:
                    return score + math.log10((left[symbol] - ppm.DISCOUNT) / total)
                score += math.log10(ppm.DISCOUNT * len(left) / total)
                excluded |= set(left)
        return score - math.log10(256 - len(excluded))

    def score(self, text: str | None) -> float:
        r = running(text)
        return sum(self.log10(r[i - ppm.ORDER:i], r[i]) for i in range(ppm.ORDER, len(r)))


def test_scores_equal_plain_model(odd_docs, odd_rows, monkeypatch):
    model = PlainModel([r[1] for r in odd_rows if ppm.is_training(r[0])])
    want = {r[0]: model.score(r[1]) for r in odd_rows}
    got = {r["doc_id"]: r["score"] for r in ppm.score_documents(odd_docs).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[i], want[i], rel_tol=1e-9) for i in want)
    # Rare strings and words take the way over the joins, with the same result.
    monkeypatch.setattr(ppm, "FREQUENT_STRINGS", 50)
    monkeypatch.setattr(ppm, "FREQUENT_WORDS", 5)
    joined = {r["doc_id"]: r["score"] for r in ppm.score_documents(odd_docs).collect()}
    assert all(math.isclose(joined[i], want[i], rel_tol=1e-9) for i in want)


def test_chances_after_a_context_sum_to_one():
    text = running("the cat sat on the mat and the cat ran to the man")
    trained = collections.Counter(int.from_bytes(text[i - ppm.ORDER:i + 1], "big") for i in range(ppm.ORDER, len(text)))
    near = np.unique([s & 0xFFFFFFFF for s in trained])
    near = np.unique(near & 0xFFFFFF, return_counts=True)
    for context in (b"\nthe ca", b" the m", b"on the", b"zz the", b"zzzzzz", b"zzzz t"):
        asked = [int.from_bytes(context[-ppm.ORDER:] + bytes([b]), "big") for b in range(256)]
        strings = np.array(sorted({*asked, *trained}), np.int64)
        score = ppm.log_probabilities(strings, np.array([trained[int(s)] for s in strings]), near)
        assert math.isclose((10 ** score[np.isin(strings, asked)]).sum(), 1, rel_tol=1e-9)


def test_word_order_counts(spark):
    # Sentences made up for the test; the last text has the words of the others in reverse.
    said = "the old house by the river was sold to a young family last year"
    rows = [*[(i, said) for i in range(20)], (100, " ".join(reversed(said.split())))]
    got = {r["doc_id"]: r for r in ppm.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert math.isclose(got[100]["base_score"], got[0]["base_score"])
    assert got[100]["score"] < got[0]["score"]


def test_rows_with_one_id_are_one_text(spark):
    rows = [(1, "one two"), (1, "one two"), (None, "three"), (2, None)]
    got = {r["doc_id"]: r["n_tokens"] for r in ppm.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: 6, None: 2, 2: 1}
