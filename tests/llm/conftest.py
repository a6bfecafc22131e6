import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, block int, id string, words string"


def sentence(rng: random.Random, n: int) -> str:
    # Made-up words with a share of common English ones.
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else
                    "".join(rng.choice(["ka", "lo", "mi", "ru", "te", "so", "na"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Documents made up for the tests: plain, empty, null, very long, repeated, edited and unusual texts."""
    rng = random.Random(7)
    plain = [sentence(rng, rng.randint(30, 300)) for _ in range(30)]
    passage = sentence(rng, 90)
    edited = plain[0].split(" ")
    edited[len(edited) // 2] = "changed"
    texts = [*plain, plain[0], plain[0], " ".join(edited), plain[1] + " " + passage, passage + " " + plain[2],
             sentence(rng, 20_000), "x" * 5_000, None, None, "", "", " \n\t ", "one", "two words", "日本語 のテキスト 😀", "é" * 200,
             "same line of text here\n" * 30, "Released under the MIT License.\n" + plain[3]]
    return [(i * 3, t, rng.choice(["en", "de", None]), None, None if t is None else len(t), 1, "x", "y")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
