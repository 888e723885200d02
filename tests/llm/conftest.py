"""Small documents with odd rows; all texts and values are made up for the tests."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string, slot string, ids string, fingerprint string, text_hash string, label string, `a.b` string"


def sentence(seed: int, words: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "ne", "ru", "sa", "tu"]) for _ in range(pick.randrange(1, 5))) for _ in range(words))


def frame(spark, texts, ids=None):
    """Documents with further columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rest = [None, "s", None, "x", "x", "x", "x", "x", "x", "x", "x"]
    return spark.createDataFrame([(i, t, *rest) for i, t in zip(ids, texts, strict=True)], COLUMNS)


ODD_TEXTS = [None, "", " \n\t ", "word", sentence(1), sentence(1), sentence(2) + "\n" + sentence(3), "don't   stop — 漢字 😀 \x1c it's", "a " * 30_000, "x" * 50_000, "\n".join([sentence(4, 12)] * 5)]
ODD_IDS = [0, 1, 2, 3, 4, 4, 6, None, 8, 9, None]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return frame(spark, ODD_TEXTS, ODD_IDS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return frame(spark, [])
