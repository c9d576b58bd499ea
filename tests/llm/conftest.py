import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """A function that makes documents of texts; extra columns may be given as a schema and values."""

    def make(texts, sources=("a", "b"), first=1):
        rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts, first)]
        return spark.createDataFrame(rows, DOCS)

    return make


@pytest.fixture(scope="session")
def odd(spark):
    """Documents with nulls in every column, empty, blank and very long texts, and repeated rows (all made up)."""
    long = " ".join(random.Random(2).choice(["ab", "Cd", "ef\n", "über", "x1"]) for _ in range(200_000))
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, long, None, "a", len(long)), (5, long, "en", None, 1),
            (None, "one two three", "en", "a", 13), (6, "one two three", "en", "b", 13), (6, "one two three", "en", "b", 13), (7, "word", "", "", 4)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def prose():
    """A function that gives made-up sentences, the same ones for the same seed."""

    def make(words, seed):
        pick = random.Random(seed)
        return " ".join("".join(pick.choice("aeioubdgklmnprst") for _ in range(pick.randint(2, 8))) for _ in range(words))

    return make
