"""Small corpora shared by the tests; all texts are made up for them."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, spans string, score string"


@pytest.fixture(scope="session")
def prose():
    """Made-up text of ``n`` words, the same for the same seed."""

    def make(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("aeioubdklmnrst") for _ in range(draw.randint(2, 8))) for _ in range(n))

    return make


@pytest.fixture(scope="session")
def corpus(spark, prose):
    """Documents with null, empty and long texts, nulls in every column, repeated
    rows, near copies, and columns named like those that jobs add."""
    base = prose(1, 200)
    texts = [base, base.replace(base.split()[100], "changed", 1), base, None, "", " \n ", "One", prose(2, 5000), "é ß 漢字 🙂 don't  stop\n\n", prose(3, 60), prose(4, 60)]
    rows = [(k, text, "en" if k % 2 else None, f"src{k % 3}", len(text or ""), "x", "y", "z") for k, text in enumerate(texts)]
    rows += [rows[9], (None, prose(5, 30), None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
