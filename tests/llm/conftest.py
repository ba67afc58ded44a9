"""Rows that odd inputs of every operator are built from; all text here is made up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int, letters: str = "aeioulnrst") -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or longer rows."""
    def build(rows):
        full = [(*row, *(None,) * (5 - len(row))) for row in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, white space, one word, repeated rows, a very long text."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, prose(1, 80)), (5, prose(1, 80)),
            (6, prose(2, 60_000)), (7, "é" * 300 + " \U0001F600 ### 123"), (None, prose(3, 70))]
