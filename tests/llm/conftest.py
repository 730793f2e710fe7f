"""Made-up documents for the text operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
VOCABULARY = [a + b for a in ("ba", "ko", "mi", "ter", "lun", "ves") for b in ("ra", "do", "nis", "pel", "ta", "Gos")]


def prose(seed: int, n: int) -> str:
    """``n`` random words with some odd white space between them."""
    r = random.Random(seed)
    return "".join(r.choice(VOCABULARY) + r.choice(["", ",", ".", "é"]) + r.choice([" "] * 9 + ["\n"]) for _ in range(n))


def odd_rows() -> list[tuple]:
    """NULL, empty, blank, short and long texts, copies, repeated rows and repeated ids."""
    passage = prose(1, 70)
    texts = [
        None, "", " \t\n ", "one", "two words", "naïve  café\x85x 🙂 end", passage, passage,
        "Intro of another kind. " + passage + " And an ending.", prose(2, 400), prose(3, 9000),
        prose(3, 9000) + "more", "x" * 3000, "a b " * 200, "<|endoftext|> inside a text", "tab\tand\r\nbreaks\x0b\x0c \n\n\n x",
    ]
    rows = [(i, t, "s", len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[6], (9, "the same id with another text", "s", 29), (None, passage, None, None), (None, None, None, None)]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="session")
def unique_odd(spark):
    """The odd texts under ids of their own, in mixed order."""
    rows = [(i, r[1]) for i, r in enumerate(odd_rows())]
    return spark.createDataFrame(rows[::-1], "doc_id bigint, text string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
