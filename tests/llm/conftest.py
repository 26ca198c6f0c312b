"""Fixtures of the corpus tests. All texts are made up."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "ka lo mi ten dra sul ver no pi ras tol em ga ui sen bor".split()


@pytest.fixture(scope="session")
def words():
    """A maker of invented prose: (seed, number of words) gives a text in lines."""

    def make(seed: int, n: int) -> str:
        draw = random.Random(seed)
        out = ["".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 4))) for _ in range(n)]
        return "\n".join(" ".join(out[k : k + 12]) + "." for k in range(0, n, 12))

    return make


@pytest.fixture(scope="session")
def odd_rows(words):
    """Documents with nulls, empty, blank and very long texts, and a repeated row."""
    return [
        (1, None, "en", "a", 0),
        (2, "", None, None, 0),
        (3, " \n\t ", "en", "a", 4),
        (4, words(4, 30_000), "en", None, 0),
        (5, "x" * 30_000, "en", "b", 0),
        (6, words(6, 80), "en", "b", 0),
        (6, words(6, 80), "en", "b", 0),
        (7, "\x0b  \U0001f600 ### </turn> \\", "de", "c", 0),
    ]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rank string, size string, word string"


@pytest.fixture
def odd_docs(spark, odd_rows):
    """The odd rows, with extra columns named like columns that operators make."""
    return spark.createDataFrame([(*r, "r", "s", "w") for r in odd_rows], SCHEMA)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
