"""Small tables for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of River stone Émile über 42 mañana bread, cloud. iron*** salt wind night".split()


def made_text(seed: int, n: int, words: list[str] = WORDS) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids, columns named like results."""
    rows = [
        (1, made_text(1, 60), "en", "a"),
        (2, None, "en", "a"),
        (3, "", None, "a"),
        (4, " \t\n ", "de", None),
        (None, made_text(2, 40), "en", "b"),
        (5, "\n".join(made_text(s % 3, 12) for s in range(9)), "en", "b"),
        (5, "\n".join(made_text(s % 3, 12) for s in range(9)), "en", "b"),
        (5, "other text under a repeated id", "en", "b"),
        (6, made_text(3, 30_000), "fr", "a"),
        (7, "x" * 50_000, "fr", "a"),
        (8, made_text(1, 60), "en", "a"),
    ]
    clashing = "fingerprint string, matches int, quality int, tokens int, key long, n long, doc long, line int"
    return spark.createDataFrame(
        [(*r, len(r[1] or ""), "f", 1, 2, 3, 4, 5, 6, 7) for r in rows], f"{DOCUMENT}, {clashing}"
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def documents(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


@pytest.fixture(scope="session")
def pages(spark, tables_dir):
    return spark.read.parquet(f"{tables_dir}/pages.parquet")
