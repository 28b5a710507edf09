"""Made-up documents with the odd rows that real corpora hold."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, length int, sequence_id string"


def words(seed: int, number: int) -> str:
    """Invented prose of so many words."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("etaoinsr", k=chance.randint(2, 8))) for _ in range(number))


@pytest.fixture(scope="session")
def rows():
    shared = words(1, 50)
    return [
        (1, words(2, 80) + "\n" + shared, "en", "a", None, "x"), (2, shared + "  " + words(3, 60), "en", "a", 1, None),
        (3, words(4, 3000), "de", "b", 2, "x"), (4, words(4, 3000), None, None, 2, "x"), (5, None, "en", "b", 2, "x"),
        (6, "", None, None, None, None), (7, " \n\t ", "en", "", 2, "x"), (8, "don't <|endoftext|> STOP İΣ 中文 é ###", "en", "c", 2, "x"),
        (9, "same " * 90, "en", "c", 2, "x"), (10, "x" * 5000, "fr", "c", 2, "x"), (11, words(5, 40), "en", "a", 2, "x"),
        (11, words(5, 40), "en", "a", 2, "x"),
    ]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return lambda name: os.path.join(folder, name)
