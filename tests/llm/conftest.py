"""Small made-up documents that hold the odd cases every operator must define."""

from __future__ import annotations

import os

import pytest

LONG = " ".join(f"word{k % 977}" for k in range(12_000))
SHARED = "This line of boilerplate stands at the foot of many pages."


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text): nulls, empty, very long and repeated texts, ties and a repeated row."""
    texts = [None, "", " \n ", "one two", LONG, LONG, "É a É. 漢字 <|endoftext|> don't", "x" * 5_000]
    texts += [f"Page {k} starts here.\n{SHARED.upper() if k % 2 else SHARED + ' '}\nAnd ends." for k in range(6)]
    return [*enumerate(texts), (3, "one two"), (None, "no id at all")]


@pytest.fixture(scope="session")
def odd(spark, rows):
    """The rows with columns whose names operators also use."""
    wide = [(d, t, 7, "here") for d, t in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, score int, keep string").repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "run")
