"""Small documents that the tests build: invented words, with copies, edits and odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, id string, n int, kept string, slice int"


def prose(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice("abcdeéñ") for _ in range(draw.randint(2, 7))) for _ in range(n))


def edited(draw: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = prose(draw, 1)
    return " ".join(words)


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts by id: plain ones, exact and near copies, shared passages, odd ones."""
    draw = random.Random(5)
    found: list[str | None] = [prose(draw, draw.randint(5, 90)) for _ in range(40)]
    family, passage = prose(draw, 120), prose(draw, 25)
    found += [edited(draw, family, draw.randint(0, 5)) for _ in range(40)]
    found += [f"{prose(draw, 10)}\n{passage}\t{prose(draw, 15)}" for _ in range(6)] + found[:5]
    found += [None, "", " \n ", "one", "ONE", "two words", passage, "same " * 40, prose(draw, 9000), "İ ß 中文 <|endoftext|> it's\x1c!"]
    return dict(enumerate(found))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, with a repeated row and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y", 2) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
