"""Small tables of documents, made up for these tests, with the rows that real corpora surprise with."""

from __future__ import annotations

import random

import pytest
from llm_rows import COLUMNS, rows


@pytest.fixture(scope="session")
def texts():
    """Random texts from few words, so that runs repeat; some share passages, and some are odd."""
    draw = random.Random(5)
    words = ["a", "b", "cc", "d,", "é", "E.", "the"]
    passage = [draw.choice(words) for _ in range(60)]
    found = []
    for i in range(50):
        at = draw.randint(0, 40)
        text = [draw.choice(words) for _ in range(draw.randint(0, 25))] + passage[at : at + draw.randint(0, 25)]
        found.append(draw.choice([" ", "\n", " \t"]).join(text))
    return [*found, found[3], None, "", " \n ", "a " * 3000, " x y", found[3]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    # One row comes twice, one id has two texts, and one row has no id.
    odd = [rows(texts)[3], (7, "another text for an id", "en", None, 22, "own", -1), (None, "no id at all", None, None, None, None, None)]
    return spark.createDataFrame(rows(texts) + odd, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def plain(spark, texts):
    return spark.createDataFrame(rows(texts), COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], COLUMNS)
