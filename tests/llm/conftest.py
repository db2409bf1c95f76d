"""Small corpora made up for the tests, with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard string, row int, spans string"


def prose(n: int, seed: int) -> str:
    """``n`` invented words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ta", "ri", "mo", "ke", "lu", "no"]) for _ in range(draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents from (doc_id, text, source) rows, with extra columns named like results."""
    def build(rows):
        rows = [(*r, None)[:3] for r in rows]
        return spark.createDataFrame([(i, t, None, s, "own", 7, None) for i, t, s in rows], SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and white texts, repeated rows and identifiers, ties and a very long text."""
    long = prose(20_000, 1)
    return [(1, None, "a"), (2, "", None), (3, " \n", "b"), (None, "one", "b"), (5, "one", None), (5, "one", None),
            (5, "two words", "a"), (8, long, "a"), (9, long, "b"), (10, prose(300, 2), "a"), (11, prose(300, 2) + " more", "a")]
