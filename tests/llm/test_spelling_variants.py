"""Spelling variants agree with comparing words by every possible edit."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from wordtide.llm import spelling_variants
from wordtide.llm.spelling_variants import corpus_words
from wordtide.llm.spelling_variants import spelling_variants as grouped


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("together", [2048, 20])
def test_forms_and_roots(spark, monkeypatch, together):
    monkeypatch.setattr(spelling_variants, "TOGETHER", together)
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(900)}
    # A chain of forms, a word that is another one's beginning, repeated letters, and a very long pair.
    counts = {w: int(draw.paretovariate(0.5)) % 5000 + 1 for w in words} | {"x" * 9000: 5, "x" * 8999: 11}
    got = grouped(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert set(map(tuple, got.collect())) == by_hand(counts)
    assert got.count() == len(counts)


def test_words_of_odd_documents(corpus, odd_rows):
    rows = [*odd_rows, (20, "Straße straße STRAßE Éclair éclair éclair Éclair Éclair", "a"), (21, "house House1house-house " * 200, "a")]
    want = Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            draw = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            at = draw % len(word)
            want[word[:at] + word[at + 1 :] if draw % 97 == 0 else word] += 1
    got = dict(map(tuple, corpus_words(corpus(rows)).collect()))
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}


def test_no_words(spark):
    assert grouped(spark.createDataFrame([], "word string, n long")).collect() == []
