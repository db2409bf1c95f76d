"""Collocations agree with counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wordtide.llm import collocations as module
from wordtide.llm.collocations import collocations


def by_hand(rows: list[tuple], least: int, first: int) -> set[tuple]:
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    phrases = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, p), a in phrases.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                longer[lang, p[i : i + k]] = max(longer[lang, p[i : i + k]], a)
    scored = defaultdict(list)
    for (lang, p), a in phrases.items():
        if 100 * longer[lang, p] < 80 * a:
            score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
            scored[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
            for lang, found in scored.items() for i, (score, a, p, left, right) in enumerate(sorted(found)[:first])}


@pytest.mark.parametrize("size", [50, 500_000])
def test_phrases_over_many_ranges(spark, monkeypatch, size):
    monkeypatch.setattr(module, "RANGE", size)
    draw = random.Random(4)
    words = ["the", "of", "New", "york", "é", "É", "a b", "\x01", "No.1", "x,y", "end\n", "tab\tbed", "  ", "?", "rare"]
    rows = [(draw.choice(["en", "fr", None, "und"]), " ".join(draw.choices(words, range(15, 0, -1), k=draw.randint(0, 60)))) for _ in range(400)]
    # One passage in very many documents, an empty and a null text, and a very long one.
    rows += [("en", "once upon a time there was")] * 300 + [("en", ""), (None, None), ("fr", "mot de passe " * 20_000)]
    docs = spark.createDataFrame([(*r, 1, "own") for r in rows], "lang string, text string, n int, phrase string")
    got = collocations(docs, least=6, first=40).collect()
    assert set(map(tuple, got)) == by_hand(rows, 6, 40)
    assert len(got) == len(set(got))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
