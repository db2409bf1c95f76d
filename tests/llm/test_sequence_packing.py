"""Sequences hold every token of every document once, and few of them are needed."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from wordtide.llm.sequence_packing import END_OF_TEXT, OpenSequences, pack, token_pieces

MOST = 64


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def whole(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [END_OF_TEXT]


def test_sequences_give_the_documents_back(spark, corpus, odd_rows, definition):
    # Made-up texts whose words the tokenizer splits, joins or folds in its own ways.
    odd_texts = ["It's dog's dog'stuff DON'T.", "É É. ß ẞ Σας", "x<|endoftext|>y", " a\x1cb d e ", "(so). 12.5, a1!", "日本語。 x² ½ 😀"]
    rows = odd_rows + [(100 + i, t, "c") for i, t in enumerate(odd_texts)]
    packed = pack(token_pieces(corpus(rows), definition, MOST).checkpoint(), MOST).collect()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r)
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= MOST
    tokenizer = Tokenizer.from_str(definition)
    want = []
    for doc_id, text, *_ in rows:
        ids = whole(tokenizer, text)
        want += [(doc_id, k // MOST, k, ids[k : k + MOST]) for k in range(0, len(ids), MOST)]
    got = [(r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in packed]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_few_sequences_are_needed(spark):
    draw = random.Random(1)
    lengths = [min(4096, int(draw.lognormvariate(6.5, 1)) + 1) for _ in range(12_000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").withColumn("piece", F.lit(0)).checkpoint()
    packed = pack(pieces, group=4000)
    used = packed.select("sequence_id").distinct().count()
    assert used <= sum(lengths) / 4096 * 1.01 + 3
    assert packed.orderBy("doc_id").collect() == pack(pieces, group=4000).orderBy("doc_id").collect()


def test_a_piece_goes_where_the_squares_are_smallest():
    draw = random.Random(2)
    sequences, open_gaps = OpenSequences(12), []
    for _ in range(400):
        length = draw.randint(1, 12)

        def squares(gaps):
            return sum(gaps.count(g) ** 2 for g in set(gaps) - {0, 12})

        choices = {}
        for gap in {*open_gaps, 12}:
            if gap >= length:
                rest = list(open_gaps)
                if gap < 12:
                    rest.remove(gap)
                choices[gap] = squares([*rest, gap - length])
        _, offset = sequences.place(length)
        gap = 12 - offset
        assert choices[gap] == min(choices.values())
        if gap < 12:
            open_gaps.remove(gap)
        if gap > length:
            open_gaps.append(gap - length)


def test_no_documents(spark, corpus, definition):
    pieces = token_pieces(corpus([(1, prose(3, 1), "a")]).limit(0), definition)
    assert pack(pieces).collect() == []
