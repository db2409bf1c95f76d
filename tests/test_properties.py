"""Properties over generated texts, checked against plain Python on the same rows."""

from __future__ import annotations

import json

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordtide.functions.envelope import parse_envelopes
from wordtide.functions.rules import Rule, matching_tags
from wordtide.functions.text import words
from wordtide.operators.posts import serialize_posts
from wordtide.operators.words import total_words, word_counts

ALPHABET = st.sampled_from(list("aAbBçÇéÉ #@_-'.,!?\n\"\\/+0123456789") + ["́", "️", "‍", "日", "Ⅳ", "²",
                                                                           "😀", "\t", "ß", "İ"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
RULES = [Rule("a", "#ab"), Rule("b", "#AB+"), Rule("c", "#ç"), Rule("d", "@b"), Rule("e", "a.b")]
PY_RULES = [(r.tag, regex.compile(r"(?i)(?<!\w)" + regex.escape(r.value) + r"(?!\w)")) for r in RULES]


@SETTINGS
@given(TEXTS)
def test_parsing_undoes_serializing(spark, texts):
    posts = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string")
    parsed = parse_envelopes(serialize_posts(posts)).select("id", "text", "reason").collect()
    assert sorted((r["id"], r["text"], r["reason"]) for r in parsed) == sorted((str(i), t, None) for i, t in enumerate(texts))
    for row in serialize_posts(posts).collect():
        assert json.loads(row["value"]) == {"data": {"id": row["id"], "text": texts[int(row["id"])]}}


@SETTINGS
@given(TEXTS)
def test_words_and_rules_agree_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", words("text").alias("w"), matching_tags(F.col("text"), RULES).alias("tags")).collect()
    for r in rows:
        text = texts[r["i"]]
        assert r["w"] == regex.findall(r"\w+", text)
        assert r["tags"] == sorted(tag for tag, p in PY_RULES if p.search(text))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["a", "A", "á", "á", "b", ""])), max_size=60))
def test_counts_sum_to_total(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "word string")
    counts = {r["word"]: r["n"] for r in word_counts(df).collect()}
    assert sum(counts.values()) == total_words(df).first()["n"] == sum(v is not None for v in values)
    if None in values:
        assert counts[None] == 0
