"""Column functions on small hand-built rows: words, hashtags, links, rules and envelopes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from wordtide.functions.envelope import parse_envelopes
from wordtide.functions.rules import Rule, matches_any, matching_tags, quote_literal
from wordtide.functions.text import hashtags, link_hosts, mentions, words

TOKEN_CASES = [
    ("Bom dia, #Brasil! bom dia", ["Bom", "dia", "Brasil", "bom", "dia"]),
    ("#Eleições2022 é hoje", ["Eleições2022", "é", "hoje"]),
    ("d'água guarda-chuva foo_bar", ["d", "água", "guarda", "chuva", "foo_bar"]),
    ("RT @ana_b: https://t.co/Ab1", ["RT", "ana_b", "https", "t", "co", "Ab1"]),
    ("R$ 1.234,56", ["R", "1", "234", "56"]),
    ("um\ndois", ["um", "dois"]),
    ("é é", ["é", "é"]),
    ("oi ❤️", ["oi", "️"]),
    ("x² ½ Ⅳ", ["x", "Ⅳ"]),
    ("日本語 テスト", ["日本語", "テスト"]),
    ("?!", []),
    ("", []),
    (None, None),
]


def test_words_follow_unicode_word_characters(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", words("t").alias("w")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_hashtags_mentions_and_hosts(spark):
    text = "#Brasil x#Brasil ##Dois #C++ @Ana_B e@mail RT: HTTPS://Example.COM./a http://t.co http:// https://-x-.org"
    row = spark.createDataFrame([(text,)], "t string").select(
        hashtags("t").alias("h"), mentions("t").alias("m"), link_hosts("t").alias("u")).first()
    assert row["h"] == ["brasil", "dois", "c"]
    assert row["m"] == ["ana_b"]
    assert row["u"] == ["example.com", "t.co", "-x-.org"]


RULES = [Rule("br", "#Brasil"), Rule("el", "#Eleições2022"), Rule("cpp", "#C++"), Rule("br2", "#brasil")]


@pytest.mark.parametrize("text, tags", [
    ("Oi #BRASIL!", ["br", "br2"]),
    ("#Brasileiro x#Brasil Brasil", []),
    ("#ELEIÇÕES2022 é hoje", ["el"]),
    ("#Eleições2022 decomposto", []),
    ("codando #C++, sempre", ["cpp"]),
    ("#C++x", []),
    ("#C+++", ["cpp"]),
    ("a\n#brasil\n", ["br", "br2"]),
    (None, []),
])
def test_rule_matching_is_literal_case_insensitive_and_bounded(spark, text, tags):
    df = spark.createDataFrame([(text,)], "text string")
    row = df.select(matching_tags(F.col("text"), RULES).alias("tags"), matches_any(F.col("text"), RULES).alias("any")).first()
    assert row["tags"] == tags
    assert row["any"] == bool(tags)


def test_rule_terms_are_quoted_literally(spark):
    term = r"a.b\E(x)|"
    df = spark.createDataFrame([("x a.b\\E(x)| y",), ("x aXb\\E(x)| y",)], "text string")
    got = [r["m"] for r in df.select(matches_any(F.col("text"), [Rule("t", term)]).alias("m")).collect()]
    assert got == [True, False]
    assert quote_literal("a+b") == "a\\+b"


# Lines made up for the test: some are deliberately broken to exercise each reason.
ENVELOPE_CASES = [
    ('{"data":{"id":"1","text":"Bom dia"}}', None),
    ('  {"data":{"text":"a\\u00e9","id":"2"},"matching_rules":[]} \r', None),
    ("", "blank"),
    ("   \r", "blank"),
    ('{"data":{"id":"3","text":"cortado"},"extra":[', "malformed"),
    ('{"data":{"id":"4","text":"x"}} junk', "malformed"),
    ("[1, 2]", "malformed"),
    ('{"errors":[{"title":"operational-disconnect"}]}', "no_data"),
    ('{"data":[1]}', "no_data"),
    ('{"data":{"id":5,"text":"x"}}', "no_id"),
    ('{"data":{"id":null,"text":"x"}}', "no_id"),
    ('{"data":{"id":"6"}}', "no_text"),
    ('{"data":{"id":"7","text":null}}', "no_text"),
    ('{"data":{"id":8,"text":"x"},"data":{"id":"8","text":"y"}}', None),
]


def test_envelope_reasons(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(ENVELOPE_CASES)], "i int, value string")
    got = {r["i"]: (r["reason"], r["id"], r["text"]) for r in parse_envelopes(df).select("i", "reason", "id", "text").collect()}
    for i, (value, reason) in enumerate(ENVELOPE_CASES):
        assert got[i][0] == reason, value
        if reason is None:
            data = json.loads(value)["data"]
            assert got[i][1:] == (data["id"], data["text"])
