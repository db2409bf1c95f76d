"""Large rule sets, phrases and copy families against brute force, on posts made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordtide.functions import rules as rules_module
from wordtide.functions.rules import Rule, collect_rules, matching_tags
from wordtide.functions.text import parse_utc_instant
from wordtide.operators.phrases import frequent_phrases
from wordtide.operators.selection import match_rules, tag_posts
from wordtide.operators.similarity import copy_families

TERMS = ["#Brasil", "#brasil", "#Eleições2022", "#C++", "C++", "é", "São Paulo", "#++", "!", "a.b", "İzmir", "ıspanak", "ΟΔΟΣ", "straße", "$5 \\E", "日本"]
TEXTS = ["Oi #BRASIL! #Brasileiro", "x#Brasil", "#eleições2022 é hoje", "#Eleicoes2022", "use #c++, C++11 c++", "SÃO PAULO", "são  paulo",
         "#++ ou !", "a.B a-b", "izmir İZMİR", "ISPANAK", "οδος οδοσ", "STRASSE Straße", "custa $5 \\e hoje", "日本語 日本", "", None, "#Brasil #brasil"]


@pytest.mark.parametrize("more", [0, 3000])
def test_rules_through_their_words(spark, monkeypatch, more):
    rules = [Rule(f"t{i:02d}", t) for i, t in enumerate(TERMS)]
    posts = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS * 2)], "id int, text string, tag string")
    want = posts.withColumn("tags", matching_tags(F.col("text"), rules)).where(F.size("tags") > 0).collect()
    if not more:
        monkeypatch.setattr(rules_module.collect_rules, "__defaults__", (3,))
        monkeypatch.setattr(rules_module.as_rules, "__defaults__", (3,))
    table = spark.createDataFrame([(r.tag, r.value) for r in rules] + [(f"z{i}", f"#sem{i}uso") for i in range(more)] + [(None, "é")],
                                  "tag string, value string")
    assert not isinstance(collect_rules(table), list)
    assert sorted(match_rules(posts, table).collect()) == sorted(want)
    every = tag_posts(posts, table)
    assert every.count() == posts.count()
    assert every.where(F.size("tags") > 0).count() == len(want)


def test_phrases_by_brute_force(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["de", "a", "que", "Que", "não", "raro%d" % draw.randint(0, 99)], [5, 4, 3, 1, 1, 2], k=draw.randint(0, 30)))
             for _ in range(150)] + ["de a de a de a", "a, b. c!"] * 4 + ["de " * 3000]
    n, posts = Counter(), Counter()
    for text in texts:
        words = text.replace(",", "").replace(".", "").replace("!", "").replace("%", " ").split()
        found = [" ".join(words[i : i + k]) for k in range(2, 6) for i in range(len(words) - k + 1)]
        n.update(found)
        posts.update(set(found))
    got = frequent_phrases(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), 4)
    want = {(p, p.count(" ") + 1, n[p], posts[p]) for p in posts if posts[p] >= 4}
    assert want and set(map(tuple, got.collect())) == want


def test_many_copies_are_one_family(spark):
    same = spark.range(100_000).select(F.format_string("c%06d", "id").alias("id"), F.lit("um dois tres quatro cinco seis sete oito nove dez").alias("text"))
    others = spark.createDataFrame([
        ("a", "UM dois tres quatro cinco seis sete oito nove"), ("b", "UM dois tres quatro cinco seis sete oito"),
        ("x", "um dois tres quatro"), ("y", "nada disso tem a ver com aquilo")], "id string, text string")
    found = copy_families(same.unionByName(others))
    assert found.select("family", "size").distinct().collect() == [("a", 100_002)]
    assert found.count() == 100_002


def test_instants_without_seconds(spark):
    texts = ["2024-01-01T10:00Z", "2024-01-01T10:00", "2024-01-01T10:00:00.5Z", "2024-01-01T12:00+02:00", "2024-01-01", "x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_millis(parse_utc_instant("t")).alias("ms"))
    ten = int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert [r.ms for r in df.collect()] == [ten, ten, ten + 500, ten, None, None]


def test_families_of_changed_copies_beside_many_posts_with_the_same_words(spark):
    # Posts made up for the test: 1,200 with one word in common, and chains of copies with one more word each.
    others = [(f"o{i:04d}", " ".join(["comum", *[f"w{(i * k) % 1201}" for k in range(1, 10)]])) for i in range(1, 1201)]
    chains = [(f"c{n}-{k}", " ".join(["comum", *[f"v{n}x{j}" for j in range(8 + k)]])) for n in range(20) for k in range(6)]
    found = {r.post_id: (r.family, r["size"]) for r in copy_families(spark.createDataFrame(others + chains, "id string, text string")).collect()}
    assert {i: f for i, f in found.items() if i.startswith("c")} == {i: (i[:-1] + "0", 6) for i, _ in chains}
