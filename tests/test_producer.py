"""The producer over a hand-built feed: selection, archive, published words and the fallback."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import tempfile

import pytest
from pyspark.errors import AnalysisException

from wordtide.operators.words import word_counts
from wordtide.plans import ingest
from wordtide.sources.tables import POSTS_TOPIC
from wordtide.sources.topics import FileTransport, read_topic

RULES = [("br", "#Brasil"), ("el", "#Eleições2022")]

# Feed lines made up for the test: a blank line, a line cut off after a complete
# data member, an error message and a post without text sit among real posts.
FEED = [
    '{"data":{"id":"1","text":"Bom dia, #Brasil! bom dia"}}',
    '{"data":{"id":"2","text":"#Eleições2022 é hoje #brasil","lang":"pt"}}',
    "",
    '{"data":{"id":"3","text":"cortado #Brasil"},"extra":[',
    '{"note":"no data member"}',
    '{"data":{"id":"4"}}',
    '{"data":{"id":"5","text":"#Brasileiro x#Brasil Brasil"}}',
    '{"data":{"id":"1","text":"Bom dia, #Brasil! bom dia"}}',
]


def feed_frame(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(FEED)], "line_id bigint, value string")


def transport():
    return FileTransport(posixpath.join(tempfile.mkdtemp(prefix="ingest-"), "topics"))


def test_ingest_feed_archives_and_publishes_the_same_posts(spark):
    t = transport()
    result = ingest.ingest_feed(feed_frame(spark), RULES, t, limit=None)
    assert result.posts == 3
    words = ingest.published_words(spark, t)
    counts = {r["word"]: r["n"] for r in word_counts(words).collect()}
    assert counts == {"dia": 4, "Bom": 2, "bom": 2, "Brasil": 2, "brasil": 1, "Eleições2022": 1, "é": 1, "hoje": 1}
    archive = read_topic(spark, t, POSTS_TOPIC).collect()
    assert sorted(r["value"].decode() for r in archive) == sorted([FEED[0], FEED[1], FEED[7]])
    assert all(r["key"] is None for r in archive)
    assert sorted({r["post_id"] for r in words.collect()}) == ["1", "2"]


def test_ingest_feed_caps_by_arrival(spark):
    t = transport()
    assert ingest.ingest_feed(feed_frame(spark), RULES, t, limit=2).posts == 2
    assert {r["post_id"] for r in ingest.published_words(spark, t).collect()} == {"1", "2"}


def test_no_rules_means_no_posts(spark):
    assert ingest.ingest_feed(feed_frame(spark), [], transport()).posts == 0


def _search(spark):
    rows = [("10", dt.datetime(2024, 1, 30, tzinfo=dt.timezone.utc), "novo #brasil"),
            ("11", dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc), "mais novo #Brasil"),
            ("12", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "antigo #Brasil"),
            ("13", dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc), None)]
    return spark.createDataFrame(rows, "id string, created_at timestamp, text string")


def test_fallback_uses_search_only_when_the_feed_is_missing(spark):
    as_of = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    t = transport()
    missing = os.path.join(tempfile.mkdtemp(), "no-feed-here")
    result = ingest.ingest_with_fallback(spark, missing, lambda: _search(spark), RULES, t, as_of, limit=1)
    assert result.source == "search" and result.posts == 1
    assert {r["post_id"] for r in ingest.published_words(spark, t).collect()} == {"11"}

    empty = os.path.join(tempfile.mkdtemp(), "empty-feed")
    spark.createDataFrame([], "line_id bigint, value string").write.parquet(empty)
    result = ingest.ingest_with_fallback(spark, empty, lambda: _search(spark), RULES, transport(), as_of)
    assert result.source == "feed" and result.posts == 0


def test_a_failing_search_raises(spark):
    missing = os.path.join(tempfile.mkdtemp(), "no-feed-here")

    def broken_search():
        return spark.read.parquet(os.path.join(tempfile.mkdtemp(), "no-index-either"))

    with pytest.raises(AnalysisException):
        ingest.ingest_with_fallback(spark, missing, broken_search, RULES, transport(), dt.datetime(2024, 2, 1))


def test_unlimited_search_ranks_every_hit(spark):
    from pyspark.sql import functions as F

    from wordtide.operators.selection import search_recent

    rows = [(f"{i:03d}", dt.datetime(2024, 1, 28, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=i // 3), "x")
            for i in range(200)]
    posts = spark.createDataFrame(rows, "id string, created_at timestamp, text string").repartition(5)
    got = search_recent(posts, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), limit=None,
                        predicate=F.lit(True)).select("id", "rank").collect()
    want = sorted(rows, key=lambda r: (-r[1].timestamp(), r[0]))
    assert sorted((r["rank"], r["id"]) for r in got) == [(i + 1, r[0]) for i, r in enumerate(want)]
