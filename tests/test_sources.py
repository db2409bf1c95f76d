"""Sources and wire formats: landed JSON-lines feeds, envelopes, topic records and replays."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import tempfile

from pyspark.sql import functions as F

from wordtide.functions.text import tokenize, words
from wordtide.operators.posts import parse_posts, to_posts, wrap_posts
from wordtide.plans import ingest
from wordtide.sources.tables import read_feed
from wordtide.sources.topics import (
    RECORD_SCHEMA,
    RECORD_SCHEMA_WITH_HEADERS,
    FileTransport,
    decode_records,
    encode_records,
    replay_topics,
)


def test_read_feed_from_json_lines_files(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    # Landed lines made up for the test, including a keep-alive and a cut-off line.
    with open(os.path.join(folder, "part-000.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"data":{"id":"1","text":"Oi #Brasil"}}\n\r\n{"data":{"id":"2","text":"cut\n')
    with open(os.path.join(folder, "part-001.jsonl"), "w", encoding="utf-8") as f:
        f.write(' {"data":{"text":"olá","id":"3"}}\r\n')
    lines = read_feed(spark, folder)
    assert set(lines.columns) == {"value", "source_file"}
    posts = parse_posts(lines, keep=())
    assert sorted((r["id"], r["text"]) for r in posts.collect()) == [("1", "Oi #Brasil"), ("3", "olá")]
    assert read_feed(spark, folder, streaming=True).isStreaming


def test_envelopes_round_trip_and_tokenize(spark):
    posts = spark.createDataFrame([("1", "a b"), ("2", None), (None, "c")], "id string, text string")
    back = to_posts(wrap_posts(posts))
    assert [tuple(r) for r in back.collect()] == [("1", "a b")]
    row = posts.where(F.col("id") == "1").select(tokenize("text").alias("t"), words("text").alias("w")).first()
    assert row["t"] == row["w"] == ["a", "b"]


def test_encoded_counts_are_decimal_text(spark):
    df = spark.createDataFrame([("dia", 14)], "word string, n bigint")
    row = encode_records(df, "n", "word").first()
    assert (row["key"], row["value"]) == (b"dia", b"14")


def test_replay_shows_both_topics_with_headers(spark):
    root = tempfile.mkdtemp(prefix="topics-")
    t = FileTransport(root)
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    posts = spark.createDataFrame([(None, b'{"data":{"id":"1","text":"a"}}', "tweets", 0, 0, ts, 0,
                                    [("source", b"feed")])], RECORD_SCHEMA_WITH_HEADERS)
    posts.write.parquet(posixpath.join(root, "tweets"))
    words_ = spark.createDataFrame([(b"1", b"a", "tweetWords", 0, 1, ts, 0)], RECORD_SCHEMA)
    words_.write.parquet(posixpath.join(root, "tweetWords"))
    rows = {r["topic"]: r for r in replay_topics(spark, t, ["tweets", "tweetWords"]).collect()}
    assert rows["tweets"]["key"] is None and rows["tweets"]["headers"][0]["value"] == b"feed"
    assert (rows["tweetWords"]["key"], rows["tweetWords"]["value"], rows["tweetWords"]["headers"]) == ("1", "a", None)
    decoded = decode_records(words_, view="words")
    assert decoded.columns[:2] == ["topicKey", "topicValue"]
    assert spark.sql("SELECT topicValue FROM words").first()[0] == "a"


def test_run_ingest_chooses_the_branch(spark):
    root = tempfile.mkdtemp(prefix="run-ingest-")
    search = spark.createDataFrame([("9", dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc), "#Brasil hoje")],
                                   "id string, created_at timestamp, text string")
    t = FileTransport(posixpath.join(root, "topics"))
    result = ingest.run_ingest(spark, "auto", [("br", "#Brasil")], t, feed_location=posixpath.join(root, "none"),
                               open_search=lambda: search, as_of=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    assert (result.source, result.posts) == ("search", 1)
    assert sorted(r["word"] for r in ingest.published_words(spark, t).collect()) == ["Brasil", "hoje"]


def test_spread_only_widens_narrow_scans(spark):
    from wordtide.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == cores
    wide = spark.range(100).repartition(cores * 2)
    assert spread(wide) is wide


def test_kafka_sinks_get_every_client_setting():
    from wordtide.sources.topics import KafkaTransport

    t = KafkaTransport("b1:9092,b2:9092", {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "1000"})
    assert t.writer_options() == {"kafka.bootstrap.servers": "b1:9092,b2:9092", "kafka.security.protocol": "SSL"}
