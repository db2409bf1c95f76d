"""Streaming consumer on staged micro-batches: update output, snapshots, totals and restarts."""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import functions as F

from wordtide.sources.tables import WORDS_TOPIC
from wordtide.sources.topics import RECORD_SCHEMA, FileTransport, read_topic_stream
from wordtide.streaming import analytics, consumer
from wordtide.streaming.sinks import await_queries, latest_per_key, read_batches

BOUNDED = {"availableNow": True}


def land(spark, transport, name, rows):
    """Land one file of word records (key, word, partition, offset) as its own folder."""
    data = [(k.encode() if k else None, w.encode() if w is not None else None, WORDS_TOPIC, p, o, None, 0)
            for k, w, p, o in rows]
    df = spark.createDataFrame(data, RECORD_SCHEMA).withColumn("timestamp", F.current_timestamp())
    df.coalesce(1).write.parquet(posixpath.join(transport.location(WORDS_TOPIC), name))


BATCHES = [
    [("p1", "a", 0, 0), ("p1", "b", 0, 1), ("p1", "a", 0, 2)],
    [("p2", "b", 0, 3), ("p2", "A", 0, 4), ("p2", None, 0, 5)],
    [("p3", "a", 0, 6)],
]


def test_counts_updates_snapshots_and_restart(spark):
    run = tempfile.mkdtemp(prefix="counts-")
    landing = FileTransport(posixpath.join(run, "landing"))
    sink = FileTransport(posixpath.join(run, "topics"))
    checkpoints = posixpath.join(run, "checkpoints")
    opts = {"maxFilesPerTrigger": 1}
    land(spark, landing, "b0", BATCHES[0])
    land(spark, landing, "b1", BATCHES[1])
    consumer.run_counts(spark, landing, sink, checkpoints, 120, BOUNDED, display=None, source_options=opts)
    snap = {r["word"]: r["n"] for r in consumer.published_counts(spark, sink).collect()}
    assert snap == {"a": 2, "b": 2, "A": 1, None: 0}
    assert consumer.published_total(spark, sink).first()["n"] == 5

    land(spark, landing, "b2", BATCHES[2])
    consumer.run_counts(spark, landing, sink, checkpoints, 120, BOUNDED, display=None, source_options=opts)
    snap = {r["word"]: r["n"] for r in consumer.published_counts(spark, sink).collect()}
    assert snap == {"a": 3, "b": 2, "A": 1, None: 0}
    assert consumer.published_total(spark, sink).first()["n"] == 6

    updates = posixpath.join(run, "updates")
    q = consumer.start_word_count_updates(spark, landing, updates, posixpath.join(run, "upd-ck"), trigger=BOUNDED,
                                          source_options=opts)
    await_queries(spark, [q], 120, bounded=True)
    rows = {(r["batch_id"], r["word"]): r["n"] for r in read_batches(spark, updates).collect()}
    assert rows == {(0, "a"): 2, (0, "b"): 1, (1, "b"): 2, (1, "A"): 1, (1, None): 0, (2, "a"): 3}


def test_dedup_stream_never_repeats_a_record(spark):
    run = tempfile.mkdtemp(prefix="dedup-")
    landing = FileTransport(posixpath.join(run, "landing"))
    out = posixpath.join(run, "out")
    ck = posixpath.join(run, "ck")

    def run_once():
        recs = read_topic_stream(spark, landing, WORDS_TOPIC)
        q = analytics.start_update_log(analytics.dedup_records_stream(recs), out, ck, "dedup", "append", BOUNDED)
        await_queries(spark, [q], 120, bounded=True)

    land(spark, landing, "b0", [("p1", "a", 0, 0), ("p1", "a", 0, 0), ("p1", "a", 0, 1)])
    run_once()
    # A copy of an earlier record arrives after a restart, beside a new record.
    land(spark, landing, "b1", [("p1", "a", 0, 0), ("p2", "b", 0, 2)])
    run_once()
    got = sorted((r["partition"], r["offset"]) for r in read_batches(spark, out).collect())
    assert got == [(0, 0), (0, 1), (0, 2)]


def test_update_log_latest_value_per_key(spark):
    rows = spark.createDataFrame([(0, "a", 1), (1, "a", 3), (1, "b", 2), (2, "b", 5)], "batch_id int, k string, n int")
    got = {r["k"]: r["n"] for r in latest_per_key(rows, ["k"]).collect()}
    assert got == {"a": 3, "b": 5}


def test_ingest_then_count_equals_the_batch_answer(spark):
    import os

    from tests.conftest import data_root
    from wordtide.functions.rules import collect_rules
    from wordtide.operators.words import word_counts
    from wordtide.plans import ingest
    from wordtide.sources.tables import FEED_LINES, FILTER_RULES, read_table

    root = os.path.join(data_root(), "sf0.001")
    run = tempfile.mkdtemp(prefix="pipeline-")
    topics = FileTransport(posixpath.join(run, "topics"))
    sink = FileTransport(posixpath.join(run, "counts"))
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    result = ingest.ingest_feed(read_table(spark, root, FEED_LINES), rules, topics, limit=None)
    assert result.posts > 0
    consumer.run_counts(spark, topics, sink, posixpath.join(run, "checkpoints"), 300, BOUNDED, display=None)
    streamed = {r["word"]: r["n"] for r in consumer.published_counts(spark, sink).collect()}
    batch = {r["word"]: r["n"] for r in word_counts(ingest.published_words(spark, topics)).collect()}
    assert streamed == batch
    assert consumer.published_total(spark, sink).first()["n"] == sum(batch.values())
