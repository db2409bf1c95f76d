"""Jobs that are stopped midway: what they wrote is completed, not repeated and not lost."""

from __future__ import annotations

import json
import os
import posixpath
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.conftest import rows_of_spark
from wordtide.plans import repairs, streams
from wordtide.sources.tables import FEED_LINE_SCHEMA, POSTS_TOPIC, WORDS_TOPIC
from wordtide.sources.topics import RECORD_SCHEMA
from wordtide.sources.versioned import VersionedTable
from wordtide.streaming import producer

RULES = [("br", "#Brasil"), ("el", "#Eleições2022")]


def land(spark, root, table, rows, schema):
    """Add one file of rows to a landed table; streams take files in the order of their times."""
    folder = os.path.join(root, f"{table}.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def feed_root(spark, files):
    """A made-up feed landed in several files; every third line matches no rule."""
    root, line = tempfile.mkdtemp(prefix="feed-"), 0
    land(spark, root, "filter_rules", RULES, "tag string, value string")
    for size in files:
        rows = []
        for _ in range(size):
            line += 1
            tag = "sem regra" if line % 3 == 0 else "#Brasil"
            rows.append((line, None, None, json.dumps({"data": {"id": str(line), "text": f"linha {line} {tag}"}})))
        land(spark, root, "feed_lines", rows[::-1], FEED_LINE_SCHEMA)
    return root


def archived(df):
    return [json.loads(r["value"])["data"]["id"] for r in df.where("topic = 'tweets'").collect()]


@pytest.mark.parametrize("failing", [POSTS_TOPIC, WORDS_TOPIC])
def test_the_first_lines_of_a_stream_over_batches_and_restarts(spark, monkeypatch, failing):
    root, run = feed_root(spark, [5, 5, 5, 5]), tempfile.mkdtemp(prefix="publish-")
    write, calls = producer.write_records, []

    def interrupted(encoded, transport, topic, batch_id=None):
        calls.append(topic)
        if topic == failing and calls.count(topic) == 2:
            raise RuntimeError("stopped")
        write(encoded, transport, topic, batch_id)

    monkeypatch.setattr(producer, "write_records", interrupted)
    with pytest.raises(StreamingQueryException):
        streams.publish_feed_stream(spark, root, limit=9, run=run, maxFilesPerTrigger=1)
    out = streams.publish_feed_stream(spark, root, limit=9, run=run, maxFilesPerTrigger=1)
    want = [str(i) for i in range(1, 21) if i % 3][:9]
    assert sorted(archived(out), key=int) == want
    assert out.where("topic = 'tweetWords'").count() == 3 * len(want)
    again = streams.publish_feed_stream(spark, root, limit=9, run=run, maxFilesPerTrigger=1)
    assert rows_of_spark(again) == rows_of_spark(out)


def records(posts, offset=0):
    """Archive records of made-up posts (id, text, minute of creation)."""
    return [(None, json.dumps({"data": {"id": i, "text": t, "created_at": f"2024-01-01T{10 + m // 60}:{m % 60:02d}Z"}}).encode(),
             POSTS_TOPIC, 0, offset + k, None, 0) for k, (i, t, m) in enumerate(posts)]


def test_trends_do_not_depend_on_the_split(spark):
    # The second post of the list comes again at the very end, long after its hour.
    posts = [(str(i), "#Alta #alta hoje", 60 + i % 40) for i in range(12)] + [(f"b{i}", "#queda", i * 9) for i in range(12)]
    posts += [("1", "#Alta #alta hoje", 61), ("late", "#alta", 2)]
    results = []
    for files in ([posts], [posts[:3], posts[3:20], posts[20:]]):
        root = tempfile.mkdtemp(prefix="trends-")
        run, offset = tempfile.mkdtemp(prefix="trends-run-"), 0
        for part in files:
            land(spark, root, "post_records", records(part, offset), RECORD_SCHEMA)
            offset += len(part)
            out = streams.hashtag_trends_stream(spark, root, run, maxFilesPerTrigger=1)
        results.append(rows_of_spark(out))
    assert results[0] == results[1]
    top = max(results[0][1], key=lambda r: r[2])
    assert top[1:3] == ("alta", 12)


def test_recovered_and_backfilled_posts_are_written_once(spark, sf001):
    for job in (repairs.recover_lost_posts, repairs.backfill_archive):
        run = tempfile.mkdtemp(prefix="repair-")
        assert job(spark, sf001, run).count() > 0
        assert job(spark, sf001, run).count() == 0


def test_an_interrupted_backfill_is_completed(spark, sf001, monkeypatch):
    want = rows_of_spark(repairs.backfill_archive(spark, sf001))
    run, write = tempfile.mkdtemp(prefix="backfill-"), repairs.write_records

    def interrupted(encoded, topics, topic, batch_id=None):
        if topic == WORDS_TOPIC:
            raise RuntimeError("stopped")
        write(encoded, topics, topic, batch_id)

    monkeypatch.setattr(repairs, "write_records", interrupted)
    with pytest.raises(RuntimeError):
        repairs.backfill_archive(spark, sf001, run)
    monkeypatch.setattr(repairs, "write_records", write)
    assert rows_of_spark(repairs.backfill_archive(spark, sf001, run)) == want
    topics = os.path.join(run, "topics")
    sizes = {t: spark.read.option("recursiveFileLookup", "true").parquet(os.path.join(topics, t)).count() for t in (POSTS_TOPIC, WORDS_TOPIC)}
    assert sizes == {POSTS_TOPIC: len(want[1]), WORDS_TOPIC: sum(r[3] for r in want[1])}


def test_topics_stay_until_their_rebuild_is_complete(spark, sf001, monkeypatch):
    run = tempfile.mkdtemp(prefix="rebuild-")
    before = rows_of_spark(repairs.rebuild_topics(spark, sf001, run))

    def broken(*_):
        raise RuntimeError("stopped")

    # The last of the three topics fails, after the others were written with another rule set.
    monkeypatch.setattr(repairs, "collect_rules", lambda _: RULES[:1])
    data_path = VersionedTable.data_path
    monkeypatch.setattr(VersionedTable, "data_path", lambda s, v, part="": broken() if v == 2 and part == "word-count" else data_path(s, v, part))
    with pytest.raises(RuntimeError):
        repairs.rebuild_topics(spark, sf001, run)
    monkeypatch.undo()
    table = VersionedTable(spark, posixpath.join(run, "topics"))
    assert rows_of_spark(repairs.rebuilt_topics(table)) == before
