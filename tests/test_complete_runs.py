"""Runs that must be complete: timeouts, folder tables, restarts, late records, repairs and failed merges."""

from __future__ import annotations

import datetime as dt
import os
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from wordtide.functions.envelope import parse_envelopes
from wordtide.functions.rules import Rule
from wordtide.functions.text import parse_utc_instant
from wordtide.operators import upserts
from wordtide.operators.graph import min_label_components
from wordtide.plans import producer as producer_jobs
from wordtide.plans import streams
from wordtide.sources.tables import WORDS_TOPIC
from wordtide.sources.topics import FileTransport, read_topic
from wordtide.sources.versioned import VersionedTable
from wordtide.streaming import analytics, producer
from wordtide.streaming.sinks import await_queries, latest_per_key, read_batches

BOUNDED = {"availableNow": True}
RULES = [Rule("br", "#Brasil")]


@pytest.fixture(scope="module")
def folder_tables(spark, sf001):
    """The landed tables with every table as a folder of three part files."""
    root = tempfile.mkdtemp(prefix="folders-")
    for name in ("word_records", "post_records", "feed_lines", "filter_rules"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [streams.total_words_stream, streams.hashtag_counts_stream, streams.parse_feed_stream])
def test_a_table_of_part_files_streams_like_one_file(spark, sf001, folder_tables, job):
    assert rows_of_spark(job(spark, folder_tables)) == rows_of_spark(job(spark, sf001))


def test_an_unfinished_bounded_run_is_an_error(spark, folder_tables):
    lines = spark.readStream.schema("value binary").parquet(f"{folder_tables}/word_records.parquet*")
    q = lines.groupBy("value").count().writeStream.outputMode("complete").format("noop").trigger(**BOUNDED)
    q = q.option("checkpointLocation", tempfile.mkdtemp(prefix="slow-")).start()
    with pytest.raises(TimeoutError):
        await_queries(spark, [q], 0.01, bounded=True)


def test_a_line_is_one_whole_object(spark):
    good = '{"data":{"id":"1","text":"a"}}'
    # Damaged lines made up for the test.
    lines = [good, "\v　" + good + " \r", good + good, good + "}", good + " x}", good + ",{}", good + ',"x"],{}']
    found = parse_envelopes(spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "n int, value string"))
    assert [r["reason"] for r in found.orderBy("n").collect()] == [None, None] + ["malformed"] * 5


def test_an_instant_has_a_time_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        texts = ["2024-01-01", "2024-01", "2024-01-01T02:00:00", "2024-01-01T00:00:00-02:00", "2024-01-01T02:00:00.000Z", None]
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, t string")
        got = [r[0] for r in df.orderBy("n").select(F.unix_seconds(parse_utc_instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    two = int(dt.datetime(2024, 1, 1, 2, tzinfo=dt.timezone.utc).timestamp())
    assert got == [None, None, two, two, two, None]


def test_a_long_chain_is_one_component(spark):
    names = ["a", *[f"n{i:03d}" for i in range(60, 0, -1)]]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in [*names, "alone"]], "node string")
    labels = {r["node"]: r["label"] for r in min_label_components(nodes, edges).collect()}
    assert labels == {**dict.fromkeys(names, "a"), "alone": "alone"}


FEED = ['{"data":{"id":"1","text":"um #Brasil"}}', "", '{"data":{"id":"2","text":"dois #Brasil"}}', '{"data":', '{"data":{"id":"3","text":"#Brasil"}}']


def _land(spark, folder, rows):
    spark.createDataFrame(rows, "line_id long, value string").coalesce(1).write.mode("append").parquet(folder)


def _feed(spark, folder):
    return spark.readStream.schema("line_id long, value string").parquet(folder)


def test_parsed_and_quarantined_lines_are_all_lines_across_a_restart(spark):
    run = tempfile.mkdtemp(prefix="parse-")
    for part in (FEED[:3], FEED[3:]):
        _land(spark, f"{run}/feed", [(len(v), v) for v in part])
        q = producer.parse_feed_stream(_feed(spark, f"{run}/feed"), f"{run}/out", f"{run}/checkpoint", trigger=BOUNDED)
        await_queries(spark, [q], None, bounded=True)
    posts = producer.read_stream_output(spark, f"{run}/out/{producer.POSTS_OUT}").collect()
    bad = producer.read_stream_output(spark, f"{run}/out/{producer.QUARANTINE_OUT}").collect()
    assert sorted(r["id"] for r in posts) == ["1", "2", "3"]
    assert sorted((r["value"], r["reason"]) for r in bad) == [("", "blank"), ('{"data":', "malformed")]


def test_a_stream_takes_its_first_posts_only_and_survives_restart_and_retry(spark):
    run = tempfile.mkdtemp(prefix="first-")
    sink = FileTransport(f"{run}/topics")

    def go():
        q = producer.ingest_feed_stream(_feed(spark, f"{run}/feed"), RULES, sink, f"{run}/checkpoint", trigger=BOUNDED, limit=2)
        await_queries(spark, [q], None, bounded=True)
        return sorted(r["key"].decode() for r in read_topic(spark, sink, WORDS_TOPIC).select("key").distinct().collect())

    _land(spark, f"{run}/feed", [(1, FEED[0])])
    assert go() == ["1"]
    # Without its commit the micro-batch counts as failed, and is written again.
    for name in ("0", ".0.crc"):
        os.remove(f"{run}/checkpoint/commits/{name}")
    assert go() == ["1"] and read_topic(spark, sink, WORDS_TOPIC).count() == 2
    _land(spark, f"{run}/feed", [(3, FEED[2])])
    _land(spark, f"{run}/feed", [(5, FEED[4])])
    assert len(go()) == 2


def test_records_behind_the_watermark_are_dropped(spark):
    run = tempfile.mkdtemp(prefix="late-")
    day = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def go(hours):
        rows = [("w", day + dt.timedelta(hours=h)) for h in hours]
        spark.createDataFrame(rows, "word string, timestamp timestamp").coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema("word string, timestamp timestamp").parquet(f"{run}/in")
        q = analytics.start_update_log(analytics.hourly_word_counts(stream), f"{run}/out", f"{run}/checkpoint", "late", "update", BOUNDED)
        await_queries(spark, [q], None, bounded=True)

    go([1, 1, 10])
    go([1, 10])  # the hour from 1 has closed, the one from 10 has not
    rows = latest_per_key(read_batches(spark, f"{run}/out"), ["window_start", "word"])
    assert sorted(r["n"] for r in rows.collect()) == [2, 2]


def test_the_feed_is_ingested_without_a_search_index_and_a_repair_is_not_repeated(spark, folder_tables):
    words = producer_jobs.ingest_with_fallback(spark, folder_tables)
    assert {r["source"] for r in words.select("source").distinct().collect()} == {"feed"}
    transport = FileTransport(posixpath.join(tempfile.mkdtemp(prefix="repair-"), "topics"))
    os.makedirs(transport.location(WORDS_TOPIC))
    empty = spark.createDataFrame([], "key binary, value binary")
    empty.write.mode("append").parquet(transport.location(WORDS_TOPIC))
    assert producer_jobs.republish_missing_words(spark, folder_tables, transport).count() > 0
    assert producer_jobs.republish_missing_words(spark, folder_tables, transport).count() == 0


def test_a_failed_merge_leaves_the_table_as_it_was(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    table = VersionedTable(spark, f"{root}/t")
    counts = spark.createDataFrame([("a", 2)], "word string, n long")
    upserts.merge_day_counts(table, counts, dt.date(2024, 1, 1))
    broken = counts.withColumn("n", F.when(F.lit(True), F.raise_error(F.lit("stopped for the test"))).cast("long"))
    with pytest.raises(Exception, match="stopped for the test"):
        upserts.merge_day_counts(table, broken, dt.date(2024, 1, 2))
    again = VersionedTable(spark, f"{root}/t")
    assert [tuple(r)[:2] for r in upserts.word_count_table(again).collect()] == [("a", 2)]
    assert upserts.merge_day_counts(again, counts, dt.date(2024, 1, 2))
    assert upserts.word_count_table(again).first()["n"] == 4
