"""Streaming jobs run over the landed tables as a bounded replay.

Each job reads a landed table as a file stream, runs the streaming query with
``trigger(availableNow=True)`` (drain what has landed, then stop), writes through
the checkpointed, idempotent sinks into a new folder below the session's shared
checkpoint folder, and returns what it published, read back.  Pointed at a live
landing folder or Kafka with another trigger, the same queries run continuously.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.rules import collect_rules
from wordtide.operators.upserts import counted_keys
from wordtide.plans.sql_parts import ARCHIVE_POSTS, FEED_LINES_PARSED, WORD_CLASS, WORD_RE, rule_match
from wordtide.session import run_dir
from wordtide.sources.tables import (
    FEED_LINES,
    FILTER_RULES,
    POST_RECORDS,
    POSTS_TOPIC,
    WORD_RECORDS,
    WORDS_TOPIC,
    read_table,
    read_table_stream,
)
from wordtide.sources.topics import FileTransport, Transport, decode_records, read_topic, read_topic_stream
from wordtide.sources.versioned import VersionedTable
from wordtide.streaming import analytics, consumer, producer, retention
from wordtide.streaming.sinks import await_queries, latest_per_key, read_batches

BOUNDED = {"availableNow": True}


def landed_topics(root: str) -> FileTransport:
    """The two producer topics as landed tables under ``root``."""
    return FileTransport(root, {WORDS_TOPIC: f"{WORD_RECORDS}.parquet", POSTS_TOPIC: f"{POST_RECORDS}.parquet"})


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def _decoded_words(spark: SparkSession, root: str) -> DataFrame:
    recs = read_topic_stream(spark, landed_topics(root), WORDS_TOPIC)
    return recs.select(F.col("value").cast("string").alias("word"), "timestamp")


def _run_update_log(spark: SparkSession, stream: DataFrame, name: str, output_mode: str = "update") -> DataFrame | None:
    run = run_dir(spark, name)
    folder = posixpath.join(run, "out")
    q = analytics.start_update_log(stream, folder, posixpath.join(run, "checkpoints", name), name, output_mode, BOUNDED)
    await_queries(spark, [q], None, bounded=True)
    return read_batches(spark, folder)


def count_words_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final per-word counts published by the consumer (complete snapshots keyed by word)."""
    run = run_dir(spark, "count_words_stream")
    sink = FileTransport(posixpath.join(run, "topics"))
    consumer.run_counts(spark, landed_topics(root), sink, posixpath.join(run, "checkpoints"), None,
                        BOUNDED, display="console")
    out = consumer.published_counts(spark, sink)
    return out if out is not None else _empty(spark, "word string, n bigint")


def total_words_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final total published by the consumer's total query as a keyless record."""
    run = run_dir(spark, "total_words_stream")
    sink = FileTransport(posixpath.join(run, "topics"))
    decoded = consumer.decode_word_stream(read_topic_stream(spark, landed_topics(root), WORDS_TOPIC), view=None)
    q = consumer.publish_total(consumer.running_total(decoded), sink, posixpath.join(run, "checkpoints"), trigger=BOUNDED)
    await_queries(spark, [q], None, bounded=True)
    out = consumer.published_total(spark, sink)
    return out if out is not None else _empty(spark, "n bigint")


def monitor_word_records(spark: SparkSession, root: str) -> DataFrame:
    """Show the decoded word stream under a query name; return the same decoded rows.

    The decoded rows are also registered as the view ``words`` for SQL users.
    """
    stream = consumer.decode_word_stream(read_topic_stream(spark, landed_topics(root), WORDS_TOPIC), view=None)
    q = consumer.monitor(stream, consumer.RECORDS_QUERY, "console", "append", BOUNDED, {"numRows": 20})
    await_queries(spark, [q], None, bounded=True)
    return decode_records(read_table(spark, root, WORD_RECORDS), view="words")


def dedup_word_records_stream(spark: SparkSession, root: str) -> DataFrame:
    """The word stream with copies of a record dropped as they arrive."""
    recs = read_topic_stream(spark, landed_topics(root), WORDS_TOPIC)
    out = _run_update_log(spark, analytics.dedup_records_stream(recs), "dedupWordRecords", "append")
    schema = read_table(spark, root, WORD_RECORDS).schema
    return out.drop("batch_id") if out is not None else spark.createDataFrame([], schema)


def hashtag_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running hashtag counts over the archive stream; the latest count per hashtag."""
    recs = read_topic_stream(spark, landed_topics(root), POSTS_TOPIC)
    out = _run_update_log(spark, analytics.hashtag_counts_stream(recs), "hashtagCounts")
    return latest_per_key(out, ["hashtag"]) if out is not None else _empty(spark, "hashtag string, n bigint")


def posts_per_tag_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running count of valid feed lines per rule tag as lines land."""
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    lines = read_table_stream(spark, root, FEED_LINES, read_table(spark, root, FEED_LINES).schema)
    out = _run_update_log(spark, analytics.posts_per_tag_stream(lines, rules), "postsPerTag")
    return latest_per_key(out, ["tag"]) if out is not None else _empty(spark, "tag string, posts bigint")


def parse_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Valid posts parsed from the feed stream (the quarantine is written beside them)."""
    run = run_dir(spark, "parse_feed_stream")
    lines = read_table_stream(spark, root, FEED_LINES, read_table(spark, root, FEED_LINES).schema)
    q = producer.parse_feed_stream(lines, posixpath.join(run, "out"), posixpath.join(run, "checkpoints", "parseFeed"),
                                   trigger=BOUNDED)
    await_queries(spark, [q], None, bounded=True)
    out = producer.read_stream_output(spark, posixpath.join(run, "out", producer.POSTS_OUT))
    return out if out is not None else _empty(spark, "line_id bigint, id string, text string, raw string")


def ingest_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Words published by the streaming producer over every rule-matching valid feed line."""
    run = run_dir(spark, "ingest_feed_stream")
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    sink = FileTransport(posixpath.join(run, "topics"))
    lines = read_table_stream(spark, root, FEED_LINES, read_table(spark, root, FEED_LINES).schema)
    q = producer.ingest_feed_stream(lines, rules, sink, posixpath.join(run, "checkpoints", "ingestFeed"),
                                    trigger=BOUNDED)
    await_queries(spark, [q], None, bounded=True)
    out = producer.read_stream_output(spark, sink.location(WORDS_TOPIC))
    if out is None:
        return _empty(spark, "post_id string, word string")
    return out.select(F.col("key").cast("string").alias("post_id"), F.col("value").cast("string").alias("word"))


def publish_feed_stream(spark: SparkSession, root: str, sink: Transport | None = None, limit: int | None = None,
                        run: str | None = None, **source_options) -> DataFrame:
    """Send every rule-matching feed line, as it lands, to the archive topic, and its words to the word topic.

    ``sink`` is the broker, or by default a folder of files.  ``limit`` keeps the first so many selected lines of the
    stream.  Called again with the same ``run`` folder, it goes on after the last complete micro-batch.  Returns the
    records of both topics: topic, key, value.
    """
    run = run or run_dir(spark, "publish_feed_stream")
    sink = sink or FileTransport(posixpath.join(run, "topics"))
    lines = read_table_stream(spark, root, FEED_LINES, read_table(spark, root, FEED_LINES).schema, **source_options)
    q = producer.ingest_feed_stream(lines, collect_rules(read_table(spark, root, FILTER_RULES)), sink,
                                    posixpath.join(run, "checkpoints", "publishFeed"), "publishFeed", BOUNDED, limit)
    await_queries(spark, [q], None, bounded=True)
    if isinstance(sink, FileTransport) and read_batches(spark, sink.location(POSTS_TOPIC)) is None:
        return _empty(spark, "topic string, key binary, value binary")
    return read_topic(spark, sink, [POSTS_TOPIC, WORDS_TOPIC]).select("topic", "key", "value")


def offload_topics(spark: SparkSession, root: str, run: str | None = None, **source_options) -> DataFrame:
    """Store every record of both topics by UTC day, as it arrives, and account for each day and partition.

    Called again with the same ``run`` folder, the job goes on after the last complete micro-batch.
    """
    run = run or run_dir(spark, "offload_topics")
    days = _empty(spark, "topic string, day date, partition int, records bigint, first_offset bigint, last_offset bigint")
    for table in (POST_RECORDS, WORD_RECORDS):
        records = read_table_stream(spark, root, table, read_table(spark, root, table).schema, **source_options)
        folder = posixpath.join(run, table)
        q = retention.start_offload(records, folder, posixpath.join(run, "checkpoints", table), f"offload_{table}", BOUNDED)
        await_queries(spark, [q], None, bounded=True)
        stored = read_batches(spark, folder)
        if stored is not None:
            days = days.union(retention.offloaded_days(stored))
    return days


def hashtag_trends_stream(spark: SparkSession, root: str, run: str | None = None, **source_options) -> DataFrame:
    """Hashtags used in a sliding hour by at least twice as many posts as in the hour before.

    The counts are brought up to date with each micro-batch.  Called again with the same ``run`` folder, the job goes on
    after the last complete one.
    """
    run = run or run_dir(spark, "hashtag_trends_stream")
    uses = analytics.hashtag_uses(read_topic_stream(spark, landed_topics(root), POSTS_TOPIC, **source_options))
    folder = posixpath.join(run, "counts")
    q = analytics.start_hashtag_counts(uses, VersionedTable(spark, folder), posixpath.join(run, "checkpoints", "hashtagTrends"),
                                       trigger=BOUNDED)
    await_queries(spark, [q], None, bounded=True)
    counts = counted_keys(VersionedTable(spark, folder), analytics.TREND_KEY)
    if counts is None:
        return _empty(spark, "window_start timestamp, hashtag string, n bigint, previous bigint")
    return analytics.rising_hashtags(counts)


def hourly_word_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Exact words per UTC hour of record time, hours closing two hours behind the stream."""
    out = _run_update_log(spark, analytics.hourly_word_counts(_decoded_words(spark, root)), "hourlyWordCounts")
    if out is None:
        return _empty(spark, "window_start timestamp, window_end timestamp, word string, n bigint")
    return latest_per_key(out, ["window_start", "word"]).select("window_start", "window_end", "word", "n")


def trending_words_stream(spark: SparkSession, root: str, min_count: int = 20) -> DataFrame:
    """Words counted at least ``min_count`` times in a sliding hour (15-minute steps)."""
    out = _run_update_log(spark, analytics.sliding_word_counts(_decoded_words(spark, root)), "trendingWords")
    if out is None:
        return _empty(spark, "window_start timestamp, word string, n bigint")
    return latest_per_key(out, ["window_start", "word"]).where(F.col("n") >= min_count)


# -- DuckDB SQL stating what each job returns over the landed tables --------------

COUNT_WORDS_STREAM_SQL = """
SELECT decode(value) AS word, count(decode(value)) AS n FROM word_records GROUP BY 1
"""

TOTAL_WORDS_STREAM_SQL = """
SELECT count(value) AS n FROM word_records
"""

HASHTAG_COUNTS_STREAM_SQL = f"""
WITH pj AS (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM post_records)
SELECT lower(h) AS hashtag, count(*) AS n
FROM pj, unnest(regexp_extract_all(json_extract_string(j, '$.data.text'),
                '(^|[^{WORD_CLASS}])#({WORD_RE})', 2)) t(h)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.text') = 'VARCHAR'
GROUP BY 1
"""

POSTS_PER_TAG_STREAM_SQL = f"""
WITH {FEED_LINES_PARSED}
SELECT r.tag, count(*) AS posts FROM fl_valid v JOIN filter_rules r ON {rule_match('v.text')} GROUP BY 1
"""

PARSE_FEED_STREAM_SQL = f"""
WITH {FEED_LINES_PARSED}
SELECT line_id, id, text, value AS raw FROM fl_valid
"""

INGEST_FEED_STREAM_SQL = f"""
WITH {FEED_LINES_PARSED}
SELECT id AS post_id, w AS word
FROM fl_valid v, unnest(regexp_extract_all(v.text, '{WORD_RE}')) t(w)
WHERE EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('v.text')})
"""

PUBLISH_FEED_STREAM_SQL = f"""
WITH {FEED_LINES_PARSED},
kept AS (SELECT id, text, value FROM fl_valid v WHERE EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('v.text')}))
SELECT 'tweets' AS topic, NULL::BLOB AS "key", encode(value) AS value FROM kept
UNION ALL
SELECT 'tweetWords', encode(id), encode(w) FROM kept, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w)
"""

OFFLOAD_TOPICS_SQL = """
WITH records AS (
  SELECT DISTINCT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day, "partition", "offset" FROM post_records
  UNION ALL
  SELECT DISTINCT topic, CAST(timezone('UTC', "timestamp") AS DATE), "partition", "offset" FROM word_records)
SELECT topic, day, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM records GROUP BY ALL
"""

HASHTAG_TRENDS_STREAM_SQL = f"""
WITH {ARCHIVE_POSTS},
made AS (
  SELECT id, text, timezone('UTC', TRY_CAST(json_extract_string(j, '$.data.created_at') AS TIMESTAMPTZ)) AS created
  FROM pr_valid WHERE json_extract_string(j, '$.data.created_at') LIKE '____-__-__T%'),
counts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, created) - k * INTERVAL 15 MINUTE AS window_start, lower(h) AS hashtag,
         count(DISTINCT id) AS n
  FROM made, unnest(regexp_extract_all(text, '(^|[^{WORD_CLASS}])#({WORD_RE})', 2)) t(h), range(4) r(k)
  WHERE created IS NOT NULL GROUP BY ALL)
SELECT a.window_start, hashtag, a.n, coalesce(b.n, 0) AS previous
FROM counts a LEFT JOIN (SELECT window_start + INTERVAL 1 HOUR AS window_start, hashtag, n FROM counts) b
USING (window_start, hashtag)
WHERE a.n >= 5 AND a.n >= 2 * coalesce(b.n, 0)
"""

HOURLY_WORD_COUNTS_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) + INTERVAL 1 HOUR AS window_end,
       decode(value) AS word, count(*) AS n
FROM word_records WHERE value IS NOT NULL GROUP BY 1, 2, 3
"""

WORD_COUNT_UPDATES_STREAM_SQL = """
WITH ordered AS (SELECT decode(value) AS word,
                        (row_number() OVER (ORDER BY "partition", "offset") - 1) // 500000 AS batch_id
                 FROM word_records),
per_batch AS (SELECT batch_id, word, count(word) AS c FROM ordered GROUP BY 1, 2)
SELECT batch_id, word, CAST(sum(c) OVER (PARTITION BY word ORDER BY batch_id) AS BIGINT) AS n FROM per_batch
"""

TRENDING_WORDS_STREAM_SQL = """
WITH placed AS (
  SELECT decode(value) AS word,
         time_bucket(INTERVAL 15 MINUTE, timezone('UTC', "timestamp")) - k * INTERVAL 15 MINUTE AS window_start
  FROM word_records, range(4) t(k)
  WHERE value IS NOT NULL)
SELECT window_start, word, count(*) AS n FROM placed GROUP BY 1, 2 HAVING count(*) >= 20
"""
