"""Producer jobs over the landed tables: ingest from the feed or the search, and repair lost words.

Every job writes real topic records (file transport) into a new folder below the
session's shared checkpoint folder and returns the word records it published,
read back from that topic.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.rules import collect_rules
from wordtide.operators.posts import archived_posts
from wordtide.operators.topic_health import posts_without_words
from wordtide.operators.words import explode_words
from wordtide.plans import ingest
from wordtide.plans.search import default_as_of
from wordtide.plans.sql_parts import ARCHIVE_POSTS, FEED_LINES_PARSED, WORD_RE, rule_match
from wordtide.session import run_dir, stored
from wordtide.sources.tables import (
    FEED_LINES,
    FILTER_RULES,
    POST_RECORDS,
    SEARCH_POSTS,
    WORD_RECORDS,
    WORDS_TOPIC,
    read_table,
    table_path,
)
from wordtide.sources.topics import FileTransport, Transport, encode_records, read_topic, write_records

EMPTY_WORDS = "post_id string, word string"


def _transport(spark: SparkSession, name: str) -> FileTransport:
    return FileTransport(posixpath.join(run_dir(spark, name), "topics"))


def _published(spark: SparkSession, transport: FileTransport, posts: int) -> DataFrame:
    if posts == 0:
        return spark.createDataFrame([], EMPTY_WORDS)
    return ingest.published_words(spark, transport)


def ingest_feed(spark: SparkSession, root: str, limit: int | None = 100) -> DataFrame:
    """Archive the first ``limit`` rule-matching feed lines and publish their words."""
    transport = _transport(spark, "ingest_feed")
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    result = ingest.ingest_feed(read_table(spark, root, FEED_LINES), rules, transport, limit)
    return _published(spark, transport, result.posts)


def ingest_search(spark: SparkSession, root: str, as_of=None, lookback: dt.timedelta = dt.timedelta(days=7),
                  limit: int | None = 100) -> DataFrame:
    """Archive the newest rule-matching search posts as envelopes and publish their words."""
    transport = _transport(spark, "ingest_search")
    posts = read_table(spark, root, SEARCH_POSTS)
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    result = ingest.ingest_search(posts, rules, transport, as_of or default_as_of(posts), lookback, limit)
    return _published(spark, transport, result.posts)


def ingest_with_fallback(spark: SparkSession, root: str, feed_location: str | None = None, as_of=None,
                         lookback: dt.timedelta = dt.timedelta(days=7), limit: int | None = 100) -> DataFrame:
    """Ingest from the feed location when it exists, else from the search; rows carry the branch."""
    transport = _transport(spark, "ingest_with_fallback")
    feed_location = feed_location or table_path(root, FEED_LINES)
    rules = collect_rules(read_table(spark, root, FILTER_RULES))

    def open_search() -> DataFrame:
        return read_table(spark, root, SEARCH_POSTS)

    result = ingest.ingest_with_fallback(spark, feed_location, open_search, rules, transport,
                                         as_of or default_as_of, lookback, limit)
    words = _published(spark, transport, result.posts)
    return words.select(F.lit(result.source).alias("source"), "post_id", "word")


def republish_missing_words(spark: SparkSession, root: str, transport: Transport | None = None) -> DataFrame:
    """Publish the words of archived posts that have no word records, and return them.

    They are appended to the word topic of ``transport``, a new one by default.  Words that
    an earlier run has published there count as present, so a second run gives no rows.
    """
    published = read_table(spark, root, WORD_RECORDS).select("key", "value")
    if transport is None:
        transport = _transport(spark, "republish_missing_words")
    else:
        published = published.unionByName(read_topic(spark, transport, WORDS_TOPIC).select("key", "value"))
    missing = posts_without_words(archived_posts(read_table(spark, root, POST_RECORDS)), published)
    words = stored(explode_words(missing).select("post_id", "word"), "missing-words")
    write_records(encode_records(words, "word", "post_id"), transport, WORDS_TOPIC)
    return words


# -- DuckDB SQL stating what each job returns over the landed tables --------------

INGEST_FEED_SQL = f"""
WITH {FEED_LINES_PARSED},
kept AS (SELECT line_id, id, text FROM fl_valid v
         WHERE EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('v.text')})
         ORDER BY line_id LIMIT 100)
SELECT id AS post_id, w AS word FROM kept, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w)
"""

INGEST_SEARCH_SQL = f"""
WITH a AS (SELECT CAST(CAST(timezone('UTC', max(created_at)) AS DATE) + 1 AS TIMESTAMP) AS as_of FROM search_posts),
kept AS (SELECT p.id, p.text FROM search_posts p, a
         WHERE p.text IS NOT NULL AND timezone('UTC', p.created_at) >= a.as_of - INTERVAL 7 DAY
           AND timezone('UTC', p.created_at) < a.as_of
           AND EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('p.text')})
         ORDER BY p.created_at DESC, p.id LIMIT 100)
SELECT id AS post_id, w AS word FROM kept, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w)
"""

INGEST_WITH_FALLBACK_SQL = f"""
SELECT 'feed' AS source, post_id, word FROM ({INGEST_FEED_SQL})
"""

REPUBLISH_MISSING_WORDS_SQL = f"""
WITH {ARCHIVE_POSTS},
keys AS (SELECT DISTINCT decode(key) AS id FROM word_records WHERE key IS NOT NULL)
SELECT p.id AS post_id, w AS word
FROM (SELECT * FROM posts ANTI JOIN keys USING (id)) p, unnest(regexp_extract_all(p.text, '{WORD_RE}')) t(w)
"""
