"""The producer: select posts, archive them to the post topic and publish their words.

Two sources feed it.  The landed feed is parsed, matched against the rule set and
capped at the first N lines by arrival.  When the feed location does not exist,
the recent search over the search index is used instead.  Either way the selected
rows are checkpointed once, to the session's shared checkpoint folder, and both
topic writes read that checkpoint: the archive and the word topic therefore hold
exactly the same posts even if executors are lost midway.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.operators.posts import envelope_json, parse_posts
from wordtide.operators.selection import feed_or_search, match_rules, search_recent, take_first
from wordtide.operators.words import explode_words
from wordtide.session import materialize
from wordtide.sources.tables import POSTS_TOPIC, WORDS_TOPIC
from wordtide.sources.topics import Transport, encode_records, read_topic, write_records


@dataclass
class IngestResult:
    """Which source a producer run used, and how many posts it archived."""

    source: str
    posts: int


def select_feed_posts(lines: DataFrame, rules, limit: int | None = 100) -> DataFrame:
    """Valid feed lines matching a rule, the first ``limit`` by line id: line_id, id, text, raw, tags."""
    posts = parse_posts(lines, keep=("line_id",))
    return take_first(match_rules(posts, rules), limit, "line_id")


def select_search_posts(posts: DataFrame, rules, as_of, lookback: dt.timedelta = dt.timedelta(days=7),
                        limit: int | None = 100) -> DataFrame:
    """Newest search hits matching a rule, as posts with their archive JSON in ``raw``."""
    hits = search_recent(posts, as_of, lookback, limit, rules=rules)
    return hits.select("id", "text", envelope_json().alias("raw"))


def archive_and_publish(selected: DataFrame, transport: Transport) -> int:
    """Write the selected posts to both topics and return how many posts were written.

    ``selected`` has ``id``, ``text`` and ``raw``; ``raw`` goes unchanged to the post
    topic with a null key, and every word occurrence goes to the word topic keyed
    by the post id.
    """
    kept = materialize(selected.select("id", "text", "raw"))
    count = kept.count()
    if count == 0:
        return 0
    archive_posts(kept, transport)
    publish_words(explode_words(kept), transport)
    return count


def archive_posts(envelopes: DataFrame, transport: Transport, topic: str = POSTS_TOPIC, raw: str = "raw") -> None:
    """Append one keyless record per post to the archive topic, the envelope JSON as value."""
    write_records(encode_records(envelopes, raw), transport, topic)


def publish_words(word_rows: DataFrame, transport: Transport, topic: str = WORDS_TOPIC) -> None:
    """Append one record per word occurrence (post_id, word), keyed by post id."""
    write_records(encode_records(word_rows, "word", "post_id"), transport, topic)


def ingest_feed(lines: DataFrame, rules, transport: Transport, limit: int | None = 100) -> IngestResult:
    """Batch producer over landed feed lines."""
    return IngestResult("feed", archive_and_publish(select_feed_posts(lines, rules, limit), transport))


def ingest_search(posts: DataFrame, rules, transport: Transport, as_of,
                  lookback: dt.timedelta = dt.timedelta(days=7), limit: int | None = 100) -> IngestResult:
    """Fallback producer over the search index."""
    return IngestResult("search", archive_and_publish(select_search_posts(posts, rules, as_of, lookback, limit), transport))


def ingest_with_fallback(spark: SparkSession, feed_location: str, open_search, rules, transport: Transport,
                         as_of, lookback: dt.timedelta = dt.timedelta(days=7), limit: int | None = 100) -> IngestResult:
    """Ingest from the feed at ``feed_location`` if it exists, else from ``open_search()``.

    The branch is chosen once, before anything is written.  A feed with no valid
    line still counts as the feed.  ``as_of`` may be a function of the search posts;
    it is called only if they are used.
    """
    source, frame = feed_or_search(lambda: spark.read.parquet(feed_location), open_search)
    if source == "feed":
        selected = select_feed_posts(frame, rules, limit)
    else:
        selected = select_search_posts(frame, rules, as_of(frame) if callable(as_of) else as_of, lookback, limit)
    return IngestResult(source, archive_and_publish(selected, transport))


def run_ingest(spark: SparkSession, source: str, rules, transport: Transport, limit: int | None = 100,
               feed_location: str | None = None, open_search=None, as_of=None,
               lookback: dt.timedelta = dt.timedelta(days=7)) -> IngestResult:
    """One producer run: ``source`` is "feed", "search" or "auto" (feed if it exists, else search)."""
    if source == "feed":
        return ingest_feed(spark.read.parquet(feed_location), rules, transport, limit)
    if source == "search":
        return ingest_search(open_search(), rules, transport, as_of, lookback, limit)
    return ingest_with_fallback(spark, feed_location, open_search, rules, transport, as_of, lookback, limit)


def published_words(spark: SparkSession, transport: Transport) -> DataFrame:
    """The word topic read back as (post_id, word)."""
    recs = read_topic(spark, transport, WORDS_TOPIC)
    return recs.select(F.col("key").cast("string").alias("post_id"), F.col("value").cast("string").alias("word"))
