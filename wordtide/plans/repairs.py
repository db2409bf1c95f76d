"""Jobs that repair the topics: lost archive writes, an outage to catch up with, and a changed rule set.

Each job works in a folder, a new one by default.  Called again with the same folder, it sees what it
wrote before, completes what was interrupted and repeats nothing.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.rules import collect_rules
from wordtide.functions.text import word_count
from wordtide.operators.posts import archived_posts, envelope_json, record_posts
from wordtide.operators.repairs import lost_posts, missing_posts
from wordtide.operators.selection import match_rules
from wordtide.operators.words import explode_words, total_words, word_counts
from wordtide.plans.sql_parts import ARCHIVE_POSTS, FEED_LINES_PARSED, WORD_RE, rule_match
from wordtide.session import run_dir, stored
from wordtide.sources.tables import (
    COUNTS_TOPIC, FEED_LINES, FILTER_RULES, POST_RECORDS, POSTS_TOPIC, SEARCH_POSTS, TOTAL_TOPIC, WORD_RECORDS, WORDS_TOPIC,
    read_table,
)
from wordtide.sources.topics import FileTransport, Transport, encode_records, read_topic_if_any, write_records
from wordtide.sources.versioned import VersionedTable

SELECTED, WRITTEN = "selected", "written"


def _archived_ids(spark: SparkSession, root: str, topics: Transport) -> DataFrame:
    """Ids of the landed archive and of what repairs have appended to it."""
    columns = ["value", "partition", "offset", "timestamp"]
    landed = read_table(spark, root, POST_RECORDS).select(*columns)
    return record_posts(landed.unionByName(read_topic_if_any(spark, topics, POSTS_TOPIC).select(*columns))).select("id")


def recover_lost_posts(spark: SparkSession, root: str, run: str | None = None, topics: Transport | None = None) -> DataFrame:
    """Archive the posts that only the word topic knows, pieced together from their words, and return them.

    ``topics`` is the transport that the envelopes are appended to, by default files below ``run``.  No words are published.
    """
    topics = topics or FileTransport(posixpath.join(run or run_dir(spark, "recover_lost_posts"), "topics"))
    lost = stored(lost_posts(read_table(spark, root, WORD_RECORDS), _archived_ids(spark, root, topics)), "lost-posts")
    write_records(encode_records(lost, envelope_json("post_id")), topics, POSTS_TOPIC)
    return lost


def _write_selection(posts: DataFrame, topics: Transport, batch: str) -> None:
    """Archive the posts and publish their words; with files, a repeated write replaces the first."""
    write_records(encode_records(posts, "raw"), topics, POSTS_TOPIC, batch)
    write_records(encode_records(explode_words(posts, "post_id"), "word", "post_id"), topics, WORDS_TOPIC, batch)


def backfill_archive(spark: SparkSession, root: str, run: str | None = None, topics: Transport | None = None) -> DataFrame:
    """Ingest every rule-matching post of the feed and the search index that the archive lacks, and return them.

    The selection is committed to a journal below ``run`` before either topic is written.  A run that finds a selection
    whose writes were interrupted makes both anew, then looks for further posts.  Files take a repeated write once; a broker
    may hold the records of an interrupted run twice.
    """
    run = run or run_dir(spark, "backfill_archive")
    topics = topics or FileTransport(posixpath.join(run, "topics"))
    journal = VersionedTable(spark, posixpath.join(run, "journal"))
    ingested = []

    def write(version: int) -> None:
        posts = journal.read(version=version)
        _write_selection(posts, topics, f"backfill-{version}")
        journal.commit({}, f"{WRITTEN} {version}")
        ingested.append(posts)

    if journal.version() and journal.notes()[-1] == SELECTED:
        write(journal.version())
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    missing = missing_posts(read_table(spark, root, FEED_LINES), read_table(spark, root, SEARCH_POSTS), rules,
                            _archived_ids(spark, root, topics))
    write(journal.commit({"": missing}, SELECTED))
    posts = ingested[0] if len(ingested) == 1 else ingested[0].unionByName(ingested[1])
    return posts.select("post_id", "source", "text", word_count("text").cast("bigint").alias("words"))


def rebuild_topics(spark: SparkSession, root: str, run: str | None = None) -> DataFrame:
    """Make the word topic and both count topics anew from the archived posts that match the current rules.

    The three topics are parts of one version below ``run``, and readers take the last version that was committed: until all
    three are written, the old ones stay in place.  Returns their records: topic, key, value.  The archive is left as it is.
    """
    table = VersionedTable(spark, posixpath.join(run or run_dir(spark, "rebuild_topics"), "topics"))
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    words = stored(explode_words(match_rules(archived_posts(read_table(spark, root, POST_RECORDS)), rules)), "rebuilt-words")
    table.commit({WORDS_TOPIC: encode_records(words, "word", "post_id"),
                  COUNTS_TOPIC: encode_records(word_counts(words), "n", "word"),
                  TOTAL_TOPIC: encode_records(total_words(words), "n")})
    return rebuilt_topics(table)


def rebuilt_topics(table: VersionedTable) -> DataFrame | None:
    """The records of the last complete rebuild; None before the first."""
    if not table.version():
        return None
    first, *others = [table.read(topic).select(F.lit(topic).alias("topic"), "key", "value")
                      for topic in (WORDS_TOPIC, COUNTS_TOPIC, TOTAL_TOPIC)]
    for records in others:
        first = first.unionByName(records)
    return first


# -- DuckDB SQL stating what each job returns over the landed tables --------------

RECOVER_LOST_POSTS_SQL = f"""
WITH {ARCHIVE_POSTS},
w AS (SELECT topic, "partition", "offset", min(decode(key)) AS id, min(decode(value)) AS word, min("timestamp") AS seen
      FROM word_records WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT id AS post_id, string_agg(word, ' ' ORDER BY "partition", "offset") AS text, count(*) AS words, min(seen) AS first_seen
FROM w ANTI JOIN posts USING (id) GROUP BY id
"""

BACKFILL_ARCHIVE_SQL = f"""
WITH {ARCHIVE_POSTS}, {FEED_LINES_PARSED},
found AS (SELECT id, 'feed' AS source, line_id, text FROM fl_valid UNION ALL
          SELECT id, 'search', NULL, text FROM search_posts WHERE text IS NOT NULL),
first AS (SELECT * FROM found f WHERE EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('f.text')})
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY source, line_id, text) = 1)
SELECT id AS post_id, source, text, len(regexp_extract_all(text, '{WORD_RE}')) AS words FROM first ANTI JOIN posts USING (id)
"""

REBUILD_TOPICS_SQL = f"""
WITH {ARCHIVE_POSTS},
w AS (SELECT id, unnest(regexp_extract_all(text, '{WORD_RE}')) AS word FROM posts p
      WHERE EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('p.text')}))
SELECT 'tweetWords' AS topic, encode(id) AS "key", encode(word) AS value FROM w UNION ALL
SELECT 'counts-per-words', encode(word), encode(CAST(count(*) AS VARCHAR)) FROM w GROUP BY word UNION ALL
SELECT 'word-count', NULL, encode(CAST(count(*) AS VARCHAR)) FROM w
"""
