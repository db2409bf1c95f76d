"""Jobs over the word topic (``word_records``): counts, rankings, growth and health.

Each function takes the session and the folder holding the landed tables and
returns a DataFrame; nothing is collected except single scalars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import utc_day
from wordtide.operators import sketches, topic_health
from wordtide.operators import words as W
from wordtide.operators.posts import record_posts
from wordtide.sources.tables import COUNTS_TOPIC, TOTAL_TOPIC, WORD_RECORDS, POST_RECORDS, read_table
from wordtide.sources.topics import HEADERS_TYPE, encode_records
from wordtide.plans.sql_parts import WORD_RE


def _words(spark: SparkSession, root: str) -> DataFrame:
    return W.topic_words(read_table(spark, root, WORD_RECORDS))


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each exact word over the whole word topic (null word counts 0)."""
    return W.word_counts(_words(spark, root))


def total_words(spark: SparkSession, root: str) -> DataFrame:
    """All non-null word occurrences in the word topic."""
    return W.total_words(_words(spark, root))


def distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct exact words."""
    return W.distinct_words(_words(spark, root))


def folded_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts with case and Unicode form ignored, with the number of variants."""
    return W.folded_word_counts(_words(spark, root))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most frequent exact words with their rank."""
    return W.top_words(W.word_counts(_words(spark, root)), k)


def top_words_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent exact words of each UTC day of record time."""
    rows = _words(spark, root).where(F.col("word").isNotNull())
    counts = rows.groupBy(utc_day("timestamp").alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
    return W.top_words_per_group(counts, "day", k)


def word_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last record time of each exact word, with its count."""
    return W.word_first_seen(_words(spark, root))


def new_words_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Words seen for the first time per UTC day, and the running vocabulary size."""
    return W.new_words_per_day(_words(spark, root))


def word_counts_between(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Word counts for records with start <= timestamp < end.

    Without arguments the range is the first half of January 2024 (UTC), the
    period the landed topic covers first.
    """
    start = start or dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    end = end or dt.datetime(2024, 1, 16, tzinfo=dt.timezone.utc)
    return W.word_counts_between(_words(spark, root), start, end)


def records_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct posts per topic partition and UTC minute."""
    return topic_health.records_per_minute(read_table(spark, root, WORD_RECORDS))


def dedup_word_records(spark: SparkSession, root: str) -> DataFrame:
    """The word topic with each (topic, partition, offset) once."""
    return topic_health.dedup_records(read_table(spark, root, WORD_RECORDS))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing offsets in every partition of both topics."""
    recs = read_table(spark, root, POST_RECORDS).select("topic", "partition", "offset").unionByName(
        read_table(spark, root, WORD_RECORDS).select("topic", "partition", "offset"))
    return topic_health.offset_gaps(recs)


def late_word_records(spark: SparkSession, root: str, lateness_seconds: float = 3600.0) -> DataFrame:
    """Word records more than the lateness behind the largest earlier timestamp of their partition."""
    return topic_health.late_records(read_table(spark, root, WORD_RECORDS), lateness_seconds)


def reconcile_archive_words(spark: SparkSession, root: str) -> DataFrame:
    """Per post: archived copies, expected and published word records, and a status."""
    return topic_health.reconcile(read_table(spark, root, POST_RECORDS), read_table(spark, root, WORD_RECORDS),
                                  record_posts)


def encode_count_records(spark: SparkSession, root: str) -> DataFrame:
    """Per-word counts and the total as wire records of the two count topics."""
    rows = _words(spark, root)
    counts = W.word_counts(rows).where(F.col("word").isNotNull())
    per_word = encode_records(counts, "n", "word").select(F.lit(COUNTS_TOPIC).alias("topic"), "key", "value")
    total = encode_records(W.total_words(rows), "n").select(F.lit(TOTAL_TOPIC).alias("topic"), "key", "value")
    return per_word.unionByName(total)


def replay_topics(spark: SparkSession, root: str, topics=("tweets", "tweetWords")) -> DataFrame:
    """Every record of the chosen topics with key and value as text, as a bounded scan."""
    frames = []
    if "tweets" in topics:
        p = read_table(spark, root, POST_RECORDS)
        frames.append(p.select("topic", "partition", "offset", "timestamp", "timestampType",
                               F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                               "headers"))
    if "tweetWords" in topics:
        w = read_table(spark, root, WORD_RECORDS)
        frames.append(w.select("topic", "partition", "offset", "timestamp", "timestampType",
                               F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                               F.lit(None).cast(HEADERS_TYPE).alias("headers")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Distinct exact words estimated with a mergeable HyperLogLog sketch."""
    return sketches.approx_distinct(_words(spark, root), "word")


def approx_top_words(spark: SparkSession, root: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Heavy-hitter words (at least phi of all records), counts within eps of all records."""
    return sketches.heavy_hitters(_words(spark, root), "word", phi, eps)


# -- DuckDB SQL stating what each job returns over the landed tables --------------

WORD_COUNTS_SQL = """
SELECT decode(value) AS word, count(decode(value)) AS n FROM word_records GROUP BY 1
"""

TOTAL_WORDS_SQL = """
SELECT count(value) AS n FROM word_records
"""

DISTINCT_WORDS_SQL = """
SELECT count(DISTINCT decode(value)) AS n FROM word_records
"""

FOLDED_WORD_COUNTS_SQL = """
SELECT nfc_normalize(lower(w)) AS word, count(*) AS n, count(DISTINCT w) AS variants
FROM (SELECT decode(value) AS w FROM word_records WHERE value IS NOT NULL)
GROUP BY 1
"""

TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT decode(value) AS word, count(*) AS n FROM word_records WHERE value IS NOT NULL GROUP BY 1)
QUALIFY rank <= 100
"""

TOP_WORDS_PER_DAY_SQL = """
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, decode(value) AS word, count(*) AS n
      FROM word_records WHERE value IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 10
"""

NEW_WORDS_PER_DAY_SQL = """
WITH firsts AS (SELECT decode(value) AS w, min("timestamp") AS t FROM word_records WHERE value IS NOT NULL GROUP BY 1),
     per_day AS (SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS new_words FROM firsts GROUP BY 1)
SELECT day, new_words, CAST(sum(new_words) OVER (ORDER BY day) AS BIGINT) AS vocabulary FROM per_day
"""

WORD_COUNTS_BETWEEN_SQL = """
SELECT decode(value) AS word, count(*) AS n FROM word_records
WHERE value IS NOT NULL AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2024-01-16 00:00:00+00'
GROUP BY 1
"""

OFFSET_GAPS_SQL = """
WITH present AS (
  SELECT DISTINCT topic, "partition", "offset" FROM (
    SELECT topic, "partition", "offset" FROM post_records
    UNION ALL SELECT topic, "partition", "offset" FROM word_records)),
  nexts AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM present)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS size
FROM nexts WHERE nxt - "offset" > 1
"""

ENCODE_COUNT_RECORDS_SQL = """
SELECT 'counts-per-words' AS topic, encode(word) AS key, encode(CAST(n AS VARCHAR)) AS value
FROM (SELECT decode(value) AS word, count(*) AS n FROM word_records WHERE value IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'word-count' AS topic, NULL AS key, encode(CAST(count(value) AS VARCHAR)) AS value FROM word_records
"""

RECONCILE_ARCHIVE_WORDS_SQL = f"""
WITH pr_json AS (
  SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM post_records)),
archived AS (
  SELECT json_extract_string(j, '$.data.id') AS id, json_extract_string(j, '$.data.text') AS text, "partition", "offset"
  FROM pr_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.id') = 'VARCHAR' AND json_type(j, '$.data.text') = 'VARCHAR'),
per_post AS (
  SELECT id AS post_id, count(*) AS copies,
         len(regexp_extract_all(arg_min(text, ("partition", "offset")), '{WORD_RE}')) AS words
  FROM archived GROUP BY id),
published AS (
  SELECT decode(key) AS post_id, count(*) AS published
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") key, value FROM word_records)
  WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1),
joined AS (
  SELECT coalesce(a.post_id, p.post_id) AS post_id, coalesce(a.copies, 0) AS copies,
         coalesce(a.copies, 0) * coalesce(a.words, 0) AS expected, coalesce(p.published, 0) AS published
  FROM per_post a FULL OUTER JOIN published p ON a.post_id = p.post_id)
SELECT post_id, copies, expected, published,
       CASE WHEN copies = 0 THEN 'orphan' WHEN published = expected THEN 'ok' WHEN published = 0 THEN 'missing'
            WHEN published < expected THEN 'short' ELSE 'excess' END AS status
FROM joined
"""

# Timestamp-valued results: compared in the tests with both sides read in UTC.

LATE_WORD_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
              FROM word_records),
prior AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM recs)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM prior WHERE "timestamp" < prior_max - INTERVAL 1 HOUR
"""

RECORDS_PER_MINUTE_SQL = """
SELECT "partition", time_bucket(INTERVAL 1 MINUTE, timezone('UTC', "timestamp")) AS minute, count(*) AS records,
       count(DISTINCT decode(key)) AS posts
FROM word_records GROUP BY 1, 2
"""

WORD_FIRST_SEEN_SQL = """
SELECT decode(value) AS word, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS n
FROM word_records WHERE value IS NOT NULL GROUP BY 1
"""

DEDUP_WORD_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM word_records
"""

MONITOR_WORD_RECORDS_SQL = """
SELECT decode(key) AS topicKey, decode(value) AS topicValue, topic, "partition", "offset", "timestamp", "timestampType"
FROM word_records
"""

REPLAY_TOPICS_SQL = """
SELECT topic, "partition", "offset", "timestamp", "timestampType", decode(key) AS key, decode(value) AS value, headers
FROM post_records
UNION ALL
SELECT topic, "partition", "offset", "timestamp", "timestampType", decode(key) AS key, decode(value) AS value,
       NULL AS headers
FROM word_records
"""
