"""Jobs over the search index (``search_posts``) and the landed feed (``feed_lines``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.envelope import drop_envelope, envelope_get, parse_envelopes
from wordtide.functions.rules import collect_rules
from wordtide.operators import post_stats, rule_reviews, stream_stats
from wordtide.operators.posts import format_posts as _format_posts
from wordtide.operators.posts import parse_posts, quarantine_lines, serialize_posts as _serialize_posts, split_lines
from wordtide.operators.selection import match_rules as _match_rules, tag_posts
from wordtide.operators.selection import search_recent as _search_recent, take_first as _take_first
from wordtide.plans.sql_parts import BLANK_RE, FEED_LINES_PARSED, WORD_CLASS, WORD_RE, rule_match
from wordtide.sources.tables import FEED_LINES, FILTER_RULES, SEARCH_POSTS, read_table

# Hashtags to try out as the whole new rule set, unless others are given.
TRIAL_RULES = ("#Brasil", "#Eleições2022")
FEED_MEMBERS = {"created_at_text": "$.data.created_at"}


def _rules(spark: SparkSession, root: str):
    return collect_rules(read_table(spark, root, FILTER_RULES))


def default_as_of(posts: DataFrame) -> dt.datetime:
    """The UTC midnight after the newest post: a search run at the end of the landed data."""
    newest = posts.agg(F.max(F.unix_seconds("created_at")).alias("s")).first()["s"]
    if newest is None:
        return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    day = dt.datetime.fromtimestamp(newest, dt.timezone.utc).date() + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


# -- search index -----------------------------------------------------------------

def match_rules(spark: SparkSession, root: str) -> DataFrame:
    """Search posts tagged with the rules they match (distinct, sorted); others left out."""
    posts = read_table(spark, root, SEARCH_POSTS).select("id", "text")
    return _match_rules(posts, _rules(spark, root))


def suggest_rules(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags of matching posts that other posts use too, as candidates for new rules."""
    posts = read_table(spark, root, SEARCH_POSTS).where(F.col("text").isNotNull()).select("id", "text")
    return post_stats.suggested_hashtags(tag_posts(posts, _rules(spark, root)))


def dry_run_rules(spark: SparkSession, root: str, proposed: tuple[str, ...] = TRIAL_RULES) -> DataFrame:
    """What replacing the filter rules by ``proposed`` would gain and lose, rule by rule; the rules stay as they are."""
    trial = spark.createDataFrame([(v,) for v in proposed], "value string")
    return rule_reviews.rule_changes(read_table(spark, root, SEARCH_POSTS), read_table(spark, root, FILTER_RULES), trial)


def misspelled_rule_hashtags(spark: SparkSession, root: str, max_distance: int = 1) -> DataFrame:
    """Hashtags that look like misspelled or unaccented forms of the rules' own, and the posts missed because of them."""
    return rule_reviews.misspelled_hashtags(read_table(spark, root, SEARCH_POSTS), read_table(spark, root, FILTER_RULES), max_distance)


def search_recent(spark: SparkSession, root: str, as_of=None, lookback=dt.timedelta(days=7),
                  limit: int | None = 100) -> DataFrame:
    """Newest rule-matching posts in the week before ``as_of``, ranked."""
    posts = read_table(spark, root, SEARCH_POSTS)
    as_of = as_of or default_as_of(posts)
    hits = _search_recent(posts, as_of, lookback, limit, rules=_rules(spark, root))
    return hits.select("id", "created_at", "text", "rank")


def format_posts(spark: SparkSession, root: str) -> DataFrame:
    """Display lines for every search post."""
    return _format_posts(read_table(spark, root, SEARCH_POSTS))


def serialize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Search posts with text wrapped as archive JSON envelopes."""
    posts = read_table(spark, root, SEARCH_POSTS).where(F.col("text").isNotNull())
    return _serialize_posts(posts)


def lang_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Share of search posts per reported language."""
    return stream_stats.lang_distribution(read_table(spark, root, SEARCH_POSTS))


def posts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Search posts per UTC hour and language, and how many match a rule."""
    return stream_stats.posts_per_hour(read_table(spark, root, SEARCH_POSTS), _rules(spark, root))


def post_length_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Post length in words and characters per reported language."""
    return stream_stats.post_length_by_lang(read_table(spark, root, SEARCH_POSTS))


def retweet_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of reposts per UTC day."""
    return stream_stats.retweet_share(read_table(spark, root, SEARCH_POSTS))


def word_counts_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Exact word counts per reported language."""
    return stream_stats.word_counts_by_lang(read_table(spark, root, SEARCH_POSTS))


def sample_posts(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of the search index."""
    posts = read_table(spark, root, SEARCH_POSTS).select("id", "created_at", "lang", "text")
    return stream_stats.sample_rows(posts, fraction, seed)


# -- landed feed ---------------------------------------------------------------------

def parse_feed(spark: SparkSession, root: str) -> DataFrame:
    """Valid feed lines as posts (line_id, id, text, raw)."""
    return parse_posts(read_table(spark, root, FEED_LINES))


def quarantine_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that fail parsing, with the reason."""
    return quarantine_lines(read_table(spark, root, FEED_LINES))


def take_first(spark: SparkSession, root: str, n: int | None = 100) -> DataFrame:
    """The first n rule-matching valid feed lines by line id, with their tags."""
    posts = parse_posts(read_table(spark, root, FEED_LINES))
    kept = _take_first(_match_rules(posts, _rules(spark, root)), n, "line_id")
    return kept.select("line_id", "id", "text", "tags")


def feed_latency_by_day(spark: SparkSession, root: str, late_seconds: float = 3600.0) -> DataFrame:
    """Per landing day: valid lines, late lines, largest and mean creation-to-landing lag."""
    parsed = split_lines(read_table(spark, root, FEED_LINES), extra=FEED_MEMBERS)
    return stream_stats.feed_latency_by_day(parsed, late_seconds)


def tag_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed posts per rule tag and UTC day of creation."""
    parsed = split_lines(read_table(spark, root, FEED_LINES), extra=FEED_MEMBERS)
    return stream_stats.tag_volume_by_day(parsed, _rules(spark, root))


def reported_vs_matched_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per tag: lines reported by the filter service versus lines our rules match."""
    parsed = parse_envelopes(read_table(spark, root, FEED_LINES), "value")
    parsed = drop_envelope(parsed.withColumn(
        "reported", F.transform(envelope_get("$.matching_rules", "array<variant>"),
                                lambda r: F.try_variant_get(r, "$.tag", "string"))))
    return stream_stats.reported_vs_matched(parsed, _rules(spark, root), spark)


def repeated_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed values delivered on more than one line."""
    parsed = split_lines(read_table(spark, root, FEED_LINES))
    return stream_stats.repeated_lines(parsed)


# -- DuckDB SQL stating what each job returns over the landed tables --------------

MATCH_RULES_SQL = f"""
SELECT p.id, any_value(p.text) AS text, list_sort(list_distinct(list(r.tag))) AS tags
FROM search_posts p JOIN filter_rules r ON {rule_match('p.text')}
GROUP BY p.id
"""

SEARCH_RECENT_SQL = f"""
WITH a AS (SELECT CAST(CAST(timezone('UTC', max(created_at)) AS DATE) + 1 AS TIMESTAMP) AS as_of FROM search_posts)
SELECT id, created_at, text, CAST(row_number() OVER (ORDER BY created_at DESC, id) AS INTEGER) AS rank
FROM search_posts p, a
WHERE p.text IS NOT NULL AND timezone('UTC', p.created_at) >= a.as_of - INTERVAL 7 DAY
  AND timezone('UTC', p.created_at) < a.as_of
  AND EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('p.text')})
QUALIFY rank <= 100
"""

FORMAT_POSTS_SQL = """
SELECT id, 'id=' || id || ' text=''' || coalesce(text, 'null') || '''' AS line FROM search_posts
"""

LANG_DISTRIBUTION_SQL = """
SELECT lang, count(*) AS posts, count(*) / sum(count(*)) OVER () AS share FROM search_posts GROUP BY lang
"""

POST_LENGTH_BY_LANG_SQL = f"""
SELECT lang, count(*) AS posts, avg(len(ws)) AS avg_words, max(len(ws)) AS max_words, avg(length(text)) AS avg_chars
FROM (SELECT lang, text, regexp_extract_all(text, '{WORD_RE}') AS ws FROM search_posts WHERE text IS NOT NULL)
GROUP BY lang
"""

RETWEET_SHARE_SQL = """
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) AS reposts,
       count(*) FILTER (WHERE starts_with(text, 'RT @')) / count(*) AS share
FROM search_posts WHERE text IS NOT NULL GROUP BY 1
"""

WORD_COUNTS_BY_LANG_SQL = f"""
WITH per_post AS (SELECT id, lang, w, count(*) AS k
                  FROM search_posts, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w)
                  WHERE text IS NOT NULL GROUP BY 1, 2, 3)
SELECT lang, w AS word, CAST(sum(k) AS BIGINT) AS n, count(*) AS posts FROM per_post GROUP BY 1, 2
"""

POSTS_PER_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', created_at)) AS hour, lang, count(*) AS posts,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('p.text')})) AS with_rule
FROM search_posts p GROUP BY 1, 2
"""

PARSE_FEED_SQL = f"""
WITH {FEED_LINES_PARSED}
SELECT line_id, id, text, value AS raw FROM fl_valid
"""

QUARANTINE_FEED_LINES_SQL = f"""
WITH {FEED_LINES_PARSED.split('fl_valid AS')[0].strip().rstrip(',')}
SELECT line_id, value,
       CASE WHEN value IS NULL OR regexp_matches(value, '{BLANK_RE}') THEN 'blank'
            WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'malformed'
            WHEN coalesce(json_type(j, '$.data'), '') <> 'OBJECT' THEN 'no_data'
            WHEN coalesce(json_type(j, '$.data.id'), '') <> 'VARCHAR' THEN 'no_id'
            WHEN coalesce(json_type(j, '$.data.text'), '') <> 'VARCHAR' THEN 'no_text' END AS reason
FROM fl_json
WHERE reason IS NOT NULL
"""

TAKE_FIRST_SQL = f"""
WITH {FEED_LINES_PARSED}
SELECT v.line_id, any_value(v.id) AS id, any_value(v.text) AS text, list_sort(list_distinct(list(r.tag))) AS tags
FROM fl_valid v JOIN filter_rules r ON {rule_match('v.text')}
GROUP BY v.line_id ORDER BY v.line_id LIMIT 100
"""

FEED_LATENCY_BY_DAY_SQL = f"""
WITH {FEED_LINES_PARSED},
timed AS (SELECT landed_at, TRY_CAST(json_extract_string(j, '$.data.created_at') AS TIMESTAMPTZ) AS created FROM fl_valid),
lags AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, (epoch_us(landed_at) - epoch_us(created)) / 1e6 AS lag
         FROM timed WHERE created IS NOT NULL)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag_seconds,
       avg(lag) AS avg_lag_seconds
FROM lags GROUP BY day
"""

TAG_VOLUME_BY_DAY_SQL = f"""
WITH {FEED_LINES_PARSED},
timed AS (SELECT id, text, TRY_CAST(json_extract_string(j, '$.data.created_at') AS TIMESTAMPTZ) AS created FROM fl_valid)
SELECT r.tag, CAST(timezone('UTC', v.created) AS DATE) AS day, count(DISTINCT v.id) AS posts
FROM timed v JOIN filter_rules r ON {rule_match('v.text')}
WHERE v.created IS NOT NULL
GROUP BY 1, 2
"""

REPORTED_VS_MATCHED_TAGS_SQL = f"""
WITH {FEED_LINES_PARSED},
reported AS (SELECT line_id,
                    list_distinct(list_filter(coalesce(json_extract_string(j, '$.matching_rules[*].tag'), []),
                                              lambda x: x IS NOT NULL)) AS rep
             FROM fl_valid),
matched AS (SELECT v.line_id, list_distinct(list(r.tag)) AS mat
            FROM fl_valid v JOIN filter_rules r ON {rule_match('v.text')} GROUP BY 1),
per_line AS (SELECT v.line_id, coalesce(p.rep, []) AS rep, coalesce(m.mat, []) AS mat
             FROM fl_valid v LEFT JOIN reported p USING (line_id) LEFT JOIN matched m USING (line_id)),
flags AS (SELECT tag, list_contains(rep, tag) AS r, list_contains(mat, tag) AS m
          FROM per_line, unnest(list_distinct(list_concat(rep, mat))) t(tag)),
counts AS (SELECT tag, count(*) FILTER (WHERE r) AS reported, count(*) FILTER (WHERE m) AS matched,
                  count(*) FILTER (WHERE r AND m) AS "both", count(*) FILTER (WHERE r AND NOT m) AS reported_only,
                  count(*) FILTER (WHERE m AND NOT r) AS matched_only
           FROM flags GROUP BY tag),
tags AS (SELECT tag FROM counts UNION SELECT tag FROM filter_rules)
SELECT t.tag, coalesce(reported, 0) AS reported, coalesce(matched, 0) AS matched, coalesce("both", 0) AS "both",
       coalesce(reported_only, 0) AS reported_only, coalesce(matched_only, 0) AS matched_only
FROM tags t LEFT JOIN counts c USING (tag)
"""

REPEATED_FEED_LINES_SQL = f"""
WITH {FEED_LINES_PARSED},
lines AS (SELECT f.line_id, regexp_replace(f.value, '^[\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g') AS v,
                 v.line_id IS NOT NULL AS valid
          FROM feed_lines f LEFT JOIN fl_valid v USING (line_id)
          WHERE NOT regexp_matches(f.value, '{BLANK_RE}'))
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS copies, bool_or(valid) AS valid
FROM lines GROUP BY v HAVING count(*) >= 2
"""

SUGGEST_RULES_SQL = f"""
WITH p AS (
  SELECT list_distinct(list_transform(regexp_extract_all(text, '(^|[^{WORD_CLASS}])#({WORD_RE})', 2), lambda h: lower(h))) AS hs,
         EXISTS (SELECT 1 FROM filter_rules r WHERE {rule_match('s.text')}) AS hit
  FROM search_posts s WHERE text IS NOT NULL),
uses AS (SELECT unnest(hs) AS hashtag, hit FROM p)
SELECT hashtag, count(*) FILTER (hit) AS caught, count(*) FILTER (NOT hit) AS uncaught,
       count(*) FILTER (hit) / count(*) AS share
FROM uses GROUP BY hashtag HAVING bool_or(hit) AND NOT bool_and(hit)
"""

DRY_RUN_RULES_SQL = f"""
WITH p AS MATERIALIZED (SELECT row_number() OVER () AS k, text FROM search_posts WHERE text IS NOT NULL),
sides AS (SELECT value, bool_or(cur) AS cur, bool_or(NOT cur) AS pro
          FROM (SELECT value, true AS cur FROM filter_rules UNION ALL SELECT unnest(['{"', '".join(TRIAL_RULES)}']), false)
          WHERE value IS NOT NULL GROUP BY value),
hits AS (SELECT k, r.value, bool_or(r.cur) OVER (PARTITION BY k) AND bool_or(r.pro) OVER (PARTITION BY k) AS shared
         FROM p JOIN sides r ON {rule_match('p.text')})
SELECT s.value, CASE WHEN cur AND pro THEN 'kept' WHEN pro THEN 'added' ELSE 'removed' END AS change,
       count(k) AS posts, count(k) FILTER (NOT shared) AS switched
FROM sides s LEFT JOIN hits h ON s.value = h.value GROUP BY s.value, cur, pro
"""
