"""Jobs over the post archive topic (``post_records``).

Unless a job says otherwise, each post id counts once, read from its first copy
(smallest partition, then offset); see :func:`wordtide.operators.posts.archived_posts`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordtide.functions.rules import collect_rules
from wordtide.functions.text import parse_utc_instant
from wordtide.operators import graph, phrases, rule_reviews, similarity, topic_health
from wordtide.operators import post_stats, sketches
from wordtide.operators import words as W
from wordtide.operators.posts import archived_posts, record_posts
from wordtide.operators.selection import match_rules
from wordtide.plans.sql_parts import ARCHIVE_POSTS, WORD_CLASS, WORD_RE, rule_match
from wordtide.sources.tables import FILTER_RULES, POST_RECORDS, read_table


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return archived_posts(read_table(spark, root, POST_RECORDS))


def _tagged(spark: SparkSession, root: str):
    rules = collect_rules(read_table(spark, root, FILTER_RULES))
    return match_rules(_posts(spark, root), rules), rules


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every archive record split into words, with the record's partition and offset and word position."""
    recs = record_posts(read_table(spark, root, POST_RECORDS))
    return W.explode_words_with_position(recs, keep=("partition", "offset")).select(
        "post_id", "partition", "offset", "position", "word")


def archive_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per exact word over archived posts: occurrences and posts using it."""
    return W.word_post_counts(_posts(spark, root))


def words_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Per archived post: words, distinct words and characters."""
    return W.post_word_stats(_posts(spark, root))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags (lower-cased) in archived posts: occurrences and posts."""
    return post_stats.hashtag_counts(_posts(spark, root))


def mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentioned handles (lower-cased): occurrences, posts and reposts."""
    return post_stats.mention_counts(_posts(spark, root))


def url_host_counts(spark: SparkSession, root: str) -> DataFrame:
    """Link hosts in archived posts: links and posts."""
    return post_stats.url_host_counts(_posts(spark, root))


def posts_per_tag(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: archived posts it matches and words in them (zeros included)."""
    tagged, rules = _tagged(spark, root)
    return post_stats.posts_per_tag(tagged, rules, spark)


def word_counts_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences per rule tag over the archived posts each rule matches."""
    tagged, _ = _tagged(spark, root)
    return post_stats.word_counts_by_tag(tagged)


def distinctive_words_by_tag(spark: SparkSession, root: str, min_score: float = 10.83) -> DataFrame:
    """Words that set the posts of each rule tag apart from all other archived posts."""
    tagged, _ = _tagged(spark, root)
    return rule_reviews.distinctive_words(_posts(spark, root), tagged, min_score)


def rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Archived posts matched by both rules of each co-occurring pair of tags."""
    tagged, _ = _tagged(spark, root)
    return post_stats.rule_overlap(tagged)


def tf_idf_words(spark: SparkSession, root: str) -> DataFrame:
    """tf-idf weight of each distinct word of each archived post."""
    return W.tf_idf(_posts(spark, root))


def approx_words_per_post_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of words per archived post from a quantile sketch."""
    sized = W.post_word_stats(_posts(spark, root))
    return sketches.approx_quantiles(sized, "words")


def word_cooccurrence(spark: SparkSession, root: str, min_posts: int = 50) -> DataFrame:
    """Pairs of words that occur together in at least ``min_posts`` archived posts."""
    return similarity.cooccurring_pairs(_posts(spark, root), min_posts)


def near_duplicate_posts(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of archived posts whose lower-cased word sets have Jaccard similarity >= threshold."""
    return similarity.similar_posts(_posts(spark, root), threshold)


def copy_families(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Families of near copies among the archived posts, so that each copied message can count once."""
    return similarity.copy_families(_posts(spark, root), threshold)


def frequent_phrases(spark: SparkSession, root: str, min_posts: int = 20) -> DataFrame:
    """Phrases of 2 to 5 words that recur in at least ``min_posts`` archived posts."""
    return phrases.frequent_phrases(_posts(spark, root), min_posts)


def hashtag_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of hashtags linked by use in the same archived posts."""
    return graph.hashtag_components(_posts(spark, root))


def archive_lag_by_source(spark: SparkSession, root: str, late_seconds: float = 3600.0) -> DataFrame:
    """Per archive source (feed or search) and UTC day: records, late records, mean and largest lag."""
    return topic_health.archive_lag_by_source(read_table(spark, root, POST_RECORDS), late_seconds)


def hashtag_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per hashtag and UTC day of post creation: uses that day and the day before, to spot rising tags."""
    posts = archived_posts(read_table(spark, root, POST_RECORDS), {"created_at_text": "$.data.created_at"})
    return post_stats.hashtag_trends(posts.withColumn("created", parse_utc_instant("created_at_text")))


# -- DuckDB SQL stating what each job returns over the landed tables --------------

HASHTAG_RE = f"(^|[^{WORD_CLASS}])#({WORD_RE})"
MENTION_RE = f"(^|[^{WORD_CLASS}])@({WORD_RE})"

TOKENIZE_POSTS_SQL = f"""
WITH {ARCHIVE_POSTS.strip().rstrip(',')}
SELECT id AS post_id, "partition", "offset", CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS position,
       unnest(ws) AS word
FROM (SELECT id, "partition", "offset", regexp_extract_all(text, '{WORD_RE}') AS ws FROM pr_valid)
"""

ARCHIVE_WORD_COUNTS_SQL = f"""
WITH {ARCHIVE_POSTS},
per_post AS (SELECT id, w, count(*) AS k FROM posts, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w) GROUP BY 1, 2)
SELECT w AS word, CAST(sum(k) AS BIGINT) AS n, count(*) AS posts FROM per_post GROUP BY 1
"""

WORDS_PER_POST_SQL = f"""
WITH {ARCHIVE_POSTS}
SELECT id AS post_id, len(ws) AS words, len(list_distinct(ws)) AS distinct_words, length(text) AS chars
FROM (SELECT id, text, regexp_extract_all(text, '{WORD_RE}') AS ws FROM posts)
"""

HASHTAG_COUNTS_SQL = f"""
WITH {ARCHIVE_POSTS},
per_post AS (SELECT id, lower(h) AS hashtag, count(*) AS k
             FROM posts, unnest(regexp_extract_all(text, '{HASHTAG_RE}', 2)) t(h) GROUP BY 1, 2)
SELECT hashtag, CAST(sum(k) AS BIGINT) AS n, count(*) AS posts FROM per_post GROUP BY 1
"""

MENTION_COUNTS_SQL = f"""
WITH {ARCHIVE_POSTS},
per_post AS (SELECT id, lower(h) AS handle, starts_with(text, 'RT @') AS rt, count(*) AS k
             FROM posts, unnest(regexp_extract_all(text, '{MENTION_RE}', 2)) t(h) GROUP BY 1, 2, 3)
SELECT handle, CAST(sum(k) AS BIGINT) AS n, count(*) AS posts, count(*) FILTER (WHERE rt) AS reposts
FROM per_post GROUP BY 1
"""

URL_HOST_COUNTS_SQL = f"""
WITH {ARCHIVE_POSTS},
links AS (SELECT id, lower(rtrim(h, '.')) AS host
          FROM posts, unnest(regexp_extract_all(text, '(?i)https?://([A-Za-z0-9.-]*)', 1)) t(h)),
per_post AS (SELECT id, host, count(*) AS k FROM links WHERE host <> '' GROUP BY 1, 2)
SELECT host, CAST(sum(k) AS BIGINT) AS n, count(*) AS posts FROM per_post GROUP BY 1
"""

_TAGGED = f"""
tagged AS (SELECT DISTINCT r.tag, p.id, p.text FROM posts p JOIN filter_rules r ON {rule_match('p.text')})
"""

POSTS_PER_TAG_SQL = f"""
WITH {ARCHIVE_POSTS}, {_TAGGED}
SELECT r.tag, count(t.id) AS posts,
       CAST(coalesce(sum(len(regexp_extract_all(t.text, '{WORD_RE}'))), 0) AS BIGINT) AS words
FROM (SELECT DISTINCT tag FROM filter_rules) r LEFT JOIN tagged t ON r.tag = t.tag
GROUP BY r.tag
"""

WORD_COUNTS_BY_TAG_SQL = f"""
WITH {ARCHIVE_POSTS}, {_TAGGED}
SELECT tag, w AS word, count(*) AS n FROM tagged, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w) GROUP BY 1, 2
"""

DISTINCTIVE_WORDS_BY_TAG_SQL = f"""
WITH inside AS ({WORD_COUNTS_BY_TAG_SQL}), overall AS ({ARCHIVE_WORD_COUNTS_SQL}),
rows AS (SELECT tag, word, i.n AS a, o.n - i.n AS b, sum(i.n) OVER (PARTITION BY tag) AS c,
                (SELECT sum(n) FROM overall) - sum(i.n) OVER (PARTITION BY tag) AS d
         FROM inside i JOIN overall o USING (word)),
scored AS (SELECT *, 2 * (a * ln(a / (c * (a + b) / (c + d)))
                          + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END) AS score
           FROM rows WHERE a * d > b * c)
SELECT tag, word, CAST(a AS BIGINT) AS inside, CAST(b AS BIGINT) AS outside, score FROM scored WHERE score >= 10.83
"""

RULE_OVERLAP_SQL = f"""
WITH {ARCHIVE_POSTS}, {_TAGGED}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM tagged a JOIN tagged b ON a.id = b.id AND a.tag < b.tag
GROUP BY 1, 2
"""

TF_IDF_WORDS_SQL = f"""
WITH {ARCHIVE_POSTS},
pw AS (SELECT id, w, count(*) AS k FROM posts, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w) GROUP BY 1, 2),
lens AS (SELECT id, sum(k) AS l FROM pw GROUP BY 1),
dfs AS (SELECT w, count(*) AS df FROM pw GROUP BY 1),
total AS (SELECT count(*) AS n FROM posts)
SELECT pw.id AS post_id, pw.w AS word, pw.k / lens.l AS tf, ln(total.n / dfs.df) AS idf,
       (pw.k / lens.l) * ln(total.n / dfs.df) AS tfidf
FROM pw JOIN lens USING (id) JOIN dfs USING (w) CROSS JOIN total
"""

WORD_COOCCURRENCE_SQL = f"""
WITH {ARCHIVE_POSTS},
pw AS (SELECT DISTINCT id, w FROM posts, unnest(regexp_extract_all(text, '{WORD_RE}')) t(w))
SELECT a.w AS word_a, b.w AS word_b, count(*) AS posts
FROM pw a JOIN pw b ON a.id = b.id AND a.w < b.w
GROUP BY 1, 2 HAVING count(*) >= 50
"""

NEAR_DUPLICATE_POSTS_SQL = f"""
WITH {ARCHIVE_POSTS},
sets AS (SELECT id, list_distinct(list_transform(regexp_extract_all(text, '{WORD_RE}'), lambda x: lower(x))) AS ws
         FROM posts),
big AS (SELECT id, ws, len(ws) AS s FROM sets WHERE len(ws) >= 5),
pairs AS (SELECT a.id AS id_a, b.id AS id_b,
                 len(list_intersect(a.ws, b.ws)) / len(list_distinct(list_concat(a.ws, b.ws))) AS jaccard
          FROM big a JOIN big b ON a.id < b.id AND b.s >= 0.8 * a.s - 1e-9 AND a.s >= 0.8 * b.s - 1e-9)
SELECT id_a, id_b, jaccard FROM pairs WHERE jaccard >= 0.8
"""

ARCHIVE_LAG_BY_SOURCE_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM post_records),
pj AS (SELECT "timestamp", headers, CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM recs),
valid AS (
  SELECT "timestamp", decode(list_filter(headers, lambda h: h.key = 'source')[1].value) AS source,
         TRY_CAST(json_extract_string(j, '$.data.created_at') AS TIMESTAMPTZ) AS created
  FROM pj
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.id') = 'VARCHAR' AND json_type(j, '$.data.text') = 'VARCHAR'
    AND json_type(j, '$.data.created_at') = 'VARCHAR'),
lags AS (SELECT source, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
                (epoch_us("timestamp") - epoch_us(created)) / 1e6 AS lag
         FROM valid WHERE created IS NOT NULL)
SELECT source, day, count(*) AS records, count(*) FILTER (WHERE lag > 3600) AS late, avg(lag) AS avg_lag_seconds,
       max(lag) AS max_lag_seconds
FROM lags GROUP BY 1, 2
"""

HASHTAG_TRENDS_SQL = f"""
WITH pr_json AS (
  SELECT "partition", "offset", CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM post_records),
firsts AS (
  SELECT json_extract_string(j, '$.data.text') AS text,
         CASE WHEN json_type(j, '$.data.created_at') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(j, '$.data.created_at') AS TIMESTAMPTZ) END AS created
  FROM pr_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.id') = 'VARCHAR' AND json_type(j, '$.data.text') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(j, '$.data.id') ORDER BY "partition", "offset") = 1),
per_day AS (
  SELECT lower(h) AS hashtag, CAST(timezone('UTC', created) AS DATE) AS day, count(*) AS n
  FROM firsts, unnest(regexp_extract_all(text, '{HASHTAG_RE}', 2)) t(h)
  WHERE created IS NOT NULL GROUP BY 1, 2)
SELECT a.hashtag, a.day, a.n, coalesce(b.n, 0) AS prev_n
FROM per_day a LEFT JOIN per_day b ON a.hashtag = b.hashtag AND b.day = a.day - 1
"""

HASHTAG_COMPONENTS_SQL = f"""
WITH RECURSIVE {ARCHIVE_POSTS},
tags AS (SELECT list_distinct(list_transform(regexp_extract_all(text, '{HASHTAG_RE}', 2), lambda h: lower(h))) AS t
         FROM posts),
nodes AS (SELECT DISTINCT unnest(t) AS node FROM tags),
edges AS (SELECT DISTINCT a AS src, b AS dst FROM tags, unnest(t) x(a), unnest(t) y(b) WHERE a <> b),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src),
labels AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS hashtag, component, count(*) OVER (PARTITION BY component) AS size FROM labels
"""

COPY_FAMILIES_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED (SELECT id_a, id_b FROM ({NEAR_DUPLICATE_POSTS_SQL})),
links AS (SELECT id_a AS a, id_b AS b FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
families AS (SELECT a AS post_id, min(b) AS family FROM reach GROUP BY a)
SELECT post_id, family, count(*) OVER (PARTITION BY family) AS size FROM families
"""

FREQUENT_PHRASES_SQL = f"""
WITH {ARCHIVE_POSTS},
w AS (SELECT id, regexp_extract_all(text, '{WORD_RE}') AS ws FROM posts),
placed AS (SELECT id, ws, k, unnest(range(1, len(ws) - k + 2)) AS i FROM w, range(2, 6) r(k)),
phrases AS (SELECT id, k, array_to_string(ws[i:i + k - 1], ' ') AS phrase FROM placed)
SELECT phrase, CAST(k AS INTEGER) AS length, count(*) AS n, count(DISTINCT id) AS posts
FROM phrases GROUP BY phrase, k HAVING count(DISTINCT id) >= 20
"""
