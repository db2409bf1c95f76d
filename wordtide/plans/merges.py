"""Incremental tables and the language model, run over the landed tables.

The merge jobs build their target table in a new folder below the session's
shared checkpoint folder, merge the landed records into it piece by piece, merge
one piece a second time (which changes nothing), and return the table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.text import utc_day
from wordtide.operators import language, upserts
from wordtide.operators.posts import archived_posts
from wordtide.operators.words import topic_words
from wordtide.session import run_dir
from wordtide.sources.tables import LANG_POSTS, POST_RECORDS, WORD_RECORDS, read_table
from wordtide.sources.versioned import VersionedTable


def word_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Per-word counts kept current by merging each day's word records, with the last day seen."""
    table = VersionedTable(spark, posixpath.join(run_dir(spark, "word_counts_upsert"), "word_counts"))
    rows = topic_words(read_table(spark, root, WORD_RECORDS)).where(F.col("word").isNotNull())
    # The topic is read once; its counts are laid out by day, so each merge reads its own day only.
    folder = posixpath.join(table.root, "day_counts")
    counts = rows.groupBy(utc_day("timestamp").alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
    counts.repartition("day", F.pmod(F.xxhash64("word"), F.lit(16))).write.partitionBy("day").parquet(folder)
    by_day = spark.read.schema("word string, n bigint, day date").parquet(folder)
    days = sorted(r["day"] for r in by_day.select("day").distinct().collect() if r["day"])
    for day in [*days, *days[:1]]:
        upserts.merge_day_counts(table, by_day.where(F.col("day") == day), day)
    out = upserts.word_count_table(table)
    return out if out is not None else spark.createDataFrame([], "word string, n bigint, last_day date")


def archive_upsert(spark: SparkSession, root: str, pieces: int = 3) -> DataFrame:
    """Archived posts keyed by post id, merged from the archive topic in pieces split by record time."""
    table = VersionedTable(spark, posixpath.join(run_dir(spark, "archive_upsert"), "posts"))
    records = read_table(spark, root, POST_RECORDS)
    bounds = records.agg(F.min(F.unix_micros("timestamp")).alias("lo"), F.max(F.unix_micros("timestamp")).alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "post_id string, text string, lang string, created_at timestamp, "
                                         "first_archived timestamp, last_archived timestamp, copies bigint")
    lo, hi = bounds["lo"], bounds["hi"] + 1
    cuts = [lo + (hi - lo) * i // pieces for i in range(pieces + 1)]
    ts = F.unix_micros("timestamp")
    for a, b in zip(cuts, cuts[1:]):
        upserts.merge_archive_records(table, records.where((ts >= a) & (ts < b)))
    upserts.merge_archive_records(table, records.where(ts < cuts[1]))
    return upserts.archived_post_table(table)


def post_language_model(spark: SparkSession, root: str, until: str = "2024-01-25T00:00:00Z") -> DataFrame:
    """The language of every archived post, by a model trained on posts with a reported language.

    The model learns from posts created before ``until``.  Later ones are labelled too, as ``held_out``, so that its
    accuracy can be measured; archived posts have the source ``archive``.
    """
    posts = read_table(spark, root, LANG_POSTS)
    early = F.col("created_at") < F.lit(until).cast("timestamp")
    training = language.training_posts(posts.where(early))
    if training.isEmpty():
        return spark.createDataFrame([], "source string, post_id string, lang string, probability double")
    labelled = archived_posts(read_table(spark, root, POST_RECORDS)).select(F.lit("archive").alias("source"), "id", "text")
    later = posts.where(~early & F.col("text").isNotNull()).select(F.lit("held_out").alias("source"), "id", "text")
    return language.predict_language(language.fit_language_model(training), labelled.unionByName(later))



# -- DuckDB SQL stating what each job returns over the landed tables --------------

WORD_COUNTS_UPSERT_SQL = """
SELECT decode(value) AS word, count(*) AS n, max(CAST(timezone('UTC', "timestamp") AS DATE)) AS last_day
FROM word_records WHERE value IS NOT NULL GROUP BY 1
"""

ARCHIVE_UPSERT_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM post_records),
pj AS (SELECT "partition", "offset", "timestamp",
              CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM recs),
valid AS (SELECT json_extract_string(j, '$.data.id') AS post_id, json_extract_string(j, '$.data.text') AS text,
                 CASE WHEN json_type(j, '$.data.lang') = 'VARCHAR' THEN json_extract_string(j, '$.data.lang') END AS lang,
                 CASE WHEN json_type(j, '$.data.created_at') = 'VARCHAR'
                      THEN TRY_CAST(json_extract_string(j, '$.data.created_at') AS TIMESTAMPTZ) END AS created_at,
                 "partition", "offset", "timestamp"
          FROM pj
          WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.id') = 'VARCHAR'
            AND json_type(j, '$.data.text') = 'VARCHAR')
SELECT post_id, arg_min(text, ("partition", "offset")) AS text, arg_min_null(lang, ("partition", "offset")) AS lang,
       arg_min_null(created_at, ("partition", "offset")) AS created_at, min("timestamp") AS first_archived,
       max("timestamp") AS last_archived, count(*) AS copies
FROM valid GROUP BY post_id
"""
