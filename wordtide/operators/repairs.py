"""Finding what an interrupted producer left out of the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.operators.posts import envelope_json, parse_posts
from wordtide.operators.selection import match_rules
from wordtide.operators.words import topic_words

IDENTITY = ["topic", "partition", "offset"]


def lost_posts(word_records: DataFrame, archived_ids: DataFrame) -> DataFrame:
    """Posts of the word topic that the archive lacks, pieced together from their words.

    ``archived_ids`` has the column ``id``.  Copies of a record count once.  Output: ``post_id``, ``text`` (the words in
    topic order, joined by spaces), ``words`` and ``first_seen``, the time of the earliest record.
    """
    found = topic_words(word_records).where(F.col("post_id").isNotNull() & F.col("word").isNotNull())
    lost = found.join(archived_ids.select(F.col("id").alias("post_id")).distinct(), "post_id", "left_anti")
    # Few posts are lost, so copies are looked for among their records only.
    ordered = F.array_sort(F.collect_list(F.struct("partition", "offset", "word")))
    posts = lost.dropDuplicates(IDENTITY).groupBy("post_id").agg(
        ordered.alias("records"), F.count(F.lit(1)).alias("words"), F.min("timestamp").alias("first_seen"))
    return posts.select("post_id", F.array_join("records.word", " ").alias("text"), "words", "first_seen")


def missing_posts(lines: DataFrame, searched: DataFrame, rules, archived_ids: DataFrame) -> DataFrame:
    """Posts of the feed and the search index that match a rule and are not archived, each once.

    A post found in both comes from the feed, from its first matching line.  Output: ``post_id``, ``source`` (``feed`` or
    ``search``), ``text`` and ``raw``, the envelope to archive.
    """
    feed = match_rules(parse_posts(lines), rules).select("id", F.struct(
        F.lit("feed").alias("source"), F.col("line_id").alias("place"), "text", "raw").alias("post"))
    search = match_rules(searched.select("id", "text"), rules).select("id", F.struct(
        F.lit("search").alias("source"), F.lit(None).cast("bigint").alias("place"), "text", envelope_json().alias("raw")).alias("post"))
    # Structs compare member by member, so the feed comes before the search.
    first = feed.unionByName(search).groupBy("id").agg(F.min("post").alias("post"))
    return first.join(archived_ids.select("id").distinct(), "id", "left_anti").select(
        F.col("id").alias("post_id"), "post.source", "post.text", "post.raw")
