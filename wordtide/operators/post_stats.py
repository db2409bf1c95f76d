"""Summaries over posts: hashtags, mentions, links, rule tags and words per tag.

Inputs are post DataFrames with ``id`` and ``text`` (and ``tags`` where noted),
usually the archived posts of :func:`wordtide.operators.posts.archived_posts`.
Each post is reduced to per-post counts first, so the final aggregations count
rows instead of distinct values over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.functions.rules import rules_frame
from wordtide.functions.text import hashtags, is_repost, link_hosts, mentions, utc_day, word_count, words


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: ``n`` occurrences and ``posts`` using it."""
    per_post = posts.select("id", F.explode(hashtags("text")).alias("hashtag")).groupBy("id", "hashtag").agg(
        F.count(F.lit(1)).alias("k"))
    return per_post.groupBy("hashtag").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"))


def mention_counts(posts: DataFrame) -> DataFrame:
    """Per lower-cased handle: ``n``, ``posts`` mentioning it and ``reposts`` among those posts."""
    per_post = (posts.select("id", is_repost("text").alias("rt"), F.explode(mentions("text")).alias("handle"))
                .groupBy("id", "handle", "rt").agg(F.count(F.lit(1)).alias("k")))
    return per_post.groupBy("handle").agg(
        F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("rt"), 1)).alias("reposts"))


def url_host_counts(posts: DataFrame) -> DataFrame:
    """Per link host (lower-cased): ``n`` links and ``posts`` with at least one."""
    per_post = posts.select("id", F.explode(link_hosts("text")).alias("host")).groupBy("id", "host").agg(
        F.count(F.lit(1)).alias("k"))
    return per_post.groupBy("host").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"))


def posts_per_tag(tagged: DataFrame, rules, spark: SparkSession) -> DataFrame:
    """Per rule, including rules matching nothing: ``posts`` matched and ``words`` in them."""
    per_tag = (tagged.select(F.explode("tags").alias("tag"), word_count("text").alias("w"))
               .groupBy("tag").agg(F.count(F.lit(1)).alias("posts"), F.sum("w").alias("words")))
    all_tags = rules_frame(spark, rules).select("tag").distinct()
    out = all_tags.join(per_tag, "tag", "left")
    return out.select("tag", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                      F.coalesce("words", F.lit(0)).cast("bigint").alias("words"))


def word_counts_by_tag(tagged: DataFrame) -> DataFrame:
    """Per rule tag and word: occurrences in the posts the rule matches.

    Words are first counted per set of tags, so a task holds each word once for every set, not for every post.
    """
    uses = tagged.select("tags", F.explode(words("text")).alias("word"))
    per_word = uses.groupBy("word", "tags").agg(F.count(F.lit(1)).alias("k"))
    by_tag = per_word.select(F.explode("tags").alias("tag"), "word", "k")
    return by_tag.groupBy("tag", "word").agg(F.sum("k").alias("n"))


def tag_pairs(tags_col: str = "tags"):
    """Expression listing every pair (a, b), a < b, of a sorted distinct tag array.

    The array holds matching rule tags, so its length is bounded by the rule set.
    """
    return F.expr(
        f"flatten(transform({tags_col}, (a, i) -> transform(slice({tags_col}, i + 2, size({tags_col})), "
        f"b -> named_struct('tag_a', a, 'tag_b', b))))"
    )


def rule_overlap(tagged: DataFrame) -> DataFrame:
    """Posts matched by both rules of each pair of tags that co-occur at least once."""
    pairs = tagged.where(F.size("tags") > 1).select(F.explode(tag_pairs()).alias("p"))
    return pairs.groupBy("p.tag_a", "p.tag_b").agg(F.count(F.lit(1)).alias("posts"))


def hashtag_trends(posts: DataFrame) -> DataFrame:
    """Per hashtag and UTC day of post creation: occurrences that day and the calendar day before.

    ``posts`` has ``id``, ``text`` and ``created`` (timestamp; posts without it are
    left out).  Output: hashtag, day, n, prev_n (0 when the hashtag was not used the
    day before).  Both sides of the day-before join hold one row per hashtag and
    day, so a hashtag used everywhere cannot skew it.
    """
    used = posts.where(F.col("created").isNotNull()).select(
        utc_day("created").alias("day"), F.explode(hashtags("text")).alias("hashtag"))
    per_day = used.groupBy("hashtag", "day").agg(F.count(F.lit(1)).alias("n"))
    before = per_day.select("hashtag", F.date_add("day", 1).alias("day"), F.col("n").alias("prev_n"))
    out = per_day.join(before, ["hashtag", "day"], "left")
    return out.select("hashtag", "day", "n", F.coalesce("prev_n", F.lit(0)).cast("bigint").alias("prev_n"))


def suggested_hashtags(tagged: DataFrame) -> DataFrame:
    """Hashtags used both in posts that a rule matches and in posts that none does.

    ``tagged`` has every post with its ``tags``.  Output: ``hashtag``, ``caught`` and ``uncaught`` posts, and ``share`` caught.
    """
    hit = F.size("tags") > 0
    uses = tagged.select(hit.alias("hit"), F.explode(F.array_distinct(hashtags("text"))).alias("hashtag"))
    counts = uses.groupBy("hashtag").agg(F.count(F.when(F.col("hit"), 1)).alias("caught"),
                                         F.count(F.when(~F.col("hit"), 1)).alias("uncaught"))
    both = counts.where((F.col("caught") > 0) & (F.col("uncaught") > 0))
    return both.withColumn("share", F.col("caught") / (F.col("caught") + F.col("uncaught")))
