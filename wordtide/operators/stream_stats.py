"""Summaries of the search index and of the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.rules import rules_frame
from wordtide.functions.text import (
    char_length,
    is_repost,
    parse_utc_instant,
    strip_space,
    utc_day,
    utc_truncate,
    word_count,
    words,
)
from wordtide.operators.selection import tag_posts


def lang_distribution(posts: DataFrame) -> DataFrame:
    """Share of posts per reported language (null is its own group)."""
    per_lang = posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))
    # One row per language reaches this window, so summing over all of them is cheap.
    everything = Window.partitionBy()
    return per_lang.withColumn("share", F.col("posts") / F.sum("posts").over(everything))


def posts_per_hour(posts: DataFrame, rules) -> DataFrame:
    """Posts per UTC hour and language, and how many of them match a rule."""
    hour = utc_truncate("created_at", 3600)
    return tag_posts(posts, rules).groupBy(hour.alias("hour"), "lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(F.size("tags") > 0, 1)).alias("with_rule"))


def post_length_by_lang(posts: DataFrame) -> DataFrame:
    """Per language: posts, mean and largest word count, mean length in code points."""
    sized = posts.where(F.col("text").isNotNull()).select(
        "lang", word_count("text").alias("w"), char_length("text").alias("c"))
    return sized.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("w").alias("avg_words"), F.max("w").cast("bigint").alias("max_words"),
        F.avg("c").alias("avg_chars"))


def retweet_share(posts: DataFrame) -> DataFrame:
    """Per UTC day: posts, reposts (text starting 'RT @') and their share."""
    rows = posts.where(F.col("text").isNotNull())
    per_day = rows.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count(F.when(is_repost("text"), 1)).alias("reposts"))
    return per_day.withColumn("share", F.col("reposts") / F.col("posts"))


def word_counts_by_lang(posts: DataFrame) -> DataFrame:
    """Per language and exact word: occurrences and posts containing it."""
    per_post = (posts.where(F.col("text").isNotNull()).select("id", "lang", F.explode(words("text")).alias("word"))
                .groupBy("id", "lang", "word").agg(F.count(F.lit(1)).alias("k")))
    return per_post.groupBy("lang", "word").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str = "id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably.

    The draw is a 64-bit hash of the row key and the seed mapped to [0, 1), so the
    same seed and input keep the same rows however the input is partitioned.
    """
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return df.where(draw < fraction)


def feed_latency_by_day(parsed: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of landing: valid lines, how many landed late, largest and mean lag.

    ``parsed`` has ``reason``, ``landed_at`` and ``created_at_text`` (see split_lines).
    """
    created = parse_utc_instant("created_at_text")
    rows = parsed.where(F.col("reason").isNull()).withColumn("created", created).where(F.col("created").isNotNull())
    lag = (F.unix_micros("landed_at") - F.unix_micros("created")) / 1e6
    rows = rows.select(utc_day("landed_at").alias("day"), lag.alias("lag"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late"),
        F.max("lag").alias("max_lag_seconds"), F.avg("lag").alias("avg_lag_seconds"))


def tag_volume_by_day(parsed: DataFrame, rules) -> DataFrame:
    """Distinct post ids per rule tag and UTC day of creation."""
    created = parse_utc_instant("created_at_text")
    rows = parsed.where(F.col("reason").isNull()).withColumn("created", created).where(F.col("created").isNotNull())
    tagged = tag_posts(rows, rules).select("id", utc_day("created").alias("day"), F.explode("tags").alias("tag"))
    return tagged.groupBy("tag", "day").agg(F.countDistinct("id").alias("posts"))


def reported_vs_matched(parsed: DataFrame, rules, spark) -> DataFrame:
    """Per tag: lines the service reported it on, lines our rules match it on, and the overlaps.

    ``parsed`` has ``reason``, ``text`` and ``reported`` (array of reported tags).
    """
    valid = parsed.where(F.col("reason").isNull())
    tagged = tag_posts(valid, rules).select(
        F.array_distinct(F.filter(F.coalesce("reported", F.array().cast("array<string>")), lambda t: t.isNotNull())).alias("rep"),
        F.col("tags").alias("mat"))
    per_line = tagged.select("rep", "mat", F.explode(F.array_union("rep", "mat")).alias("tag"))
    flags = per_line.select("tag", F.array_contains("rep", F.col("tag")).alias("r"),
                            F.array_contains("mat", F.col("tag")).alias("m"))
    counts = flags.groupBy("tag").agg(
        F.count(F.when(F.col("r"), 1)).alias("reported"), F.count(F.when(F.col("m"), 1)).alias("matched"),
        F.count(F.when(F.col("r") & F.col("m"), 1)).alias("both"),
        F.count(F.when(F.col("r") & ~F.col("m"), 1)).alias("reported_only"),
        F.count(F.when(~F.col("r") & F.col("m"), 1)).alias("matched_only"))
    out = counts.join(rules_frame(spark, rules).select("tag").distinct(), "tag", "full_outer")
    zero = F.lit(0).cast("bigint")
    return out.select("tag", *[F.coalesce(c, zero).alias(c) for c in
                               ("reported", "matched", "both", "reported_only", "matched_only")])


def repeated_lines(parsed: DataFrame) -> DataFrame:
    """Feed values (trimmed) delivered on two or more lines, with first/last line id and validity.

    ``parsed`` has ``line_id``, ``value`` and ``reason``.
    """
    rows = parsed.where(F.col("reason").isNull() | (F.col("reason") != "blank")).select(
        "line_id", strip_space("value").alias("v"), F.col("reason").isNull().alias("valid"))
    grouped = rows.groupBy("v").agg(
        F.min("line_id").alias("first_line_id"), F.max("line_id").alias("last_line_id"),
        F.count(F.lit(1)).alias("copies"), F.max("valid").alias("valid"))
    return grouped.where(F.col("copies") >= 2).select("first_line_id", "last_line_id", "copies", "valid")
