"""Stateful stream analytics: de-duplication, windowed counts and running counts.

All of these are built-in streaming operators (aggregations, windows, watermarks,
deduplication) whose state lives in the state store and is checkpointed.  Results
are written in update mode through :func:`wordtide.streaming.sinks.batch_writer`,
so the final value of a key is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.text import hashtags, parse_utc_instant, utc_truncate
from wordtide.functions.envelope import envelope_string, parse_envelopes
from wordtide.operators.upserts import merge_counts
from wordtide.sources.versioned import VersionedTable
from wordtide.streaming.producer import tagged_feed_posts
from wordtide.streaming.sinks import batch_writer

IDENTITY = ["topic", "partition", "offset"]


def start_update_log(stream: DataFrame, folder: str, checkpoint: str, name: str, output_mode: str = "update",
                     trigger: dict | None = None) -> StreamingQuery:
    """Write a stream's updates to ``folder``, one batch folder per micro-batch."""
    writer = (stream.writeStream.queryName(name).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(batch_writer(folder)))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def dedup_records_stream(records: DataFrame) -> DataFrame:
    """Drop repeated copies of a record (same topic, partition, offset) as the stream flows.

    No watermark bounds the state: a copy may arrive any time later, however late
    its timestamp, and must still be recognized.  The identities are kept in the
    state store (RocksDB by default), one small key per record.
    """
    return records.dropDuplicates(IDENTITY)


def hourly_word_counts(decoded_words: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Per UTC clock hour of record time and exact word: the running count.

    With the watermark, a record arriving after its hour has closed (its window
    ends at or before max timestamp seen minus the lateness) is dropped and the
    state of closed hours is released.
    """
    rows = decoded_words.where(F.col("word").isNotNull()).withWatermark("timestamp", lateness)
    counts = rows.groupBy(F.window("timestamp", "1 hour"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "word", "n")


def sliding_word_counts(decoded_words: DataFrame, length: str = "1 hour", slide: str = "15 minutes",
                        lateness: str = "2 hours") -> DataFrame:
    """Per sliding window and exact word: the running count (each record in every window holding it)."""
    rows = decoded_words.where(F.col("word").isNotNull()).withWatermark("timestamp", lateness)
    counts = rows.groupBy(F.window("timestamp", length, slide), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "n")


def hashtag_counts_stream(post_records: DataFrame) -> DataFrame:
    """Running count of lower-cased hashtags over every archive record (repeats included).

    Records whose envelope has no string ``data.text`` are skipped.
    """
    decoded = post_records.select(F.col("value").cast("string").alias("value"))
    texts = parse_envelopes(decoded, "value").select(envelope_string("$.data.text").alias("text"))
    tags = texts.where(F.col("text").isNotNull()).select(F.explode(hashtags("text")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


TREND_KEY = ["window_start", "hashtag"]


def hashtag_uses(post_records: DataFrame, length: int = 3600, slide: int = 900) -> DataFrame:
    """Each post once for every hashtag that it uses and every sliding window in which it was made.

    The state remembers the posts of every window and hashtag, one small key each, and never forgets them: no record
    is too late to count, and none counts twice.  ``length`` and ``slide`` are in seconds; windows start at their
    multiples, in UTC.
    """
    decoded = post_records.select(F.col("value").cast("string").alias("value"))
    parsed = parse_envelopes(decoded, "value").where(F.col("reason").isNull())
    made = parsed.select("id", F.array_distinct(hashtags("text")).alias("hashtags"),
                         parse_utc_instant(envelope_string("$.data.created_at")).alias("created"))
    made = made.where(F.col("created").isNotNull())
    last = F.unix_seconds(utc_truncate("created", slide))
    starts = F.transform(F.sequence(F.lit(0), F.lit(length // slide - 1)), lambda k: F.timestamp_seconds(last - k * slide))
    uses = made.select("id", "hashtags", F.explode(starts).alias("window_start"))
    return uses.select("window_start", F.explode("hashtags").alias("hashtag"), "id").dropDuplicates([*TREND_KEY, "id"])


def start_hashtag_counts(uses: DataFrame, table: VersionedTable, checkpoint: str, name: str = "hashtagTrends",
                         trigger: dict | None = None) -> StreamingQuery:
    """Add the posts of every micro-batch to the counts per window and hashtag; a repeated one changes nothing."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_counts(table, batch.groupBy(*TREND_KEY).agg(F.count(F.lit(1)).alias("n")), TREND_KEY, f"batch={batch_id}")

    writer = uses.writeStream.queryName(name).outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def rising_hashtags(counts: DataFrame, length: int = 3600, least: int = 5, times: int = 2) -> DataFrame:
    """Windows in which a hashtag has ``least`` posts and ``times`` those of the window ``length`` seconds before."""
    later = F.timestamp_seconds(F.unix_seconds("window_start") + length)
    none = F.lit(0).cast("bigint")
    both = counts.select(*TREND_KEY, "n", none.alias("previous")).unionByName(
        counts.select(later.alias("window_start"), "hashtag", none.alias("n"), F.col("n").alias("previous")))
    summed = both.groupBy(*TREND_KEY).agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))
    return summed.where((F.col("n") >= least) & (F.col("n") >= F.col("previous") * times))


def posts_per_tag_stream(lines: DataFrame, rules) -> DataFrame:
    """Running count of valid feed lines per matching rule tag (repeated lines included)."""
    return tagged_feed_posts(lines, rules).groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
