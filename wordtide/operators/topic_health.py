"""Checks and repairs on landed topic records: copies, offset gaps, late records, reconciliation.

A record is identified by (topic, partition, offset); rows sharing an identity are
copies of one record (a landed file copied twice).  Republished words at other
offsets are distinct records and always count.

Per-partition scans (gaps, lateness) never put a whole topic partition into one
task: offsets are cut into fixed blocks, each block is handled in parallel, and
only one summary row per block crosses block boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.envelope import decode_utf8, envelope_string, parse_envelopes
from wordtide.functions.text import parse_utc_instant, utc_day, utc_truncate, word_count

IDENTITY = ["topic", "partition", "offset"]

# Offsets per block for the blocked scans; a block is one task's share of a partition.
OFFSET_BLOCK = 1 << 20


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per record identity, columns unchanged.

    Copies are identical, so distinct rows are distinct records; that is a hash
    aggregation with a map-side partial stage and no sort.
    """
    return records.distinct()


def _blocked(records: DataFrame, block: int, cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct record identities with their offset block.

    The block is a function of the offset, so de-duplicating on (topic, partition,
    block, offset) is de-duplicating on the identity, and its shuffle (hashed on
    topic, partition, block) already places each block in one task for the window
    that follows.
    """
    rows = records.where(F.col("offset").isNotNull()).select(*IDENTITY, *cols)
    rows = rows.withColumn("block", F.floor(F.col("offset") / block))
    return rows.repartition("topic", "partition", "block").dropDuplicates(["topic", "partition", "block", "offset"])


def offset_gaps(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's first and last offset.

    Output: topic, partition, gap_start, gap_end (inclusive), size.
    """
    present = _blocked(records, block)
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (present.withColumn("next", F.lead("offset").over(in_block))
             .where(F.col("next") - F.col("offset") > 1)
             .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"), (F.col("next") - 1).alias("gap_end")))
    edges = present.groupBy("topic", "partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = Window.partitionBy("topic", "partition").orderBy("block")
    outer = (edges.withColumn("next_lo", F.lead("lo").over(across))
             .where(F.col("next_lo") - F.col("hi") > 1)
             .select("topic", "partition", (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end")))
    gaps = inner.unionByName(outer)
    return gaps.withColumn("size", F.col("gap_end") - F.col("gap_start") + 1)


def late_records(records: DataFrame, lateness_seconds: float = 3600.0, block: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose timestamp is more than the lateness behind the largest earlier timestamp.

    "Earlier" means a smaller offset in the same topic partition.  Output: topic,
    partition, offset, timestamp, lag_seconds (fractional).
    """
    recs = _blocked(records, block, ("timestamp",))
    before = Window.partitionBy("topic", "partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = recs.withColumn("local_max", F.max("timestamp").over(before))
    block_max = recs.groupBy("topic", "partition", "block").agg(F.max("timestamp").alias("bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.withColumn("carry", F.max("bmax").over(earlier)).select("topic", "partition", "block", "carry")
    joined = local.join(carried, ["topic", "partition", "block"])
    prior = F.greatest(F.col("local_max"), F.col("carry"))
    lag = (F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))) / 1e6
    late = joined.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > lateness_seconds)
    return late.select("topic", "partition", "offset", "timestamp", "lag_seconds")


def records_per_minute(records: DataFrame) -> DataFrame:
    """Throughput: per partition and UTC minute, ``records`` (copies included) and distinct ``posts``."""
    minute = utc_truncate("timestamp", 60)
    return records.groupBy("partition", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(decode_utf8("key")).alias("posts")
    )


def published_per_post(word_records: DataFrame) -> DataFrame:
    """Word records per post id (decoded key), each identity once, null keys and values left out."""
    recs = dedup_records(word_records.where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(*IDENTITY, "key"))
    return recs.groupBy(decode_utf8("key").alias("post_id")).agg(F.count(F.lit(1)).alias("published"))


def reconcile(archive_records: DataFrame, word_records: DataFrame, posts_of) -> DataFrame:
    """Per post id in either topic: copies, expected and published word records, and a status.

    ``posts_of`` turns archive records into one row per valid record (id, text,
    partition, offset); see :func:`wordtide.operators.posts.record_posts`.
    Status: orphan (not archived), ok, missing (nothing published), short, excess.
    """
    recs = posts_of(dedup_records(archive_records))
    archive = recs.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset", "text")).alias("first")
    ).select(F.col("id").alias("post_id"), "copies", word_count("first.text").cast("bigint").alias("words"))
    published = published_per_post(word_records)
    both = archive.join(published, "post_id", "full_outer")
    copies = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    expected = (copies * F.coalesce(F.col("words"), F.lit(0))).cast("bigint")
    pub = F.coalesce(F.col("published"), F.lit(0)).cast("bigint")
    status = (F.when(copies == 0, "orphan").when(pub == expected, "ok").when(pub == 0, "missing")
              .when(pub < expected, "short").otherwise("excess"))
    return both.select("post_id", copies.alias("copies"), expected.alias("expected"), pub.alias("published"),
                       status.alias("status"))


def posts_without_words(posts: DataFrame, word_records: DataFrame) -> DataFrame:
    """Archived posts (id, text) whose id is no non-null key of the word topic."""
    keys = word_records.where(F.col("key").isNotNull()).select(decode_utf8("key").alias("id")).distinct()
    return posts.join(keys, "id", "left_anti")


def archive_lag_by_source(archive_records: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Delay from post creation to archiving, per record source header and UTC day of archiving.

    Each record identity counts once; records whose envelope is invalid or has no
    readable ``data.created_at`` are left out.  The source is the value of the first
    ``source`` header (``feed`` or ``search``), null when there is none.
    Output: source, day, records, late (lag above ``late_seconds``), avg and max lag.
    """
    recs = dedup_records(archive_records.select(*IDENTITY, "timestamp", "headers", "value"))
    source = F.try_element_at(F.filter("headers", lambda h: h["key"] == "source"), F.lit(1))["value"].cast("string")
    parsed = parse_envelopes(recs.select("timestamp", source.alias("source"), decode_utf8("value").alias("value")))
    rows = parsed.where(F.col("reason").isNull()).select(
        "timestamp", "source", parse_utc_instant(envelope_string("$.data.created_at")).alias("created"))
    lag = (F.unix_micros("timestamp") - F.unix_micros("created")) / 1e6
    rows = rows.where(F.col("created").isNotNull()).select("source", utc_day("timestamp").alias("day"), lag.alias("lag"))
    return rows.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("lag") > late_seconds, 1)).alias("late"),
        F.avg("lag").alias("avg_lag_seconds"), F.max("lag").alias("max_lag_seconds"))
