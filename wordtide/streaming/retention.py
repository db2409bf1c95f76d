"""Keeping topics beyond the broker's retention, and counting on after old records have expired."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.envelope import decode_utf8
from wordtide.functions.text import utc_day
from wordtide.operators.upserts import counted_keys, merge_counts
from wordtide.sources.tables import COUNTS_TOPIC
from wordtide.sources.topics import Transport, encode_records, write_records
from wordtide.sources.versioned import VersionedTable
from wordtide.streaming.sinks import batch_folder, read_batches

IDENTITY = ["topic", "partition", "offset"]
COUNT_KEY = ["word", "restored"]
SNAPSHOT = "snapshot"


def _stored_before(spark: SparkSession, folder: str, batch: DataFrame, batch_id: int) -> DataFrame | None:
    """Identities that earlier micro-batches stored, within the offsets that ``batch`` covers."""
    stored = read_batches(spark, folder)
    ranges = batch.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    if stored is None or not ranges:
        return None
    # New offsets lie past the stored ones, so that the files' statistics rule nearly all of them out.
    covered = reduce(lambda x, y: x | y, [(F.col("partition") == r["partition"]) & F.col("offset").between(r["low"], r["high"])
                                          for r in ranges])
    return stored.where((F.col("batch_id") < batch_id) & covered).select(*IDENTITY)


def start_offload(records: DataFrame, folder: str, checkpoint: str, name: str, trigger: dict | None = None) -> StreamingQuery:
    """Store every record of a topic stream once, with all its columns, by the UTC ``day`` of its timestamp.

    Copies of a record are dropped however late they come.  A repeated micro-batch replaces what it wrote before.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        before = _stored_before(batch.sparkSession, folder, batch, batch_id)
        fresh = batch.dropDuplicates(IDENTITY)
        if before is not None:
            fresh = fresh.join(before, IDENTITY, "left_anti")
        days = fresh.withColumn("day", utc_day("timestamp"))
        days.write.mode("overwrite").partitionBy("day").parquet(batch_folder(folder, batch_id))

    writer = records.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(store)
    return (writer.trigger(**trigger) if trigger else writer).start()


def offloaded_days(stored: DataFrame) -> DataFrame:
    """What is stored of each topic, day and partition: number of records, first and last offset."""
    return stored.groupBy("topic", F.col("day").cast("date").alias("day"), "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def restore_counts(table: VersionedTable, snapshot: DataFrame) -> bool:
    """Begin a table of counts with a published snapshot (``key`` the word, ``value`` its count); False if it has one."""
    counts = snapshot.select(decode_utf8("key").alias("word"), F.lit(True).alias("restored"),
                             decode_utf8("value").cast("bigint").alias("n"))
    return merge_counts(table, counts.where(F.col("word").isNotNull()), COUNT_KEY, SNAPSHOT)


def start_counting_on(records: DataFrame, after: dict[int, int], table: VersionedTable, sink: Transport, checkpoint: str,
                      name: str = "restoredCounts", trigger: dict | None = None) -> StreamingQuery:
    """Add the words of later records to the restored counts, and publish them all again with every micro-batch.

    ``after`` names the last offset per partition that the snapshot counts; records up to there are left out.
    """
    counted = reduce(lambda x, y: x | y, [(F.col("partition") == p) & (F.col("offset") <= o) for p, o in after.items()], F.lit(False))
    later = records.where(~counted).select(decode_utf8("value").alias("word"), F.lit(False).alias("restored"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(F.col("word").isNotNull()).groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("n"))
        merge_counts(table, counts, COUNT_KEY, f"batch={batch_id}")
        write_records(encode_records(restored_counts(table), "n", "word"), sink, COUNTS_TOPIC, batch_id)

    writer = later.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(**trigger) if trigger else writer).start()


def restored_counts(table: VersionedTable) -> DataFrame:
    """Per word the count that was restored, what was added since, and their sum ``n``."""
    counts = counted_keys(table, COUNT_KEY)
    restored = F.sum(F.when(F.col("restored"), F.col("n")).otherwise(0))
    return counts.groupBy("word").agg(restored.alias("restored"), (F.sum("n") - restored).alias("added"), F.sum("n").alias("n"))
