"""Streaming producer: feed lines parsed, selected, archived and tokenized as they land.

Every micro-batch is handled by ``foreachBatch``: the batch is parsed once and
persisted, and all outputs of that batch are written from the persisted rows to
``batch_id=<n>`` folders.  A retried batch overwrites its own folders, and the
checkpoint makes a restart continue after the last committed batch, so every
line is handled exactly once across stops and restarts.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordtide.functions.rules import as_rules, matching_tags
from wordtide.operators.posts import parse_posts, split_lines
from wordtide.operators.rule_index import rule_hits
from wordtide.operators.selection import match_rules
from wordtide.operators.words import explode_words
from wordtide.sources.tables import POSTS_TOPIC, WORDS_TOPIC
from wordtide.sources.topics import Transport, encode_records, write_records
from wordtide.streaming.sinks import batch_folder, read_batches, write_batch

POSTS_OUT = "posts"
QUARANTINE_OUT = "quarantine"


def _start(stream: DataFrame, handler, checkpoint: str, name: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def parse_feed_stream(lines: DataFrame, out_root: str, checkpoint: str, name: str = "parseFeed",
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse landing feed lines into ``<out_root>/posts`` and ``<out_root>/quarantine``.

    Posts are (line_id, id, text, raw); quarantined lines are (line_id, value,
    reason).  Together they hold every line exactly once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = split_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            posts = parsed.where(F.col("reason").isNull()).select("line_id", "id", "text", F.col("value").alias("raw"))
            bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
            write_batch(posts, posixpath.join(out_root, POSTS_OUT), batch_id)
            write_batch(bad, posixpath.join(out_root, QUARANTINE_OUT), batch_id)
        finally:
            parsed.unpersist()

    return _start(lines, handle, checkpoint, name, trigger)


def _taken_before(spark: SparkSession, folder: str, batch_id: int) -> int:
    """Rows that all micro-batches before ``batch_id`` took, as the last of them noted."""
    if batch_id == 0:
        return 0
    return spark.read.parquet(batch_folder(folder, batch_id - 1)).first()["taken"]


def first_of_stream(batch: DataFrame, batch_id: int, limit: int, order_by: str, folder: str) -> DataFrame:
    """The rows of this micro-batch that are among the first ``limit`` rows of the whole stream.

    Micro-batches count in the order in which they arrive, and rows within one by ``order_by``.  Each micro-batch notes
    in ``folder`` how many rows were taken up to its end.  One that is repeated after a stop starts from the note of
    the one before it, so it takes the same rows again.
    """
    before = _taken_before(batch.sparkSession, folder, batch_id)
    kept = batch.orderBy(order_by).limit(max(0, limit - before))
    taken = kept.agg((F.count("*") + before).alias("taken")) if before < limit else batch.sparkSession.range(1).select(
        F.lit(before).cast("bigint").alias("taken"))
    write_batch(taken, folder, batch_id)
    return kept


def ingest_feed_stream(lines: DataFrame, rules, sink: Transport, checkpoint: str,
                       name: str = "ingestFeed", trigger: dict | None = None, limit: int | None = None) -> StreamingQuery:
    """Archive every rule-matching valid line and publish its words, per micro-batch.

    Both topic writes of a batch come from the same persisted selection, so the
    archive and the words always describe the same posts.  With ``limit`` only the first
    so many selected lines of the stream are taken, by ``line_id``, over all micro-batches and restarts.  On the
    file transport a retried batch replaces its own records; Kafka gets them again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        selected = match_rules(parse_posts(batch), rules).drop("tags").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept = selected
            if limit is not None:
                kept = first_of_stream(selected, batch_id, limit, "line_id", f"{checkpoint.rstrip('/')}-taken")
            write_records(encode_records(kept, "raw"), sink, POSTS_TOPIC, batch_id)
            write_records(encode_records(explode_words(kept), "word", "post_id"), sink, WORDS_TOPIC, batch_id)
        finally:
            selected.unpersist()

    return _start(lines, handle, checkpoint, name, trigger)


def tagged_feed_posts(lines: DataFrame, rules) -> DataFrame:
    """Valid feed lines, once for each rule ``tag`` that matches (a stream or a table)."""
    posts, rule_set = parse_posts(lines), as_rules(rules)
    if isinstance(rule_set, DataFrame):
        return rule_hits(posts, rule_set)
    return posts.select("*", F.explode(matching_tags(F.col("text"), rule_set)).alias("tag"))


def read_stream_output(spark: SparkSession, folder: str) -> DataFrame | None:
    """Everything a foreachBatch producer wrote to ``folder``, without the batch column."""
    rows = read_batches(spark, folder)
    return None if rows is None else rows.drop("batch_id")
