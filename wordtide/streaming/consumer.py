"""The word-count consumer: running counts over the word topic, published as snapshots.

Five queries run on the word stream, each reading the topic on its own:

* ``consoleTweets``    the decoded records, for watching (display sink, no checkpoint)
* ``consoleCounts``    per-word counts, update mode: each micro-batch shows the
                       all-time count of just the words it contained
* ``countsPerWords``   per-word counts, complete mode, published keyed by word
* ``consoleTotal``     the all-time total, update mode
* ``wordCount``        the total, published as a keyless record

Published queries checkpoint under ``<checkpoint_root>/<query name>`` so a restart
continues offsets and counts; display queries keep no checkpoint and recount.

Counts are ``COUNT(word)``: a null word keeps the row (null, 0) and adds nothing to
the total.  State grows with the vocabulary; the session's default state store is
RocksDB, which keeps it off the JVM heap.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wordtide.sources.tables import COUNTS_TOPIC, TOTAL_TOPIC, WORDS_TOPIC
from wordtide.sources.topics import FileTransport, KafkaTransport, Transport, decode_records, encode_records, read_topic_stream
from wordtide.streaming.sinks import await_queries, batch_writer, latest_snapshot

RECORDS_QUERY = "consoleTweets"
COUNTS_MONITOR = "consoleCounts"
COUNTS_QUERY = "countsPerWords"
TOTAL_MONITOR = "consoleTotal"
TOTAL_QUERY = "wordCount"
# A run on a live topic ends after so many seconds unless told otherwise.
LIVE_RUN_S = 60.0


def decode_word_stream(records: DataFrame, view: str | None = "words") -> DataFrame:
    """Decoded word records (topicKey, topicValue and metadata), registered as ``view``."""
    return decode_records(records, view)


def running_word_counts(decoded: DataFrame) -> DataFrame:
    """All-time count per exact word: ``word``, ``n`` (a stateful aggregation on a stream)."""
    return decoded.groupBy(F.col("topicValue").alias("word")).agg(F.count("topicValue").alias("n"))


def running_total(decoded: DataFrame) -> DataFrame:
    """All-time count of non-null words: one row ``n``."""
    return decoded.agg(F.count("topicValue").alias("n"))


def resumable(writer: DataStreamWriter, checkpoint_root: str, name: str) -> DataStreamWriter:
    """Name a query and give it its own checkpoint, ``<root>/<name>``."""
    return writer.queryName(name).option("checkpointLocation", posixpath.join(checkpoint_root, name))


def _with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**trigger) if trigger else writer


def monitor(stream: DataFrame, name: str, sink: str = "console", output_mode: str = "update",
            trigger: dict | None = None, options: dict | None = None) -> StreamingQuery:
    """Show a stream under ``name`` on a display sink (console by default), without checkpoint.

    On the console each micro-batch shows ``numRows`` rows (20 by default); only those leave the executors.  In append
    mode they are the first to be read, else the first in column order.
    """
    writer, options = stream.writeStream.queryName(name).outputMode(output_mode), options or {}
    if sink == "console":
        writer = writer.foreachBatch(_console(name, output_mode != "append", int(options.get("numRows", 20)),
                                              str(options.get("truncate", "true")).lower() == "true"))
    else:
        writer = writer.format(sink).options(**options)
    return _with_trigger(writer, trigger).start()


def _console(name: str, counts: bool, rows: int, truncate: bool):
    def show(batch: DataFrame, batch_id: int) -> None:
        # Running counts keep their state in every partition, so all must be computed.  The order sees to
        # that, and each still gives no more than the rows to show.
        shown = (batch.orderBy(*batch.columns) if counts else batch).limit(rows).collect()
        print(f"{name}, batch {batch_id}")
        batch.sparkSession.createDataFrame(shown, batch.schema).show(rows, truncate)

    return show


def _publish(encoded: DataFrame, transport: Transport, topic: str, checkpoint_root: str, name: str,
             output_mode: str, trigger: dict | None) -> StreamingQuery:
    if isinstance(transport, KafkaTransport):
        writer = (encoded.writeStream.format("kafka").outputMode(output_mode)
                  .options(**transport.writer_options()).option("topic", topic))
    else:
        # Parquet has no complete mode; each snapshot is one batch folder, replaced on retry.
        folder = transport.location(topic)

        def records(df: DataFrame) -> DataFrame:
            return df.select("key", "value", F.lit(topic).alias("topic"), F.current_timestamp().alias("timestamp"))

        writer = encoded.writeStream.outputMode(output_mode).foreachBatch(batch_writer(folder, records))
    return _with_trigger(resumable(writer, checkpoint_root, name), trigger).start()


def publish_word_counts(counts: DataFrame, transport: Transport, checkpoint_root: str, topic: str = COUNTS_TOPIC,
                        name: str = COUNTS_QUERY, output_mode: str = "complete",
                        trigger: dict | None = None) -> StreamingQuery:
    """Publish the count table every micro-batch, keyed by word, the count as decimal text.

    Complete mode (the default) writes the whole table each time; ``update`` writes
    only the words that changed, which keeps each write small on a large vocabulary.
    """
    return _publish(encode_records(counts, "n", "word"), transport, topic, checkpoint_root, name, output_mode, trigger)


def publish_total(total: DataFrame, transport: Transport, checkpoint_root: str, topic: str = TOTAL_TOPIC,
                  name: str = TOTAL_QUERY, trigger: dict | None = None) -> StreamingQuery:
    """Publish the running total as one keyless record every micro-batch."""
    return _publish(encode_records(total, "n"), transport, topic, checkpoint_root, name, "complete", trigger)


@dataclass
class CountsRun:
    """The queries one consumer run started, with where they publish and checkpoint."""

    transport: Transport
    checkpoint_root: str
    queries: list = field(default_factory=list)


def run_counts(spark: SparkSession, source: Transport, sink: Transport, checkpoint_root: str,
               timeout_s: float | None = None, trigger: dict | None = None, display: str | None = "console",
               display_options: dict | None = None, source_options: dict | None = None) -> CountsRun:
    """Start the five consumer queries, wait, then stop them all.

    With ``trigger={"availableNow": True}`` the run drains what has landed and ends, and a
    ``timeout_s`` that passes before is an error.  Otherwise it waits until one query ends
    or ``timeout_s``, 60 by default, passes.  ``display=None``
    leaves out the three display queries.
    """
    spark.streams.resetTerminated()
    decoded = decode_word_stream(read_topic_stream(spark, source, WORDS_TOPIC, **(source_options or {})))
    counts = running_word_counts(decoded)
    total = running_total(decoded)
    started: list[StreamingQuery] = []
    try:
        if display:
            opts = {"numRows": 20, "truncate": "false", **(display_options or {})}
            started.append(monitor(decoded, RECORDS_QUERY, display, "append", trigger, opts))
            started.append(monitor(counts, COUNTS_MONITOR, display, "update", trigger, opts))
            started.append(monitor(total, TOTAL_MONITOR, display, "update", trigger, opts))
        started.append(publish_word_counts(counts, sink, checkpoint_root, trigger=trigger))
        started.append(publish_total(total, sink, checkpoint_root, trigger=trigger))
    except Exception:
        for q in started:
            q.stop()
        raise
    bounded = bool(trigger and trigger.get("availableNow"))
    await_queries(spark, started, timeout_s if bounded or timeout_s else LIVE_RUN_S, bounded)
    return CountsRun(sink, checkpoint_root, started)


def published_counts(spark: SparkSession, sink: FileTransport, topic: str = COUNTS_TOPIC) -> DataFrame | None:
    """The last published count snapshot, decoded: ``word``, ``n``."""
    snap = latest_snapshot(spark, sink.location(topic))
    if snap is None:
        return None
    return snap.select(F.col("key").cast("string").alias("word"), F.col("value").cast("string").cast("bigint").alias("n"))


def published_total(spark: SparkSession, sink: FileTransport, topic: str = TOTAL_TOPIC) -> DataFrame | None:
    """The last published total, decoded: ``n``."""
    snap = latest_snapshot(spark, sink.location(topic))
    if snap is None:
        return None
    return snap.select(F.col("value").cast("string").cast("bigint").alias("n"))


def start_word_count_updates(spark: SparkSession, source: Transport, folder: str, checkpoint: str,
                             name: str = COUNTS_MONITOR, trigger: dict | None = None,
                             source_options: dict | None = None) -> StreamingQuery:
    """Record the update-mode output of the per-word count: one batch folder per micro-batch.

    Each micro-batch holds the all-time count of just the words it contained (a
    null word keeps the count 0), as the console monitor shows it.
    """
    decoded = decode_word_stream(read_topic_stream(spark, source, WORDS_TOPIC, **(source_options or {})), view=None)
    writer = (running_word_counts(decoded).writeStream.queryName(name).outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(batch_writer(folder)))
    return _with_trigger(writer, trigger).start()
