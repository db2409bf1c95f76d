"""Topic transports: Kafka, or one Parquet folder of landed records per topic.

Every topic record has the Kafka source's columns::

    key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int

A transport is only a choice of Spark format and options.  With Kafka, reads use
``format("kafka")`` and need the ``spark-sql-kafka-0-10`` package on the cluster.
With files, each topic is a folder of Parquet files holding those columns; the
writer sets ``topic`` and ``timestamp`` and leaves the broker-assigned metadata
(partition, offset) null unless the caller supplies them.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.functions.envelope import decode_utf8
from wordtide.sources.tables import as_stream_source

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

HEADERS_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)

RECORD_SCHEMA_WITH_HEADERS = T.StructType(RECORD_SCHEMA.fields + [T.StructField("headers", HEADERS_TYPE)])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


@dataclass(frozen=True)
class KafkaTransport:
    """Topics on a Kafka cluster."""

    bootstrap_servers: str
    options: dict = field(default_factory=dict)

    def _reader_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def writer_options(self) -> dict:
        """The client settings a Kafka sink needs (the ``kafka.*`` options)."""
        return {k: v for k, v in self._reader_options().items() if k.startswith("kafka.")}


@dataclass(frozen=True)
class FileTransport:
    """Topics landed as Parquet under ``root``.

    ``layout`` maps a topic to its location relative to ``root``: a folder, or a
    table inside ``root`` (such as ``word_records.parquet``, one file or a folder of files).  Topics missing
    from the layout live in ``root/<topic>``.
    """

    root: str
    layout: dict = field(default_factory=dict)

    def location(self, topic: str) -> str:
        """Folder (or file) holding ``topic``."""
        rel = self.layout.get(topic, topic)
        return posixpath.join(self.root.rstrip("/"), rel)

    def is_table(self, topic: str) -> bool:
        """Whether the topic is a landed table (``<name>.parquet``) rather than a landing folder."""
        return self.location(topic).endswith(".parquet")


Transport = KafkaTransport | FileTransport


def read_topic(spark: SparkSession, transport: Transport, topics: str | list[str], headers: bool = False) -> DataFrame:
    """Bounded read of whole topics, from the earliest record to the latest."""
    names = [topics] if isinstance(topics, str) else list(topics)
    schema = RECORD_SCHEMA_WITH_HEADERS if headers else RECORD_SCHEMA
    if isinstance(transport, KafkaTransport):
        reader = spark.read.format("kafka").options(**transport._reader_options())
        reader = reader.option("subscribe", ",".join(names)).option("startingOffsets", "earliest")
        reader = reader.option("endingOffsets", "latest").option("includeHeaders", str(headers).lower())
        return reader.load().select(*[f.name for f in schema.fields])
    frames = []
    for name in names:
        reader = spark.read if transport.is_table(name) else spark.read.option("recursiveFileLookup", "true")
        df = reader.parquet(transport.location(name))
        cols = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in schema.fields]
        frames.append(df.select(*cols))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_topic_stream(spark: SparkSession, transport: Transport, topic: str, **options) -> DataFrame:
    """Subscribe to one topic as a stream from the earliest offset.

    Extra options go to the source: ``maxOffsetsPerTrigger`` / ``minPartitions`` for
    Kafka, ``maxFilesPerTrigger`` for files.
    """
    if isinstance(transport, KafkaTransport):
        reader = spark.readStream.format("kafka").options(**transport._reader_options())
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(*RECORD_COLUMNS)
    reader, location = spark.readStream.schema(RECORD_SCHEMA), transport.location(topic)
    if transport.is_table(topic):
        location = as_stream_source(location)
    else:
        # Landing folders may nest files in any layout (dates, hours, batches).
        reader = reader.option("recursiveFileLookup", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(location).select(*RECORD_COLUMNS)


def encode_records(df: DataFrame, value: Column | str, key: Column | str | None = None) -> DataFrame:
    """Turn payloads into wire form: key and value as UTF-8 bytes of their text.

    Counts become their decimal text, so 14 is the two bytes '1', '4'.
    """
    v = F.col(value) if isinstance(value, str) else value
    k = F.lit(None) if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(k.cast("string").cast("binary").alias("key"), v.cast("string").cast("binary").alias("value"))


def decode_records(records: DataFrame, view: str | None = None) -> DataFrame:
    """Decode key and value to text as ``topicKey`` / ``topicValue``, keeping the metadata.

    With ``view``, the result is also registered as a temporary view for SQL users.
    """
    out = records.select(
        decode_utf8("key").alias("topicKey"),
        decode_utf8("value").alias("topicValue"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )
    if view:
        out.createOrReplaceTempView(view)
    return out


def _file_records(encoded: DataFrame, topic: str, extra: dict | None = None) -> DataFrame:
    extra = extra or {}
    return encoded.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        extra.get("partition", F.lit(None)).cast("int").alias("partition"),
        extra.get("offset", F.lit(None)).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def read_topic_if_any(spark: SparkSession, transport: Transport, topic: str) -> DataFrame:
    """Bounded read of a topic that may not have been written yet; no rows then."""
    try:
        return read_topic(spark, transport, topic)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], RECORD_SCHEMA)


def write_records(encoded: DataFrame, transport: Transport, topic: str, batch_id: int | str | None = None) -> None:
    """Append encoded (key, value) records to a topic.

    With the file transport and a ``batch_id``, the records go to the folder
    ``batch_id=<n>`` of the topic, which is overwritten, so a retried micro-batch
    replaces its own output instead of adding to it.
    """
    if isinstance(transport, KafkaTransport):
        (encoded.select("key", "value").write.format("kafka")
         .options(**transport.writer_options()).option("topic", topic).save())
        return
    rows = _file_records(encoded, topic)
    if batch_id is None:
        rows.write.mode("append").parquet(transport.location(topic))
    else:
        rows.write.mode("overwrite").parquet(posixpath.join(transport.location(topic), f"batch_id={batch_id}"))


def replay_topics(spark: SparkSession, transport: Transport, topics: list[str]) -> DataFrame:
    """Every record of ``topics`` from the beginning: metadata, key and value as text, headers."""
    recs = read_topic(spark, transport, topics, headers=True)
    return recs.select("topic", "partition", "offset", "timestamp", "timestampType",
                       decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "headers")
