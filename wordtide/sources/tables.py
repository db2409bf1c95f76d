"""Landed tables: one Parquet dataset per table name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED_LINES = "feed_lines"
SEARCH_POSTS = "search_posts"
FILTER_RULES = "filter_rules"
POST_RECORDS = "post_records"
WORD_RECORDS = "word_records"
LANG_POSTS = "lang_posts"

# Topic names of the two producer topics and the two count topics.
POSTS_TOPIC = "tweets"
WORDS_TOPIC = "tweetWords"
COUNTS_TOPIC = "counts-per-words"
TOTAL_TOPIC = "word-count"

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of the landed table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry post text; parsing and regular expressions dominate their jobs.
TEXT_TABLES = {FEED_LINES, SEARCH_POSTS, POST_RECORDS, LANG_POSTS}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has cores over all of them.

    A landed file written as one row group is read by one task; when the work per row
    is heavy (JSON parsing, regular expressions) the rows are dealt round-robin to all
    cores first.  A large table already has more splits than cores and is left as is,
    so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``root`` (text tables spread over all cores)."""
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if name in TEXT_TABLES else df


def as_stream_source(path: str) -> str:
    """A pattern for ``path`` alone, as a file stream takes a single file only by pattern; folders are found too."""
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(spark: SparkSession, root: str, name: str, schema: T.StructType, **options) -> DataFrame:
    """Read the landed table ``name`` as a file stream.

    The table may be one file or a folder of part files; new part files are picked up
    in later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.parquet(as_stream_source(table_path(root, name)))


def read_feed(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "text", **options) -> DataFrame:
    """Read landed feed lines, one JSON envelope per line.

    ``fmt="text"`` reads raw JSON-lines files (column ``value``, plus ``source_file``);
    ``fmt="parquet"`` reads a landed line table such as ``feed_lines``.  With
    ``streaming`` the folder is watched and new files become new micro-batches.
    """
    if fmt == "text":
        reader = spark.readStream if streaming else spark.read
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.text(path).withColumn("source_file", F.input_file_name())
    if streaming:
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.parquet(path)
    return spark.read.parquet(path)
