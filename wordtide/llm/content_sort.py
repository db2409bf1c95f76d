"""Exact copies found by sorting documents by content and comparing neighbours.

Documents are dealt into ranges of their normalised bytes by sampled splitters and sorted
there, on disk where memory does not hold them, so equal texts end up next to each other.
Each text is then compared in full with its neighbour.  The splitters end in the document
identifier: a text with very many copies is spread over several ranges, and the runs that
touch across a range border are joined afterwards, from one row per border.

The sort key is the start of the text, then its digest: texts with a long common start are
told apart without reading them again and again, and the splitters stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.corpus import SPACES, read_corpus, text_of
from wordtide.session import stored

KEY_CHARS = 32
RUNS = "doc_id long, text_sha256 binary, part int, run long, place long, first_id long, size long"


def normalised(column: str = "text"):
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(text_of(column), SPACES, " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts of one sorted partition.

    Only identifiers and digests of the run that is still open are held back.
    """
    part, run, last = TaskContext.get().partitionId(), -1, None
    open_rows: list[pa.Table] = []

    def closed(table: pa.Table) -> Iterator[pa.RecordBatch]:
        runs = table["run"].to_numpy()
        if not len(runs):
            return
        starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        sizes = np.diff(np.r_[starts, len(runs)])
        first = np.repeat(starts, sizes)
        yield from pa.table({
            "doc_id": table["doc_id"],
            "text_sha256": table["text_sha256"],
            "part": pa.array(np.full(len(runs), part, np.int32)),
            "run": table["run"],
            "place": pa.array(np.arange(len(runs)) - first),
            "first_id": table["doc_id"].take(pa.array(first)),
            "size": pa.array(np.repeat(sizes, sizes)),
        }).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("normal")
        new = np.ones(len(text), bool)
        new[0] = last is None or text[0].as_py() != last
        new[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(new)
        run, last = int(runs[-1]), text[-1].as_py()
        rows = pa.table({"doc_id": batch.column("doc_id"), "text_sha256": batch.column("text_sha256"),
                         "run": pa.array(runs)})
        ended = int(np.searchsorted(runs, run))
        if ended:
            yield from closed(pa.concat_tables([*open_rows, rows.slice(0, ended)]))
            open_rows = []
        open_rows.append(rows.slice(ended))
    if open_rows:
        yield from closed(pa.concat_tables(open_rows))


def _joined_runs(rows: DataFrame) -> DataFrame:
    """Runs that go on from one partition into the next, with the first run of their chain.

    The first and last run of each partition are all that can touch a border, so this table
    has at most two rows for each partition, however many documents there are.
    """
    run = F.struct("run", "text_sha256", "first_id", "size")
    edges = rows.where("place = 0").groupBy("part").agg(F.min(run).alias("head"), F.max(run).alias("tail"))
    ends = edges.select("part", F.explode(F.array_distinct(F.array("head", "tail"))).alias("r")).select("part", "r.*")
    order = Window.orderBy("part", "run")
    chain = Window.partitionBy("chain")
    return (
        ends.withColumn("starts", (~F.col("text_sha256").eqNullSafe(F.lag("text_sha256").over(order))).cast("long"))
        .withColumn("chain", F.sum("starts").over(order))
        .select("part", "run", (F.col("starts") == 1).alias("is_first"),
                F.first("first_id").over(chain.orderBy("part", "run")).alias("chain_id"),
                F.sum("size").over(chain).alias("chain_size"))
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """Groups of documents whose texts are equal but for the kind and amount of white space.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row per input row:
    ``doc_id``, ``keep_id`` (the smallest identifier of the group), ``group_size``, ``kept``
    (true for one row of each group) and ``text_sha256`` of the normalised text in lowercase
    hex.  A null text is an empty one.  A null identifier comes after all others; a group
    without any identifier has a null ``keep_id``.  Rows that repeat an identifier count one
    by one, and one of them is kept.  An empty table gives no rows.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised().alias("normal"))
    keyed = keyed.select("*", F.unhex(F.sha2(F.col("normal"), 256)).alias("text_sha256"))
    key = [F.substring("normal", 1, KEY_CHARS), F.col("text_sha256"), F.col("doc_id").asc_nulls_last()]
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed.repartitionByRange(ranges, *key).sortWithinPartitions(*key)
    rows = stored(ordered.mapInArrow(_runs, RUNS), "content-sort")
    found = rows.join(F.broadcast(_joined_runs(rows)), ["part", "run"], "left")
    return found.select(
        "doc_id",
        F.when(F.col("is_first").isNull(), F.col("first_id")).otherwise(F.col("chain_id")).alias("keep_id"),
        F.coalesce("chain_size", "size").alias("group_size"),
        ((F.col("place") == 0) & F.coalesce("is_first", F.lit(True))).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the corpus are exact copies, and which row of each group stays."""
    return exact_copies(read_corpus(spark, root))


# The same answer by grouping.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id,
       min(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY t ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)
"""
