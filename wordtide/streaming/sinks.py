"""Idempotent file sinks for streaming queries, and readers of what they wrote.

Each micro-batch is written to ``<folder>/batch_id=<n>`` with overwrite, so a
micro-batch that is retried after a failure replaces its own output instead of
adding to it.  Two read patterns follow:

* a complete-mode query writes a full snapshot per batch: read the last batch;
* an update-mode query writes the rows that changed: read, per key, the row of the
  largest batch id.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder(folder: str, batch_id: int) -> str:
    """The folder holding one micro-batch's rows."""
    return posixpath.join(folder, f"batch_id={batch_id}")


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(folder, batch_id))


def batch_writer(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch (optionally transformed) to ``folder``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, folder, batch_id)

    return write


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All batches written to ``folder`` with their ``batch_id``; None when nothing was written."""
    try:
        return spark.read.option("basePath", folder).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame | None:
    """The rows of the last batch written to ``folder`` (a complete-mode snapshot)."""
    rows = read_batches(spark, folder)
    if rows is None:
        return None
    last = rows.agg(F.max("batch_id").alias("b")).first()["b"]
    return rows.where(F.col("batch_id") == last).drop("batch_id")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the largest batch id (the key's latest update)."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def await_queries(spark: SparkSession, queries: list[StreamingQuery], timeout_s: float | None, bounded: bool) -> None:
    """Wait for the queries, then stop every one of them, even when waiting fails.

    A bounded run (``availableNow``) waits until all queries have drained their input.
    If ``timeout_s`` is given and passes first, the run is incomplete and a
    ``TimeoutError`` is raised; a restart continues from the checkpoints.  An
    unbounded run waits until one query ends or the timeout passes.  Errors of a
    failed query are raised.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    unfinished = []
    try:
        if not bounded:
            spark.streams.awaitAnyTermination(timeout_s)
        elif deadline is None:
            for q in queries:
                q.awaitTermination()
        else:
            unfinished = [q.name for q in queries if not q.awaitTermination(max(0.001, deadline - time.monotonic()))]
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err
    if unfinished:
        raise TimeoutError(f"input not drained within {timeout_s} seconds by {', '.join(map(str, unfinished))}")
