"""A Parquet table that changes by whole versions, with a commit log.

Each version is written in full to ``<root>/v=<n>`` and only then recorded in the
commit log ``<root>/_commits`` (one appended row per version, with a note such as
the day it merged).  Readers take the latest version in the log, so a merge that
fails midway leaves the table exactly as before, and a retried merge overwrites
its own unfinished folder.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class VersionedTable:
    """A table written as whole versions under ``root``, each recorded in a commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log: list | None = None

    def _commits(self) -> list:
        """The commit log as (version, note) pairs, read once; it has one row per version."""
        if self._log is None:
            try:
                rows = self.spark.read.parquet(posixpath.join(self.root, COMMITS)).select("version", "note").collect()
            except AnalysisException as err:
                if "PATH_NOT_FOUND" not in str(err):
                    raise
                rows = []
            self._log = sorted((r["version"], r["note"]) for r in rows)
        return self._log

    def version(self) -> int:
        """Latest committed version, 0 for a table never written."""
        log = self._commits()
        return log[-1][0] if log else 0

    def notes(self) -> list[str]:
        """The notes of all committed versions, oldest first."""
        return [note for _, note in self._commits()]

    def log(self) -> list[tuple[int, str]]:
        """(version, note) of every committed version, oldest first."""
        return list(self._commits())

    def data_path(self, version: int, part: str = "") -> str:
        """Folder of one version, or of one named part of it."""
        return posixpath.join(self.root, f"v={version}", part) if part else posixpath.join(self.root, f"v={version}")

    def read_versions(self, versions: list[int], part: str = "") -> DataFrame:
        """The data of several committed versions, unioned (for delta-style tables)."""
        return self.spark.read.parquet(*[self.data_path(v, part) for v in versions])

    def read(self, part: str = "", version: int | None = None) -> DataFrame | None:
        """The committed data (or one named part of it); None before the first commit."""
        v = self.version() if version is None else version
        if v == 0:
            return None
        return self.spark.read.parquet(self.data_path(v, part))

    def commit(self, parts: dict[str, DataFrame], note: str = "") -> int:
        """Write a new version made of ``parts`` (name -> rows), then record it."""
        v = self.version() + 1
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(self.data_path(v, name))
        row = [(v, dt.datetime.now(dt.timezone.utc), note)]
        log = self.spark.createDataFrame(row, "version int, committed_at timestamp, note string")
        log.coalesce(1).write.mode("append").parquet(posixpath.join(self.root, COMMITS))
        self._commits().append((v, note))
        return v
