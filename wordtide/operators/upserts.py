"""Incremental tables kept current by merging new records into them.

* The word count table merges one day of word records at a time: words of that
  day add their day count, new words are inserted, other words are untouched.
  Each merge commits only the day's counts (a delta); reads add the deltas to the
  last compacted base, and deltas are compacted regularly.  The merged days are
  recorded with the versions, so merging a day again is a no-op, and a failed
  merge leaves the table as it was.
* The archived post table merges archive records keyed by post id.  Record
  identities (topic, partition, offset) already merged are kept as append-only
  deltas beside the table, so re-merging records, in any order or split, changes
  nothing.  A merge appends what its new records say about their posts; as that
  combines by minimum, maximum and sum, reads put the parts together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import parse_utc_instant
from wordtide.operators.posts import record_posts
from wordtide.session import stored
from wordtide.sources.versioned import VersionedTable

IDENTITY = ["topic", "partition", "offset"]


# Deltas accumulated before a table is compacted into a new base.
COMPACT_EVERY = 32
COMPACTED = "compact"


def merged_days(table: VersionedTable) -> set[dt.date]:
    """Days already merged into a word count table."""
    return {dt.date.fromisoformat(note[4:]) for note in table.notes() if note and note.startswith("day=")}


def _live_versions(table: VersionedTable) -> list[int]:
    """The latest compacted base and every delta committed after it."""
    log = table.log()
    base = max([v for v, note in log if note == COMPACTED], default=0)
    return ([base] if base else []) + [v for v, note in log if v > base]


def word_count_table(table: VersionedTable) -> DataFrame | None:
    """The current per-word counts: word, n, last_day (the base plus the later day deltas)."""
    live = _live_versions(table)
    if not live:
        return None
    rows = table.read_versions(live)
    return rows.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"), F.max("last_day").alias("last_day"))


def merge_word_day(table: VersionedTable, word_rows: DataFrame, day: dt.date,
                   compact_every: int = COMPACT_EVERY) -> bool:
    """Merge one UTC day of decoded word records (``word``, ``timestamp``); False if already merged.

    The merge commits that day's counts alone, so its cost follows the day's records,
    not the size of the table.  Every ``compact_every`` days the deltas are folded
    into a new base, which keeps reads to one base and a bounded number of deltas.
    """
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    ts = F.col("timestamp")
    day_rows = word_rows.where(F.col("word").isNotNull() & (ts >= F.lit(start)) & (ts < F.lit(end)))
    return merge_day_counts(table, day_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n")), day, compact_every)


def merge_day_counts(table: VersionedTable, counts: DataFrame, day: dt.date, compact_every: int = COMPACT_EVERY) -> bool:
    """Merge the counts (``word``, ``n``) of one UTC day; False if the day was merged before."""
    if day in merged_days(table):
        return False
    day_counts = counts.select("word", "n").withColumn("last_day", F.lit(day))
    table.commit({"": day_counts}, note=f"day={day.isoformat()}")
    if len(_live_versions(table)) > compact_every:
        table.commit({"": word_count_table(table)}, note=COMPACTED)
    return True


def merge_counts(table: VersionedTable, counts: DataFrame, key: list[str], note: str,
                 compact_every: int = COMPACT_EVERY) -> bool:
    """Add ``counts`` (the columns of ``key``, and ``n``) to a table of counts; False if ``note`` was merged before."""
    if note in table.notes():
        return False
    table.commit({"": counts}, note=note)
    if len(_live_versions(table)) > compact_every:
        table.commit({"": counted_keys(table, key)}, note=COMPACTED)
    return True


def counted_keys(table: VersionedTable, key: list[str]) -> DataFrame | None:
    """The current counts per ``key``; None before the first merge."""
    live = _live_versions(table)
    return table.read_versions(live).groupBy(*key).agg(F.sum("n").alias("n")) if live else None


def post_index(table: VersionedTable) -> DataFrame | None:
    """Identities of every archive record merged so far."""
    deltas = [v for v, note in table.log() if note != COMPACTED]
    return table.read_versions(deltas, "index").select(*IDENTITY) if deltas else None


def merge_archive_records(table: VersionedTable, records: DataFrame, compact_every: int = COMPACT_EVERY) -> bool:
    """Merge archive records into the post table; False when every record was merged before.

    The merge commits what the new records say about their posts, so its cost follows
    the new records; every ``compact_every`` merges the deltas are folded into a new base.
    """
    extra = {"lang": "$.data.lang", "created_at_text": "$.data.created_at"}
    ids = records.select(*IDENTITY).dropDuplicates(IDENTITY)
    seen = post_index(table)
    fresh_ids = stored(ids if seen is None else ids.join(seen, IDENTITY, "left_anti"), "fresh-records")
    if fresh_ids.isEmpty():
        return False
    fresh = records.dropDuplicates(IDENTITY).join(fresh_ids, IDENTITY, "left_semi")
    posts = record_posts(fresh, extra).select(
        F.col("id").alias("post_id"), F.struct("partition", "offset", "text", "lang", "created_at_text").alias("first"),
        F.col("timestamp").alias("first_archived"), F.col("timestamp").alias("last_archived"), F.lit(1).alias("copies"))
    table.commit({"posts": _combined_posts(posts), "index": fresh_ids})
    if len(_live_versions(table)) > compact_every:
        table.commit({"posts": _current_posts(table)}, note=COMPACTED)
    return True


def _combined_posts(rows: DataFrame) -> DataFrame:
    """One row per post from any number of partial ones."""
    return rows.groupBy("post_id").agg(
        F.min("first").alias("first"), F.min("first_archived").alias("first_archived"),
        F.max("last_archived").alias("last_archived"), F.sum("copies").cast("bigint").alias("copies"))


def _current_posts(table: VersionedTable) -> DataFrame | None:
    live = _live_versions(table)
    return _combined_posts(table.read_versions(live, "posts")) if live else None


def archived_post_table(table: VersionedTable) -> DataFrame | None:
    """The merged post table: post_id, text, lang, created_at, first/last archived, copies."""
    posts = _current_posts(table)
    if posts is None:
        return None
    return posts.select(
        "post_id", F.col("first.text").alias("text"), F.col("first.lang").alias("lang"),
        parse_utc_instant("first.created_at_text").alias("created_at"),
        "first_archived", "last_archived", "copies")
