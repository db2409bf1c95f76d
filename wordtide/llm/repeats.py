"""Long passages that occur more than once, found by sorting suffixes, and their removal.

A passage of the given length (a window) repeats if the same bytes start anywhere else.  To sort the
suffixes of all texts would mean to move every text many times over, so the work is first cut down
to suffixes that can match:

* Every window has an anchor, the 16 bytes in it that hash lowest.  Equal windows have equal anchors.
  Neighbouring windows mostly share theirs; together they form a stretch.
* Equal stretches are found by digest and counted.  Stretches whose anchor occurs in no other
  stretch match nothing.
* The others may match in part, at the edge of a copied passage.  Those with the same anchor come
  together, and what follows the anchors and, backwards, what precedes them is sorted.  Two windows
  with their anchor at the same place are equal if they are neighbours in both orders, with enough
  bytes in common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus, text_of, with_columns
from wordtide.llm.shingles import Tables
from wordtide.llm.suffix_order import sort_strings
from wordtide.session import stored

LENGTH = 400
ANCHOR = 16
# Stretches of one anchor that a task sorts together; beyond, each window is counted by itself.
MOST_TOGETHER = 20_000

_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
STRETCHES = "own long, version long, start int, windows int, anchor int, key long, digest binary"


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows, position of the anchor and hash of the anchor of every stretch."""
    up, down = Tables.upto(len(data))
    sums = np.r_[np.uint64(0), np.cumsum(_BYTES[data] * up[: len(data)])]
    anchors = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1]
    anchors = (anchors ^ (anchors >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    # The lowest hash of every window, and of equal ones the first: its position is in the lower half.
    least = (anchors >> np.uint64(32) << np.uint64(32)) | np.arange(len(anchors), dtype=np.uint64)
    width, span = 1, length - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return starts, np.diff(np.r_[starts, len(least)]), at, anchors[at].view(np.int64)


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, version, text in zip(*[batch.column(c).to_pylist() for c in ("own", "version")], batch.column("text")):
                data = text.as_py().encode()
                if len(data) < length:
                    continue
                starts, windows, at, keys = stretches(np.frombuffer(data, np.uint8), length)
                ends = starts + windows + length - 1
                yield pa.record_batch({
                    "own": pa.array(np.full(len(starts), own)), "version": pa.array(np.full(len(starts), version)),
                    "start": pa.array(starts.astype(np.int32)), "windows": pa.array(windows.astype(np.int32)),
                    "anchor": pa.array((at - starts).astype(np.int32)), "key": pa.array(keys),
                    "digest": pa.array([xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())],
                                       pa.binary())})
    return run


def _shared_prefixes(strings: list[bytes], groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The order of all strings, group by group, and the bytes each shares with the one before it."""
    order = np.array([n for group in groups for n in sort_strings(strings, group)])
    sizes = np.array([len(s) for s in strings])
    padded = np.zeros((len(strings), int(sizes.max()) + 1), np.uint8)
    inside = np.arange(padded.shape[1]) < sizes[:, None]
    padded[inside] = np.frombuffer(b"".join(strings), np.uint8)
    differ = padded[order[1:]] != padded[order[:-1]]
    differ[:, -1] = True
    shared = np.minimum(differ.argmax(axis=1), np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    shared = np.r_[-1, shared]
    shared[np.cumsum([0, *map(len, groups[:-1])])] = -1
    return order, shared


def repeated_windows(texts: list[bytes], windows: np.ndarray, anchors: np.ndarray, groups: list[list[int]],
                     length: int) -> np.ndarray:
    """Which windows of each stretch occur in another one of its group: one row per stretch.

    The window with its anchor ``before`` bytes from its start is in column ``before``.
    """
    after_order, after = _shared_prefixes([t[a:] for t, a in zip(texts, anchors)], groups)
    before_order, ahead = _shared_prefixes([t[:a][::-1] for t, a in zip(texts, anchors)], groups)
    found = np.zeros((len(texts), length - ANCHOR + 1), bool)
    behind_class, ahead_class = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    for before in range(found.shape[1]):
        # Stretches of one class have the same bytes on that side of the anchor, as far as the window goes.
        behind_class[after_order] = np.cumsum(after < length - before)
        ahead_class[before_order] = np.cumsum(ahead < before)
        there = np.flatnonzero((before <= anchors) & (before > anchors - windows))
        both = behind_class[there] * (len(texts) + 1) + ahead_class[there]
        ranked = np.argsort(both)
        same = both[ranked[1:]] == both[ranked[:-1]]
        found[there[ranked], before] = np.r_[False, same] | np.r_[same, False]
    return found


def _matched(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated windows of stretches that come sorted by anchor: runs of them, from the stretch's start."""
    def resolve(rows: pa.Table) -> pa.RecordBatch:
        keys, digests = rows["key"].to_numpy(), rows["digest"].to_pylist()
        windows, anchors = rows["windows"].to_numpy(), rows["anchor"].to_numpy()
        groups: dict[int, dict[bytes, int]] = {}
        for i, (key, digest) in enumerate(zip(keys.tolist(), digests)):
            groups.setdefault(key, {}).setdefault(digest, i)
        found = repeated_windows(rows["piece"].to_pylist(), windows, anchors,
                                 [list(g.values()) for g in groups.values()], length)
        # Columns run backwards from the anchor; edges of the runs are where neighbours differ.
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return pa.record_batch({"key": pa.array(keys[row]), "digest": pa.array([digests[i] for i in row], pa.binary()),
                                "first": pa.array((anchors[row] - high + 1).astype(np.int32)),
                                "last": pa.array((anchors[row] - low).astype(np.int32))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            keys = held["key"].to_numpy()
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole >= MOST_TOGETHER // 4:
                yield resolve(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield resolve(held)
    return run


def _single_windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, windows, piece in zip(*[batch.column(c).to_pylist() for c in ("key", "digest", "windows", "piece")]):
                yield pa.record_batch({
                    "key": pa.array(np.full(windows, key)), "digest": pa.array([digest] * windows, pa.binary()),
                    "first": pa.array(np.arange(windows, dtype=np.int32)),
                    "window": pa.array([xxhash.xxh3_128_digest(piece[i : i + length]) for i in range(windows)], pa.binary())})
    return run


def _removed(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the repeated windows of each text into spans, and cut them out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, own, rest, done = text.as_py().encode(), [], [], 0
                for first, last in sorted((r["first"], r["last"]) for r in runs.as_py() or ()):
                    if own and first <= own[-1]["end"]:
                        own[-1]["end"] = max(own[-1]["end"], last + length)
                    else:
                        own.append({"start": first, "end": last + length})
                for span in own:
                    rest.append(data[done : span["start"]])
                    done = span["end"]
                spans.append(own)
                kept.append(b"".join([*rest, data[done:]]))
            yield pa.record_batch({"row": batch.column("row"), "kept": pa.array(kept, pa.binary()),
                                   "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})
    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every passage of ``length`` bytes that also starts anywhere else out of all texts.

    Takes ``doc_id`` and ``text``.  Returns all columns of ``docs`` with ``spans`` (start and end of each
    stretch of removed bytes) and ``kept`` (the bytes that remain, which may begin or end inside a
    character); input columns of these names are replaced.  All occurrences go, the first one too, in the
    same text or in others, overlapping or not, and they are judged on the texts as they come.  Null
    texts count as empty; texts shorter than ``length`` stay whole.  Repeated rows repeat each other.
    """
    # A text is found again by its identifier and a hash of its content.
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(own.alias("own"), F.xxhash64(text_of()).alias("version"), text_of().alias("text"))
    cut = stored(texts.mapInArrow(_cut(length), STRETCHES), "text-stretches")
    counted = cut.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.min(F.struct(
        "own", "version", "start", "windows", "anchor")).alias("one"))
    rivals = counted.groupBy("key").agg(F.count("*").alias("rivals"))
    shared = stored(counted.join(rivals, "key").where("copies > 1 or rivals > 1"), "shared-stretches")
    partial = shared.where("rivals > 1").select("one.*", "key", "digest", "rivals")
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("windows") + length - 1)
    pieces = texts.join(partial, ["own", "version"]).select("key", "digest", "windows", "anchor", "rivals", piece.alias("piece"))
    pieces = stored(pieces, "stretch-texts")
    together = pieces.where(F.col("rivals") <= MOST_TOGETHER).repartition("key").sortWithinPartitions("key")
    matched = together.mapInArrow(_matched(length), "key long, digest binary, first int, last int")
    single = (
        pieces.where(F.col("rivals") > MOST_TOGETHER).dropDuplicates(["key", "digest"])
        .mapInArrow(_single_windows(length), "key long, digest binary, first int, window binary")
    )
    repeated = single.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    matched = matched.unionByName(single.join(repeated, "window").select("key", "digest", "first", F.col("first").alias("last")))
    whole = shared.where("copies > 1").select("key", "digest", F.lit(0).alias("first"), (F.col("one.windows") - 1).alias("last"))
    runs = cut.select("own", "version", "start", "key", "digest").join(matched.unionByName(whole), ["key", "digest"])
    runs = runs.select("own", "version", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))
    of_text = runs.groupBy("own", "version").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    rows = docs.select(F.struct("*").alias("row"), own.alias("own"), F.xxhash64(text_of()).alias("version"))
    rows = rows.join(of_text, ["own", "version"], "left").select("row", F.coalesce("row.text", F.lit("")).alias("text"), "runs")
    schema = f"row {docs.schema.simpleString()}, kept binary, spans array<struct<start:int,end:int>>"
    return with_columns(rows.mapInArrow(_removed(length), schema), "row", spans=F.col("spans"), kept=F.col("kept"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of the corpus repeats elsewhere, and a digest of what remains."""
    found = remove_repeats(read_corpus(spark, root).select("doc_id", "text"))
    size = F.octet_length(text_of()).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
