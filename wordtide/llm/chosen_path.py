"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of 0.8
or more.  The join never compares everything with everything.  A run splits all sets by a
shingle sampled from each, in such a way that similar sets draw the same one with a probability
equal to their similarity.  Buckets that are still large are split again by the next sampled
shingle.  Small buckets are compared by brute force, on sketches of the sets, and what looks
similar is confirmed on the sets themselves.  Runs with other samples are repeated until the
target recall is reached.

Buckets that stay large hold pages built on one template, or many near copies of one text.  Their
sets are joined exactly: similar sets share one of the fifth of their shingles that are rarest.
Where such a shingle is rare, the few sets that have it are compared.  Sets that have too few rare
shingles are near copies of many others, and their buckets are compared in full, block by block.

Equal sets are joined beforehand, so a text with many copies takes part once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus, text_of
from wordtide.llm.shingles import shingle_set
from wordtide.operators.graph import min_label_components
from wordtide.session import stored, stored_for_now

SIMILARITY = 0.8
RECALL = 0.999
# Splits of one run, and most sets of a bucket that is compared on sketches.
DEPTH = 2
SMALL = 64
# Runs after which a pair of the least similarity has shared a bucket with the target recall, after all splits.
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))
SKETCH = 56
# Sketches estimate a similarity of 0.8 with a standard error of 0.054: four of these below.
LOOKS_SIMILAR = SIMILARITY - 4 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / SKETCH)
# Most sets and shingles, on average, of a block that is compared in full, and shingles compared at once.
BLOCK = 512
BLOCK_SHINGLES = 4_000_000
COLUMNS = 8192

_SAMPLERS = np.random.default_rng(5).integers(1, 2**63, SKETCH, dtype=np.uint64) | np.uint64(1)
SETS = "doc_id long, version long, set_id binary, sketch array<int>, shingles array<int>"


def sampled_shingles(shingles: np.ndarray) -> np.ndarray:
    """For each sampler the shingle that it draws from the set: the one it hashes lowest."""
    least = np.full(SKETCH, 2**32 - 1, np.uint64)
    for part in range(0, len(shingles), 4096):
        hashed = shingles[part : part + 4096].astype(np.uint64)[:, None] * _SAMPLERS >> np.uint64(32)
        least = np.minimum(least, hashed.min(axis=0))
    return least.astype(np.uint32)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows).view(np.int32) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for at in range(0, len(texts), 1000):
            sets = [shingle_set(t.as_py()) for t in texts[at : at + 1000]]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id")[at : at + 1000],
                "version": batch.column("version")[at : at + 1000],
                "set_id": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "sketch": _lists([sampled_shingles(s) for s in sets]),
                "shingles": _lists(sets),
            })


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by bucket, cut so that no bucket is in two tables."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        bucket = rows["bucket"].to_numpy()
        last = int(np.searchsorted(bucket, bucket[-1]))
        if last:
            yield rows.slice(0, last).combine_chunks()
        held = rows.slice(last)
    if held is not None:
        yield held.combine_chunks()


def similar_rows(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Which of some sets, given one after another, are similar: a matrix, false on its diagonal."""
    n = len(sizes)
    row = np.repeat(np.arange(n), sizes)
    _, term, held_by = np.unique(shingles, return_inverse=True, return_counts=True)
    # Shingles of one set only are in no intersection.
    number = np.cumsum(held_by > 1) - 1
    row, term = row[held_by[term] > 1], number[term[held_by[term] > 1]]
    order = np.argsort(term, kind="stable")
    row, term = row[order], term[order]
    shared = np.zeros((n, n), np.float32)
    for part in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMNS):
        here = slice(*np.searchsorted(term, [part, part + COLUMNS]))
        holds = np.zeros((n, min(COLUMNS, int(number[-1]) + 1 - part)), np.float32)
        holds[row[here], term[here] - part] = 1
        shared += holds @ holds.T
    similar = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared.astype(np.float64))
    np.fill_diagonal(similar, False)
    return similar


def connected(similar: np.ndarray) -> np.ndarray:
    """For each row the first row that it is connected to."""
    first = np.arange(len(similar))
    while True:
        least = np.minimum(first, np.where(similar, first, len(first)).min(axis=1))
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _compared_in_full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row the number of texts of similar sets in its bucket, and the first set it is connected to there.

    Where a bucket is a meeting of two blocks, only sets of different blocks are compared.
    """
    for rows in _whole_buckets(batches):
        bucket, block, across, texts = (rows[c].to_numpy() for c in ("bucket", "block", "across", "texts"))
        edges = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)]
        links, first = np.zeros(len(bucket), np.int64), np.arange(len(bucket))
        lists = rows["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        ends = np.r_[0, np.cumsum(sizes)]
        shingles = lists.flatten().to_numpy()
        for a, b in zip(edges, edges[1:]):
            similar = similar_rows(sizes[a:b], shingles[ends[a] : ends[b]])
            if across[a]:
                similar &= block[a:b, None] != block[None, a:b]
            links[a:b], first[a:b] = similar @ texts[a:b], a + connected(similar)
        ids = rows["set_id"].combine_chunks()
        yield pa.record_batch({"set_id": ids, "links": pa.array(links), "first": ids.take(pa.array(first))})


def compared_in_full(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Compare all sets of each group (``bucket``, ``set_id``, ``texts``) with each other, on their shingles.

    Large groups are dealt into blocks, and every two blocks meet in a task of their own.  Returns
    a row per set and meeting: ``set_id``, ``links`` (texts of similar sets met) and ``first``, a set that it is
    connected to; so many near copies give few rows.
    """
    known = sets.select("set_id", "shingles").join(groups.select("set_id").distinct(), "set_id", "left_semi")
    sized = groups.join(known.select("set_id", F.size("shingles").alias("size")), "set_id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES))
    rows = groups.join(sized.groupBy("bucket").agg(blocks.alias("blocks")), "bucket")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    meeting = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    rows = rows.select(meeting.alias("bucket"), "set_id", "texts", "block", (F.col("block") != F.col("other")).alias("across"))
    return (rows.join(known, "set_id").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_compared_in_full, "set_id binary, links long, first binary"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that look similar, from rows sorted by bucket; buckets are small."""
    for rows in _whole_buckets(batches):
        bucket = rows["bucket"].to_numpy()
        sketch = rows["sketch"].combine_chunks().flatten().to_numpy().reshape(len(bucket), SKETCH)
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for step in range(1, SMALL):
            a = np.flatnonzero(bucket[step:] == bucket[:-step])
            if not len(a):
                break
            a = a[(sketch[a] == sketch[a + step]).mean(axis=1) >= LOOKS_SIMILAR]
            left.append(a)
            right.append(a + step)
        ids = rows["set_id"].combine_chunks()
        yield pa.record_batch({"src": ids.take(pa.array(np.concatenate(left))),
                               "dst": ids.take(pa.array(np.concatenate(right)))})


def _rarest(common: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rare shingles among those of which similar sets share one; null where these include common ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shingles in batch.column("shingles"):
                own = shingles.values.to_numpy()
                needed = len(own) - math.ceil(SIMILARITY * len(own) - 1e-9) + 1
                rare = np.sort(own[~np.isin(own, common)])[:needed]
                found.append([*rare.tolist(), *[None] * (len(rare) < needed)])
            yield pa.record_batch({"set_id": batch.column("set_id"), "rarest": pa.array(found, pa.list_(pa.int32()))})
    return run


def _buckets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small buckets, and those that are large after all splits: ``bucket`` and ``set_id``."""
    # One row for each set and run; a run's samples are its own stretch of the sketch.
    rows = sets.select("set_id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(RUNS - 1))).alias("run"))
    rows = rows.select("set_id", "run", F.slice("sketch", F.col("run") * DEPTH + 1, DEPTH).alias("drawn"))
    small = []
    for depth in range(1, DEPTH + 1):
        rows = rows.withColumn("bucket", F.xxhash64("run", F.slice("drawn", 1, depth)))
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        rows = stored(rows.join(sizes, "bucket"), "similarity-buckets")
        small.append(rows.where(F.col("n") <= SMALL).select("bucket", "set_id"))
        rows = rows.where(F.col("n") > SMALL).select("set_id", "run", "drawn", "bucket")
    return reduce(DataFrame.unionByName, small), rows.select("bucket", "set_id")


def similar_sets(sets: DataFrame) -> DataFrame:
    """Links that connect all sets (``set_id``, ``sketch``, ``shingles``) that are similar enough: ``src``, ``dst``."""
    small, large = _buckets(sets.select("set_id", "sketch"))
    known = sets.select("set_id", "shingles")
    connections = None
    if not large.isEmpty():
        crowded = stored(known.join(large.select("set_id").distinct(), "set_id", "left_semi"), "crowded-sets")
        common = crowded.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") > SMALL)
        common = common.select("shingle").toArrow()["shingle"].to_numpy()
        rarest = crowded.mapInArrow(_rarest(common), "set_id binary, rarest array<int>")
        rarest = stored(rarest.select("set_id", F.explode("rarest").alias("shingle")), "rarest-shingles")
        # Near copies share many shingles; each group of sets is compared once.
        together = (rarest.where("shingle is not null").groupBy("shingle").agg(F.sort_array(F.collect_list("set_id")).alias("sets"))
                    .where(F.size("sets") > 1).select("sets").distinct())
        small = small.unionByName(together.select(F.xxhash64("sets").alias("bucket"), F.explode("sets").alias("set_id")))
        dense = large.join(rarest.where("shingle is null").select("set_id"), "set_id", "left_semi")
        connections = compared_in_full(dense.withColumn("texts", F.lit(1).cast("long")), crowded).where("first != set_id")
        connections = connections.select(F.col("first").alias("src"), F.col("set_id").alias("dst")).distinct()
    filled = small.join(sets.select("set_id", "sketch"), "set_id")
    near = filled.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compared, "src binary, dst binary")
    near = near.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    pairs = stored(near, "similarity-candidates")
    involved = pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct()
    known = known.join(involved, "set_id", "left_semi")
    both = (
        pairs.join(known.select(F.col("set_id").alias("src"), F.col("shingles").alias("a")), "src")
        .join(known.select(F.col("set_id").alias("dst"), F.col("shingles").alias("b")), "dst")
    )
    shared = F.size(F.array_intersect("a", "b"))
    links = both.where(shared >= SIMILARITY * (F.size("a") + F.size("b") - shared)).select("src", "dst")
    return links if connections is None else links.unionByName(connections)


def link_counts(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """How many texts have a set similar to each set: ``node`` and ``links``.

    ``classes`` has ``node``, ``label`` and ``texts``, the different texts with that set.
    Similar sets are in one class, so its sets are compared with each other only; two sets in a
    class of their own are similar.
    """
    sizes = classes.groupBy("label").agg(F.count("*").alias("n"), F.sum("texts").alias("all_texts"))
    sized = stored(classes.join(sizes, "label"), "class-sizes")
    groups = sized.where("n > 2").select(F.xxhash64("label").alias("bucket"), F.col("node").alias("set_id"), "texts")
    counted = compared_in_full(groups, sets).groupBy("set_id").agg(F.sum("links").alias("links"))
    pairs = sized.where("n = 2").select("node", (F.col("all_texts") - F.col("texts")).alias("links"))
    return pairs.unionByName(counted.withColumnRenamed("set_id", "node"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of near-duplicate documents.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row per input row: ``doc_id``,
    ``version`` (a hash of the text), ``class_id`` (the smallest identifier among the documents that
    links connect), ``class_size`` (rows), ``links`` (other texts that are similar enough to this one)
    and ``kept``: true for the row with the class's smallest identifier, and for its exact repeats.

    Words are compared without case and punctuation.  Texts of fewer than five words are alike only
    if they have the same words, and all texts without words, null ones too, are alike.  Null
    identifiers count as larger than others.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    with stored_for_now(texts.mapInArrow(_sets, SETS), "shingle-sets") as sets:
        rows = stored(sets.select("doc_id", "version", "set_id"), "set-members")
        distinct = sets.dropDuplicates(["set_id"]).where(F.size("shingles") > 0)
        links = stored(similar_sets(distinct), "similar-sets")
        ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
        # Texts that differ only in what does not count have one set.
        texts = stored(rows.groupBy("set_id").agg(F.count_distinct("version").alias("texts")), "set-texts")
        labels = min_label_components(ends, links).join(texts, F.col("node") == F.col("set_id")).drop("set_id")
        labels = stored(labels, "similarity-classes")
        counted = stored(link_counts(labels, distinct), "link-counts")
    known = labels.select("node", "label").join(counted, "node")
    several = texts.where("texts > 1")
    members = rows.join(known, F.col("set_id") == F.col("node"), "left").join(several, "set_id", "left")
    members = members.select("doc_id", "version", F.coalesce("label", "set_id").alias("label"),
                             (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("texts") - 1, F.lit(0))).alias("links"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    classes = members.groupBy("label").agg(F.min(order).alias("first"), F.count("*").alias("class_size"))
    return members.join(classes, "label").select(
        "doc_id", "version", F.col("first.doc_id").alias("class_id"), "class_size", "links",
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("version") == F.col("first.version"))).alias("kept"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with one of each class of near-duplicates, with their columns."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("version").alias("kept_version"))
    version = F.xxhash64(text_of())
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), version.alias("own_version"))
    rows = rows.join(kept.distinct(), F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_version") == F.col("kept_version")),
                     "left_semi")
    return rows.dropDuplicates(["own_id", "own_version"]).select("row.*")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus, and its number of links."""
    return near_duplicates(read_corpus(spark, root))
