"""Shards of equal bytes by histogram sort.

Documents have a sort key.  The keys that part the shards are found by counting: how many
bytes lie below each of many candidate keys, exactly and over all partitions, then again with
finer candidates around each shard's border until the count there is close enough.  Only then
are the documents exchanged, once, by the key.

The key begins with a hash of the text, so equal texts are neighbours and stay in one shard
unless a border has to cut a large group of them to keep the shards equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus, text_of, with_columns
from wordtide.session import stored, stored_for_now

KEY_BITS = 62
PROBES = 1024
# How far a border may lie from its place, as a part of a shard's bytes.
TOLERANCE = 0.002


def sort_key(text: Column, doc_id: Column) -> Column:
    """A key of 62 bits: 31 of the text, 21 of the identifier, 10 that tell repeated rows apart."""
    def bits(value: Column, n: int) -> Column:
        return F.shiftrightunsigned(value, 64 - n)
    key = F.shiftleft(bits(F.xxhash64(text), 31), 31)
    key = key.bitwiseOR(F.shiftleft(bits(F.xxhash64(doc_id), 21), 10))
    return key.bitwiseOR(bits(F.xxhash64(F.monotonically_increasing_id()), 10))


def splitters(keys: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The keys at which shards 1, 2, ... begin, for equal sums of ``size``.

    Each round counts the bytes between candidates in every open interval; what comes back to
    the driver is one row for each interval and candidate that has rows.  An interval closes when
    a candidate is within the tolerance, or when there is no key left between its ends; then the
    nearer end is taken.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    aims = [total * k / shards for k in range(1, shards)]
    near = tolerance * total / shards
    found: dict[int, int] = {}
    # For each border: the interval that holds it, and the bytes below that interval.
    held = {k: (0, 1 << KEY_BITS, 0) for k in range(shards - 1)}
    while held:
        intervals = sorted({(lo, hi) for lo, hi, _ in held.values()})
        steps = [max(1, (hi - lo) // PROBES) for lo, hi in intervals]
        bins = [F.when((F.col("key") >= lo) & (F.col("key") < hi),
                       F.struct(F.lit(i).alias("i"), F.expr(f"(key - {lo}L) div {step}L").alias("bin")))
                for i, ((lo, hi), step) in enumerate(zip(intervals, steps))]
        counted = (
            keys.select("size", F.coalesce(*bins).alias("b")).where("b is not null")
            .groupBy("b.i", "b.bin").agg(F.sum("size").alias("bytes")).collect()
        )
        histogram: dict[int, list[tuple[int, int]]] = {}
        for i, b, n in counted:
            histogram.setdefault(i, []).append((b, n))
        for k, (lo, hi, below) in list(held.items()):
            i = intervals.index((lo, hi))
            for b, n in sorted(histogram.get(i, [])):
                if below + n >= aims[k]:
                    break
                below += n
            else:
                found[k] = hi
                del held[k]
                continue
            start = lo + b * steps[i]
            end = min(start + steps[i], hi)
            left, right = aims[k] - below, below + n - aims[k]
            if min(left, right) <= near or end - start == 1:
                found[k] = start if left <= right else end
                del held[k]
            else:
                held[k] = (start, end, below)
    return [found[k] for k in sorted(found)]


def shard_documents(docs: DataFrame, shards: int, size: Column, key: Column,
                    tolerance: float = TOLERANCE) -> DataFrame:
    """Deal ``docs`` into ``shards`` shards of near equal sums of ``size``.

    Returns all columns of ``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, from
    0, without gaps); input columns of these names are replaced.  ``key`` is a value from 0 to
    2^62, best made by ``sort_key``.  Rows of one key cannot be parted.  An empty table gives none,
    and with fewer rows than shards some shards are empty.
    """
    rows = docs.select(F.struct("*").alias("row"), size.cast("long").alias("size"), key.alias("key"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with stored_for_now(rows, "shard-keys") as rows:
        borders = splitters(rows.select("key", "size"), shards, tolerance)
        shard = sum(((F.col("key") >= b).cast("int") for b in borders), F.lit(0))
        dealt = rows.repartitionByRange(ranges, "key").sortWithinPartitions("key")
        # The upper bits of this number are the partition, the lower 33 the place in it.
        dealt = stored(dealt.select("row", shard.alias("shard"), F.monotonically_increasing_id().alias("place")), "shards")
    part = F.shiftright("place", 33)
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition, and one more for each border inside a partition.
    starts = (
        dealt.groupBy("shard", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    placed = dealt.withColumn("part", part).join(F.broadcast(starts), ["shard", "part"])
    return with_columns(placed, "row", shard=F.col("shard"), slot=F.col("place") + F.col("shift"))


def text_bytes(column: str = "text") -> Column:
    """Bytes a text takes in a shard: its UTF-8 bytes and one separator."""
    return F.octet_length(text_of(column)).cast("long") + 1


def shard_text(docs: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``shard_documents`` for rows with ``doc_id`` and ``text``; null texts count as empty."""
    return shard_documents(docs, shards, text_bytes(), sort_key(text_of(), F.col("doc_id")), tolerance)


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with shards of near equal bytes."""
    docs = read_corpus(spark, root).select(
        "doc_id", text_bytes().alias("size"), F.crc32(text_of()).alias("text_crc32"),
        sort_key(text_of(), F.col("doc_id")).alias("key"))
    dealt = shard_documents(docs, shards, F.col("size"), F.col("key"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
