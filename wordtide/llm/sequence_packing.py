"""Packing tokenized documents into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  Each piece goes to the open
sequence, or a new one, for which the squared numbers of open sequences per remaining gap add up
to the least.  That keeps gaps of all sizes at hand, so later pieces find one that they fill.

Pieces are dealt at random into groups of bounded size, and every group is packed by itself: the
decision needs only the lengths, and the few sequences that a group leaves unfilled do not grow
with the corpus.  The shortest pieces come last, longest first, and fill what the others left.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.llm.corpus import read_corpus
from wordtide.llm.word_tokens import WordTokens
from wordtide.session import stored

SEQUENCE = 4096
END_OF_TEXT = 1
# Pieces that one task packs, and the share of them that is kept to fill the gaps at the end.
GROUP = 20_000
FILLERS = 0.2
# Bytes of text encoded at once.
ENCODED = 8 << 20


def _pieces(tokenizer: str, most: int, end: int):
    """Cut every document's ids into pieces of at most ``most``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(tokenizer)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            turns = np.cumsum(sizes, dtype=np.int64) // ENCODED
            for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(turns)) + 1):
                if not len(part):
                    continue
                rows = batch.slice(part[0], len(part))
                ids, starts = words.encode(rows.column("text"))
                ids = np.insert(ids, starts[1:], end).astype("<u4")
                starts = starts + np.arange(len(starts))
                length = np.diff(starts)
                count = -(-length // most)
                owner = np.repeat(np.arange(len(part)), count)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                begin = piece * most
                size = np.minimum(length[owner] - begin, most)
                bounds = np.r_[starts[owner] + begin, starts[-1]].astype(np.int32) * 4
                data = [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(begin, pa.int64()), "length": pa.array(size, pa.int64()),
                    "ids": pa.Array.from_buffers(pa.binary(), len(owner), data)})
    return run


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE, end: int = END_OF_TEXT) -> DataFrame:
    """Documents as token ids, each closed by ``end`` and cut into pieces of ``most`` where it is longer.

    Takes ``doc_id`` and ``text`` and ignores other columns; ``tokenizer`` is a definition in JSON of a
    tokenizer that drops white space.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids``, little-endian unsigned 32-bit numbers.  A null or empty text is
    the closing id alone.  Rows that repeat an identifier are documents of their own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_pieces(tokenizer, most, end), "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """The sequences that still have a gap, and the choice among them."""

    def __init__(self, most: int):
        self.most = most
        self.made = 0
        self.with_gap: dict[int, list[int]] = defaultdict(list)
        # Open sequences by gap; full and unused ones (gaps 0 and ``most``) are not counted.
        self.count = np.zeros(most + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Choose a sequence for a piece; returns its number and the piece's place in it."""
        before, after = self.count[length:], self.count[: self.most + 1 - length]
        # What the sum of squares rises by: (a + 1)^2 - a^2 for the new gap, less b^2 - (b - 1)^2 for the old one.
        rise = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        rise[0] -= 1
        rise[-1] = 2 * after[-1] + 1 if length < self.most else 0
        gap = int(rise.argmin()) + length
        if gap == self.most:
            number = self.made
            self.made += 1
        else:
            number = self.with_gap[gap].pop()
            self.count[gap] -= 1
        if gap > length:
            self.with_gap[gap - length].append(number)
            self.count[gap - length] += 1
        return number, self.most - gap


def _packed(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sequences = TaskContext.get().partitionId(), OpenSequences(most)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            number, offset = np.array(placed, np.int64).reshape(-1, 2).T
            yield pa.record_batch({**dict(zip(batch.schema.names, batch.columns)),
                                   "sequence_id": pa.array((group << 32) + number), "offset": pa.array(offset)})
    return run


def pack(pieces: DataFrame, most: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Deal ``pieces`` into as few sequences of at most ``most`` tokens as possible.

    Takes ``doc_id``, ``piece`` and ``length`` (1 to ``most``) and adds ``sequence_id`` and ``offset``, the piece's
    place in its sequence; the pieces of a sequence follow one another without gaps.  Further
    columns are kept.  The rows are read twice, so store them before if they are costly to make.  Reruns over
    equal rows give the same sequences.  An empty table gives no rows.
    """
    n, short = pieces.agg(F.count("*"), F.percentile_approx("length", FILLERS)).first()
    filler = F.col("length") <= F.lit(short or 0)
    draw = F.xxhash64("doc_id", "piece")
    dealt = pieces.repartition(max(1, -(-n // group)), draw).sortWithinPartitions(
        filler, F.when(filler, -F.col("length")), draw, *[F.col(c) for c in ("doc_id", "piece", "length")])
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.mapInArrow(_packed(most), schema)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids.

    ``tokenizer`` is the path of the tokenizer's JSON file, by default ``word_bpe_49k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = token_pieces(read_corpus(spark, root), file.read())
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(checked, "token-pieces"))
