"""Spelling variants: words of a corpus that differ by one character, grouped around the commonest form.

Two words are one edit apart exactly if their common beginning and common end together reach the
length of the longer one less one.  Both are read off dense matrices of code points, one tile of
words against another at a time.

Not all tiles are compared.  A single edit leaves one half of a word as it is, so words meet only
where they share their first or their last half.  Halves that very many words share are cut into blocks,
and every pair of blocks is a unit of work of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus, text_of
from wordtide.session import stored

# Latin letters up to U+00FF; the range also holds the signs for times and divided by.
LETTERS = "[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST = 5
RAREST = 3
# A form must be so many times as common as its variant.
TIMES = 2
# One word in so many loses a character, as a typing error would take it.
DAMAGED = 97
# Words that share a half and are compared by one task; more are cut into blocks of this size.
TOGETHER = 2048
# Words along the side of a tile, and the most code points compared at once.
TILE = 128
COMPARED = 1 << 22

NEAR = "word string, n_near long, form_n long, form string"


def corpus_words(docs: DataFrame, damaged: int | None = DAMAGED) -> DataFrame:
    """How often each word occurs: ``word``, ``n``.

    Takes ``doc_id`` and ``text``.  Words are runs of Latin letters; only A to Z lose their case.  With
    ``damaged``, about one occurrence in so many loses a character, which depends on the word and the document:
    the corpus then has errors whose right forms are known.  Words below the least length or count are left out.
    """
    runs = F.regexp_extract_all(F.translate(text_of(), UPPER, LOWER), F.lit(LETTERS), 0)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(runs).alias("word"))
    rows = rows.where(F.length("word") >= SHORTEST)
    if damaged:
        draw = F.crc32(F.concat("doc", F.lit(":"), "word"))
        at = (F.col("draw") % F.length("word")).cast("int")
        rest = F.concat(F.col("word").substr(F.lit(1), at), F.col("word").substr(at + 2, F.length("word")))
        rows = rows.withColumn("draw", draw).select(F.when(F.col("draw") % damaged == 0, rest).otherwise(F.col("word")).alias("word"))
        rows = rows.where(F.length("word") >= SHORTEST)
    return rows.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= RAREST)


def _units(words: DataFrame) -> DataFrame:
    """Every word once for each group in which a neighbour may be: the units of comparison.

    A pair is known by the length of its shorter word, ``short``, and by the half that both share, so
    each word is there as the shorter and as the longer one, with its first and with its last half.
    """
    shared = (
        words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short"))
        .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end"))
        .withColumn("half", F.expr("if(at_end, right(word, short - short div 2), left(word, short div 2))"))
    )
    key = ["short", "at_end", "half"]
    large = shared.groupBy(key).agg(F.count("*").alias("size")).where(F.col("size") > TOGETHER)
    blocks = F.coalesce(F.ceil(F.col("size") / TOGETHER), F.lit(1)).cast("int")
    dealt = shared.join(large, key, "left").withColumn("blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = F.concat_ws("/", "short", "at_end", F.least("block", "other"), F.greatest("block", "other"), "half")
    # Where two blocks meet, words of one block are not compared: that is the work of the block's own unit.
    apart = F.when(F.col("block") != F.col("other"), F.col("block").cast("int") + 1).otherwise(0)
    return dealt.select("word", "n", "short", "at_end", unit.alias("unit"), apart.alias("side"))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every row of ``a`` with every row of ``b``."""
    width = min(a.shape[1], b.shape[1])
    differ = a[:, None, :width] != b[None, :, :width]
    return np.where(differ.any(2), differ.argmax(2), width)


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def _neighbours(rows: pa.Table) -> pa.RecordBatch:
    """Neighbours of every word within whole units: their number and the commonest of them."""
    words = rows["word"].to_pylist()
    unit = rows["unit"].combine_chunks().dictionary_encode().indices.to_numpy()
    n, short, at_end, side = (rows[c].to_numpy() for c in ("n", "short", "at_end", "side"))
    size = np.array([len(w) for w in words])
    tiles, start = [], 0
    while start < len(words):
        longest = int(size[start : start + TILE].max())
        end = min(len(words), start + max(1, min(TILE, math.isqrt(COMPARED // longest))))
        tiles.append((slice(start, end), _matrix(words[start:end]), _matrix([w[::-1] for w in words[start:end]])))
        start = end
    found = [np.zeros((0, 2), np.int64)]
    for k, (a, first_a, last_a) in enumerate(tiles):
        for b, first_b, last_b in tiles[k:]:
            if unit[b.start] > unit[a.stop - 1]:
                break
            beginning, ending = _common(first_a, first_b), _common(last_a, last_b)
            x, y = size[a][:, None], size[b]
            near = (unit[a][:, None] == unit[b]) & (beginning + ending >= np.maximum(x, y) - 1)
            near &= np.minimum(x, y) == short[b]
            near &= (side[b] == 0) | (side[a][:, None] != side[b])
            # Words that share both halves have met under the first.
            near &= ~at_end[b] | (beginning < short[b] // 2)
            pairs = np.argwhere(near) + (a.start, b.start)
            found.append(pairs[pairs[:, 0] < pairs[:, 1]])
    pairs = np.concatenate(found)
    word, other = np.r_[pairs, pairs[:, ::-1]].T
    order = np.argsort(np.array(words), kind="stable")
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    best = np.lexsort((rank[other], -n[other], word))
    word, other = word[best], other[best]
    own, at, count = np.unique(word, return_index=True, return_counts=True)
    form = other[at]
    return pa.record_batch({"word": pa.array([words[i] for i in own], pa.string()), "n_near": pa.array(count, pa.int64()),
                            "form_n": pa.array(n[form], pa.int64()), "form": pa.array([words[i] for i in form], pa.string())})


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare unit by unit; the last unit of a batch waits for its other rows."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*waiting, batch])
        last = pc.index(rows["unit"], rows["unit"][-1]).as_py()
        if last:
            yield _neighbours(rows.slice(0, last))
        waiting = rows.slice(last).to_batches()
    if waiting:
        yield _neighbours(pa.Table.from_batches(waiting))


def near_words(words: DataFrame) -> DataFrame:
    """The words one edit away from each word: ``word``, ``n_near``, and ``form`` with ``form_n``, the commonest of them.

    Takes distinct words with their count ``n``.  An edit is one character inserted, deleted or replaced.  Of equally
    common neighbours the first in code-point order is named.  Words without neighbours are left out.
    """
    units = _units(words)
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = units.repartition(parts, "unit").sortWithinPartitions("short", "unit", "word")
    found = dealt.mapInArrow(_compared, NEAR).groupBy("word")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("form_n"), "best.form")


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``form`` from every word to its end, at most ``steps`` long, doubling the stride each round."""
    links = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    for _ in range(math.ceil(math.log2(max(1, steps)))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "variant-roots")
    return links


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Group words around their commonest spelling.

    Takes distinct, non-null words with their count ``n``.  Returns for each: ``word``, ``form`` (its commonest
    neighbour, if that is at least ``times``, 2 or more, as common, else null), ``root`` (where forms lead to in the
    end; the word itself without a form), ``n``, ``n_near`` and ``form_n``.  An empty table gives no rows.
    """
    words = stored(words.select("word", "n"), "corpus-words")
    near = near_words(words)
    is_form = F.col("form_n") >= F.col("n") * times
    rows = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "spelling-forms")
    # Counts grow by ``times`` with every step, so the largest bounds the number of steps.
    most, least = rows.agg(F.max("n"), F.min("n")).first()
    steps = math.floor(math.log((most or 1) / (least or 1), times)) + 1
    roots = _roots(rows.where("form is not null"), steps)
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """The spelling variants among the words of the corpus."""
    return spelling_variants(corpus_words(read_corpus(spark, root)))
