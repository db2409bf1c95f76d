"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by sorting suffixes.  Every word of a text begins a suffix, and of each only the
first few words matter.  Suffixes are routed over the cluster by their leading words, into ranges of
near equal size, so a very common word or pair is spread over many ranges.  Each range is sorted by
multikey quicksort: it is split by one word into smaller, equal and greater suffixes, the equal ones go on
with the next word, and their number is the count of the phrase.  Parts that are too small to hold a
frequent phrase are left unsorted.  Phrases that go on in the next range are counted in both.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus
from wordtide.session import stored

LONGEST = 4
LEAST = 30
# A phrase is left out if a longer one around it has this share of its occurrences, in percent.
COVERED = 80
FIRST = 2000
# Marks after which no phrase goes on, line breaks included.
BREAKS = r"[.,;:!?\x0A-\x0D]+"
STOP = "."
# Bytes of text taken at once.
TAKEN = 8 << 20
# Frequent words are told by a filter of so many bits; words that it lets through by mistake cost time only.
FILTER_BITS = 1 << 22
# A suffix is routed by hashes of its words, the first one the finest.
ROUTE_BITS = (24, 16, 12, 8)
# Documents from which the borders of the ranges are drawn, and suffixes in a range.
DRAWN = 4000
RANGE = 1_000_000
# Words that one row of routed suffixes can number.
MOST_WORDS = 1 << 15


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """The words of each language in a batch: the language, its distinct words, and their numbers in text order.

    The number -1 ends a piece of text.
    """
    for lang in batch.column("lang").unique().to_pylist():
        texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
        turns = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // TAKEN
        for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(turns)) + 1):
            text = pc.ascii_lower(texts.slice(part[0], len(part)))
            text = pc.replace_substring_regex(text, BREAKS, f" {STOP} ")
            text = pc.binary_join_element_wise(text, STOP, " ")
            words = pc.ascii_split_whitespace(text).flatten()
            words = words.filter(pc.not_equal(words, "")).dictionary_encode()
            number, stop = words.indices.to_numpy(), pc.index(words.dictionary, STOP).as_py()
            yield lang, words.dictionary, np.where(number == stop, -1, number)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word."""
    for batch in batches:
        for lang, words, number in _words(batch) if batch.num_rows else ():
            n = np.bincount(number[number >= 0], minlength=len(words))
            found = np.flatnonzero(n)
            yield pa.record_batch({"lang": pa.array([lang] * len(found), pa.string()), "word": words.take(pa.array(found)),
                                   "n": pa.array(n[found])})


def _hashes(lang: str, words: pa.Array) -> np.ndarray:
    """The checksum of every word with its language, as ``_frequent_bits`` takes it."""
    start = zlib.crc32(f"{lang} ".encode())
    return np.fromiter((zlib.crc32(w.encode(), start) for w in words.to_pylist()), np.int64, len(words))


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    """A filter that lets all frequent words through; at most ``FILTER_BITS`` numbers reach the driver."""
    places = frequent.select((F.crc32(F.concat_ws(" ", "lang", "word")) % FILTER_BITS).cast("int").alias("place")).distinct()
    bits = np.zeros(FILTER_BITS, bool)
    bits[places.toPandas()["place"].to_numpy()] = True
    return np.packbits(bits)


def _routing_keys(suffixes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The key by which suffixes are dealt into ranges: those with the same first words are neighbours."""
    # The multiplier spreads checksums over the upper bits, which are the ones kept.
    mixed = (hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(1)
    key = np.zeros(len(suffixes), np.int64)
    for k, width in enumerate(ROUTE_BITS):
        top = np.r_[(mixed >> np.uint64(63 - width)).astype(np.int64), 0]
        key = key << width | top[suffixes[:, k]]
    return key


def _suffixes(batch: pa.RecordBatch, bits: np.ndarray) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct suffixes of two or more frequent words, in routing order.

    Gives the language, its words, their numbers in ``LONGEST`` columns, how often each suffix occurs, and its key.
    """
    passing = np.unpackbits(bits).view(bool)
    for lang, words, number in _words(batch) if batch.num_rows else ():
        hashes = _hashes(lang, words)
        number = np.where(passing[hashes % FILTER_BITS][number] & (number >= 0), number, -1)
        padded = np.r_[number, np.full(LONGEST, -1, number.dtype)]
        columns = [number]
        for k in range(1, LONGEST):
            columns.append(np.where(columns[-1] < 0, -1, padded[k : k + len(number)]))
        begun = columns[1] >= 0
        table = pa.table({str(k): c[begun] for k, c in enumerate(columns)})
        table = table.group_by(table.column_names, use_threads=False).aggregate([([], "count_all")])
        suffixes = np.stack([table[str(k)].to_numpy() for k in range(LONGEST)], 1)
        key = _routing_keys(suffixes, hashes)
        order = np.argsort(key, kind="stable")
        yield lang, words, suffixes[order], table["count_all"].to_numpy()[order], key[order]


def _keys(bits: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, key in _suffixes(batch, bits):
                yield pa.record_batch({"key": pa.array(key)})
    return run


def _numbered(part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Number the words of some suffixes anew, by halves where they are more than a small number can tell."""
    used, local = np.unique(part, return_inverse=True)
    if len(used) > MOST_WORDS and len(part) > 1:
        for half in np.array_split(part, 2):
            yield from _numbered(half)
    else:
        yield used[used >= 0], (local.reshape(part.shape) - int(used[0] < 0)).astype(np.int16)


def _routed(bits: np.ndarray, borders: np.ndarray):
    """Deal the suffixes of every stretch of text into ranges; one row holds those of one range, with their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, suffixes, n, key in _suffixes(batch, bits):
                cuts = np.searchsorted(key, borders)
                for route, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(key)])):
                    for used, local in _numbered(suffixes[start:end]) if end > start else ():
                        columns = {f"word{k}": pa.array([local[:, k]], pa.list_(pa.int16())) for k in range(LONGEST)}
                        yield pa.record_batch({
                            "lang": pa.array([lang]), "route": pa.array([route], pa.int32()),
                            "words": pa.array([" ".join(words.take(pa.array(used)).to_pylist())]),
                            **columns, "n": pa.array([n[start : start + len(local)]], pa.list_(pa.int32()))})
                        start += len(local)
    return run


def sort_counts(suffixes: np.ndarray, n: np.ndarray, least: int, partial: np.ndarray) -> list[tuple[int, int, int]]:
    """Count phrases by multikey quicksort of pointers to ``suffixes``, a matrix of word numbers ended by -1.

    ``n`` is how often each suffix occurs.  Returns (pointer to a suffix, words of it, count) for every phrase that
    occurs ``least`` times, and for all phrases whose column of ``partial`` is set.
    """
    found = []
    def holds_some(pointers: np.ndarray, depth: int) -> bool:
        """Whether a part may hold something to report."""
        return bool(n[pointers].sum() >= least or partial[pointers, depth].any())

    parts = [(np.arange(len(n)), 0)]
    while parts:
        pointers, depth = parts.pop()
        if depth == suffixes.shape[1] or not holds_some(pointers, depth):
            continue
        word = suffixes[pointers, depth]
        pivot = word[len(word) // 2]
        equal = pointers[word == pivot]
        if len(equal) < len(pointers):
            parts += [(pointers[word < pivot], depth), (pointers[word > pivot], depth)]
        if pivot >= 0 and holds_some(equal, depth):
            found.append((int(equal[0]), depth + 1, int(n[equal].sum())))
            parts.append((equal, depth + 1))
    return found


def _sorted(borders: np.ndarray, least: int):
    """Count the phrases of each range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in (batch.slice(i, 1) for i in range(batch.num_rows)))
        for (lang, route), unit in groupby(rows, lambda r: (r.column("lang")[0].as_py(), r.column("route")[0].as_py())):
            table = pa.Table.from_batches(list(unit))
            own = pc.split_pattern(table["words"].combine_chunks(), " ")
            words = own.flatten().dictionary_encode()
            number = words.indices.to_numpy()
            # Where the words of each row begin, repeated for its suffixes.
            first = np.cumsum(own.value_lengths().to_numpy())
            first = np.repeat(np.r_[0, first[:-1]], pc.list_value_length(table["n"]).to_numpy())
            n, *columns = (np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])
                           for name in ("n", *[f"word{k}" for k in range(LONGEST)]))
            suffixes = np.stack([np.where(c < 0, -1, number[c + first]) for c in columns], 1)
            key = _routing_keys(suffixes, _hashes(lang, words.dictionary))
            low = borders[route - 1] if route else 0
            high = borders[route] if route < len(borders) else 1 << sum(ROUTE_BITS)
            rest = sum(ROUTE_BITS) - np.cumsum(ROUTE_BITS)
            partial = np.stack([((key >> r << r) < low) | ((key >> r << r) + (1 << r) > high) for r in rest.tolist()], 1)
            found = [f for f in sort_counts(suffixes, n, least, partial) if f[1] > 1]
            spelled = words.dictionary.to_pylist()
            yield pa.record_batch({
                "lang": pa.array([lang] * len(found), pa.string()),
                "phrase": pa.array([" ".join(spelled[w] for w in suffixes[at, :size]) for at, size, _ in found], pa.string()),
                "words": pa.array([size for _, size, _ in found], pa.int32()),
                "n": pa.array([count for *_, count in found], pa.int64())})
    return run


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases and the size of each language.

    Takes ``lang`` and ``text``.  The first result has ``lang``, ``phrase`` of 1 to ``LONGEST`` words, ``words`` and ``n``, its
    occurrences, for phrases that occur ``least`` times; the second has ``lang`` and ``n``, its words.  A null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(texts.mapInArrow(_counted, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "corpus-words")
    bits = _frequent_bits(counts.where(F.col("n") >= least))
    total = texts.count()
    share = min(1.0, DRAWN / max(1, total))
    drawn = stored(texts.sample(share, 0).mapInArrow(_keys(bits), "key long"), "suffix-keys")
    ranges = max(1, round(drawn.count() / share / RANGE))
    quantiles = [k / ranges for k in range(1, ranges)]
    at = drawn.agg(F.percentile_approx("key", quantiles)).first()[0] if quantiles else None
    borders = np.unique(np.array(at or [], np.int64))
    columns = ", ".join(f"word{k} array<short>" for k in range(LONGEST))
    routed = texts.mapInArrow(_routed(bits, borders), f"lang string, route int, words string, {columns}, n array<int>")
    parts = max(ranges, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = routed.repartition(parts, "lang", "route").sortWithinPartitions("lang", "route")
    found = ranged.mapInArrow(_sorted(borders, least), "lang string, phrase string, words int, n long")
    phrases = found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    words = counts.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("words"), "n")
    return phrases.unionByName(words).where(F.col("n") >= least), counts.groupBy("lang").agg(F.sum("n").alias("n"))


def _exact(count: str) -> Column:
    """A count in decimal arithmetic, where products may pass 64 bits."""
    return F.col(count).cast("decimal(20,0)")


def _parts(phrases: DataFrame) -> DataFrame:
    """Every shorter phrase of two or more words within each phrase, as ``part``."""
    inside = F.expr("flatten(transform(sequence(2, words - 1), size -> "
                    "transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))")
    return phrases.where("words > 2").select("lang", "n", F.explode(F.array_distinct(inside)).alias("part"))


def collocations(docs: DataFrame, least: int = LEAST, first: int = FIRST) -> DataFrame:
    """The ``first`` collocations of each language.

    Takes ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are ignored.  Words lose the case of A to Z only, and
    phrases do not cross punctuation or line breaks.  A phrase of 2 to 4 words scores by the weakest place to cut it: 2,000,000
    times its occurrences over those of both parts together.  Phrases that mostly occur within one longer phrase are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the parts), ``n`` (words
    of the language) and ``score``.  An empty table gives no rows.
    """
    phrases, sizes = phrase_counts(docs, least)
    phrases = stored(phrases, "frequent-phrases")
    cut = phrases.where("words > 1").select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("*", F.expr("substring_index(phrase, ' ', k)").alias("head"))
    cut = cut.withColumn("tail", F.expr("substring(phrase, length(head) + 2)"))
    heads = phrases.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = phrases.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    around = _parts(phrases).groupBy("lang", F.col("part").alias("phrase")).agg(F.max("n").alias("longer"))
    covered = F.coalesce(_exact("longer") * 100 >= _exact("a") * COVERED, F.lit(False))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language of the corpus."""
    return collocations(read_corpus(spark, root))
