"""Pairs: words that occur together, and posts whose word sets nearly coincide.

Both are exact (no sampling, no cap on partners), and both avoid letting one large
post or one large group of copies land in a single task.

Co-occurrence counts pairs of words per post.  A pair can reach ``min_posts`` only
if both words do, so posts are first cut down to their frequent words (the
Apriori principle).  A long post's sorted frequent words are then cut into chunks
of bounded size, and pairs are generated per pair of chunks, so a very long post is
spread over many tasks.  Words are numbered, so a pair is one integer, and the pairs of
many posts are added up before the shuffle.

Near-duplicates use prefix filtering: with words ordered from rarest to most
common, two sets with Jaccard similarity >= t share a word after leaving out at most
``|x| - ceil(t*|x|)`` words of each.  Where many sets hold that word, the next shared
word is added, and so on: sets are compared if they agree in a run of words that few
sets have, whatever the number of posts.  Identical sets are merged first, so a large
group of copies costs one candidate, not a quadratic number; candidates are verified
with the exact Jaccard similarity.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import words
from wordtide.operators.graph import min_label_components
from wordtide.operators.selection import with_rank
from wordtide.session import stored

# Largest number of a post's frequent words paired within one task.
PAIR_CHUNK = 256
# Pairs that a task collects before it adds them up.
PAIRS_AT_ONCE = 8_000_000

# A run of shared words is long enough when no more sets than this are expected to have it.
SHARED_NAME = 20
# Words whose frequency is looked up; any others count as no rarer than the last of these.
MOST_COMMON = 50_000
# Most words in a run, by the size of the smaller set: long sets have many runs, but also more rare words.
RUNS = ((40, 4), (400, 2), (math.inf, 1))

# Keeps rounding in t*|x| from leaving out too few words (one more is still exact).
SLACK = 1e-9


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of word numbers, the smaller in the upper half of ``pair``, and how many posts of many at a time have them.

    Words of ``ws1`` are paired with those of ``ws2``, or with each other where that is null.
    """
    found: list[np.ndarray] = []
    held = 0

    def summed() -> pa.RecordBatch:
        pairs, posts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        return pa.record_batch({"pair": pa.array(pairs), "posts": pa.array(posts.astype(np.int64))})

    for batch in batches:
        for first, second in zip(batch.column("ws1"), batch.column("ws2")):
            one = first.values.to_numpy()
            if second.is_valid:
                pairs = ((one[:, None] << 32) | second.values.to_numpy()[None, :]).ravel()
            else:
                i, j = _triangle(len(one))
                pairs = (one[i] << 32) | one[j]
            found.append(pairs)
            held += len(pairs)
            if held >= PAIRS_AT_ONCE:
                yield summed()
                found, held = [], 0
    yield summed()


@functools.lru_cache(PAIR_CHUNK)
def _triangle(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def cooccurring_pairs(posts: DataFrame, min_posts: int = 50, chunk: int = PAIR_CHUNK) -> DataFrame:
    """Unordered pairs of distinct exact words found together in at least ``min_posts`` posts.

    ``posts`` has one row per post (``text``).  Output: word_a < word_b (code point order), posts.
    """
    # The words are read twice (document frequencies, then the pairs): write them once.
    sets = stored(posts.select(F.monotonically_increasing_id().alias("post"), F.array_distinct(words("text")).alias("ws")), "post-words")
    post_words = sets.select("post", F.explode("ws").alias("word"))
    frequent = post_words.groupBy("word").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_posts)
    numbered = stored(with_rank(frequent, [F.col("df").desc(), F.col("word").asc()], "number").select("word", "number"), "frequent-words")
    # A post's frequent words by number; the array is never larger than the post's own text.
    per_post = (post_words.join(numbered, "word").groupBy("post")
                .agg(F.array_sort(F.collect_list("number")).alias("ws")).where(F.size("ws") >= 2))
    per_post = stored(per_post.withColumn("chunks", F.ceil(F.size("ws") / F.lit(chunk)).cast("int")), "post-word-numbers")
    # A post of up to ``chunk`` frequent words is paired where it sits.
    none = F.lit(None).cast("array<bigint>")
    single = per_post.where(F.col("chunks") == 1).select(F.col("ws").alias("ws1"), none.alias("ws2"))
    # A longer post is cut into chunks; each pair of chunks (c1 <= c2) becomes a unit,
    # and the units are dealt over the cluster before their pairs are generated.
    long_posts = per_post.where(F.col("chunks") > 1)
    units = long_posts.select("post", "ws", "chunks", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("c1"))
    units = units.select("post", "ws", "c1", F.explode(F.sequence(F.col("c1"), F.col("chunks") - 1)).alias("c2"))
    units = units.select(
        "post", "c1", "c2",
        F.slice("ws", F.col("c1") * chunk + 1, chunk).alias("ws1"),
        F.when(F.col("c1") < F.col("c2"), F.slice("ws", F.col("c2") * chunk + 1, chunk)).alias("ws2")).repartition("post", "c1", "c2")
    sums = single.unionByName(units.select("ws1", "ws2")).mapInArrow(_pair_sums, "pair long, posts long")
    counts = sums.groupBy("pair").agg(F.sum("posts").alias("posts")).where(F.col("posts") >= min_posts)
    one = numbered.select(F.col("number").alias("n1"), F.col("word").alias("w1"))
    two = numbered.select(F.col("number").alias("n2"), F.col("word").alias("w2"))
    named = (counts.select(F.shiftright("pair", 32).alias("n1"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("n2"), "posts")
             .join(one, "n1").join(two, "n2"))
    return named.select(F.least("w1", "w2").alias("word_a"), F.greatest("w1", "w2").alias("word_b"), "posts")


def lower_word_sets(posts: DataFrame, min_words: int) -> DataFrame:
    """Per post: ``id``, ``ws`` = its distinct lower-cased words (sorted), ``s`` = their number."""
    ws = F.array_sort(F.array_distinct(F.transform(words("text"), lambda w: F.lower(w))))
    sets = posts.select("id", ws.alias("ws")).withColumn("s", F.size("ws"))
    return sets.where(F.col("s") >= min_words)


def keyed_word_sets(posts: DataFrame, min_words: int) -> DataFrame:
    """:func:`lower_word_sets` with ``key``, which equal sets have in common; written once, as several steps read it."""
    key = F.unhex(F.substring(F.sha2(F.array_join("ws", "\u0001"), 256), 1, 32))
    return stored(lower_word_sets(posts, min_words).withColumn("key", key), "word-sets")


def _set_names(common: dict[int, int], rare: int, sets: int, threshold: float, deepest: int):
    """Name every set by its rarest words, so that similar sets have a name in common.

    ``common`` says how many of the ``sets`` hold each common word, by its hash; other words are in ``rare`` sets at
    most.  Any two similar sets share at least ``deepest`` words.
    """
    def names(words: list[int], skips: int, most: int, name: int) -> Iterator[tuple[int, int]]:
        held = [common.get(w, rare) for w in words]
        # Runs to be made longer: name, words taken, words left out, and how many sets may share the name.
        runs = [(name, 0, 0, 0.0)]
        while runs:
            name, taken, skipped, sharing = runs.pop()
            for left_out in range(skipped, skips + 1):
                at = taken + left_out
                longer = (name * 0x9E3779B97F4A7C15 + words[at] + 1) & 0xFFFFFFFFFFFFFFFF
                # Common words often go together, so a further word divides by less than its own share.
                now = sharing * (held[at] / sets) ** 0.5 if taken else held[at]
                if now <= SHARED_NAME or taken + 1 == most:
                    yield longer, left_out
                else:
                    runs.append((longer, taken + 1, left_out, now))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, left_out = [], [], []
            for i, codes in enumerate(batch.column("codes").to_pylist()):
                words = sorted(codes, key=lambda w: (common.get(w, 0), w))
                skips = len(words) - math.ceil(len(words) * threshold - SLACK)
                above = 0
                for largest, depth in RUNS:
                    # The smaller set of a pair decides, so sets near a limit take part on both sides of it.
                    if len(words) > above and len(words) * threshold <= largest + SLACK:
                        for name, k in names(words, skips, min(depth, deepest), depth):
                            rows.append(i)
                            found.append(name)
                            left_out.append(k)
                    above = largest
            at = pa.array(rows, pa.int64())
            yield pa.record_batch({"name": pa.array(np.array(found, np.uint64).view(np.int64)), "k": batch.column("key").take(at),
                                   "s": batch.column("s").take(at), "out": pa.array(left_out, pa.int32())})
    return run


def candidate_sets(sets: DataFrame, threshold: float, min_words: int) -> DataFrame:
    """Pairs of sets that may be similar, ``ka`` < ``kb``: all that are, and few others.

    ``sets`` holds different sets of at least ``min_words`` words: ``key``, ``ws`` and ``s``.
    """
    coded = sets.select("key", "s", F.transform("ws", lambda w: F.xxhash64(w)).alias("codes"))
    held = coded.select(F.explode("codes").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("df"))
    top = held.where(F.col("df") > SHARED_NAME).orderBy(F.col("df").desc(), "w").limit(MOST_COMMON).toArrow()
    common = dict(zip(top.column("w").to_pylist(), top.column("df").to_pylist()))
    rare = min(common.values()) if len(common) == MOST_COMMON else SHARED_NAME
    deepest = max(1, math.ceil(min_words * threshold - SLACK))
    named = coded.mapInArrow(_set_names(common, rare, max(1, sets.count()), threshold, deepest),
                             "name long, k binary, s int, out int")
    a, b = (named.select("name", *[F.col(c).alias(c + side) for c in ("k", "s", "out")]) for side in "ab")
    # Words left out before the shared ones end are in one set only, and so is what one has more of after them.
    apart = F.col("outa") + F.col("outb") + F.abs((F.col("sa") - F.col("outa")) - (F.col("sb") - F.col("outb")))
    near = apart <= (F.col("sa") + F.col("sb")) * ((1 - threshold) / (1 + threshold)) + SLACK
    return a.join(b, "name").where((F.col("ka") < F.col("kb")) & near).select("ka", "kb").distinct()


def similar_sets(sets: DataFrame, threshold: float, min_words: int) -> DataFrame:
    """Pairs of different word sets with Jaccard similarity >= ``threshold``: ``ka`` < ``kb`` (their keys) and ``jaccard``."""
    distinct_sets = stored(sets.select("key", "ws", "s").dropDuplicates(["key"]), "different-word-sets")
    wa = distinct_sets.select(F.col("key").alias("ka"), F.col("ws").alias("wsa"))
    wb = distinct_sets.select(F.col("key").alias("kb"), F.col("ws").alias("wsb"))
    shared = F.size(F.array_intersect("wsa", "wsb"))
    jac = shared / (F.size("wsa") + F.size("wsb") - shared)
    cand = candidate_sets(distinct_sets, threshold, min_words)
    return cand.join(wa, "ka").join(wb, "kb").select("ka", "kb", jac.alias("jaccard")).where(F.col("jaccard") >= threshold)


def similar_posts(posts: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """Pairs of posts whose lower-cased word sets have Jaccard similarity >= ``threshold``.

    Output: id_a < id_b (code point order), jaccard.
    """
    sets = keyed_word_sets(posts, min_words)
    members = sets.select("id", "key")
    close = similar_sets(sets, threshold, min_words)
    ma = members.select(F.col("id").alias("ia"), F.col("key").alias("ka"))
    mb = members.select(F.col("id").alias("ib"), F.col("key").alias("kb"))
    across = close.join(ma, "ka").join(mb, "kb").select("ia", "ib", "jaccard")
    same = (ma.join(mb, ma.ka == mb.kb).where(F.col("ia") < F.col("ib"))
            .select("ia", "ib", F.lit(1.0).alias("jaccard")))
    pairs = across.unionByName(same)
    return pairs.select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "jaccard")


def copy_families(posts: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """Posts grouped with their near copies, linked directly or through others.

    Posts are linked when their lower-cased word sets have Jaccard similarity >= ``threshold``; posts with fewer than
    ``min_words`` distinct words are left out.  Posts with one word set are one node of the graph, however many they
    are, so no pairs of them are made.  Output, for families of two or more: ``post_id``, ``family`` (its smallest post
    id) and ``size``.
    """
    sets = keyed_word_sets(posts, min_words)
    links = similar_sets(sets, threshold, min_words).select(F.col("ka").alias("src"), F.col("kb").alias("dst"))
    labels = min_label_components(sets.select(F.col("key").alias("node")), links)
    members = stored(sets.select("id", "key").join(labels, F.col("key") == F.col("node")).select("id", "label"), "family-members")
    families = members.groupBy("label").agg(F.min("id").alias("family"), F.count(F.lit(1)).alias("size"))
    return members.join(families.where("size > 1"), "label").select(F.col("id").alias("post_id"), "family", "size")
