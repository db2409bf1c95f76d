"""Words: tokenizing posts and counting the word topic.

Counting is always ``COUNT(word)``: a null word forms the group ``(null, 0)`` and
adds nothing to totals.  All counts are hash aggregations with a partial stage on
the map side, which absorbs frequent words (one word may be a tenth of all records)
before the shuffle, so no salting is needed.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.functions.envelope import decode_utf8
from wordtide.functions.text import char_length, utc_day, word_count, words
from wordtide.session import materialize


def explode_words(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``post_id``, ``word``; a post without words gives none."""
    return posts.select(F.col(id_col).alias("post_id"), F.explode(words(text_col)).alias("word"))


def explode_words_with_position(posts: DataFrame, keep: tuple[str, ...] = (), id_col: str = "id",
                                text_col: str = "text") -> DataFrame:
    """Like :func:`explode_words`, with the 0-based ``position`` of each word in its text."""
    return posts.select(
        F.col(id_col).alias("post_id"), *keep, F.posexplode(words(text_col)).alias("position", "word")
    ).withColumn("position", F.col("position").cast("int"))


def topic_words(records: DataFrame) -> DataFrame:
    """Word records decoded: ``post_id`` (key), ``word`` (value) and the record metadata."""
    return records.select(
        decode_utf8("key").alias("post_id"),
        decode_utf8("value").alias("word"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def word_counts(word_rows: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of each exact word: ``word``, ``n``.  Unordered."""
    return word_rows.groupBy(F.col(word).alias("word")).agg(F.count(word).alias("n"))


def total_words(word_rows: DataFrame, word: str = "word") -> DataFrame:
    """One row, ``n``: all non-null word occurrences (0 over no rows)."""
    return word_rows.agg(F.count(word).alias("n"))


def distinct_words(word_rows: DataFrame, word: str = "word") -> DataFrame:
    """One row, ``n``: number of distinct non-null words, compared exactly."""
    return word_rows.where(F.col(word).isNotNull()).select(word).distinct().agg(F.count(F.lit(1)).alias("n"))


def fold_word(word: str | None) -> str | None:
    """Full lower-case mapping, then NFC: the form under which word variants add up."""
    if word is None:
        return None
    return unicodedata.normalize("NFC", word.lower())


@F.pandas_udf(T.StringType())
def _fold_udf(ws: pd.Series) -> pd.Series:
    return ws.map(fold_word)


def folded_word_counts(word_rows: DataFrame, word: str = "word") -> DataFrame:
    """Counts with case and Unicode form ignored: ``word`` (folded), ``n``, ``variants``.

    Exact words are counted first, so the folding (Unicode normalization has no
    Spark built-in, hence one vectorized UDF) runs once per distinct word rather
    than once per record.
    """
    exact = word_rows.where(F.col(word).isNotNull()).groupBy(F.col(word).alias("exact")).agg(F.count(F.lit(1)).alias("n"))
    folded = exact.withColumn("word", _fold_udf(F.col("exact")))
    return folded.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("variants"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: ``rank``, ``word``, ``n``; ties by word in code point order."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.where(F.col("word").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "n")


def top_words_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """Top ``k`` words per ``group`` with ``rank``.

    Spark plans ``row_number() <= k`` with a group limit before the shuffle, so each
    map task forwards at most ``k`` rows per group however large a group is.
    """
    w = Window.partitionBy(group).orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, F.col("rank").cast("int"), "word", "n")


def word_first_seen(word_rows: DataFrame) -> DataFrame:
    """Per word: ``first_seen``, ``last_seen`` (record timestamps as stored) and ``n``."""
    return word_rows.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.count(F.lit(1)).alias("n")
    )


def new_words_per_day(word_rows: DataFrame) -> DataFrame:
    """Vocabulary growth: ``day``, ``new_words`` first seen that day, running ``vocabulary``."""
    firsts = word_rows.where(F.col("word").isNotNull()).groupBy("word").agg(F.min("timestamp").alias("first"))
    per_day = firsts.groupBy(utc_day("first").alias("day")).agg(F.count(F.lit(1)).alias("new_words"))
    # One row per day reaches this running sum, so a single ordered window is cheap.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("vocabulary", F.sum("new_words").over(running))


def word_counts_between(word_rows: DataFrame, start, end) -> DataFrame:
    """Counts of words whose record time is in ``[start, end)``; the filter reaches the scan."""
    ts = F.col("timestamp")
    rows = word_rows.where(F.col("word").isNotNull() & (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))
    return rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def post_word_stats(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Per post: ``words``, ``distinct_words`` and ``chars`` (code points)."""
    ws = words(text_col)
    return posts.select(
        F.col(id_col).alias("post_id"),
        word_count(text_col).cast("bigint").alias("words"),
        F.coalesce(F.size(F.array_distinct(ws)), F.lit(0)).cast("bigint").alias("distinct_words"),
        char_length(text_col).cast("bigint").alias("chars"),
    )


def word_post_counts(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Per word over posts: ``n`` occurrences and ``posts`` containing it at least once.

    Each post is first reduced to (word, occurrences in it), so ``posts`` is a plain
    count of rows rather than a distinct count over the whole table.
    """
    per_post = explode_words(posts, id_col, text_col).groupBy("post_id", "word").agg(F.count(F.lit(1)).alias("k"))
    return per_post.groupBy("word").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"))


def tf_idf(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Term frequency times inverse document frequency for each post and distinct word.

    tf = occurrences / post's word occurrences; idf = ln(N / df).  A post's length
    is read off its own text before exploding, so no window or join per post is
    needed.  The document-frequency table (one row per word) is joined back on the
    word with a shuffle join; adaptive execution splits the partitions of very
    common words.
    """
    # The posts feed three uses (N, term counts, document frequencies); writing them
    # once to the shared checkpoint folder keeps their parse and shuffle to one pass.
    sized = materialize(posts.select(F.col(id_col).alias("post_id"), F.col(text_col).alias("text"),
                                     word_count(text_col).alias("len")))
    per_post = (sized.select("post_id", "len", F.explode(words("text")).alias("word"))
                .groupBy("post_id", "word", "len").agg(F.count(F.lit(1)).alias("k")))
    n_posts = sized.count()
    df = per_post.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("word", F.log(F.lit(float(max(n_posts, 1))) / F.col("df")).alias("idf"))
    out = per_post.join(idf, "word").withColumn("tf", F.col("k") / F.col("len"))
    return out.select("post_id", "word", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))
