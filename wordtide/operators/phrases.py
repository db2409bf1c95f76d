"""Phrases that recur across posts, mined level by level.

A phrase can be in many posts only if the phrases inside it are.  So each level starts from the places of
the frequent phrases of the level before: where two of them overlap but for their outer words, the longer
phrase is a candidate.  Rare words, which are most of a vocabulary, drop out on the first level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.operators.words import explode_words_with_position
from wordtide.session import stored


def _frequent(places: DataFrame, min_posts: int) -> DataFrame:
    """Phrases in at least ``min_posts`` posts: ``phrase``, ``n`` (occurrences), ``posts``."""
    per_post = places.groupBy("phrase", "post_id").agg(F.count(F.lit(1)).alias("k"))
    counts = per_post.groupBy("phrase").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("posts"))
    return counts.where(F.col("posts") >= min_posts)


def _longer(places: DataFrame) -> DataFrame:
    """Places where a phrase goes on with the last word of the phrase that begins one word later."""
    order = Window.partitionBy("post_id").orderBy("position")
    following = F.lead(F.struct("position", "phrase")).over(order)
    pairs = places.withColumn("next", following).where(F.col("next.position") == F.col("position") + 1)
    last = F.substring_index("next.phrase", " ", -1)
    return pairs.select("post_id", "position", F.concat_ws(" ", "phrase", last).alias("phrase"))


def frequent_phrases(posts: DataFrame, min_posts: int = 20, longest: int = 5) -> DataFrame:
    """Phrases of 2 to ``longest`` words found in at least ``min_posts`` posts.

    ``posts`` has one row per post (``id``, ``text``).  Words are compared exactly, whatever separates them in the text.
    Output: ``phrase`` (words joined by spaces), ``length``, ``n`` occurrences, overlaps included, and ``posts``.
    """
    places = explode_words_with_position(posts).withColumnRenamed("word", "phrase")
    levels = []
    for length in range(1, longest + 1):
        places = stored(places, "phrase-places")
        found = stored(_frequent(places, min_posts), "frequent-phrases")
        if length > 1:
            levels.append(found.select("phrase", F.lit(length).alias("length"), "n", "posts"))
        places = _longer(places.join(found.select("phrase"), "phrase"))
    return reduce(DataFrame.unionByName, levels)
