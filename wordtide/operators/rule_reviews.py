"""Reviewing the filter rules: what a change would do, which hashtags they miss, what their posts are about."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordtide.functions.text import hashtags, words
from wordtide.operators.post_stats import word_counts_by_tag
from wordtide.operators.selection import match_rules, tag_posts
from wordtide.operators.words import word_counts

CURRENT, PROPOSED, BOTH = "-", "+", "="


def rule_changes(posts: DataFrame, current: DataFrame, proposed: DataFrame) -> DataFrame:
    """What replacing the rules ``current`` by ``proposed`` does, per rule ``value`` of either.

    ``change`` is kept, added or removed, ``posts`` the matching posts, and ``switched`` those of them that no
    rule of the other set matches: what an added rule gains, or what is lost with a removed one.
    """
    sides = current.select("value", F.lit(CURRENT).alias("side")).union(proposed.select("value", F.lit(PROPOSED)))
    sides = sides.where(F.col("value").isNotNull()).groupBy("value").agg(
        F.when(F.min("side") != F.max("side"), BOTH).otherwise(F.min("side")).alias("side"))
    # Rules are tagged by side and value, so that one pass over the posts tells which sets match.
    rules = sides.select(F.concat("side", "value").alias("tag"), "value")
    hits = match_rules(posts.where(F.col("text").isNotNull()).select("text"), rules)

    def only(side: str) -> Column:
        return F.forall("tags", lambda t: t.startswith(side))

    uses = hits.select(F.explode("tags").alias("tag"), (only(CURRENT) | only(PROPOSED)).alias("alone"))
    counts = uses.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"), F.count_if("alone").alias("switched"))
    change = F.when(F.col("side") == BOTH, "kept").when(F.col("side") == PROPOSED, "added").otherwise("removed")
    return sides.withColumn("tag", F.concat("side", "value")).join(counts, "tag", "left").select(
        "value", change.alias("change"), F.coalesce("posts", F.lit(0)).alias("posts"),
        F.coalesce("switched", F.lit(0)).alias("switched"))


def strip_marks(name: str) -> str:
    """``name`` canonically decomposed, without its marks."""
    return "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(T.StringType())
def _bare(names: pd.Series) -> pd.Series:
    return names.map(strip_marks)


def _shortened(name: Column, deletions: int) -> Column:
    """``name`` and every form of it with up to ``deletions`` code points left out."""
    forms = F.array(name)
    for _ in range(deletions):
        shorter = F.transform(forms, lambda f: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(f), F.lit(1))),
            lambda i: F.concat(F.substring(f, F.lit(1), i - 1), F.substring(f, i + 1, F.length(f)))))
        forms = F.array_distinct(F.concat(forms, F.flatten(shorter)))
    return forms


def misspelled_hashtags(posts: DataFrame, rules: DataFrame, max_distance: int = 1) -> DataFrame:
    """Hashtags within ``max_distance`` edits of a rule's hashtag, marks aside, and the posts missed because of them.

    Names so close share a form with at most ``max_distance`` code points left out, so hashtags meet rules by
    such forms, and only those that meet are measured.
    """
    named = rules.where(F.col("value").rlike(r"(?U)^#\w+\z")).select("tag", F.lower(F.substring("value", 2, 2**31 - 1)).alias("name"))
    named = named.distinct()
    tagged = tag_posts(posts.where(F.col("text").isNotNull()).select("text"), rules)
    uses = tagged.select(F.explode(F.array_distinct(hashtags("text"))).alias("hashtag"), (F.size("tags") == 0).alias("free"))
    counts = uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts"), F.count_if("free").alias("missed"))
    others = counts.join(named, counts["hashtag"] == named["name"], "left_anti").withColumn("bare", _bare("hashtag"))
    theirs = named.withColumn("rule_bare", _bare("name"))
    meeting = others.withColumn("form", F.explode(_shortened(F.col("bare"), max_distance))).join(
        theirs.withColumn("form", F.explode(_shortened(F.col("rule_bare"), max_distance))), "form")
    near = meeting.withColumn("distance", F.levenshtein("bare", "rule_bare")).where(F.col("distance") <= max_distance)
    return near.groupBy("tag", "hashtag").agg(F.min("distance").alias("distance"), F.first("posts").alias("posts"),
                                              F.first("missed").alias("missed"))


def distinctive_words(posts: DataFrame, tagged: DataFrame, min_score: float = 10.83) -> DataFrame:
    """Words that posts of a tag use more than all other posts do, by the log-likelihood ratio of their counts.

    ``tagged`` holds the posts that match a rule, with their ``tags``.  Returns ``tag``, ``word``, ``inside`` and
    ``outside`` (occurrences in the tag's posts and in the others) and ``score``.
    """
    by_tag = word_counts_by_tag(tagged)
    every = word_counts(posts.select(F.explode(words("text")).alias("word"))).withColumnRenamed("n", "overall")
    sizes = by_tag.groupBy("tag").agg(F.sum("n").alias("c"))
    total = F.coalesce(every.agg(F.sum("overall")).scalar(), F.lit(0))
    rows = by_tag.join(every, "word").join(sizes, "tag").select(
        "tag", "word", F.col("n").alias("inside"), (F.col("overall") - F.col("n")).alias("outside"), "c", (total - F.col("c")).alias("d"))
    a, b, c, d = (F.col(x) for x in ("inside", "outside", "c", "d"))

    def surprise(seen: Column, size: Column) -> Column:
        return F.when(seen > 0, seen * F.ln(seen / (size * ((a + b) / (c + d))))).otherwise(0.0)

    # The products can pass 64 bits.
    more = a.cast("decimal(19,0)") * d.cast("decimal(19,0)") > b.cast("decimal(19,0)") * c.cast("decimal(19,0)")
    scored = rows.where(more).withColumn("score", 2 * (surprise(a, c) + surprise(b, d)))
    return scored.where(F.col("score") >= min_score).select("tag", "word", "inside", "outside", "score")
