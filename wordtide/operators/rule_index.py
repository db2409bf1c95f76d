"""Matching posts against rule sets of any size, through an index of the rules' words.

A rule can match a text only if every word of its value is a word of the text, whatever
the case.  So each rule is filed under one of its words, the longest, and a post is compared
with the rules under its own words alone.  Rules without a word are filed under their first
character.  The match itself is decided by the same pattern as for small rule sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import words

_TERM, _PATTERN, _TAG = "__term", "__pattern", "__tag"
# Small letters that share their capital with another small letter, and that letter.
TWINS, COMMON = "ıſςµϐϑϕϖϰϱϵẛ\u1fbe", "isσμβθφπκρεṡι"
# The dot that lower-casing a capital dotted I leaves behind.
DOT_ABOVE = "\u0307"


def _folded(term: Column) -> Column:
    """A form that terms have in common if they are equal whatever their case."""
    return F.translate(F.lower(term), TWINS + DOT_ABOVE, COMMON)


def indexed_rules(rules: DataFrame) -> DataFrame:
    """The rules (tag, value) with the term each is filed under and the pattern that decides."""
    value = F.col("value")
    by_length = F.array_sort(F.transform(words(value), lambda w: F.struct((-F.length(w)).alias("size"), w.alias("word"))))
    term = F.coalesce(F.try_element_at(by_length, F.lit(1)).getField("word"), F.substring(value, 1, 1))
    literal = F.regexp_replace(value, r"([\x00-\x7F&&[^A-Za-z0-9]])", r"\\$1")
    pattern = F.concat(F.lit(r"(?iU)(?<!\w)"), literal, F.lit(r"(?!\w)"))
    return rules.select(F.col("tag").alias(_TAG), _folded(term).alias(_TERM), pattern.alias(_PATTERN))


def rule_hits(posts: DataFrame, rules: DataFrame, text: str = "text") -> DataFrame:
    """Every post once for each rule that it matches, with the rule's ``tag``; works on streams too."""
    own = F.concat(words(text), F.regexp_extract_all(F.col(text), F.lit(r"(?U)\W"), 0))
    terms = F.array_distinct(F.transform(own, _folded))
    found = posts.select("*", F.explode(terms).alias(_TERM)).join(indexed_rules(rules), _TERM)
    hits = found.where(F.regexp_like(F.col(text), F.col(_PATTERN)))
    return hits.withColumn("tag", F.col(_TAG)).select(*[c for c in posts.columns if c != "tag"], "tag")


def tags_by_text(posts: DataFrame, rules: DataFrame, text: str = "text") -> DataFrame:
    """``text`` and ``tags`` of every distinct text that matches a rule."""
    texts = posts.select(text).where(F.col(text).isNotNull()).distinct()
    return rule_hits(texts, rules, text).groupBy(text).agg(F.array_sort(F.collect_set("tag")).alias("tags"))
