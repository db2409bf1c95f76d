"""Hashtag rule matching as column expressions.

A rule is a pair (tag, value).  The value matches a text when it occurs in it
literally, case-insensitively (Unicode case folding) but accent-sensitively, with
no word character directly before or after it.  '#Brasil' therefore matches
'Oi #BRASIL!' but neither '#Brasileiro' nor 'x#Brasil'.

Most rule sets are small.  They are read once on the driver and compiled into one
regular expression per rule, so posts are matched inside whole-stage codegen with no
join or shuffle.  A larger set stays a table (tag, value), and posts are matched through
an index of its words; see :mod:`wordtide.operators.rule_index`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rules that are compiled into expressions; more than these are joined to the posts instead.
MOST_PATTERNS = 1000


@dataclass(frozen=True)
class Rule:
    """One hashtag rule: the tag it assigns and the literal term it looks for."""

    tag: str
    value: str


def quote_literal(term: str) -> str:
    """Escape ``term`` for a Java regular expression so every character is literal."""
    return "".join("\\" + ch if ch.isascii() and not ch.isalnum() else ch for ch in term)


def rule_pattern(value: str) -> str:
    """Pattern for one rule value: literal, case-insensitive, bounded by non-word characters."""
    return f"(?iU)(?<!\\w){quote_literal(value)}(?!\\w)"


def any_rule_pattern(rules: list[Rule]) -> str | None:
    """One alternation that matches when any rule matches; None for an empty rule set."""
    if not rules:
        return None
    alternatives = "|".join(quote_literal(r.value) for r in rules)
    return f"(?iU)(?<!\\w)(?:{alternatives})(?!\\w)"


def collect_rules(rules_df: DataFrame, most: int = MOST_PATTERNS) -> list[Rule] | DataFrame:
    """The rules of a table (tag, value): as a list if they are at most ``most``, else as a table.

    Rules without a tag or a value are left out, and repeated ones count once.
    """
    rules = rules_df.select("tag", "value").where(F.col("tag").isNotNull() & F.col("value").isNotNull())
    rows = rules.limit(most + 1).collect()
    if len(rows) > most:
        return rules.distinct()
    return sorted({Rule(r["tag"], r["value"]) for r in rows}, key=lambda r: (r.tag, r.value))


def as_rules(rules: DataFrame | list | tuple, most: int = MOST_PATTERNS) -> list[Rule] | DataFrame:
    """Accept a rule table or a list of (tag, value) pairs of any length."""
    if isinstance(rules, DataFrame):
        return collect_rules(rules, most)
    out = [r if isinstance(r, Rule) else Rule(*r) for r in rules]
    if len(out) > most:
        return rules_frame(SparkSession.active(), out)
    return out


def rules_frame(spark: SparkSession, rules: list[Rule] | DataFrame) -> DataFrame:
    """A rule set as a table (tag, value)."""
    if isinstance(rules, DataFrame):
        return rules
    return spark.createDataFrame([(r.tag, r.value) for r in rules], "tag string, value string")


def matches_rule(text: Column, rule: Rule) -> Column:
    """True when ``rule`` matches ``text`` (null text gives null, which filters as false)."""
    return text.rlike(rule_pattern(rule.value))


def matches_any(text: Column, rules: list[Rule]) -> Column:
    """True when at least one rule matches ``text``; false for an empty rule set."""
    pattern = any_rule_pattern(rules)
    if pattern is None:
        return F.lit(False)
    return F.coalesce(text.rlike(pattern), F.lit(False))


def matching_tags(text: Column, rules: list[Rule]) -> Column:
    """Distinct tags of the rules matching ``text``, sorted ascending (empty array if none)."""
    if not rules:
        return F.array().cast("array<string>")
    hits = F.array(*[F.when(matches_rule(text, r), F.lit(r.tag)) for r in rules])
    return F.array_sort(F.array_distinct(F.filter(hits, lambda t: t.isNotNull())))
