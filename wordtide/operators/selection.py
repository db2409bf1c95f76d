"""Selecting posts: rule matching, recent search, first-N and the feed-or-search choice."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.rules import as_rules, matches_any, matching_tags
from wordtide.operators.rule_index import tags_by_text
from wordtide.session import materialize


def match_rules(posts: DataFrame, rules, text: str = "text") -> DataFrame:
    """Posts matching at least one rule, with ``tags``: the matching tags, distinct and sorted.

    ``rules`` is the full current rule set (a DataFrame of tag, value or a list of
    pairs); it replaces any earlier set.  No rules means no posts.  Posts are
    matched with one pre-filter for "any rule", so the per-rule tag expressions only
    run on posts that match.  Large rule sets are joined to the posts by their words.
    """
    rule_set = as_rules(rules)
    if isinstance(rule_set, DataFrame):
        return posts.drop("tags").join(tags_by_text(posts, rule_set, text), text).select(
            *[c for c in posts.columns if c != "tags"], "tags")
    t = F.col(text)
    return posts.where(matches_any(t, rule_set)).withColumn("tags", matching_tags(t, rule_set))


def tag_posts(posts: DataFrame, rules, text: str = "text") -> DataFrame:
    """All posts with ``tags`` as in :func:`match_rules`; an empty array for those that match no rule."""
    rule_set, none = as_rules(rules), F.array().cast("array<string>")
    if isinstance(rule_set, DataFrame):
        tagged = posts.drop("tags").join(tags_by_text(posts, rule_set, text), text, "left")
        return tagged.select(*[c for c in posts.columns if c != "tags"], F.coalesce("tags", none).alias("tags"))
    t = F.col(text)
    return posts.withColumn("tags", F.when(matches_any(t, rule_set), matching_tags(t, rule_set)).otherwise(none))


def search_recent(
    posts: DataFrame,
    as_of: dt.datetime | str,
    lookback: dt.timedelta = dt.timedelta(days=7),
    limit: int | None = 100,
    predicate: Column | None = None,
    time_col: str = "created_at",
    rules=None,
) -> DataFrame:
    """Newest posts satisfying ``predicate`` in ``[as_of - lookback, as_of)``, with a 1-based rank.

    With ``rules``, only posts that match one of them count.
    Order: time descending, then id ascending.  With a limit, Spark plans the sort and
    limit as a per-partition top-k merged at the end, never a global sort.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(lookback.days), F.lit(0), F.lit(0), F.lit(lookback.seconds))
    cond = F.col("text").isNotNull() & (F.col(time_col) >= start) & (F.col(time_col) < end)
    if predicate is not None:
        cond = cond & F.coalesce(predicate, F.lit(False))
    order = [F.col(time_col).desc(), F.col("id").asc()]
    hits = posts.where(cond)
    if rules is not None:
        hits = match_rules(hits, rules).select(*posts.columns)
    if limit is None:
        return with_rank(hits, order).withColumn("rank", F.col("rank").cast("int"))
    top = hits.orderBy(*order).limit(limit)
    # At most ``limit`` rows remain, so one window over all of them is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add the 1-based position of every row in ``order``, without a single-task window.

    Rows are range-partitioned by the order (written once, so the ranges stay fixed),
    numbered within each range, and shifted by the row counts of the ranges before
    it; only one small row per range is combined across ranges.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint")).drop("_range", "_local", "_before")


def take_first(posts: DataFrame, n: int | None = 100, order_by: str | list[str] = "line_id") -> DataFrame:
    """The first ``n`` posts to arrive by ``order_by``; ``n=None`` keeps every post."""
    if n is None:
        return posts
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return posts.orderBy(*cols).limit(n)


def feed_or_search(open_feed: Callable[[], DataFrame], open_search: Callable[[], DataFrame]) -> tuple[str, DataFrame]:
    """Use the feed when its location opens, else the search.

    The choice is made once, when the plan is built.  Only a missing location
    switches to the search; an empty feed does not, and any other error is raised.
    """
    try:
        return "feed", open_feed()
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return "search", open_search()
        raise
