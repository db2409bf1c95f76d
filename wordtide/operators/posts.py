"""Posts: feed lines and archive records turned into (id, text), and back into envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.envelope import (
    decode_utf8,
    drop_envelope,
    envelope_string,
    parse_envelopes,
)


def parse_posts(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid feed lines as posts: ``keep`` columns, ``id``, ``text`` and ``raw`` (the line as landed).

    Lines that are not one complete envelope with a string id and text are dropped;
    :func:`quarantine_lines` returns exactly those.
    """
    keep = tuple(c for c in keep if c in lines.columns)
    parsed = parse_envelopes(lines, value)
    return parsed.where(F.col("reason").isNull()).select(*keep, "id", "text", F.col(value).alias("raw"))


def quarantine_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Feed lines that fail parsing, unchanged, with the reason they fail."""
    keep = tuple(c for c in keep if c in lines.columns)
    parsed = parse_envelopes(lines, value)
    return parsed.where(F.col("reason").isNotNull()).select(*keep, F.col(value).alias("value"), "reason")


def split_lines(lines: DataFrame, value: str = "value", extra: dict | None = None) -> DataFrame:
    """Parse every line once: all input columns plus ``id``, ``text``, ``reason`` and ``extra``.

    ``extra`` maps output names to envelope paths read as strings (for example
    ``{"created_at_text": "$.data.created_at"}``).
    """
    parsed = parse_envelopes(lines, value)
    for name, path in (extra or {}).items():
        parsed = parsed.withColumn(name, F.when(F.col("reason").isNull(), envelope_string(path)))
    return drop_envelope(parsed)


def record_posts(records: DataFrame, extra: dict | None = None) -> DataFrame:
    """Posts carried by archive records, one row per record with a valid envelope.

    Output: ``id``, ``text``, ``partition``, ``offset``, ``timestamp`` plus the
    ``extra`` envelope members.  Identical repeated records stay repeated.
    """
    decoded = records.select("partition", "offset", "timestamp", decode_utf8("value").alias("value"))
    parsed = parse_envelopes(decoded, "value").where(F.col("reason").isNull())
    cols = [F.col("id"), F.col("text"), "partition", "offset", "timestamp"]
    cols += [envelope_string(path).alias(name) for name, path in (extra or {}).items()]
    return parsed.select(*cols)


def archived_posts(records: DataFrame, extra: dict | None = None) -> DataFrame:
    """One row per archived post id, from its first copy (smallest partition, then offset).

    The choice is a hash aggregation with a partial stage on each map task, so a post
    archived many times, or a hot id, is reduced before the shuffle.
    """
    posts = record_posts(records, extra)
    payload = ["text"] + list((extra or {}).keys())
    first = posts.groupBy("id").agg(F.min(F.struct("partition", "offset", *payload)).alias("first"))
    return first.select("id", *[F.col(f"first.{c}").alias(c) for c in payload])


def to_posts(envelopes: DataFrame) -> DataFrame:
    """Project envelopes (a ``data`` struct) to posts, dropping those without id or text."""
    return envelopes.select("data.id", "data.text").where(F.col("id").isNotNull() & F.col("text").isNotNull())


def wrap_posts(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Wrap posts as envelopes, so searched posts and feed posts share one shape."""
    return posts.select(F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text")).alias("data"))


def envelope_json(id_col: str = "id", text_col: str = "text"):
    """Column with the archive JSON ``{"data":{"id":...,"text":...}}`` of a post."""
    data = F.struct(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return F.to_json(F.struct(data.alias("data")))


def serialize_posts(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Posts as archive JSON, ``id`` and ``value``; parsing ``value`` gives back id and text exactly."""
    return posts.select(F.col(id_col).alias("id"), envelope_json(id_col, text_col).alias("value"))


def format_posts(posts: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Display lines ``id=<id> text='<text>'``, unescaped; a null text prints as null."""
    text = F.coalesce(F.col(text_col), F.lit("null"))
    line = F.concat(F.lit("id="), F.coalesce(F.col(id_col), F.lit("null")), F.lit(" text='"), text, F.lit("'"))
    return posts.select(F.col(id_col).alias("id"), line.alias("line"))
