"""Parsing of post envelopes: one JSON object per line, ``{"data": {"id", "text", ...}, ...}``.

A line is a valid envelope when, ignoring surrounding white space, it is exactly one
complete JSON object whose ``data`` member is an object with string ``id`` and
string ``text``.  Other members do not matter.  Invalid lines get a reason, the first
that applies of:

* ``blank``      empty or white space only (stream keep-alives)
* ``malformed``  not exactly one complete JSON object (for example cut off)
* ``no_data``    no ``data`` member, or it is not an object
* ``no_id``      ``data.id`` missing, null or not a string
* ``no_text``    ``data.text`` missing, null or not a string

Parsing uses Spark's VARIANT type (``try_parse_json``), so each line is parsed once,
on the executors, and every field is read from the parsed value without re-parsing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import BLANK_PATTERN, strip_space

ENVELOPE = "__envelope"
_ID = "__id"
_TEXT = "__text"
ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"

_PARSED = "__parsed"

REASONS = ("blank", "malformed", "no_data", "no_id", "no_text")


def _type_of(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get({ENVELOPE}, '{path}', 'variant'))")


def envelope_get(path: str, dtype: str = "string") -> Column:
    """Read a member of the parsed envelope, null when absent or not convertible."""
    return F.expr(f"try_variant_get({ENVELOPE}, '{path}', '{dtype}')")


def envelope_string(path: str) -> Column:
    """Read a member only when it is a JSON string; numbers and objects give null."""
    return F.when(_type_of(path) == "STRING", envelope_get(path, "string"))


def parse_envelopes(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed envelope and ``id``, ``text``, ``reason`` (null for valid lines).

    ``value`` must be a string column; decode binary topic values first.  The parsed
    envelope stays available as a hidden column for :func:`envelope_get`; call
    :func:`drop_envelope` once all members needed are read.
    """
    # A member repeated in one object is valid JSON; as in most JSON readers the last
    # occurrence wins instead of the whole line being rejected.
    df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS, "true")
    raw = F.col(value)
    # The parser ignores what follows the first complete value.  So the line is parsed as
    # the first of two array elements, and only if it is one value and nothing else is the
    # second one the line's own hash.
    line = strip_space(raw)
    parsed = df.withColumn(_PARSED, F.when(line.startswith("{"), F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]")))))
    whole = F.expr(f"try_variant_get({_PARSED}, '$[1]', 'bigint')") == F.xxhash64(raw)
    parsed = parsed.withColumn(ENVELOPE, F.when(whole, F.expr(f"variant_get({_PARSED}, '$[0]', 'variant')")))
    parsed = parsed.withColumn(_ID, envelope_string("$.data.id")).withColumn(_TEXT, envelope_string("$.data.text"))
    env, pid, ptext = F.col(ENVELOPE), F.col(_ID), F.col(_TEXT)
    reason = (
        F.when(raw.isNull() | raw.rlike(BLANK_PATTERN), F.lit("blank"))
        .when(env.isNull(), F.lit("malformed"))
        .when(pid.isNotNull() & ptext.isNotNull(), F.lit(None).cast("string"))
        .when(~F.coalesce(_type_of("$.data").startswith("OBJECT"), F.lit(False)), F.lit("no_data"))
        .when(pid.isNull(), F.lit("no_id"))
        .otherwise(F.lit("no_text"))
    )
    fields = F.struct(reason.alias("reason"), F.when(ptext.isNotNull(), pid).alias("id"),
                      F.when(pid.isNotNull(), ptext).alias("text"))
    # The fields come out of a one-row generator.  The optimizer pushes a later filter
    # on ``text`` or ``reason`` through plain projections by inlining their
    # expressions, which would parse every line a second time inside the filter (and
    # before any repartition); it never pushes a filter below a generator.
    keep = [c for c in df.columns if c not in ("reason", "id", "text")]
    return parsed.select(*keep, ENVELOPE, F.inline(F.array(fields)))


def drop_envelope(df: DataFrame) -> DataFrame:
    """Drop the hidden parsed envelope once every member needed has been read."""
    return df.drop(ENVELOPE)


def decode_utf8(c: Column | str) -> Column:
    """Decode a binary Kafka key or value as UTF-8 text; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")
