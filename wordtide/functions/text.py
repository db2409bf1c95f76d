"""Column expressions over post text: words, hashtags, mentions and link hosts.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen on the executors and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode word characters.  With the UNICODE_CHARACTER_CLASS
# flag (?U), Java's \w is: alphabetic, marks, decimal digits, connector punctuation
# and the two join controls U+200C / U+200D.  Case and accents are kept as they are.
WORD_PATTERN = r"(?U)\w+"

# '#' or '@' followed by a word, where the sign has no word character right before it.
HASHTAG_PATTERN = r"(?U)(?<!\w)#(\w+)"
MENTION_PATTERN = r"(?U)(?<!\w)@(\w+)"

# A link: http:// or https:// in any case, then the host as the longest run of ASCII
# letters, digits, '.' and '-'.  Trailing dots are stripped afterwards.
LINK_HOST_PATTERN = r"(?i)https?://([A-Za-z0-9.-]*)"

# White space as Java sees it with Unicode classes, used for blank lines and trimming.
BLANK_PATTERN = r"(?U)^\s*$"
SURROUNDING_SPACE_PATTERN = r"(?U)^\s+|\s+$"

REPOST_PREFIX = "RT @"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """All words of ``text`` in order, repeats included; null for null text."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def tokenize(text: Column | str) -> Column:
    """The words of a post text, as an array (the tokenizer every job shares)."""
    return words(text)


def word_count(text: Column | str) -> Column:
    """Number of word occurrences in ``text`` (0 for text without words)."""
    return F.coalesce(F.size(words(text)), F.lit(0))


def hashtags(text: Column | str) -> Column:
    """Lower-cased hashtag names in ``text``, one entry per occurrence."""
    tags = F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 1)
    return F.transform(tags, lambda t: F.lower(t))


def mentions(text: Column | str) -> Column:
    """Lower-cased handles mentioned in ``text``, one entry per occurrence."""
    handles = F.regexp_extract_all(_col(text), F.lit(MENTION_PATTERN), 1)
    return F.transform(handles, lambda h: F.lower(h))


def link_hosts(text: Column | str) -> Column:
    """Lower-cased host of every http(s) link in ``text``; links without a host are left out."""
    raw = F.regexp_extract_all(_col(text), F.lit(LINK_HOST_PATTERN), 1)
    hosts = F.transform(raw, lambda h: F.lower(F.regexp_replace(h, r"\.+$", "")))
    return F.filter(hosts, lambda h: F.length(h) > 0)


def is_repost(text: Column | str) -> Column:
    """True when the text starts with 'RT @' exactly."""
    return _col(text).startswith(REPOST_PREFIX)


def strip_space(value: Column | str) -> Column:
    """Remove surrounding white space (Unicode white space, not only ' ')."""
    return F.regexp_replace(_col(value), SURROUNDING_SPACE_PATTERN, "")


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's length counts code points)."""
    return F.length(_col(text))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_truncate(ts: Column | str, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def parse_utc_instant(text: Column | str) -> Column:
    """Read an ISO-8601 instant such as 2024-01-01T03:52:55.611Z; null when unreadable.

    An instant has a date, a ``T`` and a time; a date alone is none.  A time without a
    zone designator is read as UTC, never in the session time zone.
    """
    t = F.when(_col(text).rlike(r"^\s*\d{4,}-\d\d-\d\dT\d\d"), _col(text))
    # Seconds may be left out, but the timestamp reader wants them.
    t = F.regexp_replace(t, r"(T\d\d:\d\d)(?=\s*$|Z|[+-])", "$1:00")
    zoned = F.when(t.rlike(r"(Z|[+-]\d\d(:?\d\d)?)$"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.try_to_timestamp(zoned)
