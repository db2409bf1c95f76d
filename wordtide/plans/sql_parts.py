"""Pieces of the DuckDB SQL that states what a job returns, shared by several jobs.

Each statement runs over the landed tables, registered as
views under their table names; the tests compare each job with it.  DuckDB's
regular expressions have no look-around and an ASCII ``\\w``, so word characters
are spelled out as Unicode classes and rule boundaries are matched explicitly.
"""

# Word characters: letters, marks, decimal digits, letter numbers, connector
# punctuation and the two join controls.
WORD_CLASS = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}"
WORD_RE = f"[{WORD_CLASS}]+"

# Unicode white space: tab to carriage return, next line, and the separators.
BLANK_RE = r"^[\t\n\x{0B}\f\r\x{85}\p{Z}]*$"

# A rule value r.value found in the text, ignoring case, with no word character on
# either side.  The lower-cased text is split at every occurrence of the lower-cased
# value; occurrence k sits between pieces k and k+1, and the characters next to it
# are the last character of piece k and the first of piece k+1 (or the value's own
# edge when a piece is empty).  Only one constant pattern is used, so DuckDB compiles
# it once instead of once per row.
_IS_WORD = f"regexp_matches(CH, '[{WORD_CLASS}]')"
RULE_MATCH = (
    "coalesce(list_transform([string_split(lower(TEXT), lower(r.value))], lambda ps: list_bool_or("
    "list_transform(range(1, len(ps)), lambda k: "
    "NOT " + _IS_WORD.replace("CH", "CASE WHEN ps[k] = '' THEN (CASE WHEN k = 1 THEN '' "
                              "ELSE right(lower(r.value), 1) END) ELSE right(ps[k], 1) END") + " AND "
    "NOT " + _IS_WORD.replace("CH", "CASE WHEN ps[k + 1] = '' THEN (CASE WHEN k + 1 = len(ps) THEN '' "
                              "ELSE left(lower(r.value), 1) END) ELSE left(ps[k + 1], 1) END") +
    ")))[1], false)"
)


def rule_match(text: str) -> str:
    """The rule condition for the text column ``text`` (the rule table is aliased ``r``)."""
    return RULE_MATCH.replace("TEXT", text)


# Archive records with a valid envelope, and each post's first copy.
ARCHIVE_POSTS = f"""
pr_json AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j
  FROM post_records),
pr_valid AS (
  SELECT json_extract_string(j, '$.data.id') AS id, json_extract_string(j, '$.data.text') AS text,
         "partition", "offset", "timestamp", j
  FROM pr_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.id') = 'VARCHAR'
    AND json_type(j, '$.data.text') = 'VARCHAR'),
posts AS (
  SELECT id, text FROM pr_valid
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "partition", "offset") = 1)
"""

# Feed lines with their parsed envelope; valid lines have id and text.
FEED_LINES_PARSED = """
fl_json AS (
  SELECT line_id, landed_at, value, CASE WHEN json_valid(value) THEN value::JSON END AS j
  FROM feed_lines),
fl_valid AS (
  SELECT line_id, landed_at, value, j,
         json_extract_string(j, '$.data.id') AS id, json_extract_string(j, '$.data.text') AS text
  FROM fl_json
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data.id') = 'VARCHAR'
    AND json_type(j, '$.data.text') = 'VARCHAR')
"""
