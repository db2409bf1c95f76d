"""Credentials in text: patterns that stand alone, and weak parts that count only together.

An assignment to a word such as ``password``, an access key identifier and a long hex string are
reported wherever they stand.  Other parts of a credential look like ordinary text: a user or
client name, an opaque string of forty characters, the address of a service.  They are reported
where their complements lie in the same scope: an identifier with a secret or an opaque string,
a secret with an identifier, an endpoint with both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus, text_of

# Parts belong together when they start within so many characters of each other.
SCOPE = 300

ASSIGNED = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
NAMED_CLIENT = (r"""\b((?i)user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
                r"""([A-Za-z0-9@+/_.=-]+)""")
OPAQUE = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|jdbc:[a-z]+)://[^\s"'<>]+"""

# Kind, pattern, the role it plays in a credential, and whether it is reported on its own.
KINDS = (
    ("assign", ASSIGNED, "secret", True),
    ("access", ACCESS_KEY, "identifier", True),
    ("hex", LONG_HEX, "secret", True),
    ("client", NAMED_CLIENT, "identifier", False),
    ("opaque", OPAQUE, "secret", False),
    ("endpoint", ENDPOINT, "endpoint", False),
)
LEAST_ASSIGNED = 6


def _hits(text: Column, order: int, pattern: str) -> Column:
    """The matches of one kind, each with the length of the text between it and the one before."""
    between = F.transform(F.split(text, pattern, -1), F.char_length)
    matches = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    part = F.transform(matches, lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("nth"), m["gap"].alias("gap"),
        F.char_length(m["hit"]).alias("length"), m["hit"].alias("hit")))
    none = F.array().cast("array<struct<kind:int,nth:int,gap:int,length:int,hit:string>>")
    # What follows the last match has no match of its own.
    return F.when(text.rlike(pattern), F.filter(part, lambda p: p["hit"].isNotNull())).otherwise(none)


def credential_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """All credential parts to report, as ``spans`` of each row of ``docs``.

    Takes ``doc_id`` and ``text`` and ignores other columns; a null text is empty.  Returns one row
    per input row: ``doc_id`` and ``spans``, an array of ``start``, ``kind``, ``end`` (characters from
    0, end exclusive), ``alone`` (reported without its complements) and ``partners`` (where the parts begin that
    complete it to a credential, the nearest identifier before the nearest secret), by start, then by the order of
    the kinds.  Matches of a kind do not overlap; the leftmost counts.  Of an assignment with fewer
    than six characters nothing is reported, but it still takes up its place.  Repeated rows and null
    identifiers each keep a row of their own.

    Parts are joined with their complements by interval.  Range frames before and behind each part give the
    nearest one without making all pairs, which a text full of parts
    would have in great number.  Only matches are exchanged, never texts.
    """
    text = text_of()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.concat(*[_hits(text, k, pattern) for k, (_, pattern, _, _) in enumerate(KINDS)]).alias("hits"))
    parts = rows.select("row", "doc_id", F.explode_outer("hits").alias("h")).select("row", "doc_id", "h.*")
    so_far = Window.partitionBy("row", "kind").orderBy("nth")
    parts = parts.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
    parts = parts.withColumn("start", F.col("end") - F.col("length"))

    def of_kind(values: list) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), F.col("kind") + 1)

    value = F.regexp_extract("hit", f"^{ASSIGNED}$", 2)
    counts = F.col("kind").isNotNull() & ((F.col("kind") != 0) | (F.char_length(value) >= LEAST_ASSIGNED))
    parts = parts.select("row", "doc_id", "kind", "start", "end", counts.alias("counts"),
                         of_kind([k[2] for k in KINDS]).alias("role"), of_kind([k[3] for k in KINDS]).alias("alone"))
    by_start = Window.partitionBy("row").orderBy("start")

    def nearest(role: str) -> Column:
        """Where the nearest part of this role within the scope begins; of two equally near ones the first."""
        place = F.when(F.col("counts") & (F.col("role") == role), F.col("start"))
        before = F.max(place).over(by_start.rangeBetween(-scope, 0))
        behind = F.min(place).over(by_start.rangeBetween(0, scope))
        return F.when(F.col("start") - before <= behind - F.col("start"), before).otherwise(F.coalesce(behind, before))

    partners = F.when(F.col("role") == "identifier", F.array("secret")).when(
        F.col("role") == "secret", F.array("identifier")).otherwise(F.array("identifier", "secret"))
    linked = F.forall(partners, lambda p: p.isNotNull())
    reported = (
        parts.withColumns({role: nearest(role) for role in ("identifier", "secret")})
        .withColumn("span", F.when(F.col("counts") & (F.col("alone") | linked), F.struct(
            "start", F.col("kind").alias("order"), of_kind([k[0] for k in KINDS]).alias("kind"), "end", "alone",
            F.when(linked, partners).otherwise(F.array().cast("array<bigint>")).alias("partners"))))
    )
    return (
        reported.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list("span")).alias("s"))
        .select("doc_id", F.transform("s", lambda s: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["alone"].alias("alone"),
            s["partners"].alias("partners"))).alias("spans"))
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, a digest of those that stand alone, and which belong together.

    ``linked`` has ``start+partner`` for every part with complements, comma-joined.
    """
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = credential_spans(read_corpus(spark, root))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("spans", lambda s: s["alone"])), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
        F.array_join(F.transform(F.filter("spans", lambda s: F.size(s["partners"]) > 0),
                                 lambda s: F.concat_ws("+", s["start"], s["partners"].cast("array<string>"))), ",").alias("linked"))
