"""Benchmark questions in training text, also with other numbers, names and units in them.

Texts are reduced to templates: numbers, names and units become placeholders of their type.
Windows of five template words are joined by hash, and a document holds a benchmark item when
it has at least four fifths of the item's windows.  The values that stand in the placeholders
then tell a copy from a question with new parameters, in which every value of the item has been
exchanged for one and the same other value; where that does not hold, the text only looks alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.corpus import read_corpus, text_of
from wordtide.session import stored

WINDOW = 5
SHARE = 0.8
# A window with fewer words that are not placeholders says too little.
LEAST_WORDS = 2
# Up to so many rows, about 24 MB, the benchmark's windows are sent to every executor.
MOST_BROADCAST = 1_000_000

# Control characters; a text that has them loses them first, so every sign stands for a value.
NAME, NUMBER, UNIT = "\x01", "\x02", "\x03"
SIGNS = "[\x01-\x03]"
# A capitalised word inside a sentence.  The capital comes first: few places get as far as looking back.
NAMES = r"\p{Lu}(?<=[\p{Ll}\p{Nd},;] \p{Lu})[\p{L}'’-]*"
# Possessive, so that a list of any length is read without a stack.
NUMBERS = r"\p{Nd}++(?:[.,:/]\p{Nd}++)*+"
# Units directly after a number.
UNITS = (rf"(?<={NUMBER} ?)(?:%|°C|°F|[$€£]|[kcmµn]?m[²³23]?|km/h|mph|[kmµ]?g|[kmc]?l|[kMG]?W|[kMG]?Hz|[kMGT]?B"
         r"|miles?|feet|foot|inch(?:es)?|pounds?|ounces?|tons?|dollars?|euros?|cents?|percent"
         r"|seconds?|minutes?|hours?|days?|weeks?|months?|years?|degrees?)(?![\p{L}\p{Nd}])")
BREAKS = r"""[ \n\r\t.,;:!?()"]+"""


def template(text: Column) -> Column:
    """The text, which has no signs of its own, as an array of lowercase words and placeholders."""
    unnamed = F.regexp_replace(text, NAMES, f" {NAME} ")
    unnumbered = F.regexp_replace(unnamed, NUMBERS, f" {NUMBER} ")
    reduced = F.when(text.rlike(r"\p{Nd}"), F.regexp_replace(unnumbered, UNITS, f" {UNIT} ")).otherwise(unnamed)
    return F.filter(F.split(F.lower(reduced), BREAKS), lambda w: w != "")


def slot_values(text: Column, words: Column) -> Column:
    """The placeholders of a template: position, type and the value that stood there."""
    unnamed = F.regexp_replace(text, NAMES, f" {NAME} ")
    unnumbered = F.regexp_replace(unnamed, NUMBERS, f" {NUMBER} ")

    def slots(source: Column, pattern: str, sign: str) -> Column:
        places = F.filter(F.transform(words, lambda w, i: F.when(w == sign, i)), lambda i: i.isNotNull())
        found = F.regexp_extract_all(source, F.lit(pattern), F.lit(0))
        return F.transform(F.arrays_zip(places.alias("at"), found.alias("value")),
                           lambda s: F.struct(s["at"].alias("at"), F.lit(sign).alias("type"), s["value"].alias("value")))

    return F.concat(slots(text, NAMES, NAME), slots(unnamed, NUMBERS, NUMBER), slots(unnumbered, UNITS, UNIT))


def template_windows(rows: DataFrame) -> DataFrame:
    """One row for each window of ``words``: the other columns, ``at`` (its position) and ``hash``."""
    keep = [c for c in rows.columns if c != "words"]
    shifted = F.arrays_zip("words", *[F.slice("words", k + 1, 2**31 - 1).alias(f"w{k}") for k in range(1, WINDOW)])
    windows = rows.select(*keep, F.posexplode(shifted).alias("at", "w"))
    words = [F.col("w").getField(f) for f in ["words", *[f"w{k}" for k in range(1, WINDOW)]]]
    plain = sum((~w.isin(NAME, NUMBER, UNIT)).cast("int") for w in words)
    return windows.where(words[-1].isNotNull() & (plain >= LEAST_WORDS)).select(*keep, "at", F.xxhash64(*words).alias("hash"))


def benchmark_matches(docs: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """Benchmark items found in documents.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``items``; other columns are
    ignored.  Returns one row per document text and item: ``doc_id``, ``version`` (a hash of the text), ``item_id``, ``share`` (of the item's
    distinct windows), ``slots`` (placeholders compared), ``changed`` (those with another value) and
    ``kind``: ``copied`` or ``reparameterised``.  Null and empty texts match nothing, nor do items of
    fewer than five words.  Repeated rows give one result; documents that share an identifier, or have none, but
    not the text are searched one by one, and so are the texts of items under one identifier.

    Only windows that the benchmark has leave the scan.  Its windows are sent to every executor if
    they are few enough, and joined by a shuffle otherwise.
    """
    plain = F.regexp_replace(text_of(), SIGNS, " ").alias("text")
    # Structs are equal if their members are, missing ones included.
    texts = docs.select("doc_id", plain).select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")
    of_items = items.select("item_id", plain).distinct()
    of_items = of_items.select(F.struct("item_id", F.xxhash64("text").alias("version")).alias("item"), "text",
                               template(F.col("text")).alias("words"))
    known = stored(template_windows(of_items.select("item", "words"))
                  .groupBy("item", "hash").agg(F.min("at").alias("item_at")), "benchmark-windows")
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    hits = template_windows(texts.select("doc", template(F.col("text")).alias("words"))).join(known, "hash")
    shift = F.col("at") - F.col("item_at")
    counted = hits.groupBy("doc", "item", "hash").agg(F.collect_set(shift).alias("shifts"))
    counted = counted.select("doc", "item", F.posexplode("shifts").alias("again", "shift"))
    by_shift = counted.groupBy("doc", "item", "shift").agg(
        F.count("*").alias("n"), F.count_if(F.col("again") == 0).alias("new"))
    sizes = known.groupBy("item").agg(F.count("*").alias("windows"))
    # A document may hold an item in several places.  The shift at which most windows of a place match
    # lines up the two texts there; other shifts less than the item's length away are the same place.
    whole = Window.partitionBy("doc", "item")
    place = whole.orderBy(F.col("shift") / F.col("windows")).rangeBetween(-1, 1)
    pairs = (
        by_shift.join(sizes, "item")
        .withColumn("share", F.sum("new").over(whole) / F.col("windows")).where(F.col("share") >= share)
        .withColumn("most", F.max("n").over(whole))
        .withColumn("most_here", F.max("n").over(place)).withColumn("here", F.sum("n").over(place))
        .where((F.col("n") == F.col("most")) | (F.col("n") == F.col("most_here")) & (F.col("here") >= share * F.col("windows")))
    )
    pairs = stored(pairs.select("doc", "item", "shift", "share"), "benchmark-pairs")

    def slots(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, F.explode(slot_values(F.col("text"), F.col("words"))).alias("s")).select(*keys, "s.*")

    theirs = slots(of_items, "item").withColumnRenamed("value", "item_value")
    held = texts.join(pairs.select("doc").distinct(), "doc", "left_semi").distinct()
    ours = slots(held.withColumn("words", template(F.col("text"))), "doc")
    aligned = (
        pairs.join(theirs, "item").withColumn("at", F.col("at") + F.col("shift"))
        .join(ours, ["doc", "at", "type"])
    )
    compared = aligned.groupBy("doc", "item", "shift").agg(
        F.count("*").alias("slots"),
        F.sum((F.col("value") != F.col("item_value")).cast("int")).alias("changed"),
        F.count_distinct("type", "item_value").alias("values"),
        F.count_distinct("type", "item_value", "value").alias("exchanges"))
    found = pairs.join(compared, ["doc", "item", "shift"], "left").na.fill(0, ["slots", "changed", "values", "exchanges"])
    return found.where("exchanges = values").groupBy("doc.doc_id", "doc.version", "item.item_id").agg(
        F.max("share").alias("share"), F.min_by("slots", F.struct("changed", -F.col("slots"))).alias("slots"), F.min("changed").alias("changed"),
        F.when(F.min("changed") == 0, "copied").otherwise("reparameterised").alias("kind"))


def without_benchmark(docs: DataFrame, items: DataFrame, share: float = SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with their columns.

    Documents are told apart by ``doc_id`` and text, so one that shares its identifier with a leaking one stays.
    """
    found = benchmark_matches(docs, items, share).select(F.col("doc_id").alias("leaking"), F.col("version").alias("leaked")).distinct()
    version = F.xxhash64(F.regexp_replace(F.coalesce(docs["text"], F.lit("")), SIGNS, " "))
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaking"]) & (version == found["leaked"]), "left_anti")


def leaked_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items stand in which documents of the corpus."""
    return benchmark_matches(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
