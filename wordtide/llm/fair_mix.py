"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served again from the start when it
is through.  A document's virtual finish time is the number of words its queue has served when half
of it is read, divided by the queue's target.  Sorted by that time, every stretch of the mix holds the
sources in their target proportions.  The mix ends where its words add up to the total budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtide.llm.corpus import WORDS, read_corpus, text_of, with_columns
from wordtide.session import stored

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET = 1.5
MOST_PASSES = 2
# Each queue is cut into so many stretches of its shuffled order, summed apart from each other.
STRETCHES = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                   passes: int = MOST_PASSES) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  The sources, in order of
    their names with null last, weigh ``weights``, repeated.  They share ``budget`` times all
    words by weight; a target stops at ``passes`` times its source's size, and the others share
    what is left over.  The share of a unit of weight at which that comes out even follows from
    one running sum over the sources in the order in which they reach their limit.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(named) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(passes))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = (
        sizes.select("source", "source_size", weight.alias("weight"), limit.alias("most"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget)))
        .withColumn("share", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        # The first source that does not reach its limit sets the share of all that follow; for
        # those, the running sums take off limits that are not reached, and come out lower.
        .withColumn("level", F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(everything))
    )
    target = F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return rows.select("source", "source_size", target.alias("target"))


def serve(docs: DataFrame, size: Column, seed: int = 0, **targets) -> DataFrame:
    """Serve all documents from one queue per source, ``passes`` times.

    Takes ``doc_id``, ``source`` and whatever ``size`` (in words) reads.  Returns every input row once for each pass: in the
    struct ``row``, with ``size``, ``source_size``, ``target``, ``finish`` (its virtual finish time) and ``ticket``, which
    tells it from all other rows.

    The shuffled order depends on ``doc_id`` and ``seed`` alone, so reruns agree; rows that repeat
    an identifier are neighbours in it.  A null source is a source, a null identifier a value like
    others, and documents without words are taken as often as their neighbours.
    """
    passes = targets.get("passes", MOST_PASSES)
    rows = docs.select(F.struct("*").alias("row"), "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
    # The queue's name without null: sums and joins on it then share one exchange of the rows.
    queue = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    rows = rows.withColumn("stretch", F.pmod("draw", F.lit(STRETCHES))).withColumn("queue", queue)
    sums = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    sizes = sums.groupBy("source").agg(F.sum("words").alias("source_size"))
    earlier = (Window.partitionBy("source").orderBy("stretch")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sums.select(F.col("source").alias("of"), F.col("stretch").alias("at"),
                          F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    aims = source_targets(sizes, **targets).withColumnRenamed("source", "of")
    offsets = offsets.join(aims, offsets["of"].eqNullSafe(aims["of"])).drop(aims["of"]).withColumnRenamed("of", "source")
    offsets = offsets.withColumn("queue", queue).drop("source").withColumnRenamed("at", "stretch")
    order = Window.partitionBy("queue", "stretch").orderBy("draw", "size")
    placed = rows.withColumns({"running": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                               "number": F.row_number().over(order)}).join(offsets, ["queue", "stretch"])
    turns = placed.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    served = F.col("offset") + F.col("running") - F.col("size") / 2 + F.col("turn") * F.col("source_size")
    return turns.select("row", "size", "source_size", "target", F.try_divide(served, F.col("target")).alias("finish"),
                        F.struct("queue", "stretch", "number").alias("ticket"))


def in_order(turns: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The mix: served documents sorted by finish time over the cluster, and cut off at the total budget.

    ``turns`` comes from ``serve``.  Adds ``start``, the words of the mix before the document.  The last document is taken
    if at least half of it fits.  Sources that have no words are left out.
    """
    ranges = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = turns.where("finish is not null").repartitionByRange(ranges, "finish", "ticket").sortWithinPartitions("finish", "ticket")
    # The upper bits of this number are the range, the lower 33 the place in it.
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "mix-order")
    ordered = ordered.withColumn("range", F.shiftright("place", 33))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    sums = ordered.groupBy("range").agg(F.sum("size").alias("words")).select(
        "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = ordered.withColumn("end", F.sum("size").over(within)).join(F.broadcast(sums), "range")
    placed = placed.withColumn("start", F.col("before") + F.col("end") - F.col("size"))
    # Every document is in ``turns`` once for each pass; the budget counts them once.
    total = turns.select("ticket.queue", "source_size").distinct().agg(F.sum("source_size")).first()[0] or 0
    return placed.where(F.col("start") + F.col("size") / 2 <= total * budget).drop("place", "range", "before", "end")


def mix(docs: DataFrame, size: Column, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` in order of their virtual finish time, up to the total budget.

    A document taken twice is there twice, a full pass of its source apart.  Columns are those of
    ``docs``.  See ``serve`` for the order.
    """
    sizes = docs.select("doc_id", "source", size.alias("words"))
    turns = stored(serve(sizes, F.col("words"), seed, **targets).drop("row"), "mix-turns")
    taken = in_order(turns, targets.get("budget", BUDGET))
    end = taken.agg(F.max("finish")).first()[0]
    turns = serve(docs, size, seed, **targets).where(F.col("finish") <= F.lit(end))
    return with_columns(turns.orderBy("finish"), "row")


def word_count(column: str = "text") -> Column:
    """Number of words of a text; a null text has none."""
    return F.regexp_count(text_of(column), F.lit(WORDS))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes, and where, next to its source's target.

    ``finish`` and ``start`` are the time and place, in words, of the document's first turn in the mix; null if it has none.
    """
    docs = read_corpus(spark, root).select("doc_id", "source", word_count().alias("words"))
    turns = stored(serve(docs, F.col("words")), "mix-turns")
    taken = in_order(turns.drop("row")).groupBy("ticket").agg(
        F.sum("size").alias("taken"), F.min("finish").alias("finish"), F.min("start").alias("start"))
    every = turns.dropDuplicates(["ticket"]).drop("finish")
    return every.join(taken, "ticket", "left").select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), F.col("row.source").alias("source"), "finish", "start")
