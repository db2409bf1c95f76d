"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct(df: DataFrame, col: str) -> DataFrame:
    """One row, ``n``: distinct non-null values of ``col`` estimated by a mergeable HLL sketch.

    Copies of a value do not change a sketch, so repeated records cannot move the
    estimate; over no rows the estimate is 0.
    """
    sketch = df.where(F.col(col).isNotNull()).agg(F.hll_sketch_agg(F.col(col), HLL_LG_K).alias("s"))
    return sketch.select(F.coalesce(F.hll_sketch_estimate("s"), F.lit(0)).cast("bigint").alias("n"))


def heavy_hitters(df: DataFrame, col: str, phi: float, eps: float) -> DataFrame:
    """Items holding at least ``phi`` of all non-null rows, with their estimated counts.

    One pass builds mergeable frequent-item sketches.  A sketch that tracks m items errs by at
    most 3.5/m of all rows, and never counts an item too low; m follows from ``eps``.  So every
    item with a share of phi is there, no item below phi - eps is, and counts are at most eps of
    all rows too high.
    """
    tracked = 1 << math.ceil(math.log2(3.5 / eps))
    most = math.ceil(1 / max(phi - eps, eps))
    items = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("item"))
    found = items.agg(F.count("*").alias("total"), F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"))
    rows = found.select("total", F.explode("top").alias("t"))
    return rows.where(F.col("t.count") >= phi * F.col("total")).select(F.col("t.item").alias(col), F.col("t.count").alias("n"))


def approx_quantiles(df: DataFrame, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """One row per q: ``q`` and a value whose rank is within 1/accuracy of q (a GK sketch)."""
    agg = df.agg(F.percentile_approx(F.col(col), list(qs), accuracy).alias("vals"))
    rows = agg.select(F.posexplode("vals").alias("i", "v"))
    qcol = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1)
    return rows.select(qcol.alias("q"), F.col("v").cast("bigint").alias("words"))
