"""Connected components of the hashtag co-use graph.

Hashtags used in the same post are linked.  Linking every tag of a post to the
post's smallest tag (a star) gives the same components as linking all pairs, with
edges linear in the post's tags.

Components are found by drawing every edge towards the smallest node in reach.  Each
round first links the larger neighbours of every node to the smallest neighbour, then
its smaller neighbours and itself to the smallest of them.  Components are kept, paths
shorten by about half a round, and in the end each component is a star around its
smallest node, so rounds grow with the logarithm of the longest path.  Edges are
written to the shared folder every round and read back: lineage and size estimates
start afresh, and a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.functions.text import hashtags
from wordtide.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    both = both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(least, "u").where("v != m").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(least.select(F.col("u").alias("src"), F.col("m").alias("dst"))).distinct()


def min_label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes``: one column ``node``; ``edges``: ``src``, ``dst`` (either direction).
    Output: ``node``, ``label``.
    """
    def content(df: DataFrame):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()

    links = stored(edges.select("src", "dst").where("src != dst").distinct(), "component-edges")
    before = None
    while (now := content(links)) != before:
        before = now
        links = stored(_small_star(_large_star(links)), "component-edges")
    roots = links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return nodes.select("node").distinct().join(roots, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def hashtag_components(posts: DataFrame) -> DataFrame:
    """Per hashtag name: its component (the smallest name in it) and the component's size."""
    tags = posts.select(F.array_sort(F.array_distinct(hashtags("text"))).alias("t")).where(F.size("t") > 0)
    nodes = tags.select(F.explode("t").alias("node"))
    edges = tags.where(F.size("t") > 1).select(F.col("t")[0].alias("src"), F.explode(F.slice("t", 2, 1 << 30)).alias("dst"))
    labels = min_label_components(nodes, edges.distinct())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes, "label")
    return out.select(F.col("node").alias("hashtag"), F.col("label").alias("component"), "size")
