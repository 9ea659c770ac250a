"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) of every node of ``links`` (src, dst).

    Alternates two star operations: every node links its larger neighbours to its smallest one,
    then its smaller neighbours to the smallest of them. Paths shorten by about half each time, and
    the links end as stars around the smallest node of each component. Each step is written to
    the shared checkpoint folder.
    """
    edges = stored(_ordered(links), "component-links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("m"))
        least = least.select("node", F.least("node", "m").alias("m"))
        # larger neighbours of each node move to the node's smallest neighbour
        moved = edges.join(least, edges["low"] == least["node"]).select(F.col("high").alias("src"), F.col("m").alias("dst"))
        large = _ordered(moved)
        root = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("m"))
        # smaller neighbours of each node, and the node itself, move to the smallest of them
        small = (large.join(root, large["high"] == root["node"]).select(F.col("low").alias("src"), F.col("m").alias("dst"))
                 .union(root.select(F.col("node").alias("src"), F.col("m").alias("dst"))))
        edges = stored(_ordered(small), "component-links")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller, without loops."""
    return (links.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and a checksum that any change of the set alters."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
    return tuple(row)
