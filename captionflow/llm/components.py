"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among its neighbours and itself."""
    both = links.select("a", "b").union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _flatten(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("root"))
    return (down.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(smallest.select("a", F.col("root").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``links`` has BIGINT columns a and b; order, repeats and links to oneself
    don't matter.  The number of links never grows, and of each step only its
    row count and a checksum reach the driver.  Every step is checkpointed, so a
    lost executor costs one step at most.
    """
    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = df.filter("a <> b").distinct().checkpoint()
        state = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return df, tuple(state)

    links, state = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        before = state
        links, state = settled(_flatten(_towards_smallest(links)))
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
