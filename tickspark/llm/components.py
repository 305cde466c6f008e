"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node, as (node, root).

    ``links`` has the columns a and b of one orderable type; links to itself
    and nulls are ignored, repeated links count once.  Stars alternate: first
    every node's larger neighbours, then its smaller ones, move to its
    smallest neighbour, until nothing changes.  That takes a number of rounds
    that grows with the logarithm of the graph, keeps one row for each link at
    most and never gathers a node's neighbours.  Each round is checkpointed.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")) \
        .distinct().checkpoint()
    before = None
    while (state := _signature(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
        edges = moved.filter("u <> v").distinct().checkpoint()
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(F.shiftright(h, 20)), F.bit_xor(h)).first())
