"""Connected components of a large graph, by alternating star contractions.

Each round first links every node's larger neighbours to its smallest one
(large star), then does the same for the smaller neighbours (small star).
Both are one grouped minimum and one join that leaves the links of hubs where
they are, so no component, nor a hub's links, are ever gathered in one task, and the number of rounds grows with the logarithm of the longest
path.  Rounds are cut from their lineage in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.groups import join_groups
from pitwall.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component``: every node of ``links`` (``a``, ``b``) with the smallest node it reaches.

    Links with a null end and links of a node to itself are ignored; an empty
    table gives an empty table.
    """
    edges = materialize(_ordered(links))
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = materialize(_small_star(_large_star(edges)))
    ends = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    mix = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mix)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("links"))
    larger = join_groups(both.where("b > a"), materialize(least), ["a"], "links")
    return _ordered(larger.select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    edges = materialize(edges)
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links")))
    joined = join_groups(edges, least, ["a"], "links")
    return _ordered(
        joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    )
