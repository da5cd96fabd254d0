"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``), whatever the graph's shape.

    ``component`` is the smallest node that can be reached. Two steps alternate until no
    edge changes: each node links its larger neighbours to its smallest one, then its
    smaller neighbours to the smallest of them. Paths halve with each pass, so a chain of
    n nodes takes about log n passes, and no node's neighbours are ever gathered in one row.
    Nulls link nothing; an edge from a node to itself makes a component of one.
    """
    edges = edges.where("a is not null and b is not null")
    alone = edges.where("a = b").select(F.col("a").alias("node"))
    links = materialize(_downward(edges))
    before = None
    while True:
        links = _to_smallest(links, both_ways=True)
        links = materialize(_to_smallest(links, both_ways=False))
        # Sums over all links: equal ones mean that the pass changed nothing.
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    centres = links.select(F.col("b").alias("node")).unionByName(alone).distinct().join(
        links.select(F.col("a").alias("node")), "node", "left_anti"
    )
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, from the larger to the smaller one."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the larger neighbours (``both_ways``) or the smaller ones of each node to the smallest."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    smallest = seen.groupBy("a").agg(F.min("b").alias("least"))
    if both_ways:
        moved = seen.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = seen.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(smallest.select("a", F.col("least").alias("b")))
    return _downward(moved)
