"""Connected components of a graph given as a table of edges.

Alternates two steps until the edges stop changing. First every node tells
its larger neighbours the least node it knows; then every node tells its
smaller ones. Both keep the components whole, and in the end each node has one
edge, to the least node of its component. Long chains shrink by a factor per
round, so rounds grow with the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.session import RunTables


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component: for every node of ``edges`` (columns a, b), the least node it is connected with.

    Nodes may be of any type with an order. Edges may repeat, run either way
    or join a node to itself; edges with a null end are left out.
    """
    tables = RunTables(edges.sparkSession, "components")
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    alone = tables.store(edges.where("a = b").select(F.col("a").alias("node")).distinct(), "alone")
    links = tables.store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    state, rounds = _summary(links), 0
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outward = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = outward.groupBy("a").agg(F.min("b").alias("m"))
        inward = outward.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        rounds += 1
        links = tables.store(inward.union(least.select("a", F.col("m").alias("b"))).distinct(), f"links-{rounds}")
        tables.drop(f"links-{rounds - 1}")
        before, state = state, _summary(links)
        if state == before:
            break
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select("b").union(alone).distinct().join(links.select(F.col("a").alias("b")), "b", "left_anti")
    return found.union(roots.select("b", "b"))


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed.cast("decimal(38,0)"))).first())
