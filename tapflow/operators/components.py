"""Connected components of a graph given as an edge table.

Alternates two star operations until nothing changes.  Every edge points from
its larger to its smaller node.  The *large* step moves a node's larger
neighbours to the smallest node it knows; the *small* step links the smaller
neighbours of a node to the smallest of them.  Both keep the components as they
are, and the number of rounds grows with the logarithm of a component's size
even for long chains, so there is no limit on rounds.  A step is one combined
aggregation and one join with at most one match per row, which is split among tasks for a
node with very many neighbours.  Each round's edges are written to the
shared work folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapflow.session import stored_df


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node its smallest neighbour; stored, which lets Spark split the joins with it for large hubs."""
    return stored_df(edges.groupBy(F.col("node").alias("hub")).agg(F.min("to").alias("smallest")), "components")


def _star_round(edges: DataFrame) -> DataFrame:
    low = _smallest(edges)
    large = edges.join(low, edges["to"] == low["hub"], "left").select(
        "node", F.coalesce("smallest", "to").alias("to")
    )
    low = _smallest(large)
    relinked = (
        large.join(low, large["node"] == low["hub"])
        .filter(F.col("to") != F.col("smallest"))
        .select(F.col("to").alias("node"), F.col("smallest").alias("to"))
    )
    return relinked.unionByName(low.select(F.col("hub").alias("node"), F.col("smallest").alias("to"))).distinct()


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node reachable.  Edges with a null end and
    edges from a node to itself are ignored; repeated edges count once.
    """
    a, b = F.col(left), F.col(right)
    links = stored_df(
        edges.filter(a != b)
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct(),
        "components",
    )
    before, now = None, _summary(links)
    while now != before:
        links = stored_df(_star_round(links), "components")
        before, now = now, _summary(links)
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)
