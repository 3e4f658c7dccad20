"""Card identity groups: tokens linked through shared account references.

The graph is bipartite: tokens on one side, account references on the other,
one edge per distinct ``(token, reference)``.  Groups are its connected components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapflow.functions.columns import norm_token
from tapflow.operators.components import connected_components


def reference_edges(card_token: DataFrame, tap: DataFrame) -> DataFrame:
    """Distinct ``(token, ref)``: references trimmed, case ignored, empty ones dropped."""
    def edges(df: DataFrame, ref: str) -> DataFrame:
        r = F.lower(F.trim(F.col(ref)))
        return df.filter(F.col(ref).isNotNull() & (r != "")).select(
            norm_token("token").alias("token"), r.alias("ref")
        )

    return edges(card_token, "par_reader").unionByName(edges(tap, "par")).distinct()


def connected_tokens(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(token, label)``: the smallest token reachable from each token."""
    links = edges.select(
        F.concat(F.lit("t"), "token").alias("token"), F.concat(F.lit("u"), "ref").alias("ref")
    )
    # The prefixes keep both kinds of node apart and let tokens sort first, so
    # the smallest node of a component is a token.
    found = (
        connected_components(links, "token", "ref")
        .filter(F.col("node").startswith("t"))
        .select(F.substring("node", 2, 1 << 30).alias("token"), F.substring("component", 2, 1 << 30).alias("found"))
    )
    return nodes.join(found, "token", "left").select("token", F.coalesce("found", "token").alias("label"))


def card_identity_groups(card_token: DataFrame, tap: DataFrame) -> DataFrame:
    """One row per token: its group (smallest token of the group) and the group's size."""
    nodes = (
        card_token.select(norm_token("token").alias("token"))
        .unionByName(tap.select(norm_token("token").alias("token")))
        .filter(F.col("token").isNotNull())
        .distinct()
    )
    labels = connected_tokens(nodes, reference_edges(card_token, tap))
    sizes = labels.groupBy(F.col("label").alias("group_id")).agg(F.count("*").alias("group_size"))
    return labels.select("token", F.col("label").alias("group_id")).join(sizes, "group_id").select(
        "token", "group_id", "group_size"
    )
