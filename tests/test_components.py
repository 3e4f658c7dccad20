"""Connected components of chains and hubs."""

from __future__ import annotations

import random

from conftest import executed_plan

from tapflow.operators.components import _star_round, connected_components


def test_long_shuffled_chain_hub_and_odd_edges(spark):
    r = random.Random(1)
    chain = list(range(1000, 1300))
    r.shuffle(chain)
    edges = list(zip(chain, chain[1:], strict=False))
    edges += [(5, leaf) for leaf in range(100, 160)] + [(159, 5), (3, 159)]
    edges += [(7, 7), (None, 8), (9, None), (20, 21), (20, 21), (21, 20)]
    r.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    expected = {n: 1000 for n in chain} | {n: 3 for n in (3, 5, *range(100, 160))} | {20: 20, 21: 20}
    assert len(found) == len(expected)
    assert {row.node: row.component for row in found} == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_a_large_hub_is_split_among_tasks(spark, small_splits):
    links = spark.range(20_000, numPartitions=8).selectExpr("id + 10 AS node", "if(id % 50 = 0, id, 1L) AS to")
    assert "skew=true" in executed_plan(_star_round(links))
