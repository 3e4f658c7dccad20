"""Hard negatives against scoring every pair in plain numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapflow.llm import hard_negatives as module
from tapflow.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_negatives(rows):
    used = [(i, label, v) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels = np.array([r[0] for r in used]), np.array([r[1] for r in used])
    vectors = np.array([np.floor(256 * np.array(r[2], np.float32).astype(float)) for r in used]).astype(np.int64)
    out = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        others = order[labels[order] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = others[(30 * score[p] <= 100 * score[others]) & (100 * score[others] <= 90 * score[p])][:10]
            out += [tuple(map(int, (ids[a], ids[p], k, ids[i], score[p], score[i]))) for k, i in enumerate(near, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: tight clusters, copies, many lengths, and rows that take no part."""
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 8))
    rows = [
        (i, (r.choice([0.2, 1, 3]) * (centres[i % 12] + r.normal(scale=0.1, size=8))).tolist(), int(r.integers(4)))
        for i in range(900)
    ]
    rows += [(i, centres[0].tolist(), i % 2) for i in range(900, 1300)]
    rows += [(i, [0.0] * 8, 1) for i in range(1300, 1312)]
    bad = [None, float("nan"), float("inf")]
    return [*rows, (2000, None, 1), (2010, [1.0] * 8, None), *((2020 + 10 * i, [x] + [1.0] * 7, 1) for i, x in enumerate(bad))]


def test_equals_scoring_every_pair(spark, vectors):
    out = hard_negatives(spark.createDataFrame(vectors, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    expected = plain_negatives(vectors)
    assert len(expected) > 3000 and sorted(map(tuple, out.collect())) == expected


def test_coordinates_prune_without_loss():
    r = np.random.default_rng(2)
    vectors = np.floor(256 * np.repeat(r.normal(size=(40, 6)), 50, axis=0) + r.normal(scale=5, size=(2000, 6)))
    lengths = np.sqrt((vectors**2).sum(axis=1))
    bucket = module._Bucket(np.arange(2000), np.zeros(2000), vectors, lengths)
    pruned = 0
    for a in range(0, 2000, 50):
        floor = 0.97 * lengths[a] * bucket.longest
        found = bucket.candidates(vectors[a] / lengths[a], 0.97)
        right = set(np.flatnonzero(vectors @ vectors[a] >= floor))
        assert found is None or right <= set(found)
        pruned += found is not None and len(found) < 500
    assert pruned > 20


def test_repeated_ids_extra_columns_and_no_rows(spark, vectors):
    rows = vectors[:300]
    once = spark.createDataFrame(rows, SCHEMA)
    twice = once.unionByName(once).withColumn("id", F.lit("x")).withColumn("bounds", F.lit(1))
    assert sorted(map(tuple, hard_negatives(twice, F.col("vec_id") % 10 == 0).collect())) == plain_negatives(rows)
    assert hard_negatives(once.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert hard_negatives(once, F.lit(False)).collect() == []
