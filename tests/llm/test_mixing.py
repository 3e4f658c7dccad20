"""Mixing sources: targets against a plain version, thresholds on made-up documents."""

from __future__ import annotations

import pytest

from tapflow.llm.mixing import mix_sources

SCHEMA = "doc_id long, text string, source string"


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rate = (total - sum(most * sizes[s] for s in full)) / (sum(weight[s] for s in names if s not in full) or 1)
        more = {s for s in names if s not in full and most * sizes[s] < rate * weight[s]}
        if not more:
            return {s: most * sizes[s] if s in full else rate * weight[s] for s in names}
        full |= more


def mixed(documents, **options):
    return [(r["doc_id"], r["source"], r["mix"]) for r in mix_sources(documents, **options).collect()]


def test_targets_are_shared_by_weight_and_met(spark):
    counts = {"b": 300, "a": 40, "Z": 900, None: 20, "é": 500, "c": 3}
    rows = [(i, "w " * (1 + (7 * i) % 50), s) for s, n in counts.items() for i in range(hash_free(s), hash_free(s) + n)]
    out = mixed(spark.createDataFrame(rows, SCHEMA))
    sizes = {s: sum(len(t.split()) for _, t, of in rows if of == s) for s in counts}
    targets = plain_targets(sizes)
    assert len(out) == len(rows)
    for source in counts:
        own = [m for _, s, m in out if s == source]
        assert {m["source_size"] for m in own} == {sizes[source]}
        assert own[0]["target"] == pytest.approx(targets[source])
        assert abs(sum(m["size"] * m["repeats"] for m in own) - targets[source]) <= 25
        assert len({m["repeats"] for m in own}) <= 2 and max(m["repeats"] for m in own) <= 3


def hash_free(source: str | None) -> int:
    """A number range of its own for each source."""
    return 10_000 * (sum(map(ord, source)) if source else 1)


def test_partitions_do_not_change_the_choice(spark, documents):
    one = sorted((i, m["repeats"]) for i, _, m in mixed(documents.coalesce(1), keep=["doc_id", "source"]))
    many = sorted((i, m["repeats"]) for i, _, m in mixed(documents.repartition(7), keep=["doc_id", "source"]))
    assert one == many


def test_copies_of_one_row_are_split_between_repeats(spark):
    rows = [(1, "the same five words here", "a")] * 400 + [(2, "word " * 2000, "b")]
    out = mixed(spark.createDataFrame(rows, SCHEMA))
    own = [m for _, s, m in out if s == "a"]
    assert abs(sum(m["size"] * m["repeats"] for m in own) - own[0]["target"]) <= 5 * 3
    assert {m["repeats"] for m in own} == {0, 1}


def test_odd_and_missing_documents(spark, odd_documents, no_documents):
    out = mix_sources(odd_documents)
    assert out.columns == [*odd_documents.columns, "mix"] and out.count() == odd_documents.count()
    assert {r["mix"]["size"] for r in out.filter("text is null or trim(text) = ''").collect()} == {0}
    assert mix_sources(no_documents).collect() == []
    wordless = spark.createDataFrame([(1, None, "a"), (2, " ", None)], SCHEMA)
    assert {tuple(m) for _, _, m in mixed(wordless)} == {(0, 0, 0.0, 0)}
