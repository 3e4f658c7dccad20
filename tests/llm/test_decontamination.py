"""Benchmark passages against a direct comparison of all windows."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tapflow.llm import decontamination
from tapflow.llm.decontamination import benchmark_matches, is_contaminated
from tapflow.session import stored_df

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))


def expected(text, items, window=13):
    found, hit, ids = words(text), set(), set()
    places = {}
    for item, passage in items:
        w = words(passage)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            places.setdefault(size, {}).setdefault(tuple(w[i : i + size]), set()).add(item)
    for size, windows in places.items():
        for i in range(len(found) - size + 1):
            owners = windows.get(tuple(found[i : i + size]))
            if owners:
                hit |= set(range(i, i + size))
                ids |= {str(o) for o in owners if o is not None}
    return len(found), len(hit), sorted(ids)


def check(documents, benchmark, **options):
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    rows = benchmark_matches(documents, benchmark, "benchmark_found", **options).collect()
    assert len(rows) == documents.count()
    for r in rows:
        m = r.benchmark_found
        assert (m.n_words, m.n_hit, m["items"]) == expected(r.text, items)
        assert sum(s.end - s.start for s in m.spans) == m.n_hit
    return rows


def test_stored_documents(spark, documents, tables_dir):
    rows = check(documents.filter("doc_id < 400"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    assert any(r.benchmark_found.n_hit for r in rows)


def test_short_items_odd_rows_and_blocks(spark, odd_documents, monkeypatch):
    texts = [r.text for r in odd_documents.collect()]
    items = [
        (1, "River STONE"), (2, "42"), (3, None), (4, ""), (None, "über 42"), (5, " ".join(texts[0].split()[5:30])),
        (6, " ".join(texts[0].split()[5:30])), (7, texts[8][:2000]), (7, "x" * 50_000), (10, "under a repeated id"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = check(odd_documents, benchmark)
    assert odd_documents.columns + ["benchmark_found"] == whole[0].__fields__
    stored = []
    monkeypatch.setattr(decontamination, "stored_df", lambda df, job: stored.append(df.columns) or stored_df(df, job))
    by_block = check(odd_documents, benchmark, block_bytes=5_000)
    assert sorted(map(str, whole)) == sorted(map(str, by_block))
    assert len(stored) > 10 and sum("text" in columns for columns in stored) == 1


def test_no_items_and_no_documents(spark, odd_documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert all(r.benchmark_found.n_hit == 0 for r in check(odd_documents, nothing))
    assert check(no_documents, spark.createDataFrame([(1, "a b")], "item_id long, text string")) == []


def test_contaminated_from_one_word_in_twenty(spark):
    rows = spark.createDataFrame([(1, 20), (1, 21), (0, 0), (2, 40)], "n_hit long, n_words long")
    judged = rows.select(F.struct("*").alias("m")).select(is_contaminated(F.col("m")).alias("c")).collect()
    assert [r.c for r in judged] == [True, False, False, True]
