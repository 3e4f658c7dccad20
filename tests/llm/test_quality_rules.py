"""Quality measures against a plain count of words, lines and windows."""

from __future__ import annotations

import re

from tapflow.llm.quality_rules import MEASURES, beta_prior, judge_quality


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, covered = {}, set()
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered |= {p + k for p in places for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def check(table):
    rows = judge_quality(table, "judged").collect()
    assert len(rows) == table.count()
    for r in rows:
        q = r.judged
        assert tuple(q[m] for m in MEASURES) == expected(r.text)
        assert q.base_failed == (q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words)
        assert not (q.kept and q.base_failed)
    return rows


def test_stored_documents(documents):
    assert any(r.judged.n_repeat_words for r in check(documents))


def test_odd_rows(odd_documents, no_documents):
    rows = check(odd_documents)
    assert rows[0].__fields__ == [*odd_documents.columns, "judged"]
    assert check(no_documents) == []


def test_clean_documents_of_a_bad_host_stay(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    noisy = " ".join(f"word{i}**" for i in range(40))
    rows = [(i, "junk", "bad") for i in range(30)] + [(100, clean, "bad"), (101, noisy, "bad")]
    rows += [(200 + i, clean, "good") for i in range(30)] + [(300, noisy, "good")]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    kept = {r.doc_id: r.quality.kept for r in judged if r.doc_id >= 100}
    assert not kept.pop(101) and all(kept.values())


def test_evenly_mixed_hosts_lose_their_worst_documents(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    noisy, slightly = " ".join(f"word{i}**" for i in range(40)), f"{clean} *****"
    texts = [clean] * 17 + [noisy] * 2 + [slightly]
    rows = [(text, f"host{h}") for h in range(5) for text in texts]
    judged = judge_quality(spark.createDataFrame(rows, "text string, source string")).collect()
    assert all(r.quality.kept == (r.text != noisy) for r in judged)


def test_prior_shrinks_small_hosts(spark):
    hosts = spark.createDataFrame([("a", 1000, 500), ("b", 1000, 100), ("c", 1000, 0), ("d", 1, 1)], "host string, n long, failed long")
    a, b = beta_prior(hosts)
    assert 0.1 < a / (a + b) < 0.3
    assert (1 + a) / (1 + a + b) < 0.9
    assert beta_prior(hosts.limit(0)) == (1.0, 1.0)


def test_any_other_column_names(spark):
    documents = spark.createDataFrame([("some text", "a", 1, 2, 3)], "text string, source string, quality_host_rate int, `a.b` int, quality_host_ int")
    out = judge_quality(documents)
    assert out.columns == [*documents.columns, "quality"] and out.first().quality.n_words == 2
