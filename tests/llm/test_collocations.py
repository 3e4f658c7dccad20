"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tapflow.llm import collocations as module
from tapflow.llm.collocations import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, top=2000, least=10, most=3):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            counts.update((lang, tuple(found[i : i + k])) for k in range(1, most + 1) for i in range(len(found) - k + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    covers = Counter()
    for (lang, p), a in frequent.items():
        for k in range(2, len(p)):
            for i in range(len(p) - k + 1):
                covers[lang, p[i : i + k]] = max(covers[lang, p[i : i + k]], a)
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if not covers[lang, p] or 100 * covers[lang, p] < 50 * a:
            parts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((1_000_000 * a * a // (x * y), k) for k, (x, y) in enumerate(parts))
            found[lang].append((-score, -a, " ".join(p).encode(), *parts[k]))
    return sorted(
        (lang, rank, p.decode(), -a, x, y, words[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, p, x, y) in enumerate(sorted(own)[:top], 1)
    )


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: few words, so that many phrases repeat, and every separator."""
    r = random.Random(1)
    words = "the The New york über cat sat on mat x ñ 東京".split()
    ends = [" ", "  ", "\t", " ", " ", ". ", ",", "\n", "\r\n", "\v", ";", "! ", " "]
    rows = [
        (r.choice(["en", "de", "und", None]), "".join(r.choice(words) + r.choice(ends) for _ in range(r.randrange(120))))
        for _ in range(300)
    ]
    return [*rows, ("en", None), (None, ""), ("fr", "..."), ("en", "y " * 500)]


def test_equals_counting_every_phrase(spark, texts):
    documents = spark.createDataFrame(texts, "lang string, text string").repartition(6)
    out = collocations(documents)
    assert out.columns == COLUMNS
    assert sorted(map(tuple, out.collect())) == plain_collocations(texts)
    few = collocations(documents, most_words=4, least_count=25, top=20, shards=2)
    assert sorted(map(tuple, few.collect())) == plain_collocations(texts, top=20, least=25, most=4)


def test_phrases_across_parts_of_a_long_text(texts, monkeypatch):
    """Parts of seven words give the same phrases as the whole text."""
    import pyarrow as pa

    def counted():
        batch = pa.record_batch([pa.array(["en"]), pa.array([" ".join(t or "" for _, t in texts)])], ["lang", "text"])
        found = Counter()
        for _, words in module._by_language(batch, 3):
            for hashes, there in words.phrases(3):
                found.update(hashes[there].tolist())
        return found

    whole = counted()
    monkeypatch.setattr(module, "_WORDS", 7)
    assert counted() == whole


def test_large_counts_stay_exact(spark):
    n = 3_000_000_000_019
    rows = [("en", "a b", n), ("en", "a", n + 1), ("en", "b", n + 7)]
    cut = module.weakest_cuts(spark.createDataFrame(rows, "lang string, phrase string, n long")).first()["cut"]
    assert int(cut["score"]) == 1_000_000 * n * n // ((n + 1) * (n + 7))


def test_odd_and_missing_documents(spark, odd_documents, no_documents):
    rows = [(r["lang"], r["text"]) for r in odd_documents.collect()]
    assert sorted(map(tuple, collocations(odd_documents).collect())) == plain_collocations(rows)
    assert collocations(no_documents).collect() == []
