"""Fingerprints bit by bit, groups against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from tapflow.llm.simhash import near_duplicates, near_fingerprints, one_per_group, text_fingerprint


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, distance=2):
    """The smallest key reachable from each key."""
    root = dict.fromkeys(prints)
    for start in sorted(prints):
        todo = [start] if root[start] is None else []
        while todo:
            at = todo.pop()
            if root[at] is None:
                root[at] = start
                todo += [k for k, p in prints.items() if root[k] is None and (p ^ prints[at]).bit_count() <= distance]
    return root


def test_fingerprints(odd_documents):
    for r in odd_documents.collect():
        assert text_fingerprint(r.text.encode() if r.text is not None else None) == plain_fingerprint(r.text)


def test_long_text_fingerprint_is_counted_in_parts():
    text = " ".join(str(i * i % 7919) for i in range(70_000))
    assert text_fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_join_exactly_the_near_fingerprints(spark):
    r = random.Random(5)
    prints = [r.getrandbits(64) for _ in range(40)]
    for base in prints[:12]:  # chains and dense clusters around some of them
        for _ in range(25):
            base ^= 1 << r.choice((0, 10, 11, 31, 63, r.randrange(64)))
            prints.append(base ^ (1 << r.randrange(64)))
    prints = sorted(set(prints))
    table = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "p long")
    found = {p: p for p in prints}

    def top(p):
        while found[p] != p:
            p = found[p]
        return p

    for a, b in near_fingerprints(table, "p").collect():
        a, b = a % (1 << 64), b % (1 << 64)
        found[max(top(a), top(b))] = min(top(a), top(b))
    assert {p: top(p) for p in prints} == groups({p: p for p in prints})


def test_stored_documents(documents):
    rows = near_duplicates(documents).collect()
    assert len(rows) == documents.count()
    expected = groups({r.doc_id: r.fingerprint % (1 << 64) for r in rows})
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert len(set(expected.values())) < len(expected)


def test_odd_rows(odd_documents, no_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == 11
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].fingerprint == by_id[3].fingerprint == by_id[4].fingerprint == 0
    assert by_id[4].component_id == 2 and by_id[8].component_id == 1
    assert by_id[None].component_id is None
    kept = one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, None, 5, 6, 7}
    assert near_duplicates(no_documents).count() == 0


def test_bit_counts_of_many_rows():
    from tapflow.llm.simhash import _ones

    hashes = np.random.default_rng(1).integers(0, 1 << 64, 1021, np.uint64)
    assert _ones(hashes).tolist() == [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in range(64)]
