"""Near-duplicate documents by SimHash, joined through a Gray-ordered hierarchical index.

A fingerprint has 64 bits, one vote per shingle and bit.  Two fingerprints that
differ in at most ``distance`` bits agree in all but ``distance`` of six bit
segments.  The agreeing segments are the upper nodes of the index: they spread the
fingerprints over the cluster, and since at most 22 bits are left free below such a
node, no node can grow beyond a few million different fingerprints, however many
documents there are.  Below, each task sorts a node's fingerprints by Gray rank, so
that fingerprints with a common bit pattern lie together, and descends byte by byte
through pairs of groups.  Differences add up on the way; a pair of groups beyond
``distance`` is dropped with everything below it.

Equal fingerprints are one entry, so groups of copies cost nothing.  Each node
reports one link per member at most (a spanning forest), not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapflow.llm.words import LOWER, utf8
from tapflow.operators.components import connected_components
from tapflow.session import stored_df

SHINGLE_WORDS = 3
DISTANCE = 2
SEED = 42

_SEGMENTS = (11, 11, 11, 11, 10, 10)
_PAIRS = 1 << 20
_SHINGLES = 255 * 256


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    full = len(bits) // 255 * 255
    counts = bits[full:].sum(0, dtype=np.int64)
    if full:  # 255 rows at a time fit bytes
        counts += bits[:full].reshape(-1, 255, 64).sum(1, dtype=np.uint8).sum(0, dtype=np.int64)
    return counts


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text as an unsigned number; 0 without words."""
    words = text.translate(LOWER).split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)], strict=False))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    n, left, ones = len(words) - size + 1, len(words) - size + 1, np.zeros(64, np.int64)
    while left:
        part = min(left, _SHINGLES)
        ones += _ones(np.fromiter(hashes, np.uint64, part))
        left -= part
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprint_udf(shingle_words: int):
    @F.arrow_udf("long")
    def fingerprint(text: pa.Array) -> pa.Array:
        prints = np.fromiter((text_fingerprint(t, shingle_words) for t in utf8(text)), np.uint64, len(text))
        return pa.array(prints.view(np.int64))

    return fingerprint


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each 64-bit pattern in the reflected Gray order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _forest(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees that the links ``a``-``b`` connect; every root is its tree's first member."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def linked_roots(group: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the index of the first one that links lead to within its group.

    ``prints`` must be sorted by ``group`` and then by Gray rank.
    """
    root = np.arange(len(prints))
    new_group = np.concatenate([[True], group[1:] != group[:-1]])
    levels, byte = [np.flatnonzero(new_group)], []
    for depth in range(1, 9):
        top = prints >> np.uint64(64 - 8 * depth)
        levels.append(np.flatnonzero(new_group | np.concatenate([[True], top[1:] != top[:-1]])))
        byte.append((top[levels[-1]] & np.uint64(255)).astype(np.uint8))
    child = [np.append(np.searchsorted(low, up), len(low)) for up, low in zip(levels, levels[1:], strict=False)]
    nodes = np.arange(len(levels[0]))
    work = [(0, nodes, nodes, np.zeros(len(nodes), np.uint8))]
    while work:
        depth, a, b, differ = work.pop()
        if depth == 8:
            _forest(root, levels[8][a], levels[8][b])
            continue
        first, size = child[depth][:-1], np.diff(child[depth])
        pairs = size[a] * size[b]
        if pairs.sum() > _PAIRS and len(a) > 1:
            half = len(a) // 2
            work += [(depth, a[:half], b[:half], differ[:half]), (depth, a[half:], b[half:], differ[half:])]
            continue
        left = _expand(first[a], size[a])
        fan = np.repeat(size[b], size[a])
        right = _expand(np.repeat(first[b], size[a]), fan)
        left = np.repeat(left, fan)
        total = np.repeat(differ, pairs) + np.bitwise_count(byte[depth][left] ^ byte[depth][right])
        near = (total <= distance) & (left <= right)
        work.append((depth + 1, left[near], right[near], total[near]))
    return root


def _node_links(distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by upper node; a node's rows may span batches."""
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, batch.column(i).to_numpy()]) for i, h in enumerate(held)]
            if not len(rows[0]):
                continue
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
            done = last[-1] + 1 if len(last) else 0
            held = [r[done:] for r in rows]
            yield from _linked([r[:done] for r in rows], distance)
        yield from _linked(held, distance)

    return links


def _linked(rows: list[np.ndarray], distance: int) -> Iterator[pa.RecordBatch]:
    mask, key, prints = rows
    new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (key[1:] != key[:-1]), [True]])[: len(mask) + 1]
    shared = ~(new[:-1] & new[1:]) if len(mask) else np.zeros(0, bool)
    if not shared.any():
        return
    group, prints = np.cumsum(new[:-1])[shared], prints[shared].view(np.uint64)
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    root = linked_roots(group, prints, distance)
    linked = root != np.arange(len(root))
    yield pa.RecordBatch.from_arrays(
        [pa.array(prints[linked].view(np.int64)), pa.array(prints[root[linked]].view(np.int64))], ["a", "b"]
    )


def near_fingerprints(prints: DataFrame, column: str, distance: int = DISTANCE) -> DataFrame:
    """``(a, b)``: links that join all fingerprints within ``distance`` bits, directly or through others.

    ``prints`` holds different fingerprints, none of them null.
    """
    if not 0 <= distance < len(_SEGMENTS):
        raise ValueError(f"distance must be from 0 to {len(_SEGMENTS) - 1}")
    starts = np.cumsum((0, *_SEGMENTS))
    segment = [((1 << n) - 1) << int(s) for s, n in zip(starts, _SEGMENTS, strict=False)]
    masks = [sum(kept) for kept in combinations(segment, len(segment) - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return (
        prints.select(F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("mask", "bits"), column)
        .select(F.col("mask").cast("long").alias("mask"), F.col("bits").bitwiseAND(F.col(column)).alias("key"), column)
        .repartition("mask", "key")
        .sortWithinPartitions("mask", "key")
        .mapInArrow(_node_links(distance), "a long, b long")
    )


def near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    distance: int = DISTANCE,
) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id among the documents that links of at most
    ``distance`` differing bits lead to, the document itself included; it is null
    only where none of them has an id.  Null and empty texts have the fingerprint 0
    and are linked like any other.  Repeated rows each get a row.
    """
    rows = stored_df(
        documents.select(F.col(doc_id).alias("doc_id"), _fingerprint_udf(shingle_words)(F.col(text)).alias("fingerprint")),
        "fingerprints",
    )
    entries = stored_df(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_entries")
    roots = connected_components(near_fingerprints(entries, "fingerprint", distance), "a", "b")
    member = entries.join(roots, entries["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = member.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without near duplicates: of each group the document with the smallest id stays.

    Rows that repeat an id are one document and stay together.  Of a group in which
    no document has an id, all stay.
    """
    kept = (
        near_duplicates(documents, doc_id, text)
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .select(F.col("doc_id").alias("kept_id"))
        .distinct()
    )
    return documents.join(kept, documents[doc_id].eqNullSafe(kept["kept_id"]), "left_semi")
