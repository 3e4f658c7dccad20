"""Benchmark passages in documents, found by a multi-pattern search in the manner of Wu and Manber.

Words are the symbols.  Every run of ``window`` consecutive words of a benchmark
item is a pattern; an item with fewer words is one pattern of its own length.
Patterns of one length are searched together:

* a *shift table*, indexed by a hash of three consecutive words, says how far the
  search may move ahead because no pattern can end before that;
* where the shift is zero, the same hash selects the *bucket* of patterns that end
  with these words;
* each of them is compared with the text word by word.

The search walks many stretches of a batch of texts at the same time with numpy.
Patterns are broadcast in blocks whose text is at most ``block_bytes``.  Where one block
holds the benchmark, documents are neither stored nor shuffled.  For a larger one they are
numbered and stored once; each block then stores only the hits of its own patterns, by row
number, and the hits of all blocks are joined back in one go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.llm.words import LOWER_WORDS, named, unused_name, utf8
from tapflow.session import stored_df

WINDOW = 13
BLOCK_BYTES = 4 << 20
MATCHES = "n_words long, n_hit long, spans array<struct<start:int,end:int>>, items array<string>"

_MIX = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_STRETCH = 512
_PAIRS = 1 << 21


class PatternGroup:
    """All patterns of one length with their shift table and buckets."""

    def __init__(self, patterns: np.ndarray, owners: list[list[int]]):
        self.patterns, self.length = patterns, patterns.shape[1]
        self.owners = np.concatenate([np.array(o, np.int64) for o in owners])
        self.owner_start = np.concatenate([[0], np.cumsum([len(o) for o in owners])])
        self.block = min(3, self.length)
        self.bits = np.uint32(max(12, min(22, int(len(patterns)).bit_length() + 5)))
        self.shift = np.full(1 << int(self.bits), self.length - self.block + 1, np.int32)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._hash(patterns, end), self.length - 1 - end)
        last = self._hash(patterns, self.length - 1)
        self.order = np.argsort(last, kind="stable")
        self.bucket = np.concatenate([[0], np.cumsum(np.bincount(last, minlength=len(self.shift)))])

    def _mixed(self, columns: list[np.ndarray]) -> np.ndarray:
        h = np.zeros(len(columns[0]), np.uint32)
        for word, factor in zip(columns, _MIX, strict=False):
            h = (h ^ word.astype(np.uint32)) * factor
            h ^= h >> np.uint32(15)
        return (h >> (np.uint32(32) - self.bits)).astype(np.int64)

    def _hash(self, rows: np.ndarray, end: int) -> np.ndarray:
        return self._mixed([rows[:, end - i] for i in range(self.block)])

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(end position, pattern)`` of every occurrence in ``words``."""
        at = np.arange(self.length - 1, len(words), _STRETCH)
        until = np.minimum(at + _STRETCH, len(words))
        ends, buckets = [], []
        while len(at):
            block = self._mixed([words[at - i] for i in range(self.block)])
            step = self.shift[block]
            possible = step == 0
            ends.append(at[possible])
            buckets.append(block[possible])
            at = at + np.maximum(step, 1)
            left = at < until
            at, until = at[left], until[left]
        if not ends:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return self._compare(words, np.concatenate(ends), np.concatenate(buckets))

    def _compare(self, words, ends, buckets) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.bucket[buckets + 1] - self.bucket[buckets]
        found = []
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(_PAIRS, sizes.sum() + _PAIRS, _PAIRS))
        for lo, hi in zip([0, *cuts + 1], [*cuts + 1, len(ends)], strict=True):
            n = sizes[lo:hi]
            if not n.sum():
                continue
            end = np.repeat(ends[lo:hi], n)
            within = np.arange(len(end)) - np.repeat(np.cumsum(n) - n, n)
            pattern = self.order[np.repeat(self.bucket[buckets[lo:hi]], n) + within]
            for back in range(self.length):
                same = words[end - back] == self.patterns[pattern, self.length - 1 - back]
                end, pattern = end[same], pattern[same]
            found.append((end, pattern))
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([e for e, _ in found]), np.concatenate([p for _, p in found])


class BenchmarkSearch:
    """Finds the windows of benchmark items in batches of texts."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        #: Word numbers start at 1; 0 stands for any other word and matches nothing.
        self.numbers: dict[bytes, int] = {}
        self.ids = sorted({i for i, _ in items if i is not None})
        place = {i: n for n, i in enumerate(self.ids)}
        windows: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text)]
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                owners = windows.setdefault(size, {}).setdefault(tuple(words[start : start + size]), [])
                if item is not None:
                    owners.append(place[item])
        self.groups = [
            PatternGroup(np.array(list(found), np.int32), [sorted(set(o)) for o in found.values()])
            for found in windows.values()
        ]

    def matches(self, texts: list[bytes | None]) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Per text: its number of words, which of them are hit, the items found."""
        numbered = []
        for text in texts:
            words = _words(text)
            numbered.append(np.fromiter(map(self.numbers.get, words, _zeros()), np.int32, len(words)))
        sizes = np.array([len(n) for n in numbered], np.int64)
        starts = np.cumsum(sizes + 1) - sizes  # a 0 before each text: no match runs across texts
        joined = np.zeros(int(sizes.sum()) + len(texts) + 1, np.int32)
        for start, words in zip(starts, numbered, strict=True):
            joined[start : start + len(words)] = words
        edges = np.zeros(len(joined) + 1, np.int32)
        owned = [np.zeros((0, 2), np.int64)]
        for group in self.groups:
            end, pattern = group.search(joined)
            np.add.at(edges, end - group.length + 1, 1)
            np.add.at(edges, end + 1, -1)
            pairs = np.unique(np.stack([np.searchsorted(starts, end, "right") - 1, pattern], 1), axis=0)
            n = group.owner_start[pairs[:, 1] + 1] - group.owner_start[pairs[:, 1]]
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item = group.owners[np.repeat(group.owner_start[pairs[:, 1]], n) + within]
            owned.append(np.stack([np.repeat(pairs[:, 0], n), item], 1))
        hit = np.cumsum(edges) > 0
        items = np.unique(np.concatenate(owned), axis=0)
        first = np.searchsorted(items[:, 0], np.arange(len(texts) + 1))
        return [
            (int(sizes[i]), hit[starts[i] : starts[i] + sizes[i]], items[first[i] : first[i + 1], 1])
            for i in range(len(texts))
        ]


def _zeros() -> Iterator[int]:
    while True:
        yield 0


def _words(text: bytes | None) -> list[bytes]:
    return text.translate(LOWER_WORDS).split() if text else []


def _spans(hit: np.ndarray) -> list[dict[str, int]]:
    if not hit.any():
        return []
    edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2], strict=True)]


def _search_udf(search):
    @F.arrow_udf(MATCHES)
    def found(text: pa.Array) -> pa.Array:
        finder = search.value
        rows = []
        for n_words, hit, items in finder.matches(utf8(text)):
            ids = [finder.ids[i] for i in items]
            rows.append({"n_words": n_words, "n_hit": int(hit.sum()), "spans": _spans(hit), "items": ids})
        return pa.array(rows, _arrow_type())

    return found.asNondeterministic()  # else filters on the result run the search again


def _arrow_type() -> pa.DataType:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    return pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])


def _merged(n_words: Column, spans: Column, items: Column) -> Column:
    """One result from the sorted hits of several blocks of patterns."""
    joined = F.aggregate(
        spans,
        F.expr("cast(array() as array<struct<start:int,end:int>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(
                    F.struct(
                        F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                        F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return F.struct(
        n_words.alias("n_words"),
        F.aggregate(joined, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"),
        joined.alias("spans"),
        items.alias("items"),
    )


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    into: str = "matches",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` with one more column ``into``: where benchmark passages occur in ``text``.

    ``into`` holds ``n_words``, ``n_hit`` (words inside any occurrence), ``spans``
    (hit stretches as word positions, end exclusive) and ``items`` (ids as strings,
    sorted).  Words are runs of letters and digits with A-Z in lower case; characters
    beyond ASCII belong to words.  Null and empty texts have no words.  Repeated rows
    each get the same result.  An item without an id counts for hits but is not
    named; an empty benchmark hits nothing.  The name ``into`` must be free.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(item_text).cast("binary").alias("t"))
    size = items.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1

    def search(block: DataFrame) -> Callable[[Column], Column]:
        return _search_udf(spark.sparkContext.broadcast(BenchmarkSearch([(r.i, r.t) for r in block.collect()], window)))

    if blocks == 1:
        return documents.withColumn(into, search(items)(F.col(text)))
    row, of_row, found = (unused_name([*documents.columns, into], f"{into}_{n}") for n in ("row", "of_row", "found"))
    numbered = stored_df(documents.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    hits = []
    for b in range(blocks):  # one block's tables at a time in a worker's memory
        block = search(items.filter(F.pmod(F.xxhash64("t"), F.lit(blocks)) == b))
        matched = numbered.select(F.col(row).alias(of_row), block(F.col(text)).alias(found)).select(of_row, f"{found}.*")
        hits.append(stored_df(matched if b == 0 else matched.filter("n_hit > 0"), "benchmark_hits"))  # the first counts all words
    by_row = (
        reduce(DataFrame.unionByName, hits)
        .groupBy(of_row)
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .select(of_row, _merged(F.col("n_words"), F.col("spans"), F.col("items")).alias(into))
    )
    return numbered.join(by_row, F.col(row) == F.col(of_row)).select(*named(documents.columns), into)


def is_contaminated(matches: Column, least_percent: int = 5) -> Column:
    """True where benchmark passages make up ``least_percent`` of a document's words or more."""
    return (matches["n_hit"] > 0) & (100 * matches["n_hit"] >= least_percent * matches["n_words"])
