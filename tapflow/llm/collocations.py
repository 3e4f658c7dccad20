"""Phrases whose words stand together more often than their frequencies explain.

Counted in two passes over the texts, as too many different phrases occur to count them all at once:

1. The documents are dealt to a few shards.  A phrase that is frequent overall is frequent in
   one of them at proportionally lower support.  Each shard is mined completely: hashes of all its
   phrases are shuffled by value and those with enough copies are marked in a bit map.  The map unites what any
   shard found.  Its size is fixed, so it can be sent to every worker; a full one lets more
   phrases pass and loses none.
2. Phrases that the map holds are counted over all documents, as text and exactly.

A phrase passes the second step only if its shorter parts do.  Words and phrases of different languages are
told apart throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapflow.llm.words import LOWER, utf8
from tapflow.session import stored_df

MOST_WORDS = 3
LEAST_COUNT = 10
COVERED_PERCENT = 50
TOP = 2000
NO_LANGUAGE = "und"
SHARDS = 4

#: Bits of the map: in a slice and at most.
_SLICE_BITS = 1 << 21
_MOST_BITS = 1 << 28
#: Words looked at together; keeps the arrays of a task small whatever the length of a text.
_WORDS = 1 << 20
_MARK = b"."
_PIECES = bytes(_MARK[0] if chr(c) in ".,;:!?\n\v\f\r" else c for c in LOWER)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """Consecutive words of one language: their different ``words``, and for every place its word's number and whether it is one."""

    def __init__(self, words: list[bytes], seed: int, starts: int):
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        self.words, self.starts = encoded.dictionary, starts
        self.ids = encoded.indices.to_numpy()
        different = self.words.to_pylist()
        hashes = np.fromiter(map(xxh64_intdigest, different, repeat(seed)), np.uint64, len(different))
        self.hashes = hashes[self.ids]
        self.is_word = np.fromiter((w != _MARK for w in different), bool, len(different))[self.ids]

    def phrases(self, most_words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one word, two and so on: the hash of the phrase from each place on, and whether there is one."""
        hashes, there = self.hashes, self.is_word
        for n in range(1, most_words + 1):
            if n > 1:
                hashes = hashes[:-1] * _FACTOR + self.hashes[n - 1 :]
                there = there[:-1] & self.is_word[n - 1 :]
            yield hashes[: self.starts], there[: self.starts]


def _by_language(batch: pa.RecordBatch, most_words: int) -> Iterator[tuple[bytes, _Words]]:
    """The words of a batch of languages and texts, some at a time; phrases may run over the end of a part."""
    texts: dict[bytes, list[bytes]] = {}
    for lang, text in zip(utf8(batch.column(0)), utf8(batch.column(1)), strict=True):
        texts.setdefault(lang, []).append(text or b"")
    for lang, own in texts.items():
        words = _MARK.join(own).translate(_PIECES).replace(_MARK, b" . ").split()
        for i in range(0, len(words), _WORDS):
            part = words[i : i + _WORDS + most_words - 1]
            yield lang, _Words(part, xxh64_intdigest(lang), min(_WORDS, len(words) - i))


def _slice_bits(slices: int) -> int:
    """Bits of the map in each slice: the map grows with the number of slices up to a fixed size."""
    return min(_SLICE_BITS, _MOST_BITS // slices // 8 * 8)


def _spread(hashes: np.ndarray, slices: int) -> np.ndarray:
    """Where hashes lie in the map: the slice in the upper half, the fraction of it that lies before in the lower."""
    return ((hashes >> np.uint64(20)) * np.uint64(slices)) >> np.uint64(12)


def _places(spread: np.ndarray, width: int) -> np.ndarray:
    """The bits of a map of slices of ``width`` bits."""
    fraction = spread & np.uint64(0xFFFFFFFF)
    return (spread >> np.uint64(32)) * np.uint64(width) + (fraction * np.uint64(width) >> np.uint64(32))


def _phrase_hashes(most_words: int, shards: int, support: int, slices: int):
    bounds = np.arange(1, slices, dtype=np.uint64) << np.uint64(32)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per slice of the map the hashes that fall into it, each as often as it occurs but ``support`` times at most."""
        shard = TaskContext.get().partitionId() % shards
        for batch in batches:
            for _, words in _by_language(batch, most_words):
                found = _spread(np.concatenate([h[there] for h, there in words.phrases(most_words)]), slices)
                found.sort()
                surplus = np.zeros(len(found), bool)
                surplus[support:] = found[support:] == found[:-support]
                found = found[~surplus]
                parts = np.split(found.astype(np.uint32), np.searchsorted(found, bounds))
                rows = [(i, x.tobytes()) for i, x in enumerate(parts) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _ in rows], pa.int32()), pa.array([shard] * len(rows), pa.int32()),
                     pa.array([x for _, x in rows], pa.binary())],
                    ["slice", "shard", "hashes"],
                )

    return hashes


def _marks(support: int, slices: int):
    width = _slice_bits(slices)

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A slice of the map: what occurs ``support`` times in any shard."""
        found: dict[tuple[int, int], list[bytes]] = {}
        for batch in batches:
            for key in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                found.setdefault(key[:2], []).append(key[2])
        maps: dict[int, np.ndarray] = {}
        for (part, _), hashes in found.items():
            values = np.frombuffer(b"".join(hashes), np.uint32).copy()
            values.sort()
            last = values[support - 1 :]
            marked = maps.setdefault(part, np.zeros(width, bool))
            marked[_places(last[last == values[: len(last)]].astype(np.uint64), width)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(maps), pa.int32()), pa.array([np.packbits(m).tobytes() for m in maps.values()], pa.binary())],
            ["slice", "marks"],
        )

    return marks


def _phrase_counts(most_words: int, slices: int, marks):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``(lang, phrase, n)`` for phrases that the map holds; with a null phrase the number of words."""
        bits = np.frombuffer(marks.value, np.uint8)
        for batch in batches:
            for lang, words in _by_language(batch, most_words):
                total, group = 0, np.zeros(words.starts, np.int64)
                for n, (hashes, there) in enumerate(words.phrases(most_words), 1):
                    total = total or int(there.sum())
                    at = np.flatnonzero(there & (group[: len(there)] >= 0))
                    place = _places(_spread(hashes[at], slices), _slice_bits(slices))
                    at = at[(bits[place >> np.uint64(3)] << (place & np.uint64(7)).astype(np.uint8)) & 128 > 0]
                    _, first, own, times = np.unique(
                        group[at] << 32 | words.ids[at + n - 1], return_index=True, return_inverse=True, return_counts=True
                    )
                    group = np.full(words.starts, -1)
                    group[at] = own
                    parts = [words.words.take(pa.array(words.ids[at[first] + k])) for k in range(n)]
                    yield _counted(lang, pc.binary_join_element_wise(*parts, b" "), pa.array(times, pa.int64()))
                yield _counted(lang, pa.array([None], pa.binary()), pa.array([total], pa.int64()))

    return counts


def _counted(lang: bytes, phrases: pa.Array, times: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.binary()), phrases, times], ["lang", "phrase", "n"])


def frequent_phrases(
    texts: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT, shards: int = SHARDS
) -> DataFrame:
    """``(lang, phrase, n)``: words and phrases of ``texts`` (``lang``, ``text``) that occur ``least_count`` times.

    The number of all words of a language is in a row of its own with a null ``phrase``.
    """
    spark = texts.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    support = -(-least_count // shards)
    found = (
        texts.mapInArrow(_phrase_hashes(most_words, shards, support, slices), "slice int, shard int, hashes binary")
        .repartitionById(slices, "slice")
        .mapInArrow(_marks(support, slices), "slice int, marks binary")
    )
    marks = np.zeros((slices, _slice_bits(slices) // 8), np.uint8)
    for row in found.collect():  # the map, which has a fixed size
        marks[row["slice"]] = np.frombuffer(row["marks"], np.uint8)
    shared = spark.sparkContext.broadcast(marks.tobytes())
    return (
        texts.mapInArrow(_phrase_counts(most_words, slices, shared), "lang binary, phrase binary, n long")
        .groupBy(F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("n").alias("n"))
        .filter(F.col("phrase").isNull() | (F.col("n") >= least_count))
    )


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(16,0)")


def _phrase(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, a, cut)`` for phrases of several words, with the ``cut`` that explains them best.

    A cut after the first ``k`` words gives ``l`` and ``r``, the counts of the parts, and a
    ``score``: a million times ``a * a / (l * r)``, rounded down.  The lowest score counts, of equal ones the smallest ``k``.
    """
    words, k = F.split("phrase", " "), F.col("k")
    parts = phrases.select("lang", F.col("phrase").alias("part"), F.col("n"))
    cuts = phrases.filter(F.size(words) > 1).select(
        "lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    )
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (_exact("a") * _exact("a")), _exact("l") * _exact("r"))
    return (
        cuts.withColumn("part", _phrase(F.col("words"), F.lit(1), k))
        .join(parts.withColumnRenamed("n", "l"), ["lang", "part"])
        .withColumn("part", _phrase(F.col("words"), k + 1, F.size("words") - k))
        .join(parts.withColumnRenamed("n", "r"), ["lang", "part"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )


def longest_covers(phrases: DataFrame) -> DataFrame:
    """``(lang, inner, cover)``: phrases of several words inside longer ones, with the count of the most frequent of these."""
    size, start = F.size("words"), F.col("start")
    return (
        phrases.select("lang", "n", F.split("phrase", " ").alias("words"))
        .filter(size > 2)
        .select("lang", "n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("lang", "n", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
        .groupBy("lang", _phrase(F.col("words"), start, F.col("length")).alias("inner"))
        .agg(F.max("n").alias("cover"))
    )


def collocations(
    documents: DataFrame,
    text: str = "text",
    lang: str = "lang",
    most_words: int = MOST_WORDS,
    least_count: int = LEAST_COUNT,
    top: int = TOP,
    shards: int = SHARDS,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z count as a-z; ``.,;:!?`` and line breaks end a phrase, blanks and tabs a word.  ``a`` is how often the phrase
    occurs, ``l``, ``r`` and ``score`` are those of its weakest cut, ``n`` is the number of words of the language.  A
    phrase is left out if a longer one has half its occurrences.  Higher scores come first, then
    frequent phrases, then by code point.  Documents without a language are one language,
    ``und``.  Null and empty texts have no words; repeated rows count each time.
    """
    texts = documents.select(F.coalesce(lang, F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    counted = stored_df(frequent_phrases(texts, most_words, least_count, shards), "phrase_counts")
    phrases = counted.filter(F.col("phrase").isNotNull())
    covers = longest_covers(phrases).select("lang", F.col("inner").alias("phrase"), "cover")
    free = F.col("cover").isNull() | (100 * F.col("cover") < COVERED_PERCENT * F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        weakest_cuts(phrases)
        .join(covers, ["lang", "phrase"], "left")
        .filter(free)
        .select("lang", "phrase", "a", "cut.l", "cut.r", F.col("cut.score").cast("long").alias("score"))
        .withColumn("rank", F.row_number().over(order).cast("long"))
        .filter(F.col("rank") <= top)
    )
    totals = counted.filter(F.col("phrase").isNull()).select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
