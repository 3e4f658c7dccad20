"""Hard negatives by exact inner-product search with coordinate pruning.

A hard negative of an anchor is a vector of another label that is nearly as close to it as one
of its positives, the closest vectors of its own label.  Both come from the same search for the
best scores within given bounds.

The vectors are dealt evenly to groups.  A task holds one group and lets the anchors pass by, so a common
label or vector is never gathered in one place.  It sorts the group by length into buckets and takes the longest
first.  The best scores found so far tell which angle a vector of the next bucket must keep to the
anchor.  That leaves a range of values for every coordinate: sorted lists of the
coordinates give the vectors inside the ranges of the anchor's largest coordinates, and only these are scored.  Where the
ranges leave most vectors, the whole bucket is scored instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapflow.session import stored_df

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: Least and highest score of a negative in per cent of the positive's.
BAND_PERCENT = (30, 90)

#: Numbers in the vectors that a task holds.
_GROUP_VALUES = 1 << 22
_BUCKETS = (256, 1024, 4096)
_ANCHORS = 512
_FOCUS = 3
_LEAST, _MOST = -(1 << 62), 1 << 62


class _Bucket:
    """Vectors of similar length."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths.max()
        unit = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.lists = np.take_along_axis(unit, self.order, axis=0).T.copy()
        self.unit = unit

    def candidates(self, unit: np.ndarray, cosine: float) -> np.ndarray | None:
        """The vectors whose coordinates allow at least this cosine with ``unit``; None if most do."""
        focus = np.argsort(-np.abs(unit))[:_FOCUS]
        own, spread = np.arccos(np.clip(unit[focus], -1, 1)), np.arccos(cosine)
        low = np.cos(np.minimum(own + spread, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - spread, 0)) + 1e-9
        ends = [np.searchsorted(self.lists[f], (a, b)) for f, a, b in zip(focus, low, high, strict=True)]
        sizes = [b - a for a, b in ends]
        first = int(np.argmin(sizes))
        if 2 * sizes[first] > len(self.ids):
            return None
        found = self.order[slice(*ends[first]), focus[first]]
        near = self.unit[found[:, None], focus]
        return found[((near >= low) & (near <= high)).all(axis=1)]

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, floors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """``(anchor, vector, score)`` of all pairs that reach the anchor's floor, and some that don't."""
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.nan_to_num(floors / (lengths * self.longest), nan=0.0, posinf=2.0, neginf=0.0)
        whole = cosine <= 1e-9
        for a in np.flatnonzero(~whole & (cosine <= 1 + 1e-9)):
            found = self.candidates(anchors[a] / lengths[a], min(cosine[a], 1.0))
            if found is None:
                whole[a] = True
            elif len(found):
                yield np.full(len(found), a), found, _product(anchors[a : a + 1], self.vectors[found])[0]
        at = np.flatnonzero(whole)
        if len(at):
            scores = _product(anchors[at], self.vectors)
            a, v = np.nonzero(scores >= floors[at][:, None])
            yield at[a], v, scores[a, v]


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the first ``k`` of each key, by descending score and ascending id."""
    order = np.lexsort((ids, -scores, keys))
    keys = keys[order]
    start = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    place = np.arange(len(keys)) - np.repeat(start, np.diff(np.append(start, len(keys))))
    return order[place < k]


def _search(buckets: list[_Bucket], anchors: dict[str, np.ndarray], same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """``(bound, id, score)``: the first ``k`` vectors of the group for each of the anchors' bounds."""
    of, low, high = anchors["of"], anchors["low"], anchors["high"]
    found = tuple(np.zeros(0, np.int64) for _ in range(3))
    least = low.copy()
    lengths = np.sqrt((anchors["vectors"] ** 2).sum(axis=1))
    for bucket in buckets:
        floors = np.full(len(lengths), _MOST)
        np.minimum.at(floors, of, least)
        for a, v, score in bucket.scores(anchors["vectors"], lengths, floors):
            fits = ((bucket.labels[v] == anchors["labels"][a]) == same_label) & (bucket.ids[v] != anchors["ids"][a])
            a, v, score = a[fits], v[fits], score[fits]
            # Every anchor's bounds are next to each other.
            begin, end = np.searchsorted(of, a), np.searchsorted(of, a, "right")
            for i in range(int((end - begin).max(initial=0))):
                bound = begin + i
                own = bound < end
                own[own] = (score[own] >= least[bound[own]]) & (score[own] <= high[bound[own]])
                found = tuple(np.concatenate(x) for x in zip(found, (bound[own], bucket.ids[v[own]], score[own]), strict=True))
        best = _first(found[0], found[2], found[1], k)
        found = tuple(x[best] for x in found)
        full = np.flatnonzero(np.bincount(found[0], minlength=len(low)) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        least[full] = np.maximum(least[full], found[2][last])
    return found


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of numbers; shorter ones end with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _buckets(rows: pa.Table, dims: int) -> list[_Bucket]:
    ids = rows["id"].to_numpy()
    rows = rows.take(np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])))
    vectors = _matrix(rows["vector"].combine_chunks(), dims)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    order, start, buckets = np.argsort(-lengths, kind="stable"), 0, []
    while start < len(order):
        at = order[start : start + _BUCKETS[min(len(buckets), len(_BUCKETS) - 1)]]
        buckets.append(_Bucket(rows["id"].to_numpy()[at], rows["label"].to_numpy()[at], vectors[at], lengths[at]))
        start += len(at)
    return buckets


def _group_search(dims: int, same_label: bool, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A partition is one group: its vectors first, then all anchors."""
        held, buckets = [], None
        for batch in batches:
            bounds = batch.column("bounds")
            if buckets is None:
                held.append(batch.filter(bounds.is_null()).select(["id", "label", "vector"]))
                if bounds.null_count == len(bounds):
                    continue
                rows = pa.Table.from_batches(held)
                buckets, held = _buckets(rows, dims) if len(rows) else [], []
            batch = batch.filter(bounds.is_valid())
            for i in range(0, len(batch), _ANCHORS):
                part = batch.slice(i, _ANCHORS)
                bounds = part.column("bounds")
                low, high = bounds.flatten().field("low").to_numpy(), bounds.flatten().field("high").to_numpy()
                anchors = {
                    "ids": part.column("id").to_numpy(),
                    "labels": part.column("label").to_numpy(),
                    "vectors": _matrix(part.column("vector"), dims),
                    "of": np.repeat(np.arange(len(part)), bounds.value_lengths().to_numpy()),
                    "low": low,
                    "high": high,
                }
                bound, found, score = _search(buckets, anchors, same_label, k)
                of = anchors["of"][bound]
                number = bound - np.searchsorted(anchors["of"], of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (anchors["ids"][of], number, found, score)], ["anchor", "bound", "found", "score"]
                )

    return search


def best_in_bounds(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(anchor, bound, found, score, rank)``: the first ``k`` of ``vectors`` for every bound of every anchor.

    Both have ``id``, ``label`` and ``vector``, whole numbers; ``anchors`` also have
    ``bounds``, an array of ``low`` and ``high`` scores.  Higher scores come first, then smaller ids.  An anchor never finds itself.
    """
    spark = vectors.sparkSession
    n, dims = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    groups = max(2 * spark.sparkContext.defaultParallelism, n * dims // _GROUP_VALUES)
    rows = vectors.select(
        F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), "id", "label", "vector",
        F.lit(None).cast(anchors.schema["bounds"].dataType).alias("bounds"),
    )
    asking = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "id", "label", "vector", "bounds")
    found = (
        rows.unionByName(asking)
        .repartitionById(groups, "group")
        .sortWithinPartitions(F.col("bounds").isNotNull(), "id", "label", "vector")
        .select("id", "label", "vector", "bounds")
        .mapInArrow(_group_search(dims, same_label, k), "anchor long, bound long, found long, score long")
    )
    order = Window.partitionBy("anchor", "bound").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band_percent: tuple[int, int] = BAND_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows where ``anchors`` holds.

    Components are multiplied by ``scale`` and rounded down; scores are exact inner products of
    these.  An anchor's positives are the ``positives`` best other vectors of its label; the negatives of each are the best of other labels
    whose scores lie in the band around the positive's.  Rows without id, label or vector take no
    part, nor do those with a component that is null or not finite, or that are so long that a score might not fit 64 bits.  Of rows that
    repeat an id, the one with the smallest label and then vector counts.  Missing components at the end count as 0.
    """
    values = F.transform(F.col(vector), lambda x: F.lit(scale) * x.cast("double"))
    squares = F.aggregate(values, F.lit(0.0), lambda done, x: done + x * x)
    unusable = F.exists(vector, lambda x: x.isNull()) | (squares >= 2.0**60)  # true for NaN, too
    rows = stored_df(
        vectors.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & ~unusable)
        .select(
            F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
            F.transform(values, lambda x: F.floor(x).cast("int")).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"),
        ),
        "vectors",
    )
    bound = F.struct(F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high"))
    asking = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).filter("row.asks")
    asking = stored_df(asking.select("id", "row.label", "row.vector", F.array(bound).alias("bounds")), "anchors")
    rows = rows.drop("asks")
    close = stored_df(best_in_bounds(rows, asking, True, positives), "positives").select(
        F.col("anchor").alias("anchor_id"), F.col("found").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).cast("long").alias("bound"),
    )
    least, most = (percent * F.col("positive_score").cast("decimal(20,0)") / 100 for percent in band_percent)
    band = F.struct(F.ceil(least).cast("long").alias("low"), F.floor(most).cast("long").alias("high"))
    bands = F.transform(F.array_sort(F.collect_list(F.struct("bound", band.alias("band")))), lambda x: x["band"])
    asking = asking.drop("bounds").join(close.groupBy(F.col("anchor_id").alias("id")).agg(bands.alias("bounds")), "id")
    far = best_in_bounds(rows, stored_df(asking, "anchor_bands"), False, negatives).withColumnRenamed("anchor", "anchor_id")
    return close.join(far, ["anchor_id", "bound"]).select(
        "anchor_id", "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
