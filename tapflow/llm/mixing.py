"""Mixing sources to target weights by hash thresholds.

Every source gets a share of all words by its weight, but no more than ``most_repeats`` times
what it has; what is cut off goes to the others by weight, until no share is too large.  A
source's documents are then all taken as often as fits the target as a whole, and some of them once more:
those whose hash lies below a threshold.  A larger target only moves the threshold up, so what a smaller mix takes,
a larger one takes too.

Thresholds are found without sorting documents.  The words of each source are summed by hash
bucket; one bucket holds the threshold, and only its documents are summed again by finer
buckets, until it holds one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapflow.llm.words import named
from tapflow.session import stored_df

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
#: Bits of the hash that each level leaves out: at most 4096 buckets of a source per level.
_LEVELS = (52, 40, 28, 16, 4, 0)
_COPY_BITS = 16


def weighted_sources(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``sources`` with one more column ``weight``: ``weights`` in turn, by code point of ``source``, null last."""
    order = F.col("source").asc_nulls_last()
    placed = stored_df(
        sources.repartitionByRange(order).sortWithinPartitions(order).withColumn("place", F.monotonically_increasing_id()),
        "mix_sources",
    )
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    # One row per partition of the table, however many sources there are.
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    turn = (F.col("before") + row) % len(weights)
    return placed.join(F.broadcast(before), part == F.col("part")).select(
        *sources.columns, F.get(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("weight")
    )


def with_targets(sources: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` with one more column ``target``, which shares the sum of ``source_size`` by ``weight``.

    No target exceeds ``most_repeats`` times the source's size.
    """
    full = most_repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, before = 0.0, None
    while total and rate != before:
        over = full < rate * F.col("weight")
        capped, free = sources.agg(F.sum(F.when(over, full)), F.sum(F.when(~over, F.col("weight")))).first()
        if not free:
            break
        before, rate = rate, (total - (capped or 0)) / free
    return sources.withColumn("target", F.least(full.cast("double"), rate * F.col("weight")))


def _bucket(shift: int) -> Column:
    return F.shiftright("key", shift)


def _thresholds(sizes: DataFrame, rests: DataFrame) -> tuple[DataFrame, int]:
    """Per source the bucket that its ``rest`` ends in and whether it still belongs to it; and the level of the buckets."""
    in_order = Window.partitionBy("source").orderBy("bucket")
    rows = sizes
    for shift in _LEVELS:
        sums = rows.groupBy("source", _bucket(shift).alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        sums = sums.withColumn("before", F.sum("size").over(in_order) - F.col("size")).withColumnRenamed("source", "of")
        edge = stored_df(
            sums.join(rests, F.col("of").eqNullSafe(F.col("source")))
            .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
            .select("source", "bucket", "n", (F.col("rest") - F.col("before")).alias("rest"), "size"),
            "mix_edges",
        )
        if not shift or (edge.agg(F.max("n")).first()[0] or 0) <= 1:
            break
        at = edge.select(F.col("source").alias("of"), "bucket")
        rows = stored_df(
            rows.join(at, F.col("source").eqNullSafe(F.col("of")) & (_bucket(shift) == F.col("bucket"))).select(*sizes.columns),
            "mix_edge_documents",
        )
        rests = edge.select("source", "rest")
    return edge.select("source", "bucket", (2 * F.col("rest") >= F.col("size")).alias("inside")), shift


def mix_sources(
    documents: DataFrame,
    into: str = "mix",
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    keep: list[str] | None = None,
) -> DataFrame:
    """``documents`` with one more column ``into``: ``size``, ``source_size``, ``target`` and ``repeats``.

    ``size`` is the document's number of words (runs of characters other than ASCII white space; a null
    text has none), ``source_size`` the sum over its source, ``target`` the words that the mix
    should take from there, ``repeats`` how often it takes the document.  The words taken miss
    the target by half a document at most.  Documents without a source are one source,
    the last.  The choice depends on ids and texts only, so a rerun agrees.  Of rows that repeat both id and text, a part
    may be taken once more than the rest; how many, does not change.  With ``keep``, only these columns of
    ``documents`` are returned.  The name ``into`` must be free.
    """
    keep = documents.columns if keep is None else keep
    content = F.shiftleft(F.shiftright(F.xxhash64(doc_id, text), _COPY_BITS), _COPY_BITS)
    copy = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << _COPY_BITS))
    rows = stored_df(
        documents.select(
            F.struct(*named(keep)).alias("row"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long").alias("size"),
            content.bitwiseOR(copy).alias("key"),
        ),
        "mix_sizes",
    )
    sizes = rows.select("source", "size", "key")
    sources = stored_df(
        with_targets(
            weighted_sources(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights), most_repeats
        ).withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))),
        "mix_targets",
    )
    edges, shift = _thresholds(
        sizes, sources.select("source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    )
    edges = edges.withColumnRenamed("source", "edge_of")
    plan = stored_df(
        sources.join(edges, F.col("source").eqNullSafe(F.col("edge_of")), "left").withColumnRenamed("source", "of").drop("edge_of"),
        "mix_plan",
    )
    once_more = (_bucket(shift) < F.col("bucket")) | ((_bucket(shift) == F.col("bucket")) & F.col("inside"))
    repeats = F.col("whole") + F.when(once_more, 1).otherwise(0)
    mix = F.struct("size", "source_size", "target", repeats.cast("long").alias("repeats"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        *[F.col("row")[c].alias(c) for c in keep], mix.alias(into)
    )
