"""Languages of web pages from text, markup, address suffix and host together.

Each source of evidence gives a factor for every language and Bayes' rule multiplies them:

* the text: how likely its letter sequences are in each language, learned from labelled texts;
* the language that the markup declares, and the last part of the host's name: how often
  pages in each language have them;
* the host: the mix of languages on its other pages, smoothed with that of its domain, which in
  turn is smoothed with that of all pages.

All but the first are counted over all pages, by the language that the text alone
suggests; a page's own count is left out when it is judged.  Counts are summed up before they are
shuffled, so a host with a third of all pages is one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.llm.html_blocks import blocks
from tapflow.llm.url_rules import url_host
from tapflow.llm.words import LOWER_WORDS, named, unused_name, utf8
from tapflow.session import stored_df

#: Different labelled texts that the letter sequences of each language are learned from, about; all if it has fewer.
TRAINING_TEXTS = 5000
BUCKETS = 1 << 15
#: Weight of the text's evidence: neighbouring letter sequences say partly the same.
TEXT_WEIGHT = 0.1
#: Pages' worth of weight that a wider group has in the mix of a narrower one.
SMOOTHING = 5.0


def letter_sequences(text: bytes | None) -> np.ndarray:
    """A bucket for each three bytes of the text's words."""
    b = np.frombuffer(b" %b " % b" ".join((text or b"").translate(LOWER_WORDS).split()), np.uint8).astype(np.uint32)
    mixed = (b[:-2] * np.uint32(65599) + b[1:-1]) * np.uint32(65599) + b[2:]
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(17)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages and, per bucket and language, the logarithm of its share."""
    texts = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    texts = texts.withColumn("hash", F.xxhash64("text"))
    sizes = texts.groupBy(F.col("lang").alias("of")).agg(F.count_distinct("hash").alias("size"))
    chosen = (
        texts.join(F.broadcast(sizes), F.col("lang") == F.col("of"))
        .filter(F.pmod("hash", "size") < TRAINING_TEXTS)
        .dropDuplicates(["lang", "hash"])
        .select("lang", "text")
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, t in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                counts.setdefault(name, np.zeros(BUCKETS, np.int64))
                counts[name] += np.bincount(letter_sequences(t), minlength=BUCKETS)
        for name, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at)), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    rows = (
        chosen.mapInArrow(counted, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    languages = sorted({r.lang for r in rows})
    place = {name: i for i, name in enumerate(languages)}
    counts = np.full((BUCKETS, len(languages)), 0.5)
    for r in rows:
        counts[r.bucket, place[r.lang]] += r.n
    return languages, np.log(counts / counts.sum(0, keepdims=True)).astype(np.float32)


def _text_udf(shared):
    @F.arrow_udf("array<double>")
    def evidence(html: pa.Array) -> pa.Array:
        shares, found = shared.value, []
        for page in html.to_pylist():
            text = " ".join(t for path, t, _ in blocks(page) if path[:2] != (("html",), ("head",)))
            found.append(TEXT_WEIGHT * shares[letter_sequences(text.encode())].sum(0, dtype=np.float64))
        return pa.array([f - f.max() for f in found], pa.list_(pa.float64()))

    return evidence


def declared_language(html: Column) -> Column:
    """The language that a page's ``html`` element declares, without its region; null if none."""
    found = F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)
    return F.when(found != "", F.lower(found))


def identify_language(
    pages: DataFrame,
    labelled: DataFrame,
    into: str = "language",
    url: str = "url",
    html: str = "html",
    keep: list[str] | None = None,
) -> DataFrame:
    """``pages`` with one more column ``into``: ``lang``, its ``chance``, ``text_lang`` and ``declared``.

    ``labelled`` has ``text`` and ``lang``; the result names only its languages, and none if it
    is empty.  ``text_lang`` is what the text alone suggests.  Without text, declared
    language or host the other evidence decides; with none, the most frequent language.  Equal
    chances go to the first language in alphabetical order.  Repeated rows each count.  With
    ``keep``, only these columns of ``pages`` are returned.  The name ``into`` must be free.
    """
    keep = pages.columns if keep is None else keep
    languages, shares = learn_languages(labelled)
    if not languages:
        empty = "named_struct('lang', string(null), 'chance', double(null), 'text_lang', string(null), 'declared', string(null))"
        return pages.select(*named(keep), F.expr(empty).alias(into))
    base = unused_name([*pages.columns, into], "language_evidence")
    e, n = F.col(base), len(languages)
    host = url_host(F.col(url))
    labels = F.split(host, r"\.")
    evidence = F.struct(
        host.alias("host"),
        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.element_at(labels, -1).alias("suffix"),
        F.coalesce(declared_language(F.col(html)), F.lit("")).alias("declared"),
        _text_udf(pages.sparkSession.sparkContext.broadcast(shares))(F.col(html)).alias("text"),
    )
    rows = stored_df(pages.select(*named(keep), evidence.alias(base)), "language_evidence")
    guess = F.array_position(e["text"], F.array_max(e["text"])).cast("int") - 1

    def counts(*keys: str) -> DataFrame:
        by_language = F.array(*[F.count_if(guess == i).cast("double") for i in range(n)])
        counted = rows.groupBy(*[e[k].alias(f"{base}_{k}") for k in keys]).agg(by_language.alias(f"{base}_{keys[-1]}_n"))
        return stored_df(counted, "language_counts")  # so that Spark can split the join for a large host

    overall = rows.agg(*[F.count_if(guess == i) for i in range(n)]).first()
    total = F.array(*[F.lit(float(c)) for c in overall])
    pages_in_all = float(sum(overall)) or 1.0

    def mix(own: Column, wider: Column) -> Column:
        size = F.aggregate(own, F.lit(0.0), lambda s, c: s + c)
        return F.zip_with(own, wider, lambda c, w: (c + SMOOTHING * w) / (size + SMOOTHING))

    def others(name: str) -> Column:
        """The counts without the page's own."""
        return F.transform(F.col(f"{base}_{name}_n"), lambda c, i: c - (i == guess).cast("double"))

    everywhere = F.transform(total, lambda c: (c + 1) / (pages_in_all + n))
    found = rows
    for key in ("host", "domain", "suffix", "declared"):
        found = found.join(counts(key), e[key] == F.col(f"{base}_{key}"))
    for key in ("host", "domain", "suffix", "declared"):
        found = found.withColumn(f"{base}_{key}_n", others(key))
    found = found.withColumn(f"{base}_domain_n", mix(F.col(f"{base}_domain_n"), everywhere))
    found = found.withColumn(f"{base}_host_n", mix(F.col(f"{base}_host_n"), F.col(f"{base}_domain_n")))

    def given(name: str) -> Column:
        """How likely the page's value is in each language, against its share of all pages."""
        size = F.aggregate(F.col(f"{base}_{name}_n"), F.lit(0.0), lambda s, c: s + c)
        return F.zip_with(
            F.col(f"{base}_{name}_n"), total, lambda c, t: (c + SMOOTHING * (size + 1) / pages_in_all) / (t + SMOOTHING)
        )

    logs = F.transform(
        F.arrays_zip(
            e["text"].alias("text"), F.col(f"{base}_host_n").alias("host"), given("suffix").alias("suffix"), given("declared").alias("declared")
        ),
        lambda x: x["text"] + F.log(x["host"]) + F.log(x["suffix"]) + F.log(x["declared"]),
    )
    fused = F.col(f"{base}_fused")
    best = F.array_max(fused)
    names = F.array(*[F.lit(name) for name in languages])
    return found.withColumn(f"{base}_fused", logs).select(
        *named(keep),
        F.struct(
            F.get(names, F.array_position(fused, best).cast("int") - 1).alias("lang"),
            (1 / F.aggregate(fused, F.lit(0.0), lambda s, x: s + F.exp(x - best))).alias("chance"),
            F.get(names, guess).alias("text_lang"),
            F.nullif(e["declared"], F.lit("")).alias("declared"),
        ).alias(into),
    )
