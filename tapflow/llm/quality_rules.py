"""Quality rules for documents, made stricter for hosts that fail them often.

Every document is measured once.  Documents that break a base rule are rejected.
The rates at which a host's documents break any rule, base or strict, are shrunk towards the
rate of all hosts with a beta prior fitted to the hosts themselves, so that a host with few
documents is not condemned by one of them.  The higher a host's rate, the less its documents may
exceed the limits of the strict rules; clean documents of any host stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.llm.words import named, unused_name
from tapflow.session import stored_df

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
#: Shrunken failure rate from which a host's documents must keep the strict rules to the letter.  Below
#: it their limits widen with the square of the distance: four times as wide at half the rate.
HOST_LIMIT = 0.2
#: Strict rules: symbols per 100 words, repeated lines and repeated words in per cent.
STRICT_SYMBOLS = 10
STRICT_REPEATED_PERCENT = 15
STRICT_WORD_CHARS = (2, 12)

_SPACE = r"[ \t-\r]+"
_SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _no_longs() -> Column:
    return F.expr("cast(array() as array<bigint>)")


def with_measures(documents: DataFrame, into: str, text: str = "text") -> DataFrame:
    """``documents`` with one more column ``into`` that holds the ``MEASURES``."""
    base = unused_name([*documents.columns, into], "quality_step")
    names = [f"{base}_{n}" for n in ("words", "windows", "repeats")]
    words, windows, repeats = map(F.col, names)
    value = F.coalesce(text, F.lit(""))
    # Each step is a column of its own: what a lambda refers to must not be computed again for every element.
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]),
    )
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.filter(
        repeats, lambda w, i: (w["h"] == F.get(repeats, i - 1)["h"]) | (w["h"] == F.get(repeats, i + 1)["h"])
    )
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda w: w["i"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda done, i: F.struct(
            (done["n"] + i + WINDOW_WORDS - F.greatest(done["until"], i)).alias("n"), (i + WINDOW_WORDS).alias("until")
        ),
        lambda done: done["n"],
    )
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    return (
        documents.withColumn(names[0], F.array_remove(F.split(value, _SPACE), ""))
        .withColumn(names[1], F.when(F.size(words) >= WINDOW_WORDS, hashed).otherwise(_no_longs()))
        .withColumn(names[2], F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed))
        .withColumn(
            into,
            F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                (F.length(value) - F.length(F.regexp_replace(value, _SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                F.when(repeats.isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
            ),
        )
        .drop(*names)
    )


def base_failed(m: Column) -> Column:
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def strict_failed(m: Column, leeway: Column | None = None) -> Column:
    """Whether a document exceeds the strict limits ``leeway`` times, once if not given."""
    low, high = STRICT_WORD_CHARS
    allowed = m["n_words"] * (F.lit(1) if leeway is None else leeway)
    return (
        (100 * m["n_symbols"] > STRICT_SYMBOLS * allowed)
        | (100 * m["n_repeat_words"] > STRICT_REPEATED_PERCENT * allowed)
        | (m["word_chars"] > high * allowed)
        | (m["word_chars"] * (F.lit(1) if leeway is None else leeway) < low * m["n_words"])
    )


def host_leeway(rate: Column) -> Column:
    """How many times the strict limits a document of a host with this failure rate may reach."""
    return F.greatest(F.lit(1.0), F.pow(F.try_divide(F.lit(HOST_LIMIT), rate), F.lit(2.0)))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution of failure rates, by moments, from ``n`` and ``failed`` of every host."""
    rate = F.col("failed") / F.col("n")
    k, n, failed, squares = hosts.agg(F.count("*"), F.sum("n"), F.sum("failed"), F.sum(F.col("n") * rate * rate)).first()
    if not n:
        return 1.0, 1.0
    mean = failed / n
    chance = mean * (1 - mean)
    between = squares / n - mean * mean - chance * k / n
    strength = chance / between - 1 if between > chance / n else float(n)
    return mean * strength, (1 - mean) * strength


def judge_quality(
    documents: DataFrame,
    into: str = "quality",
    text: str = "text",
    host: str = "source",
    keep: list[str] | None = None,
) -> DataFrame:
    """``documents`` with one more column ``into``: the ``MEASURES``, ``base_failed``, ``host_rate`` and ``kept``.

    Words are runs of characters other than ASCII white space.  ``word_chars`` are the
    characters in them, ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with
    a word that equal an earlier line, ``n_repeat_words`` words inside runs of eight that
    the text has twice or more.  Null and empty texts have none and fail.  Documents without
    a host count as one host.  Repeated rows each count and get the same verdict.  With
    ``keep``, only these columns of ``documents`` are returned.  The name ``into`` must be free.
    """
    keep = documents.columns if keep is None else keep
    site, measures, of_site, rate_name = (
        unused_name([*documents.columns, into], f"quality_{n}") for n in ("host", "measures", "of_host", "host_rate")
    )
    measured = stored_df(
        with_measures(documents, measures, text).select(*named(keep), F.col(host).alias(site), measures), "quality_measures"
    )
    failed = base_failed(F.col(measures))
    hosts = stored_df(
        measured.groupBy(F.col(site).alias("host")).agg(F.count("*").alias("n"), F.count_if(failed | strict_failed(F.col(measures))).alias("failed")),
        "quality_hosts",
    )
    a, b = beta_prior(hosts)
    rates = hosts.select(
        F.col("host").alias(of_site), ((F.col("failed") + a) / (F.col("n") + a + b)).alias(rate_name)
    )
    rate = F.col(rate_name)
    return (
        measured.join(rates, F.col(site).eqNullSafe(F.col(of_site)), "left")
        .withColumn(
            into,
            F.struct(
                *[F.col(measures)[m].alias(m) for m in MEASURES],
                failed.alias("base_failed"),
                rate.alias("host_rate"),
                (~failed & ~strict_failed(F.col(measures), host_leeway(rate))).alias("kept"),
            ),
        )
        .select(*named(keep), into)
    )
