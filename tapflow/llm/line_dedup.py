"""Repeated passages, removed by windows of three lines.

Lines are cut at sentence ends first, so that a passage is found whatever lines it was
broken into; from here on a line is such a part.  Every three consecutive lines of a document
are one window; windows overlap.  A text of one or two lines is one window as a whole.  Windows
are compared by a 128-bit hash over all documents.  Where one occurs again, its first
occurrence, by document id and place, stays and the lines of every later one go.  The
lines of overlapping windows are merged before they are removed, so a long passage
goes as a whole.  A line that goes always equals an earlier one that stays, but for blanks at its end.

Only hashes and places are shuffled to find the windows; how often a window occurs is
summed up before the shuffle, so a passage in a third of all documents is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.llm.words import unused_name
from tapflow.session import stored_df

WINDOW_LINES = 3
#: Where a sentence ends inside a line.  Initials and abbreviations before a small letter end none.
SENTENCE_END = (
    r"""(?<= )(?<=[\p{L}\p{M}\p{N}]{2}[.!?\u061f\u06d4\u0964]["')\]\u201d\u2019\u00bb]{0,2} )(?=[^ \p{Ll}])"""
    r"""|(?<=[\u3002\uff01\uff1f])(?=[^\u300d\u300f\u201d\u2019\uff09\u3002\uff01\uff1f ])"""
)


def _lines(text: str) -> Column:
    """The parts of a text's lines: ``row``, the number of the line it is from, and ``part``."""
    return F.flatten(
        F.transform(
            F.split(text, "\n"),
            lambda line, row: F.transform(F.split(line, SENTENCE_END), lambda part: F.struct(row.alias("row"), part.alias("part"))),
        )
    )


def _line_windows(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per window its hash, its document and its first and last line; blank lines do not count."""
    lines, worded, parts = F.col("lines"), F.col("worded"), F.col("parts")

    def window(i: Column) -> Column:
        of = [F.get(parts, i + k) for k in range(WINDOW_LINES)]
        return F.struct(
            F.xxhash64(*of).alias("h1"),
            F.xxhash64(F.lit("second"), *of).alias("h2"),
            F.get(worded, i).alias("first"),
            F.get(worded, F.least(i + WINDOW_LINES, F.size(worded)) - 1).alias("last"),
        )

    numbered = F.transform(lines, lambda line, i: F.when(line["part"].rlike(r"[^ \t-\r]"), i))
    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.size(worded) - WINDOW_LINES, F.lit(0))), window)
    return (
        documents.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"), _lines(text).alias("lines"))
        .withColumn("worded", F.array_compact(numbered))
        .withColumn("parts", F.transform(worded, lambda i: F.rtrim(F.get(lines, i)["part"])))
        .select("doc", "text_hash", F.explode(F.when(F.size(worded) > 0, windows)).alias("w"))
        .select("doc", "text_hash", "w.*")
    )


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, text_hash, gone)``: per document the numbers of the lines that repeat earlier passages."""
    windows = stored_df(_line_windows(documents, doc_id, text), "line_windows")
    place = F.struct("doc", "text_hash", "first")
    # Stored, so that Spark can split the join for a passage that very many documents have.
    repeated = stored_df(
        windows.groupBy("h1", "h2")
        .agg(F.min(place).alias("kept"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n"),
        "repeated_windows",
    )
    return (
        windows.join(repeated, ["h1", "h2"])
        .filter(place > F.col("kept"))
        .select("doc", "text_hash", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("doc", "text_hash")
        .agg(F.collect_set("line").alias("gone"))
    )


def without_repeated_lines(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", removed: str | None = None
) -> DataFrame:
    """``documents`` with later occurrences of repeated passages taken out of ``text``.

    Every row stays, also one that has lost all its lines.  Null texts are left as they are, and
    so are line breaks and blanks between the lines that stay.  Rows that repeat both id and
    text are one document: they get the same text.  With ``removed``, a column of that name,
    which must be free, tells how many lines went, each sentence of a line counted.
    """
    names = [unused_name([*documents.columns, removed or ""], f"dedup_{n}") for n in ("doc", "hash", "gone", "lines", "left")]
    doc, text_hash, gone, lines, left = map(F.col, names)
    repeats = repeated_lines(documents, doc_id, text).toDF(*names[:3])
    # The lines are a column of their own: a lambda must not split the text for every line.
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    joined = F.transform(
        left, lambda line, i: F.concat(F.when(line["row"] != F.get(left, i - 1)["row"], "\n").otherwise(""), line["part"])
    )
    return (
        documents.join(repeats, F.col(doc_id).eqNullSafe(doc) & (F.xxhash64(text) == text_hash), "left")
        .withColumn(names[3], F.when(gone.isNotNull(), _lines(text)))
        .withColumn(names[4], F.transform(numbers, lambda i: F.get(lines, i)))
        .withColumns(
            {text: F.when(gone.isNull(), F.col(text)).otherwise(F.array_join(joined, ""))}
            | ({removed: F.coalesce(F.size(gone), F.lit(0))} if removed else {})
        )
        .drop(*names)
    )
