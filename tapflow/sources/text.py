"""Line-oriented inputs: token lists, rotated worker logs, exported CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapflow.schemas import DEBT_REPORT


def clean_token_lines(lines: DataFrame, column: str = "value", strip: str = "all") -> DataFrame:
    """Lines of a token file to distinct lower-case tokens.

    ``strip="all"`` removes every white-space character, ``strip="ends"``
    only the surrounding ones.  Blank lines give nothing.
    """
    raw = F.col(column)
    cleaned = F.regexp_replace(raw, r"\s+", "") if strip == "all" else F.trim(
        F.regexp_replace(raw, r"^\s+|\s+$", "")
    )
    return (
        lines.select(F.lower(cleaned).alias("token"))
        .filter(F.col("token").isNotNull() & (F.col("token") != ""))
        .distinct()
    )


def token_list_source(spark: SparkSession, path: str, strip: str = "all") -> DataFrame:
    """A text file (or folder of them) with one card token per line."""
    return clean_token_lines(spark.read.text(path), strip=strip)


def log_source(spark: SparkSession, path_glob: str) -> DataFrame:
    """Rotated, gzip-compressed worker logs as ``(log_file, line_no, line)``.

    ``log_file`` is the last two path components (``host/worker-DAY.N.log.gz``).
    A gzip file is never split, so one task reads each file front to back and
    the ids of ``monotonically_increasing_id`` taken at the scan are
    consecutive within a file.  The 1-based ``line_no`` is the id minus the
    file's first id: an aggregation and a join, so a very large file is not
    sorted in one task.
    """
    raw = spark.read.text(path_glob).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1).alias("log_file"),
        F.monotonically_increasing_id().alias("__pos"),
        F.col("value").alias("line"),
    )
    firsts = raw.groupBy("log_file").agg(F.min("__pos").alias("__first"))
    return raw.join(firsts, "log_file").select(
        "log_file", (F.col("__pos") - F.col("__first") + 1).alias("line_no"), "line"
    )


def csv_report_source(
    spark: SparkSession, path: str, schema: StructType = DEBT_REPORT
) -> DataFrame:
    """Read an exported report back with its declared schema.

    Doubled quotes inside quoted fields are unescaped, fields without
    quotes and text read as NULL, header names are ignored in favour of the schema's.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")  # else a quoted empty text would read as NULL, too
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
