"""Worker log slicing: time ranges over rotated logs, stack traces kept whole.

A timed line starts ``YYYY-MM-DD HH:MM:SS`` (optionally ``,mmm``).  Other
lines (exception text, ``\\tat ...`` frames) belong to the timed line before
them in the same file; they take its time through ``last(ignorenulls)`` over
a window partitioned by file and ordered by line number.  A rotated file is
bounded in size, so one file's window fits one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapflow.functions.columns import as_datetime, to_ts
from tapflow.session import stored_df

TIMED_LINE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(,(\d{3}))?"


def own_time(line: Column) -> Column:
    """The time a line starts with (milliseconds included), or NULL.

    Built from its parts as a zone-less timestamp, so no session time zone
    (and no daylight-saving gap) is involved; impossible dates give NULL.
    """
    part = [F.regexp_extract(line, TIMED_LINE, i) for i in range(1, 9)]
    millis = F.when(part[7] == "", F.lit("000")).otherwise(part[7])
    seconds = F.concat(part[5], F.lit("."), millis).cast("decimal(8,3)")
    parsed = F.try_make_timestamp_ntz(
        part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
        part[3].cast("int"), part[4].cast("int"), seconds,
    )
    return F.when(part[0] != "", parsed)


BLOCK_LINES = 65536


def _block(block_lines: int) -> Column:
    return F.floor(F.col("line_no") / F.lit(block_lines)).alias("block")


def _own(line: str = "line") -> Column:
    """The time and number of a timed line, NULL for others."""
    at = own_time(F.col(line))
    return F.when(at.isNotNull(), F.struct(at.alias("time"), F.col("line_no").alias("entry")))


def line_blocks(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """An index of log files: per block of ``block_lines`` line numbers the times in it.

    ``first_time`` and ``last_time`` are those of its timed lines, ``carry`` is the last timed line before the
    block, which its first lines may belong to, ``file_lines`` the number of the file's last line.
    """
    own = F.col("own")
    per_block = lines.select("log_file", "line_no", _block(block_lines), _own().alias("own")).groupBy("log_file", "block").agg(
        F.max_by(own, F.when(own.isNotNull(), F.col("line_no"))).alias("last"),
        F.min("own.time").alias("first_time"), F.max("own.time").alias("last_time"), F.max("line_no").alias("lines"),
    )
    of_file = Window.partitionBy("log_file")
    earlier = of_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select(
        "log_file", "block", "first_time", "last_time",
        F.last("last", ignorenulls=True).over(earlier).alias("carry"), F.max("lines").over(of_file).alias("file_lines"),
    )


def with_line_times(
    lines: DataFrame, block_lines: int = BLOCK_LINES, start=None, end=None, blocks: DataFrame | None = None
) -> DataFrame:
    """Lines with ``line_time`` and ``entry_line``, the time and number of the timed line they belong to.

    Untimed lines before a file's first timed line are dropped.  The time is carried
    forward in two levels so that no task holds a whole file: ``line_blocks`` carries it
    across the blocks of a file, and inside a block a window over at most ``block_lines`` lines finishes the job.
    With ``start`` and ``end``, blocks without a time in that range are left out by the
    join, before their lines are parsed.  A stored index can be given as ``blocks``; then only
    the lines of overlapping blocks are parsed at all.
    Repeated copies of a line are identical and are kept once; the dedupe
    keys include the block, so it reuses the block partitioning.
    """
    blocks = line_blocks(lines, block_lines) if blocks is None else blocks
    if start is not None:
        lo, hi = to_ts(start), to_ts(end)
        blocks = blocks.filter(
            ((F.col("first_time") <= hi) & (F.col("last_time") >= lo)) | F.col("carry.time").between(lo, hi)
        )
        blocks = stored_df(blocks, "log_blocks")  # so that its size is known when the join is planned
    inside = (
        Window.partitionBy("log_file", "block").orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    belongs = F.coalesce(F.last("__own", ignorenulls=True).over(inside), F.col("carry"))
    return (
        lines.select("*", _block(block_lines))
        .join(blocks.select("log_file", "block", "carry"), ["log_file", "block"])
        .withColumn("__own", _own())
        .withColumn("__entry", belongs)
        .filter(F.col("__entry").isNotNull())
        .dropDuplicates(["log_file", "block", "line_no"])
        .select(*lines.columns, F.col("__entry.time").alias("line_time"), F.col("__entry.entry").alias("entry_line"))
    )


def worker_error_digest(lines: DataFrame) -> DataFrame:
    """Errors per day, exception and place in the code, with their number and first and last time.

    An entry is a timed line with the untimed lines after it.  The exception is its
    second line up to the first colon, the place its first ``at`` line up to the bracket.
    """
    text, number = F.col("line"), F.col("line_no")
    entries = with_line_times(lines).groupBy("log_file", "entry_line", F.col("line_time").alias("time")).agg(
        F.max(F.when(number == F.col("entry_line"), F.regexp_extract(text, TIMED_LINE + r"\s+(\S+)", 9))).alias("level"),
        F.min(F.when(number > F.col("entry_line"), F.struct(number, text))).alias("second"),
        F.min(F.when((number > F.col("entry_line")) & text.rlike(r"^\s*at "), F.struct(number, text))).alias("frame"),
    )
    return (
        entries.filter(F.col("level") == "ERROR")
        .groupBy(
            F.to_date("time").alias("day"),
            F.trim(F.substring_index("second.line", ":", 1)).alias("exception"),
            F.trim(F.regexp_extract("frame.line", r"^\s*at ([^(]*)", 1)).alias("place"),
        )
        .agg(
            F.count("*").alias("errors"), F.count_distinct("log_file").alias("files"),
            F.min("time").alias("first_seen"), F.max("time").alias("last_seen"),
        )
    )


def log_time_slice(lines: DataFrame, start, end, blocks: DataFrame | None = None) -> DataFrame:
    """Lines whose time lies in ``[start, end]``, continuation lines included; see ``with_line_times``."""
    return (
        with_line_times(lines, start=start, end=end, blocks=blocks)
        .filter(F.col("line_time").between(to_ts(start), to_ts(end)))
        .select("log_file", "line_no", "line", "line_time")
    )


def log_extract(lines: DataFrame, day: dt.date, start_time: str, end_time: str) -> DataFrame:
    """One day's lines between two clock times, compared to the second.

    A time cut to the second lies in ``[lo, hi]`` exactly when the time lies
    in ``[lo, hi + 1 s)``; the half-open form needs no truncation.
    """
    lo = as_datetime(f"{day.isoformat()} {start_time}")
    hi = as_datetime(f"{day.isoformat()} {end_time}")
    todays = lines.filter(F.col("log_file").contains(f"worker-{day.isoformat()}"))
    return (
        with_line_times(todays)
        .filter((F.col("line_time") >= to_ts(lo)) & (F.col("line_time") < to_ts(hi + dt.timedelta(seconds=1))))
        .select("log_file", "line_no", "line")
    )
