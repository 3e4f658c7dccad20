"""Log slicing, replay export and identity grouping jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.operators import identity
from tapflow.operators import logs as ops
from tapflow.operators import replay
from tapflow.plans import defaults as d
from tapflow.session import new_run_dir, stored_df
from tapflow.sinks import commit, current_versions, log_archive_sink, write_version
from tapflow.sources import Tables, log_source

SLICE_START = dt.datetime(2024, 4, 14, 0, 0, 0)
SLICE_END = dt.datetime(2024, 4, 15, 12, 0, 0)


def log_index(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """The stored index of log files under ``root``, after adding files that are new or have grown."""
    def stored() -> DataFrame | None:
        paths = [path for name, path in current_versions(spark, root).items() if name.startswith("log_blocks+")]
        if not paths:
            return None
        blocks = spark.read.parquet(*paths)
        newest = blocks.groupBy("log_file").agg(F.max("file_lines").alias("file_lines"))
        return blocks.join(newest, ["log_file", "file_lines"], "left_semi")

    known = stored()
    files = lines.groupBy("log_file").agg(F.max("line_no").alias("file_lines"))
    if known is not None:
        files = files.join(known.select("log_file", "file_lines"), ["log_file", "file_lines"], "left_anti")
    files = stored_df(files, "new_log_files")
    if known is None or not files.isEmpty():
        path = write_version(ops.line_blocks(lines.join(files, "log_file", "left_semi")), root, "log_blocks")
        commit(spark, root, {f"log_blocks+{path.rpartition('/')[2]}": path})
    return stored()


def log_time_slice(spark: SparkSession, tables_dir: str, start=SLICE_START, end=SLICE_END, root: str | None = None) -> DataFrame:
    """Worker log lines between two times, stack traces kept with their line.

    With ``root``, an index of the log files is kept there: the first slice parses all
    lines, later ones those of new files and of blocks that overlap the time range.
    """
    lines = Tables(spark, tables_dir).worker_log
    return ops.log_time_slice(lines, start, end, log_index(spark, lines, root) if root else None)


def log_extract(spark: SparkSession, logs_dir: str, day: dt.date = d.REPORT_DAY,
                start_time: str = "06:00:00", end_time: str = "18:00:00",
                out_dir: str | None = None) -> DataFrame:
    """Extract one day's lines between two clock times from the rotated gzip logs.

    ``logs_dir`` holds ``<host>/worker-<day>.<n>.log.gz``; only the day's files
    are read.  The kept lines are written as one gzip file in file and line
    order; the extracted rows are returned.
    """
    lines = log_source(spark, f"{logs_dir.rstrip('/')}/*/worker-{day.isoformat()}*")
    kept = ops.log_extract(lines, day, start_time, end_time)
    out = out_dir or new_run_dir(spark, "log_extract")
    log_archive_sink(kept, f"{out}/worker-{day.isoformat()}-{start_time.replace(':', '')}"
                     f"-{end_time.replace(':', '')}", ["log_file", "line_no"])
    return kept


REPLAY_TABLES = ("transit_operator", "card_token", "tap", "pay_window", "auth_tx",
                 "clearing_day", "clearing_item")


def replay_export(spark: SparkSession, tables_dir: str, oper_ids=(d.OPER_ID, 13),
                  start=d.PERIOD_START, end=d.PERIOD_END, entities=replay.ENTITIES,
                  out_dir: str | None = None) -> DataFrame:
    """Keyed JSON messages of chosen tenants and range, written in one folder per topic."""
    t = Tables(spark, tables_dir)
    messages = replay.replay_messages({n: t.read(n) for n in REPLAY_TABLES}, oper_ids, start, end, entities)
    out = out_dir or new_run_dir(spark, "replay")
    messages.write.partitionBy("topic").json(out)
    return messages


def card_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card tokens grouped by shared account references."""
    t = Tables(spark, tables_dir)
    return identity.card_identity_groups(t.card_token, t.tap)
