"""Versioned table snapshots for bulk corrections and keyed state tables.

Parquet files cannot be updated in place, so a correction writes what it changes
into a new folder and never touches the version it read; the older version stays as the
backup.  Which versions are current is kept in an append-only commit log: one small
numbered JSON file per commit, naming the version of every table.  Several tables written by one job are
switched together by a single commit written after all of them.

A name of the log is a table, ``table@part`` for a newer version of the rows of one part (a tenant or a
day, see ``tapflow.schemas.PART_COLUMNS``), or ``table+id`` for rows added to it.

Writers may work at the same time.  A commit names the versions it was computed from and is refused if another one
has replaced them since; of two commits with one number only one gets it.
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


class StaleVersionError(RuntimeError):
    """What a change was computed from is no longer current."""


def new_version_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame,
    root: str,
    table: str,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of ``table`` under ``root``; returns its path.

    The folder is new for every version: nothing stored before is touched, and what a
    failed job leaves is never committed.
    """
    path = f"{root.rstrip('/')}/{table}/{new_version_id()}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


#: Rows that a lookup reads at least; a Bloom filter of a row group of this size tells most keys apart.
ROW_GROUP_BYTES = 32 << 20


def write_for_lookups(df: DataFrame, root: str, table: str, key: str, near: list[str], files: int | None = None) -> str:
    """Write ``df`` as a new version that is fast to look up by ``key``; returns its path.

    Rows close in ``near`` are stored together, and every row group has a Bloom filter of its keys, so
    a scan for a few keys skips most row groups.  ``files`` sets the number of files.
    """
    path = f"{root.rstrip('/')}/{table}/{new_version_id()}"
    ranged = df.repartitionByRange(*([files] if files else []), *near)
    (
        ranged.sortWithinPartitions(*near)
        .write.option(f"parquet.bloom.filter.enabled#{key}", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .option("parquet.block.size", str(ROW_GROUP_BYTES))
        .parquet(path)
    )
    return path


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``, none if it doesn't exist."""
    path = _hadoop_path(spark, folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def _create(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Write a file that appears with its whole text; False if the name is taken."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = (_hadoop_path(spark, f"{folder}/{n}") for n in (f"_{uuid.uuid4().hex}", name))
    out = source.getFileSystem(conf).create(source, False)
    out.write(bytearray(text.encode()))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.getFileSystem(conf).getUri(), conf)
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(source, target, no_options)
    except Py4JJavaError as exc:
        if "FileAlreadyExistsException" not in str(exc.java_exception.getClass()):
            raise
        return False
    return True


def _latest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number and versions of the last commit."""
    log = f"{root.rstrip('/')}/_commits"
    number = max((int(name) for name in names_in(spark, log) if name.isdigit()), default=0)
    record = spark.read.text(f"{log}/{number:012d}").first()["value"] if number else '{"tables": {}}'
    return number, json.loads(record)["tables"]


def _depends(name: str, other: str) -> bool:
    """Whether a new version of ``name`` depends on the version of ``other``: not on other parts of its table."""
    (table, part), (other_table, other_part) = (re.match(r"([^@+]*)(.*)", n).groups() for n in (name, other))
    return table == other_table and (part == other_part or not part[:1] == other_part[:1] == "@")


def commit(
    spark: SparkSession, root: str, versions: dict[str, str | None], based_on: dict[str, str] | None = None
) -> dict[str, str]:
    """Make the given versions current in one step; returns all current versions.

    Other names keep their versions; None takes a name out, and a new version of a whole
    table takes out its parts and added rows.  ``based_on`` are the versions that the new ones were computed from:
    if one that matters has changed, nothing is committed and ``StaleVersionError`` raised.
    """
    while True:
        number, current = _latest(spark, root)
        if based_on is not None:
            for name in {*current, *based_on}:
                if current.get(name) != based_on.get(name) and any(_depends(new, name) for new in versions):
                    raise StaleVersionError(f"{name} has a newer version under {root}; start again from that")
        kept = {k: v for k, v in current.items() if re.split("[@+]", k)[0] not in versions}
        tables = {k: v for k, v in {**kept, **versions}.items() if v is not None}
        record = json.dumps({"commit": new_version_id(), "tables": tables}, sort_keys=True)
        if _create(spark, f"{root.rstrip('/')}/_commits", f"{number + 1:012d}", record):
            return tables


def current_versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The versions named by the latest commit under ``root``, none before the first."""
    return _latest(spark, root)[1]


def all_versions(spark: SparkSession, root: str) -> dict[str, set[str]]:
    """The paths of all versions that were ever committed, by table."""
    log, found = f"{root.rstrip('/')}/_commits", {}
    if any(name.isdigit() for name in names_in(spark, log)):
        for row in spark.read.text(f"{log}/[0-9]*").toLocalIterator():
            for name, path in json.loads(row["value"])["tables"].items():
                found.setdefault(re.split("[@+]", name)[0], set()).add(path)
    return found


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(current_versions(spark, root)[table])
