"""Sinks for streaming jobs: keyed tables upserted per micro-batch, append-once tables.

A keyed table is dealt over ``BUCKETS`` folders by the hash of its key.  A
micro-batch rewrites only the buckets of its keys: their previous rows minus the keys
of the batch, plus the batch's rows that are not deletions.  One commit (see
``tapflow.sinks``) then names the new folders, the untouched ones and the batch.  A
batch replayed after a failure is written anew and a batch already committed is
skipped, so the checkpoint of the query decides which batches are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.session import stored_df
from tapflow.sinks import commit, current_versions, write_version

STATE = "state"
LAST_BATCH = "last-batch"
BUCKETS = 32


def read_keyed(spark: SparkSession, root: str) -> DataFrame | None:
    """Current rows of a keyed or replaced table, or None while it has none."""
    versions = current_versions(spark, root)
    paths = [path for name, path in versions.items() if name.startswith(STATE)]
    return spark.read.parquet(*paths) if paths else None


def upsert_keyed(
    batch: DataFrame, batch_id: int, root: str, keys: list[str], delete: str | None = None
) -> None:
    """Apply one micro-batch of keyed rows; rows with ``delete`` true remove their key."""
    spark = batch.sparkSession
    version = f"batch-{batch_id:012d}"
    versions = current_versions(spark, root)
    if versions.get(LAST_BATCH) == version:
        return
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int").alias("__bucket")
    rows = stored_df(batch.dropDuplicates(keys).select("*", bucket), "stream_batch")
    new = rows if delete is None else rows.filter(~F.col(delete)).drop(delete)
    touched = [f"{STATE}-{r[0]}" for r in rows.select("__bucket").distinct().collect()]
    stored = [versions[name] for name in touched if name in versions]
    if stored:
        old = spark.read.parquet(*stored).select("*", bucket)
        new = old.join(rows.select(*keys), keys, "left_anti").select(*new.columns).unionByName(new)
    path = write_version(new.repartition("__bucket"), root, STATE, partition_by=["__bucket"])
    filled = spark.read.schema(new.schema).parquet(path).select("__bucket").distinct().collect()
    paths = {f"{STATE}-{r[0]}": f"{path}/__bucket={r[0]}" for r in filled}
    commit(spark, root, {**dict.fromkeys(touched), **paths, LAST_BATCH: version})


def append_once(batch: DataFrame, table_path: str, key: str, partition_col: str) -> None:
    """Append rows whose ``key`` is not in the table yet (within-batch copies once).

    The table is partitioned by ``partition_col`` and a row's copies share its
    partition value, so the probe only touches the partitions of the batch.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key])
    try:
        existing = spark.read.schema(batch.schema).parquet(table_path)  # files may hold no rows yet
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        existing = None
    if existing is not None:
        parts = [r[0] for r in rows.select(partition_col).distinct().collect()]
        seen = existing.filter(F.col(partition_col).isin(parts)).select(key)
        rows = rows.join(seen, key, "left_anti")
    rows.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(table_path)


def replace_version(df: DataFrame, root: str) -> None:
    """Write ``df`` as the whole next version of a table."""
    path = write_version(df, root, STATE)
    commit(df.sparkSession, root, {STATE: path})
