"""Spark session defaults and the shared work folder used by jobs."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps are read as UTC wall
# clock, AQE re-plans joins and coalesces small shuffles at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target bytes per task for scans and shuffles: large enough to amortise task
# start-up, small enough to stay in an executor core's memory without spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


# Most jobs shuffle a few columns of the rows that filters leave, about this share of the bytes stored.
SHUFFLED_SHARE = 0.1


def scale_settings(input_bytes: int, total_cores: int, shuffled_share: float = SHUFFLED_SHARE) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of Parquet on ``total_cores``.

    Shuffle partitions are sized by the bytes shuffled, not stored, so that each holds about
    256 MB (never fewer than two waves of tasks): every shuffle keeps a record for each pair of
    map task and partition.  AQE coalesces small partitions and splits skewed ones at run time.
    """
    partitions = max(2 * total_cores, int(input_bytes * shuffled_share) // TARGET_PARTITION_BYTES)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TARGET_PARTITION_BYTES),
    }


def build_session(
    master: str | None = None,
    app_name: str = "tapflow",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    input_bytes: int | None = None,
    total_cores: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    With ``input_bytes`` and ``total_cores`` the partition settings follow
    ``scale_settings``; an explicit ``shuffle_partitions`` wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if input_bytes and total_cores:
        for key, value in scale_settings(input_bytes, total_cores).items():
            builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_OWN_WORK_DIRS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write snapshots, reports and checkpoints.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Only a local session without the setting gets a folder of its own, which
    also becomes the session's checkpoint folder.
    """
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _OWN_WORK_DIRS and spark.sparkContext.getCheckpointDir():
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if key not in _OWN_WORK_DIRS:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        path = tempfile.mkdtemp(prefix="tapflow-")
        spark.sparkContext.setCheckpointDir(path + "/rdd-checkpoints")
        _OWN_WORK_DIRS[key] = path
    return _OWN_WORK_DIRS[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the work root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{work_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_df(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the work root."""
    work_root(df.sparkSession)
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        df.sparkSession.sparkContext.setCheckpointDir(
            work_root(df.sparkSession) + "/rdd-checkpoints"
        )
    return df.checkpoint(eager=True)


def stored_df(df, job: str):
    """Write ``df`` once to a new folder of the work root and read it back.

    For intermediate results that several later steps read: they are computed
    once, the lineage ends at the files, and a lost executor costs only a reread.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
