"""Structured Streaming jobs.

Each job reads a back-office table as a stream of arriving Parquet files,
keeps its progress in a checkpoint folder, and maintains an output table.
With ``trigger="availableNow"`` (the default) it processes what has arrived
and stops, which suits scheduled runs; with a processing-time trigger (for
example ``"1 minute"``) it keeps running and the job returns the output table
as it stands; ``active_query(spark, job, checkpoint)`` finds the running query
to watch or stop it.  Restarting with the same checkpoint and output resumes
where the last run stopped: files already read are not read again, and the
sinks are idempotent per batch, so nothing is counted twice or lost.  A batch takes up to
``batch_files`` files, so even the first run over a long history is done in steps.

Aggregations run without a watermark by default because every row must
count whatever its delay; their state holds one row per time bucket and
key, which stays small.  Pass ``watermark`` to bound state in exchange for
dropping rows older than it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from tapflow.functions.columns import ci_equals, instant_as_ntz, norm_token, ntz_as_instant
from tapflow.operators import monitors
from tapflow.plans import defaults as d
from tapflow.schemas import TABLES
from tapflow.session import new_run_dir
from tapflow.sources import table_source
from tapflow.streaming.state import append_once, read_keyed, replace_version, upsert_keyed

TAP_COLUMNS = ("tapid", "oper_id", "term_id", "token", "par", "masked_pan", "server_dttm",
               "term_dttm", "kafka_send_status")


#: Files that one batch takes at most; a run that is stopped loses no more than its last batch.
BATCH_FILES = 1000


def stream_table(spark: SparkSession, name: str, source_dir: str, glob: str | None = None,
                 batch_files: int = BATCH_FILES) -> DataFrame:
    """Files of table ``name`` arriving in ``source_dir`` as a stream.

    They are the file ``<name>.parquet``, the files in a folder of that name, or with ``glob``
    the files in ``source_dir`` whose names match it.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", str(batch_files))
    if glob:
        return reader.option("pathGlobFilter", glob).parquet(source_dir)
    # As a pattern the path may name a file or a folder, and may not exist yet.
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}.parque[t]")


def query_name(job: str, checkpoint: str) -> str:
    """Stable name of a job's streaming query for one checkpoint folder."""
    return f"{job}-{hashlib.sha1(checkpoint.encode()).hexdigest()[:10]}"


def active_query(spark: SparkSession, job: str, checkpoint: str) -> StreamingQuery | None:
    """The running query of ``job`` on ``checkpoint`` (continuous runs), if any."""
    name = query_name(job, checkpoint)
    return next((q for q in spark.streams.active if q.name == name), None)


def _event_time(df: DataFrame, watermark: str | None) -> tuple[DataFrame, str]:
    """The column to window on: ``timestmp`` itself, or its instant under a watermark.

    Watermarks need instants, so with one the zone-less time is read as a UTC
    instant (``__event``) and window bounds are turned back into zone-less
    times afterwards; without one every row counts and ``timestmp`` is used.
    """
    if not watermark:
        return df, "timestmp"
    return df.withColumn("__event", ntz_as_instant("timestmp")).withWatermark("__event", watermark), "__event"


def _bound(c: str, event: str):
    return F.col(c) if event == "timestmp" else instant_as_ntz(F.col(c))


def _run(df: DataFrame, handler: Callable, checkpoint: str, mode: str, trigger: str,
         name: str) -> None:
    writer = (
        df.writeStream.queryName(query_name(name, checkpoint))
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
    )
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    query = writer.start()
    if trigger == "availableNow":
        query.awaitTermination()


def _final(spark: SparkSession, root: str, schema, drop: tuple[str, ...] = ()) -> DataFrame:
    """The output table after the run; empty with the output schema before any batch."""
    current = read_keyed(spark, root)
    if current is None:
        current = spark.createDataFrame([], schema)
    return current.drop(*drop) if drop else current


def _locations(spark: SparkSession, job: str, checkpoint: str | None, output: str | None):
    run = new_run_dir(spark, job) if checkpoint is None or output is None else None
    return checkpoint or f"{run}/checkpoint", output or f"{run}/output"


def auth_outcome_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                        output: str | None = None, glob: str | None = None, batch_files: int = BATCH_FILES,
                        trigger: str = "availableNow", watermark: str | None = None) -> DataFrame:
    """Hourly counts of authorization outcomes per tenant, kept in a keyed table."""
    checkpoint, output = _locations(spark, "auth_outcome_stream", checkpoint, output)
    attempts, event = _event_time(stream_table(spark, "auth_tx", tables_dir, glob, batch_files), watermark)
    kind = F.upper(F.col("resp_type"))
    counts = attempts.groupBy(F.window(event, "1 hour").alias("w"), "oper_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(kind == "OK").alias("approved"),
        F.count_if(kind == "DECLINED").alias("declined"),
        F.count_if(kind == "TEMP_FAIL").alias("temp_failed"),
        F.count_if(kind.isNull() | ~kind.isin("OK", "DECLINED", "TEMP_FAIL")).alias("other"),
    ).select(_bound("w.start", event).alias("hour_start"), "oper_id", "attempts", "approved",
             "declined", "temp_failed", "other")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, batch_id, output, ["hour_start", "oper_id"])

    _run(counts, handle, checkpoint, "update", trigger, "auth_outcome_stream")
    return _final(spark, output, counts.schema)


def temp_fail_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                     output: str | None = None, glob: str | None = None, batch_files: int = BATCH_FILES,
                     trigger: str = "availableNow", window: str = "2 hours",
                     slide: str = "10 minutes", threshold: int = 10,
                     watermark: str | None = None) -> DataFrame:
    """Temporary failures per tenant and response code over a sliding window.

    The tenant filter is a stream-static join with the (small, broadcast)
    tenant table.  Counts are updated as windows change.
    """
    checkpoint, output = _locations(spark, "temp_fail_stream", checkpoint, output)
    tenants = F.broadcast(
        table_source(spark, "transit_operator", tables_dir)
        .filter(ci_equals("entity_type", "operator")).select("oper_id")
    )
    attempts = stream_table(spark, "auth_tx", tables_dir, glob, batch_files).filter(
        ci_equals("resp_type", "temp_fail")
    ).join(tenants, "oper_id", "left_semi")
    attempts, event = _event_time(attempts, watermark)
    counts = attempts.groupBy(
        F.window(event, window, slide).alias("w"), "oper_id", "resp_code"
    ).agg(F.count("*").alias("failures")).select(
        _bound("w.start", event).alias("window_start"), _bound("w.end", event).alias("window_end"), "oper_id",
        "resp_code", "failures", (F.col("failures") > F.lit(threshold)).alias("flagged"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch.withColumn("__rc", F.coalesce("resp_code", F.lit("\u0000"))),
                     batch_id, output, ["window_start", "oper_id", "__rc"])

    _run(counts, handle, checkpoint, "update", trigger, "temp_fail_stream")
    return _final(spark, output, counts.schema, drop=("__rc",))


def clearing_status_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                           output: str | None = None, glob: str | None = None, batch_files: int = BATCH_FILES,
                           trigger: str = "availableNow", as_of=d.AS_OF,
                           strict_codes: tuple[str, ...] = (),
                           heartbeat: bool | None = None) -> DataFrame:
    """Latest stage of every clearing run, and the clearing check re-evaluated per batch.

    A run that stops when all has been read ends with one more evaluation, so
    a leg that is missing at ``as_of`` is reported without any new row.
    ``as_of`` may be a callable returning the check time of each batch (the
    clock of a continuous run).  A continuous run gets an empty tick per second from a
    rate source, so the check also runs when no change arrives: a missing leg has no row
    that could set a timer.  ``heartbeat=False`` turns the ticks off.
    """
    if heartbeat is None:
        heartbeat = trigger != "availableNow"
    if heartbeat and trigger == "availableNow":
        raise ValueError("a heartbeat needs a processing-time trigger such as '1 minute'")
    checkpoint, output = _locations(spark, "clearing_status_stream", checkpoint, output)
    rules = table_source(spark, "monitor_rule", tables_dir)
    arrival = ("file_modification_time", "file_path", "row_index")
    changes = stream_table(spark, "clearing_day", tables_dir, glob, batch_files).select(
        "*", F.struct(*[F.col(f"_metadata.{a}") for a in arrival]).alias("__arrival")
    )
    if heartbeat:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in changes.schema.fields],
        )
        changes = changes.unionByName(ticks)
    state_root, findings_root = f"{output}/latest_stage", f"{output}/findings"

    def evaluate() -> None:
        state = read_keyed(spark, state_root)
        if state is None:
            state = spark.createDataFrame([], TABLES["clearing_day"])
        check_time = as_of() if callable(as_of) else as_of
        findings = monitors.clearing_status(rules, state, check_time, strict_codes)
        replace_version(findings, findings_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A row that arrived later replaces an earlier one of the same run.
        latest = batch.filter(F.col("cld_id").isNotNull()).groupBy("cld_id").agg(
            F.max_by(F.struct(*TABLES["clearing_day"].fieldNames()), "__arrival").alias("s")
        ).select("s.*")
        upsert_keyed(latest, batch_id, state_root, ["cld_id"])
        if trigger != "availableNow":
            evaluate()

    _run(changes, handle, checkpoint, "append", trigger, "clearing_status_stream")
    if trigger == "availableNow":
        evaluate()
    empty_rules = rules.limit(0)
    schema = monitors.clearing_status(empty_rules, spark.createDataFrame([], TABLES["clearing_day"]),
                                      d.AS_OF).schema
    return _final(spark, findings_root, schema)


def tap_stream_dedup(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                     output: str | None = None, glob: str | None = None, batch_files: int = BATCH_FILES,
                     trigger: str = "availableNow") -> DataFrame:
    """Ingest taps exactly once into a table partitioned by day, whatever the replays."""
    checkpoint, output = _locations(spark, "tap_stream_dedup", checkpoint, output)
    taps = stream_table(spark, "tap", tables_dir, glob, batch_files).withColumn(
        "server_date", F.to_date("server_dttm")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(batch, output, "tapid", "server_date")

    _run(taps, handle, checkpoint, "append", trigger, "tap_stream_dedup")
    try:
        return spark.read.parquet(output).select(*TAP_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], TABLES["tap"])


def denylist_state_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                          output: str | None = None, glob: str | None = None, batch_files: int = BATCH_FILES,
                          trigger: str = "availableNow") -> DataFrame:
    """The current denylist as a keyed table, maintained from the change stream.

    The streaming aggregation keeps each pair's latest change (removals
    included) in its state store, so out-of-order arrivals resolve by time;
    the keyed table holds only pairs whose latest change is an addition.
    """
    checkpoint, output = _locations(spark, "denylist_state_stream", checkpoint, output)
    changes = stream_table(spark, "stoplist_inc", tables_dir, glob, batch_files).filter(F.col("type").isin(1, 2))
    latest = changes.groupBy("oper_id", norm_token("token").alias("token")).agg(
        F.max(F.struct(F.col("dttm"), (F.col("type") == 2).alias("removal"))).alias("s")
    ).select("oper_id", "token", F.col("s.dttm").alias("listed_at"),
             F.col("s.removal").alias("__removed"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, batch_id, output, ["oper_id", "token"], delete="__removed")

    _run(latest, handle, checkpoint, "update", trigger, "denylist_state_stream")
    return _final(spark, output, latest.drop("__removed").schema)


__all__ = [
    "auth_outcome_stream",
    "clearing_status_stream",
    "denylist_state_stream",
    "stream_table",
    "tap_stream_dedup",
    "temp_fail_stream",
]
