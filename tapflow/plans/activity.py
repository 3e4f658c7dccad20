"""Activity analytics jobs and the validated tap load."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.operators import activity as ops
from tapflow.plans import defaults as d
from tapflow.session import new_run_dir, stored_df
from tapflow.sinks import commit, write_version
from tapflow.sources import Tables

log = logging.getLogger(__name__)

TAP_COLUMNS = ("tapid", "oper_id", "term_id", "token", "par", "masked_pan", "server_dttm",
               "term_dttm", "kafka_send_status")


def tenant_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity per tenant across taps, windows and attempts."""
    t = Tables(spark, tables_dir)
    return ops.tenant_daily_activity(t.tap, t.pay_window, t.auth_tx)


def auth_response_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily attempts and amounts per tenant, response type and code."""
    return ops.auth_response_breakdown(Tables(spark, tables_dir).auth_tx)


def top_terminals_by_taps(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The busiest terminals of every tenant."""
    return ops.top_terminals_by_taps(Tables(spark, tables_dir).tap, k)


def distinct_cards_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards per tenant and day."""
    return ops.distinct_cards_approx(Tables(spark, tables_dir).tap)


def tap_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate upload-delay quantiles per tenant."""
    return ops.tap_delay_quantiles_approx(Tables(spark, tables_dir).tap)


def late_tap_uploads(spark: SparkSession, tables_dir: str,
                     threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Late uploads per tenant and day."""
    return ops.late_tap_uploads(Tables(spark, tables_dir).tap, threshold)


def silent_terminals(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                     gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Terminals silent for longer than ``gap`` at ``as_of``."""
    return ops.silent_terminals(Tables(spark, tables_dir).tap, as_of, gap)


def tap_load_validated(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Load taps once each; write usable taps by day and quarantined taps with a reason."""
    t = Tables(spark, tables_dir)
    classified = stored_df(ops.validate_taps(t.tap, t.transit_operator), "tap_load")
    root = root or new_run_dir(spark, "tap_load")
    valid = (
        classified.filter(F.col("reason").isNull()).select(*TAP_COLUMNS)
        .withColumn("server_date", F.to_date("server_dttm"))
        .hint("rebalance", "server_date")
    )
    quarantined = classified.filter(F.col("reason").isNotNull())
    paths = {
        "tap_valid": write_version(valid, root, "tap_valid", partition_by=["server_date"]),
        "tap_quarantine": write_version(quarantined, root, "tap_quarantine"),
    }
    commit(spark, root, paths)
    written = spark.read.parquet(paths["tap_valid"])
    valid_rows = written.count()
    quarantined_rows = spark.read.parquet(paths["tap_quarantine"]).count()
    repeated = t.tap.count() - valid_rows - quarantined_rows
    log.info("tap load: %d valid, %d repeated, %d quarantined", valid_rows, repeated, quarantined_rows)
    return written.select(*TAP_COLUMNS)


def card_tap_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per card and hour of day: taps, terminals, first and last tap."""
    return ops.card_tap_pattern(Tables(spark, tables_dir).tap)


def terminal_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal and day: taps, active hours and the longest gap between taps."""
    return ops.terminal_uptime(Tables(spark, tables_dir).tap)


def tap_outages(spark: SparkSession, tables_dir: str, start=dt.datetime(2024, 4, 1), end=dt.datetime(2024, 5, 1),
                share: float = 0.5, min_lost: float = 5) -> DataFrame:
    """Hours in which a tenant had far fewer taps than usual, and the taps lost."""
    return ops.tap_outages(Tables(spark, tables_dir).tap, start, end, share, min_lost)
