"""Monitoring jobs: clearing legs, tap backlog, temporary failures, overall status."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.operators import monitors as ops
from tapflow.plans import defaults as d
from tapflow.session import stored_df
from tapflow.sources import Tables

log = logging.getLogger(__name__)


def expand_monitor_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One effective monitoring rule per tenant."""
    t = Tables(spark, tables_dir)
    return ops.expand_monitor_rules(t.monitor_rule, t.transit_operator)


def clearing_status(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                    strict_codes: tuple[str, ...] = ()) -> DataFrame:
    """Both legs of the business day for every enabled direct rule."""
    t = Tables(spark, tables_dir)
    return ops.clearing_status(t.monitor_rule, t.clearing_day, as_of, strict_codes)


def group_clearing_status(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """Both legs of every tenant covered by an enabled group rule."""
    t = Tables(spark, tables_dir)
    return ops.group_clearing_status(t.monitor_rule, t.transit_operator, t.clearing_day, as_of)


def legacy_clearing_status(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                           escalate_codes: tuple[str, ...] = ()) -> DataFrame:
    """The older clearing check with composed alert names."""
    t = Tables(spark, tables_dir)
    return ops.legacy_clearing_status(t.monitor_rule, t.clearing_day, as_of, escalate_codes)


def active_clearings(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """Tenants with a leg still running on the business day."""
    t = Tables(spark, tables_dir)
    return ops.active_clearings(t.transit_operator, t.clearing_day, as_of)


def tap_backlog_monitor(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """Queued taps per monitored tenant, with alerts above the rule's threshold; logs the status."""
    t = Tables(spark, tables_dir)
    rows = stored_df(ops.tap_backlog(t.monitor_rule, t.transit_operator, t.tap_temp, as_of), "tap_backlog")
    log.info("tap backlog at %s: status %d", as_of, tap_backlog_status(rows).first()[0])
    return rows


def tap_backlog_status(rows: DataFrame) -> DataFrame:
    """Overall status of the backlog check: 2 if any row alerts, else 0."""
    return ops.failing_status(rows, F.col("alert"))


def open_items_in_closed_days(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                              critical: int = 1) -> DataFrame:
    """Closed clearing days of the business day still holding open items; logs the status."""
    t = Tables(spark, tables_dir)
    rows = stored_df(
        ops.open_items_in_closed_days(t.transit_operator, t.clearing_day, t.clearing_item, as_of, critical),
        "open_items",
    )
    log.info("open items at %s: status %d", as_of, open_items_status(rows).first()[0])
    return rows


def open_items_status(rows: DataFrame) -> DataFrame:
    """Status of the open-items check: 2 if any day is critical, else 0."""
    return ops.failing_status(rows, F.col("critical"))


def temp_fail_summary(spark: SparkSession, tables_dir: str, as_of=d.TEMP_FAIL_AS_OF,
                      lookback: dt.timedelta = dt.timedelta(hours=2),
                      threshold: int = 10) -> DataFrame:
    """Recent temporary failures per tenant and response code."""
    t = Tables(spark, tables_dir)
    return ops.temp_fail_summary(t.transit_operator, t.auth_tx, as_of, lookback, threshold)


def _clearing_parts(t: Tables, as_of, strict_codes):
    clearing = ops.clearing_status(t.monitor_rule, t.clearing_day, as_of, strict_codes)
    group = ops.group_clearing_status(t.monitor_rule, t.transit_operator, t.clearing_day, as_of)
    return clearing, group


def alert_summary(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                  strict_codes: tuple[str, ...] = ()) -> DataFrame:
    """Code lists per category and the exit status for the monitoring agent."""
    t = Tables(spark, tables_dir)
    clearing, group = _clearing_parts(t, as_of, strict_codes)
    backlog = ops.tap_backlog(t.monitor_rule, t.transit_operator, t.tap_temp, as_of)
    active = ops.active_clearings(t.transit_operator, t.clearing_day, as_of)
    return ops.alert_summary(clearing, group, backlog, active)


def clearing_monitor(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                     strict_codes: tuple[str, ...] = ()) -> DataFrame:
    """The periodic clearing check: findings of both policies, running legs, one status row."""
    t = Tables(spark, tables_dir)
    clearing, group = _clearing_parts(t, as_of, strict_codes)
    active = ops.active_clearings(t.transit_operator, t.clearing_day, as_of)
    return ops.clearing_findings(clearing, group, active)


def master_health_check(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                        strict_codes: tuple[str, ...] = ()) -> DataFrame:
    """Clearing check, then the backlog check only if clearing passed; one combined status."""
    t = Tables(spark, tables_dir)
    clearing, group = _clearing_parts(t, as_of, strict_codes)
    legs = clearing.select("outcome").unionByName(group.select("outcome"))
    clearing_code = ops.failing_status(legs, F.col("outcome").isin("missing", "failed")).first()[0]
    backlog_code = None
    if clearing_code == 0:
        backlog = ops.tap_backlog(t.monitor_rule, t.transit_operator, t.tap_temp, as_of)
        backlog_code = tap_backlog_status(backlog).first()[0]
    status = clearing_code or backlog_code or 0
    log.info("health check at %s: clearing=%s backlog=%s", as_of, clearing_code, backlog_code)
    return spark.createDataFrame(
        [(clearing_code, backlog_code, status)],
        "clearing_status_code int, backlog_status_code int, status int",
    )
