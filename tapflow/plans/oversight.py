"""Oversight jobs across taps, windows, charges, terminals and configuration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tapflow.operators import logs
from tapflow.operators import oversight as ops
from tapflow.plans import defaults as d
from tapflow.session import new_run_dir
from tapflow.sources import Tables

MONTH = dt.date(2024, 4, 1)


def _next_month(month: dt.date) -> dt.date:
    return (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def tap_window_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tap with the window that charges it."""
    t = Tables(spark, tables_dir)
    return ops.tap_window_links(t.tap, t.pay_window)


def charge_settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose charges and settlement do not agree."""
    t = Tables(spark, tables_dir)
    return ops.charge_settlement_reconciliation(t.pay_window, t.auth_tx)


def terminal_fleet_report(spark: SparkSession, tables_dir: str, start=dt.datetime(2024, 4, 1),
                          end=dt.datetime(2024, 5, 1)) -> DataFrame:
    """State of every terminal over a period."""
    t = Tables(spark, tables_dir)
    return ops.terminal_fleet_report(t.terminal, t.tap, start, end)


def failed_tap_followup(spark: SparkSession, tables_dir: str, status: str = "unknown") -> DataFrame:
    """What became of taps with stuck outbound transactions."""
    t = Tables(spark, tables_dir)
    return ops.failed_tap_followup(t.tx_to_send, t.transit_operator, t.tap, t.ticket_result, status)


def brand_config_check(spark: SparkSession, tables_dir: str, since=d.SINCE) -> DataFrame:
    """Gaps between the tenants' configuration and what they charge."""
    t = Tables(spark, tables_dir)
    return ops.brand_config_check(t.pay_window, t.card_token, t.operator_config, since)


def denylisted_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps that terminals let through although the card was on the denylist."""
    t = Tables(spark, tables_dir)
    return ops.denylisted_taps(t.tap, t.stoplist_inc)


def worker_error_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the worker logs per day, exception and place."""
    return logs.worker_error_digest(Tables(spark, tables_dir).worker_log)


def card_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The history of every card, stored by card.

    Files and row groups hold ranges of cards, so a filter on ``token`` reads few of them.
    """
    t = Tables(spark, tables_dir)
    events = ops.card_timeline(t.tap, t.pay_window, t.auth_tx, t.clearing_item, t.stoplist_inc)
    path = out_dir or new_run_dir(spark, "card_timeline")
    events.repartitionByRange("token", "event_time").sortWithinPartitions("token", "event_time").write.parquet(path)
    return spark.read.parquet(path)


def monthly_tenant_report(spark: SparkSession, tables_dir: str, month: dt.date = MONTH) -> DataFrame:
    """Activity and amounts of every tenant in a month."""
    t = Tables(spark, tables_dir)
    return ops.monthly_tenant_report(t.transit_operator, t.registration, t.tap, t.pay_window, month, _next_month(month))
