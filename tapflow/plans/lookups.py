"""Lookup jobs of the support desk, with default run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.functions.columns import to_ts
from tapflow.operators import lookups as ops
from tapflow.operators.corrections import split_config
from tapflow.plans import defaults as d
from tapflow.sources import Tables


def tenant_lookup(spark: SparkSession, tables_dir: str, oper_id: int | None = d.OPER_ID,
                  name: str | None = None) -> DataFrame:
    """A tenant by id or by name."""
    return ops.tenant_lookup(Tables(spark, tables_dir).transit_operator, oper_id, name)


def tenant_by_terminal(spark: SparkSession, tables_dir: str, term_id: str = "trm0013705",
                       oper_id: int = 13) -> DataFrame:
    """Tenant rows holding a terminal id."""
    return ops.tenant_by_terminal(Tables(spark, tables_dir).transit_operator, term_id, oper_id)


def tenants_by_kind(spark: SparkSession, tables_dir: str, type: int | None = 1,
                    entity_type: str | None = "operator") -> DataFrame:
    """Ids and codes of the tenants of one group type and entity type."""
    return ops.tenants_by_kind(Tables(spark, tables_dir).transit_operator, type, entity_type)


def taps_by_terminal(spark: SparkSession, tables_dir: str, term_id: str = d.TERM_ID.lower()) -> DataFrame:
    """All taps of one terminal."""
    return ops.taps_by_terminal(Tables(spark, tables_dir).tap, term_id)


def terminal_taps_in_range(spark: SparkSession, tables_dir: str, term_id: str = d.TERM_ID,
                           start=d.PERIOD_START, end=d.PERIOD_END, ascending: bool = False) -> DataFrame:
    """A terminal's taps in a time range, newest first by default."""
    return ops.terminal_taps_in_range(Tables(spark, tables_dir).tap, term_id, start, end, ascending)


def recent_failed_auths(spark: SparkSession, tables_dir: str, oper_id: int = d.OPER_ID,
                        as_of=d.AS_OF, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """A tenant's failed attempts over the last day."""
    return ops.recent_failed_auths(Tables(spark, tables_dir).auth_tx, oper_id, as_of, lookback)


def _report_day_taps(t: Tables, oper_id: int, day) -> DataFrame:
    """Ids of a tenant's taps of one day: the list the desk asks about."""
    start = dt.datetime.combine(day, dt.time())
    return t.tap.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & (F.col("server_dttm") >= to_ts(start))
        & (F.col("server_dttm") < to_ts(start + dt.timedelta(days=1)))
    ).select("tapid")


def clearing_ids_for_taps(spark: SparkSession, tables_dir: str, tap_ids=None,
                          oper_id: int = d.OPER_ID, day=d.REPORT_DAY) -> DataFrame:
    """Clearing ids of listed taps; by default the tenant's taps of the report day."""
    t = Tables(spark, tables_dir)
    ids = tap_ids if tap_ids is not None else _report_day_taps(t, oper_id, day)
    return ops.clearing_ids_for_taps(t.ticket_result, ids)


def clearing_items_by_id(spark: SparkSession, tables_dir: str, ids=None,
                         oper_id: int = d.OPER_ID, day=d.REPORT_DAY) -> DataFrame:
    """Clearing items of listed ids; by default those found for the report day's taps."""
    t = Tables(spark, tables_dir)
    if ids is None:
        ids = ops.clearing_ids_for_taps(t.ticket_result, _report_day_taps(t, oper_id, day))
    return ops.clearing_items_by_id(t.clearing_item, ids)


def unclosed_clearing_days(spark: SparkSession, tables_dir: str, as_of=d.AS_OF,
                           from_days: int = 7, to_days: int = 1) -> DataFrame:
    """Clearing runs not yet closed among the last week's business days."""
    return ops.unclosed_clearing_days(Tables(spark, tables_dir).clearing_day, as_of, from_days, to_days)


def clearing_days_like(spark: SparkSession, tables_dir: str,
                       pattern: str = "0011-%-202404%") -> DataFrame:
    """Clearing days whose id matches a pattern, in id order."""
    return ops.clearing_days_like(Tables(spark, tables_dir).clearing_day, pattern)


def pending_taps_top(spark: SparkSession, tables_dir: str, oper_id: int = d.OPER_ID,
                     n: int = 10, newest: bool = False) -> DataFrame:
    """Arrival times of a tenant's oldest queued taps."""
    return ops.pending_taps_top(Tables(spark, tables_dir).tap_temp, oper_id, n, newest)


def first_tap_per_token(spark: SparkSession, tables_dir: str, oper_id: int = d.OPER_ID,
                        start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Each card's first tap at one tenant within the period."""
    return ops.first_tap_per_token(Tables(spark, tables_dir).tap, oper_id, start, end)


def clearing_item_count(spark: SparkSession, tables_dir: str, since=d.SINCE.date()) -> DataFrame:
    """Clearing items from a date on, and the business days they span."""
    return ops.clearing_item_count(Tables(spark, tables_dir).clearing_item, since)


def terminal_last_contact(spark: SparkSession, tables_dir: str, ids: tuple[str, ...] = (d.TERM_ID,)) -> DataFrame:
    """Last contact of listed terminals."""
    return ops.terminal_last_contact(Tables(spark, tables_dir).terminal, ids)


def monthly_registrations(spark: SparkSession, tables_dir: str, merchant_code: str = "ljbepln",
                          start=dt.datetime(2024, 4, 1), end=dt.datetime(2024, 4, 30, 23, 59, 59)) -> DataFrame:
    """Number of registrations with one merchant in a period."""
    return ops.monthly_registrations(Tables(spark, tables_dir).registration, merchant_code, start, end)


def compare_tenant_params(spark: SparkSession, tables_dir: str, oper_ids: tuple[int, ...] = (11, 13, 45)) -> DataFrame:
    """Settings of several tenants side by side."""
    settings = split_config(Tables(spark, tables_dir).operator_config)["operator_property"]
    return ops.compare_tenant_params(settings, oper_ids)
