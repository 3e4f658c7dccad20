"""Reconciliation and integrity audits across taps, windows, attempts and clearing.

Existence tests are written as ``left_semi`` / ``left_anti`` joins against
distinct keys, so each probe is one hash or sort-merge join chosen by AQE.
Per-card and per-tenant checks aggregate before they join, which keeps hot
cards and the busiest tenant from skewing one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapflow.functions.columns import (
    DEBT_REPORT_STAGES,
    micros_between,
    ci_equals,
    first_row_by,
    norm_token,
    stage_in,
    to_ts,
)


def zero_settled_tokens(
    pay_window: DataFrame, clearing_item: DataFrame, cld_id: str, oper_id: int, start, end
) -> DataFrame:
    """Cards of one clearing day whose closed windows in a period settled nothing."""
    windows = pay_window.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & ci_equals("stage", "closed")
        & (F.col("amount_settled") == 0)
        & F.col("open_dttm").between(to_ts(start), to_ts(end))
    ).select(norm_token("token").alias("token"))
    day_cards = clearing_item.filter(F.col("clearing_day_id") == F.lit(cld_id)).select(
        norm_token("token").alias("token")
    )
    return windows.join(day_cards, "token", "left_semi").distinct()


def denylisted_never_removed(
    stoplist_inc: DataFrame, oper_id: int, start, end, cutoff
) -> DataFrame:
    """Cards added to a tenant's denylist in a period and not removed after ``cutoff``."""
    tenant = stoplist_inc.filter(F.col("oper_id") == F.lit(oper_id))
    added = tenant.filter(
        (F.col("type") == 1) & F.col("dttm").between(to_ts(start), to_ts(end))
    ).select(norm_token("token").alias("token"))
    removed = tenant.filter((F.col("type") == 2) & (F.col("dttm") > to_ts(cutoff))).select(
        norm_token("token").alias("token")
    )
    return added.join(removed, "token", "left_anti").distinct()


def duplicate_payment_refs(pay_window: DataFrame, start, end, limit: int = 10000) -> DataFrame:
    """Windows of any date carrying a ``(vs, oper_id)`` used twice or more in the period.

    Newest first, then ``vs`` and ``pwid``; the first ``limit`` rows.
    """
    pairs = (
        pay_window.filter(
            F.col("vs").isNotNull() & F.col("open_dttm").between(to_ts(start), to_ts(end))
        )
        .groupBy("vs", "oper_id")
        .count()
        .filter(F.col("count") > 1)
        .select("vs", "oper_id")
    )
    rows = pay_window.join(pairs, ["vs", "oper_id"], "left_semi").select(
        "pwid", "open_dttm", "vs", "oper_id", "brand_proc", "stage"
    )
    return rows.orderBy(F.desc("open_dttm"), "vs", "pwid").limit(limit)


def first_tap_debts(
    tap: DataFrame, pay_window: DataFrame, auth_tx: DataFrame, oper_id: int, start, end
) -> DataFrame:
    """Cards whose first tap in a period opened a window that went into debt.

    One row per first tap, debt window and charge attempt on the window's
    payment reference (verification and pre-authorization excluded).
    """
    lo, hi = to_ts(start), to_ts(end)
    taps = tap.filter((F.col("oper_id") == F.lit(oper_id)) & F.col("server_dttm").between(lo, hi))
    first = first_row_by(
        taps.select("tapid", "server_dttm", "token", "par", "masked_pan", "term_id"),
        [norm_token("token")],
        ["server_dttm", "tapid"],
    ).select(
        "tapid", F.col("server_dttm").alias("first_tap_time"),
        norm_token("token").alias("token"), "par", "masked_pan", "term_id",
    )
    windows = pay_window.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & F.col("open_dttm").between(lo, hi)
        & stage_in("stage", DEBT_REPORT_STAGES)
    ).select(
        F.col("open_tap").alias("tapid"), norm_token("token").alias("token"), "vs",
        "amount_to_settle",
    )
    attempts = auth_tx.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & F.col("timestmp").between(lo, hi)
        & ~F.upper(F.col("operation")).isin("PREAUTH", "CARD_VERIFY")
        & F.col("vs").isNotNull()
    ).select("vs", "resp_code", "resp_message", "uuid")
    return (
        first.join(windows, ["tapid", "token"], "inner")
        .join(attempts, "vs", "inner")
        .select(
            "first_tap_time", "token", "par", "masked_pan", "amount_to_settle", "resp_code",
            "resp_message", "term_id", "uuid",
        )
    )


def _published(df: DataFrame, source: str) -> DataFrame:
    return df.select(
        "oper_id",
        norm_token("token").alias("token"),
        F.lit(source).alias("source"),
        (F.col("kafka_send_status") == 1).alias("ok"),
    )


PUBLISHED_FLAGS = ("token_published", "tap_published", "window_published", "auth_published")


def published_flags(card_token: DataFrame, tap: DataFrame, pay_window: DataFrame, auth_tx: DataFrame) -> DataFrame:
    """Per tenant and card: has each table published at least one of its rows?

    The four card tables are tagged and unioned, then one aggregation per
    ``(oper_id, token)`` computes every flag; it combines map-side.
    """
    tagged = (
        _published(card_token, "token")
        .unionByName(_published(tap, "tap"))
        .unionByName(_published(pay_window, "window"))
        .unionByName(_published(auth_tx, "auth"))
    )
    return tagged.groupBy("oper_id", "token").agg(
        *[(F.count_if((F.col("source") == flag.removesuffix("_published")) & F.col("ok")) > 0).alias(flag) for flag in PUBLISHED_FLAGS]
    )


def merged_flags(flags: DataFrame) -> DataFrame:
    """One row per tenant and card: what was published once stays published."""
    return flags.groupBy("oper_id", "token").agg(*[F.bool_or(flag).alias(flag) for flag in PUBLISHED_FLAGS])


def audited_cards(flags: DataFrame, transit_operator: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """``flags`` of the cards in ``keys`` (default: all), with their tenant's own and whether all are true."""
    if keys is not None:
        flags = flags.join(keys.select("oper_id", norm_token("token").alias("token")), ["oper_id", "token"], "left_semi")
    tenants = F.broadcast(
        transit_operator.select(
            "oper_id", F.coalesce(F.col("kafka_send_status") == 1, F.lit(False)).alias("__op")
        )
    )
    every = F.col("operator_published")
    for flag in PUBLISHED_FLAGS:
        every = every & F.col(flag)
    return (
        flags.join(tenants, "oper_id", "left")
        .withColumn("operator_published", F.coalesce(F.col("__op"), F.lit(False)))
        .select("oper_id", "token", *PUBLISHED_FLAGS, "operator_published", every.alias("all_published"))
    )


def delivery_audit(
    transit_operator: DataFrame,
    card_token: DataFrame,
    tap: DataFrame,
    pay_window: DataFrame,
    auth_tx: DataFrame,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Per tenant and card: has each table published at least one of its rows?"""
    return audited_cards(published_flags(card_token, tap, pay_window, auth_tx), transit_operator, keys)


def ticket_delivery_audit(tap: DataFrame, ticket_result: DataFrame) -> DataFrame:
    """Per tenant and card: the earliest tap and whether its ticket result was published."""
    first = first_row_by(
        tap.select("oper_id", "token", "tapid", "server_dttm"),
        ["oper_id", norm_token("token")],
        ["server_dttm", "tapid"],
    ).select("oper_id", norm_token("token").alias("token"), "tapid")
    published = (
        ticket_result.filter(F.col("kafka_send_status") == 1)
        .select(F.col("tap_id").alias("tapid"))
        .distinct()
        .withColumn("ticket_published", F.lit(True))
    )
    return first.join(published, "tapid", "left").select(
        "oper_id", "token", "tapid",
        F.coalesce(F.col("ticket_published"), F.lit(False)).alias("ticket_published"),
    )


def unsent_transactions(
    tx_to_send: DataFrame, tenants: DataFrame, status: str = "unknown"
) -> DataFrame:
    """Outbound transactions stuck in ``status`` (case ignored) with the tenant code.

    ``tenants`` has ``oper_id`` and ``code``; it is a dimension and is broadcast.
    """
    codes = F.broadcast(tenants.select(F.col("oper_id").alias("operator_id"), "code"))
    return (
        tx_to_send.filter(F.lower(F.col("status")) == F.lit(status.lower()))
        .join(codes, "operator_id", "left")
        .select(
            "code", "token", "terminal_id", "masked_pan", "tx_dttm", "tx_transport_data",
            "status_message", "sent_count", "sent_dttm", "country_code",
        )
    )


def window_clearing_reconciliation(
    pay_window: DataFrame, clearing_item: DataFrame, as_of
) -> DataFrame:
    """Paid windows never cleared, and clearing items whose window is unknown.

    Paid windows get two days of grace before ``as_of``.
    """
    grace = F.date_sub(F.to_date(to_ts(as_of)), 2)
    items_windows = clearing_item.select(F.col("paywindow_id").alias("pwid"))
    not_cleared = (
        pay_window.filter(
            ci_equals("stage", "closed")
            & (F.col("amount_settled") > 0)
            & (F.to_date("open_dttm") <= grace)
        )
        .join(items_windows, "pwid", "left_anti")
        .select(
            F.lit("not_cleared").alias("kind"), "pwid", F.lit(None).cast("string").alias("cldi_id"),
            "oper_id", norm_token("token").alias("token"),
            F.col("amount_settled").alias("amount"),
        )
    )
    unknown = (
        clearing_item.join(
            pay_window.select(F.col("pwid").alias("paywindow_id")), "paywindow_id", "left_anti"
        ).select(
            F.lit("unknown_window").alias("kind"), F.col("paywindow_id").alias("pwid"), "cldi_id",
            F.lit(None).cast("int").alias("oper_id"), norm_token("token").alias("token"),
            F.lit(None).cast("long").alias("amount"),
        )
    )
    return not_cleared.unionByName(unknown)


# Each relation: child table, child column, child key column, parent table, parent column.
REFERENCES = (
    ("pay_window", "open_tap", "pwid", "tap", "tapid"),
    ("pay_window", "last_tap", "pwid", "tap", "tapid"),
    ("pay_window", "token_id", "pwid", "card_token", "id"),
    ("auth_tx", "pay_window_id", "uuid", "pay_window", "pwid"),
    ("clearing_item", "paywindow_id", "cldi_id", "pay_window", "pwid"),
    ("clearing_item", "clearing_day_id", "cldi_id", "clearing_day", "cld_id"),
    ("ticket_result", "tap_id", "tap_id", "tap", "tapid"),
    ("ticket_result", "clearing_id", "tap_id", "clearing_item", "cldi_id"),
)


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent value.

    References to the same parent column are unioned first, so each parent
    table is scanned and shuffled once (``tap`` is probed by three relations
    with a single anti-join).
    """
    by_parent: dict[tuple[str, str], DataFrame] = {}
    for child, column, key, parent, parent_col in REFERENCES:
        refs = tables[child].filter(F.col(column).isNotNull()).select(
            F.lit(f"{child}.{column}").alias("relation"),
            F.col(key).cast("string").alias("child_key"),
            F.col(column).cast("string").alias("value"),
        )
        slot = (parent, parent_col)
        by_parent[slot] = refs if slot not in by_parent else by_parent[slot].unionByName(refs)
    out = None
    for (parent, parent_col), refs in by_parent.items():
        # An anti-join needs no distinct parent keys: repeats cannot add rows.
        keys = tables[parent].select(F.col(parent_col).cast("string").alias("value"))
        missing = refs.join(keys, "value", "left_anti").select("relation", "child_key", "value")
        out = missing if out is None else out.unionByName(missing)
    return out


def clearing_day_totals(
    clearing_day: DataFrame, clearing_item: DataFrame, pay_window: DataFrame
) -> DataFrame:
    """Per clearing day named by items: stage, items, windows and settled amount."""
    per_window = clearing_item.groupBy("clearing_day_id", "paywindow_id").agg(
        F.count("*").alias("n"),
        F.count_if(ci_equals("clearing_stage", "open")).alias("n_open"),
    )
    windows = pay_window.select(
        F.col("pwid").alias("paywindow_id"), "amount_settled", F.lit(True).alias("__found")
    )
    per_day = (
        per_window.join(windows, "paywindow_id", "left")
        .groupBy("clearing_day_id")
        .agg(
            F.sum("n").cast("long").alias("items"),
            F.sum("n_open").cast("long").alias("open_items"),
            F.count("paywindow_id").alias("windows"),
            F.coalesce(F.sum("amount_settled"), F.lit(0)).cast("long").alias("settled_amount"),
            F.count_if(F.col("__found").isNull() & F.col("paywindow_id").isNotNull()).alias(
                "missing_windows"
            ),
        )
    )
    days = clearing_day.select(
        F.col("cld_id").alias("clearing_day_id"), "oper_id", "business_date", "clearing_stage"
    )
    return per_day.join(days, "clearing_day_id", "left").select(
        "clearing_day_id", "oper_id", "business_date", "clearing_stage", "items", "open_items",
        "windows", "settled_amount", "missing_windows",
    )


def unpublished_rows_by_tenant(
    card_token: DataFrame, tap: DataFrame, pay_window: DataFrame, auth_tx: DataFrame
) -> DataFrame:
    """Per tenant and table: rows, and rows not yet published (tap copies once)."""

    def tagged(df: DataFrame, source: str) -> DataFrame:
        return df.select("oper_id", F.lit(source).alias("source"), "kafka_send_status")

    rows = (
        tagged(card_token, "card_token")
        .unionByName(tagged(tap.dropDuplicates(["tapid"]), "tap"))
        .unionByName(tagged(pay_window, "pay_window"))
        .unionByName(tagged(auth_tx, "auth_tx"))
    )
    return rows.groupBy("oper_id", "source").agg(
        F.count("*").alias("rows"),
        F.count_if(
            F.col("kafka_send_status").isNull() | (F.col("kafka_send_status") != 1)
        ).alias("unpublished"),
    )


def settlement_lag(clearing_item: DataFrame, pay_window: DataFrame) -> DataFrame:
    """Per tenant and business date: cleared items and days from window opening to clearing.

    Items join their window by ``paywindow_id`` (items of unknown windows are
    left out; they are reported by ``window_clearing_reconciliation``).
    """
    windows = pay_window.select(
        F.col("pwid").alias("paywindow_id"), "oper_id", F.to_date("open_dttm").alias("opened")
    )
    lag = F.datediff(F.col("business_date"), F.col("opened"))
    return (
        clearing_item.select("paywindow_id", "business_date")
        .join(windows, "paywindow_id", "inner")
        .groupBy("oper_id", "business_date")
        .agg(
            F.count("*").alias("items"),
            F.round(F.avg(lag), 3).alias("avg_lag_days"),
            F.max(lag).alias("max_lag_days"),
            F.count_if(lag > 2).alias("late_items"),
        )
    )


def tenant_settlement_rate(pay_window: DataFrame) -> DataFrame:
    """Per tenant and week of opening: windows settled in full, in part and not at all.

    Windows still open (case ignored) or with nothing to settle are left out;
    a NULL ``amount_settled`` counts as nothing settled.  Weeks start on Monday.
    """
    settled = F.coalesce(F.col("amount_settled"), F.lit(0))
    due = F.col("amount_to_settle")
    windows = pay_window.filter(
        (due > 0) & ~F.coalesce(ci_equals("stage", "open"), F.lit(False))
    )
    counts = windows.groupBy(
        "oper_id", F.trunc(F.to_date("open_dttm"), "week").alias("week_start")
    ).agg(
        F.count("*").alias("windows"),
        F.count_if(settled >= due).alias("settled_full"),
        F.count_if((settled > 0) & (settled < due)).alias("settled_part"),
        F.count_if(settled <= 0).alias("unsettled"),
    )
    return counts.withColumn(
        "full_share", F.round(F.col("settled_full") / F.col("windows"), 4)
    )


# Window stages of windows that went into debt at some point (settled debt included).
DEBT_STAGES_EVER = ("debt", "debtfinal", "debtmanual", "authdeclined", "noauthdone", "debtsettled")


def debt_recovery_rate(pay_window: DataFrame, auth_tx: DataFrame) -> DataFrame:
    """Per tenant and Monday-started week of opening: debt windows and how many were recovered.

    A window is recovered when an attempt on it (``pay_window_id``) with
    operation DEBT_RECOVERY and response type OK (case ignored) exists.  Attempts
    are first reduced to one row per window (first success, amount recovered),
    a map-side aggregation, before they meet the windows.
    """
    recoveries = (
        auth_tx.filter(
            F.col("pay_window_id").isNotNull()
            & ci_equals("operation", "debt_recovery")
            & ci_equals("resp_type", "ok")
        )
        .groupBy(F.col("pay_window_id").alias("pwid"))
        .agg(F.min("timestmp").alias("recovered_at"), F.sum("amount").alias("recovered"))
    )
    windows = pay_window.filter(stage_in("stage", DEBT_STAGES_EVER)).select(
        "pwid", "oper_id", "open_dttm", F.trunc(F.to_date("open_dttm"), "week").alias("week_start")
    )
    days = (micros_between("open_dttm", "recovered_at") / F.lit(1_000_000)).cast("long") / F.lit(86400.0)
    return (
        windows.join(recoveries, "pwid", "left")
        .groupBy("oper_id", "week_start")
        .agg(
            F.count("*").alias("debt_windows"),
            F.count("recovered_at").alias("recovered_windows"),
            F.coalesce(F.sum("recovered"), F.lit(0)).cast("long").alias("recovered_amount"),
            F.round(F.avg(days), 3).alias("avg_days_to_recovery"),
        )
    )
