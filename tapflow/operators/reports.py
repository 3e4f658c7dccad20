"""Customer reports: debt, debt with authorization attempts, daily transactions.

All tenants' data sits in the same tables; each report is one lazy plan whose
tenant and time filters reach the Parquet scans.  Dimension lookups (tenants)
are broadcast.  A report's own rows (one tenant, one period) are few, so the
large tables it looks up (cards, windows, attempts) are first cut down with a
semi-join on the report's keys: AQE broadcasts that small key set and the
large table is filtered where it is scanned instead of being shuffled whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.functions.columns import (
    DEBT_AUTH_REPORT_STAGES,
    DEBT_REPORT_STAGES,
    UNPAID_DEBT_STAGES,
    ci_equals,
    half_up_div,
    norm_token,
    stage_in,
    to_date_lit,
    to_ts,
)

# Texts of the debt report file that its readers match on: the two tap-count flags
# and the header of the total column.
ONE_TAP = "ONLY ONE TAP FOR PWID"
MANY_TAPS = "MULTIPLE TAPS FOR PWID"
TOTAL_HEADER = "Total amount in debt"


def debt_windows(pay_window: DataFrame, since, oper_id: int | None = None) -> DataFrame:
    """Windows in debt with something to settle, opened after ``since``."""
    cond = (
        (F.col("open_dttm") > to_ts(since))
        & stage_in("stage", DEBT_REPORT_STAGES)
        & (F.col("amount_to_settle") > 0)
    )
    if oper_id is not None:
        cond = cond & (F.col("oper_id") == F.lit(oper_id))
    return pay_window.filter(cond)


def paid_cards(pay_window: DataFrame, oper_id: int | None = None) -> DataFrame:
    """Distinct ``(oper_id, token)`` with a closed window that settled money."""
    cond = ci_equals("stage", "closed") & (F.col("amount_settled") > 0)
    if oper_id is not None:
        cond = cond & (F.col("oper_id") == F.lit(oper_id))
    return (
        pay_window.filter(cond)
        .select("oper_id", norm_token("token").alias("token"))
        .distinct()
    )


def _distinct_taps(tap: DataFrame, tapids: DataFrame, cols: list[str]) -> DataFrame:
    """Taps whose id is in ``tapids`` (one column ``tapid``), copies once."""
    return tap.select("tapid", *cols).join(tapids, "tapid", "left_semi").dropDuplicates(["tapid"])


def debt_report(
    pay_window: DataFrame,
    card_token: DataFrame,
    tap: DataFrame,
    oper_id: int | None,
    since,
    with_tenant: bool = False,
) -> DataFrame:
    """Daily debt report of one tenant (all tenants when ``oper_id`` is None), without the total.

    One row per debt window times each card row with its token (any tenant).
    ``amount`` is ``amount_to_settle / 100`` rounded half up.  ``SERV_DAT`` is
    the terminal date of the opening tap; ``SUCCESFULL_CLEARING_IN_PAST`` tells
    whether the card ever paid a window of the tenant; ``TAP_PWID`` whether the
    window holds one tap.  ``with_tenant`` appends the window's ``oper_id``.
    """
    windows = debt_windows(pay_window, since, oper_id).select(
        "pwid", "oper_id", norm_token("token").alias("token"), "stage", "brand_proc",
        "currency", "amount_to_settle", "open_dttm", "vs", "open_tap", "last_tap",
    )
    cards = card_token.select(
        norm_token("token").alias("token"), F.col("id").alias("card_id"), "masked_pan",
        "par_reader",
    ).join(windows.select("token"), "token", "left_semi")
    open_taps = _distinct_taps(
        tap, windows.select(F.col("open_tap").alias("tapid")), ["term_dttm"]
    ).select(F.col("tapid").alias("open_tap"), F.to_date("term_dttm").alias("SERV_DAT"))
    paid = paid_cards(pay_window, oper_id).withColumn("__paid", F.lit(True))
    joined = (
        windows.join(cards, "token", "left")
        .join(open_taps, "open_tap", "left")
        .join(paid, ["oper_id", "token"], "left")
    )
    return joined.select(
        "token",
        F.col("brand_proc").alias("card_brand"),
        half_up_div("amount_to_settle", 100).alias("amount"),
        "currency",
        "stage",
        "SERV_DAT",
        F.col("vs").alias("PRN"),
        "masked_pan",
        F.col("par_reader").alias("PAR"),
        F.when(F.col("__paid"), F.lit("YES")).otherwise(F.lit("NO")).alias(
            "SUCCESFULL_CLEARING_IN_PAST"
        ),
        F.when(F.col("open_tap") == F.col("last_tap"), F.lit(ONE_TAP))
        .otherwise(F.lit(MANY_TAPS))
        .alias("TAP_PWID"),
        "pwid",
        "open_dttm",
        "card_id",
        *(["oper_id"] if with_tenant else []),
    )


def debt_report_total(report: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``total_amount_in_debt``: the sum of ``amount`` as text, on one row.

    The row is the one of the latest-opened window (ties: highest ``pwid``,
    then highest card id).  The total is a one-row aggregate joined back on
    the chosen row's key, so the report is never gathered into one partition.
    With ``by`` (for example ``("oper_id",)``) there is one total per group,
    an aggregate with one row per group.  The helper column ``card_id`` is
    dropped.
    """
    tie = [F.col("open_dttm"), F.col("pwid"), F.coalesce(F.col("card_id"), F.lit(-1))]
    grouped = report.groupBy(*by) if by else report.groupBy()
    best = grouped.agg(
        F.sum("amount").cast("long").cast("string").alias("total_amount_in_debt"),
        F.max(F.struct(*[t.alias(f"k{i}") for i, t in enumerate(tie)])).alias("best"),
    ).select(
        *[F.col(c).alias(f"__g_{c}") for c in by],
        "total_amount_in_debt",
        *[F.col(f"best.k{i}").alias(f"__b{i}") for i in range(len(tie))],
    ).filter(F.col("__b0").isNotNull())
    keyed = report.select("*", *[t.alias(f"__r{i}") for i, t in enumerate(tie)])
    cond = (
        (F.col("__r0") == F.col("__b0"))
        & (F.col("__r1") == F.col("__b1"))
        & (F.col("__r2") == F.col("__b2"))
    )
    for c in by:
        cond = cond & (F.col(c) == F.col(f"__g_{c}"))
    # One row per group (per tenant at most): bounded by the number of tenants.
    out = keyed.join(F.broadcast(best), cond, "left")
    cols = [c for c in report.columns if c != "card_id"]
    at = cols.index("TAP_PWID") + 1
    return out.select(*cols[:at], "total_amount_in_debt", *cols[at:])


def debt_auth_windows(pay_window: DataFrame, since, oper_id: int) -> DataFrame:
    """The windows of one tenant whose attempts are reported."""
    return pay_window.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & (F.col("open_dttm") > to_ts(since))
        & stage_in("stage", DEBT_AUTH_REPORT_STAGES)
    )


def debt_auth_report(
    pay_window: DataFrame,
    auth_tx: DataFrame,
    card_token: DataFrame,
    oper_id: int,
    since,
) -> DataFrame:
    """Debt windows of one tenant with every authorization attempt on them.

    A window without attempts keeps one row with NULL attempt fields.
    """
    windows = debt_auth_windows(pay_window, since, oper_id).select(
        "pwid", "vs", "token", "brand_proc", "token_id", "open_dttm"
    )
    attempts = auth_tx.select(
        F.col("pay_window_id").alias("pwid"), "operation", "amount", "resp_code",
        "resp_message", F.col("timestmp").alias("timestamp"), "uuid",
    ).join(windows.select("pwid"), "pwid", "left_semi")
    cards = card_token.select(F.col("id").alias("token_id"), "masked_pan", "par_reader").join(
        windows.select("token_id"), "token_id", "left_semi"
    )
    return (
        windows.join(attempts, "pwid", "left")
        .join(cards, "token_id", "left")
        .select(
            "pwid", "vs", "token", "brand_proc", "masked_pan", "operation", "amount",
            "resp_code", "resp_message", "timestamp", "par_reader", "uuid", "open_dttm",
        )
    )


def daily_transaction_report(
    auth_tx: DataFrame,
    card_token: DataFrame,
    pay_window: DataFrame,
    transit_operator: DataFrame,
    oper_id: int,
    day,
) -> DataFrame:
    """One tenant's attempts of one day with tenant code, card and window data.

    Cards match by token ignoring case in any tenant, windows by payment
    reference in any tenant; matches multiply rows by design.
    """
    start = F.to_timestamp_ntz(to_date_lit(day).cast("string"))
    attempts = auth_tx.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & (F.col("timestmp") >= start)
        & (F.col("timestmp") < start + F.expr("INTERVAL 1 DAY"))
    ).select(
        "uuid", "oper_id", "term_id", norm_token("token").alias("__tok"), "operation",
        "resp_code", "resp_message", F.col("vs").alias("__vs"), "timestmp", "brand", "rrn",
        "amount",
    )
    cards = card_token.select(norm_token("token").alias("__tok"), "masked_pan").join(
        attempts.select("__tok"), "__tok", "left_semi"
    )
    windows = pay_window.filter(F.col("vs").isNotNull()).select(
        F.col("vs").alias("__vs"), "vs", "pwid", F.to_date("open_dttm").alias("BusinessDay")
    ).join(attempts.select("__vs"), "__vs", "left_semi")
    tenants = F.broadcast(transit_operator.select("oper_id", F.col("code").alias("OperCode")))
    return (
        attempts.join(cards, "__tok", "left")
        .join(windows, "__vs", "left")
        .join(tenants, "oper_id", "left")
        .select(
            "OperCode", "term_id", "masked_pan", "operation", "resp_code", "resp_message",
            "vs", F.col("timestmp").alias("DateTime"), "brand", "rrn", "amount",
            "BusinessDay", "uuid", "pwid",
        )
    )


def debt_by_tenant(pay_window: DataFrame, transit_operator: DataFrame, since) -> DataFrame:
    """The debt report of all tenants at once, summed per tenant.

    Two aggregations (per card, then per tenant) both combine map-side, so a
    tenant holding a large share of windows does not overload one task.
    """
    debt = debt_windows(pay_window, since).select(
        "oper_id", norm_token("token").alias("token"), "amount_to_settle", "open_dttm"
    )
    per_card = debt.groupBy("oper_id", "token").agg(
        F.count("*").alias("n"),
        F.sum("amount_to_settle").alias("amount"),
        F.min("open_dttm").alias("oldest"),
    )
    paid = paid_cards(pay_window).withColumn("__paid", F.lit(True))
    per_tenant = (
        per_card.join(paid, ["oper_id", "token"], "left")
        .groupBy("oper_id")
        .agg(
            F.sum("n").cast("long").alias("debt_windows"),
            F.sum("amount").cast("long").alias("debt_amount"),
            F.count("*").cast("long").alias("debt_cards"),
            F.min("oldest").alias("oldest_open"),
            F.count_if(F.col("__paid").isNotNull()).cast("long").alias("paid_before_cards"),
        )
    )
    tenants = F.broadcast(transit_operator.select("oper_id", "code"))
    return per_tenant.join(tenants, "oper_id", "left").select(
        "oper_id", "code", "debt_windows", "debt_amount", "debt_cards", "oldest_open",
        "paid_before_cards",
    )


def report_order(*cols: tuple[str | Column, str]) -> list[tuple[Column, str]]:
    return [(F.col(c) if isinstance(c, str) else c, d) for c, d in cols]


# Age buckets of unpaid debt in days since the window opened: label, lowest age, highest age.
AGE_BUCKETS = (("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def debt_ageing(pay_window: DataFrame, transit_operator: DataFrame, as_of) -> DataFrame:
    """Unpaid debt per tenant by age bucket at ``as_of``: windows, amount and cards.

    Age is whole days from the window's opening date to ``as_of``'s date.
    One aggregation per (tenant, bucket), combined map-side.
    """
    age = F.datediff(F.to_date(to_ts(as_of)), F.to_date("open_dttm"))
    bucket = None
    for label, low, high in AGE_BUCKETS:
        cond = age >= low if high is None else age.between(low, high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    debt = pay_window.filter(
        (F.col("open_dttm") <= to_ts(as_of))
        & (F.col("amount_to_settle") > 0)
        & stage_in("stage", UNPAID_DEBT_STAGES)
    )
    per_bucket = debt.groupBy("oper_id", bucket.alias("age_bucket")).agg(
        F.count("*").alias("windows"),
        F.sum("amount_to_settle").cast("long").alias("amount"),
        F.count_distinct(norm_token("token")).alias("cards"),
        F.min("open_dttm").alias("oldest_open"),
    )
    tenants = F.broadcast(transit_operator.select("oper_id", "code"))
    return per_bucket.join(tenants, "oper_id", "left").select(
        "oper_id", "code", "age_bucket", "windows", "amount", "cards", "oldest_open"
    )
