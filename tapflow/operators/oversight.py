"""Oversight across tables: taps against windows and denylists, charges against settlements,
terminals against their register, windows against the tenants' configuration.

Copies of a tap share its ``tapid`` and count once.  Cards are compared ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapflow.functions.columns import norm_token, to_ts


def tap_window_links(tap: DataFrame, pay_window: DataFrame) -> DataFrame:
    """Every tap with the payment window that charges it, if any.

    A window is a candidate if it names the tap or if its span, from its opening to its
    last tap, holds the tap's arrival.  Spans are joined day by day, so a card with very
    many taps and windows does not pair them all.
    """
    taps = tap.dropDuplicates(["tapid"]).select("tapid", "oper_id", "term_id", "server_dttm", norm_token("token").alias("token"))
    windows = pay_window.select("pwid", "stage", "oper_id", norm_token("token").alias("token"), "open_dttm", "open_tap", "last_tap")
    window = F.struct("open_dttm", "pwid", "stage")
    named = (
        windows.select("oper_id", "token", window.alias("w"), F.explode(F.array_distinct(F.array("open_tap", "last_tap"))).alias("tapid"))
        .join(taps.select("tapid", "oper_id", "token"), ["tapid", "oper_id", "token"])
        .select("tapid", "w", F.lit(True).alias("named"))
    )
    ends = taps.select(F.col("tapid").alias("last_tap"), F.col("server_dttm").alias("last_dttm"))
    day = F.explode(F.sequence(F.to_date("open_dttm"), F.to_date("until")))
    spans = (
        windows.join(ends, "last_tap", "left")
        .withColumn("until", F.coalesce("last_dttm", "open_dttm"))
        .filter(F.col("until") >= F.col("open_dttm"))
        .select("oper_id", "token", window.alias("w"), "until", day.alias("day"))
    )
    held = (
        taps.withColumn("day", F.to_date("server_dttm")).join(spans, ["oper_id", "token", "day"])
        .filter(F.col("server_dttm").between(F.col("w.open_dttm"), F.col("until")))
        .select("tapid", "w", F.lit(False).alias("named"))
    )
    found = (
        named.unionByName(held).groupBy("tapid", "w").agg(F.max("named").alias("named"))
        .groupBy("tapid").agg(F.count("*").alias("candidates"), F.max(F.struct("named", "w")).alias("best"))
    )
    return taps.join(found, "tapid", "left").select(
        "tapid", "oper_id", "term_id", "token", "server_dttm", F.col("best.w.pwid").alias("pwid"),
        F.col("best.w.stage").alias("stage"), F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
    )


def charge_settlement_reconciliation(pay_window: DataFrame, auth_tx: DataFrame) -> DataFrame:
    """Windows not open any more whose approved charges differ from what was settled or exceed what was due."""
    charges = (
        auth_tx.filter(F.upper("operation").isin("AUTH", "DEBT_RECOVERY") & (F.upper("resp_type") == "OK"))
        .groupBy(F.col("pay_window_id").alias("pwid"))
        .agg(F.count("*").alias("charges"), F.sum("amount").alias("charged"))
    )
    charged, settled, due = F.col("charged"), F.col("settled"), F.col("amount_to_settle")
    finding = (
        F.when(charged > due, "overcharged").when(F.col("charges") == 0, "settled_not_charged")
        .when(settled == 0, "charged_not_settled").when(settled < charged, "partly_settled").otherwise("settled_above_charge")
    )
    return (
        pay_window.filter(~F.coalesce(F.lower("stage") == "open", F.lit(False)))
        .join(charges, "pwid", "left")
        .select(
            "pwid", "oper_id", norm_token("token").alias("token"), "currency", "amount_to_settle",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("charges", "charged")],
            F.coalesce("amount_settled", F.lit(0)).cast("long").alias("settled"),
        )
        .filter((charged != settled) | (charged > due))
        .select("*", (charged - settled).alias("difference"), finding.alias("finding"))
    )


def terminal_fleet_report(terminal: DataFrame, tap: DataFrame, start, end) -> DataFrame:
    """Registered and tapped terminals of a period, each active, idle, silent or unregistered."""
    used = (
        tap.filter((F.col("server_dttm") >= to_ts(start)) & (F.col("server_dttm") < to_ts(end)) & F.col("term_id").isNotNull())
        .groupBy("term_id")
        .agg(
            F.count_distinct("tapid").alias("taps"), F.count_distinct(norm_token("token")).alias("cards"),
            F.max(F.struct("server_dttm", (-F.col("oper_id")).alias("tenant"))).alias("last"),
        )
    )
    known = terminal.select(F.col("id").alias("term_id"), "last_contact", F.lit(True).alias("registered"))
    state = (
        F.when(F.col("registered").isNull(), "unregistered").when(F.col("taps") > 0, "active")
        .when(F.col("last_contact") >= to_ts(start), "idle").otherwise("silent")
    )
    return known.join(used, "term_id", "full").select(
        "term_id", (-F.col("last.tenant")).alias("oper_id"), "last_contact",
        F.coalesce("taps", F.lit(0)).cast("long").alias("taps"), F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        F.col("last.server_dttm").alias("last_tap"), state.alias("state"),
    )


def failed_tap_followup(
    tx_to_send: DataFrame, transit_operator: DataFrame, tap: DataFrame, ticket_result: DataFrame, status: str = "unknown"
) -> DataFrame:
    """What became of the taps whose outbound transactions are stuck: cleared, registered or lost."""
    stuck = tx_to_send.filter(F.lower("status") == status.lower()).withColumn("token", norm_token("token"))
    taps = tap.groupBy(
        F.col("oper_id").alias("operator_id"), norm_token("token").alias("token"),
        F.col("term_id").alias("terminal_id"), F.col("term_dttm").alias("tx_dttm"),
    ).agg(F.min("tapid").alias("tapid"))
    cleared = ticket_result.filter(F.col("clearing_id").isNotNull()).groupBy(F.col("tap_id").alias("tapid")).agg(F.lit(True).alias("cleared"))
    codes = transit_operator.select(F.col("oper_id").alias("operator_id"), "code")
    return (
        stuck.join(taps, ["operator_id", "token", "terminal_id", "tx_dttm"], "left").join(cleared, "tapid", "left")
        .join(F.broadcast(codes), "operator_id", "left")
        .select(
            "code", "operator_id", "token", "terminal_id", "masked_pan", "tx_dttm", "status_message", "sent_count", "sent_dttm", "tapid",
            F.when(F.col("tapid").isNull(), "lost").when(F.col("cleared"), "cleared").otherwise("registered").alias("outcome"),
        )
    )


def brand_config_check(pay_window: DataFrame, card_token: DataFrame, operator_config: DataFrame, since) -> DataFrame:
    """Charged card schemes and ranges that a tenant's configuration lacks, and windows above its maximum."""
    own = operator_config.select(F.col("operator_id").alias("oper_id"), "config_table", "record_key", "max_amount")
    limits = own.filter(F.col("config_table") == "operator_brand_params").groupBy("oper_id", F.lower("record_key").alias("scheme")).agg(
        F.max("max_amount").alias("most"), F.count_if(F.col("max_amount").isNull()).alias("unlimited"), F.lit(True).alias("known")
    )
    ranges = own.filter(F.col("config_table") == "operator_aid_bin").groupBy("oper_id").agg(F.collect_set("record_key").alias("ranges"))
    pans = card_token.select(F.col("id").alias("token_id"), "masked_pan")
    accepted = F.exists(F.coalesce("ranges", F.array().cast("array<string>")), lambda r: F.col("masked_pan").startswith(r))
    brand = F.upper("brand_proc")

    def finding(name: str, holds, value):
        return F.when(holds, F.struct(F.lit(name).alias("finding"), value.alias("value")))

    found = F.array_compact(F.array(
        finding("unknown_brand", F.col("known").isNull(), brand),
        finding("over_maximum", (F.col("unlimited") == 0) & (F.col("amount_to_settle") > F.col("most")), brand),
        finding("unknown_range", F.col("masked_pan").isNotNull() & ~accepted, F.substring("masked_pan", 1, 6)),
    ))
    return (
        pay_window.filter(F.col("open_dttm") >= to_ts(since))
        .select("oper_id", "token_id", "brand_proc", F.lower("brand_proc").alias("scheme"), "amount_to_settle", "open_dttm")
        .join(F.broadcast(limits), ["oper_id", "scheme"], "left").join(F.broadcast(ranges), "oper_id", "left")
        .join(pans, "token_id", "left")
        .select("oper_id", "open_dttm", F.inline(found))
        .groupBy("oper_id", "finding", "value")
        .agg(F.count("*").alias("windows"), F.min("open_dttm").alias("first_open"), F.max("open_dttm").alias("last_open"))
    )


def denylisted_taps(tap: DataFrame, stoplist_inc: DataFrame) -> DataFrame:
    """Taps made while their card was on the tenant's denylist.

    The changes of a card become periods, each from an addition to the next change; taps
    are joined with the periods of their card.
    """
    changes = (
        stoplist_inc.filter(F.col("type").isin(1, 2)).groupBy("oper_id", norm_token("token").alias("token"), "dttm")
        .agg(F.max("type").alias("type"))
    )
    following = F.lead("dttm").over(Window.partitionBy("oper_id", "token").orderBy("dttm"))
    listed = changes.withColumn("until", following).filter("type = 1").select("oper_id", "token", F.col("dttm").alias("listed_at"), "until")
    time = F.col("tap_time")
    return (
        tap.dropDuplicates(["tapid"])
        .select("tapid", "oper_id", "term_id", norm_token("token").alias("token"), F.coalesce("term_dttm", "server_dttm").alias("tap_time"))
        .join(listed, ["oper_id", "token"])
        .filter((time >= F.col("listed_at")) & (F.col("until").isNull() | (time < F.col("until"))))
        .select("tapid", "oper_id", "term_id", "token", "tap_time", "listed_at")
    )


def card_timeline(
    tap: DataFrame, pay_window: DataFrame, auth_tx: DataFrame, clearing_item: DataFrame, stoplist_inc: DataFrame
) -> DataFrame:
    """Everything that happened to every card, one row per event."""
    def events(df: DataFrame, kind: str, time, event_id=None, status=None, amount=None) -> DataFrame:
        return df.select(
            norm_token("token").alias("token"), "oper_id", time.alias("event_time"), F.lit(kind).alias("kind"),
            (F.lit(None) if event_id is None else F.col(event_id)).cast("string").alias("event_id"),
            (F.lit(None) if status is None else status).cast("string").alias("status"),
            (F.lit(None) if amount is None else F.col(amount)).cast("long").alias("amount"),
        )

    owner = pay_window.select(F.col("pwid").alias("paywindow_id"), "oper_id")
    items = clearing_item.join(owner, "paywindow_id", "left")
    changes = stoplist_inc.withColumn("token", norm_token("token")).dropDuplicates(["oper_id", "token", "dttm", "type"])
    parts = [
        events(tap.dropDuplicates(["tapid"]), "tap", F.col("server_dttm"), "tapid"),
        events(pay_window, "window", F.col("open_dttm"), "pwid", F.col("stage"), "amount_to_settle"),
        events(auth_tx, "attempt", F.col("timestmp"), "uuid", F.col("resp_type"), "amount"),
        events(items, "clearing", F.col("business_date").cast("timestamp_ntz"), "cldi_id", F.col("clearing_stage")),
        events(changes, "denylist", F.col("dttm"), status=F.when(F.col("type") == 1, "added").when(F.col("type") == 2, "removed")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def monthly_tenant_report(
    transit_operator: DataFrame, registration: DataFrame, tap: DataFrame, pay_window: DataFrame, start, end
) -> DataFrame:
    """Per tenant and currency its windows and amounts from ``start`` to before ``end``, with its taps and registrations."""
    def during(df: DataFrame, column: str) -> DataFrame:
        return df.filter((F.col(column) >= to_ts(start)) & (F.col(column) < to_ts(end)))

    windows = during(pay_window, "open_dttm").groupBy("oper_id", "currency").agg(
        F.count("*").alias("windows"), F.sum("amount_to_settle").alias("to_settle"), F.sum("amount_settled").alias("settled")
    )
    taps = during(tap, "server_dttm").groupBy("oper_id").agg(
        F.count_distinct("term_id").alias("active_terminals"), F.count_distinct("tapid").alias("taps"),
        F.count_distinct(norm_token("token")).alias("cards"),
    )
    made = during(registration, "created").groupBy(F.lower("merchant_code").alias("merchant")).agg(F.count("*").alias("registrations"))
    counts = ("registrations", "active_terminals", "taps", "cards", "windows", "to_settle", "settled")
    return (
        transit_operator.select("oper_id", "code", F.lower("code").alias("merchant"))
        .join(made, "merchant", "left").join(taps, "oper_id", "left").join(windows, "oper_id", "left")
        .select("oper_id", "code", "currency", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
    )
