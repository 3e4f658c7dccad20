"""Health checks over all tenants at once.

A check run at ``as_of`` looks at the business day before it.  Monitoring
rules are a small table (one row per configured section): direct rules name a
tenant, group rules name a tenant group and expand to its members.  Each
check is one plan: rules are crossed with the two legs by ``explode`` (not a
join), the stage of each leg is the lowest ``cld_id``'s stage found by a
map-side ``min(struct)`` aggregation, and absence is detected by left-joining
from the rules, so a missing leg is a row, not a missing row.

Rules and tenants are dimension tables bounded by the number of configured
tenants; they are broadcast.  Facts (``tap_temp``, ``auth_tx``, items) are
only filtered, joined against them and aggregated partially.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.functions.columns import (
    as_datetime,
    business_day,
    ci_equals,
    first_row_by,
    leg_by_id,
    leg_by_sequence,
    to_ts,
)

LEGS = ("clearing", "payment")
RULE_SETTINGS = (
    "enabled_checkclearing", "checkclearing_from_hour", "checkclearing_to_hour",
    "enabled_checktapregistry", "interval_checktapregistry", "mintaps_checktapregistry",
)


def expand_monitor_rules(monitor_rule: DataFrame, transit_operator: DataFrame) -> DataFrame:
    """One effective rule per tenant: direct rules stay, group rules expand."""
    settings = [F.col(c) for c in RULE_SETTINGS]
    direct = monitor_rule.filter(F.col("operid").isNotNull()).select(
        "section", F.lit("direct").alias("kind"), F.col("operid").alias("oper_id"),
        F.col("section").alias("code"), *settings,
    )
    tenants = F.broadcast(
        transit_operator.filter(F.col("type").isNotNull()).select(
            F.col("type").alias("opertype"), F.col("oper_id").alias("__oper_id"),
            F.col("code").alias("__code"),
        )
    )
    group = (
        monitor_rule.filter(F.col("operid").isNull() & F.col("opertype").isNotNull())
        .join(tenants, "opertype", "inner")
        .select(
            "section", F.lit("group").alias("kind"), F.col("__oper_id").alias("oper_id"),
            F.col("__code").alias("code"), *settings,
        )
    )
    return direct.unionByName(group)


def _inside_hours(as_of) -> Column:
    """``as_of`` strictly between the rule's from and to hour of its own date."""
    t = as_datetime(as_of)
    secs = t.hour * 3600 + t.minute * 60 + t.second + t.microsecond / 1e6
    return (F.lit(secs) > F.col("checkclearing_from_hour") * 3600) & (
        F.lit(secs) < F.col("checkclearing_to_hour") * 3600
    )


def _clearing_rules(rules: DataFrame, as_of) -> DataFrame:
    return rules.filter(
        F.coalesce(F.col("enabled_checkclearing"), F.lit(False)) & _inside_hours(as_of)
    )


def leg_stages(clearing_day: DataFrame, as_of, leg: Column) -> DataFrame:
    """Stage of each tenant's legs on the business day: the lowest ``cld_id``'s."""
    day = clearing_day.filter(F.col("business_date") == business_day(as_of)).select(
        "oper_id", leg.alias("leg"), "cld_id", F.col("clearing_stage").alias("stage")
    )
    return first_row_by(day, ["oper_id", "leg"], ["cld_id"]).select("oper_id", "leg", "stage")


def _with_legs(df: DataFrame) -> DataFrame:
    return df.withColumn("leg", F.explode(F.array(*[F.lit(x) for x in LEGS])))


def _outcome(name: str, severity: int) -> Column:
    return F.struct(F.lit(name).alias("outcome"), F.lit(severity).alias("severity"))


def _classify(stage: Column, leg: Column, strict: Column | None) -> Column:
    """Array of (outcome, severity) for the direct-rule decision table."""
    payment = leg == F.lit("payment")
    tosend = F.array(_outcome("tosend", 1))
    if strict is not None:
        tosend = F.when(payment & strict, F.array(_outcome("tosend", 1), _outcome("failed", 2))).otherwise(tosend)
    return (
        F.when(stage.isNull(), F.array(_outcome("missing", 2)))
        .when(stage == "Open", F.when(payment, F.array(_outcome("silent", 0))).otherwise(F.array(_outcome("ok", 0))))
        .when(stage == "InProcess", F.when(payment, F.array(_outcome("ok", 0))).otherwise(F.array(_outcome("silent", 0))))
        .when(stage == "ToSend", tosend)
        .when(stage == "Failed", F.when(payment, F.array(_outcome("failed", 2))).otherwise(F.array(_outcome("silent", 0))))
        .otherwise(F.array(_outcome("silent", 0)))
    )


def clearing_status(
    monitor_rule: DataFrame, clearing_day: DataFrame, as_of, strict_codes: Iterable[str] = ()
) -> DataFrame:
    """Both legs of the business day for every enabled direct rule inside its hours."""
    rules = _clearing_rules(monitor_rule.filter(F.col("operid").isNotNull()), as_of).select(
        F.col("section").alias("code"), F.col("operid").alias("oper_id")
    )
    stages = leg_stages(clearing_day, as_of, leg_by_id())
    strict = F.col("code").isin(list(strict_codes)) if strict_codes else F.lit(False)
    classified = (
        _with_legs(F.broadcast(rules))
        .join(stages, ["oper_id", "leg"], "left")
        .withColumn("o", F.explode(_classify(F.col("stage"), F.col("leg"), strict)))
    )
    return classified.select(
        "code", "oper_id", "leg", "stage", F.col("o.outcome").alias("outcome"),
        F.col("o.severity").alias("severity"),
    )


def group_clearing_status(
    monitor_rule: DataFrame, transit_operator: DataFrame, clearing_day: DataFrame, as_of
) -> DataFrame:
    """Both legs of every tenant covered by an enabled group rule inside its hours.

    The group policy has no failed outcome: ``Failed`` is silent on both legs.
    """
    group_rules = monitor_rule.filter(F.col("operid").isNull() & F.col("opertype").isNotNull())
    covered = expand_monitor_rules(_clearing_rules(group_rules, as_of), transit_operator).select(
        "section", "code", "oper_id"
    )
    stages = leg_stages(clearing_day, as_of, leg_by_id())
    stage, payment = F.col("stage"), F.col("leg") == F.lit("payment")
    outcome = (
        F.when(stage.isNull(), _outcome("missing", 2))
        .when(stage == "Open", F.when(payment, _outcome("silent", 0)).otherwise(_outcome("ok", 0)))
        .when(stage == "InProcess", F.when(payment, _outcome("ok", 0)).otherwise(_outcome("silent", 0)))
        .when(stage == "ToSend", _outcome("tosend", 1))
        .otherwise(_outcome("silent", 0))
    )
    classified = _with_legs(covered).join(stages, ["oper_id", "leg"], "left").withColumn("o", outcome)
    return classified.select(
        "section", "code", "oper_id", "leg", "stage", F.col("o.outcome").alias("outcome"),
        F.col("o.severity").alias("severity"),
    )


def legacy_clearing_status(
    monitor_rule: DataFrame, clearing_day: DataFrame, as_of, escalate_codes: Iterable[str] = ()
) -> DataFrame:
    """The older check: legs by ``sequence``, unexpected stages critical, named alerts."""
    rules = _clearing_rules(monitor_rule.filter(F.col("operid").isNotNull()), as_of).select(
        F.col("section").alias("code"), F.col("operid").alias("oper_id")
    )
    stages = leg_stages(clearing_day, as_of, leg_by_sequence())
    stage, leg, code = F.col("stage"), F.col("leg"), F.col("code")
    escalate = (code.isin(list(escalate_codes)) & (leg == "clearing")) if escalate_codes else F.lit(False)
    prefix = F.concat_ws("_", code, leg)
    classified = _with_legs(F.broadcast(rules)).join(stages, ["oper_id", "leg"], "left")
    return classified.select(
        "code", "oper_id", "leg", "stage",
        F.when(stage.isNull(), "critical")
        .when(stage.isin("InProcess", "Closed"), "ok")
        .when(stage == "ToSend", F.when(escalate, "critical").otherwise("warning"))
        .otherwise("critical")
        .alias("outcome"),
        F.when(stage.isNull(), F.concat(prefix, F.lit("_missing")))
        .when(stage.isin("InProcess", "Closed"), F.lit(None).cast("string"))
        .otherwise(F.concat(prefix, F.lit("_in_state_"), stage))
        .alias("alert"),
    )


def active_clearings(transit_operator: DataFrame, clearing_day: DataFrame, as_of) -> DataFrame:
    """Tenants with a leg still running (``InProcess``) on the business day."""
    running = (
        clearing_day.filter(
            (F.col("business_date") == business_day(as_of)) & ci_equals("clearing_stage", "inprocess")
        )
        .select(leg_by_id().alias("leg"), "oper_id")
        .distinct()
    )
    tenants = F.broadcast(transit_operator.select("oper_id", "code"))
    return running.join(tenants, "oper_id", "inner").select("leg", "oper_id", "code")


def tap_backlog(
    monitor_rule: DataFrame, transit_operator: DataFrame, tap_temp: DataFrame, as_of
) -> DataFrame:
    """Per monitored tenant: taps queued longer than the rule's interval, and the alert.

    The effective rules are broadcast and matched to ``tap_temp`` by tenant
    with the interval as a residual condition; counts combine map-side, and a
    left join back from the rules keeps tenants with nothing waiting.
    """
    rules = expand_monitor_rules(monitor_rule, transit_operator).filter(
        F.coalesce(F.col("enabled_checktapregistry"), F.lit(False))
    ).select(
        "section", "code", "oper_id", "interval_checktapregistry",
        F.col("mintaps_checktapregistry").alias("threshold"),
    )
    now = to_ts(as_of)
    cutoff = now - F.make_dt_interval(mins=F.col("interval_checktapregistry"))
    queued = tap_temp.select(F.col("oper_id").alias("__oper_id"), "server_dttm")
    waiting = (
        queued.join(
            F.broadcast(rules.select("section", "oper_id", "interval_checktapregistry")),
            (F.col("__oper_id") == F.col("oper_id")) & (F.col("server_dttm") < cutoff),
            "inner",
        )
        .groupBy("section", "oper_id")
        .agg(F.count("*").alias("waiting"))
    )
    # One count per effective rule: bounded by the rules table, so it is broadcast.
    out = rules.join(F.broadcast(waiting), ["section", "oper_id"], "left").withColumn(
        "waiting", F.coalesce(F.col("waiting"), F.lit(0)).cast("long")
    )
    return out.select(
        "section", "code", "oper_id", "waiting", "threshold",
        (F.col("waiting") > F.col("threshold")).alias("alert"),
    )


def open_items_in_closed_days(
    transit_operator: DataFrame, clearing_day: DataFrame, clearing_item: DataFrame, as_of,
    critical: int = 1,
) -> DataFrame:
    """Closed clearing-leg days of the business day with their open items, per tenant."""
    tenants = F.broadcast(
        transit_operator.filter(ci_equals("entity_type", "operator")).select("oper_id", "code")
    )
    days = clearing_day.filter(
        (F.col("business_date") == business_day(as_of))
        & ci_equals("clearing_stage", "closed")
        & ~F.lower(F.col("cld_id")).contains("payment")
    ).join(tenants, "oper_id", "inner").select("oper_id", "code", "cld_id")
    open_items = (
        clearing_item.filter(ci_equals("clearing_stage", "open"))
        .join(days.select(F.col("cld_id").alias("clearing_day_id")), "clearing_day_id", "left_semi")
        .groupBy(F.col("clearing_day_id").alias("cld_id"))
        .agg(F.count("*").alias("open_items"))
    )
    out = days.join(open_items, "cld_id", "left").withColumn(
        "open_items", F.coalesce(F.col("open_items"), F.lit(0)).cast("long")
    )
    return out.select(
        "oper_id", "code", "cld_id", "open_items",
        (F.col("open_items") >= F.lit(critical)).alias("critical"),
    )


def _joined_set(c: Column) -> Column:
    values = F.array_sort(F.collect_set(c))
    return F.when(F.size(values) > 0, F.array_join(values, ","))


def temp_fail_summary(
    transit_operator: DataFrame, auth_tx: DataFrame, as_of,
    lookback: dt.timedelta = dt.timedelta(hours=2), threshold: int = 10,
) -> DataFrame:
    """Recent temporary failures per tenant and response code, flagged above a threshold."""
    end = as_datetime(as_of)
    tenants = F.broadcast(
        transit_operator.filter(ci_equals("entity_type", "operator")).select("oper_id", "code")
    )
    attempts = auth_tx.filter(
        ci_equals("resp_type", "temp_fail")
        & F.col("timestmp").between(to_ts(end - lookback), to_ts(end))
    ).join(tenants, "oper_id", "inner")
    return attempts.groupBy("oper_id", "code", "resp_code").agg(
        F.count("*").alias("failures"),
        _joined_set(F.substring("resp_message", 1, 100)).alias("resp_messages"),
        _joined_set(F.col("resp_core")).alias("resp_cores"),
    ).select(
        "oper_id", "code", "resp_code", "failures", "resp_messages", "resp_cores",
        (F.col("failures") > F.lit(threshold)).alias("flagged"),
    )


ALERT_LISTS = (
    "missing_clearing", "missing_payment", "tosend_clearing", "tosend_payment", "failed",
    "backlog", "active_clearing", "active_payment",
)


def alert_summary(
    clearing: DataFrame, group_clearing: DataFrame, backlog: DataFrame, active: DataFrame
) -> DataFrame:
    """Merge findings into sorted code lists per category and one exit status.

    Status 2 when a leg is missing, a payment failed or a backlog alerts;
    ``tosend`` only warns.  Findings are bounded by rules times legs, so one
    global aggregation is enough.
    """
    legs = clearing.select("code", "leg", "outcome").unionByName(
        group_clearing.select("code", "leg", "outcome")
    )
    tagged = (
        legs.filter(F.col("outcome").isin("missing", "tosend")).select(
            F.concat_ws("_", "outcome", "leg").alias("category"), "code"
        )
        .unionByName(legs.filter(F.col("outcome") == "failed").select(F.lit("failed").alias("category"), "code"))
        .unionByName(backlog.filter(F.col("alert")).select(F.lit("backlog").alias("category"), "code"))
        .unionByName(active.select(F.concat(F.lit("active_"), F.col("leg")).alias("category"), "code"))
    )
    lists = tagged.agg(
        *[
            F.array_sort(F.collect_set(F.when(F.col("category") == name, F.col("code")))).alias(name)
            for name in ALERT_LISTS
        ]
    )
    failing = (F.size("missing_clearing") + F.size("missing_payment") + F.size("failed") + F.size("backlog")) > 0
    return lists.select(*ALERT_LISTS, F.when(failing, 2).otherwise(0).cast("int").alias("status"))


FINDING_COLUMNS = ("check", "section", "code", "oper_id", "leg", "stage", "outcome", "severity")


def clearing_findings(clearing: DataFrame, group_clearing: DataFrame, active: DataFrame) -> DataFrame:
    """Clearing findings of both policies and the running legs in one schema, plus the status row."""
    direct = clearing.select(
        F.lit("clearing").alias("check"), F.col("code").alias("section"), "code", "oper_id", "leg",
        "stage", "outcome", "severity",
    )
    group = group_clearing.select(
        F.lit("group_clearing").alias("check"), "section", "code", "oper_id", "leg", "stage",
        "outcome", "severity",
    )
    running = active.select(
        F.lit("active_clearing").alias("check"), F.lit(None).cast("string").alias("section"),
        "code", "oper_id", "leg", F.lit("InProcess").alias("stage"), F.lit("running").alias("outcome"),
        F.lit(0).alias("severity"),
    )
    findings = direct.unionByName(group).unionByName(running)
    status = findings.agg(
        F.max(F.when(F.col("outcome").isin("missing", "failed"), 2).otherwise(0)).alias("s")
    ).select(
        F.lit("status").alias("check"), F.lit(None).cast("string").alias("section"),
        F.lit(None).cast("string").alias("code"), F.lit(None).cast("int").alias("oper_id"),
        F.lit(None).cast("string").alias("leg"), F.lit(None).cast("string").alias("stage"),
        F.when(F.coalesce("s", F.lit(0)) == 2, "critical").otherwise("ok").alias("outcome"),
        F.coalesce("s", F.lit(0)).cast("int").alias("severity"),
    )
    return findings.unionByName(status).select(*FINDING_COLUMNS)


def failing_status(findings: DataFrame, condition: Column) -> DataFrame:
    """One row ``status``: 2 if any finding meets ``condition``, else 0."""
    return findings.agg(
        F.when(F.count_if(condition) > 0, 2).otherwise(0).cast("int").alias("status")
    )
