"""The denylist: an append-only log of additions (type 1) and removals (type 2).

The state of a card at a moment is its latest change, a removal winning ties.
It is computed with one aggregation per ``(oper_id, token)`` taking the
maximum of ``struct(dttm, is_removal)``, which combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapflow.functions.columns import UNPAID_DEBT_STAGES, norm_token, stage_in, to_ts

ADDED, REMOVED = 1, 2


def latest_changes(stoplist_inc: DataFrame, as_of=None) -> DataFrame:
    """Latest change per ``(oper_id, token)``: ``listed`` (bool) and ``changed_at``."""
    changes = stoplist_inc.filter(F.col("type").isin(ADDED, REMOVED))
    if as_of is not None:
        changes = changes.filter(F.col("dttm") <= to_ts(as_of))
    latest = changes.groupBy("oper_id", norm_token("token").alias("token")).agg(
        F.max(F.struct(F.col("dttm"), (F.col("type") == REMOVED).alias("removal"))).alias("s")
    )
    return latest.select(
        "oper_id", "token", (~F.col("s.removal")).alias("listed"),
        F.col("s.dttm").alias("changed_at"),
    )


def denylist_current(stoplist_inc: DataFrame, as_of) -> DataFrame:
    """Cards whose latest change at ``as_of`` is an addition, with its time."""
    return (
        latest_changes(stoplist_inc, as_of)
        .filter(F.col("listed"))
        .select("oper_id", "token", F.col("changed_at").alias("listed_at"))
    )


def _denylist_change(
    stoplist_inc: DataFrame,
    transit_operator: DataFrame,
    tokens: DataFrame,
    oper_id: int,
    as_of,
    change_type: int,
) -> tuple[DataFrame, DataFrame]:
    """Rows to append for ``tokens`` and the tokens skipped as already in that state."""
    known_tenant = transit_operator.filter(F.col("oper_id") == F.lit(oper_id)).select("oper_id")
    wanted = (
        tokens.select(F.lower(F.trim("token")).alias("token"))
        .filter(F.col("token") != "")
        .distinct()
        .withColumn("oper_id", F.lit(oper_id).cast("int"))
        .join(known_tenant, "oper_id", "left_semi")
    )
    state = latest_changes(
        stoplist_inc.filter(F.col("oper_id") == F.lit(oper_id)), as_of
    ).select("oper_id", "token", "listed")
    already = F.col("listed") == F.lit(change_type == ADDED)
    classified = wanted.join(state, ["oper_id", "token"], "left").withColumn(
        "__skip", F.coalesce(already, F.lit(False))
    )
    added = classified.filter(~F.col("__skip")).select(
        "oper_id", "token", to_ts(as_of).alias("dttm"), F.lit(change_type).cast("int").alias("type")
    )
    skipped = classified.filter(F.col("__skip")).select("oper_id", "token")
    return added, skipped


def denylist_add(stoplist_inc, transit_operator, tokens, oper_id: int, as_of):
    """Addition changes for listed tokens not already on the tenant's denylist.

    Returns ``(appended_rows, skipped_tokens)``; nothing is added for an
    unknown tenant, and rerunning with the same tokens adds nothing.
    """
    return _denylist_change(stoplist_inc, transit_operator, tokens, oper_id, as_of, ADDED)


def denylist_remove(stoplist_inc, transit_operator, tokens, oper_id: int, as_of):
    """Removal changes for listed tokens whose latest change is not a removal."""
    return _denylist_change(stoplist_inc, transit_operator, tokens, oper_id, as_of, REMOVED)


def unpaid_windows(pay_window: DataFrame, as_of) -> DataFrame:
    """Debt windows opened until ``as_of`` with something to settle."""
    return pay_window.filter(
        (F.col("open_dttm") <= to_ts(as_of))
        & (F.col("amount_to_settle") > 0)
        & stage_in("stage", UNPAID_DEBT_STAGES)
    )


def system_failure_debts(pay_window: DataFrame, auth_tx: DataFrame, stoplist_inc: DataFrame, as_of) -> DataFrame:
    """Unpaid windows whose charges all failed temporarily, and whether their card can leave the denylist.

    ``release`` is true for a listed card if every unpaid window of the card at that tenant is such a
    window: then the payment system, not the card holder, caused all its debt.
    """
    charges = (
        auth_tx.filter((F.col("timestmp") <= to_ts(as_of)) & F.upper("operation").isin("AUTH", "DEBT_RECOVERY"))
        .groupBy(F.col("pay_window_id").alias("pwid"))
        .agg(
            F.count("*").alias("attempts"),
            F.min("timestmp").alias("first_attempt"), F.max("timestmp").alias("last_attempt"),
            F.max(F.struct("timestmp", "uuid", "resp_code")).alias("latest"),
            (F.count_if(F.upper("resp_type") == "TEMP_FAIL") == F.count("*")).alias("failed"),
        )
    )
    card = Window.partitionBy("oper_id", "token")
    failed = F.coalesce("failed", F.lit(False))
    windows = (
        unpaid_windows(pay_window, as_of)
        .select("pwid", "oper_id", norm_token("token").alias("token"), "currency", "amount_to_settle")
        .join(charges, "pwid", "left")
        .withColumn("all_failed", F.bool_and(failed).over(card))
        .filter(failed)
    )
    listed = denylist_current(stoplist_inc, as_of).select("oper_id", "token", F.lit(True).alias("on_list"))
    on_list = F.coalesce("on_list", F.lit(False))
    return windows.join(listed, ["oper_id", "token"], "left").select(
        "pwid", "oper_id", "token", "currency", "amount_to_settle", "attempts", "first_attempt", "last_attempt",
        F.col("latest.resp_code").alias("last_code"), on_list.alias("listed"), (on_list & F.col("all_failed")).alias("release"),
    )


def debt_cards_not_denylisted(pay_window: DataFrame, stoplist_inc: DataFrame, as_of) -> DataFrame:
    """Cards owing money on unpaid windows that are not on their tenant's denylist."""
    per_card = unpaid_windows(pay_window, as_of).groupBy("oper_id", norm_token("token").alias("token")).agg(
        F.count("*").alias("debt_windows"),
        F.sum("amount_to_settle").alias("debt_amount"),
        F.min("open_dttm").alias("first_debt"),
    )
    listed = denylist_current(stoplist_inc, as_of).select("oper_id", "token")
    return per_card.join(listed, ["oper_id", "token"], "left_anti")
