"""Reconciliation, integrity and delivery audit jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.operators import denylist as dl
from tapflow.operators import reconciliation as ops
from tapflow.plans import defaults as d
from tapflow.schemas import TABLES
from tapflow.session import stored_df
from tapflow.sinks import commit, current_versions, write_version
from tapflow.sources import Tables, table_source


def zero_settled_tokens(spark: SparkSession, tables_dir: str, cld_id: str = d.CLEARING_DAY_ID,
                        oper_id: int = d.OPER_ID, start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Cards of one clearing day whose closed windows in the period settled nothing."""
    t = Tables(spark, tables_dir)
    return ops.zero_settled_tokens(t.pay_window, t.clearing_item, cld_id, oper_id, start, end)


def denylisted_never_removed(spark: SparkSession, tables_dir: str, oper_id: int = d.OPER_ID,
                             start=d.PERIOD_START, end=d.PERIOD_END, cutoff=d.CUTOFF) -> DataFrame:
    """Cards denylisted in the period and not removed after the cutoff."""
    return ops.denylisted_never_removed(
        Tables(spark, tables_dir).stoplist_inc, oper_id, start, end, cutoff
    )


def duplicate_payment_refs(spark: SparkSession, tables_dir: str, start=d.PERIOD_START,
                           end=d.PERIOD_END, limit: int = 10000) -> DataFrame:
    """Windows carrying payment references reused within a tenant in the period."""
    return ops.duplicate_payment_refs(Tables(spark, tables_dir).pay_window, start, end, limit)


def first_tap_debts(spark: SparkSession, tables_dir: str, oper_id: int = d.OPER_ID,
                    start=d.PERIOD_START, end=d.PERIOD_END) -> DataFrame:
    """Cards whose first tap opened a debt window, with each charge attempt."""
    t = Tables(spark, tables_dir)
    return ops.first_tap_debts(t.tap, t.pay_window, t.auth_tx, oper_id, start, end)


AUDITED = ("card_token", "tap", "pay_window", "auth_tx")


def carried_flags(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The flags of the delivery audit stored under ``root``, brought up to date from files not read before."""
    versions = current_versions(spark, root)
    files = reduce(DataFrame.unionByName, [
        table_source(spark, name, tables_dir).select(
            F.lit(name).alias("table"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("time")
        ).distinct()
        for name in AUDITED
    ])
    if "audited_files" in versions:
        files = files.join(spark.read.parquet(versions["audited_files"]), ["table", "path", "time"], "left_anti")
    files = stored_df(files, "new_files")
    new = {name: [] for name in AUDITED}
    for row in files.collect():
        new[row["table"]].append(row["path"])
    if any(new.values()):
        empty = {name: spark.createDataFrame([], TABLES[name]) for name in AUDITED}
        read = {name: spark.read.schema(TABLES[name]).parquet(*paths) if paths else empty[name] for name, paths in new.items()}
        flags = ops.published_flags(**read)
        if "delivery_flags" in versions:
            flags = ops.merged_flags(flags.unionByName(spark.read.parquet(versions["delivery_flags"])))
            files = files.unionByName(spark.read.parquet(versions["audited_files"]))
        new_versions = {"delivery_flags": write_version(flags, root, "delivery_flags"), "audited_files": write_version(files, root, "audited_files")}
        versions = commit(spark, root, new_versions, based_on=versions)
    return spark.read.parquet(versions["delivery_flags"])


def delivery_audit(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Per tenant and card, whether each source table published at least one row.

    With ``root``, the flags are kept there, and a run reads only files that have come since the last one.
    """
    t = Tables(spark, tables_dir)
    if root:
        return ops.audited_cards(carried_flags(spark, tables_dir, root), t.transit_operator, keys)
    return ops.delivery_audit(t.transit_operator, t.card_token, t.tap, t.pay_window, t.auth_tx, keys)


def ticket_delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tenant and card, whether the earliest tap's ticket result was published."""
    t = Tables(spark, tables_dir)
    return ops.ticket_delivery_audit(t.tap, t.ticket_result)


def window_clearing_reconciliation(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """Paid windows that never reached clearing, and items whose window is unknown."""
    t = Tables(spark, tables_dir)
    return ops.window_clearing_reconciliation(t.pay_window, t.clearing_item, as_of)


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose reference to another back-office table points at nothing."""
    t = Tables(spark, tables_dir)
    names = {child for child, *_ in ops.REFERENCES} | {r[3] for r in ops.REFERENCES}
    return ops.dangling_references({n: t.read(n) for n in names})


def clearing_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clearing day: stage, items, windows and settled amount."""
    t = Tables(spark, tables_dir)
    return ops.clearing_day_totals(t.clearing_day, t.clearing_item, t.pay_window)


def unpublished_rows_by_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per tenant and table not yet published to the message bus."""
    t = Tables(spark, tables_dir)
    return ops.unpublished_rows_by_tenant(t.card_token, t.tap, t.pay_window, t.auth_tx)


def denylist_current(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """The denylist as it stands at ``as_of``."""
    return dl.denylist_current(Tables(spark, tables_dir).stoplist_inc, as_of)


def debt_cards_not_denylisted(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """Cards owing money that are not on their tenant's denylist."""
    t = Tables(spark, tables_dir)
    return dl.debt_cards_not_denylisted(t.pay_window, t.stoplist_inc, as_of)


def system_failure_debts(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """Debts caused by temporary failures only, to charge again and to take cards off the denylist."""
    t = Tables(spark, tables_dir)
    return dl.system_failure_debts(t.pay_window, t.auth_tx, t.stoplist_inc, as_of)


def settlement_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from window opening to clearing, per tenant and business date."""
    t = Tables(spark, tables_dir)
    return ops.settlement_lag(t.clearing_item, t.pay_window)


def tenant_settlement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly share of windows settled in full, in part and not at all, per tenant."""
    return ops.tenant_settlement_rate(Tables(spark, tables_dir).pay_window)


def debt_recovery_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debt windows per tenant and week and how many debt recovery runs recovered."""
    t = Tables(spark, tables_dir)
    return ops.debt_recovery_rate(t.pay_window, t.auth_tx)


def unsent_transactions(spark: SparkSession, tables_dir: str, status: str = "unknown") -> DataFrame:
    """Outbound transactions stuck in ``status``, with their tenant's code."""
    t = Tables(spark, tables_dir)
    return ops.unsent_transactions(t.tx_to_send, t.transit_operator, status)
