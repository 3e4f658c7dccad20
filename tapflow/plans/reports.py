"""Report jobs: build the report plan, write the report file, return the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.operators import reports as ops
from tapflow.plans import defaults as d
from tapflow.session import stored_df, work_root
from tapflow.sinks import commit, csv_report_sink, csv_report_sink_by, current_versions, publish_report, write_for_lookups
from tapflow.sources import Tables, csv_report_source, with_few_keys


def reports_root(spark: SparkSession) -> str:
    """Stable folder of report files: a rerun for the same tenant and day makes a new file the current one."""
    return f"{work_root(spark)}/reports"


DEBT_REPORT_ORDER = [
    ("open_dttm", "desc"), ("pwid", "desc"), ("masked_pan", "asc_nulls_first"),
    ("PAR", "asc_nulls_first"),
]


def _tables(spark: SparkSession, tables_dir: str, root: str | None) -> Tables:
    """The stored tables, with their current versions under ``root`` if given."""
    return Tables(spark, tables_dir, current_versions(spark, root) if root else None)


def arrange_for_reports(spark: SparkSession, tables_dir: str, root: str, files: int | None = None) -> DataFrame:
    """Store taps and authorization attempts so that one tenant's reports read little of them.

    The new versions become current under ``root``; the debt reports use them when given the same
    ``root``.  Returns the number of rows of each table.
    """
    t = _tables(spark, tables_dir, root)
    versions = {
        "tap": write_for_lookups(t.tap, root, "tap", "tapid", ["oper_id", "server_dttm"], files),
        "auth_tx": write_for_lookups(t.auth_tx, root, "auth_tx", "pay_window_id", ["oper_id", "timestmp"], files),
    }
    commit(spark, root, versions, based_on=t.versions)
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count("*").alias("n")) for name, path in versions.items()]
    return counts[0].unionByName(counts[1])


def _debt_report_rows(t: Tables, oper_id: int, since) -> DataFrame:
    taps = with_few_keys(t.tap, "tapid", ops.debt_windows(t.pay_window, since, oper_id).select("open_tap"))
    report = ops.debt_report(t.pay_window, t.card_token, taps, oper_id, since)
    return stored_df(ops.debt_report_total(report), "debt_report")  # once for file and result


def write_debt_report(report: DataFrame, out_dir: str, oper_id: int, report_date) -> str:
    """Write the debt report as one dated CSV file, newest window first."""
    header = [ops.TOTAL_HEADER if c == "total_amount_in_debt" else c for c in report.columns]
    return publish_report(
        report.sparkSession, out_dir, f"debt_report_{oper_id}_{report_date}",
        lambda path: csv_report_sink(report, path, ops.report_order(*DEBT_REPORT_ORDER), header=header),
    )


def debt_report_daily(
    spark: SparkSession,
    tables_dir: str,
    oper_id: int = d.OPER_ID,
    since=d.SINCE,
    report_date=d.REPORT_DATE,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Daily debt report of one tenant, written as a dated CSV with the total."""
    t = _tables(spark, tables_dir, root)
    report = _debt_report_rows(t, oper_id, since)
    write_debt_report(report, out_dir or f"{reports_root(spark)}/debt", oper_id, report_date)
    return report


def debt_reports_all_tenants(
    spark: SparkSession,
    tables_dir: str,
    since=d.SINCE,
    report_date=d.REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """The daily debt report of every tenant in one job, one dated CSV per tenant.

    Each tenant's report has its own total row.  Returns all reports with
    their ``oper_id``.
    """
    t = Tables(spark, tables_dir)
    report = stored_df(
        ops.debt_report_total(
            ops.debt_report(t.pay_window, t.card_token, t.tap, None, since, with_tenant=True), by=("oper_id",)
        ),
        "debt_reports",
    )
    columns = [c for c in report.columns if c != "oper_id"]
    header = [ops.TOTAL_HEADER if c == "total_amount_in_debt" else c for c in columns]
    publish_report(
        spark, out_dir or f"{reports_root(spark)}/debt_all", f"debt_report_{report_date}",
        lambda path: csv_report_sink_by(report, path, "oper_id", ops.report_order(*DEBT_REPORT_ORDER),
                                        header=header, columns=columns),
    )
    return report


def report_csv_readback(
    spark: SparkSession,
    tables_dir: str,
    oper_id: int = d.OPER_ID,
    since=d.SINCE,
    report_date=d.REPORT_DATE,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write the debt report CSV and read it back with the report's schema."""
    t = _tables(spark, tables_dir, root)
    report = _debt_report_rows(t, oper_id, since)
    path = write_debt_report(
        report, out_dir or f"{reports_root(spark)}/debt_readback", oper_id, report_date
    )
    return csv_report_source(spark, path)


def debt_auth_report_daily(
    spark: SparkSession,
    tables_dir: str,
    oper_id: int = d.OPER_ID,
    since=d.SINCE,
    report_date=d.REPORT_DATE,
    out_dir: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Debt windows of one tenant with all their attempts, written as a dated CSV."""
    t = _tables(spark, tables_dir, root)
    attempts = with_few_keys(t.auth_tx, "pay_window_id", ops.debt_auth_windows(t.pay_window, since, oper_id).select("pwid"))
    rows = stored_df(ops.debt_auth_report(t.pay_window, attempts, t.card_token, oper_id, since), "debt_auth_report")
    out = out_dir or f"{reports_root(spark)}/debt_auth"
    order = ops.report_order(
        ("open_dttm", "asc"), ("pwid", "asc"), ("timestamp", "asc_nulls_first"),
        ("uuid", "asc_nulls_first"),
    )
    written = [c for c in rows.columns if c != "open_dttm"]
    publish_report(spark, out, f"debt_auth_report_{oper_id}_{report_date}",
                   lambda path: csv_report_sink(rows, path, order, columns=written))
    return rows.drop("open_dttm")


def daily_transaction_report(
    spark: SparkSession,
    tables_dir: str,
    oper_id: int = d.OPER_ID,
    day=d.REPORT_DAY,
    out_dir: str | None = None,
) -> DataFrame:
    """One tenant's attempts of one day; a rerun replaces the current file of that day."""
    t = Tables(spark, tables_dir)
    rows = stored_df(
        ops.daily_transaction_report(t.auth_tx, t.card_token, t.pay_window, t.transit_operator, oper_id, day),
        "daily_transactions",
    )
    out = out_dir or f"{reports_root(spark)}/daily_transactions"
    order = ops.report_order(("DateTime", "desc"), ("uuid", "asc"), ("pwid", "asc_nulls_first"),
                             ("masked_pan", "asc_nulls_first"))
    publish_report(spark, out, f"{oper_id}/{day}", lambda path: csv_report_sink(rows, path, order))
    return rows


def debt_by_tenant(spark: SparkSession, tables_dir: str, since=d.SINCE) -> DataFrame:
    """Debt summed per tenant for all tenants at once."""
    t = Tables(spark, tables_dir)
    return ops.debt_by_tenant(t.pay_window, t.transit_operator, since)


__all__ = [
    "arrange_for_reports",
    "daily_transaction_report",
    "debt_reports_all_tenants",
    "debt_ageing",
    "debt_auth_report_daily",
    "debt_by_tenant",
    "debt_report_daily",
    "report_csv_readback",
]


def debt_ageing(spark: SparkSession, tables_dir: str, as_of=d.AS_OF) -> DataFrame:
    """Unpaid debt per tenant by age bucket, for collections."""
    t = Tables(spark, tables_dir)
    return ops.debt_ageing(t.pay_window, t.transit_operator, as_of)
