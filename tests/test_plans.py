"""Physical plans: no Python UDFs, no cartesian products, filters reach the scans."""

from __future__ import annotations

import pytest

from tapflow.plans import activity, lookups, monitors, reconciliation, reports
from tapflow.operators import reports as report_ops
from tapflow.sources import Tables

JOBS = [
    reconciliation.delivery_audit, reconciliation.dangling_references, reconciliation.first_tap_debts,
    monitors.alert_summary, monitors.tap_backlog_monitor, activity.tenant_daily_activity,
    activity.top_terminals_by_taps, lookups.first_tap_per_token, reports.debt_by_tenant,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian(spark, tables_dir, job):
    plan = _plan(job(spark, tables_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_debt_report_pushes_tenant_filter_and_prunes_columns(spark, tables_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    t = Tables(spark, tables_dir)
    plan = _plan(report_ops.debt_report(t.pay_window, t.card_token, t.tap, 11, "2024-04-01 00:00:00"))
    assert "EqualTo(oper_id,11)" in plan and "GreaterThan(open_dttm,2024-04-01T00:00)" in plan
    tap_scans = [line for line in plan.splitlines() if "tap.parquet" in line]
    assert tap_scans and all("ReadSchema: struct<tapid:string,term_dttm:timestamp_ntz>" in l for l in tap_scans)
