"""The command-line runner finds jobs, parses parameters and writes results."""

from __future__ import annotations

import datetime as dt

import pytest

from tapflow import __main__ as cli
from tapflow.plans import reports


def test_find_job_and_parse_values():
    assert cli.find_job("debt_by_tenant") is reports.debt_by_tenant
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_parameters_take_the_kind_of_value_the_job_expects():
    value = cli.parse_parameter
    assert value(cli.find_job("debt_report_daily"), "oper_id", "11") == 11
    assert value(cli.find_job("clearing_status"), "strict_codes", "S2") == ("S2",)
    assert value(cli.find_job("backfill_payment_refs"), "cld_ids", "a,b,") == ("a", "b")
    assert value(cli.find_job("onboard_tenants"), "pairs", "11:46,13:231") == ((11, 46), (13, 231))
    assert value(cli.find_job("log_extract"), "day", "2024-04-14") == dt.date(2024, 4, 14)
    assert value(cli.find_job("alert_summary"), "as_of", "2024-04-15T12:00:00") == dt.datetime(2024, 4, 15, 12)
    assert value(cli.find_job("silent_terminals"), "gap", "36") == dt.timedelta(hours=36)
    with pytest.raises(SystemExit):
        value(cli.find_job("alert_summary"), "no_such", "1")


JOBS = ("unsent_transactions", "monthly_registrations", "compare_tenant_params", "terminal_last_contact", "onboard_tenants")


@pytest.mark.parametrize("job", JOBS)
def test_jobs_on_their_own_tables(spark, tables_dir, scratch, job):
    cli.main([job, tables_dir, "--out", scratch + "/out"])
    assert spark.read.parquet(scratch + "/out").count() > 0


def test_run_writes_parquet(spark, tables_dir, scratch):
    cli.main(["tenant_lookup", tables_dir, "oper_id=11", "--out", scratch + "/out"])
    assert [r["oper_id"] for r in spark.read.parquet(scratch + "/out").collect()] == [11]
