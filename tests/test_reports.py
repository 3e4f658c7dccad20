"""Debt reports, totals and CSV round trips on small hand-made tables."""

from __future__ import annotations

import os

from conftest import data_root, frame, rows, scanned_rows, ts
from pyspark.sql import functions as F

from tapflow.operators import reports as ops
from tapflow.plans.reports import write_debt_report
from tapflow.sinks import csv_report_sink, current_versions
from tapflow.sources import csv_report_source

T = "a" * 66


def _window(pwid, amount, stage="debt", token=T, oper_id=1, open_tap="t1", last_tap="t1",
            opened="2024-04-02 10:00:00", settled=0):
    return {"pwid": pwid, "oper_id": oper_id, "token": token, "stage": stage, "brand_proc": "VISA",
            "currency": "EUR", "amount_to_settle": amount, "amount_settled": settled,
            "open_dttm": ts(opened), "open_tap": open_tap, "last_tap": last_tap, "vs": f"{pwid:010d}"}


def _report(spark, windows, cards=(), taps=()):
    return ops.debt_report(
        frame(spark, "pay_window", windows), frame(spark, "card_token", list(cards)),
        frame(spark, "tap", list(taps)), 1, ts("2024-04-01 00:00:00"),
    )


def test_amount_rounds_half_up_and_zero_is_excluded(spark):
    report = _report(spark, [_window(1, 149), _window(2, 150), _window(3, 250), _window(4, 0)])
    got = {r["pwid"]: r["amount"] for r in report.collect()}
    assert got == {1: 1, 2: 2, 3: 3}


def test_debt_stage_sets_ignore_case(spark):
    windows = [_window(1, 100, "DEBT"), _window(2, 100, "DebtManual"), _window(3, 100, "debtSettled")]
    debt = {r["pwid"] for r in _report(spark, windows).collect()}
    assert debt == {1, 3}
    auth = ops.debt_auth_report(frame(spark, "pay_window", windows), frame(spark, "auth_tx", []),
                                frame(spark, "card_token", []), 1, ts("2024-04-01 00:00:00"))
    assert {r["pwid"] for r in auth.collect()} == {1, 2}


def test_past_payment_flag_and_tap_flag(spark):
    other = "b" * 66
    windows = [
        _window(1, 100, token=T.upper()),
        _window(2, 100, "closed", token=T, opened="2024-04-20 10:00:00", settled=100),
        _window(3, 100, token=other, open_tap=None, last_tap=None),
        _window(4, 100, "closed", token=other, oper_id=2, settled=100),
    ]
    taps = [{"tapid": "t1", "oper_id": 1, "token": T, "server_dttm": ts("2024-04-02 10:00:00"),
             "term_dttm": ts("2024-04-02 09:59:00")}] * 2
    report = {r["pwid"]: r for r in _report(spark, windows, taps=taps).collect()}
    assert report[1]["SUCCESFULL_CLEARING_IN_PAST"] == "YES"
    assert report[1]["TAP_PWID"] == ops.ONE_TAP
    assert str(report[1]["SERV_DAT"]) == "2024-04-02"
    assert report[3]["SUCCESFULL_CLEARING_IN_PAST"] == "NO"
    assert report[3]["TAP_PWID"] == ops.MANY_TAPS
    assert report[3]["SERV_DAT"] is None


def test_total_on_latest_window_only_and_empty_stays_empty(spark):
    windows = [_window(1, 150, opened="2024-04-02 10:00:00"), _window(2, 150, opened="2024-04-03 10:00:00")]
    total = ops.debt_report_total(_report(spark, windows)).collect()
    assert {r["pwid"]: r["total_amount_in_debt"] for r in total} == {1: None, 2: "4"}
    assert ops.debt_report_total(_report(spark, [])).count() == 0


def test_card_rows_multiply_and_total_lands_once(spark):
    cards = [{"id": 1, "token": T, "oper_id": 1, "masked_pan": "1"},
             {"id": 2, "token": T.upper(), "oper_id": 2, "masked_pan": "2"}]
    total = ops.debt_report_total(_report(spark, [_window(1, 150)], cards)).collect()
    assert len(total) == 2
    assert sorted(r["total_amount_in_debt"] or "" for r in total) == ["", "4"]


def test_transaction_report_fans_out_over_shared_reference(spark):
    attempts = [{"uuid": "u1", "oper_id": 1, "token": T, "vs": "V1", "operation": "AUTH", "amount": 5,
                 "timestmp": ts("2024-04-14 10:00:00")},
                {"uuid": "u2", "oper_id": 1, "token": T, "vs": "V1", "operation": "AUTH", "amount": 5,
                 "timestmp": ts("2024-04-15 00:00:00")}]
    windows = [_window(1, 1), _window(2, 1)]
    for w in windows:
        w["vs"] = "V1"
    out = ops.daily_transaction_report(
        frame(spark, "auth_tx", attempts), frame(spark, "card_token", []),
        frame(spark, "pay_window", windows), frame(spark, "transit_operator", [{"oper_id": 1, "code": "X"}]),
        1, "2024-04-14",
    ).collect()
    assert sorted(r["pwid"] for r in out) == [1, 2]
    assert {r["OperCode"] for r in out} == {"X"}


def test_debt_report_csv_round_trip(spark, scratch):
    # Made-up values chosen to stress quoting: commas, quotes, leading zeros, non-ASCII, long text.
    windows = [_window(1, 150), _window(2, 250, opened="2024-04-03 11:00:00")]
    windows[0]["vs"] = "0001234567"
    windows[1]["brand_proc"] = 'MA"ST,ER ' + "é" * 300
    cards = [{"id": 1, "token": T, "oper_id": 1, "masked_pan": None, "par_reader": 'P,"1"'}]
    report = ops.debt_report_total(_report(spark, windows, cards))
    path = write_debt_report(report, scratch, 1, "2024-04-15")
    back = csv_report_source(spark, path)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in report.schema]
    assert sorted(back.collect()) == sorted(report.collect())
    first = spark.read.text(path).first()["value"]
    assert first.startswith('"token","card_brand","amount"') and "Total amount in debt" in first


def test_csv_sink_writes_header_only_when_empty(spark, scratch):
    empty = spark.createDataFrame([], "a string, n int")
    path = csv_report_sink(empty, scratch + "/empty.csv", [(F.col("a"), "asc")])
    assert [r["value"] for r in spark.read.text(path).collect()] == ['"a","n"']


def test_daily_transaction_file_is_replaced_on_rerun(spark, tables_dir, scratch):
    import glob

    from tapflow.plans import reports as jobs
    from tapflow.sinks import current_versions

    current = []
    for _ in range(2):
        rows = jobs.daily_transaction_report(spark, tables_dir, out_dir=scratch).count()
        current.append(current_versions(spark, f"{scratch}/11/2024-04-14")["11/2024-04-14"])
    assert current[0] != current[1] and glob.glob(f"{current[0]}/part-*"), "the earlier file stays"
    files = glob.glob(f"{current[1]}/part-*")
    assert len(files) == 1 and current[1].endswith("/2024-04-14.csv")
    with open(files[0], encoding="utf-8") as handle:
        lines = handle.read().splitlines()
    assert len(lines) == rows + 1 and lines[0].startswith('"OperCode"')
    import csv

    times = [row[7] for row in csv.reader(lines[1:])]
    assert times == sorted(times, reverse=True)


def test_all_tenant_reports_one_file_each_with_its_total(spark, tables_dir, scratch):
    import csv
    import glob

    from tapflow.plans import reports as jobs

    report = jobs.debt_reports_all_tenants(spark, tables_dir, out_dir=scratch)
    tenants = {r["oper_id"] for r in report.select("oper_id").distinct().collect()}
    folders = glob.glob(f"{scratch}/debt_report_*/*/debt_report_*.csv/oper_id=*")
    assert {int(f.rsplit("=", 1)[1]) for f in folders} == tenants
    for folder in folders:
        files = glob.glob(f"{folder}/part-*")
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as handle:
            lines = list(csv.reader(handle))
        assert lines[0][0] == "token" and "Total amount in debt" in lines[0]
        totals = [row[11] for row in lines[1:] if row[11] != ""]
        assert len(totals) == 1
        assert int(totals[0]) == sum(int(row[2]) for row in lines[1:])


def test_one_tenants_reports_skip_most_row_groups(spark, scratch):
    from tapflow.operators.reports import debt_auth_windows, debt_windows
    from tapflow.plans import reports
    from tapflow.sources import Tables, with_few_keys

    tables_dir = os.path.join(data_root(), "sf0.1")
    counts = {r["table_name"]: r["n"] for r in reports.arrange_for_reports(spark, tables_dir, scratch, files=16).collect()}
    t = Tables(spark, tables_dir, current_versions(spark, scratch))
    since = "2024-04-01 00:00:00"
    taps = with_few_keys(t.tap, "tapid", debt_windows(t.pay_window, since, 11).select("open_tap"))
    attempts = with_few_keys(t.auth_tx, "pay_window_id", debt_auth_windows(t.pay_window, since, 11).select("pwid"))
    assert 0 < scanned_rows(taps) < counts["tap"] / 3 and 0 < scanned_rows(attempts) < counts["auth_tx"] / 3
    for job in (reports.debt_report_daily, reports.debt_auth_report_daily):
        assert rows(job(spark, tables_dir, 11, since, root=scratch)) == rows(job(spark, tables_dir, 11, since))


def test_a_large_tenant_gets_several_ordered_files(spark, scratch, small_splits):
    import csv
    import glob

    from tapflow.sinks import csv_report_sink_by

    report = spark.range(9000, numPartitions=6).selectExpr("if(id % 3 = 0, 1L, id % 100) AS tenant", "id * 7919 % 9000 AS n", "'a,b' AS s")
    csv_report_sink_by(report, f"{scratch}/out", "tenant", [(F.col("n"), "desc")])
    expected = {}
    for r in report.collect():
        expected.setdefault(r["tenant"], []).append(r["n"])
    for tenant, numbers in expected.items():
        files, found = sorted(glob.glob(f"{scratch}/out/tenant={tenant}/part-*")), []
        for file in files:
            with open(file, encoding="utf-8") as lines:
                header, *own = csv.reader(lines)
            assert header == ["n", "s"]
            found += [int(n) for n, _ in own]
        assert found == sorted(numbers, reverse=True) and (tenant != 1 or len(files) > 2)
