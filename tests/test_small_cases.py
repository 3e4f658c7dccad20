"""Hand-written rows for lookups, audits and report files."""

from __future__ import annotations

import datetime as dt

from conftest import frame, rows, ts

from tapflow.operators import lookups, reconciliation
from tapflow.operators.activity import top_terminals_by_taps
from tapflow.sinks import csv_report_sink
from tapflow.sources import csv_report_source

A, B = "a" * 66, "b" * 66


def test_codes_that_look_like_numbers_fail(spark):
    codes = ["0", "00", " 000 ", "0D", "0F", "0x0", "51", "", "0.0", None, "1e-9"]
    taps = [{"uuid": str(i), "oper_id": 1, "resp_code": c, "timestmp": ts("2024-04-15 11:00:00")} for i, c in enumerate(codes)]
    found = lookups.recent_failed_auths(frame(spark, "auth_tx", taps), 1, "2024-04-15 12:00:00")
    assert {codes[int(r["uuid"])] for r in found.collect()} == {"0D", "0F", "0x0", "51", "", "1e-9"}


def test_empty_text_and_null_survive_a_report_file(spark, scratch):
    table = spark.createDataFrame([(1, "", None), (2, None, 'say "x", y\nz')], "n int, a string, b string")
    csv_report_sink(table, f"{scratch}/t.csv", [(table["n"], "asc")])
    assert [tuple(r) for r in csv_report_source(spark, f"{scratch}/t.csv", table.schema).collect()] == [tuple(r) for r in table.collect()]


def test_tenants(spark):
    tenants = frame(spark, "transit_operator", [
        {"oper_id": 1, "code": "ONE", "name": " First ", "type": 1, "entity_type": "Operator", "term_id": "T1"},
        {"oper_id": 2, "code": "TWO", "name": "second", "type": 1, "entity_type": "group", "term_id": "t1"},
        {"oper_id": 3, "code": "TRE", "name": "third", "type": None, "entity_type": "operator"},
    ])
    assert [r["oper_id"] for r in lookups.tenant_lookup(tenants, name="second").collect()] == [2]
    assert [r["code"] for r in lookups.tenants_by_kind(tenants, 1, "operator").collect()] == ["ONE"]
    assert {r["oper_id"] for r in lookups.tenants_by_kind(tenants, None, "operator").collect()} == {1, 3}


def test_taps_of_a_terminal_in_time_order(spark):
    times = ["2024-04-01 10:00:00", "2024-04-01 12:00:00", "2024-04-01 11:00:00", "2024-04-02 11:00:00"]
    taps = frame(spark, "tap", [
        {"tapid": str(i), "oper_id": 1, "term_id": t, "token": A, "server_dttm": ts(at)}
        for i, (t, at) in enumerate(zip(["T1", "t1", "T1", "T1"], times, strict=True))
    ] + [{"tapid": "9", "oper_id": 1, "term_id": "T2", "token": A, "server_dttm": ts(times[0])}])
    assert {r["tapid"] for r in lookups.taps_by_terminal(taps, "t1").collect()} == {"0", "1", "2", "3"}
    span = ("T1", "2024-04-01 10:00:00", "2024-04-01 12:00:00")
    assert [r["tapid"] for r in lookups.terminal_taps_in_range(taps, *span, ascending=True).collect()] == ["0", "2", "1"]
    assert [r["tapid"] for r in lookups.terminal_taps_in_range(taps, *span, ascending=False).collect()] == ["1", "2", "0"]
    assert top_terminals_by_taps(taps, 1).count() == 1


def test_clearing_days_and_items(spark):
    day = dt.date(2024, 4, 14)
    days = frame(spark, "clearing_day", [
        {"cld_id": c, "oper_id": 1, "business_date": day - dt.timedelta(days=n), "clearing_stage": s}
        for c, n, s in (("B-2", 0, "Open"), ("a-1", 1, "Closed"), ("A-0", 2, "failed"), ("C", 9, "Open"), ("D", 0, None))
    ])
    assert [r["cld_id"] for r in lookups.clearing_days_like(days, "a-%").collect()] == ["A-0", "a-1"]
    found = lookups.unclosed_clearing_days(days, "2024-04-15 12:00:00", 3, 1)
    assert {r["cld_id"] for r in found.collect()} == {"B-2", "A-0"}
    items = frame(spark, "clearing_item", [
        {"cldi_id": str(i), "clearing_day_id": "B-2", "business_date": day - dt.timedelta(days=i), "paywindow_id": i, "token": A}
        for i in range(4)
    ])
    assert tuple(lookups.clearing_item_count(items, day - dt.timedelta(days=2)).first()) == (3, 3)
    assert {r["paywindow_id"] for r in lookups.clearing_items_by_id(items, ["1", "3", None, "x"]).collect()} == {1, 3}


def test_terminals_and_registrations(spark):
    terminals = frame(spark, "terminal", [{"id": "M1", "last_contact": ts("2024-04-01 00:00:00")}, {"id": "m1"}, {"id": "M2"}])
    assert {r["id"] for r in lookups.terminal_last_contact(terminals, ["m1", "zz"]).collect()} == {"M1", "m1"}
    made = frame(spark, "registration", [
        {"reg_id": i, "merchant_code": c, "created": ts(at)}
        for i, c, at in ((1, "AB", "2024-04-01 00:00:00"), (2, "ab", "2024-04-30 23:59:59"), (3, "AB", "2024-05-01 00:00:00"), (None, "AB", "2024-04-02 00:00:00"))
    ])
    period = dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 30, 23, 59, 59)
    assert lookups.monthly_registrations(made, "Ab", *period).first()[0] == 2


def test_unsent_transactions_keep_repeats_and_unknown_tenants(spark):
    queue = frame(spark, "tx_to_send", [
        {"operator_id": 1, "token": A, "status": "Unknown"}, {"operator_id": 1, "token": A, "status": "Unknown"},
        {"operator_id": 5, "token": B, "status": "unknown"}, {"operator_id": 1, "token": B, "status": "sent"}, {"operator_id": 1, "token": B},
    ])
    tenants = frame(spark, "transit_operator", [{"oper_id": 1, "code": "ONE"}])
    found = reconciliation.unsent_transactions(queue, tenants).select("code", "token")
    assert rows(found) == rows(spark.createDataFrame([("ONE", A), ("ONE", A), (None, B)], "code string, token string"))
