"""More audits on hand-made rows: open items, reconciliation kinds, day totals, tap quality."""

from __future__ import annotations

import datetime as dt

from conftest import frame, ts

from tapflow.operators import activity, monitors, reconciliation

DAY = dt.date(2024, 4, 14)
AS_OF = ts("2024-04-15 12:00:00")


def test_open_items_in_closed_days(spark):
    tenants = frame(spark, "transit_operator", [{"oper_id": 1, "code": "A", "entity_type": "Operator"},
                                                {"oper_id": 2, "code": "B", "entity_type": "group"}])
    days = frame(spark, "clearing_day", [
        {"cld_id": "0001-0001-20240414", "oper_id": 1, "business_date": DAY, "clearing_stage": "closed"},
        {"cld_id": "0001-0002-20240414", "oper_id": 1, "business_date": DAY, "clearing_stage": "Closed"},
        {"cld_id": "0001-PAYMENT-20240414", "oper_id": 1, "business_date": DAY, "clearing_stage": "Closed"},
        {"cld_id": "0001-0001-20240413", "oper_id": 1, "business_date": DAY - dt.timedelta(days=1),
         "clearing_stage": "Closed"},
        {"cld_id": "0002-0001-20240414", "oper_id": 2, "business_date": DAY, "clearing_stage": "Closed"},
    ])
    items = frame(spark, "clearing_item", [
        {"cldi_id": "i1", "clearing_day_id": "0001-0001-20240414", "clearing_stage": "open"},
        {"cldi_id": "i2", "clearing_day_id": "0001-0001-20240414", "clearing_stage": "Open"},
        {"cldi_id": "i3", "clearing_day_id": "0001-0001-20240414", "clearing_stage": None},
        {"cldi_id": "i4", "clearing_day_id": "0001-PAYMENT-20240414", "clearing_stage": "Open"},
    ])
    out = {r["cld_id"]: (r["open_items"], r["critical"])
           for r in monitors.open_items_in_closed_days(tenants, days, items, AS_OF).collect()}
    assert out == {"0001-0001-20240414": (2, True), "0001-0002-20240414": (0, False)}


def test_window_clearing_reconciliation_both_kinds(spark):
    base = {"oper_id": 1, "brand_proc": "V", "currency": "EUR", "amount_to_settle": 5}
    windows = frame(spark, "pay_window", [
        dict(base, pwid=1, token="AA", stage="Closed", amount_settled=5, open_dttm=ts("2024-04-13 10:00:00")),
        dict(base, pwid=2, token="bb", stage="closed", amount_settled=5, open_dttm=ts("2024-04-14 10:00:00")),
        dict(base, pwid=3, token="cc", stage="closed", amount_settled=0, open_dttm=ts("2024-04-01 10:00:00")),
        dict(base, pwid=4, token="dd", stage="closed", amount_settled=5, open_dttm=ts("2024-04-01 10:00:00")),
    ])
    items = frame(spark, "clearing_item", [{"cldi_id": "c4", "paywindow_id": 4, "token": "dd"},
                                          {"cldi_id": "c9", "paywindow_id": 9, "token": "EE"}])
    out = sorted(tuple(r) for r in reconciliation.window_clearing_reconciliation(windows, items, AS_OF).collect())
    assert out == [("not_cleared", 1, None, 1, "aa", 5), ("unknown_window", 9, "c9", None, "ee", None)]


def test_clearing_day_totals_missing_windows_and_null_amounts(spark):
    days = frame(spark, "clearing_day", [{"cld_id": "D1", "oper_id": 1, "business_date": DAY, "clearing_stage": "Closed"}])
    items = frame(spark, "clearing_item", [
        {"cldi_id": "1", "clearing_day_id": "D1", "paywindow_id": 1, "clearing_stage": "Open"},
        {"cldi_id": "2", "clearing_day_id": "D1", "paywindow_id": 1, "clearing_stage": "Closed"},
        {"cldi_id": "3", "clearing_day_id": "D1", "paywindow_id": 2, "clearing_stage": None},
        {"cldi_id": "4", "clearing_day_id": "D1", "paywindow_id": 7},
        {"cldi_id": "5", "clearing_day_id": "DX", "paywindow_id": 1},
    ])
    windows = frame(spark, "pay_window", [{"pwid": 1, "amount_settled": 10}, {"pwid": 2, "amount_settled": None}])
    out = {r["clearing_day_id"]: tuple(r)[1:] for r in reconciliation.clearing_day_totals(days, items, windows).collect()}
    assert out["D1"] == (1, DAY, "Closed", 4, 1, 3, 10, 1)
    assert out["DX"] == (None, None, None, 1, 0, 1, 10, 0)


def test_tap_validation_reasons_in_order(spark):
    good = "A" * 66
    tenants = frame(spark, "transit_operator", [{"oper_id": 1, "code": "A"}])
    at = ts("2024-04-14 10:00:00")
    taps = frame(spark, "tap", [
        {"tapid": "ok", "oper_id": 1, "token": f" {good} ", "server_dttm": at, "term_dttm": at},
        {"tapid": "ok", "oper_id": 1, "token": f" {good} ", "server_dttm": at, "term_dttm": at},
        {"tapid": "t1", "oper_id": 9, "token": "zz", "server_dttm": at, "term_dttm": None},
        {"tapid": "t2", "oper_id": 1, "token": "g" * 66, "server_dttm": at, "term_dttm": None},
        {"tapid": "t3", "oper_id": 1, "token": good, "server_dttm": at, "term_dttm": None},
    ])
    out = {r["tapid"]: (r["reason"], r["token"]) for r in activity.validate_taps(taps, tenants).collect()}
    assert out == {"ok": (None, "a" * 66), "t1": ("unknown_tenant", "zz"),
                   "t2": ("bad_token", "g" * 66), "t3": ("no_terminal_time", good)}


def test_late_uploads_and_silent_terminals(spark):
    at = ts("2024-04-14 10:00:00")
    taps = frame(spark, "tap", [
        {"tapid": "a", "oper_id": 1, "term_id": "T1", "server_dttm": at, "term_dttm": at - dt.timedelta(hours=2, seconds=0.7)},
        {"tapid": "a", "oper_id": 1, "term_id": "T1", "server_dttm": at, "term_dttm": at - dt.timedelta(hours=2, seconds=0.7)},
        {"tapid": "b", "oper_id": 1, "term_id": "T1", "server_dttm": at, "term_dttm": at - dt.timedelta(hours=1)},
        {"tapid": "c", "oper_id": 1, "term_id": "T2", "server_dttm": at - dt.timedelta(days=2), "term_dttm": None},
        {"tapid": "d", "oper_id": 3, "term_id": "T3", "server_dttm": at - dt.timedelta(days=3)},
        {"tapid": "e", "oper_id": 2, "term_id": "T3", "server_dttm": at - dt.timedelta(days=3)},
    ])
    late = {(r["oper_id"], str(r["day"])): tuple(r)[2:] for r in activity.late_tap_uploads(taps).collect()}
    assert late[(1, "2024-04-14")] == (2, 1, 7200)
    assert late[(1, "2024-04-12")] == (1, 0, None)
    silent = {r["term_id"]: (r["last_contact"], r["oper_id"]) for r in activity.silent_terminals(taps, AS_OF).collect()}
    assert silent == {"T1": (at, 1), "T2": (at - dt.timedelta(days=2), 1),
                      "T3": (at - dt.timedelta(days=3), 2)}
    recent = activity.silent_terminals(taps, ts("2024-04-15 09:59:59")).collect()
    assert "T1" not in {r["term_id"] for r in recent}


def test_unpublished_rows_count_tap_copies_once(spark):
    taps = frame(spark, "tap", [{"tapid": "a", "oper_id": 1, "kafka_send_status": 0}] * 3
                 + [{"tapid": "b", "oper_id": 1, "kafka_send_status": None}, {"tapid": "c", "oper_id": 1, "kafka_send_status": 1}])
    empty = {n: frame(spark, n, []) for n in ("card_token", "pay_window", "auth_tx")}
    out = [tuple(r) for r in reconciliation.unpublished_rows_by_tenant(
        empty["card_token"], taps, empty["pay_window"], empty["auth_tx"]).collect()]
    assert out == [(1, "tap", 3, 2)]


def test_terminal_uptime_gaps_inside_and_across_minutes(spark):
    base = ts("2024-04-14 10:00:00")
    at = lambda s: base + dt.timedelta(seconds=s)
    taps = frame(spark, "tap", [
        {"tapid": "a", "term_id": "T1", "server_dttm": at(0)},
        {"tapid": "b", "term_id": "T1", "server_dttm": at(50)},     # 50 s inside the first minute
        {"tapid": "b", "term_id": "T1", "server_dttm": at(50)},     # copy
        {"tapid": "c", "term_id": "T1", "server_dttm": at(70)},     # 20 s across the minute boundary
        {"tapid": "d", "term_id": "T1", "server_dttm": at(3700)},   # 3630 s later, next hour
        {"tapid": "e", "term_id": "T2", "server_dttm": at(10)},
        {"tapid": "f", "term_id": None, "server_dttm": at(20)},
    ])
    out = {r["term_id"]: r for r in activity.terminal_uptime(taps).collect()}
    assert set(out) == {"T1", "T2"}
    t1 = out["T1"]
    assert (t1["taps"], t1["active_hours"], t1["longest_gap_seconds"]) == (4, 2, 3630.0)
    assert (t1["first_tap"], t1["last_tap"]) == (at(0), at(3700))
    assert out["T2"]["longest_gap_seconds"] is None and out["T2"]["taps"] == 1
