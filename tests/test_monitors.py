"""Clearing checks, tap backlog, temporary failures and the alert summary on hand-made rules."""

from __future__ import annotations

import datetime as dt

from conftest import frame, ts

from tapflow.operators import monitors as ops

AS_OF = ts("2024-04-15 12:00:00")
DAY = dt.date(2024, 4, 14)
STAGES = ("Open", "InProcess", "ToSend", "Failed", "Closed", "Weird", None, "missing-row")

# Expected (outcome, severity) per stage for the clearing and payment leg of a direct rule.
DIRECT = {
    "Open": ([("ok", 0)], [("silent", 0)]),
    "InProcess": ([("silent", 0)], [("ok", 0)]),
    "ToSend": ([("tosend", 1)], [("tosend", 1)]),
    "Failed": ([("silent", 0)], [("failed", 2)]),
    "Closed": ([("silent", 0)], [("silent", 0)]),
    "Weird": ([("silent", 0)], [("silent", 0)]),
    None: ([("missing", 2)], [("missing", 2)]),
    "missing-row": ([("missing", 2)], [("missing", 2)]),
}


def _rules(spark, extra=()):
    rules = [
        {"section": f"S{i}", "operid": 100 + i, "enabled_checkclearing": True,
         "checkclearing_from_hour": 6, "checkclearing_to_hour": 20,
         "enabled_checktapregistry": True, "interval_checktapregistry": 30,
         "mintaps_checktapregistry": 2}
        for i in range(len(STAGES))
    ]
    return frame(spark, "monitor_rule", rules + list(extra))


def _days(spark, sequence_payment=None):
    days = []
    for i, stage in enumerate(STAGES):
        if stage == "missing-row":
            continue
        oper = 100 + i
        days.append({"cld_id": f"{oper:04d}-0001-20240414", "oper_id": oper, "business_date": DAY,
                     "clearing_stage": stage, "sequence": 1})
        days.append({"cld_id": f"{oper:04d}-PAYMENT-20240414", "oper_id": oper, "business_date": DAY,
                     "clearing_stage": stage, "sequence": sequence_payment})
    # A second clearing row sorting after the first must not be used.
    days.append({"cld_id": "0100-0002-20240414", "oper_id": 100, "business_date": DAY,
                 "clearing_stage": "Failed", "sequence": 2})
    return frame(spark, "clearing_day", days)


def test_direct_rule_decision_table(spark):
    out = ops.clearing_status(_rules(spark), _days(spark), AS_OF).collect()
    got = {}
    for r in out:
        got.setdefault((r["code"], r["leg"]), []).append((r["outcome"], r["severity"]))
    for i, stage in enumerate(STAGES):
        clearing, payment = DIRECT[stage]
        assert sorted(got[(f"S{i}", "clearing")]) == clearing, stage
        assert sorted(got[(f"S{i}", "payment")]) == payment, stage


def test_strict_codes_add_failed_on_payment_tosend(spark):
    out = ops.clearing_status(_rules(spark), _days(spark), AS_OF, strict_codes=["S2"]).collect()
    payment = sorted((r["outcome"], r["severity"]) for r in out if r["code"] == "S2" and r["leg"] == "payment")
    assert payment == [("failed", 2), ("tosend", 1)]


def test_hour_bounds_are_strict(spark):
    for hour in (6, 20):
        out = ops.clearing_status(_rules(spark), _days(spark), ts(f"2024-04-15 {hour:02d}:00:00"))
        assert out.count() == 0


def test_legacy_check_names_alerts(spark):
    out = ops.legacy_clearing_status(_rules(spark), _days(spark), AS_OF, escalate_codes=["S2"]).collect()
    by = {(r["code"], r["leg"]): (r["outcome"], r["alert"]) for r in out}
    assert by[("S0", "clearing")] == ("critical", "S0_clearing_in_state_Open")
    assert by[("S1", "payment")] == ("ok", None)
    assert by[("S2", "clearing")] == ("critical", "S2_clearing_in_state_ToSend")
    assert by[("S2", "payment")] == ("warning", "S2_payment_in_state_ToSend")
    assert by[("S4", "clearing")] == ("ok", None)
    assert by[("S6", "payment")] == ("critical", "S6_payment_missing")
    assert by[("S7", "clearing")] == ("critical", "S7_clearing_missing")


def test_group_rules_all_reported_and_none_is_fine(spark):
    tenants = frame(spark, "transit_operator", [
        {"oper_id": 100, "code": "A", "type": 1}, {"oper_id": 103, "code": "B", "type": 2},
        {"oper_id": 104, "code": "C", "type": 3},
    ])
    group = [{"section": f"GROUP_{t}", "opertype": t, "enabled_checkclearing": True,
              "checkclearing_from_hour": 6, "checkclearing_to_hour": 20} for t in (1, 2)]
    out = ops.group_clearing_status(frame(spark, "monitor_rule", group), tenants, _days(spark), AS_OF).collect()
    assert sorted({(r["section"], r["code"]) for r in out}) == [("GROUP_1", "A"), ("GROUP_2", "B")]
    failed = {(r["leg"], r["outcome"]) for r in out if r["code"] == "B"}
    assert failed == {("clearing", "silent"), ("payment", "silent")}
    assert ops.group_clearing_status(_rules(spark), tenants, _days(spark), AS_OF).count() == 0


def test_tap_backlog_threshold_and_cutoff(spark):
    tenants = frame(spark, "transit_operator", [{"oper_id": 100, "code": "S0"}])
    rule = _rules(spark).filter("operid in (100, 101)")
    cutoff = AS_OF - dt.timedelta(minutes=30)
    queued = [{"tapid": f"q{i}", "oper_id": 100, "server_dttm": cutoff - dt.timedelta(minutes=i + 1)}
              for i in range(2)]
    queued.append({"tapid": "edge", "oper_id": 100, "server_dttm": cutoff})
    rows = {r["oper_id"]: r for r in ops.tap_backlog(rule, tenants, frame(spark, "tap_temp", queued), AS_OF).collect()}
    assert (rows[100]["waiting"], rows[100]["alert"]) == (2, False)
    assert (rows[101]["waiting"], rows[101]["alert"]) == (0, False)
    queued.append({"tapid": "q9", "oper_id": 100, "server_dttm": cutoff - dt.timedelta(hours=1)})
    rows = {r["oper_id"]: r for r in ops.tap_backlog(rule, tenants, frame(spark, "tap_temp", queued), AS_OF).collect()}
    assert (rows[100]["waiting"], rows[100]["alert"]) == (3, True)


def test_temp_fail_threshold_messages_and_nulls(spark):
    tenants = frame(spark, "transit_operator", [{"oper_id": 1, "code": "A", "entity_type": "Operator"},
                                                {"oper_id": 2, "code": "B", "entity_type": "group"}])
    long = "x" * 100
    attempts = []
    for i in range(11):
        attempts.append({"uuid": f"a{i}", "oper_id": 1, "resp_code": "91", "resp_type": "temp_fail",
                         "resp_message": long + str(i % 2), "resp_core": "C1", "timestmp": AS_OF})
    for i in range(10):
        attempts.append({"uuid": f"b{i}", "oper_id": 1, "resp_code": "96", "resp_type": "TEMP_FAIL",
                         "resp_message": None, "timestmp": AS_OF - dt.timedelta(hours=1)})
    attempts.append({"uuid": "c", "oper_id": 2, "resp_code": "91", "resp_type": "TEMP_FAIL", "timestmp": AS_OF})
    attempts.append({"uuid": "d", "oper_id": 1, "resp_code": "91", "resp_type": "TEMP_FAIL",
                     "timestmp": AS_OF - dt.timedelta(hours=3)})
    out = {r["resp_code"]: r for r in ops.temp_fail_summary(tenants, frame(spark, "auth_tx", attempts), AS_OF).collect()}
    assert set(out) == {"91", "96"}
    assert (out["91"]["failures"], out["91"]["flagged"], out["91"]["resp_messages"]) == (11, True, long)
    assert out["91"]["resp_cores"] == "C1"
    assert (out["96"]["failures"], out["96"]["flagged"], out["96"]["resp_messages"]) == (10, False, None)


def test_alert_summary_lists_and_status(spark):
    rules, days = _rules(spark), _days(spark)
    tenants = frame(spark, "transit_operator", [{"oper_id": 100 + i, "code": f"S{i}"} for i in range(8)])
    clearing = ops.clearing_status(rules, days, AS_OF)
    group = ops.group_clearing_status(rules, tenants, days, AS_OF)
    backlog = ops.tap_backlog(rules, tenants, frame(spark, "tap_temp", []), AS_OF)
    active = ops.active_clearings(tenants, days, AS_OF)
    row = ops.alert_summary(clearing, group, backlog, active).first()
    assert row["missing_clearing"] == ["S6", "S7"]
    assert row["tosend_payment"] == ["S2"]
    assert row["failed"] == ["S3"]
    assert row["backlog"] == []
    assert row["active_clearing"] == ["S1"] and row["active_payment"] == ["S1"]
    assert row["status"] == 2


def test_clearing_monitor_is_its_parts_plus_status(spark, tables_dir):
    from tapflow.plans import monitors as jobs

    out = jobs.clearing_monitor(spark, tables_dir).collect()
    by_check = {}
    for r in out:
        by_check.setdefault(r["check"], []).append(r)
    direct = jobs.clearing_status(spark, tables_dir).collect()
    group = jobs.group_clearing_status(spark, tables_dir).collect()
    active = jobs.active_clearings(spark, tables_dir).collect()
    assert sorted((r["code"], r["leg"], r["outcome"]) for r in by_check["clearing"]) == \
        sorted((r["code"], r["leg"], r["outcome"]) for r in direct)
    assert sorted((r["section"], r["oper_id"], r["leg"]) for r in by_check["group_clearing"]) == \
        sorted((r["section"], r["oper_id"], r["leg"]) for r in group)
    assert len(by_check.get("active_clearing", [])) == len(active)
    status = by_check["status"]
    failing = any(r["outcome"] in ("missing", "failed") for r in direct + group)
    assert len(status) == 1 and status[0]["severity"] == (2 if failing else 0)
