"""Lookups, reconciliation audits and denylist state on small hand-made tables."""

from __future__ import annotations

import datetime as dt

from conftest import frame, rows, ts

from tapflow.operators import denylist as dl
from tapflow.operators import lookups as lk
from tapflow.operators import reconciliation as rc

T1, T2 = "a" * 66, "b" * 66


def test_failing_response_codes(spark):
    codes = ["0", "00", "000", " 0 ", "51", "N7", None]
    attempts = [{"uuid": f"u{i}", "oper_id": 1, "resp_code": c, "timestmp": ts("2024-04-15 11:00:00")}
                for i, c in enumerate(codes)]
    out = lk.recent_failed_auths(frame(spark, "auth_tx", attempts), 1, ts("2024-04-15 12:00:00"))
    assert sorted(r["resp_code"] for r in out.collect()) == ["51", "N7"]


def test_first_tap_ties_take_lowest_tapid_and_copies_count_once(spark):
    taps = [{"tapid": "t2", "oper_id": 1, "token": T1, "server_dttm": ts("2024-04-02 10:00:00")},
            {"tapid": "t1", "oper_id": 1, "token": T1.upper(), "server_dttm": ts("2024-04-02 10:00:00")},
            {"tapid": "t1", "oper_id": 1, "token": T1.upper(), "server_dttm": ts("2024-04-02 10:00:00")},
            {"tapid": "t0", "oper_id": 1, "token": T1, "server_dttm": ts("2024-03-02 10:00:00")}]
    out = lk.first_tap_per_token(frame(spark, "tap", taps), 1, "2024-04-01", "2024-04-30").collect()
    assert [(r["token"], r["tapid"]) for r in out] == [(T1, "t1")]


def test_listed_ids_as_list_or_frame(spark):
    results = frame(spark, "ticket_result", [{"tap_id": "a", "clearing_id": "c1"},
                                             {"tap_id": "a", "clearing_id": None},
                                             {"tap_id": "b", "clearing_id": "c2"}])
    as_list = lk.clearing_ids_for_taps(results, ["a", "zzz", None])
    as_frame = lk.clearing_ids_for_taps(results, spark.createDataFrame([("a",), ("a",)], "id string"))
    for out in (as_list, as_frame):
        assert sorted(r[0] or "" for r in out.collect()) == ["", "c1"]


def test_pending_taps_top_counts_copies_once(spark):
    base = ts("2024-04-15 00:00:00")
    queued = [{"tapid": f"q{i}", "oper_id": 1, "server_dttm": base + dt.timedelta(minutes=i)} for i in range(5)]
    queued.append(dict(queued[0]))
    out = lk.pending_taps_top(frame(spark, "tap_temp", queued), 1, n=2).collect()
    assert [r[0] for r in out] == [base, base + dt.timedelta(minutes=1)]


def test_denylisted_never_removed_cutoff(spark):
    cutoff = ts("2024-04-15 00:00:00")
    log = []
    for i, removed_at in enumerate([cutoff - dt.timedelta(hours=1), cutoff, cutoff + dt.timedelta(hours=1)]):
        token = f"{i}" * 66
        log.append({"oper_id": 1, "token": token, "dttm": ts("2024-04-02 00:00:00"), "type": 1})
        log.append({"oper_id": 1, "token": token.upper(), "dttm": removed_at, "type": 2})
    log.append({"oper_id": 1, "token": "9" * 66, "dttm": ts("2024-04-02 00:00:00"), "type": None})
    out = rc.denylisted_never_removed(frame(spark, "stoplist_inc", log), 1, "2024-04-01", "2024-04-14", cutoff)
    assert sorted(r[0] for r in out.collect()) == ["0" * 66, "1" * 66]


def test_duplicate_refs_count_rows_and_ignore_null(spark):
    w = lambda pwid, vs, day: {"pwid": pwid, "oper_id": 1, "token": T1, "vs": vs, "brand_proc": "V",
                               "currency": "EUR", "amount_to_settle": 1, "open_dttm": ts(day)}
    windows = [w(1, "V", "2024-04-02 00:00:00"), w(2, "V", "2024-04-03 00:00:00"),
               w(3, "V", "2024-05-03 00:00:00"), w(4, None, "2024-04-02 00:00:00"),
               w(5, None, "2024-04-03 00:00:00")]
    out = rc.duplicate_payment_refs(frame(spark, "pay_window", windows), "2024-04-01", "2024-04-30")
    assert [r["pwid"] for r in out.collect()] == [3, 2, 1]


def test_delivery_audit_any_published_row(spark):
    kinds = {"card_token": [{"id": 1, "token": T1, "oper_id": 1, "kafka_send_status": 0},
                            {"id": 2, "token": T1.upper(), "oper_id": 1, "kafka_send_status": 1}],
             "tap": [{"tapid": "t", "oper_id": 1, "token": T1, "kafka_send_status": None}],
             "pay_window": [{"pwid": 1, "oper_id": 1, "token": T1, "kafka_send_status": 1}],
             "auth_tx": [{"uuid": "u", "oper_id": 1, "token": T1, "kafka_send_status": 1}]}
    tenants = frame(spark, "transit_operator", [{"oper_id": 1, "code": "A", "kafka_send_status": 1}])
    out = rc.delivery_audit(tenants, *[frame(spark, k, v) for k, v in kinds.items()]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["token_published"], r["tap_published"], r["window_published"], r["auth_published"],
            r["operator_published"], r["all_published"]) == (True, False, True, True, True, False)


def test_denylist_latest_change_removal_wins_ties(spark):
    at = ts("2024-04-10 00:00:00")
    log = [{"oper_id": 1, "token": T1, "dttm": at, "type": 1},
           {"oper_id": 1, "token": T1.upper(), "dttm": at, "type": 2},
           {"oper_id": 1, "token": T2, "dttm": at, "type": 2},
           {"oper_id": 1, "token": T2, "dttm": at + dt.timedelta(seconds=1), "type": 1},
           {"oper_id": 1, "token": T2, "dttm": at + dt.timedelta(seconds=1), "type": 1},
           {"oper_id": 1, "token": T2, "dttm": at + dt.timedelta(days=9), "type": 2}]
    out = dl.denylist_current(frame(spark, "stoplist_inc", log), ts("2024-04-15 00:00:00")).collect()
    assert [(r["token"], r["listed_at"]) for r in out] == [(T2, at + dt.timedelta(seconds=1))]


def test_denylist_add_is_idempotent_and_skips_unknown_tenant(spark):
    tenants = frame(spark, "transit_operator", [{"oper_id": 1, "code": "A"}])
    log = frame(spark, "stoplist_inc", [{"oper_id": 1, "token": T1, "dttm": ts("2024-04-01 00:00:00"), "type": 1}])
    tokens = spark.createDataFrame([(T1,), (" " + T2.upper() + " ",), ("",), (T2,)], "token string")
    added, skipped = dl.denylist_add(log, tenants, tokens, 1, ts("2024-04-15 00:00:00"))
    assert [r["token"] for r in added.collect()] == [T2]
    assert [r["token"] for r in skipped.collect()] == [T1]
    again, _ = dl.denylist_add(log.unionByName(added), tenants, tokens, 1, ts("2024-04-15 00:00:00"))
    assert again.count() == 0
    unknown, _ = dl.denylist_add(log, tenants, tokens, 7, ts("2024-04-15 00:00:00"))
    assert unknown.count() == 0
    removed, _ = dl.denylist_remove(log, tenants, tokens, 1, ts("2024-04-15 00:00:00"))
    assert sorted(r["token"] for r in removed.collect()) == [T1, T2]


def test_compare_tenant_params_null_safe(spark):
    props = spark.createDataFrame(
        [("k1", 1, "a"), ("k1", 2, "a"), ("k2", 1, "a"), ("k2", 2, "b"), ("k3", 1, "x"), ("k3", 1, "y")],
        "property_key string, operator_id int, value string")
    out = {(r["property_key"], r["oper_id"]): (r["value"], r["differs"])
           for r in lk.compare_tenant_params(props, [1, 2]).collect()}
    assert out[("k1", 1)] == ("a", False)
    assert out[("k2", 2)] == ("b", True)
    assert out[("k3", 1)] == ("y", True) and out[("k3", 2)] == (None, True)


def test_dangling_references_reports_each_relation(spark):
    tables = {
        "tap": frame(spark, "tap", [{"tapid": "t1"}]),
        "card_token": frame(spark, "card_token", [{"id": 1}]),
        "pay_window": frame(spark, "pay_window", [{"pwid": 1, "open_tap": "t1", "last_tap": "t9", "token_id": 2}]),
        "auth_tx": frame(spark, "auth_tx", [{"uuid": "u", "pay_window_id": None}]),
        "clearing_day": frame(spark, "clearing_day", []),
        "clearing_item": frame(spark, "clearing_item", [{"cldi_id": "c", "paywindow_id": 1, "clearing_day_id": "d"}]),
        "ticket_result": frame(spark, "ticket_result", [{"tap_id": "t1", "clearing_id": "c"}] * 2),
    }
    out = sorted(tuple(r) for r in rc.dangling_references(tables).collect())
    assert out == [("clearing_item.clearing_day_id", "c", "d"), ("pay_window.last_tap", "1", "t9"),
                   ("pay_window.token_id", "1", "2")]


def test_side_by_side_has_one_column_per_tenant(spark):
    props = spark.createDataFrame([("k1", 1, "a"), ("k1", 2, "b"), ("k2", 2, "c")],
                                  "property_key string, operator_id int, value string")
    out = {r["property_key"]: tuple(r)[1:] for r in lk.tenant_params_side_by_side(props, [2, 1]).collect()}
    assert out == {"k1": ("a", "b", True), "k2": (None, "c", True)}


def test_delivery_audit_goes_on_from_new_files(spark, scratch):
    from tapflow.plans.reconciliation import carried_flags, delivery_audit
    from tapflow.sinks import current_versions

    def add(table, *records):
        frame(spark, table, [dict(r, oper_id=1) for r in records]).coalesce(1).write.mode("append").parquet(f"{scratch}/t/{table}.parquet")

    add("transit_operator", {"code": "A", "kafka_send_status": 1})
    add("card_token", {"id": 1, "token": "a", "kafka_send_status": 1}, {"id": 2, "token": "b", "kafka_send_status": 0})
    add("tap", {"tapid": "1", "token": "A", "kafka_send_status": 1})
    add("pay_window", {"pwid": 1, "token": "a", "kafka_send_status": None})
    add("auth_tx", {"uuid": "1", "token": "c", "kafka_send_status": 1})
    root = f"{scratch}/audit"
    assert rows(delivery_audit(spark, f"{scratch}/t", root=root)) == rows(delivery_audit(spark, f"{scratch}/t"))
    before = current_versions(spark, root)
    carried_flags(spark, f"{scratch}/t", root)
    assert current_versions(spark, root) == before
    add("tap", {"tapid": "2", "token": "a", "kafka_send_status": 0}, {"tapid": "3", "token": "d", "kafka_send_status": 1})
    add("pay_window", {"pwid": 2, "token": "A", "kafka_send_status": 1})
    out = delivery_audit(spark, f"{scratch}/t", root=root)
    assert rows(out) == rows(delivery_audit(spark, f"{scratch}/t")) and out.count() == 4
    files = spark.read.parquet(current_versions(spark, root)["audited_files"])
    assert files.count() == spark.read.parquet(before["audited_files"]).count() + 2
