"""Bulk corrections: expected changes, unchanged rows, idempotence, snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import frame, rows, ts
from pyspark.sql import functions as F

from tapflow.operators import corrections as ops
from tapflow.sinks import StaleVersionError, commit, current_versions, write_version

T1, T2 = "a" * 66, "b" * 66


def _windows(spark):
    base = {"oper_id": 1, "brand_proc": "V", "currency": "EUR", "amount_to_settle": 1,
            "open_dttm": ts("2024-04-02 00:00:00")}
    return frame(spark, "pay_window", [
        dict(base, pwid=1, token=T1, stage="open"), dict(base, pwid=2, token=T1.upper(), stage="debt"),
        dict(base, pwid=3, token=T1, stage=None), dict(base, pwid=4, token=T2, stage="debt"),
        dict(base, pwid=5, token=T1, stage="Open", oper_id=2),
    ])


def test_close_token_windows_only_not_open(spark):
    pw = _windows(spark)
    out = {r["pwid"]: r["stage"] for r in ops.close_token_windows(pw, 1, [f"  {T1.upper()} ", "", T1]).collect()}
    assert out == {1: "open", 2: "closed", 3: None, 4: "debt", 5: "Open"}
    opened = {r["pwid"]: r["stage"] for r in ops.close_token_windows(pw, 1, [T1], only_open=True).collect()}
    assert opened == {1: "closed", 2: "debt", 3: None, 4: "debt", 5: "Open"}


def test_close_open_windows_idempotent_and_tenant_scoped(spark):
    pw = _windows(spark)
    once = ops.close_open_windows(pw, 2)
    twice = ops.close_open_windows(once, 2)
    assert rows(once) == rows(twice)
    assert once.count() == pw.count()
    assert {r["pwid"]: r["stage"] for r in once.collect()}[1] == "open"


def test_reset_last_ok_auth_all_tenants(spark):
    at = ts("2024-04-01 00:00:00")
    cards = frame(spark, "card_token", [{"id": 1, "token": T1, "oper_id": 1, "last_ok_auth": at},
                                        {"id": 2, "token": T1.upper(), "oper_id": 2, "last_ok_auth": at},
                                        {"id": 3, "token": T2, "oper_id": 1, "last_ok_auth": at}])
    out = {r["id"]: r["last_ok_auth"] for r in ops.reset_last_ok_auth(cards, [T1]).collect()}
    assert out == {1: None, 2: None, 3: at}


def test_backfill_gives_one_reference_per_card_in_any_day(spark):
    day = dt.date(2024, 4, 14)
    items = frame(spark, "clearing_item", [
        {"cldi_id": "1", "clearing_day_id": "D1", "business_date": day, "paywindow_id": 1, "token": T1, "vs": None},
        {"cldi_id": "2", "clearing_day_id": "D1", "business_date": day, "paywindow_id": 2, "token": T1.upper(), "vs": None},
        {"cldi_id": "3", "clearing_day_id": "D2", "business_date": day, "paywindow_id": 3, "token": T1, "vs": None},
        {"cldi_id": "4", "clearing_day_id": "D1", "business_date": day, "paywindow_id": 4, "token": T2, "vs": None},
        {"cldi_id": "5", "clearing_day_id": "D1", "business_date": day, "paywindow_id": 5, "token": T1, "vs": "KEEP"},
    ])
    out = {r["cldi_id"]: r["vs"] for r in ops.backfill_payment_refs(items, ["D1"], "salt").collect()}
    ref = out["1"]
    assert ref == out["2"] == out["3"] and len(ref) == 10 and int(ref, 16) >= 0
    assert out["4"] is None and out["5"] == "KEEP"
    again = {r["cldi_id"]: r["vs"] for r in ops.backfill_payment_refs(items, ["D1"], "salt").collect()}
    assert again == out


def test_backfill_moves_off_a_stored_reference(spark):
    day = dt.date(2024, 4, 14)
    first = ops._reference("salt", F.lit(T1), F.lit(0))
    taken = spark.range(1).select(first.alias("ref")).first()["ref"]
    items = frame(spark, "clearing_item", [
        {"cldi_id": "1", "clearing_day_id": "D1", "business_date": day, "paywindow_id": 1, "token": T1, "vs": None},
        {"cldi_id": "2", "clearing_day_id": "D1", "business_date": day, "paywindow_id": 2, "token": T1, "vs": None},
        {"cldi_id": "3", "clearing_day_id": "D9", "business_date": day, "paywindow_id": 3, "token": T2, "vs": taken},
    ])
    out = {r["cldi_id"]: r["vs"] for r in ops.backfill_payment_refs(items, ["D1"], "salt").collect()}
    assert out["1"] == out["2"] != taken


def test_clone_config_replaces_targets_from_input_version(spark):
    props = spark.createDataFrame(
        [("k1", 1, "a"), ("k2", 1, "b"), ("k1", 2, "x"), ("k9", 2, "extra"), ("k1", 3, "c")],
        "property_key string, operator_id int, value string")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (4, 4)], "source int, target int")
    out = sorted(tuple(r) for r in ops.clone_tenant_config(props, pairs).collect())
    assert out == [("k1", 1, "a"), ("k1", 2, "a"), ("k1", 3, "x"), ("k2", 1, "b"), ("k2", 2, "b"),
                   ("k9", 3, "extra")]
    same = spark.createDataFrame([(1, 1)], "source int, target int")
    assert rows(ops.clone_tenant_config(props, same)) == rows(props)


def test_copy_tenant_type(spark):
    tenants = frame(spark, "transit_operator", [{"oper_id": 1, "code": "A", "type": 5},
                                                {"oper_id": 2, "code": "B", "type": None},
                                                {"oper_id": 3, "code": "C", "type": 1},
                                                {"oper_id": 4, "code": "D", "type": 1}])
    pairs = spark.createDataFrame([(1, 3), (2, 4), (3, 1)], "source int, target int")
    out = {r["oper_id"]: r["type"] for r in ops.copy_tenant_type(tenants, pairs).collect()}
    assert out == {1: 1, 2: None, 3: 5, 4: None}


def test_snapshots_keep_the_previous_version(spark, scratch):
    v1 = write_version(spark.range(3), scratch, "t")
    commit(spark, scratch, {"t": v1})
    v2 = write_version(spark.range(5), scratch, "t")
    commit(spark, scratch, {"t": v2})
    assert current_versions(spark, scratch) == {"t": v2}
    assert spark.read.parquet(v1).count() == 3


def test_a_commit_keeps_other_tables_current(spark, scratch):
    a = write_version(spark.range(1), scratch, "a")
    commit(spark, scratch, {"a": a})
    b = write_version(spark.range(2), scratch, "b")
    commit(spark, scratch, {"b": b})
    assert current_versions(spark, scratch) == {"a": a, "b": b}


def test_corrections_on_current_versions_add_up(spark, tables_dir, scratch):
    from tapflow.plans import corrections, denylist
    from tapflow.sources import Tables

    before = {r["pwid"]: r for r in Tables(spark, tables_dir).pay_window.collect()}
    corrections.close_open_windows(spark, tables_dir, 11, root=scratch, on_current=True)
    token = next(r["token"] for r in before.values() if r["oper_id"] == 13 and (r["stage"] or "").lower() == "debt")
    after = corrections.close_token_windows(spark, tables_dir, 13, [token], root=scratch, on_current=True).collect()
    changed = {r["pwid"] for r in after if r["stage"] != before[r["pwid"]]["stage"]}
    assert {before[p]["oper_id"] for p in changed} == {11, 13}
    spark.createDataFrame([("never seen before",)], "value string").write.text(f"{scratch}/tokens")
    log = Tables(spark, tables_dir).stoplist_inc.count()
    for _ in range(2):
        changes = denylist.denylist_add(spark, tables_dir, f"{scratch}/tokens", root=scratch, on_current=True)
        assert changes.count() == log + 1


def test_reruns_and_trials_leave_the_denylist_log_as_one_run_does(spark, tables_dir, scratch):
    from tapflow.plans.denylist import denylist_add
    from tapflow.plans.versions import Change

    spark.createDataFrame([(f"card {i}",) for i in range(4)], "value string").write.text(f"{scratch}/tokens")
    before = Change(spark, tables_dir, scratch).tables.stoplist_inc.count()
    assert denylist_add(spark, tables_dir, f"{scratch}/tokens").count() == before + 4
    assert current_versions(spark, scratch) == {}
    for _ in range(2):
        assert denylist_add(spark, tables_dir, f"{scratch}/tokens", root=scratch).count() == before + 4
        assert Change(spark, tables_dir, scratch).tables.stoplist_inc.count() == before + 4


def test_a_correction_writes_one_tenant_and_keeps_the_others(spark, tables_dir, scratch):
    from tapflow.plans.corrections import close_open_windows
    from tapflow.sources import Tables

    before = Tables(spark, tables_dir).pay_window
    close_open_windows(spark, tables_dir, 11, root=scratch)
    first = current_versions(spark, scratch)
    after = close_open_windows(spark, tables_dir, 13, root=scratch)
    second = current_versions(spark, scratch)
    assert set(second) == {"pay_window@11", "pay_window@13"} and second["pay_window@11"] == first["pay_window@11"]
    written = spark.read.parquet(second["pay_window@13"])
    assert {r[0] for r in written.select("oper_id").distinct().collect()} == {13}
    assert after.count() == before.count() and after.select("pwid").distinct().count() == before.count()
    still_open = after.filter("lower(stage) = 'open'")
    assert still_open.filter("oper_id in (11, 13)").count() == 0
    assert rows(still_open) == rows(before.filter("lower(stage) = 'open' and oper_id not in (11, 13)"))


def test_a_change_of_replaced_rows_is_refused(spark, tables_dir, scratch):
    from tapflow.plans.corrections import close_open_windows
    from tapflow.plans.versions import Change

    ours, theirs, other = (Change(spark, tables_dir, scratch) for _ in range(3))
    windows = ours.tables.pay_window
    theirs.replace_parts("pay_window", windows.filter("oper_id = 11"))
    other.replace_parts("pay_window", windows.filter("oper_id = 13"))
    with pytest.raises(StaleVersionError):
        ours.replace_parts("pay_window", windows.filter("oper_id = 11"))
    with pytest.raises(StaleVersionError):
        close_open_windows(spark, tables_dir, 11, root=scratch, on_current=False)
    with pytest.raises(StaleVersionError):
        ours.replace_tables({"pay_window": windows})
    assert set(current_versions(spark, scratch)) == {"pay_window@11", "pay_window@13"}


def test_one_of_two_writers_gets_a_commit_number(spark, scratch):
    from tapflow.sinks.snapshots import _create

    assert [_create(spark, f"{scratch}/_commits", "000000000001", '{"tables": {"t": "%s"}}' % w) for w in "ab"] == [True, False]
    assert current_versions(spark, scratch) == {"t": "a"}
    assert commit(spark, scratch, {"u": "c"}) == {"t": "a", "u": "c"}


def test_type_and_configuration_switch_together(spark, tables_dir, scratch):
    from tapflow.plans import corrections

    corrections.copy_tenant_type(spark, tables_dir, [(11, 46), (11, 46)], root=scratch)
    versions = current_versions(spark, scratch)
    assert set(versions) == {"transit_operator", *ops.CONFIG_KEYS}
    tenants = spark.read.parquet(versions["transit_operator"])
    assert tenants.count() == tenants.select("oper_id").distinct().count() == 48
    for name in ops.CONFIG_KEYS:
        table = spark.read.parquet(versions[name])
        own = {i: rows(table.filter(F.col("operator_id") == i).drop("operator_id")) for i in (11, 46)}
        assert own[11] == own[46] and own[11]


def test_onboarding_rejects_bad_pairs_and_lists_all_settings(spark, tables_dir, scratch):
    from tapflow.plans import corrections
    from tapflow.sources import Tables

    t = Tables(spark, tables_dir)
    pairs = corrections.pairs_frame(spark, [(11, 46), (11, 46), (1, 46_000), (9999, 13), (11, 397), (13, 397)])
    reasons = {(r["source"], r["target"]): r["reason"] for r in ops.classified_pairs(pairs, t.transit_operator).collect()}
    assert reasons == {(11, 46): None, (1, 46_000): "unknown source", (9999, 13): "unknown source",
                       (11, 397): "several sources", (13, 397): "several sources"}
    settings = corrections.onboard_tenants(spark, tables_dir, pairs, root=scratch)
    one = {i: {tuple(r)[2:] + (r["table_name"],) for r in settings.filter(F.col("operator_id") == i).collect()} for i in (11, 46, 397)}
    assert one[11] == one[46] and len(one[397]) == 1
    again = corrections.onboard_tenants(spark, tables_dir, [(46, 397)], root=scratch, on_current=True)
    assert again.filter("operator_id = 397").count() == len(one[11])


def test_erased_cards_leave_no_trace_and_stay_linked(spark, tables_dir, scratch):
    from tapflow.operators.erasure import CARD_TABLES
    from tapflow.plans.corrections import card_erasure
    from tapflow.plans.versions import Change
    from tapflow.sources import Tables

    before = Tables(spark, tables_dir)
    listed = {r["token"].lower() for r in before.tap.filter("oper_id in (11, 13)").orderBy("tapid").limit(3).collect()}
    erased = card_erasure(spark, tables_dir, [f" {t.upper()}\n" for t in listed] + ["unknown"], root=scratch).collect()
    after = Change(spark, tables_dir, scratch).tables
    names = {}
    for table, key in CARD_TABLES.items():
        old = before.read(table).collect()
        new = after.read(table)
        hit = [r for r in old if r["token"].lower() in listed]
        found = [r for r in erased if r["table_name"] == table]
        assert sorted(str(r["record_key"]) for r in found) == sorted(str(r[key]) if key else "None" for r in hit)
        assert new.count() == len(old) and new.filter(F.lower("token").isin(list(listed))).count() == 0
        own = new.filter(F.col("token").isin([r["pseudonym"] for r in found])).collect()
        assert len(own) == len(hit)
        assert all(r[c] is None for r in own for c in ("masked_pan", "par", "par_reader") if c in new.columns)
        if key:
            cards = {r[key]: r["token"].lower() for r in hit}
            for r in own:
                names.setdefault(cards[r[key]], set()).add(r["token"])
        untouched = [c for c in new.columns if c not in ("token", "masked_pan", "par", "par_reader")]
        assert rows(new.select(untouched)) == rows(before.read(table).select(untouched))
    assert set(names) == listed and len(set().union(*names.values())) == len(listed)
    assert all(len(n) == 66 for own in names.values() for n in own)
    assert card_erasure(spark, tables_dir, ["unknown"], root=scratch).count() == 0
