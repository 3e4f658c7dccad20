"""Invariants: results do not depend on partitioning; the health check stops at the first failure."""

from __future__ import annotations

import datetime as dt
import os

from conftest import frame, rows, ts

from tapflow.operators import activity, denylist, reconciliation
from tapflow.plans import monitors
from tapflow.sources import Tables


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    t = Tables(spark, tables_dir)
    jobs = [
        lambda: activity.tenant_daily_activity(t.tap, t.pay_window, t.auth_tx),
        lambda: reconciliation.delivery_audit(t.transit_operator, t.card_token, t.tap, t.pay_window, t.auth_tx),
        lambda: reconciliation.ticket_delivery_audit(t.tap, t.ticket_result),
        lambda: denylist.denylist_current(t.stoplist_inc, "2024-04-15 12:00:00"),
        lambda: activity.top_terminals_by_taps(t.tap),
    ]
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        results.append([rows(job()) for job in jobs])
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]


def _write_tables(spark, folder, tables):
    os.makedirs(folder, exist_ok=True)
    for name, records in tables.items():
        frame(spark, name, records).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_health_check_skips_backlog_after_clearing_failure(spark, scratch):
    day = dt.date(2024, 4, 14)
    rule = {"section": "A", "operid": 1, "enabled_checkclearing": True, "checkclearing_from_hour": 6,
            "checkclearing_to_hour": 20, "enabled_checktapregistry": True,
            "interval_checktapregistry": 10, "mintaps_checktapregistry": 0}
    queued = [{"tapid": "q", "oper_id": 1, "server_dttm": ts("2024-04-15 08:00:00")}]
    tenants = [{"oper_id": 1, "code": "A", "name": "a", "entity_type": "operator"}]
    both_legs = [
        {"cld_id": "0001-0001-20240414", "oper_id": 1, "business_date": day, "clearing_stage": "Open"},
        {"cld_id": "0001-PAYMENT-20240414", "oper_id": 1, "business_date": day, "clearing_stage": "InProcess"},
    ]
    _write_tables(spark, scratch + "/ok", {"monitor_rule": [rule], "transit_operator": tenants,
                                           "clearing_day": both_legs, "tap_temp": queued})
    _write_tables(spark, scratch + "/bad", {"monitor_rule": [rule], "transit_operator": tenants,
                                            "clearing_day": both_legs[:1], "tap_temp": queued})
    ok = monitors.master_health_check(spark, scratch + "/ok").first()
    assert tuple(ok) == (0, 2, 2)
    bad = monitors.master_health_check(spark, scratch + "/bad").first()
    assert tuple(bad) == (2, None, 2)
