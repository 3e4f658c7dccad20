"""Stream jobs: restart from the checkpoint equals one pass over all rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from conftest import rows
from pyspark.sql import functions as F

from tapflow import streaming
from tapflow.streaming.jobs import TAP_COLUMNS
from tapflow.operators import denylist
from tapflow.sources import Tables


def _split(tables_dir, name, folder, parts=2, replay_rows=0):
    """Copy ``name`` into ``folder`` as ``parts`` files; the last file replays some rows."""
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        piece = table.slice(i * step, step)
        if i == parts - 1 and replay_rows:
            import pyarrow as pa
            piece = pa.concat_tables([piece, table.slice(0, replay_rows)])
        path = os.path.join(folder, f"{name}-{i}.parquet")
        files.append((path, piece))
    return files


def _run_in_two_steps(spark, scratch, tables_dir, name, job, **kw):
    src = f"{scratch}/src"
    os.makedirs(src)
    # The static tables the job joins with sit beside the stream files.
    for static in ("transit_operator", "monitor_rule"):
        pq.write_table(pq.read_table(os.path.join(tables_dir, f"{static}.parquet")),
                       os.path.join(src, f"{static}.parquet"))
    files = _split(tables_dir, name, src, replay_rows=kw.pop("replay_rows", 0))
    glob = f"{name}-*.parquet"
    pq.write_table(files[0][1], files[0][0])
    job(spark, src, checkpoint=f"{scratch}/ck", output=f"{scratch}/out", glob=glob, **kw)
    for path, piece in files[1:]:
        pq.write_table(piece, path)
    return job(spark, src, checkpoint=f"{scratch}/ck", output=f"{scratch}/out", glob=glob, **kw)


def test_auth_outcomes_restart_counts_every_row_once(spark, scratch, tables_dir):
    out = _run_in_two_steps(spark, scratch, tables_dir, "auth_tx", streaming.auth_outcome_stream)
    auth = Tables(spark, tables_dir).auth_tx
    kind = F.upper("resp_type")
    batch = auth.groupBy(F.window("timestmp", "1 hour").start.alias("hour_start"), "oper_id").agg(
        F.count("*").alias("attempts"), F.count_if(kind == "OK").alias("approved"),
        F.count_if(kind == "DECLINED").alias("declined"), F.count_if(kind == "TEMP_FAIL").alias("temp_failed"),
        F.count_if(kind.isNull() | ~kind.isin("OK", "DECLINED", "TEMP_FAIL")).alias("other"))
    assert rows(out) == rows(batch)


def test_tap_dedup_survives_replays_and_restart(spark, scratch, tables_dir):
    out = _run_in_two_steps(spark, scratch, tables_dir, "tap", streaming.tap_stream_dedup, replay_rows=50)
    tap = Tables(spark, tables_dir).tap
    assert out.count() == tap.select("tapid").distinct().count()
    assert rows(out) == rows(tap.dropDuplicates(["tapid"]))


def test_denylist_state_matches_batch_whatever_the_order(spark, scratch, tables_dir):
    out = _run_in_two_steps(spark, scratch, tables_dir, "stoplist_inc", streaming.denylist_state_stream)
    log = Tables(spark, tables_dir).stoplist_inc
    assert rows(out) == rows(denylist.denylist_current(log, "2100-01-01 00:00:00"))


def test_temp_fail_windows_restart_matches_batch(spark, scratch, tables_dir):
    out = _run_in_two_steps(spark, scratch, tables_dir, "auth_tx", streaming.temp_fail_stream)
    t = Tables(spark, tables_dir)
    operators = t.transit_operator.filter(F.lower("entity_type") == "operator").select("oper_id")
    batch = (
        t.auth_tx.filter(F.lower("resp_type") == "temp_fail").join(operators, "oper_id", "left_semi")
        .groupBy(F.window("timestmp", "2 hours", "10 minutes").alias("w"), "oper_id", "resp_code")
        .agg(F.count("*").alias("failures"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "oper_id",
                "resp_code", "failures", (F.col("failures") > 10).alias("flagged"))
    )
    assert rows(out) == rows(batch)


def test_clearing_stream_restart_matches_batch_check(spark, scratch, tables_dir):
    from tapflow.operators import monitors
    from tapflow.plans import defaults

    out = _run_in_two_steps(spark, scratch, tables_dir, "clearing_day", streaming.clearing_status_stream)
    t = Tables(spark, tables_dir)
    batch = monitors.clearing_status(t.monitor_rule, t.clearing_day, defaults.AS_OF)
    assert rows(out) == rows(batch)


def test_streams_on_an_empty_folder_return_empty_tables(spark, scratch):
    src = f"{scratch}/empty"
    os.makedirs(src)
    pq.write_table(pq.read_table(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "transit_operator.parquet")),
                   os.path.join(src, "transit_operator.parquet"))
    out = streaming.temp_fail_stream(spark, src, checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    assert out.count() == 0 and out.columns == ["window_start", "window_end", "oper_id", "resp_code",
                                                 "failures", "flagged"]


def test_tap_dedup_on_an_empty_folder(spark, scratch):
    src = f"{scratch}/empty-taps"
    os.makedirs(src)
    out = streaming.tap_stream_dedup(spark, src, checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    assert out.count() == 0 and out.columns == list(TAP_COLUMNS)


def test_clearing_check_reruns_without_new_rows_on_heartbeat(spark, scratch, tables_dir):
    import time

    src = f"{scratch}/src"
    os.makedirs(src)
    for name in ("clearing_day", "monitor_rule"):
        pq.write_table(pq.read_table(os.path.join(tables_dir, f"{name}.parquet")), os.path.join(src, f"{name}.parquet"))
    checkpoint = f"{scratch}/ck"
    streaming.clearing_status_stream(spark, src, checkpoint=checkpoint, output=f"{scratch}/out",
                                     trigger="1 second")
    query = streaming.active_query(spark, "clearing_status_stream", checkpoint)
    assert query is not None
    try:
        deadline = time.time() + 90
        while time.time() < deadline and len([p for p in query.recentProgress if p["numInputRows"] >= 0]) < 4:
            time.sleep(1)
        batches = [p["batchId"] for p in query.recentProgress]
        assert len(set(batches)) >= 3
    finally:
        query.stop()
    from tapflow.streaming.state import read_keyed

    findings = read_keyed(spark, f"{scratch}/out/findings")
    from tapflow.operators import monitors
    from tapflow.plans import defaults

    t = Tables(spark, tables_dir)
    assert rows(findings) == rows(monitors.clearing_status(t.monitor_rule, t.clearing_day, defaults.AS_OF))


def test_watermark_drops_rows_far_behind_and_default_counts_all(spark, scratch, tables_dir):
    import datetime as dt

    import pyarrow.compute as pc

    table = pq.read_table(os.path.join(tables_dir, "auth_tx.parquet"))
    cut = dt.datetime(2024, 4, 20)
    recent = table.filter(pc.greater_equal(table["timestmp"], cut))
    old = table.filter(pc.less(table["timestmp"], dt.datetime(2024, 4, 10)))
    results = {}
    for label, watermark in (("bounded", "1 hour"), ("all", None)):
        src = f"{scratch}/{label}"
        os.makedirs(src)
        pq.write_table(recent, os.path.join(src, "auth_tx-0.parquet"))
        kw = dict(checkpoint=f"{scratch}/{label}-ck", output=f"{scratch}/{label}-out", glob="auth_tx-*.parquet",
                  watermark=watermark)
        streaming.auth_outcome_stream(spark, src, **kw)
        pq.write_table(old, os.path.join(src, "auth_tx-1.parquet"))
        out = streaming.auth_outcome_stream(spark, src, **kw)
        results[label] = out.agg(F.sum("attempts")).first()[0]
    assert results["bounded"] == recent.num_rows
    assert results["all"] == recent.num_rows + old.num_rows


def test_generous_watermark_changes_nothing_even_off_utc(spark, scratch, tables_dir):
    src = f"{scratch}/src"
    os.makedirs(src)
    pq.write_table(pq.read_table(os.path.join(tables_dir, "auth_tx.parquet")), os.path.join(src, "auth_tx.parquet"))
    plain = rows(streaming.auth_outcome_stream(spark, src, checkpoint=f"{scratch}/a", output=f"{scratch}/ao"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        marked = rows(streaming.auth_outcome_stream(spark, src, checkpoint=f"{scratch}/b", output=f"{scratch}/bo",
                                                    watermark="1000 days"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert marked == plain


def _clearing_source(tables_dir, folder):
    os.makedirs(f"{folder}/clearing_day.parquet")
    pq.write_table(pq.read_table(os.path.join(tables_dir, "monitor_rule.parquet")), f"{folder}/monitor_rule.parquet")
    return pq.read_table(os.path.join(tables_dir, "clearing_day.parquet"))


def test_table_as_a_folder_streams_like_a_file(spark, scratch, tables_dir):
    for name, job in (("auth_tx", streaming.auth_outcome_stream), ("tap", streaming.tap_stream_dedup),
                      ("stoplist_inc", streaming.denylist_state_stream), ("auth_tx", streaming.temp_fail_stream)):
        src = f"{scratch}/{job.__name__}"
        os.makedirs(f"{src}/{name}.parquet")
        table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
        for i, at in enumerate((0, table.num_rows // 3)):
            piece = table.slice(at, table.num_rows // 3 if i == 0 else None)
            pq.write_table(piece, f"{src}/{name}.parquet/part-{i}.parquet")
        pq.write_table(pq.read_table(os.path.join(tables_dir, "transit_operator.parquet")), f"{src}/transit_operator.parquet")
        found = rows(job(spark, src))
        assert found and found == rows(job(spark, tables_dir))


def test_clearing_check_follows_the_clock_without_new_rows(spark, scratch, tables_dir):
    import datetime as dt

    from tapflow.operators import monitors

    src = f"{scratch}/src"
    table = _clearing_source(tables_dir, src)
    pq.write_table(table, f"{src}/clearing_day.parquet/a.parquet")
    t, seen = Tables(spark, tables_dir), []
    for as_of in (dt.datetime(2024, 4, 15, 12), dt.datetime(2024, 5, 20, 12)):
        out = rows(streaming.clearing_status_stream(spark, src, checkpoint=f"{scratch}/ck", output=f"{scratch}/out", as_of=as_of))
        assert out == rows(monitors.clearing_status(t.monitor_rule, t.clearing_day, as_of))
        seen.append(out)
    assert seen[0] != seen[1]


def test_newer_file_of_one_batch_wins_whatever_its_name(spark, scratch, tables_dir):
    import pyarrow as pa

    from tapflow.streaming.state import read_keyed

    src = f"{scratch}/src"
    table = _clearing_source(tables_dir, src).slice(0, 40)
    stage = table.schema.get_field_index("clearing_stage")
    for name, text, at in (("z", "Open", 1_000_000_000), ("a", "Closed", 1_000_000_060)):
        path = f"{src}/clearing_day.parquet/{name}.parquet"
        pq.write_table(table.set_column(stage, "clearing_stage", pa.array([text] * 40)), path)
        os.utime(path, (at, at))
    streaming.clearing_status_stream(spark, src, checkpoint=f"{scratch}/ck", output=f"{scratch}/out")
    state = read_keyed(spark, f"{scratch}/out/latest_stage").collect()
    assert len(state) == 40 and {r["clearing_stage"] for r in state} == {"Closed"}


def test_only_buckets_of_a_batch_are_rewritten(spark, scratch):
    from tapflow.sinks import current_versions
    from tapflow.streaming.state import read_keyed, upsert_keyed

    root = f"{scratch}/keyed"
    upsert_keyed(spark.createDataFrame([(i, "a", False) for i in range(300)], "k long, v string, gone boolean"), 0, root, ["k"], "gone")
    before = current_versions(spark, root)
    change = spark.createDataFrame([(5, "b", False), (6, "b", True)], "k long, v string, gone boolean")
    upsert_keyed(change, 1, root, ["k"], "gone")
    upsert_keyed(change, 1, root, ["k"], "gone")
    after = current_versions(spark, root)
    assert 1 <= sum(after.get(name) != path for name, path in before.items() if name != "last-batch") <= 2
    expected = {i: "b" if i == 5 else "a" for i in range(300) if i != 6}
    assert {r["k"]: r["v"] for r in read_keyed(spark, root).collect()} == expected
    upsert_keyed(spark.createDataFrame([(i, "", True) for i in range(300)], "k long, v string, gone boolean"), 2, root, ["k"], "gone")
    assert read_keyed(spark, root) is None


def test_tap_dedup_goes_on_after_a_file_without_rows(spark, scratch, tables_dir):
    src = f"{scratch}/src"
    os.makedirs(f"{src}/tap.parquet")
    table = pq.read_table(os.path.join(tables_dir, "tap.parquet")).slice(0, 30)
    where = {"checkpoint": f"{scratch}/ck", "output": f"{scratch}/out"}
    pq.write_table(table.slice(0, 0), f"{src}/tap.parquet/0.parquet")
    assert streaming.tap_stream_dedup(spark, src, **where).count() == 0
    pq.write_table(table, f"{src}/tap.parquet/1.parquet")
    assert streaming.tap_stream_dedup(spark, src, **where).count() == len(set(table["tapid"].to_pylist()))


def test_a_long_first_run_is_done_in_batches(spark, scratch, tables_dir):
    os.makedirs(f"{scratch}/src")
    for path, piece in _split(tables_dir, "auth_tx", f"{scratch}/src", parts=3):
        pq.write_table(piece, path)
    job = streaming.auth_outcome_stream
    out = job(spark, f"{scratch}/src", f"{scratch}/ck", f"{scratch}/out", "auth_tx-*.parquet", batch_files=1)
    assert {"0", "1", "2"} <= set(os.listdir(f"{scratch}/ck/commits"))
    assert rows(out) == rows(job(spark, tables_dir))
