"""Log slicing, identity groups against a brute-force union-find, approximations, replay."""

from __future__ import annotations

import datetime as dt
import json

from conftest import frame, rows, ts
from pyspark.sql import functions as F

from tapflow.operators import activity, identity, replay
from tapflow.operators import logs as lg
from tapflow.sources import Tables, log_source, token_list_source


def test_time_slice_keeps_traces_and_drops_untimed_head(spark):
    # Made-up log lines for the test.
    lines = ["\tat orphan.Frame(Head.java:1)",
             "2024-04-14 09:59:59,999 INFO [t] before",
             "2024-04-14 10:00:01,000 ERROR [t] failed",
             "transit.Boom: bad",
             "\tat a.b(C.java:1)",
             "2024-04-14 10:30:00 INFO [t] no millis",
             "2024-04-14 11:00:00,001 INFO [t] after"]
    df = spark.createDataFrame([("h/worker-2024-04-14.0.log.gz", i + 1, l) for i, l in enumerate(lines)]
                               + [("h/worker-2024-04-14.0.log.gz", 4, "transit.Boom: bad")],
                               "log_file string, line_no long, line string")
    out = lg.log_time_slice(df, "2024-04-14 10:00:00", "2024-04-14 11:00:00").orderBy("line_no").collect()
    assert [r["line_no"] for r in out] == [3, 4, 5, 6]
    assert out[1]["line_time"] == dt.datetime(2024, 4, 14, 10, 0, 1)
    cut = lg.log_extract(df, dt.date(2024, 4, 14), "09:59:59", "10:00:01").collect()
    assert sorted(r["line_no"] for r in cut) == [2, 3, 4, 5]


def test_log_source_numbers_lines_per_file(spark, scratch):
    import gzip
    import os

    for host, n in (("h1", 3), ("h2", 2)):
        os.makedirs(f"{scratch}/{host}", exist_ok=True)
        with gzip.open(f"{scratch}/{host}/worker-2024-04-14.0.log.gz", "wt") as f:
            f.write("".join(f"{host} line {i}\n" for i in range(1, n + 1)))
    out = sorted(tuple(r) for r in log_source(spark, f"{scratch}/*/worker-2024-04-14*").collect())
    assert out == [("h1/worker-2024-04-14.0.log.gz", i, f"h1 line {i}") for i in (1, 2, 3)] + \
                  [("h2/worker-2024-04-14.0.log.gz", i, f"h2 line {i}") for i in (1, 2)]


def test_token_list_cleans_lines(spark, scratch):
    # Made-up tokens with padding, inner spaces, case and repeats.
    spark.createDataFrame([("  AB CD\t",), ("abcd",), ("",), ("   ",), ("ef",)], "value string") \
        .write.text(scratch + "/tokens")
    assert sorted(r[0] for r in token_list_source(spark, scratch + "/tokens").collect()) == ["abcd", "ef"]


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_identity_groups_match_union_find(spark):
    cards = [{"id": i, "token": t, "oper_id": 1, "par_reader": p} for i, (t, p) in enumerate(
        [("t1", "P1"), ("T2", " p1 "), ("t3", "P2"), ("t4", None), ("t5", ""), ("t6", "P3")])]
    taps = [{"tapid": f"x{i}", "oper_id": 1, "token": t, "par": p} for i, (t, p) in enumerate(
        [("t3", "p1"), ("t6", "P4"), ("t7", "p4"), ("t8", None), ("t7", "P4")])]
    out = {r["token"]: (r["group_id"], r["group_size"]) for r in identity.card_identity_groups(
        frame(spark, "card_token", cards), frame(spark, "tap", taps)).collect()}
    nodes = ["t1", "t2", "t3", "t4", "t5", "t6", "t7", "t8"]
    refs = [("t1", "p1"), ("t2", "p1"), ("t3", "p2"), ("t6", "p3"), ("t3", "p1"), ("t6", "p4"), ("t7", "p4")]
    by_ref = {}
    for t, r in refs:
        by_ref.setdefault(r, []).append(t)
    pairs = [(ts_[0], t) for ts_ in by_ref.values() for t in ts_]
    assert out == _union_find(pairs, nodes)


def test_identity_groups_on_sample_tables(spark, tables_dir):
    t = Tables(spark, tables_dir)
    got = {r["token"]: (r["group_id"], r["group_size"])
           for r in identity.card_identity_groups(t.card_token, t.tap).collect()}
    edges = identity.reference_edges(t.card_token, t.tap).collect()
    nodes = set(got)
    by_ref = {}
    for e in edges:
        by_ref.setdefault(e["ref"], []).append(e["token"])
    pairs = [(ts_[0], x) for ts_ in by_ref.values() for x in ts_]
    assert got == _union_find(pairs, sorted(nodes))


def test_distinct_cards_within_five_percent(spark, tables_dir):
    tap = Tables(spark, tables_dir).tap
    approx = activity.distinct_cards_approx(tap)
    exact = tap.groupBy("oper_id", F.to_date("server_dttm").alias("day")).agg(
        F.count_distinct(F.lower("token")).alias("exact"))
    joined = approx.join(exact, ["oper_id", "day"]).collect()
    assert joined and all(abs(r["cards"] - r["exact"]) <= 0.05 * r["exact"] for r in joined)


def test_delay_quantiles_rank_within_one_percent(spark, tables_dir):
    tap = Tables(spark, tables_dir).tap
    out = {r["oper_id"]: r for r in activity.tap_delay_quantiles_approx(tap).collect()}
    delays = {}
    for r in tap.filter(F.col("term_dttm").isNotNull()).dropDuplicates(["tapid"]).select(
            "oper_id", (activity.delay_micros("server_dttm", "term_dttm") / 1e6).alias("d")).collect():
        delays.setdefault(r["oper_id"], []).append(r["d"])
    for oper, values in delays.items():
        values.sort()
        n = len(values)
        row = out[oper]
        assert row["taps"] == n and row["max_delay"] == values[-1]
        for q, v in ((0.5, row["p50"]), (0.95, row["p95"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_replay_messages_round_trip(spark, tables_dir):
    t = Tables(spark, tables_dir)
    names = ("transit_operator", "card_token", "tap", "pay_window", "auth_tx", "clearing_day", "clearing_item")
    start, end = ts("2024-04-01 00:00:00"), ts("2024-04-14 23:59:59")
    msgs = replay.replay_messages({n: t.read(n) for n in names}, [11], start, end)
    windows = msgs.filter(F.col("topic") == "pay_window").collect()
    expected = t.pay_window.filter((F.col("oper_id") == 11) & F.col("open_dttm").between(start, end))
    assert sorted(m["key"] for m in windows) == sorted(str(r["pwid"]) for r in expected.collect())
    sample = json.loads(windows[0]["value"])
    assert set(sample) == set(t.pay_window.columns)
    taps = msgs.filter(F.col("topic") == "tap")
    assert taps.count() == taps.select("key").distinct().count()


def test_zone_less_times_ignore_the_session_time_zone(spark, scratch):
    from tapflow.sinks import csv_report_sink
    from tapflow.sources import csv_report_source

    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        # 2024-03-31 02:00-03:00 does not exist in Prague local time; stored times are zone-less.
        taps = frame(spark, "tap", [{"tapid": "a", "oper_id": 1, "server_dttm": ts("2024-03-31 03:30:00"),
                                     "term_dttm": ts("2024-03-31 01:30:00")}])
        late = activity.late_tap_uploads(taps).first()
        assert late["max_delay_seconds"] == 7200 and late["late_taps"] == 1
        in_gap = frame(spark, "tap", [{"tapid": "g", "oper_id": 1, "server_dttm": ts("2024-03-31 03:45:00"),
                                       "term_dttm": ts("2024-03-31 02:15:00")}])
        assert activity.late_tap_uploads(in_gap).first()["max_delay_seconds"] == 5400
        lines = spark.createDataFrame([("h/worker-2024-03-31.0.log.gz", 1, "2024-03-31 02:30:00,250 INFO x")],
                                      "log_file string, line_no long, line string")
        out = lg.log_time_slice(lines, "2024-03-31 02:00:00", "2024-03-31 03:00:00").first()
        assert out["line_time"] == dt.datetime(2024, 3, 31, 2, 30, 0, 250000)
        df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 2, 30, 0, 100000),)], "t timestamp_ntz")
        path = csv_report_sink(df, scratch + "/t.csv", [])
        assert csv_report_source(spark, path, df.schema).first()["t"] == dt.datetime(2024, 3, 31, 2, 30, 0, 100000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_line_times_carry_across_blocks(spark):
    # Made-up lines: one timed line, then untimed lines spanning several small blocks.
    lines = [("f", 1, "2024-04-14 10:00:00 INFO start")] + [("f", i, f"\tat frame{i}") for i in range(2, 12)] \
        + [("f", 12, "2024-04-14 11:00:00 INFO next"), ("f", 13, "tail"), ("g", 5, "orphan")]
    df = spark.createDataFrame(lines, "log_file string, line_no long, line string")
    out = {(r["log_file"], r["line_no"]): r["line_time"] for r in lg.with_line_times(df, block_lines=3).collect()}
    assert len(out) == 13 and ("g", 5) not in out
    assert all(out[("f", i)] == dt.datetime(2024, 4, 14, 10) for i in range(1, 12))
    assert out[("f", 13)] == dt.datetime(2024, 4, 14, 11)


def test_identity_groups_long_chain_converges_quickly(spark):
    # Made-up chain: card i shares a reference with card i + 1, 64 cards long.
    cards = [{"id": i, "token": f"c{i:03d}", "oper_id": 1, "par_reader": f"r{i // 2}" if i % 2 == 0 else f"r{(i - 1) // 2}"}
             for i in range(64)]
    taps = [{"tapid": f"x{i}", "oper_id": 1, "token": f"c{i:03d}", "par": f"r{i // 2}"} for i in range(1, 64, 2)]
    taps += [{"tapid": f"y{i}", "oper_id": 1, "token": f"c{i:03d}", "par": f"r{(i + 1) // 2}"} for i in range(1, 63, 2)]
    out = identity.card_identity_groups(frame(spark, "card_token", cards), frame(spark, "tap", taps)).collect()
    assert {(r["group_id"], r["group_size"]) for r in out} == {("c000", 64)}


def test_replay_keys_per_topic_match_brute_force(spark, tables_dir):
    import os

    import duckdb

    from tapflow.plans import logs as log_jobs

    out = log_jobs.replay_export(spark, tables_dir, oper_ids=(11, 13))
    got = {}
    for r in out.select("topic", "key").collect():
        got.setdefault(r["topic"], []).append(r["key"])
    con = duckdb.connect()
    for name in ("transit_operator", "card_token", "tap", "pay_window", "auth_tx", "clearing_day", "clearing_item"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    rng = "BETWEEN TIMESTAMP '2024-04-01 00:00:00' AND TIMESTAMP '2024-04-14 23:59:59'"
    days = "BETWEEN DATE '2024-04-01' AND DATE '2024-04-14'"
    want_sql = {
        "operator": "SELECT CAST(oper_id AS VARCHAR) FROM transit_operator WHERE oper_id IN (11, 13)",
        "token": "SELECT CAST(id AS VARCHAR) FROM card_token WHERE oper_id IN (11, 13)",
        "terminal": f"SELECT DISTINCT term_id FROM tap WHERE oper_id IN (11, 13) AND server_dttm {rng} AND term_id IS NOT NULL",
        "tap": f"SELECT DISTINCT tapid FROM tap WHERE oper_id IN (11, 13) AND server_dttm {rng}",
        "pay_window": f"SELECT CAST(pwid AS VARCHAR) FROM pay_window WHERE oper_id IN (11, 13) AND open_dttm {rng}",
        "auth_tx": f"SELECT uuid FROM auth_tx WHERE oper_id IN (11, 13) AND timestmp {rng}",
        "clearing_day": f"SELECT cld_id FROM clearing_day WHERE oper_id IN (11, 13) AND business_date {days}",
        "clearing_item": f"SELECT cldi_id FROM clearing_item WHERE business_date {days} AND clearing_day_id IN "
                         "(SELECT cld_id FROM clearing_day WHERE oper_id IN (11, 13))",
    }
    for topic, sql in want_sql.items():
        assert sorted(got.get(topic, [])) == sorted(r[0] for r in con.sql(sql).fetchall()), topic


def test_a_stored_index_is_extended_for_new_and_grown_files_only(spark, scratch):
    from tapflow.plans.logs import log_index
    from tapflow.sinks import current_versions

    def lines(*files):
        """Made-up log files: a timed line every third, ten minutes apart."""
        return spark.createDataFrame(
            [(f, i, f"2024-04-0{day} {i // 18:02d}:{i // 3 % 6}0:00,000 INFO x" if i % 3 == 0 else "\tat y") for f, day, n in files for i in range(1, n)],
            "log_file string, line_no long, line string",
        )

    old, grown = [("a", 1, 300), ("b", 2, 100)], [("a", 1, 300), ("b", 2, 300), ("c", 3, 300)]
    log_index(spark, lines(*old), scratch)
    first = set(current_versions(spark, scratch).items())
    log_index(spark, lines(*old), scratch)
    assert set(current_versions(spark, scratch).items()) == first
    blocks = log_index(spark, lines(*grown), scratch)
    added = spark.read.parquet(*[path for _, path in set(current_versions(spark, scratch).items()) - first])
    assert {r["log_file"] for r in added.collect()} == {"b", "c"} and blocks.count() == 3
    for span in (("2024-04-02 03:00:00", "2024-04-02 09:15:00"), ("2024-04-01 00:00:00", "2024-04-04 00:00:00")):
        assert rows(lg.log_time_slice(lines(*grown), *span, blocks=blocks)) == rows(lg.log_time_slice(lines(*grown), *span))
    broken = lines(*grown).withColumn("line", F.when(F.col("log_file") == "b", F.col("line")).otherwise(F.raise_error(F.lit("parsed"))))
    assert lg.log_time_slice(broken, "2024-04-02 03:00:00", "2024-04-02 09:15:00", blocks=blocks).count() > 50
