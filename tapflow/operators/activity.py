"""Activity analytics per tenant, day and terminal.

All of these are grouped aggregations that Spark computes in two phases
(partial per task, final after the shuffle), so a tenant or terminal that
holds a large share of taps is reduced before it moves.  Distinct taps are
taken by ``tapid`` first, because repeated deliveries carry the same id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapflow.functions.columns import as_datetime, ci_equals, micros_between, norm_token, to_ts


def delay_micros(later: str, earlier: str) -> Column:
    """Exact difference of two zone-less timestamps in microseconds (no time zone involved)."""
    return micros_between(earlier, later)


def tenant_daily_activity(tap: DataFrame, pay_window: DataFrame, auth_tx: DataFrame) -> DataFrame:
    """Per tenant and day: taps, cards, windows, amount to settle, attempts, declines, temp failures."""
    zero = F.lit(0).cast("long")
    taps = (
        tap.dropDuplicates(["tapid"])
        .groupBy("oper_id", F.to_date("server_dttm").alias("day"))
        .agg(F.count("*").alias("taps"), F.count_distinct(norm_token("token")).alias("cards"))
    )
    windows = pay_window.groupBy("oper_id", F.to_date("open_dttm").alias("day")).agg(
        F.count("*").alias("windows"), F.sum("amount_to_settle").alias("to_settle")
    )
    attempts = auth_tx.groupBy("oper_id", F.to_date("timestmp").alias("day")).agg(
        F.count("*").alias("attempts"),
        F.count_if(ci_equals("resp_type", "declined")).alias("declined"),
        F.count_if(ci_equals("resp_type", "temp_fail")).alias("temp_failed"),
    )
    parts = taps.unionByName(windows, allowMissingColumns=True).unionByName(
        attempts, allowMissingColumns=True
    )
    measures = ["taps", "cards", "windows", "to_settle", "attempts", "declined", "temp_failed"]
    return parts.groupBy("oper_id", "day").agg(
        *[F.coalesce(F.sum(m), zero).cast("long").alias(m) for m in measures]
    )


def auth_response_breakdown(auth_tx: DataFrame) -> DataFrame:
    """Attempts and amount per tenant, day, response type (upper case) and code (trimmed)."""
    return auth_tx.groupBy(
        "oper_id",
        F.to_date("timestmp").alias("day"),
        F.upper("resp_type").alias("resp_type"),
        F.trim("resp_code").alias("resp_code"),
    ).agg(F.count("*").alias("attempts"), F.sum("amount").cast("long").alias("amount"))


def top_terminals_by_taps(tap: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest terminals of every tenant (ties by ``term_id``).

    Taps are counted per terminal first; the ranking window then sees one
    row per terminal, and Spark limits each tenant's window to ``k`` rows.
    """
    per_terminal = (
        tap.filter(F.col("term_id").isNotNull())
        .dropDuplicates(["tapid"])
        .groupBy("oper_id", "term_id")
        .agg(F.count("*").alias("taps"))
    )
    ranking = Window.partitionBy("oper_id").orderBy(F.desc("taps"), F.asc("term_id"))
    return (
        per_terminal.withColumn("rank", F.row_number().over(ranking))
        .filter(F.col("rank") <= k)
        .select("oper_id", "rank", "term_id", "taps")
    )


def distinct_cards_approx(tap: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cards (HyperLogLog++) and exact distinct taps per tenant and day.

    Copies are removed by ``tapid`` first, so the day's aggregation is a
    plain count plus one sketch per group, merged map-side (no ``Expand``
    for two distinct aggregates).  With 1% relative error a tenant-day's
    sketch is 16K registers, small next to the taps it summarises.
    """
    return (
        tap.select("tapid", "oper_id", "token", "server_dttm")
        .dropDuplicates(["tapid"])
        .groupBy("oper_id", F.to_date("server_dttm").alias("day"))
        .agg(
            F.approx_count_distinct(norm_token("token"), rsd).cast("double").alias("cards"),
            F.count("*").alias("taps"),
        )
    )


def tap_delay_quantiles_approx(tap: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and tail of upload delay per tenant; exact count and maximum.

    ``percentile_approx`` keeps a bounded sketch per task, so the whole
    history can be summarised without sorting it.  Its rank error is at most
    ``1 / accuracy`` of the count.
    """
    delays = (
        tap.filter(F.col("term_dttm").isNotNull())
        .dropDuplicates(["tapid"])
        .select("oper_id", (delay_micros("server_dttm", "term_dttm") / F.lit(1e6)).alias("delay"))
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return delays.groupBy("oper_id").agg(
        F.count("*").alias("taps"), q.alias("q"), F.max("delay").alias("max_delay")
    ).select(
        "oper_id", "taps", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
        F.col("q")[2].alias("p99"), "max_delay",
    )


def late_tap_uploads(tap: DataFrame, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per tenant and day: taps, taps uploaded later than ``threshold``, worst delay in seconds."""
    micros = delay_micros("server_dttm", "term_dttm")
    limit = int(threshold.total_seconds() * 1_000_000)
    return (
        tap.dropDuplicates(["tapid"])
        .groupBy("oper_id", F.to_date("server_dttm").alias("day"))
        .agg(
            F.count("*").alias("taps"),
            F.count_if(F.col("term_dttm").isNotNull() & (micros > F.lit(limit))).alias("late_taps"),
            F.max((micros / F.lit(1_000_000)).cast("long")).alias("max_delay_seconds"),
        )
    )


def silent_terminals(tap: DataFrame, as_of, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Terminals whose last tap up to ``as_of`` is older than ``gap``."""
    end = as_datetime(as_of)
    last = (
        tap.filter(F.col("term_id").isNotNull() & (F.col("server_dttm") <= to_ts(end)))
        .groupBy("term_id")
        .agg(F.max(F.struct(F.col("server_dttm"), (-F.col("oper_id")).alias("neg"))).alias("s"))
        .select(
            "term_id", F.col("s.server_dttm").alias("last_contact"),
            (-F.col("s.neg")).cast("int").alias("oper_id"),
        )
    )
    return last.filter(F.col("last_contact") < to_ts(end - gap))


TOKEN_PATTERN = r"^[0-9A-Fa-f]{66}$"


def validate_taps(tap: DataFrame, transit_operator: DataFrame) -> DataFrame:
    """Taps once each with a quarantine ``reason`` (NULL for usable taps).

    Reasons, first one wins: ``unknown_tenant``, ``bad_token`` (not 66 hex
    characters after trimming), ``no_terminal_time``.  Usable taps get their
    token trimmed and lower-cased.
    """
    tenants = F.broadcast(transit_operator.select("oper_id", F.lit(True).alias("__known")).distinct())
    once = tap.dropDuplicates(["tapid"]).join(tenants, "oper_id", "left")
    token = F.trim(F.col("token"))
    reason = (
        F.when(F.col("__known").isNull(), F.lit("unknown_tenant"))
        .when(~F.coalesce(token.rlike(TOKEN_PATTERN), F.lit(False)), F.lit("bad_token"))
        .when(F.col("term_dttm").isNull(), F.lit("no_terminal_time"))
    )
    return once.select(
        "tapid", "oper_id", "term_id",
        F.when(reason.isNull(), F.lower(token)).otherwise(F.col("token")).alias("token"),
        "par", "masked_pan", "server_dttm", "term_dttm", "kafka_send_status",
        reason.alias("reason"),
    )


def card_tap_pattern(tap: DataFrame) -> DataFrame:
    """Per tenant, card and hour of day: taps, distinct terminals, first and last tap.

    A card's usual hours and terminals, so that taps far outside them stand
    out.  Copies count once; the aggregation per (tenant, card, hour) combines
    map-side, so a card that taps very often is reduced before the shuffle.
    """
    once = tap.select("tapid", "oper_id", "token", "term_id", "server_dttm").dropDuplicates(["tapid"])
    return once.groupBy(
        "oper_id", norm_token("token").alias("token"), F.hour("server_dttm").alias("hour")
    ).agg(
        F.count("*").alias("taps"),
        F.count_distinct("term_id").alias("terminals"),
        F.min("server_dttm").alias("first_tap"),
        F.max("server_dttm").alias("last_tap"),
    )


def terminal_uptime(tap: DataFrame) -> DataFrame:
    """Per terminal and day: taps, active hours, first and last tap, longest gap between taps.

    Terminal use is heavily skewed, so the longest gap is found in two levels
    instead of one window over a terminal's whole day: consecutive taps are
    compared inside minute buckets (a window over one terminal-minute), then
    each bucket's first tap is compared with the previous bucket's last (a
    window over at most 1,440 buckets per terminal-day).  Copies count once;
    a day with a single tap has no gap (NULL).
    """
    once = (
        tap.filter(F.col("term_id").isNotNull())
        .select("tapid", "term_id", "server_dttm")
        .dropDuplicates(["tapid"])
        .withColumn("day", F.to_date("server_dttm"))
        .withColumn("minute_of_day", F.hour("server_dttm") * 60 + F.minute("server_dttm"))
    )
    in_minute = Window.partitionBy("term_id", "day", "minute_of_day").orderBy("server_dttm")
    buckets = (
        once.withColumn("__prev", F.lag("server_dttm").over(in_minute))
        .groupBy("term_id", "day", "minute_of_day")
        .agg(
            F.count("*").alias("taps"),
            F.min("server_dttm").alias("first"),
            F.max("server_dttm").alias("last"),
            F.max(micros_between("__prev", "server_dttm")).alias("inner_gap"),
        )
    )
    across = Window.partitionBy("term_id", "day").orderBy("minute_of_day")
    gaps = buckets.withColumn(
        "outer_gap",
        micros_between(F.lag("last").over(across), F.col("first")),
    )
    return gaps.groupBy("term_id", "day").agg(
        F.sum("taps").cast("long").alias("taps"),
        F.count_distinct(F.floor(F.col("minute_of_day") / 60)).alias("active_hours"),
        F.min("first").alias("first_tap"),
        F.max("last").alias("last_tap"),
        (F.greatest(F.max("inner_gap"), F.max("outer_gap")) / F.lit(1e6)).alias("longest_gap_seconds"),
    )


def tap_outages(tap: DataFrame, start, end, share: float = 0.5, min_lost: float = 5) -> DataFrame:
    """Runs of hours with far fewer taps than the tenant had in the same hours of the four weeks before.

    An hour is low if it has less than ``share`` of the average of those four; the first four
    weeks of a tenant are not judged.  Taps are counted per tenant and hour first, so all
    later steps work on one row per tenant and hour.
    """
    day, hour = F.expr("INTERVAL 1 DAY"), F.expr("INTERVAL 1 HOUR")
    start, end = F.lit(as_datetime(start)).cast("timestamp_ntz"), F.lit(as_datetime(end)).cast("timestamp_ntz")
    clock_hour = F.to_date("server_dttm").cast("timestamp_ntz") + F.expr("make_dt_interval(0, hour(server_dttm))")
    counts = (
        tap.filter((F.col("server_dttm") >= start - 28 * day) & (F.col("server_dttm") < end))
        .select("tapid", "oper_id", clock_hour.alias("at")).dropDuplicates(["tapid"])
        .groupBy("oper_id", "at").agg(F.count("*").alias("n"))
    )
    first = tap.groupBy("oper_id").agg(F.min(clock_hour).alias("first"))
    judged_from = F.greatest(start, F.col("first") + 28 * day)
    judged = first.filter(judged_from < end).select(
        "oper_id", F.explode(F.sequence(judged_from, end - hour, hour)).alias("at"), F.lit(0).alias("n"), F.lit(0).alias("before")
    )
    weeks = counts.select(
        "oper_id", F.explode(F.array(*[F.col("at") + 7 * k * day for k in range(5)])).alias("later"), "at", "n"
    )
    now = F.col("later") == F.col("at")
    hours = (
        judged.withColumn("judged", F.lit(True))
        .unionByName(weeks.select("oper_id", F.col("later").alias("at"), F.when(now, F.col("n")).otherwise(0).alias("n"),
                                  F.when(now, 0).otherwise(F.col("n")).alias("before"), F.lit(False).alias("judged")))
        .groupBy("oper_id", "at")
        .agg(F.sum("n").alias("taps"), (F.sum("before") / 4).alias("expected"), F.bool_or("judged").alias("judged"))
        .filter(F.col("judged") & (F.col("taps") < F.lit(share) * F.col("expected")))
    )
    place = F.row_number().over(Window.partitionBy("oper_id").orderBy("at"))
    lost = F.col("expected") - F.col("taps")
    return (
        hours.withColumn("run", F.col("at") - place * hour)
        .groupBy("oper_id", "run")
        .agg(F.min("at").alias("start_hour"), F.count("*").alias("hours"), F.sum("taps").alias("taps"), F.sum("expected").alias("expected"))
        .filter(lost >= min_lost)
        .select("oper_id", "start_hour", "hours", "taps", "expected", lost.alias("lost"))
    )
