"""Lookups over single tables: tenants, terminals, taps, attempts, clearing runs.

These are the support desk's everyday questions.  Each is a filter and a
projection that Catalyst pushes into the Parquet scan; lists of ids, given as
Python lists or as DataFrames, are joined with ``left_semi``, which multiplies no rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapflow.functions.columns import as_datetime, first_row_by, norm_token, to_date_lit, to_ts


def filter_listed(
    df: DataFrame, column: str, ids: Sequence[str] | DataFrame, ignore_case: bool = False
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is listed; NULL ids never match.

    ``ids`` is a list of values or a one-column DataFrame of any length.
    """
    target = F.lower(F.col(column)) if ignore_case else F.col(column)
    if isinstance(ids, DataFrame):
        listed = ids.select(F.col(ids.columns[0]).alias("__id")).filter(F.col("__id").isNotNull())
        if ignore_case:
            listed = listed.select(F.lower("__id").alias("__id"))
        return df.join(listed, target == F.col("__id"), "left_semi")
    values = [v for v in ids if v is not None]
    if ignore_case:
        values = [v.lower() for v in values]
    listed = df.sparkSession.createDataFrame([(v,) for v in sorted(set(values))], "__id string")
    return df.join(listed, target == F.col("__id"), "left_semi")


def tenant_lookup(
    transit_operator: DataFrame, oper_id: int | None = None, name: str | None = None
) -> DataFrame:
    """A tenant by id, or by name ignoring case and trailing spaces."""
    if oper_id is not None:
        return transit_operator.filter(F.col("oper_id") == F.lit(oper_id))
    if name is None:
        raise ValueError("give oper_id or name")
    return transit_operator.filter(
        F.rtrim(F.lower(F.col("name"))) == F.lit(name.lower().rstrip(" "))
    )


def tenant_by_terminal(transit_operator: DataFrame, term_id: str, oper_id: int) -> DataFrame:
    """Tenant rows holding ``term_id`` (case ignored) with the given id."""
    return transit_operator.filter(
        (F.lower(F.col("term_id")) == F.lit(term_id.lower()))
        & (F.col("oper_id") == F.lit(oper_id))
    )


def tenants_by_kind(
    transit_operator: DataFrame, type: int | None = None, entity_type: str | None = None
) -> DataFrame:
    """Ids and codes of one tenant group and/or entity type (case ignored)."""
    if type is None and entity_type is None:
        raise ValueError("give type, entity_type or both")
    cond = F.lit(True)
    if type is not None:
        cond = cond & (F.col("type") == F.lit(type))
    if entity_type is not None:
        cond = cond & (F.lower(F.col("entity_type")) == F.lit(entity_type.lower()))
    return transit_operator.filter(cond).select("oper_id", "code")


def distinct_taps(tap: DataFrame) -> DataFrame:
    """Taps once each: repeated deliveries carry the same ``tapid``."""
    return tap.dropDuplicates(["tapid"])


def taps_by_terminal(tap: DataFrame, term_id: str) -> DataFrame:
    """All taps of one terminal (case ignored), copies once."""
    return distinct_taps(tap.filter(F.lower(F.col("term_id")) == F.lit(term_id.lower())))


def terminal_taps_in_range(
    tap: DataFrame, term_id: str, start, end, ascending: bool = True
) -> DataFrame:
    """A terminal's taps with ``start <= server_dttm <= end``, sorted by time then id."""
    rows = distinct_taps(
        tap.filter(
            (F.lower(F.col("term_id")) == F.lit(term_id.lower()))
            & F.col("server_dttm").between(to_ts(start), to_ts(end))
        )
    )
    order = F.col("server_dttm").asc() if ascending else F.col("server_dttm").desc()
    return rows.orderBy(order, F.col("tapid").asc())


def failing_resp_code(c: str = "resp_code"):
    """A response code fails unless it is a number equal to zero; NULL is not failing."""
    trimmed = F.trim(F.col(c))
    as_number = trimmed.try_cast("decimal(38,10)")  # as a double, "0D" would be a number
    return F.col(c).isNotNull() & (as_number.isNull() | (as_number != 0))


def recent_failed_auths(
    auth_tx: DataFrame, oper_id: int, as_of, lookback: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """A tenant's failed attempts with ``as_of - lookback <= timestmp <= as_of``."""
    end = as_datetime(as_of)
    return auth_tx.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & F.col("timestmp").between(to_ts(end - lookback), to_ts(end))
        & failing_resp_code()
    )


def clearing_ids_for_taps(ticket_result: DataFrame, tap_ids) -> DataFrame:
    """``clearing_id`` of every result of the listed taps (NULL included)."""
    return filter_listed(ticket_result, "tap_id", tap_ids).select("clearing_id")


def clearing_items_by_id(clearing_item: DataFrame, ids) -> DataFrame:
    """Selected columns of the listed clearing items."""
    return filter_listed(clearing_item, "cldi_id", ids).select(
        "cldi_id", "clearing_day_id", "business_date", "paywindow_id", "vs"
    )


def terminal_last_contact(terminal: DataFrame, ids) -> DataFrame:
    """Rows of the listed terminals (ids compared ignoring case)."""
    return filter_listed(terminal, "id", ids, ignore_case=True).select("id", "last_contact")


def unclosed_clearing_days(clearing_day: DataFrame, as_of, from_days: int, to_days: int) -> DataFrame:
    """Clearing runs not closed with business date between two day offsets of ``as_of``."""
    today = F.to_date(to_ts(as_of))
    return clearing_day.filter(
        (F.lower(F.col("clearing_stage")) != F.lit("closed"))
        & F.col("business_date").between(F.date_sub(today, from_days), F.date_sub(today, to_days))
    )


def clearing_days_like(clearing_day: DataFrame, pattern: str) -> DataFrame:
    """Clearing days whose id matches a LIKE pattern ignoring case, by id."""
    return clearing_day.filter(F.col("cld_id").ilike(pattern)).orderBy("cld_id")


def pending_taps_top(tap_temp: DataFrame, oper_id: int, n: int = 10, newest: bool = False) -> DataFrame:
    """Arrival times of a tenant's ``n`` oldest (or newest) queued taps.

    Spark plans the sort with a limit as a top-k (``TakeOrderedAndProject``):
    each task keeps ``n`` rows, nothing else is shuffled.
    """
    rows = tap_temp.filter(F.col("oper_id") == F.lit(oper_id)).dropDuplicates(["tapid"])
    order = F.col("server_dttm").desc() if newest else F.col("server_dttm").asc()
    return rows.orderBy(order, F.col("tapid")).limit(n).select("server_dttm")


def first_tap_per_token(tap: DataFrame, oper_id: int, start, end) -> DataFrame:
    """Each card's earliest tap at one tenant in a period (ties: lowest ``tapid``)."""
    rows = tap.filter(
        (F.col("oper_id") == F.lit(oper_id))
        & F.col("server_dttm").between(to_ts(start), to_ts(end))
    )
    first = first_row_by(rows, [norm_token("token")], ["server_dttm", "tapid"])
    return first.select(
        norm_token("token").alias("token"), "tapid", "oper_id", "term_id", "par", "masked_pan",
        "server_dttm", "term_dttm", "kafka_send_status",
    )


def clearing_item_count(clearing_item: DataFrame, since) -> DataFrame:
    """Items with ``business_date >= since`` and the distinct business days they span."""
    return clearing_item.filter(F.col("business_date") >= to_date_lit(since)).agg(
        F.count("*").alias("items"),
        F.count_distinct("business_date").alias("business_days"),
    )


def monthly_registrations(registration: DataFrame, merchant_code: str, start, end) -> DataFrame:
    """Registrations of one merchant (case ignored) in an inclusive period."""
    return registration.filter(
        (F.lower(F.col("merchant_code")) == F.lit(merchant_code.lower()))
        & F.col("created").between(to_ts(start), to_ts(end))
    ).agg(F.count("reg_id").alias("registrations"))


def compare_tenant_params(operator_property: DataFrame, oper_ids: Sequence[int]) -> DataFrame:
    """Parameters of several tenants side by side, flagging keys whose values differ.

    One row per key any listed tenant has and per listed tenant (the value
    is NULL when the tenant lacks the key).  The listed tenants are attached
    to every key with ``explode`` rather than a join; ``differs`` compares
    NULL-safely within each key, whose rows number the listed tenants.
    """
    ids = sorted({int(i) for i in oper_ids})
    listed = operator_property.filter(F.col("operator_id").isin(ids))
    values = listed.groupBy("property_key", F.col("operator_id").alias("oper_id")).agg(
        F.max("value").alias("value")
    )
    grid = (
        listed.select("property_key").distinct()
        .withColumn("oper_id", F.explode(F.array(*[F.lit(i) for i in ids])))
    )
    rows = grid.join(values, ["property_key", "oper_id"], "left")
    per_key = Window.partitionBy("property_key")
    texts = F.size(F.collect_set("value").over(per_key))
    missing = F.count_if(F.col("value").isNull()).over(per_key)
    differs = (texts > 1) | ((texts == 1) & (missing > 0))
    return rows.select(
        "property_key", F.col("oper_id").cast("int").alias("oper_id"), "value",
        differs.alias("differs"),
    )


def tenant_params_side_by_side(operator_property: DataFrame, oper_ids: Sequence[int]) -> DataFrame:
    """The wide form of ``compare_tenant_params``: one row per key, one column per tenant.

    ``pivot`` is given the tenant ids, so Spark does not scan for them first;
    the column of tenant ``n`` is ``value_<n>``.
    """
    ids = sorted({int(i) for i in oper_ids})
    long = compare_tenant_params(operator_property, ids)
    wide = long.groupBy("property_key", "differs").pivot("oper_id", ids).agg(F.max("value"))
    return wide.select(
        "property_key", *[F.col(str(i)).alias(f"value_{i}") for i in ids], "differs"
    )
