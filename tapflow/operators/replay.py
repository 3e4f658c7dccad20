"""Replay export: chosen tenants' rows of a time range as keyed JSON messages.

Every entity becomes rows ``(topic, key, value)`` where ``value`` is the
record as a JSON object with all its columns (NULLs kept).  The topics are
unioned into one DataFrame that a file sink partitions by topic, or that
the Kafka sink publishes where its connector is installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapflow.functions.columns import to_date_lit, to_ts

ENTITIES = (
    "operator", "token", "terminal", "tap", "pay_window", "auth_tx", "clearing_day",
    "clearing_item",
)
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def as_messages(df: DataFrame, topic: str, key: str) -> DataFrame:
    """Rows of ``df`` as ``(topic, key, value)`` with the whole record as JSON."""
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias("value"),
    )


def replay_messages(
    tables: dict[str, DataFrame],
    oper_ids: Sequence[int],
    start,
    end,
    entities: Iterable[str] = ENTITIES,
) -> DataFrame:
    """Messages of the listed tenants for the chosen entities and inclusive range."""
    wanted = set(entities)
    unknown = wanted - set(ENTITIES)
    if unknown:
        raise ValueError(f"unknown entities: {sorted(unknown)}")
    ids = [int(i) for i in oper_ids]
    lo, hi = to_ts(start), to_ts(end)
    tenant = F.col("oper_id").isin(ids)
    taps = tables["tap"].filter(tenant & F.col("server_dttm").between(lo, hi)).dropDuplicates(["tapid"])
    parts = {
        "operator": lambda: as_messages(tables["transit_operator"].filter(tenant), "operator", "oper_id"),
        "token": lambda: as_messages(tables["card_token"].filter(tenant), "token", "id"),
        "terminal": lambda: as_messages(
            taps.filter(F.col("term_id").isNotNull()).select("term_id").distinct(), "terminal", "term_id"
        ),
        "tap": lambda: as_messages(taps, "tap", "tapid"),
        "pay_window": lambda: as_messages(
            tables["pay_window"].filter(tenant & F.col("open_dttm").between(lo, hi)), "pay_window", "pwid"
        ),
        "auth_tx": lambda: as_messages(
            tables["auth_tx"].filter(tenant & F.col("timestmp").between(lo, hi)), "auth_tx", "uuid"
        ),
        "clearing_day": lambda: as_messages(
            tables["clearing_day"].filter(
                tenant & F.col("business_date").between(to_date_lit(start), to_date_lit(end))
            ),
            "clearing_day", "cld_id",
        ),
        "clearing_item": lambda: as_messages(
            tables["clearing_item"]
            .filter(F.col("business_date").between(to_date_lit(start), to_date_lit(end)))
            .join(
                tables["clearing_day"].filter(tenant).select(F.col("cld_id").alias("clearing_day_id")),
                "clearing_day_id", "left_semi",
            ),
            "clearing_item", "cldi_id",
        ),
    }
    out = None
    for name in ENTITIES:
        if name in wanted:
            part = parts[name]()
            out = part if out is None else out.unionByName(part)
    return out
