"""Bulk corrections: each returns the next version of a table.

Nothing is updated in place.  Every operator maps the input version to the
output version row by row (the row count never changes, except where a
correction replaces a tenant's configuration), so the caller can write the
result as a new snapshot and keep the input as its backup.  Corrections are
idempotent: applying one to its own output changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapflow.functions.columns import ci_equals, norm_token
from tapflow.schemas import TABLES
from tapflow.session import checkpoint_df

log = logging.getLogger(__name__)


def clean_tokens(tokens: Iterable[str]) -> list[str]:
    """Listed tokens: white space stripped, lower case, blanks and repeats dropped."""
    out = []
    for t in tokens:
        if t is None:
            continue
        t = "".join(t.split()).lower()
        if t:
            out.append(t)
    return sorted(set(out))


def mark_listed(df: DataFrame, column: Column, listed: Sequence[str] | DataFrame, flag: str) -> DataFrame:
    """Adds boolean ``flag``: whether ``column`` (already normalised) is listed.

    The tokens, a list or a DataFrame, are joined, distinct first so that the
    join cannot multiply rows.
    """
    if not isinstance(listed, DataFrame):
        listed = df.sparkSession.createDataFrame([(t,) for t in listed], "token string")
    keys = (
        listed.select(F.lower(F.regexp_replace(F.col(listed.columns[0]), r"\s+", "")).alias("__key"))
        .filter(F.col("__key") != "")
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    out = df.withColumn("__key", column).join(keys, "__key", "left").drop("__key")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def close_open_windows(pay_window: DataFrame, oper_id: int) -> DataFrame:
    """A tenant's windows whose stage is ``open`` (case ignored) become ``closed``."""
    hit = (F.col("oper_id") == F.lit(oper_id)) & ci_equals("stage", "open")
    return pay_window.withColumn(
        "stage", F.when(hit, F.lit("closed")).otherwise(F.col("stage"))
    )


def close_token_windows(
    pay_window: DataFrame, oper_id: int, tokens, only_open: bool = False
) -> DataFrame:
    """Close the listed cards' windows of a tenant whose stage is not ``open``.

    With ``only_open`` the listed cards' ``open`` windows are closed instead.
    A NULL stage stays NULL.
    """
    listed = tokens if isinstance(tokens, DataFrame) else clean_tokens(tokens)
    marked = mark_listed(pay_window, norm_token("token"), listed, "__listed")
    is_open = F.lower(F.col("stage")) == F.lit("open")
    stage_hit = is_open if only_open else ~is_open
    hit = (F.col("oper_id") == F.lit(oper_id)) & F.col("__listed") & F.coalesce(stage_hit, F.lit(False))
    return marked.withColumn(
        "stage", F.when(hit, F.lit("closed")).otherwise(F.col("stage"))
    ).drop("__listed")


def reset_last_ok_auth(card_token: DataFrame, tokens) -> DataFrame:
    """``last_ok_auth`` becomes NULL for the listed cards in every tenant."""
    listed = tokens if isinstance(tokens, DataFrame) else clean_tokens(tokens)
    marked = mark_listed(card_token, norm_token("token"), listed, "__listed")
    return marked.withColumn(
        "last_ok_auth",
        F.when(F.col("__listed"), F.lit(None).cast("timestamp_ntz")).otherwise(F.col("last_ok_auth")),
    ).drop("__listed")


def _reference(salt: str, token: Column, attempt: Column) -> Column:
    """A 10-character lower-case hex reference derived from salt, token and attempt."""
    return F.substring(
        F.md5(F.concat_ws(":", F.lit(salt), token, attempt.cast("string"))), 1, 10
    )


def new_payment_refs(clearing_item: DataFrame, cld_ids: Sequence[str], salt: str) -> DataFrame:
    """``(token, ref)``: one reference for each card with several missing ones in the chosen days.

    A card is chosen when more than one of its items in ``cld_ids`` has a NULL ``vs``.
    References come from ``md5(salt:token:attempt)``; cards whose reference
    collides with another chosen card's or with any stored ``vs`` move to the
    next attempt, round by round until none collides, so the result is the same on every
    rerun.
    Only the chosen cards (a small set) are checked each round; the stored
    references are probed with a semi-join.
    """
    chosen = (
        clearing_item.filter(F.col("clearing_day_id").isin(list(cld_ids)) & F.col("vs").isNull())
        .groupBy(norm_token("token").alias("token"))
        .count()
        .filter(F.col("count") > 1)
        .select("token")
    )
    existing = clearing_item.filter(F.col("vs").isNotNull()).select(F.col("vs").alias("ref"))
    assigned = checkpoint_df(
        chosen.withColumn("attempt", F.lit(0)).withColumn("ref", _reference(salt, F.col("token"), F.lit(0)))
    )
    while True:
        clash_existing = assigned.join(existing, "ref", "left_semi").select("token")
        dup_refs = assigned.groupBy("ref").count().filter(F.col("count") > 1).select("ref")
        # Of cards sharing a reference, the smallest token keeps it.
        keepers = assigned.join(dup_refs, "ref", "left_semi").groupBy("ref").agg(
            F.min("token").alias("token")
        )
        clash_dup = (
            assigned.join(dup_refs, "ref", "left_semi")
            .join(keepers, ["ref", "token"], "left_anti")
            .select("token")
        )
        clashing = clash_existing.unionByName(clash_dup).distinct().withColumn("__clash", F.lit(True))
        if clashing.limit(1).count() == 0:
            break
        nxt = assigned.join(clashing, "token", "left")
        bump = F.col("__clash").isNotNull()
        assigned = nxt.select(
            "token",
            F.when(bump, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"),
        ).withColumn("ref", _reference(salt, F.col("token"), F.col("attempt")))
        assigned = checkpoint_df(assigned)
    return assigned.select("token", "ref")


def with_payment_refs(clearing_item: DataFrame, refs: DataFrame) -> DataFrame:
    """All items without a reference, in any day, of the cards in ``refs`` get the card's reference."""
    refs = refs.select(F.col("token").alias("__tok"), F.col("ref").alias("__ref"))
    out = clearing_item.withColumn("__tok", norm_token("token")).join(refs, "__tok", "left")
    return out.select(
        *[
            F.when(F.col("vs").isNull(), F.col("__ref")).otherwise(F.col("vs")).alias("vs")
            if c == "vs" else F.col(c)
            for c in clearing_item.columns
        ]
    )


def backfill_payment_refs(clearing_item: DataFrame, cld_ids: Sequence[str], salt: str) -> DataFrame:
    """Give cards with several missing references in the chosen days one reference each."""
    return with_payment_refs(clearing_item, new_payment_refs(clearing_item, cld_ids, salt))


def clone_tenant_config(table: DataFrame, pairs: DataFrame) -> DataFrame:
    """Next version of a configuration table keyed by ``operator_id``.

    Rows of each target tenant are dropped and replaced by the input rows of
    its source, re-keyed to the target.  Sources are read from the input, so
    chains do not cascade and a self-pair changes nothing.
    """
    targets = pairs.select(F.col("target").alias("operator_id")).distinct()
    kept = table.join(targets, "operator_id", "left_anti").select(*table.columns)
    rekey = pairs.select(F.col("source").alias("operator_id"), F.col("target").alias("__target"))
    copied = table.join(rekey, "operator_id", "inner").withColumn(
        "operator_id", F.col("__target").cast("int")
    ).drop("__target")
    return kept.unionByName(copied.select(*table.columns))


def copy_tenant_type(transit_operator: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each target tenant takes its source tenant's ``type`` (NULL if none)."""
    source_type = transit_operator.select(F.col("oper_id").alias("source"), F.col("type").alias("__type"))
    new_type = (
        pairs.select("source", F.col("target").alias("oper_id"))
        .join(source_type, "source", "left")
        .select("oper_id", "__type", F.lit(True).alias("__target"))
    )
    out = transit_operator.join(new_type, "oper_id", "left")
    return out.select(
        *[
            F.when(F.col("__target"), F.col("__type")).otherwise(F.col("type")).alias("type")
            if c == "type" else F.col(c)
            for c in transit_operator.columns
        ]
    )


def check_one_source_per_target(pairs: DataFrame) -> None:
    """Raise if a target tenant is given more than one source."""
    bad = pairs.groupBy("target").agg(F.count_distinct("source").alias("n")).filter(F.col("n") > 1)
    if bad.limit(1).count():
        raise ValueError("each target tenant takes exactly one source")


def classified_pairs(pairs: DataFrame, transit_operator: DataFrame) -> DataFrame:
    """Distinct ``(source, target, reason)``; ``reason`` tells why a pair is rejected, NULL if it is not."""
    tenants = F.broadcast(transit_operator.select("oper_id").distinct())

    def known(role: str) -> DataFrame:
        return tenants.select(F.col("oper_id").alias(role), F.lit(True).alias(f"{role}_known"))

    sources = pairs.groupBy("target").agg(F.count_distinct("source").alias("sources"))
    return (
        pairs.distinct()
        .join(sources, "target").join(known("source"), "source", "left").join(known("target"), "target", "left")
        .select(
            "source", "target",
            F.when(F.col("source_known").isNull(), "unknown source")
            .when(F.col("target_known").isNull(), "unknown target")
            .when(F.col("sources") > 1, "several sources").alias("reason"),
        )
    )


#: Key column of each configuration table.
CONFIG_KEYS = {"operator_property": "property_key", "operator_brand_params": "brand", "operator_aid_bin": "aid_bin"}


def split_config(operator_config: DataFrame) -> dict[str, DataFrame]:
    """The three configuration tables out of the common one; copies of a row count once."""
    rows = operator_config.dropDuplicates(["config_table", "operator_id", "record_key"])

    def table(name: str, key: str) -> DataFrame:
        own = rows.filter(F.col("config_table") == name)
        return own.select(*[F.col("record_key" if c == key else c).alias(c) for c in TABLES[name].fieldNames()])

    return {name: table(name, key) for name, key in CONFIG_KEYS.items()}


def tenant_settings(config: dict[str, DataFrame], transit_operator: DataFrame) -> DataFrame:
    """Every setting of every tenant as text: one row per table, tenant, key and column."""
    def rows(df: DataFrame, table: str, tenant: str, key, columns: list[str]) -> DataFrame:
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
        ])
        return df.select(
            F.lit(table).alias("table_name"), F.col(tenant).alias("operator_id"), key.alias("record_key"),
            F.inline(cells),
        )

    out = rows(transit_operator, "transit_operator", "oper_id", F.lit("type"), ["type"])
    for name, key in CONFIG_KEYS.items():
        columns = [c for c in config[name].columns if c not in (key, "operator_id")]
        out = out.unionByName(rows(config[name], name, "operator_id", F.col(key), columns))
    return out
