"""Correction jobs: compute what changes, write it beside the stored tables, commit.

The input tables are only read.  A job writes the rows of the tenants (for clearing items, the
days) that it changes into a new folder and then appends one commit naming it; other tenants' files stay
as they are, and so does the previous version as the backup.  Jobs that change several tables commit them
together after all are written.

With ``root`` a job starts from the current versions there, so that corrections made one
after the other add up; see ``tapflow.plans.versions``.  Without it, the job is a trial whose result is
returned but current nowhere.
"""

from __future__ import annotations

import logging
import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapflow.functions.columns import ci_equals, norm_token
from tapflow.operators import corrections as ops
from tapflow.operators import erasure
from tapflow.operators.denylist import denylist_current
from tapflow.plans import defaults as d
from tapflow.plans.versions import Change
from tapflow.schemas import PART_COLUMNS
from tapflow.session import stored_df
from tapflow.sinks import all_versions
from tapflow.sources import Tables, table_path

log = logging.getLogger(__name__)

# Tenant pairs (source, target) of the default type copy: an ordinary copy,
# a source whose type is NULL, and a source that does not exist.
TYPE_PAIRS = ((11, 13), (43, 88), (999, 45))


def pairs_frame(spark: SparkSession, pairs) -> DataFrame:
    """Distinct pairs as ``(source, target)``."""
    if not isinstance(pairs, DataFrame):
        pairs = spark.createDataFrame([tuple(p) for p in pairs], "source int, target int")
    return pairs.select(F.col("source").cast("int"), F.col("target").cast("int")).distinct()


def close_open_windows(spark: SparkSession, tables_dir: str, oper_id: int = d.OPER_ID,
                       root: str | None = None, on_current: bool = True) -> DataFrame:
    """Close a tenant's open windows; returns all payment windows."""
    change = Change(spark, tables_dir, root, on_current)
    own = change.tables.pay_window.filter(F.col("oper_id") == F.lit(oper_id))
    log.info("close_open_windows: %d windows to close for tenant %s", own.filter(ci_equals("stage", "open")).count(), oper_id)
    change.replace_parts("pay_window", ops.close_open_windows(own, oper_id))
    return change.tables.pay_window


def close_token_windows(spark: SparkSession, tables_dir: str, oper_id: int = d.OPER_ID,
                        tokens=None, only_open: bool = False, as_of=d.AS_OF,
                        root: str | None = None, on_current: bool = True) -> DataFrame:
    """Close listed cards' windows; by default the tenant's denylisted cards at ``as_of``."""
    change = Change(spark, tables_dir, root, on_current)
    if tokens is None:
        changes = change.tables.stoplist_inc.filter(F.col("oper_id") == F.lit(oper_id))
        tokens = denylist_current(changes, as_of).select("token")
    own = change.tables.pay_window.filter(F.col("oper_id") == F.lit(oper_id))
    change.replace_parts("pay_window", ops.close_token_windows(own, oper_id, tokens, only_open))
    return change.tables.pay_window


def reset_last_ok_auth(spark: SparkSession, tables_dir: str, tokens=None, as_of=d.AS_OF,
                       root: str | None = None, on_current: bool = True) -> DataFrame:
    """Clear ``last_ok_auth`` of listed cards; by default all cards denylisted at ``as_of``.

    Only tenants with such a card get new files.
    """
    change = Change(spark, tables_dir, root, on_current)
    cards = change.tables.card_token
    if tokens is None:
        tokens = denylist_current(change.tables.stoplist_inc, as_of).select("token")
    if isinstance(tokens, DataFrame):
        tokens = stored_df(tokens, "listed_cards")
    with_time = cards.filter(F.col("last_ok_auth").isNotNull())
    listed = ops.mark_listed(with_time, norm_token("token"), tokens if isinstance(tokens, DataFrame) else ops.clean_tokens(tokens), "listed")
    tenants = [r[0] for r in listed.filter("listed").select("oper_id").distinct().collect()]
    if tenants:
        change.replace_parts("card_token", ops.reset_last_ok_auth(cards.filter(F.col("oper_id").isin(tenants)), tokens))
    return change.tables.card_token


def backfill_payment_refs(spark: SparkSession, tables_dir: str,
                          cld_ids: tuple[str, ...] = d.BACKFILL_DAY_IDS,
                          salt: str = d.BACKFILL_SALT, root: str | None = None, on_current: bool = True) -> DataFrame:
    """Fill in missing payment references; returns all clearing items.

    Only days with such an item get new files.
    """
    change = Change(spark, tables_dir, root, on_current)
    before = change.tables.clearing_item
    refs = stored_df(ops.new_payment_refs(before, list(cld_ids), salt), "payment_refs")
    missing = before.filter(F.col("vs").isNull()).withColumn("token", norm_token("token")).join(refs, "token", "left_semi")
    days = [r[0] for r in missing.select("business_date").distinct().collect()]
    if days:
        change.replace_parts("clearing_item", ops.with_payment_refs(before.filter(F.col("business_date").isin(days)), refs))
    check_backfill(before, change.tables.clearing_item)
    return change.tables.clearing_item


def check_backfill(before: DataFrame, after: DataFrame) -> None:
    """Fail if a generated reference is shared by two cards or equals a stored one."""
    filled = (
        before.filter(F.col("vs").isNull()).select("cldi_id")
        .join(after.filter(F.col("vs").isNotNull()), "cldi_id")
        .select("vs", norm_token("token").alias("token")).distinct()
    )
    shared = filled.groupBy("vs").count().filter(F.col("count") > 1)
    stored = filled.join(before.filter(F.col("vs").isNotNull()).select("vs").distinct(), "vs", "left_semi")
    if shared.limit(1).count() or stored.limit(1).count():
        raise RuntimeError("generated payment references collide")


def card_erasure(spark: SparkSession, tables_dir: str, tokens, secret: str | None = None,
                 root: str | None = None, on_current: bool = True) -> DataFrame:
    """Take listed cards' identity out of all tables, in one commit; returns ``(table_name, record_key, pseudonym)``.

    There is a row per changed row.  Pseudonyms depend on ``secret``; by default it is made up for the
    run and forgotten, so nobody can link them to cards again.  Older versions that still hold the
    cards are logged, for deletion.
    """
    change = Change(spark, tables_dir, root, on_current)
    t, key = change.tables, (secret or secrets.token_hex(32)).encode()
    if not isinstance(tokens, DataFrame):
        tokens = spark.createDataFrame([(token,) for token in ops.clean_tokens(tokens)], "token string")
    found, tables, parts = [], {}, {}
    for name, record_key in erasure.CARD_TABLES.items():
        table = t.read(name)
        rows = erasure.rows_of_cards(table, tokens)
        found.append(rows.select(
            F.lit(name).alias("table_name"), (F.col(record_key) if record_key else F.lit(None)).cast("string").alias("record_key"),
            erasure.pseudonym(norm_token("token"), key).alias("pseudonym"),
        ))
        if name in PART_COLUMNS:
            column = PART_COLUMNS[name]
            touched = [r[0] for r in rows.select(column).distinct().collect()]
            if touched:
                parts[name] = erasure.without_identity(table.filter(F.col(column).isin(touched)), tokens, key)
        elif not rows.isEmpty():
            tables[name] = erasure.without_identity(table, tokens, key)
    erased = stored_df(reduce(DataFrame.unionByName, found), "erased_rows")
    for row in erased.groupBy("table_name").count().collect():
        log.info("%s: %d rows changed", row["table_name"], row["count"])
    older = all_versions(spark, change.root)
    for name in (*tables, *parts):
        log.warning("older versions of %s hold erased cards: %s", name, sorted({table_path(tables_dir, name), *older.get(name, ())}))
    if tables or parts:
        change.replace_tables(tables, parts)
    return erased


def config_tables(t: Tables) -> dict[str, DataFrame]:
    """The three configuration tables: their newer versions if there are any."""
    if "operator_property" in t.versions:
        return {name: t.read(name) for name in ops.CONFIG_KEYS}
    return ops.split_config(t.operator_config)


def copy_tenant_type(spark: SparkSession, tables_dir: str, pairs=TYPE_PAIRS,
                     root: str | None = None, on_current: bool = True) -> DataFrame:
    """Each target tenant takes its source's type and configuration, in one commit.

    Returns the new version of ``transit_operator``.
    """
    change = Change(spark, tables_dir, root, on_current)
    change.replace_tables(cloned_tenants(config_tables(change.tables), pairs_frame(spark, pairs), change.tables.transit_operator))
    return change.tables.transit_operator


# Two new tenants set up after an existing one (one pair listed twice), an unknown tenant, and a target with two sources.
ONBOARD_PAIRS = ((11, 46), (13, 231), (13, 231), (11, 99999), (11, 397), (13, 397))


def onboard_tenants(spark: SparkSession, tables_dir: str, pairs=ONBOARD_PAIRS,
                    root: str | None = None, on_current: bool = True) -> DataFrame:
    """Set up each target tenant like its source: configuration and type, in one commit.

    Pairs that name an unknown tenant or give a target several sources are
    logged and change nothing.  Returns all settings of the new versions.
    """
    change = Change(spark, tables_dir, root, on_current)
    tenants = change.tables.transit_operator
    classified = ops.classified_pairs(pairs_frame(spark, pairs), tenants)
    for row in classified.filter(F.col("reason").isNotNull()).collect():
        log.warning("pair %s -> %s rejected: %s", row["source"], row["target"], row["reason"])
    accepted = classified.filter(F.col("reason").isNull()).select("source", "target")
    change.replace_tables(cloned_tenants(config_tables(change.tables), accepted, tenants))
    return ops.tenant_settings(config_tables(change.tables), change.tables.transit_operator)


def cloned_tenants(
    config: dict[str, DataFrame], pairs: DataFrame, transit_operator: DataFrame | None = None
) -> dict[str, DataFrame]:
    """New versions of the three ``config`` tables, and of the tenants if given, with sources cloned onto targets.

    Row counts removed and added per table are logged.
    """
    ops.check_one_source_per_target(pairs)
    targets = pairs.select(F.col("target").alias("operator_id")).distinct()
    sources = pairs.select(F.col("source").alias("operator_id"))
    counts = None
    for name in ops.CONFIG_KEYS:
        table = config[name].select("operator_id")
        part = (
            table.join(targets.withColumn("__removed", F.lit(1)), "operator_id", "left")
            .join(sources.groupBy("operator_id").count().withColumnRenamed("count", "__copies"),
                  "operator_id", "left")
            .agg(F.count("__removed").alias("removed"),
                 F.coalesce(F.sum("__copies"), F.lit(0)).alias("added"))
            .withColumn("table", F.lit(name))
        )
        counts = part if counts is None else counts.unionByName(part)
    for row in counts.collect():
        log.info("%s: %d rows removed, %d rows added", row["table"], row["removed"], row["added"])
    new = {name: ops.clone_tenant_config(config[name], pairs) for name in ops.CONFIG_KEYS}
    if transit_operator is not None:
        new["transit_operator"] = ops.copy_tenant_type(transit_operator, pairs)
    return new
